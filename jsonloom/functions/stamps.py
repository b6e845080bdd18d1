"""Load stamps and the record enrichment.

One clock reading serves a whole query (Spark folds ``current_timestamp()``
to one literal per query, and per micro-batch in streaming), so ``c_dt`` and
``create_time`` always agree.  Callers may pin the instant with ``now``.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from jsonloom.functions import jsonvalue as jv

# Formats of the stamps written into every document.
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
DATE_FORMAT = "yyyy-MM-dd"

# Members the enrichment owns; older values in a document are replaced.
MD5_FIELD = "c_md5"
MD5_COPY_FIELD = "c_md5_source"
CREATE_TIME_FIELD = "create_time"
UPDATE_TIME_FIELD = "update_time"
LOAD_DATE_FIELD = "c_dt"
STAMPED_FIELDS = (MD5_COPY_FIELD, CREATE_TIME_FIELD, UPDATE_TIME_FIELD, LOAD_DATE_FIELD)


def clock(now=None) -> Column:
    """The processing instant as a TIMESTAMP column.

    ``None`` reads the clock once per query; a string ``yyyy-MM-dd HH:mm:ss``
    or a naive ``datetime`` is taken in the session time zone.
    """
    if now is None:
        return F.current_timestamp()
    if isinstance(now, Column):
        return now
    if isinstance(now, _dt.datetime):
        now = now.strftime("%Y-%m-%d %H:%M:%S")
    return F.to_timestamp(F.lit(str(now)))


def time_stamp(now=None) -> Column:
    """``create_time`` / ``update_time`` text."""
    return F.date_format(clock(now), TIME_FORMAT)


def date_stamp(now=None) -> Column:
    """``c_dt`` text: the processing date, never a date from the document."""
    return F.date_format(clock(now), DATE_FORMAT)


def md5_copy(doc: Column, quoted: Column | None = None) -> Column:
    """``c_md5`` as text (NULL when absent or JSON null); no hash is computed.
    ``quoted`` is the document parsed with quoted numbers, where it was."""
    return jv.member_text(doc.getItem(MD5_FIELD), quoted, MD5_FIELD)


def enrich(doc: Column, now=None, quoted: Column | None = None) -> Column:
    """The enriched document as ``MAP<STRING, VARIANT>``.

    Drops top-level JSON nulls, sets ``c_md5_source`` to ``c_md5`` as text
    (removed when ``c_md5`` is absent or null), and overwrites
    ``create_time``, ``update_time`` and ``c_dt`` with the stamps.  Every
    other member is kept as parsed, nested nulls included.
    """
    owned = F.array(*[F.lit(f) for f in STAMPED_FIELDS])
    kept = F.map_filter(doc, lambda k, v: ~F.is_variant_null(v) & ~F.array_contains(owned, k))
    md5 = F.map_filter(F.create_map(F.lit(MD5_COPY_FIELD), md5_copy(doc, quoted).cast("variant")),
                       lambda k, v: v.isNotNull())
    ts = time_stamp(now).cast("variant")
    stamps = F.create_map(F.lit(CREATE_TIME_FIELD), ts, F.lit(UPDATE_TIME_FIELD), ts,
                          F.lit(LOAD_DATE_FIELD), date_stamp(now).cast("variant"))
    return F.when(doc.isNotNull(), F.map_concat(kept, md5, stamps))
