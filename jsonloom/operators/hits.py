"""Operators over export lines and the documents inside them.

Input is any DataFrame with a text column (``value`` by default) plus
lineage columns such as ``path`` and ``line_no``, which pass through.  The
chain mirrors how a hit becomes a warehouse row::

    parse_hits -> unwrap_source -> drop_null -> enrich_documents -> serialize

Every step is built from Spark built-in expressions, runs inside one stage
with no exchange, and works unchanged on streaming DataFrames.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jsonloom.functions import jsonvalue as jv
from jsonloom.functions import stamps

ON_ERROR_MODES = ("fail", "drop", "set_aside")

HIT = "hit"
DOC = "doc"
QUOTED = "quoted_doc"  # the document parsed with quoted numbers, where their text counts; else NULL
LINE_KIND = "line_kind"
LINEAGE = ("path", "line_no", "partition", "offset")


def keep_where(df: DataFrame, condition: Column) -> DataFrame:
    """Filter rows without letting the optimizer copy the parse into the filter.

    A plain ``where`` on a column computed from a parsed line is pushed below
    the projection that computes it, so the JSON parse would run twice per
    line.  Filtering inside a generator (see :func:`jsonvalue.fence`) keeps
    one parse.
    """
    return jv.fence(df, condition)


def _check_mode(on_error: str) -> None:
    if on_error not in ON_ERROR_MODES:
        raise ValueError(f"on_error must be one of {ON_ERROR_MODES}, got {on_error!r}")


def _bad_line_error(kind: Column, columns: Sequence[str]) -> Column:
    """Raise, naming the line by the lineage columns that are there."""
    where = [F.coalesce(F.col(c).cast("string"), F.lit("?")) for c in LINEAGE if c in columns]
    return F.raise_error(F.concat(F.lit("bad export line ("), kind, F.lit(") at "),
                                  F.concat_ws(":", *where)))


def bad_line_position(error: Exception) -> tuple[str, int] | None:
    """File and line number named by the error of a strict load, if it is one."""
    found = re.search(r"bad export line \(\w+\) at (.+?):(\d+)(?!\S)", str(error))
    return (found[1], int(found[2])) if found else None


MD5_TEXT = jv.respelled(stamps.MD5_FIELD)


def classify_lines(lines: DataFrame, value: str = "value") -> DataFrame:
    """Add ``line_kind`` (blank / not_json / not_object / object) and ``hit``.

    A line is good (``object``) when, ignoring one leading U+FEFF and JSON
    white space around it, it is exactly one JSON object: double quotes and
    nothing after it.  ``hit`` holds the parsed root as a VARIANT.
    """
    return jv.with_strict_json(lines, F.col(value), LINE_KIND, HIT, bom=True)


def parse_hits(lines: DataFrame, *, on_error: str = "fail", value: str = "value",
               keep_bad: bool = False, keep_text: bool = False, number_text=MD5_TEXT) -> DataFrame:
    """Parse each line into a schemaless hit (VARIANT column ``hit``).

    ``on_error="fail"`` raises on the first line that is not one JSON object
    (the job then writes nothing); ``"drop"`` skips such lines, or, with
    ``keep_bad=True``, keeps them with a NULL ``hit`` (for per-line counts).
    An object beyond the parser's limits raises in both modes, since it is a
    good line; ``"set_aside"`` skips it, too, for jobs that store every line
    which :func:`quality.quarantine_bad_lines` lists.
    Where ``number_text`` holds for the document, the hit is parsed once more
    with quoted numbers (column ``quoted_doc``), so that they keep their text.
    The raw text column is dropped once parsed unless ``keep_text``: later
    steps pass whole rows through generators, where unused columns are not
    pruned, and the raw line is the widest column.
    """
    _check_mode(on_error)
    df = classify_lines(lines, value)
    good = F.col(LINE_KIND) == jv.OBJECT
    if on_error != "set_aside":
        skipped = good if on_error == "fail" else F.col(LINE_KIND).isNull() | (F.col(LINE_KIND) != jv.BEYOND_LIMIT)
        df = df.withColumn(LINE_KIND, F.when(skipped, F.col(LINE_KIND))
                           .otherwise(_bad_line_error(F.col(LINE_KIND), df.columns).cast("string")))
    df = jv.fence(df.withColumn(HIT, F.when(good, F.col(HIT)))) if keep_bad else keep_where(df, good)
    quoted = F.try_parse_json(jv.quote_numbers(jv.strip_bom(F.col(value))))
    df = df.withColumn(QUOTED, F.when(number_text(F.try_variant_get(F.col(HIT), "$._source", "variant")), quoted))
    return df.drop(LINE_KIND) if keep_text else df.drop(LINE_KIND, value)


def hit_envelope(hits: DataFrame) -> DataFrame:
    """Expose ``_index``, ``_type``, ``_id`` (JSON strings), ``_score`` (JSON
    number) and ``source_kind`` of each parsed hit."""
    df = hits
    for member in ("_index", "_type", "_id"):
        df = df.withColumn(member, jv.envelope_string(F.col(HIT), member))
    df = df.withColumn("_score", jv.envelope_number(F.col(HIT), "_score"))
    src = F.try_variant_get(F.col(HIT), "$._source", "variant")
    return df.withColumn("source_kind", jv.kind_of(src))


def unwrap_source(hits: DataFrame, number_text=MD5_TEXT, *, on_error: str = "fail") -> DataFrame:
    """Replace each hit by its ``_source`` document (``doc``, a
    ``MAP<STRING, VARIANT>``), or NULL when it has none.  Drops the envelope."""
    inner = "__jl_inner_outcome" if on_error == "set_aside" else None
    return jv.with_hit_document(hits, HIT, DOC, QUOTED, number_text, inner).drop(HIT, "__jl_inner_outcome")


def drop_null(docs: DataFrame) -> DataFrame:
    """Keep rows that have a document; an empty document ``{}`` is kept."""
    return keep_where(docs, F.col(DOC).isNotNull())


def put_member(doc: Column, name: str, value: Column) -> Column:
    """Set member ``name`` to ``value`` (a VARIANT), replacing any older one;
    a NULL ``value`` removes the member."""
    rest = F.map_filter(doc, lambda k, v: k != F.lit(name))
    new = F.map_filter(F.create_map(F.lit(name), value), lambda k, v: v.isNotNull())
    return F.when(doc.isNotNull(), F.map_concat(rest, new))


def copy_field(docs: DataFrame, source: str = stamps.MD5_FIELD,
               target: str = stamps.MD5_COPY_FIELD) -> DataFrame:
    """Copy member ``source`` into ``target`` as text (numbers as JSON text),
    replacing any older ``target``; absent or null ``source`` removes it."""
    text = jv.member_text(F.col(DOC).getItem(source), F.col(QUOTED), source)
    return docs.withColumn(DOC, put_member(F.col(DOC), target, text.cast("variant")))


def stamp_audit_times(docs: DataFrame, now=None) -> DataFrame:
    """Set ``create_time`` and ``update_time`` to the processing time."""
    ts = stamps.time_stamp(now).cast("variant")
    doc = put_member(F.col(DOC), stamps.CREATE_TIME_FIELD, ts)
    return docs.withColumn(DOC, put_member(doc, stamps.UPDATE_TIME_FIELD, ts))


def stamp_load_date(docs: DataFrame, now=None) -> DataFrame:
    """Set ``c_dt`` to the processing date, whatever date the document held."""
    dt = stamps.date_stamp(now).cast("variant")
    return docs.withColumn(DOC, put_member(F.col(DOC), stamps.LOAD_DATE_FIELD, dt))


def enrich_documents(docs: DataFrame, now=None) -> DataFrame:
    """All enrichment in one map rewrite: drop top-level JSON nulls, copy
    ``c_md5``, stamp the times and the load date."""
    return docs.withColumn(DOC, stamps.enrich(F.col(DOC), now, F.col(QUOTED)))


def serialize_json(docs: DataFrame, out: str = "json") -> DataFrame:
    """Write ``doc`` as one line of compact JSON in column ``out``; top-level
    JSON nulls are omitted, nested ones kept; a missing document stays NULL."""
    return docs.withColumn(out, jv.serialize(jv.drop_top_level_nulls(F.col(DOC))))


def documents(lines: DataFrame, *, on_error: str = "fail", value: str = "value", number_text=MD5_TEXT) -> DataFrame:
    """Lines to their documents: parse, unwrap and drop hits without one."""
    return drop_null(unwrap_source(parse_hits(lines, on_error=on_error, value=value, number_text=number_text), number_text,
                                   on_error=on_error))


def enriched_documents(lines: DataFrame, *, now=None, on_error: str = "fail",
                       value: str = "value") -> DataFrame:
    """Lines to enriched documents with the stamp columns alongside.

    Output: the input's other columns, ``doc`` (compact JSON text) and
    ``c_md5_source``, ``create_time``, ``update_time``, ``c_dt``.
    """
    docs = enrich_documents(documents(lines, on_error=on_error, value=value), now)
    m = F.col(DOC)
    return (docs.withColumn(stamps.MD5_COPY_FIELD, m.getItem(stamps.MD5_COPY_FIELD).cast("string"))
                .withColumn(stamps.CREATE_TIME_FIELD, m.getItem(stamps.CREATE_TIME_FIELD).cast("string"))
                .withColumn(stamps.UPDATE_TIME_FIELD, m.getItem(stamps.UPDATE_TIME_FIELD).cast("string"))
                .withColumn(stamps.LOAD_DATE_FIELD, m.getItem(stamps.LOAD_DATE_FIELD).cast("string"))
                .withColumn(DOC, jv.serialize(m)).drop(QUOTED))
