"""The court-document metadata record carried beside each raw document.

Twenty-four text fields and one integer, filled by exact member name from a
JSON object: strings as is, numbers and booleans as JSON text, objects and
lists as compact JSON, absent or null as NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from jsonloom.functions import jsonvalue as jv

# The metadata field names, in record order (the last one is the integer
# ``data_state``).  Case matters: ``fbId_source`` has a capital I.
TEXT_FIELDS = (
    "c_baah_source", "c_ay_source", "c_jbfymc_source", "rowkey_source", "c_md5_source",
    "c_bt_source", "c_wslx_source", "c_fycj_source", "c_cprq_source", "c_sf_source",
    "c_ajlxmc_source", "c_spcx_source", "c_crc_source", "original_dt_source", "d_sarq_source",
    "c_stm_source", "c_mc_source", "c_nr_source", "n_jbfy_source", "n_ajzlx_source",
    "fbId_source", "c_sfid_source", "n_lb_source", "sensitive_word",
)
STATE_FIELD = "data_state"
FIELDS = TEXT_FIELDS + (STATE_FIELD,)

_DIGITS = r"^[+-]?[0-9]+\z"


def state_value(value: Column) -> Column:
    """``data_state`` from a VARIANT member.

    A JSON integer, or a string of an optional sign and digits, within INT
    range; anything else (absent, null, fractions, other text) gives 0.
    """
    kind = F.schema_of_variant(value)
    as_int = (F.when(kind == "BIGINT", F.try_variant_get(value, "$", "int"))
               .when((kind == "STRING") & value.cast("string").rlike(_DIGITS),
                     value.cast("string").try_cast("int")))
    return F.coalesce(as_int, F.lit(0)).cast("int")


def metadata_columns(doc: Column, quoted: Column | None = None) -> list[Column]:
    """The 25 metadata columns read from a ``MAP<STRING, VARIANT>`` document.
    ``quoted`` is the document parsed with quoted numbers, where it was."""
    cols = [jv.member_text(doc.getItem(f), quoted, f).alias(f) for f in TEXT_FIELDS]
    cols.append(state_value(doc.getItem(STATE_FIELD)).alias(STATE_FIELD))
    return cols
