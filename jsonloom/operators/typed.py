"""Raw document text paired with its typed court-document metadata record."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jsonloom.functions import jsonvalue as jv
from jsonloom.functions import metadata, stamps
from jsonloom.operators import hits


# Numbers in these members are taken over as text.
FIELD_TEXT = jv.respelled(stamps.MD5_FIELD, *metadata.TEXT_FIELDS)


def typed_records(lines: DataFrame, *, now=None, on_error: str = "drop",
                  value: str = "value") -> DataFrame:
    """Enriched documents as ``data`` (compact JSON) plus the 25 metadata
    columns filled by exact member name from the enriched document."""
    docs = hits.enrich_documents(hits.documents(lines, on_error=on_error, value=value, number_text=FIELD_TEXT), now)
    doc = F.col(hits.DOC)
    return docs.select("*", jv.serialize(doc).alias("data"),
                       *metadata.metadata_columns(doc, F.col(hits.QUOTED))).drop(hits.DOC, hits.QUOTED)


def typed_messages(records: DataFrame, value: str = "value") -> DataFrame:
    """Metadata messages: ``data`` is the value decoded as UTF-8 (NULL when
    null or not valid UTF-8); when ``data`` is exactly one JSON object the 25
    columns come from its top-level members, otherwise all 25 are NULL."""
    data = F.try_validate_utf8(F.col(value).cast("string"))
    df = records.withColumn("data", data)
    df = jv.with_strict_json(df, F.col("data"), "__jl_kind", "__jl_root")
    doc = F.when(F.col("__jl_kind") == jv.OBJECT,
                 F.try_variant_get(F.col("__jl_root"), "$", "map<string,variant>"))
    df = df.withColumn("__jl_doc", doc)
    quoted = F.when(FIELD_TEXT(F.col("__jl_root")), F.try_parse_json(jv.quote_numbers(F.col("data"))))
    df = df.withColumn("__jl_quoted", quoted)
    cols = metadata.metadata_columns(F.col("__jl_doc"), F.col("__jl_quoted"))[:-1]
    state = F.when(F.col("__jl_doc").isNotNull(),
                   metadata.state_value(F.col("__jl_doc").getItem(metadata.STATE_FIELD)))
    return df.select(*[c for c in records.columns if c != value], "data",
                     *cols, state.alias(metadata.STATE_FIELD))
