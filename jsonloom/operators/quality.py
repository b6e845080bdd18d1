"""Checks on export lines before (or beside) a load: quarantine and per-file counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jsonloom.functions import jsonvalue as jv
from jsonloom.operators import hits
from jsonloom.operators.hits import HIT, LINE_KIND, classify_lines, keep_where
from jsonloom.functions.jsonvalue import with_hit_document

# Objects beyond the parser's limits are listed, too, so that no line is lost.
BAD_KINDS = (jv.BLANK, jv.NOT_JSON, jv.NOT_OBJECT, jv.BEYOND_LIMIT)


def quarantine_bad_lines(lines: DataFrame, value: str = "value") -> DataFrame:
    """Every line that is not one JSON object, with ``reason``:

    ``blank`` (only JSON white space and a leading U+FEFF), ``not_json``
    (not exactly one JSON text: truncated, single quotes, trailing text) or
    ``not_object`` (one JSON text whose root is not an object).  A JSON text
    that is too large for the parser is listed as ``beyond_limit``.  The line's
    text is kept exactly as stored.
    """
    df = classify_lines(lines, value)
    df = keep_where(df, F.col(LINE_KIND).isin(*BAD_KINDS))
    return df.withColumnRenamed(LINE_KIND, "reason").drop(HIT)


def line_outcomes(lines: DataFrame, value: str = "value") -> DataFrame:
    """Add ``outcome``: a bad-line reason, ``no_document`` or ``document``."""
    df = classify_lines(lines, value).drop(value)
    df = with_hit_document(df, HIT, "__jl_doc")
    outcome = (F.when(F.col(LINE_KIND) == jv.BEYOND_LIMIT, F.raise_error(F.lit("a line is beyond the limits of the JSON parser")).cast("string"))
                .when(F.col(LINE_KIND) != jv.OBJECT, F.col(LINE_KIND))
                .when(F.col("__jl_doc").isNull(), "no_document")
                .otherwise("document"))
    return df.withColumn("outcome", outcome).drop(LINE_KIND, HIT, "__jl_doc")


def validate_export(lines: DataFrame, value: str = "value", by: str = "path") -> DataFrame:
    """Per file: ``lines`` and its split into blank, not_json, not_object,
    no_document and document lines (the five always add up to ``lines``).

    One grouped aggregation; partial counts are combined map-side, so a file
    holding a large share of all lines does not load one task.
    """
    o = F.col("outcome")

    def count_of(name: str):
        return F.count(F.when(o == name, True))

    return (line_outcomes(lines.select(by, value), value).groupBy(by)
            .agg(F.count(F.lit(1)).alias("lines"),
                 count_of(jv.BLANK).alias("blank_lines"),
                 count_of(jv.NOT_JSON).alias("not_json_lines"),
                 count_of(jv.NOT_OBJECT).alias("not_object_lines"),
                 count_of("no_document").alias("no_document_lines"),
                 count_of("document").alias("documents")))


def profile_fields(lines: DataFrame, columns: Sequence[str], *, on_error: str = "drop") -> DataFrame:
    """Every name of a top-level member in the documents, and what it holds.

    Counts documents by the JSON type of the member's value (``fractions``: numbers
    that are not whole) and gives the UTF-8 length of the longest string.
    ``has_column`` tells whether ``columns``, those of the table to load, has that
    very name.  Members are counted inside each task before they are shuffled.
    """
    docs = hits.documents(lines.select("path", "line_no", "value"), on_error=on_error, number_text=lambda document: F.lit(False))
    members = docs.select(F.explode(hits.DOC).alias("field", "held"))
    kind = F.coalesce(F.regexp_extract(F.schema_of_variant("held"), "^[A-Z]+", 0), F.lit("VOID"))
    text = F.when(F.col("kind") == "STRING", F.col("held").cast("string"))
    # Decimals are told by their digits, as a double would round long ones.
    fraction = (F.when(F.col("kind") == "DECIMAL", F.col("held").cast("string").rlike(r"\.[0-9]*[1-9]"))
                .when(F.col("kind").isin("DOUBLE", "FLOAT"), F.col("held").cast("double") % 1 != 0))
    seen = members.withColumn("kind", kind).select(
        "field", F.when(F.col("kind").isin("BIGINT", "DECIMAL", "DOUBLE", "FLOAT"), "NUMBER").otherwise(F.col("kind")).alias("kind"),
        fraction.alias("fraction"), F.octet_length(text).cast("long").alias("bytes"))
    counts = [F.count_if(F.col("kind") == k).alias(name) for k, name in (
        ("VOID", "nulls"), ("STRING", "strings"), ("NUMBER", "numbers"), ("BOOLEAN", "booleans"), ("OBJECT", "objects"), ("ARRAY", "lists"))]
    return (seen.groupBy("field").agg(F.count("*").alias("documents"), *counts, F.count_if("fraction").alias("fractions"),
                                      F.max("bytes").alias("max_bytes"))
            .withColumn("has_column", F.col("field").isin(*columns)))
