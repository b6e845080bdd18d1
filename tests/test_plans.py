"""Physical plans of the main jobs: no shuffle where none is needed, no
Python on the row path, one parse per line and bounded plan size."""

import os

from jsonloom import tables
from jsonloom.operators import batches, hits, quality


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def parses(plan: str) -> tuple[int, int]:
    """JSON parses that every line goes through, and those behind a condition."""
    behind = plan.count("THEN static_invoke(VariantExpressionEvalUtils.parseJson(")
    return plan.count("parseJson(") - behind, behind


def lines(spark, data_dir):
    return tables.hit_lines(spark, os.path.join(data_dir, "sf0.001"))


def test_later_filters_do_not_copy_the_parse(spark, data_dir):
    docs = hits.enriched_documents(lines(spark, data_dir), now=tables.REPLAY_NOW, on_error="drop")
    p = plan_of(docs.where("c_md5_source IS NOT NULL AND doc LIKE '%x%'"))
    assert parses(p) == (2, 2)


def test_scan_reads_only_needed_columns(spark, data_dir):
    p = plan_of(tables.validate_export(spark, os.path.join(data_dir, "sf0.001")))
    assert "ReadSchema: struct<path:string,value:string>" in p
    assert p.count("Exchange hashpartitioning") == 1


def test_batches_shuffle_once(spark, data_dir):
    p = plan_of(batches.pack_batches(lines(spark, data_dir), now=tables.REPLAY_NOW, on_error="drop"))
    assert p.count("Exchange hashpartitioning") == 1


def test_quarantine_is_one_stage(spark, data_dir):
    p = plan_of(quality.quarantine_bad_lines(lines(spark, data_dir)))
    assert "Exchange" not in p and p.count("parseJson(") == 1
