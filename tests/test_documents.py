"""Document jobs over whole capture tables, checked against plain Python."""

import os

import duckdb
import pytest

import compare
import plain_python as pp
from jsonloom import tables
from jsonloom.operators import loads

SCALES = ["sf0.001", "sf0.01", "odd"]


def lines_of(d):
    return duckdb.sql(f"SELECT path, line_no, value FROM read_parquet('{d}/hit_lines.parquet')").fetchall()


@pytest.fixture(params=SCALES)
def capture(request, data_dir):
    d = os.path.join(data_dir, request.param)
    if not os.path.exists(d):
        pytest.skip(f"{d} missing")
    return d


def check(df, expected, json_columns=()):
    got = compare.multiset([tuple(r) for r in df.collect()], df.columns, json_columns)
    want = compare.multiset(list(expected), df.columns, json_columns)
    assert got == want, compare.diff(got, want)


def test_unwrap_source(spark, capture):
    check(tables.unwrap_source(spark, capture), pp.unwrap_source(lines_of(capture)), ("doc",))


def test_drop_null(spark, capture):
    check(tables.drop_null(spark, capture), pp.drop_null(lines_of(capture)), ("doc",))


def test_serialize_json(spark, capture):
    check(tables.serialize_json(spark, capture), pp.serialize_json(lines_of(capture)), ("json",))


def test_ingest_files(spark, capture):
    check(tables.ingest_files(spark, capture), pp.ingest_files(lines_of(capture)), ("doc",))


def test_warehouse_sink(spark, capture):
    want = [(doc, c_dt) for _, _, doc, _, _, _, c_dt in pp.ingest_files(lines_of(capture))]
    check(tables.warehouse_sink(spark, capture), want, ("doc",))


def test_typed_record(spark, capture):
    check(tables.typed_record(spark, capture), pp.typed_record(lines_of(capture)), ("data",))


def test_ingest_typed_table(spark, capture):
    want = [(*r[:2], *r[3:], pp.NOW_TIME, pp.NOW_TIME, pp.NOW_DATE)
            for r in pp.typed_record(lines_of(capture))]
    check(tables.ingest_typed_table(spark, capture), want)


def test_upsert_documents(spark, capture):
    check(tables.upsert_documents(spark, capture), pp.upsert_documents(lines_of(capture)), ("doc",))


def test_pack_batches(spark, capture):
    df = tables.pack_batches(spark, capture)
    got = {(r.path, r.batch_no): r for r in df.collect()}
    want = {(r[0], r[1]): r for r in pp.pack_batches(lines_of(capture), tables.BATCH_SIZE)}
    assert set(got) == set(want)
    for k, w in want.items():
        g = got[k]
        assert (g.first_line_no, g.line_count, g.record_count) == w[2:5]
        assert g.payload.endswith("\n") or g.payload == ""
        assert [compare.json_norm(x) for x in g.payload.split("\n")[:-1]] == \
               [compare.json_norm(x) for x in w[5].split("\n")[:-1]]


def test_ingest_paragraph_table(spark, capture):
    check(tables.ingest_paragraph_table(spark, capture), pp.paragraphs(lines_of(capture)))


def test_strict_load_raises_and_leaves_nothing(spark, capture):
    bad = {(p, n) for p, n, v in lines_of(capture) if pp.strict(v, bom=True)[0] != "object"}
    row = tables.ingest_files_fail(spark, capture).first()
    assert (row.raised, row.target_rows) == (True, 0) and (row.bad_path, row.bad_line_no) in bad


def test_reconcile_loads(spark, data_dir):
    d = os.path.join(data_dir, "sf0.01")
    lines = duckdb.sql(f"SELECT path, line_no, value FROM read_parquet('{d}/bulk_lines.parquet')").fetchall()
    judged = loads.load_report(tables.table(spark, d, "bulk_attempts")).select("run_id", "path", "batch_no", "verdict")
    attempts = [tuple(r) for r in judged.collect()]
    check(tables.reconcile_loads(spark, d), pp.reconcile(pp.batch_lines(lines, tables.BATCH_SIZE), attempts))
