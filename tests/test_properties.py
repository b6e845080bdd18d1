"""Properties of the document chain over generated documents (Hypothesis)."""

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

import compare
import plain_python as pp
from jsonloom.operators import batches, hits

NOW = "2024-06-26 20:41:00"
STAMPED = {"c_md5_source", "create_time", "update_time", "c_dt"}

keys = st.text(alphabet=st.characters(min_codepoint=0x20, max_codepoint=0x3000, exclude_categories=("Cs",)),
               min_size=1, max_size=6)
scalars = st.none() | st.booleans() | st.integers(-10**12, 10**12) | st.text(max_size=8)
values = st.recursive(scalars, lambda inner: st.lists(inner, max_size=3) | st.dictionaries(keys, inner, max_size=3),
                      max_leaves=8)
documents = st.dictionaries(keys, values, max_size=6)
hits_st = st.one_of(
    documents.map(lambda d: {"_id": "x", "_source": d}),
    documents.map(lambda d: {"_source": json.dumps(d)}),
    st.just({"_id": "none"}),
    st.just({"_source": None}),
)


def as_lines(spark, hit_list, parts):
    rows = [("p", i, json.dumps(h, ensure_ascii=False)) for i, h in enumerate(hit_list)]
    return spark.createDataFrame(rows, "path string, line_no long, value string").repartition(parts)


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(hit_list=st.lists(hits_st, min_size=1, max_size=20), parts=st.integers(1, 4))
def test_enrichment_keeps_untouched_fields(spark, hit_list, parts):
    lines = as_lines(spark, hit_list, parts)
    got = {r.line_no: json.loads(r.doc) for r in
           hits.enriched_documents(lines, now=NOW, on_error="fail").collect()}
    want = {n: json.loads(doc) for _, n, doc, *_ in
            pp.ingest_files([("p", i, json.dumps(h, ensure_ascii=False)) for i, h in enumerate(hit_list)])}
    assert set(got) == set(want)
    for n, doc in want.items():
        assert compare.json_norm(json.dumps(got[n])) == compare.json_norm(json.dumps(doc))
        src = pp.document(hit_list[n])
        for k, v in src.items():
            if k not in STAMPED and v is not None:
                assert compare.json_norm(json.dumps(got[n][k])) == compare.json_norm(json.dumps(v))


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(hit_list=st.lists(hits_st, min_size=1, max_size=25), size=st.integers(1, 7), parts=st.integers(1, 5))
def test_payloads_concatenate_to_unbatched_output(spark, hit_list, size, parts):
    lines = as_lines(spark, hit_list, parts)
    packed = sorted(batches.pack_batches(lines, now=NOW, on_error="fail", batch_size=size).collect(),
                    key=lambda r: r.batch_no)
    # Split on line feeds only: U+0085 and U+2028 may appear raw inside JSON strings.
    joined = [x for x in "".join(r.payload for r in packed).split("\n") if x]
    flat = [r.doc for r in sorted(hits.enriched_documents(lines, now=NOW, on_error="fail").collect(),
                                  key=lambda r: r.line_no)]
    assert [compare.json_norm(x) for x in joined] == [compare.json_norm(x) for x in flat]
    assert sum(r.line_count for r in packed) == len(hit_list)
    assert sum(r.record_count for r in packed) == len(flat)
