"""Plain-Python statement of the document rules, used to check the Spark jobs.

Row at a time and single-threaded on purpose: it is the brute-force version
the distributed jobs are compared with.
"""

from __future__ import annotations

import json
import re

BOM = "\ufeff"
WS = " \t\r\n"
NOW_TIME = "2024-06-26 20:41:00"
NOW_DATE = "2024-06-26"
METADATA_TEXT = (
    "c_baah_source", "c_ay_source", "c_jbfymc_source", "rowkey_source", "c_md5_source",
    "c_bt_source", "c_wslx_source", "c_fycj_source", "c_cprq_source", "c_sf_source",
    "c_ajlxmc_source", "c_spcx_source", "c_crc_source", "original_dt_source", "d_sarq_source",
    "c_stm_source", "c_mc_source", "c_nr_source", "n_jbfy_source", "n_ajzlx_source",
    "fbId_source", "c_sfid_source", "n_lb_source", "sensitive_word",
)


def _no_constants(name):
    raise ValueError(name)


def strict(text: str | None, bom: bool = False):
    """(kind, value) of a text under the exactly-one-JSON-text rule."""
    if text is None:
        return None, None
    if bom and text.startswith(BOM):
        text = text[1:]
    t = text.strip(WS)
    if t == "":
        return "blank", None
    try:
        v = json.loads(t, parse_constant=_no_constants)
    except ValueError:
        return "not_json", None
    return ("object" if isinstance(v, dict) else "not_object"), v


def document(hit: dict):
    if "_source" not in hit:
        return None
    s = hit["_source"]
    if isinstance(s, dict):
        return s
    if isinstance(s, str):
        kind, v = strict(s)
        return v if kind == "object" else None
    return None


def text_of(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (int, float)):
        return json.dumps(v)
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def enrich(doc: dict) -> dict:
    out = {k: v for k, v in doc.items()
           if v is not None and k not in ("c_md5_source", "create_time", "update_time", "c_dt")}
    md5 = text_of(doc.get("c_md5"))
    if md5 is not None:
        out["c_md5_source"] = md5
    out.update(create_time=NOW_TIME, update_time=NOW_TIME, c_dt=NOW_DATE)
    return out


def dumps(v) -> str:
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def data_state(v) -> int:
    if isinstance(v, bool):
        return 0
    if isinstance(v, int):
        return v if -2**31 <= v < 2**31 else 0
    if isinstance(v, str) and re.fullmatch(r"[+-]?[0-9]+", v):
        n = int(v)
        return n if -2**31 <= n < 2**31 else 0
    return 0


def good_hits(lines):
    """(path, line_no, hit) for every good line."""
    for path, line_no, value in lines:
        kind, v = strict(value, bom=True)
        if kind == "object":
            yield path, line_no, v


def unwrap_source(lines):
    for p, n, hit in good_hits(lines):
        d = document(hit)
        yield p, n, None if d is None else dumps(d)


def drop_null(lines):
    for p, n, hit in good_hits(lines):
        d = document(hit)
        if d is not None:
            yield p, n, dumps(d)


def serialize_json(lines):
    for p, n, hit in good_hits(lines):
        d = document(hit)
        yield p, n, None if d is None else dumps({k: v for k, v in d.items() if v is not None})


def ingest_files(lines):
    for p, n, hit in good_hits(lines):
        d = document(hit)
        if d is not None:
            e = enrich(d)
            yield p, n, dumps(e), e.get("c_md5_source"), NOW_TIME, NOW_TIME, NOW_DATE


def typed_record(lines):
    for p, n, hit in good_hits(lines):
        d = document(hit)
        if d is not None:
            e = enrich(d)
            yield (p, n, dumps(e), *[text_of(e.get(f)) for f in METADATA_TEXT],
                   data_state(e.get("data_state")))


def upsert_documents(lines):
    best = {}
    for p, n, hit in sorted(good_hits(lines), key=lambda r: (r[0].encode("utf-8"), r[1])):
        d = document(hit)
        if d is None:
            continue
        key = d.get("rowkey_source")
        if isinstance(key, str) and key != "":
            best[key] = (key, p, n, dumps(enrich(d)))
    return list(best.values())


def pack_batches(lines, batch_size: int):
    groups = {}
    for path, line_no, value in lines:
        g = groups.setdefault((path, line_no // batch_size), [])
        kind, hit = strict(value, bom=True)
        d = document(hit) if kind == "object" else None
        g.append((line_no, None if d is None else dumps(enrich(d))))
    for (path, b), items in groups.items():
        items.sort()
        docs = [j for _, j in items if j is not None]
        yield (path, b, items[0][0], len(items), len(docs), "".join(j + "\n" for j in docs))


def paragraphs(lines):
    for p, n, hit in good_hits(lines):
        d = document(hit)
        parts = d.get("paragraph") if d else None
        for i, part in enumerate(parts if isinstance(parts, list) else ()):
            if isinstance(part, dict):
                yield (p, n, i, text_of(d.get("rowkey_source")), text_of(part.get("tag")), text_of(part.get("content")),
                       NOW_DATE)


def batch_lines(lines, batch_size: int):
    """(path, batch_no) to the line numbers that hold a document."""
    out = {}
    for p, n, hit in good_hits(lines):
        if document(hit) is not None:
            out.setdefault((p, n // batch_size), []).append(n)
    return out


def reconcile(documents, attempts):
    """``attempts``: (run_id, path, batch_no, verdict) rows."""
    for run, path in sorted({(a[0], a[1]) for a in attempts}):
        sizes = {b: len(ns) for (p, b), ns in documents.items() if p == path}
        loaded = {b for r, p, b, v in attempts if (r, p, v) == (run, path, "loaded")} & set(sizes)
        done = sum(sizes[b] for b in loaded)
        yield run, path, len(sizes), len(loaded), sum(sizes.values()), done, sum(sizes.values()) - done
