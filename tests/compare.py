"""Result comparison helpers: Spark rows against DuckDB or plain-Python rows."""

from __future__ import annotations

import datetime as dt
import json
import math
from collections import Counter
from decimal import Decimal

import duckdb

RAW_TABLES = ("hit_lines", "topic_records", "group_offsets", "load_attempts")


def duck_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat(sep=" ")
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    return v


def _canonical(v):
    if isinstance(v, dict):
        return {k: _canonical(x) for k, x in v.items()}
    if isinstance(v, list):
        return [_canonical(x) for x in v]
    if isinstance(v, Decimal):
        v = v.normalize()
        return int(v) if v == v.to_integral_value() else str(v)
    return v


def json_norm(v):
    """JSON text compared as a value (key order and number spelling free)."""
    if v is None:
        return None
    parsed = json.loads(v, parse_float=Decimal, parse_int=Decimal)
    return json.dumps(_canonical(parsed), sort_keys=True, ensure_ascii=False)


def multiset(rows, columns, json_columns=()):
    out = Counter()
    for r in rows:
        vals = []
        for c, v in zip(columns, r):
            vals.append(json_norm(v) if c in json_columns else norm(v))
        out[tuple(vals)] += 1
    return out


def diff(left: Counter, right: Counter, limit: int = 5) -> str:
    only_l = list((left - right).elements())[:limit]
    only_r = list((right - left).elements())[:limit]
    return f"only in spark: {only_l}\nonly in expected: {only_r}"
