"""The verdict of one HTTP bulk load, from its status code and response body.

A load counts as ``loaded`` only for HTTP 200 with a JSON-object body whose
top-level ``Status`` says the data is (or already was) committed:

* ``Success``;
* ``Publish Timeout`` (committed, visible a little later);
* ``Label Already Exists`` with ``ExistingJobStatus`` ``FINISHED`` (a replay
  of a load that already succeeded under the same label).

No HTTP answer is an ``error``; everything else (other codes, non-JSON
bodies such as plain ``OK`` or HTML, ``Fail``, a lower-case ``status`` key,
an existing label whose job is not finished) is ``failed``.  String
comparisons are exact; a substring such as ``OK`` elsewhere means nothing.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jsonloom.functions import jsonvalue as jv

LOADED = "loaded"
FAILED = "failed"
ERROR = "error"
SKIPPED = "skipped"

# Top-level Status values of a committed load.
COMMITTED_STATUSES = ("Success", "Publish Timeout")
# Status of a replayed label, and the job state that means it is committed.
EXISTING_LABEL_STATUS = "Label Already Exists"
EXISTING_JOB_FINISHED = "FINISHED"


def with_verdict(df: DataFrame, status: str = "http_status", body: str = "body",
                 out: str = "verdict") -> DataFrame:
    """Add the verdict column ``out`` judged from ``status`` and ``body``."""
    df = jv.with_strict_json(df, F.col(body), "__jl_body_kind", "__jl_body")
    out_col = verdict(F.col(status), F.col("__jl_body_kind"), F.col("__jl_body"))
    return df.withColumn(out, out_col).drop("__jl_body_kind", "__jl_body")


def verdict(status: Column, body_kind: Column, body: Column) -> Column:
    """Verdict from the status code and a strictly parsed body (VARIANT)."""
    st = F.try_variant_get(body, "$.Status", "variant")
    st_text = F.when(F.schema_of_variant(st) == "STRING", st.cast("string"))
    job = F.try_variant_get(body, "$.ExistingJobStatus", "variant")
    job_text = F.when(F.schema_of_variant(job) == "STRING", job.cast("string"))
    committed = (st_text.isin(*COMMITTED_STATUSES)
                 | ((st_text == EXISTING_LABEL_STATUS) & (job_text == EXISTING_JOB_FINISHED)))
    ok = (status == 200) & (body_kind == jv.OBJECT) & F.coalesce(committed, F.lit(False))
    return F.when(status.isNull(), ERROR).when(ok, LOADED).otherwise(FAILED)


def is_loaded(status: int | None, body: str | None) -> bool:
    """Whether one answer has the verdict ``loaded``, for code that runs in a task."""
    try:
        answer = json.loads(body) if status == 200 and body else None
    except (ValueError, RecursionError):
        return False
    if not isinstance(answer, dict):
        return False
    return (answer.get("Status") in COMMITTED_STATUSES
            or (answer.get("Status"), answer.get("ExistingJobStatus")) == (EXISTING_LABEL_STATUS, EXISTING_JOB_FINISHED))
