"""Reports over recorded bulk-load attempts: verdicts, open labels, run summaries.

An attempt log has one row per HTTP request: ``attempt_id``, ``run_id``,
``label``, ``path``, ``batch_no``, ``http_status``, ``body``, ``started_at``,
``finished_at``.  A label is *done* in a run once any of its attempts is
loaded.  All reports are grouped aggregations with map-side partial
aggregation; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jsonloom.functions import verdicts as vd

REDIRECT = 307


def load_report(attempts: DataFrame) -> DataFrame:
    """Each attempt with its ``verdict`` (loaded, failed or error)."""
    return vd.with_verdict(attempts)


def _label_state(attempts: DataFrame) -> DataFrame:
    judged = load_report(attempts)
    latest = F.struct("started_at", "attempt_id")
    return (judged.groupBy("run_id", "label")
            .agg(F.count(F.lit(1)).alias("attempts"),
                 F.max(F.col("verdict") == vd.LOADED).alias("done"),
                 F.max_by(F.struct("path", "batch_no", "verdict"), latest).alias("latest"),
                 F.count(F.when(F.col("verdict") == vd.ERROR, True)).alias("error_attempts"),
                 F.count(F.when(F.col("http_status") == REDIRECT, True)).alias("redirects"),
                 F.min("started_at").alias("first_started"),
                 F.max("finished_at").alias("last_finished")))


def retry_failed_loads(attempts: DataFrame) -> DataFrame:
    """Labels of each run that never loaded, to be sent again under the same
    label: path and batch of the latest attempt (largest ``started_at``, then
    ``attempt_id``), the attempt count and the latest verdict."""
    state = _label_state(attempts).where(~F.col("done"))
    return state.select("run_id", "label", F.col("latest.path").alias("path"),
                        F.col("latest.batch_no").alias("batch_no"), "attempts",
                        F.col("latest.verdict").alias("last_verdict"))


def load_run_summary(attempts: DataFrame) -> DataFrame:
    """One row per run: attempts, labels, done and open labels, transport
    errors, redirects and the time span of its requests."""
    state = _label_state(attempts)
    return (state.groupBy("run_id")
            .agg(F.sum("attempts").alias("attempts"),
                 F.count(F.lit(1)).alias("labels"),
                 F.count(F.when(F.col("done"), True)).alias("done_labels"),
                 F.sum("error_attempts").alias("error_attempts"),
                 F.sum("redirects").alias("redirects"),
                 F.min("first_started").alias("first_started"),
                 F.max("last_finished").alias("last_finished"))
            .withColumn("open_labels", F.col("labels") - F.col("done_labels"))
            .select("run_id", "attempts", "labels", "done_labels", "open_labels",
                    "error_attempts", "redirects", "first_started", "last_finished"))


def reconcile(batch_sizes: DataFrame, attempts: DataFrame) -> DataFrame:
    """Per run and file: its batches and documents, those that some attempt of
    the run loaded, and the documents still missing.

    ``batch_sizes`` has ``path``, ``batch_no`` and ``documents`` for every batch
    that holds any, tried or not.
    """
    whole = batch_sizes.groupBy("path").agg(F.count(F.lit(1)).alias("batches"), F.sum("documents").alias("documents"))
    confirmed = load_report(attempts).where(F.col("verdict") == vd.LOADED).select("run_id", "path", "batch_no").distinct()
    loaded = (confirmed.join(batch_sizes, ["path", "batch_no"]).groupBy("run_id", "path")
              .agg(F.count(F.lit(1)).alias("loaded_batches"), F.sum("documents").alias("loaded_documents")))
    counts = ("batches", "loaded_batches", "documents", "loaded_documents")
    return (attempts.select("run_id", "path").distinct().join(whole, "path", "left")
            .join(loaded, ["run_id", "path"], "left").fillna(0, list(counts))
            .select("run_id", "path", *counts,
                    (F.col("documents") - F.col("loaded_documents")).alias("missing_documents")))


def raise_if_not_loaded(report: DataFrame, verdict: str = "verdict",
                        allowed: tuple[str, ...] = (vd.LOADED, vd.SKIPPED)) -> None:
    """Raise when any row of a written report is not loaded (or skipped).

    Call it on a report read back from storage, after the report is written.
    """
    bad = report.where(~F.col(verdict).isin(*allowed)).groupBy(verdict).count().collect()
    if bad:
        counts = ", ".join(f"{r[verdict]}={r['count']}" for r in bad)
        raise RuntimeError(f"bulk loads did not all succeed: {counts}")
