"""Export files to bounded, labelled bulk loads with a verdict per batch.

    lines -> enrich -> batches of ``batch_size`` input lines per file
          -> shuffle by batch, sort by line -> one labelled HTTP load per
             non-empty batch, assembled while streaming (executors)
          -> outcome table, written once -> verdicts -> raise if any failed

Batches count input lines, bad ones included, never span files and keep
line order.  A batch without documents is reported ``skipped`` and nothing
is sent for it.
"""

from __future__ import annotations

import sys
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jsonloom import session
from jsonloom.functions import verdicts as vd
from jsonloom.operators import batches, loads
from jsonloom.sinks import stream_load
from jsonloom.sources import files

REPORT_COLUMNS = ("path", "batch_no", "line_count", "record_count", "label", "verdict")


def batch_report(outcomes: DataFrame) -> DataFrame:
    """Verdict per batch from the written outcome table."""
    judged = vd.with_verdict(outcomes)
    verdict = F.when(~F.col("sent"), vd.SKIPPED).otherwise(F.col("verdict"))
    return judged.withColumn("verdict", verdict).select(*REPORT_COLUMNS)


def load_lines(lines: DataFrame, target: stream_load.StreamLoadTarget, report_path: str, *,
               run_id: str, label_prefix: str = "jsonloom", now=None, on_error: str = "fail",
               batch_size: int = batches.DEFAULT_BATCH_SIZE, transport=None,
               raise_on_failure: bool = True) -> DataFrame:
    """Pack, send and judge; returns the batch report (read from storage)."""
    rows = batches.line_payloads(lines, now=now, on_error=on_error, batch_size=batch_size)
    outcomes = stream_load.load_lines_by_batch(rows, target, report_path, run_id=run_id,
                                               label_prefix=label_prefix, transport=transport)
    report = batch_report(outcomes)
    if raise_on_failure:
        loads.raise_if_not_loaded(report)
    return report


def new_attempts(outcomes: DataFrame, endpoint: str) -> DataFrame:
    """Sent batches as rows of an attempt log; the IDs grow with time."""
    started = F.timestamp_micros("started_us")
    tail = F.pmod(F.xxhash64("run_id", "label"), F.lit(1 << 22))
    return outcomes.where("sent").select(
        F.shiftleft(F.unix_millis(started), 22).bitwiseOR(tail).alias("attempt_id"),
        "run_id", "label", "path", F.col("batch_no").cast("int").alias("batch_no"),
        F.lit(urlsplit(endpoint).hostname).alias("endpoint"), "http_status", "body", "error",
        started.alias("started_at"), F.timestamp_micros("finished_us").alias("finished_at"))


def resend_failed(lines: DataFrame, attempts: DataFrame, target: stream_load.StreamLoadTarget, report_path: str, *,
                  attempt_log: str | None = None, now=None, batch_size: int = batches.DEFAULT_BATCH_SIZE,
                  transport=None, raise_on_failure: bool = True) -> DataFrame:
    """Send every batch that never loaded again, under its old label.

    Only lines of open batches are parsed.  A label whose batch has no
    documents is reported ``skipped``.  The new attempts are appended to
    ``attempt_log``.  Raises, after all is written, if a batch is still open.
    """
    still_open = (loads.retry_failed_loads(attempts)
                  .select("run_id", "label", "path", F.col("batch_no").cast("long").alias("batch_no")))
    wanted = (lines.select("path", "line_no", "value")
              .withColumn("batch_no", batches.batch_number("line_no", batch_size))
              .join(still_open, ["path", "batch_no"]))
    rows = batches.line_payloads(wanted, now=now, on_error="drop", batch_size=batch_size)
    named = still_open.withColumn("line_no", F.lit(stream_load.NO_LINE).cast("long")).withColumn("json", F.lit(None).cast("string"))
    outcomes = stream_load.load_labelled_lines(rows.select(named.columns).unionByName(named), target, report_path,
                                               transport=transport)
    if attempt_log is not None:
        new_attempts(outcomes, target.endpoint).write.mode("append").parquet(attempt_log)
    verdict = F.when(~F.col("sent"), vd.SKIPPED).otherwise(F.col("verdict"))
    report = vd.with_verdict(outcomes).withColumn("verdict", verdict)
    if raise_on_failure:
        loads.raise_if_not_loaded(report)
    return report.select("run_id", "label", "path", F.col("batch_no").cast("int").alias("batch_no"), "record_count",
                         "first_line_no", "last_line_no", "verdict")


def main(argv: list[str] | None = None) -> int:
    """Entry point: ``python -m jsonloom.plans.batched SETTINGS_FILE``.

    Settings: ``file.paths``, ``stream.load.endpoint``, ``db``, ``table``,
    ``user``, ``password``, ``run_id``, ``report``; optional ``batch_size``,
    ``label_prefix``, ``on_error``, ``allowed_hosts`` (comma list).
    """
    argv = sys.argv[1:] if argv is None else argv
    if len(argv) != 1:
        print("usage: python -m jsonloom.plans.batched SETTINGS_FILE", file=sys.stderr)
        return 2
    cfg = session.read_settings(argv[0])
    spark = SparkSession.builder.appName("jsonloom-batched-load").getOrCreate()
    session.apply_defaults(spark)
    target = stream_load.StreamLoadTarget(
        endpoint=cfg["stream.load.endpoint"], db=cfg["db"], table=cfg["table"], user=cfg["user"],
        password=cfg["password"],
        allowed_hosts=tuple(files.split_path_list(cfg.get("allowed_hosts", ""))))
    report = load_lines(files.read_lines(spark, cfg["file.paths"], keep_list_pos=True), target, cfg["report"],
                        run_id=cfg["run_id"], label_prefix=cfg.get("label_prefix", "jsonloom"),
                        on_error=cfg.get("on_error", "fail"),
                        batch_size=int(cfg.get("batch_size", batches.DEFAULT_BATCH_SIZE)))
    for row in report.groupBy("verdict").count().collect():
        print(f"{row['verdict']}: {row['count']}")
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
