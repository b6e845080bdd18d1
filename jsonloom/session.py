"""Session helpers: shared scratch space, settings files and secrets.

Jobs that must cut lineage or keep state write under the shared folder the
cluster names in ``spark.checkpoint.dir``; nothing is written to a
machine-local temporary folder.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; raises if unset."""
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not root:
        raise RuntimeError(f"{CHECKPOINT_DIR_KEY} is not set; jobs need a shared folder "
                           "for checkpoints and staged tables")
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/jsonloom/{name}-{uuid.uuid4().hex[:12]}"


class Secret(str):
    """A string that never shows its value in ``repr``/``str`` or logs."""

    def __repr__(self) -> str:
        return "Secret('***')"

    def __str__(self) -> str:
        return "***"

    def reveal(self) -> str:
        return str.__str__(self)


SECRET_KEYS = ("password", "passwd", "secret", "token")


def read_settings(path: str) -> dict[str, str]:
    """Read a ``key=value`` settings file (``#`` and ``!`` start comments).

    Values of keys that look like secrets are wrapped in :class:`Secret`.
    """
    out: dict[str, str] = {}
    with open(path, encoding="utf-8") as fh:
        for raw in fh:
            line = raw.strip()
            if not line or line[0] in "#!":
                continue
            sep = min((i for i in (line.find("="), line.find(":")) if i >= 0), default=-1)
            if sep < 0:
                continue
            key, value = line[:sep].strip(), line[sep + 1:].strip()
            out[key] = Secret(value) if any(s in key.lower() for s in SECRET_KEYS) else value
    return out


# Settings the jobs rely on at scale: adaptive execution re-plans joins
# (broadcasting the small per-split and per-partition tables it can prove
# small), splits skewed join partitions and merges small shuffle partitions.
LARGE_INPUT_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
}


def apply_defaults(spark: SparkSession, defaults: Mapping[str, str] = LARGE_INPUT_DEFAULTS) -> dict[str, str]:
    """Set each default that the session does not already set; returns what was set."""
    launched_with = dict(spark.sparkContext.getConf().getAll())
    applied = {}
    for key, value in defaults.items():
        if key not in launched_with:
            spark.conf.set(key, value)
            applied[key] = value
    return applied


def _file_system(spark: SparkSession, path: str):
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on any file system Spark can read."""
    fs, hpath = _file_system(spark, path)
    return fs.exists(hpath)


def qualified_path(spark: SparkSession, path: str) -> str:
    """``path`` with the scheme and host it has for this session."""
    fs, hpath = _file_system(spark, path)
    return fs.makeQualified(hpath).toString()


def publish(spark: SparkSession, staged: str, final: str) -> None:
    """Give a finished folder its final name in one step; raises if that fails."""
    fs, source = _file_system(spark, staged)
    if not fs.rename(source, _file_system(spark, final)[1]):
        raise RuntimeError(f"{staged} could not be renamed to {final}")
