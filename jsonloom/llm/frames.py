"""Small DataFrame helpers shared by the operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jsonloom.session import scratch_path


BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Meanwhile rows go to Python in batches of about 4 MiB.

    Each task holds a batch on both sides, and by default one has up to 10,000
    rows, however long.
    """
    before = spark.conf.get(BATCH_BYTES, None)
    spark.conf.set(BATCH_BYTES, "4m")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(BATCH_BYTES)
        else:
            spark.conf.set(BATCH_BYTES, before)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read back.

    Cuts the lineage, so that work done so far survives lost executors and is
    not repeated by each reader.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_columns(df: DataFrame, make: Callable[[pa.RecordBatch], dict[str, pa.Array]], ddl: str,
                 cut: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
                 drop: tuple[str, ...] = ()) -> DataFrame:
    """Append the columns that ``make`` computes for each slice of rows that ``cut`` gives.

    Input columns named in ``ddl`` are replaced; those in ``drop`` are only read.
    """
    new = T.StructType.fromDDL(ddl)
    names = {f.name.lower() for f in new} | {c.lower() for c in drop}
    kept = [f for f in df.schema if f.name.lower() not in names]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in cut(batches):
            made = make(batch)
            yield pa.RecordBatch.from_arrays(
                [batch.column(f.name) for f in kept] + [made[f.name] for f in new],
                [f.name for f in kept] + [f.name for f in new])

    return df.mapInArrow(run, T.StructType(kept + new.fields))


def keyed(df: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Add ``_row`` and ``_alt``, 96 bits of hash that name a row by its id and text. Never null."""
    return df.withColumns({"_row": F.xxhash64(F.col(id_column), F.col(text_column)),
                           "_alt": F.hash(F.col(text_column), F.col(id_column))})
