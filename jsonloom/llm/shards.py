"""Deal rows into shards of bounded size by extendible hashing.

The directory is indexed by the first bits of a row's hash. A bucket whose rows
exceed ``max_bytes`` splits on one more bit, and only such a bucket does, so
shards far from a dense region stay whole when the data grow. The bytes of each
hash prefix are summed before anything is joined, so a very common key costs one
row per task.

The first bits come from the row's content alone, so the order and partitioning
of the input don't matter, and new rows move old ones only where a bucket splits.
Equal rows differ in the bits after these, taken from their position in the
input, so that copies can part, too; being equal, it doesn't matter which goes
where. A row larger than ``max_bytes`` gets a shard of its own. Null texts weigh
nothing. An empty table gives no shards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jsonloom.llm.frames import stored

STEP = 10
CONTENT_BITS, COPY_BITS = 50, 30
BITS = CONTENT_BITS + COPY_BITS


def first_bits(value: F.Column, n: int) -> F.Column:
    """The first ``n`` bits of a 64-bit hash as text."""
    return F.lpad(F.conv(F.shiftrightunsigned(value, 64 - n).cast("string"), 10, 2), n, "0")


def assign_shards(df: DataFrame, id_column: str = "doc_id", size_column: str | None = None,
                  text_column: str = "text", max_bytes: int = 256 << 20, hashed: list[str] | None = None) -> DataFrame:
    """``(id_column, n_bytes, shard, shard_bytes)`` for each row; ``shard`` is the bucket's hash prefix as bits.

    The content of a row is what its columns ``hashed`` hold, by default all of them."""
    size = F.col(size_column) if size_column else F.octet_length(text_column)
    rows = stored(df.select(
        F.col(id_column), F.coalesce(size, F.lit(0)).cast("long").alias("n_bytes"),
        F.concat(first_bits(F.xxhash64(*sorted(hashed or df.columns)), CONTENT_BITS),
                 first_bits(F.xxhash64(F.monotonically_increasing_id()), COPY_BITS)).alias("_bits")), "shard-rows")
    full, buckets, depth = rows, None, 0
    while True:
        cells = full.groupBy(F.substring("_bits", 1, depth + STEP).alias("cell")).agg(
            F.sum("n_bytes").alias("bytes"), F.count("*").alias("rows"))
        prefixes = (cells.withColumn("depth", F.explode(F.sequence(F.lit(depth), F.lit(depth + STEP))))
                    .groupBy(F.expr("substring(cell, 1, depth)").alias("shard"))
                    .agg(F.sum("bytes").alias("shard_bytes"), F.sum("rows").alias("rows")))
        fits = stored(prefixes.withColumn("fits", (F.col("shard_bytes") <= max_bytes) | (F.col("rows") == 1)
                                          | (F.length("shard") == BITS)), "directory")
        parents = fits.where("not fits").select(F.col("shard").alias("parent"))
        leaves = fits.where("fits").join(parents, F.expr("substring(shard, 1, length(shard) - 1) = parent"), "left_semi")
        leaves = leaves.union(fits.where(f"fits and length(shard) = {depth}")).select("shard", "shard_bytes").distinct()
        buckets = leaves if buckets is None else buckets.union(leaves)
        depth += STEP
        dense = fits.where(f"not fits and length(shard) = {depth}").select("shard")
        if dense.isEmpty():
            break
        full = rows.join(dense, F.substring("_bits", 1, depth) == F.col("shard"), "left_semi")
    depths = [r[0] for r in buckets.select(F.length("shard")).distinct().collect()]
    if not depths:
        return rows.select(id_column, "n_bytes", F.lit("").alias("shard"), F.lit(0).cast("long").alias("shard_bytes"))
    prefix = F.explode(F.array(*[F.substring("_bits", 1, d) for d in sorted(depths)]))
    return rows.withColumn("shard", prefix).join(buckets, "shard").select(id_column, "n_bytes", "shard", "shard_bytes")


def write_shards(df: DataFrame, path: str, **options) -> None:
    """Write ``df`` as Parquet, one folder per shard. ``path`` must not exist.

    Rows are told apart by number, so null and repeated ids are kept as they
    are. A column named ``shard`` is replaced. ``options`` are those of
    :func:`assign_shards` but for the id column.
    """
    rows = stored(df.drop("shard").withColumn("_row", F.monotonically_increasing_id()), "shard-input")
    shards = assign_shards(rows, "_row", hashed=df.drop("shard").columns, **options).select("_row", "shard")
    rows.join(shards, "_row").drop("_row").repartition("shard").write.partitionBy("shard").parquet(path)


def document_shards(spark, sf_dir: str) -> DataFrame:
    """The shard of every document, at most 16 MiB of text each."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return assign_shards(documents, max_bytes=16 << 20)
