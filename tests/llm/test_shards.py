from pyspark.sql import functions as F

from jsonloom.llm.shards import assign_shards, write_shards


def test_only_oversized_buckets_split(spark):
    rows = [(i, "x" * (i % 90), "s") for i in range(600)] + [(7, "same text " * 9, "s")] * 300 + [(-1, "y" * 5000, "s"), (None, None, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, shard string")
    got = assign_shards(df, max_bytes=900).collect()
    assert len(got) == len(rows)
    sizes, count = {}, {}
    for r in got:
        sizes[r.shard] = sizes.get(r.shard, 0) + r.n_bytes
        count[r.shard] = count.get(r.shard, 0) + 1
    assert all(r.shard_bytes == sizes[r.shard] for r in got)
    assert all(s <= 900 or count[k] == 1 for k, s in sizes.items())
    for a in sizes:
        assert not any(b != a and b.startswith(a) for b in sizes)
        parent = sum(s for k, s in sizes.items() if k.startswith(a[:-1]))
        assert not a or parent > 900
    assert assign_shards(df.limit(0)).count() == 0
    assert {r.shard for r in assign_shards(df).collect()} == {""}


def test_written_shards_keep_null_and_repeated_ids(spark, workdir):
    rows = [(1, "a b"), (1, "a b"), (1, "c"), (None, "d"), (None, None)]
    write_shards(spark.createDataFrame(rows, "doc_id long, text string"), f"{workdir}/odd-shards", max_bytes=4)
    back = spark.read.parquet(f"{workdir}/odd-shards").select("doc_id", "text").collect()
    assert sorted(map(str, map(tuple, back))) == sorted(map(str, rows))


def test_written_shards_hold_every_row(spark, workdir):
    df = spark.range(500).select(F.col("id").alias("doc_id"), F.expr("repeat('z', int(id))").alias("text"))
    write_shards(df, f"{workdir}/shards", max_bytes=20000)
    back = spark.read.parquet(f"{workdir}/shards")
    assert back.count() == 500 and back.groupBy("shard").agg(F.sum(F.length("text")).alias("n")).where("n > 20000").isEmpty()


def test_shards_follow_content(spark):
    shard_of = lambda df: {r.doc_id: r.shard for r in assign_shards(df, max_bytes=2000).collect()}
    rows = spark.range(1000).select(F.col("id").alias("doc_id"), F.expr("repeat('z', int(id % 97))").alias("text"))
    before = shard_of(rows.repartition(7))
    assert before == shard_of(rows.coalesce(1))
    more = rows.union(spark.range(2000, 2100).select("id", F.lit("new " * 9)))
    after = shard_of(more)
    moved = {i for i, s in before.items() if after[i] != s}
    assert all(after[i].startswith(before[i]) for i in moved) and len(moved) < 500
