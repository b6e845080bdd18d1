"""Group documents whose word shingles overlap, through a multi-index of MinHash signatures.

A signature holds 40 minima of 16 bits. Two documents with a similarity of 0.8
differ in 8 of them on average; the index finds every pair that differs in at
most 19 (of pairs at exactly 0.8, about 2 in 100,000 differ in more). By the
pigeonhole principle such a pair has at most one error in at least one of ten
chunks of four minima. Each chunk is therefore filed under the four keys that
leave out one of its minima, and the pair meets under one of them.

Documents with equal sets form one class, compared once. Pairs within a key are
not listed: first each class is compared with the smallest class of its keys.
Then each key names just enough pairs to join its groups, fewer than it has
classes. Only where one of these turns out not to be similar do groups stay
apart, and there all remaining pairs that the index allows are compared. A pair
that meets under several keys counts under the first of them alone. A parity
sketch rules pairs out before that: equal shingles cancel in it, so it never
shows more differences than two sets have. Every link is confirmed on the full
sets.

Null, empty and blank texts have no shingles and are linked with nothing. A
text shorter than a shingle counts as one shingle. Null ids are left out, since
no group can be named by them. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jsonloom.llm.components import components
from jsonloom.llm.frames import stored
from jsonloom.llm.texthash import BYTE_VALUES, SpanHash, joined, lowered, mix, slices, words

MINIMA, DISTANCE, CHUNK = 40, 19, 4
FACTORS = (mix(np.arange(1, MINIMA + 1, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
BLOCK = 2048
JOINING_ROUNDS = 1
PARITY_BITS = 2048
SLOT = np.uint64(63)


def parities(flat: np.ndarray, sizes: np.ndarray) -> list[bytes]:
    """For each set, whether an odd number of its shingles falls on each bit."""
    out, ends = [], np.cumsum(sizes)
    for at in range(0, len(sizes), 256):
        part = sizes[at:at + 256]
        bits = (flat[ends[at] - sizes[at]:ends[at + len(part) - 1]] % np.uint64(PARITY_BITS)).astype(np.int64)
        odd = np.bincount(np.repeat(np.arange(len(part)), part) * PARITY_BITS + bits, minlength=len(part) * PARITY_BITS) & 1
        out += [row.tobytes() for row in np.packbits(odd.astype(np.uint8).reshape(len(part), PARITY_BITS), axis=1)]
    return out


def shingle_sets(column: pa.Array, size: int) -> list[np.ndarray]:
    """The sorted, distinct hashes of each text's runs of ``size`` words."""
    data, offsets = joined(column)
    starts, stops, first = words(data, offsets)
    each = SpanHash(SpanHash(BYTE_VALUES[lowered(data)])(starts, stops))
    grams = each.grams(size)
    out = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        out.append(np.unique(grams[a:b - size + 1]) if b - a >= size else each(np.array([a]), np.array([b])) if b > a
                   else np.zeros(0, np.uint64))
    return out


def signatures(size: int):
    """Set size, two fingerprints of the set and the signature of each document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            sets = shingle_sets(batch.column("text"), size)
            sizes = np.array([len(s) for s in sets])
            full = np.flatnonzero(sizes)
            minima = np.zeros((len(sets), MINIMA), np.uint16)
            marks = np.zeros((2, len(sets)), np.uint64)
            parity = [b""] * len(sets)
            if len(full):
                flat = np.concatenate([sets[i] for i in full])
                at = np.r_[0, np.cumsum(sizes[full])[:-1]]
                marks[0, full] = np.add.reduceat(mix(flat), at)
                marks[1, full] = np.add.reduceat(mix(flat ^ BYTE_VALUES[0]), at)
                for i, sketch in zip(full.tolist(), parities(flat, sizes[full])):
                    parity[i] = sketch
                short = (flat >> np.uint64(32)).astype(np.uint32)
                for k, factor in enumerate(FACTORS):
                    minima[full, k] = np.minimum.reduceat(short * factor, at).astype(np.uint16)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(sizes.astype(np.int64)), pa.array(marks[0].view(np.int64)),
                 pa.array(marks[1].view(np.int64)), pa.array([m.tobytes() for m in minima], pa.binary()),
                 pa.array(parity, pa.binary())], ["id", "n", "mark", "mark2", "signature", "parity"])
    return run


def index_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """File each class under its chunks, every one with each of its minima left out in turn.

    The last six bits of a key tell which chunk and which minimum that is.
    """
    for batch in batches:
        minima = np.frombuffer(b"".join(batch.column("signature").to_pylist()), np.uint16).reshape(-1, MINIMA)
        for chunk in range(MINIMA // CHUNK):
            for out in range(CHUNK):
                key = np.full(len(minima), chunk * CHUNK + out, np.uint64)
                for k in range(CHUNK):
                    if k != out:
                        key = key << np.uint64(16) ^ minima[:, chunk * CHUNK + k] ^ key >> np.uint64(48)
                key = mix(key) & ~SLOT | np.uint64(chunk * CHUNK + out)
                yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), batch.column("id")], ["key", "id"])


def first_slots(same: np.ndarray) -> np.ndarray:
    """The first key that each pair shares, from which of its minima are equal."""
    same = same.reshape(-1, MINIMA // CHUNK, CHUNK)
    chunk = np.argmax(same.sum(axis=2) >= CHUNK - 1, axis=1)
    return chunk * CHUNK + np.argmin(same[np.arange(len(same)), chunk], axis=1)


def pairs_apart(joining: bool, percent: int):
    """Pairs of classes under one key that can be similar enough but whose groups differ.

    ``joining`` gives only pairs that join groups which no earlier pair of the
    key has joined, the nearest first. Rows arrive sorted by key and block.
    """
    def close(rows: list[tuple]) -> list[tuple]:
        *columns, minima, parity = zip(*rows)
        key, low, high, block, ids, sizes, groups = map(np.array, columns)
        slot = int(key[0]) & int(SLOT)
        minima = np.frombuffer(b"".join(minima), np.uint16).reshape(-1, MINIMA)
        parity = np.frombuffer(b"".join(parity), np.uint64).reshape(len(ids), -1)
        out = []
        for i in np.flatnonzero((low == high) | (block == high)):
            j = np.flatnonzero((groups != groups[i]) & (ids < ids[i] if low[0] == high[0] else block != block[i])
                               & (100 * np.minimum(sizes, sizes[i]) >= percent * np.maximum(sizes, sizes[i])))
            differ = np.bitwise_count(parity[j] ^ parity[i]).sum(axis=1, dtype=np.int64)
            j = j[(100 + percent) * differ <= (100 - percent) * (sizes[j] + sizes[i])]
            same = minima[j] == minima[i]
            apart = MINIMA - same.sum(axis=1)
            wanted = (apart <= DISTANCE) & (first_slots(same) == slot)
            j = j[wanted][np.argsort(apart[wanted], kind="stable")]
            while len(j):
                out += [(int(ids[i]), int(k)) for k in ids[j[:1] if joining else j]]
                if not joining:
                    break
                groups[groups == groups[j[0]]] = groups[i]
                j = j[groups[j] != groups[i]]
        return out

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []

        def flush() -> Iterator[pa.RecordBatch]:
            found = close(rows) if len({r[6] for r in rows}) > 1 else []
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*found)], ["a", "b"])

        for batch in batches:
            for r in zip(*(c.to_pylist() for c in batch.columns)):
                if rows and r[:3] != rows[0][:3]:
                    yield from flush()
                    rows.clear()
                rows.append(r)
        yield from flush()
    return run


def confirm(size: int, percent: int):
    """Compare each text with the leader that precedes it, on their full sets."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        leader, own = None, np.zeros(0, np.uint64)
        for batch in slices(batches, "text"):
            a, b = [], []
            for group, member, shingles in zip(batch.column("b").to_pylist(), batch.column("id").to_pylist(),
                                               shingle_sets(batch.column("text"), size)):
                if member == group:
                    leader, own = group, shingles
                    continue
                assert leader == group
                both = len(np.intersect1d(own, shingles, assume_unique=True))
                if 100 * both >= percent * (len(own) + len(shingles) - both):
                    a.append(member)
                    b.append(group)
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])
    return run


def confirmed(texts: DataFrame, pairs: DataFrame, size: int, percent: int) -> DataFrame:
    """The ``pairs`` (``a``, ``b``) that are similar enough.

    The texts of all ``a`` of one ``b`` follow the text of ``b``. A ``b`` with
    many partners is dealt over shares, each with its own copy of that text.
    """
    many = pairs.groupBy("b").agg(F.ceil(F.count("*") / BLOCK).alias("shares"))
    shared = pairs.join(many, "b").withColumn("share", F.pmod(F.xxhash64("a"), "shares"))
    wanted = shared.select("b", "share", F.col("a").alias("id")).union(
        shared.select("b", "share", F.col("b").alias("id")).distinct())
    return (texts.join(wanted, "id").select("b", "share", "id", "text", (F.col("id") != F.col("b")).alias("follows"))
            .repartition("b", "share").sortWithinPartitions("b", "share", "follows")
            .mapInArrow(confirm(size, percent), "a long, b long"))


def near_duplicates(df: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    shingle: int = 5, percent: int = 80) -> DataFrame:
    """``(id, n_shingles, component_id, kept)`` for each row with an id.

    ``component_id`` is the smallest id that links of at least ``percent``
    per cent similarity reach; ``kept`` marks the row that has it.
    """
    texts = df.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")).where("id is not null")
    signed = stored(texts.mapInArrow(signatures(shingle), "id long, n long, mark long, mark2 long, signature binary, parity binary"), "signatures")
    classes = stored(signed.where("n > 0").groupBy("n", "mark", "mark2")
                     .agg(F.min("id").alias("id"), F.first("signature").alias("signature"),
                          F.first("parity").alias("parity")), "classes")
    keys = classes.select("id", "signature").mapInArrow(index_keys, "key long, id long")
    met = stored(keys.groupBy("key").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1")
                 .join(keys, "key").select("key", "first", "id", "n"), "met")
    candidates = texts.join(met.select("id").distinct(), "id").groupBy("id").agg(F.first("text").alias("text"))
    candidates = stored(candidates, "candidates")
    first = met.where("id <> first").groupBy("id").agg(F.min("first").alias("b")).select(F.col("id").alias("a"), "b")
    links = stored(confirmed(candidates, first, shingle, percent), "links")
    for turn in range(JOINING_ROUNDS + 1):
        groups = stored(components(links), "groups")
        sides = (met.join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))
                 .join(classes.select("id", F.col("n").alias("size"), "signature", "parity"), "id"))
        mixed = sides.groupBy("key").agg((F.min("component") != F.max("component")).alias("mixed")).where("mixed")
        blocks = F.ceil(F.col("n") / BLOCK).cast("int")
        dealt = (sides.join(mixed, "key").withColumn("block", F.pmod(F.hash("id"), blocks))
                 .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
                 .select("key", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                         "block", "id", "size", "component", "signature", "parity"))
        pairs = (dealt.repartition("key", "low", "high").sortWithinPartitions("key", "low", "high")
                 .mapInArrow(pairs_apart(turn < JOINING_ROUNDS, percent), "a long, b long"))
        pairs = stored(pairs, "pairs")
        more = stored(confirmed(candidates, pairs, shingle, percent), "links")
        links = links.union(more)
    groups = components(links)
    named = classes.join(groups, "id", "left").select("n", "mark", "mark2", F.coalesce("component", "id").alias("component"))
    return (signed.join(named, ["n", "mark", "mark2"], "left")
            .select("id", F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component_id"))
            .withColumn("kept", F.col("id") == F.col("component_id")))


def document_groups(spark, sf_dir: str) -> DataFrame:
    """Groups of near-duplicate documents by their shingles of four words, with the one document of each to keep."""
    found = near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text"), shingle=4)
    return found.withColumnRenamed("id", "doc_id")
