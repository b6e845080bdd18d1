"""Remove long byte strings that occur more than once in a corpus.

A byte goes if a string of ``length`` bytes that covers it also starts anywhere
else, in another text or in the same one. Three steps keep this exact without
sorting every suffix of the corpus:

1. Each text is cut into runs of start positions whose ``length``-byte windows
   share the same smallest 32-byte gram. Equal windows have equal grams, so
   only runs whose gram occurs twice can hold a repeat.
2. The text of those runs meets by gram, and its suffixes are mergesorted,
   comparing them by prefix hashes and binary search. Neighbours that agree
   over ``length`` bytes are repeats, and their bytes are compared as well.
3. A gram with more than ``group`` runs is dealt over many tasks. Each sorts its
   share, then sends one digest per distinct window to meet those of the others,
   packed by digest range.

Passages can also be measured in words. Each word is then one symbol, a 32-bit
hash of its bytes, and the same steps run over words instead of bytes.

Null texts count as empty; texts under ``length`` bytes are never cut. Repeated
rows are repeats of each other. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jsonloom.llm.frames import keyed, stored, with_columns
from jsonloom.llm.suffixes import Suffixes
from jsonloom.llm.texthash import BYTE_VALUES, SpanHash, joined, slices, symbol_values, words as words_of

GRAM, WORD_GRAM = 32, 16  # bytes or words
PLACE = np.uint64((1 << 31) - 1)  # low bits that hold a gram's position, so that the first of equal grams is the smallest
SORT_BYTES = 4 << 20
BUCKET_WINDOWS = 2_000_000
WINDOW = np.dtype([("digest", "u8"), ("check", "u8"), ("row", "i8"), ("alt", "i4"), ("start", "i4")])


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of the ``width`` values that start at each position."""
    step = 1
    out = values
    while step * 2 <= width:
        out = np.minimum(out[:-step], out[step:])
        step *= 2
    rest = width - step
    return np.minimum(out[:len(out) - rest], out[rest:]) if rest else out


def symbols(column: pa.Array, words: bool) -> tuple[np.ndarray, np.ndarray]:
    """The bytes or words of all texts in one array, and the offsets between them."""
    data, offsets = joined(column)
    return (data.view(np.uint32), offsets // 4) if words else (data, offsets)


def word_symbols(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text as four bytes of hash per word."""
    for batch in slices(batches, "text"):
        data, offsets = joined(batch.column("text"))
        starts, stops, first = words_of(data, offsets)
        codes = (SpanHash(BYTE_VALUES[data])(starts, stops) >> np.uint64(32)).astype(np.uint32).tobytes()
        yield pa.RecordBatch.from_arrays(
            [batch.column("_row"), batch.column("_alt"), pa.array([codes[4 * a:4 * b] for a, b in zip(first, first[1:])], pa.binary())],
            ["_row", "_alt", "text"])


def window_runs(length: int, gram: int, words: bool):
    """Runs of windows with the same smallest gram: (_row, _alt, gram, start, stop) of each text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            data, offsets = symbols(batch.column("text"), words)
            if len(data) < length:
                continue
            grams = SpanHash(symbol_values(data)).grams(gram)
            places = sliding_minimum(grams & ~PLACE | np.arange(len(grams), dtype=np.uint64), length - gram + 1) & PLACE
            low = grams[places]
            doc = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:len(low)]
            fits = np.arange(length, len(low) + length) <= offsets[1:][doc]
            start = np.flatnonzero(np.r_[True, (low[1:] != low[:-1]) | (doc[1:] != doc[:-1]) | (fits[1:] != fits[:-1])])
            stop = np.r_[start[1:], len(low)]
            start, stop = start[fits[start]], stop[fits[start]]
            twice = places[start] != places[stop - 1]
            doc = doc[start]
            yield pa.RecordBatch.from_arrays(
                [batch.column("_row").take(pa.array(doc)), batch.column("_alt").take(pa.array(doc)),
                 pa.array(low[start].view(np.int64)), pa.array((start - offsets[doc]).astype(np.int32)),
                 pa.array((stop - offsets[doc]).astype(np.int32)), pa.array(1 + twice.astype(np.int32))],
                ["_row", "_alt", "gram", "start", "stop", "places"])
    return run


def run_texts(length: int, group: int, size: int):
    """The symbols of each wanted run, with the share of its gram that sorts it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            rows: dict[str, list] = {k: [] for k in ("gram", "share", "_row", "_alt", "start", "bytes")}
            for i, runs in enumerate(batch.column("runs").to_pylist()):
                text, row = batch.column("text")[i].as_py(), batch.column("_row")[i].as_py()
                for r in runs:
                    shares = -(-r["n"] // group)
                    rows["gram"].append(r["gram"])
                    rows["share"].append((row ^ r["start"]) % shares if shares > 1 else -1)
                    rows["_row"].append(row)
                    rows["_alt"].append(batch.column("_alt")[i].as_py())
                    rows["start"].append(r["start"])
                    rows["bytes"].append(text[r["start"] * size:(r["stop"] + length - 1) * size])
            yield pa.RecordBatch.from_arrays(
                [pa.array(v, t) for v, t in zip(rows.values(), (pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.binary()))],
                list(rows))
    return run


def confirmed(data: np.ndarray, a: np.ndarray, b: np.ndarray, length: int) -> np.ndarray:
    """Which pairs of starts really begin ``length`` equal symbols.

    A pair that follows an equal pair by one symbol needs only its last one compared.
    """
    raw, size = data.tobytes(), data.itemsize
    same = lambda i, j: raw[i * size:(i + length) * size] == raw[j * size:(j + length) * size]
    partner = np.full(len(data) + 1, -2)
    partner[a] = b
    follows = (a > 0) & (partner[a - 1] == b - 1)
    equal = data[a + length - 1] == data[b + length - 1]
    heads = np.flatnonzero(~follows)
    equal[heads] = [same(i, j) for i, j in zip(a[heads].tolist(), b[heads].tolist())]
    if not equal.all():
        equal = np.array([same(i, j) for i, j in zip(a.tolist(), b.tolist())], bool)
    return equal


def repeats_among(rows: list[tuple], length: int, buckets: int, gram_size: int, kind: type) -> Iterator[tuple]:
    """Repeated spans among the runs of whole grams, and digests of windows of shared-out grams."""
    size = np.dtype(kind).itemsize
    texts: dict[tuple, list[int]] = {}
    for i, r in enumerate(rows):
        texts.setdefault((r[0], r[1], r[5]), []).append(i)
    for (_, _, text), same in texts.items():
        if len(same) > 1:
            for i in same:
                yield rows[i][2], rows[i][3], rows[i][4], rows[i][4] + len(text) // size, None
    one = [same[0] for same in texts.values()]
    data = np.frombuffer(b"".join(rows[i][5] for i in one), kind)
    sizes = np.array([len(rows[i][5]) // size for i in one])
    begin = np.cumsum(sizes) - sizes
    count = sizes - length + 1
    run = np.repeat(np.arange(len(one)), count)
    starts = np.arange(len(run)) - np.repeat(np.cumsum(count) - count, count) + begin[run]
    suffixes = Suffixes(data, length)
    gram = np.array([rows[i][0] for i in one]).view(np.uint64)
    grams = suffixes.hash.grams(gram_size)
    hits = np.flatnonzero(grams == np.repeat(gram, sizes)[:len(grams)])
    offset = hits[np.searchsorted(hits, starts)] - starts
    groups: dict[tuple, int] = {}
    group = np.array([groups.setdefault(rows[i][:2], len(groups)) for i in one])[run] * length + offset
    by = np.argsort(group, kind="stable")
    order, group = suffixes.mergesort(starts[by], group[by]), group[by]
    same = np.flatnonzero((group[1:] == group[:-1]) & (suffixes.whole[order[1:]] == suffixes.whole[order[:-1]]))
    a, b = order[same + 1], order[same]
    equal = confirmed(data, a, b, length)
    repeated = np.zeros(len(data) + 1, bool)
    repeated[a[equal]] = repeated[b[equal]] = True
    edges = np.flatnonzero(np.diff(np.r_[False, repeated]))
    for s, e in zip(edges[::2].tolist(), edges[1::2].tolist()):
        k = int(np.searchsorted(begin, s, side="right")) - 1
        r = rows[one[k]]
        yield r[2], r[3], r[4] + s - int(begin[k]), r[4] + e - int(begin[k]) + length - 1, None
    shared = np.array([rows[i][1] >= 0 for i in one])
    if shared.any():
        again = np.zeros(len(data), bool)
        again[a[equal]] = True
        open_ = np.flatnonzero(shared[run] & ~again[starts])
        at, k = starts[open_], run[open_]
        found = np.empty(len(at), WINDOW)
        found["digest"], found["check"] = suffixes.whole[at], SpanHash(symbol_values(~data))(at, at + length)
        for name, column in (("row", 2), ("alt", 3), ("start", 4)):
            found[name] = np.array([rows[i][column] for i in one])[k]
        found["start"] += at - begin[k]
        bucket = (found["digest"] >> np.uint64(32)) % np.uint64(buckets)
        for b in np.unique(bucket).tolist():
            yield None, None, None, None, (b, found[bucket == b].tobytes())


def meet(length: int):
    """Windows of shared-out grams that more than one share has sent."""
    def run(table: pa.Table) -> pa.Table:
        found = np.frombuffer(b"".join(table.column("windows").to_pylist()), WINDOW)
        _, at, n = np.unique(found[["digest", "check"]], return_inverse=True, return_counts=True)
        met = found[n[at] > 1]
        return pa.table({"_row": met["row"], "_alt": met["alt"], "start": met["start"], "stop": met["start"] + np.int32(length)})
    return run


def sort_runs(length: int, buckets: int, gram: int, kind: type):
    """Find repeats among runs that arrive sorted by gram and share."""
    def batch_of(found: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
        rows = [(*r[:4], *(r[4] or (None, None))) for r in found]
        if rows:
            yield pa.RecordBatch.from_arrays(
                [pa.array(v, t) for v, t in zip(zip(*rows), (pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.int32(), pa.binary()))],
                ["_row", "_alt", "start", "stop", "bucket", "windows"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        size = 0
        for batch in batches:
            for r in zip(*(c.to_pylist() for c in batch.columns)):
                if size >= SORT_BYTES and r[:2] != rows[-1][:2]:
                    yield from batch_of(repeats_among(rows, length, buckets, gram, kind))
                    rows, size = [], 0
                rows.append(r)
                size += len(r[5])
        if rows:
            yield from batch_of(repeats_among(rows, length, buckets, gram, kind))
    return run


def cut_out(text_column: str, words: bool):
    """Each text without its repeated spans. Spans of words go with the white space after them."""
    def make(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        kept, removed, spans = [], [], []
        for text, found in zip(batch.column(text_column).to_pylist(), batch.column("_spans").to_pylist()):
            raw = (text or "").encode()
            places = sorted((s["start"], s["stop"]) for s in found or ())
            if words and places:
                begin = np.r_[words_of(np.frombuffer(raw, np.uint8), np.array([0, len(raw)]))[0], len(raw)].tolist()
                places = [(begin[a], begin[b]) for a, b in places]
            left, at, n, stop = [], 0, 0, -1
            for a, b in places:
                if a > stop:
                    n += 1
                    left.append(raw[at:a])
                stop = at = max(stop, b)
            left.append(raw[at:])
            kept.append(b"".join(left))
            removed.append(len(raw) - len(kept[-1]))
            spans.append(n)
        whole = [b.decode("utf-8", "ignore") for b in kept]
        return {"kept": pa.array(kept, pa.binary()), "kept_text": pa.array(whole, pa.string()), "n_removed": pa.array(removed, pa.int64()),
                "n_spans": pa.array(spans, pa.int64())}
    return make


def remove_repeats(df: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   length: int = 400, group: int = 1024, words: int | None = None) -> DataFrame:
    """``df`` with ``kept``, ``kept_text``, ``n_removed`` and ``n_spans``.

    ``kept`` holds the bytes left; a cut may run through a character, whose
    remains are not in ``kept_text``.

    With ``words``, strings of at least so many whole words are cut instead of
    those of ``length`` bytes, each with the space after it.

    Input columns with these names are replaced. ``length`` must be at least 32,
    and ``words`` at least 16.
    """
    gram, kind = (WORD_GRAM, np.uint32) if words else (GRAM, np.uint8)
    length = words or length
    rows = keyed(df, id_column, text_column)
    texts = rows.select("_row", "_alt", F.col(text_column).cast("binary").alias("text"))
    if words:
        texts = texts.mapInArrow(word_symbols, "_row long, _alt int, text binary")
    runs = stored(texts.mapInArrow(window_runs(length, gram, bool(words)), "_row long, _alt int, gram long, start int, stop int, places int"), "window-runs")
    often = stored(runs.groupBy("gram").agg(F.sum("places").alias("n")).where("n > 1"), "repeated-grams")
    shared = often.where(F.col("n") > group).agg(F.sum("n")).first()[0] or 0
    buckets = 1 + shared * length // BUCKET_WINDOWS
    wanted = (runs.join(often, "gram").groupBy("_row", "_alt")
              .agg(F.collect_set(F.struct("gram", "n", "start", "stop")).alias("runs")))
    found = stored(
        texts.join(wanted, ["_row", "_alt"])
        .mapInArrow(run_texts(length, group, np.dtype(kind).itemsize), "gram long, share long, _row long, _alt int, start int, bytes binary")
        .repartition("gram", "share").sortWithinPartitions("gram", "share")
        .mapInArrow(sort_runs(length, buckets, gram, kind), "_row long, _alt int, start int, stop int, bucket int, windows binary"), "repeats")
    met = found.where("bucket is not null").groupBy("bucket").applyInArrow(meet(length), "_row long, _alt int, start int, stop int")
    spans = (found.where("bucket is null").select("_row", "_alt", "start", "stop").union(met)
             .groupBy("_row", "_alt").agg(F.collect_list(F.struct("start", "stop")).alias("_spans")))
    return with_columns(
        rows.join(spans, ["_row", "_alt"], "left"), cut_out(text_column, bool(words)),
        "kept binary, kept_text string, n_removed long, n_spans long", lambda batches: slices(batches, text_column),
        drop=("_row", "_alt", "_spans"))


def documents_without_repeats(spark, sf_dir: str) -> DataFrame:
    """Every document's size, and a digest of what is left of it without passages that occur elsewhere."""
    found = remove_repeats(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text"))
    return found.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                        "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
