"""Encode texts to SentencePiece ids and back with a streaming Viterbi search.

The ids are those of the segmentation with the highest sum of piece scores, as
stored in the model file; ties go to the longer last piece. A character that no
piece covers becomes its UTF-8 bytes. The search keeps back pointers only since
the last boundary that all surviving paths share, and commits the ids before it.
No piece spans the start of a word, so paths always meet there; the distinct
words of many texts are therefore searched together, and remembered by hash.

Null texts give nulls; the empty text gives no ids. Decoding gives the text
back exactly, except that U+2581, the model's mark for a space, becomes a space.
Columns ``ids`` and ``decoded`` of the input are replaced.
"""

from __future__ import annotations

import os
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from jsonloom.llm.frames import with_columns
from jsonloom.llm.texthash import BYTE_VALUES, SpanHash, mix, slices

SPACE = "▁"
SHORT = 24
REMEMBERED = 100_000
SLICE = 1 << 19  # bytes of text that are searched together
FILTER = 1 << 21
FILTER_SHIFT = np.uint64(64 - 21)
UNKNOWN_PENALTY = 10.0


class Spelling:
    """The bytes that each id of a model stands for, which is all that decoding needs."""

    def __init__(self, spelled: list[bytes]):
        self.sizes = np.array([len(b) for b in spelled])
        self.letters = np.frombuffer(b"".join(spelled), np.uint8)
        self.first = np.cumsum(self.sizes) - self.sizes

    def decode(self, ids: np.ndarray, sizes: np.ndarray) -> list[str]:
        """The texts of the ids that ``Pieces.encode`` gives."""
        lengths = self.sizes[ids]
        raw = ragged(self.letters, self.first[ids], lengths).tobytes()
        ends = np.r_[0, np.cumsum(lengths)][np.r_[0, np.cumsum(sizes)]].tolist()
        return [raw[a:b].decode("utf-8", "replace")[1:] for a, b in zip(ends, ends[1:])]


class Pieces:
    """The pieces of a model, ready for searching; small enough to send to every task."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor
        sp = SentencePieceProcessor(model_proto=model)
        size = sp.get_piece_size()
        usable = [i for i in range(size) if not (sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i) or sp.is_unused(i))]
        self.found = {sp.id_to_piece(i): (sp.get_score(i), i) for i in usable}
        self.bytes = {int(sp.id_to_piece(i)[1:-1], 16): i for i in range(size) if sp.is_byte(i)}
        self.unknown = sp.unk_id()
        self.floor = min(s for s, _ in self.found.values()) - UNKNOWN_PENALTY
        self.longest = max(map(len, self.found))
        self.beginnings = {p[:n] for p in self.found for n in range(1, len(p) + 1)}
        spelled = [b""] * size
        for b, i in self.bytes.items():
            spelled[i] = bytes([b])
        for p, (_, i) in self.found.items():
            spelled[i] = p.replace(SPACE, " ").encode()
        self.apart = not any(SPACE in p.lstrip(SPACE) or "\n" in p for p in self.found)
        self.spelling = Spelling(spelled)
        pieces = list(self.found)
        spans, starts, stops = spelled_out(pieces)
        names = (spans.prefix[stops] - spans.prefix[starts]) * spans.inverse[starts]
        order = np.argsort(names)
        self.names, self.ranked = names[order], np.array([self.found[p] for p in pieces])[order]
        self.seen: dict[int, tuple[int, ...]] = {}
        self.maybe = np.zeros(FILTER, bool)
        self.maybe[names >> FILTER_SHIFT] = True

    def spell(self, char: str) -> tuple[int, ...]:
        return tuple(self.bytes[b] for b in char.encode()) if self.bytes else (self.unknown,)

    def search(self, text: str) -> tuple[int, ...]:
        """Ids of the best segmentation of ``text``."""
        ids: list[int] = []
        base, score, back = 0, {0: 0.0}, {}
        found, beginnings = self.found, self.beginnings
        for i in range(len(text)):
            if i not in score:
                continue
            here, known = score.pop(i), False
            for j in range(i + 1, min(len(text), i + self.longest) + 1):
                piece = text[i:j]
                if piece not in beginnings:
                    break
                if piece in found:
                    known = known or j == i + 1
                    total = here + found[piece][0]
                    if total > score.get(j, -np.inf):
                        score[j], back[j] = total, (i, (found[piece][1],))
            if not known and here + self.floor > score.get(i + 1, -np.inf):
                score[i + 1], back[i + 1] = here + self.floor, (i, self.spell(text[i]))
            if len(back) > 4 * self.longest or i == len(text) - 1:
                ends = set(score)
                while len(ends) > 1:
                    last = max(ends)
                    ends.remove(last)
                    ends.add(back[last][0])
                shared = ends.pop()
                if shared > base:
                    path, at = [], shared
                    while at > base:
                        at, piece_ids = back[at]
                        path.append(piece_ids)
                    for piece_ids in reversed(path):
                        ids += piece_ids
                    base, back = shared, {k: v for k, v in back.items() if k > shared}
        return tuple(ids)

    def search_words(self, words: list[str]) -> list[tuple[int, ...]]:
        """The same search for many words, one position of all short ones at a time."""
        found: list = [None] * len(words)
        short = sorted((i for i, w in enumerate(words) if len(w) <= SHORT), key=lambda i: -len(words[i]))
        spans, starts, stops = spelled_out([words[i] for i in short])
        sizes = stops - starts
        longer = np.searchsorted(-sizes, -np.arange(SHORT + 2), side="right").tolist()
        score = np.full((len(short), SHORT + 1), -np.inf)
        score[:, 0] = 0
        back, piece = np.zeros(score.shape, np.int8), np.full(score.shape, -1, np.int32)
        for i in range(int(sizes.max(initial=0))):
            at_i = starts[:longer[i + 1]] + i
            before, scale = spans.prefix[at_i], spans.inverse[at_i]
            for n in range(1, min(self.longest, int(sizes[0]) - i) + 1):
                long = longer[i + n]
                name = (spans.prefix[at_i[:long] + n] - before[:long]) * scale[:long]
                row = np.flatnonzero(self.maybe[name >> FILTER_SHIFT])
                at = np.minimum(np.searchsorted(self.names, name[row]), len(self.names) - 1)
                hit = self.names[at] == name[row]
                row, at = row[hit], at[hit]
                total = score[row, i] + self.ranked[at, 0]
                better = total > score[row, i + n]
                row, at = row[better], at[better]
                score[row, i + n], back[row, i + n], piece[row, i + n] = total[better], i, self.ranked[at, 1]
        ends, rows = sizes.copy(), np.arange(len(short))
        known, path = score[rows, sizes] > -np.inf, []
        while ends.any():
            path.append(np.where(ends > 0, piece[rows, ends], -1))
            ends = np.where(ends > 0, back[rows, ends], 0)
        steps = np.array(path[::-1]).T.tolist() if path else []
        for i, ids, sure in zip(short, steps, known.tolist()):
            if sure:
                found[i] = tuple(x for x in ids if x >= 0)
        return [self.search(w) if f is None else f for w, f in zip(words, found)]

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, and the number of ids of each.

        Where no piece spans the start of a word or a line break, equal words
        are searched once.
        """
        raw = [b" " + t.encode() if t else b"" for t in texts]
        data = np.frombuffer(b"".join(raw), np.uint8)
        if not len(data):
            return np.zeros(0, np.int32), np.zeros(len(texts), np.int64)
        ends = np.cumsum([len(t) for t in raw])
        start = np.zeros(len(data) + 1, bool)
        start[np.r_[0, ends]] = True
        if self.apart:
            space, line = data == 32, data == 10
            start[:-1] |= line
            start[1:-1] |= line[:-1] | (space[1:] & ~space[:-1])
        cuts = np.flatnonzero(start)
        names, at, word = np.unique(SpanHash(BYTE_VALUES[data])(cuts[:-1], cuts[1:]), return_index=True, return_inverse=True)
        if len(self.seen) > REMEMBERED:
            self.seen.clear()
        found = list(map(self.seen.get, names.tolist()))
        new = [i for i, ids in enumerate(found) if ids is None]
        spans = zip(cuts[at[new]].tolist(), cuts[at[new] + 1].tolist())
        for i, ids in zip(new, self.search_words([data[a:b].tobytes().decode().replace(" ", SPACE) for a, b in spans])):
            found[i] = ids
            if len(ids) <= SHORT:
                self.seen[int(names[i])] = ids
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        flat = np.fromiter(chain.from_iterable(found), np.int32, int(sizes.sum()))
        total = np.r_[0, np.cumsum(sizes[word])]
        return ragged(flat, (np.cumsum(sizes) - sizes)[word], sizes[word]), np.diff(total[np.searchsorted(cuts, np.r_[0, ends])])


def spelled_out(words: list[str]) -> tuple[SpanHash, np.ndarray, np.ndarray]:
    """Hashes over the characters of all words, and where each word starts and stops."""
    letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.uint64)
    stops = np.cumsum([len(w) for w in words], dtype=np.int64)
    return SpanHash(mix(letters + np.uint64(1))), stops - np.array([len(w) for w in words], np.int64), stops


def ragged(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The runs of ``values`` that begin at ``starts``, one after another."""
    ends = np.cumsum(sizes)
    return values[np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)]


def read_model(path: str | None = None) -> Pieces:
    """Read a model file on Spark's driver; by default the 32,000-piece one in ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return Pieces(file.read())


def encode(df: DataFrame, pieces: Pieces, text_column: str = "text") -> DataFrame:
    """``df`` with the ``ids`` of each text."""
    def make(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        texts = batch.column(text_column)
        ids, sizes = pieces.encode(texts.to_pylist())
        missing = np.r_[texts.is_null().to_numpy(zero_copy_only=False), False]
        return {"ids": pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(sizes)].astype(np.int32), mask=missing), pa.array(ids))}
    return with_columns(df, make, "ids array<int>", lambda batches: slices(batches, text_column, SLICE))


def decode(df: DataFrame, pieces: Pieces, ids_column: str = "ids") -> DataFrame:
    """``df`` with the ``decoded`` text of each list of ids."""
    spelling = pieces.spelling

    def make(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        column = batch.column(ids_column)
        sizes = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False)
        texts = spelling.decode(column.flatten().to_numpy(zero_copy_only=False), sizes)
        return {"decoded": pa.array(texts, pa.string(), mask=column.is_null().to_numpy(zero_copy_only=False))}
    return with_columns(df, make, "decoded string",
                        lambda batches: (b.slice(i, 256) for b in batches for i in range(0, b.num_rows, 256)))


def document_ids(spark, sf_dir: str) -> DataFrame:
    """Every document's SentencePiece ids, and the text that they decode to."""
    pieces = read_model()
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return decode(encode(documents, pieces), pieces).select("doc_id", "ids", "decoded")
