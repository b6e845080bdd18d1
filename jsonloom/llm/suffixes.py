"""Order suffixes of a sequence of bytes or words by comparing hashes of their prefixes."""

from __future__ import annotations

import numpy as np

from jsonloom.llm.texthash import SpanHash, symbol_values


class Suffixes:
    """Suffixes of ``data``, compared over their first ``length`` symbols."""

    def __init__(self, data: np.ndarray, length: int):
        self.data, self.length = data, length
        self.hash = SpanHash(symbol_values(data))
        self.whole = self.hash.grams(length)

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Length of the common prefix, at most ``length``: a binary search over prefix hashes."""
        found = np.zeros(len(a), np.int64)
        prefix, power = self.hash.prefix, self.hash.power
        at_a, at_b, up_a, up_b = prefix[a], prefix[b], power[a], power[b]
        step = 1 << (self.length.bit_length() - 1)
        while step:
            to = np.minimum(found + step, self.length)
            same = (prefix[a + to] - at_a) * up_b == (prefix[b + to] - at_b) * up_a
            found = np.where(same, to, found)
            step >>= 1
        return found

    def before(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether suffix ``a`` sorts strictly before suffix ``b``."""
        out = np.zeros(len(a), bool)
        differ = np.flatnonzero(self.whole[a] != self.whole[b])
        a, b = a[differ], b[differ]
        at = np.minimum(self.common(a, b), self.length - 1)
        out[differ] = self.data[a + at] < self.data[b + at]
        return out

    def mergesort(self, starts: np.ndarray, group: np.ndarray) -> np.ndarray:
        """``starts`` sorted within each run of equal ``group`` values, all merges of a round together."""
        first = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
        end = np.r_[first[1:], len(group)]
        order, width = starts.copy(), 1
        while width < (end - first).max(initial=0):
            large = end - first > width
            first, end = first[large], end[large]
            pairs = -(-(end - first - width) // (2 * width))
            left = spread(first, pairs, 2 * width)
            self.merge(order, width, left, np.minimum(left + 2 * width, np.repeat(end, pairs)))
            width *= 2
        return order

    def merge(self, order: np.ndarray, width: int, left: np.ndarray, end: np.ndarray) -> None:
        """Merge the ``width`` sorted suffixes from each of ``left`` on with those that follow up to ``end``.

        Two runs that are in order already cost one comparison. In any other pair,
        the suffixes of the right run find their places in the left one by binary
        search, and those of the left run fill the places that remain.
        """
        right = left + width
        mixed = self.before(order[right], order[right - 1])
        left, right, end = left[mixed], right[mixed], end[mixed]
        size = end - right
        own = order[spread(right, size)]
        low, high = np.repeat(left, size), np.repeat(right, size)
        high[np.cumsum(size) - size] -= 1  # the first of a right run is known to precede the last of the left one
        for _ in range(width.bit_length()):
            live = np.flatnonzero(low < high)
            middle = (low[live] + high[live]) // 2
            sooner = self.before(own[live], order[middle])
            high[live] = np.where(sooner, middle, high[live])
            low[live] = np.where(sooner, low[live], middle + 1)
        places, others = low + spread(np.zeros_like(size), size), order[spread(left, right - left)]
        order[places] = own
        free = np.ones(len(order), bool)
        free[places] = False
        both = spread(left, end - left)
        order[both[free[both]]] = others


def spread(starts: np.ndarray, counts: np.ndarray, step: int = 1) -> np.ndarray:
    """From each of ``starts``, so many numbers that lie ``step`` apart, one after another."""
    ends = np.cumsum(counts)
    return np.repeat(starts - step * (ends - counts), counts) + step * np.arange(ends[-1] if len(ends) else 0)
