import numpy as np
import pytest

from jsonloom.llm.suffixes import Suffixes


class Counted(Suffixes):
    """Suffixes that count how many pairs they compare."""

    compared = 0

    def before(self, a, b):
        self.compared += len(a)
        return super().before(a, b)


@pytest.mark.parametrize("letters, length", [(1, 7), (2, 5), (3, 30), (200, 12)])
def test_sorts_each_group_and_keeps_the_order_of_equal_suffixes(letters, length):
    draw = np.random.default_rng(letters)
    for n in (0, 1, 2, 3, 150, 371):
        data = draw.integers(0, letters, n + length).astype(np.uint8)
        starts, group = draw.permutation(n), np.sort(draw.integers(0, 1 + n // 9, n))
        text = data.tobytes()
        want = sorted(zip(group.tolist(), starts.tolist()), key=lambda x: (x[0], text[x[1]:x[1] + length]))
        assert Suffixes(data, length).mergesort(starts, group).tolist() == [s for _, s in want]


def test_runs_in_order_are_compared_once():
    copies = Counted(np.resize(np.arange(50, dtype=np.uint8), 50 * 1000), 50)
    starts = np.arange(0, 50 * 1000, 50)
    assert copies.mergesort(starts, np.zeros(1000, int)).tolist() == starts.tolist()
    assert copies.compared == 999


def test_a_pair_is_compared_once():
    pairs = Counted(np.random.default_rng(4).integers(0, 256, 2000).astype(np.uint8), 20)
    pairs.mergesort(np.arange(1000), np.arange(1000) // 2)
    assert pairs.compared == 500
