"""Exact longest common subsequence (LCS) of two pages' lines, computed in linear memory.

Most lines occur once, so matches are usually sparse enough to chain directly (Hunt and Szymanski,
1977). When lines repeat often, as table cells do, the pages are first split along an optimal
alignment (Hirschberg, 1975), which is found with a bit-parallel algorithm (Hyyrö, 2004).
"""

from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Sequence
from functools import lru_cache

import numpy as np

from airledger.llm.arrays import lengths_to_offsets

_CHAINED_MATCHES_PER_LINE = 4
_MAX_CACHED_MASKS = 256


def find_lcs_indices(left: Sequence[int], right: Sequence[int]) -> list[int]:
    """Return the indices in `left` of a longest common subsequence with `right`."""
    common = set(left).intersection(right)
    indices = [i for i, line in enumerate(left) if line in common]
    left, right = [left[i] for i in indices], [line for line in right if line in common]
    return [indices[i] for i in _align(left, right, 0)]


def _align(left: list[int], right: list[int], offset: int) -> list[int]:
    """Return the LCS indices in `left`, shifted by `offset`."""
    if left == right:
        return list(range(offset, offset + len(left)))
    counts = Counter(right)
    if sum(counts[line] for line in left) <= _CHAINED_MATCHES_PER_LINE * (
        len(left) + len(right)
    ):
        return _sparse_lcs_indices(left, right, offset)
    mid = len(left) // 2
    prefix_lengths = _lcs_prefix_lengths(left[:mid], right)
    suffix_lengths = _lcs_prefix_lengths(left[mid:][::-1], right[::-1])[::-1]
    split_idx = int(np.argmax(prefix_lengths + suffix_lengths))
    prefix_indices = _align(left[:mid], right[:split_idx], offset)
    return prefix_indices + _align(left[mid:], right[split_idx:], offset + mid)


def _sparse_lcs_indices(left: list[int], right: list[int], offset: int) -> list[int]:
    """Find LCS indices by tracking, per length, the match chain that ends earliest in `right`."""
    right_indices = defaultdict(list)
    for i, line in enumerate(right):
        right_indices[line].append(i)
    ends, chains = [-1], [None]
    for i, line in enumerate(left, offset):
        for end in reversed(right_indices[line]):
            length = bisect_left(ends, end)
            slot = slice(length, length + 1)
            ends[slot], chains[slot] = [end], [(i, chains[length - 1])]
    indices, chain = [], chains[-1]
    while chain:
        i, chain = chain
        indices.append(i)
    return indices[::-1]


def _lcs_prefix_lengths(left: list[int], right: list[int]) -> np.ndarray:
    """Return the LCS length between `left` and each prefix of `right`."""
    lines = np.array(right)

    @lru_cache(_MAX_CACHED_MASKS)
    def get_match_mask(line: int) -> int:
        return int.from_bytes(np.packbits(lines == line, bitorder="little"), "little")

    # A set bit means that including that line of `right` does not increase the LCS length.
    state = all_ones = (1 << len(lines)) - 1
    for line in left:
        matched = state & get_match_mask(line)
        state = (state + matched | state - matched) & all_ones
    increments = np.frombuffer(
        (state ^ all_ones).to_bytes(len(lines) // 8 + 1, "little"), np.uint8
    )
    return lengths_to_offsets(
        np.unpackbits(increments, count=len(lines), bitorder="little")
    )
