"""Weighted shingling, DartMinHash signatures (Christiani, 2020) and exact similarity clustering.

Each shingle maps to a strip in the (weight, rank) plane. Hashing generates points, called darts,
in each strip as a Poisson process with one dart per unit area. A dart hits a document if its
weight is below the document's weight for that shingle. Each dart is assigned to one signature
coordinate, which stores the minimum rank among its hits. Two documents match on a coordinate with
probability sum(min) / sum(max) of their weights, which is their weighted Jaccard similarity.
Filling k coordinates takes only about k log k darts, rather than k per shingle.
"""

from itertools import accumulate
from math import exp, factorial, log
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from airledger.llm.arrays import (
    GOLDEN_GAMMA,
    MAX_SLICE_ROWS,
    hash_texts,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
    lengths_to_row_indices,
    mix64,
    split_words,
    text_slices,
)

_SHINGLE_BITS = 64 - MAX_SLICE_ROWS.bit_length()
_DOCUMENTS_PER_BATCH = 64
# CDF of the Poisson distribution with mean 1, scaled to the 64-bit hash range.
_POISSON_CDF = np.array(
    [int(p * 2**64) for p in accumulate(exp(-1) / factorial(n) for n in range(16))],
    np.uint64,
)


class Shingles(NamedTuple):
    """Each document's distinct shingles with their weights, as a ragged array."""

    ids: np.ndarray
    weights: np.ndarray
    lengths: np.ndarray

    def take(self, documents: np.ndarray) -> "Shingles":
        indices = concat_ranges(
            lengths_to_offsets(self.lengths)[documents], self.lengths[documents]
        )
        return self._make(
            [self.ids[indices], self.weights[indices], self.lengths[documents]]
        )


def build_weighted_shingles(texts: pa.Array, ngram_size: int) -> Shingles:
    """Build lowercase shingles of `ngram_size` words, weighted by 1 + ln(term frequency).

    A text with fewer than `ngram_size` words, including an empty text, yields a single shingle.
    """
    batches = [
        _shingle_batch(texts[batch_slice], ngram_size)
        for batch_slice in text_slices(texts, 1 << 20)
    ]
    return Shingles(*map(np.concatenate, zip(*batches)))


def _shingle_batch(texts: pa.Array, ngram_size: int) -> Shingles:
    ids, lengths, vocabulary = split_words(texts)
    padded_offsets = lengths_to_offsets(np.maximum(lengths, ngram_size))
    word_hashes = np.zeros(padded_offsets[-1], np.uint64)
    word_hashes[concat_ranges(padded_offsets[:-1], lengths)] = hash_texts(
        pc.utf8_lower(vocabulary)
    )[ids]
    ngram_hashes = np.zeros(len(word_hashes) - ngram_size + 1, np.uint64)
    for offset in range(ngram_size):
        ngram_hashes *= GOLDEN_GAMMA
        ngram_hashes += word_hashes[offset : offset + len(ngram_hashes)]
    counts = np.diff(padded_offsets) - ngram_size + 1
    hashes = mix64(ngram_hashes[concat_ranges(padded_offsets[:-1], counts)]) >> (
        64 - _SHINGLE_BITS
    )
    keys, frequencies = np.unique_counts(
        lengths_to_row_indices(counts).astype(np.uint64) << _SHINGLE_BITS | hashes
    )
    distinct_counts = np.bincount((keys >> _SHINGLE_BITS).astype(np.int64))
    return Shingles(
        keys & (1 << _SHINGLE_BITS) - 1, 1 + np.log(frequencies), distinct_counts
    )


def compute_minhash_signatures(shingles: Shingles, num_hashes: int) -> np.ndarray:
    """Return the minimum dart rank per document and coordinate. The rank identifies the dart."""
    signatures = np.full((len(shingles.lengths), num_hashes), np.inf)
    rank_limits = (
        num_hashes
        * (log(num_hashes) + 2)
        / row_sums(shingles.weights, shingles.lengths)
    )
    while len(incomplete_docs := np.flatnonzero(np.isinf(signatures).any(axis=1))):
        for start in range(0, len(incomplete_docs), _DOCUMENTS_PER_BATCH):
            batch = incomplete_docs[start : start + _DOCUMENTS_PER_BATCH]
            signatures[batch] = _throw_darts(
                shingles.take(batch), rank_limits[batch], num_hashes
            )
        rank_limits *= 2
    return signatures


def _throw_darts(
    shingles: Shingles, rank_limits: np.ndarray, num_hashes: int
) -> np.ndarray:
    """Generate darts below each document's rank limit and return the minimum rank per coordinate.

    Region n of a strip covers weights from 2^n - 1 to 2^(n+1) - 1. It is divided along the rank
    axis into unit-area cells. A cell's darts depend only on its shingle and position.
    """
    min_ranks = np.full(len(rank_limits) * num_hashes, np.inf)
    ids, weights, doc_idx, region_width = (
        *shingles[:2],
        lengths_to_row_indices(shingles.lengths),
        1,
    )
    while len(ids):
        scaled_limits = rank_limits[doc_idx] * region_width
        cell_counts = np.ceil(scaled_limits).astype(np.int64)
        shingle_idx = lengths_to_row_indices(cell_counts)
        cells = concat_ranges(0, cell_counts)
        seeds = mix64(
            ids[shingle_idx]
            + (cells + (region_width << 32)).view(np.uint64) * GOLDEN_GAMMA
        )
        dart_counts = np.searchsorted(_POISSON_CDF, seeds)
        cell_idx = lengths_to_row_indices(dart_counts)
        darts = mix64(
            seeds[cell_idx]
            + concat_ranges(1, dart_counts).view(np.uint64) * GOLDEN_GAMMA
        )
        darts = darts.view(np.int64)
        shingle_idx = shingle_idx[cell_idx]

        scaled_ranks = cells[cell_idx] + (darts & 0xFFFFFFFF) / 2**32
        dart_weights = (darts >> 32 & 0xFFFF) * (region_width / 2**16) + (
            region_width - 1
        )
        hits = np.flatnonzero(
            (scaled_ranks < scaled_limits[shingle_idx])
            & (dart_weights < weights[shingle_idx])
        )
        coordinates = (darts[hits] >> 48 & 0xFFFF) * num_hashes >> 16
        np.minimum.at(
            min_ranks,
            doc_idx[shingle_idx[hits]] * num_hashes + coordinates,
            scaled_ranks[hits] / region_width,
        )

        region_width *= 2
        in_next_region = weights > region_width - 1
        ids = ids[in_next_region]
        weights = weights[in_next_region]
        doc_idx = doc_idx[in_next_region]
    return min_ranks.reshape(-1, num_hashes)


def compute_band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Return an LSH bucket key per document and band by hashing the band's index and values."""
    keys = np.arange(num_bands, dtype=np.uint64) * GOLDEN_GAMMA
    bands = signatures.view(np.uint64).reshape(len(signatures), num_bands, -1)
    for coordinate in np.moveaxis(bands, 2, 0):
        keys = mix64(keys + coordinate)
    return keys.view(np.int64)


def cluster_by_similarity(shingles: Shingles, threshold: float) -> np.ndarray:
    """Label each document with the lowest document index in its connected component.

    Documents are connected if their weighted Jaccard similarity is at least `threshold`. The graph
    traversal compares only against unvisited documents, so a cluster of near-duplicates takes few
    passes. Documents that share too little weight with all others combined are pruned up front.
    """
    _, ids, doc_freqs = np.unique(shingles.ids, return_inverse=True, return_counts=True)
    total_weights = row_sums(shingles.weights, shingles.lengths)
    is_shared = doc_freqs[ids] > 1
    shared = Shingles(
        ids[is_shared],
        shingles.weights[is_shared],
        row_sums(is_shared, shingles.lengths),
    )
    min_similarity = threshold * (1 - 1e-12)
    unvisited = np.flatnonzero(
        row_sums(shared.weights, shared.lengths) >= min_similarity * total_weights
    )
    labels = np.arange(len(total_weights))
    query_weights = np.zeros(len(doc_freqs))
    frontier = []
    while len(unvisited):
        if not frontier:
            frontier = [unvisited[0]]
            unvisited = unvisited[1:]
        current = frontier.pop()
        query = shared.take(np.array([current]))
        candidates = shared.take(unvisited)
        query_weights[query.ids] = query.weights
        overlap = row_sums(
            np.minimum(query_weights[candidates.ids], candidates.weights),
            candidates.lengths,
        )
        query_weights[query.ids] = 0
        is_similar = overlap >= min_similarity * (
            total_weights[current] + total_weights[unvisited] - overlap
        )
        labels[unvisited[is_similar]] = labels[current]
        frontier += unvisited[is_similar].tolist()
        unvisited = unvisited[~is_similar]
    return labels
