"""Vectorized ragged array, tokenization and hashing utilities for batches of text.

A ragged array is represented as a flat array of values and an array of row lengths.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard

MAX_SLICE_ROWS = 1 << 12
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


class TokenizedTexts(NamedTuple):
    """A batch of texts as word indices into `vocabulary`, with the word count of each text."""

    ids: np.ndarray
    lengths: np.ndarray
    vocabulary: pa.Array


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def lengths_to_row_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def row_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the 64-bit sum of each row, or 0 for an empty row."""
    sums = np.zeros(len(lengths), np.result_type(values, np.int64))
    non_empty = lengths > 0
    sums[non_empty] = np.add.reduceat(
        values, lengths_to_offsets(lengths)[:-1][non_empty], dtype=sums.dtype
    )
    return sums


def run_lengths(values: np.ndarray) -> np.ndarray:
    """Return the length of each run of consecutive equal values."""
    is_run_end = np.ones(len(values), bool)
    is_run_end[:-1] = values[1:] != values[:-1]
    return np.diff(np.flatnonzero(is_run_end), prepend=-1)


def text_slices(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Yield slices of whole texts up to `max_bytes` each. An oversized text gets its own slice."""
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
    start = 0
    while start < len(texts):
        stop = int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1
        stop = min(max(stop, start + 1), start + MAX_SLICE_ROWS)
        yield slice(start, stop)
        start = stop


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the UTF-8 bytes of `texts` as a ragged array."""
    raw = texts.cast(pa.large_binary())
    lengths = pc.binary_length(texts).to_numpy()
    if not lengths.any():
        return np.zeros(0, np.uint8), lengths
    _, offsets, data = raw.buffers()
    start = np.frombuffer(offsets, np.int64)[raw.offset]
    return np.frombuffer(data, np.uint8)[start : start + lengths.sum()], lengths


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize on ASCII whitespace (space, and tab through carriage return)."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    lengths = word_lists.value_lengths().to_numpy()
    non_empty = pc.binary_length(words).to_numpy() > 0
    encoded = words.dictionary_encode()
    return TokenizedTexts(
        encoded.indices.to_numpy()[non_empty],
        row_sums(non_empty, lengths),
        encoded.dictionary,
    )


def hash_texts(texts: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each text."""
    raw = texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, raw), np.uint64, len(raw))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a pseudorandom bijection on 64-bit integers."""
    mixed = values ^ (values >> 30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> 27
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> 31
    return mixed


def compress_ints(values: np.ndarray) -> bytes:
    """Compress non-negative integers with Zstandard after grouping their bytes by significance."""
    byte_width = max(1, (int(values.max(initial=0)).bit_length() + 7) // 8)
    byte_planes = values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :byte_width].T
    return bytes([byte_width]) + zstandard.compress(
        np.ascontiguousarray(byte_planes).tobytes(), 1
    )


def decompress_ints(compressed: bytes, dtype: type = np.int64) -> np.ndarray:
    """Decompress the output of `compress_ints` into signed or unsigned 64-bit integers."""
    raw = np.frombuffer(zstandard.decompress(compressed[1:]), np.uint8)
    values = np.zeros((len(raw) // compressed[0], 8), np.uint8)
    for i, byte_plane in enumerate(np.split(raw, compressed[0])):
        values[:, i] = byte_plane
    return values.reshape(-1).view(dtype)
