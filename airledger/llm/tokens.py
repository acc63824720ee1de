"""Vectorized byte-pair encoding (BPE) over ragged arrays.

A batch of texts is split into chunks at boundaries no token can span, and each distinct chunk is
encoded once. The chunks' pre-tokens are stored in one flat array. Each iteration merges the
lowest-ranked pair of every pre-token at once, until no mergeable pairs remain.
A very long pre-token would need one iteration per rank, so it is periodically split at boundaries
that no later merge can cross, and its segments are merged independently.
"""

import json
import os
import re
from functools import cached_property
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length, zeroifnull
from tokenizers import Tokenizer

from airledger.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    row_sums,
    run_lengths,
    text_bytes,
)
from airledger.llm.frames import apply_text_udf

# Larger slices re-encode fewer words; this size needs about 100 MB of working memory.
SLICE_BYTES = 8 << 20

_NO_RANK = np.iinfo(np.int32).max
# Typical words are fully merged in fewer iterations than this.
_STEPS_PER_CUT = 48
_BLANK, _LINE_FEED = 0x20, 0x0A
_VISIBLE_START = 1
_VISIBLE = 2
_LETTER = 4
_STOP = 8
# Pre-tokenizer patterns for which the `_split_into_chunks` boundaries are known to be safe.
_SPLIT_PATTERNS = (None, r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")


def _classify_byte(byte: int) -> int:
    """Return a byte's character class flags. Non-ASCII whitespace starts with C2, E1, E2 or E3."""
    return (
        _VISIBLE_START * (byte > _BLANK and byte not in b"\xc2\xe1\xe2\xe3")
        | _VISIBLE * (_BLANK < byte < 0x7F)
        | _LETTER * bytes([byte]).isalpha()
        | _STOP * (byte in b"\n!,.:;?")
    )


_BYTE_FLAGS = bytes(map(_classify_byte, range(256)))


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in `directory`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add n_bytes and n_tokens. Counts match `tokenizers` with `add_special_tokens=False`.

    A special token in the text counts as one token. Both columns are 0 for null or empty text.
    Long texts are not truncated, duplicate rows get equal counts, and only `text` is read.
    The vocabulary is serialized with the tasks, so executors need no file. There is no shuffle.
    """
    encoder = BpeEncoder(tokenizer_path)
    n_tokens = apply_text_udf(
        lambda texts: pa.array(encoder.count(texts)), "long", SLICE_BYTES
    )
    n_bytes = zeroifnull(octet_length("text")).cast("long")
    return docs.withColumns({"n_bytes": n_bytes, "n_tokens": n_tokens})


class BpeEncoder:
    """A byte-level BPE vocabulary in the JSON format of `tokenizers`, with or without word ends."""

    def __init__(self, path: str):
        spec_json = Path(path).read_text(encoding="utf-8")
        spec = json.loads(spec_json)
        tokenizer = Tokenizer.from_str(spec_json)
        _validate_tokenizer_spec(spec)
        vocabulary, merges = spec["model"]["vocab"], spec["model"]["merges"]
        word_suffix = spec["model"]["end_of_word_suffix"] or ""

        # Vocabularies map printable bytes to themselves and the rest to U+0100 onwards.
        escaped = [
            byte for byte in range(256) if byte == _BLANK or not chr(byte).isprintable()
        ]
        byte_chars = [
            chr(256 + escaped.index(byte) if byte in escaped else byte)
            for byte in range(256)
        ]
        self._byte_of_sign = {ord(char): byte for byte, char in enumerate(byte_chars)}
        self._inner = np.array([vocabulary[char] for char in byte_chars], np.int32)
        self._final = np.array(
            [vocabulary[char + word_suffix] for char in byte_chars], np.int32
        )

        merges = [pair.split(" ") if isinstance(pair, str) else pair for pair in merges]
        self._pairs = pd.Index([vocabulary[a] << 32 | vocabulary[b] for a, b in merges])
        self._merged = np.array([vocabulary[a + b] for a, b in merges], np.int32)

        self._special = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        longest_first = sorted(self._special, key=len, reverse=True)
        self._special_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer
        (sample,) = self._pre_tokens(" A")
        self._keeps_blank = sample.startswith(b" ")
        self._keeps_case = sample.endswith(b"A")
        letters = [char for char in map(chr, range(0x800)) if char.isalpha()]
        normalized = self._spell_plain(pa.array(letters)).to_pylist()
        plain_chars = [
            char
            for char, form in zip(letters, normalized)
            if self._pre_tokens(char) == [form]
        ]
        self._plain_word = f"^ ?[{''.join(plain_chars)}]+$"

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text."""
        chunks, chunks_per_text = _split_into_chunks(texts)
        _, lengths, chunk_indices = self._encode_chunks(chunks)
        return row_sums(lengths[chunk_indices], chunks_per_text)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of the texts as a ragged array."""
        chunks, chunks_per_text = _split_into_chunks(texts)
        ids, lengths, chunk_indices = self._encode_chunks(chunks)
        starts = lengths_to_offsets(lengths)[chunk_indices]
        lengths = lengths[chunk_indices]
        return ids[concat_ranges(starts, lengths)], row_sums(lengths, chunks_per_text)

    def _encode_chunks(
        self, chunks: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the token ids of the distinct chunks as a ragged array, and each chunk's row index.

        A plain word is a single pre-token. Other chunks are split by the tokenizer's own rules.
        """
        dict_array = chunks.dictionary_encode()
        is_plain = np.asarray(
            pc.match_substring_regex(dict_array.dictionary, self._plain_word)
        )
        split_chunks = [
            self._split(chunk)
            for chunk in dict_array.dictionary.filter(~is_plain).to_pylist()
        ]
        flat_parts = [part for parts in split_chunks for part in parts]
        words = self._spell_plain(dict_array.dictionary.filter(is_plain))
        part_bytes = [b"?" if isinstance(part, int) else part for part in flat_parts]
        data, lengths = text_bytes(
            pa.concat_arrays([words, pa.array(part_bytes, words.type)])
        )

        symbols = self._inner[data]
        ends = lengths_to_offsets(lengths)[1:] - 1
        symbols[ends] = self._final[data[ends]]
        for end, part in zip(ends[len(words) :].tolist(), flat_parts):
            if isinstance(part, int):
                symbols[end] = part
        ids, lengths = self._merge(symbols, lengths)

        parts_per_chunk = np.ones(len(is_plain), np.int64)
        parts_per_chunk[len(words) :] = [len(parts) for parts in split_chunks]
        row_indices = (
            np.where(is_plain, np.cumsum(is_plain), len(words) + np.cumsum(~is_plain))
            - 1
        )
        return (
            ids,
            row_sums(lengths, parts_per_chunk),
            row_indices[dict_array.indices.to_numpy()],
        )

    def _merge(
        self, symbols: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply BPE merges to a ragged array of pre-tokens, iterating only over unfinished ones."""
        result = symbols.copy()
        active_lengths = lengths
        steps = 0
        positions = np.arange(len(symbols), dtype=np.int32)
        ranks = self._ranks(symbols, positions)
        while len(active_lengths):
            steps += 1
            if steps % _STEPS_PER_CUT == 0:
                active_lengths = self._independent_parts(symbols, active_lengths)
            offsets = lengths_to_offsets(active_lengths)
            ranks[offsets[1:] - 1] = _NO_RANK
            min_ranks = np.minimum.reduceat(ranks, offsets[:-1])
            target_ranks = np.repeat(min_ranks, active_lengths)
            is_active = target_ranks != _NO_RANK
            merge_idx = _drop_overlapping_pairs(
                np.flatnonzero((ranks == target_ranks) & is_active)
            )

            result[positions[merge_idx]] = symbols[merge_idx] = self._merged[
                ranks[merge_idx]
            ]
            result[positions[merge_idx + 1]], is_active[merge_idx + 1] = -1, False
            ranks[merge_idx], ranks[merge_idx - 1] = -1, -1

            active_lengths = np.add.reduceat(is_active, offsets[:-1], dtype=np.int32)[
                min_ranks != _NO_RANK
            ]
            active_idx = np.flatnonzero(is_active)
            symbols = symbols[active_idx]
            ranks = ranks[active_idx]
            positions = positions[active_idx]
            stale_idx = np.flatnonzero(ranks < 0)
            ranks[stale_idx] = self._ranks(symbols, stale_idx)
        return result[result >= 0], row_sums(result >= 0, lengths)

    def _ranks(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the merge rank of the pair starting at each position."""
        ranks = self._pairs.get_indexer(_pair_keys_at(symbols, positions)).astype(
            np.int32
        )
        ranks[ranks < 0] = _NO_RANK
        return ranks

    def _independent_parts(
        self, symbols: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return row lengths after splitting between adjacent symbols that can never be merged."""
        is_end = (
            self._joinable.get_indexer(_pair_keys_at(symbols, np.arange(len(symbols))))
            < 0
        )
        is_end[lengths_to_offsets(lengths)[1:] - 1] = True
        return np.diff(np.flatnonzero(is_end), prepend=-1)

    @cached_property
    def _joinable(self) -> pd.Index:
        """Adjacent symbol pairs that can end up in one token, directly or after other merges."""
        pairs = self._pairs.to_numpy()
        merge_rules = pd.DataFrame(
            {"first": pairs >> 32, "second": pairs & 0xFFFFFFFF}, self._merged
        )
        seen_pairs = self._pairs
        while len(pairs):
            boundaries = pd.DataFrame(
                {"left": pairs >> 32, "right": pairs & 0xFFFFFFFF}
            )
            left, right = (
                boundaries.join(merge_rules, side, "inner")
                for side in boundaries.columns
            )
            predecessors = [
                left[["second", "right"]].to_numpy(),
                right[["left", "first"]].to_numpy(),
            ]
            new_pairs = pd.Index(np.vstack(predecessors) @ [1 << 32, 1]).difference(
                seen_pairs, sort=False
            )
            seen_pairs = seen_pairs.append(new_pairs)
            pairs = new_pairs.to_numpy()
        return seen_pairs

    def _spell_plain(self, words: pa.Array) -> pa.Array:
        words = words if self._keeps_blank else pc.ascii_ltrim(words, " ")
        return (words if self._keeps_case else pc.utf8_lower(words)).cast(
            pa.large_binary()
        )

    def _split(self, chunk: str) -> list[bytes | int]:
        """Split a chunk into pre-tokens, replacing each special token with its id."""
        parts = []
        for i, segment in enumerate(self._special_pattern.split(chunk)):
            parts += [self._special[segment]] if i % 2 else self._pre_tokens(segment)
        return parts

    def _pre_tokens(self, text: str) -> list[bytes]:
        if self._normalizer is not None:
            text = self._normalizer.normalize_str(text)
        pre_tokens = self._pre_tokenizer.pre_tokenize_str(text)
        return [
            token.translate(self._byte_of_sign).encode("latin-1")
            for token, _ in pre_tokens
        ]


def _validate_tokenizer_spec(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    steps = pre_tokenizer.get("pretokenizers", [pre_tokenizer])
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "byte_fallback",
        "ignore_merges",
    )
    unsupported_flags = ("single_word", "lstrip", "rstrip", "normalized")
    if (
        model["type"] != "BPE"
        or any(model.get(option) for option in unsupported_options)
        or steps[-1].get("type") != "ByteLevel"
        or steps[-1]["add_prefix_space"]
        or steps[-1].get("use_regex", True) != (len(steps) == 1)
        or any(
            step.get("pattern", {}).get("Regex") not in _SPLIT_PATTERNS
            for step in steps
        )
        or any(
            token[flag] for token in spec["added_tokens"] for flag in unsupported_flags
        )
        or any(
            len(_split_into_chunks(pa.array([token["content"]]))[0]) > 1
            for token in spec["added_tokens"]
        )
    ):
        raise ValueError(
            "only byte-level BPE tokenizers that split texts into words are supported"
        )


def _split_into_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts at guaranteed pre-token boundaries; return the chunks and their count per text.

    Boundaries fall before a space followed by a visible character, between a letter and
    punctuation, and after a single line feed between visible characters.
    """
    data, lengths = text_bytes(texts)
    flags = np.frombuffer(data.tobytes().translate(_BYTE_FLAGS), np.uint8)
    is_visible_start = flags & _VISIBLE_START > 0
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = (data[:-1] == _BLANK) & is_visible_start[1:]
    is_boundary[1:-1] |= (flags[:-1] & _LETTER > 0) & (flags[1:] & _STOP > 0)
    is_boundary[2:-1] |= (
        (flags[:-2] & _VISIBLE > 0) & (data[1:-1] == _LINE_FEED) & is_visible_start[2:]
    )
    text_offsets = lengths_to_offsets(lengths)
    is_boundary[text_offsets] = True
    offsets = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    chunks = pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, buffers)
    return chunks, np.diff(np.searchsorted(offsets, text_offsets))


def _pair_keys_at(symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Pack the symbol at each position and the next symbol into one int64 key."""
    return symbols[positions].astype(np.int64) << 32 | symbols.take(
        positions + 1, mode="clip"
    )


def _drop_overlapping_pairs(positions: np.ndarray) -> np.ndarray:
    """Keep every other pair, starting from the left, in runs of overlapping pairs such as aaaa."""
    if (np.diff(positions) > 1).all():
        return positions
    return positions[
        concat_ranges(0, run_lengths(positions - np.arange(len(positions)))) % 2 == 0
    ]
