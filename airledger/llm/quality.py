"""Line-level quality filtering: remove failing lines, then assess documents by the share removed.

A good article is kept with its menu and cookie notice stripped, while a page consisting mostly of
such lines is rejected. Documents are evaluated independently, so no shuffle is needed.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from airledger.llm.arrays import (
    lengths_to_offsets,
    row_sums,
    lengths_to_row_indices,
    split_words,
)
from airledger.llm.frames import apply_text_udf, with_struct_fields

_SYMBOL_PATTERN = r"[#*$%&|<>]"
_COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_punctuation_lines",
    "n_navigation_lines",
    "n_boilerplate_lines",
    "removed_chars",
)


@dataclass(frozen=True)
class LineRules:
    """RE2 patterns and thresholds for rejecting non-blank lines.

    Punctuation: the line has no sentence terminator, is uppercase, or has dense punctuation runs.
    Navigation: the line is a menu entry or has dense separators.
    Boilerplate: the line is a short notice or duplicates an earlier line in the same document.
    Dense means at least one match per `words_per_mark` words.
    """

    sentence_end: str = r"""[.!?…؟।]["'”’»)\]]*(\s|$)|[。！？]"""
    mark_run: str = r"[!?#*$%&<>~^=]{2,}"
    separator: str = r"[|›•·]|\s[>»/]\s"
    menu_entry: str = (
        r"(?i)^[^\pL\pN]*(home|menu|search|(log|sign) ?(in|out|up)|(next|previous)( page| post)?"
        r"|read more|back to top|skip to (main )?content|share( this)?|print)[^\pL\pN]*$"
    )
    notice: str = (
        r"(?i)all rights reserved|licensed under|spdx-license|copyright (\(c\)|\d{4})|©"
        r"|(privacy|cookie) policy|terms of (use|service)|uses? cookies|enable javascript"
        r"|subscribe to our|click here|lorem ipsum"
    )
    words_per_mark: int = 4
    min_shouted_words: int = 3
    max_notice_words: int = 30


def clean_documents(
    docs: DataFrame,
    rules: LineRules = LineRules(),
    max_removed_share: float = 0.5,
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Add clean_text, the `kept` flag, and the underlying quality metrics.

    Metrics describe the original text: n_words, word_chars (code points in words), n_symbols,
    n_dup_lines, n_repeat_words (words covered by a repeated trigram), the number of lines failing
    each rule category, and removed_chars (word_chars in failed lines). base_failed flags documents
    with too few words or too many repeated words. A document is kept unless base_failed is set or
    more than `max_removed_share` of its word_chars is removed. Values exactly at a threshold pass.

    Blank lines are preserved. Null or empty text yields zero counts and an empty clean_text, and
    fails the word count check. Long texts are not truncated, duplicate rows get identical results,
    and only the `text` column is read.
    """
    schema = ", ".join(
        [*(f"{name} long" for name in _COUNT_COLUMNS), "clean_text string"]
    )
    with_metrics = with_struct_fields(
        docs, apply_text_udf(partial(_clean_batch, rules=rules), schema)
    )
    n_words = col("n_words")
    n_repeat_words = col("n_repeat_words")
    base_failed = (n_words < min_words) | (
        100 * n_repeat_words > max_repeat_percent * n_words
    )
    within_removal_limit = col("removed_chars") <= max_removed_share * col("word_chars")
    return with_metrics.withColumns(
        {"base_failed": base_failed, "kept": ~base_failed & within_removal_limit}
    )


def _clean_batch(texts: pa.Array, rules: LineRules) -> pa.StructArray:
    doc_lines = pc.split_pattern(texts.cast(pa.string()), "\n")
    lines = doc_lines.flatten()
    line_counts = doc_lines.value_lengths().to_numpy()
    word_ids, word_counts, vocabulary = split_words(lines)
    char_counts = row_sums(pc.utf8_length(vocabulary).to_numpy()[word_ids], word_counts)

    def has_match(pattern: str) -> np.ndarray:
        return np.asarray(pc.match_substring_regex(lines, pattern))

    def count_matches(pattern: str) -> np.ndarray:
        return pc.count_substring_regex(lines, pattern).to_numpy().astype(np.int64)

    def has_dense_matches(pattern: str) -> np.ndarray:
        return count_matches(pattern) * rules.words_per_mark >= word_counts

    def sum_by_doc(per_line: np.ndarray) -> np.ndarray:
        return row_sums(per_line, line_counts)

    has_words = word_counts > 0
    line_ids = (
        lengths_to_row_indices(line_counts) * len(lines)
        + lines.dictionary_encode().indices.to_numpy()
    )
    is_duplicate = has_words & pd.Index(line_ids).duplicated()
    is_all_caps = np.asarray(pc.utf8_is_upper(lines)) & (
        word_counts >= rules.min_shouted_words
    )
    fails_punctuation = has_words & (
        ~has_match(rules.sentence_end) | is_all_caps | has_dense_matches(rules.mark_run)
    )
    is_navigation = has_words & (
        has_match(rules.menu_entry) | has_dense_matches(rules.separator)
    )
    is_boilerplate = is_duplicate | (
        has_match(rules.notice) & (word_counts <= rules.max_notice_words)
    )
    failed = fails_punctuation | is_navigation | is_boilerplate

    clean_lines = pa.ListArray.from_arrays(
        lengths_to_offsets(sum_by_doc(~failed)), lines.filter(~failed)
    )
    columns = [
        *map(
            sum_by_doc,
            (word_counts, char_counts, count_matches(_SYMBOL_PATTERN), is_duplicate),
        ),
        _count_repeated_words(word_ids, sum_by_doc(word_counts), len(vocabulary)),
        *map(
            sum_by_doc,
            (fails_punctuation, is_navigation, is_boilerplate, char_counts * failed),
        ),
        pc.binary_join(clean_lines, "\n"),
    ]
    return pa.StructArray.from_arrays(columns, [*_COUNT_COLUMNS, "clean_text"])


def _count_repeated_words(
    word_ids: np.ndarray, lengths: np.ndarray, vocab_size: int
) -> np.ndarray:
    """Count the words in each document covered by a trigram that repeats within that document."""
    doc_indices = lengths_to_row_indices(lengths)
    word_ids = word_ids.astype(np.int64)
    starts = np.flatnonzero(doc_indices[:-2] == doc_indices[2:])
    bigram_ids, _ = pd.factorize(word_ids[starts] * vocab_size + word_ids[starts + 1])
    trigram_ids, _ = pd.factorize(
        (bigram_ids * vocab_size + word_ids[starts + 2]) * len(lengths)
        + doc_indices[starts]
    )
    repeated_starts = starts[np.bincount(trigram_ids)[trigram_ids] > 1]
    covered = np.zeros(len(word_ids), bool)
    for offset in range(3):
        covered[repeated_starts + offset] = True
    return row_sums(covered, lengths)
