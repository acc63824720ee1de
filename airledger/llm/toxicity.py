"""Toxicity scoring with a weighted lexicon, matched against normalized text using Aho-Corasick.

Normalization reverses common obfuscations, so each term needs only one entry. The built-in lexicon
is a small English seed list; `learn_lexicon` extends it to any language from labelled documents.
"""

import re
import unicodedata
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    concat,
    desc,
    exp,
    explode,
    left,
    lit,
    try_divide,
    xxhash64,
    zeroifnull,
)

from airledger.llm.arrays import text_slices
from airledger.llm.darts import compute_minhash_signatures, build_weighted_shingles
from airledger.llm.frames import (
    apply_text_udf,
    materialize_and_release_shuffles,
    sanitize_text,
    with_struct_fields,
)


class Lexicon(NamedTuple):
    """Weighted words or phrases, plus an allowlist of phrases within which matches are ignored.

    Entries match whole words, or word prefixes if they end in *. An unaccented entry also matches
    accented text, while an accented entry requires its accents.
    """

    weights: Mapping[str, float]
    exceptions: Sequence[str] = ()


# Common English insults; terms that also have a benign meaning get lower weights.
ENGLISH_INSULTS = Lexicon(
    weights={
        **dict.fromkeys(
            ["asshole*", "bitch*", "fuck*", "go to hell", "kill yourself"], 2.0
        ),
        **dict.fromkeys(
            ["bastard*", "idiot*", "imbecile*", "moron*", "scum", "scumbag*"], 1.5
        ),
        **dict.fromkeys(
            ["disgusting", "loser*", "pathetic", "stupid", "worthless"], 1.0
        ),
        **dict.fromkeys(["clown", "dumb", "jerk", "shut up", "trash"], 0.7),
    },
    exceptions=[
        "circus clown",
        "idiot proof",
        "knee jerk",
        "pond scum",
        "soap scum",
        "trash can",
    ],
)

# Substitutes for each Latin letter: Cyrillic and Greek homoglyphs, and digits. A 1 may stand
# for i or l, so both letters normalize to i.
_HOMOGLYPHS = {
    "a": "аα4",
    "b": "вβ8",
    "c": "сϲ",
    "d": "ԁ",
    "e": "еε3",
    "g": "ɡ9",
    "h": "нһ",
    "i": "іιı1lӏ",
    "j": "ј",
    "k": "кκ",
    "m": "мμ",
    "n": "ην",
    "o": "оο0",
    "p": "рρ",
    "s": "ѕ5",
    "t": "тτ7",
    "u": "υ",
    "w": "ԝω",
    "x": "хχ",
    "y": "у",
}
# These map to letters only at the start or in the middle of a word; "!" only in the middle.
_LEET_SYMBOLS = {"@": "a", "$": "s", "!": "i"}
_LEET_SYMBOL_PATTERN = re.compile(r"[@$!](?:(?<=[@$])|(?<=\w!))(?=\w|(?<=\w\$)\$\w)")
_COMBINING_ACCENTS = range(0x300, 0x370)
_STEM_LENGTHS = (4, 5, 6, 7)
_MAX_SHARE_OF_ONE_WORD = 0.8
_MAX_TERM_CHARS = 64
_COPY_MARKS, _COPY_SHINGLE_WORDS = 4, 5


class _CharNormalizationTable(dict):
    """A `str.translate` table that normalizes each code point on first use and caches the result."""

    def __missing__(self, code: int) -> str | None:
        char = chr(code)
        category = unicodedata.category(chr(code))
        if category == "Cf" or code in _COMBINING_ACCENTS:
            self[code] = None
        elif category[0] in "LMN":
            self[code] = next(
                (latin for latin, variants in _HOMOGLYPHS.items() if char in variants),
                char,
            )
        else:
            self[code] = " "
        return self[code]


class _AccentStrippingTable(dict):
    """A `str.translate` table that strips accents from normalized text, preserving offsets."""

    def __missing__(self, code: int) -> str:
        letter, *marks = unicodedata.normalize("NFD", chr(code))
        is_accented = marks and all(ord(mark) in _COMBINING_ACCENTS for mark in marks)
        self[code] = letter.translate(_FOLDING) if is_accented else chr(code)
        return self[code]


_FOLDING = _CharNormalizationTable()
_BARE_LETTERS = _AccentStrippingTable()


def normalize_words(text: str) -> list[str]:
    """Split text into words, normalizing case, Unicode forms, homoglyphs and invisible characters."""
    normalized = unicodedata.normalize("NFKC", text).lower()
    return (
        _LEET_SYMBOL_PATTERN.sub(lambda match: _LEET_SYMBOLS[match[0]], normalized)
        .translate(_FOLDING)
        .split()
    )


def score_toxicity(
    docs: DataFrame,
    lexicon: Lexicon = ENGLISH_INSULTS,
    sensitivity: float = 500.0,
    padding_words: int = 450,
) -> DataFrame:
    """Add n_matches, matched_weight and a `score` that rises from 0 towards 1 with match density.

    The score is 1 - exp(-sensitivity * matched_weight / (n_words + padding_words)). The padding
    stops one mild term from giving a short text a high score: by default, 0.7 requires a weight of
    1.1, plus 1 per 415 words. If several matches start at the same word, the highest weight is used.

    Null or empty text scores 0. Long texts are not truncated, duplicate rows get equal scores, and
    only `text` is read. Only the lexicon is broadcast, and there is no shuffle.
    """
    automaton = docs.sparkSession.sparkContext.broadcast(_build_automaton(lexicon))
    result_type = pa.struct(
        {"n_words": pa.int64(), "n_matches": pa.int64(), "matched_weight": "double"}
    )

    def match_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_match_terms(automaton.value, text) for text in texts.to_pylist()],
            result_type,
        )

    schema = "n_words long, n_matches long, matched_weight double"
    density = try_divide("matched_weight", col("n_words") + padding_words)
    score = 1 - exp(-sensitivity * zeroifnull(density))
    return with_struct_fields(docs, apply_text_udf(match_batch, schema)).withColumn(
        "score", score
    )


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    base_lexicon: Lexicon = ENGLISH_INSULTS,
    max_examples: int = 50_000,
    max_terms: int = 20_000,
    min_documents: int = 3,
    min_weight: float = 0.6,
) -> Lexicon:
    """Extend `base_lexicon` with words and stems that are predictive of the toxic label.

    `labels` has doc_id and toxic (0 or 1). Training uses at most `max_examples` labelled ids,
    sampled by hash, with near-duplicates counted once. A term's weight is the toxic rate of its
    documents, scaled from the base rate (0) to all toxic (1) and smoothed with one pseudo-document
    at the base rate. A term must occur in `min_documents` toxic documents, and the top `max_terms`
    by that count are kept. Stems dominated by a single word are dropped; otherwise "pathetic"
    would cause "path" to be flagged.

    Label rows with a null are ignored, and conflicting labels resolve to toxic. Duplicate ids are
    reduced to one example, using the text that sorts last. `base_lexicon` is returned unchanged
    unless both classes are present. `docs` is scanned once.
    """
    sampled_labels = materialize_and_release_shuffles(
        labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.max(col("toxic").cast("boolean")).alias("toxic"))
        .orderBy(xxhash64("doc_id"))
        .limit(max_examples)
    )
    labelled_docs = docs.select("doc_id", "text").join(
        broadcast(sampled_labels), "doc_id"
    )
    examples = materialize_and_release_shuffles(
        labelled_docs.groupBy("doc_id", "toxic").agg(F.max("text").alias("text"))
    )
    deduplicated_ids = materialize_and_release_shuffles(_deduplicate_examples(examples))
    term_counts = materialize_and_release_shuffles(
        examples.join(broadcast(deduplicated_ids), "doc_id", "left_semi")
        .select(sanitize_text().alias("text"), "toxic")
        .mapInArrow(_count_terms, "term string, toxic long, documents long")
        .groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), F.sum("documents").alias("documents"))
        .filter(col("toxic") >= min_documents)
    )
    totals = term_counts.filter("term = ''").first()
    if totals is None or totals.toxic == totals.documents:
        return base_lexicon
    base_rate = totals.toxic / totals.documents
    weight = ((col("toxic") + base_rate) / (col("documents") + 1) - base_rate) / (
        1 - base_rate
    )
    candidates = term_counts.filter((col("term") != "") & (weight >= min_weight))
    is_diverse = zeroifnull("of_one_word") <= _MAX_SHARE_OF_ONE_WORD * col("toxic")
    candidates = candidates.join(
        _top_word_counts_by_stem(term_counts), "term", "left"
    ).filter(is_diverse)
    top_terms = (
        candidates.orderBy(desc("toxic"), "term")
        .limit(max_terms)
        .select("term", weight)
    )
    weights = {
        term: max(value, base_lexicon.weights.get(term, 0.0))
        for term, value in top_terms.collect()
    }
    return Lexicon({**base_lexicon.weights, **weights}, base_lexicon.exceptions)


def _top_word_counts_by_stem(term_counts: DataFrame) -> DataFrame:
    """Return the highest toxic document count among each stem's words, as `of_one_word`."""
    stems = array(*(concat(left("term", lit(n)), lit("*")) for n in _STEM_LENGTHS))
    words = term_counts.filter(~col("term").endswith("*")).withColumn(
        "term", explode(stems)
    )
    return words.groupBy("term").agg(F.max("toxic").alias("of_one_word"))


def _deduplicate_examples(examples: DataFrame) -> DataFrame:
    """Return the doc_id and label of examples sharing no MinHash with a lower id of the same label.

    Without this, every rare word in a heavily duplicated toxic text would be learned as toxic.
    """

    def compute_signatures(texts: pa.Array) -> pa.Array:
        signatures = compute_minhash_signatures(
            build_weighted_shingles(texts, _COPY_SHINGLE_WORDS), _COPY_MARKS
        )
        return pa.ListArray.from_arrays(
            np.arange(len(texts) + 1) * _COPY_MARKS, signatures.ravel()
        )

    signatures_df = examples.select(
        "doc_id",
        "toxic",
        apply_text_udf(compute_signatures, "array<double>").alias("marks"),
    )
    buckets = signatures_df.withColumn("mark", explode("marks")).groupBy(
        "toxic", "mark"
    )
    min_id_counts = (
        buckets.agg(F.min("doc_id").alias("doc_id")).groupBy("doc_id", "toxic").count()
    )
    return min_id_counts.filter(col("count") >= _COPY_MARKS).drop("count")


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield document frequencies for each word and stem. The empty term counts all documents."""
    for batch in batches:
        for batch_slice in text_slices(batch["text"], 8 << 20):
            toxic_counts, doc_counts = Counter(), Counter()
            for text, is_toxic in zip(*batch[batch_slice].to_pydict().values()):
                words = {
                    word
                    for word in set(normalize_words(text))
                    if len(word) <= _MAX_TERM_CHARS
                }
                stems = {
                    f"{word[:n]}*"
                    for n in _STEM_LENGTHS
                    for word in words
                    if len(word) >= n
                }
                terms = ["", *words, *stems]
                doc_counts.update(terms)
                toxic_counts.update(terms if is_toxic else ())
            columns = [
                list(doc_counts),
                [toxic_counts[term] for term in doc_counts],
                [*doc_counts.values()],
            ]
            yield pa.record_batch(columns, ["term", "toxic", "documents"])


def _build_automaton(lexicon: Lexicon) -> ahocorasick.Automaton:
    """Build an automaton of space-delimited entries to (length, weight); exceptions get weight None."""

    def to_pattern(entry: str) -> str:
        return (
            " "
            + " ".join(normalize_words(entry))
            + ("" if entry.endswith("*") else " ")
        )

    sorted_entries = sorted(lexicon.weights.items(), key=lambda entry: entry[1])
    automaton = ahocorasick.Automaton()
    for entry, weight in [
        *sorted_entries,
        *((phrase, None) for phrase in lexicon.exceptions),
    ]:
        if (key := to_pattern(entry)).strip():
            automaton.add_word(key, (len(key), weight))
    automaton.make_automaton()
    return automaton


def _match_terms(automaton: ahocorasick.Automaton, text: str) -> tuple[int, int, float]:
    words = normalize_words(text)
    padded_text = f" {' '.join(words)} "
    variants = (
        {padded_text, padded_text.translate(_BARE_LETTERS)} if len(automaton) else ()
    )
    matches = [match for variant in variants for match in automaton.iter(variant)]
    # Sort by start offset, exceptions first, so each exception precedes the terms it suppresses.
    matches.sort(key=lambda match: (match[0] - match[1][0], match[1][1] is not None))
    exception_end, max_weight_by_start = -1, {}
    for end, (length, weight) in matches:
        if weight is None:
            exception_end = max(exception_end, end)
        elif end > exception_end:
            max_weight_by_start[end - length] = max(
                weight, max_weight_by_start.get(end - length, 0.0)
            )
    return (
        len(words),
        len(max_weight_by_start),
        float(sum(max_weight_by_start.values())),
    )
