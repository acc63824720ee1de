"""Test the distributed n-gram model against an in-memory reference implementation."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from airledger.llm.language_model import count_ngrams, fit_weights, score_documents
from airledger.llm.queries import language_model_scores
from airledger.llm.statements import UNIGRAM_SCORES_SQL
from tests.compare import assert_same_table
from tests.llm.corpus import documents, random_sentence, run_sql, read_sample_table


def markov_text(rng: random.Random) -> str:
    """Generate text in which each word is usually determined by the previous two."""
    ids = [rng.randrange(12), rng.randrange(12)]
    for _ in range(rng.randrange(40)):
        deterministic_id = (ids[-1] + 2 * ids[-2]) % 12
        random_id = int(rng.expovariate(0.1))
        ids.append(deterministic_id if rng.random() < 0.7 else random_id)
    return " ".join(f"{rng.choice('wW')}{n}" for n in ids)


def ngrams(text: str | None) -> list[list[tuple]]:
    """Return the unigram, bigram and trigram ending at each token."""
    tokens = [None, None, *(text or "").encode().lower().split(), "end"]
    return [
        [tuple(tokens[i - n : i + 1]) for n in range(3)] for i in range(2, len(tokens))
    ]


def tallies(texts) -> tuple[Counter, Counter]:
    all_ngrams = [
        ngram
        for text in texts
        for token_ngrams in ngrams(text)
        for ngram in token_ngrams
    ]
    return Counter(all_ngrams), Counter(ngram[:-1] for ngram in all_ngrams)


def log_probability(text, ngram_counts, context_counts, vocab_size, weights) -> float:
    total = 0.0
    for token_ngrams in ngrams(text):
        p = 1 / (vocab_size + 1)
        for order_weights, ngram in zip(weights, token_ngrams):
            if context_count := context_counts[ngram[:-1]]:
                weight = order_weights[(context_count.bit_length() + 1) // 2]
                p = weight * ngram_counts[ngram] / context_count + (1 - weight) * p
        total += math.log10(p)
    return total


@pytest.fixture(scope="module")
def fitted(spark):
    rng = random.Random(1)
    rows = list(
        enumerate([None, "", "É é\xa0x", *(markov_text(rng) for _ in range(200))])
    )
    counts = count_ngrams(
        documents(spark, rows), col("doc_id") % 5 != 0, block_bytes=1500
    )
    return rows, counts, fit_weights(counts)


def test_scores_match_reference_implementation(fitted):
    rows, counts, weights = fitted
    ngram_counts, context_counts = tallies(text for n, text in rows if n % 5)
    vocab_size = sum(len(ngram) == 1 for ngram in ngram_counts)
    assert (counts.tokens, counts.distinct_tokens) == (context_counts[()], vocab_size)
    expected = {
        n: log_probability(text, ngram_counts, context_counts, vocab_size, weights)
        for n, text in rows
    }
    scores = score_documents(counts, weights).select("doc_id", "score")
    assert dict(scores.collect()) == pytest.approx(expected)


def test_multi_hop_counts_match_direct_counts(spark, fitted):
    rows, direct_counts, weights = fitted
    docs = documents(spark, rows)
    is_training = col("doc_id") % 5 != 0
    multi_hop_counts = count_ngrams(docs, is_training, block_bytes=300, hop_bits=2)
    assert multi_hop_counts[2:] == direct_counts[2:]
    expected, actual = (
        score_documents(counts, weights).collect()
        for counts in (direct_counts, multi_hop_counts)
    )
    assert sorted(expected) == sorted(actual)


def test_weights_maximise_leave_one_out_likelihood(fitted):
    rows, counts, weights = fitted
    texts = [text for n, text in rows if n % 5]
    ngram_counts, context_counts = tallies(texts)
    folds = [
        (text, ngram_counts - tallies([text])[0], context_counts - tallies([text])[1])
        for text in texts
    ]

    def log_likelihood(candidate_weights: np.ndarray) -> float:
        return sum(
            log_probability(*fold, counts.distinct_tokens, candidate_weights)
            for fold in folds
        )

    best_log_likelihood = log_likelihood(weights)
    for order in (1, 2):
        for power in (0.6, 1.6):
            perturbed_weights = weights.copy()
            perturbed_weights[order] **= power
            assert log_likelihood(perturbed_weights) < best_log_likelihood
    assert weights[2, 3] > 0.5


def test_query_matches_sql_and_beats_unigram_baseline_on_held_out_data(
    spark, sample_dir
):
    table = read_sample_table(sample_dir)
    held_out = [
        zlib.crc32(str(n).encode()) % 7 == 2 for n in table["doc_id"].to_pylist()
    ]
    expected = run_sql(
        UNIGRAM_SCORES_SQL, documents=table.append_column("held_out", [held_out])
    )
    scores = language_model_scores(spark, sample_dir)
    assert_same_table(scores.drop("score"), expected)
    beats_baseline = [
        row.score > row.base_score for row in scores.filter("held_out").collect()
    ]
    assert np.mean(beats_baseline) > 0.9


def test_handles_null_ids_long_texts_duplicates_column_collisions_and_empty_training_set(
    spark,
):
    def fit_and_score(docs, is_training) -> list:
        counts = count_ngrams(docs, is_training, order=2, block_bytes=100_000)
        return score_documents(counts, fit_weights(counts)).orderBy("doc_id").collect()

    rows = [(None, "a b"), (1, "a"), (1, "a"), (2, random_sentence(1, 50_000))]
    docs = documents(spark, rows, "trains", "block", "score")
    actual = fit_and_score(docs, col("doc_id") == 1)
    assert [row[:4] for row in actual] == [
        (None, False, 3, 2),
        *[(1, True, 2, 2)] * 2,
        (2, False, 50_001, 1),
    ]
    assert actual[1] == actual[2] and all(-math.inf < row.score < 0 for row in actual)
    assert {row[3:] for row in fit_and_score(docs, lit(False))} == {(0, 0.0, 0.0)}
    assert fit_and_score(documents(spark, []), lit(True)) == []
