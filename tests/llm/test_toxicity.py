"""Tests for toxicity scoring. The insults and their obfuscated variants are synthetic."""

import math
import random
import zlib

import pytest

from airledger.llm.queries import toxicity_scores, with_toxicity
from airledger.llm.toxicity import (
    ENGLISH_INSULTS,
    Lexicon,
    learn_lexicon,
    score_toxicity,
)
from tests.llm.corpus import documents, random_sentence, read_sample_table


def weights(spark, texts, lexicon=ENGLISH_INSULTS) -> dict:
    scored = score_toxicity(documents(spark, enumerate(texts)), lexicon)
    return dict(scored.select("text", "matched_weight").collect())


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


def test_matches_obfuscated_terms_and_ignores_benign_uses(spark):
    expected = {
        **dict.fromkeys(
            ["IDIOT!!", "1d10t", "іdіоt", "ｉｄｉｏｔ", "id\u200biot", "id!ots"], 1.5
        ),
        **dict.fromkeys(["$tupid", "1o5er", "p@thetic", "stupid$$$"], 1.0),
        "a$$hole": 2.0,
        "Go  to\nhell.": 2.0,
        **dict.fromkeys(
            ["a trash can", "pond-scum", "idiot-proof", "dumbbell", "scumble"], 0.0
        ),
        "trash can trash": 0.7,
    }
    assert weights(spark, expected) == expected


def test_matching_is_accent_insensitive_only_for_unaccented_entries(spark):
    lexicon = Lexicon({"idiot": 1.0, "tâche": 2.0}, ["idiot proof"])
    expected = {
        "ídïöt": 1.0,
        "idiot é": 1.0,
        "idiót proof": 0.0,
        "TÂCHE": 2.0,
        "tache": 0.0,
    }
    assert weights(spark, expected, lexicon) == expected


def test_matching_agrees_with_naive_word_scan(spark):
    lexicon = Lexicon({"a": 1.0, "a b": 4.0, "b*": 2.0, "c c": 8.0}, ["b a c"])
    rng = random.Random(2)
    expected = {}
    for _ in range(200):
        words = rng.choices(["a", "b", "bx", "c", "xa"], k=rng.randrange(15))
        allowed = [
            range(i, i + 3) for i in range(len(words)) if words[i : i + 3] == [*"bac"]
        ]
        total = 0.0
        for i, word in enumerate(words):
            spans = [(1, 1.0)] * (word == "a") + [(1, 2.0)] * word.startswith("b")
            spans += [
                (2, w)
                for p, w in (("ab", 4.0), ("cc", 8.0))
                if words[i : i + 2] == [*p]
            ]
            hit_weights = [
                w
                for n, w in spans
                if not any(i in r and i + n - 1 in r for r in allowed)
            ]
            total += max(hit_weights, default=0.0)
        expected[" ".join(words)] = total
    assert weights(spark, expected, lexicon) == expected


def test_scores_decrease_with_length_and_cover_full_text(spark):
    rows = [(count, "word " * count + "stupid loser") for count in (10, 1000, 300_000)]
    scores = dict(
        score_toxicity(documents(spark, rows)).select("doc_id", "score").collect()
    )
    assert scores == pytest.approx(
        {n: 1 - math.exp(-1000 / (n + 452)) for n, _ in rows}
    )


def test_learns_new_words_and_stems_without_leaking_held_out_labels(spark):
    held_out = {n for n in range(400) if zlib.crc32(str(n).encode()) % 3 == 1}

    def make_insult(n: int) -> str:
        return "wugwug wugwug" if n in held_out else f"zorbl{'aeiou'[n % 5]} zorbl{n}"

    rows = [
        (n, f"{random_sentence(n)} {make_insult(n) * (n % 7 == 0)}") for n in range(400)
    ]
    rows += [(1000, "zorblix zorblux"), (1001, "wugwug wugwug")]
    labels = make_labels_df(
        spark, [(n, int(n % 7 == 0)) for n in range(400)] + [(None, 1), (5, None)]
    )
    flagged = with_toxicity(documents(spark, rows, "toxic"), labels).filter(
        "predicted = 1"
    )
    assert {row.doc_id for row in flagged.collect()} == {
        1000,
        *range(0, 400, 7),
    } - held_out


def test_words_sharing_a_prefix_with_one_insult_are_not_matched(spark):
    rows = [
        (n, f"{random_sentence(n)} {'pathetic worthless loser' * (n < 20)}")
        for n in range(200)
    ]
    labels = make_labels_df(spark, [(n, int(n < 20)) for n in range(200)])
    lexicon = learn_lexicon(documents(spark, rows), labels)
    expected = {
        "The path is worth it, so do not lose heart.": 0.0,
        "pathetic loser": 2.0,
    }
    assert weights(spark, expected, lexicon) == expected


def test_benign_words_in_near_duplicate_toxic_texts_are_not_learned(spark):
    rows = [
        (n, f"{random_sentence(0)} idiot scum {n}" if n < 20 else random_sentence(n))
        for n in range(200)
    ]
    labels = make_labels_df(spark, [(n, int(n < 20 or n > 195)) for n in range(200)])
    assert learn_lexicon(documents(spark, rows), labels) == ENGLISH_INSULTS


def test_rows_with_same_doc_id_count_as_one_training_example(spark):
    rows = [(0, f"{random_sentence(0)} idiot scum")] * 100 + [
        (n, random_sentence(n)) for n in range(2, 200)
    ]
    rows += [(1, f"{random_sentence(1)} idiot scum {n}") for n in range(5)] + [
        (1, None)
    ]
    labels = make_labels_df(spark, [(n, int(n < 2 or n > 195)) for n in range(200)])
    assert learn_lexicon(documents(spark, rows), labels) == ENGLISH_INSULTS


def test_recall_and_precision_on_held_out_sample(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    labels = spark.createDataFrame(read_sample_table(data_dir, "labels"))
    rows = (
        toxicity_scores(spark, data_dir)
        .filter("held_out")
        .join(labels, "doc_id")
        .collect()
    )
    true_positives = sum(row.predicted and row.toxic for row in rows)
    assert true_positives > 0.9 * sum(row.toxic for row in rows)
    assert true_positives > 0.98 * sum(row.predicted for row in rows)


def test_handles_nulls_duplicates_column_collisions_and_empty_input(spark):
    docs = documents(
        spark, [(None, None), (1, ""), (2, "scum"), (2, "scum")], "score", "record"
    )
    scores = sorted(score_toxicity(docs).select("score", "record").collect())
    assert (
        scores[:2] == [(0.0, "mine")] * 2
        and scores[2] == scores[3]
        and scores[2].score > 0.7
    )
    assert weights(spark, ["scum"], Lexicon({})) == {"scum": 0.0}
    for labels in ([], [(1, 0), (2, 0)], [(1, 1), (2, 1), (2, 0)]):
        assert learn_lexicon(docs, make_labels_df(spark, labels)) == ENGLISH_INSULTS
    assert (
        with_toxicity(documents(spark, []), make_labels_df(spark, [(1, 1)])).collect()
        == []
    )
