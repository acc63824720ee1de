"""Tests for the quality rules. Junk text and boilerplate notices are synthetic."""

import random

import pyarrow as pa

from airledger.llm.quality import clean_documents
from airledger.llm.queries import quality_verdicts
from airledger.llm.statements import WORD_FIGURES_SQL
from tests.compare import assert_same_table
from tests.llm.corpus import (
    document_table,
    documents,
    random_sentence,
    run_sql,
    read_sample_table,
    random_words,
)


def test_metrics_match_sql_and_verdicts_match_labels(spark, sample_dir):
    verdicts = quality_verdicts(spark, sample_dir)
    expected = run_sql(WORD_FIGURES_SQL, documents=read_sample_table(sample_dir))
    assert_same_table(verdicts.select(expected.column_names), expected)
    labels = spark.createDataFrame(read_sample_table(sample_dir, "labels"))
    labeled_rows = verdicts.join(labels, "doc_id").collect()
    assert not any(row.kept and row.base_failed for row in labeled_rows)
    assert all(row.kept == row.quality for row in labeled_rows if not row.base_failed)


def test_metrics_match_sql_for_edge_case_texts(spark):
    rng = random.Random(1)
    chars = ["a", "b", "é", "#", "<", "\xa0", "\x1c", "\x00", "😀", *" \t\n\n\v\f\r "]
    texts = ["".join(rng.choices(chars, k=rng.randrange(400))) for _ in range(150)]
    table = document_table(
        enumerate([None, "", " \n ", "a a a a", random_sentence(1, 200_000), *texts])
    )
    expected = run_sql(WORD_FIGURES_SQL, documents=table)
    cleaned = clean_documents(spark.createDataFrame(table).coalesce(1))
    assert_same_table(cleaned.select(expected.column_names), expected)


def test_each_rule_removes_only_matching_lines(spark):
    expected_counts = {
        "no end to this line": (1, 0, 0),
        "BUY THIS RIGHT NOW.": (1, 0, 0),
        "Win$$$ big*** today.": (1, 0, 0),
        "News. | Sport. | Weather.": (0, 1, 0),
        "Read more...": (0, 1, 0),
        "This site uses cookies.": (0, 0, 1),
        "Said once.": (0, 0, 1),
    }
    body = f"Said once.\n\n{random_sentence(1)} We use cookies when we bake. key = 7\n文章です。"
    rows = [(n, f"{body}\n{line}") for n, line in enumerate(expected_counts)]
    actual = clean_documents(documents(spark, rows)).orderBy("doc_id").collect()
    assert {(row.clean_text, row.kept) for row in actual} == {(body, True)}
    counts = [
        (r.n_punctuation_lines, r.n_navigation_lines, r.n_boilerplate_lines)
        for r in actual
    ]
    assert counts == list(expected_counts.values())


def test_thresholds_are_inclusive(spark):
    valid_text = random_sentence(1, 60)
    repeated_phrase = " ".join(random_words(3, 15))
    junk = " ".join(random_words(2, 60))
    expected = {
        f"{valid_text}\n{junk}x": True,
        f"{valid_text}\n{junk}xx": False,
        random_sentence(4, 50): True,
        random_sentence(4, 49): False,
        f"{repeated_phrase} {repeated_phrase} {random_sentence(5, 30)}": True,
        f"{repeated_phrase} {repeated_phrase} {random_sentence(5, 29)}": False,
    }
    actual = clean_documents(documents(spark, enumerate(expected))).select(
        "text", "kept"
    )
    assert dict(actual.collect()) == expected


def test_handles_nulls_duplicates_column_collisions_and_empty_input(spark):
    rows = [(None, None), (1, ""), (2, random_sentence(1)), (2, random_sentence(1))]
    actual = clean_documents(documents(spark, rows, "record", "kept", "N_WORDS"))
    assert sorted(
        actual.select("n_words", "kept", "clean_text", "record").collect()
    ) == [
        *[(0, False, "", "mine")] * 2,
        *[(80, True, random_sentence(1), "mine")] * 2,
    ]
    assert clean_documents(documents(spark, [])).toArrow()["kept"] == pa.chunked_array(
        [], "bool"
    )
