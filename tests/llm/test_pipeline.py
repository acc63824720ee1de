"""Pipeline tests on a corpus with injected test cases. Junk text and insults are synthetic."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from airledger.llm.frames import materialize_and_release_shuffles
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    document_table,
    documents,
    random_sentence,
    random_words,
)


@pytest.fixture
def folder(tmp_path) -> str:
    rows = [
        (n, random_sentence(n, 120), "rare" if n % 10 == 0 else "common")
        for n in range(100)
    ]
    rows += [
        (100, " | ".join(random_words(100, 80)), "common"),
        (101, None, None),
        (102, f"{random_sentence(102)} You stupid idiot.", "common"),
        (103, random_sentence(3, 120), "rare"),
        (104, f"{random_sentence(4, 120)} And a little more.", "common"),
        (105, f"Home | About\n{random_sentence(105)}\nAll rights reserved.", None),
    ]
    pq.write_table(document_table(rows), tmp_path / "documents.parquet")
    pq.write_table(
        pa.table({"doc_id": [1, 102], "toxic": [0, 1]}), tmp_path / "labels.parquet"
    )
    return str(tmp_path)


def test_each_stage_processes_previous_stage_output(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == DOCUMENT_SCHEMA.names
        docs = materialize_and_release_shuffles(stage(spark, docs, folder))
        results[name] = docs.collect()
    ids = {name: sorted(row.doc_id for row in rows) for name, rows in results.items()}
    assert ids["quality_rules"] == [*range(100), 102, 103, 104, 105]
    assert ids["toxicity"] == [*range(100), 103, 104, 105]
    assert ids["near_duplicates"] == [*range(100), 105]
    cleaned = max(results["near_duplicates"])
    assert (cleaned.text, cleaned.n_chars) == (
        random_sentence(105),
        len(random_sentence(105)),
    )
    assert sum(row.source == "rare" for row in results["mixing"]) > 12
    assert ids["packing"] == ids["mixing"]
    assert sorted(corpus_pipeline.run(spark, folder).collect()) == sorted(
        results["packing"]
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_cases_and_empty_input(spark, folder, name, stage):
    rows = [
        (None, random_sentence(1)),
        (1, None),
        (2, ""),
        (3, random_sentence(3)),
        (3, random_sentence(3)),
        (4, random_sentence(4, 2000)),
    ]
    result = stage(
        spark, documents(spark, rows, "kept", "predicted", "rate", "length"), folder
    )
    expected = {"quality_rules": {None, 3, 4}, "near_duplicates": {None, 1, 3, 4}}
    actual = {row.doc_id for row in result.collect()}
    input_ids = {None, 1, 2, 3, 4}
    assert (
        actual <= input_ids
        if name == "mixing"
        else actual == expected.get(name, input_ids)
    )
    assert stage(spark, documents(spark, []), folder).collect() == []
