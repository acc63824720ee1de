"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the data directory. All but the
last return the documents table's columns; extra columns are ignored. The first stage drops rows
with null or empty text, while nulls in other columns pass through. Texts are read in full, repeated
rows are treated like any other duplicate, and empty input produces empty output at every stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from airledger.llm.frames import materialize_and_release_shuffles
from airledger.llm.mixing import mix_sources, compute_sampling_rates
from airledger.llm.near_duplicates import drop_near_duplicates
from airledger.llm.quality import clean_documents
from airledger.llm.queries import build_packing_plan, read_corpus_table, with_toxicity

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents and lines that fail the quality rules, and recompute n_chars."""
    valid_docs = clean_documents(docs.select(DOCUMENT_COLUMNS)).filter("kept")
    cleaned_columns = {
        "text": col("clean_text"),
        "n_chars": length("clean_text").cast("long"),
    }
    return valid_docs.withColumns(cleaned_columns).select(DOCUMENT_COLUMNS)


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a lexicon trained on the labelled subset of `docs`."""
    labels = read_corpus_table(spark, sf_dir, "labels")
    scored_docs = with_toxicity(docs.select(DOCUMENT_COLUMNS), labels)
    return scored_docs.filter("predicted = 0").select(DOCUMENT_COLUMNS)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the smallest id in each cluster."""
    return drop_near_duplicates(docs.select(DOCUMENT_COLUMNS))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample and shuffle, weighting each source by sqrt(bytes). Replicated rows keep their id."""
    docs = docs.select(DOCUMENT_COLUMNS)
    return mix_sources(docs, compute_sampling_rates(docs)).select(DOCUMENT_COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every chunk of each document copy to a training sequence."""
    return build_packing_plan(docs)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("mixing", mix),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table, materializing each as Parquet on shared storage."""
    docs = read_corpus_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize_and_release_shuffles(stage(spark, docs, sf_dir))
    return docs
