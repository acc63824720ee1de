"""Queries that apply the corpus operators to a data directory with production settings.

The directory contains documents, labels, pages and embeddings as ``<name>.parquet``. Each query
reads its tables in full. See the operator docstrings for null, tie and duplicate handling.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, crc32, equal_null, lit

from airledger.llm import language_model, mixing, packing, search, toxicity
from airledger.llm.extraction import extract_main_text
from airledger.llm.near_duplicates import cluster_near_duplicates
from airledger.llm.quality import clean_documents
from airledger.llm.sharding import assign_shards
from airledger.llm.tokens import count_tokens, get_tokenizer_path

TOXICITY_THRESHOLD = 0.7
COUNTING_TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 1024
PACKING_TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096
END_ID = 1
NUM_SHARDS = 16
NEIGHBOURS = 10
QUANTIZATION = 1024
QUERY_EVERY = 100


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def in_fold(num_folds: int, fold: int) -> Column:
    """Test whether the doc_id string's CRC-32 modulo `num_folds` is `fold`; false for null IDs."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def with_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score `docs` with a lexicon learned from two thirds of the labels; the rest is held out."""
    lexicon = toxicity.learn_lexicon(docs, labels.filter(~in_fold(3, 1)))
    return toxicity.score_toxicity(docs, lexicon).withColumns(
        {
            "held_out": in_fold(3, 1),
            "predicted": (col("score") >= TOXICITY_THRESHOLD).cast("int"),
        }
    )


def build_packing_plan(docs: DataFrame) -> DataFrame:
    """Return each piece's training sequence and offset, with a checksum of its token IDs."""
    pieces = packing.tokenize_and_split(
        docs, get_tokenizer_path(PACKING_TOKENIZER), SEQUENCE_TOKENS, END_ID
    )
    with_checksums = pieces.withColumn("ids_crc32", crc32("token_ids")).drop(
        "token_ids"
    )
    return packing.pack_pieces(with_checksums, SEQUENCE_TOKENS)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity; held_out marks those whose labels were not used."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    scored = with_toxicity(docs, labels)
    return scored.select(
        "doc_id", "held_out", "score", "predicted", "n_words", "n_matches"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    pages = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    length = F.length("text").cast("long").alias("n_chars")
    return pages.select(
        "page_id", "url", "text", length, "n_witnesses", "n_shared_lines"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a shuffled, corpus-sized mix, weighting sources by the square root of their bytes."""
    docs = read_corpus_table(spark, data_dir)
    return mixing.mix_sources(docs, mixing.compute_sampling_rates(docs))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count every document's bytes and tokens, and flag those that exceed the context length."""
    with_counts = count_tokens(
        read_corpus_table(spark, data_dir), get_tokenizer_path(COUNTING_TOKENIZER)
    )
    over_limit = (col("n_tokens") > TOKEN_LIMIT).alias("over_limit")
    return with_counts.select("doc_id", "n_bytes", "n_tokens", over_limit)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality filter result and metrics, including the amount removed."""
    return clean_documents(read_corpus_table(spark, data_dir)).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "removed_chars"),
        *("n_punctuation_lines", "n_navigation_lines", "n_boilerplate_lines"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences, splitting only those longer than a sequence."""
    return build_packing_plan(read_corpus_table(spark, data_dir))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact top 10 neighbours by inner product for every hundredth embedding."""
    vector = search.quantize("embedding", QUANTIZATION).alias("vector")
    vectors = read_corpus_table(spark, data_dir, "embeddings").select("vec_id", vector)
    queries = vectors.filter(col("vec_id") % QUERY_EVERY == 0).toDF(
        "query_id", "vector"
    )
    return search.top_k(search.build_index(vectors), queries, NEIGHBOURS)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a trigram model trained on six folds; the seventh is held out."""
    counts = language_model.count_ngrams(
        read_corpus_table(spark, data_dir), ~in_fold(7, 2)
    )
    return language_model.score_documents(
        counts, language_model.fit_weights(counts)
    ).select(
        "doc_id",
        (~col("trains")).alias("held_out"),
        "n_tokens",
        "n_known",
        lit(counts.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster exact and near-duplicate documents, and flag the one to keep in each cluster."""
    clusters = cluster_near_duplicates(read_corpus_table(spark, data_dir))
    return clusters.select(
        "doc_id", "class_id", equal_null("doc_id", "class_id").alias("kept")
    )


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every document to one of 16 shards of roughly equal byte size."""
    return assign_shards(read_corpus_table(spark, data_dir), NUM_SHARDS).select(
        "doc_id",
        "size",
        crc32(coalesce("text", lit(""))).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )
