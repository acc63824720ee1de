"""Helpers for building small test corpora. All text generated here is synthetic."""

import random
from collections.abc import Iterable

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    }
)


def random_words(seed: int, num_words: int) -> list[str]:
    """Generate random seven-letter words, nearly all of them distinct."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghjkmnopqrstuvwxyz", k=7)) for _ in range(num_words)
    ]


def random_sentence(seed: int, num_words: int = 80) -> str:
    """Generate a capitalized line of random words ending in a period."""
    return " ".join(random_words(seed, num_words)).capitalize() + "."


def document_table(rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table from (doc_id, text) or (doc_id, text, source) tuples."""
    column_names = ("doc_id", "text", "source")
    return pa.Table.from_pylist(
        [dict(zip(column_names, row)) for row in rows], DOCUMENT_SCHEMA
    )


def documents(spark, rows: Iterable[tuple], *extra_columns: str) -> DataFrame:
    """Build a documents DataFrame with extra columns for testing name collisions.

    `extra_columns` and a 'dotted.name' column are all set to the literal 'mine'.
    """
    df = spark.createDataFrame(document_table(rows))
    return df.withColumns(
        {name: lit("mine") for name in (*extra_columns, "dotted.name")}
    )


def read_sample_table(sample_dir: str, name: str = "documents") -> pa.Table:
    return pq.read_table(f"{sample_dir}/{name}.parquet")


def run_sql(query: str, **tables: pa.Table) -> pa.Table:
    with duckdb.connect() as connection:
        for name, table in tables.items():
            connection.register(name, table)
        return connection.sql(query).to_arrow_table()
