"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import get_data_dir
from threadmood.llm.corpus import TABLES
from threadmood.sources.constants import create_dataframe

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "score predicted part shard row cut lines node parent digest shingles n_shingles n_lines count "
    "rate copies domain copy_no bucket word token tokens host path rule verdict candidate start "
    "payload content capture vector dim item_id containment key features label own_id unwanted_id"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "É é\u00a0É \x00 \x1f \U0001f600",
    "x" * 100_000,
]


def generate_text(seed: object, n_words: int, vocab_size: int = 5_000) -> str:
    rng = random.Random(str(seed))
    return " ".join(f"w{int(vocab_size ** rng.random())}" for _ in range(n_words))


def edited(text: str, seed: object, n_edits: int) -> str:
    rng = random.Random(str(seed))
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(3)}"
    return " ".join(words)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("extra") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a (doc_id, text) DataFrame with extra columns to expose column name collisions."""
    return with_conflicting_columns(
        create_dataframe(spark, rows, "doc_id bigint, text string")
    )


def tokenize(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


def shingles_of(words: Sequence[bytes], width: int = 5) -> set[tuple]:
    starts = range(max(len(words) - width + 1, 1)) if words else ()
    return {tuple(words[start : start + width]) for start in starts}


def query_sample_corpus(sql: str, **tables: pa.Table) -> pa.Table:
    """Run SQL in an in-process DuckDB over the smallest sample corpus and the given tables."""
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.read_parquet(
                f"{get_data_dir('sf0.001')}/{name}.parquet"
            ).create_view(name)
        for name, table in tables.items():
            connection.register(name, table)
        return connection.sql(sql).to_arrow_table()
