"""Corpus table schemas and helpers for reading, sampling and batch-processing documents."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from threadmood.execution import spread
from threadmood.llm.kernels.words import SLICE_BYTES, iter_slices

TABLES = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<double>",
}


def conform_to_schema(df: DataFrame, table_name: str) -> DataFrame:
    """Select the columns in the named table's schema and cast them to their declared types."""
    schema = StructType.fromDDL(TABLES[table_name])
    return df.select([F.col(field.name).cast(field.dataType) for field in schema])


def read_table(spark: SparkSession, directory: str, table_name: str) -> DataFrame:
    return conform_to_schema(
        spark.read.parquet(f"{directory}/{table_name}.parquet"), table_name
    )


def text_bytes() -> Column:
    """Return the ``text`` column as UTF-8 bytes, treating null as an empty string."""
    return F.coalesce("text", F.lit("")).cast("binary").alias("text")


def arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def map_texts(
    docs: DataFrame,
    func: Callable[[pa.Array, list[bytes]], Iterable[Mapping[str, object]]],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func(doc_ids, texts)`` to size-bounded slices of whole documents.

    ``func`` yields mappings from column name to values that match ``schema``.
    """
    output_schema = arrow_schema(schema)

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in iter_slices(batch["text"], slice_bytes):
                for columns in func(
                    batch["doc_id"][rows], batch["text"][rows].to_pylist()
                ):
                    yield pa.record_batch(columns, schema=output_schema)

    texts = docs.select(F.col("doc_id").cast("bigint"), text_bytes())
    return spread(texts, docs).mapInArrow(process_batches, schema)


def sample_by_hash(df: DataFrame, limit: int, *columns: Column | str) -> DataFrame:
    """Return a deterministic sample of at most ``limit`` rows, chosen by hashing ``columns``."""
    return df.orderBy(F.xxhash64(*columns)).limit(limit)


def exclude_doc_ids(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Drop documents whose ``doc_id`` appears in ``excluded``, using a null-safe anti join."""
    excluded_ids = excluded.select(F.col("doc_id").alias("unwanted_id"))
    return docs.join(
        excluded_ids,
        docs["doc_id"].eqNullSafe(excluded_ids["unwanted_id"]),
        "left_anti",
    )
