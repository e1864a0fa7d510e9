"""Shared test helpers for building tables and comparing results against DuckDB."""

from __future__ import annotations

import json
import math
import os
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from threadmood.model import SentimentModel
from threadmood.sources import schemas
from threadmood.sources.archive import TABLES

# Test jobs are too short to benefit from the optimizing (C2) JIT compiler.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=256m -XX:+UseSerialGC"
)

# Weights for a model that classifies "good" as positive and "bad" as negative.
WORD_WEIGHTS = [
    {"term": "good", "pos_weight": 3.0, "neg_weight": 0.0},
    {"term": "bad", "pos_weight": 0.0, "neg_weight": 3.0},
]


def create_local_session() -> SparkSession:
    """Create a small local session, in a time zone far from UTC to catch time zone dependence."""
    spark = (
        SparkSession.builder.master("local[4]")
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", FAST_STARTUP_JVM_OPTIONS)
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


@contextmanager
def configured(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


@contextmanager
def task_totals(spark: SparkSession) -> Iterator[Counter]:
    """Measure the total ``resultSize``, in bytes, that tasks in the block send to the driver.

    The yielded counter is only populated after the block exits.
    """
    sc = spark.sparkContext
    metrics = Counter()
    job_tag = uuid4().hex
    sc.addJobTag(job_tag)
    try:
        yield metrics
    finally:
        sc.removeJobTag(job_tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(job_tag)
    )
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        # Spark evicts skipped stages from the status store first; they sent no results anyway.
        if sc.statusTracker().getStageInfo(stage_id):
            metrics["resultSize"] += (
                jvm_sc.statusStore().lastStageAttempt(stage_id).resultSize()
            )


def max_partition_fraction(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    sizes = [row[1] for row in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def comment(
    id: str, body: str | None = "fine", story: str = "s", **fields: object
) -> dict:
    """Build a comment record linked to the submission with ID ``story``."""
    return {"id": id, "body": body, "link_id": f"t3_{story}", **fields}


def get_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def table(spark: SparkSession, schema: StructType, rows: list[dict]) -> DataFrame:
    """Create a DataFrame from the given rows, filling missing fields with null."""
    return spark.createDataFrame(pa.Table.from_pylist(rows, to_arrow_schema(schema)))


def create_bodies_df(spark: SparkSession, bodies: Iterable[str | None]) -> DataFrame:
    return table(
        spark, schemas.COMMENT_BODIES_SCHEMA, [{"body": body} for body in bodies]
    )


def create_labeled_dfs(
    spark: SparkSession, pairs: list[tuple]
) -> tuple[DataFrame, DataFrame]:
    """Create the comments and labels DataFrames from (body, label) pairs."""
    comments = [comment(str(i), body) for i, (body, _) in enumerate(pairs)]
    labels = [
        {"input_id": str(i), "sentiment": str(label)}
        for i, (_, label) in enumerate(pairs)
    ]
    labels_df = table(spark, schemas.LABELS_SCHEMA, labels).toDF("id", "label")
    return table(spark, schemas.COMMENTS_SCHEMA, comments), labels_df


def create_word_model(spark: SparkSession) -> SentimentModel:
    return SentimentModel(table(spark, schemas.MODEL_TERMS_SCHEMA, WORD_WEIGHTS))


def create_dump_lines_df(spark: SparkSession, *records: dict | str) -> DataFrame:
    """Create a DataFrame of raw dump lines. Dicts are serialized to JSON; strings are used as is."""
    return table(spark, schemas.DUMP_LINES_SCHEMA, make_line_rows(*records))


def make_line_rows(*records: dict | str, first_id: int = 0) -> list[dict]:
    lines = (
        record if isinstance(record, str) else json.dumps(record) for record in records
    )
    return [
        {"line_id": line_id, "file_name": "made-up.json", "raw_line": line}
        for line_id, line in enumerate(lines, first_id)
    ]


def write_table(path: Path, schema: StructType, rows: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(schema)), path)


def write_archive(archive_dir: Path, **tables: list[dict]) -> str:
    """Write an archive with the given rows; omitted tables are written empty."""
    for name, schema in TABLES.items():
        write_table(archive_dir / f"{name}.parquet", schema, tables.get(name, []))
    return str(archive_dir)


def connect_duckdb(archive_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each archive table."""
    connection = duckdb.connect()
    for name in TABLES:
        connection.read_parquet(f"{archive_dir}/{name}.parquet").create_view(name)
    return connection


def query_duckdb(archive_dir: str, sql: str) -> pa.Table:
    with connect_duckdb(archive_dir) as connection:
        return connection.sql(sql).to_arrow_table()


def bag(df: DataFrame) -> Counter:
    """Collect the rows of a DataFrame as a multiset of tuples."""
    return Counter(map(tuple, df.collect()))


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _sorted_rows(arrow_table: pa.Table) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        exact_key = [
            (value is None, value)
            for value, is_float in zip(row, float_mask)
            if not is_float
        ]
        rounded_key = [
            (value is None, round(value or 0, 7))
            for value, is_float in zip(row, float_mask)
            if is_float
        ]
        return exact_key, rounded_key

    float_mask = [pa.types.is_floating(dtype) for dtype in arrow_table.schema.types]
    return sorted(
        zip(*(column.to_pylist() for column in arrow_table.columns)), key=sort_key
    )


def _values_equal(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order."""
    assert actual.column_names == expected.column_names, (
        actual.schema,
        expected.schema,
    )
    assert actual.schema.types == expected.schema.types, (
        actual.schema,
        expected.schema,
    )
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
