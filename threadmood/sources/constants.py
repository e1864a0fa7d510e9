"""Helpers for building small DataFrames from in-memory values."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from itertools import product

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from threadmood.functions.syntax import Scalar, identifier, literals


def create_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from local rows via Arrow, so reading it needs no Python worker."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def value_grid(spark: SparkSession, **dimensions: Iterable[Scalar]) -> DataFrame:
    """Return the Cartesian product of the given values, for keys a report must always include."""
    rows_sql = ", ".join(f"({literals(row)})" for row in product(*dimensions.values()))
    return spark.sql(
        f"VALUES {rows_sql} AS grid({', '.join(map(identifier, dimensions))})"
    )
