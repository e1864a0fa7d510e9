"""Read annotator labels from CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from threadmood.functions.syntax import identifier
from threadmood.sources import schemas

ID_HEADER = "Input.id"
LABEL_HEADER = "sentiment"


def scan_labels_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files with a header, treating all columns as strings and empty fields as null.

    Quoted fields may span lines, so files are not splittable: shard large label sets across files.
    """
    escape_options = {"escape": '"', "charToEscapeQuoteEscaping": '"'}
    return spark.read.csv(
        path, header=True, multiLine=True, enforceSchema=False, **escape_options
    )


def project_labels(
    df: DataFrame, id_col: str = ID_HEADER, label_col: str = LABEL_HEADER
) -> DataFrame:
    """Select the comment id and label columns, renamed to ``id`` and ``label``."""
    expected_schema = schemas.columns(**{id_col: schemas.TEXT, label_col: schemas.TEXT})
    schemas.validate_schema("labels", df.schema, expected_schema)
    return df.selectExpr(
        f"{identifier(id_col)} AS id", f"{identifier(label_col)} AS label"
    )
