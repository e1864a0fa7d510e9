"""Parse JSON Lines dumps into typed records, tolerating blank, truncated and non-JSON lines."""

from __future__ import annotations

import uuid
from functools import partial
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from threadmood.execution import run_concurrently
from threadmood.functions import fields
from threadmood.functions.syntax import identifier, literal
from threadmood.sources import schemas, storage
from threadmood.sources.tables import REJECTED, read_parquet

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',"
    " 'columnNameOfCorruptRecord', 'broken')"
)

# Numbers that may lose precision as a double: those with many digits or a three-digit exponent.
_MAYBE_HIGH_PRECISION = r"[\d.]{17}|[\d.]++[eE][+-]?\d{3}"
_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+(?=\s*+[,\]}])"
_UP_TO_HIGH_PRECISION_NUMBER = (
    rf'\G((?:"(?:[^"\\]++|\\.)*+"|(?!-?(?:{_MAYBE_HIGH_PRECISION}))[^"])*+)({_NUMBER})'
)

_MAX_CONCURRENT_HEADER_CHECKS = 32


def _require_bzip2(spark: SparkSession, file: str) -> None:
    """Check the bzip2 magic bytes, since Spark silently reads a mislabeled file as empty."""
    if storage.read_first_bytes(spark, file, 3) != b"BZh":
        raise OSError(f"cannot read dump {file}: not a bzip2 file")


def scan_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read all lines from a file or directory as ``file_name`` and ``raw_line``.

    The codec is inferred from the file extension. Plain text and bzip2 files are both splittable.
    """
    try:
        lines_df = spark.read.text(path, lineSep="\n", recursiveFileLookup=True)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        raise FileNotFoundError(
            f"cannot read dump {path}: no such file or folder"
        ) from None
    bzip2_files = (
        file for file in map(unquote, lines_df.inputFiles()) if file.endswith(".bz2")
    )
    header_checks = [partial(_require_bzip2, spark, file) for file in bzip2_files]
    run_concurrently(spark, header_checks, _MAX_CONCURRENT_HEADER_CHECKS)
    return lines_df.selectExpr("_metadata.file_path AS file_name", "value AS raw_line")


def _quote_high_precision_numbers(line_expr: str, sentinel: str) -> str:
    """Build SQL that turns high-precision numbers into sentinel-delimited strings to preserve them."""
    quoted = f"regexp_replace({line_expr}, {literal(_UP_TO_HIGH_PRECISION_NUMBER)}, '$1\"{sentinel}$2{sentinel}\"')"
    precheck_pattern = literal(rf"[:,\[]\s*+-?(?:{_MAYBE_HIGH_PRECISION})")
    return f"if({line_expr} RLIKE {precheck_pattern}, {quoted}, {line_expr})"


def _cast_field(field: StructField, sentinel: str) -> str:
    name = identifier(field.name)
    unquoted = f"regexp_replace(_record.{name}, '\"?{sentinel}\"?', '')"
    value = f"if(contains(_record.{name}, '{sentinel}'), {unquoted}, _record.{name})"
    data_type = field.dataType.simpleString()
    cast_expr = (
        fields.parse_bigint(value)
        if data_type == "bigint"
        else f"try_cast({value} AS {data_type})"
    )
    return f"{cast_expr} AS {name}"


def parse_json_lines(lines_df: DataFrame, schema: StructType) -> DataFrame:
    """Parse ``raw_line`` and add the top-level ``schema`` fields to a batch or streaming DataFrame.

    ``fault`` is null if the line is exactly one valid JSON object. Otherwise it is ``blank``,
    ``not_an_object`` or ``malformed``, and every field is null. Fields are parsed as strings and
    then cast, so quoted integers are accepted and an invalid value nulls only its own column.
    """
    # Spark's parser stops after the first JSON value. Appending a sentinel record forces it to
    # continue, which exposes any trailing content. The sentinel is random, so an input line
    # cannot close the enclosing array and inject another one under the same key.
    sentinel = f"s{uuid.uuid4().hex}"
    prefix = literal(f'{{"{sentinel}":[')
    suffix = literal(f',{{"_end":"{sentinel}"}}]}}')
    string_fields = ", ".join(
        f"{identifier(name)} string" for name in (*schema.names, "_end")
    )
    envelope_schema = literal(
        f"{sentinel} array<struct<{string_fields}>>, broken string"
    )
    line_expr = _quote_high_precision_numbers("raw_line", sentinel)
    items = f"_parsed.{sentinel}"
    parse_expr = f"from_json(concat({prefix}, {line_expr}, {suffix}), {envelope_schema}, {_STRICT_JSON_OPTIONS})"
    is_valid = f"_parsed.broken IS NULL AND get({items}, 1)._end = {literal(sentinel)}"
    blank_pattern = literal(r"\A\s*\z")
    object_start_pattern = literal(r"\A\s*\{")
    fault_expr = (
        f"CASE WHEN _record IS NOT NULL THEN NULL WHEN raw_line RLIKE {blank_pattern} THEN 'blank'"
        f" WHEN raw_line RLIKE {object_start_pattern} THEN 'malformed' ELSE 'not_an_object' END"
    )
    input_cols = [identifier(name) for name in lines_df.columns]
    return (
        # The generator blocks predicate pushdown, so each line is parsed only once.
        lines_df.selectExpr("*", f"explode(array({parse_expr})) AS _parsed")
        .selectExpr(*input_cols, f"if({is_valid}, get({items}, 0), NULL) AS _record")
        .selectExpr(
            *input_cols,
            *(_cast_field(field, sentinel) for field in schema),
            f"{fault_expr} AS fault",
        )
    )


def validate_lines(lines_df: DataFrame, schema: StructType) -> DataFrame:
    """Parse lines and add a rejection ``reason``, which is null for a valid object with an id."""
    reason_expr = "coalesce(fault, if(id IS NULL, 'missing_id', NULL)) AS reason"
    return parse_json_lines(lines_df, schema).selectExpr("*", reason_expr).drop("fault")


def stage_lines(
    validated_df: DataFrame, schema: StructType, folder: str, part: str = "rows"
) -> DataFrame:
    """Write valid records, quarantine rejected lines, and return the valid records.

    The ``part=<part>`` and ``part=rejected`` partitions are written to ``folder`` in a single pass,
    since decompression and parsing dominate the cost.
    """
    spark = validated_df.sparkSession
    output_df = validated_df.selectExpr(
        *map(identifier, schema.names),
        *(
            f"if(reason IS NULL, NULL, {name}) AS {name}"
            for name in schemas.REJECTED_LINES_SCHEMA.names
        ),
        f"if(reason IS NULL, {literal(part)}, 'rejected') AS part",
    )
    try:
        output_df.write.partitionBy("part").parquet(folder)
    except Py4JJavaError as error:
        message = error.java_exception.getMessage() or ""
        if not message.startswith("[FAILED_READ_FILE"):
            raise
        raise OSError(f"cannot read dump: {message}") from error
    records_path = f"{folder}/part={part}"
    for path in (records_path, f"{folder}/{REJECTED}"):
        if not storage.exists(spark, path):
            output_df.drop("part").limit(0).write.parquet(path)
    return read_parquet(spark, records_path, schema)


def scan_json_lines(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the valid JSON objects from a plain text or bzip2 dump without ingesting it."""
    parsed_df = parse_json_lines(scan_lines(spark, path), schema)
    return parsed_df.where("fault IS NULL").selectExpr(*map(identifier, schema.names))
