"""Read and write the six sentiment reports as CSV files that round-trip losslessly."""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from threadmood.execution import run_concurrently
from threadmood.functions.syntax import literal
from threadmood.sources import storage


@dataclass(frozen=True)
class Report:
    """A published report: its name, and the header and type of its key column."""

    name: str
    header: str
    key_type: str

    def path(self, folder: str) -> str:
        return f"{folder}/{self.name}.csv"


REPORTS = {
    report.name: report
    for report in (
        Report("total", "title", "string"),
        Report("day", "date", "date"),
        Report("state", "state", "string"),
        Report("comment_score", "comment_score", "bigint"),
        Report("story_score", "submission_score", "bigint"),
        Report("gilded", "gilded", "bigint"),
    )
}

# Quotes are doubled, as spreadsheets and R expect. Null is an empty field; an empty string is "".
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write a DataFrame as CSV with a header, without trimming whitespace. The path must not exist."""
    whitespace_options = {
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }
    df.write.options(**_CSV_OPTIONS, **whitespace_options).csv(path)


def write_report_csv(
    df: DataFrame, path: str, order_by: str, single_file: bool = True
) -> None:
    """Write a report sorted by key, nulls first, as one file or as part files written in parallel."""
    if single_file:
        write_csv(df.repartition(1).sortWithinPartitions(order_by), path)
    else:
        write_csv(df.orderBy(order_by), path)


def read_report_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a report with an explicit schema, failing on a header mismatch or malformed value."""
    # Spark reads "" as null by default. A random nullValue preserves it without matching real data.
    reader = spark.read.options(**_CSV_OPTIONS, nullValue=uuid.uuid4().hex)
    return reader.csv(
        path, schema, multiLine=True, enforceSchema=False, mode="FAILFAST"
    )


def require_reports_absent(spark: SparkSession, folder: str) -> None:
    storage.require_absent(spark, *(report.path(folder) for report in REPORTS.values()))


def write_reports(reports_df: DataFrame, folder: str, single_file: bool = True) -> None:
    """Write the combined reports to six CSV directories. Materialize the input: it is read six times.

    If ``single_file`` is false, the per-title report, the only one that grows with the forum, is
    written as multiple part files.
    """

    def write_report(report: Report) -> None:
        report_df = reports_df.where(f"report = {literal(report.name)}").selectExpr(
            f"cast(report_key AS {report.key_type}) AS {report.header}",
            "positive AS Positive",
            "negative AS Negative",
        )
        use_single_file = single_file or report.name != "total"
        write_report_csv(report_df, report.path(folder), report.header, use_single_file)

    require_reports_absent(reports_df.sparkSession, folder)
    run_concurrently(
        reports_df.sparkSession,
        [partial(write_report, report) for report in REPORTS.values()],
    )


def read_report(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one published report as its typed key column, ``positive`` and ``negative``."""
    report = REPORTS[name]
    schema = f"{report.header} {report.key_type}, Positive double, Negative double"
    report_df = read_report_csv(spark, report.path(folder), schema)
    return report_df.toDF(report.header, "positive", "negative")


def read_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Read and union all six published reports as ``report``, ``report_key`` and the two rates."""
    report_dfs = [
        read_report(spark, folder, name).selectExpr(
            f"{literal(name)} AS report",
            f"string({report.header}) AS report_key",
            "positive",
            "negative",
        )
        for name, report in REPORTS.items()
    ]
    return reduce(DataFrame.unionByName, report_dfs)
