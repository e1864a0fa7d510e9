"""Ingest JSON Lines dumps: load a new table, upsert into an existing one, or clean the text."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from threadmood.execution import get_shuffle_partitions
from threadmood.operators.text import sanitize_table
from threadmood.operators.versions import RecordSpec, merge_versions
from threadmood.sources import dumps, schemas, storage
from threadmood.sources.tables import REJECTED, ROWS, SnapshotTable, read_parquet

log = logging.getLogger(__name__)


def ingest_dump(
    spark: SparkSession, dump_path: str, table_path: str, spec: RecordSpec
) -> SnapshotTable:
    """Load a dump into a typed table and quarantine invalid lines.

    A rerun replaces the table instead of appending to it.
    """
    validated = dumps.validate_lines(dumps.scan_lines(spark, dump_path), spec.schema)
    table = SnapshotTable(spark, table_path, spec.schema)
    with table.publish() as snapshot:
        dumps.stage_lines(validated, spec.schema, snapshot)
    return table


def bootstrap_table(
    source_df: DataFrame, table_path: str, spec: RecordSpec
) -> SnapshotTable:
    """Initialize a merge target table with a copy of ``source_df``, unless it already exists."""
    table = SnapshotTable(source_df.sparkSession, table_path, spec.schema)
    if table.latest() is None:
        with table.publish() as snapshot:
            source_df.select(spec.schema.names).write.parquet(f"{snapshot}/{ROWS}")
    return table


def merge_dump(lines: DataFrame, table: SnapshotTable, spec: RecordSpec) -> DataFrame:
    """Upsert dump lines into a table and return the resulting rows with each row's ``action``.

    The latest version of each id is kept, so the merge is idempotent. Readers see the previous
    snapshot until the new one is complete. The first merge buckets the table by ``id``, with one
    bucket per shuffle partition, so later merges shuffle only the incoming records.
    """
    validated = dumps.validate_lines(lines, spec.schema)
    existing = table.rows()
    n_buckets = table.n_buckets() or get_shuffle_partitions(table.spark)
    with table.publish() as snapshot:
        incoming = dumps.stage_lines(validated, spec.schema, snapshot, part="delivered")
        return table.write_buckets(
            merge_versions(existing, incoming, spec), snapshot, n_buckets
        )


@dataclass(frozen=True)
class CleanedDump:
    """The cleaned records of a dump and the number of lines that were not valid JSON objects."""

    records: DataFrame
    n_unreadable: int


def sanitize_dump(
    spark: SparkSession, dump_path: str, output_dir: str | None = None
) -> CleanedDump:
    """Clean every record that has a body in a plain or bzip2 dump, including those without an id.

    Records and malformed lines are written to ``output_dir``, by default a new shared directory.
    """
    output_dir = output_dir or storage.new_workspace(spark, "cleaned-dump")
    parsed = dumps.parse_json_lines(
        dumps.scan_lines(spark, dump_path), schemas.COMMENT_BODIES_SCHEMA
    )
    filtered = parsed.where("body IS NOT NULL OR fault IS NOT NULL")
    cleaned = sanitize_table(filtered).withColumnRenamed("fault", "reason")
    records = dumps.stage_lines(cleaned, schemas.SANITIZED_SCHEMA, output_dir)
    n_unreadable = read_parquet(
        spark, f"{output_dir}/{REJECTED}", schemas.REJECTED_LINES_SCHEMA
    ).count()
    if n_unreadable:
        log.warning("%s: skipped %d unreadable lines", dump_path, n_unreadable)
    return CleanedDump(records, n_unreadable)
