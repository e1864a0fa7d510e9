"""Score comments with a trained model and publish the six CSV reports."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from threadmood.execution import run_concurrently, materialize
from threadmood.jobs.deliveries import ingest_dump
from threadmood.model import SentimentModel
from threadmood.operators.corpus import Scored, score_corpus
from threadmood.operators.rates import six_reports
from threadmood.operators.versions import RECORD_SPECS
from threadmood.sources.reports import require_reports_absent, write_reports

log = logging.getLogger(__name__)


def publish_stacked(
    pending: DataFrame, folder: str, single_file: bool = True
) -> DataFrame:
    """Materialize the combined reports, write them as six CSV reports, and return them.

    Existing reports are never overwritten. The per-title report grows with the forum; if
    ``single_file`` is false, it is written in parallel as sorted part files.
    """
    require_reports_absent(pending.sparkSession, folder)
    reports = materialize(pending)
    write_reports(reports, folder, single_file)
    return reports


def publish_reports(scored: Scored, folder: str, single_file: bool = True) -> DataFrame:
    """Write the six CSV reports in one pass over the scored rows, and return them combined."""
    return publish_stacked(six_reports(scored), folder, single_file)


@dataclass(frozen=True)
class DumpReports:
    """The combined reports for a comment and a submission dump, with rejected line counts."""

    reports: DataFrame
    n_rejected: dict[str, int]


def reports_from_dumps(
    spark: SparkSession,
    comment_dump_path: str,
    submission_dump_path: str,
    model: SentimentModel,
    output_dir: str,
    single_file: bool = True,
) -> DumpReports:
    """Publish reports directly from two raw dumps. Invalid lines are counted and quarantined."""
    require_reports_absent(spark, output_dir)

    def ingest(name: str, dump_path: str) -> tuple[DataFrame, int]:
        table = ingest_dump(
            spark, dump_path, f"{output_dir}/{name}", RECORD_SPECS[name]
        )
        n_rejected = table.rejected().count()
        if n_rejected:
            log.warning("%s: set %d bad lines aside", dump_path, n_rejected)
        return table.rows(), n_rejected

    dump_paths = {"comments": comment_dump_path, "submissions": submission_dump_path}
    (comments, n_rejected_comments), (submissions, n_rejected_submissions) = (
        run_concurrently(
            spark,
            [
                partial(ingest, name, dump_path)
                for name, dump_path in dump_paths.items()
            ],
        )
    )
    reports = publish_reports(
        score_corpus(comments, submissions, model), output_dir, single_file
    )
    return DumpReports(
        reports,
        {"comments": n_rejected_comments, "submissions": n_rejected_submissions},
    )
