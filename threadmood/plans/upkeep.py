"""Archive maintenance queries: dump upserts, input validation and trial runs on samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from threadmood.functions.syntax import double, literal
from threadmood.jobs import deliveries, sentiment, validation
from threadmood.jobs.refresh import IncrementalReports
from threadmood.model import TARGET_NAMES
from threadmood.operators import quality
from threadmood.operators.grouping import aggregate
from threadmood.operators.versions import COMMENT, SUBMISSION
from threadmood.sources.archive import Archive
from threadmood.sources.storage import new_workspace


def merge_comment_dump(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the comment dump into a copy of the comments table, keeping the latest version."""
    archive = Archive(spark, folder)
    table = deliveries.bootstrap_table(
        archive.comments, new_workspace(spark, "comments"), COMMENT
    )
    return deliveries.merge_dump(archive.table("comment_dump"), table, COMMENT)


def merge_submission_dump(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the submission dump into a copy of the submissions table, keeping the latest version."""
    archive = Archive(spark, folder)
    table = deliveries.bootstrap_table(
        archive.submissions, new_workspace(spark, "stories"), SUBMISSION
    )
    return deliveries.merge_dump(archive.table("submission_dump"), table, SUBMISSION)


def refresh_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Score the stored tables, then incrementally update the stage and reports from both dumps."""
    archive = Archive(spark, folder)
    incremental = IncrementalReports(archive, new_workspace(spark, "live-reports"))
    incremental.apply(archive.table("comment_dump"), archive.table("submission_dump"))
    return incremental.reports()


def validate_inputs(spark: SparkSession, folder: str) -> DataFrame:
    """Validate comments, submissions and labels, write failing rows, and count them by rule."""
    return validation.validate_inputs(
        Archive(spark, folder), new_workspace(spark, "failures")
    )


def filter_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Report why each comment is kept or dropped under the current and legacy sarcasm rules."""
    archive = Archive(spark, folder)
    return quality.filter_funnel(archive.comments, archive.submissions)


def suspect_days(spark: SparkSession, folder: str) -> DataFrame:
    """Return days with anomalous timestamps or no comments."""
    return quality.suspect_days(Archive(spark, folder).comments)


def sample_inputs(spark: SparkSession, folder: str) -> DataFrame:
    """Write 20% samples of comments and submissions, and count source and sampled rows per id."""
    archive = Archive(spark, folder)
    sampled_archive = sentiment.write_samples(archive, new_workspace(spark, "samples"))

    def tag_ids(table_name: str) -> DataFrame:
        source_expr = f"{literal(table_name)} AS source"
        stored_df = archive.table(table_name).selectExpr(
            source_expr, "id", "false AS drawn"
        )
        return stored_df.union(
            sampled_archive.table(table_name).selectExpr(
                source_expr, "id", "true AS drawn"
            )
        )

    ids_df = tag_ids("forum_comments").union(tag_ids("forum_submissions"))
    count_exprs = {"n_rows": "count_if(NOT drawn)", "n_drawn": "count_if(drawn)"}
    return aggregate(ids_df, ["source", "id"], **count_exprs)


def sampled_trial_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run the job on 20% samples and return the six reports with both holdout AUCs on each row."""
    run = sentiment.run_on_sample(Archive(spark, folder), new_workspace(spark, "trial"))
    auc_by_target = dict(run.areas.selectExpr("target", "auc").collect())
    auc_exprs = (
        f"{double(auc_by_target[name])} AS {name}_auc" for name in TARGET_NAMES
    )
    return run.reports.selectExpr("*", *auc_exprs)
