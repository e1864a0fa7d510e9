"""End-to-end job: train both classifiers, score the corpus, publish reports and evaluate."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from threadmood.execution import run_concurrently
from threadmood.functions.syntax import double
from threadmood.jobs.config import JobConfig
from threadmood.jobs.publishing import publish_stacked
from threadmood.model import TARGET_NAMES
from threadmood.operators import evaluation, roc
from threadmood.operators.examples import SEED
from threadmood.operators.sampling import FRACTION, sample_inputs
from threadmood.operators.training import TrainingResult
from threadmood.sources import storage
from threadmood.sources.archive import Archive
from threadmood.sources.labels import LABEL_HEADER, project_labels, scan_labels_csv
from threadmood.sources.models import save_model
from threadmood.sources.reports import require_reports_absent
from threadmood.sources.tables import stage_parquet


@dataclass(frozen=True)
class SentimentRun:
    """Results of a run: the combined reports and each classifier's holdout ROC curve and AUC."""

    training: TrainingResult
    reports: DataFrame
    curves: DataFrame
    areas: DataFrame

    def summary(self) -> DataFrame:
        """Return the reports with the vocabulary size and both holdout AUCs added to each row."""
        auc_by_target = dict(self.areas.select("target", "auc").collect())
        auc_columns = (
            f"{double(auc_by_target[name])} AS auc_{name}" for name in TARGET_NAMES
        )
        return self.reports.selectExpr(
            "*", f"{self.training.features.n_features}L n_terms", *auc_columns
        )


def holdout_roc_points(training: TrainingResult, target_class: int = 1) -> DataFrame:
    """Compute the ROC points of a trained model on its holdout set."""
    outcomes = evaluation.holdout_outcomes(
        training.features.examples, training.model, target_class
    )
    return roc.roc_points(outcomes)


def run_sentiment_pipeline(
    comments: DataFrame,
    submissions: DataFrame,
    labels: DataFrame,
    output_dir: str,
    single_file: bool = True,
    config: JobConfig = JobConfig(),
) -> SentimentRun:
    """Run the job on the given DataFrames.

    Writes six CSV reports, ``model``, and the ``roc_curve`` and ``roc_auc`` tables to ``output_dir``.
    """
    spark = comments.sparkSession
    require_reports_absent(spark, output_dir)
    storage.require_absent(
        spark, f"{output_dir}/model", f"{output_dir}/roc_curve", f"{output_dir}/roc_auc"
    )
    training = config.train(comments, labels)
    lazy_reports = config.reports(comments, submissions, training.model)

    def evaluate() -> tuple[DataFrame, DataFrame]:
        points = holdout_roc_points(training, config.rules.roc_class)
        return (
            stage_parquet(roc.roc_curve(points), f"{output_dir}/roc_curve"),
            stage_parquet(roc.roc_auc(points), f"{output_dir}/roc_auc"),
        )

    reports, (roc_curves, auc_scores), _ = run_concurrently(
        spark,
        [
            partial(publish_stacked, lazy_reports, output_dir, single_file),
            evaluate,
            partial(save_model, training.model, f"{output_dir}/model"),
        ],
    )
    return SentimentRun(training, reports, roc_curves, auc_scores)


def run_sentiment_job(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    labels_csv: str | None = None,
    label_column: str = LABEL_HEADER,
    single_file: bool = True,
    config: JobConfig = JobConfig(),
) -> SentimentRun:
    """Run the job on an archive and a CSV file of rater labels.

    The file defaults to the archive's ``labels.csv``; if that is missing, the stored labels are used.
    """
    archive = Archive(spark, input_dir)
    labels_path = labels_csv or f"{input_dir}/labels.csv"
    archive.check("forum_comments", "forum_submissions")
    if labels_csv or storage.exists(spark, labels_path):
        labels = project_labels(
            scan_labels_csv(spark, labels_path), label_col=label_column
        )
    else:
        labels = archive.labels
    tables = archive.comments, archive.submissions, labels
    return run_sentiment_pipeline(*tables, output_dir, single_file, config)


def write_samples(
    archive: Archive, output_dir: str, fraction: float = FRACTION, seed: int = SEED
) -> Archive:
    """Sample comments and submissions with replacement, and write them as a new archive."""
    sample_archive = Archive(archive.spark, output_dir)
    samples = sample_inputs(archive.comments, archive.submissions, fraction, seed)
    paths = map(sample_archive.path, ("forum_comments", "forum_submissions"))
    run_concurrently(
        archive.spark, [partial(df.write.parquet, p) for df, p in zip(samples, paths)]
    )
    return sample_archive


def run_on_sample(
    archive: Archive, output_dir: str, fraction: float = FRACTION, seed: int = SEED
) -> SentimentRun:
    """Run the job on a sample, persisted under ``samples`` so the archive is read only once."""
    sample_archive = write_samples(archive, f"{output_dir}/samples", fraction, seed)
    tables = sample_archive.comments, sample_archive.submissions, archive.labels
    return run_sentiment_pipeline(*tables, output_dir, single_file=False)
