"""Save and load sentiment models.

``terms`` is a Parquet table of the vocabulary with both weights. ``classifiers`` is JSON, with one
line per target, and is written last: a directory without it is an incomplete save.
"""

from __future__ import annotations

from dataclasses import asdict, fields

from pyspark.sql import DataFrame, SparkSession

from threadmood.model import TARGETS, SentimentModel, Target, TrainingMetadata
from threadmood.sources import schemas, storage
from threadmood.sources.constants import create_dataframe
from threadmood.sources.tables import read_parquet

_DESCRIPTION_SCHEMA = (
    "target string, penalty double, max_iterations int, n_folds int, threshold double,"
    " n_labeled bigint, n_terms bigint, n_train bigint, cv_auc double"
)
_CLASSIFIER_SCHEMA = f"{_DESCRIPTION_SCHEMA}, intercept double, orders array<int>"


def _classifier_metadata(model: SentimentModel, schema: str) -> DataFrame:
    shared_values = {"n_terms": model.terms.count(), "orders": model.orders}
    column_names = [column.split()[0] for column in schema.split(",")]

    def build_row(target: Target) -> list:
        target_values = {
            "intercept": model.intercepts[target],
            "threshold": model.thresholds[target],
        }
        values = {
            "target": target.name,
            **shared_values,
            **target_values,
            **asdict(model.records[target]),
        }
        return [values[name] for name in column_names]

    return create_dataframe(model.terms.sparkSession, map(build_row, TARGETS), schema)


def describe_model(model: SentimentModel) -> DataFrame:
    """Return each classifier's hyperparameters and validation metrics, null where not recorded."""
    return _classifier_metadata(model, _DESCRIPTION_SCHEMA)


def save_model(model: SentimentModel, folder: str) -> None:
    """Write the vocabulary, classifiers and training metadata to a new directory."""
    storage.require_absent(
        model.terms.sparkSession, f"{folder}/terms", f"{folder}/classifiers"
    )
    model.terms.coalesce(1).write.parquet(f"{folder}/terms")
    _classifier_metadata(model, _CLASSIFIER_SCHEMA).coalesce(1).write.json(
        f"{folder}/classifiers"
    )


def load_model(spark: SparkSession, folder: str) -> SentimentModel:
    """Load a saved model from its directory."""
    path = f"{folder}/classifiers"
    rows = (
        spark.read.json(path, _CLASSIFIER_SCHEMA).collect()
        if storage.exists(spark, path)
        else []
    )
    classifiers = {row.target: row for row in rows}
    if set(classifiers) != {target.name for target in TARGETS}:
        raise FileNotFoundError(f"no complete model in {folder}")
    metadata_fields = [field.name for field in fields(TrainingMetadata)]
    return SentimentModel(
        read_parquet(spark, f"{folder}/terms", schemas.MODEL_TERMS_SCHEMA),
        intercepts={target: classifiers[target.name].intercept for target in TARGETS},
        thresholds={target: classifiers[target.name].threshold for target in TARGETS},
        orders=tuple(rows[0].orders),
        records={
            t: TrainingMetadata(
                *(classifiers[t.name][name] for name in metadata_fields)
            )
            for t in TARGETS
        },
    )


def describe_saved_model(spark: SparkSession, folder: str) -> DataFrame:
    """Describe a saved model without reading labels or retraining."""
    return describe_model(load_model(spark, folder))


def persist_model(model: SentimentModel, folder: str) -> SentimentModel:
    """Save a model and return the reloaded copy."""
    save_model(model, folder)
    return load_model(model.terms.sparkSession, folder)
