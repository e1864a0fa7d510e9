"""Deduplication and upsert logic for versioned comment and story records."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import takewhile

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from threadmood.execution import materialize
from threadmood.operators.bloom import split_by_keys
from threadmood.operators.grouping import aggregate
from threadmood.sources import schemas


@dataclass(frozen=True)
class RecordSpec:
    """The schema of a table keyed by ``id``, and the column precedence used to deduplicate it.

    The highest version is kept, with nulls sorting lowest. All non-key columns are compared, so the
    result is deterministic regardless of arrival order.
    """

    schema: StructType
    precedence: tuple[str, ...]

    def version(self, *payload: str) -> str:
        """Return a struct expression that orders versions, with any ``payload`` fields appended."""
        return f"struct({', '.join(self.precedence + payload)})"

    @property
    def stamp(self) -> str:
        """A struct of the leading numeric version columns. Text columns are only needed on ties."""
        numeric_cols = takewhile(
            lambda name: self.schema[name].dataType == schemas.LONG, self.precedence
        )
        return f"struct({', '.join(numeric_cols)})"

    def unpacked(self, version_col: str) -> list[str]:
        """Return expressions that flatten ``id`` and a version struct into schema column order."""
        return [
            name if name == "id" else f"{version_col}.{name}"
            for name in self.schema.names
        ]


COMMENT = RecordSpec(
    schemas.COMMENTS_SCHEMA,
    (
        "retrieved_on",
        "score",
        "gilded",
        "created_utc",
        "body",
        "link_id",
        "author_flair_text",
    ),
)
SUBMISSION = RecordSpec(
    schemas.SUBMISSIONS_SCHEMA, ("retrieved_on", "score", "created_utc", "title")
)
RECORD_SPECS = {"comments": COMMENT, "submissions": SUBMISSION}


def latest_versions(df: DataFrame, spec: RecordSpec) -> DataFrame:
    """Return the latest version of each id, using partial aggregation before the shuffle."""
    latest_df = aggregate(df, ["id"], winner=f"max({spec.version()})")
    return latest_df.selectExpr(*spec.unpacked("winner"))


def merge_versions(
    existing_df: DataFrame, incoming_df: DataFrame, spec: RecordSpec
) -> DataFrame:
    """Upsert by id, setting ``action`` to ``inserted``, ``updated`` or ``unchanged``.

    The latest version of each id is kept. If ``existing_df`` is bucketed by ``id``, only
    ``incoming_df`` is shuffled.
    """
    old_df = aggregate(existing_df, ["id"], old=f"max({spec.version()})")
    new_df = aggregate(incoming_df, ["id"], new=f"max({spec.version()})")
    action_expr = "if(old IS NULL, 'inserted', if(new > old, 'updated', 'unchanged'))"
    merged_df = old_df.join(new_df, "id", "full").selectExpr(
        "*", "greatest(old, new) AS winner"
    )
    return merged_df.selectExpr(*spec.unpacked("winner"), f"{action_expr} AS action")


def changed_versions(
    existing_df: DataFrame, incoming_df: DataFrame, spec: RecordSpec
) -> DataFrame:
    """Return the latest incoming version of each id that is new or supersedes all existing ones.

    A prefilter keeps almost all existing rows with other ids out of the shuffle. Existing text
    columns are read only if some id ties on ``spec.stamp``.
    """
    candidates_df, _ = split_by_keys(existing_df, incoming_df, "id")
    max_stamps_df = aggregate(candidates_df, ["id"], to_beat=f"max({spec.stamp})")
    joined_df = materialize(
        latest_versions(incoming_df, spec).join(max_stamps_df, "id", "left")
    )
    newer_df = joined_df.where(f"to_beat IS NULL OR {spec.stamp} > to_beat").drop(
        "to_beat"
    )
    tied_df = joined_df.where(f"{spec.stamp} = to_beat")
    if tied_df.isEmpty():
        return newer_df
    updated_df = merge_versions(candidates_df, tied_df, spec).where(
        "action = 'updated'"
    )
    return newer_df.union(updated_df.drop("action"))
