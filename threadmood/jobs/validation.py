"""Schema and data quality checks to run on an archive before a long job."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame

from threadmood.execution import run_concurrently
from threadmood.functions.syntax import literal
from threadmood.operators import quality
from threadmood.operators.grouping import aggregate, pad_missing_groups
from threadmood.sources.archive import Archive
from threadmood.sources.tables import stage_parquet


def _validate_source(
    archive: Archive, source: str, rules: quality.RuleSet, output: str
) -> DataFrame:
    table = archive.table(source)
    failures = stage_parquet(rules.failures(*table.columns), f"{output}/{source}")
    padded = pad_missing_groups(
        failures.selectExpr("rule", "true AS failed"), rule=list(rules.broken_if)
    )
    return aggregate(padded, ["rule"], n_failed="count(failed)").selectExpr(
        f"{literal(source)} AS source",
        "rule",
        f"{table.count()}L AS n_rows",
        "n_failed",
    )


def validate_inputs(archive: Archive, output: str) -> DataFrame:
    """Count failing rows per ``source`` and ``rule``, and write each with the rule it violates.

    A missing or mistyped column raises a SchemaError before anything is written.
    """
    archive.check("forum_comments", "forum_submissions", "comment_labels")
    comments = archive.comments
    submissions = archive.submissions
    rules = {
        "forum_comments": quality.comment_rules(comments, submissions),
        "forum_submissions": quality.submission_rules(submissions),
        "comment_labels": quality.label_rules(
            archive.table("comment_labels"), comments
        ),
    }
    checks = [
        partial(_validate_source, archive, source, rules[source], output)
        for source in rules
    ]
    return reduce(DataFrame.union, run_concurrently(archive.spark, checks))
