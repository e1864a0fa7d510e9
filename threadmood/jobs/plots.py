"""Analysis job that builds one table per chart from the published reports."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame

from threadmood.execution import run_concurrently
from threadmood.functions.syntax import literal
from threadmood.operators import charts
from threadmood.operators.corpus import Scored
from threadmood.sources import storage
from threadmood.sources.reports import read_report
from threadmood.sources.tables import stage_parquet

# Maps each chart name to its x-axis column.
PLOT_AXES = {
    "time": "date",
    "map": "vertex_id",
    "story_score": "submission_score",
    "comment_score": "comment_score",
    "gilded": "pool",
}


def plot_tables(
    report_dir: str, output_dir: str, shapes: DataFrame, scored: Scored
) -> dict[str, DataFrame]:
    """Read the CSV reports and write one Parquet table per chart to ``output_dir/<chart name>``.

    The award chart also needs the scored rows: the reports contain only percentages, which cannot
    be re-aggregated across award levels.
    """
    spark = shapes.sparkSession
    storage.require_absent(spark, *(f"{output_dir}/{name}" for name in PLOT_AXES))
    load_report = partial(read_report, spark, report_dir)
    builders = {
        "time": lambda: charts.daily_series(load_report("day")),
        "map": lambda: charts.state_map_vertices(load_report("state"), shapes),
        "story_score": lambda: load_report("story_score").where(
            "submission_score IS NOT NULL"
        ),
        "comment_score": lambda: load_report("comment_score").where(
            "comment_score IS NOT NULL"
        ),
        "gilded": lambda: charts.rate_by_award_group(scored),
    }

    def write_table(name: str) -> DataFrame:
        return stage_parquet(builders[name](), f"{output_dir}/{name}")

    return dict(
        zip(
            builders,
            run_concurrently(spark, [partial(write_table, name) for name in builders]),
        )
    )


def stack_plots(tables: dict[str, DataFrame]) -> DataFrame:
    """Union the chart tables into ``plot``, a string ``x``, the rates and the map ``difference``."""
    projections = [
        table.selectExpr(
            f"{literal(name)} AS plot",
            f"string({PLOT_AXES[name]}) AS x",
            "positive",
            "negative",
            "difference" if name == "map" else "double(NULL) AS difference",
        )
        for name, table in tables.items()
    ]
    return reduce(DataFrame.unionByName, projections)
