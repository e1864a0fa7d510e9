"""Command-line interface, run with ``python -m threadmood <command>`` or ``spark-submit``."""

from __future__ import annotations

import argparse
import dataclasses
import importlib
import inspect
import pkgutil
import sys
from collections.abc import Callable, Iterable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from threadmood import plans
from threadmood.jobs import deliveries, plots, publishing, sentiment, validation
from threadmood.jobs.config import LEGACY_RULES, JobConfig
from threadmood.jobs.refresh import IncrementalReports
from threadmood.jobs.resumable import ReportingRun
from threadmood.model import TARGETS
from threadmood.operators import sampling
from threadmood.operators.corpus import ScoredCorpus, score_corpus
from threadmood.operators.versions import RECORD_SPECS
from threadmood.plans.cleaning import sql_over_comments
from threadmood.sources import schemas, storage
from threadmood.sources.archive import Archive
from threadmood.sources.dumps import scan_lines
from threadmood.sources.labels import LABEL_HEADER
from threadmood.sources.models import describe_saved_model, save_model
from threadmood.sources.tables import read_parquet, read_parquet_stream
from threadmood.streaming.appends import (
    CommentScorer,
    DumpCleaningJob,
    CommentStoryJoinJob,
)
from threadmood.streaming.rates import DailyRates, LatestStateRates, StoryHours

Arguments = argparse.Namespace

_COMMENT_STREAMS = {
    "score": CommentScorer,
    "days": DailyRates,
    "hours": StoryHours,
    "states": LatestStateRates,
}


def get_named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the predefined queries in ``threadmood.plans``, keyed by name."""
    queries = {}
    for module_info in pkgutil.iter_modules(plans.__path__):
        module = importlib.import_module(f"{plans.__name__}.{module_info.name}")
        for name, func in inspect.getmembers(module, inspect.isfunction):
            is_public = func.__module__ == module.__name__ and not name.startswith("_")
            if is_public and func.__annotations__.get("return") == "DataFrame":
                queries[name] = func
    return dict(sorted(queries.items()))


def _open_archive(spark: SparkSession, args: Arguments) -> Archive:
    return Archive(spark, args.archive, getattr(args, "model", None))


def _load_scored_corpus(spark: SparkSession, args: Arguments) -> ScoredCorpus:
    archive = _open_archive(spark, args)
    archive.check("forum_comments", "forum_submissions")
    return score_corpus(archive.comments, archive.submissions, archive.model)


def _get_provided_options(args: Arguments, names: Iterable[str]) -> dict[str, object]:
    """Return the options in ``names`` that exist on ``args`` and are not None."""
    return {
        name: value
        for name in names
        if (value := getattr(args, name, None)) is not None
    }


def _build_config(args: Arguments) -> JobConfig:
    return JobConfig(
        **_get_provided_options(
            args, (field.name for field in dataclasses.fields(JobConfig))
        )
    )


def _deliver(result_df: DataFrame, args: Arguments) -> None:
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show(truncate=60)


def run(spark: SparkSession, args: Arguments) -> None:
    """Train, score, report and evaluate."""
    options = args.labels, args.label_column, not args.parts, _build_config(args)
    job = sentiment.run_sentiment_job(spark, args.archive, args.output, *options)
    job.areas.show()


def trial(spark: SparkSession, args: Arguments) -> None:
    """Run the full pipeline on sampled data."""
    sentiment.run_on_sample(
        _open_archive(spark, args), args.output, args.fraction
    ).areas.show()


def train(spark: SparkSession, args: Arguments) -> None:
    """Train and cross-validate a model on the stored labels, and save it."""
    archive = _open_archive(spark, args)
    archive.check("forum_comments", "comment_labels")
    storage.require_absent(spark, args.output)
    result = _build_config(args).train(archive.comments, archive.labels)
    save_model(result.model, args.output)
    for target in TARGETS:
        print(
            f"{target.name}: penalty {result.penalties[target]}, area {result.cv_auc(target)}"
        )


def describe(spark: SparkSession, args: Arguments) -> None:
    """Show a saved model's training parameters and evaluation metrics."""
    describe_saved_model(spark, args.model).show()


def score(spark: SparkSession, args: Arguments) -> None:
    """Write the scored stage."""
    _load_scored_corpus(spark, args).rows().write.parquet(args.output)


def publish(spark: SparkSession, args: Arguments) -> None:
    """Write the six CSV reports."""
    publishing.publish_reports(
        _load_scored_corpus(spark, args), args.output, not args.parts
    )


def publish_dumps(spark: SparkSession, args: Arguments) -> None:
    """Write the six CSV reports from two raw dumps, using only the archive's model."""
    model = _open_archive(spark, args).model
    result = publishing.reports_from_dumps(
        spark,
        args.comment_dump,
        args.submission_dump,
        model,
        args.output,
        not args.parts,
    )
    for name, count in result.n_rejected.items():
        print(f"{name}: {count} lines rejected")


def resume(spark: SparkSession, args: Arguments) -> None:
    """Write the reports in checkpointed stages, resuming where an earlier run stopped."""
    print(
        ReportingRun(
            _open_archive(spark, args), args.output, not args.parts
        ).report_folder()
    )


def refresh(spark: SparkSession, args: Arguments) -> None:
    """Incrementally update the scored stage and the reports from new dumps."""
    reports = IncrementalReports(
        _open_archive(spark, args), args.output, not args.parts
    )
    reports.apply(
        scan_lines(spark, args.comment_dump), scan_lines(spark, args.submission_dump)
    )
    print(reports.snapshots.current())


def plot(spark: SparkSession, args: Arguments) -> None:
    """Write the data table for each chart from published reports."""
    if args.scored:
        scored = read_parquet(spark, args.scored, schemas.SCORED_SCHEMA)
    else:
        scored = _load_scored_corpus(spark, args)
    shapes_df = _open_archive(spark, args).table("state_shapes")
    plots.plot_tables(args.reports, args.output, shapes_df, scored)


def clean(spark: SparkSession, args: Arguments) -> None:
    """Convert every comment in a dump to parsed text and n-grams."""
    output_path = args.save or storage.new_workspace(spark, "cleaned-dump")
    result = deliveries.sanitize_dump(spark, args.dump, output_path)
    print(f"wrote {output_path}; {result.n_unreadable} lines were unreadable")


def ingest(spark: SparkSession, args: Arguments) -> None:
    """Load a dump as the archive's comment or submission table."""
    table_path = f"{args.archive}/forum_{args.kind}"
    table = deliveries.ingest_dump(
        spark, args.dump, table_path, RECORD_SPECS[args.kind]
    )
    print(f"{table.rows().count()} lines accepted, {table.rejected().count()} rejected")


def merge(spark: SparkSession, args: Arguments) -> None:
    """Upsert a dump into the archive's comment or submission table."""
    name = f"forum_{args.kind}"
    spec = RECORD_SPECS[args.kind]
    archive = _open_archive(spark, args)
    lines_df = scan_lines(spark, args.dump)
    archive.check(name)
    table = deliveries.bootstrap_table(
        archive.table(name), f"{args.archive}/{name}", spec
    )
    deliveries.merge_dump(lines_df, table, spec).groupBy("action").count().show()


def validate(spark: SparkSession, args: Arguments) -> None:
    """Validate the archive and write the rows that violate a rule."""
    validation.validate_inputs(_open_archive(spark, args), args.output).show()


def sql(spark: SparkSession, args: Arguments) -> None:
    """Run a SQL query against the comments and submissions tables."""
    _deliver(sql_over_comments(spark, args.archive, args.statement), args)


def query(spark: SparkSession, args: Arguments) -> None:
    """Run a predefined query."""
    _deliver(get_named_queries()[args.name](spark, args.archive), args)


def stream(spark: SparkSession, args: Arguments) -> None:
    """Run a streaming job over the Parquet files that arrive in a directory."""
    trigger = {"availableNow": True} if args.once else None
    if args.job == "clean":
        job = DumpCleaningJob(spark, args.output, trigger=trigger)
        input_schemas = {"lines": schemas.DUMP_LINES_SCHEMA}
    elif args.job == "match":
        options = _get_provided_options(args, ["lanes", "disorder"])
        job = CommentStoryJoinJob(spark, args.output, trigger=trigger, **options)
        input_schemas = {
            "comments": schemas.COMMENTS_SCHEMA,
            "submissions": schemas.SUBMISSIONS_SCHEMA,
        }
    else:
        archive = _open_archive(spark, args)
        job_cls = _COMMENT_STREAMS[args.job]
        job = job_cls(
            spark, args.output, archive.submissions, archive.model, trigger=trigger
        )
        input_schemas = {"comments": schemas.COMMENTS_SCHEMA}
    streams = [
        read_parquet_stream(
            spark, f"{args.archive}/incoming/{name}", schema, args.max_files
        )
        for name, schema in input_schemas.items()
    ]
    queries = job.start(*streams)
    # Poll each query in turn so that a failure in any of them is raised.
    while not all([q.awaitTermination(1) for q in queries]):
        continue


def _build_parser() -> argparse.ArgumentParser:
    argument_specs = {
        "archive": {"help": "the folder of the forum's tables"},
        "output": {"help": "the folder to write to"},
        "model": {"help": "a trained model's folder"},
        "reports": {"help": "the folder of the six CSV reports"},
        "dump": {"help": "a JSON-lines file or a folder of them, plain or bzip2"},
        "comment_dump": {"help": "JSON lines of comments"},
        "submission_dump": {"help": "JSON lines of submissions"},
        "kind": {"choices": list(RECORD_SPECS)},
        "job": {"choices": ["clean", *_COMMENT_STREAMS, "match"]},
        "name": {
            "choices": list(get_named_queries()),
            "metavar": "name",
            "help": "%(choices)s",
        },
        "statement": {"help": "the query, which may call three() and sanitize()"},
        "--labels": {
            "help": "the raters' CSV file (default: labels.csv in the archive)"
        },
        "--label-column": {
            "default": LABEL_HEADER,
            "help": "the header of the label column",
        },
        "--model": {
            "help": "a trained model's folder (default: the archive's model_terms)"
        },
        "--scored": {"help": "a saved scored stage, to spare scoring again"},
        "--penalties": {
            "nargs": "+",
            "type": float,
            "help": "the L2 penalties to choose from",
        },
        "--thresholds": {
            "nargs": 2,
            "type": float,
            "help": "the positive and the negative one",
        },
        "--min-term-rows": {"type": int, "help": "the labeled rows that a term needs"},
        "--train-share": {
            "type": float,
            "help": "the share of the labeled rows to learn from",
        },
        "--folds": {"type": int, "help": "the number of cross-validation folds"},
        "--max-iterations": {"type": int, "help": "the most steps of a fit"},
        "--seed": {"type": int, "help": "the seed of the split and the folds"},
        "--regions": {
            "nargs": "+",
            "help": "the flairs of the state report (default: US states)",
        },
        "--tz": {"help": "the time zone of the daily report (default: UTC)"},
        "--legacy": {
            "dest": "rules",
            "action": "store_const",
            "const": LEGACY_RULES,
            "help": "filter, pair and evaluate under the legacy rules",
        },
        "--lanes": {
            "type": int,
            "help": "match: how many tasks share one story's comments",
        },
        "--disorder": {
            "type": int,
            "help": "match: by how many seconds rows may be out of order",
        },
        "--fraction": {
            "type": float,
            "default": sampling.FRACTION,
            "help": "the sample's size",
        },
        "--parts": {
            "action": "store_true",
            "help": "write the report by title in parts",
        },
        "--save": {"help": "a new folder for the result"},
        "--max-files": {"type": int, "help": "the most files to take into one batch"},
        "--once": {
            "action": "store_true",
            "help": "stop when the files at hand are done",
        },
    }
    training_options = (
        "--thresholds --min-term-rows --train-share --folds --penalties --max-iterations --seed"
        " --legacy"
    )
    commands = {
        run: f"archive output --labels --label-column --parts --regions --tz {training_options}",
        trial: "archive output --fraction",
        train: f"archive output {training_options}",
        describe: "model",
        score: "archive output --model",
        publish: "archive output --model --parts",
        publish_dumps: "archive comment_dump submission_dump output --model --parts",
        resume: "archive output --model --parts",
        refresh: "archive comment_dump submission_dump output --model --parts",
        plot: "archive reports output --model --scored",
        clean: "dump --save",
        ingest: "archive kind dump",
        merge: "archive kind dump",
        validate: "archive output",
        sql: "archive statement --save",
        query: "archive name --save",
        stream: "archive job output --model --max-files --once --lanes --disorder",
    }
    parser = argparse.ArgumentParser(
        prog="threadmood", description="Forum sentiment on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for action, arg_names in commands.items():
        command = action.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            command, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        for name in arg_names.split():
            subparser.add_argument(name, **argument_specs[name])
    return parser


def _get_session() -> SparkSession:
    """Get or create the session. In local mode, default to one shuffle partition per core."""
    spark = SparkSession.builder.appName("threadmood").getOrCreate()
    sc = spark.sparkContext
    conf_key = "spark.sql.shuffle.partitions"
    if sc.master.startswith("local") and spark.conf.get(conf_key, None) is None:
        spark.conf.set(conf_key, sc.defaultParallelism)
    return spark


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. Return 1 on missing input, a schema mismatch or existing output."""
    args = _build_parser().parse_args(argv)
    try:
        args.action(_get_session(), args)
    except (OSError, schemas.SchemaError, AnalysisException) as error:
        print(f"threadmood: {error}", file=sys.stderr)
        return 1
    return 0
