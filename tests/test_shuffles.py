"""With broadcast joins disabled, few comment bodies are shuffled and partitions stay balanced."""

import random

import pytest

from tests.support import (
    bag,
    comment,
    configured,
    create_dump_lines_df,
    max_partition_fraction,
    get_physical_plan,
    table,
    create_word_model,
    write_archive,
)
from threadmood.jobs.deliveries import bootstrap_table, merge_dump
from threadmood.operators.columns import count_story_copies
from threadmood.operators.corpus import score_corpus
from threadmood.operators.examples import counted_examples
from threadmood.operators.joins import join_predictions
from threadmood.operators.versions import COMMENT, merge_versions
from threadmood.sources import schemas
from threadmood.sources.archive import Archive
from threadmood.streaming.rates import DailyRates

pytestmark = pytest.mark.usefixtures("shuffled_joins")

N_COMMENTS = 2_000


@pytest.fixture(scope="module")
def forum(spark, tmp_path_factory):
    """An archive with 5% of comments labeled. Of 100 stories, one is missing and one duplicated."""
    comments = [
        comment(str(i), random.Random(i).randbytes(100).hex(), str(i % 100))
        for i in range(N_COMMENTS)
    ]
    tables = {
        "forum_comments": comments,
        "forum_submissions": [{"id": str(max(i, 1))} for i in range(100)],
        "comment_labels": [
            {"input_id": row["id"], "sentiment": "1"} for row in comments[::20]
        ],
    }
    return Archive(spark, write_archive(tmp_path_factory.mktemp("forum"), **tables))


def count_shuffled_bodies(df) -> tuple[int, int]:
    """Run a query and return its row count and the number of shuffled rows with a body column."""

    def sum_shuffle_records(node) -> int:
        children = node.children()
        total = sum(
            sum_shuffle_records(children.apply(i)) for i in range(children.size())
        )
        if node.nodeName() == "Exchange" and "body" in node.schema().json():
            total += node.metrics().apply("shuffleRecordsWritten").value()
        return total

    with configured(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        return len(df.collect()), sum_shuffle_records(
            df._jdf.queryExecution().executedPlan()
        )


def test_label_join_shuffles_only_labeled_bodies(forum):
    n_rows, n_shuffled = count_shuffled_bodies(
        counted_examples(forum.comments, forum.labels)
    )
    assert n_rows == 100 and 100 <= n_shuffled < 110


def test_story_join_shuffles_only_comments_of_missing_or_duplicate_stories(
    spark, forum
):
    texts = score_corpus(
        forum.comments, forum.submissions, create_word_model(spark)
    ).texts()
    assert count_shuffled_bodies(texts) == (N_COMMENTS - 20, 40)
    assert bag(texts.select("copies")) == {(1,): N_COMMENTS - 40, (2,): 20}


def test_second_merge_does_not_shuffle_target_table(spark, forum, tmp_path):
    target_table = bootstrap_table(forum.comments, str(tmp_path), COMMENT)
    merge_dump(create_dump_lines_df(spark, {"id": "new"}), target_table, COMMENT)
    updates = table(
        spark, schemas.COMMENTS_SCHEMA, [comment("7", "edited", retrieved_on=1)]
    )
    merged = merge_versions(target_table.rows(), updates, COMMENT)
    assert count_shuffled_bodies(merged) == (N_COMMENTS + 1, 1)
    assert merged.where("action != 'unchanged'").select("id", "body").collect() == [
        ("7", "edited")
    ]


def test_micro_batches_do_not_shuffle_stories(spark, forum, tmp_path):
    job = DailyRates(spark, str(tmp_path), forum.submissions, create_word_model(spark))
    assert "Exchange" not in get_physical_plan(count_story_copies(job.stories))


def test_prediction_join_balances_hot_id_from_single_partition(spark):
    df = spark.range(0, 8_000, 1, 16).selectExpr(
        "string(greatest(id, 499)) id", "1 pos", "0 neg"
    )
    with configured(spark, {"spark.sql.shuffle.partitions": "16"}):
        joined = join_predictions(df.drop("neg"), df.drop("pos"))
        assert (
            max_partition_fraction(joined) < 0.25 and joined.count() == 500**2 + 7_500
        )
