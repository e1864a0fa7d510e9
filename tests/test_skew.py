"""Hot keys and heavily duplicated rows are distributed across tasks without losing rows."""

from itertools import accumulate

import pytest

from tests.support import bag, configured, max_partition_fraction, get_physical_plan
from threadmood.execution import expand_copies, spread
from threadmood.functions.registry import run_sql_with_views
from threadmood.operators.grouping import running_totals, top_per_group
from threadmood.operators.skew import skew_join, find_hot_keys
from threadmood.plans.cleaning import COMMENTS_WITH_STORIES

N_ROWS = 60_000


@pytest.fixture
def many_partitions(spark):
    settings = {
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.enabled": "false",
    }
    with configured(spark, settings):
        yield


def create_skewed_df(spark, n_rows=N_ROWS, hot="'hot'", name="row"):
    """Create a DataFrame in which a third of the rows share one key."""
    key_expr = f"if(id % 3 = 0, {hot}, string(id % 1000)) AS key"
    return spark.range(0, n_rows, 1, 16).selectExpr(key_expr, f"id AS {name}")


def even(spark):
    return spark.range(900).selectExpr(
        "if(id = 0, 'hot', string(id)) AS key", "id AS partner"
    )


def test_only_hot_keys_get_salt_buckets(spark, many_partitions):
    salt_buckets = find_hot_keys(create_skewed_df(spark), "key")
    assert list(salt_buckets) == ["hot"] and salt_buckets["hot"] >= 16 / 3
    assert find_hot_keys(create_skewed_df(spark, 0), "key") == {}


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, shuffled_joins, how):
    left = create_skewed_df(spark, 3_000).union(
        create_skewed_df(spark, 3_000, hot="NULL")
    )
    salted = skew_join(left, even(spark), "key", how)
    assert "_left_lane" in get_physical_plan(salted)
    assert bag(salted) == bag(left.join(even(spark), "key", how))


def test_skew_join_handles_hot_key_on_both_sides(spark, shuffled_joins):
    left = create_skewed_df(spark, 300)
    right = create_skewed_df(spark, 150, name="partner")
    salted = skew_join(left, right, "key")
    assert "_left_lane" in get_physical_plan(
        salted
    ) and "_right_lane" in get_physical_plan(salted)
    assert bag(salted) == bag(left.join(right, "key"))


def test_skew_join_balances_hot_key_from_single_partition(spark, shuffled_joins):
    df = spark.range(0, 1_500, 1, 3).selectExpr(
        "greatest(id, 499) AS key", "'copy' AS row"
    )
    with configured(spark, {"spark.sql.shuffle.partitions": "16"}):
        joined = skew_join(df, df.toDF("key", "partner"), "key")
        assert (
            max_partition_fraction(joined) < 0.25 and joined.count() == 500**2 + 1_000
        )


def test_skew_join_splits_hot_key_across_partitions(
    spark, shuffled_joins, many_partitions
):
    assert (
        max_partition_fraction(create_skewed_df(spark).join(even(spark), "key")) > 1 / 3
    )
    assert (
        max_partition_fraction(skew_join(create_skewed_df(spark), even(spark), "key"))
        < 0.2
    )
    assert (
        max_partition_fraction(skew_join(even(spark), create_skewed_df(spark), "key"))
        < 0.2
    )
    assert (
        max_partition_fraction(
            skew_join(create_skewed_df(spark, hot="NULL"), even(spark), "key", "left")
        )
        < 0.2
    )


def test_small_table_is_broadcast_without_salting(spark):
    plan = get_physical_plan(skew_join(create_skewed_df(spark), even(spark), "key"))
    assert "BroadcastHashJoin" in plan and "lane" not in plan


def test_aqe_splits_skewed_partition_in_sql_join(spark, shuffled_joins):
    comments = create_skewed_df(spark).selectExpr(
        "row AS id", "'t3_' || key AS link_id", "'text' AS body"
    )
    submissions = even(spark).selectExpr("key AS id", "'title' AS title")
    low_threshold_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    }
    with configured(spark, low_threshold_conf):
        joined = run_sql_with_views(
            spark, COMMENTS_WITH_STORIES, comments=comments, submissions=submissions
        )
        joined.collect()
        assert "SortMergeJoin(skew=true)" in get_physical_plan(joined)


def test_single_large_row_group_is_repartitioned_across_cores(spark, tmp_path):
    hashes_df = spark.range(0, 400_000, 1, 4).selectExpr(
        "sha2(string(id), 256) AS body"
    )
    hashes_df.write.parquet(str(tmp_path / "even"))
    hashes_df.coalesce(1).write.parquet(str(tmp_path / "lopsided"))
    assert (
        max_partition_fraction(spread(spark.read.parquet(str(tmp_path / "lopsided"))))
        < 0.3
    )
    assert "Exchange" not in get_physical_plan(
        spread(spark.read.parquet(str(tmp_path / "even")))
    )


def test_expand_copies_numbers_rows_across_partitions(spark, many_partitions):
    counts_df = spark.createDataFrame(
        [("many", N_ROWS), ("one", 1)], "name string, copies long"
    )
    expanded = expand_copies(counts_df)
    assert sorted(expanded.collect()) == [
        *(("many", i) for i in range(N_ROWS)),
        ("one", 0),
    ]
    assert max_partition_fraction(expanded) < 0.2


def test_running_totals_span_partitions(spark, many_partitions):
    df = spark.range(2_000).selectExpr(
        "id % 2 AS side", "hash(id) AS score", "id % 7 AS amount"
    )
    totals = running_totals(df, "side", "score", so_far="amount")
    for side in (0, 1):
        rows = sorted(
            totals.where(f"side = {side}").collect(), key=lambda row: -row.score
        )
        assert [row.so_far for row in rows] == list(
            accumulate(row.amount for row in rows)
        )
        assert {row.all_so_far for row in rows} == {rows[-1].so_far}
    assert max_partition_fraction(totals.where("so_far >= 0")) < 0.4


def test_top_per_group_limits_rows_before_shuffle(spark):
    plan = get_physical_plan(top_per_group(create_skewed_df(spark), ["key"], "row", 3))
    assert "WindowGroupLimit" in plan.partition("Exchange")[2]
