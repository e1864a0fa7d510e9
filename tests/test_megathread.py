"""Test that the default comment-story SQL join handles a skewed key (a megathread) without AQE."""

from tests.support import configured, max_partition_fraction
from threadmood.functions.registry import run_sql_with_views
from threadmood.plans.cleaning import COMMENTS_WITH_STORIES


def test_skewed_join_key_is_spread_across_partitions(spark, shuffled_joins):
    comments_df = spark.range(0, 300_000, 1, 4).selectExpr(
        "string(id) AS id", "'t3_' || if(id < 100, id, 7) AS link_id", "'text' AS body"
    )
    submissions_df = spark.range(51).selectExpr(
        "string(if(id < 50, id, 7)) AS id", "'title' AS title"
    )
    spark_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.enabled": "false",
    }
    with configured(spark, spark_conf):
        joined_df = run_sql_with_views(
            spark,
            COMMENTS_WITH_STORIES,
            comments=comments_df,
            submissions=submissions_df,
        )
        assert max_partition_fraction(joined_df) < 0.3
        assert joined_df.count() == 49 + 2 * 299_901
