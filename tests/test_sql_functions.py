"""``three`` and ``sanitize`` work anywhere in SQL, with the same results inlined or as UDFs."""

import pytest

from tests.support import bag, create_bodies_df, get_physical_plan
from threadmood.functions.registry import inline_udf_calls, run_sql_with_views
from threadmood.sources.archive import Archive

STATEMENTS = {
    "SELECT explode(split(sanitize(body), ' ')) t FROM texts ORDER BY t": "b c c_d d xyza xyza_b",
    "SELECT t FROM texts LATERAL VIEW explode(split(SANITIZE (body), '_')) AS t WHERE t = 'd'": "d",
    "SELECT left(body, 1) FROM texts ORDER BY three(body) DESC": "X c",
    "SELECT three(sanitize(concat('(', three(min(body)), ')'))) FROM texts": " a_b",
}


@pytest.mark.parametrize("sql", STATEMENTS)
def test_udf_calls_in_generators_and_sort_keys(spark, sql):
    inlined = run_sql_with_views(
        spark, sql, texts=create_bodies_df(spark, ["c d", "XYZA b"])
    )
    for result in inlined, spark.sql(sql):
        assert " ".join(value for (value,) in result.collect()) == STATEMENTS[sql]
    assert "Python" not in get_physical_plan(inlined)


def test_registered_udfs_match_inlined_expressions(spark, archive):
    edge_cases = create_bodies_df(
        spark, ["not \U00031350 good", "İΣ [[a](http://b.c)](http://d.e)", "é"]
    )
    texts = (
        Archive(spark, archive).comments.select("body").union(edge_cases.select("body"))
    )
    sql = "SELECT three(body) AS key, sanitize(body) AS terms FROM texts"
    assert bag(run_sql_with_views(spark, sql, texts=texts)) == bag(spark.sql(sql))


def test_inlining_ignores_literals_comments_and_other_identifiers():
    sql = r"""SELECT 'a\' three(', "three(", `three(`, r'\', my.three(x), sixtythree(1) -- three("""
    assert inline_udf_calls(sql) == sql
