"""Test that sampling is deterministic and depends only on the input files and the seed."""

import math
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support import bag, configured
from threadmood.operators.sampling import sample_rows

N_ROWS = 50_000


@pytest.fixture(scope="module")
def path(tmp_path_factory):
    parquet_path = tmp_path_factory.mktemp("rows") / "rows.parquet"
    pq.write_table(pa.table({"id": range(N_ROWS)}), parquet_path, row_group_size=5_000)
    return str(parquet_path)


def test_sample_is_independent_of_partitioning(spark, path):
    samples, partition_counts = [], set()
    for max_partition_bytes in "20k", "128m":
        with configured(
            spark, {"spark.sql.files.maxPartitionBytes": max_partition_bytes}
        ):
            df = spark.read.parquet(path)
            partition_counts.add(
                df.selectExpr("spark_partition_id()").distinct().count()
            )
            samples.append(bag(sample_rows(df)))
    assert len(partition_counts) == 2 and samples[0] == samples[1]
    assert samples[0] != bag(sample_rows(df, seed=1))


def test_samples_follow_poisson_and_bernoulli_distributions(spark, path):
    df = spark.read.parquet(path)
    draw_histogram = Counter(bag(sample_rows(df, 1.5)).values())
    for n_draws in 1, 2, 3:
        probability = math.exp(-1.5) * 1.5**n_draws / math.factorial(n_draws)
        assert draw_histogram[n_draws] == pytest.approx(probability * N_ROWS, rel=0.05)
    bernoulli_sample = bag(sample_rows(df, 0.3, replace=False))
    assert (
        len(bernoulli_sample)
        == bernoulli_sample.total()
        == pytest.approx(0.3 * N_ROWS, rel=0.03)
    )
    assert sample_rows(df, 0).count() == 0
