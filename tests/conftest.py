from __future__ import annotations

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests.odd_rows import write_edge_case_archive
from tests.support import create_local_session, write_archive


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    return create_local_session()


@pytest.fixture
def shuffled_joins(spark: SparkSession) -> Iterator[None]:
    """Disable automatic broadcast joins to simulate the table sizes of a full archive."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture(scope="session")
def archive(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write the smallest sample archive with edge-case rows added, and return its path."""
    return write_edge_case_archive(tmp_path_factory.mktemp("archive"))


@pytest.fixture(scope="session")
def empty_archive(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_archive(tmp_path_factory.mktemp("empty"))
