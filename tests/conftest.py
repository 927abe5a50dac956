"""Fixtures shared by all tests."""

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests import awkward_tables
from tests.support import session_settings
from weekahead.operators import joins
from weekahead.session import build_local_session


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    return build_local_session()


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory) -> str:
    """Return the path to a data directory of small tables with edge-case rows."""
    data_dir = tmp_path_factory.mktemp("awkward")
    awkward_tables.write_all_tables(data_dir)
    return str(data_dir)


@pytest.fixture
def as_if_large(spark, monkeypatch) -> Iterator[None]:
    """Force large-input code paths: multiple partitions, split Arrow batches and salted joins."""
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 5)
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "37",
        "spark.sql.shuffle.partitions": "5",
    }
    with session_settings(spark, settings):
        yield
