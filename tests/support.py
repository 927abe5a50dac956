"""Helpers for building small test inputs and comparing Spark results with DuckDB and NumPy."""

import os
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date
from pathlib import Path
from unittest.mock import patch

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from weekahead.schemas import DAILY_BARS
from weekahead.sources.keyed_table import KeyedTable
from weekahead.sources.tables import TABLE_SCHEMAS, table_path


def get_sample_data_dir(name: str) -> str:
    """Return the path of a sample data directory, such as ``sf0.01``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def stopped_before_writing(
    table_name: str, version: int | None = None
) -> Iterator[None]:
    """Inject a failure just before a write to the named keyed table and assert that it is raised."""
    original_write = KeyedTable._write

    def write_or_fail(
        table: KeyedTable, df: DataFrame, kind: str, write_version: int
    ) -> None:
        if Path(table.path).name == table_name and version in (None, write_version):
            raise InterruptedError("stopped by the test")
        original_write(table, df, kind, write_version)

    with patch.object(KeyedTable, "_write", write_or_fail):
        with pytest.raises(Exception, match="stopped by the test"):
            yield


def generate_weekdays(start: str, count: int) -> list[date]:
    """Return ``count`` consecutive weekdays (Monday to Friday) from ``start``."""
    return list(pd.bdate_range(start, periods=count).date)


def create_df(
    spark: SparkSession, records: Sequence[dict], schema: StructType
) -> DataFrame:
    """Create a DataFrame from the records, filling missing columns with null."""
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def save(path: Path, records: Sequence[dict], schema: StructType) -> str:
    """Write the records as one Parquet file and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(schema)), path)
    return str(path)


def create_bars_df(
    spark: SparkSession, symbol: str = "A", days=None, **columns: Sequence
) -> DataFrame:
    """Create one symbol's daily bars from column values. Dates default to consecutive weekdays."""
    rows = [dict(zip(columns, row)) for row in zip(*columns.values())]
    dated_rows = zip(
        days or generate_weekdays("2023-01-02", len(rows)), rows, strict=True
    )
    records = [{"symbol": symbol, "trade_date": day, **row} for day, row in dated_rows]
    return create_df(spark, records, DAILY_BARS)


def collect_columns(df: DataFrame) -> dict[str, list]:
    """Collect each column's values, ordered by symbol and trade date."""
    sort_keys = [("symbol", "ascending"), ("trade_date", "ascending")]
    return df.toArrow().sort_by(sort_keys).to_pydict()


def read_csv_lines(directory: Path) -> list[str]:
    """Return the header and data lines of a CSV output directory, in part file order."""
    parts = [part.read_text().splitlines() for part in sorted(directory.glob("part-*"))]
    return parts[0][:1] + [line for part in parts for line in part[1:]]


def get_file_mtimes(directory: Path) -> dict[Path, int]:
    """Return the modification time of every part file under the directory."""
    return {path: path.stat().st_mtime_ns for path in directory.rglob("part-*")}


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the tables present in the data directory."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for name in TABLE_SCHEMAS:
            path = table_path(data_dir, name)
            if os.path.exists(path):
                file_pattern = f"{path}/*.parquet" if os.path.isdir(path) else path
                conn.execute(
                    f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{file_pattern}')"
                )
        return pa.table(conn.sql(query))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal columns, types and rows, ignoring row order. Floats are compared with tolerance."""
    actual, expected = (_sort_table(table) for table in (actual, expected))
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        actual_col = actual[name].combine_chunks()
        expected_col = expected[name].combine_chunks()
        if pa.types.is_list(actual_col.type):
            assert actual_col.value_lengths() == expected_col.value_lengths(), name
            actual_col = actual_col.flatten()
            expected_col = expected_col.flatten()
        assert (
            actual_col.type.id == expected_col.type.id
        ), f"{name}: {actual_col.type} is not {expected_col.type}"
        if pa.types.is_floating(actual_col.type):
            assert (
                actual_col.is_null() == expected_col.is_null()
            ), f"{name} is null in other rows"
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-10, err_msg=name
            )
        else:
            assert actual_col.to_pylist() == expected_col.to_pylist(), name


def _sort_table(table: DataFrame | pa.Table) -> pa.Table:
    table = table.toArrow() if isinstance(table, DataFrame) else table
    fields = [field for field in table.schema if not pa.types.is_list(field.type)]
    fields.sort(key=lambda field: pa.types.is_floating(field.type))
    return table.sort_by([(field.name, "ascending") for field in fields])


def pairwise_auc(labels: Sequence[int], scores: Sequence[float]) -> float | None:
    """Compute ROC AUC by comparing every positive score with every negative score."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    positives = scores[labels == 1]
    negatives = scores[labels == 0]
    if not len(positives) or not len(negatives):
        return None
    u_statistic = sum(
        (score > negatives).sum() + (score == negatives).sum() / 2
        for score in positives
    )
    return float(u_statistic / (len(positives) * len(negatives)))


def to_sorted_pandas(df: DataFrame, *sort_columns: str) -> pd.DataFrame:
    """Convert to a pandas DataFrame sorted by the given columns."""
    return df.toArrow().to_pandas().sort_values(list(sort_columns), ignore_index=True)
