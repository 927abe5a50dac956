"""Join benchmark values to each symbol's rows by date."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from weekahead.defaults import BENCHMARK
from weekahead.operators.joins import join_by_date


def append_benchmark(members_df: DataFrame, index_bars_df: DataFrame) -> DataFrame:
    """Union member and index bars by column name, filling missing columns with null."""
    return members_df.unionByName(index_bars_df, allowMissingColumns=True)


def benchmark_series(
    df: DataFrame, column: str, benchmark: str = BENCHMARK
) -> DataFrame:
    """Return the benchmark's values of ``column`` by date, aliased as ``bench_<column>``."""
    benchmark_df = df.filter(col("symbol") == benchmark)
    return benchmark_df.select("trade_date", col(column).alias(f"bench_{column}"))


def with_benchmark(df: DataFrame, column: str, benchmark: str = BENCHMARK) -> DataFrame:
    """Add ``bench_<column>``, which is null on dates without a benchmark row.

    The symbol filter is pushed down through the windows to the scan, so the benchmark side computes
    only one symbol, and the broadcast join preserves the other side's partitioning and sort order.
    """
    return join_by_date(df, benchmark_series(df, column, benchmark))
