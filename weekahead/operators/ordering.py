"""Exact ranks, running totals and medians within groups of any size.

A window partitioned by date, model or label would sort the whole group in one task. Instead, rows
are range partitioned and each partition is processed independently. Combining the results needs
only one summary row per partition and group.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    percentile_approx,
    spark_partition_id,
    when,
)

from weekahead.operators.joins import lookup_join
from weekahead.sources.storage import materialize

RANGE_PARTITION_COL = "_slice"

# This accuracy gives a 1% rank error, so the sketch's 45th and 55th percentiles bound the median.
_MEDIAN_SKETCH_ACCURACY = 100
_MEDIAN_BOUND_QUANTILES = [0.45, 0.55]
_MIN_SKETCH_GROUP_SIZE = 100


def with_range_partition_id(
    df: DataFrame, order_by: Sequence[Column | str], n_partitions: int | None = None
) -> DataFrame:
    """Range partition by ``order_by`` and add the partition ID, which follows the sort order.

    Partition boundaries are sampled, so materialize the result before using it more than once.
    Spark chooses the number of partitions unless ``n_partitions`` is given.
    """
    partition_args = [n_partitions] if n_partitions else []
    return df.repartitionByRange(*partition_args, *order_by).withColumn(
        RANGE_PARTITION_COL, spark_partition_id()
    )


def sum_preceding(
    value_col: str, group_cols: Sequence[str], order_by: Column | str
) -> Column:
    """Sum ``value_col`` over the group's preceding rows, returning 0 for the first row."""
    preceding_window = (
        Window.partitionBy(*group_cols)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return coalesce(F.sum(value_col).over(preceding_window), lit(0))


def with_rank(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    group_size: str | None = None,
) -> DataFrame:
    """Add ``rank_no``, the 1-based rank within each group, and optionally the group's size.

    ``order_by`` must be unique within a group, which also spreads tied scores across partitions.
    """
    order_by = [*group_cols, *order_by]
    sorted_df = with_range_partition_id(df, order_by).sortWithinPartitions(*order_by)
    indexed_df = materialize(sorted_df.withColumn("_id", monotonically_increasing_id()))
    partition_totals = indexed_df.groupBy(*group_cols, RANGE_PARTITION_COL).agg(
        count("*").alias("_amount"), F.min("_id").alias("_first_id")
    )
    joined_df = lookup_join(
        indexed_df,
        _with_partition_offsets(partition_totals, group_cols),
        [*group_cols, RANGE_PARTITION_COL],
    )
    size_cols = [col("_total").alias(group_size)] if group_size else []
    return joined_df.select(
        *df.columns, expr("_before + _id - _first_id + 1 AS rank_no"), *size_cols
    )


def with_running_total(
    df: DataFrame, group_cols: Sequence[str], order_by: str, value_col: str
) -> DataFrame:
    """Add ``total_before``, the sum of ``value_col`` over preceding rows, and ``group_total``."""
    partitioned_df = materialize(with_range_partition_id(df, [*group_cols, order_by]))
    partition_totals = partitioned_df.groupBy(*group_cols, RANGE_PARTITION_COL).agg(
        F.sum(value_col).alias("_amount")
    )
    local_sums = partitioned_df.withColumn(
        "_in_slice",
        sum_preceding(value_col, [*group_cols, RANGE_PARTITION_COL], order_by),
    )
    joined_df = lookup_join(
        local_sums,
        _with_partition_offsets(partition_totals, group_cols),
        [*group_cols, RANGE_PARTITION_COL],
    )
    return joined_df.select(
        *df.columns,
        expr("_before + _in_slice AS total_before"),
        col("_total").alias("group_total"),
    )


def exact_median(df: DataFrame, group_cols: Sequence[str], value_col: str) -> DataFrame:
    """Compute each group's ``median`` of non-null values, averaging the middle two for even counts.

    Approximate percentiles bound the median. Clamping values to those bounds preserves the median
    and lets about 90% of the rows be aggregated before the shuffle. ``df`` is read twice.
    """
    non_null_df = df.filter(col(value_col).isNotNull())
    bounds = percentile_approx(
        value_col, _MEDIAN_BOUND_QUANTILES, _MEDIAN_SKETCH_ACCURACY
    )
    bounds_df = non_null_df.groupBy(*group_cols).agg(
        when(count("*") >= _MIN_SKETCH_GROUP_SIZE, bounds).alias("_bracket")
    )
    clamped = expr(
        f"least(greatest(`{value_col}`, _bracket[0]), _bracket[1]) AS _level"
    )
    value_counts = (
        lookup_join(non_null_df, bounds_df, group_cols)
        .groupBy(*group_cols, clamped)
        .count()
    )
    middle_values = with_running_total(
        value_counts, group_cols, "_level", "count"
    ).filter(
        "2 * total_before <= group_total AND 2 * (total_before + count) >= group_total"
    )
    return middle_values.groupBy(*group_cols).agg(avg("_level").alias("median"))


def _with_partition_offsets(
    partition_totals: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    ordered_window = Window.partitionBy(*group_cols).orderBy(RANGE_PARTITION_COL)
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return partition_totals.withColumns(
        {
            "_before": sum_preceding("_amount", group_cols, RANGE_PARTITION_COL),
            "_total": F.sum("_amount").over(full_window),
        }
    )
