"""Skew-safe group operations that avoid shuffling a large group into a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

HOT_GROUP_ROWS = 200

# Caps the broadcast size. Any group excluded by this limit holds at most 1/10,000 of the
# rows.
MAX_HOT_GROUPS = 10_000


def with_group_aggregates(
    rows: DataFrame, keys: Sequence[str], salt_col: str, **aggregates: Column
) -> DataFrame:
    """Add per-group aggregates to each row, like a window aggregation but robust to skew.

    Hot groups are aggregated map-side and their results broadcast, so their rows can be
    distributed across all tasks by ``salt_col``. Only the remaining groups use the window result.
    Keys must not be null, and ``rows`` is read twice.
    """
    hot_groups = _aggregate_hot_groups(
        rows, keys, struct(*_alias_columns(aggregates)).alias("_hot")
    )
    joined_df = rows.join(broadcast(hot_groups), list(keys), "left")
    salt = when(col("_size").isNotNull(), xxhash64(salt_col))
    window = Window.partitionBy(*keys, salt)
    agg_columns = {
        name: coalesce(col("_hot")[name], aggregate.over(window))
        for name, aggregate in aggregates.items()
    }
    return joined_df.select(*rows.columns, *_alias_columns(agg_columns))


def with_salt(rows: DataFrame, key: str) -> DataFrame:
    """Add a ``salt`` column that splits hot values of ``key`` (including null); null otherwise.

    A content hash cannot separate exact duplicates, so the salt is the row's input partition ID.
    It is stable across task retries, and no salted subgroup is larger than the input of a single
    task.
    """
    hot_keys = _aggregate_hot_groups(rows.select(col(key).alias("_key")), ["_key"])
    joined_df = rows.join(broadcast(hot_keys), col(key).eqNullSafe(col("_key")), "left")
    salt = when(col("_size").isNotNull(), spark_partition_id())
    return joined_df.select(*rows.columns, salt.alias("salt"))


def _aggregate_hot_groups(
    rows: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    return (
        rows.groupBy(*keys)
        .agg(count("*").alias("_size"), *aggregates)
        .filter(col("_size") > HOT_GROUP_ROWS)
        .orderBy(desc("_size"), *keys)
        .limit(MAX_HOT_GROUPS)
    )


def _alias_columns(columns: dict[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]
