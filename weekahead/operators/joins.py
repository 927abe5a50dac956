"""Broadcast and salted joins that handle skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from weekahead.sources.storage import materialize

BROADCAST_BYTES = 64 << 20
ROWS_PER_SALT = 1_000_000

# Cap the number of salted keys to bound the size of the hot-key broadcast. Any other key holds at
# most a ten-thousandth of the rows, and is joined unsalted.
MAX_HOT_KEYS = 10_000


def join_by_date(
    rows: DataFrame, daily_df: DataFrame, how: str = "left", also_on: Sequence[str] = ()
) -> DataFrame:
    """Broadcast join a table with a fixed number of rows per ``trade_date``.

    Its size depends on the number of dates, not symbols, so it is always safe to broadcast.
    Shuffling by date instead would send all symbols for a date to a single task.
    """
    return rows.join(broadcast(daily_df), ["trade_date", *also_on], how)


def lookup_join(
    rows: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a lookup table of unknown size, using a broadcast if it is small and salting otherwise.

    The lookup table is materialized eagerly to estimate its size.
    """
    lookup_df = materialize(lookup_df)
    if fits_broadcast(lookup_df):
        return rows.join(broadcast(lookup_df), list(join_keys), how)
    return salted_join(rows, lookup_df, join_keys, how)


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether the estimated size of ``rows`` is within the broadcast threshold."""
    return _estimate_size_bytes(rows) <= BROADCAST_BYTES


def salted_join(
    rows: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run an inner or left join, salting the hot keys of ``rows`` to spread them across tasks.

    Only the lookup rows for hot keys are replicated. The salt is a hash of the row, so partitioning
    is deterministic across task retries. Drop exact duplicates first, as they share a salt.
    """
    join_keys = list(join_keys)
    hot_keys = materialize(
        rows.groupBy(join_keys)
        .agg(ceil(count("*") / ROWS_PER_SALT).alias("_ways"))
        .filter("_ways > 1")
        .orderBy(desc("_ways"))
        .limit(MAX_HOT_KEYS)
    )
    n_salts = coalesce("_ways", lit(1))
    salted_df = rows.join(broadcast(hot_keys), join_keys, "left").withColumn(
        "_salt", pmod(xxhash64(*rows.columns), n_salts)
    )
    replicated_df = lookup_df.join(broadcast(hot_keys), join_keys, "left").withColumn(
        "_salt", explode(sequence(lit(0), n_salts - 1))
    )
    return (
        salted_df.drop("_ways")
        .join(replicated_df.drop("_ways"), [*join_keys, "_salt"], how)
        .drop("_salt")
    )


def _estimate_size_bytes(rows: DataFrame) -> int:
    """Estimate the size of ``rows`` as an in-memory hash table, erring on the high side."""
    size_exprs = [f"{32 + 8 * len(rows.columns)}L"]
    for name, dtype in rows.dtypes:
        if dtype in ("string", "binary"):
            size_exprs.append(f"coalesce(octet_length(`{name}`), 0)")
        elif dtype.startswith("array"):
            size_exprs.append(f"32L * coalesce(array_size(`{name}`), 0)")
    return rows.selectExpr(f"coalesce(sum({' + '.join(size_exprs)}), 0)").first()[0]
