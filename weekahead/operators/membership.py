"""Point-in-time index membership.

A snapshot lists all members of an index and is valid until that index's next snapshot. Consecutive
snapshots mostly overlap, so history is processed as additions and removals: one row per change
instead of one per member and snapshot.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_except,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    expr,
    lead,
    lit,
    posexplode,
    row_number,
    stack,
    struct,
    try_divide,
    when,
    year,
)

from weekahead.defaults import BENCHMARK
from weekahead.functions.numeric import is_finite
from weekahead.functions.tickers import parse_distinct_symbols, split_tickers
from weekahead.operators.indicators import with_daily_return
from weekahead.operators.joins import salted_join
from weekahead.operators.rows import get_latest_rows
from weekahead.sources.tables import create_small_df


def get_snapshots_as_of(snapshots: DataFrame, as_of: date) -> DataFrame:
    """Return each index's latest snapshot on or before ``as_of``."""
    eligible_df = snapshots.filter(col("snapshot_date") <= as_of)
    return get_latest_rows(eligible_df, ["index_id"], ["snapshot_date"])


def explode_snapshot_tokens(snapshots: DataFrame) -> DataFrame:
    """Explode each ticker list into one row per raw token, with its 1-based position."""
    tokens_df = snapshots.select(
        "index_id",
        "snapshot_date",
        posexplode(split_tickers("tickers")).alias("piece_no", "symbol"),
    )
    return tokens_df.withColumn("piece_no", col("piece_no") + 1)


def get_snapshot_members(snapshots: DataFrame) -> DataFrame:
    """Return one row per snapshot and distinct member symbol."""
    symbol = explode(parse_distinct_symbols("tickers")).alias("symbol")
    return snapshots.select("index_id", symbol, "snapshot_date")


def get_symbol_universe(
    snapshots: DataFrame, as_of: date, benchmark: str = BENCHMARK
) -> DataFrame:
    """Return the symbols to ingest: the members of any index on ``as_of``, plus the benchmark."""
    members = get_snapshot_members(get_snapshots_as_of(snapshots, as_of)).select(
        "symbol"
    )
    benchmark_df = create_small_df(
        snapshots.sparkSession, [(benchmark,)], "symbol string"
    )
    return members.unionByName(benchmark_df).distinct()


def get_membership_changes(snapshots: DataFrame) -> DataFrame:
    """Return one row per addition to (``step`` 1) or removal from (``step`` -1) an index.

    ``snapshots_left`` counts the index's snapshots from the one that made the change onwards.
    """
    latest_first_window = Window.partitionBy("index_id").orderBy(desc("snapshot_date"))
    snapshot_pairs = snapshots.dropDuplicates(["index_id", "snapshot_date"]).select(
        "index_id",
        "snapshot_date",
        row_number().over(latest_first_window).alias("snapshots_left"),
        parse_distinct_symbols("tickers").alias("now"),
        parse_distinct_symbols(lead("tickers").over(latest_first_window)).alias(
            "before"
        ),
    )
    added = array_except("now", "before")
    removed = array_except("before", "now")
    changes = stack(lit(2), lit(1), added, lit(-1), removed)
    return snapshot_pairs.select("*", changes.alias("step", "symbols")).select(
        "index_id",
        explode("symbols").alias("symbol"),
        "snapshot_date",
        "step",
        "snapshots_left",
    )


def build_membership_intervals(snapshots: DataFrame) -> DataFrame:
    """Build one row per continuous membership interval, ``[start_date, end_date)``."""
    window = Window.partitionBy("index_id", "symbol").orderBy("snapshot_date")
    n_snapshots = col("snapshots_left") - lead("snapshots_left", 1, 0).over(window)
    intervals = get_membership_changes(snapshots).select(
        "index_id",
        "symbol",
        col("snapshot_date").alias("start_date"),
        lead("snapshot_date").over(window).alias("end_date"),
        n_snapshots.cast("bigint").alias("n_snapshots"),
        "step",
    )
    return intervals.filter("step = 1").drop("step")


def in_membership_interval(day: Column) -> Column:
    """Return whether ``day`` falls within the row's membership interval."""
    end_date = col("end_date")
    return (day >= col("start_date")) & (end_date.isNull() | (day < end_date))


def filter_member_bars(
    bars: DataFrame, snapshots: DataFrame, benchmark: str = BENCHMARK
) -> DataFrame:
    """Keep bars from dates when the symbol was in any index, plus all benchmark bars.

    ``n_lists`` is a running total of additions and removals, unioned and sorted with the bars, so a
    symbol in a million indexes costs no more than one in a few.
    """
    net_changes = (
        get_membership_changes(snapshots)
        .groupBy("symbol", col("snapshot_date").alias("trade_date"))
        .agg(F.sum("step").alias("step"))
    )
    cumulative_window = (
        Window.partitionBy("symbol")
        .orderBy("trade_date", asc_nulls_last("step"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        bars.unionByName(net_changes, allowMissingColumns=True)
        .withColumn("n_lists", coalesce(F.sum("step").over(cumulative_window), lit(0)))
        .filter(col("step").isNull())
        .filter((col("n_lists") > 0) | (col("symbol") == benchmark))
        .drop("step")
    )


def measure_survivorship_bias(
    bars: DataFrame, snapshots: DataFrame, as_of: date
) -> DataFrame:
    """Compare mean daily returns of point-in-time and ``as_of`` members, per index and year.

    Intervals are joined to one pre-aggregated row per symbol and year rather than individual bars.
    Only partially covered years are re-aggregated from their daily returns (at most 366).
    """
    yearly_df = (
        with_daily_return(bars)
        .filter(is_finite("daily_return"))
        .groupBy("symbol", year("trade_date").alias("trade_year"))
        .agg(
            F.min("trade_date").alias("first_day"),
            F.max("trade_date").alias("last_day"),
            _count_sum_struct(F.count("*"), F.sum("daily_return")).alias("whole"),
            collect_list(struct("trade_date", "daily_return")).alias("days"),
        )
    )
    zero_stats = _count_sum_struct(lit(0), lit(0.0))
    partial_year_stats = aggregate(
        F.filter("days", lambda day: in_membership_interval(day["trade_date"])),
        zero_stats,
        lambda acc, day: _count_sum_struct(
            acc["n"] + 1, acc["total"] + day["daily_return"]
        ),
    )
    point_in_time_stats = (
        when(
            in_membership_interval(col("first_day"))
            & in_membership_interval(col("last_day")),
            col("whole"),
        )
        .when(expr("start_date > last_day OR end_date <= first_day"), zero_stats)
        .otherwise(partial_year_stats)
    )
    as_of_stats = when(in_membership_interval(lit(as_of)), col("whole")).otherwise(
        zero_stats
    )
    agg_exprs = []
    for cohort in ("then", "now"):
        count = F.sum(f"{cohort}.n")
        mean = try_divide(F.sum(f"{cohort}.total"), count)
        agg_exprs += [count.alias(f"n_{cohort}"), mean.alias(f"mean_{cohort}")]
    return (
        salted_join(build_membership_intervals(snapshots), yearly_df, ["symbol"])
        .withColumns({"then": point_in_time_stats, "now": as_of_stats})
        .groupBy("index_id", "trade_year")
        .agg(*agg_exprs)
        .filter("n_then > 0 OR n_now > 0")
    )


def _count_sum_struct(count: Column, total: Column) -> Column:
    return struct(count.cast("bigint").alias("n"), total.alias("total"))
