"""Streaming jobs that consume the bar feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    max_by,
    struct,
    unix_date,
)
from pyspark.sql.types import DoubleType

from weekahead.defaults import BENCHMARK, SCREEN_BARS, SCREEN_THRESHOLD
from weekahead.functions.dates import week_start
from weekahead.functions.indicators import symbol_window
from weekahead.functions.numeric import exceeds_flag, percent_change
from weekahead.operators.benchmark import benchmark_series
from weekahead.operators.feed import (
    current_bars,
    parse_delivery_dates,
    flag_delivery_errors,
    aggregate_hourly_health,
    get_invalid_date_deliveries,
)
from weekahead.operators.indicators import MACD_COLUMNS, resume_macd, with_daily_return
from weekahead.operators.joins import join_by_date
from weekahead.operators.labels import count_trading_days
from weekahead.operators.rows import nullify_non_finite
from weekahead.plans.refresh import quarantine_table
from weekahead.schemas import (
    BAR_FEED,
    BAR_KEY,
    BAR_VALUES,
    DELIVERY_ORDER,
    build_schema,
)
from weekahead.sources.keyed_table import KeyedTable
from weekahead.sources.storage import join_path, materialize
from weekahead.sources.tables import create_small_df
from weekahead.streaming.runner import TriggerConfig, read_stream, run_stream
from weekahead.streaming.tails import N_BUCKETS, SymbolHistoryStore


def follow_bars(
    spark: SparkSession,
    feed_path: str,
    output_dir: str,
    *,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Upsert the latest delivery of each bar and quarantine deliveries with unparseable dates.

    The table resolves key conflicts by delivery order, so batches need no state or lookup.
    """
    job_dir = join_path(output_dir, "current_bars")
    schema = build_schema(*BAR_KEY, *BAR_VALUES, "feed_id", "fetched_at")
    bars_table = KeyedTable(
        spark, join_path(job_dir, "bars"), schema, BAR_KEY, newest_by=DELIVERY_ORDER
    )
    quarantine = quarantine_table(spark, job_dir)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        quarantine.upsert(get_invalid_date_deliveries(batch_df), batch_id)
        bars_table.upsert(current_bars(batch_df), batch_id)

    run_stream(
        read_stream(spark, feed_path, BAR_FEED, pace), process_batch, job_dir, pace
    )
    return bars_table.read()


def follow_feed_health(
    spark: SparkSession,
    feed_path: str,
    output_dir: str,
    *,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Count deliveries, distinct symbols and invalid deliveries per fetch hour.

    Duplicates can arrive at any time, so deliveries are deduplicated in a table rather than in
    unbounded streaming state. Each batch recomputes only the affected hours.
    """
    job_dir = join_path(output_dir, "feed_health")
    deliveries_table = KeyedTable.declare(
        spark,
        join_path(job_dir, "deliveries"),
        "hour_start timestamp, feed_id bigint",
        "symbol string, bad_time boolean, no_close boolean, zero_volume boolean",
    )
    health_table = KeyedTable.declare(
        spark,
        join_path(job_dir, "hours"),
        "hour_start timestamp",
        "n_rows bigint, n_symbols bigint, n_bad_time bigint, n_no_close bigint,"
        " n_zero_volume bigint",
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        deliveries_table.upsert(flag_delivery_errors(batch_df), batch_id)
        hours_df = (
            deliveries_table.keys_changed_after(batch_id - 1)
            .select("hour_start")
            .distinct()
        )
        # One row per hour is small enough to broadcast.
        health_table.upsert(
            aggregate_hourly_health(deliveries_table.read(within=broadcast(hours_df))),
            batch_id,
        )

    run_stream(
        read_stream(spark, feed_path, BAR_FEED, pace), process_batch, job_dir, pace
    )
    return health_table.read()


def follow_week_returns(
    spark: SparkSession,
    feed_path: str,
    output_dir: str,
    *,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Track each symbol's return from the week's first open to its latest close.

    Uses a single streaming aggregation with a few state values per symbol and week. Each value is
    a maximum or a bitset, so duplicates and out-of-order rows do not affect the result.
    """
    job_dir = join_path(output_dir, "week_returns")
    week_open_order = struct(
        (-unix_date("trade_date")).alias("earliness"), *DELIVERY_ORDER
    )
    weekly_df = (
        nullify_non_finite(
            parse_delivery_dates(read_stream(spark, feed_path, BAR_FEED, pace))
        )
        .groupBy("symbol", week_start("trade_date").alias("week_start"))
        .agg(
            F.max("trade_date").alias("last_date"),
            count_trading_days().alias("n_bars"),
            max_by("open_price", week_open_order).alias("week_open"),
            max_by("close_price", struct("trade_date", *DELIVERY_ORDER)).alias(
                "week_close"
            ),
        )
        .withColumn("pct_change", percent_change(col("week_open"), col("week_close")))
    )
    returns_table = KeyedTable(
        spark, join_path(job_dir, "weeks"), weekly_df.schema, ["symbol", "week_start"]
    )

    def process_batch(updates_df: DataFrame, batch_id: int) -> None:
        returns_table.upsert(materialize(updates_df), batch_id)

    run_stream(weekly_df, process_batch, job_dir, pace)
    return returns_table.read()


def follow_macd(
    spark: SparkSession,
    feed_path: str,
    output_dir: str,
    *,
    n_buckets: int = N_BUCKETS,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain the latest MACD and signal line for each symbol.

    The moving averages resume from their stored values. Correcting an old bar changes all later
    values, so that symbol is recomputed from its closes, which are stored in ``n_buckets`` buckets.
    """
    job_dir = join_path(output_dir, "latest_macd")
    macd_ddl = ", ".join(f"{name} double" for name in MACD_COLUMNS)
    macd_table = KeyedTable.declare(
        spark,
        join_path(job_dir, "symbols"),
        "symbol string",
        f"last_date date, n_bars bigint, {macd_ddl}",
    )

    def compute_macd(bars_df: DataFrame) -> DataFrame:
        n_bars = F.sum(coalesce("n_bars", lit(1))).over(symbol_window())
        return resume_macd(bars_df.withColumn("n_bars", n_bars))

    derived_types = {
        name: macd_table.schema[name].dataType for name in ("n_bars", *MACD_COLUMNS)
    }
    store = SymbolHistoryStore(spark, job_dir, derived_types, compute_macd, n_buckets)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        latest_df = store.advance(batch_df, batch_id).filter("bars_back = 0")
        macd_table.upsert(
            latest_df.withColumnRenamed("trade_date", "last_date"), batch_id
        )

    run_stream(
        read_stream(spark, feed_path, BAR_FEED, pace), process_batch, job_dir, pace
    )
    return macd_table.read()


def follow_watchlist(
    spark: SparkSession,
    feed_path: str,
    output_dir: str,
    *,
    benchmark: str = BENCHMARK,
    threshold: int = SCREEN_THRESHOLD,
    n_buckets: int = N_BUCKETS,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain a watchlist of the symbols that pass the screen on their last five bars.

    A benchmark bar can add or remove any symbol, and nearly every batch contains one. Each symbol's
    recent returns are therefore stored in ``n_buckets`` buckets, and only those are compared.
    """
    job_dir = join_path(output_dir, "watchlist")
    watchlist_table = KeyedTable.declare(
        spark,
        join_path(job_dir, "symbols"),
        "symbol string",
        "last_date date, outperform_5 double",
    )

    def fill_daily_returns(bars_df: DataFrame) -> DataFrame:
        returns_df = with_daily_return(
            bars_df.withColumnRenamed("daily_return", "known")
        )
        return returns_df.withColumn(
            "daily_return", coalesce("known", "daily_return")
        ).drop("known")

    store = SymbolHistoryStore(
        spark, job_dir, {"daily_return": DoubleType()}, fill_daily_returns, n_buckets
    )
    is_benchmark = col("symbol") == benchmark
    benchmark_key_df = create_small_df(spark, [(benchmark,)], "symbol string")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        tails_df = store.advance(batch_df, batch_id)
        affected_symbols_df = tails_df.filter("bars_back = 0").select("symbol")
        if not affected_symbols_df.filter(is_benchmark).isEmpty():
            tails_df = store.tails.read()
            affected_symbols_df = None
        benchmark_bars_df = with_daily_return(
            store.closes.read(within=benchmark_key_df)
        )
        benchmark_returns_df = benchmark_series(
            benchmark_bars_df, "daily_return", benchmark
        )
        outperformed = exceeds_flag(col("daily_return"), col("bench_daily_return"))
        passing_df = (
            join_by_date(
                tails_df.filter(col("bars_back") < SCREEN_BARS), benchmark_returns_df
            )
            .groupBy("symbol")
            .agg(
                count("*").alias("n_bars"),
                F.max("trade_date").alias("last_date"),
                F.sum(outperformed).cast("double").alias("outperform_5"),
            )
            .filter((col("n_bars") == SCREEN_BARS) & (col("outperform_5") > threshold))
        )
        watchlist_table.replace(materialize(passing_df), affected_symbols_df, batch_id)

    run_stream(
        read_stream(spark, feed_path, BAR_FEED, pace), process_batch, job_dir, pace
    )
    return watchlist_table.read()
