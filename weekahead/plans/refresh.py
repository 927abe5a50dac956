"""Incremental updates of the panel, its indicators and its labels.

The merge job and both refresh jobs share one stored panel in the output directory. Each derived
table records the panel version it reflects, so an interrupted refresh can resume from that
version.
"""

from collections.abc import Callable, Iterable
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, lit, when
from pyspark.sql.types import StringType

from weekahead.defaults import BENCHMARK
from weekahead.operators.feed import (
    adjust_for_corporate_actions,
    prune_panel_for_merge,
    get_panel_changes,
    get_invalid_date_deliveries,
)
from weekahead.operators.indicators import with_indicators
from weekahead.operators.joins import fits_broadcast
from weekahead.operators.labels import friday_labels
from weekahead.operators.rows import get_changed_derived_rows, clean_bars
from weekahead.schemas import (
    BAR_FEED,
    BAR_KEY,
    DAILY_BARS,
    DAILY_FEATURES,
    DELIVERY_ORDER,
    WEEKLY_LABELS,
    build_schema,
)
from weekahead.sources.keyed_table import VERSION, KeyedTable
from weekahead.sources.storage import join_path, materialize
from weekahead.sources.tables import (
    read_table,
    create_small_df,
    table_path,
    write_table,
)


class _DerivedTableSpec(NamedTuple):
    """Defines a table derived from a symbol's ``inputs`` and the benchmark's ``compared`` column."""

    derive: Callable[[DataFrame, str], DataFrame]
    inputs: tuple[str, ...]
    compared: str


_FEATURES_SPEC = _DerivedTableSpec(
    with_indicators, ("close_price", "volume"), "daily_return"
)
_LABELS_SPEC = _DerivedTableSpec(
    friday_labels, ("open_price", "close_price"), "fwd_pct_change"
)


def panel_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the shared panel table, which records each bar's source delivery and merge action."""
    schema = build_schema(*DAILY_BARS.names, *DELIVERY_ORDER, merge_action=StringType())
    return KeyedTable(spark, join_path(output_dir, "panel"), schema, BAR_KEY)


def features_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the table holding the 20 indicators for every bar."""
    return KeyedTable(
        spark, join_path(output_dir, "daily_features"), DAILY_FEATURES, BAR_KEY
    )


def labels_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the table holding the forward returns and label for every Friday bar."""
    return KeyedTable(
        spark, join_path(output_dir, "weekly_labels"), WEEKLY_LABELS, BAR_KEY
    )


def quarantine_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the quarantine table of raw feed rows whose date could not be parsed."""
    return KeyedTable(
        spark, join_path(output_dir, "undated_deliveries"), BAR_FEED, ["feed_id"]
    )


def merge_feed(
    spark: SparkSession, panel_path: str, feed_path: str, output_dir: str
) -> DataFrame:
    """Upsert the feed's new and corrected bars into the stored panel.

    The first run initializes the panel from ``panel_path``. Only a newer delivery replaces a bar,
    so feeds may be merged in any order. Returns the full panel, with ``merge_action`` indicating
    whether this run inserted a bar, updated it or left it unchanged.
    """
    panel = _open_panel(spark, panel_path, output_dir)
    version = _upsert_feed(panel, feed_path, output_dir)
    action = when(col(VERSION) == version, col("merge_action")).otherwise("unchanged")
    return panel.read(stamped=True).select(
        *DAILY_BARS.names, action.alias("merge_action")
    )


def adjust_history(
    spark: SparkSession, panel_path: str, feed_path: str, output_dir: str
) -> DataFrame:
    """Write a copy of the panel with prices adjusted for the feed's splits and dividends.

    The copy is always derived from the unadjusted panel, so a rerun never applies an event twice.
    """
    panel = read_table(spark, panel_path, DAILY_BARS)
    feed = read_table(spark, feed_path, BAR_FEED)
    adjusted = adjust_for_corporate_actions(panel, feed)
    path = table_path(output_dir, "adjusted_bars")
    write_table(adjusted, path)
    return read_table(spark, path, adjusted.schema)


def refresh_features(
    spark: SparkSession,
    panel_path: str,
    feed_path: str,
    output_dir: str,
    *,
    benchmark: str = BENCHMARK,
) -> DataFrame:
    """Merge the feed and upsert the affected daily indicators."""
    panel = _open_panel(spark, panel_path, output_dir)
    features = features_table(spark, output_dir)
    _upsert_feed(panel, feed_path, output_dir)
    _refresh_derived_table(features, panel, _FEATURES_SPEC, benchmark)
    return features.read()


def refresh_labels(
    spark: SparkSession,
    panel_path: str,
    feed_path: str,
    output_dir: str,
    *,
    benchmark: str = BENCHMARK,
) -> DataFrame:
    """Merge the feed and upsert the Friday labels that are newly known or have changed.

    ``previous_label`` is the label from the initial panel, or null if that Friday was not in it.
    """
    panel = _open_panel(spark, panel_path, output_dir)
    labels = labels_table(spark, output_dir)
    _upsert_feed(panel, feed_path, output_dir)
    _refresh_derived_table(labels, panel, _LABELS_SPEC, benchmark)
    initial_labels = labels.read(version=0).select(
        *BAR_KEY, col("label").alias("previous_label")
    )
    return labels.read().join(initial_labels, list(BAR_KEY), "left")


def _open_panel(spark: SparkSession, panel_path: str, output_dir: str) -> KeyedTable:
    panel = panel_table(spark, output_dir)
    if panel.version() is None:
        bars = clean_bars(read_table(spark, panel_path, DAILY_BARS))
        null_delivery_cols = dict.fromkeys(DELIVERY_ORDER, lit(None))
        panel.upsert(
            bars.withColumns({**null_delivery_cols, "merge_action": lit("inserted")})
        )
    return panel


def _upsert_feed(panel: KeyedTable, feed_path: str, output_dir: str) -> int:
    feed = read_table(panel.spark, feed_path, BAR_FEED)
    quarantine_table(panel.spark, output_dir).upsert(get_invalid_date_deliveries(feed))
    return panel.upsert(
        get_panel_changes(prune_panel_for_merge(panel.read(), feed), feed)
    )


def _refresh_derived_table(
    derived: KeyedTable, panel: KeyedTable, spec: _DerivedTableSpec, benchmark: str
) -> None:
    """Update a derived table to the panel's version, building it from the initial panel if new.

    A symbol is recomputed if it has a changed bar, or a row on a date whose benchmark value has
    changed. Those dates are found from the benchmark's rows alone, so the derived table is scanned
    for affected symbols only when there are any. Only new or changed rows are written.
    """

    def derive(bars: DataFrame) -> DataFrame:
        return spec.derive(bars.select(*BAR_KEY, *spec.inputs), benchmark)

    if derived.version() is None:
        derived.upsert(derive(panel.read(version=0)), version=0)

    is_benchmark = col("symbol") == benchmark
    benchmark_cols = ("trade_date", spec.compared)
    new_values = dict(
        derive(panel.read().filter(is_benchmark)).select(*benchmark_cols).collect()
    )
    old_values = dict(
        derived.read().filter(is_benchmark).select(*benchmark_cols).collect()
    )
    changed_bars = panel.written_after(derived.version()).filter(
        "merge_action != 'unchanged'"
    )
    benchmark_df = create_small_df(panel.spark, [(benchmark,)], "symbol string")
    symbols = changed_bars.select("symbol").union(benchmark_df)
    if changed_dates := [
        day for day, value in new_values.items() if value != old_values.get(day)
    ]:
        symbols = symbols.union(
            derived.read().filter(_date_predicate(changed_dates)).select("symbol")
        )
    symbols = materialize(symbols.distinct())
    if fits_broadcast(symbols):
        symbols = broadcast(symbols)
    bars = panel.read(within=symbols).select(*BAR_KEY, *spec.inputs)
    stored = derived.read(within=symbols)
    updates = get_changed_derived_rows(
        bars, lambda df: spec.derive(df, benchmark), stored
    )
    derived.upsert(updates, panel.version())


def _date_predicate(dates: Iterable[date]) -> str:
    """Build an ``IN`` predicate that is pushed down to the Parquet scan.

    Its length is bounded by the number of calendar dates.
    """
    date_literals = ", ".join(f"DATE '{day}'" for day in dates)
    return f"trade_date IN ({date_literals})"
