"""Ingestion job that builds the daily panel from index snapshots and raw quotes."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col

from weekahead.defaults import BENCHMARK, HISTORY_START
from weekahead.errors import MissingDataError
from weekahead.operators.feed import (
    filter_date_range,
    current_bars,
    parse_delivery_dates,
)
from weekahead.operators.joins import fits_broadcast
from weekahead.operators.membership import get_symbol_universe
from weekahead.schemas import BAR_FEED, DAILY_BARS
from weekahead.sources.storage import join_path, materialize
from weekahead.sources.tables import FileFormat, read_snapshots, read_table, write_table

log = logging.getLogger(__name__)

PANEL_TABLE = "daily_bars"
MISSING_SYMBOLS_REPORT = "symbols_without_bars.csv"


def build_panel(
    spark: SparkSession,
    snapshots_path: str,
    feed_path: str,
    output_dir: str,
    *,
    run_date: date,
    start: date = HISTORY_START,
    benchmark: str = BENCHMARK,
    file_format: FileFormat = "csv",
) -> DataFrame:
    """Write the panel of bars for the benchmark and the index members as of the run date.

    The panel holds the latest delivery of every bar from ``start`` (inclusive) to ``run_date``
    (exclusive). Members with no bars are written to a separate report. Inputs are validated before
    writing, so a failed validation leaves the existing panel intact.
    """
    snapshots = read_snapshots(spark, snapshots_path)
    feed = filter_date_range(read_table(spark, feed_path, BAR_FEED), start, run_date)
    if snapshots.filter(col("snapshot_date") <= run_date).isEmpty():
        raise MissingDataError(
            f"No index snapshot in {snapshots_path} is in force on {run_date}."
        )
    if parse_delivery_dates(feed.filter(col("symbol") == benchmark)).isEmpty():
        raise MissingDataError(
            f"The benchmark {benchmark} has no bars in {feed_path} from {start} until {run_date}."
        )

    universe = materialize(get_symbol_universe(snapshots, run_date, benchmark))
    bars = _get_universe_bars(feed, universe)
    panel_path = join_path(output_dir, f"{PANEL_TABLE}.{file_format}")
    write_table(bars.select(DAILY_BARS.names), panel_path)
    panel = read_table(spark, panel_path, DAILY_BARS)

    report_path = join_path(output_dir, MISSING_SYMBOLS_REPORT)
    write_table(
        universe.join(panel.select("symbol").distinct(), "symbol", "left_anti"),
        report_path,
    )
    log.info(
        "Wrote the panel to %s and the members without bars to %s",
        panel_path,
        report_path,
    )
    return panel


def _get_universe_bars(feed: DataFrame, universe: DataFrame) -> DataFrame:
    """Return the current bars for the symbols in ``universe``.

    A small universe is broadcast to filter the feed before the shuffle. A large one is joined after
    deduplication.
    """
    if fits_broadcast(universe):
        return current_bars(feed.join(broadcast(universe), "symbol", "left_semi"))
    return current_bars(feed).join(universe, "symbol", "left_semi")
