"""Ingestion of per-symbol CSV downloads into typed bars."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StringType

from weekahead.defaults import BENCHMARK, HISTORY_START
from weekahead.operators.benchmark import append_benchmark
from weekahead.operators.rows import get_latest_rows, nullify_non_finite
from weekahead.schemas import BAR_KEY, BAR_VALUES, DAILY_BARS, PRICE_FILES, build_schema
from weekahead.sources.downloads import parse_downloads, read_download_folder
from weekahead.sources.keyed_table import KeyedTable
from weekahead.sources.storage import join_path, materialize
from weekahead.sources.tables import read_table

_LINE_KEY = ("file_id", "line_no")


def loaded_lines_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the table of valid lines from all files, stored as typed bars."""
    schema = build_schema(*_LINE_KEY, *BAR_KEY, *BAR_VALUES)
    return KeyedTable(spark, join_path(output_dir, "loaded_lines"), schema, _LINE_KEY)


def rejected_lines_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the quarantine table of invalid lines and skipped files, each with a reason.

    Skipped files have a null ``line_no``.
    """
    schema = build_schema(*_LINE_KEY, "symbol", reason=StringType(), line=StringType())
    return KeyedTable(spark, join_path(output_dir, "rejected_lines"), schema, _LINE_KEY)


def load_downloads(
    spark: SparkSession, files_path: str, output_dir: str, *, raw_files: bool = False
) -> DataFrame:
    """Incrementally load new downloads, quarantining invalid files and lines.

    ``files_path`` is a table of downloads or, with ``raw_files``, a directory of ``<symbol>.csv``
    files. Files are marked as loaded in the final step. If a run fails before then, the next run
    parses them again, which is safe because the upserts are idempotent.
    """
    if raw_files:
        files = read_download_folder(spark, files_path)
    else:
        files = read_table(spark, files_path, PRICE_FILES)
    manifest = KeyedTable(
        spark,
        join_path(output_dir, "loaded_files"),
        build_schema("file_id"),
        ["file_id"],
    )
    pending_files = files.join(manifest.read(), "file_id", "left_anti")
    loaded_lines = loaded_lines_table(spark, output_dir)
    if not pending_files.isEmpty():
        lines = materialize(parse_downloads(pending_files))
        loaded_lines.upsert(lines.filter(col("reason").isNull()))
        rejected_lines_table(spark, output_dir).upsert(
            lines.filter(col("reason").isNotNull())
        )
        manifest.upsert(pending_files)
    return loaded_lines.read()


def build_panel_from_downloads(
    files: DataFrame,
    members: DataFrame,
    run_date: date,
    start: date = HISTORY_START,
    benchmark: str = BENCHMARK,
) -> DataFrame:
    """Build the panel of index members and the benchmark from per-symbol files.

    Each bar comes from the last valid line of the most recent file that contains its date.
    """

    def parse_latest_bars(selected_files: DataFrame) -> DataFrame:
        trade_date = col("trade_date")
        is_valid = (
            col("reason").isNull() & (trade_date >= start) & (trade_date < run_date)
        )
        lines = parse_downloads(selected_files).filter(is_valid)
        latest_lines = get_latest_rows(
            lines, BAR_KEY, ["fetched_at", "file_id", "line_no"]
        )
        return nullify_non_finite(latest_lines.select(DAILY_BARS.names))

    is_benchmark = col("symbol") == benchmark
    member_bars = parse_latest_bars(files.filter(~is_benchmark)).join(
        members, "symbol", "left_semi"
    )
    return append_benchmark(member_bars, parse_latest_bars(files.filter(is_benchmark)))
