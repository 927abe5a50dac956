"""Feature job that builds the labeled, screened weekly table from the daily panel."""

from pyspark.sql import DataFrame, SparkSession

from weekahead.defaults import BENCHMARK, SCREEN_THRESHOLD
from weekahead.operators.indicators import with_indicators
from weekahead.operators.labels import filter_weekday, with_forward_return, with_label
from weekahead.operators.rows import clean_bars
from weekahead.operators.screen import ScreenScope, apply_screen
from weekahead.schemas import BAR_KEY, DAILY_BARS, WEEKLY_FEATURES
from weekahead.sources.storage import join_path, materialize
from weekahead.sources.tables import FileFormat, read_table, write_table

WEEKLY_TABLE = "weekly_features"


def weekly_features(panel: DataFrame, benchmark: str = BENCHMARK) -> DataFrame:
    """Return each symbol's Friday bars with the 20 indicators and the following week's outcome.

    Daily features are computed once. The Friday rows, a fifth of the panel, are checkpointed
    because labeling, screening and sorting each read them.
    """
    daily = with_indicators(
        with_forward_return(clean_bars(panel)).drop("exit_date"), benchmark
    )
    return with_label(materialize(filter_weekday(daily)), benchmark).selectExpr(
        *WEEKLY_FEATURES.names
    )


def build_weekly(
    spark: SparkSession,
    panel_path: str,
    output_dir: str,
    *,
    benchmark: str = BENCHMARK,
    threshold: int = SCREEN_THRESHOLD,
    scope: ScreenScope = "latest",
    file_format: FileFormat = "csv",
) -> DataFrame:
    """Write the screened weekly table used for model training, ordered by symbol and date."""
    weekly = weekly_features(read_table(spark, panel_path, DAILY_BARS), benchmark)
    path = join_path(output_dir, f"{WEEKLY_TABLE}.{file_format}")
    write_table(apply_screen(weekly, threshold, scope).orderBy(*BAR_KEY), path)
    return read_table(spark, path, WEEKLY_FEATURES)
