"""The end-to-end weekly pipeline, in three stages. A restart skips completed stages."""

import hashlib
import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from weekahead.defaults import BENCHMARK, HISTORY_START, SCREEN_THRESHOLD
from weekahead.functions.dates import last_friday
from weekahead.ml.presets import DEPLOYED_ENSEMBLE
from weekahead.ml.settings import TunedSettings
from weekahead.ml.training import Classifier
from weekahead.plans.panel import MISSING_SYMBOLS_REPORT, PANEL_TABLE, build_panel
from weekahead.plans.scoring import rank_week, write_ranking
from weekahead.plans.weekly_table import WEEKLY_TABLE, build_weekly
from weekahead.schemas import WEEKLY_FEATURES, WEEKLY_RANKING
from weekahead.sources.storage import join_path, is_complete
from weekahead.sources.tables import read_table, table_path, write_table

log = logging.getLogger(__name__)

RUNS_DIR = "runs"
STAGES = (PANEL_TABLE, WEEKLY_TABLE, "ranking")


def run_week(
    spark: SparkSession,
    snapshots_path: str,
    feed_path: str,
    output_dir: str,
    *,
    run_date: date,
    start: date = HISTORY_START,
    benchmark: str = BENCHMARK,
    threshold: int = SCREEN_THRESHOLD,
    attempt: int = 1,
    classifier: Classifier = DEPLOYED_ENSEMBLE,
    settings_dir: str = "",
) -> DataFrame:
    """Rank the candidates for the coming week, starting from index snapshots and raw quotes.

    Stage outputs are stored in a directory named after the run date and a hash of the settings.
    Rerunning with the same arguments skips completed stages and rebuilds a partially written one.
    Increment ``attempt`` to force a full rerun when the input data has changed.

    If ``settings_dir`` (the output directory of a tuning run or study) is given, the classifier is
    a voting ensemble with the hyperparameters stored there. Feature selection still runs again,
    because the weekly table is new.
    """
    if settings_dir:
        classifier = TunedSettings.load(spark, settings_dir).vote()
    settings = repr(
        (snapshots_path, feed_path, start, benchmark, threshold, attempt, classifier)
    )
    fingerprint = hashlib.sha256(settings.encode()).hexdigest()[:12]
    run_dir = join_path(output_dir, RUNS_DIR, f"{run_date}-{fingerprint}")
    panel_path, weekly_path, ranking_path = (
        table_path(run_dir, name) for name in STAGES
    )
    friday = last_friday(run_date)

    if _is_pending(spark, panel_path, join_path(run_dir, MISSING_SYMBOLS_REPORT)):
        build_panel(
            spark,
            snapshots_path,
            feed_path,
            run_dir,
            run_date=run_date,
            start=start,
            benchmark=benchmark,
            file_format="parquet",
        )
    if _is_pending(spark, weekly_path):
        build_weekly(
            spark,
            panel_path,
            run_dir,
            benchmark=benchmark,
            threshold=threshold,
            file_format="parquet",
        )
    if _is_pending(spark, ranking_path):
        features = read_table(spark, weekly_path, WEEKLY_FEATURES)
        write_table(rank_week(features, friday, classifier), ranking_path)
    return write_ranking(
        read_table(spark, ranking_path, WEEKLY_RANKING), output_dir, friday
    )


def _is_pending(spark: SparkSession, *output_paths: str) -> bool:
    all_complete = all(is_complete(spark, path) for path in output_paths)
    log.info("%s %s", "Keeping" if all_complete else "Building", output_paths[0])
    return not all_complete
