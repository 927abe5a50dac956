"""Streaming jobs that produce or consume scores. A batch's dates are few enough to broadcast."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from weekahead.defaults import BACKTEST_CUTOFF
from weekahead.ml.logistic import LogisticModel
from weekahead.ml.presets import DEPLOYED_CLASSIFIERS
from weekahead.ml.splits import in_test_period, split
from weekahead.ml.training import TrainingSet
from weekahead.operators.cleaning import prepare_model_rows, select_scorable_rows
from weekahead.operators.picks import get_latest_runs, select_top_picks
from weekahead.operators.rows import get_latest_rows
from weekahead.schemas import (
    BAR_KEY,
    CANDIDATE_FEATURES,
    WEEKLY_FEATURES,
    WEEKLY_FORECASTS,
    build_schema,
)
from weekahead.sources.keyed_table import KeyedTable
from weekahead.sources.storage import join_path, is_complete, materialize
from weekahead.sources.tables import read_table
from weekahead.streaming.runner import TriggerConfig, read_stream, run_stream


def follow_top_pick(
    spark: SparkSession,
    forecasts_path: str,
    output_dir: str,
    *,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain each Friday's top pick. A later scoring run replaces it, even with a lower score."""
    job_dir = join_path(output_dir, "top_pick")
    scores_table = KeyedTable(
        spark,
        join_path(job_dir, "scores"),
        WEEKLY_FORECASTS,
        ["trade_date", "symbol"],
        newest_by=["scored_at"],
    )
    picks_table = KeyedTable.declare(
        spark,
        join_path(job_dir, "picks"),
        "trade_date date, symbol string",
        "predicted double, scored_at timestamp, n_scored bigint",
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        scores_table.upsert(get_latest_rows(batch_df, BAR_KEY, ["scored_at"]), batch_id)
        dates_df = broadcast(materialize(batch_df.select("trade_date").distinct()))
        latest_runs_df = materialize(
            get_latest_runs(scores_table.read(within=dates_df))
        )
        picks_table.replace(select_top_picks(latest_runs_df), dates_df, batch_id)

    forecasts_df = read_stream(spark, forecasts_path, WEEKLY_FORECASTS, pace)
    run_stream(forecasts_df, process_batch, job_dir, pace)
    return picks_table.read()


def follow_scores(
    spark: SparkSession,
    training_path: str,
    weekly_path: str,
    output_dir: str,
    *,
    cutoff: date = BACKTEST_CUTOFF,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Score incoming weekly rows dated on or after the cutoff, skipping those already scored.

    The first run trains the deployed logistic model on the pre-cutoff weeks of ``training_path``
    and saves it. All batches, including those after a restart, are scored with the saved model.
    """
    job_dir = join_path(output_dir, "live_scores")
    model_path = join_path(job_dir, "model")
    if not is_complete(spark, model_path):
        history_df = prepare_model_rows(
            read_table(spark, training_path, WEEKLY_FEATURES)
        )
        train_df, _ = split(history_df, in_test_period(cutoff))
        DEPLOYED_CLASSIFIERS["logistic"].fit(
            TrainingSet.of(train_df, CANDIDATE_FEATURES)
        ).save(spark, model_path)
    model = LogisticModel.load(spark, model_path)
    scores_table = KeyedTable(
        spark,
        join_path(job_dir, "scores"),
        build_schema(*BAR_KEY, "predicted"),
        ["trade_date", "symbol"],
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        dates_df = broadcast(materialize(batch_df.select("trade_date").distinct()))
        scored_df = model.score(select_scorable_rows(batch_df, model.features))
        scores_table.upsert(
            scored_df.join(
                scores_table.read(within=dates_df), list(BAR_KEY), "left_anti"
            ),
            batch_id,
        )

    features_df = read_stream(spark, weekly_path, WEEKLY_FEATURES, pace).filter(
        in_test_period(cutoff)
    )
    run_stream(features_df, process_batch, job_dir, pace)
    return scores_table.read()
