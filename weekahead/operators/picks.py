"""Weekly picks and rankings from model scores, and their performance metrics.

Each Friday has a row for every symbol and scores can tie heavily, so no function here puts all of a
date's rows into one window partition. Top scores are aggregated and joined back instead.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    desc_nulls_last,
    explode,
    expr,
    floor,
    inline,
    lit,
    product,
    row_number,
    struct,
    try_divide,
    when,
)

from weekahead.defaults import BENCHMARK
from weekahead.functions.dates import friday_on_or_before, to_utc_date
from weekahead.functions.numeric import all_finite, is_finite
from weekahead.operators.benchmark import benchmark_series
from weekahead.operators.joins import join_by_date, lookup_join, salted_join
from weekahead.operators.labels import join_forward_returns_asof
from weekahead.operators.membership import (
    in_membership_interval,
    build_membership_intervals,
)
from weekahead.operators.ordering import sum_preceding, with_rank
from weekahead.operators.rows import deduplicate_rows, nullify_non_finite
from weekahead.schemas import BAR_KEY, FORWARD_RETURNS
from weekahead.sources.storage import materialize


def clean_scores(scores: DataFrame) -> DataFrame:
    """Drop non-finite model scores and deduplicate the rest."""
    return deduplicate_rows(scores.filter(is_finite("predicted")), "model")


def get_latest_runs(forecasts: DataFrame) -> DataFrame:
    """Return each Friday's latest scoring run, deduplicated, with non-finite scores set to null."""
    latest_runs = forecasts.groupBy("trade_date").agg(
        F.max("scored_at").alias("scored_at")
    )
    latest_forecasts = join_by_date(
        forecasts, latest_runs, "left_semi", also_on=["scored_at"]
    )
    return nullify_non_finite(deduplicate_rows(latest_forecasts))


def audit_scoring_runs(forecasts: DataFrame) -> DataFrame:
    """Summarize each scoring run: row counts, top score minus mean, and whether it is the latest.

    ``weeks_late`` is 0 for an on-time run, one that scored the most recent Friday.
    """
    runs = (
        nullify_non_finite(deduplicate_rows(forecasts, "scored_at"))
        .groupBy("trade_date", "scored_at")
        .agg(
            count("*").alias("n_symbols"),
            count("predicted").alias("n_scored"),
            (F.max("predicted") - avg("predicted")).alias("lead_over_mean"),
        )
    )
    days_late = datediff(friday_on_or_before(to_utc_date("scored_at")), "trade_date")
    latest_scored_at = F.max("scored_at").over(Window.partitionBy("trade_date"))
    return runs.withColumns(
        {
            "weeks_late": floor(days_late / 7),
            "is_current": col("scored_at") == latest_scored_at,
        }
    )


def select_top_picks(
    scored_df: DataFrame, by: Sequence[str] = (), score: str = "predicted"
) -> DataFrame:
    """Return the rows with the highest finite score per date and ``by`` columns, including ties.

    ``n_scored`` is the number of candidate rows in the group.
    """
    group_cols = [*by, "trade_date"]
    candidates = scored_df.filter(is_finite(score))
    max_scores = candidates.groupBy(group_cols).agg(
        F.max(score).alias(score), count("*").alias("n_scored")
    )
    if by:
        return lookup_join(candidates, max_scores, [*group_cols, score])
    return join_by_date(candidates, max_scores, "inner", also_on=[score])


def with_best_score(scored_df: DataFrame) -> DataFrame:
    """Add ``best_predicted``: the highest score on the row's date."""
    max_scores = scored_df.groupBy("trade_date").agg(
        F.max("predicted").alias("best_predicted")
    )
    return join_by_date(scored_df, max_scores)


def with_tie_count(picks: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add ``n_tied``: the number of picks with the same date and ``by`` columns."""
    group_cols = [*by, "trade_date"]
    picks = materialize(picks)
    return lookup_join(
        picks, picks.groupBy(group_cols).agg(count("*").alias("n_tied")), group_cols
    )


def rank_by_score(
    scored_df: DataFrame, group_cols: Sequence[str] = ("trade_date",)
) -> DataFrame:
    """Add ``rank_no`` within each group: score descending, nulls last, ties broken by symbol."""
    return with_rank(scored_df, group_cols, [desc_nulls_last("predicted"), "symbol"])


def compute_ensemble_scores(scores: DataFrame, models: Sequence[str]) -> DataFrame:
    """Pivot the models' stored scores into ``p_<model>`` columns and average them as ``predicted``.

    A symbol and date is dropped unless every model has a finite score for it.
    """
    score_cols = [f"p_{model}" for model in models]
    pivoted_df = (
        scores.filter(col("model").isin(*models) & is_finite("predicted"))
        .groupBy(*BAR_KEY)
        .agg(
            *(
                F.max(when(col("model") == model, col("predicted"))).alias(score_col)
                for model, score_col in zip(models, score_cols)
            )
        )
    )
    mean = sum(map(col, score_cols)) / len(score_cols)
    return pivoted_df.dropna(subset=score_cols).withColumn("predicted", mean)


def compute_win_rates(
    scores: DataFrame, top_k_values: Sequence[int] = (1, 3, 5, 10)
) -> DataFrame:
    """Compute the win rate of each model's weekly ``top_k`` symbols, for each of ``top_k_values``.

    Tied rows share a rank and are picked together. They are aggregated to one row per score first,
    so each task only needs to emit the top few scores per week.
    """
    group_cols = ["model", "trade_date"]
    score_desc = desc("predicted")
    score_counts = scores.groupBy(*group_cols, "predicted").agg(
        count("*").alias("n_rows"),
        count("label").alias("n_picks"),
        count_if(col("label") == 1).alias("n_wins"),
    )
    score_rank = row_number().over(Window.partitionBy(group_cols).orderBy(score_desc))
    top_k_df = (
        score_counts.withColumn("level", score_rank)
        .filter(col("level") <= max(top_k_values))
        .withColumn("n_better", sum_preceding("n_rows", group_cols, score_desc))
        .withColumn("top_k", explode(lit(list(top_k_values))))
        .filter("n_better < top_k")
    )
    return top_k_df.groupBy("model", "top_k").agg(
        count_distinct(when(col("n_picks") > 0, col("trade_date"))).alias("n_weeks"),
        F.sum("n_picks").alias("n_picks"),
        F.sum("n_wins").alias("n_wins"),
        F.sum(col("n_rows") - col("n_picks")).alias("n_pending"),
        try_divide(F.sum("n_wins"), F.sum("n_picks")).alias("win_rate"),
    )


def compute_equity_curve(scores: DataFrame) -> DataFrame:
    """Compute the compounded growth of each model's weekly picks and of the benchmark.

    Tied picks are equally weighted, weeks without a known return are skipped, and transaction costs
    are ignored.
    """
    weekly_df = (
        select_top_picks(scores, ["model"])
        .filter(all_finite(FORWARD_RETURNS))
        .groupBy("model", "trade_date")
        .agg(
            count("*").alias("n_picks"),
            avg("fwd_pct_change").alias("pick_pct"),
            avg("bench_fwd_pct_change").alias("bench_pct"),
        )
    )
    cumulative_window = Window.partitionBy("model").orderBy("trade_date")
    return weekly_df.withColumns(
        {
            f"{prefix}_growth": product(1 + col(f"{prefix}_pct") / 100).over(
                cumulative_window
            )
            for prefix in ("pick", "bench")
        }
    )


def with_pick_outcomes(
    picks: DataFrame, bars: DataFrame, benchmark: str = BENCHMARK
) -> DataFrame:
    """Add each pick's forward return and its ``outcome``: won, lost or unknown."""
    picks = materialize(picks)
    picked_bars = lookup_join(
        bars, picks.select("symbol").distinct(), ["symbol"], "left_semi"
    )
    benchmark_trades = join_forward_returns_asof(
        picks.select(lit(benchmark).alias("symbol"), "trade_date").distinct(),
        bars.filter(col("symbol") == benchmark),
    )
    trades = join_by_date(
        join_forward_returns_asof(picks, picked_bars),
        benchmark_series(benchmark_trades, "fwd_pct_change", benchmark),
    )
    outperformed = col("fwd_pct_change") > col("bench_fwd_pct_change")
    return trades.withColumn(
        "outcome",
        when(outperformed, "won").when(~outperformed, "lost").otherwise("unknown"),
    )


def compute_cumulative_win_rate(outcomes_df: DataFrame) -> DataFrame:
    """Count the outcomes of :func:`with_pick_outcomes` per Friday and add the cumulative win rate.

    Tied picks are averaged within their week, so every week with a known outcome has equal weight.
    """
    outcomes = ("won", "lost", "unknown")
    weekly_df = outcomes_df.groupBy("trade_date").agg(
        *(count_if(col("outcome") == name).alias(f"n_{name}") for name in outcomes)
    )
    weekly_win_rate = expr("try_divide(n_won, n_won + n_lost)")
    # The unpartitioned window is safe because there is only one row per Friday.
    return weekly_df.withColumn(
        "win_rate_to_date", avg(weekly_win_rate).over(Window.orderBy("trade_date"))
    )


def select_top_picks_by_index(scored_df: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return the top-scoring members of each index on each scored date, including ties.

    Each membership interval is joined to a single row holding its symbol's scores, one per date.
    The candidates for an index and date come from one snapshot row, which bounds the size of their
    window partition.
    """
    score_histories = (
        scored_df.filter(is_finite("predicted"))
        .groupBy("symbol")
        .agg(collect_list(struct("trade_date", "predicted")).alias("scores"))
    )
    candidates = (
        salted_join(build_membership_intervals(snapshots), score_histories, ["symbol"])
        .select("index_id", "symbol", "start_date", "end_date", inline("scores"))
        .filter(in_membership_interval(col("trade_date")))
    )
    window = Window.partitionBy("index_id", "trade_date")
    return (
        candidates.withColumns(
            {
                "best": F.max("predicted").over(window),
                "n_candidates": count("*").over(window),
            }
        )
        .filter("predicted = best")
        .select("index_id", "trade_date", "symbol", "predicted", "n_candidates")
    )
