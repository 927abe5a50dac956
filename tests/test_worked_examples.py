"""Tests for catalog queries on small synthetic tables, using hand-computed results."""

import math
from datetime import UTC, date, datetime

import pytest
from pytest import approx

from tests.support import save, generate_weekdays
from weekahead.defaults import BENCHMARK as INDEX
from weekahead.defaults import HISTORY_START
from weekahead.queries.catalog import QUERIES
from weekahead.schemas import CANDIDATE_FEATURES, OUTCOMES
from weekahead.sources.tables import TABLE_SCHEMAS


def sep_date(day: int) -> date:
    """Return a date in September 2023, whose Fridays include the 1st, 8th, 15th and 22nd."""
    return date(2023, 9, day)


def sep_timestamp(day: int, hour: int = 0) -> datetime:
    return datetime(2023, 9, day, hour, tzinfo=UTC)


def table(columns: str, *rows: tuple, **defaults) -> list[dict]:
    return [{**defaults, **dict(zip(columns.split(), row))} for row in rows]


INDEX_SNAPSHOTS = table(
    "index_id snapshot_date tickers",
    (1, sep_date(1), "A,B"),
    (1, sep_date(5), "A"),
    (1, sep_date(8), "A,B,NEW"),
    (2, sep_date(6), "B"),
    (2, date(2023, 11, 1), "A"),
)
BARS = table(
    "symbol trade_date open_price close_price volume",
    *[(INDEX, sep_date(day), 100.0, 100.0, 1) for day in (1, 5, 6, 7)],
    (INDEX, sep_date(8), 100.0, 110.0, 1),
    (INDEX, sep_date(15), 100.0, 110.0, 1),
    *[("A", sep_date(1), 10.0, 10.0, 5)] * 2,
    ("A", sep_date(7), 10.0, 20.0, 0),
    ("A", sep_date(8), 20.0, 15.0, 7),
    ("B", sep_date(1), 8.0, 8.0, 1),
    ("B", sep_date(5), 8.0, 4.0, 1),
    ("B", sep_date(8), 4.0, math.nan, 1),
    ("B", sep_date(15), 5.0, 5.0, 1),
)
FEED = table(
    "feed_id symbol bar_time fetched_at open_price close_price dividends stock_splits",
    (1, "A", "2023-09-11", sep_timestamp(25, 9), 7.0, 8.0, 0.0, 3.0),
    *[(2, "A", "2023-09-11", sep_timestamp(25, 10), 7.0, 9.0, 0.0, 2.0)] * 2,
    (3, "A", "2023-09-11", sep_timestamp(25, 10), 8.0, 8.0, 0.0, 2.0),
    (4, "A", "2023-09-12", sep_timestamp(25, 9), 8.0, 10.0, 2.5, 0.0),
    (5, "B", "2023-09-15", sep_timestamp(25, 9), 5.0, 5.0, 1.0, 0.0),
    (6, "B", "soon", sep_timestamp(25, 9), 5.0, None, 0.0, 9.0),
)
FILES = table(
    "file_id symbol fetched_at csv_text error_text",
    (
        1,
        "A",
        sep_timestamp(25),
        "Date,Close\n2019-12-31,9\n2023-09-01,1\n2023-09-05,2\n",
        None,
    ),
    (2, "A", sep_timestamp(26), "Close,Date\r\n3,2023-09-05\r\n4,2023-09-05", None),
    (3, "B", sep_timestamp(25), "Date,Close\n2023-09-01,5", None),
    (4, "B", sep_timestamp(26), None, "timed out"),
    (5, INDEX, sep_timestamp(25), "Date,Close\n", None),
    (6, "OTHER", sep_timestamp(25), "Date,Close\n2023-09-01,6", None),
)
FORECASTS = table(
    "symbol trade_date scored_at predicted",
    ("B", sep_date(1), sep_timestamp(2), 0.9),
    ("A", sep_date(1), sep_timestamp(16), 0.6),
    ("B", sep_date(1), sep_timestamp(16), 0.4),
    ("A", sep_date(8), sep_timestamp(9), 0.5),
    ("B", sep_date(8), sep_timestamp(9), 0.5),
    ("NEW", sep_date(8), sep_timestamp(9), None),
)
SCORES = table(
    "model symbol trade_date predicted fwd_pct_change bench_fwd_pct_change label",
    ("svm", "A", sep_date(1), 0.75, 30.0, 10.0, 1),
    ("svm", "B", sep_date(1), 0.75, -10.0, 10.0, 0),
    ("svm", "C", sep_date(1), 0.25, 0.0, 10.0, 0),
    ("svm", "A", sep_date(8), 1.0, 50.0, -50.0, 1),
    ("svm", "B", sep_date(8), None, 90.0, -50.0, 1),
    ("svm", "A", sep_date(15), 0.5, None, None, None),
)
WEEKS = table(
    "symbol trade_date outperform_5 roc_10 fwd_pct_change label",
    ("A", date(2023, 6, 9), 4.0, 1.0, 2.0, 1),
    ("B", date(2023, 6, 9), 5.0, 5.0, 0.0, 0),
    ("C", date(2023, 6, 9), 1.0, math.inf, 2.0, 1),
    ("A", date(2023, 6, 16), 2.0, None, 0.0, 0),
    ("A", date(2023, 6, 23), 4.0, 7.0, None, None),
    ("B", date(2023, 6, 23), 3.0, 3.0, None, 0),
    **dict.fromkeys([*CANDIDATE_FEATURES, *OUTCOMES, "day_of_week"], 1),
)
TABLES = {
    "index_snapshots": INDEX_SNAPSHOTS,
    "daily_bars": BARS,
    "bar_feed": FEED,
    "price_files": FILES,
    "weekly_forecasts": FORECASTS,
    "backtest_scores": SCORES,
    "weekly_features": WEEKS,
}

# Query name -> (columns to compare, expected rows sorted by those columns).
EXAMPLES = {
    "members_as_of": (
        "index_id piece_no symbol",
        [(1, 1, "A"), (1, 2, "B"), (1, 3, "NEW"), (2, 1, "B")],
    ),
    "membership_spells": (
        "index_id symbol start_date end_date n_snapshots",
        [
            (1, "A", sep_date(1), None, 3),
            (1, "B", sep_date(1), sep_date(5), 1),
            (1, "B", sep_date(8), None, 1),
            (1, "NEW", sep_date(8), None, 1),
            (2, "A", date(2023, 11, 1), None, 1),
            (2, "B", sep_date(6), date(2023, 11, 1), 1),
        ],
    ),
    "point_in_time_panel": (
        "symbol trade_date n_lists",
        [
            *[("A", sep_date(day), 1) for day in (1, 7, 8)],
            *[("B", sep_date(1), 1), ("B", sep_date(8), 2), ("B", sep_date(15), 2)],
            *[(INDEX, sep_date(day), 0) for day in (1, 5, 6, 7, 8, 15)],
        ],
    ),
    # A's returns are 1 and -0.25. B's are -0.5 (while not in any index), then 0 and 0.25.
    "survivorship_bias_report": (
        "index_id n_then mean_then n_now mean_now",
        [(1, 4, 0.25, 5, 0.1), (2, 2, 0.125, 3, -0.25 / 3)],
    ),
    "missing_session_gaps": (
        "symbol gap_start gap_end n_sessions",
        [("A", sep_date(5), sep_date(6), 2), ("B", sep_date(6), sep_date(7), 2)],
    ),
    "panel_quality_report": (
        "symbol last_date n_bars n_repeats n_zero_volume",
        [
            ("A", sep_date(8), 3, 1, 1),
            ("B", sep_date(15), 4, 0, 0),
            (INDEX, sep_date(15), 6, 0, 0),
        ],
    ),
    "recent_bars": (
        "symbol bars_back trade_date",
        [
            (symbol, bars_back, sep_date(day))
            for symbol, *days in [
                ("A", 8, 7, 1),
                ("B", 15, 8, 5, 1),
                (INDEX, 15, 8, 7, 6, 5, 1),
            ]
            for bars_back, day in enumerate(days)
        ],
    ),
    "feed_restatements": (
        "trade_date n_deliveries n_changes first_close last_close last_changed_at",
        [(sep_date(11), 3, 2, 8.0, 8.0, sep_timestamp(25, 10))],
    ),
    "incremental_fetch_plan": (
        "symbol reason fetch_from",
        [
            ("A", "restated", HISTORY_START),
            ("B", "top_up", sep_date(16)),
            ("NEW", "new", HISTORY_START),
            (INDEX, "top_up", sep_date(16)),
        ],
    ),
    # A has a 2-for-1 split and a dividend of 25% of its close. B's dividend date is already stored.
    "adjust_stored_history": (
        "price_factor split_factor open_price volume",
        [
            *[(1.0, 1.0, price, 1.0) for price in (4, 5, 8, 8, *[100] * 6)],
            *[(2.5, 2.0, 4.0, 0.0), (2.5, 2.0, 4.0, 10.0), (2.5, 2.0, 8.0, 14.0)],
        ],
    ),
    "ingest_status_report": (
        "symbol status file_id n_rows",
        [
            ("A", "ok", 2, 2),
            ("B", "error", 4, 0),
            ("NEW", "empty", None, 0),
            (INDEX, "empty", 5, 0),
        ],
    ),
    "load_price_files": (
        "file_id line_no close_price",
        [
            (1, 2, 9.0),
            (1, 3, 1.0),
            (1, 4, 2.0),
            (2, 2, 3.0),
            (2, 3, 4.0),
            (3, 2, 5.0),
            (6, 2, 6.0),
        ],
    ),
    "panel_from_downloads": (
        "symbol trade_date close_price",
        [("A", sep_date(1), 1.0), ("A", sep_date(5), 4.0), ("B", sep_date(1), 5.0)],
    ),
    "weekly_labels": (
        "symbol trade_date fwd_pct_change label",
        [
            *[("A", sep_date(1), 50.0, 1), ("A", sep_date(8), None, 0)],
            *[
                ("B", sep_date(1), None, 0),
                ("B", sep_date(8), 0.0, 0),
                ("B", sep_date(15), None, 0),
            ],
            *[
                (INDEX, sep_date(1), 10.0, 0),
                (INDEX, sep_date(8), 10.0, 0),
                (INDEX, sep_date(15), None, 0),
            ],
        ],
    ),
    "calendar_week_results": (
        "week_start symbol pct_change won",
        [
            *[(date(2023, 8, 28), symbol, 0.0, 0) for symbol in ("A", "B", INDEX)],
            *[
                (sep_date(4), "A", 50.0, 1),
                (sep_date(4), "B", None, None),
                (sep_date(4), INDEX, 10.0, 0),
            ],
            *[(sep_date(11), "B", 0.0, 0), (sep_date(11), INDEX, 10.0, 0)],
        ],
    ),
    "market_breadth": (
        "trade_date n_symbols n_outperformed median_return",
        [
            (sep_date(1), 2, 0, None),
            (sep_date(5), 1, 0, -0.5),
            (sep_date(7), 1, 1, 1.0),
            (sep_date(8), 2, 0, -0.125),
            (sep_date(15), 1, 1, 0.25),
        ],
    ),
    "laggard_screen": (
        "symbol verdict n_weeks n_weeks_kept",
        [("A", "passed", 3, 3), ("B", "removed", 2, 0), ("C", "absent", 1, 1)],
    ),
    "screened_weekly_rows": (
        "symbol outperform_5",
        [("A", 2), ("A", 4), ("A", 4), ("C", 1)],
    ),
    "screen_threshold_sweep": (
        "screen_scope threshold n_rows win_rate",
        [
            *[
                ("each_week", 0, 6, 0.5),
                ("each_week", 1, 5, 1 / 3),
                ("each_week", 2, 4, 0.5),
            ],
            *[("each_week", 3, 3, 0.5), ("each_week", 4, 1, 0.0)],
            *[("latest", threshold, 6, 0.5) for threshold in (0, 1, 2)],
            *[("latest", 3, 4, 2 / 3), ("latest", 4, 1, 1.0)],
        ],
    ),
    "complete_training_rows": ("symbol roc_10 label", [("A", 1.0, 1), ("B", 5.0, 0)]),
    "dropped_rows_report": (
        "n_rows n_infinite n_missing_feature n_unknown_outcome positive_share",
        [(1, 0, 1, 0, None), (2, 0, 0, 2, None), (3, 1, 0, 0, 0.5)],
    ),
    "temporal_split_matrix": (
        "split_name symbol label",
        [("test", "A", 0), ("test", "B", 0), ("train", "A", 1), ("train", "B", 0)],
    ),
    "stratified_folds": (
        "label fold symbol",
        [(0, 0, "A"), (0, 1, "B"), (0, 2, "B"), (1, 0, "A")],
    ),
    # The training values 1 and 5 have mean 3 and population standard deviation 2.
    "standardize_features": (
        "split_name symbol roc_10 macd",
        [
            ("test", "A", 2, 0),
            ("test", "B", 0, 0),
            ("train", "A", -1, 0),
            ("train", "B", 1, 0),
        ],
    ),
    "roc_auc_by_model": ("n_positive n_negative roc_auc", [(2, 2, 0.875)]),
    "top_pick_per_week": (
        "trade_date symbol n_scored n_tied",
        [
            (sep_date(1), "A", 3, 2),
            (sep_date(1), "B", 3, 2),
            (sep_date(8), "A", 1, 1),
            (sep_date(15), "A", 1, 1),
        ],
    ),
    "pick_win_rates": (
        "top_k n_weeks n_picks n_wins n_pending win_rate",
        [(1, 2, 3, 2, 1, 2 / 3), *[(top_k, 2, 4, 2, 1, 0.5) for top_k in (3, 5, 10)]],
    ),
    "pick_equity_curve": (
        "trade_date n_picks pick_pct pick_growth bench_growth",
        [(sep_date(1), 2, 10.0, 1.1, 1.1), (sep_date(8), 1, 50.0, 1.65, 0.55)],
    ),
    "calibration_report": (
        "band n_rows win_rate brier",
        [(2, 1, 0.0, 0.0625), (7, 2, 0.5, 0.3125), (9, 1, 1.0, 0.0)],
    ),
    "publish_weekly_rankings": (
        "trade_date rank_no symbol",
        [
            *[(sep_date(1), 1, "A"), (sep_date(1), 2, "B")],
            *[(sep_date(8), 1, "A"), (sep_date(8), 2, "B"), (sep_date(8), 3, "NEW")],
        ],
    ),
    "scoring_run_audit": (
        "scored_at n_symbols n_scored lead_over_mean weeks_late is_current",
        [
            (sep_timestamp(2), 1, 1, 0.0, 0, False),
            (sep_timestamp(9), 3, 2, 0.0, 0, True),
            (sep_timestamp(16), 2, 2, 0.1, 2, True),
        ],
    ),
    "settle_forecast_picks": (
        "trade_date symbol exit_date fwd_pct_change bench_fwd_pct_change outcome",
        [
            (sep_date(1), "A", sep_date(8), 50.0, 10.0, "won"),
            (sep_date(8), "A", None, None, 10.0, "unknown"),
            (sep_date(8), "B", sep_date(15), 0.0, 10.0, "lost"),
        ],
    ),
    "live_pick_record": (
        "trade_date n_won n_lost n_unknown win_rate_to_date",
        [(sep_date(1), 1, 0, 0, 1.0), (sep_date(8), 0, 1, 1, 0.5)],
    ),
    "top_pick_per_index": (
        "index_id trade_date symbol n_candidates",
        [
            (1, sep_date(1), "A", 2),
            (1, sep_date(8), "A", 2),
            (1, sep_date(8), "B", 2),
            (2, sep_date(8), "B", 1),
        ],
    ),
    "stream_upsert_bars": (
        "trade_date feed_id",
        [(sep_date(11), 3), (sep_date(12), 4), (sep_date(15), 5)],
    ),
    "stream_feed_health": (
        "hour_start n_rows n_symbols n_bad_time n_no_close",
        [(sep_timestamp(25, 9), 4, 2, 1, 1), (sep_timestamp(25, 10), 2, 1, 0, 0)],
    ),
    "stream_week_returns": (
        "symbol n_bars pct_change",
        [("A", 2, 25.0), ("B", 1, 0.0)],
    ),
    # A closes at 8 and then rises by 2. The EMA smoothing factors are 2/13 and 2/27.
    "stream_latest_macd": (
        "symbol n_bars ema_12 macd_signal",
        [("A", 2, 8 + 4 / 13, (4 / 13 - 4 / 27) / 5), ("B", 1, 5.0, 0.0)],
    ),
    "stream_index_members": (
        "index_id symbol",
        [(1, "A"), (1, "B"), (1, "NEW"), (2, "A")],
    ),
    "stream_top_pick": (
        "trade_date symbol predicted",
        [(sep_date(1), "A", 0.6), (sep_date(8), "A", 0.5), (sep_date(8), "B", 0.5)],
    ),
}


@pytest.fixture
def answer(spark, tmp_path):
    def run_query(
        query: str, columns: str, where: str = "true", **table_overrides
    ) -> list[tuple]:
        for name, records in (TABLES | table_overrides).items():
            save(tmp_path / f"{name}.parquet", records, TABLE_SCHEMAS[name])
        result = (
            QUERIES[query](spark, str(tmp_path))
            .filter(where)
            .select(columns.split())
            .toArrow()
        )
        sorted_result = result.sort_by(
            [(name, "ascending") for name in columns.split()]
        )
        return [tuple(row.values()) for row in sorted_result.to_pylist()]

    return run_query


def approx_rows(rows: list[tuple]) -> list[tuple]:
    return [
        tuple(approx(x) if isinstance(x, float) else x for x in row) for row in rows
    ]


@pytest.mark.parametrize("query", EXAMPLES)
def test_query_returns_expected_rows(answer, query):
    columns, expected = EXAMPLES[query]
    assert answer(query, columns) == approx_rows(expected)


def test_single_feature_leaderboard_and_auc(answer):
    """The rows with a known outcome and a finite ``roc_10`` are a win at 1 and a loss at 5."""
    feature_filter = "feature = 'roc_10'"
    leaderboard = answer(
        "indicator_pick_leaderboard", "direction n_weeks win_rate", feature_filter
    )
    assert leaderboard == [("highest", 1, 0.0), ("lowest", 1, 1.0)]
    assert answer(
        "single_feature_auc", "n_positive n_negative roc_auc", feature_filter
    ) == [(1, 1, 0.0)]


def test_ensemble_vote_requires_scores_from_all_three_models(answer):
    other_model_scores = [
        ("logistic", "A", 0.25),
        ("boosting", "A", 0.5),
        ("logistic", "B", 1.0),
    ]
    scores = SCORES + table(
        "model symbol predicted", *other_model_scores, trade_date=sep_date(1)
    )
    assert answer("vote_stored_scores", "symbol predicted", backtest_scores=scores) == [
        ("A", 0.5)
    ]


def test_macd_crossover_is_detected_at_each_price_reversal(answer):
    """The first rise is not a crossover, and the flat bar keeps MACD below the signal line."""
    trade_dates = generate_weekdays("2023-09-04", 5)
    bars = table(
        "trade_date close_price",
        *zip(trade_dates, [10.0, 11.0, 5.0, 5.0, 30.0]),
        symbol="A",
    )
    actual = answer(
        "macd_crossovers", "trade_date direction bars_since", daily_bars=bars
    )
    assert actual == [(trade_dates[2], "down", None), (trade_dates[4], "up", 2)]


def test_momentum_pick_selects_highest_ten_bar_return(answer):
    bars = [
        dict(
            symbol=symbol, trade_date=day, open_price=20.0, close_price=10.0 + step * i
        )
        for symbol, step in (("A", 1), ("B", 2), (INDEX, 3))
        for i, day in enumerate(generate_weekdays("2023-09-01", 16))
    ]
    actual = answer(
        "momentum_pick_backtest", "roc_10 symbol fwd_pct_change label", daily_bars=bars
    )
    assert actual == approx_rows([(100.0, "B", None, 0), (200.0, "B", 100.0, 0)])
