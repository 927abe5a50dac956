"""Tests for the physical plan properties that affect performance on large inputs."""

import re

import pytest

from tests.support import get_sample_data_dir
from weekahead.defaults import HISTORY_START
from weekahead.operators import signals
from weekahead.operators.feed import filter_date_range, current_bars
from weekahead.queries import RUN_DATE
from weekahead.queries.catalog import QUERIES
from weekahead.sources.tables import load


@pytest.fixture
def plan(spark, capsys):
    def explain(query):
        df = (
            QUERIES[query](spark, get_sample_data_dir("sf0.001"))
            if isinstance(query, str)
            else query
        )
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def get_shuffle_keys(plan_text):
    """Return the partitioning keys of each shuffle in a formatted plan."""
    exchange_args = re.findall(r"\(\d+\) Exchange\n.*\nArguments: (.*)", plan_text)
    return sorted(
        " ".join(re.findall(r"(\w+)#\d+", arguments)) for arguments in exchange_args
    )


def test_indicators_shuffle_once_to_deduplicate_and_once_by_symbol(plan):
    expected_keys = ["symbol", "symbol trade_date"]
    assert get_shuffle_keys(plan("price_changes")) == expected_keys
    plan_text = plan("daily_indicators")
    assert get_shuffle_keys(plan_text) == sorted(
        2 * expected_keys
    ), "for the panel and for the benchmark's own bars"
    assert "EqualTo(symbol,^GSPC)" in plan_text
    assert len(re.findall(r"\(\d+\) MapInArrow", plan_text)) == 1
    assert "SortMergeJoin" not in plan_text


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("price_changes", "symbol:string,trade_date:date,close_price:double"),
        ("missing_session_gaps", "symbol:string,trade_date:date"),
        (
            "roc_auc_by_model",
            "symbol:string,trade_date:date,model:string,predicted:double,label:int",
        ),
    ],
)
def test_scans_prune_unused_columns(plan, name, columns):
    assert set(re.findall(r"ReadSchema: struct<(.*)>", plan(name))) == {columns}


def test_feed_plan_pushes_down_filter_and_partially_deduplicates_before_shuffle(
    spark, plan
):
    feed_df = load(spark, get_sample_data_dir("sf0.001"), "bar_feed")
    plan_text = plan(current_bars(filter_date_range(feed_df, HISTORY_START, RUN_DATE)))
    assert "GreaterThanOrEqual(bar_time,2020-01-01)" in plan_text
    assert "row_number(), 1, Partial" in plan_text


@pytest.mark.parametrize(
    "name",
    [
        "laggard_screen",
        "screen_threshold_sweep",
        "point_in_time_panel",
        "indicator_pick_leaderboard",
        "pick_win_rates",
        "single_feature_auc",
        "weekly_labels",
    ],
)
def test_reports_avoid_cross_joins_and_python_udfs(plan, name):
    assert not re.search("Cartesian|NestedLoop|EvalPython|MapIn|InPandas", plan(name))


@pytest.mark.parametrize(("n_rows", "n_tasks"), [(3000, 300), (6000, 600)])
def test_feature_auc_partition_count_scales_with_input_size(
    spark, plan, monkeypatch, n_rows, n_tasks
):
    monkeypatch.setattr(signals, "VALUES_PER_TASK", 20)
    weekly_df = spark.range(n_rows).selectExpr(
        "string(id) AS symbol",
        "date_add(DATE '2023-01-06', int(id % 9)) AS trade_date",
        "int(id % 2) AS label",
        *(
            f"sin(id) AS {name}"
            for name in ("fwd_pct_change", "bench_fwd_pct_change", "x", "y")
        ),
    )
    plan_text = plan(signals.compute_feature_auc(weekly_df, ["x", "y"]))
    assert plan_text.count(f", {n_tasks}), REPARTITION_BY_NUM") == 3
