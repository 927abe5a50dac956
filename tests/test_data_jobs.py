"""Tests for the data jobs: outputs, rejected input and rerun behaviour."""

from datetime import UTC, date, datetime, timedelta

import pyarrow.parquet as pq
import pytest

from tests.support import (
    assert_same_rows,
    create_bars_df,
    collect_columns,
    read_csv_lines,
    get_file_mtimes,
    run_sql,
    get_sample_data_dir,
    save,
    stopped_before_writing,
    generate_weekdays,
)
from weekahead import cli
from weekahead.defaults import BENCHMARK
from weekahead.errors import MissingDataError
from weekahead.operators.feed import current_bars
from weekahead.operators.indicators import with_indicators
from weekahead.operators.rows import get_changed_derived_rows, get_changed_rows
from weekahead.plans import downloads, refresh
from weekahead.plans.panel import MISSING_SYMBOLS_REPORT, build_panel
from weekahead.plans.publish import PUBLISHED_TABLE, publish_rankings
from weekahead.plans.weekly_table import build_weekly
from weekahead.queries import RUN_DATE
from weekahead.queries.catalog import get_reference_sql
from weekahead.schemas import BAR_FEED, DAILY_BARS, INDEX_SNAPSHOTS, WEEKLY_FORECASTS
from weekahead.sources.tables import table_path

NOON = datetime(2023, 10, 7, 12, tzinfo=UTC)


def save_feed(path, *bars):
    records = [
        dict(
            feed_id=i,
            symbol=symbol,
            bar_time=str(day),
            close_price=close,
            fetched_at=NOON,
        )
        for i, (symbol, day, close) in enumerate(bars)
    ]
    return save(path, records, BAR_FEED)


def test_build_panel_reports_missing_symbols_and_preserves_output_on_failure(
    spark, tmp_path
):
    snapshot = {"index_id": 1, "snapshot_date": date(2023, 1, 2), "tickers": "A,GHOST"}
    snapshots_path = save(tmp_path / "lists.parquet", [snapshot], INDEX_SNAPSHOTS)
    quotes = [(symbol, "2023-10-06", 1.0) for symbol in ("A", "OTHER", BENCHMARK)]
    feed_path = save_feed(tmp_path / "feed.parquet", *quotes)
    output_dir = tmp_path / "out"
    unrelated_path = save(output_dir / "notes.parquet", [], DAILY_BARS)

    for _ in range(2):
        panel_df = build_panel(
            spark, snapshots_path, feed_path, str(output_dir), run_date=RUN_DATE
        )
        assert collect_columns(panel_df)["symbol"] == ["A", BENCHMARK]
    assert read_csv_lines(output_dir / MISSING_SYMBOLS_REPORT) == ["Symbol", "GHOST"]

    mtimes = get_file_mtimes(output_dir)
    with pytest.raises(MissingDataError, match="in force on 2023-01-01"):
        build_panel(
            spark, snapshots_path, feed_path, str(output_dir), run_date=date(2023, 1, 1)
        )
    with pytest.raises(MissingDataError, match="benchmark"):
        build_panel(
            spark,
            snapshots_path,
            feed_path,
            str(output_dir),
            run_date=date(2023, 10, 6),
        )
    assert (
        get_file_mtimes(output_dir) == mtimes
        and pq.read_table(unrelated_path).num_rows == 0
    )


def test_build_panel_filters_symbols_before_deduplicating_feed(
    spark, tmp_path, monkeypatch
):
    snapshot = {"index_id": 1, "snapshot_date": date(2023, 1, 2), "tickers": "A"}
    snapshots_path = save(tmp_path / "lists.parquet", [snapshot], INDEX_SNAPSHOTS)
    quotes = [(symbol, "2023-10-06", 1.0) for symbol in ("A", "OTHER", BENCHMARK)]
    feed_path = save_feed(tmp_path / "feed.parquet", *quotes)
    seen_symbols = set()

    def spy_current_bars(feed_df):
        seen_symbols.update(row.symbol for row in feed_df.collect())
        return current_bars(feed_df)

    monkeypatch.setattr("weekahead.plans.panel.current_bars", spy_current_bars)
    panel_df = build_panel(
        spark, snapshots_path, feed_path, str(tmp_path / "out"), run_date=RUN_DATE
    )
    assert seen_symbols == set(collect_columns(panel_df)["symbol"]) == {"A", BENCHMARK}


def test_build_weekly_writes_sorted_csv(spark, tmp_path, as_if_large):
    panel_path = table_path(get_sample_data_dir("sf0.001"), "daily_bars")
    build_weekly(spark, panel_path, str(tmp_path), threshold=0)
    header, *rows = (
        line.split(",") for line in read_csv_lines(tmp_path / "weekly_features.csv")
    )
    keys = [(row[header.index("Symbol")], row[header.index("Date")]) for row in rows]
    assert len(header) == 34 and len(keys) > 50 and keys == sorted(keys)


def test_load_downloads_is_idempotent_and_quarantines_malformed_lines(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    output_dir = str(tmp_path / "out")
    input_dir.mkdir()
    # The malformed lines are synthetic test data.
    (input_dir / "A.XW.csv").write_text(
        "Date,Close\n2023-10-05,1\n2023-10-06,x\n2023-10\nsoon,2\n"
    )

    def load_symbols():
        loaded_df = downloads.load_downloads(
            spark, str(input_dir), output_dir, raw_files=True
        )
        return collect_columns(loaded_df)["symbol"]

    with stopped_before_writing("loaded_files"):
        load_symbols()
    assert load_symbols() == ["A.XW"]
    mtimes = get_file_mtimes(tmp_path)
    assert load_symbols() == ["A.XW"] and get_file_mtimes(tmp_path) == mtimes
    (input_dir / f"{BENCHMARK}.csv").write_text("Close,Date\n4000,2023-10-05\n")
    assert load_symbols() == ["A.XW", BENCHMARK]

    rejected_df = (
        downloads.rejected_lines_table(spark, output_dir)
        .read()
        .select("line_no", "reason", "line")
    )
    assert sorted(map(tuple, rejected_df.collect())) == [
        (3, "unreadable Close", "2023-10-06,x"),
        (4, "wrong number of fields", "2023-10"),
        (5, "unreadable Date", "soon,2"),
    ]


def test_skipped_downloads_are_quarantined_at_file_level(spark, awkward_data, tmp_path):
    downloads.load_downloads(
        spark, table_path(awkward_data, "price_files"), str(tmp_path)
    )
    skipped_df = (
        downloads.rejected_lines_table(spark, str(tmp_path))
        .read()
        .filter("line_no IS NULL")
    )
    expected_sql = "SELECT file_id FROM price_files WHERE error_text IS NOT NULL OR csv_text IS NULL"
    assert_same_rows(skipped_df.select("file_id"), run_sql(expected_sql, awkward_data))


def test_merge_feed_recovers_from_interruption_and_is_idempotent(
    spark, awkward_data, tmp_path
):
    paths = [table_path(awkward_data, name) for name in ("daily_bars", "bar_feed")]
    expected = run_sql(get_reference_sql("merge_feed_into_panel"), awkward_data)
    with stopped_before_writing("panel", version=1):
        refresh.merge_feed(spark, *paths, str(tmp_path))
    assert_same_rows(refresh.merge_feed(spark, *paths, str(tmp_path)), expected)

    rerun_result = refresh.merge_feed(spark, *paths, str(tmp_path)).toArrow()
    assert set(rerun_result["merge_action"].to_pylist()) == {"unchanged"}
    assert_same_rows(rerun_result.drop("merge_action"), expected.drop("merge_action"))
    invalid_count_sql = (
        f"SELECT sum(n_bad_time)::INT FROM ({get_reference_sql('stream_feed_health')})"
    )
    quarantined_df = refresh.quarantine_table(spark, str(tmp_path)).read()
    assert (
        quarantined_df.count() == run_sql(invalid_count_sql, awkward_data)[0][0].as_py()
    )


def test_refresh_features_writes_only_rows_affected_by_correction(spark, tmp_path):
    days = generate_weekdays("2023-09-04", 10)
    bars = [
        {"symbol": symbol, "trade_date": day, "close_price": 10.0 + day_index * slope}
        for slope, symbol in enumerate(["A", BENCHMARK, "B"])
        for day_index, day in enumerate(days)
    ]
    panel_path = save(tmp_path / "panel.parquet", bars, DAILY_BARS)
    output_dir = str(tmp_path / "out")
    features_table = refresh.features_table(spark, output_dir)

    def refresh_and_get_changed_keys(feed_path):
        previous_version = features_table.version() or 0
        refreshed_df = refresh.refresh_features(
            spark, panel_path, feed_path, output_dir
        )
        recomputed_df = with_indicators(refresh.panel_table(spark, output_dir).read())
        assert_same_rows(refreshed_df, recomputed_df.select(refreshed_df.columns))
        return set(
            map(tuple, features_table.keys_changed_after(previous_version).collect())
        )

    stock_feed_path = save_feed(tmp_path / "first.parquet", ("A", days[7], 9.0))
    assert refresh_and_get_changed_keys(stock_feed_path) == {
        ("A", day) for day in days[7:]
    }

    benchmark_feed_path = save_feed(
        tmp_path / "second.parquet", (BENCHMARK, days[9], 1.0)
    )
    with stopped_before_writing("daily_features"):
        refresh.refresh_features(spark, panel_path, benchmark_feed_path, output_dir)
    assert refresh_and_get_changed_keys(benchmark_feed_path) == {
        (symbol, days[9]) for symbol in ("A", "B", BENCHMARK)
    }


def test_hash_based_change_detection_matches_full_row_comparison(spark):
    stored_df = create_bars_df(
        spark, open_price=[1.0, None, 3.0], close_price=[None, 2.0, 3.0]
    )
    stored_df = stored_df.union(create_bars_df(spark, "GONE", close_price=[1.0]))
    bars_df = create_bars_df(
        spark, open_price=[1.0, 2.0, 3.0, None], close_price=[None, None, 3.5, None]
    )
    changed_df = get_changed_derived_rows(bars_df, lambda df: df, stored_df)
    assert collect_columns(changed_df)["is_new"] == [False, False, True]
    assert_same_rows(
        changed_df, get_changed_rows(bars_df, stored_df, ["symbol", "trade_date"])
    )


def test_incremental_merges_match_single_merge_in_either_order(
    spark, awkward_data, tmp_path
):
    feed = pq.read_table(table_path(awkward_data, "bar_feed")).sort_by("fetched_at")
    batch_paths = [str(tmp_path / f"{name}.parquet") for name in ("earlier", "later")]
    pq.write_table(feed[: len(feed) // 2], batch_paths[0])
    pq.write_table(feed[len(feed) // 2 :], batch_paths[1])
    panel_path = table_path(awkward_data, "daily_bars")
    query_names = (
        "merge_feed_into_panel",
        "refresh_daily_features",
        "refresh_weekly_labels",
    )
    expected_panel, expected_features, expected_labels = (
        run_sql(get_reference_sql(name), awkward_data) for name in query_names
    )

    for name, feed_paths in {
        "in_order": batch_paths,
        "reversed": batch_paths[::-1],
    }.items():
        output_dir = str(tmp_path / name)
        refresh.refresh_features(spark, panel_path, feed_paths[0], output_dir)
        assert_same_rows(
            refresh.refresh_features(spark, panel_path, feed_paths[1], output_dir),
            expected_features,
        )
        assert_same_rows(
            refresh.refresh_labels(spark, panel_path, feed_paths[0], output_dir),
            expected_labels,
        )
        stored_df = (
            refresh.panel_table(spark, output_dir).read().select(DAILY_BARS.names)
        )
        assert_same_rows(stored_df, expected_panel.drop("merge_action"))


def test_merge_feed_ignores_stale_record_after_newer_noop_update(spark, tmp_path):
    bar = {"symbol": "A", "trade_date": date(2023, 10, 6), "close_price": 1.0}
    panel_path = save(tmp_path / "panel.parquet", [bar], DAILY_BARS)

    def merge_record(offset_hours, close):
        metadata = {
            "feed_id": offset_hours,
            "fetched_at": NOON + timedelta(hours=offset_hours),
        }
        record = {
            "symbol": "A",
            "bar_time": "2023-10-06",
            "close_price": close,
            **metadata,
        }
        feed_path = save(tmp_path / f"{offset_hours}.parquet", [record], BAR_FEED)
        (row,) = refresh.merge_feed(
            spark, panel_path, feed_path, str(tmp_path / "out")
        ).collect()
        return row.close_price, row.merge_action

    assert [merge_record(3, 1.0), merge_record(2, 5.0)] == [(1.0, "unchanged")] * 2
    assert merge_record(4, 5.0) == (5.0, "updated")


def test_split_adjustment_is_idempotent(spark, awkward_data, tmp_path):
    paths = [table_path(awkward_data, name) for name in ("daily_bars", "bar_feed")]
    first_result = refresh.adjust_history(spark, *paths, str(tmp_path)).toArrow()
    assert max(first_result["price_factor"].to_pylist()) > 1
    assert_same_rows(refresh.adjust_history(spark, *paths, str(tmp_path)), first_result)


def test_publish_overwrites_one_partition_and_ignores_stale_forecasts(
    spark, tmp_path, as_if_large
):
    fridays = [date(2023, 9, 29), date(2023, 10, 6)]
    output_dir = tmp_path / "out"

    def publish(name, trade_dates, offset_hours, **scores):
        records = [
            dict(
                symbol=symbol,
                trade_date=day,
                predicted=score,
                scored_at=NOON + timedelta(hours=offset_hours),
            )
            for day in trade_dates
            for symbol, score in scores.items()
        ]
        path = save(tmp_path / f"{name}.parquet", records, WEEKLY_FORECASTS)
        return publish_rankings(spark, path, str(output_dir))

    def read_symbol_order(friday):
        part_files = sorted(
            (output_dir / PUBLISHED_TABLE / f"trade_date={friday}").glob("part-*")
        )
        return "".join(
            "".join(pq.read_table(part_file)["symbol"].to_pylist())
            for part_file in part_files
        )

    publish("first", fridays, 0, A=0.1, B=None, C=0.9, D=0.1)
    first_week_mtimes = get_file_mtimes(
        output_dir / PUBLISHED_TABLE / f"trade_date={fridays[0]}"
    )
    assert publish("rerun", fridays[1:], 1, E=0.2, A=0.3).count() == 6
    assert [read_symbol_order(friday) for friday in fridays] == ["CADB", "AE"]
    mtimes = get_file_mtimes(output_dir)
    assert first_week_mtimes.items() <= mtimes.items()
    publish("first", fridays, 0, A=0.1, B=None, C=0.9, D=0.1)
    assert get_file_mtimes(output_dir) == mtimes


def test_cli_runs_jobs_and_reports_errors(spark, tmp_path, capsys):
    data_dir = get_sample_data_dir("sf0.001")
    paths = [table_path(data_dir, name) for name in ("index_snapshots", "bar_feed")]
    assert cli.main(["panel", *paths, str(tmp_path), "--run-date", "2010-01-01"]) == 1
    assert "is in force on 2010-01-01" in capsys.readouterr().err
    assert (
        cli.main(["follow-members", paths[0], str(tmp_path), "--files-per-batch", "1"])
        == 0
    )
    assert "snapshot_date" in capsys.readouterr().out
    assert (
        cli.main(["query", "recent_bars", data_dir, "--output-dir", str(tmp_path)]) == 0
    )
    assert pq.read_table(tmp_path / "recent_bars.parquet").num_rows > 0
