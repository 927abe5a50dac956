"""Tests for CSV I/O, keyed tables and shared storage."""

import math
import re
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.support import (
    assert_same_rows,
    create_bars_df,
    collect_columns,
    read_csv_lines,
    session_settings,
    create_df,
)
from weekahead.errors import HeaderMismatchError, MissingColumnError, SetupError
from weekahead.operators.membership import get_symbol_universe
from weekahead.plans.weekly_table import build_weekly
from weekahead.schemas import BACKTEST_PICKS, DAILY_BARS, WEEKLY_FEATURES
from weekahead.sources import keyed_table
from weekahead.sources.csv_files import read_csv, write_csv
from weekahead.sources.keyed_table import KeyedTable
from weekahead.sources.storage import new_scratch_path, get_shared_dir
from weekahead.sources.tables import read_snapshots, read_table, create_small_df

PANEL_HEADER = "Date,Open,High,Low,Close,Volume,Dividends,Stock Splits,Symbol"


def test_write_csv_formats_infinities_and_leaves_missing_values_empty(spark, tmp_path):
    prices = {
        "open_price": [math.inf],
        "high_price": [-math.inf],
        "low_price": [math.nan],
    }
    write_csv(
        create_bars_df(spark, "A,B", close_price=[0.1 + 0.2], volume=[7], **prices),
        str(tmp_path),
    )
    expected_line = '2023-01-02,inf,-inf,,0.30000000000000004,7,,,"A,B"'
    assert read_csv_lines(tmp_path) == [PANEL_HEADER, expected_line]


def test_csv_round_trip_preserves_special_characters_in_symbols(spark, tmp_path):
    whitespace_symbols = ["", " ", "\t", "a\rb", "a\r\nb", "\n"]
    symbols = [*whitespace_symbols, '"', '""', '"a', 'a"', "\\", '\\"', "#", "\ufeffé"]
    records = [{"symbol": symbol, "trade_date": date(2023, 1, 2)} for symbol in symbols]
    for i, schema in enumerate((DAILY_BARS, WEEKLY_FEATURES)):
        output_dir = str(tmp_path / str(i))
        write_csv(create_df(spark, records, schema), output_dir)
        assert collect_columns(read_csv(spark, output_dir, schema))["symbol"] == sorted(
            symbols
        )


def test_read_csv_accepts_integers_formatted_as_decimals(spark, tmp_path):
    path = tmp_path / "picks.csv"
    header = "\ufeffDate,Symbol,Predicted,Outperformed_Predicted_Next_Week"
    path.write_bytes(f"{header}\r\n2023-06-23,A,6e-06,1.0\r\n".encode())
    pick = read_csv(spark, str(path), BACKTEST_PICKS).first()
    assert tuple(pick) == (date(2023, 6, 23), "A", 6e-6, 1)


def test_read_csv_raises_on_header_mismatch_in_any_file(spark, tmp_path):
    swapped_header = PANEL_HEADER.replace("High,Low", "Low,High")
    line = "\n2023-01-02,1,2,3,4,5,0,0,A"
    (tmp_path / "swapped.csv").write_text(swapped_header + line)
    with pytest.raises(HeaderMismatchError, match="expected"):
        read_csv(spark, str(tmp_path), DAILY_BARS)
    (tmp_path / "good.csv").write_text(PANEL_HEADER + line * 9)
    with pytest.raises(Exception, match="header does not conform"):
        read_csv(spark, str(tmp_path), DAILY_BARS).collect()


def test_panel_csv_resolves_columns_by_name_and_requires_all_columns(spark, tmp_path):
    path = tmp_path / "panel.csv"
    header = ",".join(["", *PANEL_HEADER.split(",")[::-1], '"Gains, net"'])
    for extra_columns, extra_values in (("", ""), (",,close", ",x,y")):
        path.write_text(
            f'{header}{extra_columns}\n7,"A,B",0,0.5,1200.0,4,,inf,1,2023-01-06,0.0{extra_values}\n'
        )
        (bar,) = read_table(spark, str(path), DAILY_BARS).collect()
        assert tuple(bar) == (
            "A,B",
            date(2023, 1, 6),
            1,
            math.inf,
            None,
            4,
            1200,
            0.5,
            0,
        )
    assert build_weekly(spark, str(path), str(tmp_path / "out")).first().volume == 1200

    path.write_text(header.replace("Close", "close").replace(",Low", ""))
    with pytest.raises(HeaderMismatchError, match=re.escape("['Low', 'Close']")):
        read_table(spark, str(path), DAILY_BARS)


def test_large_csv_is_split_into_partitions_unless_multiline(spark, tmp_path):
    def count_partitions(symbol):
        path = tmp_path / f"{len(symbol)}.csv"
        path.write_text(PANEL_HEADER + f'\n2023-01-02,1,2,3,4,5,0,0,"{symbol}"' * 2000)
        bars_df = read_table(spark, str(path), DAILY_BARS)
        assert collect_columns(bars_df)["symbol"] == [symbol.replace('""', '"')] * 2000
        return bars_df.rdd.getNumPartitions()

    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "10k"}):
        assert count_partitions('A,""B') > 5 and count_partitions("A\nB") == 1


def test_missing_parquet_column_raises(spark, tmp_path):
    path = str(tmp_path / "panel.parquet")
    create_bars_df(spark, close_price=[1.0]).withColumnRenamed(
        "close_price", "close"
    ).write.parquet(path)
    with pytest.raises(MissingColumnError, match="close_price"):
        build_weekly(spark, path, str(tmp_path / "out"))


def test_write_csv_refuses_to_overwrite_unrelated_files(spark, tmp_path):
    unrelated_file = tmp_path / "notes.csv"
    unrelated_file.write_text("kept")
    for target in (tmp_path, unrelated_file):
        with pytest.raises(SetupError, match="holds notes.csv"):
            write_csv(create_bars_df(spark, volume=[1]), str(target))
    assert unrelated_file.read_text() == "kept"


def test_snapshot_csv_resolves_membership_as_of_date(spark, tmp_path):
    path = tmp_path / "members.csv"
    path.write_text('date,tickers\n2023-06-01,"B,C"\n2023-01-01,"A,B"\n')
    snapshots_df = read_snapshots(spark, str(path))

    def get_members(as_of):
        return "".join(
            sorted(
                row.symbol
                for row in get_symbol_universe(snapshots_df, as_of, "^").collect()
            )
        )

    as_of_dates = [date(2022, 12, 31), date(2023, 5, 31), date(2023, 6, 1)]
    assert [get_members(as_of) for as_of in as_of_dates] == ["^", "AB^", "BC^"]


@pytest.fixture
def pairs(spark):
    return lambda **values: create_small_df(
        spark, values.items(), "key string, value int"
    )


@pytest.fixture
def make_table(spark, tmp_path, pairs):
    return lambda **options: KeyedTable(
        spark, str(tmp_path), pairs().schema, ["key"], **options
    )


def content(table, **options):
    return sorted(map(tuple, table.read(**options).collect()))


def test_upsert_is_idempotent_per_version(make_table, pairs):
    table = make_table()
    assert (table.version(), content(table)) == (None, [])
    table.upsert(pairs(a=1, b=1))
    table.upsert(pairs(b=None, c=2))
    table.upsert(pairs(a=9), version=1)
    assert content(table) == [("a", 1), ("b", None), ("c", 2)]
    assert content(table, version=0) == [("a", 1), ("b", 1)]


@pytest.mark.parametrize("newest_by", [(), ("value",)])
def test_read_after_large_upserts_shuffles_only_updated_keys(
    spark, tmp_path, monkeypatch, newest_by
):
    def create_batch_df(days, value):
        records = [(key, day, value) for key in ("a", None) for day in days]
        return create_small_df(spark, records, "key string, day int, value int")

    table = KeyedTable(
        spark, str(tmp_path), create_batch_df([], 0).schema, ["key", "day"], newest_by
    )
    table.upsert(create_batch_df([None, *range(100)], 2))
    table.upsert(create_batch_df([None, 5, *range(99, 200)], 1))
    table.upsert(create_batch_df(range(199, 300), 3))
    expected = table.read().toArrow()
    shuffled_counts = []
    original_winners = KeyedTable._winners

    def spy_winners(self, conflicting_df):
        shuffled_counts.append(conflicting_df.count())
        return original_winners(self, conflicting_df)

    monkeypatch.setattr(KeyedTable, "_winners", spy_winners)
    monkeypatch.setattr(keyed_table, "SMALL_TABLE_BYTES", 0)
    assert_same_rows(table.read(), expected)
    assert (len(expected), shuffled_counts) == (602, [16])
    monkeypatch.setattr(keyed_table, "BITMAP_WORDS", 1)
    assert_same_rows(table.read(), expected)


def test_uncommitted_write_is_ignored_and_overwritten(make_table, pairs, tmp_path):
    table = make_table()
    table.upsert(pairs(a=1))
    table.upsert(pairs(a=2, b=2))
    max(tmp_path.glob("changes-*/_SUCCESS")).unlink()
    assert content(table) == [("a", 1)]
    assert table.upsert(pairs(a=3)) == 1
    assert content(table) == [("a", 3)]


def test_upsert_commits_when_success_markers_are_disabled(spark, make_table, pairs):
    table = make_table()
    with session_settings(
        spark, {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
    ):
        table.upsert(pairs(a=1))
    assert content(table) == [("a", 1)]


def test_replace_writes_only_changed_rows_within_scope(make_table, pairs):
    table = make_table()
    table.upsert(pairs(a=1, b=1, c=1, d=1))
    table.replace(pairs(b=1, c=2), within=pairs(b=0, c=0, d=0).select("key"))
    assert content(table) == [("a", 1), ("b", 1), ("c", 2)]
    assert sorted(row.key for row in table.keys_changed_after(0).collect()) == [
        "c",
        "d",
    ]


def test_read_starts_from_snapshot_and_ignores_stale_updates(make_table, pairs):
    table = make_table(newest_by=["value"], snapshot_every=2)
    for batch_df in (pairs(a=5, b=1), pairs(a=3, b=2), pairs(a=4, c=1)):
        table.upsert(batch_df)
    assert content(table) == [("a", 5), ("b", 2), ("c", 1)]
    input_dirs = {Path(path).parent.name for path in table.read().inputFiles()}
    assert input_dirs == {"snapshot-000000000001", "changes-000000000002"}


def count_shuffled_rows(spark, df):
    """Execute the DataFrame and return the total number of shuffle records written."""
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        df.collect()
    nodes = [df._jdf.queryExecution().executedPlan()]
    total = 0
    for node in nodes:
        nodes += [node.children().apply(i) for i in range(node.children().size())]
        if node.nodeName() == "Exchange":
            total += node.metrics().apply("shuffleRecordsWritten").value()
    return total


def test_read_after_small_upsert_does_not_shuffle_unchanged_keys(
    spark, make_table, pairs
):
    table = make_table(newest_by=["value"])
    table.upsert(
        spark.range(20_000).selectExpr("string(id) AS key", "int(id) AS value")
    )
    table.upsert(pairs(**{"5": 9, "6": 1, "new": 0}).coalesce(1))
    assert count_shuffled_rows(spark, table.read()) == 5
    assert dict(content(table)) == {
        **{str(n): n for n in range(20_000)},
        "5": 9,
        "new": 0,
    }


def test_read_prunes_buckets_by_key(spark, make_table, pairs, tmp_path):
    table = make_table(n_buckets=8)
    key_df = pairs(k7=0).select("key")
    table.upsert(pairs(**{f"k{i}": 1 for i in range(100)}))
    table.upsert(pairs(k7=9, k8=9))
    max(tmp_path.glob("changes-*/_SUCCESS")).unlink()
    table.replace(pairs(k7=2), within=pairs(k7=0, k9=0).select("key"))
    assert (
        len({Path(path).parent.name for path in table.read(key_df).inputFiles()}) == 1
    )
    assert len(content(table)) == 99
    for n_buckets in (8, 3, 0):
        assert content(make_table(n_buckets=n_buckets), within=key_df) == [("k7", 2)]


def mock_cluster_session(checkpoint_dir):
    """Return a mock YARN session and its recorded checkpoint dirs, as tests cannot start a cluster."""
    recorded_dirs = []
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: None,
        setCheckpointDir=recorded_dirs.append,
    )
    return (
        SimpleNamespace(
            sparkContext=context, conf={"spark.checkpoint.dir": checkpoint_dir}
        ),
        recorded_dirs,
    )


def test_cluster_uses_shared_checkpoint_dir_without_local_fallback():
    session, recorded_dirs = mock_cluster_session("hdfs:///shared")
    assert new_scratch_path(session, "job").startswith("hdfs:///shared/job-")
    assert recorded_dirs == ["hdfs:///shared"]
    with pytest.raises(SetupError, match="spark.checkpoint.dir"):
        get_shared_dir(mock_cluster_session(None)[0])
