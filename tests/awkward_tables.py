"""Small edge-case tables that satisfy their key constraints but violate all other assumptions.

All data is synthetic, including the deliberately corrupted downloads and dates.
"""

import math
import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

from tests.support import save
from weekahead.defaults import BENCHMARK
from weekahead.schemas import CANDIDATE_FEATURES, OUTCOMES, PRICES
from weekahead.sources.tables import TABLE_SCHEMAS

# The last two symbols sort differently by code point than by UTF-16 code unit.
EDGE_CASE_SYMBOLS = [
    "AAA",
    "aaa",
    " AAA ",
    "B-B",
    'C"C\\',
    "D,D",
    "E\nE",
    "#F",
    "",
    "null",
    "～",
    "📈",
]
NON_FINITE_VALUES = [None, math.nan, math.inf, -math.inf]
LAST_DAY = date(2023, 10, 11)
FRIDAYS = [date(2023, 10, 6) - timedelta(weeks=weeks_ago) for weeks_ago in range(45)]
NOON = datetime(2023, 10, 2, 12, tzinfo=UTC)
INVALID_TIMESTAMPS = [
    "",
    "NaT",
    "2023-09-31 00:00",
    "2023-9-5 00:00",
    " 2023-09-05",
    "0000-01-01",
    "2023",
]


def _random_number(rng: random.Random, edge_case_rate: float = 0.1) -> float | None:
    if rng.random() < edge_case_rate:
        return rng.choice([*NON_FINITE_VALUES, 0.0, 0.0, -0.0, -2.5])
    return rng.choice([10.0, 10.5, 11.0, rng.uniform(5, 20)])


def _random_bar(rng: random.Random, edge_case_rate: float) -> dict:
    return {
        **{name: _random_number(rng, edge_case_rate) for name in PRICES},
        "volume": rng.choice([None, 0, 100, 100, 250, 2**53 + 1, rng.randrange(10**6)]),
        "dividends": rng.choice([0.0] * 60 + [0.5, -1.0, *NON_FINITE_VALUES]),
        "stock_splits": rng.choice([0.0] * 90 + [2.0, math.inf]),
    }


def daily_bars(rng: random.Random) -> list[dict]:
    rows = []
    history_lengths = [320, 300, 130, 90, 70, 60, 54, 30, 12, 9, 5, 2, 1]
    for symbol, n_days in zip(
        [BENCHMARK, *EDGE_CASE_SYMBOLS], history_lengths, strict=True
    ):
        end_offset, edge_case_rate = rng.choice([19, 19, 19, 12, 40]), rng.choice(
            [0.01, 0.1, 0.4]
        )
        for day in (
            LAST_DAY - timedelta(days=end_offset + offset) for offset in range(n_days)
        ):
            if rng.random() < (0.88 if day.weekday() < 5 else 0.08):
                rows.append(
                    {
                        "symbol": symbol,
                        "trade_date": day,
                        **_random_bar(rng, edge_case_rate),
                    }
                )
    rows += [
        {"symbol": "BLANK", "trade_date": day} for day in (FRIDAYS[4], date(2019, 1, 4))
    ]
    return rows


def bar_feed(rng: random.Random) -> list[dict]:
    bar_keys = [(BENCHMARK, 6)] * 150 + [
        (BENCHMARK, days_ago) for days_ago in range(60) if days_ago % 11
    ]
    bar_keys += [
        (rng.choice([*EDGE_CASE_SYMBOLS[1:], "NEW"]), rng.randrange(45))
        for _ in range(600)
    ]
    bar_keys += [
        ("B-B", (LAST_DAY - date(2020, 1, 1)).days + offset) for offset in (0, 1)
    ]
    rows = []
    for feed_id, (symbol, days_ago) in enumerate(rng.sample(bar_keys, len(bar_keys))):
        time_suffix = rng.choice(
            [" 00:00:00-04:00", " 23:30:00-04:00", " 00:00:00+09:00", "", "T1"]
        )
        bar_time = f"{LAST_DAY - timedelta(days=days_ago)}{time_suffix}"
        delay = timedelta(
            minutes=30 * rng.randrange(12), microseconds=rng.choice([0, -1])
        )
        rows.append(
            {
                "feed_id": feed_id,
                "symbol": symbol,
                "bar_time": (
                    rng.choice(INVALID_TIMESTAMPS) if rng.random() < 0.04 else bar_time
                ),
                **_random_bar(rng, 0.1),
                "fetched_at": NOON + delay,
            }
        )
    for i, day in enumerate(
        FRIDAYS[0] - timedelta(days=days_ago) for days_ago in range(7)
    ):
        timestamps = {"bar_time": str(day), "fetched_at": NOON}
        rows.append({**timestamps, "feed_id": 10_000 + i, "symbol": "BLANK"})
        rising_bar = {"symbol": "RISER", "close_price": 10.0 ** (7 - i)}
        rows.append({**timestamps, "feed_id": 20_000 + i, **rising_bar})
    return [*rows, {**rows[-2], "feed_id": 30_000, "bar_time": str(FRIDAYS[4])}]


def index_snapshots(rng: random.Random) -> list[dict]:
    rows = []
    for index_id in range(14):
        for days_ago in rng.sample(range(-5, 330, 7), rng.choice([1, 4, 12])):
            constituents = rng.choices(
                [*EDGE_CASE_SYMBOLS, "AAA", "AAA", "GHOST", BENCHMARK],
                k=rng.randrange(14),
            )
            tickers = None if rng.random() < 0.12 else ",".join(constituents)
            day = LAST_DAY - timedelta(days=days_ago + rng.choice([0, 3]))
            rows.append(
                {"index_id": index_id, "snapshot_date": day, "tickers": tickers}
            )
    return [*rows, {"index_id": 99, "snapshot_date": LAST_DAY, "tickers": "LATE"}]


def price_files(rng: random.Random) -> list[dict]:
    header = "Date,Open,High,Low,Close,Volume,Dividends,Stock Splits"
    line = "2023-10-02 00:00:00-04:00,1.5,2,1e0,+1.75,1200,0.0,0.0"
    volumes = ["1200.0", "1200.00", "1,204", "-5", "9" * 18, "9" * 19, "", " 7", "1e3"]
    closes = [
        "nan",
        "inf",
        "-1.5E-3",
        ".5",
        "5.",
        "1d",
        "0x10",
        '"3"',
        "1e999",
        "٣",
        "4\r",
    ]
    csv_texts = [
        None,
        "",
        "\n\r\n",
        header,
        f"{header}\n{line}\n{line}\n",
        f"\n{header}\r\n\r\n{line}\r\n{header}\r\n{line[:30]}",
        "<html>\n<body>Too many requests</body>\n</html>",
        "Close,Extra,Date,Close\n1,x,2023-10-03,oops\n2,,2023-02-30,3\n3,,2023-10-09,\n,,,",
        "date,Close\n2023-10-03,1",
        "Date,Volume\n" + "\n".join(f"2023-10-04,{volume}" for volume in volumes),
        "Date,Close\n"
        + "\n".join(f"2023-09-{10 + i},{close}" for i, close in enumerate(closes)),
        "Date\n2019-12-31\n2020-01-01\n \n",
    ]
    return [
        {
            "file_id": file_id,
            "symbol": rng.choice([*EDGE_CASE_SYMBOLS, BENCHMARK]),
            "fetched_at": NOON + timedelta(hours=rng.randrange(2)),
            "error_text": rng.choice([None] * 8 + ["timed out", ""]),
            "csv_text": csv_text,
        }
        for file_id, csv_text in enumerate(
            rng.sample(csv_texts * 4, 4 * len(csv_texts))
        )
    ]


def weekly_features(rng: random.Random) -> list[dict]:
    return [
        {
            "symbol": symbol,
            "trade_date": friday,
            **{name: _random_number(rng, 0.02) for name in CANDIDATE_FEATURES},
            **{name: _random_number(rng) for name in OUTCOMES},
            "volume": rng.choice([None, *range(20)]),
            "dividends": 0.1,
            "stock_splits": None if friday.year == 2022 else 0.0,
            "daily_outperformed": rng.randrange(2),
            "outperform_5": rng.choice([0.0, 2.0, 3.0, 3.5, 4.0, 5.0, None, math.nan]),
            "day_of_week": 4,
            "label": rng.choice([0, 0, 0, 1, 1, 1, None, 2]),
        }
        for symbol in EDGE_CASE_SYMBOLS
        for friday in FRIDAYS
        if rng.random() < 0.85
    ]


def _random_score(rng: random.Random) -> float | None:
    if rng.random() < 0.1:
        return rng.choice([*NON_FINITE_VALUES, -0.2, 1.3, -0.0])
    return rng.choice([0.0, 0.3, 0.7, 1.0, rng.random(), 0.5 + rng.random() / 1e9])


def backtest_scores(rng: random.Random) -> list[dict]:
    rows = [
        {
            "symbol": symbol,
            "trade_date": friday,
            "model": model,
            "predicted": (
                float(rng.randrange(2)) if model == "tree" else _random_score(rng)
            ),
            "fwd_pct_change": rng.choice(
                [_random_number(rng), _random_number(rng), -150.0]
            ),
            "bench_fwd_pct_change": _random_number(rng),
            "label": rng.choice([0, 0, 0, 1, 1, 1, None, 2]),
        }
        for symbol in [*EDGE_CASE_SYMBOLS, *(f"S{i}" for i in range(15))]
        for friday in FRIDAYS[:5]
        for model in ("logistic", "svm", "boosting", "tree", "SVM")
        if rng.random() < 0.93
    ]
    base_row = {"symbol": "AAA", "trade_date": FRIDAYS[0]}
    return [
        *rows,
        {**base_row, "model": "unlabelled", "predicted": 0.4},
        {**base_row, "model": "one class", "predicted": 0.4, "label": 1},
        {**base_row, "model": "unscored", "label": 1},
    ]


def weekly_forecasts(rng: random.Random) -> list[dict]:
    rows = [
        {
            "symbol": symbol,
            "trade_date": friday,
            "predicted": _random_score(rng),
            "scored_at": NOON
            + (friday - NOON.date())
            + timedelta(days=4 * run, hours=11),
        }
        for friday in FRIDAYS[:20]
        for run in range(rng.choice([1, 1, 3]))
        for symbol in rng.sample([*EDGE_CASE_SYMBOLS, "GHOST", BENCHMARK], 9)
    ]
    failed_rerun = {"symbol": "AAA", "trade_date": FRIDAYS[7], "scored_at": NOON}
    return [*rows, failed_rerun]


TABLE_BUILDERS = (
    daily_bars,
    bar_feed,
    index_snapshots,
    price_files,
    weekly_features,
    backtest_scores,
    weekly_forecasts,
)


def write_all_tables(output_dir: Path, seed: int = 7) -> None:
    """Write every table in random row order.

    Tables that allow duplicates are skewed: copies of a single row make up a third of the rows.
    """
    for builder in TABLE_BUILDERS:
        table_name = builder.__name__
        rng = random.Random(seed)
        rows = builder(rng)
        if table_name != "price_files":
            rows += rng.choices(rows, k=len(rows) // 5)
            rows += [rng.choice(rows)] * (len(rows) // 2)
        rng.shuffle(rows)
        save(output_dir / f"{table_name}.parquet", rows, TABLE_SCHEMAS[table_name])
