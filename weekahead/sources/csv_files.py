"""Lossless CSV I/O that preserves nulls, infinities, numeric precision and any symbol string."""

import csv

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, regexp_count
from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegralType,
    StructField,
    StructType,
)

from weekahead.errors import HeaderMismatchError
from weekahead.functions.dates import format_date
from weekahead.schemas import BAR_VALUES
from weekahead.sources.storage import write_folder

# Maps column names to CSV header names.
HEADERS = {
    "trade_date": "Date",
    "open_price": "Open",
    "high_price": "High",
    "low_price": "Low",
    "close_price": "Close",
    "volume": "Volume",
    "dividends": "Dividends",
    "stock_splits": "Stock Splits",
    "symbol": "Symbol",
    "weekly_pct_change": "Weekly %Change",
    "ma_5": "5-day MA",
    "ma_10": "10-day MA",
    "daily_return": "Daily Return",
    "bench_daily_return": "SP500 Daily Return",
    "daily_outperformed": "Daily Outperformed SP500",
    "outperform_5": "Rolling 5-day Outperform",
    "momentum_5": "5-day Momentum",
    "volume_change_5": "5-day Volume Change",
    "volatility_5": "5-day Volatility",
    "price_to_volume": "Price-to-Volume",
    "ema_12": "12-day EMA",
    "ema_26": "26-day EMA",
    "macd": "MACD",
    "macd_signal": "Signal Line",
    "roc_10": "ROC",
    "high_52": "52-week High",
    "low_52": "52-week Low",
    "pct_from_high": "% Distance from 52-week High",
    "pct_from_low": "% Distance from 52-week Low",
    "next_open": "Monday Open",
    "day_of_week": "Day_of_Week",
    "fwd_pct_change": "%Change",
    "bench_fwd_pct_change": "%Change_SP500",
    "label": "Outperformed_Predicted_Next_Week",
    "predicted": "Predicted",
    "snapshot_date": "date",
    "tickers": "tickers",
}

# Cap the file size: a file with multiline fields is not splittable and is read by a single task.
ROWS_PER_FILE = 500_000

_LEADING_COLUMNS = ("trade_date", *BAR_VALUES, "symbol")
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite the CSV table at ``path``. Part files sorted by name preserve the row order."""
    columns = [
        _format_field(field).alias(_header_name(field))
        for field in _order_csv_fields(df.schema)
    ]
    options = {**_CSV_OPTIONS, "maxRecordsPerFile": ROWS_PER_FILE, "lineSep": "\n"}
    write_folder(df.select(columns), path, "csv", **options)


def read_csv(
    spark: SparkSession, path: str, schema: StructType, by_name: bool = False
) -> DataFrame:
    """Read a CSV file or directory using the schema's column names, types and order.

    The header must match the schema exactly. With ``by_name``, it must contain each schema column
    once, in any order, and may have extra columns. The first header is validated eagerly, and each
    file is checked against it when read. A value that cannot be parsed as its type fails the job
    instead of becoming null.
    """
    lines = spark.read.text(path)
    fields = {_header_name(field): field for field in _order_csv_fields(schema)}
    header = _read_first_header(lines) or list(fields)
    if not by_name and header != list(fields):
        raise HeaderMismatchError(
            f"{path} has the columns {header}; expected {list(fields)}."
        )
    if missing_or_duplicate := [name for name in fields if header.count(name) != 1]:
        raise HeaderMismatchError(
            f"{path} lacks, or repeats, the columns {missing_or_duplicate}."
        )

    # Spark rejects duplicate column names, and cannot validate headers once they are renamed.
    has_duplicate_names = len({name.lower() for name in header}) < len(header)
    file_schema = StructType()
    for position, name in enumerate(header):
        is_typed = name in fields and not isinstance(
            fields[name].dataType, IntegralType
        )
        alias = (
            f"_unused_{position}"
            if has_duplicate_names and name not in fields
            else name
        )
        file_schema.add(alias, fields[name].dataType if is_typed else "string")
    df = spark.read.options(**_CSV_OPTIONS).csv(
        path,
        file_schema,
        multiLine=not _should_split_files(lines),
        enforceSchema=has_duplicate_names,
        mode="FAILFAST",
        positiveInf="inf",
        negativeInf="-inf",
    )
    return df.selectExpr(
        *(f"{_parse_field_sql(field)} AS {field.name}" for field in schema)
    )


def _header_name(field: StructField) -> str:
    return HEADERS.get(field.name, field.name)


def _order_csv_fields(schema: StructType) -> list[StructField]:
    """Order fields as date, bar values and symbol, followed by the rest in schema order."""
    leading = [schema[name] for name in _LEADING_COLUMNS if name in schema.names]
    return leading + [field for field in schema if field not in leading]


def _read_first_header(lines: DataFrame) -> list[str]:
    first_row = lines.first()
    return next(csv.reader([first_row.value])) if first_row else []


def _should_split_files(lines: DataFrame) -> bool:
    """Return whether the files are large enough to split and contain no multiline records.

    Detecting multiline records takes a parallel scan of the raw lines for unbalanced quotes.
    """
    if lines.rdd.getNumPartitions() <= len(lines.inputFiles()):
        return False
    quoted_lines = lines.filter(col("value").contains('"'))
    return quoted_lines.filter(regexp_count("value", lit('"')) % 2 == 1).count() == 0


def _format_field(field: StructField) -> Column:
    name = f"`{field.name}`"
    if isinstance(field.dataType, DateType):
        return format_date(col(name))
    if isinstance(field.dataType, DoubleType):
        return expr(f"replace(string(nanvl({name}, null)), 'Infinity', 'inf')")
    return col(name)


def _parse_field_sql(field: StructField) -> str:
    header = f"`{_header_name(field)}`"
    if isinstance(field.dataType, IntegralType):
        # Other tools write integers as "4.0" once a column has contained a missing value.
        return f"cast(regexp_replace({header}, '[.]0*$', '') AS {field.dataType.simpleString()})"
    if field.name == "symbol":
        # The CSV reader converts empty strings to null, but key columns are never null.
        return f"coalesce({header}, '')"
    return header
