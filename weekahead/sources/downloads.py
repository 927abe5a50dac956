"""Parse per-symbol CSV price downloads, which may have varying columns and malformed lines.

Parsing uses only built-in expressions that cannot raise, so a bad file never fails a load.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    array_position,
    array_remove,
    array_size,
    coalesce,
    col,
    concat,
    exists,
    expr,
    get,
    lit,
    posexplode_outer,
    regexp_extract,
    split,
    substring_index,
    transform,
    when,
    xxhash64,
)

from weekahead.functions.dates import parse_trading_date
from weekahead.schemas import BAR_VALUES
from weekahead.sources.csv_files import HEADERS

_FIELDS = ("trade_date", *BAR_VALUES)
_NUMBER_PATTERN = r"\A[+-]?\d+(\.\d+)?([eE][+-]?\d+)?\z"
_VOLUME_PATTERN = r"\A\d{1,18}(\.0)?\z"


def read_download_folder(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read the ``<symbol>.csv`` files under ``path``, one row per file.

    A rewritten file gets a new ``file_id``, so the next load picks it up.
    """
    reader = spark.read.format("binaryFile")
    files = reader.options(pathGlobFilter="*.csv", recursiveFileLookup=True).load(path)
    return files.select(
        xxhash64("path", "modificationTime", "length").alias("file_id"),
        regexp_extract("path", r"([^/]*)\.csv$", 1).alias("symbol"),
        col("modificationTime").alias("fetched_at"),
        lit(None).cast("string").alias("error_text"),
        col("content").cast("string").alias("csv_text"),
    )


def parse_downloads(files: DataFrame) -> DataFrame:
    """Parse downloads into one row per data line, plus one per file with no usable text.

    Valid rows have typed values and a null ``reason``. On rejected rows, ``reason`` describes the
    error and ``line`` holds the raw text.
    """
    file_error = when(
        col("error_text").isNotNull(), concat(lit("fetch failed: "), "error_text")
    ).when(col("csv_text").isNull(), "no text")
    positions = (
        array_position("header", HEADERS[name]).cast("int") - 1 for name in _FIELDS
    )
    tokenized = _with_lines(files).select(
        "file_id",
        "symbol",
        "fetched_at",
        transform("body", lambda line: split(line, ",")).alias("body"),
        file_error.alias("failure"),
        array_size("header").alias("n_fields"),
        array(*positions).alias("places"),
    )
    lines = (
        tokenized.select("*", posexplode_outer("body").alias("offset", "fields"))
        .filter(col("failure").isNotNull() | col("fields").isNotNull())
        .withColumns({name: _field_text(index) for index, name in enumerate(_FIELDS)})
        .withColumn("trade_date", parse_trading_date(col("trade_date")))
        .withColumn("reason", coalesce("failure", _rejection_reason()))
    )
    return lines.select(
        "file_id",
        (col("offset") + 2).alias("line_no"),
        "symbol",
        "trade_date",
        *(_cast_field(name).alias(name) for name in BAR_VALUES),
        "fetched_at",
        "reason",
        when(col("reason").isNotNull(), array_join("fields", ",")).alias("line"),
    )


def get_download_status(files: DataFrame) -> DataFrame:
    """Return each file's metadata, status (``ok``, ``empty`` or ``error``) and bar count."""
    header_width = array_size("header")
    has_error = (
        col("error_text").isNotNull()
        | ~array_contains("header", HEADERS["trade_date"])
        | exists("body", lambda line: array_size(split(line, ",")) != header_width)
    )
    status = (
        when(has_error, "error").when(array_size("body") > 0, "ok").otherwise("empty")
    )
    n_rows = when(col("status") == "ok", array_size("body")).otherwise(0).cast("bigint")
    with_status = _with_lines(files).withColumn("status", status)
    return with_status.select(
        "symbol", "fetched_at", "status", "file_id", n_rows.alias("n_rows")
    )


def _with_lines(files: DataFrame) -> DataFrame:
    """Add columns for the header fields and non-empty data lines; null for a failed fetch."""
    lines = array_remove(split("csv_text", r"\r?\n"), "")
    return files.withColumn(
        "lines", when(col("error_text").isNull(), lines)
    ).withColumns(
        {
            "header": split(get("lines", 0), ","),
            "body": F.slice("lines", 2, array_size("lines")),
        }
    )


def _field_text(index: int) -> Column:
    return expr(f"nullif(get(fields, places[{index}]), '')")


def _rejection_reason() -> Column:
    reason = when(array_size("fields") != col("n_fields"), "wrong number of fields")
    reason = reason.when(col("trade_date").isNull(), "unreadable Date")
    for name in BAR_VALUES:
        pattern = _VOLUME_PATTERN if name == "volume" else _NUMBER_PATTERN
        reason = reason.when(~col(name).rlike(pattern), f"unreadable {HEADERS[name]}")
    return reason


def _cast_field(name: str) -> Column:
    if name == "volume":
        return substring_index(name, ".", 1).try_cast("bigint")
    return col(name).try_cast("double")
