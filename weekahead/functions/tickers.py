"""Parsing of comma-separated ticker lists. Whitespace and case in symbols are preserved."""

from pyspark.sql import Column
from pyspark.sql.functions import array, array_except, coalesce, lit, split


def split_tickers(tickers: Column | str) -> Column:
    """Split the list on commas, keeping empty and duplicate entries."""
    return split(tickers, ",")


def parse_distinct_symbols(tickers: Column | str) -> Column:
    """Return the distinct non-empty symbols in the list, or an empty array if it is null."""
    return array_except(split_tickers(coalesce(tickers, lit(""))), array(lit("")))
