"""Row-level cleaning, deduplication and change detection.

Deduplication reduces rows within each input task before the shuffle, so a heavily skewed key
contributes at most one row per task.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, desc, first, lit, row_number, struct, xxhash64
from pyspark.sql.types import StructType

from weekahead.functions.numeric import finite, without_nan
from weekahead.schemas import BAR_KEY


def _map_double_columns(df: DataFrame, func: Callable[[str], Column]) -> DataFrame:
    return df.withColumns(
        {name: func(name) for name, dtype in df.dtypes if dtype == "double"}
    )


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinities with null in every double column."""
    return _map_double_columns(df, finite)


def nullify_nan(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every double column."""
    return _map_double_columns(df, without_nan)


def deduplicate_rows(df: DataFrame, *extra_keys: str) -> DataFrame:
    """Deduplicate on symbol, date and ``extra_keys``, assuming rows sharing a key are identical."""
    return df.dropDuplicates([*BAR_KEY, *extra_keys])


def clean_bars(bars: DataFrame) -> DataFrame:
    """Deduplicate bars and nullify non-finite values, as all bar operators expect."""
    return nullify_non_finite(deduplicate_rows(bars))


def get_latest_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key when sorted by the ``order_by`` columns in descending order."""
    window = Window.partitionBy(*keys).orderBy(*(desc(name) for name in order_by))
    return (
        df.withColumn("_age", row_number().over(window)).filter("_age = 1").drop("_age")
    )


def get_changed_rows(
    df: DataFrame, stored: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return rows that are missing from ``stored`` (flagged ``is_new``) or differ from it.

    Only the columns of ``stored`` are compared and returned. The comparison is null-safe.
    """
    values = struct(*(name for name in stored.columns if name not in keys))
    return (
        df.join(stored.select(*keys, values.alias("_stored")), list(keys), "left")
        .filter(~values.eqNullSafe(col("_stored")))
        .selectExpr(*stored.columns, "_stored IS NULL AS is_new")
    )


def get_changed_derived_rows(
    bars: DataFrame, derive: Callable[[DataFrame], DataFrame], stored: DataFrame
) -> DataFrame:
    """Return the new or changed rows of ``derive(bars)``, like :func:`get_changed_rows`.

    Intended for derived rows that are much wider than their bars: neither the derived nor the
    stored rows are shuffled. A 64-bit hash of each stored row is attached to its bar during the
    shuffle by symbol that ``derive`` already requires, so ``derive`` must pass extra columns
    through. ``bars`` must be unique by symbol and date.
    """
    row_hash = _row_hash(stored.schema)
    unioned = bars.withColumn("_is_bar", lit(True)).unionByName(
        stored.select(*BAR_KEY, row_hash.alias("_stored")), allowMissingColumns=True
    )
    non_key_columns = [name for name in unioned.columns if name not in BAR_KEY]
    merged = (
        unioned.repartition("symbol")
        .groupBy(*BAR_KEY)
        .agg(*(first(name, ignorenulls=True).alias(name) for name in non_key_columns))
    )
    return (
        derive(merged.filter("_is_bar").drop("_is_bar"))
        .filter(~row_hash.eqNullSafe(col("_stored")))
        .selectExpr(*stored.columns, "_stored IS NULL AS is_new")
    )


def _row_hash(schema: StructType) -> Column:
    """Hash the schema's columns along with their null flags, because Spark's hash skips nulls."""
    values = [col(field.name).cast(field.dataType) for field in schema]
    return xxhash64(*values, *(value.isNull() for value in values))
