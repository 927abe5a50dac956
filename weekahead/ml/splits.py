"""Train/test splits and cross-validation folds, independent of row order and cluster layout."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, pmod, struct, when, xxhash64

from weekahead.operators.ordering import with_rank
from weekahead.schemas import BAR_KEY

TEST_FRACTION = 0.2
SELECTION_SEED = 42
TUNING_SEED = 1

_HASH_BUCKETS = 1 << 32


def in_random_holdout(seed: int, fraction: float = TEST_FRACTION) -> Column:
    """Return a predicate that samples about ``fraction`` of rows by hashing the seed and key."""
    return (
        pmod(xxhash64(lit(seed), *BAR_KEY), lit(_HASH_BUCKETS))
        < fraction * _HASH_BUCKETS
    )


def in_test_period(cutoff: date) -> Column:
    """Return a predicate that is true on or after the cutoff date."""
    return col("trade_date") >= cutoff


def split(df: DataFrame, is_test: Column) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into training and test DataFrames."""
    return df.filter(~is_test), df.filter(is_test)


def split_name(is_test: Column) -> Column:
    """Return a ``split_name`` column that labels each row ``train`` or ``test``."""
    return when(is_test, "test").otherwise("train").alias("split_name")


def with_stratified_folds(df: DataFrame, n_folds: int) -> DataFrame:
    """Add ``fold`` by splitting each label's rows, in key order, into near-equal buckets.

    Larger buckets come first. This is ``ntile`` per label, computed from distributed ranks because
    a window partitioned by a binary label would run in only two tasks.
    """
    base_size = f"(n_in_class DIV {n_folds})"
    remainder = f"(n_in_class % {n_folds})"
    fold = expr(f"""int(if(rank_no <= {remainder} * ({base_size} + 1),
                   (rank_no - 1) DIV ({base_size} + 1),
                   (rank_no - 1 - {remainder}) DIV {base_size}))""")
    ranked_df = with_rank(df, ["label"], BAR_KEY, group_size="n_in_class")
    return ranked_df.withColumn("fold", fold).drop("rank_no", "n_in_class")


def stratified_fold(df: DataFrame, n_folds: int) -> Column:
    """Return the :func:`with_stratified_folds` fold as a shuffle-free expression, for 0/1 labels.

    Only the keys are ranked. A row's fold is the number of its label's fold boundaries at or before
    its key.
    """
    key = struct(*BAR_KEY)
    later_folds_df = with_stratified_folds(
        df.select("label", *BAR_KEY), n_folds
    ).filter("fold > 0")
    fold = lit(0)
    for label, _, min_key in sorted(
        later_folds_df.groupBy("label", "fold").agg(F.min(key)).collect()
    ):
        boundary = struct(
            *(lit(value).alias(name) for name, value in min_key.asDict().items())
        )
        fold += ((col("label") == label) & (key >= boundary)).cast("int")
    return fold
