"""Clean the weekly table for model training and scoring."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count, count_if, when

from weekahead.functions.numeric import all_finite, any_infinite, any_missing
from weekahead.operators.rows import deduplicate_rows
from weekahead.schemas import BAR_KEY, CANDIDATE_FEATURES, FORWARD_RETURNS, OUTCOMES


def is_outcome_known() -> Column:
    """Return a predicate for labels that reflect a realized outcome, not an unfinished week."""
    return all_finite(FORWARD_RETURNS) & col("label").isin(0, 1)


def drop_infinite(
    weekly_df: DataFrame, features: Sequence[str] = CANDIDATE_FEATURES
) -> DataFrame:
    """Drop rows with an infinite feature, caused by a zero volume or price. Nulls are kept."""
    return weekly_df.filter(~any_infinite(features))


def select_complete_rows(weekly_df: DataFrame) -> DataFrame:
    """Return deduplicated keys, candidate features and labels of rows with no missing values."""
    is_complete = all_finite(CANDIDATE_FEATURES) & ~any_missing(
        [*OUTCOMES, "day_of_week"]
    )
    return deduplicate_rows(
        weekly_df.filter(is_complete).select(*BAR_KEY, *CANDIDATE_FEATURES, "label")
    )


def select_scorable_rows(
    weekly_df: DataFrame, features: Sequence[str] = CANDIDATE_FEATURES
) -> DataFrame:
    """Return deduplicated rows with all ``features`` present and no infinite candidate feature.

    Null labels are filled with 0. Unlike :func:`select_complete_rows`, this keeps the latest
    Friday, whose outcome is unknown.
    """
    valid_df = drop_infinite(weekly_df).filter(~any_missing(features))
    return deduplicate_rows(valid_df).fillna({"label": 0})


def with_binary_label(df: DataFrame) -> DataFrame:
    """Binarize the label: any value other than 1, including null, becomes 0."""
    return df.withColumn("label", col("label").eqNullSafe(1).cast("int"))


def prepare_model_rows(
    weekly_df: DataFrame, features: Sequence[str] = CANDIDATE_FEATURES
) -> DataFrame:
    """Apply :func:`select_scorable_rows` and binarize the label for training."""
    return with_binary_label(select_scorable_rows(weekly_df, features))


def count_dropped_rows(weekly_df: DataFrame) -> DataFrame:
    """Count the rows :func:`select_complete_rows` drops per Friday, by first matching reason."""
    statuses = ("infinite", "missing_feature", "unknown_outcome", "complete")
    status = (
        when(any_infinite(CANDIDATE_FEATURES), "infinite")
        .when(any_missing(CANDIDATE_FEATURES), "missing_feature")
        .when(any_missing(OUTCOMES), "unknown_outcome")
        .otherwise("complete")
    )
    is_positive = when(col("fate") == "complete", (col("label") == 1).cast("int"))
    return (
        weekly_df.select(*BAR_KEY, "label", status.alias("fate"))
        .distinct()
        .groupBy("trade_date")
        .agg(
            count("*").alias("n_rows"),
            *(count_if(col("fate") == name).alias(f"n_{name}") for name in statuses),
            avg(is_positive).alias("positive_share"),
        )
    )
