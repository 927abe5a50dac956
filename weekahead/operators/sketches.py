"""Approximate statistics built from mergeable sketches, whose size does not grow with the data."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    date_format,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_merge_agg_double,
    lit,
    posexplode,
    spark_partition_id,
    struct,
    trunc,
    when,
    xxhash64,
)

from weekahead.functions.numeric import finite
from weekahead.operators.feed import parse_delivery_dates
from weekahead.operators.metrics import merge_levels, score_levels, share_in_order

# A KLL quantile sketch of this size has a rank error below 0.1%.
QUANTILE_SKETCH_SIZE = 4096

# An HLL distinct-count sketch with 2**15 registers has a standard error below 0.6%.
DISTINCT_SKETCH_BITS = 15

# Per-task sketches are first merged into this many buckets, so no single task merges them all.
MERGE_BUCKETS = 256

# Each class is approximated by this many evenly spaced quantiles, for an AUC error of at most 0.001.
AUC_POINTS = 500


def estimate_feature_quantiles(
    df: DataFrame,
    features: Sequence[str],
    percents: Sequence[int] = (1, 5, 25, 50, 75, 95, 99),
) -> DataFrame:
    """Estimate each feature's percentiles. Every ``estimate`` is an observed finite value."""
    sketches = _build_sketches(
        df, [], {name: finite(name).cast("double") for name in features}
    )
    estimates = _sketch_quantiles("summary", [percent / 100 for percent in percents])
    return (
        sketches.unpivot([], list(features), "feature", "summary")
        .select(
            "feature", col("summary.n").alias("n_values"), estimates.alias("estimates")
        )
        .select("*", posexplode(lit(list(percents))).alias("place", "percent_level"))
        .selectExpr(
            "feature", "percent_level", "n_values", "estimates[place] AS estimate"
        )
    )


def estimate_feed_coverage(feed: DataFrame) -> DataFrame:
    """Count deliveries and estimate distinct symbols and bars, by month and overall (``all``)."""
    hashes = {"symbols": xxhash64("symbol"), "bars": xxhash64("symbol", "trade_date")}
    monthly = (
        parse_delivery_dates(feed)
        .groupBy(trunc("trade_date", "month").alias("month"))
        .agg(
            F.count("*").alias("n_rows"),
            *(
                hll_sketch_agg(v, DISTINCT_SKETCH_BITS).alias(name)
                for name, v in hashes.items()
            ),
        )
    )
    overall = monthly.agg(
        coalesce(F.sum("n_rows"), lit(0)).alias("n_rows"),
        *(hll_union_agg(name).alias(name) for name in hashes),
    )
    return monthly.unionByName(overall, allowMissingColumns=True).select(
        coalesce(date_format("month", "yyyy-MM"), lit("all")).alias("trade_month"),
        "n_rows",
        *(hll_sketch_estimate(name).alias(f"approx_{name}") for name in hashes),
    )


def estimate_weekly_auc(scores: DataFrame) -> DataFrame:
    """Estimate each model's weekly and cumulative ROC AUC to within 0.005 of the exact value.

    Each class's scores are summarized by quantiles rather than fixed bins, so the error bound holds
    even for tightly clustered scores. The cumulative AUC uses a running merge of weekly sketches.
    """
    week_keys = ["model", "trade_date"]
    valid_scores = scores.filter(
        col("predicted").between(0, 1) & col("label").isin(0, 1)
    )
    class_scores = {
        name: when(col("label") == label, col("predicted"))
        for label, name in enumerate(("negative", "positive"))
    }
    cumulative_window = Window.partitionBy("model").orderBy("trade_date")
    sketches = _build_sketches(valid_scores, week_keys, class_scores).withColumns(
        {
            f"{name}_to_date": _merge_sketches(name, cumulative_window)
            for name in class_scores
        }
    )
    ranks = [(i + 0.5) / AUC_POINTS for i in range(AUC_POINTS)]
    class_quantiles = [
        struct(
            lit(span).alias("span"),
            lit(label).alias("label"),
            _sketch_quantiles(f"{name}{suffix}", ranks).alias("points"),
        )
        for span, suffix in (("week", ""), ("to_date", "_to_date"))
        for label, name in enumerate(class_scores)
    ]
    counts = [col("positive.n").alias("wins"), col("negative.n").alias("losses")]
    points = sketches.select(
        *week_keys, *counts, inline(array(*class_quantiles))
    ).withColumn("predicted", explode("points"))
    curve_keys = [*week_keys, "wins", "losses", "span"]
    auc_stats = merge_levels(
        score_levels(points, curve_keys, "predicted"), curve_keys, "predicted"
    )
    return auc_stats.groupBy(*week_keys).agg(
        F.max("wins").alias("n_positive"),
        F.max("losses").alias("n_negative"),
        *(
            F.max(when(col("span") == span, share_in_order())).alias(f"auc_{span}")
            for span in ("week", "to_date")
        ),
    )


def _build_sketches(
    df: DataFrame, keys: Sequence[str], values: Mapping[str, Column]
) -> DataFrame:
    """Aggregate each value per group into a struct of its non-null count ``n`` and ``sketch``."""
    bucket = spark_partition_id() % MERGE_BUCKETS
    agg_template = (
        "struct(count({0}) AS n, kll_sketch_agg_double({0}, {1}) AS sketch) AS {0}"
    )
    return (
        df.withColumns({**values, "lane": bucket})
        .groupBy(*keys, "lane")
        .agg(
            *(expr(agg_template.format(name, QUANTILE_SKETCH_SIZE)) for name in values)
        )
        .groupBy(*keys)
        .agg(*(_merge_sketches(name).alias(name) for name in values))
    )


def _merge_sketches(summary_col: str, window: WindowSpec | None = None) -> Column:
    count = F.sum(f"{summary_col}.n")
    sketch = kll_merge_agg_double(f"{summary_col}.sketch", QUANTILE_SKETCH_SIZE)
    if window is not None:
        count = count.over(window)
        sketch = sketch.over(window)
    return struct(coalesce(count, lit(0)).alias("n"), sketch.alias("sketch"))


def _sketch_quantiles(summary_col: str, ranks: Sequence[float]) -> Column:
    rank_literals = ", ".join(f"{rank!r}D" for rank in ranks)
    quantiles_sql = (
        f"kll_sketch_get_quantile_double({summary_col}.sketch, array({rank_literals}))"
    )
    return expr(f"if({summary_col}.n > 0, {quantiles_sql}, null)")
