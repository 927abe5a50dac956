"""Exact isotonic calibration for any number of models in one job.

The pool adjacent violators algorithm (PAVA) merges adjacent scores until their win rates are
increasing, and the result does not depend on the merge order. Each task therefore pools its own
range partition of scores, and only the few remaining blocks are merged in a final pass per model.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, count, expr, lit

from weekahead.operators.joins import lookup_join
from weekahead.sources.storage import materialize


def fit_isotonic(
    scored_df: DataFrame, group_cols: Sequence[str], score: str = "predicted"
) -> DataFrame:
    """Fit each group's mapping from score to win rate, as ascending ``knots`` and their ``rates``.

    Only rows with label 0 or 1 are used, and their scores must be finite.
    """
    group_cols = list(group_cols)
    score_counts = (
        scored_df.where(col("label").isin(0, 1))
        .groupBy(*group_cols, col(score).alias("low"))
        .agg(count("*").alias("n_rows"), F.sum("label").alias("n_wins"))
        .withColumn("high", col("low"))
    )

    def pool_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pooled = []
        for batch in batches:
            pooled = [_pool_adjacent_violators(pd.concat([*pooled, batch]), group_cols)]
        yield from pooled

    def pool_group(blocks: pd.DataFrame) -> pd.DataFrame:
        return _pool_adjacent_violators(blocks.sort_values("low"), group_cols)

    blocks = (
        score_counts.repartitionByRange(*group_cols, "low")
        .sortWithinPartitions(*group_cols, "low")
        .mapInPandas(pool_partition, score_counts.schema)
        .groupBy(group_cols)
        .applyInPandas(pool_group, score_counts.schema)
    )
    knots_df = blocks.selectExpr(
        *group_cols,
        "explode(array_distinct(array(low, high))) AS knot",
        "n_wins / n_rows AS rate",
    )
    calibration_df = knots_df.groupBy(group_cols).agg(
        expr("sort_array(collect_list(struct(knot, rate))) AS map")
    )
    return materialize(
        calibration_df.selectExpr(*group_cols, "map.knot AS knots", "map.rate AS rates")
    )


def with_calibrated_score(
    scored_df: DataFrame,
    calibration_df: DataFrame,
    group_cols: Sequence[str],
    score: str = "predicted",
) -> DataFrame:
    """Add ``calibrated`` by interpolating linearly between knots and clamping outside them.

    The result is null for groups without a calibration. Knots are located by an unrolled binary
    search, one projection per step, which keeps the search inside generated code where the arrays
    are never copied into the rows.
    """
    max_knots = calibration_df.select(F.max(array_size("knots"))).first()[0] or 1
    df = lookup_join(scored_df, calibration_df, group_cols, "left").withColumn(
        "_left", lit(0)
    )
    for power in reversed(range((max_knots - 1).bit_length())):
        probe = f"_left + {2**power}"
        next_left = expr(f"if(get(knots, {probe}) <= {score}, {probe}, _left)")
        df = df.withColumn("_left", next_left)
    fraction = (
        f"greatest({score} - knots[_left], 0) / (get(knots, _left + 1) - knots[_left])"
    )
    rate_delta = "get(rates, _left + 1) - rates[_left]"
    calibrated = (
        f"rates[_left] + coalesce({fraction} * ({rate_delta}), 0) AS calibrated"
    )
    return df.selectExpr(*scored_df.columns, calibrated)


def _pool_adjacent_violators(
    blocks: pd.DataFrame, group_cols: list[str]
) -> pd.DataFrame:
    """Merge adjacent blocks, sorted by group and score, until each group's rates are increasing."""
    group_ids = blocks.groupby(group_cols, sort=False, dropna=False).ngroup().to_numpy()
    counts = blocks["n_rows"].to_numpy()
    wins = blocks["n_wins"].to_numpy()
    starts = np.arange(len(blocks))
    while True:
        is_boundary = (np.diff(wins / counts) > 0) | (np.diff(group_ids[starts]) != 0)
        if is_boundary.all():
            break
        boundaries = np.flatnonzero(np.append(True, is_boundary))
        starts = starts[boundaries]
        counts = np.add.reduceat(counts, boundaries)
        wins = np.add.reduceat(wins, boundaries)
    high = np.maximum.reduceat(blocks["high"].to_numpy(), starts)
    return blocks.iloc[starts].assign(n_rows=counts, n_wins=wins, high=high)
