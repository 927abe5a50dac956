"""Per-symbol Python transforms over date-ordered bars, for logic window functions cannot express.

Sorted partitions are streamed through Arrow with many symbols per batch. This avoids the per-group
overhead of ``applyInPandas``, reuses the shuffle and sort of any immediately preceding window
indicators, and passes through the columns that a transform does not read. A task holds one batch
and one symbol in memory at a time, and a symbol has at most one bar per day.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StructField, StructType

SymbolTransform = Callable[[pd.DataFrame], Mapping[str, ArrayLike] | pd.DataFrame]


def apply_per_symbol(
    bars: DataFrame,
    input_cols: Sequence[str],
    func: SymbolTransform,
    output_cols: Sequence[str],
) -> DataFrame:
    """Apply ``func`` to each symbol and append its results as the double columns ``output_cols``.

    ``func`` receives the symbol's ``input_cols`` in ascending date order, with nulls as NaN. It must
    return one value per bar for each output column; NaN becomes null. Spark cannot prune columns or
    push filters down through ``func``, so select and filter ``bars`` first.
    """
    if conflicts := sorted(set(output_cols) & set(bars.columns)):
        raise ValueError(f"The bars already have the columns {conflicts}.")

    def append_outputs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _rebatch_by_symbol(batches):
            for name, values in _apply_transform(
                table, input_cols, func, output_cols
            ).items():
                table = table.append_column(name, pa.array(values, from_pandas=True))
            yield from table.to_batches()

    schema = StructType(
        [*bars.schema, *(StructField(name, DoubleType()) for name in output_cols)]
    )
    sorted_bars = bars.repartition("symbol").sortWithinPartitions(
        "symbol", "trade_date"
    )
    return sorted_bars.mapInArrow(append_outputs, schema)


def transform_series(
    bars: DataFrame,
    input_col: str,
    func: Callable[[pd.Series], ArrayLike],
    output_col: str,
) -> DataFrame:
    """Add ``output_col`` by applying a length-preserving ``func`` to ``input_col`` per symbol."""
    return apply_per_symbol(
        bars, [input_col], lambda pdf: {output_col: func(pdf[input_col])}, [output_col]
    )


def _rebatch_by_symbol(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup sorted batches into tables so that no symbol spans two tables."""
    buffered: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        table = pa.Table.from_batches([*buffered, batch])
        last_symbol_start = pc.index(table["symbol"], table["symbol"][-1]).as_py()
        if last_symbol_start:
            yield table.slice(0, last_symbol_start)
        buffered = table.slice(last_symbol_start).to_batches()
    if buffered:
        yield pa.Table.from_batches(buffered)


def _apply_transform(
    table: pa.Table,
    input_cols: Sequence[str],
    func: SymbolTransform,
    output_cols: Sequence[str],
) -> dict[str, np.ndarray]:
    pdf = table.select(list(input_cols)).to_pandas()
    end_offsets = pc.run_end_encode(
        table["symbol"].combine_chunks()
    ).run_ends.to_pylist()
    columns = {name: np.empty(len(pdf)) for name in output_cols}
    for start, end in pairwise([0, *end_offsets]):
        result = func(pdf.iloc[start:end].reset_index(drop=True))
        for name in output_cols:
            values = np.asarray(result[name], dtype=float)
            if values.shape != (end - start,):
                raise ValueError(f"The rule must give one value of {name} per bar.")
            columns[name][start:end] = values
    return columns
