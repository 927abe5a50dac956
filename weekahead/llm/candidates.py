"""Group hash buckets into bounded units of exact comparison without enumerating candidate pairs.

* A *cell* is the union of the buckets with the same minimum member id, which is also the cell id.
  Near-duplicates share many buckets but few cells, so their payloads are shuffled only a few times.
* A *block* is a hash partition of a cell whose members' ``load`` sums to about ``MAX_BLOCK_LOAD``.
* A *tile* is one block, or two of the same cell. One task compares a tile as a matrix product.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
)

from weekahead.llm.components import local_connected_components
from weekahead.llm.groups import with_group_aggregates
from weekahead.operators.joins import salted_join

TILE_KEYS = ("cell", "left_block", "right_block")

# Loads are integers, so their sums are exact and a retried task assigns the same blocks.
MAX_BLOCK_LOAD = 1 << 19


def build_cell_members(
    buckets: DataFrame, keys: Sequence[str], passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Return one row per ``cell`` and ``id``, with ``n_buckets`` counting its shared buckets there.

    Buckets with a single member are dropped.
    """
    bucket_members = with_group_aggregates(
        buckets, keys, "id", cell=F.min("id"), n_members=count("*")
    )
    candidates = bucket_members.filter("n_members > 1")
    return candidates.groupBy("cell", "id", *passthrough_cols).agg(
        count("*").alias("n_buckets")
    )


def build_intra_block_tiles(members: DataFrame) -> DataFrame:
    """Assign each member to one tile. This covers all of a cell's pairs only if ``n_blocks`` is 1."""
    with_load = with_group_aggregates(members, ["cell"], "id", cell_load=F.sum("load"))
    block = _assign_block(_count_blocks("cell_load"))
    block_cols = dict.fromkeys(("block", "left_block", "right_block"), block)
    return with_load.withColumns(
        {**block_cols, "n_blocks": _count_blocks("cell_load")}
    ).drop("cell_load")


def build_cross_group_tiles(members: DataFrame) -> DataFrame:
    """Build tiles that pair any two members of a cell exactly once if their ``group`` differs.

    Members of the same group are already known to be connected. An oversized cell's largest group
    gets dedicated blocks that are never paired with each other, so work is linear in its size.
    """
    group_loads = members.groupBy("cell", "group").agg(F.sum("load").alias("load"))
    cell_stats = group_loads.groupBy("cell").agg(
        F.max(struct("load", "group")).alias("largest"),
        F.sum("load").alias("cell_load"),
        count("*").alias("n_groups"),
    )
    multi_group_members = salted_join(
        members, cell_stats.filter("n_groups > 1"), ["cell"]
    )

    is_oversized = col("cell_load") > MAX_BLOCK_LOAD
    dedicated_load = when(is_oversized, col("largest.load")).otherwise(0)
    is_dedicated = is_oversized & (col("group") == col("largest.group"))
    n_shared = _count_blocks(col("cell_load") - dedicated_load)
    n_dedicated = _count_blocks(dedicated_load)
    block = when(is_dedicated, n_shared + _assign_block(n_dedicated)).otherwise(
        _assign_block(n_shared)
    )
    n_partners = when(is_dedicated, n_shared).otherwise(n_shared + n_dedicated)
    paired = multi_group_members.select(
        *members.columns,
        block.alias("block"),
        explode(sequence(lit(0), n_partners - 1)).alias("partner"),
    )
    left = least("block", "partner")
    right = greatest("block", "partner")
    return paired.withColumns({"left_block": left, "right_block": right}).drop(
        "partner"
    )


def get_block_indices(tile: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of a tile's left and right blocks, which may be the same block."""
    block = tile["block"].to_numpy()
    left, right = (tile[name][0].as_py() for name in TILE_KEYS[1:])
    return np.flatnonzero(block == left), np.flatnonzero(block == right)


def merge_linked_groups(
    groups: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the minimum group id reachable from each row through the linked row pairs."""
    group_ids, inverse = np.unique(groups, return_inverse=True)
    return group_ids[
        local_connected_components(len(group_ids), inverse[left], inverse[right])
    ][inverse]


def _count_blocks(load: Column | str) -> Column:
    return ceil(try_divide(load, lit(MAX_BLOCK_LOAD)))


def _assign_block(n_blocks: Column) -> Column:
    return pmod(xxhash64("cell", "id"), greatest(n_blocks, lit(1)))
