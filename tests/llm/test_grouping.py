"""Tests that group aggregates, connected components and tiles stay exact and balanced under skew."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, spark_partition_id

from tests.llm.corpus import reference_connected_components
from tests.support import assert_same_rows, to_sorted_pandas
from weekahead.llm import groups
from weekahead.llm.candidates import MAX_BLOCK_LOAD, TILE_KEYS, build_cross_group_tiles
from weekahead.llm.components import connected_components, local_connected_components
from weekahead.sources.tables import create_small_df


def test_group_aggregates_match_window_without_partition_skew(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(groups, "MAX_HOT_GROUPS", 2)
    df = spark.range(6000).selectExpr("id", "if(id % 2 = 0, 0, int(log2(id))) AS part")
    actual = groups.with_group_aggregates(
        df, ["part"], "id", last=F.max("id"), size=count("*")
    )
    window = Window.partitionBy("part")
    window_aggregates = {
        "last": F.max("id").over(window),
        "size": count("*").over(window),
    }
    assert_same_rows(actual, df.withColumns(window_aggregates))
    partition_ids = to_sorted_pandas(
        actual.withColumn("task", spark_partition_id()), "id"
    )["task"]
    assert partition_ids.value_counts().max() < 2500


def test_connected_components_of_chains_stars_and_random_edges(spark):
    rng = random.Random(0)
    chain = rng.sample(range(-20, 20), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((900, leaf) for leaf in range(500, 800)),
        (7, 7),
        (950, 950),
    ]
    edges += [(rng.randrange(100, 300), rng.randrange(100, 300)) for _ in range(90)] * 2
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    actual = connected_components(
        create_small_df(spark, edges, "one long, other long")
    ).collect()
    assert sorted(map(tuple, actual)) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )

    roots = local_connected_components(1000, *(np.array(edges).T + 20))
    assert {node: roots[node + 20] - 20 for node in expected} == expected


def test_each_cross_group_pair_appears_in_exactly_one_tile(spark):
    members = [(1, node, 0 if node < 200 else node // 2) for node in range(230)]
    members += [(2, node, 5) for node in range(40)] + [
        (3, node, node) for node in range(3)
    ]
    df = create_small_df(spark, members, "cell long, id long, group long")
    tiles = to_sorted_pandas(
        build_cross_group_tiles(df.withColumn("load", lit(MAX_BLOCK_LOAD // 10))), "id"
    )
    pair_counts = Counter(
        (cell, a.id, b.id)
        for (cell, left_block, right_block), tile in tiles.groupby(list(TILE_KEYS))
        for a, b in combinations(tile.itertuples(), 2)
        if a.group != b.group and (left_block == right_block or a.block != b.block)
    )
    all_pairs = combinations(members, 2)
    assert pair_counts == Counter(
        (a[0], a[1], b[1]) for a, b in all_pairs if a[0] == b[0] and a[2] != b[2]
    )
    assert tiles.groupby(list(TILE_KEYS)).size().max() < 40 and 2 not in set(
        tiles["cell"]
    )
    assert len(tiles.query("cell == 1 and group == 0")) == 3 * 200
