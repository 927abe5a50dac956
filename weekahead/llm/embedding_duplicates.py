"""Near-duplicate embedding detection using Euclidean p-stable LSH and exact cosine verification.

For unit vectors, cosine similarity determines Euclidean distance, so near-duplicates tend to fall
into the same bucket of a randomly projected and shifted grid. Each hash table is one such grid.
Every link is verified in double precision, so hashing can cause false negatives but never false
positives.

See Datar, Immorlica, Indyk and Mirrokni, "Locality-Sensitive Hashing Scheme Based on p-Stable
Distributions" (2004).
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    min_by,
    sha2,
    size,
    struct,
    to_json,
    unhex,
    when,
)

from weekahead.llm.batches import counts_to_offsets, to_list_array, mix64
from weekahead.llm.candidates import (
    MAX_BLOCK_LOAD,
    TILE_KEYS,
    build_cell_members,
    merge_linked_groups,
    get_block_indices,
    build_cross_group_tiles,
)
from weekahead.llm.components import connected_components
from weekahead.llm.groups import with_group_aggregates
from weekahead.operators.joins import salted_join
from weekahead.sources.storage import materialize

# This ratio of bucket width to threshold distance roughly minimises the number of hash tables.
_BUCKET_WIDTH_FACTOR = 4

# Target fraction of hash tables in which a vector collides with an unrelated vector.
_FALSE_COLLISION_RATE = 0.1

_VECTOR_BATCH_SIZE = 256
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class CosineSearch:
    """Similarity threshold and LSH parameters for the near-duplicate search.

    ``recall`` is the probability of finding a pair exactly at the threshold, for any input size;
    closer pairs are more likely to be found. ``block_vectors`` bounds the work per task and does
    not affect the result.
    """

    threshold: float = 0.93
    recall: float = 0.99
    block_vectors: int = 1024
    seed: int = 1

    def __post_init__(self):
        if not (0 < self.threshold < 1 and 0 < self.recall < 1):
            raise ValueError(
                "The threshold and the recall must lie strictly between 0 and 1."
            )

    @property
    def width(self) -> float:
        return _BUCKET_WIDTH_FACTOR * math.sqrt(2 - 2 * self.threshold)

    def shape(self, n_vectors: int) -> tuple[int, int]:
        """Return the table count and projections per table for ``n_vectors`` comparable vectors."""
        p_false_collision = _collision_probability(self.width / math.sqrt(2))
        n_projections = math.ceil(
            math.log(_FALSE_COLLISION_RATE / max(n_vectors, 1), p_false_collision)
        )
        table_recall = _collision_probability(_BUCKET_WIDTH_FACTOR) ** n_projections
        return (
            math.ceil(math.log1p(-self.recall) / math.log1p(-table_recall)),
            n_projections,
        )


def find_embedding_components(
    vectors: DataFrame, search: CosineSearch = CosineSearch()
) -> DataFrame:
    """Cluster near-duplicates, returning ``n_links``, ``component_id`` and ``kept`` per ``vec_id``.

    Two vectors are linked if they have the same ``label`` and dimension and the cosine similarity
    of their ``embedding`` is at least the threshold. Each connected component is identified by its
    minimum id, and that vector is kept. A vector is invalid and has no links if its label is null,
    or if it is null, empty, zero or has a null or non-finite element. Rows with the same id are
    deduplicated to the smallest valid vector. Rows with a null id are dropped, and other columns
    are not read.
    """
    marked = materialize(_mark_exact_duplicates(vectors))
    unique_vectors = marked.filter("id = original AND vector IS NOT NULL")
    members = materialize(_assign_cells(unique_vectors, search))
    candidates = materialize(_with_cliques(unique_vectors, members, search.threshold))

    weighted_members = members.join(candidates.select("id", "group"), "id").select(
        "cell", "id", "group", lit(MAX_BLOCK_LOAD // search.block_vectors).alias("load")
    )
    tiles = (
        build_cross_group_tiles(weighted_members)
        .join(candidates.drop("group"), "id")
        .groupBy(*TILE_KEYS)
    )
    matches = materialize(
        tiles.applyInArrow(
            lambda tile: _find_links_in_tile(tile, search.threshold),
            "id long, n_found long, group long, merged long",
        )
    )
    links = candidates.select("id", "group").union(matches.select("group", "merged"))
    cliques = with_group_aggregates(
        candidates.select("id", "group", "n_copies"),
        ["group"],
        "id",
        in_clique=F.sum("n_copies"),
    )
    link_stats = (
        matches.select("id", "n_found")
        .union(cliques.selectExpr("id", "in_clique - n_copies"))
        .unionByName(connected_components(links), allowMissingColumns=True)
        .groupBy(col("id").alias("original"))
        .agg(F.sum("n_found").alias("n_found"), F.min("component").alias("component"))
    )
    all_vectors = marked.select("id", "original", "n_copies")
    return salted_join(all_vectors, link_stats, ["original"], "left").selectExpr(
        "id AS vec_id",
        "n_copies - 1 + coalesce(n_found, 0) AS n_links",
        "coalesce(component, original) AS component_id",
        "id = coalesce(component, original) AS kept",
    )


def _collision_probability(ratio: float) -> float:
    """Return the collision probability of one projection, given bucket width divided by distance."""
    correction = math.sqrt(2 / math.pi) / ratio * (1 - math.exp(-(ratio**2) / 2))
    return math.erf(ratio / math.sqrt(2)) - correction


def _mark_exact_duplicates(vectors: DataFrame) -> DataFrame:
    """Add the minimum id and count of each vector's exact copies. Invalid vectors become null."""
    is_valid = expr(
        "label IS NOT NULL AND exists(embedding, x -> x != 0)"
        " AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    )
    valid_item = when(is_valid, struct("label", col("embedding").alias("vector")))
    by_id = vectors.filter("vec_id IS NOT NULL").groupBy(
        col("vec_id").cast("long").alias("id")
    )
    deduplicated = by_id.agg(F.min(valid_item).alias("item"))
    content = coalesce(to_json("item"), col("id").cast("string"))
    hashed = deduplicated.select(
        "id", "item.*", unhex(sha2(content, 256)).alias("digest")
    )
    marked = with_group_aggregates(
        hashed, ["digest"], "id", original=F.min("id"), n_copies=count("*")
    )
    return marked.drop("digest")


def _assign_cells(unique_vectors: DataFrame, search: CosineSearch) -> DataFrame:
    n_comparable = (
        unique_vectors.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    )
    keys = _lsh_bucket_keys("vector", search, *search.shape(n_comparable))
    buckets = unique_vectors.select(
        "id", "label", size("vector").alias("length"), explode(keys).alias("bucket")
    )
    return build_cell_members(buckets, ["label", "length", "bucket"])


def _normalize_vectors(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """L2-normalise the vectors and return their flattened values and offsets."""
    dims = vectors.value_lengths().to_numpy()
    values = vectors.flatten().to_numpy().astype(np.float64)
    offsets = counts_to_offsets(dims)
    values /= np.repeat(np.maximum.reduceat(abs(values), offsets[:-1]), dims)
    return (
        values / np.repeat(np.sqrt(np.add.reduceat(values**2, offsets[:-1])), dims),
        offsets,
    )


def _lsh_bucket_keys(
    vector_col: str, search: CosineSearch, n_tables: int, n_projections: int
) -> Column:
    """Hash the quantised projections ``floor((a . x + b) / width)`` into one key per table."""

    def hash_vectors(vectors: pa.Array) -> pa.Array:
        values, offsets = _normalize_vectors(vectors)
        dims = np.diff(offsets)
        keys = np.empty((len(vectors), n_tables), np.uint64)
        for dim in np.unique(dims):
            rng = np.random.default_rng([search.seed, dim])
            directions = rng.normal(size=(dim, n_tables * n_projections)) / search.width
            shifts = rng.uniform(size=n_tables * n_projections)
            multipliers = rng.integers(1 << 63, size=len(shifts)) | 1
            dim_rows = np.flatnonzero(dims == dim)
            for rows in np.array_split(
                dim_rows, math.ceil(len(dim_rows) / _VECTOR_BATCH_SIZE)
            ):
                matrix = values[offsets[rows, None] + np.arange(dim)]
                bins = np.floor(matrix @ directions + shifts).astype(np.int64)
                terms = ((2 * bins + 1) * multipliers).reshape(
                    len(rows), n_tables, n_projections
                )
                keys[rows] = mix64(terms.sum(axis=2).view(np.uint64))
        return to_list_array(
            keys.ravel().view(np.int64), n_tables * np.arange(len(vectors) + 1)
        )

    return arrow_udf(hash_vectors, "array<long>")(vector_col)


def _with_cliques(
    unique_vectors: DataFrame, members: DataFrame, threshold: float
) -> DataFrame:
    """Return every vector that shares a bucket, with its ``cells`` and its ``group``.

    A vector's anchor is the most frequent minimum id among its shared buckets. By the triangle
    inequality, all vectors within half the threshold angle of one anchor are linked to each other.
    They form a clique whose links are counted without pairwise comparison, so a large cluster of
    near-duplicates takes linear time.
    """

    def cosine_similarity(left: pa.Array, right: pa.Array) -> pa.Array:
        (left_values, offsets), (right_values, _) = _normalize_vectors(
            left
        ), _normalize_vectors(right)
        return pa.array(np.add.reduceat(left_values * right_values, offsets[:-1]))

    assignments = members.groupBy("id").agg(
        collect_list("cell").alias("cells"),
        min_by("cell", struct(-col("n_buckets"), "cell")).alias("anchor"),
    )
    anchors = unique_vectors.selectExpr("id AS anchor", "vector AS anchor_vector")
    member_vectors = unique_vectors.select("id", "vector", "n_copies")
    anchored = salted_join(assignments, anchors, ["anchor"]).join(member_vectors, "id")
    similarity = arrow_udf(cosine_similarity, "double")("vector", "anchor_vector")
    is_near_anchor = similarity >= math.sqrt((1 + threshold) / 2) + _ROUNDING_TOLERANCE
    group = when(is_near_anchor, col("anchor")).otherwise(col("id"))
    return anchored.select("id", "vector", "n_copies", "cells", group.alias("group"))


def _find_links_in_tile(tile: pa.Table, threshold: float) -> pa.Table:
    """Return each linked vector's link count (including exact copies) and merged group in a tile."""
    ids, groups, n_copies = (
        tile[name].to_numpy() for name in ("id", "group", "n_copies")
    )
    left, right = get_block_indices(tile)
    normalized = _normalize_vectors(tile["vector"].combine_chunks())[0].reshape(
        len(ids), -1
    )
    is_linked = (normalized[left] @ normalized[right].T >= threshold) & (
        groups[left, None] != groups[right]
    )
    if np.array_equal(left, right):
        is_linked = np.triu(is_linked)
    if is_linked.any():
        is_linked &= ~_share_smaller_cell(tile, left, right)
    src, dst = np.nonzero(is_linked)
    src, dst = left[src], right[dst]
    n_found = np.zeros(len(ids), np.int64)
    np.add.at(n_found, src, n_copies[dst])
    np.add.at(n_found, dst, n_copies[src])
    merged = merge_linked_groups(groups, src, dst)
    result = {"id": ids, "n_found": n_found, "group": groups, "merged": merged}
    return pa.table({name: values[n_found > 0] for name, values in result.items()})


def _share_smaller_cell(
    tile: pa.Table, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Flag pairs that also share a cell with a smaller id, so each pair is counted only once."""
    cell_lists = tile["cells"].combine_chunks()
    cells = cell_lists.flatten().to_numpy()
    row_indices = np.repeat(
        np.arange(len(cell_lists)), cell_lists.value_lengths().to_numpy()
    )
    cell_ids, inverse, counts = np.unique(
        cells, return_inverse=True, return_counts=True
    )
    shared_cells = np.flatnonzero((counts > 1) & (cell_ids < tile["cell"][0].as_py()))
    shares_cell = np.zeros((len(left), len(right)), bool)
    for start in range(0, len(shared_cells), _VECTOR_BATCH_SIZE):
        batch = shared_cells[start : start + _VECTOR_BATCH_SIZE]
        in_batch = np.isin(inverse, batch)
        membership = np.zeros((len(cell_lists), len(batch)), np.float32)
        membership[row_indices[in_batch], np.searchsorted(batch, inverse[in_batch])] = 1
        shares_cell |= membership[left] @ membership[right].T > 0
    return shares_cell
