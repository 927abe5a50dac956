"""Near-duplicate text detection using the weighted Jaccard similarity of word shingles.

Each text is a multiset of shingles weighted by their counts. BagMinHash signatures are split into
LSH bands, and texts that share a band become candidate pairs. Candidates are verified by exact
multiset overlap, and the connected components of the verified pairs form the duplicate classes.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    sha2,
    struct,
    unhex,
)

from weekahead.llm import bagminhash
from weekahead.llm.batches import (
    GOLDEN_GAMMA,
    expand_group_indices,
    to_list_array,
    map_texts,
    mix64,
    null_to_empty,
)
from weekahead.llm.candidates import (
    MAX_BLOCK_LOAD,
    TILE_KEYS,
    build_cell_members,
    merge_linked_groups,
    get_block_indices,
    build_cross_group_tiles,
    build_intra_block_tiles,
)
from weekahead.llm.components import connected_components
from weekahead.llm.groups import with_group_aggregates
from weekahead.llm.words import (
    SHINGLE_BITS,
    SHINGLE_MASK,
    compute_shingle_keys,
    hash_words,
)
from weekahead.operators.joins import lookup_join, salted_join
from weekahead.sources.storage import materialize

_COLUMN_BATCH_SIZE = 2048


@dataclass(frozen=True)
class ShingleSearch:
    """Similarity threshold and LSH settings for near-duplicate detection.

    The false negative rate for a pair with similarity ``s`` is ``(1 - s ** band_size) ** n_bands``:
    by default 1 in 9,000 at 0.8 and 1 in 1.4 million at 0.85. ``block_texts`` limits how many texts
    a task compares at once and does not affect the result.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    n_bands: int = 30
    band_size: int = 6
    block_texts: int = 512


def find_near_duplicate_classes(
    docs_df: DataFrame, config: ShingleSearch = ShingleSearch()
) -> DataFrame:
    """Return one row per ``doc_id`` with ``class_id`` (the smallest id in its class) and ``kept``.

    Only ``doc_id`` and ``text`` are read. Case and the amount of whitespace are ignored. A text
    shorter than a shingle matches only texts with the same words, and all null and blank texts form
    one class. The threshold is inclusive. Rows that share an id are treated as one document,
    counted in ``n_rows`` and represented by the text with the smallest SHA-256. Rows with a null id
    are excluded.
    """
    texts_df = docs_df.filter("doc_id IS NOT NULL").select(
        col("doc_id").cast("long").alias("id"), null_to_empty("text").alias("text")
    )
    signature = struct(
        _digest("text").alias("digest"),
        compute_lsh_bands("text", config).alias("sketch"),
    )
    signatures_df = materialize(
        texts_df.select("id", signature.alias("signature"))
        .groupBy("id")
        .agg(F.min("signature").alias("signature"), count("*").alias("n_rows"))
        .select("id", "n_rows", "signature.*")
    )
    components_df = _link_distinct_texts(
        signatures_df, texts_df, config
    ).withColumnRenamed("id", "original")
    exact_groups_df = with_group_aggregates(
        signatures_df.drop("sketch"), ["digest"], "id", original=F.min("id")
    )
    class_id = coalesce("component", "original")
    return salted_join(
        exact_groups_df.drop("digest"), components_df, ["original"], "left"
    ).select(
        col("id").alias("doc_id"),
        class_id.alias("class_id"),
        (col("id") == class_id).alias("kept"),
        "n_rows",
    )


def drop_near_duplicates(
    docs_df: DataFrame, config: ShingleSearch = ShingleSearch()
) -> DataFrame:
    """Keep the row with the smallest id in each duplicate class, preserving all columns.

    Rows with a null id cannot be identified, so they are all retained.
    """
    classes_df = find_near_duplicate_classes(docs_df, config)
    duplicates_df = materialize(
        classes_df.filter("NOT kept OR n_rows > 1").select("doc_id", "kept")
    )
    columns = [docs_df[f"`{name}`"] for name in docs_df.columns]
    rows_df = docs_df.select("doc_id", struct(*columns).alias("row"))
    result_df = lookup_join(
        rows_df, duplicates_df.select("doc_id"), ["doc_id"], "left_anti"
    )
    repeated_ids_df = duplicates_df.filter("kept").select("doc_id")
    if repeated_ids_df.count():
        rows_by_id = lookup_join(
            rows_df, repeated_ids_df, ["doc_id"], "left_semi"
        ).groupBy("doc_id")
        result_df = result_df.union(
            rows_by_id.agg(min_by("row", _digest(null_to_empty("row.text"))))
        )
    return result_df.select("row.*")


def compute_lsh_bands(text: Column | str, config: ShingleSearch) -> Column:
    """Return a struct of the text's shingle count (``n_shingles``) and LSH hashes (``bands``)."""

    def sketch_batch(texts: pa.Array) -> pa.Array:
        text_indices, shingles, counts = _count_shingles(texts, config.shingle_words)
        signatures = bagminhash.compute_signatures(
            text_indices, shingles, counts, config.n_bands * config.band_size
        )
        position_salts = GOLDEN_GAMMA * np.arange(signatures.shape[1], dtype=np.uint64)
        band_hashes = (
            mix64(signatures + position_salts)
            .reshape(-1, config.band_size)
            .sum(axis=1)
            .view(np.int64)
        )
        n_shingles = np.bincount(text_indices, counts).astype(np.int64)
        band_lists = to_list_array(
            band_hashes, config.n_bands * np.arange(len(texts) + 1)
        )
        return pa.StructArray.from_arrays(
            [n_shingles, band_lists], ["n_shingles", "bands"]
        )

    return map_texts(text, sketch_batch, "struct<n_shingles: long, bands: array<long>>")


def weighted_jaccard(
    texts: pa.Array, left: np.ndarray, right: np.ndarray, shingle_words: int
) -> np.ndarray:
    """Return the ``sum(min(counts)) / sum(max(counts))`` matrix for two arrays of text indices.

    Numbering each occurrence of a shingle converts the multisets to sets, so their intersection
    sizes can be computed as a matrix product. Entries that compare a text with itself are not
    meaningful, because the product includes only elements shared by at least two texts.
    """
    text_indices, shingles, counts = _count_shingles(texts, shingle_words)
    shingle_indices, occurrences = expand_group_indices(counts)
    row_indices = text_indices[shingle_indices]
    elements = shingles[shingle_indices] + GOLDEN_GAMMA * occurrences.astype(np.uint64)
    set_sizes = np.bincount(row_indices)
    order = np.argsort(elements)
    equals_previous = np.concatenate([[False], np.diff(elements[order]) == 0, [False]])
    is_shared = equals_previous[:-1] | equals_previous[1:]
    row_indices = row_indices[order][is_shared]
    col_indices = np.cumsum(~equals_previous[:-1][is_shared]) - 1

    intersection = np.zeros((len(left), len(right)))
    for first_col in range(0, col_indices.max(initial=-1) + 1, _COLUMN_BATCH_SIZE):
        start, stop = np.searchsorted(
            col_indices, [first_col, first_col + _COLUMN_BATCH_SIZE]
        )
        incidence = np.zeros(
            (len(texts), col_indices[stop - 1] - first_col + 1), np.float32
        )
        incidence[row_indices[start:stop], col_indices[start:stop] - first_col] = 1
        intersection += incidence[left] @ incidence[right].T
    return intersection / (set_sizes[left, None] + set_sizes[right] - intersection)


def _digest(text: Column | str) -> Column:
    return unhex(sha2(text, 256))


def _count_shingles(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    keys, counts = np.unique(
        compute_shingle_keys(*hash_words(texts), shingle_words), return_counts=True
    )
    return (keys >> SHINGLE_BITS).astype(np.int64), keys & SHINGLE_MASK, counts


def _link_distinct_texts(
    signatures_df: DataFrame, texts_df: DataFrame, config: ShingleSearch
) -> DataFrame:
    """Find connected components among distinct texts, each represented by its smallest id.

    The first pass compares texts within each block, which already connects most of a large group.
    The second pass compares across blocks, but only for members of multi-block cells that are still
    in different components.
    """
    distinct_df = signatures_df.groupBy("digest").agg(
        F.min(struct("id", "sketch")).alias("first")
    )
    load = greatest(
        "first.sketch.n_shingles", lit(MAX_BLOCK_LOAD // config.block_texts)
    )
    buckets_df = distinct_df.select(
        "first.id",
        least(load, lit(MAX_BLOCK_LOAD)).alias("load"),
        explode("first.sketch.bands").alias("band"),
    )
    members_df = build_cell_members(buckets_df, ["band"], ["load"]).drop("n_buckets")
    blocks_df = materialize(build_intra_block_tiles(members_df))
    candidates_df = materialize(
        lookup_join(texts_df, blocks_df.select("id").distinct(), ["id"], "left_semi")
        .groupBy("id")
        .agg(min_by("text", _digest("text")).alias("text"))
    )

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        groups, (left, right) = tile["group"].to_numpy(), get_block_indices(tile)
        texts = tile["text"].combine_chunks()
        similarity = weighted_jaccard(texts, left, right, config.shingle_words)
        left_matches, right_matches = np.nonzero(similarity >= config.threshold)
        merged = merge_linked_groups(groups, left[left_matches], right[right_matches])
        return pa.table(
            {"id": groups[merged != groups], "component": merged[merged != groups]}
        )

    def verify_candidates(tiles_df: DataFrame) -> DataFrame:
        tile_texts_df = tiles_df.join(candidates_df, "id").select(
            *TILE_KEYS, "block", "group", "text"
        )
        return tile_texts_df.groupBy(*TILE_KEYS).applyInArrow(
            find_tile_edges, "id long, component long"
        )

    components_df = connected_components(
        verify_candidates(blocks_df.withColumn("group", col("id")))
    )
    multi_block_df = blocks_df.filter("n_blocks > 1")
    if not multi_block_df.count():
        return components_df
    grouped_df = multi_block_df.join(components_df, "id", "left").select(
        "cell", "id", "load", coalesce("component", "id").alias("group")
    )
    cross_group_edges_df = verify_candidates(
        build_cross_group_tiles(materialize(grouped_df))
    )
    return connected_components(components_df.union(cross_group_edges_df))
