"""Tests that BagMinHash is unbiased and near-duplicate classes match an all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pytest import approx

from tests.llm.corpus import (
    create_documents_df,
    generate_text,
    reference_connected_components,
    with_conflicting_columns,
    generate_words,
)
from tests.support import get_sample_data_dir
from weekahead.llm import bagminhash, queries
from weekahead.llm.text_duplicates import (
    ShingleSearch,
    drop_near_duplicates,
    find_near_duplicate_classes,
    weighted_jaccard,
)


def count_shingles(text):
    words = (text or "").lower().split()
    return Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))


def similarity(left, right):
    return (left & right).total() / (left | right).total()


def brute_force_classes(texts):
    bags = {doc_id: count_shingles(text) for doc_id, text in texts.items()}
    hashes = {doc_id: set(map(hash, bag)) for doc_id, bag in bags.items()}
    overlapping_pairs = (
        (a, b) for a, b in combinations(bags, 2) if not hashes[a].isdisjoint(hashes[b])
    )
    sizes = {doc_id: bag.total() for doc_id, bag in bags.items()}
    candidate_pairs = (
        (a, b) for a, b in overlapping_pairs if 0.7 < sizes[a] / sizes[b] < 1.4
    )
    return reference_connected_components(
        bags,
        ((a, b) for a, b in candidate_pairs if similarity(bags[a], bags[b]) >= 0.8),
    )


def apply_random_edits(words, seed, n_edits):
    edited, rng = list(words), random.Random(seed)
    for i in range(n_edits):
        edited[rng.randrange(len(words))] = f"edit{seed}x{i}"
    return edited


@pytest.mark.parametrize(
    ("one", "other"),
    [
        ([1] * 40, [1] * 30 + [0] * 10),
        ([3, 1, 7], [1, 2, 7]),
        ([1], [5]),
        ([900, 2], [700, 300]),
    ],
)
def test_signature_collision_rate_matches_weighted_jaccard(one, other):
    entries = [
        (n, e, w) for n, bag in enumerate((one, other)) for e, w in enumerate(bag) if w
    ]
    bag_ids, elements, weights = map(np.array, zip(*entries))
    signatures = bagminhash.compute_signatures(
        bag_ids, elements.astype(np.uint64), weights, 20_000
    )
    expected = np.minimum(one, other).sum() / np.maximum(one, other).sum()
    assert (signatures[0] == signatures[1]).mean() == approx(expected, abs=0.012)
    in_first_bag = bag_ids == 0
    first_bag_args = (
        bag_ids[in_first_bag],
        elements[in_first_bag].astype(np.uint64),
        weights[in_first_bag],
    )
    first_bag_signatures = bagminhash.compute_signatures(*first_bag_args, 20_000)
    assert (first_bag_signatures[0] == signatures[0]).all()


@settings(deadline=None)
@given(st.lists(st.text("aB \n é", max_size=60), min_size=2, max_size=4))
def test_weighted_jaccard_matches_multiset_reference(texts):
    indices = np.arange(len(texts))
    actual = weighted_jaccard(pa.array(texts), indices[:1], indices[1:], 5)[0]
    assert actual.tolist() == [
        similarity(count_shingles(texts[0]), count_shingles(text)) for text in texts[1:]
    ]


def test_large_dense_and_sparse_clusters_match_brute_force(spark, as_if_large):
    dense_base, sparse_base, chain_words, shared_prefix = (
        generate_words(seed, 200) for seed in range(4)
    )
    texts = [apply_random_edits(dense_base, seed, 1) for seed in range(60)] + [
        dense_base
    ] * 250
    texts += [
        apply_random_edits(sparse_base, seed, 1 + seed % 6) for seed in range(100, 180)
    ]
    for seed in range(200, 215):
        texts.append(chain_words := apply_random_edits(chain_words, seed, 3))
    texts += [shared_prefix + generate_words(seed, 70) for seed in range(300, 330)]
    random.Random(0).shuffle(texts)
    texts = dict(enumerate(map(" ".join, texts)))
    classes_df = find_near_duplicate_classes(
        create_documents_df(spark, texts.items()), ShingleSearch(block_texts=4)
    )
    assert {
        row.doc_id: row.class_id for row in classes_df.collect()
    } == brute_force_classes(texts)


def test_sample_document_classes_match_brute_force(spark):
    data_dir = get_sample_data_dir("sf0.001")
    docs_df = queries.read_corpus_table(spark, data_dir, "documents")
    texts = dict(docs_df.select("doc_id", "text").collect())
    actual = queries.near_duplicate_documents(spark, data_dir).collect()
    assert {row.doc_id: row.class_id for row in actual} == brute_force_classes(texts)
    assert all(row.kept == (row.doc_id == row.class_id) for row in actual)


def test_deduplicates_edge_case_rows_and_preserves_columns(spark):
    long_text = generate_words(1, 150_000)
    nine_words = "a b c d e f g h i"
    rows = [
        *[(1, None), (2, ""), (3, " \n")],
        *[(4, "Two words"), (5, "two  WORDS "), (6, "words two")],
        *[
            (7, " ".join(long_text)),
            (8, " ".join(apply_random_edits(long_text, 0, 500))),
        ],
        (9, " ".join(long_text[:75_000] + generate_words(2, 75_000))),
        *[(10, nine_words), (11, nine_words[:-2]), (12, "x " * 50), (13, "x " * 20)],
        *[
            (14, generate_text(3)),
            (14, generate_text(3)),
            (15, generate_text(3)),
            (15, generate_text(3)),
        ],
        *[(16, generate_text(4)), (16, generate_text(5)), (None, generate_text(3))],
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, rows), "id row kept class_id digest _salt _ways"
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    actual = Counter(row.doc_id for row in deduplicated_df.collect())
    assert actual == Counter([1, 4, 6, 7, 9, 10, 12, 13, 14, 16, None])


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(create_documents_df(spark, [])).collect() == []
