"""Tests that packing keeps each token exactly once, respects all limits and adds little padding."""

import zlib
from dataclasses import astuple

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tests.llm.corpus import (
    create_documents_df,
    generate_text,
    get_tokenizer_path,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, to_sorted_pandas, get_sample_data_dir
from weekahead.llm import queries
from weekahead.llm.packing import (
    SequenceLimits,
    assemble_sequences,
    pack_pieces,
    place_by_dot_product,
    tokenize_into_pieces,
)
from weekahead.sources.tables import create_small_df

TOKENIZER = Tokenizer.from_file(get_tokenizer_path())


def encode_text(text):
    return TOKENIZER.encode(text or "", add_special_tokens=False).ids


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.integers(1, 32), st.integers(0, 16)), min_size=1, max_size=40)
)
def test_greedily_places_fitting_piece_with_largest_dot_product(pieces):
    limits = SequenceLimits(32, 4, 16)
    capacity, expected = np.array(astuple(limits)), {}
    pending = {
        i: np.array([size, 1, n_loss]) / capacity
        for i, (size, n_loss) in enumerate(pieces)
    }
    sequence_id, remaining = 0, np.ones(3)
    while pending:
        if candidates := [i for i in pending if (pending[i] <= remaining).all()]:
            best = max(
                candidates, key=lambda i: (pending[i] @ remaining, -pending[i][0], -i)
            )
            expected[best], remaining = (
                sequence_id,
                32 * (1 - remaining[0]),
            ), remaining - pending.pop(best)
        else:
            sequence_id, remaining = sequence_id + 1, np.ones(3)
    assert (
        dict(enumerate(zip(*place_by_dot_product(*np.array(pieces).T, limits))))
        == expected
    )


def test_oversized_piece_raises():
    with pytest.raises(ValueError, match="does not fit"):
        place_by_dot_product(np.array([9]), np.array([9]), SequenceLimits(10, 1, 8))


def test_instruction_data_round_trips_within_sequence_limits(spark, as_if_large):
    limits = SequenceLimits(tokens=256, segments=4, loss_tokens=100)
    rows = [
        (i, generate_text(i, 7 * i % 60), generate_text(-i, 11 * i % 40))
        for i in range(150)
    ]
    rows += [
        (200, None, None),
        (201, "", ""),
        (202, generate_text(1, 300), generate_text(2, 5000)),
    ]
    rows += [(None, "a", "b")]
    docs = with_conflicting_columns(
        create_small_df(spark, rows, "doc_id long, asked string, text string"), "start"
    )
    pieces = tokenize_into_pieces(docs, 2, limits, prompt="asked").cache()
    packed = pack_pieces(
        with_conflicting_columns(pieces, "offset pool piece rank"),
        len(rows),
        limits,
        20,
    )
    packed_after_repartition = pack_pieces(
        pieces.repartition(3), len(rows), limits, pool_examples=20
    )
    assert_same_rows(packed.drop("pool", "piece", "rank"), packed_after_repartition)

    segments_by_doc = {}
    for row in assemble_sequences(packed, pad_id=7).collect():
        ids, n_used = np.frombuffer(row.token_ids, "<u4").tolist(), 0
        assert (
            len(row.segments) <= 4
            and sum(segment.loss_tokens for segment in row.segments) <= 100
        )
        for offset, length, n_loss, doc_id, start in row.segments:
            assert offset == n_used
            tokens_with_mask = [
                (token, i >= length - n_loss)
                for i, token in enumerate(ids[n_used:][:length])
            ]
            segments_by_doc.setdefault(doc_id, []).append((start, tokens_with_mask))
            n_used += length
        assert ids[n_used:] == [7] * (0 if n_used.bit_count() == 1 else 256 - n_used)
    for doc_id, prompt, text in rows:
        expected = [(t, False) for t in encode_text(prompt)] + [
            (t, True) for t in [*encode_text(text), 2]
        ]
        assert [
            token
            for _, tokens_with_mask in sorted(segments_by_doc[doc_id])
            for token in tokens_with_mask
        ] == expected


def test_duplicate_rows_are_packed_in_bounded_pools(spark):
    pieces = tokenize_into_pieces(
        create_documents_df(spark, [(1, "one two three")] * 100), 2
    )
    packed = to_sorted_pandas(
        pack_pieces(pieces, 100, pool_examples=5), "sequence_id", "offset"
    )
    assert packed["offset"].tolist() == list(range(0, 40, 4)) * 10
    assert (
        pack_pieces(
            tokenize_into_pieces(create_documents_df(spark, []), 2), 0
        ).collect()
        == []
    )


@pytest.mark.parametrize("doc_id", [1, None])
def test_duplicates_from_different_partitions_are_salted_across_pools(spark, doc_id):
    docs = spark.range(400, numPartitions=8).select(
        lit(doc_id).cast("long").alias("doc_id"), lit("one two three").alias("text")
    )
    pieces = tokenize_into_pieces(with_conflicting_columns(docs, "salt _key _size"), 2)
    # With this many pools, rows from different partitions do not collide in the same pool.
    packed = to_sorted_pandas(pack_pieces(pieces, 10**9), "sequence_id", "offset")
    assert packed["offset"].tolist() == list(range(0, 200, 4)) * 8
    assert "salt" not in packed.columns


def test_packing_of_distinct_documents_is_independent_of_partitioning(spark):
    docs = create_documents_df(
        spark, [(i, generate_text(i, i % 50)) for i in range(300)]
    )
    single_partition_df, multi_partition_df = (
        pack_pieces(tokenize_into_pieces(docs.repartition(n), 2), 300, pool_examples=40)
        for n in (1, 4)
    )
    assert_same_rows(single_partition_df, multi_partition_df)


def test_sample_documents_are_packed_losslessly_with_little_padding(spark):
    data_dir = get_sample_data_dir("sf0.001")
    packed = to_sorted_pandas(
        queries.packed_documents(spark, data_dir), "doc_id", "start"
    )
    for doc in queries.read_corpus_table(spark, data_dir, "documents").collect():
        ids = np.array([*encode_text(doc.text), 2], "<u4")
        doc_pieces = packed[packed["doc_id"] == doc.doc_id]
        assert [*doc_pieces["start"], len(ids)] == [0, *doc_pieces["length"].cumsum()]
        assert doc_pieces["ids_crc32"].tolist() == list(
            map(zlib.crc32, np.split(ids, doc_pieces["start"][1:]))
        )
        assert set(doc_pieces["doc_tokens"]) == {len(ids)}
    sequence_lengths = packed.groupby("sequence_id")["length"].sum()
    assert (
        sequence_lengths.max() <= 4096
        and len(sequence_lengths) <= sequence_lengths.sum() / 4096 + 2
    )
