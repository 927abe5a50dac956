"""Tests that chunked BPE encoding matches whole-text tokenization for any chunk boundaries."""

import hashlib
import random

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import (
    create_documents_df,
    generate_text,
    get_tokenizer_path,
    with_conflicting_columns,
)
from tests.support import get_sample_data_dir
from weekahead.llm import queries
from weekahead.llm.bpe import (
    concatenate_leaves,
    encode_documents,
    split_into_leaves,
    with_decoded_text,
)
from weekahead.llm.vocabulary import Vocabulary
from weekahead.llm.words import WordCache

FRAGMENTS = [
    *(
        "<|endoftext|>",
        "<|startoftext|>",
        "'s",
        "'LL",
        "!'",
        "'",
        " ",
        "\n\n",
        " ",
        "\x1c",
        "\0",
    ),
    *("é", "̣", "ᄀ", "ᅡ", "ᆨ", "İ", "ΟΔΟΣ", "😀", "漢字", "2024", "ing", "The"),
    *("a" * 70, "ab" * 45, " " * 90, "!" * 75, "́" * 80),
]
EDGE_CASE_TEXTS = st.lists(
    st.sampled_from(FRAGMENTS) | st.text(max_size=4), max_size=40
).map("".join)


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def both(request):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(request.param))
    return tokenizer, Vocabulary(tokenizer.to_str())


def encode_text(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def encode_via_leaves(vocabulary, text, leaf_chars):
    leaves = split_into_leaves(text, leaf_chars)
    encoded = vocabulary.encode_all(pa.array(leaves)).to_pylist()
    ids = [np.frombuffer(buffer, "<u4") for buffer in encoded]
    return concatenate_leaves(vocabulary, leaves, ids)


@settings(deadline=None, max_examples=60)
@given(EDGE_CASE_TEXTS, st.integers(3, 200))
def test_encode_and_decode_match_tokenizer_for_any_leaf_size(both, text, leaf_chars):
    tokenizer, vocabulary = both
    ids = encode_via_leaves(vocabulary, text, leaf_chars)
    assert ids.tolist() == encode_text(tokenizer, text)
    decoded = vocabulary.decode_all(pa.array([ids.tobytes()])).to_pylist()
    assert decoded == [tokenizer.decode(ids.tolist(), skip_special_tokens=False)]


def test_windows_expand_for_long_words_and_periodic_text(both):
    tokenizer, vocabulary = both
    long_word = "".join(random.Random(0).choices("etaoinsh", k=20_000))
    for text in (
        long_word,
        "a" * 5003,
        "x" + "ab" * 2500,
        "a" + " " * 3000 + "b",
        "!'s" * 1001,
    ):
        assert encode_via_leaves(vocabulary, text, 700).tolist() == encode_text(
            tokenizer, text
        )


def test_full_cache_resets_without_changing_results():
    cache = WordCache(pc.utf8_upper, max_bytes=500)
    for seed in (0, 1, 0):
        values, word_indices, _ = cache.split(pa.array([generate_text(seed)]))
        assert (
            values.take(word_indices).to_pylist()
            == generate_text(seed).upper().encode().split()
        )


def test_encoding_preserves_edge_case_rows(spark, as_if_large):
    long_text = generate_text(1, 20_000)
    rows = [
        (1, None),
        (2, ""),
        (3, "Hi!"),
        (4, long_text),
        (4, long_text),
        (4, generate_text(2, 900)),
    ]
    rows += [(None, generate_text(3, 900).replace(" ", "")), (5, " " * 5000)]
    docs = with_conflicting_columns(
        create_documents_df(spark, rows), "token_ids version place"
    )
    encoded_df = with_conflicting_columns(
        encode_documents(docs, leaf_chars=2000), "decoded"
    )
    actual = [
        (row.doc_id, np.frombuffer(row.token_ids, "<u4").tolist(), row.decoded)
        for row in with_decoded_text(encoded_df).collect()
    ]
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    reference_ids = [(doc_id, encode_text(tokenizer, text)) for doc_id, text in rows]
    expected = [
        (doc_id, ids, tokenizer.decode(ids, False)) for doc_id, ids in reference_ids
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    assert with_decoded_text(encode_documents(docs.limit(0))).collect() == []


def test_sample_document_digests_match_tokenizer(spark):
    data_dir = get_sample_data_dir("sf0.001")
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    expected = []
    for doc in queries.read_corpus_table(spark, data_dir, "documents").collect():
        ids = encode_text(tokenizer, doc.text)
        contents = np.array(ids, "<u4").tobytes(), tokenizer.decode(ids, False).encode()
        expected.append(
            (doc.doc_id, len(ids), *(hashlib.sha256(c).hexdigest() for c in contents))
        )
    actual = queries.encoded_documents(spark, data_dir).collect()
    assert sorted(map(tuple, actual)) == sorted(expected)
