"""Tests of the phrase parser against a reference, and of fingerprints against exact phrase sets."""

from itertools import groupby, pairwise

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pytest import approx

from tests.llm.corpus import (
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from weekahead.llm.fingerprints import (
    PhraseParser,
    fingerprint,
    fingerprint_similarity,
    phrase_signatures,
)
from weekahead.sources.tables import create_small_df


def get_phrases_by_level(*texts, of=0):
    """Return ``(start, length, signature)`` for each phrase of ``texts[of]``, grouped by level."""
    levels = PhraseParser().levels(pa.array(texts))
    phrases_by_level = [
        [row[1:4] for row in zip(*map(list, level)) if row[0] == of] for level in levels
    ]
    return [level for level in phrases_by_level if level]


def reference_phrase_starts(symbols):
    runs = [
        next(group)
        for _, group in groupby(enumerate(map(int, symbols)), lambda pair: pair[1])
    ]
    colours = [symbol for _, symbol in runs]
    for _ in range(4):
        differences = [1, *(left ^ right for left, right in pairwise(colours))]
        bits = [
            (difference & -difference).bit_length() - 1 for difference in differences
        ]
        colours = [2 * bit + (colour >> bit & 1) for bit, colour in zip(bits, colours)]
    assert max(colours) < 6 and all(left != right for left, right in pairwise(colours))
    local_minima = (
        i
        for i in range(2, len(runs) - 1)
        if colours[i - 1] > colours[i] < colours[i + 1]
    )
    return [0, *(runs[i][0] for i in local_minima)]


@settings(deadline=None)
@given(st.text("ab\0 é😀", min_size=1, max_size=200), st.text(max_size=5))
def test_levels_match_deterministic_coin_tossing_regardless_of_batch(text, other_text):
    levels = get_phrases_by_level(text)
    assert get_phrases_by_level(other_text, text, "", other_text, of=1) == levels
    previous_level = [(start, 1, byte) for start, byte in enumerate(text.encode())]
    for level in levels:
        boundaries = reference_phrase_starts(
            [signature for *_, signature in previous_level]
        )
        assert [start for start, *_ in level] == [
            previous_level[i][0] for i in boundaries
        ]
        previous_level = level
    assert [phrase[:2] for phrase in previous_level] == [(0, len(text.encode()))]


def test_interior_signatures_are_shift_invariant():
    passage = generate_text(0, 1000)
    n_bytes = len(passage.encode())
    interior_phrases = {
        (start, signature)
        for level in get_phrases_by_level(passage)[:4]
        for start, length, signature in level
        if 600 < start and start + length < n_bytes - 600
    }
    for shift in (1, 2, 3, 10, 501):
        shifted_levels = get_phrases_by_level(
            "xyz"[shift % 3] * shift + passage + generate_text(shift)
        )
        assert interior_phrases <= {
            (start - shift, signature)
            for level in shifted_levels
            for start, _, signature in level
        }


def test_fingerprint_similarity_approximates_phrase_jaccard(spark):
    def get_signatures(text):
        return {
            signature
            for level in get_phrases_by_level(text)
            for _, length, signature in level
            if length >= 10
        }

    text = generate_text(1, 2000)
    other_text = generate_text(2, 2000)
    long_text = generate_text(3, 200_000)
    pairs = [
        (text, text[:split_at] + other_text[split_at:])
        for split_at in (0, 3000, 6000, 9000)
    ]
    pairs += [
        (text[:200], text[:100] + other_text[:100]),
        (text, text),
        (long_text, long_text + "!"),
    ]
    pairs += [(None, ""), ("", "a"), ("a", "a"), ("a" * 100_000, "a" * 99_999)]
    fingerprints_df = create_small_df(spark, pairs, "one string, other string").select(
        fingerprint("one").alias("one"), fingerprint("other").alias("other")
    )
    rows = fingerprints_df.withColumn(
        "near", fingerprint_similarity("one", "other")
    ).collect()
    jaccard = [
        len(get_signatures(a) & get_signatures(b))
        / len(get_signatures(a) | get_signatures(b))
        for a, b in pairs[:5]
    ]
    assert [row.near for row in rows[:4]] == approx(jaccard[:4], abs=0.12)
    assert [row.near for row in rows[4:]] == approx([jaccard[4], 1, 1, 1, 0, 1, 0])
    assert [row.one == row.other for row in rows[5:]] == [
        True,
        False,
        True,
        False,
        True,
        False,
    ]


def test_equal_signatures_imply_equal_content_with_edge_case_rows(spark):
    passage = generate_text(9, 300)
    texts = {
        1: generate_text(1) + passage,
        2: passage + generate_text(2),
        3: None,
        4: "",
        None: generate_text(5),
    }
    docs = with_conflicting_columns(
        create_documents_df(spark, [*texts.items(), (1, texts[1])]),
        "level start signature",
    )
    spans_by_signature = {}
    for row in phrase_signatures(docs).collect():
        content = texts[row.doc_id].encode()[row.start : row.start + row.length]
        spans_by_signature.setdefault(row.signature, []).append((row.doc_id, content))
    assert all(
        len({content for _, content in spans}) == 1
        for spans in spans_by_signature.values()
    )
    assert (
        sum(
            [doc_id for doc_id, _ in spans] == [1, 2, 1]
            for spans in spans_by_signature.values()
        )
        > 5
    )
    assert phrase_signatures(docs.limit(0)).collect() == []
    assert docs.limit(0).select(fingerprint("text")).collect() == []
