"""Tests for fuzzy matching, context weights and training. Insults and misspellings are synthetic."""

from itertools import product

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pytest import approx

from tests.llm.corpus import (
    create_documents_df,
    generate_text,
    score_texts,
    with_conflicting_columns,
    generate_words,
)
from tests.support import to_sorted_pandas, pairwise_auc, get_sample_data_dir
from weekahead.llm import queries
from weekahead.llm.fuzzy_trie import FuzzyTrie, allowed_edits
from weekahead.llm.lexicon import COMMON_INSULTS, Lexicon, learn_lexicon
from weekahead.llm.toxicity import ToxicityModel, fit_toxicity_model
from weekahead.sources.tables import create_small_df

MANUAL_MODEL = ToxicityModel(
    Lexicon.of(["idiot", "loser", "worthless"], innocent=["closer"])
)


def edit_distance(source, target):
    rows = [list(range(len(target) + 1))]
    for i, source_char in enumerate(source):
        prev_row, row = rows[-1], [i + 1]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (source_char != target_char),
                )
            )
            if i and j and (source[i - 1], source_char) == (target_char, target[j - 1]):
                row[-1] = min(row[-1], rows[-2][j - 1] + 1)
        rows.append(row)
    return rows[-1][-1]


@settings(deadline=None)
@given(
    st.lists(st.text("aé😀", min_size=1, max_size=10), max_size=12, unique=True),
    st.lists(st.text("aé😀x\0", max_size=12), max_size=12),
    st.sampled_from([0, 5, 18]),
)
def test_trie_matches_only_terms_within_allowed_edit_distance(
    terms, words, prefix_length
):
    terms, words = (
        ["a" * prefix_length + suffix for suffix in suffixes]
        for suffixes in (terms, words)
    )
    matches = FuzzyTrie(terms).matches(pa.array(words, pa.string()))
    assert sorted(zip(*matches)) == [
        (word_idx, term_idx, distance)
        for word_idx, word in enumerate(words)
        for term_idx, term in enumerate(terms)
        if (distance := edit_distance(word, term)) <= allowed_edits(term)
    ]


def test_distances_match_reference_for_all_words_of_small_alphabet():
    terms = ["abca", "acbb", "cabac", "abcabcab", "ccabbaca"]
    all_words = [
        "".join(letters)
        for length in range(9)
        for letters in product("abc", repeat=length)
    ]
    assert sorted(zip(*FuzzyTrie(terms).matches(pa.array(all_words)))) == [
        (word_idx, term_idx, distance)
        for (word_idx, word), (term_idx, term) in product(
            enumerate(all_words), enumerate(terms)
        )
        if (distance := edit_distance(word, term)) <= allowed_edits(term)
    ]


def test_adjacent_transposition_counts_as_one_edit():
    matches = FuzzyTrie(["idiot", "worthless"]).matches(
        pa.array(["idoit", "wrothlses", "dioit"])
    )
    assert sorted(zip(*matches)) == [(0, 0, 1), (1, 1, 2)]


def test_rejects_term_over_max_length():
    with pytest.raises(ValueError, match="from 1 to 28"):
        FuzzyTrie(["a" * 29])


def test_context_weights_distinguish_abuse_from_quotation(spark):
    expected_weights = {
        "What an idiot.": 1,
        "You IDIOT!": 2,
        "you id1ot": 2 * 0.85,
        "so w*rthl*ss": 0.85**2,
        'The sign read "you idiot" in red.': 0.25,
        "They said “what a loser” and left.": 0.125,
        "Someone called you a loser.": 0.5,
        '"Fine." Idiot. "Bye."': 1,
        "you " + "and " * 8 + "idiot": 1,
    }
    docs_df = with_conflicting_columns(
        create_documents_df(
            spark, enumerate([*expected_weights, "Come closer, you.", None])
        ),
        "term",
    )
    hits = sorted(MANUAL_MODEL.hits(docs_df).collect())
    assert [hit.weight for hit in hits] == approx(list(expected_weights.values()))
    assert tuple(hits[3])[:4] == (3, 1, "worthless", 2)
    direct_score, misspelled_score, quoted_score = score_texts(
        spark, MANUAL_MODEL, [list(expected_weights)[n] for n in (1, 2, 4)]
    )
    assert direct_score > misspelled_score > 0.7 > quoted_score


def test_lexicon_learning_handles_dirty_rows_and_ignores_near_duplicate_words(spark):
    insults = ["grxxnak", "plixxord", "szwaggle"]
    duplicated_words = [f"rare{n}word" for n in range(80)]
    rows = [(n, generate_text(n)) for n in range(150)]
    rows += [
        (n, f"{insults[n % 3]} {generate_text(n, 60)} {insults[n % 2]}!")
        for n in range(150, 190)
    ]
    rows += [
        (n, " ".join([*insults, *duplicated_words, *generate_words(n, 2)]))
        for n in range(190, 250)
    ]
    docs_df = create_documents_df(
        spark, [*rows, rows[0], (1, None), (None, "grxxnak"), (300, "")]
    )
    label_rows = [(n, int(n >= 150)) for n in range(250)] + [
        (2, 0),
        (3, None),
        (None, 1),
        (300, 0),
    ]
    labels_df = with_conflicting_columns(
        create_small_df(spark, label_rows, "doc_id long, toxic int"), "text"
    )
    model = fit_toxicity_model(
        with_conflicting_columns(docs_df, "toxic word band"), labels_df
    )
    assert set(model.lexicon.weights) == set(insults)

    toxic_suffix = " grxnak, plixxxord and szwagle" * 3
    assert (
        min(
            score_texts(
                spark,
                model,
                [
                    generate_text(900) + toxic_suffix,
                    generate_text(901, 200_000) + toxic_suffix,
                ],
            )
        )
        > 0.7
    )
    assert (
        max(
            score_texts(
                spark, model, [generate_text(902), " ".join(duplicated_words), None, ""]
            )
        )
        < 0.1
    )


def test_learns_benign_fuzzy_matches_from_labeled_examples(spark):
    rows = [(f"{generate_text(n)} lower laser", 0) for n in range(20)]
    rows += [(f"{generate_text(n)} l0ser", 1) for n in range(20, 22)]
    base_lexicon = Lexicon.of(["loser", "cretin"])
    lexicon = learn_lexicon(
        create_small_df(spark, rows, "text string, toxic long"), base_lexicon
    )
    assert lexicon.innocent == {"lower", "laser"}
    assert lexicon.weights["cretin"] == approx(base_lexicon.weights["cretin"])
    assert lexicon.weights["loser"][:2] == approx((1, (2 + 2 * 0.85) / 4))


def test_detects_common_insults_without_labels(spark):
    texts = [
        "You stuipd idoit!",
        "You may lower your laser closer to the pitch, or lose the sum.",
    ]
    toxic_score, benign_score = score_texts(spark, ToxicityModel(COMMON_INSULTS), texts)
    assert toxic_score > 0.9 and benign_score < 0.1


def test_falls_back_to_base_lexicon_without_training_data(spark):
    labels_df = create_small_df(spark, [], "doc_id long, toxic int")
    assert (
        fit_toxicity_model(
            create_documents_df(spark, []), labels_df, MANUAL_MODEL.lexicon
        )
        == MANUAL_MODEL
    )
    assert score_texts(spark, MANUAL_MODEL, []) == []
    assert score_texts(spark, ToxicityModel(Lexicon({})), ["you idiot"])[0] < 0.1


def test_predicts_holdout_labels_on_sample_data(spark):
    data_dir = get_sample_data_dir("sf0.01")
    labels_df = queries.read_corpus_table(spark, data_dir, "labels")
    scored = to_sorted_pandas(
        queries.toxicity_scores(spark, data_dir).join(labels_df, "doc_id"), "doc_id"
    )
    holdout = scored[scored["held_out"]]
    assert len(holdout) / len(scored) == approx(1 / 3, abs=0.06)
    assert (holdout["predicted"] == holdout["toxic"]).mean() >= 0.95
    assert pairwise_auc(holdout["toxic"], holdout["score"]) >= 0.93
