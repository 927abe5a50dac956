"""Tests for training the quality model without negative labels. Junk texts are synthetic."""

import numpy as np
import pyarrow as pa
import pytest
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
from weekahead.llm.quality import (
    fit_quality_model,
    fit_to_counts,
    compute_text_profiles,
)
from weekahead.sources.tables import create_small_df


def generate_junk_text(seed):
    words = generate_words(seed, 60)
    variants = [
        " | ".join(words),
        "!! ".join(words).upper(),
        " ".join(sorted(words[:6] * 10)),
    ]
    return variants[seed % 3]


@pytest.mark.parametrize("prior", [0.3, 0.6, 0.9])
def test_estimates_class_prior_from_positive_labels_only(prior):
    rng = np.random.default_rng(0)
    is_good = np.arange(3000) < 3000 * prior
    texts = [
        generate_text(n, 20 + n % 100) if good else generate_junk_text(n)
        for n, good in enumerate(is_good)
    ]
    trusted = 1.0 * is_good * (rng.random(3000) < 0.3)
    folds = rng.integers(2, size=3000)
    model = fit_to_counts(
        compute_text_profiles(pa.array(texts)), folds, trusted, np.ones(3000)
    )
    assert model.prior == approx(prior, abs=0.04)


def test_scores_full_text_after_training_with_nulls_and_duplicates(spark, as_if_large):
    rows = [
        (n, generate_text(n, 40 + 5 * n) if n % 4 else generate_junk_text(n))
        for n in range(400)
    ]
    rows += [(n, generate_text(1000)) for n in range(1000, 2000)] + [
        (1, None),
        (None, ""),
        rows[5],
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, rows), "profile content is_trusted"
    )
    trusted_ids = [(n,) for n in range(400) if n % 4 and n % 3 == 0] * 2 + [
        (None,),
        (9999,),
    ]
    model = fit_quality_model(
        docs_df, create_small_df(spark, trusted_ids, "doc_id long")
    )
    assert model.prior == approx(0.75, abs=0.05)

    trailing_junk_text = generate_text(7, 3000) + " ".join(
        generate_junk_text(3 * n) for n in range(200)
    )
    assert (
        max(
            score_texts(
                spark,
                model,
                [
                    generate_junk_text(501),
                    generate_junk_text(502),
                    generate_junk_text(503),
                    trailing_junk_text,
                ],
            )
        )
        < 0.3
    )
    assert (
        min(
            score_texts(
                spark,
                model,
                [generate_text(504), generate_text(1000), generate_text(505, 100_000)],
            )
        )
        > 0.7
    )
    assert score_texts(spark, model, [None, "", " \n"]) == [0, 0, 0]


def test_rejects_only_blank_text_without_trusted_documents(spark):
    model = fit_quality_model(
        create_documents_df(spark, []), create_documents_df(spark, [])
    )
    assert score_texts(spark, model, [generate_junk_text(0), ""]) == approx(
        [1, 0], abs=1e-3
    )
    assert score_texts(spark, model, []) == []


def test_predicts_holdout_labels_on_sample_data(spark):
    data_dir = get_sample_data_dir("sf0.01")
    labels_df = queries.read_corpus_table(spark, data_dir, "labels")
    scored = to_sorted_pandas(
        queries.quality_scores(spark, data_dir).join(labels_df, "doc_id"), "doc_id"
    )
    holdout = scored[scored["held_out"]]
    assert len(holdout) / len(scored) == approx(1 / 4, abs=0.05)
    assert (holdout["predicted"] == holdout["quality"]).mean() >= 0.97
    assert pairwise_auc(holdout["quality"], holdout["score"]) >= 0.99
