"""A text quality classifier trained with positive-unlabelled (PU) learning.

Trusted documents are the positives and web text is the unlabelled data. Each text is reduced to a
profile: the bin indices of a few document-level features. The number of profiles is fixed, so the
per-profile counts of all documents and of trusted documents are sufficient statistics for the risk.
Training on the entire corpus therefore takes a single Spark pass.

The class prior (the fraction of high-quality text) is estimated as in Garg, Wu, Smola, Balakrishnan
and Lipton, "Mixture Proportion Estimation and PU Learning" (2021). The risk estimator is from
Kiryo, Niu, du Plessis and Sugiyama, "Positive-Unlabeled Learning with Non-Negative Risk Estimator"
(2017).
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, count, lit, pmod, xxhash64

from weekahead.llm.batches import map_texts, null_to_empty, get_bytes_and_offsets
from weekahead.llm.linear import fit_logistic, sigmoid
from weekahead.llm.words import SHINGLE_BITS, compute_shingle_keys, hash_words

# Bin edges for each feature. A value equal to an edge falls into the higher bin.
FEATURE_THRESHOLDS = {
    "symbols_per_word": (0.03, 0.1, 0.2, 0.35, 0.7, 1.5),
    "capital_share": (0.1, 0.2, 0.35, 0.6),
    "digit_share": (0.03, 0.15, 0.4),
    "stops_per_word": (0.01, 0.05, 0.5),
    "stuttered_word_share": (0.05, 0.15, 0.3, 0.6),
    "repeated_phrase_share": (0.1, 0.3, 0.6),
    "bytes_per_word": (3.5, 5, 8, 12),
    "n_words": (10, 50, 1000),
}
_PROFILE_SHAPE = tuple(
    len(thresholds) + 1 for thresholds in FEATURE_THRESHOLDS.values()
)
_BLANK_PROFILE = -1

# Punctuation expected in prose. All other ASCII punctuation counts as a symbol.
_SENTENCE_PUNCTUATION = b".,;:?"
_NEUTRAL_PUNCTUATION = b"'\"()-"

_N_STEPS = 600
_LEARNING_RATE = 0.05

# L2 penalty: a bin needs about ten documents unlike the trusted set before it affects predictions.
_RIDGE_DOCUMENTS = 0.5
_MIN_RIDGE = 2e-5

# Failure probability of the confidence bound on the class prior.
_PRIOR_RISK = 0.1


@dataclass(frozen=True)
class QualityModel:
    """Model weights (one per feature threshold, then the intercept) and the class prior."""

    weights: tuple[float, ...]
    prior: float

    def score(self, text: Column | str) -> Column:
        """Score text from 0 to 1 by similarity to trusted text. Null and blank texts score 0."""
        weights = np.array(self.weights)

        def score_batch(texts: pa.Array) -> pa.Array:
            profiles = compute_text_profiles(texts)
            return pa.array(
                sigmoid(_build_design_matrix(profiles.clip(0)) @ weights)
                * (profiles != _BLANK_PROFILE)
            )

        return map_texts(text, score_batch, "double")


def fit_quality_model(
    docs_df: DataFrame, trusted_df: DataFrame, prior: float | None = None
) -> QualityModel:
    """Fit a model on the ``text`` column of ``docs_df``, using ``trusted_df`` as the positives.

    The inputs are joined on ``doc_id``, and other columns are not read. ``prior`` is the fraction
    of high-quality text, if known. Exact duplicates count once so that they cannot bias the model.
    Blank texts are excluded, and rows with a null id are treated as unlabelled. Without trusted
    documents there is no basis for rejecting a text, so all non-blank texts score about 1.
    """
    labels_df = trusted_df.select("doc_id", lit(1.0).alias("is_trusted")).distinct()
    profile = map_texts(
        "text", lambda texts: pa.array(compute_text_profiles(texts)), "long"
    )
    content_hash = xxhash64(null_to_empty("text"))
    profiles_df = docs_df.select(
        "doc_id", content_hash.alias("content"), profile.alias("profile")
    )
    counts = (
        profiles_df.join(labels_df, "doc_id", "left")
        .groupBy("content", "profile")
        .agg(avg(coalesce("is_trusted", lit(0.0))).alias("trusted"))
        .groupBy("profile", pmod("content", lit(2)).alias("half"))
        .agg(F.round(F.sum("trusted"), 6).alias("trusted"), count("*").alias("total"))
        .toArrow()
        .sort_by([("profile", "ascending"), ("half", "ascending")])
    )
    columns = [column.to_numpy() for column in counts.columns]
    return fit_to_counts(
        *(column[columns[0] != _BLANK_PROFILE] for column in columns), prior
    )


def fit_to_counts(
    profiles: np.ndarray,
    folds: np.ndarray,
    trusted_counts: np.ndarray,
    total_counts: np.ndarray,
    prior: float | None = None,
) -> QualityModel:
    """Fit a model from trusted and total text counts, grouped by profile and fold (0 or 1)."""
    features = _build_design_matrix(profiles)
    if not trusted_counts.sum():
        return QualityModel((0.0,) * (features.shape[1] - 1) + (10.0,), 1.0)
    if prior is None:
        prior = _estimate_prior(features, folds, trusted_counts, total_counts)
    return QualityModel(
        tuple(_minimise_risk(features, trusted_counts, total_counts, prior).tolist()),
        prior,
    )


def compute_text_profiles(texts: pa.Array) -> np.ndarray:
    """Return the profile index of each text, or -1 if it has no words."""
    statistics = _compute_text_statistics(texts)
    bin_indices = [
        np.searchsorted(thresholds, statistics[name], "right")
        for name, thresholds in FEATURE_THRESHOLDS.items()
    ]
    return np.where(
        statistics["n_words"] > 0,
        np.ravel_multi_index(bin_indices, _PROFILE_SHAPE),
        _BLANK_PROFILE,
    )


def _compute_text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    data, offsets = get_bytes_and_offsets(texts)
    n_bytes, n_texts = np.diff(offsets), len(texts)
    histogram_indices = np.repeat(np.arange(n_texts) << 8, n_bytes)
    histogram_indices += data
    histograms = np.bincount(histogram_indices, minlength=n_texts << 8).reshape(
        n_texts, 256
    )

    def count_bytes(byte_values) -> np.ndarray:
        return histograms[:, list(byte_values)].sum(axis=1)

    n_upper = count_bytes(range(65, 91))
    n_lower = count_bytes(range(97, 123))
    n_digits = count_bytes(range(48, 58))
    n_symbols = (
        count_bytes(range(33, 127))
        - n_upper
        - n_lower
        - n_digits
        - count_bytes(_SENTENCE_PUNCTUATION + _NEUTRAL_PUNCTUATION)
    )
    n_letters = n_upper + n_lower + count_bytes(range(0xC2, 0x100))

    word_hashes, n_words = hash_words(texts)
    text_indices = np.repeat(np.arange(n_texts), n_words)
    repeated_word_text_indices = text_indices[1:][
        (word_hashes[1:] == word_hashes[:-1]) & (text_indices[1:] == text_indices[:-1])
    ]
    trigrams = compute_shingle_keys(word_hashes, n_words, 3)
    repeated_trigram_text_indices = (
        trigrams[1:][trigrams[1:] == trigrams[:-1]] >> SHINGLE_BITS
    ).astype(np.int64)
    per_word = 1 / np.maximum(n_words, 1)
    return {
        "symbols_per_word": n_symbols * per_word,
        "capital_share": n_upper / np.maximum(n_letters, 1),
        "digit_share": n_digits / np.maximum(n_letters + n_digits, 1),
        "stops_per_word": count_bytes(_SENTENCE_PUNCTUATION) * per_word,
        "stuttered_word_share": np.bincount(
            repeated_word_text_indices, minlength=n_texts
        )
        * per_word,
        "repeated_phrase_share": np.bincount(
            repeated_trigram_text_indices, minlength=n_texts
        )
        * per_word,
        "bytes_per_word": n_bytes * per_word,
        "n_words": n_words,
    }


def _build_design_matrix(profiles: np.ndarray) -> np.ndarray:
    """Encode profiles as one indicator column per feature threshold, plus an intercept column."""
    bin_indices = np.unravel_index(profiles, _PROFILE_SHAPE)
    indicators = [
        bin_index[:, None] > np.arange(n_bins - 1)
        for bin_index, n_bins in zip(bin_indices, _PROFILE_SHAPE)
    ]
    return np.column_stack([*indicators, np.ones(len(profiles))])


def _estimate_prior(
    features: np.ndarray,
    folds: np.ndarray,
    trusted_counts: np.ndarray,
    total_counts: np.ndarray,
) -> float:
    """Estimate the class prior by best bin estimation with two-fold cross-fitting.

    For profiles that contain only positives, their fraction of the corpus divided by their fraction
    of the trusted set equals the prior. One fold trains a model that ranks profiles by similarity
    to trusted text. The held-out fold selects the cutoff that minimises an upper confidence bound
    on that ratio. The folds are then swapped and the estimates averaged.
    """
    estimates = []
    for held_out in (folds == 0, folds == 1):
        if not (trusted_counts[held_out].sum() and trusted_counts[~held_out].sum()):
            continue
        ranking_weights = fit_logistic(
            features[~held_out],
            trusted_counts[~held_out],
            (total_counts - trusted_counts)[~held_out],
            1.0,
        )
        order = np.argsort(-features[held_out] @ ranking_weights, kind="stable")
        cum_trusted, cum_total = np.cumsum(trusted_counts[held_out][order]), np.cumsum(
            total_counts[held_out][order]
        )
        margin = sum(
            math.sqrt(math.log(4 / _PRIOR_RISK) / (2 * n[-1]))
            for n in (cum_trusted, cum_total)
        )
        trusted_fraction = np.maximum(cum_trusted / cum_trusted[-1], 1e-12)
        total_fraction = cum_total / cum_total[-1]
        estimates.append(
            (total_fraction / trusted_fraction)[
                np.argmin((total_fraction + margin) / trusted_fraction)
            ]
        )
    return float(np.mean(estimates)) if estimates else 1.0


def _minimise_risk(
    features: np.ndarray,
    trusted_counts: np.ndarray,
    total_counts: np.ndarray,
    prior: float,
) -> np.ndarray:
    """Minimise ``prior * R_positive + max(0, R_negative)`` under the sigmoid loss, using Adam.

    The negative-class risk is the corpus risk minus the contribution of the positives. This
    estimate is unbiased and drops below zero only through overfitting. While it is below zero, the
    update performs gradient ascent on it instead.
    """
    positive_mass = prior * trusted_counts / trusted_counts.sum()
    corpus_mass = total_counts / total_counts.sum()
    ridge = np.full(
        features.shape[1], max(_RIDGE_DOCUMENTS / total_counts.sum(), _MIN_RIDGE)
    )
    ridge[-1] = _MIN_RIDGE
    weights, first_moment, second_moment = np.zeros((3, features.shape[1]))
    for step in range(1, _N_STEPS + 1):
        scores = sigmoid(features @ weights)
        negative_risk = (corpus_mass - positive_mass) @ scores
        score_gradient = (
            corpus_mass - 2 * positive_mass
            if negative_risk >= 0
            else positive_mass - corpus_mass
        )
        gradient = (
            features.T @ (score_gradient * scores * (1 - scores)) + ridge * weights
        )
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.01 * (gradient**2 - second_moment)
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-12)
        )
        weights = weights - _LEARNING_RATE * (1 - step / _N_STEPS) * direction
    return weights
