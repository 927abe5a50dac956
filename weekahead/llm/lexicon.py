"""A weighted lexicon of abusive terms, and functions to learn one from labelled texts."""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    btrim,
    col,
    count,
    count_if,
    desc,
    explode,
    length,
    lit,
    lower,
    split,
    try_divide,
)

from weekahead.llm.fuzzy_trie import MAX_EDITS, MAX_TERM_CHARS, FuzzyTrie
from weekahead.sources.storage import materialize

# Characters used to mask letters within a word (e.g. "st*pid"), and the word separator pattern.
MASKING_CHARS = "*@$"
WORD_SEPARATOR = rf"[^\pL\pN\pM{MASKING_CHARS}]+"

MAX_TERMS = 5000

# Precision is the fraction of texts containing a word that are toxic. Terms must reach the
# minimum; benign words with a similar spelling must be below the maximum to be allowlisted.
_MIN_TERM_PRECISION = 0.6
_MAX_ALLOWLIST_PRECISION = 0.4
_MIN_ALLOWLIST_TEXTS = 3

# A term must occur in at least two toxic texts, and in at least this fraction of them.
_MIN_SUPPORT = 0.002

# Prior for spelling variants: each edit multiplies a term's precision by this factor.
_DECAY_PER_EDIT = 0.85
_PRIOR_PSEUDOCOUNT = 2


@dataclass(frozen=True)
class Lexicon:
    """Lowercase terms with weights at 0, 1 and 2 edits, and an allowlist that never matches."""

    weights: Mapping[str, tuple[float, ...]]
    innocent: frozenset[str] = frozenset()

    @classmethod
    def of(cls, terms: Iterable[str], innocent: Iterable[str] = ()) -> Self:
        """Build a lexicon from a list of terms, giving each full weight for an exact match."""
        weights = tuple(_DECAY_PER_EDIT**edits for edits in range(MAX_EDITS + 1))
        return cls(
            {term.lower(): weights for term in terms},
            frozenset(map(str.lower, innocent)),
        )

    def __or__(self, other: Self) -> Self:
        allowlist = (self.innocent - other.weights.keys()) | other.innocent
        return type(self)({**self.weights, **other.weights}, allowlist)


# Common English insults and an allowlist of benign words with similar spellings. Serves as a
# seed lexicon when there are too few labels to learn from.
COMMON_INSULTS = Lexicon.of(
    """asshole bastard bitch cretin dickhead douchebag dumbass halfwit idiot imbecile jackass loser
    moron motherfucker scum scumbag shithead stupid""".split(),
    innocent="""batch birch boron botch bustard butch closer cretan ditch hitch idiom immobile itch
    laser loner looser lose loses lover lower maroon mormon morn pitch poser scam scrum scud slum
    sum swum witch""".split(),
)


def learn_lexicon(
    examples: DataFrame, seed_lexicon: Lexicon = Lexicon({}), max_terms: int = MAX_TERMS
) -> Lexicon:
    """Learn terms that indicate toxicity from rows with ``text`` and a 0/1 ``toxic`` label.

    Each word is tested together with its spelling variants, so a set of rare variants is detected
    even if none is significant alone. The weight at each edit distance is estimated from the words
    at that distance. ``max_terms`` caps the model size, preferring frequent terms.

    All ``seed_lexicon`` terms are retained with their exact-match weights. The examples are used
    only to reweight their spelling variants and to allowlist the benign ones.
    """
    tokens = array_distinct(split(lower("text"), WORD_SEPARATOR))
    words = examples.select("toxic", explode(tokens).alias("piece")).select(
        "toxic", btrim("piece", lit(MASKING_CHARS)).alias("word")
    )
    vocabulary = materialize(
        words.filter(length("word").between(1, MAX_TERM_CHARS))
        .groupBy("word")
        .agg(F.sum("toxic").alias("n_toxic"), count("*").alias("n_texts"))
    )
    base_rate, n_tested = vocabulary.agg(
        try_divide(F.sum("n_toxic"), F.sum("n_texts")), count_if(col("n_texts") > 1)
    ).first()
    if not n_tested or not 0 < base_rate < 1:
        return seed_lexicon

    min_support = max(2, _MIN_SUPPORT * examples.filter("toxic = 1").count())
    precision = col("n_toxic") / col("n_texts")
    candidates = vocabulary.filter(
        (col("n_toxic") >= min_support) & (precision >= _MIN_TERM_PRECISION)
    )
    top_candidates = candidates.orderBy(desc("n_toxic"), "word").take(max_terms)
    new_terms = sorted(
        {row.word for row in top_candidates} - seed_lexicon.weights.keys()
    )
    terms = [*seed_lexicon.weights, *new_terms]
    is_benign = (col("n_texts") - col("n_toxic") >= _MIN_ALLOWLIST_TEXTS) & (
        precision < _MAX_ALLOWLIST_PRECISION
    )
    variants = materialize(_match_spelling_variants(vocabulary, terms))
    counts_by_distance = (
        variants.filter(~is_benign).groupBy("term", "edits").sum("n_toxic", "n_texts")
    )
    counts = defaultdict(lambda: np.zeros((2, MAX_EDITS + 1)))
    for term_idx, edits, n_toxic, n_texts in counts_by_distance.collect():
        counts[terms[term_idx]][:, edits] = n_toxic, n_texts
    candidate_weights = {
        term: compute_term_weights(*counts[term], base_rate, n_tested)
        for term in new_terms
    }
    learned_weights = {
        term: weights for term, weights in candidate_weights.items() if any(weights)
    }
    seed_weights = {
        term: (prior[0], *_smoothed_weights(*counts[term], np.array(prior))[1:])
        for term, prior in seed_lexicon.weights.items()
    }
    accepted_indices = [
        i
        for i, term in enumerate(terms)
        if term in learned_weights or term in seed_weights
    ]
    benign_variants = variants.filter(
        is_benign & col("term").isin(accepted_indices)
    ).select("word")
    allowlist = frozenset(row.word for row in benign_variants.distinct().collect())
    return Lexicon(learned_weights, allowlist) | Lexicon(
        seed_weights, seed_lexicon.innocent
    )


def compute_term_weights(
    n_toxic: np.ndarray, n_texts: np.ndarray, base_rate: float, n_tested: int
) -> tuple[float, ...]:
    """Compute a term's weight at each edit distance from the counts at exactly that distance.

    All weights are 0 unless the cumulative toxic count up to some distance is significant under
    the Chernoff bound, with a Bonferroni correction for ``n_tested`` words.
    """
    cumulative_texts = np.cumsum(n_texts)
    precision = np.clip(
        np.cumsum(n_toxic) / np.maximum(cumulative_texts, 1), base_rate, 1 - 1e-9
    )
    log_likelihood_ratio = cumulative_texts * (
        precision * np.log(precision / base_rate)
        + (1 - precision) * np.log((1 - precision) / (1 - base_rate))
    )
    log_likelihood_ratio[precision < _MIN_TERM_PRECISION] = 0
    if log_likelihood_ratio.max() <= math.log(n_tested):
        return (0.0,) * len(cumulative_texts)
    prior = precision[log_likelihood_ratio.argmax()] * _DECAY_PER_EDIT ** np.arange(
        len(cumulative_texts)
    )
    return _smoothed_weights(n_toxic, n_texts, prior)


def _smoothed_weights(
    n_toxic: np.ndarray, n_texts: np.ndarray, prior: np.ndarray
) -> tuple[float, ...]:
    """Return the precision at each edit distance, smoothed towards ``prior`` for small counts."""
    precision = (n_toxic + _PRIOR_PSEUDOCOUNT * prior) / (n_texts + _PRIOR_PSEUDOCOUNT)
    return tuple(
        np.where(precision < _MAX_ALLOWLIST_PRECISION, 0, precision).round(6).tolist()
    )


def _match_spelling_variants(vocabulary: DataFrame, terms: list[str]) -> DataFrame:
    """Fuzzy-join the vocabulary to ``terms``, adding the ``term`` index and ``edits`` per match."""

    def match_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = FuzzyTrie(terms)
        for batch in batches:
            word_idx, term_idx, edits = map(pa.array, trie.matches(batch["word"]))
            yield batch.take(word_idx).append_column("term", term_idx).append_column(
                "edits", edits
            )

    return vocabulary.mapInArrow(
        match_batches, "word string, n_toxic long, n_texts long, term long, edits long"
    )
