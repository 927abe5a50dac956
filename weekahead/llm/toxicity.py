"""Toxicity scoring based on fuzzy lexicon matching and context weighting.

Each word is looked up in the lexicon's trie with a Levenshtein automaton. The words around a hit
distinguish abuse from a mention: the weight increases when someone is addressed, and decreases in
quoted or reported speech. A small logistic regression model converts a text's hits into a score.
"""

from collections.abc import Iterator, Mapping
from dataclasses import astuple, dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, explode, xxhash64

from weekahead.llm.batches import (
    to_binary_array,
    counts_to_offsets,
    to_list_array,
    map_texts,
    cache_per_worker,
    null_to_empty,
    get_bytes_and_offsets,
    split_batches,
)
from weekahead.llm.fuzzy_trie import MAX_EDITS, FuzzyTrie
from weekahead.llm.lexicon import MASKING_CHARS, WORD_SEPARATOR, Lexicon, learn_lexicon
from weekahead.llm.linear import fit_logistic, sigmoid
from weekahead.llm.text_duplicates import ShingleSearch, compute_lsh_bands
from weekahead.llm.words import WordCache
from weekahead.sources.storage import materialize

MAX_EXAMPLES = 20_000

# Untrained coefficients for maximum page weight, maximum passage weight, density and the intercept.
# One insult addressed to someone, or two unaddressed ones close together, make a short text toxic.
DEFAULT_WEIGHTS = (1.5, 3.0, 4.0, -4.5)

_RIDGE = 0.3
_SLICE_BYTES = 4 << 20

# Cap the density feature: more than one hit in ten words does not indicate higher toxicity.
_MAX_DENSITY = 0.1

# Texts that share one of these LSH bands are usually near duplicates. Without deduplication, the
# lexicon would learn every rare word they have in common.
_DEDUP_SEARCH = ShingleSearch(n_bands=12, band_size=3)

_OPENING_QUOTE_PATTERN = r"""^[^\pL\pN]*["'“„«‘]"""
_CLOSING_QUOTE_PATTERN = r"""["'”“»’][^\pL\pN]*$"""
_OPENS, _CLOSES, _REPORTS, _ADDRESSES = 1, 2, 4, 8


@dataclass(frozen=True)
class ContextRules:
    """Rules for adjusting a hit's weight based on the ``window`` words on either side of it.

    A hit is quoted if quotation marks open before it and close after it, both within the window.
    The ``addressed`` multiplier does not apply to quoted or reported speech, which is not the
    author's own. ``passage`` and ``page`` are the sizes, in words, of the sliding windows over
    which hit weights are summed.
    """

    window: int = 8
    passage: int = 100
    page: int = 500
    quoted: float = 0.25
    reported: float = 0.5
    addressed: float = 2.0
    reporting_words: tuple[str, ...] = (
        *("said", "says", "wrote", "called", "calling", "quote", "quoted", "reported"),
        *("word", "words", "term", "slur", "insult"),
    )
    addressing_words: tuple[str, ...] = (
        "you",
        "your",
        "youre",
        "yourself",
        "yourselves",
    )


@dataclass(frozen=True)
class ToxicityModel:
    """A toxicity classifier defined by a lexicon, context rules and feature weights."""

    lexicon: Lexicon
    context: ContextRules = ContextRules()
    weights: tuple[float, ...] = DEFAULT_WEIGHTS

    def score(self, text: Column | str) -> Column:
        """Score text from 0 to 1. Null and empty texts score the same as texts with no hits."""
        get_scanner = self._scanner()
        weights = np.array(self.weights)

        def score_batch(texts: pa.Array) -> pa.Array:
            return pa.array(sigmoid(get_scanner().evidence(texts) @ weights))

        return map_texts(text, score_batch, "double", _SLICE_BYTES)

    def evidence(self, text: Column | str) -> Column:
        """Return the feature vector that ``weights`` is applied to, as an array column."""
        get_scanner = self._scanner()

        def extract_features(texts: pa.Array) -> pa.Array:
            features = get_scanner().evidence(texts)
            return to_list_array(
                features.ravel(), features.shape[1] * np.arange(len(texts) + 1)
            )

        return map_texts(text, extract_features, "array<double>", _SLICE_BYTES)

    def hits(self, docs_df: DataFrame) -> DataFrame:
        """List all hits for review: ``doc_id``, ``word_no``, ``term``, ``edits`` and ``weight``."""
        get_scanner = self._scanner()
        terms = pa.array(self.lexicon.weights, pa.string())

        def find_hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in split_batches(batches, "text", _SLICE_BYTES):
                hits, _ = get_scanner().hits(batch["text"])
                key_columns = [
                    batch["doc_id"].take(hits.text),
                    hits.word_no,
                    terms.take(hits.term),
                ]
                columns = [*key_columns, hits.edits.astype(np.int32), hits.weight]
                yield pa.record_batch(
                    columns, ["doc_id", "word_no", "term", "edits", "weight"]
                )

        texts_df = docs_df.select(
            col("doc_id").cast("long"), null_to_empty("text").alias("text")
        )
        return texts_df.mapInArrow(
            find_hits,
            "doc_id long, word_no long, term string, edits int, weight double",
        )

    def _scanner(self):
        scanner_args = (
            dict(self.lexicon.weights),
            sorted(self.lexicon.innocent),
            astuple(self.context),
        )
        return cache_per_worker(SparkSession.active(), LexiconScanner, *scanner_args)


def fit_toxicity_model(
    docs_df: DataFrame,
    labels_df: DataFrame,
    base_lexicon: Lexicon = Lexicon({}),
    context: ContextRules = ContextRules(),
    max_examples: int = MAX_EXAMPLES,
) -> ToxicityModel:
    """Learn a lexicon that extends ``base_lexicon``, then fit the feature weights.

    ``labels_df`` provides a 0/1 ``toxic`` label for a subset of the ``doc_id`` values in
    ``docs_df``. At most ``max_examples`` are used, sampled by a hash of the id. Other label values
    and null ids are ignored, and a document with conflicting labels is treated as toxic. If rows
    share an id, the lexicographically greatest text is used. Other columns are not read. Unless
    both classes are present, the result is the base lexicon with the default weights.
    """
    sampled_labels_df = (
        labels_df.filter("doc_id IS NOT NULL AND toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("long").alias("toxic"))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    labelled_df = docs_df.select("doc_id", "text").join(
        broadcast(sampled_labels_df), "doc_id"
    )
    examples_df = materialize(
        labelled_df.groupBy("doc_id", "toxic").agg(
            F.max(null_to_empty("text")).alias("text")
        )
    )
    examples_df = _deduplicate_examples(examples_df)
    model = ToxicityModel(learn_lexicon(examples_df, base_lexicon), context)

    training_table = examples_df.select(
        "doc_id", "toxic", model.evidence("text").alias("evidence")
    ).toArrow()
    training_table = training_table.sort_by("doc_id")
    labels = training_table["toxic"].to_numpy()
    if not model.lexicon.weights or len(np.unique(labels)) < 2:
        return model
    features = (
        pc.list_flatten(training_table["evidence"]).to_numpy().reshape(len(labels), -1)
    )
    weights = fit_logistic(features, labels, 1 - labels, _RIDGE, DEFAULT_WEIGHTS)
    return ToxicityModel(model.lexicon, context, tuple(weights.tolist()))


def _deduplicate_examples(examples_df: DataFrame) -> DataFrame:
    """Keep examples that have the smallest ``doc_id`` for their label in all their LSH buckets."""
    bands_df = examples_df.select(
        "doc_id",
        "toxic",
        explode(compute_lsh_bands("text", _DEDUP_SEARCH)["bands"]).alias("band"),
    )
    min_ids_df = bands_df.groupBy("toxic", "band").agg(F.min("doc_id").alias("doc_id"))
    retained_ids_df = (
        min_ids_df.groupBy("doc_id")
        .count()
        .filter(col("count") == _DEDUP_SEARCH.n_bands)
    )
    return examples_df.join(
        broadcast(materialize(retained_ids_df)), "doc_id", "left_semi"
    )


class LexiconHits(NamedTuple):
    """Lexicon hits in a batch of texts, in text order. ``weight`` includes context multipliers."""

    text: np.ndarray
    word_no: np.ndarray
    term: np.ndarray
    edits: np.ndarray
    weight: np.ndarray


class LexiconScanner:
    """Finds and weights lexicon hits on executors, caching trie lookups per distinct word."""

    def __init__(
        self,
        weights: Mapping[str, tuple[float, ...]],
        innocent: list[str],
        context: tuple,
    ):
        self._trie = FuzzyTrie(list(weights))
        self._context = ContextRules(*context)
        self._weights = np.array(list(weights.values())).reshape(
            len(weights), MAX_EDITS + 1
        )
        self._innocent = pa.array(innocent, pa.string())
        self._memo = WordCache(self._describe)

    def evidence(self, texts: pa.Array) -> np.ndarray:
        """Return features per text: maximum page and passage weights, density and an intercept.

        Total hit weight is not a feature, since incidental hits accumulate in any long text.
        """
        hits, n_words = self.hits(texts)
        positions = (hits.text << 32) + hits.word_no
        cum_weights = np.concatenate([[0], np.cumsum(hits.weight)])

        def log_max_window_weight(window_size: int) -> np.ndarray:
            window_sums = (
                cum_weights[np.searchsorted(positions, positions + window_size)]
                - cum_weights[:-1]
            )
            max_sums = np.zeros(len(texts))
            np.maximum.at(max_sums, hits.text, window_sums.round(6))
            return np.log1p(max_sums)

        density = np.bincount(hits.text, hits.weight, len(texts)) / np.maximum(
            n_words, 1
        )
        page_weight = log_max_window_weight(self._context.page)
        passage_weight = log_max_window_weight(self._context.passage)
        return np.column_stack(
            [
                page_weight,
                passage_weight,
                np.sqrt(np.minimum(density, _MAX_DENSITY)),
                np.ones(len(texts)),
            ]
        )

    def hits(self, texts: pa.Array) -> tuple[LexiconHits, np.ndarray]:
        """Return the lexicon hits and the word count of each text."""
        annotations, word_indices, offsets = self._memo.split(
            pc.ascii_trim_whitespace(texts)
        )
        terms, edits, cues = (
            get_bytes_and_offsets(annotations)[0].view(np.int32).reshape(-1, 3).T
        )
        hit_positions = np.flatnonzero((terms >= 0)[word_indices])
        text_indices = np.searchsorted(offsets, hit_positions, "right") - 1

        window = self._context.window
        window_positions = hit_positions[:, None] + np.arange(-window, window + 1)
        in_bounds = (window_positions >= offsets[text_indices, None]) & (
            window_positions < offsets[text_indices + 1, None]
        )
        window_cues = (
            cues[word_indices[window_positions.clip(0, len(word_indices) - 1)]]
            * in_bounds
        )
        hit_terms = terms[word_indices[hit_positions]]
        hit_edits = edits[word_indices[hit_positions]]
        hit_weights = self._weights[hit_terms, hit_edits] * self._context_factors(
            window_cues
        )
        return LexiconHits(
            text_indices,
            hit_positions - offsets[text_indices],
            hit_terms,
            hit_edits,
            hit_weights,
        ), np.diff(offsets)

    def _context_factors(self, window_cues: np.ndarray) -> np.ndarray:
        """Return a weight multiplier for each row of cue flags. Each row is centred on its hit."""
        context = self._context
        centre = self._context.window
        positions = np.arange(1, window_cues.shape[1] + 1)
        last_opening = ((window_cues & _OPENS > 0) * positions)[:, : centre + 1].max(
            axis=1, initial=0
        )
        last_closing = ((window_cues & _CLOSES > 0) * positions)[:, :centre].max(
            axis=1, initial=0
        )
        is_quoted = (last_opening > last_closing) & (
            window_cues[:, centre:] & _CLOSES
        ).any(axis=1)
        is_reported = (window_cues[:, :centre] & _REPORTS).any(axis=1)
        is_addressed = (
            (window_cues & _ADDRESSES).any(axis=1) & ~is_quoted & ~is_reported
        )
        return (
            context.quoted**is_quoted
            * context.reported**is_reported
            * context.addressed**is_addressed
        )

    def _describe(self, tokens: pa.Array) -> pa.Array:
        """Annotate each whitespace-delimited token with three packed int32 values.

        These are the index of its highest-weight term (or -1), the edit distance and its cue flags.
        """
        word_lists = pc.split_pattern_regex(pc.utf8_lower(tokens), WORD_SEPARATOR)
        token_starts = counts_to_offsets(word_lists.value_lengths().to_numpy())[:-1]
        dict_encoded = pc.utf8_trim(
            word_lists.flatten(), MASKING_CHARS
        ).dictionary_encode()
        distinct_words = dict_encoded.dictionary
        word_indices = dict_encoded.indices.to_numpy()

        def is_in(values) -> np.ndarray:
            return np.asarray(pc.is_in(distinct_words, pa.array(values, pa.string())))

        matched_words, terms, edits = self._trie.matches(distinct_words)
        match_weights = (
            self._weights[terms, edits] * ~is_in(self._innocent)[matched_words]
        )
        order = np.lexsort((-terms, match_weights))[
            np.count_nonzero(match_weights == 0) :
        ]
        ranks = np.zeros(len(distinct_words), np.int64)
        np.maximum.at(ranks, matched_words[order], np.arange(1, len(order) + 1))
        best_ranks = np.maximum.reduceat(ranks[word_indices], token_starts)

        cues = _REPORTS * is_in(self._context.reporting_words)
        cues += _ADDRESSES * is_in(self._context.addressing_words)
        cues = np.bitwise_or.reduceat(cues[word_indices], token_starts)
        for cue, pattern in (
            (_OPENS, _OPENING_QUOTE_PATTERN),
            (_CLOSES, _CLOSING_QUOTE_PATTERN),
        ):
            cues += cue * np.asarray(pc.match_substring_regex(tokens, pattern))
        terms = np.append(-1, terms[order])[best_ranks]
        edits = np.append(0, edits[order])[best_ranks]
        rows = np.column_stack([terms, edits, cues]).astype(np.int32)
        return to_binary_array(rows, 3 * rows.itemsize * np.arange(len(rows) + 1))
