"""Document fingerprinting by locally consistent parsing.

A text's bytes are split into phrases, each phrase is hashed, and the hashes are parsed recursively
until one remains. Deterministic coin tossing makes each boundary depend on only a few neighbouring
symbols, so identical passages get the same interior phrases regardless of their position.

See Cole and Vishkin, "Deterministic Coin Tossing" (1986), and Mehlhorn, Sundar and Uhrig,
"Maintaining Dynamic Sequences under Equality Tests in Polylogarithmic Time" (1997).
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_size,
    array_union,
    sort_array,
    split,
    substring_index,
)

from weekahead.llm.batches import (
    GOLDEN_GAMMA,
    map_texts,
    mix64,
    null_to_empty,
    get_bytes_and_offsets,
    split_batches,
)

# Shorter phrases are commonly shared by unrelated texts in the same language.
MIN_PHRASE_BYTES = 10
SKETCH_SIZE = 128

# Enough rounds to reduce 64-bit hashes to six colours, limiting phrases to a dozen symbols.
_COIN_TOSS_ROUNDS = 4


class Phrases(NamedTuple):
    """The phrases at one parse level for a batch of texts.

    ``text`` is the text's index, ``start`` is a byte offset into it and ``name`` is the phrase hash.
    """

    text: np.ndarray
    start: np.ndarray
    length: np.ndarray
    name: np.ndarray
    is_root: np.ndarray


def fingerprint(
    text: Column | str,
    sketch_size: int = SKETCH_SIZE,
    min_phrase_bytes: int = MIN_PHRASE_BYTES,
) -> Column:
    """Return ``<root>:<signatures>`` in hex: the full text's hash, then a sketch of its phrases.

    The bottom-k sketch holds the smallest phrase signatures across all levels, so every part of the
    text is equally likely to be sampled. Identical texts have identical fingerprints. A null text
    is treated as empty, which has root 0 and no signatures. Memory use is a few dozen times the
    size of the longest text.
    """
    parser = PhraseParser()

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        roots = np.zeros(len(texts), np.uint64)
        keys = [np.zeros(0, np.uint64)]
        for level in parser.levels(texts):
            roots[level.text[level.is_root]] = level.name[level.is_root]
            eligible = np.flatnonzero(
                level.is_root | (level.length >= min_phrase_bytes)
            )
            keys.append(
                (level.text[eligible].astype(np.uint64) << 32)
                | (level.name[eligible] >> 32)
            )
        keys = np.sort(np.concatenate(keys))
        keys = np.delete(keys, np.flatnonzero(keys[1:] == keys[:-1]))
        offsets = np.searchsorted(
            keys, np.arange(len(texts) + 1, dtype=np.uint64) << 32
        ).tolist()
        signatures = keys.astype(">u4")
        sketches = (
            signatures[start:stop][:sketch_size]
            for start, stop in zip(offsets, offsets[1:])
        )
        pairs = zip(
            roots.tolist(), (sketch.tobytes().hex(".", 4) for sketch in sketches)
        )
        return pa.array(
            [f"{root:016x}:{sketch}" for root, sketch in pairs], pa.string()
        )

    return map_texts(text, compute_fingerprints, "string")


def fingerprint_similarity(
    first: Column | str, second: Column | str, sketch_size: int = SKETCH_SIZE
) -> Column:
    """Return the Jaccard similarity of two texts' phrase sets from their fingerprints, from 0 to 1.

    It is exact for short texts and an unbiased estimate for long ones. Two empty texts give 1, and
    a null fingerprint gives null.
    """
    first_sketch, second_sketch = (
        split(substring_index(col, ":", -1), r"\.") for col in (first, second)
    )
    union_sketch = F.slice(
        sort_array(array_union(first_sketch, second_sketch)), 1, sketch_size
    )
    intersection = array_intersect(
        union_sketch, array_intersect(first_sketch, second_sketch)
    )
    return array_size(intersection) / array_size(union_sketch)


def phrase_signatures(docs: DataFrame, min_phrase_bytes: int = 64) -> DataFrame:
    """Return ``doc_id``, ``level``, ``start``, ``length`` and ``signature`` for each phrase.

    Spans are measured in UTF-8 bytes. Group by signature to find passages shared across documents.
    Null and short texts produce no rows, duplicate rows are parsed independently, and other columns
    are not read.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parser = PhraseParser()
        for batch in split_batches(batches, "text"):
            for level_number, level in enumerate(parser.levels(batch["text"]), 1):
                eligible = np.flatnonzero(level.length >= min_phrase_bytes)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"].take(level.text[eligible]),
                        "level": np.full(len(eligible), level_number, np.int32),
                        "start": level.start[eligible],
                        "length": level.length[eligible],
                        "signature": level.name[eligible].view(np.int64),
                    }
                )

    texts = docs.select(
        F.col("doc_id").cast("long"), null_to_empty("text").alias("text")
    )
    schema = "doc_id long, level int, start long, length long, signature long"
    return texts.mapInArrow(parse, schema)


class PhraseParser:
    """Vectorised parser that processes all texts in a slice together, level by level."""

    def __init__(self):
        self._powers = self._inverse_powers = np.zeros(0, np.uint64)

    def levels(self, texts: pa.Array) -> Iterator[Phrases]:
        """Yield each level's phrases, bottom-up. A text drops out once it is a single phrase."""
        symbols, offsets = get_bytes_and_offsets(texts)
        sizes = np.diff(offsets)
        text_idx = np.repeat(np.arange(len(texts), dtype=np.int32), sizes)
        position = np.arange(len(symbols))
        while len(symbols):
            is_text_start = np.concatenate([[True], text_idx[1:] != text_idx[:-1]])
            starts = _find_phrase_starts(symbols, is_text_start)
            symbols = self._names(symbols, starts)
            text_idx = text_idx[starts]
            position = position[starts]
            length = (
                np.minimum(np.append(position[1:], offsets[-1]), offsets[1:][text_idx])
                - position
            )
            is_root = length == sizes[text_idx]
            yield Phrases(
                text_idx, position - offsets[text_idx], length, symbols, is_root
            )
            if is_root.any():
                symbols = symbols[~is_root]
                text_idx = text_idx[~is_root]
                position = position[~is_root]

    def _names(self, symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Compute a position-independent polynomial hash of each phrase's symbols."""
        if len(self._powers) < len(symbols):
            self._powers, self._inverse_powers = (
                np.cumprod(np.full(len(symbols) * 5 // 4, base, np.uint64))
                for base in (GOLDEN_GAMMA, pow(int(GOLDEN_GAMMA), -1, 1 << 64))
            )
        prefix_sums = np.zeros(len(symbols) + 1, np.uint64)
        np.multiply(symbols, self._powers[: len(symbols)], out=prefix_sums[1:])
        np.cumsum(prefix_sums, out=prefix_sums)
        offsets = np.append(starts, len(symbols))
        hashes = np.diff(prefix_sums[offsets]) * self._inverse_powers[starts]
        return mix64(hashes * GOLDEN_GAMMA + np.diff(offsets).view(np.uint64))


def _find_phrase_starts(symbols: np.ndarray, is_text_start: np.ndarray) -> np.ndarray:
    """Return the indices where phrases start: at each text start and each local colour minimum.

    A run of identical symbols is treated as one symbol, because coin tossing requires adjacent
    symbols to differ.
    """
    is_run_start = is_text_start.copy()
    is_run_start[1:] |= symbols[1:] != symbols[:-1]
    run_starts = np.flatnonzero(is_run_start)
    colours = symbols[run_starts]
    is_text_start = is_text_start[run_starts]
    text_starts = np.flatnonzero(is_text_start)
    for _ in range(_COIN_TOSS_ROUNDS):
        colours = _coin_toss_round(colours, text_starts)
    is_local_min = (colours[1:-1] < colours[:-2]) & (colours[1:-1] < colours[2:])
    is_phrase_start = is_text_start.copy()
    is_phrase_start[1:-1] |= is_local_min & ~(is_text_start[:-2] | is_text_start[2:])
    return run_starts[np.flatnonzero(is_phrase_start)]


def _coin_toss_round(colours: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Recolour by the index and value of the lowest bit that differs from the left neighbour's."""
    differences = np.empty_like(colours)
    np.bitwise_xor(colours[1:], colours[:-1], out=differences[1:])
    differences[text_starts] = 1
    lowest_bit = differences & -differences
    bit_index = np.bitwise_count(lowest_bit - 1)
    return bit_index + bit_index + ((colours & lowest_bit) != 0).view(np.uint8)
