"""Vectorized tokenization, word shingling and hashing for batches of texts."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from weekahead.llm.batches import (
    GOLDEN_GAMMA,
    to_binary_array,
    counts_to_offsets,
    expand_group_indices,
    mix64,
    get_bytes_and_offsets,
)

# A shingle key packs the shingle hash into the low bits and the text index into the high bits.
SHINGLE_BITS = 48
SHINGLE_MASK = np.uint64((1 << SHINGLE_BITS) - 1)

CACHE_BYTES = 64 << 20
_BYTES_PER_SLOT = 16


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span, reading eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))

    def read_blocks(offsets: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        return uint64_view[offsets] << (8 * np.maximum(8 - remaining_bytes, 0)).astype(
            np.uint64
        )

    hashes = mix64(read_blocks(starts, lengths)) + GOLDEN_GAMMA * lengths.astype(
        np.uint64
    )
    long_spans = np.flatnonzero(lengths > 8)
    if len(long_spans):
        tail_block_counts = (lengths[long_spans] - 1) // 8
        group_idx, block_idx = expand_group_indices(tail_block_counts)
        span_idx = long_spans[group_idx]
        block_offsets = 8 * (block_idx + 1)
        tail_blocks = read_blocks(
            starts[span_idx] + block_offsets, lengths[span_idx] - block_offsets
        )
        tail_blocks = mix64(
            tail_blocks + GOLDEN_GAMMA * block_offsets.astype(np.uint64)
        )
        hashes[long_spans] += np.add.reduceat(
            tail_blocks, counts_to_offsets(tail_block_counts)[:-1]
        )
    return mix64(hashes)


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all words in order, and the word count of each text.

    Words are lowercased and delimited by whitespace or control characters.
    """
    texts = pc.utf8_lower(texts)
    data, offsets = get_bytes_and_offsets(texts)
    # Every non-ASCII whitespace character starts with one of these UTF-8 lead bytes.
    if ((data == 0xC2) | ((data >= 0xE1) & (data <= 0xE3))).any():
        data, offsets = get_bytes_and_offsets(
            pc.replace_substring_regex(texts, r"[\pZ\x{85}]", " ")
        )
    in_word = data > 0x20
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = ~(in_word[1:] & in_word[:-1])
    is_boundary[offsets] = True
    starts = np.flatnonzero(in_word & is_boundary[:-1])
    ends = np.flatnonzero(in_word & is_boundary[1:])
    return hash_spans(data, starts, ends + 1 - starts), np.diff(
        np.searchsorted(starts, offsets)
    )


def compute_shingle_keys(
    word_hashes: np.ndarray, word_counts: np.ndarray, shingle_size: int
) -> np.ndarray:
    """Return sorted keys, one per shingle, each packing the text index and the shingle hash.

    A text with fewer than ``shingle_size`` words, even an empty one, yields a single shingle
    containing all its words.
    """
    if len(word_counts) >> (64 - SHINGLE_BITS):
        raise ValueError("Too many texts for one slice.")
    text_ids = np.arange(len(word_counts))
    padded = np.zeros(
        len(word_hashes) + shingle_size * (len(word_counts) + 1), np.uint64
    )
    padded[
        np.arange(len(word_hashes)) + np.repeat(shingle_size * text_ids, word_counts)
    ] = word_hashes
    window_hashes = padded[:-shingle_size].copy()
    for shift in range(1, shingle_size):
        window_hashes *= GOLDEN_GAMMA
        window_hashes += padded[shift : shift - shingle_size]
    text_idx, shingle_idx = expand_group_indices(
        np.maximum(word_counts - shingle_size + 1, 1)
    )
    hashes = mix64(
        window_hashes[
            (counts_to_offsets(word_counts)[:-1] + shingle_size * text_ids)[text_idx]
            + shingle_idx
        ]
    )
    return np.sort(
        (text_idx.astype(np.uint64) << SHINGLE_BITS) | (hashes & SHINGLE_MASK)
    )


class WordCache:
    """Splits texts on ASCII whitespace and memoizes an expensive function of each distinct word.

    ``compute_fn`` maps strings to binary values. Words and values are appended to flat buffers and
    looked up through a hash table. The cache is cleared when full, which does not affect results.
    """

    def __init__(
        self, compute_fn: Callable[[pa.Array], pa.Array], max_bytes: int = CACHE_BYTES
    ):
        self._compute = compute_fn
        self._max_bytes = max_bytes
        self._forget()

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Return the distinct words' values, each word's index into them, and per-text offsets."""
        words = pc.ascii_split_whitespace(texts.cast(pa.string()))
        encoded = words.flatten().dictionary_encode()
        offsets = counts_to_offsets(words.value_lengths().to_numpy())
        return self._values_of(encoded.dictionary), encoded.indices.to_numpy(), offsets

    def _forget(self) -> None:
        self._words, self._values = _GrowableBinaryArray(
            self._max_bytes
        ), _GrowableBinaryArray(self._max_bytes)
        self._table = np.full(self._max_bytes // _BYTES_PER_SLOT, -1, np.int32)

    def _values_of(self, words: pa.Array) -> pa.Array:
        exceeds_load_factor = 2 * self._words.count > len(self._table)
        if (
            exceeds_load_factor
            or self._words.n_bytes + self._values.n_bytes > self._max_bytes
        ):
            self._forget()
        data, offsets = get_bytes_and_offsets(words)
        slots = hash_spans(data, offsets[:-1], np.diff(offsets)).view(np.int64) % len(
            self._table
        )
        entry_idx = self._table[slots]
        cached_words = self._words.view()
        lookup_words = words.cast(pa.binary())
        probing = np.flatnonzero(entry_idx >= 0)
        while len(probing):
            is_collision = pc.not_equal(
                cached_words.take(entry_idx[probing]), lookup_words.take(probing)
            )
            probing = probing[np.asarray(is_collision)]
            slots[probing] += 1
            probing = probing[slots[probing] < len(self._table)]
            entry_idx[probing] = self._table[slots[probing]]
            probing = probing[entry_idx[probing] >= 0]
        misses = np.flatnonzero((entry_idx < 0) | (slots == len(self._table)))
        if len(misses):
            entry_idx[misses] = self._words.count + np.arange(len(misses))
            self._values.add(self._compute(words.take(misses)))
            self._words.add(words.take(misses))
            # If new words collide on a slot, only one is indexed; the rest are recomputed next time.
            self._table[slots[misses] % len(self._table)] = entry_idx[misses]
        return self._values.view().take(entry_idx)


class _GrowableBinaryArray:
    """An append-only binary array. Preallocated buffers use no physical memory until written."""

    def __init__(self, n_bytes: int):
        self._data = np.empty(n_bytes, np.uint8)
        self._bounds = np.zeros(n_bytes // 8, np.int32)
        self.count = self.n_bytes = 0

    def add(self, values: pa.Array) -> None:
        data, offsets = get_bytes_and_offsets(values)
        self._data = _write_to_buffer(self._data, self.n_bytes, data)
        self._bounds = _write_to_buffer(
            self._bounds, self.count, self.n_bytes + offsets
        )
        self.count, self.n_bytes = self.count + len(values), self.n_bytes + len(data)

    def view(self) -> pa.Array:
        return to_binary_array(self._data, self._bounds[: self.count + 1])


def _write_to_buffer(buffer: np.ndarray, start: int, values: np.ndarray) -> np.ndarray:
    if start + len(values) > len(buffer):
        return np.concatenate([buffer[:start], values], dtype=buffer.dtype)
    buffer[start : start + len(values)] = values
    return buffer
