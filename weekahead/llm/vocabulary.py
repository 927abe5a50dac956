"""Encoding and decoding with a fixed BPE vocabulary on executors.

Token ids are stored as ``binary`` columns of little-endian unsigned 32-bit integers. Spark can
transfer such a value with a single copy, and a training job can read it with ``numpy.frombuffer``.
"""

import os
from collections.abc import Callable
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from weekahead.errors import SetupError
from weekahead.llm.batches import (
    to_binary_array,
    counts_to_offsets,
    to_list_array,
    cache_per_worker,
    get_bytes_and_offsets,
)
from weekahead.llm.words import WordCache

ID_TYPE = np.dtype("<u4")
DEFAULT_TOKENIZER_FILE = "word_bpe_49k.json"

# Larger slices contain more repeated words, and each distinct word is looked up only once.
ENCODING_SLICE_BYTES = 4 << 20

_WORD_BATCH_SIZE = 500


def load_vocabulary(
    spark: SparkSession, path: str | None = None
) -> Callable[[], "Vocabulary"]:
    """Read a ``tokenizers`` file on the driver and return a per-worker ``Vocabulary`` getter.

    ``path`` defaults to ``word_bpe_49k.json`` in the ``TOKENIZER_DIR`` directory.
    """
    if path is None:
        if "TOKENIZER_DIR" not in os.environ:
            raise SetupError("Pass the path of a tokenizer file, or set TOKENIZER_DIR.")
        path = os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
    return cache_per_worker(spark, Vocabulary, Path(path).read_text(encoding="utf-8"))


class Vocabulary:
    """Matches the tokenizer's output exactly, with no truncation, padding or inserted tokens."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self.longest_added_token = max(map(len, added_tokens), default=0)
        can_encode_by_word = self._drops_white_space() and all(
            token.split() == [token] for token in added_tokens
        )
        self._memo = WordCache(self._encode_words) if can_encode_by_word else None
        ids = range(max(self._tokenizer.get_vocab().values()) + 1)
        self._tokens = pa.array(map(self._tokenizer.id_to_token, ids), pa.string())

    def encode(self, text: str) -> np.ndarray:
        """Return the token ids of a single short text."""
        return np.array(
            self._tokenizer.encode(text, add_special_tokens=False).ids, ID_TYPE
        )

    def encode_all(self, texts: pa.Array) -> pa.Array:
        """Encode a batch of texts, caching per word if words are tokenized independently."""
        if self._memo is None:
            encoded_texts = (self.encode(text).tobytes() for text in texts.to_pylist())
            return pa.array(encoded_texts, pa.binary())
        encoded_words, word_indices, text_offsets = self._memo.split(texts)
        data, word_offsets = get_bytes_and_offsets(encoded_words.take(word_indices))
        return to_binary_array(data, word_offsets[text_offsets])

    def decode_all(self, token_ids: pa.Array) -> pa.Array:
        """Decode a batch of binary token ids, keeping special tokens and skipping unknown ids."""
        data, offsets = get_bytes_and_offsets(token_ids)
        if (offsets % ID_TYPE.itemsize).any():
            raise ValueError("Token ids must be whole 32-bit integers.")
        ids, offsets = data.view(ID_TYPE), offsets // ID_TYPE.itemsize
        all_ids_known = not self._tokens.null_count and ids.max(initial=0) < len(
            self._tokens
        )
        if self._tokenizer.decoder is None and all_ids_known:
            return pc.binary_join(to_list_array(self._tokens.take(ids), offsets), " ")
        id_lists = (ids[start:stop].tolist() for start, stop in pairwise(offsets))
        texts = [
            self._tokenizer.decode(id_list, skip_special_tokens=False)
            for id_list in id_lists
        ]
        return pa.array(texts, pa.string())

    def _drops_white_space(self) -> bool:
        sample_text = " One\ttwo,  3\n's four \r\n"
        per_word_ids = np.concatenate(
            [self.encode(word) for word in sample_text.split()]
        )
        return np.array_equal(self.encode(sample_text), per_word_ids)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        ids, counts = [], []
        for start in range(0, len(words), _WORD_BATCH_SIZE):
            batch = words[start : start + _WORD_BATCH_SIZE].to_pylist()
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoding.ids, ID_TYPE))
            counts.append(
                np.bincount(np.array(encoding.word_ids, np.int64), minlength=len(batch))
            )
        offsets = ID_TYPE.itemsize * counts_to_offsets(np.concatenate(counts))
        return to_binary_array(np.concatenate(ids), offsets)
