"""BPE encoding by tree concatenation, and decoding.

A long text is split in half recursively, ignoring word boundaries, and the leaves are encoded by
different tasks. Tokens next to a split point may be wrong, so each merge re-encodes a window around
the boundary and doubles it until it matches both halves on a run of tokens. BPE only merges
adjacent tokens, so everything beyond such a run already matches the encoding of the whole text.
"""

import unicodedata
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, explode, length, lit, sequence, xxhash64
from pyspark.sql.types import StringType, StructField, StructType

from weekahead.llm.batches import null_to_empty, split_batches
from weekahead.llm.vocabulary import (
    ENCODING_SLICE_BYTES,
    ID_TYPE,
    Vocabulary,
    load_vocabulary,
)

LEAF_CHARS = 1 << 15

# One matching token is enough for BPE merges. Several also cover short-range pre-tokenizer rules.
MIN_MATCHING_TOKENS = 4
INITIAL_WINDOW_CHARS = 64


def encode_documents(
    docs: DataFrame, tokenizer_path: str | None = None, leaf_chars: int = LEAF_CHARS
) -> DataFrame:
    """Return ``doc_id`` and ``token_ids`` per row, exactly as if each ``text`` were encoded whole.

    A text of up to ``leaf_chars`` is a single leaf and is not shuffled. Null and empty texts have
    no tokens. Duplicate rows and rows with null ids are preserved, and other columns are not read.
    Duplicates of a long row are counted before the shuffle, so a task merges just one copy's leaves.
    """
    get_vocabulary = load_vocabulary(docs.sparkSession, tokenizer_path)

    def encode_leaves(leaves: DataFrame, *passthrough_cols: str) -> DataFrame:
        def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in split_batches(batches, "text", ENCODING_SLICE_BYTES):
                token_ids = get_vocabulary().encode_all(batch["text"])
                yield batch.select(passthrough_cols).append_column(
                    "token_ids", token_ids
                )

        return leaves.mapInArrow(
            encode, leaves.select(*passthrough_cols).schema.add("token_ids", "binary")
        )

    def split_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            trees = [
                split_into_leaves(text, leaf_chars)
                for text in batch["text"].to_pylist()
            ]
            rows = [
                (row, *leaf)
                for row, tree in enumerate(trees)
                for leaf in enumerate(tree)
            ]
            row_indices, positions, texts = map(pa.array, zip(*rows))
            keys = batch.select(["doc_id", "version"]).take(row_indices)
            yield keys.append_column("place", positions).append_column("text", texts)

    def merge_leaves(leaves: pa.Table) -> pa.Table:
        ordered = leaves.sort_by("place")
        ids = [
            np.frombuffer(buffer, ID_TYPE)
            for buffer in ordered["token_ids"].to_pylist()
        ]
        merged = concatenate_leaves(
            get_vocabulary(), ordered["text"].to_pylist(), ids
        ).tobytes()
        return leaves.select(["doc_id", "n_rows"])[:1].append_column(
            "token_ids", [[merged]]
        )

    texts = docs.select(col("doc_id").cast("long"), null_to_empty("text").alias("text"))
    is_long = length("text") > leaf_chars
    leaves = (
        texts.filter(is_long)
        .withColumn("version", xxhash64("text"))
        .mapInArrow(split_texts, "doc_id long, version long, place long, text string")
        .groupBy("doc_id", "version", "place", "text")
        .agg(count("*").alias("n_rows"))
    )
    leaves_by_doc = encode_leaves(leaves, *leaves.columns).groupBy("doc_id", "version")
    encoded_long_docs = (
        leaves_by_doc.applyInArrow(
            merge_leaves, "doc_id long, n_rows long, token_ids binary"
        )
        .withColumn("copy", explode(sequence(lit(1), "n_rows")))
        .select("doc_id", "token_ids")
    )
    return encode_leaves(texts.filter(~is_long), "doc_id").union(encoded_long_docs)


def with_decoded_text(
    encoded: DataFrame, tokenizer_path: str | None = None, output_col: str = "decoded"
) -> DataFrame:
    """Decode ``token_ids``, including special tokens, into ``output_col``, replacing it if present.

    Null ids decode to the empty string.
    """
    get_vocabulary = load_vocabulary(encoded.sparkSession, tokenizer_path)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "token_ids"):
            texts = get_vocabulary().decode_all(batch["token_ids"].fill_null(b""))
            yield batch.append_column(output_col, texts)

    df = encoded.drop(output_col)
    return df.mapInArrow(
        decode, StructType([*df.schema, StructField(output_col, StringType())])
    )


def split_into_leaves(text: str, leaf_chars: int) -> list[str]:
    """Recursively split a text into leaves.

    Combining marks stay with their base character because normalisation may reorder them.
    """
    if len(text) <= max(leaf_chars, 1):
        return [text]
    mid = _skip_combining_marks(text, len(text) // 2, 1)
    if mid == len(text):
        return [text]
    return split_into_leaves(text[:mid], leaf_chars) + split_into_leaves(
        text[mid:], leaf_chars
    )


def concatenate_leaves(
    vocabulary: Vocabulary, texts: Sequence[str], ids: Sequence[np.ndarray]
) -> np.ndarray:
    """Merge the token ids of separately encoded texts into the ids of their concatenation."""
    if len(texts) == 1:
        return ids[0]
    mid = len(texts) // 2
    left = concatenate_leaves(vocabulary, texts[:mid], ids[:mid])
    right = concatenate_leaves(vocabulary, texts[mid:], ids[mid:])
    return _merge_at_boundary(
        vocabulary, "".join(texts[:mid]), left, "".join(texts[mid:]), right
    )


def _merge_at_boundary(
    vocabulary: Vocabulary,
    left_text: str,
    left: np.ndarray,
    right_text: str,
    right: np.ndarray,
) -> np.ndarray:
    """Merge two token sequences by re-encoding a window around their boundary.

    Each side of the window is also encoded separately. It shares one end with its half and the
    other with the window, so tokens that match both are aligned across all three encodings.
    """
    radius = max(INITIAL_WINDOW_CHARS, 4 * vocabulary.longest_added_token)
    while True:
        tail_text = left_text[
            _skip_combining_marks(left_text, max(len(left_text) - radius, 0), -1) :
        ]
        head_text = right_text[
            : _skip_combining_marks(right_text, min(radius, len(right_text)), 1)
        ]
        tail = vocabulary.encode(tail_text)
        head = vocabulary.encode(head_text)
        window = vocabulary.encode(tail_text + head_text)

        left_overlap = _common_prefix_length(tail[::-1], left[::-1])
        right_overlap = _common_prefix_length(head, right)
        left_run = left_overlap + _common_prefix_length(tail, window) - len(tail)
        right_run = (
            right_overlap + _common_prefix_length(head[::-1], window[::-1]) - len(head)
        )
        left_matches = left_run >= MIN_MATCHING_TOKENS or len(tail_text) == len(
            left_text
        )
        right_matches = right_run >= MIN_MATCHING_TOKENS or len(head_text) == len(
            right_text
        )
        if left_matches and right_matches:
            boundary_ids = window[
                len(tail) - left_overlap : len(window) - len(head) + right_overlap
            ]
            return np.concatenate(
                [left[: len(left) - left_overlap], boundary_ids, right[right_overlap:]]
            )
        radius *= 2


def _skip_combining_marks(text: str, index: int, step: int) -> int:
    while 0 < index < len(text) and unicodedata.category(text[index])[0] == "M":
        index += step
    return index


def _common_prefix_length(first: np.ndarray, second: np.ndarray) -> int:
    """Return the length of the common prefix of two arrays."""
    size = min(len(first), len(second))
    mismatches = np.flatnonzero(first[:size] != second[:size])
    return int(mismatches[0]) if len(mismatches) else size
