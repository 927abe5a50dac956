"""Vector bin packing of tokenised examples into training sequences.

Each piece has a demand vector of tokens, segments and loss tokens. Among the pieces that fit, a
sequence greedily takes the one whose demand has the largest dot product with the remaining
capacity, both normalised by the limits. This consumes the most abundant resource first.

See Panigrahy, Talwar, Uyeda and Wieder, "Heuristics for Vector Bin Packing" (2011).
"""

import math
from collections.abc import Iterator
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    floor,
    lit,
    pmod,
    repeat,
    row_number,
    sort_array,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import LongType, StructField, StructType

from weekahead.llm.batches import null_to_empty, split_batches
from weekahead.llm.groups import with_salt
from weekahead.llm.vocabulary import ENCODING_SLICE_BYTES, ID_TYPE, load_vocabulary

# Approximate number of examples per packing pool. Only a pool's last sequences are underfilled.
POOL_EXAMPLES = 4096

_PLACEMENT_COLUMNS = ("sequence_id", "offset", "sequence_tokens")
_PIECES_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "length": pa.int64(),
        "loss_tokens": pa.int64(),
        "doc_tokens": pa.int64(),
        "token_ids": pa.binary(),
        "salt": pa.int32(),
    }
)


@dataclass(frozen=True)
class SequenceLimits:
    """Capacity limits for a single training sequence."""

    tokens: int = 4096
    segments: int = 64
    loss_tokens: int = 4096

    def __post_init__(self):
        if min(astuple(self)) < 1:
            raise ValueError("Every limit must be at least 1.")


def tokenize_into_pieces(
    docs: DataFrame,
    eos_id: int,
    limits: SequenceLimits = SequenceLimits(),
    tokenizer_path: str | None = None,
    prompt: str | None = None,
) -> DataFrame:
    """Tokenise each ``text``, append ``eos_id``, and split only examples that exceed ``limits``.

    For instruction data, ``prompt`` names a column that is prepended to the text and excluded from
    the loss. Each piece has ``doc_id``, ``start``, ``length``, ``doc_tokens``, ``token_ids``, and
    the number of trailing ``loss_tokens``. Null text is treated as empty and encodes to EOS alone.
    Duplicate rows and rows with null IDs each produce pieces; hot IDs get a ``salt`` so that
    ``pack_pieces`` can distribute them. Other columns are not read.
    """
    vocabulary = load_vocabulary(docs.sparkSession, tokenizer_path)
    eos_bytes = np.array(eos_id, ID_TYPE).tobytes()
    id_size = ID_TYPE.itemsize

    def split_example(
        doc_id: int | None, salt: int | None, prompt_ids: bytes, text_ids: bytes
    ) -> Iterator[tuple]:
        ids = b"".join([prompt_ids, text_ids, eos_bytes])
        start = 0
        while start < (doc_tokens := len(ids) // id_size):
            prompt_remaining = max(len(prompt_ids) // id_size - start, 0)
            length = min(
                doc_tokens - start, limits.tokens, prompt_remaining + limits.loss_tokens
            )
            piece_ids = ids[start * id_size : (start + length) * id_size]
            yield doc_id, start, length, max(
                length - prompt_remaining, 0
            ), doc_tokens, piece_ids, salt
            start += length

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", ENCODING_SLICE_BYTES):
            ids = (
                vocabulary().encode_all(batch[name]).to_pylist()
                for name in ("prompt", "text")
            )
            examples = zip(batch["doc_id"].to_pylist(), batch["salt"].to_pylist(), *ids)
            pieces = [
                piece for example in examples for piece in split_example(*example)
            ]
            yield pa.record_batch(list(zip(*pieces)), schema=_PIECES_SCHEMA)

    examples = docs.select(
        col("doc_id").cast("long"),
        null_to_empty(prompt or lit("")).alias("prompt"),
        null_to_empty("text").alias("text"),
    )
    return with_salt(examples, "doc_id").mapInArrow(
        tokenize_batches, from_arrow_schema(_PIECES_SCHEMA)
    )


def pack_pieces(
    pieces: DataFrame,
    n_examples: int,
    limits: SequenceLimits = SequenceLimits(),
    pool_examples: int = POOL_EXAMPLES,
) -> DataFrame:
    """Add each piece's ``sequence_id`` and ``offset``, and its sequence's size and ``padding``.

    Rows from ``tokenize_into_pieces`` are hash-partitioned into pools. The pool count is derived
    from ``n_examples`` to avoid tokenising twice just to count pieces. Oversized pools are split. A
    sequence is padded to the token limit unless its ``sequence_tokens`` is a power of two.
    Sequence IDs are unique but not consecutive.

    The result is independent of input order: ties are broken by the smallest hash. Other columns
    are passed through, except ``salt`` and any that share a name with the added columns. A piece
    that exceeds a limit on its own raises an error.
    """
    n_pools = max(math.ceil(n_examples / pool_examples), 1)
    max_pool_size = 2 * pool_examples
    input_df = pieces.drop(*_PLACEMENT_COLUMNS, "padding")
    pooled_df = input_df.select(
        struct("*").dropFields("salt").alias("piece"),
        xxhash64("doc_id", "start", "length", "salt").alias("lot"),
    ).withColumn("pool", pmod("lot", lit(n_pools)))
    rank = row_number().over(Window.partitionBy("pool").orderBy("lot", "piece")) - 1
    ranked_df = pooled_df.select("piece", "pool", rank.alias("rank"))

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by("rank")
        piece = pool["piece"].combine_chunks()
        lengths, loss_tokens = (
            piece.field(name).to_numpy() for name in ("length", "loss_tokens")
        )
        sequence_idx, offset = place_by_dot_product(lengths, loss_tokens, limits)
        subpool_id = (
            pool["rank"][0].as_py() // max_pool_size * n_pools + pool["pool"][0].as_py()
        )
        sequence_tokens = np.bincount(sequence_idx, lengths).astype(np.int64)[
            sequence_idx
        ]
        packed = pa.table(
            [piece, subpool_id * max_pool_size + sequence_idx, offset, sequence_tokens],
            ["piece", *_PLACEMENT_COLUMNS],
        )
        return packed.take(np.lexsort((offset, sequence_idx)))

    placement_fields = [StructField(name, LongType()) for name in _PLACEMENT_COLUMNS]
    pools = ranked_df.withColumn("share", floor(col("rank") / max_pool_size)).groupBy(
        "pool", "share"
    )
    packed_df = pools.applyInArrow(
        pack_pool, StructType([ranked_df.schema["piece"], *placement_fields])
    )
    padding = when(bit_count("sequence_tokens") == 1, 0).otherwise(
        limits.tokens - col("sequence_tokens")
    )
    return packed_df.select("piece.*", *_PLACEMENT_COLUMNS, padding.alias("padding"))


def assemble_sequences(packed_df: DataFrame, pad_id: int) -> DataFrame:
    """Return one row per ``sequence_id`` with its padded ``token_ids`` and ``segments`` list."""
    segment_fields = ("offset", "length", "loss_tokens", "doc_id", "start")
    sequences_df = packed_df.groupBy("sequence_id", "padding").agg(
        sort_array(collect_list(struct(*segment_fields, "token_ids"))).alias("pieces")
    )
    pad_hex = lit(np.array(pad_id, ID_TYPE).tobytes().hex())
    token_ids = aggregate(
        "pieces.token_ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return sequences_df.select(
        "sequence_id",
        concat(token_ids, unhex(repeat(pad_hex, col("padding").cast("int")))).alias(
            "token_ids"
        ),
        transform("pieces", lambda piece: piece.dropFields("token_ids")).alias(
            "segments"
        ),
    )


def place_by_dot_product(
    lengths: np.ndarray, loss_tokens: np.ndarray, limits: SequenceLimits
) -> tuple[np.ndarray, np.ndarray]:
    """Return the zero-based sequence index and the offset of each piece in a pool."""
    if (lengths > limits.tokens).any() or (loss_tokens > limits.loss_tokens).any():
        raise ValueError(f"A piece does not fit {limits}; cut it with the same limits.")
    sequence_idx, offset = np.empty((2, len(lengths)), np.int64)
    # Sort by length so that the pieces within the remaining token capacity always form a prefix.
    order = np.argsort(lengths, kind="stable")
    demands = np.column_stack([lengths, np.ones(len(lengths)), loss_tokens])[order]
    capacity = np.array(astuple(limits), float)
    scaled_demands = demands / capacity**2
    sorted_lengths = demands[:, 0].copy()
    loss_tokens = demands[:, 2].copy()
    current_sequence = 0
    remaining = capacity.copy()
    n_unplaced = len(order)
    while n_unplaced:
        n_candidates = (
            np.searchsorted(sorted_lengths, remaining[0], "right")
            if remaining[1]
            else 0
        )
        fits = loss_tokens[:n_candidates] <= remaining[2]
        if not fits.any():
            current_sequence = current_sequence + 1
            remaining = capacity.copy()
            continue
        best = np.argmax(scaled_demands[:n_candidates] @ remaining * fits)
        sequence_idx[order[best]], offset[order[best]] = (
            current_sequence,
            capacity[0] - remaining[0],
        )
        remaining -= demands[best]
        loss_tokens[best], n_unplaced = np.inf, n_unplaced - 1
    return sequence_idx, offset
