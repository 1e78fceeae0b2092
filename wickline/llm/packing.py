"""Pack documents into training sequences using first-fit decreasing bin packing.

Documents are randomly assigned to shards of bounded size, and each shard is tokenized and packed by its own
task. A document is split only if it exceeds the sequence length, into full-length chunks and a remainder.
"""

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    lit,
    rpad,
    struct,
)

from wickline.llm.arrays import lengths_to_offsets, concat_ranges, to_binary
from wickline.llm.shards import SHARD_BYTES, Shards
from wickline.llm.tasks import Columns, sanitize_utf8
from wickline.llm.tokenizing import TextEncoder, WordEncoder

_PIECE_SCHEMA = (
    "doc_id long, row_id long, start long, length long, ids binary, doc_tokens long, "
    "sequence_id long, offset long, padded_length long"
)
_ID_BYTES = 4


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str | Path,
    eos_id: int,
    sequence_length: int = 2048,
    cache_words: bool = False,
    group_bytes: int = SHARD_BYTES,
    seed: int = 0,
) -> DataFrame:
    """Tokenize each ``text``, append ``eos_id``, and return one row for each piece of a document.

    - ``doc_id``, ``row_id``: the source document. ``row_id`` distinguishes rows with duplicate or null ids.
    - ``start``, ``length``, ``doc_tokens``: the piece's token range and the document's total token count.
    - ``ids``: the piece's token ids, as little-endian unsigned 32-bit integers.
    - ``sequence_id``, ``offset``: the piece's packed position. Sequences are filled contiguously from offset 0.
    - ``padded_length``: the sequence's token count if that is a power of two, otherwise ``sequence_length``.

    ``cache_words`` produces the same ids several times faster, but needs a tokenizer compatible with
    ``WordEncoder``. Null or empty text is encoded as just ``eos_id``. Equal-length pieces are ordered by ``doc_id``
    and text, so the result doesn't depend on row order or partitioning, unless the rows for one id overflow a
    shard. Other columns are ignored, and empty input produces empty output.
    """
    if sequence_length < 1:
        raise ValueError("sequence_length must be at least 1")
    encoder_cls = WordEncoder if cache_words else TextEncoder
    tokenizer_definition = Path(tokenizer_file).read_text(encoding="utf-8")
    encoder_cls(tokenizer_definition)
    # Python workers retain broadcast values between tasks, so the encoder and its cache are reused.
    encoder_broadcast = docs.sparkSession.sparkContext.broadcast(
        {"definition": tokenizer_definition}
    )

    def pack_shard(shard: pa.Table) -> Columns:
        if "encoder" not in encoder_broadcast.value:
            # Each task has one core, so tokenizer threads would only add contention.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            encoder_broadcast.value["encoder"] = encoder_cls(
                encoder_broadcast.value["definition"]
            )
        shard = shard.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        token_ids, token_counts = encoder_broadcast.value["encoder"].encode(
            shard["text"].combine_chunks()
        )
        return _build_pieces(
            shard,
            np.insert(token_ids, np.cumsum(token_counts), eos_id),
            token_counts + 1,
            sequence_length,
        )

    texts = docs.select(col("doc_id").cast("long"), sanitize_utf8())
    return Shards.of(texts, group_bytes, seed).apply(pack_shard, _PIECE_SCHEMA)


def assemble_sequences(pieces: DataFrame, pad_id: int) -> DataFrame:
    """Return one row per sequence, with its padded ``ids`` and the piece ``lengths`` for an attention mask."""
    sorted_pieces = array_sort(collect_list(struct("offset", "length", "ids")))
    sequences = pieces.groupBy("sequence_id", "padded_length").agg(
        sorted_pieces.alias("pieces")
    )
    token_ids = aggregate("pieces.ids", lit(b""), lambda acc, piece: concat(acc, piece))
    size_bytes = (col("padded_length") * _ID_BYTES).cast("int")
    padded_ids = rpad(token_ids, size_bytes, lit(pad_id.to_bytes(_ID_BYTES, "little")))
    return sequences.select(
        "sequence_id", padded_ids.alias("ids"), col("pieces.length").alias("lengths")
    )


def first_fit_decreasing(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Assign each item, longest first, to the first bin it fits in. Return each item's bin and offset.

    The bins are the leaves of a tournament tree in which each node stores the maximum free space in its subtree,
    so finding the first fit and updating the tree both take logarithmic time.
    """
    leaf_count = 1 << max(len(lengths) - 1, 0).bit_length()
    free_space = [capacity] * (2 * leaf_count)
    bins = np.empty(len(lengths), np.int64)
    offsets = np.empty(len(lengths), np.int64)
    order = np.argsort(-lengths, kind="stable")
    for item, length in zip(order.tolist(), lengths[order].tolist()):
        node = 1
        while node < leaf_count:
            node = 2 * node if free_space[2 * node] >= length else 2 * node + 1
        bins[item], offsets[item] = node - leaf_count, capacity - free_space[node]
        free_space[node] -= length
        while node := node // 2:
            free_space[node] = max(free_space[2 * node], free_space[2 * node + 1])
    return bins, offsets


def _build_pieces(
    shard: pa.Table, token_ids: np.ndarray, token_counts: np.ndarray, capacity: int
) -> Columns:
    piece_counts = -(-token_counts // capacity)
    doc_indices = np.repeat(np.arange(len(piece_counts)), piece_counts)
    starts = concat_ranges(np.zeros_like(piece_counts), piece_counts) * capacity
    lengths = np.minimum(token_counts[doc_indices] - starts, capacity)
    bins, offsets = first_fit_decreasing(lengths, capacity)
    bin_lengths = np.bincount(bins, lengths).astype(np.int64)
    base_id = shard["shard"][0].as_py() << 32
    return {
        "doc_id": shard["doc_id"].take(doc_indices),
        "row_id": base_id + doc_indices,
        "start": starts,
        "length": lengths,
        "ids": to_binary(token_ids, lengths_to_offsets(lengths)),
        "doc_tokens": token_counts[doc_indices],
        "sequence_id": base_id + bins,
        "offset": offsets,
        "padded_length": np.where(
            bin_lengths & (bin_lengths - 1) == 0, bin_lengths, capacity
        )[bins],
    }
