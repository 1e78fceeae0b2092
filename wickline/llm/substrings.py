"""Substring deduplication: remove passages found in an earlier document, using fixed-size blocks as anchors.

1. *Index.* Split each text into anchors: non-overlapping blocks of half the minimum repeat length.
   A repeat always contains a complete anchor of its first document, regardless of alignment.
2. *Probe.* Look up every sliding window of that length among the anchors. Only four bytes are shuffled per
   distinct window in a shard; a false positive just adds a little work in the next step.
3. *Extend.* Extend each hit to the minimum repeat length, trying every left/right split. An extension matches if
   an earlier document has the same words around its anchor. Overlapping matches merge into maximal repeats.

Each extension is compared only with the earliest matching anchor. A passage shared by a million documents
therefore costs a million lookups, with no pairwise comparisons.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from wickline.llm.arrays import (
    lengths_to_offsets,
    mark_windows,
    distinct,
    find,
    from_binary,
    concat_ranges,
    row_sums,
    mark_run_starts,
    to_binary,
    hash_windows,
)
from wickline.llm.shards import SHARD_BYTES, Shards
from wickline.llm.tasks import Columns, quoted_col, sanitize_utf8
from wickline.llm.words import Words, split_words

_RESULT_SCHEMA = "doc_id long, text string, n_words long, n_removed long, repeats array<struct<start: long, length: long>>"

# A probe packs 30 bits of the window hash into its high bits and two flags into its low bits.
_IS_ANCHOR, _IS_REPEATED, _FLAG_BITS = 1, 2, 2
_EXTENSION_DTYPE = np.dtype(
    [("check", "<u8"), ("first_anchor", "<i8"), ("last_holder", "<i8")]
)
_REPEAT_DTYPE = np.dtype([("check", "<u8"), ("first_anchor", "<i8")])
_NO_DOCUMENT = np.iinfo(np.int64).max
# Extensions are partitioned by one hash of their words and compared by a second hash that uses this seed.
_CHECK_SEED = 1


def remove_repeats(
    docs: DataFrame, min_words: int = 13, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove spans of at least ``min_words`` words from ``text`` if they also occur under a smaller ``doc_id``.

    Words are compared without normalization, always against the original input texts. Whitespace following a
    span is removed with it; the rest of the text is preserved. Adds ``n_words``, ``n_removed`` and ``repeats``,
    the maximal removed spans as (``start``, ``length``) in words of the original text.

    All rows are returned. Null, empty and short texts are unchanged, as are repeats within a document or
    between rows with the same ``doc_id``. Rows with a null ``doc_id`` are excluded from matching.
    """
    if min_words < 1:
        raise ValueError("min_words must be at least 1")
    result_schema = StructType.fromDDL(_RESULT_SCHEMA)
    extra_cols = [
        name for name in docs.columns if name.lower() not in result_schema.names
    ]
    aliases = {name: f"carried_{i}" for i, name in enumerate(extra_cols)}
    df = docs.select(
        col("doc_id").cast("long"),
        sanitize_utf8(),
        *(quoted_col(name).alias(aliases[name]) for name in extra_cols),
    )
    shards = Shards.of(df, shard_bytes)
    lengths = _WindowLengths(repeat=min_words, block=(min_words + 1) // 2)

    hits = shards.exchange(partial(_build_probes, lengths), _probe_anchors, np.uint32)
    repeats = shards.exchange(
        partial(_extend_hits, lengths), _find_earlier_anchors, _EXTENSION_DTYPE, hits
    )
    deduped = shards.apply(
        partial(_cut, lengths),
        StructType(result_schema.fields + df.schema.fields[2:]),
        repeats,
    )

    input_cols = [name if name in aliases else name.lower() for name in docs.columns]
    output_cols = dict.fromkeys(input_cols + result_schema.names)
    return deduped.select(
        *(col(aliases.get(name, name)).alias(name) for name in output_cols)
    )


@dataclass(frozen=True)
class _WindowLengths:
    repeat: int
    block: int

    def anchors(self, words: Words) -> np.ndarray:
        return (words.places % self.block == 0) & words.begin_window(self.block)

    def extend(self, block_mask: np.ndarray, words: Words) -> np.ndarray:
        """Mark the start of each window of ``repeat`` words that contains a block marked in ``block_mask``."""
        return mark_windows(block_mask[::-1], self.repeat - self.block + 1)[
            ::-1
        ] & words.begin_window(self.repeat)


def _drop_null_doc_ids(docs: pa.Table) -> pa.Table:
    return docs.filter(docs["doc_id"].is_valid()) if docs["doc_id"].null_count else docs


def _build_probes(
    lengths: _WindowLengths, docs: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    """Build a probe for each distinct block-length window in a shard, flagging anchors and duplicates."""
    words = split_words(_drop_null_doc_ids(docs)["text"])
    keys = hash_windows(words.keys, lengths.block) >> _FLAG_BITS << _FLAG_BITS
    merged = _merge_flags(
        (keys | lengths.anchors(words))[words.begin_window(lengths.block)]
    )
    return merged, merged.astype(np.uint32)


def _merge_flags(flagged_keys: np.ndarray) -> np.ndarray:
    """Sort and deduplicate keys, OR-ing the flags of duplicates and marking them as repeated."""
    flagged_keys = np.sort(flagged_keys)
    is_first = mark_run_starts(flagged_keys >> _FLAG_BITS)
    merged = flagged_keys[is_first]
    dup_indices = np.flatnonzero(~is_first)
    np.bitwise_or.at(
        merged,
        dup_indices - np.arange(1, len(dup_indices) + 1),
        flagged_keys[dup_indices] | _IS_REPEATED,
    )
    return merged


def _probe_anchors(probes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Find the hits: windows that occur more than once, at least once as an anchor."""
    merged = _merge_flags(probes)
    hit_flags = _IS_ANCHOR | _IS_REPEATED
    fingerprints = probes >> _FLAG_BITS
    is_hit = (
        find(fingerprints, merged[merged & hit_flags == hit_flags] >> _FLAG_BITS) >= 0
    )
    return is_hit, fingerprints[is_hit]


def _extend_hits(
    lengths: _WindowLengths, docs: pa.Table, hits: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    """Return a shard's distinct extended hits, each with the first document anchoring it and the last containing it."""
    docs = _drop_null_doc_ids(docs)
    words = split_words(docs["text"])
    fingerprints = (
        hash_windows(words.keys, lengths.block).astype(np.uint32) >> _FLAG_BITS
    )
    is_hit = (
        find(fingerprints, np.unique(from_binary(hits["records"], np.uint32)[0])) >= 0
    )
    has_anchor = lengths.extend(is_hit & lengths.anchors(words), words)

    keys = hash_windows(words.keys, lengths.repeat)
    positions = np.flatnonzero(lengths.extend(is_hit, words))
    positions = positions[np.argsort(keys[positions])]
    run_starts = np.flatnonzero(mark_run_starts(keys[positions]))
    doc_ids = docs["doc_id"].to_numpy()[words.owners[positions]]
    extensions = np.empty(len(run_starts), _EXTENSION_DTYPE)
    extensions["check"] = hash_windows(words.keys, lengths.repeat, _CHECK_SEED)[
        positions[run_starts]
    ]
    extensions["first_anchor"] = np.minimum.reduceat(
        np.where(has_anchor[positions], doc_ids, _NO_DOCUMENT), run_starts
    )
    extensions["last_holder"] = np.maximum.reduceat(doc_ids, run_starts)
    return keys[positions[run_starts]], extensions


def _find_earlier_anchors(extensions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the earliest anchoring document for each extension that its shard contains in a later document."""
    unique_indices, inverse = distinct(extensions["check"])
    min_ids = np.full(len(unique_indices), _NO_DOCUMENT)
    np.minimum.at(min_ids, inverse, extensions["first_anchor"])
    is_repeat = min_ids[inverse] < extensions["last_holder"]
    return is_repeat, np.rec.fromarrays(
        [extensions["check"][is_repeat], min_ids[inverse[is_repeat]]], _REPEAT_DTYPE
    )


def _cut(lengths: _WindowLengths, docs: pa.Table, repeats: pa.Table) -> Columns:
    words = split_words(docs["text"])
    known_repeats, _ = from_binary(repeats["records"], _REPEAT_DTYPE)
    known_repeats = known_repeats[distinct(known_repeats["check"])[0]]
    match_indices = find(
        hash_windows(words.keys, lengths.repeat, _CHECK_SEED), known_repeats["check"]
    )
    first_doc_ids = np.append(known_repeats["first_anchor"], _NO_DOCUMENT)[
        match_indices
    ]
    doc_ids = np.repeat(
        docs["doc_id"].fill_null(np.iinfo(np.int64).min).to_numpy(), words.counts
    )
    is_removed = mark_windows(
        (first_doc_ids < doc_ids) & words.begin_window(lengths.repeat), lengths.repeat
    )

    boundaries = np.append(
        np.flatnonzero(mark_run_starts(is_removed) | (words.places == 0)),
        len(is_removed),
    )
    removed_runs = np.flatnonzero(is_removed[boundaries[:-1]])
    starts = boundaries[removed_runs]
    stops = boundaries[removed_runs + 1]
    spans = pa.StructArray.from_arrays(
        [words.places[starts], stops - starts], ["start", "length"]
    )
    return {
        **{name: docs[name] for name in docs.column_names},
        "text": _remove_word_spans(docs["text"], words, starts, stops),
        "n_words": words.counts,
        "n_removed": row_sums(is_removed, words.bounds),
        "repeats": pa.ListArray.from_arrays(
            np.searchsorted(starts, words.bounds), spans
        ),
    }


def _remove_word_spans(
    texts: pa.ChunkedArray, words: Words, starts: np.ndarray, stops: np.ndarray
) -> pa.Array:
    """Remove the words in each [start, stop) span from the texts."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    text_ends = lengths_to_offsets(sizes + 1)[1:] - 1
    next_word_starts = np.append(words.starts, len(words.data))[stops]
    span_sizes = (
        np.minimum(next_word_starts, text_ends[words.owners[starts]])
        - words.starts[starts]
    )
    keep = np.ones(len(words.data), bool)
    keep[text_ends] = keep[concat_ranges(words.starts[starts], span_sizes)] = False
    new_sizes = sizes - row_sums(span_sizes, np.searchsorted(starts, words.bounds))
    return pc.if_else(
        texts.is_valid(),
        to_binary(words.data[keep], lengths_to_offsets(new_sizes)).cast(pa.string()),
        None,
    )
