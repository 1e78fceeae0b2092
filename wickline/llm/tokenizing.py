"""Encode texts as token ids using a tokenizer definition from the ``tokenizers`` library."""

from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from wickline.llm.arrays import lengths_to_offsets, distinct, concat_ranges, row_sums
from wickline.llm.tasks import chunk_texts
from wickline.llm.words import Words, split_words

# Maximum number of token ids in a word cache. A full cache uses about 100 MB.
_CACHED_IDS = 8 << 20
_ENCODED_AT_ONCE_BYTES = 1 << 16
_PROBE = "It's 42 o'clock,  Zoë!\nAll\tis well, e.g. the U.S. etc."


class TextEncoder:
    """Encodes whole texts, without special tokens, truncation or padding."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        ids, counts = [np.empty(0, "<u4")], []
        for chunk in chunk_texts(texts.fill_null(""), _ENCODED_AT_ONCE_BYTES):
            encodings = self._tokenizer.encode_batch_fast(
                chunk.to_pylist(), add_special_tokens=False
            )
            ids.append(
                np.fromiter(
                    chain.from_iterable(encoding.ids for encoding in encodings), "<u4"
                )
            )
            counts += map(len, encodings)
        return np.concatenate(ids), np.array(counts, np.int64)


class WordEncoder(TextEncoder):
    """Encodes each distinct word once and caches its token ids.

    The tokenizer must ignore case and whitespace, and split a period or comma from the preceding letter.
    """

    def __init__(self, definition: str):
        super().__init__(definition)
        self._keys = np.empty(0, np.uint64)
        self._starts = np.empty(0, np.int64)
        self._lengths = np.empty(0, np.int32)
        self._ids = np.empty(0, "<u4")
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        probe_texts = pa.array([_PROBE, *added_tokens])
        if not np.array_equal(
            super().encode(probe_texts)[0], self.encode(probe_texts)[0]
        ):
            raise ValueError(
                "this tokenizer's ids depend on case or white space, so words can't be cached"
            )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = _pretokenize(texts)
        unique_indices, inverse = distinct(words.keys)
        sort_order = np.argsort(words.keys[unique_indices])
        lookup_keys = words.keys[unique_indices[sort_order]]
        slots = np.searchsorted(self._keys, lookup_keys)
        is_miss = slots == np.searchsorted(self._keys, lookup_keys, "right")

        new_ids, new_lengths = super().encode(
            words.spell(unique_indices[sort_order[is_miss]])
        )
        keys = np.insert(self._keys, slots[is_miss], lookup_keys[is_miss])
        starts = np.insert(
            self._starts,
            slots[is_miss],
            len(self._ids) + lengths_to_offsets(new_lengths)[:-1],
        )
        lengths = np.insert(self._lengths, slots[is_miss], new_lengths)
        ids = np.concatenate([self._ids, new_ids])
        if len(ids) <= _CACHED_IDS:
            self._keys, self._starts, self._lengths, self._ids = (
                keys,
                starts,
                lengths,
                ids,
            )

        cache_indices = np.empty(len(unique_indices), np.int64)
        cache_indices[sort_order] = np.searchsorted(keys, lookup_keys)
        starts = starts[cache_indices][inverse]
        lengths = lengths[cache_indices][inverse]
        return ids[concat_ranges(starts, lengths)], row_sums(lengths, words.bounds)


def _pretokenize(texts: pa.Array) -> Words:
    """Split texts into words, lowercasing an initial A-Z and splitting off a trailing period or comma after a-z."""
    words = split_words(texts)
    data = words.data.copy()
    first_bytes = data[words.starts]
    data[words.starts[(first_bytes >= ord("A")) & (first_bytes <= ord("Z"))]] += ord(
        "a"
    ) - ord("A")
    last = data[words.ends - 1]
    prev = data[words.ends - 2]
    to_split = np.flatnonzero(
        ((last == ord(".")) | (last == ord(",")))
        & (prev >= ord("a"))
        & (prev <= ord("z"))
    )
    split_offsets = words.ends[to_split] - 1
    starts = np.insert(words.starts, to_split + 1, split_offsets)
    ends = np.insert(words.ends, to_split, split_offsets)
    return Words(
        data, starts, ends, words.bounds + np.searchsorted(to_split, words.bounds)
    )
