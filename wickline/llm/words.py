"""Split batches of texts into words, represented as byte ranges with 64-bit hash keys.

Words and word sequences are compared by hash. The collision probability for any two distinct values is 2^-64.
"""

import unicodedata
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from wickline.llm.arrays import (
    lengths_to_offsets,
    from_binary,
    offsets_to_row_indices,
    concat_ranges,
    mix64,
    to_binary,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SPACE, _LETTER, _DIGIT, _SIGN, _MARK = range(5)
_CHAR_TYPE_BY_CATEGORY = {"Z": _SPACE, "L": _LETTER, "N": _DIGIT, "M": _MARK}
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LENGTH_SALT = np.uint64(0x9E3779B97F4A7C15)
_LONG_WORD_BYTES = 64


@dataclass(frozen=True)
class Words:
    """Word ``i`` is ``data[starts[i]:ends[i]]``, and text ``t`` has words ``bounds[t]:bounds[t + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return offsets_to_row_indices(self.bounds)

    @cached_property
    def places(self) -> np.ndarray:
        """The 0-based position of each word within its text."""
        return concat_ranges(np.zeros_like(self.counts), self.counts)

    @cached_property
    def keys(self) -> np.ndarray:
        """The 64-bit hash of each word. Hashing is vectorized across words, eight bytes at a time."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        lengths = self.ends - self.starts
        hashes = lengths.astype(np.uint64) * _LENGTH_SALT
        hashes = mix64(
            hashes
            ^ (uint64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        )
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            remaining = lengths[pending] - offset
            chunk = (
                uint64_view[self.starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            )
            hashes[pending] = mix64(hashes[pending] ^ chunk)
            pending = pending[remaining > 8]
        for i in pending:
            hashes[i] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[i] : self.ends[i]]
            )
        return hashes

    def begin_window(self, width: int) -> np.ndarray:
        """Return a mask of the words that start a full window of ``width`` words within a single text."""
        return self.places + width <= np.repeat(self.counts, self.counts)

    def spell(self, indices: np.ndarray) -> pa.Array:
        """Return the words at ``indices`` as strings."""
        lengths = self.ends[indices] - self.starts[indices]
        word_bytes = to_binary(
            self.data[concat_ranges(self.starts[indices], lengths)],
            lengths_to_offsets(lengths),
        )
        return word_bytes.cast(pa.large_string())

    def characters(self, indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the code points of the words at ``indices``, each word followed by a space, and the word offsets."""
        lengths = self.ends[indices] - self.starts[indices] + 1
        word_bytes = self.data[concat_ranges(self.starts[indices], lengths)]
        word_bytes[lengths_to_offsets(lengths)[1:] - 1] = ord(" ")
        codes = code_points(word_bytes)
        return codes, np.append(0, np.flatnonzero(codes == ord(" ")) + 1)


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace, equivalent to matching ``WORD_PATTERN``."""
    data, offsets = utf8_lines(texts)
    return _words_from_mask(
        data, offsets, (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    )


def split_letters(texts: pa.Array) -> Words:
    """Split texts into lowercased runs of letters in any script, including combining marks."""
    data, offsets = utf8_lines(pc.utf8_lower(texts))
    return _words_from_mask(data, offsets, _classify_bytes(data) == _LETTER)


def split_by_char_type(texts: pa.Array) -> Words:
    """Split texts into separate runs of letters, digits and other non-whitespace characters, without normalizing."""
    data, offsets = utf8_lines(texts)
    char_types = _classify_bytes(data)
    boundaries = np.flatnonzero(np.diff(char_types, prepend=np.uint8(_SPACE)) != 0)
    non_space_runs = np.flatnonzero(char_types[boundaries] != _SPACE)
    starts = boundaries[non_space_runs]
    return Words(
        data, starts, boundaries[non_space_runs + 1], np.searchsorted(starts, offsets)
    )


def utf8_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts' concatenated bytes and offsets, with a newline after each so that no word spans two texts."""
    empty, newline = pa.array(["", "\n"], pa.large_string())
    terminated = pc.binary_join_element_wise(
        texts.cast(pa.large_string()).fill_null(empty), empty, newline
    )
    return from_binary(terminated, np.uint8)


def code_points(data: np.ndarray) -> np.ndarray:
    """Decode UTF-8 bytes into Unicode code points."""
    return np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")


def _words_from_mask(data: np.ndarray, offsets: np.ndarray, mask: np.ndarray) -> Words:
    boundaries = np.flatnonzero(np.diff(mask, prepend=False))
    starts = boundaries[0::2].copy()
    ends = boundaries[1::2].copy()
    return Words(data, starts, ends, np.searchsorted(starts, offsets))


def _classify_code_point(code: int) -> int:
    character = chr(code)
    return (
        _SPACE
        if character.isspace()
        else _CHAR_TYPE_BY_CATEGORY.get(unicodedata.category(character)[0], _SIGN)
    )


def _classify_bytes(data: np.ndarray) -> np.ndarray:
    """Return the character type of each byte. Combining marks inherit the type of their base character."""
    char_types = np.frombuffer(
        bytearray(data).translate(bytes(map(_classify_code_point, range(256)))),
        np.uint8,
    )
    non_ascii = np.flatnonzero(data >= 0x80)
    codes = code_points(data[non_ascii])
    type_by_code = np.bincount(codes)
    unique_codes = np.flatnonzero(type_by_code)
    type_by_code[unique_codes] = [
        _classify_code_point(code) for code in unique_codes.tolist()
    ]
    char_types[non_ascii] = np.repeat(
        type_by_code[codes], 2 + (codes >= 0x800) + (codes >= 0x10000)
    )
    if _MARK in type_by_code[unique_codes]:
        return char_types[
            np.maximum.accumulate(
                np.where(char_types == _MARK, -1, np.arange(len(char_types)))
            )
        ]
    return char_types
