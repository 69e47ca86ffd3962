"""Tokenize a batch of texts into words and shingles, each represented by a 64-bit hash."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from adtally.llm.ragged import RaggedArray, sizes_to_offsets, concat_ranges

SPACE = ord(" ")

# Byte translation tables that lower-case A-Z and map every separator to a space.
WHITESPACE_TRANSLATION = bytes(
    SPACE if 0x09 <= byte <= 0x0D else byte for byte in range(256)
).lower()
PUNCTUATION_TRANSLATION = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else SPACE for byte in range(256)
).lower()
NON_ASCII_PUNCTUATION = r"[^\x00-\x7F\pL\pM\pN]"

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN, FIRST_MIXER, SECOND_MIXER = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)

LOW_BYTE_MASKS = np.array([256**num_bytes - 1 for num_bytes in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on unsigned 64-bit integers that maps zero to zero."""
    values = (values ^ (values >> 30)) * FIRST_MIXER
    values = (values ^ (values >> 27)) * SECOND_MIXER
    return values ^ (values >> 31)


class WordSpans(NamedTuple):
    """The byte ranges of the words in ``data``, grouped into their source texts by ``offsets``."""

    data: bytes
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    def hashes(self, prefix_bytes: int | None = None) -> RaggedArray:
        """Hash each word, or only its first ``prefix_bytes`` bytes. Words are read in eight-byte blocks."""
        lengths = (
            self.lengths
            if prefix_bytes is None
            else np.minimum(self.lengths, prefix_bytes)
        )
        blocks = np.ndarray(
            len(self.data) + 1, "<u8", self.data + bytes(8), strides=(1,)
        )
        hashes = (
            mix64(blocks[self.starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)])
            + lengths.astype(np.uint64) * GOLDEN
        )

        long_words = np.flatnonzero(lengths > 8)
        tail_counts = (lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, tail_counts)
        byte_offsets = 8 * concat_ranges(1, tail_counts)
        tail_blocks = (
            blocks[self.starts[word_indices] + byte_offsets]
            & LOW_BYTE_MASKS[np.minimum(lengths[word_indices] - byte_offsets, 8)]
        )
        hashes[long_words] += np.add.reduceat(
            mix64(mix64(tail_blocks) + byte_offsets.astype(np.uint64)),
            sizes_to_offsets(tail_counts)[:-1],
        )
        return RaggedArray(mix64(hashes), self.offsets)


def _split(texts: pa.Array, translation: bytes) -> WordSpans:
    padded = RaggedArray.of_bytes(
        pc.binary_join_element_wise(texts.cast(pa.binary()), b"", b" ")
    )
    data = padded.values.tobytes().translate(translation)
    boundaries = np.flatnonzero(
        np.diff(np.frombuffer(data, np.uint8) != SPACE, prepend=False)
    )
    starts = boundaries[::2].copy()
    return WordSpans(
        data, starts, boundaries[1::2] - starts, np.searchsorted(starts, padded.offsets)
    )


def split_on_whitespace(texts: pa.Array) -> WordSpans:
    """Split texts on ASCII whitespace and lower-case A-Z. A null text has no words."""
    return _split(texts, WHITESPACE_TRANSLATION)


def split_alphanumeric(texts: pa.Array) -> WordSpans:
    """Split texts into lower-cased Unicode alphanumeric words, dropping punctuation. A null text has no words."""
    return _split(
        pc.utf8_lower(pc.replace_substring_regex(texts, NON_ASCII_PUNCTUATION, " ")),
        PUNCTUATION_TRANSLATION,
    )


def hash_shingles(words: RaggedArray, size: int) -> RaggedArray:
    """Hash every shingle of ``size`` words, in order. A shorter row yields one shingle, and an empty row none."""
    starts = words.offsets[:-1] + np.arange(len(words)) * (size - 1)
    num_positions = len(words.values) + len(words) * (size - 1)
    padded = np.zeros(num_positions + size, np.uint64)
    padded[concat_ranges(starts, words.sizes)] = words.values

    rolling_hashes = padded[:num_positions].copy()
    for shift in range(1, size):
        rolling_hashes *= GOLDEN
        rolling_hashes += padded[shift : shift + num_positions]
    shingle_counts = np.maximum(words.sizes - size + 1, words.sizes > 0)
    return RaggedArray(
        mix64(rolling_hashes[concat_ranges(starts, shingle_counts)]),
        sizes_to_offsets(shingle_counts),
    )
