"""Vectorized tokenization and hashing of text batches, without a Python object per word."""

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tidemart.llm.arrays import (
    GOLDEN_GAMMA,
    to_binary_array,
    lengths_to_offsets,
    flatten_binary_array,
    segment_sums,
    lengths_to_parent_indices,
    concat_ranges,
    mix64,
)


def _build_translation_table(byte_class: bytes) -> bytes:
    """Build a translation table that maps bytes matching `byte_class` to 1 and the rest to 0."""
    return bytes(
        re.fullmatch(byte_class, bytes([byte])) is not None for byte in range(256)
    )


NON_SPACE = _build_translation_table(rb"[^\x20\x09-\x0D]")
# ASCII digits and letters, plus all non-ASCII characters.
ALPHANUMERIC = _build_translation_table(rb"[0-9A-Za-z\x80-\xFF]")

_LOW_BYTE_MASKS = np.array(
    [2 ** (8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


@dataclass(frozen=True)
class Words:
    """A tokenized batch of texts, stored as offsets into a shared byte buffer.

    Word `w` is `data[starts[w]:ends[w]]`, and text `t` spans words `bounds[t]:bounds[t + 1]`.
    """

    data: bytes
    in_word: np.ndarray
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, alphabet: bytes = NON_SPACE, lower: bool = True
    ) -> "Words":
        """Tokenize texts into maximal runs of `alphabet` bytes. `lower` lowercases A-Z only."""
        data, byte_offsets = flatten_binary_array(texts)
        in_word = np.frombuffer(data.translate(alphabet), bool)
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[byte_offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        bounds = np.searchsorted(starts, byte_offsets)
        return cls(
            data.lower() if lower else data,
            in_word,
            byte_offsets[:-1],
            starts,
            ends,
            bounds,
        )

    def counts(self) -> np.ndarray:
        """Return the word count of each text."""
        return np.diff(self.bounds)

    def texts(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return lengths_to_parent_indices(self.counts())

    def positions(self) -> np.ndarray:
        """Return each word's zero-based position within its text."""
        return concat_ranges(0, self.counts())

    def strings(self) -> pa.Array:
        word_bytes = np.frombuffer(self.data, np.uint8)[self.in_word]
        return to_binary_array(
            word_bytes, lengths_to_offsets(self.ends - self.starts)
        ).view(pa.string())

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each full word, reading it in eight-byte chunks."""
        uint64_view = np.ndarray(
            len(self.data) + 1, "<u8", self.data + bytes(8), strides=(1,)
        )

        def hash_chunk(start: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
            chunk = uint64_view[start] & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
            return mix64(chunk + remaining_bytes.view(np.uint64) * GOLDEN_GAMMA)

        lengths = self.ends - self.starts
        hashes = hash_chunk(self.starts, lengths)
        long_words = np.flatnonzero(lengths > 8)
        tail_chunk_counts = (lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, tail_chunk_counts)
        offsets = 8 * concat_ranges(1, tail_chunk_counts)
        tail_hashes = hash_chunk(
            self.starts[word_indices] + offsets, lengths[word_indices] - offsets
        )
        hashes[long_words] = mix64(
            hashes[long_words]
            + segment_sums(tail_hashes, lengths_to_offsets(tail_chunk_counts))
        )
        return hashes

    def run_starts(self, ngram_size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word index of each n-gram within a text, and n-gram counts per text."""
        ngram_counts = np.maximum(self.counts() - ngram_size + 1, 0)
        return concat_ranges(self.bounds[:-1], ngram_counts), ngram_counts


def rolling_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Compute an order-sensitive hash of each sliding window of `window_size` hashes."""
    return mix64(_polynomial_hashes(hashes, window_size))


def _polynomial_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Evaluate each window as a polynomial in `GOLDEN_GAMMA` by combining half-size windows."""
    if window_size == 1:
        return hashes
    if window_size % 2:
        return (
            _polynomial_hashes(hashes, window_size - 1)[:-1] * GOLDEN_GAMMA
            + hashes[window_size - 1 :]
        )
    half = window_size // 2
    half_hashes = _polynomial_hashes(hashes, half)
    return (
        half_hashes[:-half] * pow(int(GOLDEN_GAMMA), half, 2**64) + half_hashes[half:]
    )
