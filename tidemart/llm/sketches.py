"""Batch computation of shingle sets and their fast similarity sketches.

See Dahlgaard, Knudsen and Thorup, "Fast Similarity Sketching", 2017.
"""

import numpy as np
import pyarrow as pa

from tidemart.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    find_run_offsets,
    mix64,
)
from tidemart.llm.words import Words, rolling_hashes

_EMPTY_BIN = np.iinfo(np.uint64).max
_ROUND_BITS = 16


def compute_shingle_sets(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct 64-bit shingle hashes as a flat array with per-text offsets.

    A non-blank text with fewer than `shingle_words` words yields one shingle of all its words.
    """
    words = Words.of(texts)
    word_counts = words.counts()
    padded_offsets = lengths_to_offsets(word_counts + shingle_words - 1)
    padded_hashes = np.zeros(padded_offsets[-1], np.uint64)
    padded_hashes[concat_ranges(padded_offsets[:-1], word_counts)] = words.hashes()
    shingle_counts = np.maximum(word_counts - shingle_words + 1, word_counts > 0)
    shingles = rolling_hashes(padded_hashes, shingle_words)[
        concat_ranges(padded_offsets[:-1], shingle_counts)
    ]
    offsets = lengths_to_offsets(shingle_counts)
    for text_shingles in np.split(shingles, offsets[1:-1]):
        text_shingles.sort()
    distinct_indices = find_run_offsets(
        shingles, lengths_to_parent_indices(shingle_counts)
    )[:-1]
    return shingles[distinct_indices], np.searchsorted(distinct_indices, offsets)


def compute_similarity_sketches(
    elements: np.ndarray, offsets: np.ndarray, num_bins: int
) -> np.ndarray:
    """Compute a similarity sketch with `num_bins` bins for each set.

    Two sketches match in any given bin with probability equal to the sets' Jaccard similarity.
    Each round hashes every element to a bin and a value. A bin keeps the minimum value from the
    earliest round that hits it, so a sketch is complete once all bins are filled. After `num_bins`
    rounds, each further round assigns all elements to one bin, so non-empty sets fill every bin.
    """
    sketches = np.full((len(offsets) - 1, num_bins), _EMPTY_BIN)
    set_indices = lengths_to_parent_indices(np.diff(offsets))
    for round_index, seed in enumerate(
        np.arange(1, 2 * num_bins + 1, dtype=np.uint64) * GOLDEN_GAMMA
    ):
        if not len(elements):
            break
        hashes = mix64(elements + seed)
        bins = (
            (hashes % num_bins).view(np.int64)
            if round_index < num_bins
            else round_index - num_bins
        )
        values = round_index << (64 - _ROUND_BITS) | hashes >> _ROUND_BITS
        np.minimum.at(sketches.reshape(-1), set_indices * num_bins + bins, values)
        has_empty_bins = (sketches == _EMPTY_BIN).any(axis=1)[set_indices]
        elements = elements[has_empty_bins]
        set_indices = set_indices[has_empty_bins]
    return sketches


def compute_lsh_buckets(sketches: np.ndarray, num_bands: int) -> np.ndarray:
    """Return one LSH bucket per sketch and band, hashed from the band's position and values."""
    num_sets, num_bins = sketches.shape
    bin_hashes = mix64(sketches + np.arange(num_bins, dtype=np.uint64) * GOLDEN_GAMMA)
    return bin_hashes.reshape(num_sets, num_bands, num_bins // num_bands).sum(axis=2)
