"""Word-level sparse suffix arrays for a batch of texts or a slice of the corpus's suffixes.

A window is a word n-gram of the minimum passage length, and a key is a shorter n-gram. A window's
minimizer is the position of its key with the lowest hash. Identical windows select the same
relative position, so only suffixes that start at minimizers need to be stored and compared.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tidemart.llm.arrays import (
    segment_sums,
    lengths_to_parent_indices,
    concat_ranges,
    find_run_offsets,
)
from tidemart.llm.batches import Columns
from tidemart.llm.words import Words, rolling_hashes

SUFFIX_SCHEMA = (
    "key long, first_word int, lead int, echo int, start_byte int, end_byte int"
)
MATCH_SCHEMA = "first_word int, end_word int, is_later boolean, key long, window long"

_ALONE, _FIRST, _LATER = range(3)
_POSITION_MASK = np.uint64(2**32 - 1)


@dataclass(frozen=True)
class SparseSuffixes:
    window_words: int
    key_words: int

    def select(self, batch: pa.RecordBatch) -> Columns:
        """Select the suffix at each minimizer, with the excerpt spanning the windows that share it.

        The excerpt starts at `first_word`, and the suffix starts `lead` words later. Periodic text
        has a minimizer in every period. Only the first two are retained, and `echo` on the second
        counts the additional windows it represents.
        """
        words = Words.of(batch["text"], lower=False)
        word_hashes = words.hashes()
        keys = rolling_hashes(word_hashes, self.key_words)
        window_starts, _ = words.run_starts(self.window_words)
        minimizers = _sliding_window_argmin(
            keys, self.window_words - self.key_words + 1
        )[window_starts]
        run_offsets = find_run_offsets(minimizers)
        row_indices = (
            np.searchsorted(words.bounds, window_starts[run_offsets[:-1]], "right") - 1
        )
        run_hashes = segment_sums(
            rolling_hashes(word_hashes, self.window_words)[window_starts], run_offsets
        )
        selected_runs = np.flatnonzero(
            concat_ranges(0, np.diff(find_run_offsets(row_indices, run_hashes))) < 2
        )
        run_starts = run_offsets[selected_runs]
        run_ends = run_offsets[selected_runs + 1]
        row_indices = row_indices[selected_runs]
        first_starts = window_starts[run_starts]
        last_starts = window_starts[run_ends - 1]
        suffix_starts = minimizers[run_starts]
        return {
            "doc_id": batch["doc_id"].take(row_indices),
            "text_hash": batch["text_hash"].take(row_indices),
            "key": keys[suffix_starts].view(np.int64),
            "first_word": first_starts - words.bounds[row_indices],
            "lead": suffix_starts - first_starts,
            "echo": np.append(run_starts[1:], run_offsets[-1]) - run_ends,
            "start_byte": words.starts[first_starts] - words.text_starts[row_indices],
            "end_byte": words.ends[last_starts + self.window_words - 1]
            - words.text_starts[row_indices],
        }

    def match(self, suffixes: pa.RecordBatch) -> Columns:
        """Find the spans in each suffix's excerpt whose windows also occur in another excerpt.

        `is_later` marks spans whose windows also occur earlier in the corpus. For keys split across
        slices (`is_split`), the first occurrence of each window is also returned with its `key` and
        `window` hash for cross-slice comparison.
        """
        sort_columns = ["doc_id", "text_hash", "first_word"]
        suffixes = suffixes.sort_by([(name, "ascending") for name in sort_columns])
        suffixes = suffixes.take(
            find_run_offsets(*(suffixes[name].to_numpy() for name in sort_columns))[:-1]
        )
        words = Words.of(suffixes["excerpt"], lower=False)
        window_starts, window_counts = words.run_starts(self.window_words)
        row_indices = lengths_to_parent_indices(window_counts)
        states = self._states(words, suffixes["lead"].to_numpy())[window_starts]
        span_starts = concat_ranges(suffixes["first_word"].to_numpy(), window_counts)
        span_ends = span_starts + self.window_words
        span_ends[np.cumsum(window_counts) - 1] += suffixes["echo"].to_numpy()

        run_offsets = find_run_offsets(row_indices, states)
        is_repeated = states[run_offsets[:-1]] != _ALONE
        is_split = suffixes["is_split"].to_numpy(zero_copy_only=False)
        unresolved_windows = np.flatnonzero(is_split[row_indices] & (states != _LATER))
        first_windows = np.concatenate(
            [run_offsets[:-1][is_repeated], unresolved_windows]
        )
        last_windows = np.concatenate(
            [run_offsets[1:][is_repeated] - 1, unresolved_windows]
        )
        is_resolved = np.arange(len(first_windows)) < is_repeated.sum()
        window_hashes = np.zeros(len(first_windows), np.uint64)
        if len(unresolved_windows):
            window_hashes = rolling_hashes(words.hashes(), self.window_words)[
                window_starts[first_windows]
            ]
        return {
            "doc_id": suffixes["doc_id"].take(row_indices[first_windows]),
            "text_hash": suffixes["text_hash"].take(row_indices[first_windows]),
            "first_word": span_starts[first_windows],
            "end_word": span_ends[last_windows],
            "is_later": states[first_windows] == _LATER,
            "key": pa.array(
                suffixes["key"].to_numpy()[row_indices[first_windows]], mask=is_resolved
            ),
            "window": pa.array(window_hashes.view(np.int64), mask=is_resolved),
        }

    def _states(self, words: Words, left_lengths: np.ndarray) -> np.ndarray:
        """Classify the window at each excerpt word as unique, a first occurrence or a later one.

        Two windows are equal if they match far enough on both sides of their minimizers.
        """
        codes = words.strings().dictionary_encode().indices.to_numpy() + 1
        suffix_starts = words.bounds[:-1] + left_lengths
        right_lengths = words.counts() - left_lengths
        max_left_length = self.window_words - self.key_words
        forward = _SortedSuffixes(
            codes, suffix_starts[:, None] + np.arange(self.window_words), right_lengths
        )
        backward = _SortedSuffixes(
            codes,
            suffix_starts[:, None] - np.arange(max_left_length + 1),
            left_lengths + 1,
        )
        states = np.full(len(codes), _ALONE, np.int8)
        for left_length in range(max_left_length + 1):
            right_length = self.window_words - left_length
            row_indices = np.flatnonzero(
                (left_lengths >= left_length) & (right_lengths >= right_length)
            )
            window_ids = forward.classes(row_indices, right_length) * len(
                left_lengths
            ) + backward.classes(row_indices, left_length + 1)
            _, first_indices, counts = np.unique(
                window_ids, return_index=True, return_counts=True
            )
            states[suffix_starts[row_indices] - left_length] = _LATER
            states[suffix_starts[row_indices[first_indices]] - left_length] = np.where(
                counts > 1, _FIRST, _ALONE
            )
        return states


class _SortedSuffixes:
    """Rank and longest common prefix (LCP) arrays for suffixes read in one direction."""

    def __init__(self, codes: np.ndarray, places: np.ndarray, lengths: np.ndarray):
        in_bounds = np.arange(places.shape[1]) < lengths[:, None]
        suffixes = codes.take(places, mode="clip") * in_bounds
        order = np.argsort(suffixes.view(f"S{suffixes[0].nbytes}")[:, 0])
        sorted_suffixes = suffixes[order]
        lcp = np.logical_and.accumulate(
            sorted_suffixes[1:] == sorted_suffixes[:-1], axis=1
        ).sum(axis=1)
        self._agreeing = np.concatenate([[places.shape[1]], lcp])
        self._ranks = np.argsort(order)

    def classes(self, row_indices: np.ndarray, prefix_length: int) -> np.ndarray:
        """Return equivalence class IDs that group suffixes by their first `prefix_length` words."""
        return np.cumsum(self._agreeing < prefix_length)[self._ranks[row_indices]]


def _sliding_window_argmin(keys: np.ndarray, window_size: int) -> np.ndarray:
    """Return the index of each window's leftmost minimum key, comparing only the upper 32 bits."""
    minima = keys & ~_POSITION_MASK | np.arange(len(keys), dtype=np.uint64)
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        minima = np.minimum(minima[:-step], minima[step:])
        current_size = current_size + step
    return (minima & _POSITION_MASK).view(np.int64)
