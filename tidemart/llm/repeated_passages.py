"""Passage-level corpus deduplication using a sparse suffix array.

About one in eighteen suffixes is sampled. Spark groups them by their leading key, and each task
sorts its suffixes, compares adjacent ones and extends matches in both directions. Excerpts are
shuffled only for keys that occur more than once. Hot keys are salted across several slices, and
only each slice's first occurrence of a window is compared across slices. No passage is missed.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    pmod,
    row_number,
    sort_array,
    struct,
    xxhash64,
)

from tidemart.llm.arrays import (
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    flatten_binary_array,
    segment_sums,
    find_run_offsets,
)
from tidemart.llm.batches import Columns, select_id_and_text, map_batches, map_groups
from tidemart.llm.scratch import shuffle_cleanup
from tidemart.llm.suffixes import MATCH_SCHEMA, SUFFIX_SCHEMA, SparseSuffixes
from tidemart.llm.words import Words
from tidemart.operators.hot_keys import skew_join
from tidemart.sources.workspace import materialize

MIN_WORDS = 50
SUFFIXES_PER_SLICE = 10_000

_DOCUMENT_KEYS = ["doc_id", "text_hash"]
_DOCUMENT_SCHEMA = "doc_id long, text_hash int"
_EXCERPT_SCHEMA = (
    f"{_DOCUMENT_SCHEMA}, key long, first_word int, lead int, echo int, "
    "slice long, is_split boolean, excerpt binary"
)
_RESULT_SCHEMA = (
    "doc_id long, n_words long, repeated_words long, removed_words long, "
    "passages array<struct<first_word: long, end_word: long>>, text string"
)


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    slice_suffixes: int = SUFFIXES_PER_SLICE,
) -> DataFrame:
    """Return each row's `doc_id` and `text`, removing passages that occur earlier in the corpus.

    Words are split on ASCII whitespace and compared exactly. A word is repeated if it is part of
    `min_words` consecutive words that also occur elsewhere, including in the same text. The word
    and its trailing whitespace are removed if that sequence occurs under a lower ID or earlier in
    the same text. The result also includes `n_words`, `repeated_words`, `removed_words` and the
    repeated `passages` as [`first_word`, `end_word`) ranges. `slice_suffixes` only affects
    per-task memory use.

    Null texts are returned as empty strings. Rows with a null ID are excluded from matching. Rows
    with the same ID and text count as one document and get the same result. Other columns are not
    read.
    """
    if min_words < 1:
        raise ValueError("a passage has at least one word")
    suffix_array = SparseSuffixes(min_words, key_words=max(min_words // 3, 1))
    texts = select_id_and_text(docs).withColumn("text_hash", F.hash("text"))
    with shuffle_cleanup(docs.sparkSession):
        suffixes = map_batches(
            texts.dropna(), suffix_array.select, f"{_DOCUMENT_SCHEMA}, {SUFFIX_SCHEMA}"
        )
        shared_suffixes = materialize(
            _find_shared_suffixes(materialize(suffixes, "suffixes"), slice_suffixes),
            "wanted",
        )
        excerpts = map_batches(
            texts.join(shared_suffixes, _DOCUMENT_KEYS),
            _extract_excerpts,
            _EXCERPT_SCHEMA,
        )
        matches = map_groups(
            excerpts,
            ["slice"],
            suffix_array.match,
            f"{_DOCUMENT_SCHEMA}, {MATCH_SCHEMA}",
        )
        spans = materialize(
            _collect_repeated_spans(materialize(matches, "matches")), "stretches"
        )
    texts_with_spans = texts.join(spans, _DOCUMENT_KEYS, "left")
    return map_batches(texts_with_spans, _remove_repeated_spans, _RESULT_SCHEMA)


def _find_shared_suffixes(suffixes: DataFrame, slice_suffixes: int) -> DataFrame:
    """Collect each document's `suffixes` with non-unique keys and assign each to a `slice`."""
    shared_keys = materialize(
        suffixes.groupBy("key").count().filter("count > 1"), "shared-keys"
    )
    (num_suffixes,) = shared_keys.agg(F.sum("count")).first()
    num_salts = ceil(2 * col("count") / slice_suffixes)
    salt = pmod(xxhash64("doc_id", "first_word"), num_salts)
    suffix = struct(
        *(name for name in suffixes.columns if name not in _DOCUMENT_KEYS),
        pmod(
            xxhash64("key", salt), math.ceil((num_suffixes or 1) / slice_suffixes)
        ).alias("slice"),
        (num_salts > 1).alias("is_split"),
    )
    by_document = skew_join(suffixes, shared_keys, ["key"]).groupBy(*_DOCUMENT_KEYS)
    return by_document.agg(collect_set(suffix).alias("suffixes"))


def _extract_excerpts(batch: pa.RecordBatch) -> Columns:
    row_indices, suffixes = _unnest(batch["suffixes"])
    data, offsets = flatten_binary_array(batch["text"])
    starts, ends = (
        offsets[row_indices] + suffixes[name].to_numpy()
        for name in ("start_byte", "end_byte")
    )
    excerpts = [data[start:end] for start, end in zip(starts.tolist(), ends.tolist())]
    doc_columns = {name: batch[name].take(row_indices) for name in _DOCUMENT_KEYS}
    return {**doc_columns, **suffixes, "excerpt": excerpts}


def _collect_repeated_spans(matches: DataFrame) -> DataFrame:
    """Collect each document's repeated spans into `stretches`.

    A window that needs a cross-slice comparison has at most one row per slice.
    """
    window_spec = Window.partitionBy("key", "window")
    cross_slice_matches = (
        matches.filter("window IS NOT NULL")
        .withColumn(
            "is_later",
            row_number().over(window_spec.orderBy(*_DOCUMENT_KEYS, "first_word")) > 1,
        )
        .withColumn("copies", count("*").over(window_spec))
        .filter("copies > 1")
        .drop("copies")
    )
    by_document = (
        matches.filter("window IS NULL")
        .union(cross_slice_matches)
        .groupBy(*_DOCUMENT_KEYS)
    )
    span = struct("first_word", "end_word", "is_later")
    return by_document.agg(sort_array(collect_list(span)).alias("stretches"))


def _remove_repeated_spans(batch: pa.RecordBatch) -> Columns:
    words = Words.of(batch["text"], lower=False)
    row_indices, spans = _unnest(batch["stretches"])
    starts, ends, is_later = (
        column.to_numpy(zero_copy_only=False) for column in spans.values()
    )
    starts = starts + words.bounds[row_indices]
    ends = ends + words.bounds[row_indices]
    repeated_mask = _build_coverage_mask(starts, ends, len(words.starts))
    removal_mask = _build_coverage_mask(
        starts[is_later], ends[is_later], len(words.starts)
    )

    row_indices, starts, ends = _find_marked_runs(repeated_mask, words)
    passages = {
        "first_word": starts - words.bounds[row_indices],
        "end_word": ends - words.bounds[row_indices],
    }
    passages = pa.record_batch(passages).to_struct_array()
    return {
        "doc_id": batch["doc_id"],
        "n_words": words.counts(),
        "repeated_words": segment_sums(repeated_mask, words.bounds),
        "removed_words": segment_sums(removal_mask, words.bounds),
        "passages": to_list_array(passages, np.searchsorted(starts, words.bounds)),
        "text": _remove_words(removal_mask, words),
    }


def _remove_words(removal_mask: np.ndarray, words: Words) -> pa.Array:
    """Return the texts with the marked words and their trailing whitespace removed."""
    row_indices, run_starts, run_ends = _find_marked_runs(removal_mask, words)
    text_offsets = np.append(words.text_starts, len(words.data))
    at_text_end = run_ends == words.bounds[row_indices + 1]
    byte_starts = words.starts[run_starts]
    byte_ends = np.where(
        at_text_end, text_offsets[row_indices + 1], words.starts[run_ends - at_text_end]
    )
    retained_data = b"".join(
        words.data[start:end]
        for start, end in zip([0, *byte_ends], [*byte_starts, len(words.data)])
    )
    removed_lengths = segment_sums(
        byte_ends - byte_starts, np.searchsorted(run_starts, words.bounds)
    )
    return to_binary_array(
        retained_data, lengths_to_offsets(np.diff(text_offsets) - removed_lengths)
    ).view(pa.string())


def _build_coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:-1]) > 0


def _find_marked_runs(
    mask: np.ndarray, words: Words
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, start and exclusive end of each run of marked words."""
    row_indices = words.texts()
    offsets = find_run_offsets(mask, row_indices)
    is_marked = mask[offsets[:-1]]
    return (
        row_indices[offsets[:-1][is_marked]],
        offsets[:-1][is_marked],
        offsets[1:][is_marked],
    )


def _unnest(list_array: pa.Array) -> tuple[np.ndarray, dict[str, pa.Array]]:
    """Flatten lists of structs into parent row indices and one column per struct field."""
    structs = list_array.flatten()
    row_indices = np.repeat(
        np.arange(len(list_array)), list_array.value_lengths().fill_null(0).to_numpy()
    )
    return row_indices, dict(zip(structs.type.names, structs.flatten()))
