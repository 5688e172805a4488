"""License detection using an exact set-containment join of text blocks with notice templates.

A block matches a template if it contains at least a given fraction of the template's distinct
words. Words are sorted by ascending corpus frequency, so that the prefix, length and positional
filters of Xiao et al. ("Efficient Similarity Joins for Near Duplicate Detection", 2008) leave few
candidate pairs to verify, with no false negatives.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Null and
empty texts have no words. Only `doc_id` and `text` are read.
"""

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_min,
    array_union,
    broadcast,
    coalesce,
    col,
    collect_set,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    try_divide,
    when,
)

from tidemart.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    find_run_offsets,
)
from tidemart.llm.batches import Columns, select_id_and_text, map_batches
from tidemart.llm.license_templates import PHRASES, TEMPLATES, LicenseTemplate
from tidemart.llm.words import ALPHANUMERIC, Words
from tidemart.operators.joins import join_null_safe

MIN_CONTAINMENT = 0.8


def scan_licenses(
    docs: DataFrame,
    phrases: Mapping[str, str] = PHRASES,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_containment: float = MIN_CONTAINMENT,
) -> DataFrame:
    """Return the `find_phrases` columns plus license `labels` and a `score` for each row.

    `labels` is the sorted union of the phrase and template labels. Within a template family, each
    block keeps only the template that best matches its word order, so an unrelated "sa" near a
    CC BY notice does not make it CC BY-SA. The score is 1 if a phrase matches, otherwise the highest
    template containment, or 0 with no match. Rows with the same id, including null, share their
    template matches.
    """
    best_match = F.max(
        struct("in_order", "containment", "shared_words", "label")
    ).alias("best")
    template_matches = (
        match_templates(docs, templates, min_containment)
        .groupBy("doc_id", "first_word", "block_words", "family")
        .agg(best_match)
        .groupBy("doc_id")
        .agg(
            collect_set("best.label").alias("noticed"),
            F.max("best.containment").alias("score"),
        )
    )
    labels = array_union("places.label", coalesce("noticed", array()))
    score = when(size("places") > 0, 1.0).otherwise(coalesce("score", lit(0.0)))
    return join_null_safe(
        find_phrases(docs, phrases), template_matches, ["doc_id"], "left"
    ).select(
        "doc_id",
        "n_words",
        "places",
        sort_array(labels).alias("labels"),
        score.alias("score"),
    )


def find_phrases(docs: DataFrame, phrases: Mapping[str, str] = PHRASES) -> DataFrame:
    """Return each row's `doc_id`, `n_words` and exact phrase matches (`places`).

    Each match has the zero-based position of its first `word` and the phrase's `label`.
    """
    phrase_words = [_tokenize_text(phrase) for phrase in phrases]
    vocabulary = sorted(set().union(*phrase_words))
    labels = pa.array(phrases.values(), pa.string())

    def find_matches(batch: pa.RecordBatch) -> Columns:
        words, tokens = _tokenize(batch, vocabulary)
        is_match_start = np.zeros((len(tokens), len(phrase_words)), bool)
        for phrase_id, phrase in enumerate(phrase_words):
            starts, _ = words.run_starts(len(phrase))
            for offset, word in enumerate(phrase):
                starts = starts[tokens[starts + offset] == vocabulary.index(word)]
            is_match_start[starts, phrase_id] = True
        starts, phrase_ids = np.nonzero(is_match_start)
        matches = pa.record_batch(
            {"word": words.positions()[starts], "label": labels.take(phrase_ids)}
        )
        return {
            "doc_id": batch["doc_id"],
            "n_words": words.counts(),
            "places": to_list_array(
                matches.to_struct_array(), np.searchsorted(starts, words.bounds)
            ),
        }

    schema = (
        "doc_id long, n_words long, places array<struct<word: long, label: string>>"
    )
    return map_batches(select_id_and_text(docs), find_matches, schema)


def match_templates(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_containment: float = MIN_CONTAINMENT,
) -> DataFrame:
    """Return every (block, template) pair whose containment is at least `min_containment`.

    A block is identified by `doc_id`, `first_word` and its length `block_words`. Each pair has the
    `template` index, `label`, `family`, `shared_words`, `containment` and `in_order`, the fraction
    of the template's bigrams present in the block (not used for filtering). The corpus is read
    twice and never shuffled. Duplicate rows produce duplicate matches.
    """
    if not templates or not 0 < min_containment <= 1:
        raise ValueError(
            "give at least one template, and a containment above 0 and at most 1"
        )
    texts = select_id_and_text(docs)
    vocabulary = _sort_by_frequency(
        texts, {word for t in templates for word in _tokenize_text(t.text)}
    )
    index = _build_prefix_index(templates, vocabulary, min_containment)
    probes = _build_candidate_blocks(texts, vocabulary, index).select(
        "*", posexplode("tokens").alias("position", "token")
    )
    # Safe to broadcast: the index has fewer rows than the templates have words.
    candidates = probes.join(
        broadcast(docs.sparkSession.createDataFrame(index)), ["block_words", "token"]
    )
    length_filter = size("tokens") >= col("needed")
    positional_filter = size("tokens") - col("position") >= col("needed")
    shared_tokens = array_intersect("tokens", "template_tokens")
    is_rarest_shared = array_min(shared_tokens) == col("token")
    shared_bigrams = size(array_intersect("bigrams", "template_bigrams"))
    bigram_containment = coalesce(
        try_divide(shared_bigrams, size("template_bigrams")), lit(1.0)
    )
    return (
        candidates.filter(length_filter & positional_filter)
        .filter(is_rarest_shared & (size(shared_tokens) >= col("needed")))
        .select(
            *("doc_id", "first_word", "block_words", "template", "label", "family"),
            size(shared_tokens).alias("shared_words"),
            (size(shared_tokens) / size("template_tokens")).alias("containment"),
            bigram_containment.alias("in_order"),
        )
    )


def get_block_length(template_length: int) -> int:
    """Return a template's block length. Blocks overlap by half, so a notice always fits in one."""
    return 2 ** math.ceil(math.log2(2 * template_length))


def _sort_by_frequency(texts: DataFrame, words: set[str]) -> list[str]:
    """Sort `words` by ascending corpus frequency."""
    vocabulary = sorted(words)

    def count_words(batch: pa.RecordBatch) -> Columns:
        _, tokens = _tokenize(batch, vocabulary)
        counts = np.bincount(tokens[tokens >= 0], minlength=len(vocabulary))
        return {"word": vocabulary, "uses": counts}

    counts = dict(
        map_batches(texts, count_words, "word string, uses long")
        .groupBy("word")
        .sum()
        .collect()
    )
    return sorted(vocabulary, key=lambda word: counts.get(word, 0))


def _build_prefix_index(
    templates: Sequence[LicenseTemplate], vocabulary: list[str], min_containment: float
) -> pa.Table:
    """Index each template by enough of its rarest tokens that any match must contain one."""
    ranks = {word: rank for rank, word in enumerate(vocabulary)}
    entries = []
    for template_id, template in enumerate(templates):
        words = _tokenize_text(template.text)
        sequence = np.array([ranks[word] for word in words])
        tokens = np.unique(sequence).tolist()
        min_overlap = math.ceil(Fraction(str(min_containment)) * len(tokens))
        entry = {
            "template": template_id,
            "label": template.label,
            "family": template.family or template.label,
            "block_words": get_block_length(len(words)),
            "template_tokens": tokens,
            "template_bigrams": np.unique(_encode_bigrams(sequence[:-1], sequence[1:])),
            "needed": min_overlap,
        }
        entries += [
            entry | {"token": token}
            for token in tokens[: len(tokens) - min_overlap + 1]
        ]
    return pa.Table.from_pylist(entries)


def _build_candidate_blocks(
    texts: DataFrame, vocabulary: list[str], index: pa.Table
) -> DataFrame:
    """Return blocks containing an indexed token, with template tokens (rarest first) and bigrams."""
    lengths = index["block_words"].to_numpy()
    prefix_tokens = index["token"].to_numpy()

    def extract_blocks(batch: pa.RecordBatch) -> Columns:
        words, tokens = _tokenize(batch, vocabulary)
        token_offsets = np.flatnonzero(tokens >= 0)
        positions = words.positions()
        tokens = tokens[token_offsets]
        entries = []
        for length in np.unique(lengths):
            # A word belongs to the block starting at its stride boundary and to the previous one.
            stride = length // 2
            aligned_starts = token_offsets - positions[token_offsets] % stride
            starts = np.stack(
                [
                    aligned_starts,
                    np.where(
                        positions[token_offsets] >= stride,
                        aligned_starts - stride,
                        aligned_starts,
                    ),
                ]
            )
            is_candidate = np.zeros(len(positions), bool)
            is_candidate[
                starts[:, np.isin(tokens, prefix_tokens[lengths == length])]
            ] = True
            block_idx, word_idx = np.nonzero(is_candidate[starts])
            entries.append(
                [
                    np.full(len(word_idx), length),
                    starts[block_idx, word_idx],
                    tokens[word_idx],
                ]
            )
        length, start, token = np.unique(np.hstack(entries), axis=1)
        offsets = find_run_offsets(length, start)
        length = length[offsets[:-1]]
        start = start[offsets[:-1]]
        row_indices = np.searchsorted(words.bounds, start, "right") - 1
        end = np.minimum(start + length, words.bounds[row_indices + 1])
        return {
            "doc_id": batch["doc_id"].take(row_indices),
            "first_word": positions[start],
            "block_words": length,
            "tokens": to_list_array(token, offsets),
            "bigrams": _extract_bigrams(start, end, token_offsets, tokens),
        }

    key_schema = "doc_id long, first_word long, block_words long"
    return map_batches(
        texts, extract_blocks, f"{key_schema}, tokens array<long>, bigrams array<long>"
    )


def _encode_bigrams(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return first.astype(np.int64) << 32 | second


def _extract_bigrams(
    starts: np.ndarray, ends: np.ndarray, token_offsets: np.ndarray, tokens: np.ndarray
) -> pa.Array:
    """Return the bigrams in each word range, formed from `tokens` at consecutive `token_offsets`."""
    bigram_starts = np.flatnonzero(np.diff(token_offsets) == 1)
    lower, upper = np.searchsorted(token_offsets[bigram_starts], [starts, ends - 1])
    indices = bigram_starts[concat_ranges(lower, upper - lower)]
    return to_list_array(
        _encode_bigrams(tokens[indices], tokens[indices + 1]),
        lengths_to_offsets(upper - lower),
    )


def _tokenize(batch: pa.RecordBatch, vocabulary: list[str]) -> tuple[Words, np.ndarray]:
    """Return a batch's words and their vocabulary indices (-1 if out of vocabulary)."""
    words = Words.of(batch["text"], ALPHANUMERIC)
    token_ids = pc.index_in(words.strings(), pa.array(vocabulary, pa.string()))
    return words, token_ids.fill_null(-1).to_numpy()


def _tokenize_text(text: str) -> list[str]:
    words = Words.of(pa.array([text]), ALPHANUMERIC).strings().to_pylist()
    if not words:
        raise ValueError(f"{text!r} has no words to look for")
    return words
