"""Tests for near-duplicate detection, validated against all-pairs Jaccard similarity."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    reference_connected_components,
    random_words,
    read_texts,
    with_conflicting_columns,
    apply_random_edits,
)
from tidemart.llm.arrays import lengths_to_offsets
from tidemart.llm.near_duplicates import (
    SHINGLES_PER_BLOCK,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tidemart.llm.queries import near_duplicates
from tidemart.llm.sketches import compute_similarity_sketches
from tidemart.operators.joins import BROADCAST_LIMIT_SETTING


def brute_force_groups(texts: dict, shingle_size: int) -> list[tuple]:
    shingles = {}
    for doc_id, text in texts.items():
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - shingle_size + 1, 1) if words else 0)
        shingles[doc_id] = {
            tuple(words[start : start + shingle_size]) for start in starts
        }
    edges = [
        (left_id, right_id)
        for (left_id, left), (right_id, right) in combinations(shingles.items(), 2)
        if not left.isdisjoint(right)
        and 100 * len(left & right) >= 80 * len(left | right)
    ]
    component_ids = reference_connected_components(shingles, edges)
    return sorted(
        (n, len(shingles[n]), component_ids[n], component_ids[n] == n) for n in shingles
    )


def make_near_duplicate_corpus() -> list:
    """Build variants above and below the threshold, an edit chain, duplicates and boilerplate."""
    rng = random.Random(1)
    base = random_words(rng, 100)
    boilerplate = random_words(rng, 80)
    chain = [random_words(rng, 120)]
    for _ in range(30):
        chain.append(apply_random_edits(rng, chain[-1], 2))
    variants = [apply_random_edits(rng, base, rng.randrange(9)) for _ in range(200)]
    pages = [boilerplate + random_words(rng, rng.randrange(5, 40)) for _ in range(100)]
    edited_copies = [
        apply_random_edits(rng, words, 1) for words in rng.sample(variants + pages, 40)
    ]
    texts = [
        " ".join(words)
        for words in chain + variants + pages + edited_copies + [base] * 20
    ]
    texts += EDGE_CASE_TEXTS * 2 + ["one two", "two one", "la la la la la la"]
    return rng.sample(texts, len(texts))


@pytest.mark.parametrize("block_shingles", [SHINGLES_PER_BLOCK, 3_000])
def test_components_match_brute_force(spark, tiny_batches, block_shingles):
    texts = make_near_duplicate_corpus()
    actual = near_duplicate_groups(
        make_documents_df(spark, texts), block_shingles=block_shingles
    )
    assert sorted(map(tuple, actual.collect())) == brute_force_groups(
        dict(enumerate(texts)), 5
    )


def test_salted_and_shuffle_joins_match_brute_force(spark, small_keys_are_hot, setting):
    setting(BROADCAST_LIMIT_SETTING, "0")
    texts = make_near_duplicate_corpus()[:150]
    actual = near_duplicate_groups(
        make_documents_df(spark, texts), 4, block_shingles=3_000
    )
    assert sorted(map(tuple, actual.collect())) == brute_force_groups(
        dict(enumerate(texts)), 4
    )


def test_similarity_threshold_is_inclusive(spark):
    doc_specs = [("a", 100), ("a", 80), ("b", 100), ("b", 79)]
    texts = [
        " ".join(f"{prefix}{n}" for n in range(size)) for prefix, size in doc_specs
    ]
    actual = sorted(
        near_duplicate_groups(
            make_documents_df(spark, texts), shingle_words=1
        ).collect()
    )
    assert [row.component_id for row in actual] == [0, 0, 2, 3]


@pytest.mark.parametrize("size", [1, 4, 40, 2000])
def test_sketches_have_no_empty_bins_and_estimate_jaccard_similarity(size):
    elements = np.random.default_rng(size).integers(
        2**63, size=(200, 3 * size), dtype=np.uint64
    )
    offsets = lengths_to_offsets(np.full(200, 2 * size))
    left_sketches = compute_similarity_sketches(
        elements[:, : 2 * size].ravel(), offsets, 160
    )
    right_sketches = compute_similarity_sketches(
        elements[:, size:].ravel(), offsets, 160
    )
    assert left_sketches.max() < 2**63
    estimates = (left_sketches == right_sketches).mean(axis=1)
    assert estimates.mean() == pytest.approx(1 / 3, abs=0.01)
    assert estimates.std() < 1.15 * np.sqrt(2 / 9 / 160)


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    texts = ["a b", "A  b", "a b", "c", "c", None, None, "a b", "a b"]
    docs = make_documents_df(spark, texts, [2, 1, 1, 3, 3, 4, 5, None, None]).select(
        "text", "doc_id"
    )
    docs = with_conflicting_columns(docs, "kept", "rows", "component_id")
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert Counter(row.doc_id for row in deduped_df.collect()) == {
        1: 1,
        3: 1,
        4: 1,
        5: 1,
        None: 2,
    }
    assert drop_near_duplicates(make_documents_df(spark, [])).collect() == []


def test_query_uses_four_word_shingles(spark, sample_data):
    actual = sorted(map(tuple, near_duplicates(spark, sample_data).collect()))
    assert actual == brute_force_groups(read_texts(sample_data), 4)
