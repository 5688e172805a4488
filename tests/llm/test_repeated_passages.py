"""Tests for repeated passage removal against a brute-force n-gram reference."""

import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    random_words,
    read_texts,
    with_conflicting_columns,
    apply_random_edits,
)
from tidemart.llm.queries import repeated_passages
from tidemart.llm.repeated_passages import (
    MIN_WORDS,
    SUFFIXES_PER_SLICE,
    remove_repeated_passages,
)
from tidemart.llm.suffixes import SparseSuffixes


def assert_matches_brute_force(rows_by_id: dict, texts: dict, length: int) -> None:
    encoded = {doc_id: (text or "").encode() for doc_id, text in sorted(texts.items())}
    ngrams_by_id = {
        doc_id: list(zip(*(text.split()[offset:] for offset in range(length))))
        for doc_id, text in encoded.items()
    }
    ngram_counts = Counter(
        ngram for ngrams in ngrams_by_id.values() for ngram in ngrams
    )
    seen = set()
    assert rows_by_id.keys() == texts.keys()
    for doc_id, text in encoded.items():
        repeated, removed = set(), set()
        for start, ngram in enumerate(ngrams_by_id[doc_id]):
            repeated.update(range(start, start + length * (ngram_counts[ngram] > 1)))
            removed.update(range(start, start + length * (ngram in seen)))
            seen.add(ngram)
        words = re.findall(rb"\S+\s*", text)
        retained_words = [word for i, word in enumerate(words) if i not in removed]
        row = rows_by_id[doc_id]
        assert row[1:4] == (len(words), len(repeated), len(removed))
        assert [i for passage in row.passages for i in range(*passage)] == sorted(
            repeated
        )
        assert row.text.encode() == re.match(rb"\s*", text)[0] + b"".join(
            retained_words
        )


@pytest.mark.parametrize("slice_suffixes", [SUFFIXES_PER_SLICE, 20])
def test_removes_shared_passages_regardless_of_context(
    spark, tiny_batches, small_keys_are_hot, slice_suffixes
):
    rng = random.Random(1)
    passage = random_words(rng, 130)
    texts = EDGE_CASE_TEXTS[:-1] + ["la " * 200]
    for _ in range(120):
        start = rng.randrange(60)
        size = rng.choice([30, 49, 50, 51, 70])
        excerpt = apply_random_edits(
            rng, passage[start : start + size], rng.randrange(2)
        )
        words = (
            random_words(rng, rng.randrange(40))
            + excerpt
            + random_words(rng, rng.randrange(40))
        )
        texts.append("".join(rng.choice([" ", "\n", "  "]) + word for word in words))
    result_df = remove_repeated_passages(
        make_documents_df(spark, texts), slice_suffixes=slice_suffixes
    )
    assert_matches_brute_force(
        collect_by_id(result_df), dict(enumerate(texts)), MIN_WORDS
    )


@pytest.mark.parametrize(
    "length, slice_suffixes", [(1, 50), (7, SUFFIXES_PER_SLICE), (12, 30)]
)
def test_handles_ties_with_two_word_vocabulary(spark, length, slice_suffixes):
    rng = random.Random(length)
    texts = [" ".join(rng.choices("é🙂", k=size)) for size in range(70)]
    result_df = remove_repeated_passages(
        make_documents_df(spark, texts), length, slice_suffixes
    )
    assert_matches_brute_force(collect_by_id(result_df), dict(enumerate(texts)), length)


@pytest.mark.parametrize("slice_suffixes", [SUFFIXES_PER_SLICE, 4])
def test_handles_periodic_texts(spark, slice_suffixes):
    rng = random.Random(2)
    periodic_sequences = [
        (random_words(rng, period) * 400)[:400] for period in (1, 2, 7, 34, 35, 36)
    ]
    texts = [
        " ".join(apply_random_edits(rng, words, n))
        for words in periodic_sequences
        for n in (3, 0)
    ]
    result_df = remove_repeated_passages(
        make_documents_df(spark, texts), slice_suffixes=slice_suffixes
    )
    assert_matches_brute_force(
        collect_by_id(result_df), dict(enumerate(texts)), MIN_WORDS
    )


def test_long_run_of_identical_words_selects_two_suffixes():
    batch = pa.record_batch(
        {"doc_id": [1], "text_hash": [1], "text": ["la " * 1_000_000]}
    )
    assert SparseSuffixes(50, 16).select(batch)["echo"].tolist() == [0, 1_000_000 - 51]


def test_handles_edge_case_rows_and_empty_input(spark):
    texts = ["a b c", "a b c", "x y z", "q x y z r", "x y z", "A b c"]
    docs = with_conflicting_columns(
        make_documents_df(spark, texts, [1, 1, 1, 2, None, 3]), "text_hash", "stretches"
    )
    rows = remove_repeated_passages(docs, 3).collect()
    assert Counter((row.doc_id, row.repeated_words, row.text) for row in rows) == {
        (1, 0, "a b c"): 2,
        (1, 3, "x y z"): 1,
        (2, 3, "q r"): 1,
        (None, 0, "x y z"): 1,
        (3, 0, "A b c"): 1,
    }
    assert remove_repeated_passages(make_documents_df(spark, [])).collect() == []


def test_query_matches_brute_force(spark, tiny_data):
    rows_by_id = collect_by_id(repeated_passages(spark, tiny_data))
    assert_matches_brute_force(rows_by_id, read_texts(tiny_data), MIN_WORDS)
