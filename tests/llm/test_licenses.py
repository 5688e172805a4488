"""Tests for license scanning, validated against brute-force matching of blocks to templates."""

import random
import re
from itertools import pairwise

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    random_words,
    read_texts,
    with_conflicting_columns,
)
from tidemart.llm.license_templates import PHRASES, TEMPLATES, LicenseTemplate
from tidemart.llm.licenses import get_block_length, match_templates, scan_licenses
from tidemart.llm.queries import license_scan


def words_of(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def brute_force_matches(
    texts: list, templates: list[LicenseTemplate], threshold_pct: int
) -> set[tuple]:
    matches = set()
    for template_id, template in enumerate(templates):
        template_words = words_of(template.text)
        block_length = get_block_length(len(template_words))
        bigrams = set(pairwise(template_words))
        for doc_id, words in enumerate(map(words_of, texts)):
            for start in range(0, len(words), block_length // 2):
                block = words[start : start + block_length]
                shared_count = len(set(template_words) & set(block))
                if 100 * shared_count >= threshold_pct * len(set(template_words)):
                    bigram_containment = (
                        len(bigrams & set(pairwise(block))) / len(bigrams)
                        if bigrams
                        else 1
                    )
                    matches.add(
                        (doc_id, start, template_id, shared_count, bigram_containment)
                    )
    return matches


@pytest.mark.parametrize("percent", [55, 80, 100])
def test_template_matches_equal_brute_force_without_duplicates(
    spark, tiny_batches, percent
):
    rng = random.Random(percent)
    sizes = [1, 2, 3, 5, 5, 8, 10, 20, 33]
    templates = [
        LicenseTemplate(f"t{size}", " ".join(random_words(rng, size, 25)))
        for size in sizes
    ]
    texts = EDGE_CASE_TEXTS + [
        " ".join(random_words(rng, 3 * size, 30)) for size in range(60)
    ]
    actual = match_templates(make_documents_df(spark, texts), templates, percent / 100)
    actual = actual.select(
        "doc_id", "first_word", "template", "shared_words", "in_order"
    ).collect()
    expected = brute_force_matches(texts, templates, percent)
    assert len(expected) > 100
    assert sorted(map(tuple, actual)) == sorted(expected)


def test_labels_each_notice_regardless_of_position(spark):
    rng = random.Random(1)
    texts = [
        " ".join(
            [
                *random_words(rng, 7 * i),
                notice.text.upper().replace(" ", "\n * "),
                "etc",
            ]
        )
        for i, notice in enumerate(TEMPLATES)
    ]
    labels = collect_by_id(
        scan_licenses(make_documents_df(spark, texts), phrases={}), "labels"
    )
    assert labels == {i: [notice.label] for i, notice in enumerate(TEMPLATES)}


@pytest.mark.parametrize(
    "code, stray",
    [("BY", "sa"), ("BY", "nc"), ("BY-NC", "nd"), ("BY-NC", "sa"), ("BY-SA", "nc")],
)
def test_nearby_token_does_not_change_cc_license_variant(spark, code, stray):
    notice = f"Licensed under CC {code} 4.0."
    noisy_notices = [
        f"{stray} {notice}",
        f"{notice} {stray}",
        f"{notice} and so {stray}",
    ]
    texts = ["word " * offset + text for offset in range(17) for text in noisy_notices]
    labels = collect_by_id(scan_licenses(make_documents_df(spark, texts)), "labels")
    assert list(labels.values()) == [[f"cc-{code.lower()}"]] * len(texts)


def test_reworded_notice_is_scored_by_containment(spark):
    texts = [
        "This is free and unburdened software put into the public domain",
        "free software",
    ]
    rows = collect_by_id(scan_licenses(make_documents_df(spark, texts)))
    assert (rows[0].labels, rows[0].score) == (["unlicense"], 9 / 11)
    assert (rows[1].labels, rows[1].score) == ([], 0)


def test_handles_edge_case_rows(spark):
    texts = [
        None,
        "mit",
        "license",
        "MIT-License, mit license",
        "mit\xa0license",
        "mit license",
    ]
    docs = make_documents_df(
        spark, [*texts, "All rights reserved"], [0, 1, 2, 3, 4, 4, None]
    )
    rows = scan_licenses(
        with_conflicting_columns(docs, "labels", "score", "tokens")
    ).collect()
    assert {
        (row.doc_id, row.n_words, len(row.places), *row.labels) for row in rows
    } == {
        *[
            (0, 0, 0),
            (1, 1, 0),
            (2, 1, 0),
            (3, 4, 2, "mit"),
            (4, 1, 0),
            (4, 2, 1, "mit"),
        ],
        (None, 3, 0, "all-rights-reserved"),
    }
    assert scan_licenses(make_documents_df(spark, [])).count() == 0


def test_query_reports_phrase_positions(spark, sample_data):
    rows = collect_by_id(license_scan(spark, sample_data))
    for doc_id, text in read_texts(sample_data).items():
        words, row = words_of(text), rows[doc_id]
        label_by_position = {
            start: label
            for phrase, label in PHRASES.items()
            for start in range(len(words))
            if words[start : start + len(phrase.split())] == phrase.split()
        }
        labels = sorted(set(label_by_position.values()))
        bounds = (
            min(label_by_position, default=None),
            max(label_by_position, default=None),
        )
        assert row[1:6] == (
            len(words),
            len(label_by_position),
            *bounds,
            ",".join(labels),
        )
        assert set(labels) <= set(row.labels.split(",")) and 0 <= row.score <= 1
