"""Tests for n-gram backoff scores, validated against a recursive reference implementation."""

import math
import random
import re
from collections import Counter

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    random_words,
    read_texts,
    with_conflicting_columns,
)
from tidemart.llm import language_model
from tidemart.llm.language_model import BACKOFF, MIN_COUNT, ORDER, BackoffModel
from tidemart.llm.queries import backoff_scores
from tidemart.llm.word_blocks import WordBlocks
from tidemart.sources.workspace import materialize


def reference_tokenize(text: str | None) -> tuple[bytes, ...]:
    return tuple(re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))


def make_reference_scorer(corpus: list, order: int, min_count: int):
    tokenized_texts = [reference_tokenize(text) for text in corpus]
    counts = Counter(
        words[start : start + length]
        for words in tokenized_texts
        for length in range(1, order + 1)
        for start in range(len(words) - length + 1)
    )
    counts[()] = sum(map(len, tokenized_texts))

    def score_ngram(ngram: tuple) -> float:
        if not ngram:
            return 1 / max(counts[()], 1)
        if counts[ngram] >= min_count:
            return counts[ngram] / counts[ngram[:-1]]
        return BACKOFF * score_ngram(ngram[1:])

    def score_text(text: str | None) -> float:
        words = reference_tokenize(text)
        ngrams = (words[max(end - order, 0) : end] for end in range(1, len(words) + 1))
        return sum(math.log10(score_ngram(ngram)) for ngram in ngrams)

    return score_text


@pytest.mark.usefixtures("tiny_batches")
@pytest.mark.parametrize("order, min_count", [(1, 1), (3, 2), (4, 1)])
def test_scores_match_reference_for_training_and_unseen_texts(spark, order, min_count):
    rng = random.Random(order)
    corpus = EDGE_CASE_TEXTS + [
        " ".join(random_words(rng, size, 12)) for size in range(60)
    ]
    texts = corpus + [" ".join(random_words(rng, 900, 16)) for _ in range(10)]
    train_blocks, eval_blocks = (
        WordBlocks.of(make_documents_df(spark, dataset)) for dataset in (corpus, texts)
    )
    rows = collect_by_id(
        BackoffModel.fit(train_blocks, order, min_count, partition_ngrams=500).score(
            eval_blocks
        )
    )
    score_text = make_reference_scorer(corpus, order, min_count)
    for doc_id, text in enumerate(texts):
        assert rows[doc_id].n_words == len(reference_tokenize(text))
        assert rows[doc_id].log_score == pytest.approx(score_text(text), abs=1e-5)
    assert rows[0].perplexity is None


def test_scores_duplicate_rows_and_null_ids_and_ignores_extra_columns(spark):
    texts = ["a b", "a b", "a", "c"]
    docs = with_conflicting_columns(
        make_documents_df(spark, texts, [1, 1, None, None]), "ngram", "block", "count"
    )
    blocks = WordBlocks.of(docs)
    rows = BackoffModel.fit(blocks, 2).score(blocks).collect()
    expected = map(make_reference_scorer(texts, 2, MIN_COUNT), texts)
    assert Counter(row.doc_id for row in rows) == {1: 2, None: 2}
    assert sorted(row.log_score for row in rows) == pytest.approx(sorted(expected))


def test_model_fit_on_empty_corpus_treats_words_as_out_of_vocabulary(spark):
    no_docs, empty_doc, one_word_doc = (
        WordBlocks.of(make_documents_df(spark, texts)) for texts in ([], [""], ["a"])
    )
    model = BackoffModel.fit(no_docs, 2)
    assert model.score(no_docs).collect() == []
    assert model.score(empty_doc).collect() == [(0, 0, 0, None)]
    assert model.score(one_word_doc).first().perplexity == pytest.approx(1 / BACKOFF)


@pytest.mark.usefixtures("tiny_batches")
def test_join_corpus_does_not_change_scores(spark):
    rng = random.Random(0)
    texts = (
        EDGE_CASE_TEXTS * 2
        + ["a a a"] * 20
        + [" ".join(random_words(rng, 40, 12)) for _ in range(20)]
    )
    ids = [i % 9 or None for i in range(len(texts))]
    train_blocks = WordBlocks.of(make_documents_df(spark, texts, ids))
    eval_blocks = WordBlocks.of(make_documents_df(spark, texts[::3] + ["a a unseen"]))
    baseline_model = BackoffModel.fit(train_blocks, partition_ngrams=40)
    joined_model = BackoffModel.fit(train_blocks, partition_ngrams=40, join_corpus=True)
    for blocks in (train_blocks, eval_blocks):
        assert Counter(joined_model.score(blocks).collect()) == Counter(
            baseline_model.score(blocks).collect()
        )


@pytest.mark.parametrize("texts", [[], [None, ""], ["a b"]])
def test_join_corpus_handles_empty_ngram_table(spark, texts):
    blocks = WordBlocks.of(make_documents_df(spark, texts))
    scores = BackoffModel.fit(blocks, 2, join_corpus=True).score(blocks)
    expected = dict(enumerate(map(make_reference_scorer(texts, 2, MIN_COUNT), texts)))
    assert collect_by_id(scores, "log_score") == pytest.approx(expected)


def test_query_shuffles_each_ngram_range_once(spark, tiny_data, monkeypatch, capsys):
    def explain_and_materialize(df, purpose):
        df.explain()
        return materialize(df, purpose)

    monkeypatch.setattr(language_model, "materialize", explain_and_materialize)
    backoff_scores(spark, tiny_data)
    plan_nodes = re.findall("Exchange|Generate", capsys.readouterr().out)
    assert plan_nodes == ["Generate", "Exchange"] * ORDER


def test_query_scores_every_document(spark, tiny_data):
    texts = read_texts(tiny_data)
    score_text = make_reference_scorer(list(texts.values()), ORDER, MIN_COUNT)
    expected = {doc_id: score_text(text) for doc_id, text in texts.items()}
    assert collect_by_id(
        backoff_scores(spark, tiny_data), "log_score"
    ) == pytest.approx(expected, abs=1e-5)
