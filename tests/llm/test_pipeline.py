"""Stage-by-stage tests for the corpus pipeline."""

from collections import Counter

import pytest
from pyspark.sql.functions import lit

from corpus_pipeline import STAGES, run
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    with_conflicting_columns,
)
from tests.llm.test_near_duplicates import brute_force_groups
from tests.llm.test_personal_data import plain_spans
from tidemart.llm.tables import read_documents, read_labels
from tidemart.sources.workspace import materialize


def collect_stage_results(spark, docs, data_dir) -> dict:
    results = {}
    for name, stage in STAGES:
        stage_df = materialize(stage(spark, docs, data_dir), name)
        assert name == "tokens" or stage_df.dtypes == docs.dtypes
        results[name] = docs = stage_df
    return results


@pytest.fixture(scope="module")
def results(spark, sample_data):
    return collect_stage_results(spark, read_documents(spark, sample_data), sample_data)


def test_toxicity_stage_drops_toxic_and_keeps_clean_documents(
    spark, sample_data, results
):
    retained = collect_by_id(results["toxicity"])
    labels = collect_by_id(read_labels(spark, sample_data), "toxic")
    misclassified = [
        doc_id for doc_id, toxic in labels.items() if toxic == (doc_id in retained)
    ]
    assert len(misclassified) <= 0.02 * len(labels)


def test_deduplication_keeps_one_document_per_group(results):
    groups = brute_force_groups(collect_by_id(results["toxicity"], "text"), 5)
    assert sorted(collect_by_id(results["near_duplicates"])) == [
        row[0] for row in groups if row[3]
    ]


def test_masks_pii_without_dropping_rows(results):
    before = collect_by_id(results["near_duplicates"], "text")
    after = collect_by_id(results["personal_data"])
    assert before.keys() == after.keys() and any(map(plain_spans, before.values()))
    for doc_id, row in after.items():
        assert not plain_spans(row.text) and row.n_chars == len(row.text)
        assert row.text == before[doc_id] or any(map(str.isdigit, before[doc_id]))


def test_mixing_preserves_word_count_and_all_rows_are_tokenized(results):
    before = results["personal_data"].collect()
    mixed = results["mixing"].collect()
    word_counts = [
        sum(len(row.text.split()) for row in rows) for rows in (before, mixed)
    ]
    assert word_counts[1] == pytest.approx(word_counts[0], rel=0.01) and set(
        mixed
    ) < set(before)
    tokenized = results["tokens"].collect()
    assert Counter(row.doc_id for row in tokenized) == Counter(
        row.doc_id for row in mixed
    )
    assert all(
        row.round_trip and row.n_tokens == len(row.token_ids) for row in tokenized
    )


def test_end_to_end_run_matches_stage_results(spark, sample_data, results):
    assert sorted(run(spark, sample_data).collect()) == sorted(
        results["tokens"].collect()
    )


@pytest.mark.parametrize("texts, copies", [([], 0), (EDGE_CASE_TEXTS * 2, 5)])
def test_all_stages_handle_empty_input_and_edge_cases(spark, tiny_data, texts, copies):
    null_column_types = {"lang": "string", "source": "string", "n_chars": "long"}
    docs = make_documents_df(
        spark, texts, [i % len(EDGE_CASE_TEXTS) for i in range(len(texts))]
    )
    docs = docs.withColumns(
        {name: lit(None).cast(dtype) for name, dtype in null_column_types.items()}
    )
    docs = with_conflicting_columns(
        docs, "score", "kept", "size", "copies", "row", "token_ids"
    )
    tokenized = collect_stage_results(spark, docs, tiny_data)["tokens"].collect()
    assert [row.round_trip for row in tokenized] == [True] * copies
