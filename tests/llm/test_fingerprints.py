"""Tests for prefix hashes, validated against direct string comparison."""

import random
from os.path import commonprefix

from pyspark.sql.functions import col

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    with_conflicting_columns,
)
from tidemart.llm.fingerprints import (
    BASES,
    PRIMES,
    with_longest_common_extension,
    compare_texts,
    fingerprint,
)


def random_texts(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    sizes = (rng.randrange(12) for _ in range(count))
    return ["".join(rng.choices("a🙂\0", [8, 1, 1], k=size)) for size in sizes]


def reference_fingerprint(text: str) -> str:
    hashes = [
        sum((ord(char) + 1) * pow(base, n, prime) for n, char in enumerate(text))
        % prime
        for base, prime in zip(BASES, PRIMES)
    ]
    return "".join(f"{value:08x}" for value in [len(text), *hashes])


def test_fingerprint_matches_polynomial_hash_of_each_text(spark, tiny_batches):
    texts = EDGE_CASE_TEXTS + random_texts(1, 100)
    actual = collect_by_id(
        fingerprint(
            with_conflicting_columns(make_documents_df(spark, texts), "fingerprint")
        ),
        "fingerprint",
    )
    assert actual == {
        doc_id: reference_fingerprint(text or "") for doc_id, text in enumerate(texts)
    }
    assert fingerprint(make_documents_df(spark, [])).collect() == []


def test_computes_common_prefix_suffix_and_similarity(spark):
    long_text = "ab" * 100_000
    pairs = [*zip(random_texts(1, 300), random_texts(2, 300)), (None, ""), (None, "a")]
    pairs += [(long_text + "x" + long_text, long_text + "yz" + long_text)] * 2
    result_df = compare_texts(
        spark.createDataFrame(pairs, "one string, other string"), "one", ["other"]
    )
    for row in result_df.collect():
        left = row.one or ""
        right = row.other
        actual = row.comparison.other
        prefix_len = len(commonprefix([left, right]))
        suffix_len = len(
            commonprefix([left[prefix_len:][::-1], right[prefix_len:][::-1]])
        )
        similarity = (
            (prefix_len + suffix_len) / max(len(left), len(right))
            if left or right
            else 1
        )
        assert actual[1:] == (prefix_len, suffix_len, similarity)
        assert (actual.fingerprint == row.comparison.fingerprint) == (left == right)
        assert (similarity == 1) == (left == right)


def test_longest_common_extension_at_arbitrary_offsets(spark):
    rng = random.Random(3)
    offsets = [None, -1, 0, 0, 1, 2, 3, 5, 11, 99]
    cases = [
        (left, rng.choice(offsets), right, rng.choice(offsets))
        for left, right in zip(random_texts(4, 500), random_texts(5, 500))
    ]
    pairs_df = spark.createDataFrame(
        cases, "one string, here int, other string, there int"
    )
    for row in with_longest_common_extension(
        pairs_df, "one", col("here"), "other", col("there")
    ).collect():
        is_valid = {row.here, row.there}.isdisjoint({None, -1})
        shared_prefix = commonprefix([row.one[row.here :], row.other[row.there :]])
        assert row.extension == (len(shared_prefix) if is_valid else 0)
