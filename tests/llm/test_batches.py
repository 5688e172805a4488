"""Tests for processing groups that exceed a task's memory."""

import tracemalloc
from collections import Counter

import numpy as np
import pytest

from tidemart.llm.arrays import sum_by_hash
from tidemart.llm.batches import map_groups_streaming


@pytest.mark.parametrize("room", [0, 50, 10_000])
def test_sum_by_hash_is_independent_of_buffer_size(room):
    rng = np.random.default_rng(1)
    expected = Counter()
    hash_pool = np.append(
        rng.integers(-(2**63), 2**63, 40), [-(2**63), -1, 0, 1, 2**63 - 1]
    )
    batches = [
        (rng.choice(hash_pool, size), rng.integers(2**31, size=size, dtype=np.int32))
        for size in range(40)
    ]
    for hashes, values in batches:
        for key, value in zip(hashes.tolist(), values.tolist()):
            expected[key] += value
    assert list(zip(*sum_by_hash(batches, room))) == sorted(expected.items())


def test_sum_by_hash_uses_bounded_memory_for_duplicate_keys():
    batches = ((np.arange(1_000), np.ones(1_000, np.int64)) for _ in range(2_000))
    tracemalloc.start()
    try:
        _, counts = sum_by_hash(batches, room=5_000)
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert counts.tolist() == [2_000] * 1_000
    assert peak < 2**20


@pytest.mark.parametrize("size", [0, 300])
def test_skewed_group_is_streamed_in_small_sorted_batches(spark, tiny_batches, size):
    def collect_batches(key, batches):
        chunks = [batch["place"].to_pylist() for batch in batches]
        yield {"key": [key["key"]], "pieces": [chunks]}

    df = spark.range(size).selectExpr(
        "if(id % 3 = 0, 0, id % 50) AS key", "-id AS place"
    )
    schema = "key long, pieces array<array<long>>"
    groups = sorted(
        map_groups_streaming(
            df, ["key"], collect_batches, schema, order=["place"]
        ).collect()
    )
    actual = [(key, pos) for key, chunks in groups for chunk in chunks for pos in chunk]
    assert actual == sorted(df.collect())
    assert len(groups) == len({key for key, _ in actual})
    assert all(len(chunk) <= 7 for _, chunks in groups for chunk in chunks)
