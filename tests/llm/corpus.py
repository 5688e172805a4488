"""Small synthetic corpora for tests."""

import random
from collections.abc import Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "One  TWO",
    "ÄÖÜ äöü İ ß \x00 \x1c\x85\xa0  漢字 🙂🙂 é",
    "x" * 100_000,
    "la " * 3_000,
]


def make_documents_df(
    spark: SparkSession, texts: Sequence, ids: Sequence | None = None
) -> DataFrame:
    """Build a multi-partition DataFrame of `doc_id` and `text`. IDs count from 0 by default."""
    ids = pa.array(range(len(texts)) if ids is None else ids, pa.int64())
    table = pa.table({"doc_id": ids, "text": pa.array(texts, pa.string())})
    return spark.createDataFrame(table).repartition(3)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with an operator's, plus one whose name needs quoting."""
    return df.withColumns({name: lit("clash") for name in (*names, "odd.name")})


def read_texts(data_dir: str) -> dict[int, str]:
    table = pq.read_table(f"{data_dir}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def collect_by_id(df: DataFrame, column: str | None = None) -> dict:
    """Collect rows, or the values of `column`, into a dict keyed by the first column."""
    return {row[0]: row[column] if column else row for row in df.collect()}


def random_words(
    rng: random.Random, num_words: int, vocab_size: int = 5_000
) -> list[str]:
    return [f"w{rng.randrange(vocab_size)}" for _ in range(num_words)]


def apply_random_edits(
    rng: random.Random, words: Sequence[str], num_edits: int
) -> list[str]:
    """Return a copy of `words` with random substitutions, deletions and insertions."""
    edited = list(words)
    for _ in range(num_edits):
        pos = rng.randrange(len(edited))
        edited[pos : pos + rng.randrange(2)] = random_words(rng, rng.randrange(2), 20)
    return edited


def reference_connected_components(
    nodes: Sequence[int], edges: Sequence[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
