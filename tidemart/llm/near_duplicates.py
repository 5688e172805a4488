"""Near-duplicate detection using fast similarity sketches, LSH banding and exact verification.

Documents with identical shingle sets are deduplicated first. LSH buckets are then merged into
canopies, so each set is shuffled to only a few tasks regardless of how many buckets it shares.
Shingles are recomputed only for documents that share at least one bucket.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    struct,
    when,
)

from tidemart.llm.arrays import to_binary_array, to_list_array, segment_sums, mix64
from tidemart.llm.batches import Columns, select_id_and_text, map_batches
from tidemart.llm.canopies import JaccardThreshold, CandidateVerifier
from tidemart.llm.scratch import shuffle_cleanup
from tidemart.llm.sketches import (
    compute_lsh_buckets,
    compute_similarity_sketches,
    compute_shingle_sets,
)
from tidemart.operators.components import connected_components
from tidemart.operators.hot_keys import HotKeys, skew_join
from tidemart.operators.joins import SideTable
from tidemart.sources.workspace import materialize

SHINGLE_SIZE = 5
MIN_SIMILARITY = 0.8

# LSH misses a pair with probability about 3e-6 at similarity 0.8, and effectively never at 0.9.
NUM_BANDS = 32
ROWS_PER_BAND = 5

SHINGLES_PER_BLOCK = 400_000


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_SIZE,
    min_similarity: float = MIN_SIMILARITY,
    num_bands: int = NUM_BANDS,
    rows_per_band: int = ROWS_PER_BAND,
    block_shingles: int = SHINGLES_PER_BLOCK,
) -> DataFrame:
    """Group near-duplicates and return `doc_id`, `n_shingles`, `component_id` and `kept` per row.

    Text is split on ASCII whitespace, and only A-Z is lowercased. Two documents are linked if the
    Jaccard similarity of their full shingle sets is at least `min_similarity`. The lowest ID in a
    connected component is its `component_id` and identifies the document to keep. Each task
    compares at most two blocks of about `block_shingles` shingles; this only affects memory use.

    A text shorter than a shingle yields one shingle. Null or blank texts yield none and are never
    linked. Rows with a null ID are never linked and always kept. Rows that share an ID are treated
    as one document.
    """
    if min(shingle_words, num_bands, rows_per_band) < 1 or not 0 < min_similarity <= 1:
        raise ValueError(
            "sizes must be positive, and the similarity above 0 and at most 1"
        )
    texts = select_id_and_text(docs)
    with shuffle_cleanup(docs.sparkSession):
        sketches = materialize(
            _compute_sketches(texts, shingle_words, num_bands, rows_per_band),
            "sketches",
        )
        valid_sketches = sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
        distinct_sets = valid_sketches.groupBy("set_key", "buckets").agg(
            F.min("doc_id").alias("doc_id")
        )
        distinct_sets = materialize(distinct_sets, "distinct-sets")
        candidates = SideTable.of(_assign_canopies(distinct_sets), "canopies").join_to(
            texts, ["doc_id"]
        )
        members = materialize(_with_shingle_sets(candidates, shingle_words), "members")
        edges = CandidateVerifier(
            JaccardThreshold(Fraction(str(min_similarity))), block_shingles
        ).links(members)
        components = connected_components(edges, "doc_id", "partner")

    set_components = distinct_sets.join(
        components, col("doc_id") == col("node"), "left"
    ).select("set_key", coalesce("component", "doc_id").alias("lowest"))
    component_id = when(col("doc_id").isNotNull(), coalesce("lowest", "doc_id"))
    return skew_join(sketches, set_components, ["set_key"], "left").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_SIZE,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Return the rows kept by `near_duplicate_groups` unchanged, with one row per non-null ID."""
    groups = near_duplicate_groups(docs, shingle_words, min_similarity).filter(
        "doc_id IS NOT NULL"
    )
    doc_status = groups.groupBy("doc_id").agg(
        F.max("kept").alias("kept"), count("*").alias("rows")
    )
    duplicates = SideTable.of(doc_status.filter("NOT kept OR rows > 1"), "duplicates")
    deduplicated = docs.join(duplicates.hinted, "doc_id", "anti")
    repeated_ids = duplicates.hinted.filter("kept")
    if not repeated_ids.isEmpty():
        deduplicated = deduplicated.union(
            docs.join(repeated_ids, "doc_id", "semi").dropDuplicates(["doc_id"])
        )
    return deduplicated.to(docs.schema)


def _compute_sketches(
    texts: DataFrame, shingle_words: int, num_bands: int, rows_per_band: int
) -> DataFrame:
    def sketch_batch(batch: pa.RecordBatch) -> Columns:
        shingles, offsets = compute_shingle_sets(batch["text"], shingle_words)
        buckets = compute_lsh_buckets(
            compute_similarity_sketches(shingles, offsets, num_bands * rows_per_band),
            num_bands,
        )
        set_hashes = np.column_stack(
            [segment_sums(shingles, offsets), segment_sums(mix64(shingles), offsets)]
        )
        row_offsets = np.arange(batch.num_rows + 1)
        return {
            "doc_id": batch["doc_id"],
            "n_shingles": np.diff(offsets),
            "set_key": to_binary_array(set_hashes.tobytes(), 16 * row_offsets),
            "buckets": to_list_array(
                buckets.reshape(-1).view(np.int64), num_bands * row_offsets
            ),
        }

    schema = "doc_id long, n_shingles long, set_key binary, buckets array<long>"
    return map_batches(texts, sketch_batch, schema)


def _assign_canopies(distinct_sets: DataFrame) -> DataFrame:
    """Return the `anchors` of each document's shared buckets, omitting documents that share none.

    A bucket's anchor is the member whose shared buckets have the largest total size across all
    bands. In a group of near-duplicates, this selects the same central document in every band.
    """
    doc_buckets = distinct_sets.select("doc_id", explode("buckets").alias("bucket"))
    hot_keys = HotKeys.of(doc_buckets, ["bucket"])
    shared_buckets = doc_buckets.groupBy("bucket").count().filter("count > 1")
    collisions = hot_keys.join(doc_buckets, shared_buckets).groupBy("doc_id")
    collisions = collisions.agg(
        F.sum("count").alias("company"), collect_list("bucket").alias("shared")
    )
    members = materialize(collisions, "company").select(
        "*", explode("shared").alias("bucket")
    )
    anchors = members.groupBy("bucket").agg(
        F.max(struct("company", "doc_id")).doc_id.alias("anchor")
    )
    return (
        hot_keys.join(members, anchors)
        .groupBy("doc_id")
        .agg(collect_set("anchor").alias("anchors"))
    )


def _with_shingle_sets(candidates: DataFrame, shingle_words: int) -> DataFrame:
    def shingle_batch(batch: pa.RecordBatch) -> Columns:
        shingles, offsets = compute_shingle_sets(batch["text"], shingle_words)
        return {
            "doc_id": batch["doc_id"],
            "anchors": batch["anchors"],
            "size": np.diff(offsets),
            "elements": to_list_array(shingles.view(np.int64), offsets),
        }

    schema = "doc_id long, anchors array<long>, size long, elements array<long>"
    return map_batches(candidates, shingle_batch, schema)
