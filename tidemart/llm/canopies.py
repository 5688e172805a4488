"""Exact verification of near-duplicate candidates without materializing candidate pairs.

A canopy contains all sets that share a bucket with one anchor. Its sets are compared in one task,
which emits only enough edges to connect the similar ones. A canopy too large for one task is first
pruned in linear time and then compared in tiles, each covering a pair of blocks:

- A set similar to the anchor is marked `settled` and is not compared with other such sets.
- A set with too many exclusive elements, such as a page that shares only boilerplate, cannot meet
  the threshold with any other set and is dropped.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    when,
    xxhash64,
)

from tidemart.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    flatten_list_array,
    segment_sums,
    concat_ranges,
    find_run_offsets,
    sum_by_hash,
)
from tidemart.llm.batches import Columns, map_batches, map_groups, map_groups_streaming
from tidemart.operators.joins import SideTable
from tidemart.sources.workspace import materialize

Numbers = Column | np.ndarray

# Fixed cost added to each set's element count, which bounds the number of sets per block.
_PER_SET_OVERHEAD = 100
_TILE_KEYS = ["anchor", "left_block", "right_block"]


@dataclass(frozen=True)
class JaccardThreshold:
    """A Jaccard similarity threshold evaluated with exact integer arithmetic."""

    similarity: Fraction

    def is_met(
        self, overlap: Numbers, left_size: Numbers, right_size: Numbers
    ) -> Numbers:
        union_size = left_size + right_size - overlap
        return (
            overlap * self.similarity.denominator
            >= union_size * self.similarity.numerator
        )


@dataclass(frozen=True)
class CandidateVerifier:
    """Finds edges between sets that meet `threshold`, in blocks of about `block_load` elements."""

    threshold: JaccardThreshold
    block_load: int

    def links(self, members: DataFrame) -> DataFrame:
        """Return (`doc_id`, `partner`) edges that connect all similar sets sharing a canopy.

        `members` must be materialized and have `doc_id`, `elements`, `size` and `anchors` columns.
        """
        entries = members.select(
            "doc_id", "elements", "size", explode("anchors").alias("anchor")
        )
        stats = entries.groupBy("anchor").agg(
            _sum_load().alias("load"), F.min("size").alias("least")
        )
        oversized = SideTable.of(stats.filter(col("load") > self.block_load), "crowds")
        single_block = dict.fromkeys(["block", "left_block", "right_block"], lit(0))
        edges = self._link_tiles(
            oversized.join_to(entries, ["anchor"], "anti").withColumns(single_block)
        )
        if oversized.rows.isEmpty():
            return edges
        pruned_df = self._thin_out(members, entries, oversized)
        anchor_edges = pruned_df.filter("settled").select(
            "doc_id", col("anchor").alias("partner")
        )
        return edges.union(anchor_edges).union(self._link_tiles(self._tiles(pruned_df)))

    def _thin_out(
        self, members: DataFrame, entries: DataFrame, oversized: SideTable
    ) -> DataFrame:
        """Prune oversized canopies to viable candidates and flag anchor matches as `settled`."""
        doc_sizes = (
            oversized.join_to(entries, ["anchor"]).select("doc_id", "size").distinct()
        )
        doc_sizes = SideTable.of(doc_sizes, "crowded")
        (total_size,) = doc_sizes.rows.agg(F.sum("size")).first()
        sets = doc_sizes.join_to(members, ["doc_id"], "semi")
        exclusive_counts = _count_exclusive_elements(
            sets, total_size, slice_load=4 * self.block_load
        )

        anchor_sets = members.select(
            col("doc_id").alias("anchor"), col("elements").alias("centre")
        )
        anchor_sets = SideTable.of(
            oversized.join_to(anchor_sets, ["anchor"]), "centres"
        )
        num_shared = col("size") - coalesce("unshared", lit(0))
        overlap = size(array_intersect("elements", "centre")).cast("long")
        candidates = (
            SideTable.of(exclusive_counts, "unshared")
            .join_to(anchor_sets.join_to(entries, ["anchor"]), ["doc_id"], "left")
            .filter(
                self.threshold.is_met(
                    num_shared, col("size"), greatest("least", num_shared)
                )
            )
            .withColumn(
                "settled", self.threshold.is_met(overlap, col("size"), size("centre"))
            )
        )
        pruned_df = candidates.select("anchor", "doc_id", "elements", "size", "settled")
        return materialize(pruned_df, "crowd-entries")

    def _tiles(self, pruned_df: DataFrame) -> DataFrame:
        """Assign each set to a block and replicate it to every tile that includes that block.

        Blocks of sets that did not match the anchor (`open`) are numbered first, and every tile
        includes at least one of them.
        """

        def count_blocks(condition: Column) -> Column:
            return ceil(coalesce(_sum_load(condition), lit(0)) / self.block_load)

        matches_anchor = col("settled")
        block_counts = pruned_df.groupBy("anchor").agg(
            count_blocks(~matches_anchor).alias("open"),
            count_blocks(matches_anchor).alias("closed"),
        )
        doc_hash = xxhash64("doc_id")
        num_open = col("open")
        num_closed = col("closed")
        block = when(matches_anchor, num_open + pmod(doc_hash, num_closed)).otherwise(
            pmod(doc_hash, num_open)
        )
        paired_blocks = sequence(
            lit(0), when(matches_anchor, num_open).otherwise(num_open + num_closed) - 1
        )
        return (
            SideTable.of(block_counts.filter(num_open > 0), "layouts")
            .join_to(pruned_df, ["anchor"])
            .withColumn("block", block)
            .withColumn("met", explode(paired_blocks))
            .withColumn("left_block", least("block", "met"))
            .withColumn("right_block", greatest("block", "met"))
        )

    def _link_tiles(self, tiles: DataFrame) -> DataFrame:
        projected_df = tiles.select(*_TILE_KEYS, "block", "doc_id", "elements")
        find_edges = partial(_find_tile_edges, self.threshold)
        return map_groups(
            projected_df, _TILE_KEYS, find_edges, "doc_id long, partner long"
        )


def _find_tile_edges(threshold: JaccardThreshold, tile: pa.RecordBatch) -> Columns:
    """Compare a tile's left and right blocks, skipping sets in the same connected component."""
    doc_ids = tile["doc_id"].to_numpy()
    blocks = tile["block"].to_numpy()
    elements, offsets = flatten_list_array(tile["elements"])
    _, codes, doc_freqs = np.unique(elements, return_inverse=True, return_counts=True)
    is_shared = doc_freqs[codes] > 1
    sizes = np.diff(offsets)
    num_shared = segment_sums(is_shared, offsets)
    codes = codes[is_shared]
    shared_offsets = lengths_to_offsets(num_shared)

    labels = doc_ids.copy()
    in_current_set = np.zeros(len(doc_freqs), bool)
    is_pending = blocks == tile["right_block"][0].as_py()
    left_rows = np.flatnonzero(blocks == tile["left_block"][0].as_py())
    for row in left_rows[np.argsort(sizes[left_rows] - num_shared[left_rows])]:
        is_pending[row] = False
        may_be_similar = threshold.is_met(
            np.minimum(num_shared, num_shared[row]), sizes, sizes[row]
        )
        candidates = np.flatnonzero(
            is_pending & may_be_similar & (labels != labels[row])
        )
        if not len(candidates):
            continue
        row_codes = codes[shared_offsets[row] : shared_offsets[row + 1]]
        in_current_set[row_codes] = True
        hits = in_current_set[
            codes[concat_ranges(shared_offsets[candidates], num_shared[candidates])]
        ]
        in_current_set[row_codes] = False
        overlap = segment_sums(hits, lengths_to_offsets(num_shared[candidates]))
        labels_to_merge = labels[
            [row, *candidates[threshold.is_met(overlap, sizes[candidates], sizes[row])]]
        ]
        labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
    return {"doc_id": doc_ids[labels != doc_ids], "partner": labels[labels != doc_ids]}


def _sum_load(condition: Column | None = None) -> Column:
    load = col("size") + _PER_SET_OVERHEAD
    return F.sum(load if condition is None else when(condition, load))


def _count_exclusive_elements(
    sets: DataFrame, total_size: int, slice_load: int
) -> DataFrame:
    """Count the elements of each `doc_id` that appear in no other input set.

    Elements are pre-aggregated per batch, and a task holds only the distinct elements of one hash
    slice. An element present in every set therefore uses no more memory than any other.
    """
    num_slices = math.ceil(total_size / slice_load)

    def pre_aggregate(batch: pa.RecordBatch) -> Columns:
        elements, offsets = flatten_list_array(batch["elements"])
        unique_elements, first_indices, doc_freqs = np.unique(
            elements, return_index=True, return_counts=True
        )
        doc_ids = np.repeat(batch["doc_id"].to_numpy(), np.diff(offsets))[first_indices]
        slice_ids = (unique_elements >> 32) * num_slices >> 32
        slice_offsets = find_run_offsets(slice_ids)
        columns = {"elements": unique_elements, "owners": doc_ids, "holders": doc_freqs}
        list_columns = {
            name: to_list_array(values, slice_offsets)
            for name, values in columns.items()
        }
        return {"slice": slice_ids[slice_offsets[:-1]], **list_columns}

    def count_exclusive(
        _: dict[str, int], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[Columns]:
        chunks = (
            [flatten_list_array(column)[0] for column in batch.columns[1:]]
            for batch in batches
        )
        # For an element with a document frequency of 1, the summed doc ID is that document's ID.
        _, doc_id_sums, doc_freqs = sum_by_hash(chunks, slice_load)
        yield dict(
            zip(
                ["doc_id", "unshared"],
                np.unique(doc_id_sums[doc_freqs == 1], return_counts=True),
            )
        )

    schema = "slice long, elements array<long>, owners array<long>, holders array<long>"
    partial_counts = map_batches(
        sets.select("doc_id", "elements"), pre_aggregate, schema
    )
    counts = map_groups_streaming(
        partial_counts, ["slice"], count_exclusive, "doc_id long, unshared long"
    )
    return counts.groupBy("doc_id").agg(F.sum("unshared").alias("unshared"))
