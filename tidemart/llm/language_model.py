"""Stupid-backoff language model scoring via a join with a hash-partitioned count table.

A word's score is the relative frequency of the longest counted n-gram ending in it, times a backoff
factor for each longer one that is missing (Brants et al., "Large Language Models in Machine
Translation", 2007).

Blocks of documents are exploded into n-grams, which are hash-partitioned. Aggregating each
partition builds the count table. For scoring, n-grams are joined with that table and the counts are
regrouped by block, where word scores are summed per document. Both sides of the join hold one array
per partition, because one Spark row per n-gram would cost more than all the other work combined.

N-grams are deduplicated within a block, but frequent ones still appear in every block. A task
therefore holds only a partition's distinct n-grams in memory and streams the block rows. When the
training corpus is also scored, both steps share one shuffle: one pass counts and a second joins.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, pmod, sequence, try_divide, when

from tidemart.llm.arrays import (
    to_list_array,
    factorize_hashes,
    flatten_list_array,
    from_planes,
    lengths_to_parent_indices,
    find_run_offsets,
    sum_by_hash,
    to_byte_planes,
)
from tidemart.llm.batches import (
    Columns,
    map_batches,
    map_cogroups,
    split_groups,
    map_groups_streaming,
)
from tidemart.llm.scratch import shuffle_cleanup
from tidemart.llm.word_blocks import WordBlocks, hash_block_ngrams, word_positions
from tidemart.sources.workspace import materialize

ORDER = 3
BACKOFF = 0.4
MIN_COUNT = 2
NGRAMS_PER_PARTITION = 1_000_000


@dataclass(frozen=True)
class _PartitionRange:
    """A range of `size` hash partitions starting at `first`, out of `total` of equal width."""

    first: int
    size: int
    total: int


@dataclass(frozen=True)
class BackoffModel:
    """A materialized count table per hash range: `partition`, sorted `ngrams` and `counts`.

    The number of ranges equals the model order. They are processed sequentially so that the
    shuffle files on disk are never much larger than the text.

    If the corpus was `joined` during fitting, the `found` counts for each `block` and `partition`
    are stored alongside the count table rows, which have a null `block`.
    """

    tables: Sequence[tuple[_PartitionRange, DataFrame]]
    corpus_words: int
    order: int
    backoff: float
    partition_ngrams: int
    joined: WordBlocks | None = None

    @classmethod
    def fit(
        cls,
        corpus: WordBlocks,
        order: int = ORDER,
        min_count: int = MIN_COUNT,
        backoff: float = BACKOFF,
        partition_ngrams: int = NGRAMS_PER_PARTITION,
        join_corpus: bool = False,
    ) -> "BackoffModel":
        """Count all n-grams of up to `order` words, and keep those seen at least `min_count` times.

        With a `min_count` of 2 or more, an n-gram that occurs once cannot inflate its own score.
        N-grams do not span documents, duplicate rows are counted each time, and an empty corpus
        gives an empty vocabulary. `partition_ngrams` only affects memory use per task.

        Set `join_corpus` if the same `corpus` object will be scored: its n-grams are then shuffled
        once instead of twice. The model and its scores are the same either way.
        """
        if min(order, min_count) < 1 or not 0 < backoff <= 1:
            raise ValueError(
                "need a positive order and count, and a backoff above 0 and at most 1"
            )
        num_words = max(corpus.words, 1)
        num_partitions = math.ceil(num_words / partition_ngrams)
        tables = []
        with shuffle_cleanup(corpus.rows.sparkSession):
            for range_idx in range(order):
                hash_range = _PartitionRange(
                    range_idx * num_partitions, num_partitions, order * num_partitions
                )
                partitioned = _repartition_for_passes(
                    _explode_ngrams(corpus.rows, order, hash_range),
                    num_partitions,
                    2 if join_corpus else 1,
                )
                counts = _count_ngrams(partitioned, min_count, partition_ngrams)
                tables.append((hash_range, materialize(counts, "ngram-counts")))
        return cls(
            tables,
            num_words,
            order,
            backoff,
            partition_ngrams,
            corpus if join_corpus else None,
        )

    def score(self, docs: WordBlocks) -> DataFrame:
        """Return each document's `doc_id`, `n_words`, `log_score` (base 10) and `perplexity`.

        Out-of-vocabulary words back off once more, to `1 / corpus_words`. Null and empty texts
        score 0 and have null perplexity. Duplicate rows and rows with a null id are scored normally.
        """
        with shuffle_cleanup(docs.rows.sparkSession):
            block_counts = [
                self._found(docs, hash_range, stored)
                for hash_range, stored in self.tables
            ]
        scorer = _Scorer(self.order, self.corpus_words, self.backoff)
        schema = "doc_id long, n_words long, log_score double"
        scores = map_cogroups(
            docs.rows, reduce(DataFrame.union, block_counts), ["block"], scorer, schema
        )
        return scores.withColumn(
            "perplexity", F.pow(10, -try_divide("log_score", "n_words"))
        )

    def _found(
        self, docs: WordBlocks, hash_range: _PartitionRange, stored: DataFrame
    ) -> DataFrame:
        if docs is self.joined:
            return stored.filter("block IS NOT NULL").select(
                "block", "partition", "found"
            )
        table = stored.filter("block IS NULL").select("partition", "ngrams", "counts")
        num_salts = max(
            math.ceil(docs.words / hash_range.size / self.partition_ngrams), 1
        )
        joined = _join_counts(
            _explode_ngrams(docs.rows, self.order, hash_range), table, num_salts
        )
        return materialize(joined, "found-counts")


def _get_partition_ids(ngrams: np.ndarray, num_partitions: int) -> np.ndarray:
    return ((ngrams >> 32) + 2**31) * num_partitions >> 32


def _explode_ngrams(
    blocks: DataFrame, order: int, hash_range: _PartitionRange
) -> DataFrame:
    """Return sorted distinct `ngrams` and their counts (`uses`) per `block` and in-range `partition`."""

    def explode_block(block: dict) -> pa.Table:
        ngrams = hash_block_ngrams(block, order)
        relative_ids = _get_partition_ids(ngrams, hash_range.total) - hash_range.first
        ngrams = np.sort(
            ngrams.compress((relative_ids >= 0) & (relative_ids < hash_range.size))
        )
        run_offsets = find_run_offsets(ngrams)
        distinct = ngrams[run_offsets[:-1]]
        partition_ids = _get_partition_ids(distinct, hash_range.total)
        offsets = find_run_offsets(partition_ids)
        keys = {
            "block": np.full(len(offsets) - 1, block["block"]),
            "partition": partition_ids[offsets[:-1]],
        }
        list_cols = {
            "ngrams": to_list_array(distinct, offsets),
            "uses": to_list_array(np.diff(run_offsets), offsets),
        }
        return pa.table(keys | list_cols)

    def explode_batch(batch: pa.RecordBatch) -> Columns:
        exploded = pa.concat_tables(map(explode_block, batch.to_pylist()))
        return {name: exploded[name].combine_chunks() for name in exploded.column_names}

    schema = "block long, partition int, ngrams array<long>, uses array<int>"
    return map_batches(blocks, explode_batch, schema)


def _repartition_for_passes(
    exploded: DataFrame, num_partitions: int, num_passes: int
) -> DataFrame:
    """Repartition by `partition`, then replicate the rows once per `pass` after the shuffle.

    Partitions are assigned round-robin to `num_passes` times the configured number of shuffle
    tasks, so that replication does not increase the amount each task has to sort.
    """
    shuffle_partitions = int(
        exploded.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return (
        exploded.repartitionById(
            min(num_passes * shuffle_partitions, num_partitions), "partition"
        )
        .withColumn("pass", explode(sequence(lit(1), lit(num_passes))))
        .withColumn("uses", when(col("pass") == 1, col("uses")))
    )


def _count_ngrams(
    partitioned: DataFrame, min_count: int, partition_ngrams: int
) -> DataFrame:
    """Build the count table from the first pass, and look up counts for any second-pass rows."""

    def count_partition(
        key: dict[str, int], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[Columns]:
        passes = (group for _, group in split_groups(batches, ["pass"]))
        first_pass = next(passes)
        partial_counts = (
            [flatten_list_array(batch[name])[0] for name in ("ngrams", "uses")]
            for batch in first_pass
        )
        ngrams, counts = sum_by_hash(partial_counts, partition_ngrams)
        is_frequent = counts >= min_count
        ngrams = ngrams[is_frequent]
        counts = counts[is_frequent]
        table = {
            "partition": [key["partition"]],
            "ngrams": [ngrams],
            "counts": [counts],
        }
        yield table | dict.fromkeys(["block", "found"], [None])
        for batch in chain.from_iterable(passes):
            block_counts = _lookup_counts(batch, ngrams, counts)
            yield block_counts | dict.fromkeys(
                ["ngrams", "counts"], [None] * len(batch)
            )

    schema = "partition int, ngrams array<long>, counts array<long>, block long, found binary"
    return map_groups_streaming(
        partitioned,
        ["partition"],
        count_partition,
        schema,
        order=["pass"],
        is_dealt=True,
    )


def _join_counts(exploded: DataFrame, table: DataFrame, num_salts: int) -> DataFrame:
    """Join each row's n-grams with a stored count table, returning the counts as `found`.

    When the scored data is larger than the training corpus, the join key is salted (`lane`) to
    split each partition into `num_salts` groups.
    """

    def join_group(
        _: dict[str, int], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[Columns]:
        table_ngrams = counts = np.zeros(0, np.int64)
        for batch in batches:
            # The count table row has a null block, so it sorts first.
            if batch["block"].null_count:
                table_row, batch = batch[:1], batch[1:]
                table_ngrams, counts = (
                    flatten_list_array(table_row[name])[0]
                    for name in ("ngrams", "counts")
                )
            yield _lookup_counts(batch, table_ngrams, counts)

    probe_side = exploded.drop("uses").withColumn(
        "lane", pmod(F.hash("block"), num_salts)
    )
    build_side = table.withColumn("lane", explode(sequence(lit(0), lit(num_salts - 1))))
    combined = probe_side.unionByName(build_side, allowMissingColumns=True)
    schema = "block long, partition int, found binary"
    return map_groups_streaming(
        combined, ["partition", "lane"], join_group, schema, order=["block"]
    )


def _lookup_counts(
    batch: pa.RecordBatch, table_ngrams: np.ndarray, counts: np.ndarray
) -> dict:
    """Return each row's keys and n-gram counts (`found`), using 0 for those not in `table_ngrams`."""
    ngrams, offsets = flatten_list_array(batch["ngrams"])
    indices = np.searchsorted(table_ngrams, ngrams)
    # Append a zero-count sentinel for n-grams that sort after the last table entry.
    table_ngrams = np.append(table_ngrams, 0)
    counts = np.append(counts, 0)
    found = np.split(counts[indices] * (table_ngrams[indices] == ngrams), offsets[1:])[
        :-1
    ]
    keys = {name: batch[name] for name in ("block", "partition")}
    return {**keys, "found": [to_byte_planes(row_counts) for row_counts in found]}


@dataclass(frozen=True)
class _Scorer:
    """Computes document scores from a block and its n-gram counts."""

    order: int
    corpus_words: int
    backoff: float

    def __call__(self, blocks: pa.RecordBatch, found: pa.RecordBatch) -> Columns:
        (block,) = blocks.to_pylist()
        lengths = block["lengths"]
        positions = word_positions(block)
        # counts[n, word] is the count of the n-gram ending at that word.
        context_mask = positions >= np.arange(self.order)[:, None]
        counts = np.zeros((self.order + 1, len(positions)))
        counts[0], counts[1:][context_mask] = self.corpus_words, self._counts(
            block, found
        )

        word_scores = np.full(len(positions), 1 / self.corpus_words)
        for context_counts, ngram_counts, has_context in zip(
            counts, counts[1:], context_mask
        ):
            np.multiply(word_scores, self.backoff, out=word_scores, where=has_context)
            np.divide(
                ngram_counts,
                np.roll(context_counts, 1),
                out=word_scores,
                where=ngram_counts > 0,
            )
        doc_scores = np.bincount(
            lengths_to_parent_indices(lengths), np.log10(word_scores), len(lengths)
        )
        return {"doc_id": block["doc_ids"], "n_words": lengths, "log_score": doc_scores}

    def _counts(self, block: dict, found: pa.RecordBatch) -> np.ndarray:
        """Return the count for each n-gram occurrence in the block.

        Concatenated in partition order, the `found` counts align with the distinct n-grams.
        """
        _, codes = factorize_hashes(hash_block_ngrams(block, self.order))
        partition_counts = map(
            from_planes, found.sort_by("partition")["found"].to_pylist()
        )
        return np.concatenate([[], *partition_counts])[codes]
