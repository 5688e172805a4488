"""Keyed tables for streaming upserts, where write cost scales with batch size, not table size."""

from collections.abc import Callable, Sequence
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    max_by,
    struct,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.types import BooleanType, LongType, StructType

from tidemart.functions.times import to_micros
from tidemart.operators.hot_keys import HotKeys
from tidemart.schemas import build_schema
from tidemart.sources.files import Location
from tidemart.sources.tables import create_empty_df

RowFilter = Callable[[DataFrame], DataFrame]

_BATCH_PREFIX = "batch-"


class _BatchSegment(NamedTuple):
    """A directory containing the entries for batches `first` through `last`."""

    last: int
    first: int
    folder: Location


class UpsertTable:
    """A merge-on-read table in which each batch writes its changed rows to a new segment.

    Reads deduplicate by key, keeping the row with the highest `precedence` (by default, the latest
    batch). Once a read would have to merge `most_parts` segments, a batch compacts the newer ones
    into its own. Compaction skips an old segment while it is larger than all later ones combined,
    so small updates never rewrite a large table. Retries are idempotent because a replayed batch
    overwrites its own segment.
    """

    def __init__(
        self,
        root: Location,
        schema: StructType,
        key: Sequence[str],
        precedence: Column | str = "_batch",
        most_parts: int = 50,
    ):
        self.root = root
        self.schema = schema
        self.key = key
        self.precedence = precedence
        self.most_parts = most_parts
        self._entry_schema = build_schema(
            schema, _batch=LongType(), _present=BooleanType()
        )

    def read(
        self, before: int | None = None, narrowing: RowFilter | None = None
    ) -> DataFrame:
        """Return the current snapshot, or the snapshot just prior to batch ID `before`.

        The `narrowing` filter is applied before the merge, so it must reference only key columns.
        """
        entries_df = self._entries(self._live_parts(before))
        deduplicated_df = self._winners(
            narrowing(entries_df) if narrowing else entries_df
        )
        return deduplicated_df.filter("_present").select(*self.schema.fieldNames())

    def next_batch_id(self) -> int:
        """Return the next batch ID, for non-streaming writers with no checkpoint to assign one."""
        return max((segment.last + 1 for segment in self._parts()), default=0)

    def upsert(
        self, df: DataFrame, batch_id: int, removed: DataFrame | None = None
    ) -> None:
        """Delete the keys in `removed`, then upsert the rows in `df`."""
        if self.next_batch_id() > batch_id + 1:
            raise ValueError(
                f"{self.root.uri} is ahead of batch {batch_id}: wrong checkpoint?"
            )
        entries_df = self._as_entries(df, batch_id)
        first_batch_id = batch_id
        if removed is not None:
            entries_df = entries_df.union(
                self._as_entries(removed, batch_id, present=False)
            )
        if to_compact := self._parts_to_take(batch_id):
            entries_df = self._winners(self._entries(to_compact).union(entries_df))
            first_batch_id = to_compact[0].first
            entries_df = (
                entries_df.filter("_present") if first_batch_id == 0 else entries_df
            )
        output_dir = (
            self.root / f"{_BATCH_PREFIX}{batch_id:012d}-from-{first_batch_id:012d}"
        )
        entries_df.sortWithinPartitions(self.key[0]).write.mode("overwrite").parquet(
            output_dir.uri
        )
        output_dir.mark_complete()

    def _parts(self) -> list[_BatchSegment]:
        parsed_dirs = [
            (path.name.split("-"), path) for path in self.root.children(_BATCH_PREFIX)
        ]
        return [
            _BatchSegment(int(last), int(first), path)
            for (_, last, _, first), path in parsed_dirs
        ]

    def _live_parts(self, before: int | None) -> list[_BatchSegment]:
        """Return the committed segments not superseded by compaction, oldest first."""
        live_segments = []
        for segment in reversed(self._parts()):
            if (
                before is None or segment.last < before
            ) and segment.folder.is_complete():
                live_segments.insert(0, segment)
                before = segment.first
        return live_segments

    def _parts_to_take(self, batch_id: int) -> list[_BatchSegment]:
        live_segments = self._live_parts(batch_id)
        if len(live_segments) + 1 < self.most_parts:
            return []
        sizes = [segment.folder.size() for segment in live_segments]
        compactable_indices = (
            i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])
        )
        return live_segments[next(compactable_indices, len(live_segments)) :]

    def _entries(self, segments: Sequence[_BatchSegment]) -> DataFrame:
        if not segments:
            return create_empty_df(self.root.spark, self._entry_schema)
        paths = [segment.folder.uri for segment in segments]
        return self.root.spark.read.schema(self._entry_schema).parquet(*paths)

    def _as_entries(
        self, df: DataFrame, batch_id: int, present: bool = True
    ) -> DataFrame:
        metadata_exprs = [f"{batch_id}L AS _batch", f"{present} AS _present"]
        return df.selectExpr(*self.schema.fieldNames(), *metadata_exprs)

    def _winners(self, df: DataFrame) -> DataFrame:
        columns = self._entry_schema.fieldNames()
        values = struct(*[name for name in columns if name not in self.key])
        top_entry = max_by(values, struct(self.precedence, "_present")).alias("winner")
        return (
            df.groupBy(*self.key)
            .agg(top_entry)
            .select(*self.key, "winner.*")
            .select(*columns)
        )


def build_key_time_filter(
    batch_df: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    margin: timedelta,
) -> RowFilter:
    """Build a filter that selects the stored rows an incoming batch can affect.

    A row is kept if its key appears in `batch_df` and it overlaps the batch's time range, extended
    by `margin`. Rows on both sides span `start_col` to `end_col`. The time predicate is pushed
    down to the scan, so files with data much older than the batch are skipped.
    """
    min_micros, max_micros = batch_df.agg(
        unix_micros(F.min(start_col)), unix_micros(F.max(end_col))
    ).first()
    lower_bound = timestamp_micros(lit(min_micros).cast("long") - to_micros(margin))
    upper_bound = timestamp_micros(lit(max_micros).cast("long") + to_micros(margin))
    in_range = (col(end_col) >= lower_bound) & (col(start_col) <= upper_bound)
    hot_keys = HotKeys.of(batch_df, keys)
    batch_keys_df = batch_df.select(*keys).distinct()
    return lambda stored_df: hot_keys.join(
        stored_df.filter(in_range), batch_keys_df, "semi"
    )
