"""Near-duplicate embedding detection using an inverted index with product quantization (IVF-PQ).

Each distinct vector is assigned to its nearest inverted list and probes the few nearest lists.
Within a list, lookup-table distances to the PQ codes select candidates, which are verified by exact
cosine similarity. The search radius is widened by each code's quantization error, so a pair is
missed only if neither vector probes the other's list. Large lists are split into tiles, and each
tile emits link counts and a spanning forest instead of all matching pairs.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    exists,
    expr,
    forall,
    lit,
    pmod,
    posexplode,
    size,
    struct,
    when,
    xxhash64,
)

from tidemart.llm.arrays import (
    to_binary_array,
    to_list_array,
    flatten_binary_array,
    flatten_list_array,
    lengths_to_parent_indices,
    concat_ranges,
)
from tidemart.llm.batches import Columns, map_batches, map_groups
from tidemart.llm.quantizer import TRIAL_PAIRS, Quantizer, l2_normalize
from tidemart.llm.scratch import shuffle_cleanup
from tidemart.operators.components import connected_components
from tidemart.operators.hot_keys import skew_join
from tidemart.operators.joins import SideTable
from tidemart.sources.workspace import materialize

MIN_COSINE = 0.93

_INVERTED_LIST_KEYS = ["label", "width", "list"]
_BLOCK_KEYS = ["member_block", "probe_block"]
_PROBE_BATCH_SIZE = 256
_ROUNDING_TOLERANCE = 5e-3


@dataclass(frozen=True)
class IndexSettings:
    """Settings for training and searching the index.

    The index is trained on a sample of at most `sample_numbers` vector components. The number of
    lists is the square root of the vector count, capped at `max_lists`. The probe count is tuned on
    a held-out part of the sample to reach `recall` for pairs at the similarity threshold.
    Each tile holds about `tile_members` list members and four times as many probe vectors.
    """

    sample_numbers: int = 2**22
    max_lists: int = 4096
    recall: float = 0.995
    tile_members: int = 1024


def vector_duplicate_groups(
    embeddings: DataFrame,
    min_cosine: float = MIN_COSINE,
    settings: IndexSettings = IndexSettings(),
) -> DataFrame:
    """Cluster near-duplicates, returning `vec_id`, `n_links`, `component_id` and `kept` per row.

    Rows are linked if they share a `label` and their `embedding` cosine similarity, in double
    precision, is at least `min_cosine`. Each connected component is identified by its lowest id,
    which is the one kept.

    A row has no links if its id, label or vector is null, or if the vector is empty, all zeros or
    has a null or infinite element. Vectors of different dimensions are not compared. Exact
    duplicates are linked to each other. Other columns are not read.
    """
    if not 0 < min_cosine <= 1:
        raise ValueError("the cosine must be above 0 and at most 1")
    keyed_df = _with_vector_key(embeddings)
    with shuffle_cleanup(embeddings.sparkSession):
        grouped = keyed_df.filter("key IS NOT NULL").groupBy(
            "key", "label", "embedding"
        )
        distinct_df = grouped.agg(
            F.min("vec_id").alias("vec_id"), count("*").alias("copies")
        )
        distinct_df = materialize(
            distinct_df.withColumn("width", size("embedding")), "vectors"
        )
        search = _Search.fit(distinct_df, min_cosine, settings)
        index = materialize(search.index(distinct_df), "index")
        probes = index.select("*", posexplode("lists").alias("rank", "list"))
        tiles = _tiles(
            probes,
            _INVERTED_LIST_KEYS,
            col("rank") == 0,
            lit(True),
            settings.tile_members,
        )
        schema = "vec_id long, links long, partner long"
        edges = materialize(
            map_groups(
                tiles, [*_INVERTED_LIST_KEYS, *_BLOCK_KEYS], search.link, schema
            ),
            "links",
        )
        components = connected_components(edges, "vec_id", "partner")

    link_counts = edges.groupBy("vec_id").agg(F.sum("links").alias("links"))
    groups_by_key = (
        distinct_df.join(link_counts, "vec_id", "left")
        .join(components, col("vec_id") == col("node"), "left")
        .selectExpr(
            "key",
            "coalesce(links, 0) + copies - 1 AS links",
            "coalesce(component, vec_id) AS lowest",
        )
    )
    return skew_join(keyed_df, groups_by_key, ["key"], "left").selectExpr(
        "vec_id",
        "coalesce(links, 0) AS n_links",
        "coalesce(lowest, vec_id) AS component_id",
        "coalesce(lowest, vec_id) <=> vec_id AS kept",
    )


def estimate_link_recall(
    embeddings: DataFrame,
    groups: DataFrame,
    min_cosine: float = MIN_COSINE,
    every: int = 100,
) -> float | None:
    """Estimate the fraction of true links found in `groups`, or return None if there are none.

    Vectors whose id is divisible by `every` are compared, in tiles, against all vectors with the
    same label.
    """

    def count_matches(tile: pa.RecordBatch) -> Columns:
        is_member = tile["is_member"].to_numpy(zero_copy_only=False)
        unit_vectors = _to_normalized_matrix(tile["embedding"])
        return {
            "near": [
                (
                    unit_vectors[is_member] @ unit_vectors[~is_member].T >= min_cosine
                ).sum()
            ]
        }

    valid_df = (
        _with_vector_key(embeddings)
        .filter("key IS NOT NULL")
        .withColumn("width", size("embedding"))
    )
    is_query = col("vec_id") % every == 0
    keys = ["label", "width"]
    tiles = _tiles(valid_df, keys, lit(True), is_query, IndexSettings.tile_members)
    (match_count,) = (
        map_groups(tiles, [*keys, *_BLOCK_KEYS], count_matches, "near long")
        .agg(F.sum("near"))
        .first()
    )
    expected_links = (match_count or 0) - valid_df.filter(is_query).count()
    (found_links,) = groups.filter(is_query).agg(F.sum("n_links")).first()
    return found_links / expected_links if expected_links > 0 else None


def _with_vector_key(embeddings: DataFrame) -> DataFrame:
    """Add `key`, a 128-bit hash of the label and vector that is null for unlinkable rows."""
    is_valid = (
        col("vec_id").isNotNull()
        & col("label").isNotNull()
        & forall("embedding", lambda x: F.abs(x) < math.inf)
        & exists("embedding", lambda x: x != 0)
    )
    key = struct(*(xxhash64(lit(seed), "label", "embedding") for seed in (1, 2)))
    vec_id = col("vec_id").cast("long")
    return embeddings.select(
        vec_id, "label", "embedding", when(is_valid, key).alias("key")
    )


def _tiles(
    df: DataFrame,
    keys: list[str],
    is_member: Column,
    is_probe: Column,
    tile_members: int,
) -> DataFrame:
    """Replicate each key's rows into tiles so every member-probe pair is in exactly one tile."""
    block_counts = df.groupBy(*keys).agg(
        ceil(count_if(is_member) / tile_members).alias("member_blocks"),
        ceil(count_if(is_probe) / (4 * tile_members)).alias("probe_blocks"),
    )
    block_counts = SideTable.of(
        block_counts.filter("member_blocks > 0 AND probe_blocks > 0"), "layouts"
    )
    joined_df = block_counts.join_to(df, keys)

    def assign_blocks(side_df: DataFrame, role: str, other_role: str) -> DataFrame:
        return (
            side_df.withColumn("is_member", lit(role == "member"))
            .withColumn(f"{role}_block", pmod(xxhash64("vec_id"), f"{role}_blocks"))
            .withColumn(
                f"{other_role}_block",
                expr(f"explode(sequence(0L, {other_role}_blocks - 1))"),
            )
            .select(*df.columns, *_BLOCK_KEYS, "is_member")
        )

    members = assign_blocks(joined_df.filter(is_member), "member", "probe")
    return members.union(assign_blocks(joined_df.filter(is_probe), "probe", "member"))


@dataclass(frozen=True)
class _Search:
    quantizer: Quantizer
    probes: int
    min_cosine: float

    @classmethod
    def fit(
        cls, distinct_df: DataFrame, min_cosine: float, settings: IndexSettings
    ) -> "_Search":
        num_vectors, max_dim = distinct_df.agg(count("*"), F.max("width")).first()
        sample = _sample_vectors(
            distinct_df, num_vectors, max(settings.sample_numbers // (max_dim or 1), 1)
        )
        holdout_size = min(len(sample) // 4, TRIAL_PAIRS)
        quantizer = Quantizer.fit(
            sample[holdout_size:], min(math.isqrt(num_vectors) + 1, settings.max_lists)
        )
        num_probes = quantizer.probes_needed(
            sample[: holdout_size or 1], min_cosine, settings.recall
        )
        return cls(quantizer, num_probes, min_cosine)

    def index(self, distinct_df: DataFrame) -> DataFrame:
        """Add the `lists` to probe, the PQ `code` in the first one and its quantization `error`."""
        vectors = distinct_df.drop("key")

        def index_batch(batch: pa.RecordBatch) -> Columns:
            unit_vectors = _to_normalized_matrix(batch["embedding"])
            row_offsets = np.arange(batch.num_rows + 1)
            list_ids = self.quantizer.nearest_lists(unit_vectors, self.probes)
            codes, errors = self.quantizer.encode(unit_vectors, list_ids[:, 0])
            return {
                **dict(zip(batch.schema.names, batch.columns)),
                "lists": to_list_array(
                    list_ids.reshape(-1), row_offsets * list_ids.shape[1]
                ),
                "code": to_binary_array(codes.tobytes(), row_offsets * codes.shape[1]),
                "error": errors,
            }

        index_schema = "lists array<int>, code binary, error float"
        return map_batches(
            vectors, index_batch, f"{vectors.schema.toDDL()}, {index_schema}"
        )

    def link(self, tile: pa.RecordBatch) -> Columns:
        """Return the link count and one connected vector for each linked vector in the tile."""
        is_member = tile["is_member"].to_numpy(zero_copy_only=False)
        members = np.flatnonzero(is_member)
        probes = np.flatnonzero(~is_member)
        ids = tile["vec_id"].to_numpy()
        copies = tile["copies"].to_numpy()
        link_counts = np.zeros_like(ids)
        parent_ids = ids.copy()
        member_batch = tile.take(members)
        for start in range(0, len(probes) if len(members) else 0, _PROBE_BATCH_SIZE):
            probe_chunk = probes[start : start + _PROBE_BATCH_SIZE]
            is_linked = self._pairs(tile.take(probe_chunk), member_batch)
            link_counts[probe_chunk] += is_linked @ copies[members]
            link_counts[members] += copies[probe_chunk] @ is_linked
            for probe, row in zip(
                probe_chunk[is_linked.any(axis=1)], is_linked[is_linked.any(axis=1)]
            ):
                root_ids = parent_ids[members[row]]
                parent_ids[probe] = root_ids.min()
                if root_ids.max() > parent_ids[probe]:
                    parent_ids[members[np.isin(parent_ids[members], root_ids)]] = (
                        parent_ids[probe]
                    )
        return {
            "vec_id": ids[link_counts > 0],
            "links": link_counts[link_counts > 0],
            "partner": parent_ids[link_counts > 0],
        }

    def _pairs(self, probes: pa.RecordBatch, members: pa.RecordBatch) -> np.ndarray:
        """Return the boolean adjacency matrix between probes and members.

        Two vectors that probe each other's lists are compared twice, so only the probe with the
        lower id is counted.
        """
        unit_vectors = _to_normalized_matrix(probes["embedding"])
        codes = np.frombuffer(
            flatten_binary_array(members["code"])[0], np.uint8
        ).reshape(len(members), -1)
        radius = (
            math.sqrt(2 - 2 * self.min_cosine)
            + _ROUNDING_TOLERANCE
            + members["error"].to_numpy()
        )
        pairs = (
            self.quantizer.distances(unit_vectors, members["list"][0].as_py(), codes)
            <= radius
        )

        assigned_lists = flatten_list_array(probes["lists"])[0].reshape(
            len(probes), -1
        )[:, :1]
        is_one_way = np.ones_like(pairs)
        for probed_lists in (
            flatten_list_array(members["lists"])[0].reshape(len(members), -1).T
        ):
            is_one_way &= assigned_lists != probed_lists
        pairs &= is_one_way | (
            probes["vec_id"].to_numpy()[:, None] < members["vec_id"].to_numpy()
        )

        rows = np.flatnonzero(pairs.any(axis=1))
        columns = np.flatnonzero(pairs.any(axis=0))
        if len(rows):
            cosines = (
                unit_vectors[rows]
                @ _to_normalized_matrix(members["embedding"].take(columns)).T
            )
            pairs[np.ix_(rows, columns)] &= cosines >= self.min_cosine
        return pairs


def _sample_vectors(
    distinct_df: DataFrame, num_vectors: int, sample_size: int
) -> np.ndarray:
    """Sample up to `sample_size` vectors in hash order, or return a placeholder if none are drawn."""
    bucket = pmod(xxhash64("key"), num_vectors or 1).alias("lot")
    sample = (
        distinct_df.select(bucket, "vec_id", "embedding")
        .filter(col("lot") < sample_size)
        .toArrow()
    )
    sample = sample.sort_by([("lot", "ascending"), ("vec_id", "ascending")])[
        :sample_size
    ]
    return (
        _to_normalized_matrix(sample["embedding"].combine_chunks())
        if len(sample)
        else np.ones((1, 1))
    )


def _to_normalized_matrix(embeddings: pa.Array) -> np.ndarray:
    """Return a matrix of L2-normalized rows, zero-padded to the largest dimension."""
    values, offsets = flatten_list_array(embeddings)
    dims = np.diff(offsets)
    vectors = np.zeros((len(dims), dims.max()))
    vectors[lengths_to_parent_indices(dims), concat_ranges(0, dims)] = values
    return l2_normalize(vectors)
