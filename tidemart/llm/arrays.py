"""NumPy helpers for hashes and for variable-length lists stored as flat values and offsets."""

from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on uint64 values with full avalanche."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= _MIX_MULTIPLIER_1
    mixed ^= mixed >> np.uint64(27)
    mixed *= _MIX_MULTIPLIER_2
    mixed ^= mixed >> np.uint64(31)
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets, followed by the end offset of the last list."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the parent list index of each flattened element, given the list lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def find_run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal keys, followed by the final end offset."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def factorize_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique values and inverse indices of an array of signed hashes.

    `np.sort` is several times faster than `np.argsort`, so the first pass packs each index into the
    low bits of its hash and sorts the values. The exact argsort then runs on nearly sorted data.
    """
    index_mask = 2 ** len(hashes).bit_length() - 1
    order = np.sort(hashes & ~index_mask | np.arange(len(hashes))) & index_mask
    sorted_hashes = hashes[order]
    if (sorted_hashes[1:] < sorted_hashes[:-1]).any():
        order = order[np.argsort(sorted_hashes, kind="stable")]
        sorted_hashes = hashes[order]
    is_first = np.append(True, sorted_hashes[1:] != sorted_hashes[:-1])[
        : len(sorted_hashes)
    ]
    inverse = np.empty_like(order)
    inverse[order] = np.cumsum(is_first) - 1
    return sorted_hashes.compress(is_first), inverse


def sum_by_hash(chunks: Iterable[Sequence[np.ndarray]], room: int) -> list[np.ndarray]:
    """Return the sorted unique hashes, followed by the per-hash sums of each value column.

    Each chunk is an array of signed hashes followed by integer columns. Buffered chunks are
    aggregated whenever more than `room` rows are pending, so memory scales with the number of
    unique hashes rather than the total row count.
    """

    def aggregate(buffered: list[Sequence[np.ndarray]]) -> list[np.ndarray]:
        hashes, *columns = (
            np.concatenate(column, dtype=np.int64) for column in zip(*buffered)
        )
        unique_hashes, inverse = factorize_hashes(hashes)
        totals = np.zeros((len(columns), len(unique_hashes)), np.int64)
        for total, column in zip(totals, columns):
            np.add.at(total, inverse, column)
        return [unique_hashes, *totals]

    buffer, pending_rows = [], 0
    for chunk in chunks:
        if pending_rows > room:
            buffer, pending_rows = [aggregate(buffer)], 0
        buffer.append(chunk)
        pending_rows += len(chunk[0])
    return aggregate(buffer)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integers in each segment delimited by `offsets`; empty segments sum to zero."""
    prefix_sums = np.cumsum(values)
    return np.diff(
        np.concatenate([np.zeros(1, prefix_sums.dtype), prefix_sums])[offsets]
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_list_array(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of a numeric Arrow list array, treating nulls as empty."""
    lengths = lists.value_lengths().fill_null(0).to_numpy()
    return lists.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(lengths)


def to_binary_array(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.BinaryArray:
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def flatten_binary_array(values: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the bytes and offsets of an Arrow string or binary array, which must have no nulls."""
    if not len(values):
        return b"", np.zeros(1, np.int64)
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def to_byte_planes(values: np.ndarray) -> bytes:
    """Encode small integers as byte planes, least significant first, to improve compression."""
    width = (int(values.max(initial=1)).bit_length() + 7) // 8
    planes = values.astype("<i8").view(np.uint8).reshape(-1, 8)[:, :width].T
    return bytes([width]) + planes.tobytes()


def from_planes(data: bytes) -> np.ndarray:
    planes = np.frombuffer(data, np.uint8)[1:].reshape(data[0], -1)
    return sum(
        plane.astype(np.int64) << 8 * index for index, plane in enumerate(planes)
    )
