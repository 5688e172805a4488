"""Text fingerprinting and comparison using polynomial prefix hashes.

A text's prefix array stores the hash of each prefix. Any substring can then be hashed with two
lookups, and a binary search over lengths finds the longest common extension of two texts from any
pair of offsets. The arrays exist only inside tasks; only the length and full-text hash are stored.

Offsets are zero-based; offsets and lengths are in code points. Null text is treated as empty. Every
function preserves all rows and overwrites its output column if it exists. The hash has 93 bits and
fixed bases, so it resists accidental collisions but not adversarial ones.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit

from tidemart.llm.arrays import lengths_to_offsets, concat_ranges
from tidemart.llm.batches import whole_text, with_arrow_column

# The three largest primes below 2**31, and an arbitrary base for each.
PRIMES = (2_147_483_647, 2_147_483_629, 2_147_483_587)
BASES = (1_103_515_249, 1_664_525_023, 1_812_433_253)

_MODULI = np.array(PRIMES, np.uint64)[:, None]
_COMPARISON_SCHEMA = "struct<fingerprint: string, common_prefix: long, common_suffix: long, likeness: double>"


def fingerprint(
    docs: DataFrame, text_col: str = "text", output_col: str = "fingerprint"
) -> DataFrame:
    """Add a deterministic fingerprint of 32 hex digits: the text length followed by its hash."""

    def compute(texts: pa.Array) -> list[str]:
        return _PrefixArrays(texts, _compute_base_powers(texts)).fingerprints()

    return with_arrow_column(docs, output_col, "string", compute, whole_text(text_col))


def compare_texts(
    df: DataFrame,
    text_col: str,
    other_cols: Sequence[str],
    output_col: str = "comparison",
) -> DataFrame:
    """Add a struct with the `fingerprint` of `text_col` and a comparison to each of `other_cols`.

    Each comparison holds the other text's `fingerprint`, the lengths of the `common_prefix` and the
    non-overlapping `common_suffix`, and `likeness`, the fraction of the longer text that those two
    cover. Only identical texts, including two empty ones, have a `likeness` of 1.
    """

    def compute(texts: pa.Array, *other_texts: pa.Array) -> pa.Array:
        powers = _compute_base_powers(texts, *other_texts)
        prefix_hashes = _PrefixArrays(texts, powers)
        fields = [
            prefix_hashes.compared_with(_PrefixArrays(other, powers))
            for other in other_texts
        ]
        return pa.StructArray.from_arrays(
            [prefix_hashes.fingerprints(), *fields], ["fingerprint", *other_cols]
        )

    fields_ddl = "".join(
        f", `{col_name}`: {_COMPARISON_SCHEMA}" for col_name in other_cols
    )
    inputs = map(whole_text, [text_col, *other_cols])
    return with_arrow_column(
        df, output_col, f"struct<fingerprint: string{fields_ddl}>", compute, *inputs
    )


def with_longest_common_extension(
    pairs: DataFrame,
    left_col: str,
    left_start: Column,
    right_col: str,
    right_start: Column,
    output_col: str = "extension",
) -> DataFrame:
    """Add the number of consecutive code points that match from the given offset in each text.

    Substrings starting at those offsets are equal up to that length. A null or out-of-range
    offset gives 0.
    """

    def compute(*arrays: pa.Array) -> np.ndarray:
        powers = _compute_base_powers(*arrays[:2])
        left, right = (_PrefixArrays(texts, powers) for texts in arrays[:2])
        left_offsets, right_offsets = (offsets.to_numpy() for offsets in arrays[2:])
        max_length = np.minimum(
            left.lengths - left_offsets, right.lengths - right_offsets
        )
        in_bounds = (left_offsets >= 0) & (right_offsets >= 0) & (max_length > 0)
        return left.extension(
            left_offsets * in_bounds,
            right,
            right_offsets * in_bounds,
            max_length * in_bounds,
        )

    starts = [
        coalesce(start.cast("long"), lit(-1)) for start in (left_start, right_start)
    ]
    return with_arrow_column(
        pairs,
        output_col,
        "long",
        compute,
        whole_text(left_col),
        whole_text(right_col),
        *starts,
    )


class _PrefixArrays:
    """Prefix sums of (code point + 1) * base ** position over a batch of texts, for each prime."""

    def __init__(self, texts: pa.Array, powers: np.ndarray):
        self.lengths = pc.utf8_length(texts).to_numpy().astype(np.int64)
        self._origins = lengths_to_offsets(self.lengths)[:-1]
        self._powers = powers
        code_points = (
            np.frombuffer("".join(texts.to_pylist()).encode("utf-32-le"), "<u4") + 1
        )
        positions = concat_ranges(0, self.lengths)
        self._sums = np.zeros((len(PRIMES), len(code_points) + 1), np.uint64)
        for sums, base_powers, prime in zip(self._sums, powers, PRIMES):
            terms = base_powers[positions]
            terms *= code_points
            terms %= prime
            np.cumsum(terms, out=sums[1:])

    def fingerprints(self) -> list[str]:
        hashes = self._span(0, self.lengths).tolist()
        return [
            "".join(f"{component:08x}" for component in components)
            for components in zip(self.lengths.tolist(), *hashes)
        ]

    def compared_with(self, other: "_PrefixArrays") -> pa.Array:
        min_length = np.minimum(self.lengths, other.lengths)
        max_length = np.maximum(self.lengths, other.lengths)
        start = np.zeros_like(min_length)
        prefix = self.extension(start, other, start, min_length)
        suffix = self.extension(
            self.lengths, other, other.lengths, min_length - prefix, backward=True
        )
        fields = {
            "fingerprint": other.fingerprints(),
            "common_prefix": prefix,
            "common_suffix": suffix,
            "likeness": np.where(
                max_length > 0, (prefix + suffix) / np.maximum(max_length, 1), 1.0
            ),
        }
        return pa.record_batch(fields).to_struct_array()

    def spans_equal(
        self,
        offsets: np.ndarray,
        other: "_PrefixArrays",
        other_offsets: np.ndarray,
        length: np.ndarray,
    ) -> np.ndarray:
        """Compare substring hashes pairwise, after scaling both to the same powers of the base."""
        hashes = self._span(offsets, length) * self._powers[:, other_offsets] % _MODULI
        other_hashes = (
            other._span(other_offsets, length) * self._powers[:, offsets] % _MODULI
        )
        return (hashes == other_hashes).all(axis=0)

    def extension(
        self,
        offsets: np.ndarray,
        other: "_PrefixArrays",
        other_offsets: np.ndarray,
        max_length: np.ndarray,
        backward: bool = False,
    ) -> np.ndarray:
        """Return the length of the longest match starting (or ending, if `backward`) at the offsets."""
        min_length = np.zeros_like(max_length)
        while (min_length < max_length).any():
            length = (min_length + max_length + 1) // 2
            shift = length if backward else 0
            is_equal = self.spans_equal(
                offsets - shift, other, other_offsets - shift, length
            )
            min_length = np.where(is_equal, length, min_length)
            max_length = np.where(is_equal, max_length, length - 1)
        return min_length

    def _span(self, start: np.ndarray | int, length: np.ndarray) -> np.ndarray:
        batch_offsets = self._origins + start
        return (
            self._sums[:, batch_offsets + length] - self._sums[:, batch_offsets]
        ) % _MODULI


def _compute_base_powers(*batches: pa.Array) -> np.ndarray:
    """Compute the powers of each base, up to at least the length of the longest text."""
    max_length = max(pc.max(pc.binary_length(texts)).as_py() or 0 for texts in batches)
    powers = np.ones_like(_MODULI)
    multiplier = np.array(BASES, np.uint64)[:, None]
    while powers.shape[1] <= max_length:
        powers = np.hstack([powers, powers * multiplier % _MODULI])
        multiplier = multiplier * multiplier % _MODULI
    return powers
