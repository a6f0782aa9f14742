"""Partition-based (pigeonhole) candidate filter for the Jaccard similarity join.

See Deng, Li, Wen and Feng, "An Efficient Partition Based Method for Exact Set Similarity Joins"
(2015). Two similar sets differ in at most ``H`` tokens. Hash the token universe into segments and
allocate ``H + 1`` units to them, at most two each. In at least one segment the sets then differ in
fewer tokens than it has units, so their subsets there are equal, or equal after one deletion.
"""

import math
from fractions import Fraction
from typing import NamedTuple

import numpy as np

from starmart.llm.arrays import (
    sizes_to_offsets,
    mix64,
    concat_ranges,
    parent_indices,
    row_sums,
)

BAND_RATIO = Fraction(3, 2)
# Extra segments beyond H + 1, which let a set skip segments that contain only boilerplate.
SPARE_SEGMENT_RATIO = 1 / 8


class Subsets(NamedTuple):
    """Sets partitioned into segments, once per assigned band. A *member* is a (set, band) pair."""

    member_row: np.ndarray
    member_band: np.ndarray
    segment_member: np.ndarray
    segment_number: np.ndarray
    segment_size: np.ndarray
    # Sum of the subset's tokens and its segment's hash, so deleting a token is a subtraction.
    signature: np.ndarray
    token: np.ndarray
    token_segment: np.ndarray


def empty_subset_signatures(
    bands: np.ndarray, segment_numbers: np.ndarray
) -> np.ndarray:
    """Return the signature of the empty subset for each given segment."""
    return mix64(((bands + 1 << 40) + segment_numbers).view(np.uint64))


class SizeBands:
    """Ranges of set sizes, each with its own number of segments.

    Two sets are compared in the smaller set's band. Each set is therefore assigned to its own band,
    and also to the band below if it could be similar to a set there.
    """

    def __init__(self, similarity: float):
        if not 0 < similarity <= 1:
            raise ValueError(
                f"The similarity must be above 0 and at most 1, not {similarity}"
            )
        self.least = Fraction(similarity).limit_denominator(1_000_000)
        upper_bounds = [1]
        while upper_bounds[-1] < 1 << 31:
            upper_bounds.append(
                math.ceil(upper_bounds[-1] * max(BAND_RATIO, 1 / self.least))
            )
        self.largest = np.minimum(upper_bounds, 1 << 31)
        units = self.units(self.largest, np.arange(len(upper_bounds)))
        self.segments = np.ceil(units * (1 + SPARE_SEGMENT_RATIO)).astype(np.int64)

    def band_of(self, sizes: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.largest, sizes)

    def units(self, sizes: np.ndarray, bands: np.ndarray) -> np.ndarray:
        """Return ``H + 1``, where ``H`` bounds the symmetric difference with any similar set."""
        capped_sizes = np.minimum(sizes, self.largest[bands])
        threshold = self.least
        return (
            capped_sizes
            * (threshold.denominator - threshold.numerator)
            // threshold.numerator
            + 1
        )

    def members(self, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the row and band of each member, in row order. Empty sets are excluded."""
        bands = self.band_of(sizes)
        can_match_lower = (
            self.least.numerator * sizes
            <= self.least.denominator * self.largest[bands - 1]
        )
        band_counts = (sizes > 0).astype(np.int64) + (can_match_lower & (bands > 0))
        rows = parent_indices(band_counts)
        return rows, bands[rows] - concat_ranges(0, band_counts)

    def cut(self, shingles: np.ndarray, offsets: np.ndarray) -> Subsets:
        """Partition sorted sets by hash range, so each segment's tokens are contiguous."""
        rows, bands = self.members(np.diff(offsets))
        sizes = np.diff(offsets)[rows]
        segment_counts = self.segments[bands]
        tokens = shingles[concat_ranges(offsets[rows], sizes)]
        segment_offsets = sizes_to_offsets(segment_counts)
        local_segment = (tokens >> 32).view(np.int64) * np.repeat(
            segment_counts, sizes
        ) >> 32
        token_segment = np.repeat(segment_offsets[:-1], sizes) + local_segment
        segment_sizes = np.bincount(token_segment, minlength=segment_offsets[-1])
        members = parent_indices(segment_counts)
        segment_numbers = concat_ranges(0, segment_counts)
        signatures = row_sums(
            tokens, sizes_to_offsets(segment_sizes)
        ) + empty_subset_signatures(bands[members], segment_numbers)
        return Subsets(
            rows,
            bands,
            members,
            segment_numbers,
            segment_sizes,
            signatures,
            tokens,
            token_segment,
        )


def allocate_units(
    segment_member: np.ndarray,
    first_cost: np.ndarray,
    second_cost: np.ndarray,
    spare_units: np.ndarray,
) -> np.ndarray:
    """Allocate 0 to 2 units to each given segment, dropping up to ``spare_units`` per member.

    A unit's cost is the number of candidates it generates. Each member drops its most expensive
    units; segments not in the input generate no candidates and keep both. The second unit requires
    the first, so their costs are averaged when the second is cheaper.
    """
    mean_cost = (first_cost + second_cost) / 2
    unit_costs = np.column_stack(
        [np.maximum(second_cost, mean_cost), np.minimum(first_cost, mean_cost)]
    )
    unit_member = np.repeat(segment_member, 2)
    by_cost_desc = np.lexsort((-unit_costs.ravel(), unit_member))
    is_dropped = np.empty(len(unit_member), bool)
    is_dropped[by_cost_desc] = (
        concat_ranges(0, np.bincount(unit_member))
        < spare_units[unit_member[by_cost_desc]]
    )
    return 2 - is_dropped.reshape(-1, 2).sum(axis=1)
