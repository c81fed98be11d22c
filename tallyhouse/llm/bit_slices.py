"""Bit-sliced Hamming distance computation, comparing 64 fingerprints at a time with carry-save counters.

Bit plane p of a block holds bit p of 64 fingerprints, one per lane. Each lane's distance to a query fingerprint is
also bit-sliced, into counter planes with weights 1, 2 and 4.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np

from tallyhouse.llm.texts import concat_ranges, run_starts

MAX_RADIUS = 7

_LANES = 64
_COMPARISON_BATCH_SIZE = 1 << 14
_LOW_LANE_MASKS = np.array([(1 << count) - 1 for count in range(_LANES + 1)], np.uint64)


def find_close_pairs(
    fingerprints: np.ndarray, ends: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of index pairs ``i < j < ends[i]`` whose Hamming distance is at most ``radius``."""
    fingerprints = fingerprints.view(np.uint64)
    planes = _to_bit_planes(fingerprints)
    starts = np.arange(1, len(ends) + 1)
    n_blocks = np.where(starts < ends, (ends - 1) // _LANES - starts // _LANES + 1, 0)
    for batch_start, batch_end in pairwise(
        [*run_starts(np.cumsum(n_blocks) // _COMPARISON_BATCH_SIZE), len(ends)]
    ):
        rows = np.repeat(
            np.arange(batch_start, batch_end), n_blocks[batch_start:batch_end]
        )
        blocks = concat_ranges(
            starts[batch_start:batch_end] // _LANES, n_blocks[batch_start:batch_end]
        )
        below_start, below_end = (
            _LOW_LANE_MASKS[np.clip(bounds[rows] - blocks * _LANES, 0, _LANES)]
            for bounds in (starts, ends)
        )
        matched, lane_masks = _find_lanes_within_radius(
            planes, fingerprints[rows], blocks, below_end & ~below_start, radius
        )
        match_indices, lanes = np.nonzero(_unpack_bits(lane_masks))
        yield rows[matched][match_indices], blocks[matched][
            match_indices
        ] * _LANES + lanes


def _find_lanes_within_radius(
    planes: np.ndarray,
    queries: np.ndarray,
    blocks: np.ndarray,
    lane_masks: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each query with the selected lanes of its block; return matching query indices and their lane masks.

    After every eight planes, comparisons whose lanes all exceed the radius are pruned.
    """
    active = np.arange(len(queries))
    counters = np.zeros((3, len(queries)), np.uint64)
    for first_bit in range(0, 64, 8):
        bits = np.arange(first_bit, first_bit + 8, dtype=np.uint64)[:, None]
        carries = planes[first_bit : first_bit + 8, blocks[active]] ^ -(
            (queries[active] >> bits) & np.uint64(1)
        )
        for counter in counters:
            carries = [
                _carry_save_add(counter, a, b)
                for a, b in zip(carries[::2], carries[1::2])
            ]
        lane_masks = lane_masks & ~(carries[0] | _exceeds_radius(counters, radius))
        remaining = np.flatnonzero(lane_masks)
        active = active[remaining]
        lane_masks = lane_masks[remaining]
        counters = counters[:, remaining]
    return active, lane_masks


def _carry_save_add(counter: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Add two bit planes to ``counter`` in place and return the carry plane, which has twice their weight."""
    partial_sum = a ^ b
    carry = (a & b) | (partial_sum & counter)
    counter ^= partial_sum
    return carry


def _exceeds_radius(counters: np.ndarray, radius: int) -> np.ndarray:
    exceeds = np.zeros_like(counters[0])
    for bit, counter in enumerate(counters):
        exceeds = counter & exceeds if radius >> bit & 1 else counter | exceeds
    return exceeds


def _to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    bits = _unpack_bits(np.pad(fingerprints, (0, -len(fingerprints) % _LANES)))
    return np.ascontiguousarray(np.packbits(bits.T, axis=1, bitorder="little")).view(
        "<u8"
    )


def _unpack_bits(values: np.ndarray) -> np.ndarray:
    return np.unpackbits(
        values.astype("<u8").view(np.uint8), bitorder="little"
    ).reshape(-1, 64)
