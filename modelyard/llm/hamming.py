"""Find 64-bit fingerprints within a Hamming radius using bit-sliced comparison.

Fingerprints are transposed into bit planes in blocks of 64: word ``b`` of a block holds bit ``b`` of each one.
A single XOR then compares one probe bit against 64 fingerprints, and the 64 distances accumulate in
bit-sliced counters. A block is pruned once all of its distances exceed the radius.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from modelyard.llm.words import expand_ranges

LANES = 64
PROBES_PER_STEP = 2048

_PLANES_PER_CHECK = 8
_LANE_PREFIX_MASKS = np.array([(1 << n) - 1 for n in range(LANES + 1)], np.uint64)

# Candidates tend to share a contiguous run of bits, so visit the planes in strided order.
_PLANE_ORDER = np.arange(64).reshape(-1, _PLANES_PER_CHECK).T.ravel().tolist()


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose so that bit ``lane`` of ``[bit, block]`` is bit ``bit`` of fingerprint ``64 * block + lane``."""
    padded = np.append(
        fingerprints, np.zeros(-len(fingerprints) % LANES, fingerprints.dtype)
    )
    return np.packbits(_unpack_bits(padded).T.copy(), axis=1, bitorder="little").view(
        "<u8"
    )


def find_pairs_within_radius(
    fingerprints: np.ndarray, stops: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of all index pairs ``i < j < stops[i]`` with a Hamming distance of at most ``radius``."""
    planes = to_bit_planes(fingerprints)
    probes_with_candidates = np.flatnonzero(np.arange(len(stops)) + 1 < stops)
    for batch_start in range(0, len(probes_with_candidates), PROBES_PER_STEP):
        probes = probes_with_candidates[batch_start : batch_start + PROBES_PER_STEP]
        rows, blocks = expand_ranges(
            (probes + 1) // LANES, (stops[probes] - 1) // LANES + 1
        )
        probes = probes[rows]
        block_starts = blocks * LANES
        lane_masks = _LANE_PREFIX_MASKS.take(stops[probes] - block_starts, mode="clip")
        lane_masks &= ~_LANE_PREFIX_MASKS.take(probes + 1 - block_starts, mode="clip")
        matches, lane_masks = _match_probes(
            fingerprints[probes].view(np.int64), planes, blocks, lane_masks, radius
        )
        rows, lanes = np.nonzero(_unpack_bits(lane_masks))
        yield probes[matches[rows]], block_starts[matches[rows]] + lanes


def _match_probes(
    probes: np.ndarray,
    planes: np.ndarray,
    blocks: np.ndarray,
    lane_masks: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each probe with the selected lanes of its block and return the matching indices and lane masks."""
    # Initialize the counters so that they overflow as soon as the distance exceeds the radius.
    width = max(1, radius.bit_length())
    bias = (1 << width) - 1 - radius
    counters = [
        np.full(len(probes), _LANE_PREFIX_MASKS[LANES * (bias >> digit & 1)])
        for digit in range(width)
    ]
    remaining = np.arange(len(probes))
    for plane_offset in range(0, 64, 2):
        bits = _PLANE_ORDER[plane_offset : plane_offset + 2]
        diff_a, diff_b = (
            planes[bit][blocks] ^ (-(probes >> bit & 1)).view(np.uint64) for bit in bits
        )
        # Add two planes at once with a carry-save adder, then propagate the carry through the higher digits.
        partial_sum = diff_a ^ diff_b
        counters[0], carry = (
            counters[0] ^ partial_sum,
            diff_a & diff_b | counters[0] & partial_sum,
        )
        for digit in range(1, width):
            counters[digit], carry = counters[digit] ^ carry, counters[digit] & carry
        lane_masks = lane_masks & ~carry
        if (plane_offset + 2) % _PLANES_PER_CHECK == 0:
            active = np.flatnonzero(lane_masks)
            remaining, probes, blocks, lane_masks = (
                remaining[active],
                probes[active],
                blocks[active],
                lane_masks[active],
            )
            counters = [counter[active] for counter in counters]
            if not len(active):
                break
    return remaining, lane_masks


def _unpack_bits(words: np.ndarray) -> np.ndarray:
    return np.unpackbits(words.astype("<u8").view(np.uint8), bitorder="little").reshape(
        -1, 64
    )
