"""Vectorized XXH64 over many short spans of one buffer, avoiding a Python call per span."""

from __future__ import annotations

import numpy as np
from xxhash import xxh64_intdigest

# The five primes of the XXH64 specification.
_PRIME_1 = np.uint64(0x9E3779B185EBCA87)
_PRIME_2 = np.uint64(0xC2B2AE3D27D4EB4F)
_PRIME_3 = np.uint64(0x165667B19E3779F9)
_PRIME_4 = np.uint64(0x85EBCA77C2B2AE63)
_PRIME_5 = np.uint64(0x27D4EB2F165667C5)

# XXH64 processes inputs of at least this length in stripes. These spans fall back to the xxhash package.
_STRIPE_BYTES = 32


def hash_spans(
    data: bytes, starts: np.ndarray, ends: np.ndarray, seed: int
) -> np.ndarray:
    """Return the unsigned XXH64 hash of each ``data[start:end]``. Short spans are batched by length."""
    uint64_view = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))
    lengths = np.minimum(ends - starts, _STRIPE_BYTES).astype(np.uint8)
    by_length = np.argsort(lengths, kind="stable")
    *short, long = np.split(
        by_length,
        np.searchsorted(lengths[by_length], np.arange(_STRIPE_BYTES), side="right"),
    )
    hashes = np.empty(len(starts), np.uint64)
    for length, indices in enumerate(short):
        if len(indices):
            hashes[indices] = _hash_short_spans(
                uint64_view, starts[indices], length, seed
            )
    bounds = zip(starts[long].tolist(), ends[long].tolist())
    hashes[long] = np.array(
        [xxh64_intdigest(data[start:end], seed % 2**64) for start, end in bounds],
        np.uint64,
    )
    return hashes


def _hash_short_spans(
    uint64_view: np.ndarray, starts: np.ndarray, length: int, seed: int
) -> np.ndarray:
    """Hash equal-length spans by consuming 8-byte, 4-byte and 1-byte chunks, then applying the avalanche step."""
    state = np.full(len(starts), (seed + int(_PRIME_5) + length) % 2**64, np.uint64)
    tail_length = length % 8
    for offset in range(0, length - tail_length, 8):
        lane = _rotate_left(uint64_view[starts + offset] * _PRIME_2, 31) * _PRIME_1
        state = _rotate_left(state ^ lane, 27) * _PRIME_1 + _PRIME_4
    tail = uint64_view[starts + (length - tail_length)]
    if tail_length >= 4:
        state = (
            _rotate_left(state ^ ((tail & np.uint64(0xFFFFFFFF)) * _PRIME_1), 23)
            * _PRIME_2
            + _PRIME_3
        )
        tail >>= np.uint64(32)
    for _ in range(tail_length % 4):
        state = (
            _rotate_left(state ^ ((tail & np.uint64(0xFF)) * _PRIME_5), 11) * _PRIME_1
        )
        tail >>= np.uint64(8)
    state = (state ^ (state >> np.uint64(33))) * _PRIME_2
    state = (state ^ (state >> np.uint64(29))) * _PRIME_3
    return state ^ (state >> np.uint64(32))


def _rotate_left(values: np.ndarray, bits: int) -> np.ndarray:
    return (values << np.uint64(bits)) | (values >> np.uint64(64 - bits))
