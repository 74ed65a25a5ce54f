"""Vectorized word tokenization and hashing for batches of texts, using NumPy arrays over UTF-8 bytes."""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from xxhash import xxh64_intdigest

_SPACE = ord(" ")
_INLINE_BYTES = 16
_LOW_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)

# The odd constants of the SplitMix64 generator.
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)

# Byte translation tables that map delimiters to spaces. VERBATIM splits on whitespace; ALPHANUMERIC splits on
# non-alphanumeric characters and lowercases A-Z. Non-ASCII characters are never treated as delimiters.
VERBATIM = bytes(
    _SPACE if chr(code) in string.whitespace else code for code in range(256)
)
ALPHANUMERIC = bytes(
    code if code > 127 or chr(code).isalnum() else _SPACE for code in range(256)
).lower()


@dataclass(frozen=True)
class Words:
    """A tokenized batch of texts, with words indexed consecutively across the batch.

    Attributes:
        data: The translated texts, concatenated and padded with spaces.
        origins: Start byte offset of each text in ``data``.
        starts, ends: Start and end byte offsets of each word in ``data``.
        bounds: Text ``i`` contains the words with indices in ``[bounds[i], bounds[i + 1])``.
    """

    data: bytes
    origins: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[bytes], translation_table: bytes) -> Words:
        """Tokenize texts using the :data:`VERBATIM` or :data:`ALPHANUMERIC` translation table."""
        data = b" ".join([b"", *texts, b" " * _INLINE_BYTES]).translate(
            translation_table
        )
        text_offsets = np.cumsum([1, *(len(text) + 1 for text in texts)])
        in_word = np.frombuffer(data, np.uint8) != _SPACE
        starts, ends = (
            (np.flatnonzero(in_word[1:] != in_word[:-1]) + 1).reshape(-1, 2).T.copy()
        )
        return cls(
            data, text_offsets[:-1], starts, ends, np.searchsorted(starts, text_offsets)
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the text index of every word."""
        return np.repeat(np.arange(len(self.origins)), self.counts)

    def owner_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the text index for each of the given word indices."""
        return np.searchsorted(self.bounds, word_indices, side="right") - 1

    def between(self, start: int, stop: int) -> list[bytes]:
        """Return the words with indices in ``[start, stop)``."""
        return (
            self.data[self.starts[start] : self.ends[stop - 1]].split()
            if start < stop
            else []
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word. Short words (the common case) are read as up to two uint64s."""
        lengths = self.ends - self.starts
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        hashes = mix64(uint64_view[self.starts] & _LOW_BYTES[np.minimum(lengths, 8)])
        hashes += lengths.view(np.uint64) * _GOLDEN
        long_indices = np.flatnonzero(lengths > 8)
        second_blocks = (
            uint64_view[self.starts[long_indices] + 8]
            & _LOW_BYTES[np.minimum(lengths[long_indices] - 8, 8)]
        )
        hashes[long_indices] = mix64(hashes[long_indices] ^ second_blocks)
        fallback_indices = long_indices[lengths[long_indices] > _INLINE_BYTES]
        spans = zip(
            self.starts[fallback_indices].tolist(), self.ends[fallback_indices].tolist()
        )
        hashes[fallback_indices] = np.array(
            [xxh64_intdigest(self.data[start:end]) for start, end in spans], np.uint64
        )
        return hashes


@dataclass(frozen=True)
class HashIndex:
    """A multiset of hashes stored as a sorted array, with a bitmap prefilter that rejects most misses in O(1)."""

    keys: np.ndarray
    entries: np.ndarray
    sieve: np.ndarray
    shift: np.uint64

    @classmethod
    def of(cls, hashes: np.ndarray) -> HashIndex:
        """Build an index over an array of hashes. Each entry is a position in that array."""
        prefix_bits = max(16, len(hashes).bit_length() + 3)
        shift = np.uint64(64 - prefix_bits)
        prefilter = np.zeros(1 << prefix_bits, bool)
        prefilter[hashes >> shift] = True
        entries = np.argsort(hashes, kind="stable")
        return cls(hashes[entries], entries, prefilter, shift)

    def matches(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the positions of the ``hashes`` found in the index, and each one's matching range of ``entries``."""
        candidate_indices = np.flatnonzero(
            self.sieve[(hashes >> self.shift).view(np.int64)]
        )
        low, high = (
            np.searchsorted(self.keys, hashes[candidate_indices], side)
            for side in ("left", "right")
        )
        is_match = low < high
        return candidate_indices[is_match], low[is_match], high[is_match]

    def join(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Inner join ``hashes`` to the index, returning parallel arrays of positions and matching entries."""
        probe_indices, low, high = self.matches(hashes)
        range_indices, entry_indices = expand_ranges(low, high)
        return probe_indices[range_indices], self.entries[entry_indices]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection that mixes uint64 values evenly across all 64 bits."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_1
    values ^= values >> np.uint64(27)
    values *= _MIX_2
    values ^= values >> np.uint64(31)
    return values


def window_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash each sliding window of ``window_size`` words. Callers must exclude windows that cross text boundaries."""
    n_windows = max(0, len(hashes) - window_size + 1)
    windows = hashes[:n_windows].copy()
    for offset in range(1, window_size):
        windows *= _GOLDEN
        windows += hashes[offset : offset + n_windows]
    return windows


def expand_ranges(low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand the ranges ``[low, high)`` into parallel arrays of range indices and integer values."""
    sizes = high - low
    range_indices = np.repeat(np.arange(len(sizes)), sizes)
    return (
        range_indices,
        np.arange(len(range_indices)) + (high - np.cumsum(sizes))[range_indices],
    )


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows with identical ``keys``."""
    is_run_start = np.zeros(len(keys[0]), bool)
    is_run_start[:1] = True
    for key in keys:
        is_run_start[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(is_run_start)
