"""Detect and remove benchmark contamination in training documents.

The benchmark's word windows (n-grams), ignoring case and punctuation, are broadcast as a set of hashes. Every
window of every document is looked up in that set, and each hit is verified word by word. Documents are not shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    make_valid_utf8,
    octet_length,
    pmod,
    when,
    xxhash64,
)

from modelyard.llm.columns import (
    broadcast,
    make_unique_column_name,
    apply_batch_udf,
    to_utf8_bytes,
    with_struct_fields,
)
from modelyard.llm.words import (
    ALPHANUMERIC,
    HashIndex,
    Words,
    expand_ranges,
    window_hashes,
)
from modelyard.scratch import materialize

WINDOW_WORDS = 10

# Bytes of benchmark text per broadcast; its index is about ten times as large. A larger benchmark is
# split into parts of about this size, and the documents are scanned once per part.
PART_BYTES = 8 << 20

_SPAN_TYPE = pa.struct([("first", pa.int64()), ("stop", pa.int64())])
_RESULT_TYPE = pa.struct(
    [
        ("n_words", pa.int64()),
        ("n_hit", pa.int64()),
        ("hit_spans", pa.list_(_SPAN_TYPE)),
        ("item_ids", pa.list_(pa.string())),
    ]
)


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Add columns describing the overlap between each ``text`` and the ``item_id, text`` rows of ``benchmark``.

    A window is ``window_words`` consecutive words of an item, or the whole item if it is shorter. The new columns
    are ``n_words``; ``n_hit``, the number of words covered by matching windows; ``hit_spans``, their word ranges
    as ``[first, stop)``; and the distinct ``item_ids``, sorted as strings. Items without words never match.
    Items with a null ID can match, but are omitted from ``item_ids``.
    """
    overlap_col = make_unique_column_name(docs, "overlap")
    return with_struct_fields(
        _with_overlap(docs, benchmark, window_words, overlap_col), col(overlap_col)
    ).drop(overlap_col)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Drop rows in which :func:`find_overlaps` finds a match, leaving the other rows unchanged."""
    overlap_col = make_unique_column_name(docs, "overlap")
    return (
        _with_overlap(docs, benchmark, window_words, overlap_col)
        .filter(col(overlap_col)["n_hit"].eqNullSafe(0))
        .drop(overlap_col)
    )


def remove_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Replace each span found by :func:`find_overlaps` with a newline. All rows are kept, and null text stays null."""
    overlap_col = make_unique_column_name(docs, "overlap")
    cleaned_text = apply_batch_udf(
        _remove_spans,
        pa.string(),
        make_valid_utf8("text"),
        col(overlap_col)["hit_spans"],
    )
    text = when(col(overlap_col)["n_hit"] > 0, cleaned_text).otherwise(col("text"))
    return (
        _with_overlap(docs, benchmark, window_words, overlap_col)
        .withColumn("text", text)
        .drop(overlap_col)
    )


def _with_overlap(
    docs: DataFrame, benchmark: DataFrame, window_words: int, name: str
) -> DataFrame:
    if window_words < 1:
        raise ValueError("A window needs a word")
    items = (
        benchmark.select(col("item_id").cast("string"), col("text").cast("string"))
        .filter("text IS NOT NULL")
        .distinct()
    )
    n_bytes = items.agg(F.sum(octet_length(concat_ws(" ", "item_id", "text")))).first()[
        0
    ]
    n_parts = math.ceil((n_bytes or 1) / PART_BYTES)
    for part in range(n_parts):
        part_items = items.filter(pmod(xxhash64("item_id", "text"), n_parts) == part)
        window_index = _WindowIndex.of(part_items.toArrow(), window_words)
        earlier = [col(name)] if part else []
        docs = (materialize(docs) if part else docs).withColumn(
            name, _scan(docs, window_index, earlier)
        )
    return docs


def _scan(docs: DataFrame, window_index: _WindowIndex, earlier: list[Column]) -> Column:
    broadcast_index = broadcast(docs.sparkSession, window_index)
    return apply_batch_udf(
        lambda *columns: broadcast_index.value.scan(*columns),
        _RESULT_TYPE,
        "text",
        *earlier,
    )


@dataclass(frozen=True)
class _WindowIndex:
    """Index of benchmark item windows, storing their hashes and starting word positions by window length."""

    item_ids: list[str | None]
    words: Words
    by_length: dict[int, tuple[HashIndex, np.ndarray]]

    @classmethod
    def of(cls, items: pa.Table, window_words: int) -> _WindowIndex:
        words = Words.of(to_utf8_bytes(items["text"]), ALPHANUMERIC)
        hashes = words.hashes()
        lengths = np.minimum(words.counts, window_words)
        by_length = {}
        for length in np.unique(lengths[lengths > 0]).tolist():
            item_indices = np.flatnonzero(lengths == length)
            _, window_starts = expand_ranges(
                words.bounds[item_indices], words.bounds[item_indices + 1] - length + 1
            )
            by_length[length] = (
                HashIndex.of(window_hashes(hashes, length)[window_starts]),
                window_starts,
            )
        return cls(items["item_id"].to_pylist(), words, by_length)

    def scan(self, texts: list[bytes], earlier: list[dict] | None = None) -> dict:
        """Return the overlaps for each text, merged with the results from ``earlier`` parts of the benchmark."""
        words = Words.of(texts, ALPHANUMERIC)
        spans, item_ids = [[] for _ in texts], [set() for _ in texts]
        for text_idx, overlap in enumerate(earlier or []):
            spans[text_idx] += [
                (span["first"], span["stop"]) for span in overlap["hit_spans"]
            ]
            item_ids[text_idx].update(overlap["item_ids"])
        for text_idx, start, length, matched_ids in self._hits(words):
            spans[text_idx].append((start, start + length))
            item_ids[text_idx] |= matched_ids
        spans = [_merge_ranges(ranges) for ranges in spans]
        return {
            "n_words": words.counts,
            "n_hit": [sum(stop - start for start, stop in ranges) for ranges in spans],
            "hit_spans": spans,
            "item_ids": [sorted(ids - {None}) for ids in item_ids],
        }

    def _hits(self, words: Words) -> Iterator[tuple[int, int, int, set]]:
        """Yield the text index, starting word position, length and item IDs of each verified window match."""
        hashes = words.hashes()
        match_cache: dict[bytes, set] = {}
        for length, (index, window_starts) in self.by_length.items():
            positions, low, high = index.matches(window_hashes(hashes, length))
            text_indices = words.owner_of(positions)
            candidates = np.stack(
                [
                    text_indices,
                    positions,
                    positions - words.bounds[text_indices],
                    low,
                    high,
                ],
                axis=1,
            )
            for text_idx, position, start, low, high in candidates[
                positions + length <= words.bounds[text_indices + 1]
            ].tolist():
                window = words.between(position, position + length)
                if (key := b" ".join(window)) not in match_cache:
                    hash_matches = window_starts[index.entries[low:high]]
                    exact_matches = [
                        offset
                        for offset in hash_matches
                        if self.words.between(offset, offset + length) == window
                    ]
                    match_cache[key] = {
                        self.item_ids[item_idx]
                        for item_idx in self.words.owner_of(exact_matches)
                    }
                if match_cache[key]:
                    yield text_idx, start, length, match_cache[key]


def _merge_ranges(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for start, stop in sorted(ranges):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], stop)
        else:
            merged.append((start, stop))
    return merged


def _remove_spans(texts: list[bytes], spans: list[list[dict]]) -> list[bytes | None]:
    def remove_from_text(text: bytes, ranges: list[dict]) -> bytes:
        words = Words.of([text], ALPHANUMERIC)
        starts = words.starts[[span["first"] for span in ranges]] - words.origins[0]
        ends = words.ends[[span["stop"] - 1 for span in ranges]] - words.origins[0]
        return b"\n".join(
            text[start:end] for start, end in zip([0, *ends], [*starts, len(text)])
        )

    return [
        remove_from_text(text, ranges) if ranges else None
        for text, ranges in zip(texts, spans)
    ]
