"""Cluster near-duplicates with SimHash (Charikar, 2002; Manku, Jain and Das Sarma, 2007).

Only distinct fingerprints are searched, so exact duplicates collapse to one row. Each fingerprint is split into
``radius + 2`` blocks. Any two fingerprints within the radius match on at least two blocks, so they share the
bucket keyed on those blocks. Buckets are compared using bit slicing, large ones in tiles, so the search is exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    struct,
    xxhash64,
)

from modelyard.llm.columns import make_unique_column_name, apply_batch_udf
from modelyard.llm.hamming import find_pairs_within_radius
from modelyard.llm.span_hashes import hash_spans
from modelyard.llm.words import VERBATIM, Words, expand_ranges
from modelyard.operators.graphs import connected_components
from modelyard.operators.joins import lookup
from modelyard.scratch import materialize

# Larger buckets are split into slices of about this many rows, and each pair of slices is compared as a tile.
SLICE_ROWS = 4096

_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)).reshape(256, 8).astype(float)


@dataclass(frozen=True)
class SimHash:
    """Parameters for computing and comparing SimHash fingerprints.

    Attributes:
        shingle_words: Number of words per shingle. A shorter text forms a single shingle.
        radius: Maximum Hamming distance at which two fingerprints are linked.
        seed: Seed for the XXH64 shingle hash.
    """

    shingle_words: int = 3
    radius: int = 2
    seed: int = 42

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 <= self.radius <= 16:
            raise ValueError(
                "A shingle needs a word, and the radius must be from 0 to 16"
            )

    def fingerprints(self, texts: list[bytes]) -> np.ndarray:
        """Return a signed fingerprint per text, with the bits that are set in more than half of its shingle hashes.

        Words are split on ASCII whitespace, and A-Z is lowercased. A text without words has fingerprint zero.
        """
        doc_indices, hashes = self._shingles(Words.of(texts, VERBATIM.lower()))
        # A per-text histogram of byte values gives the counts for eight bits at once.
        first_bin = 256 * doc_indices
        n_bins = 256 * len(texts)
        planes = hashes.astype("<u8").view(np.uint8).reshape(-1, 8).T
        bit_counts = [
            np.bincount(first_bin + plane, minlength=n_bins).reshape(-1, 256) @ _BITS
            for plane in planes
        ]
        majority = (
            2 * np.hstack(bit_counts)
            > np.bincount(doc_indices, minlength=len(texts))[:, None]
        )
        return np.packbits(majority).view("<i8")

    def _shingles(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the document index and hash of each shingle.

        Whitespace is normalized to one space after each word, so each shingle is a contiguous byte span.
        """
        data = np.frombuffer(words.data, np.uint8)
        lengths = words.ends - words.starts
        keep_mask = data != ord(" ")
        keep_mask[words.ends] = True
        ends = np.cumsum(lengths + 1) - 1
        widths = np.clip(words.counts, 1, self.shingle_words)
        doc_indices, first_words = expand_ranges(
            words.bounds[:-1], words.bounds[1:] - widths + 1
        )
        last_words = first_words + widths[doc_indices] - 1
        return doc_indices, hash_spans(
            data[keep_mask].tobytes(),
            (ends - lengths)[first_words],
            ends[last_words],
            self.seed,
        )


DEFAULT_SIMHASH = SimHash()


def cluster_near_duplicates(
    docs: DataFrame, simhash: SimHash = DEFAULT_SIMHASH
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` in the connected component, and is null only if all its IDs are null.
    Texts without words have fingerprint zero and are clustered like any other.
    """
    fingerprints = materialize(docs.select("doc_id", _fingerprint(simhash)))
    return lookup(
        fingerprints,
        _min_per_component(fingerprints, "doc_id", simhash.radius),
        ["fingerprint"],
    ).select("doc_id", "fingerprint", col("first").alias("component_id"))


def drop_near_duplicates(
    docs: DataFrame, simhash: SimHash = DEFAULT_SIMHASH
) -> DataFrame:
    """Keep exactly one unmodified row per component: the one with the smallest ``doc_id``, nulls last.

    This also applies to duplicate rows and duplicate IDs. Ties on ID are broken by a hash of the text.
    """
    row_key = struct(
        isnull("doc_id").alias("no_id"),
        col("doc_id"),
        xxhash64("text").alias("text_hash"),
    )
    fingerprints = materialize(
        docs.select(row_key.alias("identity"), _fingerprint(simhash))
    )
    key_col = make_unique_column_name(docs, "identity")
    rank_col = make_unique_column_name(docs, "place")
    min_keys = _min_per_component(fingerprints, "identity", simhash.radius)
    keys_to_keep = min_keys.filter("own = first").select(col("first").alias(key_col))

    # Spark keeps the first row per key in each partition before the shuffle. The join can reuse that shuffle
    # only if it needs no cast, so cast the join key to the exact type of the materialized key up front.
    row_key = row_key.cast(keys_to_keep.schema[key_col].dataType)
    row_number = F.row_number().over(Window.partitionBy(key_col).orderBy(key_col))
    numbered = docs.withColumn(key_col, row_key).withColumn(rank_col, row_number)
    return (
        numbered.filter(col(rank_col) == 1)
        .join(keys_to_keep, key_col, "left_semi")
        .drop(key_col, rank_col)
    )


def links(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Build ``source, target`` edges between distinct ``fingerprint`` values.

    The edges produce the same connected components as the full set of pairs within ``radius``.
    """
    boundaries = [64 * i // (radius + 2) for i in range(radius + 3)]
    blocks = [(1 << high) - (1 << low) for low, high in pairwise(boundaries)]
    masks = (
        np.array(
            [first | second for first, second in combinations(blocks, 2)], np.uint64
        )
        .view(np.int64)
        .tolist()
    )
    buckets = array(
        *(
            xxhash64(lit(n), col("fingerprint").bitwiseAND(mask))
            for n, mask in enumerate(masks)
        )
    )
    bucketed = fingerprints.select("fingerprint", explode(buckets).alias("bucket"))
    candidate_buckets = bucketed.groupBy("bucket").count().filter("count > 1")
    sliced = lookup(
        bucketed,
        candidate_buckets.select("bucket", ceil(col("count") / SLICE_ROWS).alias("n")),
        ["bucket"],
        "inner",
    )
    slice_id = pmod(xxhash64("fingerprint"), "n")
    other_id = col("other")
    tiles = (
        sliced.withColumn("other", expr("explode(sequence(0L, n - 1))"))
        .filter((slice_id != other_id) | (col("n") == 1))
        .select(
            xxhash64(
                "bucket", least(slice_id, other_id), greatest(slice_id, other_id)
            ).alias("tile"),
            "fingerprint",
        )
    )

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile_ids, hashes in _rebatch_by_tile(batches):
            nodes, node_indices = np.unique(hashes, return_inverse=True)
            roots = np.arange(len(nodes))
            for left, right in find_pairs_within_radius(
                hashes, np.searchsorted(tile_ids, tile_ids, side="right"), radius
            ):
                roots = _union_sets(roots, node_indices[left], node_indices[right])
            has_parent = roots != np.arange(len(nodes))
            yield pa.record_batch(
                {"source": nodes[has_parent], "target": nodes[roots[has_parent]]}
            )

    return (
        tiles.repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(find_edges, "source long, target long")
    )


def _fingerprint(simhash: SimHash) -> Column:
    return apply_batch_udf(simhash.fingerprints, pa.int64(), "text").alias(
        "fingerprint"
    )


def _min_per_component(fingerprints: DataFrame, name: str, radius: int) -> DataFrame:
    """Return the minimum of column ``name`` for each ``fingerprint`` (``own``) and for its component (``first``)."""
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min(name).alias("own"))
    )
    components = connected_components(
        materialize(links(distinct, radius))
    ).withColumnRenamed("node", "fingerprint")
    component_mins = (
        distinct.join(components, "fingerprint")
        .groupBy("component")
        .agg(F.min("own").alias("first"))
    )
    linked = lookup(components, component_mins, ["component"], "inner")
    return distinct.join(linked, "fingerprint", "left").select(
        "fingerprint", "own", coalesce("first", "own").alias("first")
    )


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Rebatch rows sorted by tile so that no tile spans multiple batches."""
    pending = np.zeros((2, 0), np.int64)
    for batch in batches:
        rows = np.hstack(
            [pending, [batch["tile"].to_numpy(), batch["fingerprint"].to_numpy()]]
        )
        complete, pending = np.hsplit(rows, np.searchsorted(rows[0], rows[0, -1:]))
        yield complete
    yield pending


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union the sets of each pair. On input and output, ``roots`` maps each node to its set's smallest member."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
