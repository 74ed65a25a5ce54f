"""Select a canonical text for each group of exact and near-duplicates, so that a model can count the group once.

A near-duplicate with every twentieth word changed still predicts its original, but is far beyond the SimHash
distance threshold. Texts are therefore compared with MinHash (Broder, 1997) and locality-sensitive hashing (LSH).
Each text is linked to the text with the lowest key in each of its LSH buckets, if the estimated Jaccard similarity
of their shingles is at least 0.5. Groups are the connected components of the resulting graph.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, expr

from modelyard.llm.words import VERBATIM, Words, mix64, window_hashes
from modelyard.operators.graphs import connected_components
from modelyard.operators.joins import lookup
from modelyard.scratch import materialize

SHINGLE_WORDS = 3
MIN_JACCARD_SIMILARITY = 0.5

# Recall matters because one missed duplicate leaks its whole group to the model.
# With this many bands, 99% of pairs with a Jaccard similarity of 0.6 share at least one.
N_BANDS = 32

# Each band is packed into one long, using 16 bits of each of its MinHash values.
_MINHASHES_PER_BAND = 4
_MINHASH_MULTIPLIERS = mix64(
    np.arange(1, N_BANDS * _MINHASHES_PER_BAND + 1, dtype=np.uint64)
) | np.uint64(1)


def find_duplicate_groups(signatures: DataFrame) -> DataFrame:
    """Return the rows that have duplicates, given a unique ``row`` ID, a text hash ``key`` and MinHash ``bands``.

    Each result has its group's canonical key (``first``), row count (``n_copies``) and distinct text count
    (``n_texts``). ``stands`` flags one representative row for each distinct text.
    """
    distinct_texts = signatures.groupBy("key").agg(
        F.min("row").alias("least"), count("*").alias("n_rows")
    )
    edges = _find_similar_pairs(
        signatures.select("key", "bands").dropDuplicates(["key"])
    )
    members = lookup(
        distinct_texts,
        connected_components(edges).withColumnRenamed("node", "key"),
        ["key"],
    )
    members = members.filter("n_rows > 1 OR component IS NOT NULL")
    members = materialize(members.withColumn("component", coalesce("component", "key")))
    group_stats = members.groupBy("component").agg(
        F.min("key").alias("first"),
        F.sum("n_rows").alias("n_copies"),
        count("*").alias("n_texts"),
    )
    duplicates = lookup(
        signatures.select("row", "key"),
        lookup(members, group_stats, ["component"], "inner"),
        ["key"],
        "inner",
    )
    return materialize(
        duplicates.selectExpr(
            "row", "key", "first", "n_copies", "n_texts", "row = least AS stands"
        )
    )


def _find_similar_pairs(signatures: DataFrame) -> DataFrame:
    bands = signatures.select(
        col("key").alias("source"), explode("bands").alias("band")
    )
    shared_buckets = (
        bands.groupBy("band")
        .agg(F.min("source").alias("target"), count("*").alias("n"))
        .filter("n > 1")
    )
    pairs = lookup(bands, materialize(shared_buckets), ["band"], "inner").filter(
        "source != target"
    )
    pairs = pairs.select("source", "target").distinct()
    for side in ("source", "target"):
        pairs = lookup(
            pairs,
            signatures.selectExpr(f"key AS {side}", f"bands AS of_{side}"),
            [side],
            "inner",
        )
    band_matches_expr = " + ".join(
        f"int((shiftright(bits, {16 * n}) & 65535) = 0)"
        for n in range(_MINHASHES_PER_BAND)
    )
    n_matches = expr(
        f"aggregate(zip_with(of_source, of_target, (a, b) -> a ^ b), 0, (n, bits) -> n + {band_matches_expr})"
    )
    return materialize(
        pairs.filter(
            n_matches >= MIN_JACCARD_SIMILARITY * len(_MINHASH_MULTIPLIERS)
        ).select("source", "target")
    )


def compute_minhash_signatures(texts: list[bytes]) -> list[np.ndarray]:
    """Return the MinHash signature of each text, packed into bands.

    Texts are left-padded so that a shingle ends at every word. All texts without words have the same signature.
    """
    words = Words.of(texts, VERBATIM.lower())
    pad_length = SHINGLE_WORDS - 1
    padded = np.insert(words.hashes(), np.repeat(words.bounds[:-1], pad_length), 0)
    shingles = mix64(
        window_hashes(padded, SHINGLE_WORDS)[
            np.arange(len(words.starts)) + pad_length * words.owners()
        ]
    )
    non_empty = np.flatnonzero(words.counts)
    minhashes = np.zeros((len(texts), len(_MINHASH_MULTIPLIERS)), "<u2")
    for i, multiplier in enumerate(_MINHASH_MULTIPLIERS):
        minhashes[non_empty, i] = np.minimum.reduceat(
            shingles * multiplier, words.bounds[non_empty]
        ).astype("<u2")
    return list(minhashes.view("<i8"))
