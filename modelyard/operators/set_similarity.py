"""Find owners with similar token sets by Jaccard similarity, without an all-pairs comparison.

Identical sets are deduplicated first, so each distinct set is searched only once. No step collects
a large set, or a cluster of similar sets, into a single task.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction
from math import ceil, log
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    lag,
    least,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from modelyard.operators import graphs
from modelyard.operators.joins import generate_candidate_pairs, fan_out, lookup
from modelyard.operators.sequences import Sequences, position
from modelyard.scratch import checkpoint, materialize, measured

# MinHash false negative rate for a pair exactly at the threshold. It falls quickly as similarity increases.
MISS_RATE = 0.003

# Typical similarity of unrelated models, due to calendars and other common tables. Band size grows with the
# number of sets, so each set collides with about one unrelated set per band instead of a fixed fraction of them.
BACKGROUND_SIMILARITY = 0.2

# Near-duplicates collide in most bands. Each set carries its buckets from the previous few bands, so a pair
# that collided in one of them is not emitted and shuffled again.
_EARLIER_BUCKETS = {f"bucket_{offset}_back": offset for offset in range(1, 5)}

# If a token is in the prefix of more sets than this, they are compared with one anchor set before pairs are generated.
HOT_BUCKET_THRESHOLD = 64

# Sets with more tokens than this are compared in chunks.
TOKENS_PER_PART = 4096


class TokenSets(NamedTuple):
    """Owners with their ``set_id`` and ``size``, and the ``set_id, size, token`` rows of each distinct set."""

    owners: DataFrame
    tokens: DataFrame
    n_owners: int


def distinct_sets(
    rows: DataFrame, owner_cols: Sequence[str], token_cols: Sequence[str]
) -> TokenSets:
    """Build each owner's set of hashed ``token_cols``, deduplicating identical sets by a 128-bit digest."""
    owner_tokens = checkpoint(
        rows.select(*owner_cols, xxhash64(*token_cols).alias("token")).distinct()
    )
    digest = struct(bit_xor("token"), bit_xor(xxhash64("token"))).alias("digest")
    summaries = owner_tokens.groupBy(*owner_cols).agg(count("*").alias("size"), digest)
    owners_with_ids, n_owners = measured(
        summaries.withColumn("owner_id", monotonically_increasing_id()), count("*")
    )
    set_ids = owners_with_ids.groupBy("size", "digest").agg(
        F.min("owner_id").alias("set_id")
    )
    owners = lookup(owners_with_ids, set_ids, ["size", "digest"], "inner")
    tokens = lookup(
        owner_tokens, owners.filter("owner_id = set_id"), owner_cols, "inner"
    ).select("set_id", "size", "token")
    return TokenSets(
        owners.select(*owner_cols, "set_id", "size"),
        checkpoint(tokens.hint("rebalance", "set_id")),
        n_owners,
    )


def find_similar_pairs(
    sets: TokenSets, threshold: Fraction, miss_rate: float = MISS_RATE
) -> DataFrame:
    """Return owner pairs at or above ``threshold``, as structs ``a`` < ``b`` with their exact ``similarity``.

    Candidates come from MinHash LSH, so a true pair is missed with probability at most ``miss_rate``.
    Owners of identical sets are never missed, and there are no false positives.
    """
    owner_struct = struct(
        *(name for name in sets.owners.columns if name not in ("set_id", "size"))
    )
    collisions = generate_candidate_pairs(
        checkpoint(_min_hash_buckets(sets, threshold, miss_rate)), ["bucket"], "member"
    )
    collided_earlier = " OR ".join(
        f"left.{name} = right.{name}" for name in _EARLIER_BUCKETS
    )
    new_collisions = collisions.filter(f"({collided_earlier}) IS NOT TRUE")
    candidates = new_collisions.filter(
        _meets_threshold(least("left.size", "right.size"), threshold)
    )
    duplicate_sets = sets.owners.groupBy("set_id").count().filter("count > 1")
    similar_pairs = _verify(candidates, sets.tokens, threshold).unionByName(
        duplicate_sets.selectExpr(
            "set_id AS source", "set_id AS target", "1D AS similarity"
        )
    )
    with_source_owner = lookup(
        similar_pairs,
        sets.owners.select(col("set_id").alias("source"), owner_struct.alias("one")),
        ["source"],
        "inner",
    )
    return (
        fan_out(
            with_source_owner,
            sets.owners.select(
                col("set_id").alias("target"), owner_struct.alias("other")
            ),
            ["target"],
        )
        .filter("source != target OR one < other")
        .selectExpr("least(one, other) AS a", "greatest(one, other) AS b", "similarity")
    )


def cluster_similar_sets(
    sets: TokenSets,
    threshold: Fraction,
    hot_bucket_threshold: int = HOT_BUCKET_THRESHOLD,
) -> DataFrame:
    """Assign each owner a cluster ID, ``family``: its connected component in the graph of similar pairs.

    The search is exact. Two similar sets share one of their rarest tokens (prefix filtering). For a
    hot token, each set is first compared with a single anchor, which merges large groups of near-duplicates
    in linear time. After that, only sets in different clusters are compared: first with one representative
    of the other cluster, then with all its members if the two clusters are still separate.
    """
    prefixes = _prefix_tokens(sets.tokens, threshold)
    token_stats = prefixes.groupBy("token").agg(
        count("*").alias("n_sets"), F.min("member").alias("anchor")
    )
    anchors, n_hot_tokens = measured(
        token_stats.filter(col("n_sets") > hot_bucket_threshold), count("*")
    )

    def find_edges(pairs: DataFrame) -> DataFrame:
        max_overlap = least("left.remaining", "right.remaining")
        return _verify(
            pairs.filter(_meets_threshold(max_overlap, threshold)),
            sets.tokens,
            threshold,
        ).drop("similarity")

    def assign_clusters(rows: DataFrame, edges: DataFrame) -> DataFrame:
        components = graphs.connected_components(edges).withColumnRenamed(
            "node", "set_id"
        )
        return (
            lookup(rows, components, ["set_id"])
            .withColumn("family", coalesce("component", "set_id"))
            .drop("component")
        )

    if not n_hot_tokens:
        return assign_clusters(
            sets.owners,
            find_edges(generate_candidate_pairs(prefixes, ["token"], "member")),
        )

    anchor_pairs = lookup(prefixes, anchors, ["token"], "inner").selectExpr(
        "anchor AS left", "member AS right"
    )
    verified_edges = materialize(find_edges(anchor_pairs.filter("left < right")))
    for compare_all_members in (False, True):
        clustered_prefixes = materialize(assign_clusters(prefixes, verified_edges))
        candidates, n_candidates = measured(
            _cross_cluster_candidates(clustered_prefixes, sets.tokens, threshold),
            count("*"),
            materialize,
        )
        if not n_candidates:
            break
        cluster_members = clustered_prefixes.selectExpr(
            "token", "family AS rival", "member AS right"
        )
        if not compare_all_members:
            cluster_members = cluster_members.groupBy("token", "rival").agg(
                F.min("right").alias("right")
            )
        verified_edges = materialize(
            verified_edges.unionByName(
                find_edges(fan_out(candidates, cluster_members, ["token", "rival"]))
            )
        )
    return assign_clusters(sets.owners, verified_edges)


def _min_hash_buckets(
    sets: TokenSets, threshold: Fraction, miss_rate: float
) -> DataFrame:
    if not 0 < threshold < 1:
        raise ValueError(f"The threshold must lie between 0 and 1, not at {threshold}")
    hashes_per_band = ceil(
        log(max(sets.n_owners, 2)) / -log(min(BACKGROUND_SIMILARITY, threshold**3))
    )
    n_bands = ceil(log(miss_rate) / log(1 - threshold**hashes_per_band))
    min_hashes_sql = ", ".join(
        f"min(xxhash64(token, band * {hashes_per_band} + {index}))"
        for index in range(hashes_per_band)
    )
    band_window = Window.partitionBy("set_id").orderBy("band")
    return (
        sets.tokens.withColumn("band", expr(f"explode(sequence(1, {n_bands}))"))
        .groupBy("set_id", "size", "band")
        .agg(expr(f"xxhash64({min_hashes_sql}) AS bucket"))
        .withColumns(
            {
                name: lag("bucket", offset).over(band_window)
                for name, offset in _EARLIER_BUCKETS.items()
            }
        )
        .select("bucket", struct("set_id", "size", *_EARLIER_BUCKETS).alias("member"))
    )


def _prefix_tokens(tokens: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the shared tokens in each set's rarest-first prefix. ``remaining`` counts a token and those after it."""
    frequencies = tokens.groupBy("token").agg(count("*").alias("frequency"))
    ordered_tokens = Sequences.of(
        lookup(tokens, frequencies, ["token"]), ["set_id"], ["frequency", "token"]
    )
    return checkpoint(
        ordered_tokens.scan(place=position())
        .rows.withColumn("remaining", expr("size - place + 1"))
        .filter(
            f"frequency > 1 AND remaining * {threshold.denominator} >= size * {threshold.numerator}"
        )
        .selectExpr("token", "set_id", "struct(set_id, size, remaining) AS member")
    )


def _cross_cluster_candidates(
    clustered_prefixes: DataFrame, tokens: DataFrame, threshold: Fraction
) -> DataFrame:
    """Pair each set (``left``), per shared ``token``, with each other cluster (``rival``) that could contain a match.

    A set's overlap with the union of a cluster's tokens is an upper bound on its overlap with any one member.
    """
    cluster_pairs = generate_candidate_pairs(
        clustered_prefixes.select("token", "family").distinct(), ["token"], "family"
    )
    cluster_pairs = cluster_pairs.withColumnsRenamed(
        {"left": "family", "right": "rival"}
    )
    candidates = materialize(
        lookup(
            clustered_prefixes.withColumnRenamed("member", "left"),
            cluster_pairs,
            ["token", "family"],
            "inner",
        )
    )
    cluster_tokens = (
        lookup(
            tokens,
            clustered_prefixes.selectExpr("set_id", "family AS rival").distinct(),
            ["set_id"],
            "inner",
        )
        .groupBy("rival", "token")
        .agg(F.min("size").alias("smallest"))
    )
    candidate_tokens = lookup(
        candidates.select("set_id", "rival").distinct(), tokens, ["set_id"], "inner"
    )
    feasible_pairs = (
        lookup(candidate_tokens, cluster_tokens, ["rival", "token"], "inner")
        .groupBy("set_id", "rival", struct("size").alias("left"))
        .agg(
            count("*").alias("shared"),
            expr("struct(greatest(min(smallest), count(*)) AS size) AS right"),
        )
        .filter(_meets_threshold(col("shared"), threshold))
    )
    return candidates.join(feasible_pairs, ["set_id", "rival"], "left_semi").select(
        "token", "rival", "left"
    )


def _verify(pairs: DataFrame, tokens: DataFrame, threshold: Fraction) -> DataFrame:
    """Compute exact Jaccard similarity and return the pairs that meet ``threshold`` as ``source, target, similarity``.

    Sets are shuffled as bounded-size array chunks, split by the low bits of their tokens. Each chunk of the
    set with more chunks can overlap with only one chunk of the other.
    """

    def chunk_count_sql(size_expr: str) -> str:
        return f"shiftleft(1L, int(ceil(log2(ceil({size_expr} / {TOKENS_PER_PART})))))"

    chunks = tokens.groupBy(
        "set_id", expr(f"pmod(token, {chunk_count_sql('size')}) AS part")
    ).agg(collect_list("token").alias("tokens"))
    pair_exprs = (
        f"struct({side}.set_id, {side}.size) AS {side}" for side in ("left", "right")
    )
    chunk_index_expr = f"explode(sequence(0L, {chunk_count_sql('greatest(left.size, right.size)')} - 1)) AS finest_part"
    candidates = (
        pairs.selectExpr(*pair_exprs).distinct().selectExpr("*", chunk_index_expr)
    )
    for side in ("left", "right"):
        with_join_keys = candidates.selectExpr(
            "*",
            f"{side}.set_id",
            f"finest_part % {chunk_count_sql(f'{side}.size')} AS part",
        )
        with_tokens = lookup(
            with_join_keys,
            chunks.withColumnRenamed("tokens", f"{side}_tokens"),
            ["set_id", "part"],
            "inner",
        )
        candidates = with_tokens.drop("set_id", "part")
    return (
        candidates.groupBy("left", "right")
        .agg(expr("sum(size(array_intersect(left_tokens, right_tokens))) AS shared"))
        .filter(_meets_threshold(col("shared"), threshold))
        .withColumn("similarity", expr("shared / (left.size + right.size - shared)"))
        .selectExpr("left.set_id AS source", "right.set_id AS target", "similarity")
    )


def _meets_threshold(overlap: Column, threshold: Fraction) -> Column:
    """Check whether ``left`` and ``right`` meet the Jaccard threshold given their ``overlap``, using integer arithmetic."""
    return (
        overlap * threshold.denominator
        >= (expr("left.size + right.size") - overlap) * threshold.numerator
    )
