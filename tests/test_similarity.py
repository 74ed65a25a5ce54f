from fractions import Fraction
from itertools import combinations
from math import ceil
from random import Random

import pytest

from modelyard import sql_text
from modelyard.operators import set_similarity
from modelyard.plans.duplicates import entity_merge_candidates, similar_models
from tests.support import (
    to_multiset,
    get_executed_plan,
    create_df,
    run_duckdb_query,
    write_tables,
)


def generate_similar_sets(seed):
    """Generate successive mutations of a few base sets, plus exact duplicates and pairs at the similarity thresholds."""
    rng = Random(seed)
    token_sets = [set(range(900, 900 + size)) for size in (7, 8, 10, 10)] + [
        {1},
        {1},
        {1, 2},
    ]
    for _ in range(6):
        tokens = set(rng.sample(range(120), rng.randint(8, 40)))
        for _ in range(9):
            tokens = tokens ^ set(rng.sample(range(120), rng.randrange(6)))
            token_sets.append(tokens)
    return dict(enumerate(token_sets))


def build_distinct_sets(spark, token_sets):
    tokens_df = create_df(
        spark,
        "owner int, token int",
        [(owner, token) for owner, tokens in token_sets.items() for token in tokens],
    )
    return set_similarity.distinct_sets(
        tokens_df.union(tokens_df), ["owner"], ["token"]
    )


def brute_force_similar_pairs(token_sets, threshold):
    scored_pairs = (
        (
            a,
            b,
            Fraction(
                len(token_sets[a] & token_sets[b]), len(token_sets[a] | token_sets[b])
            ),
        )
        for a, b in combinations(token_sets, 2)
    )
    return {
        (a, b, float(similarity))
        for a, b, similarity in scored_pairs
        if similarity >= threshold
    }


def assert_high_recall(actual, expected):
    assert set(actual.values()) == {1}
    assert set(actual) <= expected
    false_negatives = expected - set(actual)
    assert len(false_negatives) <= ceil(len(expected) / 20)
    assert all(pair[-1] < 1 for pair in false_negatives)


def test_similar_pairs_have_high_recall_against_brute_force(spark, monkeypatch):
    monkeypatch.setattr(set_similarity, "TOKENS_PER_PART", 8)
    token_sets = generate_similar_sets(1)
    threshold = Fraction(7, 10)
    pairs_df = set_similarity.find_similar_pairs(
        build_distinct_sets(spark, token_sets), threshold
    ).select("a.owner", "b.owner", "similarity")
    assert_high_recall(
        to_multiset(pairs_df), brute_force_similar_pairs(token_sets, threshold)
    )


def test_pairs_at_exact_threshold_have_high_recall(spark):
    positions_df = spark.range(2_000 * 17).selectExpr(
        "id DIV 17 AS pair", "id % 17 AS place"
    )
    tokens_df = positions_df.selectExpr(
        "pair * 2 + place DIV 10 AS owner", "pair * 10 + place % 10 AS token"
    )
    pairs_df = set_similarity.find_similar_pairs(
        set_similarity.distinct_sets(tokens_df, ["owner"], ["token"]), Fraction(7, 10)
    )
    assert 1_980 <= to_multiset(pairs_df.select("similarity"))[(0.7,)] <= 2_000


def test_similar_models_have_high_recall_against_brute_force(spark, medium_dir):
    _, expected = run_duckdb_query(
        medium_dir, sql_text.build_query("all_similar_models")
    )
    assert_high_recall(to_multiset(similar_models(spark, medium_dir)), set(expected))


@pytest.mark.parametrize("crowded", [2, 1_000])
def test_clusters_match_brute_force(spark, crowded):
    token_sets = generate_similar_sets(2)
    threshold = Fraction(4, 5)
    expected = {owner: frozenset([owner]) for owner in token_sets}
    for a, b, _ in brute_force_similar_pairs(token_sets, threshold):
        expected.update(
            dict.fromkeys(expected[a] | expected[b], expected[a] | expected[b])
        )
    cluster_ids = dict(
        set_similarity.cluster_similar_sets(
            build_distinct_sets(spark, token_sets), threshold, crowded
        )
        .select("owner", "family")
        .collect()
    )
    assert {
        owner: frozenset(
            other for other in token_sets if cluster_ids[other] == cluster_ids[owner]
        )
        for owner in token_sets
    } == expected


def test_clustering_near_duplicates_avoids_all_pairs_comparison(spark, monkeypatch):
    comparison_counts = []
    original_verify = set_similarity._verify

    def spy_verify(pairs, tokens, threshold):
        comparison_counts.append(pairs.count())
        return original_verify(pairs, tokens, threshold)

    monkeypatch.setattr(set_similarity, "_verify", spy_verify)
    near_duplicates = {owner: {*range(30), 100 + owner} for owner in range(1_000)}
    clusters_df = set_similarity.cluster_similar_sets(
        build_distinct_sets(spark, near_duplicates), Fraction(4, 5)
    )
    assert clusters_df.select("family").distinct().count() == 1
    assert sum(comparison_counts) < 10 * len(near_duplicates)


def test_merge_candidates_are_within_edit_distance_one(spark, tmp_path):
    table_names = [
        "Vehículos",
        "vehi culos",
        "Vehiculo",
        "Vheiculos",
        "Paradas",
        "Parados",
        "Zona",
        "Zonas",
    ]
    data_dir = write_tables(
        tmp_path,
        dict_tables=[
            *(("a", "m", name, None) for name in table_names),
            ("b", "m", "Parada", None),
        ],
    )
    assert to_multiset(
        entity_merge_candidates(spark, data_dir).select(
            "entity_a", "entity_b", "distance"
        )
    ) == to_multiset(
        [
            ("veh_culos", "vehi_culos", 0),
            ("veh_culos", "vehiculo", 1),
            ("vehi_culos", "vehiculo", 1),
            ("paradas", "parados", 1),
        ]
    )


def test_fuzzy_name_matching_avoids_broadcast_even_for_small_inputs(spark, tmp_path):
    tables = [
        ("a", "m1", "Paradas", None),
        ("a", "m2", "Paradas", None),
        ("a", "m1", "Pardas", None),
    ]
    candidates_df = entity_merge_candidates(
        spark, write_tables(tmp_path, dict_tables=tables)
    )
    assert "Broadcast" not in get_executed_plan(candidates_df)
    assert candidates_df.collect() == [("a", "paradas", "pardas", 1, 2, 1)]
