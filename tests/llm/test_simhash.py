from itertools import combinations
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from xxhash import xxh64_intdigest

from modelyard.llm import simhash
from modelyard.llm.hamming import find_pairs_within_radius
from modelyard.llm.simhash import (
    SimHash,
    drop_near_duplicates,
    links,
    cluster_near_duplicates,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    preserves_conflicting_columns,
    generate_text,
    split_on_whitespace,
    create_texts_df,
    with_conflicting_columns,
)
from tests.support import to_multiset, create_df, count_shuffles_with_column


def reference_simhash(text, width=3):
    words = split_on_whitespace(ascii_lower(text))
    shingles = (
        [" ".join(words[n : n + width]) for n in range(max(1, len(words) - width + 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * (hashes >> np.uint64(bit) & np.uint64(1)).sum() > len(hashes)
    )


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}


def generate_similar_fingerprints(rng, n, bits):
    """Generate fingerprints by repeatedly flipping up to four of the given bits in an earlier fingerprint."""
    fingerprints = [rng.getrandbits(64)]
    while len(fingerprints) < n:
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(1 << bit for bit in rng.sample(bits, rng.randrange(5)))
        )
    return fingerprints


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("abZÉé\x00\xa0\U0001f600  \t\n\x0b", max_size=80), max_size=6),
    st.integers(1, 5),
)
def test_batch_fingerprints_match_reference(texts, width):
    fingerprints = SimHash(shingle_words=width).fingerprints(
        [text.encode() for text in texts]
    )
    assert fingerprints.view(np.uint64).tolist() == [
        reference_simhash(text, width) for text in texts
    ]


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 7, 8])
def test_bit_sliced_comparison_matches_popcount(radius):
    fingerprints = generate_similar_fingerprints(Random(radius), 400, range(64))
    bucket_ends = np.repeat([1, 64, 65, 300, 400], [1, 63, 1, 235, 100])
    actual = [
        pair
        for batch in find_pairs_within_radius(
            np.array(fingerprints, np.uint64), bucket_ends, radius
        )
        for pair in zip(*batch)
    ]
    expected = [
        (i, j)
        for i, j in combinations(range(400), 2)
        if j < bucket_ends[i]
        and (fingerprints[i] ^ fingerprints[j]).bit_count() <= radius
    ]
    assert expected and sorted(actual) == expected


@pytest.mark.parametrize("radius", [2, 3])
def test_tiling_skewed_bucket_preserves_connected_components(
    spark, monkeypatch, radius
):
    monkeypatch.setattr(simhash, "SLICE_ROWS", 40)
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = Random(7)
    fingerprints = (
        np.array(
            list(
                {
                    *generate_similar_fingerprints(rng, 400, range(40, 64)),
                    *generate_similar_fingerprints(rng, 300, range(64)),
                }
            ),
            np.uint64,
        )
        .view(np.int64)
        .tolist()
    )
    expected_edges = [
        pair
        for pair in combinations(fingerprints, 2)
        if ((pair[0] ^ pair[1]) % 2**64).bit_count() <= radius
    ]
    edges = links(
        create_df(session, "fingerprint bigint", zip(fingerprints)), radius
    ).collect()
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, expected_edges
    )


def test_clusters_match_brute_force(spark):
    rng = Random(8)
    texts = [*EDGE_CASE_TEXTS, "Two words", "two\nWORDS", generate_text(rng, 70_000)]
    for _ in range(6):
        words = generate_text(rng, 300).split()
        for _ in range(25):
            words[rng.randrange(300)] = "changed"
            texts.append(" ".join(words))
    rng.shuffle(texts)
    fingerprints = list(map(reference_simhash, texts))
    ids = range(len(texts))
    expected = find_connected_components(
        ids,
        (
            (i, j)
            for i, j in combinations(ids, 2)
            if (fingerprints[i] ^ fingerprints[j]).bit_count() <= 2
        ),
    )
    assert any(
        (fingerprints[doc_id] ^ fingerprints[component_id]).bit_count() > 2
        for doc_id, component_id in expected.items()
    ), "links must form chains"
    clusters = cluster_near_duplicates(create_texts_df(spark, texts)).collect()
    assert sorted(
        (doc_id, signed_fingerprint % 2**64, component_id)
        for doc_id, signed_fingerprint, component_id in clusters
    ) == [(doc_id, fingerprints[doc_id], expected[doc_id]) for doc_id in ids]


def test_deduplication_keeps_one_row_per_cluster(spark, many_tasks):
    rows = [
        (5, "a b c"),
        (3, "A  b c"),
        (3, "A  b c"),
        (None, "a b c"),
        (3, "other text"),
        (None, "no id"),
        (8, None),
        (7, ""),
    ]
    docs = with_conflicting_columns(
        create_df(spark, "doc_id bigint, text string", rows),
        "fingerprint",
        "component_id",
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert (
        deduplicated_df.columns == docs.columns
        and count_shuffles_with_column("text", deduplicated_df) == 1
    )
    actual = deduplicated_df.collect()
    assert preserves_conflicting_columns(actual)
    assert to_multiset(row[:2] for row in actual) == to_multiset(
        [(3, "A  b c"), (3, "other text"), (None, "no id"), (7, "")]
    )
