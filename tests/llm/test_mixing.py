import math
from collections import Counter, defaultdict
from itertools import cycle
from random import Random

import pytest
from pyspark.sql.functions import spark_partition_id

from modelyard.llm.mixing import (
    MixtureConfig,
    mix_corpus,
    plan_mixture,
    compute_source_targets,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    preserves_conflicting_columns,
    split_on_whitespace,
    with_conflicting_columns,
)
from tests.support import (
    to_multiset,
    get_executed_plan,
    create_df,
    count_shuffles_with_column,
)

DOCS_SCHEMA = "doc_id bigint, source string, text string"


def reference_budget_allocation(sizes, weights, budget, max_epochs):
    """Allocate the budget by weight, iteratively capping sources at max_epochs and redistributing the excess."""
    targets, remaining, uncapped = (
        {},
        budget * sum(sizes.values()),
        {source for source in sizes if weights[source]},
    )
    while uncapped:
        shares = {
            source: remaining
            * weights[source]
            / sum(weights[other] for other in uncapped)
            for source in uncapped
        }
        capped = {
            source
            for source, share in shares.items()
            if share > max_epochs * sizes[source]
        }
        targets |= shares | {source: max_epochs * sizes[source] for source in capped}
        remaining -= sum(targets[source] for source in capped)
        uncapped = uncapped - capped if capped else set()
    return dict.fromkeys(sizes, 0) | targets


@pytest.mark.parametrize("budget", [0.2, 1.5, 3])
def test_targets_match_reference_allocation(spark, budget):
    sizes = {
        "B": 900,
        "a": 10,
        "b": 0,
        "c": 4000,
        "\uffff": 77,
        "\U0001f600": 500,
        None: 300,
    }
    sources = create_df(spark, "source string, source_size bigint", sizes.items())
    weights_by_source = {"B": 1, "c": 0.5, None: 3, "unknown": 9}
    for weights, expected_weights in (
        ((5, 2, 1), dict(zip(sizes, (5, 2, 1) * 3))),
        (weights_by_source, Counter(weights_by_source)),
    ):
        targets = dict(
            compute_source_targets(sources, MixtureConfig(weights, budget))
            .select("source", "target")
            .collect()
        )
        assert targets == pytest.approx(
            reference_budget_allocation(sizes, expected_weights, budget, 2)
        )


def test_targets_for_many_sources_are_computed_in_parallel(spark, many_tasks):
    rng = Random(2)
    sizes = {
        source: int(rng.paretovariate(0.6)) - 1
        for source in [*(f"host{n:05}" for n in range(5000)), None]
    }
    sources = create_df(spark, "source string, source_size bigint", sizes.items())
    config = MixtureConfig((5, 0.1, 0, 1), budget=0.3)
    targets = compute_source_targets(sources, config).select("source", "target")
    expected = reference_budget_allocation(
        sizes, dict(zip(sizes, cycle(config.weights))), config.budget, 2
    )
    assert dict(targets.collect()) == pytest.approx(expected)
    assert to_multiset(targets) == to_multiset(
        compute_source_targets(sources.repartition(3), config).select(
            "source", "target"
        )
    )
    assert (
        "SinglePartition" not in get_executed_plan(targets)
        and len(targets.inputFiles()) > 1
    )


def test_sampling_is_stratified_by_source_and_document_size(spark, many_tasks):
    rng = Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        *("w " * int(rng.paretovariate(1.2) * 3) for _ in range(900)),
    ]
    rows = [
        (n, rng.choice(["hot", "hot", "b", "c", "d", None]), text)
        for n, text in enumerate(texts)
    ]
    docs = create_df(
        spark,
        DOCS_SCHEMA,
        [*rows, *rows[:20], (None, "b", "no id"), (-1, "wordless", None)],
    )
    config = MixtureConfig((5, 2, 1), budget=1.2)
    plan = plan_mixture(docs, config).collect()

    assert to_multiset(row[:3] for row in plan) == to_multiset(docs)
    assert to_multiset(plan) == to_multiset(plan_mixture(docs.repartition(3), config))
    by_source = defaultdict(list)
    for row in plan:
        assert row.size == len(split_on_whitespace(row.text))
        by_source[row.source].append(row)
    assert [row.copies for row in by_source.pop("wordless")] == [0]
    for source_rows in by_source.values():
        size = sum(row.size for row in source_rows)
        target = source_rows[0].target
        assert {row.source_size for row in source_rows} == {size}
        assert (
            {row.copies for row in source_rows}
            <= {math.floor(target / size), math.ceil(target / size)}
            <= {0, 1, 2}
        )
        assert abs(sum(row.size * row.copies for row in source_rows) - target) < max(
            row.size for row in source_rows
        )
        for max_size in {row.size for row in source_rows}:
            copy_counts = [row.copies for row in source_rows if row.size <= max_size]
            assert abs(sum(copy_counts) - len(copy_counts) * target / size) < 1


def test_mix_upsamples_whole_rows_and_spreads_duplicates_across_partitions(
    spark, many_tasks
):
    docs = with_conflicting_columns(
        create_df(spark, DOCS_SCHEMA, [(n, "hot", "one text") for n in range(1000)]),
        "size",
        "copies",
    )
    mixed_df = mix_corpus(docs, MixtureConfig({"hot": 1}, budget=1.5))
    assert (
        mixed_df.schema == docs.schema
        and count_shuffles_with_column("text", mixed_df) == 1
    )
    rows = mixed_df.withColumn("task", spark_partition_id()).collect()
    assert Counter(Counter(row.doc_id for row in rows).values()) == {1: 500, 2: 500}
    assert preserves_conflicting_columns(rows)
    assert max(Counter(row.task for row in rows).values()) < 750


def test_config_rejects_empty_or_negative_weights():
    for weights in ((), {"a": -1}):
        with pytest.raises(ValueError):
            MixtureConfig(weights)
