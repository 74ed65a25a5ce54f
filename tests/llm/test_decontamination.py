from random import Random

import numpy as np
import pytest

from modelyard.llm import decontamination
from modelyard.llm.decontamination import (
    remove_contaminated_spans,
    drop_contaminated,
    find_overlaps,
)
from modelyard.llm.words import window_hashes
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    preserves_conflicting_columns,
    tokenize_normalized,
    create_texts_df,
    with_conflicting_columns,
)
from tests.support import to_multiset, get_executed_plan, create_df

ITEMS_SCHEMA = "item_id bigint, text string"


def brute_force_overlap(text, items, window_words):
    words = tokenize_normalized(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = tokenize_normalized(item_text)
        length = min(window_words, len(item_words))
        ngrams = (
            [item_words[i : i + length] for i in range(len(item_words) - length + 1)]
            if item_words
            else []
        )
        for start in range(len(words)):
            if words[start : start + length] in ngrams:
                matched_positions.update(range(start, start + length))
                matched_ids.add(item_id)
    return len(words), len(matched_positions), sorted(map(str, matched_ids - {None}))


@pytest.mark.parametrize("hardship", ["none", "benchmark in parts", "colliding hashes"])
def test_find_overlaps_matches_brute_force(spark, monkeypatch, hardship):
    if hardship == "benchmark in parts":
        monkeypatch.setattr(decontamination, "PART_BYTES", 150)
    if hardship == "colliding hashes":
        monkeypatch.setattr(
            decontamination,
            "window_hashes",
            lambda *args: window_hashes(*args) << np.uint64(61),
        )
    rng = Random(9)

    def make_text(n_words):
        return "".join(
            rng.choice("aAbcdÉé") + rng.choice([" ", "_", ",\n"])
            for _ in range(n_words)
        )

    items = [
        *((item_id, make_text(rng.randrange(2, 12))) for item_id in range(5, 25)),
        (5, make_text(6)),
        (None, "x"),
        (1, None),
        (2, "?!"),
    ]
    texts = [*EDGE_CASE_TEXTS, *(make_text(rng.randrange(30)) for _ in range(200))]
    docs_df = with_conflicting_columns(create_texts_df(spark, texts), "n_hit")
    rows = collect_sorted_by_id(
        find_overlaps(
            docs_df, create_df(spark, ITEMS_SCHEMA, items * 2), window_words=4
        )
    )
    assert preserves_conflicting_columns(rows)
    assert [(row.n_words, row.n_hit, row.item_ids) for row in rows] == [
        brute_force_overlap(text, items, 4) for text in texts
    ]
    assert 30 < sum(row.n_hit > 0 for row in rows) < 190


def test_removes_contaminated_spans_or_documents(spark):
    benchmark_df = create_df(
        spark, ITEMS_SCHEMA, [(1, "What is the answer?"), (2, "déjà vu")]
    )
    filler = "filler " * 300_000
    texts = [
        "Über: WHAT is\nthe answer, déjà-vu. End",
        "what is the",
        "answer",
        None,
        filler + "Déjà vu!",
    ]
    docs_df = create_texts_df(spark, texts)
    assert [
        row.text
        for row in collect_sorted_by_id(
            remove_contaminated_spans(docs_df, benchmark_df)
        )
    ] == [
        "Über: \n. End",
        *texts[1:4],
        filler + "\n!",
    ]
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert to_multiset(clean_df) == to_multiset(enumerate(texts[1:4], 1))
    plan = get_executed_plan(clean_df)
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan
    assert drop_contaminated(docs_df, benchmark_df.limit(0)).count() == len(texts)
