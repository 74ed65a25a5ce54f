from random import Random

import numpy as np
import pytest

from modelyard.llm import reports
from modelyard.llm.quality_classifier import drop_low_quality, fit, score_quality
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    preserves_conflicting_columns,
    generate_text,
    read_rows,
    create_texts_df,
    with_conflicting_columns,
)
from tests.support import to_multiset, get_executed_plan, create_df

LABELS_SCHEMA = "doc_id bigint, label int"


@pytest.fixture(scope="module")
def texts():
    """Generate sample texts, deliberately corrupting every fourth one."""
    rng = Random(3)
    return [
        (
            generate_text(rng, 60)
            if n % 4
            else generate_text(rng, 60).upper().replace(" ", "?? ")
        )
        for n in range(300)
    ]


@pytest.fixture(scope="module")
def model(spark, texts):
    labels = [
        *((n, int(n % 4 > 0)) for n in range(200)),
        (0, 0),
        (1, None),
        (None, 1),
        (9999, 0),
    ]
    docs = create_texts_df(spark, texts)
    return fit(
        docs.union(docs), create_df(spark, LABELS_SCHEMA, labels), max_examples=120
    )


def test_training_sample_is_capped_at_max_examples(model):
    assert len(model.vectors) == len(model.labels) == 120


def test_batched_scoring_matches_brute_force_knn(spark, model, texts):
    def reference_score(text):
        if not (text or "").encode().strip():
            return 0.0
        vector = model.embed([text.encode()])[0].astype(float)
        cosines = [float(vector @ example) for example in model.vectors]
        kth_cosine = sorted(cosines)[-model.n_neighbours]
        votes = [
            (cosine**model.sharpness, label)
            for cosine, label in zip(cosines, model.labels)
            if cosine >= kth_cosine and cosine > 0
        ]
        return (
            sum(w * label for w, label in votes) / sum(w for w, _ in votes)
            if votes
            else model.labels.mean()
        )

    spliced_texts = [
        f"{texts[0][:offset]} {texts[1][offset:]}" for offset in range(0, 400, 10)
    ]
    query_texts = [
        *texts,
        *spliced_texts,
        *EDGE_CASE_TEXTS,
        texts[1] + " " + texts[0] * 2000,
    ]
    rows = collect_sorted_by_id(
        score_quality(
            with_conflicting_columns(create_texts_df(spark, query_texts), "score"),
            model,
        )
    )
    assert preserves_conflicting_columns(rows)
    assert [row.score for row in rows] == pytest.approx(
        list(map(reference_score, query_texts))
    )
    assert [round(row.score) for row in rows[200:300]] == [0, 1, 1, 1] * 25
    assert rows[-1].score < 0.3, "the end of a long text counts"


def test_filter_evaluates_udf_once_without_shuffle(spark, model, texts):
    filtered_df = drop_low_quality(create_texts_df(spark, texts), model, 0.3)
    assert to_multiset(filtered_df) == to_multiset(
        (n, text) for n, text in enumerate(texts) if n % 4
    )
    plan = get_executed_plan(filtered_df)
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


@pytest.mark.parametrize(
    "labels, score",
    [([], 0.5), ([(0, 1)], 1.0), ([(0, 1), (0, 0)], 0.5), ([(1, 1)], 1.0)],
)
def test_handles_few_or_no_labels(spark, labels, score):
    docs = create_texts_df(spark, ["some words", None])
    assert [
        row.score
        for row in collect_sorted_by_id(
            score_quality(docs, fit(docs, create_df(spark, LABELS_SCHEMA, labels)))
        )
    ] == [score, 0.0]


def test_held_out_recall_is_at_least_90_percent_per_class(spark, medium_dir):
    true_labels = {
        row["doc_id"]: row["quality"] for row in read_rows(medium_dir, "labels")
    }
    held_out = [
        row
        for row in reports.quality_scores(spark, medium_dir).collect()
        if row.held_out and row.doc_id in true_labels
    ]
    for label in (0, 1):
        assert (
            np.mean(
                [
                    row.predicted == label
                    for row in held_out
                    if true_labels[row.doc_id] == label
                ]
            )
            >= 0.9
        )
