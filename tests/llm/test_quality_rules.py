import math
from collections import Counter
from itertools import pairwise
from pathlib import Path
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from modelyard.llm import kneser_ney, perplexity, sharded_counts
from modelyard.llm.perplexity import compute_perplexities, train_model
from modelyard.llm.quality_rules import evaluate_quality, add_text_metrics
from modelyard.llm.sharded_counts import pack, unpack
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    preserves_conflicting_columns,
    tokenize_normalized,
    generate_text,
    split_on_whitespace,
    create_texts_df,
    with_conflicting_columns,
)
from tests.support import create_df


def reference_discounts(counts):
    n = Counter(counts)
    y = n[1] / (n[1] + 2 * n[2])
    return [
        0,
        1 - 2 * y * n[2] / n[1],
        2 - 3 * y * n[3] / n[2],
        3 - 4 * y * n[4] / n[3],
    ]


def reference_bigrams(text):
    return list(pairwise(["", *split_on_whitespace(text)]))


def reference_smoothing(bigrams):
    continuations = Counter(word for _, word in bigrams)
    discounts = [
        reference_discounts(continuations.values()),
        reference_discounts(bigrams.values()),
    ]
    return 1 / (len(continuations) + kneser_ney.UNSEEN_WORDS), discounts


def reference_probability(bigrams, smoothing, context, word):
    probability, discounts = smoothing
    next_word_counts = {
        second: n for (first, second), n in bigrams.items() if first == context
    }
    for counts, discount in zip(
        (Counter(second for _, second in bigrams), next_word_counts), discounts
    ):
        if counts:
            count = counts.get(word, 0)
            backoff_mass = sum(discount[min(n, 3)] for n in counts.values())
            probability = (
                count - discount[min(count, 3)] + backoff_mass * probability
            ) / sum(counts.values())
    return probability


def leave_one_out_perplexity(text, held_out_text, training_texts):
    """Compute the perplexity of `text` from training bigram counts that exclude `held_out_text`."""
    bigrams = Counter(
        pair for other in training_texts for pair in reference_bigrams(other)
    )
    smoothing = reference_smoothing(bigrams)
    remaining_bigrams = bigrams - Counter(reference_bigrams(held_out_text))
    surprisals = [
        -math.log(reference_probability(remaining_bigrams, smoothing, *pair))
        for pair in reference_bigrams(text)
    ]
    n_words = max(
        1, sum(bool(tokenize_normalized(word)) for word in split_on_whitespace(text))
    )
    return math.exp(sum(surprisals) / n_words) if surprisals else None


def leave_one_out_perplexities(texts):
    return [leave_one_out_perplexity(text, text, set(texts)) for text in texts]


@pytest.fixture(scope="module")
def texts():
    rng = Random(4)
    weights = [1 / rank for rank in range(1, 401)]
    sampled_texts = [
        " ".join(map(str, rng.choices(range(400), weights, k=rng.randrange(40))))
        for _ in range(90)
    ]
    return [*EDGE_CASE_TEXTS, *sampled_texts, sampled_texts[0]]


def test_sharded_perplexities_match_leave_one_out_reference(
    spark, many_tasks, monkeypatch, texts
):
    monkeypatch.setattr(perplexity, "BLOCK_WORDS", 200)
    monkeypatch.setattr(perplexity, "_TALLIES_PER_SUM", 3)
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    rows = collect_sorted_by_id(
        compute_perplexities(
            with_conflicting_columns(
                create_texts_df(session, texts).repartition(2), "perplexity"
            )
        )
    )
    assert preserves_conflicting_columns(rows)
    assert [row.perplexity for row in rows] == pytest.approx(
        leave_one_out_perplexities(texts)
    )


def test_near_duplicates_are_scored_on_own_text_with_original_held_out(
    spark, monkeypatch, texts
):
    monkeypatch.setattr(sharded_counts, "MAX_FAN_OUT", 3)
    base_text = generate_text(Random(7), 120)
    near_duplicates = [base_text, f"{base_text} 1 2 3"]
    docs = [*texts, *near_duplicates, *near_duplicates]
    rows = collect_sorted_by_id(compute_perplexities(create_texts_df(spark, docs)))
    assert [row.n_copies for row in rows[-4:]] == [4] * 4

    def reference_perplexities(original):
        return [
            leave_one_out_perplexity(
                text, original if text in near_duplicates else text, {*texts, original}
            )
            for text in docs
        ]

    assert [row.perplexity for row in rows] in [
        pytest.approx(reference_perplexities(original)) for original in near_duplicates
    ]


def test_saved_model_scores_new_texts_without_updating_counts(
    spark, monkeypatch, tmp_path, texts
):
    monkeypatch.setattr(sharded_counts, "MAX_FAN_OUT", 3)
    bigrams = Counter(pair for text in texts for pair in reference_bigrams(text))
    smoothing = reference_smoothing(bigrams)

    def reference_perplexity(text):
        probabilities = [
            reference_probability(bigrams, smoothing, *pair)
            for pair in reference_bigrams(text)
        ]
        return math.exp(-np.log(probabilities).mean())

    query_texts = [texts[-1], "0 1 2 0 399", *["never seen before"] * 50]
    model = train_model(create_texts_df(spark, texts), str(tmp_path / "model"))
    actual = [
        row.perplexity
        for row in collect_sorted_by_id(
            compute_perplexities(
                create_texts_df(spark, [*query_texts, None]), model=model
            )
        )
    ]
    assert actual == pytest.approx([*map(reference_perplexity, query_texts), None])
    assert actual[2] > 100 * actual[0]


def test_conditional_probabilities_sum_to_one(texts):
    hashes, _ = kneser_ney.hash_words([(text or "").encode() for text in texts])
    vocabulary, ids = np.unique(hashes, return_inverse=True)
    bigrams = kneser_ney.Bigrams.of(vocabulary, ids)
    counts = np.bincount(bigrams.sequence)
    word_stats = bigrams.figures(counts)
    smoothing = kneser_ney.SmoothingParams.of(
        kneser_ney.summarize_counts(counts), kneser_ney.summarize_counts(word_stats[-1])
    )
    word_stats = np.pad(word_stats, [(0, 0), (0, kneser_ney.UNSEEN_WORDS)])
    next_word_counts = np.zeros_like(word_stats[0])
    context_mask = bigrams.contexts == ids[-2]
    next_word_counts[bigrams.words[context_mask]] = counts[context_mask]
    probabilities = smoothing.probabilities(
        next_word_counts[1:], word_stats[:, [ids[-2]]], word_stats[:, 1:]
    )
    assert next_word_counts.any() and probabilities.sum() == pytest.approx(1, abs=1e-9)


def test_oov_words_do_not_collide_with_large_vocabulary(spark, tmp_path):
    training_texts = [
        " ".join(f"known{n}" for n in range(start, start + 100_000))
        for start in range(0, 1_200_000, 100_000)
    ]
    model = train_model(create_texts_df(spark, training_texts), str(tmp_path / "model"))
    words = [f"{stem}{n}" for stem in ("known", "other") for n in range(1, 201)]
    actual = [
        row.perplexity
        for row in collect_sorted_by_id(
            compute_perplexities(create_texts_df(spark, words), model=model)
        )
    ]
    assert (
        actual == pytest.approx([actual[0]] * 200 + [actual[-1]] * 200)
        and actual[-1] > 2 * actual[0]
    )


def test_rejects_saved_model_without_word_stats(spark, tmp_path):
    path = str(tmp_path / "model")
    packed = pack(np.array([1]))
    spark.createDataFrame(
        [(packed, packed)], sharded_counts.TOTALS_SCHEMA
    ).write.parquet(path)
    with pytest.raises(ValueError, match="train it again"):
        perplexity.load_model(spark, path)


def test_blocks_lost_after_counting_are_recomputed_deterministically(
    spark, monkeypatch, texts
):
    docs = create_texts_df(spark, texts).repartition(3)
    expected = collect_sorted_by_id(compute_perplexities(docs))
    original_sum_of = perplexity._sum_of

    def evict_blocks_then_sum(*args):
        spark_env = spark.sparkContext._jsc.sc().env()
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        for rdd_id in spark.sparkContext._jsc.getPersistentRDDs():
            spark_env.blockManager().master().removeRdd(rdd_id, True)
        return original_sum_of(*args)

    monkeypatch.setattr(perplexity, "_sum_of", evict_blocks_then_sum)
    assert collect_sorted_by_id(compute_perplexities(docs)) == expected


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 2**63 - 1) | st.integers(0, 3)))
def test_packing_is_lossless(values):
    assert unpack(pack(np.array(values, np.int64))).tolist() == values


def test_text_metrics_match_reference(spark):
    def reference_metrics(text):
        words = split_on_whitespace(text)
        lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
        ngrams = [tuple(words[n : n + 8]) for n in range(len(words) - 7)]
        ngram_counts = Counter(ngrams)
        repeated_positions = {
            n + k
            for n, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for k in range(8)
        }
        n_symbols = sum(map((text or "").count, "#*$%&|<>"))
        return (
            len(words),
            sum(map(len, words)),
            n_symbols,
            len(lines) - len(set(lines)),
            len(repeated_positions),
        )

    rng = Random(5)
    fragments = ["a b c d ", "a b c d ", "A b", "é€<|> ", "\n", "\r\n", " \n", "\t"]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(300)),
        generate_text(rng, 200_000),
    ]
    assert [
        tuple(row[2:])
        for row in collect_sorted_by_id(add_text_metrics(create_texts_df(spark, texts)))
    ] == list(map(reference_metrics, texts))


def test_applies_lower_and_upper_perplexity_bounds_per_language(spark):
    rng = Random(6)

    def generate_shuffled_text(stem):
        return " ".join(rng.sample(generate_text(rng, 400, stem).split(), 100))

    # The second language has free word order, so shuffled text is valid there but noise in the first.
    rows = [("fixed", generate_text(rng, 100), True) for _ in range(300)] + [
        (None, generate_shuffled_text("zu"), True) for _ in range(300)
    ]
    rows += [
        ("fixed", generate_shuffled_text("ba"), False),
        ("fixed", generate_text(rng, 19), False),
        ("fixed", generate_text(rng, 30) * 3, False),
    ]
    rows += [("fixed", " ".join(f"stock{n}" for n in range(50)), False)] * 30 + [
        ("rare", None, False)
    ]
    evaluated_rows = evaluate_quality(
        with_conflicting_columns(
            create_df(spark, "lang string, text string, wanted boolean", rows), "kept"
        )
    ).collect()
    assert len(evaluated_rows) == len(rows) and preserves_conflicting_columns(
        evaluated_rows
    )
    assert [row for row in evaluated_rows if row.kept != row.wanted] == []


def test_duplicates_do_not_affect_filtering_and_boilerplate_is_below_min_perplexity(
    spark,
):
    rng = Random(8)

    def make_near_duplicate(text):
        return " ".join(
            "ba" if n % 50 == 49 else word for n, word in enumerate(text.split())
        )

    # The shuffled texts and boilerplate phrases are synthetic test data.
    clean_texts = [generate_text(rng, 100) for _ in range(400)]
    shuffled_texts = [
        " ".join(rng.sample(generate_text(rng, 400).split(), 100)) for _ in range(3)
    ]
    phrases = [
        " ".join(f"stock{phrase}x{n}" for n in range(40)) for phrase in range(12)
    ]
    texts = {
        "sound": [
            *clean_texts,
            clean_texts[0],
            make_near_duplicate(clean_texts[1]),
            *[clean_texts[2]] * 40,
        ],
        "above": [
            *shuffled_texts,
            shuffled_texts[0],
            make_near_duplicate(shuffled_texts[1]),
            *[shuffled_texts[2]] * 300,
        ],
        "below": [
            f"{phrases[n]} {phrases[n - step]}" for n in range(12) for step in (1, 2, 3)
        ],
    }
    rows = [("en", text, kind) for kind, group in texts.items() for text in group]
    evaluated_rows = evaluate_quality(
        create_df(spark, "lang string, text string, kind string", rows)
    ).collect()
    assert Counter(
        (row.kind, row.kept, row.perplexity < row.min_perplexity)
        for row in evaluated_rows
    ) == {
        (kind, kind == "sound", kind == "below"): len(group)
        for kind, group in texts.items()
    }


def test_multi_shard_corpus_is_counted_in_batches_and_temp_files_are_removed(
    spark, monkeypatch, texts
):
    monkeypatch.setattr(
        perplexity,
        "TEXT_BYTES_PER_SHARD",
        sum(len((text or "").encode()) for text in texts) // 8,
    )
    original_answer = sharded_counts.AggregationTree.answer
    shard_fractions = []

    def answer_spy(tree, requests, summarize):
        responses, summaries = original_answer(tree, requests, summarize)
        shard_fractions.append(
            responses.select("range").distinct().count() / tree.n_shards
        )
        return responses, summaries

    monkeypatch.setattr(sharded_counts.AggregationTree, "answer", answer_spy)
    rows = collect_sorted_by_id(
        compute_perplexities(create_texts_df(spark, texts).repartition(3))
    )
    assert [row.perplexity for row in rows] == pytest.approx(
        leave_one_out_perplexities(texts)
    )
    assert sum(shard_fractions) == pytest.approx(2) and max(shard_fractions) < 0.4
    assert not list(Path(spark.conf.get("spark.checkpoint.dir")).glob("passing-*"))
