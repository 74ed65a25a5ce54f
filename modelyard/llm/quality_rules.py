"""Filter out documents that are too short, too repetitive, or outside their language's perplexity bounds."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, exp, greatest, lit, log, struct, when

from modelyard.llm.columns import (
    make_unique_column_name,
    apply_batch_udf,
    with_struct_fields,
)
from modelyard.llm.perplexity import compute_perplexities
from modelyard.llm.words import VERBATIM, Words, mix64, window_hashes

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8

_BINS_PER_NAT = 100
_UNCOUNTED_BYTES = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))
_METRICS_TYPE = pa.struct(
    [
        (name, pa.int64())
        for name in (
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        )
    ]
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the document quality filter.

    Attributes:
        min_words: Minimum word count required to pass the base rules.
        max_repeat_percent: Maximum percentage of words in repeated n-grams allowed by the base rules.
        upper_fence: Number of spreads from the upper quartile of a language's log perplexities to its upper bound.
            The spread is the distance from the median to that quartile. This bound rejects noise and text in the
            wrong language.
        min_spread: Floor on the spread, for languages with few or very similar documents.
        lower_fence: Number of spreads from the 10th percentile down to the lower bound. The spread is the distance
            from that percentile to the median. This bound rejects text that is highly predictable from the rest of
            the corpus. The lower quartile would be too tight, because a line or two of boilerplate gives valid
            documents a long lower tail.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    upper_fence: float = 2.5
    min_spread: float = 0.25
    lower_fence: float = 2.5


DEFAULT_RULES = QualityRules()


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = DEFAULT_RULES, model: DataFrame | None = None
) -> DataFrame:
    """Evaluate the quality rules for each row of ``docs``. Requires ``text`` and ``lang``, and drops ``text``.

    Adds the columns from :func:`add_text_metrics`, ``base_failed``, ``n_copies``, ``perplexity``, the inclusive
    bounds ``min_perplexity`` and ``max_perplexity``, and ``kept``. Bounds are computed per language from all
    documents that pass the base rules, and are null if none do. A null ``lang`` counts as a separate language.
    Documents without words are rejected. Perplexity uses ``model``, a stored model of trusted text, if given.
    Otherwise it uses a leave-one-out model of ``docs`` that excludes the document and its duplicates.
    """
    too_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * col(
        "n_words"
    )
    too_short = col("n_words") < rules.min_words
    scored = compute_perplexities(
        docs, (_compute_text_metrics, _METRICS_TYPE), model
    ).withColumn("base_failed", too_short | too_repetitive)
    lang_col = make_unique_column_name(scored, "lang")
    bounds_col = make_unique_column_name(scored, "band")
    bounds = compute_perplexity_bounds(scored.filter("NOT base_failed"), rules)
    bounds = bounds.select(
        col("lang").alias(lang_col),
        struct("min_perplexity", "max_perplexity").alias(bounds_col),
    )
    joined = scored.join(bounds, col("lang").eqNullSafe(col(lang_col)), "left")
    with_bounds = with_struct_fields(joined, col(bounds_col)).drop(lang_col, bounds_col)
    within_bounds = col("perplexity").between(
        col("min_perplexity"), col("max_perplexity")
    )
    return with_bounds.withColumn(
        "kept", ~col("base_failed") & coalesce(within_bounds, lit(False))
    )


def add_text_metrics(docs: DataFrame) -> DataFrame:
    """Add count metrics for ``text``. Words are split on ASCII whitespace and are case-sensitive.

    The metrics are ``n_words``; ``word_chars``, the code points in words; ``n_symbols``; ``n_dup_lines``, the
    non-blank lines that duplicate an earlier line; and ``n_repeat_words``, the words covered by an 8-gram that
    occurs more than once.
    """
    return with_struct_fields(
        docs, apply_batch_udf(_compute_text_metrics, _METRICS_TYPE, "text")
    )


def compute_perplexity_bounds(
    scored: DataFrame, rules: QualityRules = DEFAULT_RULES
) -> DataFrame:
    """Compute ``min_perplexity`` and ``max_perplexity`` per ``lang`` from a histogram of ``perplexity``.

    Rows are weighted by ``1 / n_copies``, so each group of duplicates counts as one document.
    """
    binned = (F.round(log("perplexity") * _BINS_PER_NAT) / _BINS_PER_NAT).alias("nats")
    # Use decimals so that the sums do not depend on row order.
    weight = (1 / col("n_copies")).cast("decimal(16,15)")
    histogram = (
        scored.filter("perplexity IS NOT NULL")
        .groupBy("lang", binned)
        .agg(F.sum(weight).alias("count"))
    )
    lang_window = Window.partitionBy("lang")
    cdf = histogram.withColumn(
        "share",
        F.sum("count").over(lang_window.orderBy("nats"))
        / F.sum("count").over(lang_window),
    )
    p10, median, p75 = (
        F.min(when(col("share") >= quantile, col("nats")))
        for quantile in (0.1, 0.5, 0.75)
    )
    return cdf.groupBy("lang").agg(
        exp(
            p10 - rules.lower_fence * greatest(median - p10, lit(rules.min_spread))
        ).alias("min_perplexity"),
        exp(
            p75 + rules.upper_fence * greatest(p75 - median, lit(rules.min_spread))
        ).alias("max_perplexity"),
    )


def _compute_text_metrics(texts: list[bytes]) -> dict:
    words = Words.of(texts, VERBATIM)
    lines_per_doc = (
        [line for line in text.split(b"\n") if line.strip()] for text in texts
    )
    return {
        "n_words": words.counts,
        "word_chars": [len(text.translate(None, _UNCOUNTED_BYTES)) for text in texts],
        "n_symbols": [len(text) - len(text.translate(None, SYMBOLS)) for text in texts],
        "n_dup_lines": [len(lines) - len(set(lines)) for lines in lines_per_doc],
        "n_repeat_words": _count_repeated_words(words),
    }


def _count_repeated_words(words: Words) -> np.ndarray:
    doc_indices = words.owners()
    ngram_hashes = window_hashes(words.hashes(), REPEAT_WINDOW)
    starts = np.flatnonzero(
        doc_indices[: len(ngram_hashes)] == doc_indices[REPEAT_WINDOW - 1 :]
    )
    _, inverse, counts = np.unique(
        ngram_hashes[starts] ^ mix64(doc_indices[starts].view(np.uint64)),
        return_inverse=True,
        return_counts=True,
    )
    starts = starts[counts[inverse] > 1]
    newly_covered = np.minimum(np.diff(starts, prepend=-REPEAT_WINDOW), REPEAT_WINDOW)
    return np.bincount(doc_indices[starts], newly_covered, len(words.counts)).astype(
        np.int64
    )
