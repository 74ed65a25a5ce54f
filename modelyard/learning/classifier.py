"""Naive Bayes classifier over a ``terms`` feature column, and the holdout split used to evaluate it.

The classifier is stored as a table of term counts per label. It contains every term seen in training,
and rows are scored with a join, so the vocabulary size does not need to be capped.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    bround,
    coalesce,
    col,
    count,
    count_distinct,
    element_at,
    explode_outer,
    expr,
    length,
    lit,
    when,
    xxhash64,
)

from modelyard.operators.joins import lookup, disable_broadcast

SMOOTHING = 0.01

_HOLDOUT_MODULUS = 5

# For each label, the row with a null term holds the number of training examples.
_COUNTS_SCHEMA = "term string, label string, count bigint"


def is_held_out() -> Column:
    """Check whether a row is in the holdout set. Splitting by model avoids leakage between its similar tables."""
    return length("model") % _HOLDOUT_MODULUS == 0


def train(examples_df: DataFrame, path: str) -> bool:
    """Train and save a classifier on the labelled rows outside the holdout set. Returns False if there are none.

    Labels must come from a small, fixed set.
    """
    train_df = examples_df.filter("label IS NOT NULL AND NOT held_out")
    if train_df.isEmpty():
        return False
    terms_df = train_df.selectExpr(
        "explode(array_append(array_compact(terms), string(NULL))) AS term", "label"
    )
    terms_df.groupBy("term", "label").count().write.parquet(path)
    return True


def predict(examples_df: DataFrame, path: str) -> DataFrame:
    """Score distinct rows, replacing ``terms`` with the ``predicted`` label and its ``confidence``.

    Out-of-vocabulary terms are ignored; scoring them as unlikely would favour the rarest label for every new name.
    Each distinct term list is scored once. Its terms are shuffled with a 128-bit hash of the list instead of the
    other input columns, and are joined to raw counts, which are mostly zero and compress well.
    """
    counts_df = examples_df.sparkSession.read.schema(_COUNTS_SCHEMA).parquet(path)
    totals, *class_stats = (
        counts_df.rollup("label")
        .agg(
            expr("sum(if(term IS NULL, count, 0)) AS n_examples"),
            expr("sum(if(term IS NULL, 0, count)) AS n_uses"),
            count_distinct("term").alias("n_terms"),
        )
        .orderBy("label")
        .collect()
    )

    def score_class(index: int, n_examples: int, n_occurrences: int) -> Column:
        log_likelihood = F.log(
            (col("seen")[index] + SMOOTHING)
            / (n_occurrences + SMOOTHING * totals.n_terms)
        )
        # Floating-point sums depend on row order, so round to keep tie-breaking deterministic.
        return bround(log(n_examples) + coalesce(F.sum(log_likelihood), lit(0.0)), 9)

    count_exprs = (
        F.sum(when(col("label") == stats.label, col("count")).otherwise(0))
        for stats in class_stats
    )
    term_counts_df = (
        counts_df.filter("term IS NOT NULL")
        .groupBy("term")
        .agg(array(*count_exprs).alias("seen"))
    )
    features_df = examples_df.withColumn(
        "terms", coalesce(array_compact("terms"), array())
    )
    hash_cols = {f"_terms_{seed}": xxhash64(lit(seed), "terms") for seed in (0, 1)}
    terms_df = features_df.select("terms").distinct().withColumns(hash_cols)
    terms_df = terms_df.select(*hash_cols, explode_outer("terms").alias("term"))
    score_exprs = (
        score_class(index, stats.n_examples, stats.n_uses)
        for index, stats in enumerate(class_stats)
    )
    best_position = expr("int(array_position(scores, array_max(scores)))")
    # A list's terms are spread across partitions, so partial aggregation before the shuffle would only waste memory.
    predictions_df = (
        lookup(terms_df, disable_broadcast(term_counts_df), ["term"])
        .select(*hash_cols, "seen")
        .repartition(*hash_cols)
        .groupBy(*hash_cols)
        .agg(array(*score_exprs).alias("scores"))
        .select(
            *hash_cols,
            element_at(
                lit([stats.label for stats in class_stats]), best_position
            ).alias("predicted"),
            expr(
                "bround(1 / aggregate(scores, 0D, (sum, x) -> sum + exp(x - array_max(scores))), 6) AS confidence"
            ),
        )
    )
    return lookup(
        features_df.withColumns(hash_cols).drop("terms"),
        disable_broadcast(predictions_df),
        list(hash_cols),
    ).drop(*hash_cols)


def with_null_predictions(examples_df: DataFrame) -> DataFrame:
    """Return null predictions with the same schema as :func:`predict`, for when there is no training data."""
    return examples_df.drop("terms").selectExpr(
        "*", "string(NULL) AS predicted", "double(NULL) AS confidence"
    )


def compute_accuracy(
    scored_df: DataFrame, *group_cols: str, **predictions: Column
) -> DataFrame:
    """Compute the accuracy of each prediction column on the labelled holdout rows."""
    accuracy_exprs = (
        avg((prediction == col("label")).cast("int")).alias(name)
        for name, prediction in predictions.items()
    )
    return (
        scored_df.filter("held_out AND label IS NOT NULL")
        .groupBy(*group_cols)
        .agg(count("*").alias("n_labelled"), *accuracy_exprs)
    )
