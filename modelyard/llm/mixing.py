"""Mix sources to target weights by systematic sampling.

All documents in a source have the same expected number of copies: the source's target divided by its size. A random
offset is added to the running sum of these expectations, and each document is emitted once for every integer
the sum crosses at that document. Documents are sorted by size, so the word count sampled from a source differs
from its target by less than the length of its longest document.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    get,
    isnull,
    least,
    lit,
    map_from_arrays,
    pmod,
    regexp_count,
    row_number,
    shiftright,
    spark_partition_id,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from modelyard.llm.columns import make_unique_column_name, with_struct_fields
from modelyard.operators.joins import lookup
from modelyard.scratch import materialize

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_OFFSET_STEPS = 1_000_000


@dataclass(frozen=True)
class MixtureConfig:
    """Configuration for how much to sample from each source. Sizes and targets are in words.

    Attributes:
        weights: A mapping from source name to weight, where unlisted sources have weight zero, or a
            sequence of weights assigned round-robin to the sources in code point order, nulls last.
        budget: The number of words to sample, as a multiple of the corpus word count.
        max_epochs: The cap on each source's target, as a multiple of its size. Any excess is redistributed
            among the other sources by weight.
        seed: Seeds the sampling offsets and the tie-breaking between documents of equal length.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    max_epochs: float = 2.0
    seed: int = 0

    def __post_init__(self) -> None:
        weights = list(
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.budget, self.max_epochs) < 0:
            raise ValueError(
                "A mixture needs weights, and none of its numbers may be negative"
            )


def mix_corpus(docs: DataFrame, mixture: MixtureConfig) -> DataFrame:
    """Return each row of ``docs``, unchanged, repeated as many times as :func:`plan_mixture` specifies."""
    sampling_col = make_unique_column_name(docs, "draw")
    plan_df = _with_sampling_result(docs, mixture, sampling_col)
    return plan_df.withColumn(
        sampling_col, explode(array_repeat(lit(0), plan_df[sampling_col]["copies"]))
    ).drop(sampling_col)


def plan_mixture(docs: DataFrame, mixture: MixtureConfig) -> DataFrame:
    """Add each document's ``size`` and ``copies``, and the ``source_size`` and ``target`` of its source.

    Requires ``doc_id``, ``source`` and ``text``. Null is treated as its own source, and sources with no
    words are not sampled. The result depends only on the rows and the seed, not on partitioning.
    """
    sampling_col = make_unique_column_name(docs, "draw")
    return with_struct_fields(
        _with_sampling_result(docs, mixture, sampling_col), col(sampling_col)
    ).drop(sampling_col)


def compute_source_targets(sources: DataFrame, mixture: MixtureConfig) -> DataFrame:
    """Add a ``target`` column to a DataFrame with one ``source, source_size`` row per source.

    Sources can have high cardinality (e.g. one per crawled host), so they are never collected onto a single node.
    """
    max_target = col("source_size") * float(mixture.max_epochs)
    weighted_df = _with_weight(sources, mixture.weights).withColumn(
        "ceiling", max_target
    )
    target = least(
        "ceiling", col("weight") * _solve_words_per_weight(weighted_df, mixture)
    )
    return weighted_df.withColumn("target", target).drop("weight", "ceiling")


def _solve_words_per_weight(weighted_df: DataFrame, mixture: MixtureConfig) -> float:
    """Return the words per unit of weight for uncapped sources, after redistributing the excess of capped ones.

    Each iteration collects one row of integer totals per distinct weight, so the result is independent of
    partitioning. The iterations are Newton steps: each halves either the remaining excess or the uncapped weight.
    """
    words_per_weight, prev_n_uncapped = 0.0, None
    while True:
        is_uncapped = col("ceiling") > col("weight") * words_per_weight
        totals_df = weighted_df.groupBy("weight").agg(
            F.sum("source_size").alias("size"),
            F.sum(when(is_uncapped, 0).otherwise(col("source_size"))).alias(
                "full_size"
            ),
            count_if(is_uncapped).alias("n_open"),
        )
        totals = totals_df.collect()
        n_uncapped = sum(row.n_open for row in totals)
        uncapped_weight = math.fsum(row.weight * row.n_open for row in totals)
        if n_uncapped == prev_n_uncapped or not uncapped_weight:
            return words_per_weight
        budget_words = mixture.budget * sum(row.size for row in totals)
        capped_words = mixture.max_epochs * sum(row.full_size for row in totals)
        words_per_weight = max(
            words_per_weight, (budget_words - capped_words) / uncapped_weight
        )
        prev_n_uncapped = n_uncapped


def _with_weight(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    """Materialize the sources and add a ``weight`` column."""
    if isinstance(weights, Mapping):
        named_weights = {
            source: float(weight)
            for source, weight in weights.items()
            if source is not None
        }
        weight_map = map_from_arrays(
            lit(list(named_weights)).cast("array<string>"),
            lit(list(named_weights.values())),
        )
        null_source_weight = when(isnull("source"), float(weights.get(None, 0)))
        weight = coalesce(
            null_source_weight, try_element_at(weight_map, "source"), lit(0.0)
        )
        return materialize(sources).withColumn("weight", weight)

    # Number the rows within each range partition. Only the partition sizes are collected to the driver.
    sort_order = asc_nulls_last("source")
    partitioned_df = materialize(
        sources.repartitionByRange(sort_order).withColumn("range", spark_partition_id())
    )
    sizes = dict(partitioned_df.groupBy("range").count().collect())
    offsets = list(
        accumulate(
            (
                sizes.get(partition_id, 0)
                for partition_id in range(max(sizes, default=0))
            ),
            initial=0,
        )
    )
    source_index = (
        get(lit(offsets), "range")
        + row_number().over(Window.partitionBy("range").orderBy(sort_order))
        - 1
    )
    weight = get(
        lit([float(weight) for weight in weights]),
        (source_index % len(weights)).cast("int"),
    )
    return materialize(partitioned_df.withColumn("weight", weight).drop("range"))


def _exclusive_running_sum(value: Column | str, window: WindowSpec) -> Column:
    return coalesce(
        F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, -1)), lit(0)
    )


def _with_sampling_result(
    docs: DataFrame, mixture: MixtureConfig, output_col: str
) -> DataFrame:
    """Add the sampling result as the struct column ``output_col``. The documents are shuffled once.

    Each source is ordered by document size, then by hash, and split into cells by size and hash range.
    This avoids skew: neither a large source nor a large group of duplicates ends up in a single task.
    """
    doc_hash = xxhash64(lit(mixture.seed), "doc_id", "text")
    range_bits = int(
        docs.sparkSession.conf.get("spark.sql.shuffle.partitions")
    ).bit_length()
    cell = struct(
        struct(col("source").cast("string").alias("source")).alias("line"),
        coalesce(regexp_count("text", lit(_WORD_PATTERN)), lit(0))
        .cast("bigint")
        .alias("size"),
        shiftright(doc_hash, 64 - range_bits).alias("lots"),
    )
    cell_col = make_unique_column_name(docs, "cell")
    hash_col = make_unique_column_name(docs, "lot")
    cells_df = _compute_cell_offsets(
        materialize(docs.select(cell.alias("cell")).groupBy("cell").count()), mixture
    )
    # Match the stored join key's exact type so the join needs no cast and the window can reuse its shuffle.
    cell = cell.cast(cells_df.schema["cell"].dataType)
    joined_df = docs.withColumns({cell_col: cell, hash_col: doc_hash}).join(
        cells_df.toDF(cell_col, output_col), cell_col
    )

    # Decimals keep the running sum exact, so rounding errors cannot add a copy.
    cell_stats = joined_df[output_col]
    position = cell_stats["n_before"] + row_number().over(
        Window.partitionBy(cell_col).orderBy(hash_col)
    )
    running_sum = (
        position.cast("decimal(15,0)") * cell_stats["expected"] + cell_stats["offset"]
    )
    copies = (floor(running_sum) - floor(running_sum - cell_stats["expected"])).cast(
        "int"
    )
    sampling_result = struct(
        *(
            cell_stats[field].alias(field)
            for field in ("size", "source_size", "target")
        ),
        copies.alias("copies"),
    )
    return joined_df.withColumn(output_col, sampling_result).drop(cell_col, hash_col)


def _compute_cell_offsets(
    cell_counts_df: DataFrame, mixture: MixtureConfig
) -> DataFrame:
    """Return each cell with the number of preceding documents in its source and that source's sampling parameters."""
    cells_df = cell_counts_df.select("cell", "cell.*", "count")
    size_counts_df = cells_df.groupBy("line", "size").agg(F.sum("count").alias("count"))
    source_sizes_df = size_counts_df.groupBy("line").agg(
        F.sum(col("size") * col("count")).alias("source_size")
    )
    targets_df = compute_source_targets(
        source_sizes_df.withColumn("source", col("line.source")), mixture
    )
    size_offsets_df = size_counts_df.select(
        "line",
        "size",
        _exclusive_running_sum(
            "count", Window.partitionBy("line").orderBy("size")
        ).alias("n_shorter"),
    )
    cell_offsets_df = cells_df.withColumn(
        "n_earlier",
        _exclusive_running_sum(
            "count", Window.partitionBy("line", "size").orderBy("lots")
        ),
    )
    random_offset = (
        pmod(xxhash64(lit(mixture.seed), "source"), lit(_OFFSET_STEPS)) / _OFFSET_STEPS
    )
    cell_stats = struct(
        "size",
        "source_size",
        "target",
        (col("n_shorter") + col("n_earlier")).alias("n_before"),
        coalesce(try_divide("target", "source_size"), lit(0.0))
        .cast("decimal(20,14)")
        .alias("expected"),
        random_offset.cast("decimal(6,6)").alias("offset"),
    )
    return lookup(
        cell_offsets_df,
        lookup(size_offsets_df, targets_df, ["line"], "inner"),
        ["line", "size"],
        "inner",
    ).select("cell", cell_stats)
