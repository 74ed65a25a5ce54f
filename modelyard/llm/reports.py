"""Reports that run each operator on its full table with the recipe settings, returning one row per input row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    sort_array,
    transform,
)

from modelyard.llm import recipe
from modelyard.llm.decontamination import find_overlaps
from modelyard.llm.license_templates import NOTICES, PHRASES
from modelyard.llm.licenses import scan_licenses
from modelyard.llm.main_text import extract_main_text
from modelyard.llm.mixing import plan_mixture
from modelyard.llm.personal_data import BASE_PARSERS, find_personal_data
from modelyard.llm.quality_classifier import score_quality
from modelyard.llm.quality_rules import evaluate_quality
from modelyard.llm.sharding import write_shards
from modelyard.llm.simhash import cluster_near_duplicates
from modelyard.llm.url_filter import classify_urls
from modelyard.scratch import new_scratch_path


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of words sampled from each document, including repeats, and its source's target."""
    plan = plan_mixture(_read_documents(spark, data_dir, "source"), recipe.MIXTURE)
    n_sampled = col("size") * col("copies")
    return plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        n_sampled.alias("taken"),
        "source",
        "copies",
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's declared licenses and best match score. The base columns count exact phrases only."""
    scanned = scan_licenses(_read_documents(spark, data_dir), (*PHRASES, *NOTICES))
    notices = col("licenses")
    phrases = F.filter(notices, lambda notice: notice["template"] < len(PHRASES))
    return scanned.select(
        "doc_id",
        "n_words",
        _array_length(phrases).alias("n_base"),
        array_min(phrases["word"]).alias("first_word"),
        array_max(phrases["word"]).alias("last_word"),
        _join_sorted_distinct(phrases["label"]).alias("base_labels"),
        _join_sorted_distinct(notices["label"]).alias("labels"),
        coalesce(array_max(notices["score"]), lit(0.0)).alias("score"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality classifier score, predicted label and holdout flag."""
    docs = _read_documents(spark, data_dir)
    predicted = (col("score") >= recipe.MIN_QUALITY_SCORE).cast("int")
    scored = score_quality(docs, recipe.fit_quality_model(spark, docs, data_dir))
    return scored.select(
        "doc_id",
        recipe.is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's metrics and perplexity, and whether it meets the rules and its language's bounds."""
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    results = evaluate_quality(_read_documents(spark, data_dir, "lang"))
    return results.select(
        "doc_id",
        *metric_cols,
        "base_failed",
        "kept",
        "perplexity",
        "min_perplexity",
        "max_perplexity",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's hex SimHash fingerprint and the smallest ID in its near-duplicate cluster."""
    clusters = cluster_near_duplicates(
        _read_documents(spark, data_dir), recipe.NEAR_DUPLICATE_SIMHASH
    )
    return clusters.withColumn(
        "fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0")
    )


def shard_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write shuffled shards to the shared scratch directory and report each document's position, size and checksum.

    ``law`` is always ``rows``, meaning that shards are balanced by document count. Positions are not stable
    when the shard count changes, so ``grown_shard`` is null.
    """
    stored = write_shards(
        _read_documents(spark, data_dir),
        new_scratch_path(spark, "shards"),
        recipe.N_SHARDS,
    )
    text = coalesce("text", lit(""))
    return stored.select(
        "doc_id",
        (octet_length(text).cast("bigint") + 1).alias("size"),
        crc32(text).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document overlap benchmark passages, with a digest of the matched item IDs."""
    overlaps = find_overlaps(
        _read_documents(spark, data_dir),
        recipe.read(spark, data_dir, "benchmark"),
        recipe.BENCHMARK_WINDOW,
    )
    return overlaps.select(
        "doc_id",
        "n_words",
        "n_hit",
        _array_length(col("item_ids")).alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def pii_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII spans as ``kind:start:end``, with counts and a digest for the base PII kinds."""
    base_kinds = [parser.kind for parser in BASE_PARSERS]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans,
                lambda span: concat_ws(":", span["kind"], span["start"], span["end"]),
            ),
            ",",
        )

    return find_personal_data(_read_documents(spark, data_dir)).select(
        "doc_id",
        *(_array_length(filter_spans(kind)).alias(f"n_{kind}") for kind in base_kinds),
        sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the main text of each page and its length in code points."""
    texts = extract_main_text(recipe.read(spark, data_dir, "pages"))
    return texts.select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each page's URL is allowed, and the matching site rule or pattern."""
    classified = classify_urls(recipe.read(spark, data_dir, "pages"), recipe.SITE_RULES)
    return classified.select("page_id", "host", "path", "rule", "verdict", "pattern")


def _read_documents(spark: SparkSession, data_dir: str, *extra_cols: str) -> DataFrame:
    return recipe.read(spark, data_dir, "documents").select(
        "doc_id", "text", *extra_cols
    )


def _array_length(array: Column) -> Column:
    return size(array).cast("bigint")


def _join_sorted_distinct(strings: Column) -> Column:
    return array_join(sort_array(array_distinct(strings)), ",")
