"""Compute document perplexity under a Kneser-Ney model trained on the corpus itself or on a reference corpus.

Bigram counts and word statistics grow with the corpus, so they are sharded rather than pruned or broadcast:

1. Documents are encoded into blocks of word ids. Each block pre-aggregates its bigrams and sends each distinct one
   once to the shard that owns its hash range, so frequent bigrams do not become hot keys.
2. Each shard merges its input into one sorted array of hashes with counts, and responds to every block
   with the corpus counts of its bigrams. It elects one block as the representative for each bigram.
3. Each block computes word statistics from the bigrams it represents. These statistics are sent to shards,
   merged and returned in the same way.
4. Each block is cogrouped with both sets of responses and scores its documents.

Only one original per duplicate group is counted, so blocks subtract the bigrams of the other rows. Exact duplicates
share a score. A near-duplicate is scored in a pair block, where it is stored next to the original to be left out.

Arrays are shuffled in compressed form, and :mod:`modelyard.llm.sharded_counts` keeps them long regardless of the
shard count. The text itself is never shuffled. A stored model consists of the shards' sorted arrays. To score with it,
these arrays are sent to the shards along with the blocks' queries, whose own counts are set to zero.

Hashes compress poorly, so each step would write roughly the size of the corpus to disk. Steps therefore run in
passes, each over a subset of the blocks or hash ranges, and shuffle files are cleaned up between passes.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    exp,
    expr,
    isnotnull,
    isnull,
    lit,
    octet_length,
    pmod,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.pandas.group_ops import PandasCogroupedOps
from pyspark.sql.pandas.types import from_arrow_type, to_arrow_schema
from pyspark.sql.types import StructType
from xxhash import xxh64_intdigest

from modelyard.llm import kneser_ney
from modelyard.llm.columns import to_arrow_array, iter_chunks, to_utf8_bytes
from modelyard.llm.copies import find_duplicate_groups, compute_minhash_signatures
from modelyard.llm.kneser_ney import N_WORD_STATS, Bigrams, SmoothingParams
from modelyard.llm.sharded_counts import (
    REQUEST_SCHEMA,
    TOTALS_SCHEMA,
    AggregationTree,
    decode_response_counts,
    pack,
    pack_sorted,
    unpack,
    unpack_sorted,
)
from modelyard.llm.words import VERBATIM, Words, run_starts
from modelyard.operators.frames import union_all
from modelyard.operators.joins import lookup
from modelyard.scratch import materialize, temporary_tables

BLOCK_WORDS = 2_000_000
BLOCK_ROWS = 100_000
TEXT_BYTES_PER_SHARD = 32 << 20
MIN_SHARDS = 6
MAX_PASSES = 4

_TALLIES_PER_SUM = 32
_STORED_MODEL_ID = -1
_TEXT_BYTES_PER_STORED_BYTE = 4
_MAX_EXPONENT = 700
_WORDS_PER_STEP = 1 << 15
_INPUT_CHANGED_MESSAGE = (
    "The documents changed between counting and scoring; write them to a table first."
)
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# The model's two n-gram orders.
_WORDS, _BIGRAMS = 1, 2

# A batch of documents with their word hashes, and the schema of an encoded block.
_TokenizedBatch = tuple[pa.RecordBatch, np.ndarray]
_ENCODED_SCHEMA = "keys binary, vocabulary binary, classes binary, ranks binary"

# A function that computes metrics for a chunk of texts, and the struct type of each text's result.
TextMetrics = tuple[Callable[[list[bytes]], dict], pa.StructType]
WORD_COUNT: TextMetrics = lambda texts: {
    "n_words": Words.of(texts, VERBATIM).counts
}, pa.struct({"n_words": pa.int64()})


class _Pass(NamedTuple):
    """One of ``n_waves`` passes, each covering an equal share of the blocks or hash ranges."""

    number: int = 0
    n_waves: int = 1

    def of(self, rows: DataFrame, column: str) -> DataFrame:
        return rows.where(pmod(column, lit(self.n_waves)) == self.number)

    def meet(self, words: DataFrame, rows: DataFrame, block: str) -> PandasCogroupedOps:
        """Cogroup each block in this pass with the rows that reference it in the column named by ``block``."""
        return (
            self.of(words, "block")
            .groupBy("block")
            .cogroup(self.of(rows, block).groupBy(block))
        )


def train_model(docs: DataFrame, path: str) -> DataFrame:
    """Count all bigrams in ``text``, write the sorted hash arrays to a new directory, and return the model."""
    bigram_tree, word_tree = _build_counting_trees(_count_text_bytes(docs))
    blocks = _build_blocks(docs.select("text"), WORD_COUNT).persist(
        StorageLevel.MEMORY_ONLY
    )
    try:
        queries = _build_bigram_queries(
            _select_block_words(blocks), bigram_tree, _Pass(), weight=1
        )
        bigram_counts, _ = bigram_tree.answer(queries, _summarize_bigram_counts)
        word_stats = word_tree.totals(
            _build_word_queries(
                _select_block_words(blocks), bigram_counts, word_tree, _Pass(), weight=1
            )
        )
        _union_ngram_orders(word_stats, bigram_tree.totals(queries)).write.parquet(path)
    finally:
        blocks.unpersist()
    return load_model(docs.sparkSession, path)


def load_model(spark: SparkSession, path: str) -> DataFrame:
    """Load a model saved by :func:`train_model`. A model trained on an empty corpus is uniform over words."""
    model = spark.read.schema(f"{TOTALS_SCHEMA}, order int").parquet(path)
    if not model.where(isnull("order")).isEmpty():
        raise ValueError(
            f"The model in {path} is not keyed by 64-bit hashes; train it again."
        )
    return model


def compute_perplexities(
    docs: DataFrame, measures: TextMetrics = WORD_COUNT, model: DataFrame | None = None
) -> DataFrame:
    """Return ``docs`` with ``text`` replaced by ``perplexity``, which is null for texts with no words.

    Each word is predicted from the previous one, using ``model`` if given or else a model of the rest of the corpus,
    which counts each duplicate group once and excludes the text's own group. Standalone punctuation is predicted
    too, but the mean is per word, so separators cannot make a list look fluent.

    ``n_copies`` is the number of rows in the text's duplicate group, including itself.
    The fields of ``measures`` are also added; computing them here avoids a second Python worker per task.
    """
    with _eager_shuffle_cleanup(docs.sparkSession):
        return _compute_perplexities(
            docs.drop("perplexity", "n_copies", *measures[1].names), measures, model
        )


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete each step's shuffle files once its table is written, without waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def _compute_perplexities(
    docs: DataFrame, measures: TextMetrics, model: DataFrame | None
) -> DataFrame:
    train_on_input = model is None
    n_bytes = _count_text_bytes(docs) + (
        0 if train_on_input else _estimate_equivalent_text_bytes(model)
    )
    (bigram_tree, word_tree), passes = _build_counting_trees(n_bytes), _plan_passes(
        n_bytes
    )

    # All consumers must see the same blocks. Caching fixes the partitioning, and an evicted or lost
    # partition is recomputed into the same blocks because it is sorted first.
    blocks = _build_blocks(docs, measures).persist(StorageLevel.MEMORY_ONLY)
    try:
        duplicates = find_duplicate_groups(
            blocks.selectExpr("struct(block, place) AS row", "key", "bands")
        ).select("row.*", "*")
        with temporary_tables(docs.sparkSession) as materialize_temp:
            duplicate_data = union_all(
                materialize_temp(
                    _extract_duplicates(
                        _select_block_words(blocks), duplicates, bigram_tree, pass_
                    )
                )
                for pass_ in passes
            )
            retractions, pair_blocks = _separate_duplicates(duplicate_data)
            words = _select_block_words(blocks).unionByName(pair_blocks)

            count_updates = (
                retractions
                if train_on_input
                else _stored_model_to_queries(model, _BIGRAMS, bigram_tree)
            )
            bigram_queries = (
                _build_bigram_queries(words, bigram_tree, pass_, int(train_on_input))
                for pass_ in passes
            )
            bigram_queries = (
                queries.union(pass_.of(count_updates, "range"))
                for queries, pass_ in zip(bigram_queries, passes)
            )
            bigram_counts, bigram_summary = _run_queries(
                bigram_tree, bigram_queries, _summarize_bigram_counts
            )

        with temporary_tables(docs.sparkSession) as materialize_temp:
            word_queries = union_all(
                materialize_temp(
                    _build_word_queries(
                        words, bigram_counts, word_tree, pass_, int(train_on_input)
                    )
                )
                for pass_ in passes
            )
            if not train_on_input:
                word_queries = word_queries.union(
                    _stored_model_to_queries(model, _WORDS, word_tree)
                )
            word_stats, word_summary = _run_queries(
                word_tree,
                (pass_.of(word_queries, "range") for pass_ in passes),
                _summarize_word_counts,
            )
        smoothing = SmoothingParams.of(bigram_summary, word_summary)

        def score(rows: pa.Table, block_responses: pa.Table) -> pa.Table:
            return _score_block(rows, block_responses, smoothing, train_on_input)

        skipped = duplicates.where("NOT stands OR key != first").selectExpr(
            "block AS sender", "place AS skipped"
        )
        responses = _union_ngram_orders(word_stats, bigram_counts).unionByName(
            skipped, allowMissingColumns=True
        )
        scores = union_all(
            materialize(
                pass_.meet(words, responses, "sender").applyInArrow(
                    score, "key long, surprisal double"
                )
            )
            for pass_ in passes
        )
        scored_df = lookup(
            blocks.select("record", "measures", "n_words", "key"), scores, ["key"]
        )
        scored_df = lookup(
            scored_df, duplicates.where("stands").select("key", "n_copies"), ["key"]
        ).fillna(1, ["n_copies"])
        exponent = expr(f"least(surprisal / greatest(n_words, 1), {_MAX_EXPONENT})")
        scored_df = scored_df.withColumn(
            "perplexity", when(isnotnull("surprisal"), exp(exponent))
        )
        return materialize(
            scored_df.select("record.*", "measures.*", "n_copies", "perplexity").drop(
                "text"
            )
        )
    finally:
        blocks.unpersist()


def _count_text_bytes(docs: DataFrame) -> int:
    return docs.agg(F.sum(octet_length("text"))).first()[0] or 0


def _estimate_equivalent_text_bytes(model: DataFrame) -> int:
    """Estimate how many bytes of text would put the same load on the shards as ``model``."""
    return _TEXT_BYTES_PER_STORED_BYTE * _count_text_bytes(
        model.withColumnRenamed("gaps", "text")
    )


def _build_counting_trees(n_bytes: int) -> tuple[AggregationTree, AggregationTree]:
    """Build the aggregation trees for bigram counts and word statistics."""
    tree = AggregationTree.of(
        kneser_ney.N_HASHES, max(MIN_SHARDS, math.ceil(n_bytes / TEXT_BYTES_PER_SHARD))
    )
    return replace(tree, elects=True), replace(tree, width=N_WORD_STATS)


def _plan_passes(n_bytes: int) -> list[_Pass]:
    n_passes = min(MAX_PASSES, 1 + n_bytes // TEXT_BYTES_PER_SHARD)
    return [_Pass(index, n_passes) for index in range(n_passes)]


def _run_queries(
    tree: AggregationTree,
    queries_by_pass: Iterator[DataFrame],
    summarize: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> tuple[DataFrame, np.ndarray]:
    """Return the query responses and the sum of all shard summaries. Passes must cover disjoint hash ranges."""
    responses, summaries = zip(
        *(tree.answer(queries, summarize) for queries in queries_by_pass)
    )
    return union_all(responses), _sum_of(union_all(summaries), tree.n_shards)


def _union_ngram_orders(word_stats: DataFrame, bigram_counts: DataFrame) -> DataFrame:
    return word_stats.withColumn("order", lit(_WORDS)).union(
        bigram_counts.withColumn("order", lit(_BIGRAMS))
    )


def _build_blocks(docs: DataFrame, measures: TextMetrics) -> DataFrame:
    """Return one ``record, measures, block, place`` row per document. A block's first row holds all of its words."""
    record = struct("*").withField("text", xxhash64("text"))
    text = col("text").cast("string")
    records_df = docs.select(
        record.alias("record"), text.alias("text"), xxhash64(text).alias("key")
    )
    record_schema = StructType([records_df.schema["record"]]).add(
        "measures", from_arrow_type(measures[1])
    )
    block_schema = StructType.fromDDL(
        f"n_words long, key long, bands array<long>, block long, place long, {_ENCODED_SCHEMA}"
    )
    schema = StructType([*record_schema, *block_schema])
    sorted_df = records_df.sortWithinPartitions(xxhash64(to_json("record")))
    return sorted_df.mapInArrow(
        lambda batches: _encode_blocks(
            _gather_blocks(_tokenize_chunks(batches, measures))
        ),
        schema,
    )


def _encode_blocks(blocks: Iterator[_TokenizedBatch]) -> Iterator[pa.RecordBatch]:
    for index, (records, hashes) in enumerate(blocks):
        block_id = (
            xxh64_intdigest(hashes, seed=TaskContext.get().partitionId() << 32 | index)
            >> 1
        )
        null_padding = [None] * (len(records) - 1)
        yield pa.record_batch(
            {
                **dict(zip(records.schema.names, records.columns)),
                "block": np.full(len(records), block_id),
                "place": np.arange(len(records)),
                **{
                    name: [packed, *null_padding]
                    for name, packed in _encode_block(records, hashes).items()
                },
            }
        )


def _tokenize_chunks(
    batches: Iterator[pa.RecordBatch], measures: TextMetrics
) -> Iterator[_TokenizedBatch]:
    compute_metrics, metrics_type = measures
    for batch in batches:
        for chunk in iter_chunks(batch["text"]):
            texts = to_utf8_bytes(batch["text"][chunk])
            hashes, n_words = kneser_ney.hash_words(texts)
            records = {
                "record": batch["record"][chunk],
                "measures": to_arrow_array(compute_metrics(texts), metrics_type),
                "n_words": n_words,
                "key": batch["key"][chunk],
                "bands": compute_minhash_signatures(texts),
            }
            yield pa.record_batch(records), hashes


def _gather_blocks(chunks: Iterator[_TokenizedBatch]) -> Iterator[_TokenizedBatch]:
    records, hashes = [], []
    for chunk_records, chunk_hashes in chunks:
        records.append(chunk_records)
        hashes.append(chunk_hashes)
        if sum(map(len, hashes)) >= BLOCK_WORDS or sum(map(len, records)) >= BLOCK_ROWS:
            block = pa.concat_batches(records), np.concatenate(hashes)
            records, hashes = [], []
            yield block
    if records:
        yield pa.concat_batches(records), np.concatenate(hashes)


def _encode_block(records: pa.RecordBatch, hashes: np.ndarray) -> dict[str, bytes]:
    """Encode a block as text keys, a sorted vocabulary, each entry's frequency class, and words as ranks by class.

    Frequent words get small ranks, which compress well.
    """
    encoded = pc.dictionary_encode(pa.array(hashes))
    unique_hashes = encoded.dictionary.to_numpy()
    indices = encoded.indices.to_numpy()
    hash_order = np.argsort(unique_hashes)
    frequency_classes = np.log2(np.bincount(indices)[hash_order]).astype(np.int64)
    ranks = np.empty_like(hash_order)
    ranks[hash_order[np.argsort(-frequency_classes, kind="stable")]] = np.arange(
        len(ranks)
    )
    return {
        "keys": pack(records["key"].to_numpy()),
        "vocabulary": pack_sorted(unique_hashes[hash_order]),
        "classes": pack(frequency_classes),
        "ranks": pack(ranks[indices]),
    }


def _decode_block(
    rows: pa.RecordBatch | pa.Table, row_index: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's sorted vocabulary and its words as indices into that vocabulary."""
    rank_to_id = np.argsort(
        -unpack(rows["classes"][row_index].as_py()), kind="stable"
    ).astype(np.int32)
    return (
        unpack_sorted(rows["vocabulary"][row_index].as_py()),
        rank_to_id[unpack(rows["ranks"][row_index].as_py())],
    )


def _select_block_words(blocks: DataFrame) -> DataFrame:
    return blocks.where("place = 0").selectExpr(
        "block", "keys", "vocabulary", "classes", "ranks", "false AS paired"
    )


def _extract_duplicates(
    words: DataFrame, duplicates: DataFrame, tree: AggregationTree, pass_: _Pass
) -> DataFrame:
    """Extract each block's count retractions and the word hashes of texts to pair, for :func:`_separate_duplicates`."""
    schema = StructType.fromDDL(
        f"{REQUEST_SCHEMA}, key long, first long, hashes binary"
    )
    arrow_schema = to_arrow_schema(schema)

    def extract(rows: pa.Table, members: pa.Table) -> pa.Table:
        if not len(rows):
            raise RuntimeError(_INPUT_CHANGED_MESSAGE)
        vocabulary, word_ids = _decode_block(rows, 0)
        texts = np.split(
            vocabulary[word_ids], np.flatnonzero(word_ids == kneser_ney.TEXT_START)[1:]
        )
        duplicate_texts = [np.zeros(0, np.uint64)]
        pair_members = []
        for member in members.to_pylist():
            if not member["stands"] or member["key"] != member["first"]:
                duplicate_texts.append(texts[member["place"]])
            if member["stands"] and member["n_texts"] > 1:
                pair_members.append(
                    {**member, "hashes": texts[member["place"]].tobytes()}
                )
        hashes, counts = np.unique(
            kneser_ney.hash_bigrams(np.concatenate(duplicate_texts)), return_counts=True
        )
        retractions = (
            tree.ask(~rows["block"][0].as_py(), hashes, -counts).to_pylist()
            if len(hashes)
            else []
        )
        return pa.Table.from_pylist([*retractions, *pair_members], arrow_schema)

    return pass_.meet(words, duplicates, "block").applyInArrow(extract, schema)


def _separate_duplicates(duplicate_data: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the queries that subtract the bigrams of all duplicates except the originals, and the pair blocks."""
    originals = duplicate_data.where("key = first").selectExpr(
        "first", "hashes AS original"
    )
    pairs = lookup(duplicate_data.where("key != first"), originals, ["first"], "inner")
    pairs = pairs.selectExpr("key", "hashes || original AS hashes").mapInArrow(
        _encode_pair_blocks, f"block long, {_ENCODED_SCHEMA}"
    )
    retractions = duplicate_data.where("sender IS NOT NULL").drop(
        "key", "first", "hashes"
    )
    return retractions, materialize(pairs).withColumn("paired", lit(True))


def _encode_pair_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    chunks = (
        (
            batch.select(["key"])[chunk],
            np.frombuffer(b"".join(batch["hashes"][chunk].to_pylist()), np.uint64),
        )
        for batch in batches
        for chunk in iter_chunks(batch["hashes"])
    )
    for records, hashes in _gather_blocks(chunks):
        encoded = _encode_block(records, hashes)
        yield pa.RecordBatch.from_pylist(
            [{"block": xxh64_intdigest(encoded["keys"]) >> 1, **encoded}]
        )


def _build_bigram_queries(
    words: DataFrame, tree: AggregationTree, pass_: _Pass, weight: int
) -> DataFrame:
    """Build queries for each block's distinct bigrams in a pass, scaling counts by ``weight`` (0 for pair blocks)."""
    is_range_in_pass = np.arange(tree.fan_out) % pass_.n_waves == pass_.number

    def build_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index, (block_id, is_paired) in enumerate(
                zip(batch["block"].to_pylist(), batch["paired"].to_pylist())
            ):
                hashes = kneser_ney.hash_bigrams_from_ids(
                    *_decode_block(batch, row_index)
                )
                hashes = hashes.compress(
                    is_range_in_pass.take((hashes // tree.range_span).view(np.int64))
                )
                hashes, counts = np.unique(hashes, return_counts=True)
                if len(hashes):
                    yield from tree.ask(
                        block_id, hashes, counts * (0 if is_paired else weight)
                    ).to_batches()

    return words.mapInArrow(build_queries, REQUEST_SCHEMA)


def _build_word_queries(
    words: DataFrame,
    responses: DataFrame,
    tree: AggregationTree,
    pass_: _Pass,
    weight: int,
) -> DataFrame:
    """Build word queries for each block in a pass, with statistics from its elected bigrams scaled by ``weight``."""

    def build_queries(rows: pa.Table, block_responses: pa.Table) -> pa.Table:
        bigrams, counts, is_elected = _resolve_bigram_counts(rows, block_responses)
        return tree.ask(
            rows["block"][0].as_py(),
            bigrams.vocabulary,
            bigrams.figures(counts * is_elected) * weight,
        )

    return pass_.meet(words, responses, "sender").applyInArrow(
        build_queries, REQUEST_SCHEMA
    )


def _resolve_bigram_counts(
    rows: pa.Table, responses: pa.Table
) -> tuple[Bigrams, np.ndarray, np.ndarray]:
    """Return a block's bigrams, their counts in the model, and a mask of those the block was elected to represent."""
    bigrams = Bigrams.of(*_decode_block(rows, 0)) if len(rows) else None
    counts = decode_response_counts(responses)
    if bigrams is None or len(counts) != len(bigrams.words):
        raise RuntimeError(_INPUT_CHANGED_MESSAGE)
    return bigrams, counts >> 1, (counts & 1).astype(bool)


def _stored_model_to_queries(
    model: DataFrame, order: int, tree: AggregationTree
) -> DataFrame:
    """Convert a stored model's arrays for one n-gram order into queries that receive no response."""

    def build_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for gaps, counts in zip(batch["gaps"], batch["counts"]):
                hashes_and_counts = unpack_sorted(gaps.as_py()), unpack(
                    counts.as_py(), tree.width
                )
                yield from tree.ask(_STORED_MODEL_ID, *hashes_and_counts).to_batches()

    return model.where(col("order") == order).mapInArrow(build_queries, REQUEST_SCHEMA)


def _summarize_bigram_counts(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    return kneser_ney.summarize_counts(counts)


def _summarize_word_counts(hashes: np.ndarray, figures: np.ndarray) -> np.ndarray:
    return kneser_ney.summarize_counts(figures[-1])


def _sum_of(tallies: DataFrame, n_tallies: int) -> np.ndarray:
    """Sum packed count summaries by tree reduction, so only a few partial sums are collected to the driver."""

    def sum_packed(packed_summaries: Iterator[bytes]) -> np.ndarray:
        result = np.zeros(kneser_ney.COUNT_SUMMARY_LENGTH, np.int64)
        for summary in packed_summaries:
            result += unpack(summary)
        return result

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        result = sum_packed(
            summary.as_py() for batch in batches for summary in batch["counts"]
        )
        if result.any():
            yield pa.record_batch({"counts": [pack(result)]})

    partial_sums = tallies.mapInArrow(sum_partition, tallies.schema)
    while n_tallies > _TALLIES_PER_SUM:
        n_tallies = math.ceil(n_tallies / _TALLIES_PER_SUM)
        partial_sums = partial_sums.repartition(n_tallies, "counts").mapInArrow(
            sum_partition, tallies.schema
        )
    return sum_packed(row["counts"] for row in partial_sums.collect())


def _score_block(
    rows: pa.Table, responses: pa.Table, smoothing: SmoothingParams, leave_one_out: bool
) -> pa.Table:
    """Return the ``key`` and ``surprisal`` of each text scored in this block. Surprisal is null if it has no words."""
    bigrams, counts, _ = _resolve_bigram_counts(
        rows, responses.filter(pc.equal(responses["order"], _BIGRAMS))
    )
    word_stats = decode_response_counts(
        responses.filter(pc.equal(responses["order"], _WORDS)), N_WORD_STATS
    )
    keys = unpack(rows["keys"][0].as_py())
    is_paired = rows["paired"][0].as_py()
    row_indices = np.delete(
        np.arange(len(keys)), responses["skipped"].drop_null().to_numpy()
    )
    text_indices = 2 * row_indices if is_paired else row_indices
    chunks = np.split(
        text_indices, run_starts(bigrams.bounds[text_indices] // _WORDS_PER_STEP)[1:]
    )
    chunk_surprisals = [
        smoothing.surprisals(
            bigrams,
            counts,
            word_stats,
            chunk,
            chunk + is_paired if leave_one_out else chunk[:0],
        )
        for chunk in chunks
    ]
    surprisals = pa.array(
        np.concatenate(chunk_surprisals, dtype=float),
        mask=np.diff(bigrams.bounds)[text_indices] == 0,
    )
    return pa.table({"key": keys[row_indices], "surprisal": surprisals})
