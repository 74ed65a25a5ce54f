"""Score document quality with a weighted k-nearest-neighbours (k-NN) classifier.

Each text is represented as a bag of hashed words and word shapes, weighted by TF-IDF and projected onto the top
singular vectors of the labelled examples. The example embeddings are broadcast. Documents are compared with
all examples in batches, and the nearest neighbours vote with weights that increase with cosine similarity.
"""

from __future__ import annotations

import string
import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, xxhash64

from modelyard.llm.columns import broadcast, apply_batch_udf
from modelyard.llm.words import VERBATIM, Words, mix64, window_hashes

MAX_EXAMPLES = 8192
BLOCK_ROWS = 128

# A word's shape consists of the classes of its first and last bytes, its length class and its repetition class.
_BYTE_GROUPS = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    ".,;:'\"()-",
    string.punctuation,
)
_BYTE_CLASSES = np.array(
    [
        next(
            (i for i, group in enumerate(_BYTE_GROUPS) if chr(code) in group),
            len(_BYTE_GROUPS),
        )
        for code in range(256)
    ]
)
_LENGTH_CLASSES = np.searchsorted([1, 3, 6, 12], np.arange(14))
_SHAPE_DIMS = (len(_BYTE_GROUPS) + 1, len(_BYTE_GROUPS) + 1, 5, 3)
_N_WORD_TERMS = 1024
_N_TERMS = _N_WORD_TERMS + int(np.prod(_SHAPE_DIMS))

# Unit vectors are quantized to multiples of this step. Their dot products are then exact in single precision,
# so a document's score does not depend on which batch it is in.
_QUANTIZATION_STEP = 2.0**-11


@dataclass(frozen=True)
class QualityModel:
    """A k-NN model over labelled examples embedded in a latent space.

    Attributes:
        idf: The inverse document frequency of each term.
        basis: The projection matrix from terms to the latent space.
        vectors, labels: A unit vector and a label between 0 and 1 for each example.
        n_neighbours: The number of neighbours that vote. Examples tied with the last neighbour also vote.
        sharpness: The exponent applied to cosine similarity to weight a vote. Negative similarities get zero weight.
    """

    idf: np.ndarray
    basis: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    n_neighbours: int
    sharpness: float

    def embed(self, texts: list[bytes]) -> np.ndarray:
        """Return each text's unit-length embedding, or zeros if it shares no terms with the examples."""
        return _project(
            _apply_tfidf(compute_term_frequencies(texts), self.idf), self.basis
        )

    def score(self, texts: list[bytes]) -> np.ndarray:
        """Return the weighted mean label of each text's nearest neighbours."""
        scores = np.full(len(texts), self.labels.mean() if len(self.labels) else 0.5)
        if len(self.labels):
            similarities = self.embed(texts) @ self.vectors.T
            kth = max(0, len(self.labels) - self.n_neighbours)
            thresholds = np.maximum(
                np.partition(similarities, kth, axis=1)[:, [kth]], _QUANTIZATION_STEP**2
            )
            text_indices, neighbour_indices = np.nonzero(similarities >= thresholds)
            weights = (
                similarities[text_indices, neighbour_indices].astype(float)
                ** self.sharpness
            )
            weight_sums = np.bincount(text_indices, weights, len(texts))
            np.divide(
                np.bincount(
                    text_indices, weights * self.labels[neighbour_indices], len(texts)
                ),
                weight_sums,
                scores,
                where=weight_sums > 0,
            )
        return np.where([bool(text.strip()) for text in texts], scores, 0.0)


def fit(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    n_dimensions: int = 48,
    n_neighbours: int = 15,
    sharpness: float = 4.0,
) -> QualityModel:
    """Fit a model from ``labels``, which contains ``doc_id`` and a ``label`` of 1 for good or 0 for bad.

    At most ``max_examples`` labelled documents are sampled by a hash of their id. This bounds the data collected to
    the driver (up to about 3 KB per example) and the broadcast size. Null labels and labels with no matching document
    are ignored, multiple labels for one id are averaged, and an id with multiple texts counts as one example.
    """
    mean_labels_df = (
        labels.filter("label IS NOT NULL")
        .groupBy("doc_id")
        .agg(avg("label").alias("label"))
    )
    sample_df = (
        mean_labels_df.join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id"))
        .limit(max_examples)
    )
    compressed_terms = apply_batch_udf(
        lambda texts: [
            zlib.compress(row, 1) for row in compute_term_frequencies(texts)
        ],
        pa.binary(),
        "text",
    )
    examples = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sample_df), "doc_id")
        .select("doc_id", "label", compressed_terms.alias("terms"))
        .groupBy("doc_id", "label")
        .agg(F.max("terms").alias("terms"))
        .collect()
    )
    examples.sort()
    frequencies = np.empty((len(examples), _N_TERMS), np.float16)
    for row, example in zip(frequencies, examples):
        row[:] = np.frombuffer(zlib.decompress(example.terms), np.float16)
    idf = 1 + np.log(
        (1 + len(frequencies)) / (1 + np.count_nonzero(frequencies, axis=0)),
        dtype=np.float32,
    )
    tfidf = _apply_tfidf(frequencies, idf)
    basis = _top_singular_vectors(tfidf, n_dimensions)
    vectors = np.concatenate(
        [
            _project(batch, basis)
            for batch in np.array_split(tfidf, 1 + len(tfidf) // BLOCK_ROWS)
        ]
    )
    return QualityModel(
        idf,
        basis,
        vectors,
        np.array([example.label for example in examples]),
        n_neighbours,
        sharpness,
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add a ``score`` from 0 to 1 that depends only on ``text``. Requires no shuffle.

    A text with no words scores 0. A text with no similar examples gets the examples' mean label, or 0.5 if
    the model has no examples.
    """
    return docs.withColumn("score", _build_score_column(docs, model))


def drop_low_quality(
    docs: DataFrame, model: QualityModel, min_score: float
) -> DataFrame:
    """Return the rows, unchanged, whose :func:`score_quality` score is at least ``min_score``."""
    return docs.filter(_build_score_column(docs, model) >= min_score)


def compute_term_frequencies(texts: list[bytes]) -> np.ndarray:
    """Return the square root of each term's relative frequency in each text. Word terms precede shape terms."""
    words = Words.of(texts, VERBATIM)
    hashes = words.hashes()
    text_indices = words.owners()
    data = np.frombuffer(words.data, np.uint8)
    shape_features = (
        _BYTE_CLASSES[data[words.starts]],
        _BYTE_CLASSES[data[words.ends - 1]],
        _LENGTH_CLASSES.take(words.ends - words.starts, mode="clip"),
        _classify_repetition(hashes ^ mix64(text_indices.view(np.uint64))),
    )
    term_ids = np.stack(
        [
            (hashes % np.uint64(_N_WORD_TERMS)).view(np.int64),
            _N_WORD_TERMS + np.ravel_multi_index(shape_features, _SHAPE_DIMS),
        ]
    )
    counts = np.bincount(
        (term_ids + text_indices * _N_TERMS).ravel(), minlength=len(texts) * _N_TERMS
    ).reshape(-1, _N_TERMS)
    return np.sqrt(counts / np.maximum(words.counts, 1)[:, None]).astype(np.float16)


def _classify_repetition(hashes: np.ndarray) -> np.ndarray:
    """Classify each word as 2 if it repeats the previous word, else 1 if it ends a repeated trigram, else 0.

    The same word must have different hashes in different texts.
    """
    classes = np.zeros(len(hashes), np.int64)
    _, trigram_ids, counts = np.unique(
        window_hashes(hashes, 3), return_inverse=True, return_counts=True
    )
    classes[2:] = counts[trigram_ids] > 1
    classes[1:][hashes[1:] == hashes[:-1]] = 2
    return classes


def _build_score_column(docs: DataFrame, model: QualityModel) -> Column:
    broadcast_model = broadcast(docs.sparkSession, model)
    return apply_batch_udf(
        lambda texts: broadcast_model.value.score(texts),
        pa.float64(),
        "text",
        max_rows=BLOCK_ROWS,
    )


def _normalise(vectors: np.ndarray) -> np.ndarray:
    """L2-normalise the rows in place. All-zero rows are left unchanged."""
    vectors /= np.maximum(np.sqrt(np.einsum("ij,ij->i", vectors, vectors)), 1e-6)[
        :, None
    ]
    return vectors


def _apply_tfidf(frequencies: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Return TF-IDF vectors, normalising word and shape terms separately so that they carry equal weight."""
    tfidf = frequencies * idf
    _normalise(tfidf[:, :_N_WORD_TERMS])
    _normalise(tfidf[:, _N_WORD_TERMS:])
    return tfidf


def _project(tfidf: np.ndarray, basis: np.ndarray) -> np.ndarray:
    return (
        np.rint(_normalise(tfidf.astype(float) @ basis) / _QUANTIZATION_STEP)
        * _QUANTIZATION_STEP
    ).astype(np.float32)


def _top_singular_vectors(matrix: np.ndarray, n_components: int) -> np.ndarray:
    """Return the top right singular vectors as columns, using subspace iteration (Halko, Martinsson and Tropp, 2011)."""
    subspace = np.random.default_rng(0).standard_normal(
        (matrix.shape[1], n_components + 16), np.float32
    )
    for _ in range(4):
        subspace, _ = np.linalg.qr(matrix.T @ (matrix @ subspace))
    _, _, rotation = np.linalg.svd(matrix @ subspace, full_matrices=False)
    return (subspace @ rotation[:n_components].T).astype(float)
