"""Vectorized interpolated bigram model with modified Kneser-Ney smoothing (Chen and Goodman, 1998).

Words and bigrams are keyed by 64-bit hashes. Bigram counts and word statistics are stored in arrays that are
sorted by hash and grow with the corpus. Scoring a batch of texts requires only the entries that batch uses.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from modelyard.llm.words import ALPHANUMERIC, VERBATIM, Words, expand_ranges, mix64

N_HASHES = 1 << 64

# The minimum hash value, so it is also the first ID in every sorted vocabulary.
TEXT_START = 0

# The lowest-order distribution is uniform over the vocabulary plus this many out-of-vocabulary words.
UNSEEN_WORDS = 1 << 20

# Per-word statistics: occurrences as a context, the numbers of distinct successors seen 1, 2 and 3+ times,
# and the continuation count (number of distinct predecessors).
N_WORD_STATS = 5
COUNT_SUMMARY_LENGTH = 6

# Fallback discounts for counts of 0, 1, 2 and 3+, used when the corpus is too small or atypical to estimate them.
_DEFAULT_DISCOUNTS = (0.0, 0.5, 1.0, 1.5)


def hash_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Tokenize on whitespace and hash each word, inserting ``TEXT_START`` before each text.

    Return the hashes and, for each text, the number of words that contain a letter or digit.
    """
    words = Words.of(texts, VERBATIM)
    has_alphanumeric = np.logical_or.reduceat(
        np.frombuffer(words.data.translate(ALPHANUMERIC), np.uint8) != ord(" "),
        words.starts,
    )
    hashes = np.insert(
        np.maximum(words.hashes(), np.uint64(1)), words.bounds[:-1], TEXT_START
    )
    return hashes, np.bincount(words.owners()[has_alphanumeric], minlength=len(texts))


def hash_bigrams(hashes: np.ndarray) -> np.ndarray:
    """Hash the bigram ending at each word in the output of :func:`hash_words`."""
    return (mix64(~hashes[:-1]) + hashes[1:])[hashes[1:] != TEXT_START]


def hash_bigrams_from_ids(vocabulary: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Compute :func:`hash_bigrams` for ``vocabulary[ids]``, mixing each distinct word hash only once."""
    hashes = mix64(~vocabulary).take(ids[:-1])
    hashes += vocabulary.take(ids[1:])
    return hashes[ids[1:] != TEXT_START]


@dataclass(frozen=True)
class Bigrams:
    """The distinct bigrams in a batch of texts.

    Attributes:
        vocabulary: Sorted word hashes. A word ID is an index into this array.
        contexts, words: First and second word ID of each bigram, ordered by bigram hash.
        sequence: Index of the bigram ending at each word of the texts.
        bounds: Text offsets. Text ``i`` is ``sequence[bounds[i] : bounds[i + 1]]``.
    """

    vocabulary: np.ndarray
    contexts: np.ndarray
    words: np.ndarray
    sequence: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, vocabulary: np.ndarray, ids: np.ndarray) -> Bigrams:
        """Build from the distinct :func:`hash_words` hashes and each token's index into them."""
        hashes, sequence = np.unique(
            hash_bigrams_from_ids(vocabulary, ids), return_inverse=True
        )
        contexts, words = np.empty((2, len(hashes)), np.int32)
        is_word = ids[1:] != TEXT_START
        contexts[sequence], words[sequence] = ids[:-1][is_word], ids[1:][is_word]
        starts = np.append(np.flatnonzero(ids == TEXT_START), len(ids))
        return cls(
            vocabulary,
            contexts,
            words,
            sequence.astype(np.int32),
            starts - np.arange(len(starts)),
        )

    def of_texts(
        self, text_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Count bigrams per text, returning parallel arrays of index into ``text_ids``, bigram index and count."""
        text_indices, positions = expand_ranges(
            self.bounds[text_ids], self.bounds[text_ids + 1]
        )
        pairs, counts = np.unique(
            text_indices << 32 | self.sequence[positions], return_counts=True
        )
        return pairs >> 32, pairs & 0xFFFFFFFF, counts

    def figures(self, counts: np.ndarray) -> np.ndarray:
        """Compute these bigrams' contribution to the word statistics. Each count must be the full count or zero."""
        size = len(self.vocabulary)
        occurrences = np.zeros(size, np.int64)
        np.add.at(occurrences, self.contexts, counts)
        bucket_masks = (counts == 1, counts == 2, counts > 2)
        successor_counts = [
            np.bincount(self.contexts[mask], minlength=size) for mask in bucket_masks
        ]
        return np.stack(
            [
                occurrences,
                *successor_counts,
                np.bincount(self.words[counts > 0], minlength=size),
            ]
        )


def summarize_counts(counts: np.ndarray) -> np.ndarray:
    """Return a histogram of the counts (1, 2, 3, 4 and 5+) followed by their sum. Summaries are additive."""
    return np.append(np.bincount(np.minimum(counts, 5), minlength=6)[1:], counts.sum())


def estimate_discounts(counts_of_counts: np.ndarray) -> np.ndarray:
    """Estimate discounts for counts of 0, 1, 2 and 3+ from the numbers of n-grams seen 1, 2, 3 and 4 times."""
    if counts_of_counts.all():
        count = np.arange(1, 4)
        n = counts_of_counts.astype(float)
        estimates = count - (count + 1) * n[0] / (n[0] + 2 * n[1]) * n[1:] / n[:-1]
        if (estimates > 0).all():
            return np.append(0.0, estimates)
    return np.array(_DEFAULT_DISCOUNTS)


@dataclass(frozen=True)
class SmoothingParams:
    """Global model parameters shared by all words and bigrams.

    Attributes:
        n_words, n_bigrams: Numbers of distinct words and bigrams in the model.
        unigram_reserve: Unigram discount mass, i.e. the sum of the discounts over all words.
    """

    n_words: int
    n_bigrams: int
    unigram_reserve: float
    bigram_discounts: np.ndarray
    unigram_discounts: np.ndarray

    @classmethod
    def of(
        cls, bigram_summary: np.ndarray, word_summary: np.ndarray
    ) -> SmoothingParams:
        """Build from the :func:`summarize_counts` results for all bigram counts and all continuation counts."""
        unigram_discounts = estimate_discounts(word_summary[:4])
        mass = word_summary[:5] @ unigram_discounts.take(np.arange(1, 6), mode="clip")
        return cls(
            int(word_summary[:5].sum()),
            int(word_summary[5]),
            float(mass),
            estimate_discounts(bigram_summary[:4]),
            unigram_discounts,
        )

    def probabilities(
        self,
        counts: np.ndarray,
        context_stats: np.ndarray,
        word_stats: np.ndarray,
        n_removed_bigrams: np.ndarray | int = 0,
        removed_mass: np.ndarray | int = 0,
    ) -> np.ndarray:
        """Compute ``P(word | context)`` for each bigram from its count and the statistics of its two words.

        When a text is held out, the last two arguments are subtracted from ``n_bigrams`` and ``unigram_reserve``.
        """
        total = self.n_bigrams - n_removed_bigrams
        mass = self.unigram_reserve - removed_mass
        unigram = _interpolate(
            word_stats[-1],
            total,
            mass,
            self.unigram_discounts,
            1 / (self.n_words + UNSEEN_WORDS),
        )
        context_mass = sum(
            discount * n
            for discount, n in zip(self.bigram_discounts[1:], context_stats[1:-1])
        )
        return _interpolate(
            counts, context_stats[0], context_mass, self.bigram_discounts, unigram
        )

    def surprisals(
        self,
        bigrams: Bigrams,
        counts: np.ndarray,
        stats: np.ndarray,
        text_ids: np.ndarray,
        holdout_ids: np.ndarray,
    ) -> np.ndarray:
        """Compute each text's negative log-likelihood with the corresponding text in ``holdout_ids`` held out.

        Without leave-one-out scoring, a model would have memorized every gibberish word in its own corpus. Pass an
        empty ``holdout_ids`` for a model of another corpus. Discounts and the uniform distribution are not refitted.
        """
        holdout_rows, holdout_bigrams, holdout_counts = bigrams.of_texts(holdout_ids)
        counts_before = counts[holdout_bigrams]
        counts_after = counts[holdout_bigrams] - holdout_counts
        same_texts = np.array_equal(text_ids, holdout_ids)
        query_rows, query_bigrams, query_counts = (
            (holdout_rows, holdout_bigrams, holdout_counts)
            if same_texts
            else bigrams.of_texts(text_ids)
        )

        def sum_holdout(
            holdout_keys: np.ndarray, query_keys: np.ndarray, *deltas: np.ndarray
        ) -> np.ndarray:
            """Sum each held-out delta by (text, key) and look up the totals for the query keys."""
            pairs = holdout_rows << 32 | holdout_keys
            pairs = (
                pairs
                if same_texts
                else np.concatenate([pairs, query_rows << 32 | query_keys])
            )
            distinct, inverse = np.unique(pairs, return_inverse=True)
            holdout_idx, query_idx = (
                (inverse, inverse)
                if same_texts
                else np.split(inverse, [len(holdout_rows)])
            )
            return np.array(
                [
                    np.bincount(holdout_idx, delta, len(distinct))[query_idx]
                    for delta in deltas
                ],
                np.int64,
            )

        old_buckets = np.minimum(counts_before, 3)
        new_buckets = np.minimum(counts_after, 3)
        successor_deltas = [
            (old_buckets == bucket).astype(float) - (new_buckets == bucket)
            for bucket in (1, 2, 3)
        ]
        contexts = bigrams.contexts[query_bigrams]
        words = bigrams.words[query_bigrams]
        remaining = (
            counts_after
            if same_texts
            else counts[query_bigrams]
            - sum_holdout(holdout_bigrams, query_bigrams, holdout_counts)[0]
        )
        context_stats = stats.take(contexts, axis=1)
        context_stats[:-1] -= sum_holdout(
            bigrams.contexts[holdout_bigrams],
            contexts,
            holdout_counts,
            *successor_deltas,
        )
        word_stats = stats[-1:].take(words, axis=1) - sum_holdout(
            bigrams.words[holdout_bigrams], words, counts_after == 0
        )

        pairs, n_removed = np.unique(
            (holdout_rows << 32 | bigrams.words[holdout_bigrams])[counts_after == 0],
            return_counts=True,
        )
        continuations = stats[-1, pairs & 0xFFFFFFFF]
        discounts = self.unigram_discounts
        removed_mass = discounts.take(continuations, mode="clip") - discounts.take(
            continuations - n_removed, mode="clip"
        )
        totals = (
            np.bincount(pairs >> 32, delta, len(text_ids))[query_rows]
            for delta in (n_removed, removed_mass)
        )
        probabilities = self.probabilities(
            remaining, context_stats, word_stats, *totals
        )
        return np.bincount(
            query_rows, -query_counts * np.log(probabilities), len(text_ids)
        )


def _interpolate(
    count, total, discount_mass, discounts: np.ndarray, lower_order
) -> np.ndarray:
    """Interpolate the discounted estimate for one n-gram order with the lower-order probability."""
    discounted_count = count - discounts.take(count, mode="clip")
    return np.where(
        total > 0,
        (discounted_count + discount_mass * lower_order) / np.maximum(total, 1),
        lower_order,
    )
