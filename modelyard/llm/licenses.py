"""Detect license notices using a positional inverted index of rare words.

Each template is indexed by its words with the highest inverse document frequency in the corpus. Each index hit
votes for a template start position. Where votes cluster, the template's key phrases are verified and its other
words are aligned. A template is indexed by two more words than a notice may omit, so the index causes no false
negatives: document frequencies affect performance but never the results.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode_outer

from modelyard.llm.columns import apply_batch_udf, with_struct_fields
from modelyard.llm.license_templates import TEMPLATES, LicenseTemplate
from modelyard.llm.words import ALPHANUMERIC, HashIndex, Words

_MIN_VOTES = 2
_MATCH_TYPE = pa.struct(
    [
        ("word", pa.int64()),
        ("template", pa.int32()),
        ("label", pa.string()),
        ("score", pa.float64()),
    ]
)
_RESULT_TYPE = pa.struct([("n_words", pa.int64()), ("licenses", pa.list_(_MATCH_TYPE))])


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_score: float = 0.8,
) -> DataFrame:
    """Add ``n_words`` and a ``licenses`` array of all notices matched in ``text``, ordered by position.

    Each match has ``word`` (zero-based word offset of its first key phrase), ``template`` (template index),
    ``label`` and ``score`` (fraction of the template's words matched in order). Case and punctuation are
    ignored. Matches may overlap, and a text without words has none. The texts are scanned twice and never
    shuffled.
    """
    patterns = [_TokenizedTemplate.of(template, min_score) for template in templates]
    vocabulary = sorted({word for pattern in patterns for word in pattern.words})
    index = _RareWordIndex.of(patterns, compute_document_frequencies(docs, vocabulary))
    return with_struct_fields(docs, apply_batch_udf(index.scan, _RESULT_TYPE, "text"))


def compute_document_frequencies(
    docs: DataFrame, vocabulary: Sequence[bytes]
) -> Counter[bytes]:
    """Count the documents that contain each vocabulary word."""
    vocabulary_index = HashIndex.of(Words.of(vocabulary, ALPHANUMERIC).hashes())

    def find_word_ids(texts: list[bytes]) -> list[np.ndarray]:
        words = Words.of(texts, ALPHANUMERIC)
        positions, entries = vocabulary_index.join(words.hashes())
        text_ids, word_ids = np.divmod(
            np.unique(words.owners()[positions] * len(vocabulary) + entries),
            len(vocabulary),
        )
        return np.split(word_ids, np.searchsorted(text_ids, np.arange(1, len(texts))))

    words_df = docs.select(
        explode_outer(
            apply_batch_udf(find_word_ids, pa.list_(pa.int64()), "text")
        ).alias("word")
    )
    return Counter(
        {
            vocabulary[word]: n
            for word, n in words_df.groupBy("word").count().collect()
            if word is not None
        }
    )


@dataclass(frozen=True)
class _TokenizedTemplate:
    """A tokenized template. A match may omit up to ``slack`` words and extend by ``slack`` words on each side."""

    label: str
    words: list[bytes]
    keys: list[list[bytes]]
    first_key_at: int
    slack: int
    places: dict[bytes, int]

    @classmethod
    def of(cls, template: LicenseTemplate, min_score: float) -> _TokenizedTemplate:
        parts = [
            part.encode().translate(ALPHANUMERIC).split()
            for part in re.split("[{}]", template.text)
        ]
        words = [word for part in parts for word in part]
        key_phrases = parts[1::2]
        if not key_phrases or not all(key_phrases):
            raise ValueError(
                f"A template needs key phrases with words: {template.text!r}"
            )
        slack = len(words) - max(
            math.ceil(min_score * len(words)), sum(map(len, key_phrases))
        )
        position_masks: dict[bytes, int] = Counter()
        for position, word in enumerate(words):
            position_masks[word] |= 1 << position
        return cls(
            template.label, words, key_phrases, len(parts[0]), slack, position_masks
        )

    def notices(
        self, words: Words, text_id: int, min_start: int, max_start: int
    ) -> Iterator[tuple[int, float]]:
        """Yield the position and score of each match whose template starts within ``[min_start, max_start]``."""
        text_start, text_end = words.bounds[text_id : text_id + 2].tolist()
        first_phrase = self.keys[0]
        last_position = min(text_end - len(first_phrase), max_start + self.first_key_at)
        for position in range(
            max(text_start, min_start + self.first_key_at), last_position + 1
        ):
            if words.between(position, position + len(first_phrase)) != first_phrase:
                continue
            start = position - self.first_key_at
            window = words.between(
                max(text_start, start - self.slack),
                min(text_end, start + len(self.words) + self.slack),
            )
            if all(
                _join_with_padding(phrase) in _join_with_padding(window)
                for phrase in self.keys[1:]
            ):
                n_aligned = self._n_aligned(window)
                if n_aligned >= len(self.words) - self.slack:
                    yield position - text_start, n_aligned / len(self.words)

    def _n_aligned(self, window: list[bytes]) -> int:
        """Compute the longest common subsequence length using one bit per template word (Hyyrö, 2004)."""
        unmatched = full_mask = (1 << len(self.words)) - 1
        for word in window:
            matched = unmatched & self.places[word]
            unmatched = ((unmatched + matched) | (unmatched - matched)) & full_mask
        return len(self.words) - unmatched.bit_count()


@dataclass(frozen=True)
class _RareWordIndex:
    """Inverted index from rare words to (template, word offset) postings."""

    patterns: Sequence[_TokenizedTemplate]
    rare_words: HashIndex
    templates: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(
        cls, patterns: Sequence[_TokenizedTemplate], frequencies: Mapping[bytes, int]
    ) -> _RareWordIndex:
        postings = []
        for template_id, pattern in enumerate(patterns):
            rarest_first = np.argsort(
                [frequencies[word] for word in pattern.words], kind="stable"
            )
            postings += [
                (template_id, offset)
                for offset in rarest_first[: pattern.slack + _MIN_VOTES]
            ]
        rare_words = Words.of(
            [patterns[template_id].words[offset] for template_id, offset in postings],
            ALPHANUMERIC,
        )
        return cls(
            patterns,
            HashIndex.of(rare_words.hashes()),
            *np.array(postings, np.int64).reshape(-1, 2).T,
        )

    def scan(self, texts: list[bytes]) -> dict:
        words = Words.of(texts, ALPHANUMERIC)
        matches_by_text = [[] for _ in texts]
        for template_id, text_id, min_start, max_start in self._agreeing_votes(words):
            pattern = self.patterns[template_id]
            for position, score in pattern.notices(
                words, text_id, min_start, max_start
            ):
                matches_by_text[text_id].append(
                    (position, template_id, pattern.label, score)
                )
        return {
            "n_words": words.counts,
            "licenses": [sorted(matches) for matches in matches_by_text],
        }

    def _agreeing_votes(self, words: Words) -> list[list[int]]:
        """Return ``[template_id, text_id, min_start, max_start]`` for each cluster that meets the vote threshold."""
        positions, postings = self.rare_words.join(words.hashes())
        if not len(positions):
            return []
        votes = np.stack(
            [
                positions - self.offsets[postings],
                words.owner_of(positions),
                self.templates[postings],
            ]
        )
        starts, text_ids, template_ids = votes[:, np.lexsort(votes)]

        # Deletions and insertions can each shift a vote by up to ``slack`` words.
        drift = np.array([2 * pattern.slack for pattern in self.patterns])[template_ids]
        min_votes = np.array(
            [
                min(_MIN_VOTES, len(pattern.words) - pattern.slack)
                for pattern in self.patterns
            ]
        )[template_ids]
        is_boundary = (
            (np.diff(template_ids) != 0)
            | (np.diff(text_ids) != 0)
            | (np.diff(starts) > 2 * drift[1:])
        )
        first = np.flatnonzero(np.append(True, is_boundary))
        last = np.flatnonzero(np.append(is_boundary, True))
        clusters = np.stack(
            [
                template_ids[first],
                text_ids[first],
                (starts - drift)[first],
                (starts + drift)[last],
            ],
            axis=1,
        )
        return clusters[last - first + 1 >= min_votes[first]].tolist()


def _join_with_padding(words: list[bytes]) -> bytes:
    return b" ".join([b"", *words, b""])
