import math
import re
from random import Random

import pytest

from modelyard.llm.license_templates import NOTICES, TEMPLATES, LicenseTemplate
from modelyard.llm.licenses import compute_document_frequencies, scan_licenses
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    preserves_conflicting_columns,
    tokenize_normalized,
    create_texts_df,
    with_conflicting_columns,
)


def compute_lcs_length(first, second):
    row = [0] * (len(second) + 1)
    for word in first:
        prev_row, row = row, [0]
        for n, other in enumerate(second):
            row.append(
                prev_row[n] + 1 if word == other else max(prev_row[n + 1], row[n])
            )
    return row[-1]


def find_phrase_positions(phrase, words):
    return [
        n
        for n, word in enumerate(words)
        if word == phrase[0] and words[n : n + len(phrase)] == phrase
    ]


def brute_force_notices(text):
    words, matches = tokenize_normalized(text), []
    for template_index, template in enumerate(TEMPLATES):
        template_words = tokenize_normalized(template.text)
        key_phrases = [
            tokenize_normalized(phrase)
            for phrase in re.findall("{(.*?)}", template.text)
        ]
        min_matched = max(
            math.ceil(0.8 * len(template_words)), sum(map(len, key_phrases))
        )
        slack = len(template_words) - min_matched
        for position in find_phrase_positions(key_phrases[0], words):
            start = position - len(tokenize_normalized(template.text.split("{")[0]))
            window = words[max(0, start - slack) : start + len(template_words) + slack]
            if (
                all(find_phrase_positions(phrase, window) for phrase in key_phrases)
                and (n := compute_lcs_length(template_words, window)) >= min_matched
            ):
                matches.append(
                    (position, template_index, template.label, n / len(template_words))
                )
    return sorted(matches)


def apply_random_edits(rng, text):
    words = text.replace("{", "").replace("}", "").split()
    for _ in range(rng.randrange(1 + len(words) // 3)):
        index = rng.randrange(len(words))
        words[index : index + rng.randrange(2)] = rng.choice(
            [[], ["the"], ["ÖTHER", "words"]]
        )
    return " ".join(words)


def test_indexed_scan_matches_brute_force(spark):
    rng = Random(2)
    texts = [
        "\n".join(apply_random_edits(rng, t.text) for t in rng.choices(TEMPLATES, k=3))
        for _ in range(400)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "cc by",
        "nc",
        "under the",
        "mit license",
        "cc by nc " * 40,
        "filler " * 200_000 + "CC-BY-NC",
    ]
    rows = collect_sorted_by_id(
        scan_licenses(
            with_conflicting_columns(create_texts_df(spark, texts), "licenses")
        )
    )
    assert preserves_conflicting_columns(rows)
    assert [row.n_words for row in rows] == [
        len(tokenize_normalized(text)) for text in texts
    ]
    assert [list(map(tuple, row.licenses)) for row in rows] == list(
        map(brute_force_notices, texts)
    )
    assert sum(notice.score < 1 for row in rows for notice in row.licenses) > 50


def test_key_phrases_distinguish_similar_licenses(spark):
    lgpl_text = next(notice.text for notice in NOTICES if notice.label == "lgpl-3")
    expected = {
        lgpl_text: {"lgpl-3"},
        lgpl_text.replace("Lesser ", ""): {"gpl-3"},
        lgpl_text.replace("Lesser ", "").replace("3", "2"): {"gpl-2"},
        lgpl_text.replace("3", "9"): set(),
        "Licensed under CC BY-NC 4.0.": {"cc-by-nc"},
        "Sie kam mit License unter the general public": set(),
    }
    rows = scan_licenses(create_texts_df(spark, expected)).collect()
    assert {
        row.text: {notice.label for notice in row.licenses} for row in rows
    } == expected


def test_frequencies_count_documents_not_occurrences(spark):
    assert compute_document_frequencies(
        create_texts_df(spark, ["A a b", None, "a"]), [b"a", b"b", b"c"]
    ) == {b"a": 2, b"b": 1}


def test_rejects_template_without_key_phrase(spark):
    with pytest.raises(ValueError, match="key phrases"):
        scan_licenses(
            create_texts_df(spark, []), [LicenseTemplate("vague", "some licence")]
        )
