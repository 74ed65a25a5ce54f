import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from modelyard.llm.columns import iter_chunks
from modelyard.llm.words import ALPHANUMERIC, VERBATIM, HashIndex, Words
from tests.llm.corpus import tokenize_normalized, split_on_whitespace

TEXTS = st.lists(st.text("aAé\x00 \n\x1c._9", max_size=40), max_size=6)


@settings(deadline=None, database=None)
@given(TEXTS)
def test_tokenization_matches_regex_reference(texts):
    for alphabet, tokenize in (
        (VERBATIM, split_on_whitespace),
        (ALPHANUMERIC, tokenize_normalized),
    ):
        words = Words.of([text.encode() for text in texts], alphabet)
        actual = [
            words.between(start, stop)
            for start, stop in zip(words.bounds, words.bounds[1:])
        ]
        assert actual == [[word.encode() for word in tokenize(text)] for text in texts]


def test_word_hash_uses_every_byte_and_ignores_context():
    distinct_words = list(
        {
            b"a" * prefix_len + middle + b"a" * suffix_len
            for prefix_len in range(40)
            for suffix_len in range(3)
            for middle in (b"b", b"\0")
        }
    )
    hashes = Words.of(distinct_words, VERBATIM).hashes()
    assert len(set(hashes)) == len(distinct_words)
    assert list(
        Words.of([b"\n".join(reversed(distinct_words))], VERBATIM).hashes()
    ) == list(reversed(hashes))


def test_hash_index_join_returns_all_matches():
    index = HashIndex.of(Words.of([b"a b a"], VERBATIM).hashes())
    assert sorted(zip(*index.join(Words.of([b"c a b"], VERBATIM).hashes()))) == [
        (1, 0),
        (1, 2),
        (2, 1),
    ]


def test_chunks_respect_byte_and_row_limits_and_cover_all_rows():
    texts = pa.array(["aaa", None, "bb", "c" * 9, "", "", "", "d"])
    assert list(iter_chunks(texts, max_bytes=5, max_rows=3)) == [
        slice(0, 3),
        slice(3, 4),
        slice(4, 7),
        slice(7, 8),
    ]
