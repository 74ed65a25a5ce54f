from itertools import combinations_with_replacement
from random import Random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from modelyard.llm.span_hashes import hash_spans


@pytest.mark.parametrize("seed", [0, 42, -1, 2**64 - 1])
@pytest.mark.parametrize("n_bytes", [0, 1, 70])
def test_span_hashes_match_xxhash(seed, n_bytes):
    data = Random(n_bytes).randbytes(n_bytes)
    spans = list(combinations_with_replacement(range(n_bytes + 1), 2))
    expected = [xxh64_intdigest(data[start:end], seed % 2**64) for start, end in spans]
    assert hash_spans(data, *np.array(spans).T, seed).tolist() == expected


def test_empty_span_list_returns_no_hashes():
    assert hash_spans(b"text", np.arange(0), np.arange(0), 42).tolist() == []
