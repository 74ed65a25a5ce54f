from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from modelyard.llm import sharded_counts
from modelyard.llm.sharded_counts import AggregationTree, decode_response_counts, unpack


@pytest.mark.parametrize("max_fan_out, n_relay_levels", [(30, 0), (5, 1), (3, 2)])
def test_every_block_receives_exact_global_counts_at_any_tree_depth(
    spark, monkeypatch, max_fan_out, n_relay_levels
):
    monkeypatch.setattr(sharded_counts, "MAX_FAN_OUT", max_fan_out)
    tree = AggregationTree.of(n_hashes=1000, min_shards=20)
    assert tree.n_relay_levels == n_relay_levels and tree.n_shards >= 20

    rng = np.random.default_rng(0)
    blocks = [
        np.array([0]),
        np.array([999] * 300),
        *(rng.zipf(1.2, 400) * 37 % 1000 for _ in range(20)),
    ]
    requests = [
        tree.ask(n, *np.unique(block, return_counts=True))
        for n, block in enumerate(blocks)
    ]
    assert max(map(len, requests)) <= max_fan_out
    responses, summaries = tree.answer(
        spark.createDataFrame(pa.concat_tables(requests)),
        lambda hashes, counts: np.repeat(hashes, counts),
    )

    totals = Counter(np.concatenate(blocks).tolist())
    responses = responses.toArrow()
    for n, block in enumerate(blocks):
        assert decode_response_counts(
            responses.filter(pc.field("sender") == n)
        ).tolist() == [totals[h] for h in np.unique(block)]
    assert (
        Counter(h for row in summaries.collect() for h in unpack(row.counts).tolist())
        == totals
    )


def test_millions_of_shards_need_one_relay_level():
    tree = AggregationTree.of(n_hashes=1 << 40, min_shards=3_000_000)
    assert (tree.n_relay_levels, tree.fan_out) == (1, 1733)
