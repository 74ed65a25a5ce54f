import json

import pytest
from pyspark.sql.functions import expr, lit

from modelyard.llm.stage_runs import run_stages
from tests.llm.corpus import (
    preserves_conflicting_columns,
    create_texts_df,
    with_conflicting_columns,
)
from tests.support import SimulatedCrash, to_multiset


def test_failed_run_resumes_after_last_completed_stage(spark, tmp_path):
    calls = []

    def filter_even_ids(spark, docs, data_dir):
        calls.append("even")
        return docs.filter("doc_id % 2 = 0")

    def assign_shards(spark, docs, data_dir):
        calls.append("deal")
        if calls.count("deal") == 1:
            raise SimulatedCrash
        return docs.withColumns({"shard": expr("int(doc_id / 2)"), "slot": lit(0)})

    docs = with_conflicting_columns(create_texts_df(spark, "abcd"))
    stages = [("even", filter_even_ids), ("deal", assign_shards)]
    with pytest.raises(SimulatedCrash):
        run_stages(docs, stages, "tables", str(tmp_path))
    for _ in range(2):
        result = run_stages(docs, stages, "tables", str(tmp_path))
        assert to_multiset(result.select("text", "shard")) == to_multiset(
            [("a", 0), ("c", 1)]
        )
    assert calls == ["even", "deal", "deal"]
    assert result.columns == [
        *docs.columns,
        "shard",
        "slot",
    ] and preserves_conflicting_columns(result.collect())
    assert json.loads((tmp_path / "1_even.json").read_text())["n_rows"] == 2
    assert {shard_dir.name for shard_dir in tmp_path.glob("2_deal-*/shard=*")} == {
        "shard=0",
        "shard=1",
    }
    with pytest.raises(ValueError, match="another run"):
        run_stages(docs, stages, "other tables", str(tmp_path))
