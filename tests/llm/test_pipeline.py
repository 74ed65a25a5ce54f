"""Test the reports and the pipeline on sample, edge-case and empty tables."""

import re
import zlib
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from hashlib import sha256
from pathlib import Path
from random import Random

import duckdb
import pytest

import corpus_pipeline
from modelyard.llm import recipe, reports
from modelyard.llm.quality_rules import evaluate_quality
from modelyard.llm.sharding import shuffle_into_shards
from modelyard.llm.sql_text import BENCHMARK_OVERLAPS_SQL
from modelyard.scratch import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    preserves_conflicting_columns,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import to_multiset

EXPECTED_SCHEMAS = {
    reports.source_mixture: "doc_id:bigint size:bigint source_size:bigint target:double taken:bigint",
    reports.license_labels: "doc_id:bigint n_words:bigint n_base:bigint first_word:bigint last_word:bigint "
    "base_labels:string labels:string score:double",
    reports.quality_scores: "doc_id:bigint held_out:boolean score:double predicted:int",
    reports.quality_verdicts: "doc_id:bigint n_words:bigint word_chars:bigint n_symbols:bigint n_dup_lines:bigint "
    "n_repeat_words:bigint base_failed:boolean kept:boolean",
    reports.near_duplicates: "doc_id:bigint fingerprint:string component_id:bigint",
    reports.shard_layout: "doc_id:bigint size:bigint text_crc32:bigint law:string shard:int slot:bigint "
    "grown_shard:int",
    reports.benchmark_overlaps: "doc_id:bigint n_words:bigint n_hit:bigint n_items:bigint items_sha256:string "
    "contaminated:boolean",
    reports.pii_spans: "doc_id:bigint n_email:bigint n_ip:bigint n_card:bigint n_phone:bigint "
    "base_sha256:string spans:string",
    reports.page_texts: "page_id:bigint url:string text:string n_chars:bigint",
    reports.url_verdicts: "page_id:bigint host:string path:string rule:string verdict:string",
}

# The email address and SSN are synthetic.
TEXT_WITH_PII_AND_LICENSES = (
    "É jo@example.org 123-45-6789 CC BY-NC, under the MIT license. All rights reserved."
)
EDGE_CASE_ROWS = [
    *enumerate([TEXT_WITH_PII_AND_LICENSES, *EDGE_CASE_TEXTS]),
    (None, "no id"),
    (None, None),
    (50, "twice"),
    (50, "twice"),
]


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Return futures for each job's schema and rows. Jobs run concurrently, since one alone leaves most cores idle."""

    def run_job(job, data_dir):
        result_df = job(spark, data_dir)
        return " ".join(map(":".join, result_df.dtypes)), result_df.collect()

    data_dirs = {
        "empty": write_corpus(tmp_path_factory.mktemp("empty")),
        "odd": write_corpus(
            tmp_path_factory.mktemp("odd"),
            documents=[(n, text, None, text, None) for n, text in EDGE_CASE_ROWS],
            pages=[(n, text, text) for n, text in EDGE_CASE_ROWS],
            labels=[(n, n and n % 2, None) for n, _ in EDGE_CASE_ROWS],
            benchmark=[(9, "rights reserved"), (10, "all rights"), (None, None)],
        ),
    }
    with ThreadPoolExecutor(4) as pool:
        return {
            (job, name): pool.submit(run_job, job, data_dir)
            for job in (corpus_pipeline.run, *EXPECTED_SCHEMAS)
            for name, data_dir in data_dirs.items()
        }


@pytest.mark.parametrize("tables", ["odd", "empty"])
@pytest.mark.parametrize("report", EXPECTED_SCHEMAS)
def test_report_has_expected_schema_and_one_row_per_input_row(results, report, tables):
    schema, rows = results[report, tables].result()
    assert schema.startswith(EXPECTED_SCHEMAS[report])
    assert Counter(row[0] for row in rows) == Counter(
        n for n, _ in EDGE_CASE_ROWS if tables == "odd"
    )


def sha256_hex(text):
    return sha256(text.encode()).hexdigest()


@pytest.mark.parametrize(
    "report, eventful, null",
    [
        (
            reports.license_labels,
            (17, 2, 7, 10, "cc-by-nc,mit", "all-rights-reserved,cc-by-nc,mit", 1.0),
            (0, 0, None, None, "", "", 0.0),
        ),
        (
            reports.quality_verdicts,
            (12, 71, 0, 0, 0, True, False),
            (0, 0, 0, 0, 0, True, False),
        ),
        (reports.near_duplicates, (), ("0" * 16, 1)),
        (
            reports.shard_layout,
            (84, zlib.crc32(TEXT_WITH_PII_AND_LICENSES.encode()), "rows"),
            (1, 0, "rows"),
        ),
        (
            reports.benchmark_overlaps,
            (17, 3, 2, sha256_hex("10,9"), True),
            (0, 0, 0, sha256_hex(""), False),
        ),
        (
            reports.pii_spans,
            (1, 0, 0, 0, sha256_hex("email:2:16"), "email:2:16,ssn:17:28"),
            (0, 0, 0, 0, sha256_hex(""), ""),
        ),
    ],
)
def test_report_rows_match_hand_computed_values(results, report, eventful, null):
    rows = {row[0]: row[1:] for row in results[report, "odd"].result()[1]}
    assert (rows[0][: len(eventful)], rows[1][: len(null)]) == (eventful, null)


def test_benchmark_overlaps_match_reference_sql(spark, small_dir):
    with duckdb.connect(
        config={"memory_limit": "4GB", "temp_directory": ""}
    ) as connection:
        for name in ("documents", "benchmark"):
            connection.read_parquet(
                str(Path(small_dir, f"{name}.parquet"))
            ).create_view(name)
        expected = connection.sql(BENCHMARK_OVERLAPS_SQL).fetchall()
    assert any(row[-1] for row in expected)
    assert to_multiset(reports.benchmark_overlaps(spark, small_dir)) == to_multiset(
        expected
    )


@pytest.mark.parametrize("tables", ["odd", "empty"])
def test_pipeline_handles_edge_case_and_empty_tables(results, tables):
    schema, rows = results[corpus_pipeline.run, tables].result()
    assert re.sub(r":\w+", "", schema) == "doc_id text lang source n_chars shard slot"
    assert {row[:2] for row in rows} <= set(EDGE_CASE_ROWS) and bool(rows) == (
        tables == "odd"
    )


def test_each_stage_drops_only_expected_rows(spark, tmp_path):
    rng = Random(11)
    clean_texts = [generate_text(rng, 400) for _ in range(60)]
    question = generate_text(rng, 15, stem="qu")
    # These texts are deliberately corrupted.
    corrupted_texts = [
        generate_text(rng, 80).upper().replace(" ", "!! ") for _ in range(20)
    ]
    texts = [
        *clean_texts,
        *corrupted_texts,
        clean_texts[0],
        clean_texts[1].replace(" ", "\n"),
        f"{generate_text(rng, 300)} {question}",
        None,
    ]
    data_dir = write_corpus(
        tmp_path,
        documents=[
            (n, text, None, "abc"[n % 3], None)
            for n, text in [*enumerate(texts), (2, clean_texts[2])]
        ],
        labels=[(n, int(n < 60), 0) for n in range(40, 72)],
        benchmark=[(1, question)],
    )
    docs = with_conflicting_columns(
        recipe.read(spark, data_dir, "documents"), "score", "size", "n_hit"
    )
    columns, id_counts_by_stage = docs.columns, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = materialize(stage(spark, docs, data_dir))
        rows = docs.collect()
        assert preserves_conflicting_columns(rows) and all(
            row.text == texts[row.doc_id] for row in rows
        )
        id_counts_by_stage.append(Counter(row.doc_id for row in rows))

    assert id_counts_by_stage[:3] == [
        Counter([*range(60), *extra_ids]) for extra_ids in ([2, 80, 81, 82], [82], [])
    ]
    assert id_counts_by_stage[3] == id_counts_by_stage[4]
    source_counts = Counter(row.source for row in rows)
    assert (
        source_counts["a"] == 40
        and source_counts["b"] in (33, 34)
        and source_counts["c"] in (16, 17)
    )
    assert len({(row.shard, row.slot) for row in rows}) == len(rows)


@pytest.mark.parametrize(
    "operator",
    [evaluate_quality, lambda docs: shuffle_into_shards(docs, 2)],
    ids=["rules", "shards"],
)
def test_passthrough_columns_of_any_type_round_trip_through_python(spark, operator):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "America/Santiago")
    extra_columns = {
        "at": "timestamp_micros(id)",
        "nested": "map('k', array(named_struct('at', timestamp_micros(id))))",
        "exact": "CAST(id AS decimal(20,3))",
        "raw": "X'00FF'",
        "nothing": "NULL",
    }
    docs = session.range(3).selectExpr(
        "'a b' AS text",
        "'en' AS lang",
        *map("{1} AS {0}".format, extra_columns, extra_columns.values()),
    )
    string_casts = [f"string({name})" for name in extra_columns]
    assert to_multiset(operator(docs).selectExpr(*string_casts)) == to_multiset(
        docs.selectExpr(*string_casts)
    )
