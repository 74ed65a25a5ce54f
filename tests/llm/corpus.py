"""Small synthetic text corpora for the tests."""

from __future__ import annotations

import re
import string
from collections.abc import Iterable, Sequence
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_arrow_table, create_df

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "x",
    "É é\u00a0É \U0001f600",
    "a\x00b \x00 \x1c",
    "same " * 30,
    "w" * 300,
]

# Names of internal temporary columns, plus some that require quoting.
CONFLICTING_COLUMN_NAMES = (
    "_fields _draw _cell _lot _overlap _identity _place _lang _band _digest record digest bucket repeat position "
    "count cell line block place ids label terms first own a.b"
).split()


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )


def tokenize_normalized(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def generate_text(rng: Random, n_words: int, stem: str = "ba") -> str:
    """Generate synthetic text from a Markov chain in which each word has a few possible successors."""
    word_id, words = rng.randrange(200), []
    for _ in range(n_words):
        word_id = (7 * word_id + rng.randrange(12)) % 200
        words.append(
            stem + "".join(string.ascii_lowercase[int(digit)] for digit in str(word_id))
        )
    return " ".join(words)


def create_texts_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return create_df(spark, "doc_id bigint, text string", enumerate(texts))


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    return df.withColumns(
        {
            name: lit(f"my {name}")
            for name in (*CONFLICTING_COLUMN_NAMES, *extra_columns)
        }
    )


def preserves_conflicting_columns(rows: Sequence) -> bool:
    return all(
        row[name] == f"my {name}" for row in rows for name in CONFLICTING_COLUMN_NAMES
    )


def collect_sorted_by_id(df: DataFrame) -> list:
    return sorted(df.collect(), key=lambda row: row[0])


def write_corpus(folder: Path, **tables: Iterable[Sequence]) -> str:
    """Write all four tables to ``folder``. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            create_arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def read_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(Path(data_dir, f"{name}.parquet")).to_pylist()
