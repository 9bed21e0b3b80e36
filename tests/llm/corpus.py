"""Small synthetic text corpora for tests."""

from __future__ import annotations

import random
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

SYLLABLES = {
    "aa": "ka ri to mu na shi ko ya me su".split(),
    "bb": "sch ung ver ei ber ach ü keit zu tz".split(),
    "cc": "eau ou é que ment oi ai ette ç lle".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "12 34 !?",
    "  Two\u00a0words\u2003 stay\x1f together \n\n",
    "\ufeffÉcole ÉCOLE école \U0001f600 İstanbul ▁ e\u0301 \x00 語",
    "it's  we'll\t 'd .a,b. <|endoftext|> \u0085 \u3000x",
]


def generate_prose(rng: random.Random, word_count: int, language: str = "aa") -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(2, 4)))
        for _ in range(word_count)
    )


def generate_fuzz_texts(
    fragments: Iterable[str], count: int, max_fragments: int = 30
) -> list[str]:
    """Generate texts by concatenating randomly sampled fragments."""
    rng, fragments = random.Random(count), list(fragments)
    return [
        "".join(rng.choices(fragments, k=rng.randrange(max_fragments)))
        for _ in range(count)
    ]


def table(spark: SparkSession, **columns: pa.Array | list) -> DataFrame:
    return spark.createDataFrame(pa.table(columns)).repartition(3)


def create_documents_df(
    spark: SparkSession, texts: Iterable[str | None], **extra_columns: pa.Array | list
) -> DataFrame:
    """Create a documents DataFrame with sequential IDs from 0, unless ``extra_columns`` provides ``doc_id``."""
    texts = pa.array(texts, pa.string())
    return table(
        spark,
        **{
            "doc_id": pa.array(range(len(texts)), pa.int64()),
            "text": texts,
            **extra_columns,
        },
    )


def collect_sorted_by_id(df: DataFrame, key: str = "doc_id") -> list[dict]:
    return sorted(
        df.toArrow().to_pylist(), key=lambda row: (row[key] is None, row[key] or 0)
    )


def run_duckdb_query(sql: str, **tables: DataFrame) -> pa.Table:
    with duckdb.connect(config={"threads": 2}) as connection:
        for name, df in tables.items():
            connection.register(name, df.toArrow())
        return pa.table(connection.sql(sql))
