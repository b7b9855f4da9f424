"""Helpers for building and querying small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from shiftledger.llm.tables import (
    BENCHMARK,
    CONVERSATIONS,
    DOCUMENTS,
    EMBEDDINGS,
    LABELS,
    PAGES,
)
from tests.support import make_arrow_table, make_df

TABLES = (BENCHMARK, CONVERSATIONS, DOCUMENTS, EMBEDDINGS, LABELS, PAGES)
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "one",
    "  two   Words \n",
    "a\x00b \x00 c\x1c d\x85 e\xa0 f\u2003 g\u3000 h",
    "Straße ÉTÉ été 日本語のテキスト 😀 𝔘 ▁mark ▁▁ \ufffd",
    "<s> </s> <unk> <0x41> <|endoftext|>x <|endoftext|> it's we'LL 12345",
    " " * 40 + "indented;\r\n}\r\n\r\n" + " " * 19,
    "a" * 3000 + " " + "ab" * 700,
]


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return make_df(spark, "doc_id bigint, text string", enumerate(texts))


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add map columns with the given names. Maps cannot be used as sort or grouping keys."""
    return df.withColumns({name: create_map(lit("extra"), lit(1)) for name in names})


def write_corpus(folder: Path, **tables: Iterable[tuple]) -> str:
    """Write every corpus table to the folder as Parquet. Omitted tables are written empty."""
    for table in TABLES:
        pq.write_table(
            make_arrow_table(table, tables.get(table.name, ())),
            folder / f"{table.name}.parquet",
        )
    return str(folder)


def read_texts(data_dir: str) -> dict[int, str | None]:
    """Read the documents table into a mapping from document ID to text."""
    table = pq.read_table(f"{data_dir}/documents.parquet")
    return dict(
        zip(table["doc_id"].to_pylist(), table["text"].to_pylist(), strict=True)
    )


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a DuckDB statement against the corpus tables in `data_dir`."""
    with duckdb.connect() as connection:
        for table in TABLES:
            connection.execute(
                f"CREATE VIEW {table.name} AS SELECT * FROM '{data_dir}/{table.name}.parquet'"
            )
        return connection.sql(statement).to_arrow_table()


def random_words(rng: random.Random, length: int) -> list[str]:
    """Generate random words, varied enough that repeated n-grams are very unlikely."""
    return [
        "".join(rng.choices("abcdefghijklmnopé", k=rng.randint(3, 9)))
        for _ in range(length)
    ]


def replace_random_words(
    rng: random.Random, words: list[str], num_replacements: int
) -> list[str]:
    """Return a copy of `words` with new words at `num_replacements` random positions."""
    positions = set(rng.sample(range(len(words)), num_replacements))
    return [
        random_words(rng, 1)[0] if position in positions else word
        for position, word in enumerate(words)
    ]


def split_words(text: str | None, fold_case: bool = False) -> list[str]:
    """Split text on ASCII whitespace with a regex, optionally lowercasing ASCII letters."""
    case_map = (
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
        if fold_case
        else {}
    )
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(case_map))


def ngrams(words: list[str], n: int) -> list[tuple[str, ...]]:
    """Return all word n-grams of length `n`."""
    return [tuple(words[start : start + n]) for start in range(len(words) - n + 1)]


def uses_python_worker(df: DataFrame) -> bool:
    """Return whether the physical plan sends rows to a Python worker."""
    return bool(
        re.search(
            "Python|Pandas|InArrow", df._jdf.queryExecution().sparkPlan().toString()
        )
    )
