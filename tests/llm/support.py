"""Helpers for building small test corpora. All texts, IDs and URLs are synthetic."""

import random
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tests.support import to_arrow_table, create_df, collect_rows

TABLE_SCHEMAS = {
    "documents": StructType().add("doc_id", "long").add("text", "string"),
    "labels": StructType()
    .add("doc_id", "long")
    .add("quality", "integer")
    .add("toxic", "integer"),
    "benchmark": StructType().add("item_id", "long").add("text", "string"),
    "pages": StructType()
    .add("page_id", "long")
    .add("url", "string")
    .add("html", "string"),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two WORDS",
    "ÉCOLE İstanbul ǅ straße\xa0no\u2003break\x85 \x1c\x00 nul",
    "日本語のテキスト 🙂🙂 e\u0301 \U00031350 ٣٤٥",
    "it's  we'll   'S 'tis\n\n\n a\n b \n<|endoftext|> x  <|endoftext|><|endoftext|>y <|endof ",
    "3.14, 1,000!? a.b;c:(d) x'.'s \"q\" $5 #1 100% *.*",
]

# Output and intermediate column names used by the operators.
CONFLICTING_COLUMNS = """
    score fingerprint component_id document row leader found version matches n_words n_tokens
    n_bytes digest label size id piece ids start host path rule verdict decision signatures
    payload content response refers_to level range slot lane _lane
""".split()

_SYLLABLES = "ba de fi go lu ma ne pi ro su ta ve wi zo an er in on th st".split()
_COMMON_WORDS = "the of and a to in is that with for".split()


def generate_text(rng: random.Random, num_words: int) -> str:
    def random_word() -> str:
        if rng.random() < 0.3:
            return rng.choice(_COMMON_WORDS)
        return "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))

    return " ".join(
        random_word() + "." * (rng.random() < 0.08) for _ in range(num_words)
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_df(spark, rows, TABLE_SCHEMAS["documents"])


def make_edge_case_documents(long_words: int = 30_000) -> list[tuple]:
    """Return edge-case texts, a very long text, a duplicate row, a duplicate ID and a null ID."""
    rows = list(
        enumerate([*EDGE_CASE_TEXTS, generate_text(random.Random(0), long_words)])
    )
    return [
        *rows,
        rows[4],
        (4, "another text under the same id"),
        (None, "a text without an id"),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_columns = {
        name: F.lit(name) for name in CONFLICTING_COLUMNS if name not in df.columns
    }
    return df.withColumns(
        {**extra_columns, "a.b": F.create_map(F.lit("key"), F.lit(1))}
    )


def write_corpus(corpus_dir: Path, **tables: Iterable[tuple]) -> str:
    """Write each corpus table to Parquet. Omitted tables are written with no rows."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            to_arrow_table(tables.get(name, ()), schema), corpus_dir / f"{name}.parquet"
        )
    return str(corpus_dir)


def stored_rows(corpus_dir: str, table: str) -> list[tuple]:
    return collect_rows(
        pq.read_table(
            f"{corpus_dir}/{table}.parquet", columns=TABLE_SCHEMAS[table].names
        )
    )


def query_rows(corpus_dir: str, sql: str) -> list[tuple]:
    with duckdb.connect() as conn:
        for name in TABLE_SCHEMAS:
            conn.read_parquet(f"{corpus_dir}/{name}.parquet").create_view(name)
        return collect_rows(conn.sql(sql).to_arrow_table())
