"""Helpers for building small test corpora. All texts are synthetic."""

import random
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, create_map, lit

from tastegrid.sources.storage import create_local_table

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"
# Column names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = "key row shard bucket size order hash spans kept label fingerprint n_words key_salt a.b"


def prose(seed: int | str, words: int = 80, letters: str = "aeiounrstlk") -> str:
    """Generate text from words of random letters, about a third of which are short."""
    rng = random.Random(seed)
    lengths = rng.choices(range(2, 8), k=words)
    return " ".join("".join(rng.choices(letters, k=length)) for length in lengths)


def edge_case_rows() -> list[tuple]:
    """Return rows with nulls, blank, long and non-ASCII texts, and duplicate rows and ids."""
    passage = prose(100, 60)
    return [
        *((n, prose(n), "aa", f"s{n % 3}") for n in range(10, 30)),
        (-(2**63), prose(10), "aa", "s0"),
        (2**63 - 1, prose(11), None, None),
        (1, None, "aa", "s1"),
        (2, "", None, "s1"),
        (3, " \t\n\x0b\x0c\r", "aa", "blank"),
        (4, "One", "aa", None),
        (5, "a b   É\x00😀 é \x1c\x85 İΣ <|endoftext|> it's 42", "aa", "é"),
        (6, f"{prose(6, 30_000)}\n{passage}", "aa", "s2"),
        (7, "x" * 70_000, "aa", "s2"),
        (8, "again and again\n" * 40 + "\n\n \n #1 | *", "aa", "s0"),
        (9, f"{prose(9)} {passage} {'x' * 300}", "aa", "s0"),
        *[(40, prose(40), "aa", "s1")] * 3,
        (41, prose(41), "aa", "s1"),
        (41, f"{prose(42)} {passage}", "aa", "s2"),
        (None, prose(12), "aa", "s0"),
        (None, prose(43), "aa", "s0"),
        (None, None, None, None),
    ]


def documents(spark: SparkSession, rows) -> DataFrame:
    """Create a documents DataFrame with up to three partitions, padding short rows with nulls."""
    padded_rows = [(*row, None, None)[:4] for row in rows]
    return create_local_table(spark, padded_rows, DOCUMENTS_SCHEMA).coalesce(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns with conflicting names, plus a timestamp column and a nested map column."""
    extra_cols = {name: lit(name) for name in CONFLICTING_COLUMNS.split()}
    timestamp_col = lit(datetime(2020, 1, 2, 3))
    map_col = create_map(lit("a"), array(lit(1.5)))
    return df.withColumns({**extra_cols, "seen": timestamp_col, "tags": map_col})


def write_data_folder(df: DataFrame, folder: Path, name: str = "documents") -> str:
    """Write ``df`` as a Parquet table in ``folder`` and return the folder path."""
    df.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def read_rows(folder: str, name: str = "documents") -> list[tuple]:
    """Read a Parquet table in ``folder`` as a list of tuples."""
    return [
        tuple(row.values())
        for row in pq.read_table(f"{folder}/{name}.parquet").to_pylist()
    ]


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return [word.decode() for word in (text or "").encode().split()]
