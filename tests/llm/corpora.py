"""Small synthetic test corpora, including deliberately malformed texts."""

import random
import re
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.builders import make_df

# Column names that the operators also use internally.
CONFLICTING_COLUMNS = (
    "key row draw bucket bytes size spans kept score shard slot taken target epoch node turn"
    " component_id n_words fingerprint label metadata original"
).split()


def random_text(seed: int, num_words: int, vocabulary: int = 400) -> str:
    """Generate reproducible sentences of random words."""
    rng = random.Random(seed)
    return " ".join(
        f"w{rng.randrange(vocabulary)}{rng.choice(['', '', '', 'é', 'ing', '.'])}"
        for _ in range(num_words)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    """Lowercase only the ASCII letters in `text`."""
    return (text or "").encode().lower().decode()


def edge_case_rows(long_words: int = 3000) -> list[tuple]:
    """Return (doc_id, text, source) rows with nulls, blanks, ties, duplicates and a long text."""
    return [
        (9001, None, "a"),
        (9002, "", None),
        (9003, " \t\n\v\f\r ", "b"),
        (9004, "One", "b"),
        (9005, "one\n", "é"),
        (9006, "É x\0y \x1f \x85 😀 " + "z" * 90, "a"),
        (None, random_text(901, 70), "a"),
        (None, random_text(902, 70), None),
        (None, None, None),
        (9007, random_text(903, 80), "b"),
        (9007, random_text(903, 80), "b"),
        (9007, random_text(904, 80), "b"),
        (-(2**63), "la " * 300, "Z"),
        (2**63 - 1, random_text(905, long_words), "a"),
    ]


def make_documents_df(
    spark: SparkSession, rows: Iterable[Sequence], clashing: bool = True
) -> DataFrame:
    """Build a DataFrame from (doc_id, text[, source]) rows, with optional conflicting columns."""
    docs_df = make_df(
        spark, "doc_id long, text string, source string", [(*r, "a")[:3] for r in rows]
    )
    return docs_df.withColumns(
        {name: lit("extra") for name in CONFLICTING_COLUMNS if clashing}
    )


def run_reference_query(data_dir: str, table: str, sql: str) -> pa.Table:
    """Run a DuckDB query against a single table in `data_dir`."""
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return connection.sql(sql).to_arrow_table()
