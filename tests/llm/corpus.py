"""Helpers for building and reading small test corpora. All texts are synthetic."""

import random
from collections.abc import Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

DOCUMENT_SCHEMA = "doc_id long, text string"

# Edge cases for word tokenization, line splitting and character classification.
EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "ONE",
    "Ünï ÜNÏ çödé 日本語 🙂 no\u00a0break thin\u2009space\x1f\x85",
    "  leading and trailing \n\n leading and trailing \n\n leading and trailing \n",
    "nul\x00inside " + "x" * 5000 + " " + "x" * 4999 + "y",
    "again " * 70,
    "<|endoftext|> it's 12:30, #1 & *2* | $3%",
)


def generate_prose(n_words: int, seed: int) -> str:
    """Generate sentences of random pseudo-words with almost no repeated phrases."""
    rng = random.Random(seed)
    syllables = "ba ke li mo nu ra se ti vo zu pa de fi go hu".split()
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return "".join(
        word + rng.choices([" ", ". ", ".\n"], [20, 2, 1])[0] for word in words
    ).strip()


def replace_random_words(text: str, n_edits: int, seed: int) -> str:
    """Return the text with ``n_edits`` randomly chosen words replaced by new ones."""
    rng, words = random.Random(seed), text.split()
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def documents(spark: SparkSession, texts: Sequence[str | None]) -> DataFrame:
    """Build a DataFrame of documents with sequential IDs starting at 0."""
    return spark.createDataFrame(list(enumerate(texts)), DOCUMENT_SCHEMA)


def read_column_by_id(data_dir: str, table_name: str, column: str = "text") -> dict:
    """Read one column of a Parquet table into a dict keyed by the table's first column."""
    arrow_table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(zip(arrow_table[0].to_pylist(), arrow_table[column].to_pylist()))


def collect_by_id(df: DataFrame, *columns: str) -> dict:
    """Collect the given columns into a dict keyed by ``doc_id``, which must be unique."""
    rows = df.select("doc_id", *columns).collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows}
