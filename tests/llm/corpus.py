"""Helpers for building small test corpora. All texts and chat turns are synthetic."""

import random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfhourly.operators.frames import literal_table
from halfhourly.sources.tables import table_path

SYLLABLES = ["ka", "lo", "mi", "ré", "su", "ße", "to", "vu", "ñe", "zi", "an", "or"]


def words(seed: int, n_words: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]


def generate_text(seed: int, n_words: int) -> str:
    return " ".join(words(seed, n_words))


def replaced(text: str, *positions: int, prefix: str = "x") -> str:
    """Replace the word at each given position with ``prefix`` followed by its index."""
    return " ".join(
        f"{prefix}{i}" if i in positions else word
        for i, word in enumerate(text.split())
    )


def make_documents(
    spark: SparkSession, rows, extra_cols: tuple[str, ...] = ()
) -> DataFrame:
    """Create a DataFrame of ``doc_id`` and ``text``, filling each extra column with its name."""
    df = literal_table(spark, rows, "doc_id long, text string")
    return df.select(
        "*", *(F.lit(name).alias(name) for name in extra_cols)
    ).repartition(3)


def sample_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(table_path(data_dir, table_name), columns=list(columns))
    return list(zip(*(table[name].to_pylist() for name in columns), strict=True))


def sorted_rows(rows) -> list[tuple]:
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return sorted(map(tuple, rows), key=repr)
