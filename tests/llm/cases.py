"""Small document tables with odd rows; all texts are made up for the tests."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

# Extra columns use names that operators might use inside.
SCHEMA = "doc_id long, text string, source string, hash int, id string, body string, rank int, component int"


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Rows of (doc_id, text) or (doc_id, text, source), with extra columns beside them."""
    filled = [(row[0], row[1], row[2] if len(row) > 2 else "host", 1, "x", None, 2, 3) for row in rows]
    return spark.createDataFrame(filled, SCHEMA)


def words(count: int, seed: int, vocabulary: int = 5000) -> list[str]:
    """Random words."""
    draw = random.Random(seed)
    return [f"w{draw.randrange(vocabulary)}" for _ in range(count)]


def odd_texts() -> list[str | None]:
    """Missing, empty, blank, repeated, non-ASCII and very long texts."""
    long = " ".join(words(30_000, 1))
    return [None, "", " \t\n", "one", "one", "ONE", "É é x y", "a\nb\nb\n\nb", "😀 漢字 " * 5, long, long + " end", long]
