"""How document filters interact: what each removes in every order, and its fair share.

Everything follows from the coalitions of filters: a set of filters removes
the rows that fail at least one of them. Rows are counted by the combination
of filters that they fail, which gives the removals of every coalition. What
a filter removes at its step is the difference of two coalitions, and its
Shapley value is the exact solution of a small constrained least-squares
problem over all of them.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator, Sequence
from fractions import Fraction
from itertools import permutations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.session import materialize

# Letters of the document filters, see :func:`document_failures`.
FILTERS = "ABCDE"
MIN_WORDS = 50
MIN_DISTINCT_PERCENT = 65
MAX_CAPITAL_PERCENT = 5
_CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
_SYMBOLS = b"#$%&*|"


def document_failures(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "source"
) -> DataFrame:
    """``id``, ``part`` and ``failed``, the filters that each document fails, one bit per letter of ``FILTERS``.

    A: fewer than 50 words. B: fewer than 65 % of the words are distinct. C:
    over 5 % of the characters are A-Z. D: holds one of ``#$%&*|``. E: a row
    with a smaller id has the same text. Words lie between ASCII white space.
    A missing text is empty and a missing part is the empty text. Rows
    without an id never fail E; rows that repeat an id and text share a verdict.
    """

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pc.fill_null(batch.column("body"), "")
            failed, digests = [], []
            for text, characters in zip(texts.cast(pa.binary()), pc.utf8_length(texts).to_pylist()):
                raw = text.as_py()
                words = raw.split()
                capitals = len(raw) - len(raw.translate(None, _CAPITALS))
                failed.append(
                    (len(words) < MIN_WORDS)
                    | (100 * len(set(words)) < MIN_DISTINCT_PERCENT * len(words)) << 1
                    | (100 * capitals > MAX_CAPITAL_PERCENT * characters) << 2
                    | (len(raw.translate(None, _SYMBOLS)) < len(raw)) << 3
                )
                digests.append(hashlib.sha256(raw).digest())
            yield pa.RecordBatch.from_arrays(
                [*batch.select(["id", "part"]).columns, pa.array(failed, pa.int32()), pa.array(digests, pa.binary())],
                ["id", "part", "failed", "digest"],
            )

    texts = docs.select(
        F.col(id_col).alias("id"),
        F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"),
        F.col(text_col).alias("body"),
    )
    id_type = docs.schema[id_col].dataType.simpleString()
    judged = materialize(
        texts.mapInArrow(judge, f"id {id_type}, part string, failed int, digest binary"), "filter-failures"
    )
    copies = judged.groupBy("digest").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n"))
    copies = copies.where("n > 1").select("digest", "first")
    repeated = F.coalesce(F.col("first") < F.col("id"), F.lit(False)).cast("int") * (1 << FILTERS.index("E"))
    return judged.join(copies, "digest", "left").select("id", "part", (F.col("failed") + repeated).alias("failed"))


def shapley_weights(filters: int) -> np.ndarray:
    """Whole numbers that turn coalition removals into ``filters!`` times each filter's Shapley value.

    Shapley values are the additive scores that come closest to all coalitions
    under the kernel weights below, while adding up to what all filters remove.
    The normal equations of that problem, with a multiplier for the
    constraint, are solved in rationals for every coalition's removals at once: one row per
    filter, one column per coalition.
    """
    full = (1 << filters) - 1
    kernel = [Fraction(0)] * (full + 1)
    for coalition in range(1, full):
        size = coalition.bit_count()
        kernel[coalition] = Fraction(filters - 1, math.comb(filters, size) * size * (filters - size))

    def has(coalition: int, *members: int) -> bool:
        return all(coalition >> member & 1 for member in members)

    equations = [
        [sum((kernel[c] for c in range(full) if has(c, i, j)), Fraction(0)) for j in range(filters)]
        + [Fraction(1)]
        + [kernel[c] * has(c, i) for c in range(full + 1)]
        for i in range(filters)
    ]
    equations.append([Fraction(1)] * filters + [Fraction(0)] + [Fraction(c == full) for c in range(full + 1)])
    for column in range(filters + 1):
        pivot = next(r for r in range(column, filters + 1) if equations[r][column])
        equations[column], equations[pivot] = equations[pivot], equations[column]
        scale = equations[column][column]
        equations[column] = [value / scale for value in equations[column]]
        for row in range(filters + 1):
            if row != column and equations[row][column]:
                factor = equations[row][column]
                equations[row] = [a - factor * b for a, b in zip(equations[row], equations[column])]
    scaled = [[value * math.factorial(filters) for value in row[filters + 1 :]] for row in equations[:filters]]
    return np.array([[int(value) for value in row] for row in scaled], np.int64)


def _steps(letters: str) -> tuple[list[str], np.ndarray]:
    """Every order's name, repeated per step, and each step's number, filter, coalition before and after it."""
    names, steps = [], []
    for order in permutations(range(len(letters))):
        before = 0
        for step, place in enumerate(order, 1):
            names.append("".join(letters[p] for p in order))
            steps.append((step, place, before, before | 1 << place))
            before |= 1 << place
    return names, np.array(steps).T


def audit_filter_orders(failures: DataFrame, letters: str, marks: Sequence[str] = ()) -> DataFrame:
    """What every filter does at its step in every order, per ``part``.

    ``failures`` has a row per document: ``part``, ``failed`` (one bit per filter,
    in the order of ``letters``) and boolean ``marks``. Returns ``part``,
    ``filter_order``, ``step``, ``kept``, ``removed``, ``redundant``, ``unique_fails``,
    ``<mark>_lost`` for every mark, and ``shapley``: what the filter removes, summed
    over all orders. Parts without rows have none.
    """
    coalitions = range(1 << len(letters))
    counted = failures.groupBy("part", "failed").agg(
        F.count(F.lit(1)).alias("n"), *[F.count_if(F.col(mark)).alias(f"n_{mark}") for mark in marks]
    )

    def removals(count: str) -> list:
        fails = [F.when(F.col("failed").bitwiseAND(F.lit(c)) != 0, F.col(count)) for c in coalitions]
        return F.array(*[F.coalesce(F.sum(f), F.lit(0)) for f in fails]).alias(count)

    tables = ["n", *[f"n_{mark}" for mark in marks]]
    parts = counted.groupBy("part").agg(F.sum("n").alias("rows"), *[removals(table) for table in tables])

    names, (step, place, before, after) = _steps(letters)
    weights, full = shapley_weights(len(letters)), coalitions[-1]

    def explain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                removed = {t: batch.column(t)[at].values.to_numpy() for t in tables}
                rows, n = batch.column("rows")[at].as_py(), removed["n"]
                here = {t: n[after] - n[before] for t, n in removed.items()}
                columns = {
                    "part": pa.array([batch.column("part")[at].as_py()] * len(names)),
                    "filter_order": pa.array(names),
                    "step": pa.array(step.astype(np.int32)),
                    "kept": rows - n[after],
                    "removed": here["n"],
                    "redundant": n[1 << place] - here["n"],
                    "unique_fails": n[full] - n[full ^ (1 << place)],
                    **{f"{mark}_lost": here[f"n_{mark}"] for mark in marks},
                    "shapley": (weights @ n)[place],
                }
                yield pa.RecordBatch.from_pydict({k: pa.array(v) for k, v in columns.items()})

    longs = ["kept", "removed", "redundant", "unique_fails", *[f"{mark}_lost" for mark in marks], "shapley"]
    schema = "part string, filter_order string, step int, " + ", ".join(f"`{name}` long" for name in longs)
    return parts.mapInArrow(explain, schema)


def audit_document_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Audit the document filters per source, with the good and toxic documents that each step loses.

    ``labels`` tells ``quality`` and ``toxic`` of some documents by ``doc_id``; of
    repeated labels the highest counts. See :func:`document_failures` for odd rows.
    """
    marked = labels.where("doc_id is not null").groupBy(F.col("doc_id").alias("id"))
    marked = marked.agg((F.max("quality") == 1).alias("good"), (F.max("toxic") == 1).alias("toxic"))
    failures = document_failures(docs).join(marked, "id", "left")
    return audit_filter_orders(failures, FILTERS, ["good", "toxic"])
