"""Document quality scores learned from preference pairs (Bradley-Terry model)."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.session import materialize

# Labelled documents whose scores are this close, near 0, are compared with others as one group.
GROUP_WIDTH = 1 / 256
# Steps of the fit, at most, and the change of a weight below which it ends.
MOST_STEPS = 20
SETTLED = 1e-2
# Documents score above this when the model would accept them.
THRESHOLD = 0.3

_LETTERS = np.zeros(256, np.int64)  # byte to character class
_LETTERS[[0x20, *range(0x09, 0x0E)]] = 1
_LETTERS[0x30:0x3A] = 2
_LETTERS[0x41:0x5B] = 3
_LETTERS[0x61:0x7B] = 4
_LETTERS[0x80:] = 5
_LETTERS[[ord(c) for c in ".,;:'\"-()?"]] = 6
_LETTERS[ord("!")] = 7


def text_features(text: str | None) -> list[float]:
    """Language-independent measures of a whole text, each between 0 and about 1."""
    text = text or ""
    raw = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    bytes_in = np.bincount(_LETTERS, np.bincount(raw, minlength=256), 8)
    visible = max(1, len(raw) - int(bytes_in[1]))
    words = text.split()
    count = max(1, len(words))
    lines = [line for line in text.split("\n") if line.strip()]
    repeats = sum(map(str.__eq__, words, words[1:]))
    capitals = sum(map(str.isupper, words))
    return [
        bytes_in[0] / visible,
        bytes_in[2] / visible,
        bytes_in[3] / visible,
        bytes_in[6] / visible,
        bytes_in[7] / visible,
        min(1.0, visible / count / 20),
        len(set(words)) / count,
        repeats / count,
        capitals / count,
        1 - len(set(lines)) / max(1, len(lines)),
        min(1.0, float(np.log1p(len(words))) / 10),
        float(not words),
    ]


@dataclass(frozen=True)
class QualityModel:
    """Weights of standardized features and the raw score that maps to the threshold."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    cut: float

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Scores from 0 to 1; the cut gets ``THRESHOLD``."""
        raw = ((features - self.mean) / self.scale) @ self.weights - self.cut
        return 1 / (1 + (1 - THRESHOLD) / THRESHOLD * np.exp(-np.clip(raw, -50, 50)))


def _weighted(columns: list[Column], weights: np.ndarray) -> Column:
    return sum((column * float(weight) for column, weight in zip(columns, weights)), F.lit(0.0))


def _grouped_by_score(
    rows: DataFrame, mean: np.ndarray, scale: np.ndarray, weights: np.ndarray
) -> dict[int, tuple[np.ndarray, ...]]:
    """Per label, the groups of documents of nearly equal score: their number, and sums of features and of products."""
    width = len(weights)
    upper = np.triu_indices(width)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            standard = (batch.column(1).flatten().to_numpy().reshape(-1, width) - mean) / scale
            near = np.round(np.arcsinh(standard @ weights) / GROUP_WIDTH).astype(np.int64) * 2 + batch.column(0).to_numpy()
            terms = np.hstack([np.ones((len(near), 1)), standard, standard[:, upper[0]] * standard[:, upper[1]]])
            order = np.argsort(near, kind="stable")
            groups, first = np.unique(near[order], return_index=True)
            sums = np.add.reduceat(terms[order], first) if len(first) else terms
            places = np.tile(np.arange(terms.shape[1]), len(groups))
            columns = np.repeat(groups, terms.shape[1]), places, sums.ravel()
            yield pa.RecordBatch.from_arrays([*map(pa.array, columns)], ["group", "place", "value"])

    added = rows.select("label", "features").mapInArrow(add_up, "group long, place long, value double")
    table = added.groupBy("group", "place").agg(F.sum("value").alias("value")).toArrow()
    group, place, value = (table.column(name).to_numpy() for name in ("group", "place", "value"))
    groups = np.unique(group)
    sums = np.zeros((len(groups), 1 + width + len(upper[0])))
    sums[np.searchsorted(groups, group), place] = value
    squares = np.zeros((len(groups), width, width))
    squares[:, upper[0], upper[1]] = squares[:, upper[1], upper[0]] = sums[:, 1 + width :]
    return {label: tuple(part[groups % 2 == label] for part in (sums[:, 0], sums[:, 1 : 1 + width], squares)) for label in (0, 1)}


def _newton_step(groups: dict[int, tuple[np.ndarray, ...]], weights: np.ndarray, penalty: float) -> np.ndarray:
    """Change of the weights that lowers the mean loss over all pairs of documents of different labels."""
    (n_worse, worse, worse_squares), (n_better, better, better_squares) = groups[0], groups[1]
    gaps = (better @ weights / n_better)[:, None] - worse @ weights / n_worse
    lost = 1 / (1 + np.exp(np.clip(gaps, -50, 50)))
    unsure = lost * (1 - lost)
    pairs = n_better.sum() * n_worse.sum()
    slope = ((n_better @ lost) @ worse - (lost @ n_worse) @ better) / pairs + penalty * weights
    across = better.T @ unsure @ worse
    curve = np.tensordot(unsure @ n_worse, better_squares, 1) + np.tensordot(n_better @ unsure, worse_squares, 1)
    curve = (curve - across - across.T) / pairs + penalty * np.eye(len(weights))
    return -np.linalg.solve(curve, slope)


def _score_of_rank(rows: DataFrame, score: Column, rank: int) -> float:
    """The middle between the scores number ``rank`` and ``rank`` + 1 of all rows, counted from the lowest."""
    near = rows.select(score.alias("score")).groupBy(F.round(F.asinh("score"), 4).alias("near"))
    found = near.agg(F.count(F.lit(1)).alias("n"), F.min("score").alias("low"), F.max("score").alias("high"))
    n, low, high = found.orderBy("near").select("n", "low", "high").toPandas().to_numpy(float).T
    below, above = np.searchsorted(np.cumsum(n), [rank, rank + 1])
    return float(high[below] + low[above]) / 2


def fit_preferences(rows: DataFrame, penalty: float = 1e-3) -> QualityModel:
    """Fit weights so that documents of label 1 outscore those of label 0.

    ``rows`` has ``label`` and ``features``. Every document of label 1 is
    compared with every one of label 0. Each pair contributes the logistic
    loss of its score difference; since that depends on the two scores alone,
    documents of nearly equal score are summed up before they are compared.
    The cut is the quantile of all labelled scores at the share of label 0.
    Without both labels there is nothing to compare, and every document
    scores ``THRESHOLD``.
    """
    width = len(text_features(None))
    features = [F.col("features")[n] for n in range(width)]
    number = {row["label"]: row["count"] for row in rows.groupBy("label").count().collect()}
    if len(number) < 2:
        return QualityModel(np.zeros(width), np.ones(width), np.zeros(width), 0.0)
    spread = np.array(rows.agg(*map(F.avg, features), *map(F.stddev_pop, features)).first(), float)
    mean, scale = spread[:width], spread[width:] + 1e-3
    standard = [(feature - float(m)) / float(s) for feature, m, s in zip(features, mean, scale)]
    weights = np.zeros(width)
    for _ in range(MOST_STEPS):  # Newton steps; the loss is convex
        step = _newton_step(_grouped_by_score(rows, mean, scale, weights), weights, penalty)
        weights = weights + step
        if np.abs(step).max() < SETTLED:
            break
    weights = weights.round(6)  # sums differ in their last digits with the order of rows
    return QualityModel(mean, scale, weights, _score_of_rank(rows, _weighted(standard, weights), number[0]))


def train_quality_model(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality"
) -> QualityModel:
    """Fit the model on all documents that are labelled 0 or 1."""
    chosen = labels.filter(F.col(label_col).isin(0, 1)).select(
        F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")
    )
    # Measured where the texts are read, so that only features are sent to meet the labels.
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("body"))
    id_type = texts.schema["id"].dataType.simpleString()
    measured = texts.mapInArrow(_measure, f"id {id_type}, features array<double>")
    return fit_preferences(materialize(measured.join(chosen, "id").select("label", "features"), "labelled-features"))


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        features = [text_features(text.as_py()) for text in batch.column(1)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(features, pa.list_(pa.float64()))], ["id", "features"])


def score_quality(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every document from its whole text: the id, ``score`` and ``predicted``.

    ``predicted`` is 1 from ``THRESHOLD`` on. Missing and empty texts are
    scored alike. One row per input row.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = np.array([text_features(text.as_py()) for text in batch.column(1)], float)
            scores = model.scores(features.reshape(-1, len(model.weights)))
            accepted = (scores >= THRESHOLD).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(scores), pa.array(accepted)], ["id", "score", "predicted"]
            )

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("body"))
    id_type = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(score, f"id {id_type}, score double, predicted int").withColumnRenamed("id", id_col)
