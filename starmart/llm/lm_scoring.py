"""Log probabilities of whole texts under a language model learned from the corpus.

A word is drawn either from the word counts of all training texts or spelled
by a causal self-attention model, which knows how words are built and what
came before. Counts are right about common words, spelling about rare ones,
and a word never seen can only be spelled. The words that a text has used are
added to the counts for the rest of it. The probabilities of all words that
may come next never sum to more than 1.

Words and subword ids are counted over all training texts, and the attention
model is fitted to all of them: by several tasks, each on its own windows of
the texts, whose weights are averaged after every round.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm import attention
from starmart.llm.attention import AttentionModel
from starmart.llm.byte_level import byte_level_encoding, read_vocabulary
from starmart.llm.shingles import word_hashes
from starmart.session import materialize

# Most frequent words, whose counts every task holds; others are looked up by a join.
FREQUENT_WORDS = 200_000
# One in this many training texts first sets the shares of counts and spelling, and is fitted last.
HELD_TEXTS = 8
# Tasks that fit the attention model side by side, at least, and about how many windows each of them holds.
LEAST_TRAINERS = 3
TRAINER_WINDOWS = 250_000
# How often the trainers' weights are averaged before the texts held back are fitted.
ROUNDS = 5
# Every text is fitted once, or more often if a trainer would make fewer steps, but about MOST_PASSES times at most.
LEAST_STEPS = 2000
MOST_PASSES = 20
# Windows in one step of a trainer that has many.
MOST_STEP_WINDOWS = 512
# Sums of the trainers' weights that reach the driver.
_WEIGHT_SUMS = 16
# Added to every word's count, and to one unseen word.
SMOOTHING = 0.1
# Choices for how many earlier words of a text weigh as much as the corpus counts, and for the share of counts.
PRIOR_WORDS = (125.0, 250.0, 500.0, 1000.0, 2000.0, 4000.0)
COUNTED_SHARES = (0.02, 0.05, 0.1, 0.15, 0.2, 0.25, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9)
# Stands for the end of a text among the word hashes.
END_WORD = -1
# Code points of texts that are scored together, unless one text has more.
_SCORED_TOGETHER = 500_000


class WordSpelling:
    """Subword ids of the words of texts, each after one space."""

    def __init__(self, vocabulary: bytes):
        self._encoding = byte_level_encoding(vocabulary, with_added=False)
        self.end = self._encoding.n_vocab

    def of_text(self, text: str | None) -> np.ndarray:
        """Ids of a text's words in lower case, between two end ids."""
        words = (text or "").encode("utf-8", "surrogatepass").lower().split()
        spaced = b"".join(b" " + word for word in words).decode("utf-8", "replace")
        return np.array([self.end, *self._encoding.encode_ordinary(spaced), self.end], np.int32)

    def id_bytes(self) -> list[bytes]:
        """What every id stands for; the end for nothing."""
        return [*map(self._encoding.decode_single_token_bytes, range(self.end)), b""]


@dataclass
class TextModel:
    """The attention model, the frequent words' counts, and what probabilities need."""

    attention: AttentionModel
    begins_word: np.ndarray
    vocabulary: bytes
    frequent: np.ndarray  # sorted word hashes
    counts: np.ndarray
    tokens: int
    distinct: int
    counted_share: float = 0.5  # chance that a word is drawn from the counts
    prior_words: float = PRIOR_WORDS[-1]  # earlier words of a text that weigh as much as the corpus

    @property
    def total(self) -> float:
        return self.tokens + SMOOTHING * (self.distinct + 1)

    def frequent_counts(self, words: np.ndarray) -> np.ndarray:
        """Counts of ``words``; -1 where a word is not among the frequent ones."""
        if not len(self.frequent):
            return np.full(len(words), -1, np.int64)
        place = np.minimum(np.searchsorted(self.frequent, words), len(self.frequent) - 1)
        return np.where(self.frequent[place] == words, self.counts[place], -1)

    def spelled(self, texts: Sequence[np.ndarray]) -> list[np.ndarray]:
        """Natural log probability of spelling each word of every text, the end included."""
        scores = self.attention.log_probabilities(texts).astype(float)
        begins = [np.flatnonzero(self.begins_word[ids[1:]]) for ids in texts]
        first = np.cumsum([0, *(len(ids) - 1 for ids in texts)])
        words = np.add.reduceat(scores, np.concatenate([start + at for start, at in zip(first, begins)]))
        return np.split(words, np.cumsum([len(at) for at in begins])[:-1])


def _words(text: str | None) -> np.ndarray:
    """Hashes of a text's words in lower case, and its end."""
    return np.append(word_hashes(text).view(np.int64), END_WORD)


def _together(texts: pa.Array) -> Iterator[list[str | None]]:
    """The texts in order, in lists of bounded length."""
    run, size = [], 0
    for text in texts:
        run.append(text.as_py())
        size += len(run[-1] or "")
        if size >= _SCORED_TOGETHER:
            yield run
            run, size = [], 0
    if run:
        yield run


def _recurrences(words: np.ndarray) -> np.ndarray:
    """How often each word occurs before its place in the text."""
    order = np.argsort(words, kind="stable")
    grouped = words[order]
    starts = np.flatnonzero(np.append(True, grouped[1:] != grouped[:-1]))
    before = np.empty(len(words), np.int64)
    before[order] = np.arange(len(words)) - np.repeat(starts, np.diff(np.append(starts, len(words))))
    return before


def _blend(words: np.ndarray, spelled: np.ndarray, share: float, prior: float) -> tuple[np.ndarray, np.ndarray]:
    """Each word's probability as a line in its share of the corpus counts: slope, and log of the intercept."""
    weight = share / (np.arange(len(words)) + prior)
    with np.errstate(divide="ignore"):
        repeated = np.log(weight * _recurrences(words))
    return weight * prior, np.logaddexp(repeated, math.log(1 - share) + spelled)


def count_words(texts: DataFrame) -> DataFrame:
    """Count every word and the ends of all texts: ``word`` (hash) and ``n``. Takes ``body``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [np.empty(0, np.int64), *[_words(text.as_py()) for text in batch.column(0)]]
            words, n = np.unique(np.concatenate(words), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words), pa.array(n.astype(np.int64))], ["word", "n"])

    return texts.select("body").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def count_ids(texts: DataFrame, vocabulary: bytes) -> np.ndarray:
    """How often each subword id follows another in all texts; takes ``body``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spelling = WordSpelling(vocabulary)
        counts = np.zeros(spelling.end + 1, np.int64)
        for batch in batches:
            for run in _together(batch.column(0)):
                counts += np.bincount(np.concatenate([spelling.of_text(text)[1:] for text in run]), minlength=len(counts))
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["id", "n"])

    found = texts.select("body").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(WordSpelling(vocabulary).end + 1, np.int64)
    counts[found.column("id").to_numpy()] = found.column("n").to_numpy()
    return counts


def learn_text_model(texts: DataFrame, counts: DataFrame, vocabulary: bytes) -> TextModel:
    """Fit the model to training texts (``id``, ``body``) and the counts of all their words."""
    totals = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("tokens"), F.count(F.lit(1)).alias("distinct")).first()
    top = counts.orderBy(F.desc("n"), "word").limit(FREQUENT_WORDS).toArrow()
    words, n = top.column("word").to_numpy(), top.column("n").to_numpy()
    order = np.argsort(words)

    id_bytes = WordSpelling(vocabulary).id_bytes()
    rank = np.empty(len(id_bytes), np.int64)
    rank[sorted(range(len(id_bytes)), key=id_bytes.__getitem__)] = np.arange(len(id_bytes))
    id_counts = count_ids(texts, vocabulary)
    classes, shares = attention.id_classes(id_counts, rank)

    drawn = texts.withColumn("draw", F.xxhash64("id", "body"))
    held = F.pmod("draw", F.lit(HELD_TEXTS)) == 0
    windows = id_counts.sum() / attention.BLOCK
    weights = _fit_attention(drawn.filter(~held), classes, vocabulary, windows)
    begins_word = np.array([not spelled or spelled[:1] == b" " for spelled in id_bytes])
    model = TextModel(
        AttentionModel(weights, classes, shares), begins_word, vocabulary, words[order], n[order], totals["tokens"], totals["distinct"]
    )
    model.counted_share, model.prior_words = _likeliest_shares(drawn.filter(held), model)
    model.attention.weights = _averaged_round(drawn.filter(held), classes, vocabulary, windows / HELD_TEXTS, weights, ROUNDS)
    return model


def _fit_attention(texts: DataFrame, classes: np.ndarray, vocabulary: bytes, expected: float) -> attention.Weights:
    """Fit the attention model to all of ``texts``, which have about ``expected`` windows."""
    weights = attention.initial_weights()
    wanted = LEAST_STEPS * attention.STEP_WINDOWS * LEAST_TRAINERS / max(expected, 1)
    passes = math.ceil(min(max(wanted, 1), MOST_PASSES))
    # A round takes some of the parts of the texts, so that all rounds take every part equally often.
    parts = min(passes, ROUNDS)
    part = F.pmod(F.shiftright("draw", 20), F.lit(ROUNDS))
    for number in range(ROUNDS):
        taken = texts.filter(F.pmod(part - number * parts, F.lit(ROUNDS)) < parts)
        weights = _averaged_round(
            taken, classes, vocabulary, expected * parts / ROUNDS, weights, number, math.ceil(passes / ROUNDS)
        )
    return weights


def _averaged_round(
    texts: DataFrame,
    classes: np.ndarray,
    vocabulary: bytes,
    expected: float,
    weights: attention.Weights,
    number: int,
    passes: int = 1,
) -> attention.Weights:
    """Let every trainer improve ``weights`` on all its windows of ``texts``, and average what they find."""
    trainers = max(LEAST_TRAINERS, math.ceil(expected / TRAINER_WINDOWS))
    width = 3 * attention.BLOCK

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spelling = WordSpelling(vocabulary)
        for batch in batches:
            for draw, text in zip(*batch.columns):
                rows = np.hstack(attention.windows([classes[spelling.of_text(text.as_py())]]))
                trainer = (np.arange(len(rows)) + draw.as_py() % trainers) % trainers
                packed = pa.FixedSizeBinaryArray.from_buffers(pa.binary(2 * width), len(rows), [None, pa.py_buffer(rows.tobytes())])
                yield pa.RecordBatch.from_arrays([pa.array(trainer.astype(np.int32)), packed.cast(pa.binary())], ["trainer", "window"])

    def improve(table: pa.Table) -> pa.Table:
        rows = np.sort(table.column("window").to_numpy().astype(f"V{2 * width}").view(f"S{2 * width}"))
        rows = rows.view(np.int16).reshape(len(table), -1)
        step = min(max(len(rows) * ROUNDS // LEAST_STEPS, attention.STEP_WINDOWS), MOST_STEP_WINDOWS)
        steps = np.arange(math.ceil(passes * len(rows) / step))
        rates = 0.01 * (1 - 0.9 * np.minimum(1, (number + steps / len(steps)) / ROUNDS))
        if number == 0:
            rates *= np.minimum(1, (steps + 1) / 50)
        fitted = attention.fit(weights, rows[:, : 2 * attention.BLOCK], rows[:, 2 * attention.BLOCK :], rates, number, step)
        found = np.concatenate([fitted[name].ravel() for name in weights])
        return pa.table({"trainer": table.column("trainer")[:1], "weights": [found.tobytes()]})

    def add(table: pa.Table) -> pa.Table:
        found = [np.frombuffer(row.as_py(), np.float32) for row in table.sort_by("trainer").column("weights")]
        return pa.table({"n": [len(found)], "weights": [np.sum(found, axis=0, dtype=float).tobytes()]})

    windows = texts.select("draw", "body").mapInArrow(cut, "trainer int, window binary")
    found = windows.repartitionByRange(trainers, "trainer").groupBy("trainer").applyInArrow(improve, "trainer int, weights binary")
    found = found.withColumn("sum", F.col("trainer") % _WEIGHT_SUMS).groupBy("sum").applyInArrow(add, "n long, weights binary")
    sums = found.orderBy("weights").collect()
    if not sums:
        return weights
    mean = np.sum([np.frombuffer(row["weights"]) for row in sums], axis=0) / sum(row["n"] for row in sums)
    parts = np.split(mean.astype(np.float32), np.cumsum([value.size for value in weights.values()])[:-1])
    return {name: part.reshape(weights[name].shape) for name, part in zip(weights, parts)}


def _likeliest_shares(texts: DataFrame, model: TextModel) -> tuple[float, float]:
    """The share of counts and the prior words under which texts not fitted are likeliest.

    Each word's own count is left out, and words that are not frequent count as unseen.
    """
    choices = [(share, prior) for share in COUNTED_SHARES for prior in PRIOR_WORDS]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spelling = WordSpelling(model.vocabulary)
        likelihood = np.zeros(len(choices))
        for batch in batches:
            for run in _together(batch.column(0)):
                for text, spelled in zip(run, model.spelled([spelling.of_text(text) for text in run])):
                    words = _words(text)
                    others = model.frequent_counts(words) - 1
                    base = np.where(others > 0, others + SMOOTHING, 0) / model.total
                    for n, choice in enumerate(choices):
                        likelihood[n] += _mixed(base, *_blend(words, spelled, *choice)).sum()
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(choices))), pa.array(likelihood)], ["choice", "likelihood"])

    measured = texts.select("body").mapInArrow(measure, "choice long, likelihood double")
    best = measured.groupBy("choice").agg(F.sum("likelihood").alias("likelihood")).orderBy(F.desc("likelihood"), "choice").first()
    return choices[best["choice"] if best else 0]


def _mixed(base: np.ndarray, slope: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Natural log probability of words with these shares of the corpus counts."""
    with np.errstate(divide="ignore"):
        return np.logaddexp(np.log(slope * base), start)


def score_texts(texts: DataFrame, counts: DataFrame, model: TextModel) -> DataFrame:
    """Score every whole text: ``id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score``.

    Scores are log10 probabilities: ``base_score`` from smoothed counts alone,
    ``score`` from the model. The frequent words of a text are settled where
    the text is read; its other words are joined with their counts.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spelling = WordSpelling(model.vocabulary)
        for batch in batches:
            rows, words_left, slopes_left, starts_left = [], [np.empty(0, np.int64)], [np.empty(0)], [np.empty(0)]
            for run in _together(batch.column(1)):
                for text, spelled in zip(run, model.spelled([spelling.of_text(text) for text in run])):
                    words = _words(text)
                    found = model.frequent_counts(words)
                    here = found >= 0
                    base = (found[here] + SMOOTHING) / model.total
                    slope, start = _blend(words, spelled, model.counted_share, model.prior_words)
                    mixed = _mixed(base, slope[here], start[here])
                    rows.append((len(words), here.sum(), np.log10(base).sum(), mixed.sum() / math.log(10), (~here).sum()))
                    words_left.append(words[~here])
                    slopes_left.append(slope[~here])
                    starts_left.append(start[~here])
            columns = np.array(rows, float).reshape(-1, 5).T
            offsets = pa.array(np.concatenate(([0], np.cumsum(columns[4]))).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    *[pa.array(column.astype(np.int64)) for column in columns[:2]],
                    *map(pa.array, columns[2:4]),
                    pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(words_left))),
                    pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(slopes_left).astype(np.float32))),
                    pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(starts_left))),
                ],
                ["id", "n_tokens", "known", "base", "mixed", "words", "slopes", "starts"],
            )

    id_type = texts.schema["id"].dataType.simpleString()
    schema = (
        f"id {id_type}, n_tokens long, known long, base double, mixed double, "
        "words array<long>, slopes array<float>, starts array<double>"
    )
    scored = texts.select("id", "body").mapInArrow(score, schema)
    scored = materialize(scored.withColumn("row", F.monotonically_increasing_id()), "frequent_word_scores")

    left = scored.select("row", F.explode(F.arrays_zip("words", "slopes", "starts")).alias("w")).select(
        "row", F.col("w.words").alias("word"), F.col("w.slopes").alias("slope"), F.col("w.starts").alias("start")
    )
    n = F.coalesce("n", F.lit(0))
    base = (n + SMOOTHING) / model.total
    mixed = F.when(n > 0, F.log(F.col("slope") * base + F.exp("start"))).otherwise(F.col("start"))
    rest = left.join(counts, "word", "left").groupBy("row").agg(
        F.sum((n > 0).cast("long")).alias("more_known"),
        F.sum(F.log10(base)).alias("more_base"),
        (F.sum(mixed) / math.log(10)).alias("more_mixed"),
    )

    def plus(one: str, other: str) -> Column:
        return F.col(one) + F.coalesce(other, F.lit(0))

    return scored.drop("words", "slopes", "starts").join(rest, "row", "left").select(
        "id",
        "n_tokens",
        plus("known", "more_known").alias("n_known"),
        plus("base", "more_base").alias("base_score"),
        plus("mixed", "more_mixed").alias("score"),
    )


def language_model_scores(
    docs: DataFrame, training: Column, id_col: str = "doc_id", text_col: str = "text", vocabulary: bytes | None = None
) -> DataFrame:
    """Learn from the documents where ``training`` holds, and score all of them.

    Returns the id, ``n_tokens`` (words and one end), ``n_known`` (tokens seen
    in training), ``train_tokens``, ``base_score`` and ``score``, one row per
    input row. A missing text has its end alone. Without training texts, all
    words are spelled by a model that knows nothing.
    """
    columns = [F.col(id_col).alias("id"), F.col(text_col).alias("body")]
    learned = docs.filter(training).select(*columns)
    counts = materialize(count_words(learned), "word_counts")
    model = learn_text_model(learned, counts, vocabulary or read_vocabulary())
    scored = score_texts(docs.select(*columns), counts, model)
    return scored.select(
        F.col("id").alias(id_col), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score"
    )
