"""Quality rules on documents, judged host by host."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.session import materialize

# White space between words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACE = r"[\x20\x09-\x0D]"
SYMBOLS = "#*$%&|<>"

# A document fails these alone.
MIN_WORDS = 50
MAX_REPEATED_WORDS_PERCENT = 50
# Further rules count only in the failure rate of the host.
MAX_SYMBOLS_PERCENT = 10
MAX_REPEATED_LINES_PERCENT = 30
# A host whose estimated failure rate reaches this loses all its documents.
MAX_HOST_FAILURE_RATE = 0.5


def judge_by_host(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source") -> DataFrame:
    """Measure every document, and keep those that pass themselves and come from a sound host.

    Returns one row per input row: the id, ``n_words``, ``word_chars`` (code
    points in words), ``n_symbols``, ``n_dup_lines`` (lines with a word equal
    to an earlier line), ``n_repeat_words`` (words in three-word windows found
    twice or more), ``base_failed``, ``host_rate`` and ``kept``.

    A host's failure rate is shrunk towards the rate of all hosts by a beta
    prior fitted to the hosts' own rates, so a host with two bad documents out
    of two is not condemned like one with two thousand out of two thousand. A
    missing text has no words and fails. Documents without a host have no
    ``host_rate`` and are judged by themselves.
    """
    body = F.coalesce(F.col(text_col), F.lit(""))
    measured = docs.select(F.col(id_col).alias("id"), F.col(host_col).alias("host"), text_measures(body).alias("m"))
    measured = measured.select("id", "host", "m.*")
    base_failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_WORDS_PERCENT * F.col("n_words")
    )
    failed = (
        F.col("base_failed")
        | (100 * F.col("n_symbols") > MAX_SYMBOLS_PERCENT * F.col("word_chars"))
        | (100 * F.col("n_dup_lines") > MAX_REPEATED_LINES_PERCENT * F.col("n_lines"))
    )
    measured = materialize(
        measured.withColumn("base_failed", base_failed).withColumn("failed", failed), "document_measures"
    )
    rates = host_failure_rates(measured)
    verdict = ~F.col("base_failed") & (F.coalesce("host_rate", F.lit(0.0)) < MAX_HOST_FAILURE_RATE)
    return measured.join(rates, "host", "left").select(
        F.col("id").alias(id_col),
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "host_rate",
        verdict.alias("kept"),
    )


def host_failure_rates(measured: DataFrame) -> DataFrame:
    """Failure rate of each ``host``, shrunk by an empirical beta prior: ``host``, ``host_rate``.

    The prior has the mean of all documents' failures and the spread that the
    hosts' rates show beyond chance. Equal rates, or a single host, leave
    nothing to estimate the spread from; then a prior worth one document holds.
    """
    hosts = (
        measured.filter("host is not null")
        .groupBy("host")
        .agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("failed").cast("long")).alias("bad"))
    )
    moments = hosts.agg(
        F.count(F.lit(1)).alias("hosts"),
        F.sum("n").alias("docs"),
        F.sum("bad").alias("bad"),
        F.sum(F.col("bad") * F.col("bad") / F.col("n")).alias("squares"),
        F.sum(F.col("n").cast("double") * F.col("n")).alias("sizes"),
    ).first()
    alpha, beta = _beta_prior(**moments.asDict())
    return hosts.select("host", ((F.col("bad") + alpha) / (F.col("n") + alpha + beta)).alias("host_rate"))


def _beta_prior(hosts: int, docs: int | None, bad: int | None, squares: float | None, sizes: float | None) -> tuple[float, float]:
    """Beta parameters by the method of moments from binomial counts per host."""
    if not docs:
        return 0.5, 0.5
    mean = bad / docs
    spread = mean * (1 - mean)
    between = squares - docs * mean * mean
    effective = docs - sizes / docs
    if hosts < 2 or spread == 0 or effective <= 0:
        return mean, 1 - mean
    # Share of the spread that lies between hosts; the rest is chance inside them.
    shared = (between / spread - (hosts - 1)) / (effective - (hosts - 1)) if effective > hosts - 1 else 1.0
    strength = 1 / min(max(shared, 1e-6), 0.5) - 1
    return mean * strength, (1 - mean) * strength


def text_measures(text: Column) -> Column:
    """Counts of words, symbols, lines and repetitions in ``text`` as one struct of longs."""
    words = F.filter(F.split(text, SPACE + "+"), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return _let(
        F.struct(words.alias("words"), lines.alias("lines")),
        lambda t: F.struct(
            F.size(t["words"]).cast("long").alias("n_words"),
            F.length(F.regexp_replace(text, SPACE + "+", "")).cast("long").alias("word_chars"),
            F.length(F.regexp_replace(text, f"[^{SYMBOLS}]+", "")).cast("long").alias("n_symbols"),
            F.size(t["lines"]).cast("long").alias("n_lines"),
            (F.size(t["lines"]) - F.size(F.array_distinct(t["lines"]))).cast("long").alias("n_dup_lines"),
            words_in_repeated_windows(t["words"], 3).alias("n_repeat_words"),
        ),
    )


def words_in_repeated_windows(words: Column, width: int) -> Column:
    """Number of words covered by ``width``-word windows that occur twice or more in ``words``."""

    def covered(keys: Column) -> Column:
        placed = F.sort_array(F.transform(keys, lambda key, at: F.struct(key.alias("key"), at.alias("at"))))
        return _let(placed, lambda p: _let(F.sort_array(_repeated_places(p)), lambda at: _cover(at, width)))

    def windows(hashes: Column) -> Column:
        starts = F.slice(hashes, F.lit(1), F.size(hashes) - (width - 1))
        return F.transform(starts, lambda _, i: F.xxhash64(*[F.get(hashes, i + k) for k in range(width)]))

    def count(keys: Column) -> Column:
        return F.when(F.size(F.array_distinct(keys)) == F.size(keys), F.lit(0).cast("long")).otherwise(covered(keys))

    hashed = F.transform(words, lambda word: F.xxhash64(word))
    return F.when(F.size(words) <= width, F.lit(0).cast("long")).otherwise(
        _let(hashed, lambda hashes: _let(windows(hashes), count))
    )


def _repeated_places(placed: Column) -> Column:
    """Places whose key equals that of a neighbour in the sorted array."""
    same = F.filter(
        placed,
        lambda x, i: (x["key"] == F.get(placed, i + 1)["key"]) | ((i > 0) & (x["key"] == F.get(placed, i - 1)["key"])),
    )
    return F.transform(same, lambda x: x["at"])


def _cover(places: Column, width: int) -> Column:
    """Words under windows of ``width`` that start at the sorted ``places``."""
    steps = F.transform(places, lambda at, i: F.least(F.lit(width), F.coalesce(F.get(places, i + 1) - at, F.lit(width))))
    return F.aggregate(steps, F.lit(0).cast("long"), lambda total, step: total + step)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]
