"""Quality verdicts from a hashed n-gram likelihood ratio, next to plain text statistics.

Words and word pairs are hashed into buckets. The log-ratio of a bucket's share in trusted texts to
its share in the whole corpus says how much a word speaks for a text. A text's score is its mean over
all words and pairs, and the verdict is a fixed threshold on it.
"""

from __future__ import annotations

import json
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickstream.llm.columns import let, words

BUCKETS = 1 << 14
TRUSTED_ROWS = 10_000
THRESHOLD = -0.05
SYMBOLS = "#*$%&|<>"
REPEATED = 8


def _hashes(text: Column) -> Column:
    return F.transform(words(text), lambda w: F.xxhash64(w))


def _buckets(hashed: Column) -> Column:
    """The buckets of all words and pairs of neighbours, from the word hashes."""
    after = F.slice(hashed, F.lit(2), F.size(hashed))
    pairs = F.slice(F.zip_with(hashed, after, lambda a, b: F.pmod(F.xxhash64(a, b), F.lit(BUCKETS)).cast("int")),
                    F.lit(1), F.greatest(F.size(hashed) - 1, F.lit(0)))
    return F.concat(F.transform(hashed, lambda h: F.pmod(h, F.lit(BUCKETS)).cast("int")), pairs)


def _repeated_words(hashed: Column) -> Column:
    """How many words lie in windows of eight words that the text holds at least twice."""
    starts = F.sequence(F.lit(1), F.size(hashed) - REPEATED + 1)
    windows = F.transform(starts, lambda i: F.xxhash64(F.slice(hashed, i, REPEATED)))

    def covered(found: Column) -> Column:
        ordered = F.sort_array(F.transform(found, lambda w, i: F.struct(w.alias("w"), i.alias("i"))))
        twice = let(ordered, lambda s: F.filter(s, lambda x, i: F.coalesce(
            (x["w"] == F.get(s, i - 1)["w"]) | (x["w"] == F.get(s, i + 1)["w"]),
            x["w"] == F.get(s, i - 1)["w"], x["w"] == F.get(s, i + 1)["w"], F.lit(False))))
        at = F.sort_array(F.transform(twice, lambda x: x["i"]))
        steps = let(at, lambda a: F.transform(a, lambda x, i: F.least(F.lit(REPEATED), F.coalesce(F.get(a, i + 1) - x, F.lit(REPEATED)))))
        return F.aggregate(steps, F.lit(0), lambda total, x: total + x)

    return F.when(F.size(hashed) > REPEATED, let(windows, lambda w: F.when(
        F.size(F.array_distinct(w)) < F.size(w), covered(w)).otherwise(0))).otherwise(0)


def bucket_weights(documents: DataFrame, trusted: DataFrame, rows: int = TRUSTED_ROWS) -> list[float]:
    """The log-ratio of every bucket's share in trusted texts to its share in all ``documents``.

    The trusted texts are the ``rows`` documents of ``trusted(doc_id)`` with the least id hash, few
    enough to broadcast. All documents count for the corpus. Without trusted texts all weights are 0.
    """
    ids = trusted.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows).withColumn("trusted", F.lit(1))
    marked = documents.select("doc_id", "text").join(F.broadcast(ids), "doc_id", "left")
    counts = (marked.select("trusted", F.explode(let(_hashes(F.col("text")), _buckets)).alias("bucket"))
              .groupBy("bucket").agg(F.count("trusted").alias("target"), F.count("*").alias("corpus")))
    table = {r.bucket: (r.target, r.corpus) for r in counts.collect()}
    target, corpus = (sum(x[k] for x in table.values()) + BUCKETS for k in (0, 1))
    if target == BUCKETS:
        return [0.0] * BUCKETS
    shares = ((t + 1, c + 1) for t, c in (table.get(b, (0, 0)) for b in range(BUCKETS)))
    return [math.log(t / target) - math.log(c / corpus) for t, c in shares]


def assess_quality(documents: DataFrame, weights: list[float], threshold: float = THRESHOLD) -> DataFrame:
    """Text statistics, ``likelihood_ratio`` and ``kept`` for every row of ``documents``.

    Needs ``doc_id`` and ``text``; other columns are ignored. Columns: ``n_words``, ``word_chars``,
    ``n_symbols`` (characters of ``#*$%&|<>``), ``n_dup_lines`` (lines with a word that repeat an
    earlier line), ``n_repeat_words`` (words in 8-word windows that occur twice or more),
    ``base_failed`` (under 20 words, or over 30 % repeated ones). ``kept`` is false for those, and
    else tells whether the mean log-ratio of the words and pairs reaches ``threshold``. Null and
    empty texts have no words and fail. Each row is judged by its own text, repeated rows alike.
    """
    table = F.from_json(F.lit(json.dumps([round(w, 6) for w in weights])), "array<double>")
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.translate(line, " \t\n\x0b\x0c\r", "")) > 0)

    def described(hashed: Column) -> Column:
        score = let(_buckets(hashed), lambda b: F.aggregate(b, F.lit(0.0), lambda total, x: total + F.get(table, x)) / F.greatest(F.size(b), F.lit(1)))
        return F.struct(F.size(hashed).cast("long").alias("n_words"), _repeated_words(hashed).cast("long").alias("n_repeat_words"),
                        score.alias("likelihood_ratio"))

    found = documents.select(
        "doc_id", let(_hashes(text), described).alias("of"),
        F.length(F.translate(text, " \t\n\x0b\x0c\r", "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return (found.select("doc_id", "of.n_words", "word_chars", "n_symbols", "n_dup_lines", "of.n_repeat_words", "of.likelihood_ratio")
            .withColumn("base_failed", failed).withColumn("kept", ~failed & (F.col("likelihood_ratio") >= threshold)))
