"""Toxicity scores from weak supervision.

Voters look for insults: a small built-in lexicon, and lexicons and word-beginning patterns that
stand out in labelled toxic texts. The label column is one more voter. A generative model estimates,
by expectation maximisation, how often each voter fires on toxic and on clean texts, and how far
voters repeat each other; correlated voters share one vote. A linear classifier is then trained on
the model's posterior labels and scores every text.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tickstream.llm.tables import held_out, sample_ids, stored
from tickstream.llm.word_lists import letter_words

ROWS_PER_LABEL = 4000
LEXICONS = 8
SIGNIFICANCE = 25.0
BEGINNINGS = (4, 5, 6)
CACHED_WORDS = 500_000
# What a built-in insult adds to the log-odds before any label is seen.
INSULT_WEIGHT = 6.0

# Common insults in English, German, French and Spanish.
INSULTS = """
idiot idiots moron morons imbecile stupid dumb scum trash loser losers worthless pathetic disgusting clown bastard
asshole bitch whore slut retard filth vermin scumbag dumbass jerk
trottel dummkopf arschloch abschaum schlampe wichser vollidiot
connard salope crétin imbécile ordure abruti
idiota imbécil estúpido gilipollas cabrón basura
""".split()


@dataclass(frozen=True)
class ToxicityModel:
    """Term weights of the linear classifier; a term ending in ``*`` stands for all words that begin so."""

    weights: dict[str, float]
    bias: float


def _terms(word: str) -> list[str]:
    return [word, *(word[:n] + "*" for n in BEGINNINGS if len(word) >= n)]


def _words(text: str | None) -> set[str]:
    return set().union(*letter_words(text))


def _copies_key(text: str) -> int:
    """A number that near copies of a text mostly share: the least hash of three words in a row."""
    words = [w for part in letter_words(text) for w in part]
    return min(zlib.crc32(" ".join(words[i:i + 3]).encode()) for i in range(max(1, len(words) - 2)))


def _sample_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for text, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            words = _words(text)
            if words:
                group = _copies_key(text)
                terms = list({t for w in words for t in _terms(w)})
                yield pa.RecordBatch.from_arrays(
                    [pa.array(terms), pa.array([toxic] * len(terms), pa.int32()), pa.array([group] * len(terms), pa.int64())],
                    names=["term", "toxic", "copies"])


def toxic_terms(sample: DataFrame) -> list[str]:
    """The words and word beginnings that stand out in the toxic texts of ``sample(text, toxic)``.

    They are chosen by the likelihood ratio of their document counts, in which near copies count
    as one text. A term is left out where a shorter beginning that was chosen already covers it.
    """
    terms = sample.mapInArrow(_sample_terms, "term string, toxic int, copies long").distinct()
    totals = {r.toxic: r.n for r in terms.groupBy("toxic").agg(F.countDistinct("copies").alias("n")).collect()}
    toxic, clean = totals.get(1, 0), totals.get(0, 0)
    if not toxic or not clean:
        return []
    counts = terms.groupBy("term").agg(F.sum("toxic").alias("t"), F.sum(1 - F.col("toxic")).alias("c")).where("t >= 3")
    share = toxic / (toxic + clean)
    both = F.col("t") + F.col("c")
    ratio = 2 * (F.col("t") * F.log(F.col("t") / (both * share))
                 + F.when(F.col("c") > 0, F.col("c") * F.log(F.col("c") / (both * (1 - share)))).otherwise(0.0))
    ranked = (counts.where(F.col("t") * clean > 10 * F.col("c") * toxic).withColumn("g", ratio).where(F.col("g") >= SIGNIFICANCE)
              .orderBy(F.desc("g"), F.length("term"), "term").collect())
    beginnings = {r.term for r in ranked if r.term.endswith("*")}
    covered = lambda t: any(t[:n] + "*" in beginnings for n in BEGINNINGS if n < len(t.rstrip("*")) or n == len(t))
    return [r.term for r in ranked if not covered(r.term)]


def _hits(text: str | None, index: dict[str, int], clean: set[str]) -> list[int]:
    """The numbers of the terms in ``index`` that occur in a text; words without any are noted in ``clean``."""
    found = set()
    for word in _words(text) - clean:
        own = [index[t] for t in _terms(word) if t in index]
        if own:
            found.update(own)
        else:
            clean.add(word)
    if len(clean) > CACHED_WORDS:
        clean.clear()
    return sorted(found)


def label_posteriors(votes: np.ndarray, prior: float, rounds: int = 50) -> np.ndarray:
    """The probability that each row is toxic, given 0/1 ``votes``; the first column is the annotator.

    Fits ``P(vote | class)`` for every voter by expectation maximisation, starting at the
    annotator's labels. A voter's evidence is divided by the sum of its absolute correlations with
    all voters within the classes, so voters that always fire together count as one.
    """
    posterior = np.clip(votes[:, 0], 0.02, 0.98).astype(float)
    for _ in range(rounds):
        rates = []
        for weight in (posterior, 1 - posterior):
            rates.append((weight @ votes + 0.5) / (weight.sum() + 1))
        residual = votes - np.outer(posterior, rates[0]) - np.outer(1 - posterior, rates[1])
        spread = np.sqrt((residual ** 2).mean(axis=0)) + 1e-9
        alike = np.abs(residual.T @ residual / len(votes)) / np.outer(spread, spread)
        np.fill_diagonal(alike, 1)
        alike[alike < 0.1] = 0
        fired, silent = np.log(rates[0] / rates[1]), np.log((1 - rates[0]) / (1 - rates[1]))
        odds = (votes * fired + (1 - votes) * silent) @ (1 / alike.sum(axis=1)) + np.log(prior / (1 - prior))
        updated = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
        done = np.abs(updated - posterior).max() < 1e-4
        posterior = updated
        if done:
            break
    return posterior


def linear_classifier(x: np.ndarray, target: np.ndarray, weight: np.ndarray, expected: np.ndarray,
                      penalty: float = 1e-3, steps: int = 400) -> tuple[np.ndarray, float]:
    """Weights and bias of a logistic regression on soft labels, by accelerated gradient descent.

    The penalty draws each weight to its ``expected`` value and the bias to 0.
    """
    expected = np.append(expected, 0)
    x = np.hstack([x, np.ones((len(x), 1), x.dtype)])
    weight = weight / weight.sum()
    rate = 4 / max(1.0, float((x ** 2).sum(axis=1) @ weight))
    w = previous = expected.astype(float)
    for step in range(steps):
        ahead = w + step / (step + 3) * (w - previous)
        p = 1 / (1 + np.exp(-np.clip(x @ ahead, -30, 30)))
        previous, w = w, ahead - rate * (x.T @ ((p - target) * weight) + penalty * (ahead - expected))
    return w[:-1], float(w[-1])


def fit_toxicity(documents: DataFrame, labels: DataFrame, rows_per_label: int = ROWS_PER_LABEL) -> ToxicityModel:
    """Fit on at most ``rows_per_label`` texts of each value of ``labels(doc_id, toxic)``.

    Only rows outside the held-out fifth are read. Without labels of both kinds, the built-in
    insults alone decide.
    """
    labels = labels.where(~held_out(F.col("doc_id")) & F.col("toxic").isin(0, 1)).select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    shares = {r.toxic: r.n for r in labels.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    if len(shares) < 2:
        return ToxicityModel(dict.fromkeys(INSULTS, INSULT_WEIGHT), -INSULT_WEIGHT / 2)
    # The sample's ids are at most rows_per_label for each of two labels, which is small enough to broadcast.
    sample = stored(documents.select("doc_id", "text").join(F.broadcast(sample_ids(labels, "toxic", rows_per_label)), "doc_id").select("text", "toxic"))
    terms = toxic_terms(sample)
    terms += [w for w in INSULTS if w not in terms]
    index = {term: i for i, term in enumerate(terms)}

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        clean: set[str] = set()
        for batch in batches:
            hits = [_hits(text, index, clean) for text in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(1), pa.array(hits, pa.list_(pa.int32()))], names=["toxic", "hits"])

    rows = sample.mapInArrow(describe, "toxic int, hits array<int>").collect()
    x, y = np.zeros((len(rows), len(terms)), np.float32), np.array([r.toxic for r in rows], float)
    for i, r in enumerate(rows):
        x[i, r.hits] = 1
    # Each mined term belongs to one of a few lexicons, words apart from beginnings; all insults are one more.
    voter = np.array([2 * LEXICONS if t in INSULTS else zlib.crc32(t.encode()) % LEXICONS + LEXICONS * t.endswith("*") for t in terms])
    votes = np.stack([y, *(x[:, voter == v].max(axis=1) for v in np.unique(voter)), x.max(axis=1)], axis=1)
    prior = shares[1] / sum(shares.values())
    weight = np.where(y == 1, prior / max(y.mean(), 1e-9), (1 - prior) / max(1 - y.mean(), 1e-9))
    expected = np.where(np.isin(terms, INSULTS), INSULT_WEIGHT, 0)
    weights, bias = linear_classifier(x, label_posteriors(votes, y.mean()), weight, expected)
    return ToxicityModel(dict(zip(terms, map(float, weights), strict=True)), bias)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """``documents`` with ``toxicity``, from 0 to 1, for every whole text.

    Needs ``text``; all columns are returned, an own ``toxicity`` replaced. Null and empty texts get
    the score of a text without any toxic term.
    """
    names = [c for c in documents.columns if c != "toxicity"]
    index = {t: i for i, t in enumerate(model.weights)}
    weights = np.array(list(model.weights.values()))
    at = names.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        clean: set[str] = set()
        for batch in batches:
            odds = np.array([weights[_hits(text.as_py(), index, clean)].sum() for text in batch.column(at)]) + model.bias
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(1 / (1 + np.exp(-np.clip(odds, -30, 30))), pa.float64())],
                                             names=[*names, "toxicity"])

    kept = documents.select(*(F.col(f"`{c}`") for c in names))
    return kept.mapInArrow(run, StructType([*kept.schema.fields, StructField("toxicity", DoubleType())]))
