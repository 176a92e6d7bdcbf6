"""Masked pseudo-likelihood of documents under a small bidirectional window network.

The network sees the two words on either side of a masked position and predicts the word there. Words
are numbered by frequency and cut into classes of equal mass. The network predicts the class, and then
halves the class again and again until one word is left. Each half has its probability by corpus counts,
which the neighbours shift in the first three halvings and in the last, where single words part. A
document's score is the sum of the log probabilities of all its words, each given its neighbours.

Words are told apart by hashed buckets, at least four for each distinct word of the corpus, up to
``MOST_BITS``: beyond about a million distinct words, rare words begin to share buckets. The network
keeps its size: frequent words have rows of their own in its tables, the others share rows by hash.

The corpus counts and the training cover every document. Each task trains a copy of the network on its
rows, and the copies are averaged, weighted by their words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstream.llm.hashing import mix, word_hashes

LEAST_BITS, MOST_BITS = 12, 22
CLASSES = 64
FREQUENT, ALIKE = 960, 16
SIDES = (-2, -1, 1, 2)
EMBEDDED, HIDDEN = 12, 32
# Halvings see only the first units of the hidden layer; with all of them they would take most of the time.
TURNING = 8
OWN_HALVINGS, SHARED_HALVINGS = 2048, 1024
BATCH = 4096
RATE = 0.05
ROUNDS = 2
# Input rows: frequent words, then some for the rarer words of each class, then the text's edge.
EDGE = FREQUENT + CLASSES * ALIKE
SHAPES = {"embedding": (EDGE + 1, EMBEDDED), "inner": (len(SIDES) * EMBEDDED, HIDDEN), "inner_bias": (HIDDEN,),
          "outer": (HIDDEN, CLASSES), "outer_bias": (CLASSES,), "halving": (OWN_HALVINGS + SHARED_HALVINGS, TURNING)}


@dataclass(frozen=True)
class Vocabulary:
    """``place`` is each bucket's number by falling frequency.

    Class ``c`` holds the places from ``first[c]`` to ``first[c + 1]``. A halving is named by the place at
    which its right half begins; ``odds`` has the log odds of that half by corpus counts. ``share`` is the log
    of each place's share in its class.
    """

    place: np.ndarray
    first: np.ndarray
    odds: np.ndarray
    share: np.ndarray


def _buckets(hashes: np.ndarray, bits: int) -> np.ndarray:
    return (hashes >> np.uint64(64 - bits)).astype(np.int64)


def _count(bits: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << bits, np.int64)
        for batch in batches:
            used, n = np.unique(_buckets(word_hashes(batch.column(0))[0], bits), return_counts=True)
            counts[used] += n
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], names=["bucket", "n"])
    return run


def order_words(counts: np.ndarray) -> Vocabulary:
    """Places, classes and odds from the counts of all buckets: at least one for each class, none of them 0."""
    order = np.argsort(-counts, kind="stable")
    place = np.empty(len(counts), np.int32)
    place[order] = np.arange(len(counts))
    before = np.concatenate([[0], np.cumsum(counts[order])])
    first = np.zeros(CLASSES + 1, np.int64)
    for left in range(CLASSES, 0, -1):
        # Each class takes its share of what is left, and at least one word, so that no class is empty.
        begin = first[CLASSES - left]
        goal = before[begin] + (before[-1] - before[begin]) / left
        first[CLASSES - left + 1] = np.clip(np.searchsorted(before, goal), begin + 1, len(counts) - left + 1)
    # Halves are aligned within a class: the lowest set bit of the middle's distance from the start is their width.
    classes = np.searchsorted(first, np.arange(len(counts)), side="right") - 1
    start = first[classes]
    inner = np.arange(len(counts)) - start
    width = np.where(inner > 0, inner & -inner, 1)
    middle = start + inner
    end = np.minimum(middle + width, first[classes + 1])
    odds = np.log(before[end] - before[middle]) - np.log(np.maximum(before[middle] - before[np.maximum(middle - width, 0)], 1))
    share = np.log(np.diff(before) / np.diff(before[first])[classes])
    return Vocabulary(place, first, odds.astype(np.float32), share.astype(np.float32))


def count_words(documents: DataFrame) -> Vocabulary:
    """The vocabulary of all texts, with buckets by their number of distinct words."""
    texts = documents.select("text")
    words = texts.mapInArrow(_distinct, "word long").agg(F.approx_count_distinct("word")).first()[0]
    bits = min(max(LEAST_BITS, int(np.ceil(np.log2(4 * words + 1)))), MOST_BITS)
    counts = np.ones(1 << bits, np.int64)
    for batch in texts.mapInArrow(_count(bits), "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow().to_batches():
        counts[batch.column(0).to_numpy()] += batch.column(1).to_numpy()
    return order_words(counts)


def _distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_arrays([pa.array(np.unique(word_hashes(batch.column(0))[0]).view(np.int64))], names=["word"])


def initial_network(seed: int = 1) -> dict[str, np.ndarray]:
    rng = np.random.default_rng(seed)
    return {name: (np.zeros(shape) if len(shape) == 1 or name == "halving" else
                   rng.normal(0, 1 / np.sqrt(shape[0] if name != "embedding" else 4), shape)).astype(np.float32)
            for name, shape in SHAPES.items()}


def _examples(texts: pa.Array, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every word: the input rows of its neighbours and its place; and the texts' bounds."""
    words, bounds = word_hashes(texts)
    places = vocabulary.place[_buckets(words, int(np.log2(len(vocabulary.place))))].astype(np.int64)
    classes = np.searchsorted(vocabulary.first, places, side="right") - 1
    rows = np.where(places < FREQUENT, places, FREQUENT + classes * ALIKE + (words % np.uint64(ALIKE)).astype(np.int64))
    # Edges stand between texts, so that no word sees the words of another text.
    at = np.arange(len(words)) + 2 * np.repeat(np.arange(1, len(bounds)), np.diff(bounds))
    padded = np.full(len(words) + 2 * len(bounds), EDGE, np.int64)
    padded[at] = rows
    return np.stack([padded[at + side] for side in SIDES], axis=1), places, bounds


@dataclass(frozen=True)
class Target:
    """Each word's class and share there, and the halvings that neighbours shift: whose, which table row, to the right or not, and the odds."""

    classes: np.ndarray
    share: np.ndarray
    word: np.ndarray
    row: np.ndarray
    right: np.ndarray
    odds: np.ndarray


def _targets(vocabulary: Vocabulary, places: np.ndarray) -> Target:
    # The widths of the shifted halvings of each class; 0 where a small class has fewer.
    depth = np.ceil(np.log2(np.diff(vocabulary.first))).astype(np.int64)
    widths = np.stack([*(np.where(depth >= k, 1 << np.maximum(depth - k, 0), 0) for k in (1, 2, 3)), (depth > 3).astype(np.int64)], axis=1)
    classes = np.searchsorted(vocabulary.first, places, side="right") - 1
    start, width = vocabulary.first[classes][:, None], widths[classes]
    middles = start + ((places[:, None] - start) & -(2 * width)) + width
    real = (width > 0) & (middles < vocabulary.first[classes + 1][:, None])
    word, middle = np.nonzero(real)[0], middles[real]
    shared = OWN_HALVINGS + (mix(middle.astype(np.uint64)) % np.uint64(SHARED_HALVINGS)).astype(np.int64)
    return Target(classes, vocabulary.share[places], word, np.where(middle < OWN_HALVINGS, middle, shared), places[word] >= middle, vocabulary.odds[middle])


def _forward(network: dict[str, np.ndarray], near: np.ndarray, target: Target) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The inputs, the hidden layer, the classes' scores, and the log odds of going right at each halving."""
    seen = network["embedding"][near].reshape(len(near), -1)
    hidden = np.tanh(seen @ network["inner"] + network["inner_bias"])
    scores = hidden @ network["outer"] + network["outer_bias"]
    scores -= scores.max(axis=1, keepdims=True)
    return seen, hidden, scores, target.odds + np.einsum("ij,ij->i", hidden[:, :TURNING].take(target.word, axis=0), network["halving"].take(target.row, axis=0))


def _log_one_plus_exp(x: np.ndarray) -> np.ndarray:
    # Several times faster than numpy's logaddexp.
    return np.maximum(x, 0) + np.log(1 + np.exp(-np.abs(x)))


def _log_probabilities(network: dict[str, np.ndarray], near: np.ndarray, target: Target) -> np.ndarray:
    _, _, scores, right = _forward(network, near, target)
    side = np.where(target.right, -1, 1).astype(np.float32)
    shifts = _log_one_plus_exp(side * target.odds) - _log_one_plus_exp(side * right)
    return scores[np.arange(len(near)), target.classes] - np.log(np.exp(scores).sum(axis=1)) + target.share + np.bincount(target.word, shifts, len(near))


def _summed(rows: np.ndarray, values: np.ndarray, shape: tuple[int, ...]) -> np.ndarray:
    """An array of ``shape`` with the ``values`` of equal ``rows`` added up."""
    total = np.zeros(shape, values.dtype)
    if len(rows):
        order = np.argsort(rows.astype(np.uint16), kind="stable")
        sorted_rows = rows[order]
        first = np.flatnonzero(np.diff(sorted_rows, prepend=-1))
        total[sorted_rows[first]] = np.add.reduceat(values.take(order, axis=0), first)
    return total


def _gradients(network: dict[str, np.ndarray], near: np.ndarray, target: Target) -> dict[str, np.ndarray]:
    seen, hidden, scores, right = _forward(network, near, target)
    error = np.exp(scores)
    error /= error.sum(axis=1, keepdims=True)
    error[np.arange(len(near)), target.classes] -= 1
    error /= len(near)
    turn = ((1 / (1 + np.exp(-right)) - target.right) / len(near)).astype(hidden.dtype)[:, None]
    back = error @ network["outer"].T
    back[:, :TURNING] += _summed(target.word, turn * network["halving"].take(target.row, axis=0), (len(near), TURNING))
    inner = back * (1 - hidden ** 2)
    parts = (inner @ network["inner"].T).reshape(-1, EMBEDDED)
    return {"embedding": _summed(near.ravel(), parts, SHAPES["embedding"]), "inner": seen.T @ inner, "inner_bias": inner.sum(axis=0),
            "outer": hidden.T @ error, "outer_bias": error.sum(axis=0),
            "halving": _summed(target.row, turn * hidden[:, :TURNING].take(target.word, axis=0), SHAPES["halving"])}


def _train(network: dict[str, np.ndarray], vocabulary: Vocabulary):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = {name: value.copy() for name, value in network.items()}
        squares = {name: np.full_like(value, 1e-6) for name, value in own.items()}
        trained, rng = 0, np.random.default_rng(0)
        for batch in batches:
            near, places, _ = _examples(batch.column(0), vocabulary)
            order = rng.permutation(len(places))
            for at in range(0, len(order), BATCH):
                chosen = order[at:at + BATCH]
                for name, slope in _gradients(own, near[chosen], _targets(vocabulary, places[chosen])).items():
                    squares[name] += slope ** 2
                    own[name] -= RATE * slope / np.sqrt(squares[name])
            trained += len(order)
        if trained:
            values = np.concatenate([own[name].ravel() for name in SHAPES]).astype(float)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(values))), pa.array(values * trained), pa.array([trained] * len(values), pa.int64())],
                                             names=["at", "value", "words"])
    return run


def train_network(documents: DataFrame, vocabulary: Vocabulary, rounds: int = ROUNDS) -> dict[str, np.ndarray]:
    """The network after one pass over all texts, in ``rounds`` parts with an average after each."""
    network = initial_network()
    for part in range(rounds):
        texts = documents.where(F.pmod(F.xxhash64("text"), F.lit(rounds)) == part).select("text")
        averaged = (texts.mapInArrow(_train(network, vocabulary), "at long, value double, words long")
                    .groupBy("at").agg((F.sum("value") / F.sum("words")).alias("value")).toArrow())
        if averaged.num_rows:
            values = np.zeros(averaged.num_rows, np.float32)
            values[averaged["at"].to_numpy()] = averaged["value"].to_numpy()
            ends = np.cumsum([int(np.prod(shape)) for shape in SHAPES.values()])
            network = {name: x.reshape(shape) for (name, shape), x in zip(SHAPES.items(), np.split(values, ends[:-1]), strict=True)}
    return network


def word_log_probabilities(network: dict[str, np.ndarray], vocabulary: Vocabulary, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The log probability of every word given its neighbours, and the texts' bounds."""
    near, places, bounds = _examples(texts, vocabulary)
    result = np.zeros(len(places))
    for at in range(0, len(places), BATCH):
        result[at:at + BATCH] = _log_probabilities(network, near[at:at + BATCH], _targets(vocabulary, places[at:at + BATCH]))
    return result, bounds


def score_documents(documents: DataFrame, vocabulary: Vocabulary, network: dict[str, np.ndarray]) -> DataFrame:
    """``doc_id, n_words, log_likelihood, mean_log_likelihood`` for every row of ``documents``.

    Needs ``doc_id`` and ``text``; other columns are ignored. ``log_likelihood`` is the sum over all words,
    0 for null and empty texts, whose mean is null. Repeated rows get the same scores each.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, bounds = word_log_probabilities(network, vocabulary, batch.column(1))
            sums = np.diff(np.concatenate([[0], np.cumsum(values)])[bounds])
            counts = np.diff(bounds)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64()), pa.array(sums, pa.float64())],
                                             names=["doc_id", "n_words", "log_likelihood"])

    scored = documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, n_words long, log_likelihood double")
    return scored.withColumn("mean_log_likelihood", F.when(F.col("n_words") > 0, F.col("log_likelihood") / F.col("n_words")))
