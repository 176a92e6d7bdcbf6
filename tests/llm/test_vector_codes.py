"""Vector codes against a plain loop over invented vectors."""

import math
import random

import numpy as np

from tickstream.llm.vector_codes import encode_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, entry string"


def plain_codes(rows, parts, entries, rounds):
    kept = sorted((i, [math.floor(256 * x) for x in v]) for i, v, *_ in rows if v and all(x is not None and math.isfinite(x) for x in v))
    size = len(kept[0][1]) // parts
    cut = lambda v: [tuple(v[p * size:(p + 1) * size]) for p in range(parts)]
    books = [[cut(v)[p] for _, v in kept[:entries]] for p in range(parts)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, e, strict=True)), k) for k, e in enumerate(book))

    for _ in range(rounds):
        for p in range(parts):
            members = [[] for _ in books[p]]
            for _, v in kept:
                members[nearest(cut(v)[p], books[p])[1]].append(cut(v)[p])
            books[p] = [tuple(sum(x) // len(m) for x in zip(*m, strict=True)) if m else e for m, e in zip(members, books[p], strict=True)]
    found = [[nearest(part, book) for part, book in zip(cut(v), books, strict=True)] for _, v in kept]
    return sorted((i, [k for _, k in f], [d for d, _ in f]) for (i, _), f in zip(kept, found, strict=True)), books


def check(spark, rows, parts, entries, rounds):
    table = spark.createDataFrame([(*r, "own") for r in rows], SCHEMA).repartition(3)
    found, books = encode_vectors(table, parts, entries, rounds, keep=("label",))
    want, want_books = plain_codes(rows, parts, entries, rounds)
    assert sorted((r.vec_id, r.entry, r.distance) for r in found.collect()) == want
    assert books.tolist() == [[list(e) for e in book] for book in want_books]


def test_equals_a_plain_loop(spark):
    rng = random.Random(2)
    # Few distinct values, so that many distances are equal and many entries stay fixed.
    coarse = [(i, [rng.choice([-0.5, 0.0, 0.25, 1.0]) for _ in range(8)], i % 3) for i in range(300)]
    fine = [(i, [np.float32(rng.gauss(0, 1)).item() for _ in range(8)], None) for i in range(300)]
    odd = [(900, None, 1), (901, [0.0] * 7 + [None], 1), (902, [float("nan")] * 8, 1), (903, [float("-inf")] + [0.0] * 7, None),
           (904, [], 1), (5, [0.125] * 8, 2), (-7, [1000.5, -3.25] * 4, 2), (905, [400_000.0] * 8, 2)]
    for rows in (coarse, fine, coarse + odd):
        for rounds in (1, 4):
            check(spark, rows, 4, 16, rounds)
    check(spark, fine[:5], 2, 16, 2)


def test_no_vectors(spark):
    found, books = encode_vectors(spark.createDataFrame([(1, None, 1, "")], SCHEMA))
    assert found.count() == 0 and books.size == 0
