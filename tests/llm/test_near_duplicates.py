"""Near-duplicate groups against a brute-force comparison of all pairs."""

import random

import pyarrow as pa
import pytest

import tickstream.llm.near_duplicates as near_duplicates_module
from tickstream.llm.hashing import word_hashes
from tickstream.llm.near_duplicates import components, near_duplicates


def brute_force(rows, size, percent):
    sets = {}
    for doc_id, text in rows:
        words = (text or "").translate({c: c + 32 for c in range(65, 91)}).split()
        sets[doc_id] = {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()
    parent = {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i
    ids = sorted(sets)
    for i, a in enumerate(ids):
        for b in ids[i + 1:]:
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = sorted((root(a), root(b)))
                parent[y] = x
    return {i: (len(sets[i]), root(i)) for i in ids}


def copies(seed, groups=25):
    """Invented texts with exact copies, light and heavy edits, in one large and many small groups."""
    rng, rows = random.Random(seed), []
    vocabulary = [f"w{i}" for i in range(3000)]
    for group in range(groups):
        base = [rng.choice(vocabulary) for _ in range(rng.choice([2, 5, 40, 150, 400]))]
        for copy in range(60 if group == 0 else rng.randint(1, 6)):
            words = list(base)
            for _ in range(int(len(words) * rng.choice([0, 0, .01, .02, .04, .08]))):
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
            rows.append((len(rows) * 3 + 1, " ".join(words) if copy % 4 else " ".join(words).upper()))
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize(("size", "percent", "crowd"), [(3, 85, 50), (5, 80, 2)])
def test_groups_equal_brute_force(documents, monkeypatch, size, percent, crowd):
    monkeypatch.setattr(near_duplicates_module, "CROWD", crowd)
    rows = copies(size)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(documents(rows), size, percent).collect()}
    assert found == brute_force(rows, size, percent)


def test_odd_rows(documents):
    rows = [(1, None), (2, ""), (3, " \n\t "), (4, "one"), (9, "ONE"), (5, "one two"), (7, "a b c d"), (7, "a b c d"),
            (None, "a b c d"), (8, "x" * 3_000_000), (6, "x" * 3_000_000 + " ")]
    result = near_duplicates(documents(rows), 3, 85).collect()
    assert sorted((r.doc_id or 0, r.n_shingles, r.component_id, r.kept) for r in result if r.doc_id) == [
        (1, 0, 1, True), (2, 0, 2, True), (3, 0, 3, True), (4, 1, 4, True), (5, 1, 5, True), (6, 1, 6, True),
        (7, 2, 7, True), (7, 2, 7, True), (8, 1, 6, False), (9, 1, 4, False)]
    assert [(r.component_id, r.kept) for r in result if r.doc_id is None] == [(None, True)]
    assert near_duplicates(documents([]), 3, 85).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 200)] + [(500, 900), (900, 700)], "a long, b long")
    found = {r.node: r.component for r in components(links).collect()}
    assert found == {i: 1 for i in range(1, 201)} | {500: 500, 700: 500, 900: 500}


def test_words_hash_alike_wherever_they_stand():
    texts = ["alpha beta", None, "", " Beta\talpha\x0bgamma", "gamma" + " pad" * 1_000_000, "é ß"]
    words, bounds = word_hashes(pa.array(texts))
    assert list(bounds) == [0, 2, 2, 2, 5, 1_000_006, 1_000_008]
    assert words[0] == words[3] and words[1] == words[2] and words[4] == words[5]
    assert len(set(words[6:1_000_006])) == 1 and words[-1] != words[-2]
    sliced, cut = word_hashes(pa.array(texts).slice(3, 1))
    assert list(cut) == [0, 3] and list(sliced) == list(words[2:5])
