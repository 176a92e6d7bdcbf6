"""Source divergence against a plain computation over invented texts."""

import random
import re
from collections import Counter, defaultdict
from itertools import pairwise

import pytest

from tickstream.llm import divergence
from tickstream.llm.divergence import audit_sources

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def plain_audit(rows, least, depth):
    texts = defaultdict(list)
    for _, text, lang, source in rows:
        texts[lang or "", source or ""].append([t.translate(LOWER) for t in TERM.findall(text or "")])
    out = set()
    for lang in {lang for lang, _ in texts}:
        own = {s: t for (g, s), t in texts.items() if g == lang}
        held = Counter(t for docs in own.values() for doc in docs for t in set(doc))
        terms = sorted((t for t, n in held.items() if n >= least), key=str.encode)
        counts = {s: Counter(t for doc in docs for t in doc if held[t] >= least) for s, docs in own.items()}

        def shares(count):
            total = sum(count.values()) + 2 * len(terms)
            return {t: 1 + 10**9 * (count[t] + 2) // total for t in terms}

        f = lambda p, q: (p - q) ** 2 // (p + q)
        p, q = {s: shares(c) for s, c in counts.items()}, shares(sum(counts.values(), Counter()))
        for s in own:
            pairs = [(o, sum(f(p[s][t], p[o][t]) for t in terms)) for o in own if o != s]
            telling = [(t, f(p[s][t], q[t])) for t in terms if counts[s][t] and p[s][t] > q[t]]
            for part, found, limit in (("pair", pairs, None), ("term", telling, depth)):
                ranked = sorted(found, key=lambda x: (-x[1], x[0].encode()))[:limit]
                out |= {(lang, s, part, item, value, i) for i, (item, value) in enumerate(ranked, 1)}
    return out


def invented_rows():
    rng = random.Random(5)
    words = [a + b for a in ("Ba", "do", "ÄX", "漢", "né", "zu", "KI", "\U0001f642") for b in ("n", "Rt", "é", "字", "s", "mo", "")]
    rows = [(i, " ".join(rng.choices(words, k=rng.randint(0, 60))), rng.choice(["en", "de", None]), rng.choice(["a", "b", "é", "", None, "c"])) for i in range(400)]
    return [*rows, (900, None, "fr", "x"), (901, "1 2 _ `", "fr", "y"), (902, "rare words only", "it", "z"), (903, "don't [stop]\x7fnow " * 50, "en", "a"), *rows[:40]]


@pytest.mark.parametrize("small", [False, True])
def test_equals_a_plain_computation(documents, monkeypatch, small):
    if small:  # many blocks and tiles
        monkeypatch.setattr(divergence, "ROWS_PER_BLOCK", 40)
        monkeypatch.setattr(divergence, "SOURCES_PER_TILE", 2)
    rows = invented_rows()
    table = documents(rows).withColumnRenamed("n_chars", "term").withColumnRenamed("doc_id", "n")
    found = audit_sources(table, least_documents=10, depth=5).collect()
    assert {tuple(r) for r in found} == plain_audit(rows, 10, 5)
    assert len(found) == len({tuple(r) for r in found})


def test_partitions_pass_on_few_terms_and_lose_none(spark):
    rng = random.Random(1)
    rows = [("en", "a", f"t{i}", rng.randint(1, 50), rng.randint(50, 90)) for i in range(5000)]
    counts = spark.createDataFrame(rows, "lang string, source string, term string, n long, lang_n long")
    order = counts.coalesce(1).sort("lang", "source", counts.n.desc(), "lang_n", "term")
    kept = [tuple(r) for r in order.mapInArrow(divergence._skyband(4), counts.schema).collect()]
    better = lambda x, y: x[3] >= y[3] and x[4] <= y[4] and x[2] < y[2]
    assert set(kept) == {y for y in rows if sum(better(x, y) for x in rows) < 4} and len(kept) < 500


def test_long_texts_are_read_in_slabs():
    text = b" ".join(b"w%d" % i for i in range(400_000)) + b" " + b"x" * 3_000_000 + b" end"
    parts = list(divergence._terms(text))
    assert len(parts) > 2 and sum(parts, []) == text.split()


def test_no_documents(documents):
    assert audit_sources(documents([])).collect() == []
    assert all(a.rank < b.rank for a, b in pairwise(audit_sources(documents([(1, "a", "en", "x"), (2, "b", "en", "y")])).where("source = 'x'").collect()))
