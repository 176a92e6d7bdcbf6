"""Quality statistics against a plain-Python version, and verdicts on two kinds of text."""

import random
import re
from collections import Counter

from tickstream.llm.quality import assess_quality, bucket_weights


def brute_force(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
    repeated = {j for i in range(len(words) - 7) if windows[tuple(words[i:i + 8])] > 1 for j in range(i, i + 8)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(repeated), len(words) < 20 or 100 * len(repeated) > 30 * len(words))


def test_statistics_equal_plain_python(documents):
    rng = random.Random(8)
    parts = ["a", "b", "c", "\U0001f642x", "d#", "<e>", "\n", "\n", "\t", "\x0b", "  ", "\xa0", "f g h i j k l m n", "line of its own\n"]
    texts = [None, "", " \n ", "w " * 100_000, *(" ".join(rng.choice(parts) for _ in range(rng.randint(1, 90))) for _ in range(250))]
    rows = [(i, text) for i, text in enumerate(texts)]
    found = assess_quality(documents(rows).withColumnRenamed("n_chars", "of"), [0.0] * (1 << 14)).collect()
    assert {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) for r in found} == {
        i: brute_force(text) for i, text in rows}
    assert all(r.kept != r.base_failed for r in found)


def test_texts_unlike_the_trusted_ones_are_rejected(documents):
    rng = random.Random(9)
    good, bad = [f"good{i}" for i in range(200)], [f"bad{i}" for i in range(200)]
    rows = [(i, " ".join(rng.choices(bad if i % 4 == 0 else good, k=80))) for i in range(400)]
    table = documents(rows)
    weights = bucket_weights(table, table.where("doc_id % 4 != 0 and doc_id < 200"))
    assert all(r.kept == (r.doc_id % 4 != 0) for r in assess_quality(table, weights, threshold=-0.5).collect())


def test_without_trusted_texts_or_rows(documents):
    empty = documents([])
    assert set(bucket_weights(documents([(1, "some words"), (None, None)]), empty)) == {0.0}
    assert assess_quality(empty, bucket_weights(empty, empty)).count() == 0
