"""Identifiers against the plain patterns, and words that disclose them. All personal data here is made up."""

import hashlib
import math
import random
import re
from collections import defaultdict

from tickstream.llm.privacy import find_personal_data, identifiers, redact


def plain(text):
    spans = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    spans += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(x) <= 255 for x in m[0].split("."))]
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = [int(c) for c in m[0] if c.isdigit()][::-1]
        if 16 <= len(digits) <= 19 and sum(d if i % 2 == 0 else (2 * d - 9 if d > 4 else 2 * d) for i, d in enumerate(digits)) % 10 == 0:
            spans.append(("card", *m.span()))
    return spans + [("phone", *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 8 <= sum(c.isdigit() for c in m[0]) <= 15]


def test_identifiers_equal_the_plain_patterns():
    rng = random.Random(6)
    parts = ["a", "b.c", "@", "@", ".", "-", "+", "1", "22", "255", "256", "007", " ", "(", ")", "%", "\xe9", "x@y.zz", "4111 1111 1111 1111",
             "+1 (555) 010-9999", "10.0.0.1", "\U0001f642", "_"]
    for _ in range(20_000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(1, 14)))
        assert identifiers(text) == plain(text), text


def test_long_runs_take_linear_time():
    assert identifiers("a" * 2_000_000 + "1" * 2_000_000 + "@" + "+" * 1_000_000) == []


def test_disclosing_words(documents):
    rng = random.Random(7)
    common = [f"word{i}" for i in range(60)]
    some = lambda n: " ".join(rng.choices(common, k=n))
    rows = [(i, some(30)) for i in range(300)]
    rows += [(1000 + i, f"{some(6)} zanzibar {some(2)} jo@example.com {some(5)}") for i in range(6)]
    rows += [(2000, None), (2001, ""), (1003, rows[303][1])]
    found = {r.doc_id: r for r in find_personal_data(documents(rows).withColumnRenamed("n_chars", "near")).collect()}
    assert len(found) == 308 and found[2000].spans == found[2001].spans == found[5].spans == ""
    assert found[2000].base_sha256 == hashlib.sha256(b"").hexdigest()
    for i, text in rows[300:306]:
        start = text.index("zanzibar")
        assert found[i].n_email == 1 and found[i].spans.split(",")[0] == "email:{}:{}".format(*re.search(r"\S+@\S+", text).span())
        assert found[i].spans.split(",")[1:] == [f"removed:{start}:{start + 8}"]
        assert redact(text, found[i].spans) == text.replace("zanzibar", "").replace("jo@example.com", "[email]")
    assert find_personal_data(documents([])).count() == 0


def disclosing_by_hand(texts):
    """Each disclosing word and its kind, counted with plain sets of documents."""
    holds, has = defaultdict(set), defaultdict(set)
    together = defaultdict(set)
    for i, text in enumerate(texts):
        spans = plain(text or "")
        entities = {text[s:e].lower() for _, s, e in spans}
        for m in re.finditer(r"[^\x20\x09-\x0D]+", text or ""):
            has[m[0].lower()].add(i)
            if not any(s < m.end() and m.start() < e for _, s, e in spans):
                for entity in entities:
                    together[m[0].lower(), entity].add(i)
        for entity in entities:
            holds[entity].add(i)
    kinds = {}
    for (word, entity), both in together.items():
        if len({texts[i] for i in both}) >= 3:
            share = 1 + math.log(len(both) / (len(has[word]) + 1)) / math.log((len(texts) + 1) / len(holds[entity]))
            if share >= 0.8:
                kinds[word] = "removed" if share >= 0.9 or kinds.get(word) == "removed" else "generalised"
    return kinds


def test_marks_equal_a_count_by_hand(documents):
    rng = random.Random(11)
    people = [("Ada Zorn", "ada@example.com"), ("Ben Quill", "10.1.2.3"), ("Cy Marl", "+1 (555) 010-9999")]
    texts = [None, "", "  "]
    for i in range(240):
        words = rng.choices([f"word{k}" for k in range(50)], k=rng.randint(3, 25))
        name, value = people[i % 3]
        # Names also stand far from the address, in other documents without it, and in another case.
        if i % 4 == 0:
            words = [name, *words, f"<{value}>", *words[:2]]
        elif i % 31 == 0 or i % 48 == 5:
            words = [*words, name.upper()]
        texts.append(" ".join(words))
    texts += texts[3:20] * 3
    kinds = disclosing_by_hand(texts)
    assert {"ada", "quill", "marl"} <= set(kinds) and set(kinds.values()) == {"generalised", "removed"}
    found = {r.doc_id: r.spans for r in find_personal_data(documents(list(enumerate(texts)))).collect()}
    for i, text in enumerate(texts):
        base = plain(text or "")
        marks = [(kinds[m[0].lower()], *m.span()) for m in re.finditer(r"[^\x20\x09-\x0D]+", text or "")
                 if m[0].lower() in kinds and not any(s < m.end() and m.start() < e for _, s, e in base)]
        assert found[i] == ",".join(f"{kind}:{s}:{e}" for kind, s, e in base + sorted(marks)), text


def test_a_constant_signature_is_found(documents):
    rng = random.Random(12)
    some = lambda n: " ".join(rng.choices([f"word{i}" for i in range(60)], k=n))
    signature = "Kind regards Dr Nora Velt Harbour Office"
    rows = [(i, some(30)) for i in range(400)] + [(1000 + i, f"{some(20)} {signature} nora@example.com") for i in range(40)]
    found = {r.doc_id: r.spans for r in find_personal_data(documents(rows)).collect()}
    assert all(found[1000 + i].count("removed") == 7 for i in range(40)) and not any(found[i] for i in range(400))
