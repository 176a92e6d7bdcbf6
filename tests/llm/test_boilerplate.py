"""Line removal against a brute-force version."""

import random
import re
from collections import defaultdict

from tickstream.llm.boilerplate import remove_boilerplate


def brute_force(rows, min_sites):
    sites, first = defaultdict(set), {}
    for doc_id, text, _, source in sorted(rows):
        for at, line in enumerate((text or "").split("\n")):
            if re.search(r"[^\W\d_]\s*[^\W\d_]|\S\s+\S+\s+\S", line):
                sites[line.strip(" ")].add(source)
                first.setdefault(line.strip(" "), (doc_id, at))
    result = {}
    for doc_id, text, _, _ in rows:
        kept = [line for at, line in enumerate((text or "").split("\n"))
                if len(sites[line.strip(" ")] - {None}) < min_sites or first[line.strip(" ")] == (doc_id, at)]
        result[doc_id] = None if text is None else "\n".join(kept)
    return result


def test_equals_brute_force(documents):
    rng = random.Random(5)
    shared = [f"shared line number {i}" for i in range(40)] + ["two words", "", "one"]
    rows = [(i, "\n".join(rng.choice(shared) + " " * rng.randint(0, 1) if rng.random() < .5 else f"only here {i} {j}" for j in range(rng.randint(0, 9))),
             None, rng.choice(["a", "a", "a", "b", "c", "d", "e", "f", None])) for i in range(120)]
    rows += [(900, None, None, "a"), (901, "", None, "b")]
    found = remove_boilerplate(documents(rows), 6)
    assert found.columns == ["doc_id", "text", "lang", "source", "n_chars", "lines_removed"]
    found = found.collect()
    assert {r.doc_id: r.text for r in found} == brute_force(rows, 6)
    assert sum(r.lines_removed for r in found) > 20


def test_short_unspaced_and_long_lines(documents):
    menu, chinese, passage = "Privacy policy", "\u7248\u6743\u6240\u6709\u4fdd\u7559\u4e00\u5207\u6743\u5229", " ".join(f"term{i}" for i in range(55))
    rows = [(i, f"{menu}\n{chinese}\n}}\nonly {i} here", None, f"site{i}") for i in range(5)]
    rows += [(10 + i, f"{passage}\nown {i} text", None, f"site{i % 2}") for i in range(4)] + [(20, f"{passage} more", None, "a"), (21, f"{passage} more", None, "a")]
    found = {r.doc_id: r.text for r in remove_boilerplate(documents(rows)).collect()}
    assert found[0] == rows[0][1] and all(found[i] == f"}}\nonly {i} here" for i in range(1, 5))
    assert found[10] == rows[5][1] and all(found[10 + i] == f"own {i} text" for i in range(1, 4))
    assert found[20] == found[21] == f"{passage} more"


def test_repeated_rows_and_missing_ids(documents):
    line = "all of this is shared"
    rows = [(3, line, None, "a"), (3, line, None, "a"), (None, line, None, "b"), (5, line + "\nown words stand here", None, "c")]
    found = remove_boilerplate(documents(rows).withColumnRenamed("n_chars", "gone"), 3)
    assert sorted((r.doc_id or 0, r.text) for r in found.collect()) == [(0, ""), (3, line), (3, line), (5, "own words stand here")]
    assert remove_boilerplate(documents([]), 3).count() == 0


def test_a_text_of_very_many_shared_lines(documents):
    lines = [f"shared line {i} of many" for i in range(60_000)]
    rows = [(i, "\n".join([*lines, f"own text of {i}"]), None, f"site{i}") for i in range(3)]
    assert {r.doc_id: r.text for r in remove_boilerplate(documents(rows), 3).collect()} == {0: rows[0][1], 1: "own text of 1", 2: "own text of 2"}
