"""Benchmark items in documents, copied and with changed values."""

import random

from tickstream.llm.decontamination import benchmark_matches, skipped_items

ITEM = ("A train leaves the old station with Anna and travels 120 km before noon while her brother Peter "
        "waits 45 minutes near the river and then walks 3 miles home with Anna to meet both parents")


def found(documents, rows, items):
    spark = documents([]).sparkSession
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    return {(r.doc_id, r.item_id): r.changed for r in benchmark_matches(documents(rows), benchmark).collect()}


def test_changed_values_are_caught_and_inconsistent_ones_are_not(documents):
    other = ITEM.replace("Anna", "Maria").replace("120 km", "75 yards").replace("Peter", "Omar")
    rng = random.Random(2)
    clean = " ".join(rng.choice(ITEM.lower().split()) for _ in range(400))
    rows = [(1, f"Some words first. {ITEM}. More words."), (2, f"words before {other}\nwords after"), (3, clean),
            (4, ITEM[: len(ITEM) // 2]), (9, " ".join(ITEM.split()[:12])), (5, None), (6, ""), (7, "four words are few"), (1, f"Some words first. {ITEM}. More words."),
            (None, ITEM), (8, f"{'pad ' * 200_000}{ITEM.upper().lower().replace('anna', 'Anna').replace('peter', 'Peter')}")]
    result = found(documents, rows, [(10, ITEM), (11, None), (12, "too short"), (13, ""), (None, ITEM)])
    assert set(result) == {(1, 10), (2, 10), (4, 10), (8, 10)}
    assert result[1, 10] == 0 and result[2, 10] == 4


def test_values_must_map_one_to_one(documents):
    template = "so {} takes five apples and {} eats two apples then {} buys more pears but {} sells some plums when {} wants bread"
    item = template.format(*["Anna"] * 5)
    rows = [(1, template.format(*["Omar"] * 5)), (2, template.format("Omar", "Maria", "Peter", "John", "Ruth"))]
    assert found(documents, rows, [(10, item)]) == {(1, 10): 1}


def test_names_that_open_sentences_and_short_items(documents):
    question = "James has 5 apples. Mary gives him 3 more apples. How many apples does James have now?"
    items = [(1, question), (2, "What is the capital of France?"), (3, "Who discovered radium?"), (4, "Where was Mozart born?"), (5, "\u6cd5\u56fd\u7684\u9996\u90fd\u662f\u54ea\u91cc\uff1f")]
    rows = [(1, question.replace("Mary", "Ruth")), (2, "Geography\nWhat is the capital of France?"), (3, "so who discovered radium then"),
            (4, "Where was Chopin born? Nobody asks."), (5, "\u8bf7\u95ee\u6cd5\u56fd\u7684\u9996\u90fd\u662f\u54ea\u91cc"), (6, "Who discovered it? Radium was born where Mozart was.")]
    assert found(documents, rows, items) == {(1, 1): 1, (2, 2): 0, (3, 3): 0, (4, 4): 1, (5, 5): 0}


def test_parts_and_edited_copies(documents):
    rng = random.Random(3)
    words = [a + b for a in ("ba", "de", "fi", "go", "lu", "mer", "nos", "pil") for b in ("ka", "len", "mi", "tor", "vus")]
    long, short = rng.choices(words, k=400), rng.sample(words, 20)
    rows = [(1, " ".join(long[:300])), (2, " ".join([*short[:10], "edited", *short[11:]])), (3, " ".join(long[50:62])), (4, " ".join(rng.sample(words, 40)))]
    assert found(documents, rows, [(1, " ".join(long)), (2, " ".join(short))]) == {(1, 1): 0, (2, 2): 0}


def test_items_that_say_too_little_match_nothing(documents, spark):
    items = [(1, "Yes"), (2, "The"), (3, "42"), (4, "New York"), (5, None), (6, " - !"), (7, "Who discovered radium?")]
    rows = [(1, "Yes, the 42 people of New York know who discovered radium"), (2, "The answer is yes")]
    assert found(documents, rows, items) == {(1, 7): 0}
    assert {r.item_id for r in skipped_items(spark.createDataFrame(items, "item_id long, text string")).collect()} == {1, 2, 3, 4, 5, 6}


def test_empty_tables(documents):
    assert found(documents, [], [(1, ITEM)]) == {} and found(documents, [(1, ITEM)], []) == {}
