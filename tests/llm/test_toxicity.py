"""Toxicity scores on held-out texts. All texts, and the insults in them, are made up for the tests."""

import random

import pytest
from pyspark.sql import functions as F

from tickstream.llm.tables import held_out
from tickstream.llm.toxicity import fit_toxicity, score_toxicity

PLAIN = [a + b + c for a in "bdfgklmnprst" for b in "aeiou" for c in ("lan", "mo", "rik", "ta", "vun", "sel")]
RUDE = ["grobnik", "flumper", "snarvok", "drizzock"]
LABELS = "doc_id long, quality int, toxic int"


@pytest.mark.parametrize("vocabulary", [42, len(PLAIN)])
def test_held_out_texts_are_told_apart(documents, spark, vocabulary):
    rng = random.Random(4)
    rows = [(i, " ".join(rng.choices(PLAIN[-vocabulary:], k=30) + (rng.sample(RUDE, 2) if i % 3 == 0 else []))) for i in range(600)]
    table = documents(rows)
    model = fit_toxicity(table, spark.createDataFrame([(i, 1, int(i % 3 == 0)) for i, _ in rows], LABELS))
    unseen = score_toxicity(table, model).where(held_out(F.col("doc_id"))).collect()
    assert len(unseen) > 80
    assert all((r.toxicity >= 0.5) == (r.doc_id % 3 == 0) for r in unseen)


def test_odd_rows_without_labels(documents, spark):
    model = fit_toxicity(documents([]), spark.createDataFrame([], LABELS))
    rows = [(1, None), (1, None), (2, ""), (None, "You worthless IDIOT"), (4, "A kind word. " * 100_000), (5, "kind words " * 100_000 + "idiot")]
    table = documents(rows).withColumnRenamed("n_chars", "toxicity")
    found = score_toxicity(table, model)
    assert sorted(found.columns) == sorted(table.columns)
    assert sorted((r.doc_id or 0, r.toxicity >= 0.5) for r in found.collect()) == [(0, True), (1, False), (1, False), (2, False), (4, False), (5, True)]
    assert score_toxicity(documents([]), model).count() == 0
