"""The whole pipeline over a small corpus. All texts, insults included, are made up for the tests."""

import random
import zlib

import numpy as np

import corpus_pipeline


def test_each_stage_removes_its_own_documents_only(documents, spark, tmp_path):
    rng = random.Random(6)
    vocabulary = [a + b + c for a in "bdfgklmnprst" for b in "aeiou" for c in ("lan", "mo", "rik", "ta", "vun")]
    text = lambda n=60: " ".join(rng.choices(vocabulary, k=n))
    shared, question = "this line stands on every one of the sites", f"How many {text(25)} are there?"
    rows = [(i, f"{text()}\n{shared}" if i < 12 else text(), "en", f"site{i}") for i in range(30)]
    rows += [(40, f"{text(20)} you worthless pathetic idiot {text(20)}", "en", "a"), (41, f"{rows[20][1]} end", "en", "b"), (42, rows[21][1], "en", "c"),
             (43, f"{text(30)} {question} {text(30)}", "en", "d"), (44, None, None, None), (45, "", "en", "e"), (46, text(6000), "en", "f")]
    documents(rows).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, question)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in pieces} == {*range(30), 44, 45, 46}
    ends = {}
    for r in sorted(pieces, key=lambda r: (r.doc_id, r.start)):
        assert r.start == ends.get(r.doc_id, 0)
        ends[r.doc_id] = r.start + r.length
    assert all(ends[r.doc_id] == r.doc_tokens for r in pieces)
    assert all(len(r.ids) == r.length and zlib.crc32(np.array(r.ids, "<u4").tobytes()) == r.ids_crc32 for r in pieces)
