"""Exact shard sizes, gapless slots and a uniform deal."""

import zlib
from collections import Counter, defaultdict

from tickstream.llm import queries
from tickstream.llm.sharding import communication_matrix, shuffle_into_shards


def test_sizes_and_slots(documents):
    rows = [(i if i % 7 else None, None if i % 5 == 0 else f"text {i % 40}") for i in range(1003)]
    table = documents(rows).repartition(5).withColumnRenamed("n_chars", "slot")
    found = shuffle_into_shards(table, 8, block_rows=50)
    assert found.columns == ["doc_id", "text", "lang", "source", "shard", "slot"]
    found = found.collect()
    slots = defaultdict(list)
    for r in found:
        slots[r.shard].append(r.slot)
    assert all(sorted(x) == list(range(len(x))) for x in slots.values())
    assert sorted(map(len, slots.values())) == [125] * 5 + [126] * 3
    assert Counter((r.doc_id, r.text) for r in found) == Counter(rows)


def test_whole_documents_are_moved(documents, spark, tmp_path, monkeypatch):
    texts, moved = {1: "a text", 2: None, 3: "\xe9"}, []
    documents(list(texts.items())).write.parquet(f"{tmp_path}/documents.parquet")
    monkeypatch.setattr(queries, "shuffle_into_shards", lambda rows, shards: moved.append(rows.columns) or shuffle_into_shards(rows, shards))
    found = queries.shuffled_shards(spark, str(tmp_path)).collect()
    assert moved == [["doc_id", "text", "lang", "source", "n_chars"]]
    assert {r.doc_id: (r.size, r.text_crc32) for r in found} == {i: (len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t in texts.items()}


def test_fewer_rows_than_shards(documents):
    assert {(r.shard, r.slot) for r in shuffle_into_shards(documents([(1, "a"), (2, "b")]), 8).collect()} == {(0, 0), (1, 0)}
    assert shuffle_into_shards(documents([]), 8).count() == 0


def test_places_are_uniform(documents):
    table, seen = documents([(i, None) for i in range(6)]).coalesce(2).cache(), Counter()
    for seed in range(60):
        seen.update((r.doc_id, r.shard) for r in shuffle_into_shards(table, 3, seed).collect())
    assert len(seen) == 18 and all(8 <= n <= 34 for n in seen.values())


def test_matrix_keeps_both_sums():
    matrix = list(communication_matrix([5, 0, 9, 6], [7, 7, 6], 1))
    assert [int(r.sum()) for r in matrix] == [5, 0, 9, 6] and sum(matrix).tolist() == [7, 7, 6]
