"""Near-duplicate documents by a multi-index Hamming join of b-bit MinHash signatures.

A document is the set of its distinct word shingles. Its signature has 40 symbols of 16 bits,
cut into 8 chunks of 5. Two signatures that differ in at most 15 symbols have, by the pigeonhole
principle, a chunk with at most one error. Each chunk is therefore entered five times, each time
without one of its symbols, and such a pair meets under at least one of the 40 keys. Links are
confirmed on the full sets.

A group of copies is never expanded into its pairs. Equal sets become one representative. The
members of a key are compared with one of them first, drawn anew for each key, and links join them
into components. Only members that are still apart from that one's component are then compared with
the others of the key. In large groups they meet through their rarest shingles instead: two sets that
are alike enough share one of them, while a passage that many documents quote brings no one together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstream.llm.hashing import mix, shingles, word_hashes
from tickstream.llm.tables import stored

CHUNKS, CHUNK = 8, 5
SYMBOLS = CHUNKS * CHUNK
# Keys with more members than this are replaced by rare shingles where some members are not connected.
CROWD = 50
_rng = np.random.default_rng(7)
_SEEDS = _rng.integers(1, 2**63, SYMBOLS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_KEYS = _rng.integers(1, 2**63, (CHUNKS, CHUNK, CHUNK), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
for _left_out in range(CHUNK):
    _KEYS[:, _left_out, _left_out] = 0


def signature(items: np.ndarray) -> np.ndarray:
    """The 40 16-bit MinHash symbols of a non-empty set of 64-bit hashes."""
    least = np.full(SYMBOLS, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(items), 4096):
        np.minimum(least, np.multiply.outer(_SEEDS, items[at:at + 4096]).min(axis=1), out=least)
    return mix(least) >> np.uint64(48)


def chunk_keys(symbols: np.ndarray) -> np.ndarray:
    """One key for each chunk and left-out symbol."""
    parts = (symbols + np.uint64(1)).reshape(CHUNKS, 1, CHUNK) * _KEYS
    salt = np.arange(SYMBOLS, dtype=np.uint64).reshape(CHUNKS, CHUNK)
    return mix(parts.sum(axis=2, dtype=np.uint64) + salt).ravel()


def _describe(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, bounds = word_hashes(batch.column(1))
            counts, sums, keys = [], [], []
            for lo, hi in zip(bounds[:-1], bounds[1:], strict=True):
                items = shingles(words[lo:hi], size)
                counts.append(len(items))
                sums.append(f"{int(items.sum(dtype=np.uint64)):016x}{int(mix(items).sum(dtype=np.uint64)):016x}"
                            if len(items) else None)
                keys.append(chunk_keys(signature(items)).view(np.int64) if len(items) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(sums, pa.string()),
                 pa.array(keys, pa.list_(pa.int64()))], names=["doc_id", "n_shingles", "content", "keys"])
    return run


def _sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, bounds = word_hashes(batch.column(1))
            items = [shingles(words[lo:hi], size) for lo, hi in zip(bounds[:-1], bounds[1:], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([x.view(np.int64) for x in items], pa.list_(pa.int64()))], names=["node", "items"])
    return run


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose sets are at least ``percent`` per cent alike."""
    one = sets.select(F.col("node").alias("a"), F.col("items").alias("items_a"))
    two = sets.select(F.col("node").alias("b"), F.col("items").alias("items_b"))
    sizes = F.size("items_a") + F.size("items_b")
    both = pairs.join(one, "a").join(two, "b").where(
        100 * F.least(F.size("items_a"), F.size("items_b")) >= percent * F.greatest(F.size("items_a"), F.size("items_b")))
    shared = F.size(F.array_intersect("items_a", "items_b"))
    return both.where(100 * shared >= percent * (sizes - shared)).select("a", "b").distinct()


def _rarest(members: DataFrame, percent: int) -> DataFrame:
    """For each of ``members(node, component, away, items)``, its rarest items as keys.

    A set of ``n`` items shares at least ``percent`` per cent of them with any set that is so alike. In an
    order common to all sets, the two have an item in common among their first ``n - percent * n + 1``.
    ``at`` is the key's place in that order: sets that first meet there share no item before it.
    """
    items = members.select("node", F.explode("items").alias("item"))
    counted = items.join(items.groupBy("item").agg(F.count("*").alias("n")), "item")
    first = F.slice(F.sort_array(F.collect_list(F.struct("n", "item"))), F.lit(1),
                    (F.count("*") - F.ceil(F.count("*") * percent / 100) + 1).cast("int"))
    chosen = counted.groupBy("node").agg(first.alias("first"))
    return (members.drop("items").join(chosen, "node")
            .select(F.posexplode("first.item").alias("at", "key"), "node", "component", "away", "size"))


def components(links: DataFrame) -> DataFrame:
    """``node, component``: the least node that each node of ``links(a, b)`` is connected with.

    Alternates two steps until nothing changes: larger neighbours move to a node's least
    neighbour, then smaller ones do. Each step is an aggregation and a join; no group's links
    are gathered in one place, and the number of steps grows with the logarithm of its size.
    """
    edges = stored(links.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        edges = (both.join(least, "u").where("v > u and v != m")
                 .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        least = edges.groupBy("u").agg(F.min("v").alias("m"))
        edges = stored(edges.join(least, "u").select(F.explode(F.array(
            F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e"))
            .select("e.*").where("u != v").distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    own = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(own)


def near_duplicates(documents: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept``: each document's group of near copies.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored. Words are separated by
    white space and compared without regard to the case of A-Z. Documents are linked when their
    sets of shingles are at least ``percent`` per cent alike (80 or more). ``component_id`` is the
    least ``doc_id`` reachable over links, and that document is the one ``kept``.

    A text with fewer words than a shingle is one shingle. Null texts and texts without words have
    no shingles and stay on their own. Rows that repeat a ``doc_id`` count as one document and
    each get a result row. A row without ``doc_id`` has a null ``component_id`` and is kept.
    """
    columns = "doc_id long, n_shingles long, content string, keys array<long>"
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    described = stored(texts.mapInArrow(_describe(shingle_words), columns))
    first = described.where("content is not null and doc_id is not null").groupBy("content").agg(F.min("doc_id").alias("node"))
    entries = (described.join(first.select("content", F.col("node").alias("doc_id")), ["content", "doc_id"], "left_semi")
               .select(F.col("doc_id").alias("node"), F.explode("keys").alias("key")).distinct())
    # Each key orders its members differently, so the members of a large group meet many others.
    mask = F.xxhash64("key")
    shared = entries.groupBy("key").agg(F.min(F.col("node").bitwiseXOR(mask)).alias("least"), F.count("*").alias("n")).where("n > 1")
    entries = stored(entries.join(shared, "key").select("key", "node", F.col("least").bitwiseXOR(mask).alias("met")))
    pairs = stored(entries.where("node != met").select(F.least("node", "met").alias("a"), F.greatest("node", "met").alias("b")).distinct())

    wanted = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    sets = stored(texts.join(wanted, "doc_id", "left_semi")
                  .mapInArrow(_sets(shingle_words), "node long, items array<long>"))
    links = stored(_confirmed(pairs, sets, percent))
    groups = components(links)

    # Members that are not connected with the one they met are compared with all others of the key.
    own = groups.select(F.col("node").alias("met"), F.col("component").alias("home"))
    labelled = entries.join(groups, "node", "left").join(own, "met", "left").select(
        "key", "node", F.coalesce("component", "node").alias("component"), F.coalesce("home", "met").alias("home"))
    open_keys = labelled.groupBy("key").agg(F.count("*").alias("members"), F.max(F.col("component") != F.col("home")).alias("open")).where("open")
    apart = stored(labelled.join(open_keys, "key").join(sets.select("node", F.size("items").alias("size")), "node").select(
        "key", "node", "component", (F.col("component") != F.col("home")).alias("away"), "size", "members"))
    crowded = apart.where(F.col("members") > CROWD).groupBy("node", "component", "size").agg(F.max("away").alias("away"))
    rare = _rarest(crowded.join(sets.select("node", "items"), "node"), percent)
    meeting = apart.where(F.col("members") <= CROWD).drop("members").withColumn("at", F.lit(0)).unionByName(rare)
    left, right = (meeting.select("key", *(F.col(c).alias(f"{c}_{side}") for c in ("node", "component", "away", "size", "at"))) for side in "ab")
    # The most items that two sets can share if this key is the first that they have in common.
    most = F.least(F.col("size_a") - F.col("at_a"), F.col("size_b") - F.col("at_b"))
    rest = (left.where("away_a").join(right, (left["key"] == right["key"]) & (F.col("component_a") != F.col("component_b"))
                                      & (~F.col("away_b") | (F.col("node_a") < F.col("node_b")))
                                      & ((100 + percent) * most >= percent * (F.col("size_a") + F.col("size_b"))))
            .select(F.least("node_a", "node_b").alias("a"), F.greatest("node_a", "node_b").alias("b")).distinct().join(pairs, ["a", "b"], "left_anti"))
    bridges = stored(_confirmed(rest, sets, percent))
    if not bridges.isEmpty():
        groups = components(links.unionByName(bridges))

    named = first.join(groups, "node", "left").select("content", F.coalesce("component", "node").alias("component_id"))
    component = F.when(F.col("doc_id").isNull(), F.lit(None)).otherwise(F.coalesce("component_id", "doc_id"))
    return (described.join(named, "content", "left")
            .select("doc_id", "n_shingles", component.cast("long").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))
