"""How the sources of one language differ in their words.

Each source is compared with every other source of its language, and with the language as a
whole. A word's share is smoothed and kept as a whole number of billionths, so all results are exact.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickstream.llm.tables import stored

SLAB = 1 << 20
ROWS_PER_BLOCK = 50_000
SOURCES_PER_TILE = 500
# Letters stay, A-Z in lower case, as do all bytes of non-ASCII characters; the rest separates terms.
_TERMS = bytes(b if b >= 128 else ord(chr(b).lower()) if chr(b).isalpha() else 32 for b in range(256))


def _terms(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a text, a slab at a time."""
    at = 0
    while at < len(text):
        end = text.find(b" ", at + SLAB)
        end = len(text) if end < 0 else end
        yield text[at:end].split()
        at = end


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of each term, and documents with it, for each language and source of a batch."""
    for batch in batches:
        found = defaultdict(lambda: (Counter(), Counter()))
        texts = batch.column(2).cast(pa.large_binary())
        for lang, source, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), texts, strict=True):
            occurrences, documents = found[lang, source]
            seen = set()
            for terms in _terms(text.as_py().translate(_TERMS)):
                occurrences.update(terms)
                seen.update(terms)
            documents.update(seen)
        for (lang, source), (occurrences, documents) in found.items():
            n = len(occurrences)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * n, pa.string()), pa.array([source] * n, pa.string()), pa.array(list(occurrences), pa.binary()).cast(pa.string()),
                 pa.array(list(occurrences.values()), pa.int64()), pa.array([documents[t] for t in occurrences], pa.int64())],
                names=["lang", "source", "term", "n", "documents"])


def count_terms(documents: DataFrame, least_documents: int = 10) -> DataFrame:
    """``lang, source, term, n, lang_n``: occurrences of the terms that enough documents of a language hold.

    A term is a run of ASCII letters and non-ASCII characters; A-Z count as lower case.
    """
    texts = documents.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    counts = (texts.mapInArrow(_count, "lang string, source string, term string, n long, documents long")
              .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents")))
    term = Window.partitionBy("lang", "term")
    return (counts.withColumn("lang_n", F.sum("n").over(term)).withColumn("documents", F.sum("documents").over(term))
            .where(F.col("documents") >= least_documents).drop("documents"))


def share(n: Column, total: Column, terms: Column) -> Column:
    """The smoothed share of a term that occurs ``n`` times among ``total``, in billionths and never 0."""
    parts, whole = F.lit(1_000_000_000).cast("decimal(10,0)") * (n + 2).cast("decimal(19,0)"), F.greatest(total + 2 * terms, F.lit(1))
    return F.call_function("div", parts, whole.cast("decimal(19,0)")) + 1


def _skyband(depth: int):
    """Of each source's terms in a partition, those that fewer than ``depth`` others dominate.

    A term dominates another if it is at least as frequent in the source, at most as frequent in
    the language, and earlier in order. Rows come sorted by source, frequent terms first, so a
    term's dominators come before it, and only the terms retained so far need to be compared.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, above = None, None
        for batch in batches:
            if not batch.num_rows:
                continue
            keys = list(zip(batch["lang"].to_pylist(), batch["source"].to_pylist(), strict=True))
            starts = [i for i, key in enumerate(keys) if i == 0 or key != keys[i - 1]]
            for first, end in zip(starts, [*starts[1:], len(keys)], strict=True):
                rows = batch.slice(first, end - first)
                if keys[first] != group:
                    group, above = keys[first], rows.slice(0, 0)
                both = pa.concat_arrays([above["term"], rows["term"]])
                place = pc.rank(both, tiebreaker="dense").to_numpy().astype(np.int64)
                spread = np.concatenate([above["lang_n"].to_numpy(), rows["lang_n"].to_numpy()])
                held = np.arange(len(above))
                for at in range(len(above), len(both), 1024):
                    new = np.arange(at, min(at + 1024, len(both)))
                    beaten = ((spread[held, None] <= spread[new]) & (place[held, None] < place[new])).sum(0)
                    new, beaten = new[beaten < depth], beaten[beaten < depth]
                    within = (spread[new, None] <= spread[new]) & (place[new, None] < place[new])
                    held = np.concatenate([held, new[beaten + np.triu(within, 1).sum(0) < depth]])
                kept = rows.take(pa.array(held[held >= len(above)] - len(above)))
                above = pa.concat_batches([above, kept])
                yield kept
    return run


def telling_terms(counts: DataFrame, groups: DataFrame, depth: int = 10) -> DataFrame:
    """Each source's ``depth`` terms that set it apart most from its language: ``lang, source, item, value, rank``.

    A term's value grows with its count in the source and falls with its count in the language, and
    ties go to the earlier term. A term that ``depth`` others dominate can't be among the results, so
    every partition passes on its skyband only, and the terms left are ranked exactly.
    """
    order = ["lang", "source", F.desc("n"), "lang_n", "term"]
    found = counts.sortWithinPartitions(*order).mapInArrow(_skyband(depth), counts.schema).join(groups, ["lang", "source"])
    p, q = share(F.col("n"), F.col("total"), F.col("terms")), share(F.col("lang_n"), F.col("lang_total"), F.col("terms"))
    best = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return (found.select("lang", "source", F.col("term").alias("item"), p.alias("p"), q.alias("q")).where("p > q")
            .select("lang", "source", "item", F.expr("((p - q) * (p - q)) div (p + q)").alias("value"))
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= depth))


def _differences(terms: pa.Table, groups: pa.Table) -> pa.Table:
    """Summed over the terms of one block: how each source of one tile differs from every source."""
    sources, none = groups["source"].to_pylist(), groups["p"].to_numpy()
    place = {source: i for i, source in enumerate(sources)}
    column = np.array([place[s] for s in terms["source"].to_pylist()], np.int64)
    values, row = terms["p"].to_numpy(), pc.rank(terms["term"], tiebreaker="dense").to_numpy().astype(np.int64) - 1
    left = np.flatnonzero(groups["left"].to_numpy(zero_copy_only=False))
    total = np.zeros((len(left), len(sources)), np.int64)
    slab = max(1, SLAB // max(1, len(sources)))
    order = np.argsort(row, kind="stable")
    row, column, values = row[order], column[order], values[order]
    for first in range(0, int(row[-1]) + 1 if len(row) else 0, slab):
        lo, hi = np.searchsorted(row, [first, first + slab])
        shares = np.tile(none, (int(row[hi - 1]) + 1 - first, 1))
        shares[row[lo:hi] - first, column[lo:hi]] = values[lo:hi]
        for i, source in enumerate(left):
            p = shares[:, source, None]
            total[i] += ((p - shares) ** 2 // (p + shares)).sum(0)
    i, j = np.nonzero(left[:, None] != np.arange(len(sources)))
    name = pa.array(sources, pa.string())
    return pa.table({"lang": pa.array([groups["lang"][0].as_py()] * len(i), pa.string()), "source": name.take(pa.array(left[i])),
                     "item": name.take(pa.array(j)), "value": pa.array(total[i, j], pa.int64())})


def source_differences(counts: DataFrame, groups: DataFrame) -> DataFrame:
    """For each source, every other source of its language by how much their words differ: ``lang, source, item, value, rank``.

    Blocks of terms are compared for all pairs of sources at once, and the blocks' results are
    summed, so no pair is written for each term. Languages with very many sources are split into
    tiles, each of which compares some of the sources with all.
    """
    blocks = counts.count() // ROWS_PER_BLOCK + 1
    tiles = (groups.groupBy("lang").count().agg(F.max("count")).first()[0] or 0) // SOURCES_PER_TILE + 1
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    terms = (counts.join(groups, ["lang", "source"])
             .select("lang", "source", "term", share(F.col("n"), F.col("total"), F.col("terms")).alias("p"),
                     F.pmod(F.xxhash64("term"), F.lit(blocks)).cast("int").alias("block"), every(tiles).alias("tile")))
    sources = (groups.withColumn("block", every(blocks)).withColumn("tile", every(tiles))
               .select("lang", "source", "block", "tile", share(F.lit(0), F.col("total"), F.col("terms")).alias("p"),
                       (F.pmod(F.xxhash64("source"), F.lit(tiles)) == F.col("tile")).alias("left")))
    key = ["lang", "block", "tile"]
    found = (terms.groupBy(*key).cogroup(sources.groupBy(*key))
             .applyInArrow(_differences, "lang string, source string, item string, value long"))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return found.groupBy("lang", "source", "item").agg(F.sum("value").alias("value")).withColumn("rank", F.row_number().over(order))


def audit_sources(documents: DataFrame, least_documents: int = 10, depth: int = 10) -> DataFrame:
    """``lang, source, part, item, value, rank``: which sources differ, and by which terms.

    Part ``pair`` ranks all other sources of the language by their difference, part ``term`` the
    ``depth`` terms that are more common in the source than in its language. Greater values come
    first, then items in the order of their UTF-8 bytes.

    ``documents`` needs ``lang``, ``source`` and ``text``; other columns are ignored, null counts as
    empty and repeated rows count each time. A source without any term still appears in all pairs.
    """
    counts = stored(count_terms(documents, least_documents))
    named = documents.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source")]).distinct()
    langs = counts.groupBy("lang").agg(F.sum("n").alias("lang_total"), F.count_distinct("term").alias("terms"))
    groups = stored(named.join(counts.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left")
                    .join(langs, "lang", "left").fillna(0))
    pairs = source_differences(counts, groups).withColumn("part", F.lit("pair"))
    terms = telling_terms(counts, groups, depth).withColumn("part", F.lit("term"))
    return pairs.unionByName(terms).select("lang", "source", "part", "item", "value", "rank")
