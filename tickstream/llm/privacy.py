"""Personal data in documents, and the words that would give it away.

E-mail addresses, IP addresses, card and phone numbers are found by pattern. Each distinct value is a
protected entity. Every word of a document is counted together with the entities there. The pointwise
mutual information of word and entity over the whole corpus, as a share of the entity's own information,
says how much of the entity the word discloses. Words above one limit are to be removed, words above a
lower one replaced by something more general, wherever they stand, also in documents without the entity.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstream.llm.hashing import word_hashes
from tickstream.llm.tables import stored

MIN_TEXTS = 3
GENERALISED, REMOVED = 0.8, 0.9
FILTER_BITS = 1 << 22
KINDS = ("email", "ip", "card", "phone", "generalised", "removed")

# A digit run is only tried from its first digit, and an address from its at sign, so that no text takes quadratic time.
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = re.compile(r"[A-Za-z0-9._%+-]+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_TOKEN = re.compile(r"[^\x20\x09-\x0D]+")


def _luhn(digits: str) -> bool:
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * d, 10)) for d in values[1::2])) % 10 == 0


def identifiers(text: str) -> list[tuple[str, int, int]]:
    """``kind, start, end`` of all identifiers, by kind and then by start."""
    found, end = [], 0
    for match in _DOMAIN.finditer(text) if "@" in text else ():
        start = match.start()
        while start > end and _LOCAL.fullmatch(text, start - 1, start):
            start -= 1
        if start < match.start():
            end = match.end()
            found.append(("email", start, end))
    for match in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in match[0].split(".")):
            found.append(("ip", *match.span()))
    for match in _CARD.finditer(text):
        digits = match[0].replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and _luhn(digits):
            found.append(("card", *match.span()))
    for match in _PHONE.finditer(text) if "+" in text else ():
        if 8 <= sum(c.isdigit() for c in match[0]) <= 15:
            found.append(("phone", *match.span()))
    return found


def _joined(spans: list[tuple[str, int, int]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def _free_words(text: str, spans: list[tuple[str, int, int]]) -> Iterator[tuple[int, int, int]]:
    """``number, start, end`` of the words of ``text`` that touch none of ``spans``."""
    taken, at = sorted((start, end) for _, start, end in spans), 0
    for number, match in enumerate(_TOKEN.finditer(text)):
        start, end = match.span()
        while at < len(taken) and taken[at][1] <= start:
            at += 1
        if at == len(taken) or taken[at][0] >= end:
            yield number, start, end


def _entity(value: str) -> int:
    return int.from_bytes(hashlib.blake2b(value.lower().encode(), digest_size=8).digest(), "big", signed=True)


_FOUND = ("doc_id long, row_key long, text_key long, n_email long, n_ip long, n_card long, n_phone long, "
          "base_sha256 string, base string, entities array<long>, terms array<long>")


def _identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Identifiers of each text and, where it has any, their hashes and those of its other words, each once."""
    for batch in batches:
        texts = [text.as_py() or "" for text in batch.column(3)]
        spans = [identifiers(text) for text in texts]
        counts = [pa.array([sum(s[0] == kind for s in found) for found in spans], pa.int64()) for kind in KINDS[:4]]
        joined = [_joined(found) for found in spans]
        entities = [sorted({_entity(text[start:end]) for _, start, end in found}) for text, found in zip(texts, spans, strict=True)]
        others = [" ".join(text[start:end] for _, start, end in _free_words(text, found)) if found else ""
                  for text, found in zip(texts, spans, strict=True)]
        words, bounds = word_hashes(pa.array(others, pa.large_string()))
        terms = [np.unique(words[first:end]).view(np.int64) for first, end in zip(bounds, bounds[1:], strict=False)]
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:3], *counts, pa.array([hashlib.sha256(x.encode()).hexdigest() for x in joined], pa.string()),
             pa.array(joined, pa.string()), pa.array(entities, pa.list_(pa.int64())), pa.array(terms, pa.list_(pa.int64()))],
            names=[field.split()[0] for field in _FOUND.split(", ")])


def _term_filter(terms: DataFrame) -> np.ndarray:
    """A bitmap of fixed size with a bit for each ``term``; false hits cost some rows and are dropped by later joins."""
    place = F.col("term").bitwiseAND(F.lit(FILTER_BITS - 1)) + 1
    parts = terms.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    bitmap = np.zeros(FILTER_BITS // 8, np.uint8)
    for part, bits in parts.collect():
        bitmap[(part - 1) * len(bits):part * len(bits)] = np.frombuffer(bits, np.uint8)
    return bitmap


def _hits(bitmap: np.ndarray, words: np.ndarray) -> np.ndarray:
    at = words & np.uint64(FILTER_BITS - 1)
    return np.flatnonzero((bitmap[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1)


def _document_counts(bitmap: np.ndarray):
    """Counts, by word hash, the documents that hold a word whose bit is set in ``bitmap``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, bounds = word_hashes(batch.column(0))
            hit = _hits(bitmap, words)
            text = np.searchsorted(bounds, hit, side="right")
            pairs = np.unique(np.stack([words[hit], text.astype(np.uint64)]), axis=1)
            terms, counts = np.unique(pairs[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(terms.view(np.int64)), pa.array(counts, pa.int64())], names=["term", "documents"])
    return run


def _occurrences(bitmap: np.ndarray):
    """Where words whose bit is set in ``bitmap`` stand outside identifiers."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, bounds = word_hashes(batch.column(1))
            hit = _hits(bitmap, words)
            owner = np.searchsorted(bounds, hit, side="right") - 1
            rows, terms, starts, ends = [], [], [], []
            for row in np.unique(owner).tolist():
                text, first = batch.column(1)[row].as_py(), int(bounds[row])
                wanted = set((hit[owner == row] - first).tolist())
                for number, start, end in _free_words(text, identifiers(text)):
                    if number in wanted:
                        rows.append(row)
                        terms.append(words[first + number])
                        starts.append(start)
                        ends.append(end)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(np.array(terms, np.uint64).view(np.int64)),
                 pa.array(starts, pa.int32()), pa.array(ends, pa.int32())], names=["row_key", "term", "start", "end"])
    return run


def disclosing_terms(texts: DataFrame, found: DataFrame) -> DataFrame:
    """``term, removed``: the words that disclose an entity, and whether they are to go altogether.

    ``found(text_key, entities, terms)`` has the entities and other words of the documents in ``texts(text)``
    that hold any. With ``p`` the share of documents, a word discloses
    ``log(p(word, entity) / (p(word) p(entity))) / -log(p(entity))`` of an entity. One more document
    with the word but without the entity is assumed, so that a few chance meetings with a common entity
    don't count. Both must occur together in at least three different texts, so that copies of one text
    are no evidence; slightly edited copies do count as different.
    """
    alike = found.where(F.size("entities") > 0).groupBy("text_key").agg(
        F.count("*").alias("copies"), F.any_value("entities").alias("entities"), F.any_value("terms").alias("terms"))
    held = alike.select("text_key", "copies", F.explode("entities").alias("entity"))
    # Most identifiers stand in one text only and can't be disclosed by any word.
    entities = stored(held.groupBy("entity").agg(F.count("*").alias("texts"), F.sum("copies").alias("own"))
                      .where(F.col("texts") >= MIN_TEXTS).select("entity", "own"))
    shared = held.join(entities, "entity").groupBy("text_key").agg(F.collect_list("entity").alias("shared"))
    pairs = (alike.join(shared, "text_key").select("copies", "terms", F.explode("shared").alias("entity"))
             .select("copies", "entity", F.explode("terms").alias("term")).groupBy("entity", "term")
             .agg(F.count("*").alias("texts"), F.sum("copies").alias("both")).where(F.col("texts") >= MIN_TEXTS))
    pairs = stored(pairs.select("entity", "term", "both"))
    counted = texts.select("text").mapInArrow(_document_counts(_term_filter(pairs)), "term long, documents long").groupBy("term").agg(
        F.sum("documents").alias("documents"))
    disclosed = 1 + F.log(F.col("both") / (F.col("documents") + 1)) / F.log(F.lit(float(texts.count() + 1)) / F.col("own"))
    return (pairs.join(counted, "term").join(entities, "entity").select("term", disclosed.alias("disclosed"))
            .groupBy("term").agg(F.max("disclosed").alias("disclosed")).where(F.col("disclosed") >= GENERALISED)
            .select("term", (F.col("disclosed") >= REMOVED).alias("removed")))


def find_personal_data(documents: DataFrame) -> DataFrame:
    """``doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans`` for every row of ``documents``.

    Needs ``doc_id`` and ``text``; other columns are ignored. ``spans`` lists ``kind:start:end`` in code
    points, end exclusive, by kind in the order of ``KINDS`` and then by start, joined by commas.
    ``base_sha256`` is the SHA-256 of the same list with only the four identifier kinds. Words count
    without regard to the case of A-Z; those that touch an identifier are never marked. Null and empty
    texts have no spans. Repeated rows get the same result each.
    """
    texts = documents.select(F.col("doc_id").cast("long"), F.xxhash64("doc_id", "text").alias("row_key"), F.xxhash64("text").alias("text_key"), "text")
    found = stored(texts.mapInArrow(_identify, _FOUND))
    terms = stored(disclosing_terms(texts, found))
    places = texts.select("row_key", "text").mapInArrow(_occurrences(_term_filter(terms)), "row_key long, term long, start int, end int")
    # Repeated rows have one key, so their equal marks are taken once.
    marks = places.join(terms, "term").select("row_key", F.struct("removed", "start", "end").alias("mark"))
    listed = marks.groupBy("row_key").agg(F.array_join(F.transform(
        F.sort_array(F.collect_set("mark")),
        lambda m: F.concat_ws(":", F.when(m["removed"], "removed").otherwise("generalised"), m["start"], m["end"])), ",").alias("added"))
    every = F.concat_ws(",", F.when(F.col("base") != "", F.col("base")), "added")
    return found.join(listed, "row_key", "left").select("doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256", every.alias("spans"))


def redact(text: str | None, spans: str) -> str | None:
    """``text`` with each span of :func:`find_personal_data` replaced by its kind; removed words go altogether."""
    if text is None:
        return None
    parts, at = [], 0
    for start, end, kind in sorted((int(s), int(e), kind) for kind, s, e in (span.split(":") for span in spans.split(",") if span)):
        if start >= at:
            parts += [text[at:start], "" if kind == "removed" else f"[{kind}]" if kind != "generalised" else "[detail]"]
        at = max(at, end)
    return "".join([*parts, text[at:]])
