"""Language identification by words first, then by ever shorter character n-grams.

A word that the model knows is scored by its frequency in each language. An unknown word is scored by
its longest known n-grams, from five letters down to one. A text's language is the one with the highest
sum of log frequencies.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from tickstream.llm.tables import held_out, sample_ids, stored
from tickstream.llm.word_lists import letter_words

ROWS_PER_LANGUAGE = 2000
LONGEST = 5
CACHED_WORDS = 300_000
# The log frequency of a unit that a language lacks, relative to one sighting in all its texts.
MISSING = -2.0
UNKNOWN = "und"


@dataclass(frozen=True)
class LanguageModel:
    """For words (level 0) and n-grams (levels 1 to 5), each unit's row in a table of log frequencies per language."""

    languages: list[str]
    levels: list[dict[str, int]]
    tables: list[np.ndarray]


def grams(word: str, n: int) -> list[str]:
    """The ``n``-letter parts of a word, with a space at either end of the word."""
    padded = f" {word} "
    return [padded[i:i + n] for i in range(len(padded) - n + 1)] if n > 1 else list(word)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for text, lang in zip(batch.column(0), batch.column(1).to_pylist(), strict=True):
            for words in letter_words(text.as_py()):
                counts = Counter((0, w) for w in words)
                for word, times in Counter(words).items():
                    for n in range(1, LONGEST + 1):
                        for gram in grams(word, n):
                            counts[n, gram] += times
                levels, units = zip(*counts, strict=True) if counts else ((), ())
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(counts), pa.string()), pa.array(levels, pa.int32()), pa.array(units, pa.string()),
                     pa.array(list(counts.values()), pa.int64())], names=["lang", "level", "unit", "n"])


def fit_languages(documents: DataFrame, rows_per_language: int = ROWS_PER_LANGUAGE) -> LanguageModel:
    """Fit on at most ``rows_per_language`` texts for each non-null ``lang``, none of the held-out fifth.

    The model keeps every word and n-gram of these texts. Of languages that score alike, the
    first by name wins. Repeated rows count each time.
    """
    labelled = documents.where(~held_out(F.col("doc_id")) & F.col("lang").isNotNull() & F.col("text").isNotNull())
    # At most rows_per_language ids for each language: small enough to broadcast.
    ids = F.broadcast(sample_ids(labelled, "lang", rows_per_language))
    counts = stored(documents.select("doc_id", "text").join(ids, "doc_id").select("text", "lang")
                    .mapInArrow(_count, "lang string, level int, unit string, n long").groupBy("lang", "level", "unit").agg(F.sum("n").alias("n")))
    totals = {(r.lang, r.level): r.n for r in counts.groupBy("lang", "level").agg(F.sum("n").alias("n")).collect()}
    languages = sorted({lang for lang, _ in totals})
    # The units of the bounded sample.
    units, levels, tables = counts.toArrow().combine_chunks(), [], []
    for level in range(LONGEST + 1):
        own = units.filter(pc.equal(units["level"], level))
        names = pc.unique(own["unit"])
        table = np.tile([MISSING - np.log(totals.get((lang, level), 1)) for lang in languages], (len(names), 1))
        for at, lang in enumerate(languages):
            part = own.filter(pc.equal(own["lang"], lang))
            table[pc.index_in(part["unit"], names).to_numpy(), at] = np.log(part["n"].to_numpy() / totals.get((lang, level), 1))
        levels.append({unit: row for row, unit in enumerate(names.to_pylist())})
        tables.append(table)
    return LanguageModel(languages, levels, tables)


class _Scores(dict):
    """The row of a word in ``table``, filled in when the word is first met."""

    def __init__(self, model: LanguageModel):
        super().__init__()
        self.levels, self.tables, self.table = model.levels, model.tables, np.zeros((CACHED_WORDS, len(model.languages)))

    def __missing__(self, word: str) -> int:
        at = len(self)
        found, n = [self.levels[0][word]] if word in self.levels[0] else [], LONGEST + 1
        while not found and n > 1:
            n -= 1
            found = [self.levels[n][g] for g in grams(word, n) if g in self.levels[n]]
        self.table[at] = self.tables[n % (LONGEST + 1)][found].mean(axis=0) if found else 0
        self[word] = at
        return at

    def total(self, words: list[str]) -> np.ndarray:
        result = np.zeros(self.table.shape[1])
        for at in range(0, len(words), CACHED_WORDS // 4):
            part = words[at:at + CACHED_WORDS // 4]
            if len(self) + len(part) > CACHED_WORDS:
                self.clear()
            result += self.table[np.fromiter(map(self.__getitem__, part), np.int64, len(part))].sum(axis=0)
        return result


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """``documents`` with ``lang_pred`` and ``lang_score``, the language's probability, for every whole text.

    Needs ``text``; all columns are returned, own ones of these two names replaced. A text without
    letters, also a null one, is ``und`` with score 0, as is every text when the model has no language.
    """
    names = [c for c in documents.columns if c not in ("lang_pred", "lang_score")]
    at = names.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores = _Scores(model)
        for batch in batches:
            langs, shares = [], []
            for text in (value.as_py() for value in batch.column(at)):
                if not model.languages or not any(map(str.isalpha, text or "")):
                    langs.append(UNKNOWN)
                    shares.append(0.0)
                    continue
                total = sum(map(scores.total, letter_words(text)))
                best = int(total.argmax())
                langs.append(model.languages[best])
                shares.append(float(1 / np.exp(total - total[best]).sum()))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(langs, pa.string()), pa.array(shares, pa.float64())],
                                             names=[*names, "lang_pred", "lang_score"])

    kept = documents.select(*(F.col(f"`{c}`") for c in names))
    return kept.mapInArrow(run, StructType([*kept.schema.fields, StructField("lang_pred", StringType()), StructField("lang_score", DoubleType())]))
