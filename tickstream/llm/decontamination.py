"""Benchmark items found in documents, also where numbers, names or units were changed.

Texts are brought to a template: numbers, units after numbers and capitalised names become typed
placeholders, other words lose their case and punctuation. Windows of five template words, or whole
shorter items, are hashed and joined. For each item and document, the replaced values must then map one to one.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickstream.llm.columns import let, words

WINDOW = 5
# A run of so many words of an item is a leak, whatever share of the item it is.
RUN = 13
FILTER_BITS = 1 << 20
# Shorter items, such as a lone answer, stand in many texts by chance.
LEAST_WORDS = 3
NUMBER, UNIT, NAME = "<number>", "<unit>", "<name>"
SIGNS = ".,;:!?\"'()[]{}<>«»„“”‘’…*#$%&|~^_=+/\\-–—"
# Common units of measure and money.
UNITS = """
mm cm m km in ft yd mi inch inches foot feet yard yards mile miles meter meters metre metres kilometer kilometers kilometre kilometres
mg g kg t lb lbs oz gram grams kilogram kilograms ton tons pound pounds ounce ounces
ml cl l liter liters litre litres gallon gallons
s sec min h hr second seconds minute minutes hour hours day days week weeks month months year years
kmh mph percent degree degrees dollar dollars euro euros cent cents usd eur gbp
""".split()
# Words that open sentences and are no names.
COMMON = """
a an the this that these those there here it its he she they we you i his her their our your my
what which who whom whose when where why how if in on at of for from to by with without after before during since until while as
and or but so then now not no yes is are was were do does did has have had can could should would let each every all some many most
le la les un une des ce cette il elle ils elles nous vous que qui quel quelle quand comment pourquoi combien dans en pour si et est
el los las una unos esta este ella ellos qué que quién cuál cuándo dónde cómo cuántos cuántas por para con es son si y
der die das ein eine dieser diese dieses er sie es wir ihr was wer wie wo wann warum welche welcher welches wenn im am von mit und ist sind
""".split()
# Letters of scripts that set no blanks between words, and their signs. The range in front passes over other text quickly.
UNSPACED = r"(?=[\u0e00-\x{3ffff}])(?:([\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}])|[、。，！？；：「」『』（）《》])"


def _bare(word: Column) -> Column:
    return F.lower(F.translate(word, SIGNS, ""))


def _template(word: Column, before: Column) -> Column:
    """The template form of a word. The word before it (empty at the start) only tells units from other words."""
    plain = _bare(word)
    after_number = before.rlike("[0-9]") & plain.isin(UNITS)
    return (F.when(word.rlike(r"[0-9\p{Lu}]"),
                   F.when(word.rlike("[0-9]"), NUMBER).when(after_number, UNIT)
                   .when(word.rlike(r"^\P{L}*\p{Lu}\p{Ll}") & ~plain.isin(COMMON), NAME).otherwise(plain))
            .when(after_number, UNIT).otherwise(plain))


def _written(text: Column) -> Column:
    """The words of a text as written; in scripts without blanks between words, each letter is one."""
    return words(F.regexp_replace(text, UNSPACED, " $1 "))


def _forms(written: Column) -> Column:
    before = F.concat(F.array(F.lit("")), F.slice(written, F.lit(1), F.greatest(F.size(written) - 1, F.lit(0))))
    return F.zip_with(written, before, _template)


def _hashes(forms: Column) -> Column:
    return F.transform(forms, lambda f: F.xxhash64(f))


def _cut(written: Column, hashes: Column, size: int, keep: Callable[[Column], Column]) -> Column:
    """``at, window, run, words`` of the windows of ``size`` words whose hash ``keep`` accepts.

    ``run`` is the hash of the ``RUN`` words from there on, null near the end; ``words`` reach as far.
    """
    at = F.when(F.size(written) >= size, F.sequence(F.lit(1), F.size(written) - size + 1)).otherwise(F.array().cast("array<int>"))
    found = F.filter(F.transform(at, lambda i: F.struct(i.alias("at"), F.xxhash64(F.slice(hashes, i, size)).alias("window"))),
                     lambda x: keep(x["window"]))
    run = lambda at: F.when(at + RUN - 1 <= F.size(written), F.xxhash64(F.slice(hashes, at, RUN)))
    return F.transform(found, lambda x: F.struct(x["at"].alias("at"), x["window"].alias("window"), run(x["at"]).alias("run"),
                                                 F.slice(written, x["at"], max(size, RUN)).alias("words")))


def _word_count(text: Column) -> Column:
    return F.size(F.filter(_written(text), lambda w: _bare(w) != ""))


def skipped_items(benchmark: DataFrame) -> DataFrame:
    """``item_id, text`` of the items that say too little to be looked for: those of fewer than three words."""
    return benchmark.where(F.coalesce(_word_count(F.col("text")), F.lit(0)) < LEAST_WORDS).select("item_id", "text")


def _item_windows(benchmark: DataFrame) -> DataFrame:
    """``item_id, at, size, window, item_run, item_words, slots, whole, literal`` of all items.

    ``size`` is the number of words in the window; ``item_words`` go on to the end of the run. ``slots`` are the placeholders of the words or ``''``. Windows with fewer than three ordinary words
    say too little and are left out. An item without any other window is one ``whole`` window, compared by
    its ``literal`` words where it has fewer than three ordinary ones.
    """
    slots = lambda forms: F.transform(forms, lambda f: F.when(f.isin(NUMBER, UNIT, NAME), f).otherwise(""))
    few = lambda own: F.size(F.filter(own, lambda s: s == "")) < 3
    written, forms = F.col("written"), F.col("forms")
    items = (benchmark.where(F.col("item_id").isNotNull() & (_word_count(F.col("text")) >= LEAST_WORDS))
             .select("item_id", _written(F.col("text")).alias("written")).withColumn("forms", _forms(written)))
    cut = let(_hashes(forms), lambda h: _cut(written, h, WINDOW, lambda _: F.lit(True)))
    cut = F.transform(cut, lambda x: F.struct(x["at"].alias("at"), F.lit(WINDOW).alias("size"), x["window"].alias("window"), x["run"].alias("item_run"),
                                                x["words"].alias("item_words"), slots(F.slice(forms, x["at"], RUN)).alias("slots")))
    literal = few(slots(forms))
    whole = F.struct(F.lit(1).alias("at"), F.size(written).alias("size"), F.xxhash64(_hashes(F.when(literal, F.transform(written, _bare)).otherwise(forms))).alias("window"),
                     F.lit(None).cast("long").alias("item_run"), written.alias("item_words"),
                     F.when(literal, F.transform(written, lambda _: F.lit(""))).otherwise(slots(forms)).alias("slots"))
    items = items.withColumn("cut", F.filter(cut, lambda x: ~few(F.slice(x["slots"], 1, WINDOW)))).withColumn("whole", F.size("cut") == 0)
    return (items.select("item_id", "whole", (F.col("whole") & literal).alias("literal"), F.explode(F.when(F.col("whole"), F.array(whole)).otherwise(F.col("cut"))).alias("w"))
            .select("item_id", "w.*", "whole", "literal").dropDuplicates(["item_id", "at", "window", "item_words"]))


def benchmark_matches(documents: DataFrame, benchmark: DataFrame, coverage: float = 0.8) -> DataFrame:
    """``doc_id, item_id, coverage, changed``: the documents that contain benchmark items.

    ``documents`` needs ``doc_id`` and ``text``, ``benchmark`` ``item_id`` and ``text``; other columns are
    ignored. An item is found when the document holds at least ``coverage`` of its distinct template
    windows, or of its words and at least 13 of them, or 13 words of it in a row. The replaced values must be
    consistent: within a document and item, each number, unit or name of the item stands for one value, and
    each value for one of the item's. The ``coverage`` returned is the share of the item's words, those outside
    all its windows left out; ``changed`` counts the values that differ from the item's. Items shorter than a window are looked for as a whole; those of fewer than
    three words, which :func:`skipped_items` lists, are not. Null and empty texts match nothing. Rows that repeat a document give one result; rows without ids are skipped.
    """
    items = _item_windows(benchmark)
    # The few lengths of items that are compared as a whole.
    shapes = items.where("whole").select("size", "literal").distinct().collect()
    # A filter of fixed size keeps most windows out of the join; the join itself is exact.
    bits = [0] * (FILTER_BITS // 32)
    place = F.pmod("window", F.lit(FILTER_BITS))
    for (at,) in items.select(place.cast("int")).distinct().collect():
        bits[at >> 5] |= 1 << (at & 31)
    table = F.from_json(F.lit(json.dumps(bits)), "array<long>")

    def may_match(window: Column) -> Column:
        at = F.pmod(window, F.lit(FILTER_BITS)).cast("int")
        return F.getbit(F.get(table, F.shiftright(at, 5)), at.bitwiseAND(F.lit(31))) == 1

    def found_in(written: Column) -> Column:
        def cut(forms: Column, sizes: set[int]) -> list[Column]:
            return [let(_hashes(forms), lambda h: F.concat(*(_cut(written, h, size, may_match) for size in sorted(sizes))))] if sizes else []
        return F.concat(*cut(_forms(written), {WINDOW, *(size for size, literal in shapes if not literal)}),
                        *cut(F.transform(written, _bare), {size for size, literal in shapes if literal}))

    hits = (documents.where("doc_id is not null").select("doc_id", F.explode(let(_written(F.col("text")), found_in)).alias("w"))
            .select("doc_id", "w.window", "w.run", "w.words").distinct())
    matches = hits.join(items, "window")
    bare = lambda written: F.transform(written, _bare)
    values = lambda words: F.filter(F.arrays_zip(F.slice("slots", 1, words).alias("slots"), bare(F.slice("item_words", 1, words)).alias("theirs"),
                                                 bare(F.slice("words", 1, words)).alias("ours")), lambda v: v["slots"] != "")
    different = lambda v, *names: F.size(F.array_distinct(F.transform(v, lambda x: F.struct(*(x[n].alias(n) for n in names)))))

    def consistent_run(v: Column) -> Column:
        one_to_one = (different(v, "slots", "theirs", "ours") == different(v, "slots", "theirs")) & (different(v, "slots", "theirs", "ours") == different(v, "slots", "ours"))
        return F.forall(v, lambda x: x["theirs"] == x["ours"]) | (one_to_one & (F.size(v) * WINDOW <= RUN * (WINDOW - 3)))

    in_run = F.when(F.col("run") == F.col("item_run"), let(values(F.lit(RUN)), consistent_run)).otherwise(False)
    matches = matches.select("doc_id", "item_id", "window", "at", in_run.alias("in_run"), values(F.col("size")).alias("values"))

    # The value that most windows give a slot is its value in the document; other windows are set aside.
    slots = (matches.select("doc_id", "item_id", F.explode("values").alias("v"))
             .groupBy("doc_id", "item_id", "v").agg(F.count("*").alias("n")))
    order = F.struct("n", "v.ours")
    ours = slots.groupBy("doc_id", "item_id", "v.slots", "v.theirs").agg(F.max(order).alias("best"))
    one_to_one = (ours.groupBy("doc_id", "item_id", "slots", F.col("best.ours").alias("ours"))
                  .agg(F.max(F.struct("best.n", "theirs")).alias("best")))
    mapping = one_to_one.groupBy("doc_id", "item_id").agg(
        F.collect_set(F.struct("slots", F.col("best.theirs").alias("theirs"), "ours")).alias("mapping"))
    consistent = F.size(F.array_except("values", F.coalesce("mapping", F.array()))) == 0
    fits = (F.size("values") == 0) | F.coalesce(consistent, F.lit(False))
    found = (matches.join(mapping, ["doc_id", "item_id"], "left").groupBy("doc_id", "item_id")
             .agg(F.size(F.collect_set(F.when(fits, F.col("window")))).alias("n"), F.collect_set(F.when(fits | F.col("in_run"), F.col("at"))).alias("found_at"),
                  F.max("in_run").alias("in_run"), F.first("mapping").alias("mapping")))
    sizes = items.groupBy("item_id").agg(F.countDistinct("window").alias("windows"), F.collect_set("at").alias("all_at"), F.first("size").alias("size"))
    covered = lambda at: F.size(F.array_distinct(F.flatten(F.transform(at, lambda x: F.sequence(x, x + F.col("size") - 1)))))
    changed = F.size(F.filter(F.coalesce("mapping", F.array()), lambda m: m["theirs"] != m["ours"]))
    found = found.join(sizes, "item_id").withColumn("held", covered(F.col("found_at"))).withColumn("share", F.col("held") / covered(F.col("all_at")))
    return (found.where((F.col("n") >= coverage * F.col("windows")) | F.col("in_run") | ((F.col("held") >= RUN) & (F.col("share") >= coverage)))
            .select("doc_id", "item_id", F.col("share").alias("coverage"), changed.alias("changed")))
