"""Cross-site boilerplate lines, found by how many distinct sites carry a line."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickstream.llm.columns import let

SKETCH_BITS = 10
# Five standard errors of a sketch with 2**10 registers.
MARGIN = 5 * 1.04 / 2 ** (SKETCH_BITS / 2)
# Two letters, whatever the script, or three signs apart; lone brackets, rules and numbers are no boilerplate.
SAYS_SOMETHING = r"\p{L}\s*\p{L}|\S\s+\S+\s+\S"
# Lines of more characters are passages, which two sites don't write alike by chance.
LONG = 200


def _row_key() -> Column:
    return F.xxhash64("doc_id", "text", "source")


def widespread_lines(lines: DataFrame) -> DataFrame:
    """``line, stays``: the lines that at least ``min_sites`` distinct sources carry, and where each occurs first.

    ``lines`` has ``line, source, min_sites`` and the ``place`` of each line. HyperLogLog sketches and first
    places are merged by aggregation, so a line that is on every page costs one row per task. Only
    lines whose estimate lies near the limit are counted exactly.
    """
    min_sites = F.col("min_sites")
    spread = lines.groupBy("line", "min_sites").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("source", SKETCH_BITS)).alias("sites"), F.min("place").alias("stays"))
    spread = spread.where(F.col("sites") >= min_sites * (1 - MARGIN))
    clear = F.col("sites") > min_sites * (1 + MARGIN)
    exact = (lines.where("source is not null").select("line", "source", "min_sites").join(spread.where(~clear).select("line"), "line", "left_semi").distinct()
             .groupBy("line", "min_sites").agg(F.count("*").alias("sites")).where(F.col("sites") >= min_sites))
    return spread.where(clear).select("line", "stays").unionByName(spread.where(~clear).join(exact.select("line"), "line").select("line", "stays"))


def remove_boilerplate(documents: DataFrame, min_sites: int = 5) -> DataFrame:
    """``documents`` without the lines that many sites share, and ``lines_removed``, how many each text lost.

    ``documents`` needs ``doc_id``, ``text`` and ``source``; all its columns are returned, except
    that an own ``lines_removed`` is replaced. Lines are the parts between ``\\n``, compared without
    surrounding blanks. A line that ``min_sites`` or more distinct sources carry, or two where it has over
    200 characters, is removed everywhere but in the document with the least ``doc_id``, where its first
    occurrence stays, so nothing is lost altogether. Null sources count as no site. Null and empty
    texts are returned as they are. Rows that repeat a document are treated alike.
    """
    keyed = documents.select(_row_key().alias("row_key"), F.struct(*(F.col(f"`{c}`") for c in documents.columns)).alias("row"))
    # Least doc_id, then least position; rows without an id come last.
    place = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "row_key", "at")
    lines = (documents.select(_row_key().alias("row_key"), "doc_id", "source", F.posexplode(F.split("text", "\n")).alias("at", "raw"))
             .where(F.col("raw").rlike(SAYS_SOMETHING))
             .select("source", place.alias("place"), F.xxhash64(F.trim("raw")).alias("line"),
                     F.when(F.length(F.trim("raw")) > LONG, min(2, min_sites)).otherwise(min_sites).alias("min_sites")))
    gone = (lines.select("line", "place").join(widespread_lines(lines), "line").where(F.col("place") != F.col("stays"))
            .groupBy("place.row_key").agg(F.collect_set("place.at").alias("gone")))
    places = lambda written: F.array_except(F.sequence(F.lit(0), F.size(written) - 1), "gone")
    text = F.array_join(let(F.split("row.text", "\n"), lambda written: F.transform(places(written), lambda at: F.get(written, at))), "\n")
    joined = keyed.join(gone, "row_key", "left").select(
        "row", F.when(F.col("gone").isNull(), F.col("row.text")).otherwise(text).alias("text"),
        F.coalesce(F.size("gone"), F.lit(0)).alias("lines_removed"))
    kept = [F.col("text") if c == "text" else F.col(f"row.`{c}`") for c in documents.columns if c != "lines_removed"]
    return joined.select(*kept, "lines_removed")
