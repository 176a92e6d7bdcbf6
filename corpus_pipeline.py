"""From raw documents to packed training sequences, in five stages.

Each stage works on all rows that the one before it kept. ``run`` writes every stage's result to the
session's shared checkpoint folder and reads it back for the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstream.llm.boilerplate import remove_boilerplate
from tickstream.llm.decontamination import benchmark_matches
from tickstream.llm.near_duplicates import near_duplicates
from tickstream.llm.packing import pack_documents
from tickstream.llm.tables import read_table
from tickstream.llm.toxicity import fit_toxicity, score_toxicity
from tickstream.session import new_work_dir

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with a toxicity score under one half."""
    model = fit_toxicity(docs, read_table(spark, sf_dir, "labels"))
    return score_toxicity(docs.select(COLUMNS), model).where("toxicity < 0.5").select(COLUMNS)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents without lines that many sites share; those that had no others are dropped."""
    cleaned = remove_boilerplate(docs.select(COLUMNS))
    kept = cleaned.where((F.col("lines_removed") == 0) | F.col("text").rlike(r"\S"))
    return kept.withColumn("n_chars", F.when(F.col("lines_removed") > 0, F.length("text")).otherwise(F.col("n_chars")).cast("long")).select(COLUMNS)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies, and all that have no copies."""
    copies = near_duplicates(docs).where("not kept").select("doc_id")
    return docs.select(COLUMNS).join(copies, "doc_id", "left_anti").select(COLUMNS)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that contain no benchmark item."""
    leaks = benchmark_matches(docs, read_table(spark, sf_dir, "benchmark")).select("doc_id").distinct()
    return docs.select(COLUMNS).join(leaks, "doc_id", "left_anti").select(COLUMNS)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents as pieces of 2,048-token sequences, with their token ids."""
    return pack_documents(docs, keep_ids=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_shared_lines),
    ("near duplicates", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    docs, folder = read_table(spark, sf_dir, "documents"), new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
