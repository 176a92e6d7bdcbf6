"""Readers and storage helpers shared by the corpus operators."""

from __future__ import annotations

import tempfile

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

FOLDS = 5


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and go on from the written rows.

    The folder is the session's ``spark.checkpoint.dir``. A local session without that
    setting gets a temporary folder; on a cluster the setting is required.
    """
    spark = df.sparkSession
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if not folder:
            if not context.master.startswith("local"):
                raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
            folder = tempfile.mkdtemp(prefix="corpus-checkpoints-")
        context.setCheckpointDir(folder)
    return df.checkpoint()


def held_out(doc_id: Column) -> Column:
    """True for the fifth of the documents kept out of every training; also where the id is null."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % FOLDS == 0, F.lit(True))


def sample_ids(labelled: DataFrame, label: str, rows: int) -> DataFrame:
    """For each value of ``label``, the ``rows`` documents with the least hash of their id.

    Rows are ranked inside each task first, so no label's rows meet in one task.
    """
    # Only the distinct labels, a handful of classes, reach the caller.
    classes = [r[0] for r in labelled.select(label).where(F.col(label).isNotNull()).distinct().collect()]
    picked = None
    for value in classes:
        part = (labelled.where(F.col(label) == value).select("doc_id", F.lit(value).alias(label))
                .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
        picked = part if picked is None else picked.unionByName(part)
    return labelled.select("doc_id", label).where("false") if picked is None else picked
