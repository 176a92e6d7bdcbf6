"""A uniform shuffle of documents into shards of exactly equal row counts.

How many rows each input partition sends to each block of a shard is drawn from the multivariate
hypergeometric distribution, which is how a perfect shuffle would deal them. Partitions then deal
their rows in random order by these counts, and each block is put in random order again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickstream.llm.tables import stored

BLOCK_ROWS = 1_000_000


def communication_matrix(sent: list[int], received: list[int], seed: int) -> Iterator[np.ndarray]:
    """For each partition with ``sent`` rows, how many of them go to each block of ``received`` rows."""
    rng, room = np.random.default_rng(seed), np.array(received, np.int64)
    for rows in sent:
        drawn = rng.multivariate_hypergeometric(room, rows, method="marginals")
        room -= drawn
        yield drawn


def _deal(seed: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rng = left = None
        for batch in batches:
            if not batch.num_rows:
                continue
            names = batch.schema.names
            if rng is None:
                rng = np.random.default_rng([seed, batch.column(names.index("part"))[0].as_py()])
                left = np.array(batch.column(names.index("blocks"))[0].as_py(), np.int64)
            drawn = rng.multivariate_hypergeometric(left, batch.num_rows, method="marginals")
            left = left - drawn
            blocks = rng.permutation(np.repeat(np.arange(len(left)), drawn))
            kept = [i for i, name in enumerate(names) if name != "blocks"]
            yield pa.RecordBatch.from_arrays([*(batch.column(i) for i in kept), pa.array(blocks, pa.int32()),
                                              pa.array(rng.random(batch.num_rows))], names=[*(names[i] for i in kept), "block", "place"])
    return run


def shuffle_into_shards(rows: DataFrame, shards: int = 8, seed: int = 0, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``rows`` with ``shard`` and ``slot``: every order of the rows over all slots is equally likely.

    All columns are returned, own ones of these two names replaced. The row counts of the shards
    differ by at most one; slots count from 0 within a shard. Rows are never compared, so nulls and
    repeated rows are dealt like others, and an empty table stays empty. A shard is made of blocks of
    at most ``block_rows`` rows, each ordered in a task of its own. The input is stored first, so that a
    partition that is read again after a loss holds the same rows in the same order.
    """
    names = [c for c in rows.columns if c not in ("shard", "slot")]
    kept = stored(rows.select(F.struct(*(F.col(f"`{c}`") for c in names)).alias("row"), F.spark_partition_id().alias("part")))
    # One count for each input partition.
    sent = sorted((r.part, r.n) for r in kept.groupBy("part").agg(F.count("*").alias("n")).collect())
    total = sum(n for _, n in sent)
    blocks, starts = [], []
    for shard in range(shards):
        size = total // shards + (shard < total % shards)
        parts = max(1, -(-size // block_rows))
        own = [size // parts + (i < size % parts) for i in range(parts)]
        starts += [(len(blocks) + i, shard, sum(own[:i])) for i in range(parts)]
        blocks += own
    matrix = [(part, row.tolist()) for (part, _), row in zip(sent, communication_matrix([n for _, n in sent], blocks, seed), strict=True)]
    spark = rows.sparkSession
    counts = spark.createDataFrame(matrix, "part int, blocks array<long>")
    starts = spark.createDataFrame(starts, "block int, shard int, first long")
    # Both tables hold one row for each input partition or block, so broadcasts keep the stored partitions as they are.
    told = kept.join(F.broadcast(counts), "part").select("row", "part", "blocks")
    dealt = told.mapInArrow(_deal(seed), f"row {kept.schema['row'].dataType.simpleString()}, part int, block int, place double")
    slot = F.row_number().over(Window.partitionBy("block").orderBy("place", "part")) - 1
    return (dealt.withColumn("at", slot).join(F.broadcast(starts), "block")
            .select("row.*", "shard", (F.col("first") + F.col("at")).cast("long").alias("slot")))
