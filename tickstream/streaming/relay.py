"""Forwarding topic records to a live channel: every record once, and in order within its partition."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Protocol

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tickstream.sources.topics import relay_to_channel
from tickstream.streaming.runs import JobRun, StreamSource, finish, start


class Publisher(Protocol):
    """A connection to a live channel. It keeps, with the channel, the last offset sent of each partition."""

    def last_offset(self, channel: str, partition: int) -> int | None:
        """The offset of the last record sent, or None before the first."""

    def send(self, channel: str, partition: int, offset: int, value: bytes | None) -> None:
        """Send a record's bytes and note its offset, both or neither."""

    def close(self) -> None:
        """End the connection."""


class RedisPublisher:
    """Publishes on a Redis channel, in one transaction with the record's offset. Needs the ``redis`` package.

    Redis has no null messages, so a null value is sent as an empty one.
    """

    def __init__(self, host: str, port: int = 6379):
        import redis

        self._client = redis.Redis(host=host, port=port)

    @staticmethod
    def _key(channel: str, partition: int) -> str:
        return f"{channel}:last-offset:{partition}"

    def last_offset(self, channel: str, partition: int) -> int | None:
        noted = self._client.get(self._key(channel, partition))
        return None if noted is None else int(noted)

    def send(self, channel: str, partition: int, offset: int, value: bytes | None) -> None:
        with self._client.pipeline(transaction=True) as both:
            both.publish(channel, value or b"")
            both.set(self._key(channel, partition), offset)
            both.execute()

    def close(self) -> None:
        self._client.close()


def publish_in_order(records: DataFrame, channel: str, connect: Callable[[], Publisher]) -> None:
    """Send ``partition, offset, value`` rows from the executors, each partition by one publisher in offset order.

    Records up to the last offset that the channel has noted are left out. So a task that starts
    again after a failure, or a batch after a restart, goes on behind the last record sent.
    """
    def send(rows: Iterator[Row]) -> None:
        publisher, partition, last = connect(), None, None
        try:
            for row in rows:
                if row.partition != partition:
                    partition, last = row.partition, publisher.last_offset(channel, row.partition)
                if last is None or row.offset > last:
                    publisher.send(channel, partition, row.offset, None if row.value is None else bytes(row.value))
                    last = row.offset
        finally:
            publisher.close()

    (records.select("partition", "offset", "value").repartition("partition")
     .sortWithinPartitions("partition", "offset").foreachPartition(send))


def run_relay(spark: SparkSession, source: StreamSource, channel: str, out_dir: str,
              connect: Callable[[], Publisher] | None = None, trigger: str | None = None,
              every: str = "5 seconds") -> JobRun:
    """Forward each record's bytes unchanged to a channel, in offset order per partition.

    ``out_dir/channel`` keeps what was forwarded. With ``connect``, which opens a publisher on an
    executor, records are also sent live; the topic must then deliver each partition in offset
    order from batch to batch, as a broker does.
    """
    run = JobRun(outputs={"channel": f"{out_dir}/channel"})
    records = source.read(spark)
    run.schemas["channel"] = relay_to_channel(records, channel).schema

    def sink(batch: DataFrame, batch_id: int) -> None:
        once = batch.distinct()
        run.write("channel", relay_to_channel(once, channel), batch_id, sort_by=["partition", "offset"], cluster_by=["partition"])
        if connect:
            written = run.read(spark, "channel").where(F.col("batch_id") == batch_id)
            publish_in_order(written, channel, connect)

    query = start(records.writeStream.foreachBatch(sink), f"{out_dir}/checkpoints/relay", trigger, every)
    return finish([query], run, trigger)
