"""Reading and writing topic records.

A topic is read from a broker (the Kafka source, when its connector is on
the classpath) or from a stored table of records with the same columns:
``topic, partition, offset, timestamp, timestamp_type, key, value``. The same
reader serves batch jobs and streams, so every downstream operator is shared.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstream.schemas import MESSAGE_SCHEMA, RECORD_ID

MESSAGE_COLUMNS = [f.name for f in MESSAGE_SCHEMA.fields]


def table_path(data_dir: str, name: str) -> str:
    """Location of a stored table ``name`` in a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, schema=None) -> DataFrame:
    """Read a stored Parquet table, with a declared schema when one is given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str, schema,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a stored table as a stream of its files; files that appear later become new micro-batches.

    The table is one file or a folder of part files. The file source takes only folders and patterns,
    so the last letter of the table's name is given as a pattern, which fits both.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    path = table_path(data_dir, name)
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")


def from_kafka(spark: SparkSession, brokers: str, topic: str, streaming: bool = True,
               starting_offsets: str = "earliest") -> DataFrame:
    """Subscribe to one topic on a comma-separated broker list.

    Needs the Kafka connector on the classpath. Columns are renamed to the
    stored record layout so the rest of the job does not care where records
    come from.
    """
    reader = spark.readStream if streaming else spark.read
    raw = (reader.format("kafka")
           .option("kafka.bootstrap.servers", brokers)
           .option("subscribe", topic)
           .option("startingOffsets", starting_offsets)
           .load())
    return raw.select(
        "topic", "partition", "offset", "timestamp",
        F.col("timestampType").alias("timestamp_type"), "key", "value")


def read_topic(spark: SparkSession, source: str, topic: str | None = None,
               table: str = "quote_messages", streaming: bool = False,
               brokers: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Records of one topic (or of all topics when ``topic`` is None).

    ``source`` is a data folder holding the stored table ``table``, or the
    broker list when ``brokers`` mode is asked for with ``source='kafka'``.
    Nothing is inferred: the message schema is declared. Copies of a record
    are kept here; :func:`distinct_records` collapses them.
    """
    if source == "kafka":
        if not brokers or not topic:
            raise ValueError("reading from Kafka needs brokers and a topic")
        return from_kafka(spark, brokers, topic, streaming=streaming)
    if streaming:
        df = stream_table(spark, source, table, MESSAGE_SCHEMA, max_files_per_trigger)
    else:
        df = read_table(spark, source, table, MESSAGE_SCHEMA)
    df = df.select(*MESSAGE_COLUMNS)
    if topic is not None:
        df = df.filter(F.col("topic") == F.lit(topic))
    return df if streaming else spread(spark, df)


def spread(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Spread a scan over all cores when it has fewer splits than the session's parallelism.

    Decoding JSON is the costly step of every quote job and runs where the
    rows are. A large input has many files and row groups and is left as it
    is; a table held in one or two row groups would otherwise be decoded by
    one or two tasks, so its rows are dealt round-robin first.
    """
    return df.repartition(spark.sparkContext.defaultParallelism) if has_few_splits(spark, df) else df


def has_few_splits(spark: SparkSession, df: DataFrame) -> bool:
    """Whether a scan has so few splits that half of the cores or more would have nothing to decode.

    Only small tables have. Spark packs the files of a large one into about as many splits as there
    are cores, sometimes one less, and dealing those out would send every message over the network.
    """
    try:
        return 2 * df.rdd.getNumPartitions() <= spark.sparkContext.defaultParallelism
    except Exception:
        return False


def distinct_records(df: DataFrame, whole: bool = False) -> DataFrame:
    """One row per record identity ``(topic, partition, offset)``.

    Rows sharing an identity are copies of one record (a re-read after a
    restart) and every column derived from a record is equal across its
    copies, so dropping equal rows keeps exactly one row per record. This is
    planned as a hash aggregate keyed on the row (no sort). ``whole`` says
    that the rows hold whole messages, see :func:`by_record`.
    """
    return by_record(df, whole).distinct()


def by_record(df: DataFrame, whole: bool = False) -> DataFrame:
    """The rows dealt by record identity, so that copies meet and no key is ever hot.

    Few records have copies. Dropping them before the shuffle as well would hold nearly all rows of a
    file split in one task's memory and save little. Adaptive execution joins small partitions. Whole
    messages take several times their compressed size in memory, so theirs stay apart.
    """
    tasks = [int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))] * whole
    return df.repartition(*tasks, *RECORD_ID)


def count_copies(df: DataFrame) -> DataFrame:
    """One row per record with ``copies``, the number of rows carrying it.

    Copies are equal in every column, so grouping by the whole row is
    grouping by the record, as a hash aggregate.
    """
    return by_record(df, whole=True).groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))


def relay_to_channel(records: DataFrame, channel: str) -> DataFrame:
    """Map each record to a channel message with exactly the same bytes."""
    return records.select(F.lit(channel).alias("channel"), "partition", "offset", "value")


def write_kafka(df: DataFrame, brokers: str, topic: str) -> None:
    """Send ``value`` rows, unkeyed, to a Kafka topic from the executors."""
    (df.select(F.col("value").cast("string").alias("value"))
     .write.format("kafka")
     .option("kafka.bootstrap.servers", brokers)
     .option("topic", topic)
     .save())


def _write_ids(spark: SparkSession, folder: str) -> DataFrame:
    """The ids of all finished writes."""
    try:
        return spark.read.schema("write_id string").parquet(f"{folder}/finished")
    except AnalysisException:
        return spark.createDataFrame([], "write_id string")


def write_topic(records: DataFrame, folder: str, topic: str, write_id: str) -> None:
    """Write each ``value`` row once as a record of ``topic`` in a folder sink.

    ``write_id`` names the write, and a job that starts again uses the same one. What a stopped
    write has left is replaced, and a finished write is not repeated: it is noted as finished only after all
    its records are stored, and readers see finished writes only.
    """
    spark = records.sparkSession
    if not _write_ids(spark, folder).where(F.col("write_id") == write_id).isEmpty():
        return
    name = F.lit(write_id).alias("write_id")
    for rows, place in ((records.select(F.lit(topic).alias("topic"), F.col("value").cast("string").alias("value"), name), "records"),
                        (spark.range(1).select(name, F.lit(True).alias("done")), "finished")):
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("write_id").parquet(f"{folder}/{place}"))


def read_written(spark: SparkSession, folder: str) -> DataFrame:
    """``topic, value`` of all records of finished writes."""
    try:
        rows = spark.read.schema("topic string, value string, write_id string").parquet(f"{folder}/records")
    except AnalysisException:
        rows = spark.createDataFrame([], "topic string, value string, write_id string")
    return rows.join(_write_ids(spark, folder), "write_id", "left_semi").select("topic", "value")
