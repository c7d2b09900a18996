"""The message log in its envelope shape.

Every record has ``key, value, topic, partition, offset, timestamp,
timestampType`` - the shape a Kafka source hands over.  The log can be read
from Parquet files in that shape or, where the connector is installed, from
Kafka itself.  An export may contain the same (partition, offset) twice;
those rows are identical and stand for one record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tavern.sources.tables import EVENT_LOG, stream_path, table_path

LOG_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

POSITION = ["partition", "offset"]


def read_log(spark: SparkSession, base_dir: str, name: str = EVENT_LOG) -> DataFrame:
    """The whole log, earliest to latest, from its Parquet export."""
    return spark.read.parquet(table_path(base_dir, name))


def record_times(spark: SparkSession, base_dir: str) -> DataFrame:
    """Only the ``record_time`` of every row of the log: enough to cut time into buckets without reading an event."""
    return read_log(spark, base_dir).select(F.col("timestamp").alias("record_time"))


def read_log_kafka(spark: SparkSession, bootstrap_servers: str, topic: str) -> DataFrame:
    """The whole log straight from Kafka (needs the Kafka connector on the classpath)."""
    return (spark.read.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("subscribe", topic)
            .option("startingOffsets", "earliest")
            .option("endingOffsets", "latest")
            .load())


def read_log_stream(spark: SparkSession, base_dir: str, max_files_per_trigger: int | None = None,
                    name: str = EVENT_LOG) -> DataFrame:
    """The log as an unbounded stream of its export files, oldest file first."""
    reader = spark.readStream.schema(LOG_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(stream_path(base_dir, name))


def read_log_stream_kafka(spark: SparkSession, bootstrap_servers: str, topic: str,
                          starting_offsets: str = "earliest") -> DataFrame:
    """The log as a stream from Kafka, from the earliest record by default."""
    return (spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("subscribe", topic)
            .option("startingOffsets", starting_offsets)
            .load())


def one_per_position(df: DataFrame) -> DataFrame:
    """Keep one row per log position (partition, offset).

    Rows sharing a position are identical copies, so whole-row ``distinct``
    is the same as keeping one row per position, and it runs as a hash
    aggregate (``dropDuplicates`` on a key subset needs a sort-based one for
    string columns).  Apply it after projecting and filtering, so the shuffle
    only carries the few columns a job needs.
    """
    return df.distinct()
