"""Live aggregates over the message log and the request log.

Keyed totals use Spark's stateful streaming aggregation in update mode: each
micro-batch emits the keys it changed, and a changelog sink writes them under
the batch id (a replay overwrites its own folder).  The current table is the
latest row of every key.  Windows are one-minute tumbling windows on the
record time; with no watermark, late records still count in their own
minute.

Lateness against the highest time a partition has shown keeps each
partition's high-water mark as per-batch state written next to the output.
Retried messages are found by looking them up in the table they are appended to.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from tavern.functions import routing
from tavern.functions.events import PURCHASE_MEMBERS, is_purchase, raw_text, with_members
from tavern.plans.activity import EVENT_MEMBERS
from tavern.plans.landing import GUILD_MEMBERS, is_guild_event
from tavern.session import job_dir, use_utc
from tavern.sources.log import read_log_stream
from tavern.sources.requests import read_requests_stream
from tavern.plans.quality import late_rows
from tavern.streaming.runner import (
    batch_folder, changelog_sink, latest_per_key, read_batches, run_to_end, with_trigger,
)


def _events_stream(spark: SparkSession, base_dir: str, members, max_files_per_trigger=None) -> DataFrame:
    use_utc(spark)
    log = read_log_stream(spark, base_dir, max_files_per_trigger)
    rows = with_members(log, members).filter(F.col("is_event"))
    return rows.dropDuplicates(["log_partition", "log_offset"])


@dataclass(frozen=True)
class LiveTable:
    """A keyed aggregate that a stream keeps current in a folder of its own.

    ``rows`` builds the streaming aggregate from the session, the data folder
    and the number of files a batch may take.  The folder holds the changes and
    the checkpoint, so a stream started again on it goes on where it stopped.
    """

    name: str
    keys: list[str]
    rows: Callable[[SparkSession, str, int | None], DataFrame]

    def start(self, spark: SparkSession, base_dir: str, root: str, available_now: bool = False,
              max_files_per_trigger: int | None = None) -> StreamingQuery:
        """Start or resume the stream; every 10 seconds, or once over the available input."""
        writer = (self.rows(spark, base_dir, max_files_per_trigger).writeStream.outputMode("update")
                  .foreachBatch(changelog_sink(f"{root}/changes"))
                  .option("checkpointLocation", f"{root}/_checkpoint").queryName(self.name))
        return with_trigger(writer, available_now).start()

    def read(self, spark: SparkSession, base_dir: str, root: str) -> DataFrame:
        """The current row of every key, also while the stream runs."""
        fields = self.rows(spark, base_dir, None).schema.fields
        schema = StructType([*fields, StructField("_batch", LongType())])
        return latest_per_key(read_batches(spark, f"{root}/changes", schema), self.keys)

    def run(self, spark: SparkSession, base_dir: str, root: str | None = None,
            max_files_per_trigger: int | None = None) -> DataFrame:
        """Take in what is available and return the current rows."""
        root = root or job_dir(spark, self.name)
        run_to_end(self.start(spark, base_dir, root, True, max_files_per_trigger))
        return self.read(spark, base_dir, root)


def _purchases_stream(spark: SparkSession, base_dir: str, max_files: int | None) -> DataFrame:
    return _events_stream(spark, base_dir, PURCHASE_MEMBERS, max_files).filter(is_purchase(F.col("event_type")))


def _spend(spark: SparkSession, base_dir: str, max_files: int | None) -> DataFrame:
    return _purchases_stream(spark, base_dir, max_files).groupBy("host").agg(
        F.count("*").alias("num_purchases"), F.sum("cost").alias("money_spent"))


def _purchase_minutes(spark: SparkSession, base_dir: str, max_files: int | None) -> DataFrame:
    minute = F.window("record_time", "1 minute").start.alias("window_start")
    return _purchases_stream(spark, base_dir, max_files).groupBy(minute, "type").agg(
        F.count("*").alias("num_purchases"), F.sum("cost").alias("money_spent"))


def _guild_sizes(spark: SparkSession, base_dir: str, max_files: int | None) -> DataFrame:
    rows = (_events_stream(spark, base_dir, GUILD_MEMBERS, max_files)
            .filter(is_guild_event(F.col("event_type")) & F.col("guild_member_cnt").isNotNull()))
    return rows.groupBy("guild_name").agg(F.max_by(
        "guild_member_cnt", F.struct("record_time", "log_partition", "log_offset")).alias("guild_member_cnt"))


def _active_hosts(spark: SparkSession, base_dir: str, max_files: int | None) -> DataFrame:
    rows = _events_stream(spark, base_dir, EVENT_MEMBERS, max_files).filter(F.col("host").isNotNull())
    return rows.groupBy(F.to_date("record_time").alias("day"), "host").agg(
        F.max(is_purchase(F.col("event_type")).cast("int")).alias("paid"))


def _route_minutes(spark: SparkSession, base_dir: str, max_files: int | None) -> DataFrame:
    use_utc(spark)
    req = read_requests_stream(spark, base_dir, max_files).dropDuplicates(["seq"])
    action = F.coalesce(routing.action(F.col("path")), F.lit("unrouted"))
    return req.groupBy(F.window("ts", "1 minute").start.alias("window_start"), action.alias("action")).agg(
        F.count("*").alias("num_requests"))


SPEND_BY_PLAYER = LiveTable("stream_spend_by_player", ["host"], _spend)
PURCHASES_PER_MINUTE = LiveTable("stream_purchase_counts_per_minute", ["window_start", "type"], _purchase_minutes)
CURRENT_GUILD_SIZES = LiveTable("stream_current_guild_sizes", ["guild_name"], _guild_sizes)
ACTIVE_HOSTS = LiveTable("stream_daily_active_players", ["day", "host"], _active_hosts)
ROUTES_PER_MINUTE = LiveTable("stream_route_mix_per_minute", ["window_start", "action"], _route_minutes)


def stream_spend_by_player(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Each host's purchase count and spend, kept current as purchases arrive."""
    return SPEND_BY_PLAYER.run(spark, base_dir, root)


def stream_purchase_counts_per_minute(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Per-minute purchase counts and revenue per item, late records counted in their own minute."""
    return PURCHASES_PER_MINUTE.run(spark, base_dir, root)


def stream_current_guild_sizes(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Each guild's latest member count in log order, whatever order records arrive in."""
    return CURRENT_GUILD_SIZES.run(spark, base_dir, root)


def stream_daily_active_players(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Daily distinct active and paying hosts, kept current from the live log.

    The stream keeps one state row per (day, host) with whether the host paid
    that day; the daily counts are an aggregate over the current state rows.
    """
    return ACTIVE_HOSTS.run(spark, base_dir, root).groupBy("day").agg(
        F.count("*").alias("active_players"), F.sum("paid").cast("long").alias("paying_players"))


def stream_route_mix_per_minute(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Per-minute request counts per route, unrouted included, each request counted once."""
    return ROUTES_PER_MINUTE.run(spark, base_dir, root)


# ---- ordered per-partition state ---------------------------------------------------

HIGH_SCHEMA = "log_partition int, high timestamp, max_offset bigint, _batch long"
LATE_SCHEMA = "log_partition int, log_offset bigint, timestamp timestamp, lateness_seconds double"


def _late_batch(spark: SparkSession, root: str, batch: DataFrame, batch_id: int) -> None:
    """Flag a micro-batch's late records against each partition's highest time so far.

    The previous batch's high-water marks enter the scan as one virtual record
    per partition placed before every real offset, so the bucketed running
    maximum carries them in; the new marks are written under this batch id
    last, which makes a replayed batch read the same marks again.
    """
    marks = read_batches(spark, f"{root}/high", HIGH_SCHEMA).filter(F.col("_batch") < batch_id)
    prev_batch = marks.agg(F.max("_batch")).first()[0]
    rows = batch.select(F.col("partition").alias("log_partition"), F.col("offset").alias("log_offset"),
                        "timestamp").distinct()
    carried = None
    if prev_batch is not None:
        last = marks.filter(F.col("_batch") == prev_batch)
        # Copies of records an earlier batch already checked are skipped.
        seen = last.select("log_partition", "max_offset")
        rows = (rows.join(seen, "log_partition", "left")
                .filter(F.col("max_offset").isNull() | (F.col("log_offset") > F.col("max_offset")))
                .drop("max_offset"))
        carried = last.select("log_partition", F.lit(-1).cast("long").alias("log_offset"),
                              F.col("high").alias("timestamp"))
    scan_input = rows if carried is None else rows.unionByName(carried)
    late = late_rows(scan_input).filter(F.col("log_offset") >= 0)
    late.write.mode("overwrite").parquet(batch_folder(f"{root}/late", batch_id))
    high = scan_input.groupBy("log_partition").agg(F.max("timestamp").alias("high"),
                                                   F.max("log_offset").alias("max_offset"))
    if prev_batch is not None:
        # A partition without new records keeps its highest offset.
        high = (high.unionByName(last.select("log_partition", "high", "max_offset")).groupBy("log_partition")
                .agg(F.max("high").alias("high"), F.max("max_offset").alias("max_offset")))
    high.withColumn("_batch", F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(
        batch_folder(f"{root}/high", batch_id))


def stream_late_records(spark: SparkSession, base_dir: str, root: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Records whose time is behind what their partition has already shown, flagged as they arrive.

    Each partition must arrive in offset order across micro-batches (as a
    log delivers it).  Within a batch the check is the bucketed running
    maximum of ``plans.quality.late_rows``, so one busy partition stays
    parallel; across batches each partition's highest time is kept as state.
    """
    use_utc(spark)
    root = root or job_dir(spark, "stream_late_records")
    log = read_log_stream(spark, base_dir, max_files_per_trigger)
    query = (log.writeStream.foreachBatch(lambda df, batch_id: _late_batch(spark, root, df, batch_id))
             .option("checkpointLocation", f"{root}/_checkpoint").queryName("stream_late_records")
             .trigger(availableNow=True).start())
    run_to_end(query)
    return read_batches(spark, f"{root}/late", LATE_SCHEMA)


# ---- messages without their retries ------------------------------------------------

def _messages(spark: SparkSession, base_dir: str, max_files: int | None) -> DataFrame:
    use_utc(spark)
    return read_log_stream(spark, base_dir, max_files).select(
        F.col("partition").alias("log_partition"), F.col("offset").alias("log_offset"), "timestamp", "value")


def first_copies(messages: DataFrame) -> DataFrame:
    """The lowest offset of each message; a null value never matches another record's."""
    own = F.when(F.col("value").isNull(), F.col("log_offset")).alias("_own")
    return messages.groupBy("log_partition", "timestamp", "value", own).agg(F.min("log_offset").alias("log_offset")).drop("_own")


class MessageTable(LiveTable):
    """Messages appended once each.  What was passed on before is looked up in the table itself.

    Copies share their create time, so a batch reads only the table's rows
    from its own stretch of time, and the stream keeps no state in memory.
    """

    def start(self, spark: SparkSession, base_dir: str, root: str, available_now: bool = False,
              max_files_per_trigger: int | None = None) -> StreamingQuery:
        rows = self.rows(spark, base_dir, max_files_per_trigger)
        schema = StructType([*rows.schema.fields, StructField("_batch", LongType())])

        def append(batch: DataFrame, batch_id: int) -> None:
            # A stream's own session has adaptive execution off; this is a batch job and relies on it.
            batch.sparkSession.conf.set("spark.sql.adaptive.enabled", "true")
            new = first_copies(batch)
            if batch_id:
                span = batch.agg(F.min("timestamp").alias("start"), F.max("timestamp").alias("end")).first()
                passed = (read_batches(batch.sparkSession, f"{root}/changes", schema)
                          .filter((F.col("_batch") < batch_id) & F.col("timestamp").between(span.start, span.end)).alias("passed"))
                same = [F.col(f"new.{c}").eqNullSafe(F.col(f"passed.{c}")) for c in self.keys]
                # Of null values only the same record is a copy.  A copy that arrives late with a lower offset is taken in.
                copy = F.when(F.col("new.value").isNull(), F.col("passed.log_offset") == F.col("new.log_offset")).otherwise(
                    F.col("passed.log_offset") <= F.col("new.log_offset"))
                new = new.alias("new").join(passed, [*same, copy], "left_anti")
            changelog_sink(f"{root}/changes")(new.select(*rows.columns), batch_id)

        writer = (rows.writeStream.foreachBatch(append)
                  .option("checkpointLocation", f"{root}/_checkpoint").queryName(self.name))
        return with_trigger(writer, available_now).start()

    def read(self, spark: SparkSession, base_dir: str, root: str) -> DataFrame:
        schema = self.rows(spark, base_dir, None).schema
        return first_copies(read_batches(spark, f"{root}/changes", schema))


FIRST_COPIES = MessageTable("stream_dedupe_retries", ["log_partition", "timestamp", "value"], _messages)


def stream_dedupe_retries(spark: SparkSession, base_dir: str, root: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """The live log with producer retries and export copies dropped, each message passed on once.

    Copies share partition, value bytes and create time.  Each micro-batch
    appends the lowest-offset copy of every message that the table does not
    hold yet.  Null values never match anything but copies of their own record.
    """
    current = FIRST_COPIES.run(spark, base_dir, root, max_files_per_trigger)
    return current.select("log_partition", "log_offset", "timestamp", raw_text(F.col("value")).alias("raw_event"))
