"""Live guild counters: the request log turned into events as requests arrive.

Guild existence and both counters depend on every earlier request, and the
total depends on every guild at once, so no single keyed state operator can
keep them.  Each micro-batch instead runs the batch operators of
``plans.requests`` with the counters resumed from the previous batch's
snapshot, then writes, under its own batch id:

1. the batch's events (and their message-log envelopes),
2. the new snapshot: every existing guild's count and the seqs processed so
   far, as runs of consecutive numbers, and last a one-row marker with the
   total and the highest seq.

A batch reads the snapshot of the batch before it and no other, so its cost
does not depend on how long the job has run.  Older snapshots are removed as
soon as no replay can need them.  A replayed batch reads the same earlier
snapshot and overwrites its own folders, so events are emitted once and
counters never reset.  A seq at or below the highest one processed is dropped
when it was seen before (a request shipped twice) and stops the job otherwise
(out-of-order input).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tavern.operators.scan import add_buckets, previous_value, running_max_before, running_sums
from tavern.plans.requests import EVENT_COLUMNS, event_rows, publish_events, with_value
from tavern.session import job_dir, stored, use_utc
from tavern.sources.requests import read_requests_stream
from tavern.sources.tables import read_item_prices, read_starter_guilds
from tavern.streaming.runner import batch_folder, read_batches, run_to_end, with_trigger

GUILD_STATE = "guild_name string, guild_member_cnt bigint"
MARKER = "total bigint, max_seq bigint"
SEQS_PER_BLOCK = 1 << 16
SEEN = "first_seq bigint, last_seq bigint"
EVENTS = ("seq bigint, ts timestamp, event_type string, host string, type string, cost bigint, "
          "guild_name string, guild_member_cnt bigint, tot_guild_member_cnt bigint, value string, _batch long")


class OutOfOrderInput(RuntimeError):
    """A request arrived with a seq below one already processed."""


def joined_runs(runs: DataFrame) -> DataFrame:
    """Disjoint runs of consecutive seqs (``first_seq``, ``last_seq``), neighbours joined into one."""
    rows = previous_value(add_buckets(runs, F.col("first_seq")), [], ["first_seq"], F.col("last_seq"), "_before")
    starts = F.when(F.col("_before") + 1 == F.col("first_seq"), 0).otherwise(1)
    rows = running_sums(rows, [], ["first_seq"], {"_run": starts})
    return rows.groupBy("_run").agg(F.min("first_seq").alias("first_seq"), F.max("last_seq").alias("last_seq")).drop("_run")


def seq_runs(seqs: DataFrame) -> DataFrame:
    """Runs of consecutive numbers in ``seq``, each within one block of ``SEQS_PER_BLOCK``; repeated numbers count once."""
    place = F.dense_rank().over(Window.partitionBy("_block").orderBy("seq"))
    rows = seqs.select("seq", F.floor(F.col("seq") / SEQS_PER_BLOCK).alias("_block")).withColumn("_run", F.col("seq") - place)
    return rows.groupBy("_block", "_run").agg(F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq")).drop("_block", "_run")


def remove_folder(spark: SparkSession, folder: str) -> None:
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


class CounterState:
    """Snapshots that one batch leaves for the next, each in a folder of its batch."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark, self.root = spark, f"{root}/state"
        self._written: dict[int, str] = {}

    def read(self, batch_id: int) -> tuple[DataFrame, DataFrame, int, int | None]:
        """Guild counts, processed runs of seqs, total and highest seq before batch ``batch_id``."""
        folder = batch_folder(self.root, batch_id - 1)
        guilds = read_batches(self.spark, f"{folder}/guilds", GUILD_STATE)
        seen = read_batches(self.spark, f"{folder}/seen", SEEN)
        marker = read_batches(self.spark, f"{folder}/marker", MARKER).collect() if batch_id else []
        if batch_id and not marker:
            raise RuntimeError(f"no counters of batch {batch_id - 1} in {self.root}")
        return guilds, seen, *(marker[0] if marker else (0, None))

    def write(self, batch_id: int, guilds: DataFrame, seen: DataFrame, total: int, max_seq: int | None) -> None:
        """Write a batch's snapshot, then remove those before the last two that this run wrote."""
        folder = batch_folder(self.root, batch_id)
        guilds.write.mode("overwrite").parquet(f"{folder}/guilds")
        seen.write.mode("overwrite").parquet(f"{folder}/seen")
        self.spark.createDataFrame([(total, max_seq)], MARKER).write.mode("overwrite").parquet(f"{folder}/marker")
        self._written[batch_id] = folder
        for old in [b for b in self._written if b < batch_id - 1]:
            remove_folder(self.spark, self._written.pop(old))


def process_batch(spark: SparkSession, base_dir: str, root: str, batch: DataFrame, batch_id: int,
                  state: CounterState | None = None) -> None:
    state = state or CounterState(spark, root)
    # A stream's own session has adaptive execution off; the scans below are batch jobs and rely on it.
    batch.sparkSession.conf.set("spark.sql.adaptive.enabled", "true")
    known, seen, total, max_seq = state.read(batch_id)
    rows = batch
    if max_seq is not None:
        old = batch.filter(F.col("seq") <= max_seq).select("seq").distinct()
        if not old.isEmpty():
            # Old seqs enter the scan of run starts as rows of their own: each is known if the last run
            # that starts at or before it also reaches it.
            marks = (seen.select(F.col("first_seq").alias("seq"), F.lit(0).alias("_asked"), "last_seq")
                     .unionByName(old.select("seq", F.lit(1).alias("_asked"), F.lit(None).cast("long").alias("last_seq"))))
            marks = running_max_before(add_buckets(marks, F.col("seq")), [], ["seq", "_asked"], F.col("last_seq"), "_reach")
            unknown = marks.filter((F.col("_asked") == 1) & (F.coalesce(F.col("_reach"), F.lit(-1)) < F.col("seq")))
            first = unknown.select("seq").head(1)
            if first:
                raise OutOfOrderInput(f"seq {first[0]['seq']} arrived after seq {max_seq}")
        rows = batch.filter(F.col("seq") > max_seq)

    # The events are computed once; all that follows reads them as written.
    folder, scratch = batch_folder(f"{root}/events", batch_id), job_dir(spark, "request_events_batch")
    (with_value(event_rows(rows, read_item_prices(spark, base_dir), read_starter_guilds(spark, base_dir),
                           known=known if batch_id else None, initial_total=total, folder=scratch))
     .select(*EVENT_COLUMNS, "value", F.lit(batch_id).cast("long").alias("_batch"))
     .write.mode("overwrite").parquet(folder))
    events = spark.read.schema(EVENTS).parquet(folder)
    publish_events(events, batch_folder(f"{root}/log", batch_id), mode="overwrite")

    latest = events.filter(F.col("guild_member_cnt").isNotNull()).groupBy("guild_name").agg(
        F.max_by("guild_member_cnt", "seq").alias("guild_member_cnt"))
    new_total = events.filter(F.col("tot_guild_member_cnt").isNotNull()).agg(
        F.max_by("tot_guild_member_cnt", "seq")).first()[0]
    runs = stored(seq_runs(rows), "runs", scratch)
    batch_max = runs.agg(F.max("last_seq")).first()[0]
    # Only runs at the ends of a block, or where this batch begins, can continue one another.
    first, last = F.pmod("first_seq", F.lit(SEQS_PER_BLOCK)), F.pmod("last_seq", F.lit(SEQS_PER_BLOCK))
    open_new = (first == 0) | (last == SEQS_PER_BLOCK - 1) | F.col("first_seq").eqNullSafe(F.lit(max_seq).cast("long") + 1)
    open_seen = F.col("last_seq").eqNullSafe(F.lit(max_seq).cast("long"))
    joined = joined_runs(seen.filter(open_seen).unionByName(runs.filter(open_new)))
    state.write(batch_id, known.join(latest, "guild_name", "left_anti").unionByName(latest),
                joined.unionByName(seen.filter(~open_seen)).unionByName(runs.filter(~open_new)),
                total if new_total is None else new_total, max_seq if batch_max is None else batch_max)
    remove_folder(spark, scratch)


def start_request_events(spark: SparkSession, base_dir: str, root: str, available_now: bool = False,
                         max_files_per_trigger: int | None = None):
    """Start the live request-to-event job with its state and output under ``root``."""
    use_utc(spark)
    requests = read_requests_stream(spark, base_dir, max_files_per_trigger)
    state = CounterState(spark, root)
    writer = (requests.writeStream
              .foreachBatch(lambda df, batch_id: process_batch(spark, base_dir, root, df, batch_id, state))
              .option("checkpointLocation", f"{root}/_checkpoint").queryName("request_events"))
    return with_trigger(writer, available_now).start()


def emitted_events(spark: SparkSession, root: str) -> DataFrame:
    """All events emitted so far, one per routed request."""
    return read_batches(spark, f"{root}/events", EVENTS).drop("_batch")


def stream_requests_to_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the live job over the available requests and return every emitted event."""
    root = job_dir(spark, "request_events")
    run_to_end(start_request_events(spark, base_dir, root, available_now=True))
    return emitted_events(spark, root)
