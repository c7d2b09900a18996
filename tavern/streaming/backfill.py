"""Landing a log's history in one batch run, then following it as a stream.

Each log partition has a handover offset.  Records below it belong to the batch
run, those from it on to the stream.  The offsets are stored with the batch's
rows in one version of the table, so the stream always starts where the landed
history ends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tavern.plans.landing import PURCHASE_COLUMNS, from_stored_names, purchase_events, to_stored_names
from tavern.session import job_dir, use_utc
from tavern.sources.log import read_log, read_log_stream
from tavern.sources.tables import REALM_LOG
from tavern.sources.versions import VersionedTable
from tavern.streaming.landing import start_table_sink
from tavern.streaming.runner import run_to_end


def handover_offsets(log: DataFrame) -> dict[str, int]:
    """Per partition the smallest offset of the log's last UTC day, or the one behind its last record."""
    last_day = log.agg(F.max(F.to_date("timestamp"))).first()[0]
    today = F.to_date("timestamp") == F.lit(last_day)
    rows = log.groupBy("partition").agg(F.coalesce(F.min(F.when(today, F.col("offset"))), F.max("offset") + 1).alias("first")).collect()
    return {str(r["partition"]): r["first"] for r in rows}


def with_handover(log: DataFrame, handover: dict[str, int], live: bool) -> DataFrame:
    """The stream's or the history's part of a log.  A partition that is new since then is all live."""
    first = F.lit(0).cast("long")
    if handover:
        offsets = F.create_map(*(F.lit(x) for p, o in handover.items() for x in (int(p), o)))
        first = F.coalesce(F.try_element_at(offsets, F.col("partition")), first)
    return log.where(F.col("offset") >= first if live else F.col("offset") < first)


def land_history(log: DataFrame, table: VersionedTable) -> None:
    """Land everything below the handover, once: a second call changes nothing."""
    if "handover" in table.version()["notes"]:
        return
    handover = handover_offsets(log)
    rows = purchase_events(with_handover(log, handover, live=False)).withColumn("loaded_by", F.lit("batch"))
    table.append(to_stored_names(rows), "history", notes={"handover": handover})


def follow(log_stream: DataFrame, table: VersionedTable, root: str, available_now: bool = False) -> StreamingQuery:
    """Start or resume the stream that lands purchases from the handover on."""
    live = with_handover(log_stream, table.version()["notes"]["handover"], live=True)
    rows = purchase_events(live, dedupe=False).dropDuplicates(["log_partition", "log_offset"]).withColumn("loaded_by", F.lit("stream"))
    return start_table_sink(to_stored_names(rows), table, root, available_now)


def backfill_then_follow(spark: SparkSession, base_dir: str, root: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Land the second realm's purchases up to its last day, follow the rest, and return the table."""
    use_utc(spark)
    root = root or job_dir(spark, "backfill")
    table = VersionedTable(spark, "purchases", root)
    land_history(read_log(spark, base_dir, REALM_LOG), table)
    run_to_end(follow(read_log_stream(spark, base_dir, max_files_per_trigger, REALM_LOG), table, root, True))
    return from_stored_names(table.read()).select(*PURCHASE_COLUMNS, "loaded_by")
