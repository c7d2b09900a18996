"""Live landing of the message log into the sword_purchases, purchases and guilds tables.

Each landed table is a versioned list of Parquet folders.  A micro-batch adds a
folder and its own number in one step, and the checkpoint records the source
offsets, so a restart neither loses nor repeats rows, and a table can be
compacted while its stream runs.  Export copies (one log position twice) are removed by a
streaming de-duplication on (partition, offset); producer retries are
separate records and stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from tavern.functions.events import GUILD_MEMBERS, PURCHASE_MEMBERS
from tavern.plans.landing import GUILD_COLUMNS, PURCHASE_COLUMNS, ROUTES, STORED_NAMES, route_rows
from tavern.plans.quality import QUARANTINE_COLUMNS, landed_rows, sorted_records
from tavern.session import job_dir, use_utc
from tavern.sources.log import one_per_position, read_log_stream
from tavern.sources.versions import VersionedTable
from tavern.streaming.runner import batch_folder, changelog_sink, read_batches, run_to_end, with_trigger

MEMBERS = {"sword_purchases": PURCHASE_MEMBERS, "purchases": PURCHASE_MEMBERS, "guilds": GUILD_MEMBERS}
COLUMNS = {"sword_purchases": PURCHASE_COLUMNS, "purchases": PURCHASE_COLUMNS, "guilds": GUILD_COLUMNS}
TYPES = {"cost": LongType(), "guild_member_cnt": LongType(), "tot_guild_member_cnt": LongType(),
         "log_partition": IntegerType(), "log_offset": LongType()}


def table_columns(table: str) -> list[str]:
    """Declared columns of a landed streaming table, in order, with stored names."""
    return ["raw_event"] + [STORED_NAMES.get(c, c) for c in COLUMNS[table]]


def landed_table(spark: SparkSession, table: str, root: str) -> VersionedTable:
    """Landed table ``table`` under ``root``, declared with its columns if it is new."""
    target = VersionedTable(spark, table, root)
    target.declare(StructType([StructField(c, TYPES.get(c, StringType())) for c in table_columns(table)]))
    return target


def route_stream(log_stream: DataFrame, table: str) -> DataFrame:
    """Rows of one landed table from a log stream, with stored column names."""
    rows = route_rows(log_stream, MEMBERS[table], ROUTES[table], keep_raw=True, dedupe=False)
    rows = rows.dropDuplicates(["log_partition", "log_offset"])
    return rows.select("raw_event", *[F.col(c).alias(STORED_NAMES.get(c, c)) for c in COLUMNS[table]])


def start_table_sink(rows: DataFrame, target: VersionedTable, root: str, available_now: bool) -> StreamingQuery:
    """Append a stream to a versioned table, each micro-batch once, with a checkpoint of its own."""
    writer = (rows.writeStream.foreachBatch(lambda batch, number: target.append(batch, "stream", number))
              .option("checkpointLocation", f"{root}/_checkpoints/{target.name}").queryName(f"land_{target.name}"))
    return with_trigger(writer, available_now).start()


def start_landing(spark: SparkSession, base_dir: str, table: str, root: str,
                  available_now: bool = False, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the landing stream of ``table`` into ``root/table`` (checkpoint beside it)."""
    use_utc(spark)
    rows = route_stream(read_log_stream(spark, base_dir, max_files_per_trigger), table)
    return start_table_sink(rows, landed_table(spark, table, root), root, available_now)


def landed(spark: SparkSession, table: str) -> DataFrame:
    """A landed table's rows with lower-case header column names."""
    spark.catalog.refreshTable(table)
    back = {v: k for k, v in STORED_NAMES.items()}
    return spark.table(table).select(*[F.col(f"`{c}`").alias(back.get(c, c)) for c in table_columns(table)])


def _land(spark: SparkSession, base_dir: str, table: str, root: str | None = None,
          max_files_per_trigger: int | None = None) -> DataFrame:
    root = root or job_dir(spark, "landing")
    run_to_end(start_landing(spark, base_dir, table, root, True, max_files_per_trigger))
    return landed(spark, table)


def land_sword_purchases_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Land sword purchases continuously; returns the table after the available input."""
    return _land(spark, base_dir, "sword_purchases")


def land_purchases_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Land all purchases continuously; returns the table after the available input."""
    return _land(spark, base_dir, "purchases")


def land_guilds_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Land guild events continuously; returns the table after the available input."""
    return _land(spark, base_dir, "guilds")


# ---- several tables at once -------------------------------------------------------

def start_all_routes(spark: SparkSession, base_dir: str, root: str, available_now: bool = False,
                     max_files_per_trigger: int | None = None) -> list[StreamingQuery]:
    """Start one query per landed table over one log stream.

    Each table has its own folder and checkpoint, so one that fails leaves the
    others running and is restarted alone with ``start_landing``.  Each query
    reads and parses the log for itself.
    """
    use_utc(spark)
    log = read_log_stream(spark, base_dir, max_files_per_trigger)
    return [start_table_sink(route_stream(log, table), landed_table(spark, table, root), root, available_now) for table in ROUTES]


def run_all_to_end(queries: list[StreamingQuery]) -> None:
    for query in queries:
        run_to_end(query)


def land_all_routes_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the three landing routes over one log stream; list which records each table holds.

    Waits until any query ends, then for what is left of the available input.
    """
    root = job_dir(spark, "all_routes")
    spark.streams.resetTerminated()
    queries = start_all_routes(spark, base_dir, root, available_now=True)
    spark.streams.awaitAnyTermination()
    run_all_to_end(queries)
    parts = [landed(spark, t).select(F.lit(t).alias("table_name"), "log_partition", "log_offset")
             for t in ROUTES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def landed_table_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Columns of the three landed tables, as declared, after the landing jobs have run."""
    root = job_dir(spark, "all_routes")
    run_all_to_end(start_all_routes(spark, base_dir, root, available_now=True))
    rows = []
    landed_names = set(ROUTES)
    for t in spark.catalog.listTables():
        if t.name in landed_names:
            for i, c in enumerate(spark.catalog.listColumns(t.name), start=1):
                rows.append((t.name, i, c.name, c.dataType))
    return spark.createDataFrame(rows, "table_name string, ordinal int, column_name string, data_type string")


def start_sorting(spark: SparkSession, base_dir: str, root: str, available_now: bool = False,
                  max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start one stream that lands all tables and puts unreadable records into the table ``quarantine``.

    Each micro-batch is parsed once and written to ``root/records``, from
    where the tables take their rows.  Copies of a record share its time, so
    those of earlier batches are looked up there, in the batch's own stretch
    of time; the stream keeps no state in memory.
    """
    use_utc(spark)
    log = read_log_stream(spark, base_dir, max_files_per_trigger).select("partition", "offset", "timestamp", "value")
    schema = StructType([*sorted_records(log, keep_raw=True).schema.fields, StructField("_batch", LongType())])
    targets = {table: landed_table(spark, table, root) for table in ROUTES}
    quarantine = VersionedTable(spark, "quarantine", root)
    quarantine.declare(StructType([schema[c] for c in QUARANTINE_COLUMNS]))

    def sort(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        # A stream's own session has adaptive execution off; these are batch jobs and rely on it.
        session.conf.set("spark.sql.adaptive.enabled", "true")
        new = one_per_position(sorted_records(batch, keep_raw=True))
        if batch_id:
            span = batch.agg(F.min("timestamp").alias("start"), F.max("timestamp").alias("end")).first()
            landed_before = read_batches(session, f"{root}/records", schema).filter(
                (F.col("_batch") < batch_id) & F.col("record_time").between(span.start, span.end))
            new = new.join(landed_before.select("log_partition", "log_offset"), ["log_partition", "log_offset"], "left_anti")
        changelog_sink(f"{root}/records")(new, batch_id)
        records = session.read.schema(schema).parquet(batch_folder(f"{root}/records", batch_id))
        for table, target in targets.items():
            rows = landed_rows(records, table, ["raw_event", *COLUMNS[table]])
            target.append(rows.select("raw_event", *[F.col(c).alias(STORED_NAMES.get(c, c)) for c in COLUMNS[table]]), "stream", batch_id)
        quarantine.append(records.filter(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS), "stream", batch_id)

    writer = (log.writeStream.foreachBatch(sort)
              .option("checkpointLocation", f"{root}/_checkpoints/records").queryName("land_records"))
    return with_trigger(writer, available_now).start()


def stream_quarantine_bad_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Land the live log and divert unreadable records into a quarantine table."""
    root = job_dir(spark, "quarantine_stream")
    run_to_end(start_sorting(spark, base_dir, root, available_now=True))
    return VersionedTable(spark, "quarantine", root).read()


def compact_landed_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Land purchases with the stream, compact the table, and return its rows.

    Compaction publishes one new version of the table, so readers see the old or
    the new files.  The landing stream may run meanwhile.
    """
    root = job_dir(spark, "landing")
    _land(spark, base_dir, "purchases", root=root)
    VersionedTable(spark, "purchases", root).compact()
    return landed(spark, "purchases")
