"""Log hygiene: reading the log as it really is.

The message log carries export copies (one position written twice), producer
retries (one message sent again at a later offset), records that arrive
late, values that are not events at all, and counters that may disagree
with the membership rules.  These jobs find, count or clean each of them
without ever failing on a bad record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tavern.functions.events import (
    GUILD_MEMBERS, PURCHASE_MEMBERS, document, is_guild_event, is_object, is_purchase, member, raw_text, record_time_text,
)
from tavern.operators.joins import small_side
from tavern.operators.scan import add_buckets, previous_value, prior_flag, running_max_before, running_sums
from tavern.plans.landing import GUILD_COLUMNS, LOG_EVENTS_SQL, PURCHASE_COLUMNS, ROUTES, guild_events, write_table
from tavern.session import job_dir, stored, use_utc
from tavern.sources.log import POSITION, one_per_position, read_log
from tavern.sources.tables import read_starter_guilds

REASONS = ["null_value", "not_utf8", "not_json", "not_object", "no_event_type"]
QUARANTINE_COLUMNS = ["log_partition", "log_offset", "reason", "raw_event"]


def decode_envelope(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each record as text: its value and its record time, with its position."""
    use_utc(spark)
    log = read_log(spark, base_dir)
    return one_per_position(log.select(
        raw_text(F.col("value")).alias("raw_event"),
        record_time_text(F.col("timestamp")).alias("timestamp"),
        F.col("partition").alias("log_partition"),
        F.col("offset").alias("log_offset")))


def classified(log: DataFrame, members=(("event_type", "event_type", "string"),)) -> DataFrame:
    """Records with ``members`` (null unless readable) and ``reason`` (null when readable), each value parsed once."""
    # As in ``with_members``: tied to the task id, the parse is not repeated in filters.
    doc = F.when(F.spark_partition_id() >= 0, document(F.col("value")))
    rows = log.select(F.col("partition").alias("log_partition"), F.col("offset").alias("log_offset"),
                      F.col("timestamp").alias("record_time"), "value", doc.alias("_doc"))
    obj = is_object(F.col("value"), F.col("_doc"))
    rows = rows.select("log_partition", "log_offset", "record_time", "value", F.col("_doc").isNotNull().alias("_json"), obj.alias("_obj"),
                       *[F.when(obj, member(F.col("_doc"), name, kind)).alias(alias) for alias, name, kind in members])
    reason = (F.when(F.col("value").isNull(), "null_value")
              .when(~F.is_valid_utf8(F.col("value").cast("string")), "not_utf8")
              .when(~F.col("_json"), "not_json")
              .when(~F.col("_obj"), "not_object")
              .when(F.col("event_type").isNull(), "no_event_type"))
    return rows.withColumn("reason", reason).drop("_json", "_obj")


def routed_to(event_type) -> F.Column:
    """Landed tables a record with this event_type goes to, sorted by name."""
    return F.array_compact(F.array(
        F.when(event_type.contains("guild"), F.lit("guilds")),
        F.when(event_type.contains("purchase"), F.lit("purchases")),
        F.when(event_type == "purchase_sword", F.lit("sword_purchases"))))


def event_type_census(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records per raw event_type value (null for records without a readable one)."""
    rows = one_per_position(classified(read_log(spark, base_dir)).select(
        "log_partition", "log_offset", "event_type"))
    counts = rows.groupBy("event_type").agg(F.count("*").alias("num_records"))
    return counts.select("event_type", "num_records",
                         F.coalesce(routed_to(F.col("event_type")), F.array().cast("array<string>"))
                         .alias("routed_to"))


def quarantine_rows(log: DataFrame) -> DataFrame:
    """Records that are not readable events, with the first reason that applies."""
    rows = classified(log).filter(F.col("reason").isNotNull())
    return rows.select("log_partition", "log_offset", "reason",
                       raw_text(F.col("value")).alias("raw_event"))


def sorted_records(log: DataFrame, keep_raw: bool = False) -> DataFrame:
    """Every record that a landed table or the quarantine takes, with the members of all of them.

    The tables pick their rows from here, so that the log is parsed once for
    all.  ``raw_event`` is there for unreadable records, and for all with ``keep_raw``.
    """
    rows = classified(log, list(dict.fromkeys([*PURCHASE_MEMBERS, *GUILD_MEMBERS])))
    bad = F.col("reason").isNotNull()
    text = raw_text(F.col("value"))
    return rows.filter(bad | is_purchase(F.col("event_type")) | is_guild_event(F.col("event_type"))).withColumn(
        "raw_event", text if keep_raw else F.when(bad, text)).drop("value")


def landed_rows(records: DataFrame, table: str, columns: list[str]) -> DataFrame:
    """The rows of one landed table among ``sorted_records``."""
    return (records.filter(ROUTES[table](F.col("event_type")))
            .withColumn("timestamp", record_time_text(F.col("record_time"))).select(*columns))


def quarantine_bad_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Land the readable records and set the others aside, with their reason, in a quarantine table."""
    use_utc(spark)
    records = stored(one_per_position(sorted_records(read_log(spark, base_dir))), "records")
    folder = job_dir(spark, "tables")
    for table, columns in (("purchases", PURCHASE_COLUMNS), ("guilds", GUILD_COLUMNS)):
        write_table(landed_rows(records, table, columns), table, f"{folder}/{table}")
    target = job_dir(spark, "quarantine")
    records.filter(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def dedupe_exported_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """The log with one row per position, written as Parquet."""
    log = read_log(spark, base_dir)
    cleaned = log.dropDuplicates(POSITION)
    target = job_dir(spark, "deduped_log")
    cleaned.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def retry_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Messages sent more than once: same partition, same value bytes, same create time."""
    log = one_per_position(read_log(spark, base_dir).select("partition", "offset", "value", "timestamp")
                           .filter(F.col("value").isNotNull()))
    groups = log.groupBy("partition", "value", "timestamp").agg(
        F.min("offset").alias("first_offset"), F.count("*").alias("num_copies"))
    return groups.filter(F.col("num_copies") >= 2).select(
        F.col("partition").alias("log_partition"), "first_offset", "num_copies",
        raw_text(F.col("value")).alias("raw_event"))


def late_rows(rows: DataFrame) -> DataFrame:
    """Rows (log_partition, log_offset, timestamp) whose time is behind an earlier offset's."""
    rows = add_buckets(rows, F.col("log_offset"))
    rows = running_max_before(rows, ["log_partition"], ["log_offset"], F.col("timestamp"), "_high")
    late = rows.filter(F.col("timestamp") < F.col("_high"))
    return late.select("log_partition", "log_offset", "timestamp",
                       ((F.unix_micros("_high") - F.unix_micros("timestamp")) / 1e6).alias("lateness_seconds"))


def late_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records created earlier than a record before them in the same partition."""
    log = read_log(spark, base_dir).select(
        F.col("partition").alias("log_partition"), F.col("offset").alias("log_offset"), "timestamp")
    return late_rows(one_per_position(log))


def log_partition_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per log partition: records, offset range and gaps, time range and null values."""
    log = one_per_position(read_log(spark, base_dir).select(
        "partition", "offset", "timestamp", F.col("value").isNull().alias("_null")))
    return log.groupBy(F.col("partition").alias("log_partition")).agg(
        F.count("*").alias("num_records"), F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"), F.min("timestamp").alias("min_timestamp"),
        F.max("timestamp").alias("max_timestamp"), F.count(F.when(F.col("_null"), 1)).alias("null_values"),
    ).select("log_partition", "num_records", "min_offset", "max_offset",
             (F.col("max_offset") - F.col("min_offset") + 1 - F.col("num_records")).alias("missing_offsets"),
             "min_timestamp", "max_timestamp", "null_values")


def log_positions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every record numbered 1..n in log order (timestamp, partition, offset).

    Records are cut into contiguous time buckets; each bucket numbers its own
    rows and adds the count of all earlier buckets.
    """
    log = one_per_position(read_log(spark, base_dir).select(
        F.col("partition").alias("log_partition"), F.col("offset").alias("log_offset"), "timestamp"))
    log = add_buckets(log, F.unix_micros("timestamp")).withColumn("_all", F.lit(0))
    numbered = running_sums(log, ["_all"], ["timestamp", "log_partition", "log_offset"],
                            {"position": F.lit(1).cast("long")})
    return numbered.select("log_partition", "log_offset", "position")


def guild_counter_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Guild events whose written counters disagree with the membership rules.

    Per log partition in offset order, each join or leave record is checked
    against the previous record's total and the previous record of the same
    guild.  The lookbacks are bucketed lags, so a hot guild or a single
    partition stays parallel.
    """
    rows = guild_events(read_log(spark, base_dir), columns=[
        "log_partition", "log_offset", "event_type", "guild_name", "guild_member_cnt", "tot_guild_member_cnt"]).filter(
        F.col("event_type").isin("join_guild", "leave_guild")).select(
        "log_partition", "log_offset", "event_type", "guild_name", "guild_member_cnt", "tot_guild_member_cnt")
    rows = add_buckets(rows, F.col("log_offset"))
    order = ["log_offset"]
    rows = previous_value(rows, ["log_partition"], order, F.col("tot_guild_member_cnt"), "_prev_total")
    rows = previous_value(rows, ["log_partition", "guild_name"], order, F.col("guild_member_cnt"), "_prev")
    rows = prior_flag(rows, ["log_partition", "guild_name"], order,
                      F.col("event_type") == "join_guild", "_joined_before")
    starters = small_side(read_starter_guilds(spark, base_dir).select(F.col("guild_name").alias("_starter")))
    rows = rows.join(starters, rows["guild_name"] == starters["_starter"], "left")
    exists = F.col("_starter").isNotNull() | F.col("_joined_before")
    join = F.col("event_type") == "join_guild"
    prev_total = F.coalesce(F.col("_prev_total"), F.lit(0))
    expected_cnt = (F.when(join, F.coalesce(F.col("_prev"), F.lit(0)) + 1)
                    .when(exists, F.greatest(F.coalesce(F.col("_prev"), F.lit(0)) - 1, F.lit(0))))
    rows = rows.withColumn("expected_cnt", expected_cnt.cast("long"))
    expected_total = (F.when(join, prev_total + 1)
                      .when(F.col("expected_cnt").isNull(), prev_total)
                      .otherwise(F.greatest(prev_total - 1, F.lit(0))))
    rows = rows.withColumn("expected_total", expected_total.cast("long"))
    bad = ~F.col("guild_member_cnt").eqNullSafe(F.col("expected_cnt")) | \
        ~F.col("tot_guild_member_cnt").eqNullSafe(F.col("expected_total"))
    return rows.filter(bad).select("log_partition", "log_offset", "guild_name", "guild_member_cnt",
                                   "expected_cnt", "tot_guild_member_cnt", "expected_total")


# ---- DuckDB reference SQL (over views event_log, starter_guilds) ----------------

EVENT_TYPE_CENSUS_SQL = LOG_EVENTS_SQL + """
SELECT event_type, count(*) AS num_records,
  list_filter([CASE WHEN contains(event_type, 'guild') THEN 'guilds' END,
               CASE WHEN contains(event_type, 'purchase') THEN 'purchases' END,
               CASE WHEN event_type = 'purchase_sword' THEN 'sword_purchases' END], lambda x: x IS NOT NULL) AS routed_to
FROM ev GROUP BY event_type"""
LOG_PARTITION_SUMMARY_SQL = """
WITH rec AS (SELECT DISTINCT ON ("partition", "offset") * FROM event_log)
SELECT "partition" AS log_partition, count(*) AS num_records, min("offset") AS min_offset,
  max("offset") AS max_offset, max("offset") - min("offset") + 1 - count(*) AS missing_offsets,
  min("timestamp") AS min_timestamp, max("timestamp") AS max_timestamp,
  count(*) FILTER (WHERE value IS NULL) AS null_values
FROM rec GROUP BY "partition" """
LATE_RECORDS_SQL = """
WITH rec AS (SELECT DISTINCT ON ("partition", "offset") "partition" AS p, "offset" AS o, "timestamp" AS ts
             FROM event_log),
h AS (SELECT *, max(ts) OVER (PARTITION BY p ORDER BY o ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high
      FROM rec)
SELECT p AS log_partition, o AS log_offset, ts AS "timestamp", (epoch_us(high) - epoch_us(ts)) / 1e6 AS lateness_seconds
FROM h WHERE ts < high"""
LOG_POSITIONS_SQL = """
WITH rec AS (SELECT DISTINCT ON ("partition", "offset") "partition" AS p, "offset" AS o, "timestamp" AS ts
             FROM event_log)
SELECT p AS log_partition, o AS log_offset, row_number() OVER (ORDER BY ts, p, o) AS position FROM rec"""
RETRY_DUPLICATES_SQL = """
WITH rec AS (SELECT DISTINCT ON ("partition", "offset") * FROM event_log WHERE value IS NOT NULL)
SELECT "partition" AS log_partition, min("offset") AS first_offset, count(*) AS num_copies
FROM rec GROUP BY "partition", value, "timestamp" HAVING count(*) >= 2"""
GUILD_COUNTER_AUDIT_SQL = LOG_EVENTS_SQL + """
, g AS (SELECT * FROM guilds WHERE event_type IN ('join_guild', 'leave_guild')),
x AS (SELECT *,
  coalesce(lag(tot_guild_member_cnt) OVER (PARTITION BY log_partition ORDER BY log_offset), 0) AS prev_total,
  lag(guild_member_cnt) OVER (PARTITION BY log_partition, guild_name ORDER BY log_offset) AS prev,
  guild_name IN (SELECT guild_name FROM starter_guilds)
    OR coalesce(max(CASE WHEN event_type = 'join_guild' THEN 1 ELSE 0 END) OVER (
         PARTITION BY log_partition, guild_name ORDER BY log_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) = 1
    AS ex FROM g),
y AS (SELECT *, CASE WHEN event_type = 'join_guild' THEN coalesce(prev, 0) + 1
                     WHEN ex THEN greatest(coalesce(prev, 0) - 1, 0) END AS expected_cnt FROM x),
z AS (SELECT *, CASE WHEN event_type = 'join_guild' THEN prev_total + 1
                     WHEN expected_cnt IS NULL THEN prev_total ELSE greatest(prev_total - 1, 0) END AS expected_total FROM y)
SELECT log_partition, log_offset, guild_name, guild_member_cnt, expected_cnt, tot_guild_member_cnt, expected_total
FROM z WHERE guild_member_cnt IS DISTINCT FROM expected_cnt OR tot_guild_member_cnt IS DISTINCT FROM expected_total"""
