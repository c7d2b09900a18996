"""Batch landing of the message log into the ``purchases`` and ``guilds`` tables.

A record is one (partition, offset); an event is a record whose value is a
JSON object.  Purchases are events whose ``event_type`` contains 'purchase'
and guild events those whose ``event_type`` contains 'guild', so a
'guild_purchase' lands in both and a 'default' event in neither.  Producer
retries (the same value again at another offset) are separate rows.

Plan shape: one scan of ``value, partition, offset, timestamp``, one parse
per record, the route filter, the member projection, then a single shuffle
on (partition, offset) that drops export copies on narrow rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tavern.functions.events import (
    GUILD_MEMBERS, PURCHASE_MEMBERS, is_guild_event, is_purchase, is_sword_purchase,
    record_time_text, with_members,
)
from tavern.session import job_dir, use_utc
from tavern.sources.log import one_per_position, read_log
from tavern.sources.tables import EVENT_LOG, HOST_REVIEWS, REALM_LOG, read_table
from tavern.sources.versions import drop_relation

PURCHASE_COLUMNS = ["timestamp", "accept", "host", "user_agent", "event_type", "type", "cost",
                    "log_partition", "log_offset"]
GUILD_COLUMNS = ["timestamp", "accept", "host", "user_agent", "event_type", "guild_member_cnt",
                 "guild_name", "tot_guild_member_cnt", "log_partition", "log_offset"]

# Column names as stored in the landed tables.
STORED_NAMES = {"accept": "Accept", "host": "Host", "user_agent": "User-Agent"}

# Routes: landed table -> predicate on event_type.
ROUTES = {
    "sword_purchases": is_sword_purchase,
    "purchases": is_purchase,
    "guilds": is_guild_event,
}


def route_rows(log: DataFrame, members, predicate, keep_raw: bool = False,
               dedupe: bool = True, columns=None) -> DataFrame:
    """Rows of one route: events passing ``predicate`` with their members.

    ``columns`` (landed column names, optionally ``record_time`` and
    ``raw_event``) limits which members are read and carried through the
    de-duplicating shuffle; the log position is always kept.
    """
    wanted = None if columns is None else set(columns) | {"event_type"}
    picked = [m for m in members if wanted is None or m[0] in wanted]
    rows = with_members(log, picked, keep_raw=keep_raw)
    rows = rows.filter(predicate(F.col("event_type")))
    if columns is None or "timestamp" in columns:
        rows = rows.withColumn("timestamp", record_time_text(F.col("record_time")))
    if columns is not None:
        rows = rows.select(*dict.fromkeys(["log_partition", "log_offset", *columns]))
    return one_per_position(rows) if dedupe else rows


def _landed(log: DataFrame, members, predicate, landed_columns, columns, keep_time, keep_raw, dedupe):
    if columns is None:
        columns = (["raw_event"] if keep_raw else []) + (["record_time"] if keep_time else []) + landed_columns
    rows = route_rows(log, members, predicate, keep_raw="raw_event" in columns, dedupe=dedupe, columns=columns)
    return rows.select(*columns)


def purchase_events(log: DataFrame, keep_time: bool = False, keep_raw: bool = False,
                    dedupe: bool = True, columns=None) -> DataFrame:
    """Purchases with the landed columns, or just ``columns`` (plus ``record_time``/``raw_event`` on request)."""
    return _landed(log, PURCHASE_MEMBERS, is_purchase, PURCHASE_COLUMNS, columns, keep_time, keep_raw, dedupe)


def guild_events(log: DataFrame, keep_time: bool = False, keep_raw: bool = False,
                 dedupe: bool = True, columns=None) -> DataFrame:
    """Guild events with the landed columns, or just ``columns`` (plus ``record_time``/``raw_event`` on request)."""
    return _landed(log, GUILD_MEMBERS, is_guild_event, GUILD_COLUMNS, columns, keep_time, keep_raw, dedupe)


def purchases(spark: SparkSession, base_dir: str, keep_time: bool = False, columns=None,
              dedupe: bool = True) -> DataFrame:
    """Purchases of the whole log; ``columns`` narrows what is read and shuffled.

    ``dedupe=False`` keeps export copies and saves their shuffle, for results that copies cannot change.
    """
    use_utc(spark)
    return purchase_events(read_log(spark, base_dir), keep_time=keep_time, columns=columns, dedupe=dedupe)


def guilds(spark: SparkSession, base_dir: str, keep_time: bool = False, columns=None,
           dedupe: bool = True) -> DataFrame:
    """Guild events of the whole log; ``columns`` and ``dedupe`` are as for ``purchases``."""
    use_utc(spark)
    return guild_events(read_log(spark, base_dir), keep_time=keep_time, columns=columns, dedupe=dedupe)


def to_stored_names(df: DataFrame) -> DataFrame:
    return df.select(*[F.col(c).alias(STORED_NAMES.get(c, c)) for c in df.columns])


def from_stored_names(df: DataFrame) -> DataFrame:
    back = {v: k for k, v in STORED_NAMES.items()}
    return df.select(*[F.col(f"`{c}`").alias(back.get(c, c)) for c in df.columns])


def write_table(df: DataFrame, name: str, location: str) -> DataFrame:
    """Replace table ``name`` with ``df``, written to the new folder ``location``, and return the table.

    The files of the table before stay for readers that still use them.
    """
    spark = df.sparkSession
    drop_relation(spark, name)
    (to_stored_names(df).write.format("parquet")
     .option("compression", "snappy").option("path", location).saveAsTable(name))
    return from_stored_names(spark.table(name))


def land_purchases_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rebuild the ``purchases`` table from the whole log and return its rows."""
    rows = purchases(spark, base_dir)
    return write_table(rows, "purchases", f"{job_dir(spark, 'tables')}/purchases")


def land_guilds_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rebuild the ``guilds`` table from the whole log and return its rows."""
    rows = guilds(spark, base_dir)
    return write_table(rows, "guilds", f"{job_dir(spark, 'tables')}/guilds")


def remove_hosts(table: str, hosts: DataFrame, location: str) -> DataFrame:
    """Rewrite landed table ``table`` without the rows of ``hosts`` (column host, exact text) and return it.

    Rows without a Host stay.  What is left is written to ``location``, a new
    folder, and the table is then pointed there in one catalog operation:
    readers see the old or the new complete table.
    """
    spark = hosts.sparkSession
    removed = hosts.select(F.col("host").alias("removed_host"))
    kept = spark.table(table).join(removed, F.col("Host") == F.col("removed_host"), "left_anti")
    kept.write.option("compression", "snappy").parquet(location)
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{location}'")
    spark.catalog.refreshTable(table)
    return from_stored_names(spark.table(table))


def purge_automated_hosts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Land the second realm's tables, then remove hosts that staff found to be automated.

    Returns the table, position and host of every row left.
    """
    use_utc(spark)
    log = read_log(spark, base_dir, REALM_LOG)
    automated = read_table(spark, base_dir, HOST_REVIEWS).filter("automated").select("host")
    folder = job_dir(spark, "realm-tables")
    left = []
    for name, rows in (("purchases", purchase_events(log)), ("guilds", guild_events(log))):
        write_table(rows, f"realm_{name}", f"{folder}/{name}")
        players = remove_hosts(f"realm_{name}", automated, f"{folder}/{name}-players")
        left.append(players.select(F.lit(name).alias("table_name"), "log_partition", "log_offset", "host"))
    return left[0].union(left[1])


# DuckDB reference SQL over a view named event_log: one row per record with the
# parsed members of every landed table.  Reports build on it.
LOG_EVENTS_SQL = f"""
WITH rec AS (
  SELECT DISTINCT ON ("partition", "offset")
         "partition" AS log_partition, "offset" AS log_offset, "timestamp" AS record_time, value
  FROM {EVENT_LOG}
), txt AS (
  SELECT *, try(decode(value)) AS t FROM rec
), valid AS (
  SELECT *, CASE WHEN json_valid(t) THEN t END AS jv FROM txt
), doc AS (
  SELECT * EXCLUDE (t), CASE WHEN json_type(jv) = 'OBJECT' THEN jv END AS t,
         coalesce(json_type(jv) = 'OBJECT', false) AS is_event
  FROM valid
), ev AS (
  SELECT log_partition, log_offset, record_time, is_event, t,
    regexp_replace(strftime(timezone('UTC', record_time), '%Y-%m-%d %H:%M:%S.%f'), '\\.?0*$', '') AS "timestamp",
    CASE WHEN is_event AND json_type(t, '$.Accept') = 'VARCHAR' THEN json_extract_string(t, '$.Accept') END AS accept,
    CASE WHEN is_event AND json_type(t, '$.Host') = 'VARCHAR' THEN json_extract_string(t, '$.Host') END AS host,
    CASE WHEN is_event AND json_type(t, '$."User-Agent"') = 'VARCHAR' THEN json_extract_string(t, '$."User-Agent"') END AS user_agent,
    CASE WHEN is_event AND json_type(t, '$."X-Region"') = 'VARCHAR' THEN json_extract_string(t, '$."X-Region"') END AS region,
    CASE WHEN is_event AND json_type(t, '$.event_type') = 'VARCHAR' THEN json_extract_string(t, '$.event_type') END AS event_type,
    CASE WHEN is_event AND json_type(t, '$.type') = 'VARCHAR' THEN json_extract_string(t, '$.type') END AS type,
    CASE WHEN is_event AND json_type(t, '$.cost') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(t, '$.cost') AS BIGINT) END AS cost,
    CASE WHEN is_event AND json_type(t, '$.guild_name') = 'VARCHAR' THEN json_extract_string(t, '$.guild_name') END AS guild_name,
    CASE WHEN is_event AND json_type(t, '$.guild_member_cnt') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(t, '$.guild_member_cnt') AS BIGINT) END AS guild_member_cnt,
    CASE WHEN is_event AND json_type(t, '$.tot_guild_member_cnt') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(t, '$.tot_guild_member_cnt') AS BIGINT) END AS tot_guild_member_cnt
  FROM doc
), purchases AS (
  SELECT * FROM ev WHERE coalesce(contains(event_type, 'purchase'), false)
), guilds AS (
  SELECT * FROM ev WHERE coalesce(contains(event_type, 'guild'), false)
)
"""

LANDED_PURCHASES_SQL = LOG_EVENTS_SQL + """
SELECT "timestamp", accept, host, user_agent, event_type, type, cost, log_partition, log_offset
FROM purchases
"""

PLAYERS_ONLY_SQL = LOG_EVENTS_SQL.replace(f"FROM {EVENT_LOG}", f"FROM {REALM_LOG}") + f"""
, landed AS (
  SELECT 'purchases' AS table_name, log_partition, log_offset, host FROM purchases
  UNION ALL SELECT 'guilds', log_partition, log_offset, host FROM guilds
)
SELECT * FROM landed WHERE NOT EXISTS (SELECT 1 FROM {HOST_REVIEWS} r WHERE r.automated AND r.host = landed.host)
"""

LANDED_GUILDS_SQL = LOG_EVENTS_SQL + """
SELECT "timestamp", accept, host, user_agent, event_type, guild_member_cnt, guild_name,
       tot_guild_member_cnt, log_partition, log_offset
FROM guilds
"""
