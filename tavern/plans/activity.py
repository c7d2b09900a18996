"""Player activity and guild history from the message log.

Events are the readable JSON objects of the log (one per record, retries
included), whatever their ``event_type``.  Players are ``Host`` values
compared as exact text.  Per-player and per-guild "last" values are
``max_by`` aggregates reduced map-side; sessions use the bucketed ordered
scans of ``operators.scan`` so one very busy host stays parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tavern.functions.events import HEADER_MEMBERS, is_purchase, record_time_text, with_members
from tavern.operators.joins import small_side
from tavern.operators.scan import add_buckets, previous_value, running_sums
from tavern.plans.landing import LOG_EVENTS_SQL, guild_events
from tavern.session import use_utc
from tavern.sources.log import one_per_position, read_log, record_times
from tavern.sources.tables import read_starter_guilds

LOG_ORDER = ["record_time", "log_partition", "log_offset"]
SESSION_GAP_SECONDS = 30 * 60
SESSION_COLUMNS = ["host", "record_time", "event_type", "cost"]

EVENT_MEMBERS = HEADER_MEMBERS + [
    ("event_type", "event_type", "string"),
    ("type", "type", "string"),
    ("cost", "cost", "bigint"),
    ("region", "X-Region", "string"),
]


def all_events(spark: SparkSession, base_dir: str, columns: list[str], dedupe: bool = True) -> DataFrame:
    """Every readable event, one per record, with its position and ``columns``.

    ``columns`` name members of ``EVENT_MEMBERS`` or ``record_time``; only
    those are read and carried through the de-duplicating shuffle.
    ``dedupe=False`` saves that shuffle for results that copies cannot change.
    """
    use_utc(spark)
    members = [m for m in EVENT_MEMBERS if m[0] in columns]
    rows = with_members(read_log(spark, base_dir), members).filter(F.col("is_event"))
    rows = rows.select(*dict.fromkeys(["log_partition", "log_offset", *columns]))
    return one_per_position(rows) if dedupe else rows


def hourly_event_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events and distinct hosts per UTC hour and event_type."""
    rows = all_events(spark, base_dir, ["record_time", "event_type", "host"]).filter(
        F.col("event_type").isNotNull())
    return rows.groupBy(F.date_trunc("hour", "record_time").alias("hour"), "event_type").agg(
        F.count("*").alias("num_events"), F.count_distinct("host").alias("num_hosts"))


def daily_active(rows: DataFrame) -> DataFrame:
    rows = rows.filter(F.col("host").isNotNull())
    return rows.groupBy(F.to_date("record_time").alias("day")).agg(
        F.count_distinct("host").alias("active_players"),
        F.count_distinct(F.when(is_purchase(F.col("event_type")), F.col("host"))).alias("paying_players"))


def daily_active_players(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct active and paying hosts per UTC day."""
    return daily_active(all_events(spark, base_dir, ["record_time", "host", "event_type"]))


def retention_cohorts(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many hosts come back on each day after their first, by the UTC day they first played.

    A host is reduced to its set of days map-side, so a busy one costs no more
    than its number of days.
    """
    rows = all_events(spark, base_dir, ["record_time", "host"], dedupe=False).filter(F.col("host").isNotNull())
    days = rows.groupBy("host").agg(F.collect_set(F.to_date("record_time")).alias("days"))
    active = days.select(F.array_min("days").alias("cohort_day"), F.explode("days").alias("day"))
    counts = active.groupBy("cohort_day", F.date_diff("day", "cohort_day").alias("day_number")).agg(
        F.count("*").alias("active_players"))
    first_day = F.when(F.col("day_number") == 0, F.col("active_players"))
    return counts.select("cohort_day", "day_number",
                         F.max(first_day).over(Window.partitionBy("cohort_day")).alias("cohort_size"), "active_players")


def last_seen_per_player(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each host's last event in log order and its number of events."""
    rows = all_events(spark, base_dir, ["host", "record_time", "event_type"]).filter(F.col("host").isNotNull())
    last = rows.groupBy("host").agg(
        F.max_by(F.struct(F.col("record_time").alias("last_time"), "event_type", "log_partition", "log_offset"),
                 F.struct(*LOG_ORDER)).alias("l"),
        F.count("*").alias("num_events"))
    return last.select("host", "l.*", "num_events")


def user_agent_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events, hosts and purchases per User-Agent."""
    rows = all_events(spark, base_dir, ["user_agent", "host", "event_type"])
    return (rows.groupBy("user_agent").agg(
        F.count("*").alias("num_events"), F.count_distinct("host").alias("num_hosts"),
        F.count(F.when(is_purchase(F.col("event_type")), 1)).alias("num_purchases"))
        .orderBy(F.desc("num_events"), F.asc_nulls_first("user_agent")))


def region_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events, purchases and revenue per X-Region header value."""
    rows = all_events(spark, base_dir, ["region", "event_type", "cost"])
    purchase = is_purchase(F.col("event_type"))
    return rows.groupBy("region").agg(
        F.count("*").alias("num_events"), F.count(F.when(purchase, 1)).alias("num_purchases"),
        F.sum(F.when(purchase, F.col("cost"))).alias("money_spent"))


def sessions(rows: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS, times: DataFrame | None = None) -> DataFrame:
    """Split each host's events into sessions separated by more than ``gap_seconds`` of silence.

    ``times`` optionally has the ``record_time`` of at least these events and is cheaper to read.
    """
    rows = rows.withColumn("_t", F.unix_micros("record_time"))
    rows = add_buckets(rows, F.unix_micros("record_time"), stats_df=times)
    rows = previous_value(rows, ["host"], LOG_ORDER, F.col("_t"), "_prev_t")
    starts = F.col("_prev_t").isNull() | ((F.col("_t") - F.col("_prev_t")) > gap_seconds * 1_000_000)
    rows = running_sums(rows, ["host"], LOG_ORDER, {"_session": starts.cast("long")})
    purchase = is_purchase(F.col("event_type"))
    return rows.groupBy("host", "_session").agg(
        F.min("record_time").alias("session_start"), F.max("record_time").alias("session_end"),
        F.count("*").alias("num_events"), F.count(F.when(purchase, 1)).alias("num_purchases"),
        F.coalesce(F.sum(F.when(purchase, F.col("cost"))), F.lit(0)).alias("money_spent"),
    ).drop("_session")


def player_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each host's sessions: start, end, events, purchases and spend."""
    rows = all_events(spark, base_dir, SESSION_COLUMNS).filter(F.col("host")
                                                               .isNotNull()).select(
        "host", "record_time", "log_partition", "log_offset", "event_type", "cost")
    return sessions(rows, times=record_times(spark, base_dir)).select("host", "session_start", "session_end", "num_events",
                                 "num_purchases", "money_spent")


def _guilds(spark: SparkSession, base_dir: str, columns: list[str]) -> DataFrame:
    use_utc(spark)
    return guild_events(read_log(spark, base_dir), columns=columns)


def guild_size_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """End-of-day member count per guild, from the counters written in guild events."""
    rows = _guilds(spark, base_dir, ["guild_name", "guild_member_cnt", *LOG_ORDER]).filter(
        F.col("guild_member_cnt").isNotNull())
    return rows.groupBy("guild_name", F.to_date("record_time").alias("day")).agg(
        F.max_by("guild_member_cnt", F.struct(*LOG_ORDER)).alias("members"),
        F.count("*").alias("num_events"))


def guild_net_change_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily joins, valid leaves and net change per guild."""
    rows = _guilds(spark, base_dir, ["guild_name", "record_time", "event_type", "guild_member_cnt"])
    join = F.col("event_type") == "join_guild"
    leave = (F.col("event_type") == "leave_guild") & F.col("guild_member_cnt").isNotNull()
    daily = rows.filter(join | leave).groupBy("guild_name", F.to_date("record_time").alias("day")).agg(
        F.count(F.when(join, 1)).alias("joins"), F.count(F.when(leave, 1)).alias("leaves"))
    return daily.withColumn("net", F.col("joins") - F.col("leaves"))


def starter_guild_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Joins, leaves and last member count of every starter guild, untouched ones included."""
    starters = read_starter_guilds(spark, base_dir)
    rows = _guilds(spark, base_dir, ["guild_name", "event_type", "guild_member_cnt", *LOG_ORDER]).join(
        small_side(starters.select(F.col("guild_name").alias("_g"))), F.col("guild_name") == F.col("_g"),
        "left_semi")
    stats = rows.groupBy("guild_name").agg(
        F.count(F.when(F.col("event_type") == "join_guild", 1)).alias("joins"),
        F.count(F.when(F.col("event_type") == "leave_guild", 1)).alias("leaves"),
        F.max_by("guild_member_cnt", F.when(F.col("guild_member_cnt").isNotNull(), F.struct(*LOG_ORDER)))
        .alias("last_members"))
    out = starters.join(stats, "guild_name", "left")
    return out.select("guild_name", "created_at", F.coalesce("joins", F.lit(0)).alias("joins"),
                      F.coalesce("leaves", F.lit(0)).alias("leaves"), "last_members")


def unknown_guild_leaves(spark: SparkSession, base_dir: str) -> DataFrame:
    """Leaves of guilds that did not exist, by guild name."""
    rows = _guilds(spark, base_dir, ["guild_name", "event_type", "guild_member_cnt", "host"]).filter(
        (F.col("event_type") == "leave_guild") & F.col("guild_member_cnt").isNull())
    return (rows.groupBy("guild_name").agg(F.count("*").alias("num_leaves"),
                                           F.count_distinct("host").alias("num_hosts"))
            .orderBy(F.desc("num_leaves"), F.asc_nulls_first("guild_name")))


def player_guild_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per host: joins, valid leaves and distinct guilds joined and left."""
    rows = _guilds(spark, base_dir, ["host", "event_type", "guild_member_cnt", "guild_name"]).filter(
        F.col("host").isNotNull())
    join = F.col("event_type") == "join_guild"
    leave = (F.col("event_type") == "leave_guild") & F.col("guild_member_cnt").isNotNull()
    return rows.filter(join | leave).groupBy("host").agg(
        F.count(F.when(join, 1)).alias("num_joins"), F.count(F.when(leave, 1)).alias("num_leaves"),
        F.count_distinct(F.when(join, F.col("guild_name"))).alias("guilds_joined"),
        F.count_distinct(F.when(leave, F.col("guild_name"))).alias("guilds_left"))


# ---- DuckDB reference SQL (over views event_log, starter_guilds) ----------------

HOURLY_EVENT_COUNTS_SQL = LOG_EVENTS_SQL + """
SELECT date_trunc('hour', timezone('UTC', record_time)) AS hour, event_type, count(*) AS num_events,
       count(DISTINCT host) AS num_hosts
FROM ev WHERE is_event AND event_type IS NOT NULL GROUP BY ALL"""
DAILY_ACTIVE_PLAYERS_SQL = LOG_EVENTS_SQL + """
SELECT CAST(timezone('UTC', record_time) AS DATE) AS day, count(DISTINCT host) AS active_players,
       count(DISTINCT CASE WHEN contains(event_type, 'purchase') THEN host END) AS paying_players
FROM ev WHERE is_event AND host IS NOT NULL GROUP BY ALL"""
LAST_SEEN_PER_PLAYER_SQL = LOG_EVENTS_SQL + """
SELECT host, record_time AS last_time, event_type, log_partition, log_offset, n AS num_events FROM (
  SELECT *, row_number() OVER (PARTITION BY host ORDER BY record_time DESC, log_partition DESC, log_offset DESC) AS rn,
         count(*) OVER (PARTITION BY host) AS n
  FROM ev WHERE is_event AND host IS NOT NULL) WHERE rn = 1"""
RETENTION_COHORTS_SQL = LOG_EVENTS_SQL + """
, days AS (SELECT DISTINCT host, CAST(timezone('UTC', record_time) AS DATE) AS day FROM ev WHERE is_event AND host IS NOT NULL),
firsts AS (SELECT host, min(day) AS cohort_day FROM days GROUP BY host),
sizes AS (SELECT cohort_day, count(*) AS cohort_size FROM firsts GROUP BY cohort_day)
SELECT cohort_day, CAST(day - cohort_day AS INTEGER) AS day_number, any_value(cohort_size) AS cohort_size, count(*) AS active_players
FROM days JOIN firsts USING (host) JOIN sizes USING (cohort_day) GROUP BY cohort_day, day_number"""
USER_AGENT_MIX_SQL = LOG_EVENTS_SQL + """
SELECT user_agent, count(*) AS num_events, count(DISTINCT host) AS num_hosts,
       count(*) FILTER (WHERE contains(event_type, 'purchase')) AS num_purchases
FROM ev WHERE is_event GROUP BY user_agent"""
REGION_MIX_SQL = LOG_EVENTS_SQL + """
SELECT region, count(*) AS num_events, count(*) FILTER (WHERE contains(event_type, 'purchase')) AS num_purchases,
       CAST(sum(cost) FILTER (WHERE contains(event_type, 'purchase')) AS BIGINT) AS money_spent
FROM ev WHERE is_event GROUP BY region"""
PLAYER_SESSIONS_SQL = LOG_EVENTS_SQL + """
, o AS (SELECT host, record_time, event_type, cost, epoch_us(record_time) - lag(epoch_us(record_time)) OVER (
          PARTITION BY host ORDER BY record_time, log_partition, log_offset) AS gap,
        log_partition, log_offset
        FROM ev WHERE is_event AND host IS NOT NULL),
s AS (SELECT *, sum(CASE WHEN gap IS NULL OR gap > 1800000000 THEN 1 ELSE 0 END) OVER (
          PARTITION BY host ORDER BY record_time, log_partition, log_offset
          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM o)
SELECT host, min(record_time) AS session_start, max(record_time) AS session_end, count(*) AS num_events,
       count(*) FILTER (WHERE contains(event_type, 'purchase')) AS num_purchases,
       CAST(coalesce(sum(cost) FILTER (WHERE contains(event_type, 'purchase')), 0) AS BIGINT) AS money_spent
FROM s GROUP BY host, sid"""
GUILD_SIZE_DAILY_SQL = LOG_EVENTS_SQL + """
SELECT guild_name, day, members, num_events FROM (
  SELECT guild_name, CAST(timezone('UTC', record_time) AS DATE) AS day, guild_member_cnt AS members,
         row_number() OVER (PARTITION BY guild_name, CAST(timezone('UTC', record_time) AS DATE)
                            ORDER BY record_time DESC, log_partition DESC, log_offset DESC) AS rn,
         count(*) OVER (PARTITION BY guild_name, CAST(timezone('UTC', record_time) AS DATE)) AS num_events
  FROM guilds WHERE guild_member_cnt IS NOT NULL) WHERE rn = 1"""
GUILD_NET_CHANGE_DAILY_SQL = LOG_EVENTS_SQL + """
SELECT guild_name, CAST(timezone('UTC', record_time) AS DATE) AS day,
  count(*) FILTER (WHERE event_type = 'join_guild') AS joins,
  count(*) FILTER (WHERE event_type = 'leave_guild' AND guild_member_cnt IS NOT NULL) AS leaves,
  count(*) FILTER (WHERE event_type = 'join_guild')
    - count(*) FILTER (WHERE event_type = 'leave_guild' AND guild_member_cnt IS NOT NULL) AS net
FROM guilds GROUP BY ALL
HAVING count(*) FILTER (WHERE event_type = 'join_guild' OR (event_type = 'leave_guild' AND guild_member_cnt IS NOT NULL)) > 0"""
STARTER_GUILD_ACTIVITY_SQL = LOG_EVENTS_SQL + """
SELECT s.guild_name, s.created_at,
  (SELECT count(*) FROM guilds g WHERE g.guild_name = s.guild_name AND g.event_type = 'join_guild') AS joins,
  (SELECT count(*) FROM guilds g WHERE g.guild_name = s.guild_name AND g.event_type = 'leave_guild') AS leaves,
  (SELECT guild_member_cnt FROM guilds g WHERE g.guild_name = s.guild_name AND g.guild_member_cnt IS NOT NULL
   ORDER BY record_time DESC, log_partition DESC, log_offset DESC LIMIT 1) AS last_members
FROM starter_guilds s"""
UNKNOWN_GUILD_LEAVES_SQL = LOG_EVENTS_SQL + """
SELECT guild_name, count(*) AS num_leaves, count(DISTINCT host) AS num_hosts FROM guilds
WHERE event_type = 'leave_guild' AND guild_member_cnt IS NULL GROUP BY guild_name
ORDER BY num_leaves DESC, guild_name ASC NULLS FIRST"""
PLAYER_GUILD_SUMMARY_SQL = LOG_EVENTS_SQL + """
SELECT host, count(*) FILTER (WHERE event_type = 'join_guild') AS num_joins,
  count(*) FILTER (WHERE event_type = 'leave_guild') AS num_leaves,
  count(DISTINCT guild_name) FILTER (WHERE event_type = 'join_guild') AS guilds_joined,
  count(DISTINCT guild_name) FILTER (WHERE event_type = 'leave_guild') AS guilds_left
FROM guilds WHERE host IS NOT NULL
  AND (event_type = 'join_guild' OR (event_type = 'leave_guild' AND guild_member_cnt IS NOT NULL))
GROUP BY host"""
