"""Who belongs to which guild when, and what players spend meanwhile.

Guild counters count every join, so they tell neither.  Both jobs look back along
each player's events with the bucketed scans of ``operators.scan``: a player with
a large share of all events spreads over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tavern.functions.events import GUILD_MEMBERS, is_purchase
from tavern.operators.scan import add_buckets, previous_value, running_max_before
from tavern.plans.landing import LOG_EVENTS_SQL, route_rows, write_table
from tavern.session import job_dir, use_utc
from tavern.sources.log import read_log, record_times

LOG_ORDER = ["record_time", "log_partition", "log_offset"]


def is_kind(event_type: str) -> Column:
    return F.col("event_type") == event_type


def guild_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Purchases, spend and buyers per guild that the buyer belonged to; null for no guild.

    A player belongs to the guild they joined last, until they leave it.
    """
    use_utc(spark)
    rows = route_rows(read_log(spark, base_dir), [*GUILD_MEMBERS, ("cost", "cost", "bigint")],
                      lambda kind: is_purchase(kind) | kind.isin("join_guild", "leave_guild"),
                      columns=["record_time", "event_type", "host", "guild_name", "cost"])
    rows = add_buckets(rows.where("host is not null"), F.unix_micros("record_time"), stats_df=record_times(spark, base_dir))
    joined = F.when(is_kind("join_guild") & F.col("guild_name").isNotNull(), F.struct(*LOG_ORDER, "guild_name"))
    # The greatest struct so far is the latest one.
    rows = running_max_before(rows, ["host"], LOG_ORDER, joined, "_joined")
    left = F.when(is_kind("leave_guild") & (F.col("guild_name") == F.col("_joined.guild_name")), F.struct(*LOG_ORDER, F.lit(None).cast("string").alias("guild_name")))
    rows = running_max_before(rows, ["host"], LOG_ORDER, F.coalesce(joined, left), "_now").where(is_purchase(F.col("event_type")))
    return rows.groupBy(F.col("_now.guild_name").alias("guild_name")).agg(
        F.count("*").alias("num_purchases"), F.sum("cost").alias("money_spent"), F.count_distinct("host").alias("num_buyers"))


def memberships(log: DataFrame) -> DataFrame:
    """One row per membership of a host in a guild, from the join that starts it to the leave that ends it."""
    key = ["guild_name", "host"]
    rows = route_rows(log, GUILD_MEMBERS, lambda kind: kind.isin("join_guild", "leave_guild"), columns=["record_time", "event_type", *key])
    rows = add_buckets(rows.where("host is not null and guild_name is not null"), F.unix_micros("record_time"))
    rows = previous_value(rows, key, LOG_ORDER, is_kind("join_guild"), "_member")
    member = F.coalesce("_member", F.lit(False))
    # What is left alternates between starts and ends.
    changes = rows.where(is_kind("join_guild") != member).withColumn("_at", F.struct(*LOG_ORDER))
    ended = previous_value(changes, key, LOG_ORDER, F.col("_at"), "_start").where(is_kind("leave_guild")).select(*key, "_start", F.col("record_time").alias("left_at"))
    running = (changes.groupBy(*key).agg(F.max_by(F.struct("event_type", "_at"), "_at").alias("last")).where("last.event_type = 'join_guild'")
               .select(*key, "last._at", F.lit(None).cast("timestamp")))
    return ended.union(running).select(*key, F.col("_start.record_time").alias("joined_at"), "left_at", "_start.log_partition", "_start.log_offset")


def guild_memberships(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the table of memberships of the whole log and return it."""
    use_utc(spark)
    return write_table(memberships(read_log(spark, base_dir)), "guild_memberships", f"{job_dir(spark, 'tables')}/guild_memberships")


GUILD_REVENUE_SQL = LOG_EVENTS_SQL + """
, e AS (SELECT *, row_number() OVER (ORDER BY record_time, log_partition, log_offset) AS n FROM ev WHERE host IS NOT NULL),
p AS (SELECT *, last_value(CASE WHEN event_type = 'join_guild' AND guild_name IS NOT NULL THEN n END IGNORE NULLS)
             OVER (PARTITION BY host ORDER BY n ROWS UNBOUNDED PRECEDING) AS joined FROM e),
b AS (SELECT p.host, p.cost, CASE WHEN NOT EXISTS (
        SELECT 1 FROM e l WHERE l.host = p.host AND l.event_type = 'leave_guild' AND l.guild_name = j.guild_name AND l.n > j.n AND l.n < p.n)
      THEN j.guild_name END AS guild_name
      FROM p LEFT JOIN e j ON j.n = p.joined WHERE contains(p.event_type, 'purchase'))
SELECT guild_name, count(*) AS num_purchases, CAST(sum(cost) AS BIGINT) AS money_spent, count(DISTINCT host) AS num_buyers
FROM b GROUP BY guild_name"""
GUILD_MEMBERSHIPS_SQL = LOG_EVENTS_SQL + """
, e AS (SELECT *, row_number() OVER (ORDER BY record_time, log_partition, log_offset) AS n FROM ev
        WHERE host IS NOT NULL AND guild_name IS NOT NULL AND event_type IN ('join_guild', 'leave_guild')),
c AS (SELECT *, lag(event_type) OVER (PARTITION BY host, guild_name ORDER BY n) AS before FROM e)
SELECT guild_name, host, record_time AS joined_at,
  (SELECT min_by(l.record_time, l.n) FROM e l WHERE l.host = c.host AND l.guild_name = c.guild_name AND l.event_type = 'leave_guild' AND l.n > c.n) AS left_at,
  log_partition, log_offset
FROM c WHERE event_type = 'join_guild' AND before IS DISTINCT FROM 'join_guild'"""
