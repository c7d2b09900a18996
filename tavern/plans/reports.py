"""Reports on purchases and guild events, computed from the message log.

Every report starts from the landed rows (``plans.landing``): purchases or
guild events, one per log record, producer retries included.  Players are
identified by their ``Host`` member compared as exact text; a missing Host
is its own group.  Aggregations are partial (map-side) before their shuffle,
so a hot host or item costs one row per task, not one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tavern.operators.scan import add_buckets, running_sums
from tavern.plans.landing import LOG_EVENTS_SQL, guilds, land_guilds_batch, land_purchases_batch, purchases
from tavern.sources.log import record_times
from tavern.sources.tables import read_item_prices

LOG_ORDER = ["record_time", "log_partition", "log_offset"]
GUILD_HOST_COLUMNS = ["host", "event_type", "guild_member_cnt", "guild_name"]


def _money(col: str = "cost"):
    """Sum of non-null cost; null when every cost is null."""
    return F.sum(col)


# ---- the published reports -------------------------------------------------

def sample_purchases(spark: SparkSession, base_dir: str, n: int = 5) -> DataFrame:
    """Preview: any ``n`` purchase rows, each a real row, none twice."""
    return purchases(spark, base_dir).limit(n)


def distinct_buyers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every host that bought something."""
    return buyers(purchases(spark, base_dir, columns=["host"], dedupe=False))


def buyers(rows: DataFrame) -> DataFrame:
    return rows.select("host").distinct()


def purchase_counts(rows: DataFrame, by: str) -> DataFrame:
    return rows.groupBy(by).agg(F.count("*").alias("num_purchases"))


def purchases_by_player(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hosts by number of purchases, most first."""
    return (purchase_counts(purchases(spark, base_dir, columns=["host"]), "host")
            .orderBy(F.desc("num_purchases"), F.asc_nulls_last("host")))


def spend_per_host(rows: DataFrame) -> DataFrame:
    return rows.groupBy("host").agg(_money().alias("money_spent"))


def spend_by_player(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hosts by money spent on priced items, most first."""
    return (spend_per_host(purchases(spark, base_dir, columns=["host", "cost"]))
            .orderBy(F.desc_nulls_last("money_spent"), F.asc_nulls_last("host")))


def purchases_by_item(spark: SparkSession, base_dir: str) -> DataFrame:
    """Items by number of purchases, most first."""
    return (purchase_counts(purchases(spark, base_dir, columns=["type"]), "type")
            .orderBy(F.desc("num_purchases"), F.asc_nulls_last("type")))


def guild_event_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of guild events."""
    return event_count(guilds(spark, base_dir, columns=["event_type"]))


def event_count(rows: DataFrame) -> DataFrame:
    return rows.agg(F.count("*").alias("num_events"))


def counted(rows: DataFrame) -> DataFrame:
    """Guild events that carry a member count."""
    return rows.filter(F.col("guild_member_cnt").isNotNull())


def valid_guild_event_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of guild events that carry a member count."""
    return event_count(counted(guilds(spark, base_dir, columns=["guild_member_cnt"])))


def current_guild_sizes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each guild's member count from its last counted event in log order.

    The latest row per guild is a ``max_by`` aggregate, reduced map-side, so
    a guild with a third of all events still costs one row per task.
    """
    columns = ["guild_name", "guild_member_cnt", "record_time", "log_partition", "log_offset"]
    return (latest_sizes(guilds(spark, base_dir, columns=columns, dedupe=False))
            .orderBy(F.desc("guild_member_cnt"), F.asc_nulls_last("guild_name")))


def latest_sizes(rows: DataFrame) -> DataFrame:
    return counted(rows).groupBy("guild_name").agg(
        F.max_by("guild_member_cnt", F.struct(*LOG_ORDER)).alias("guild_member_cnt"))


def _distinct_guilds_by_host(rows: DataFrame, event_type: str) -> DataFrame:
    picked = counted(rows).filter(F.col("event_type") == event_type)
    return (picked.groupBy("host").agg(F.count_distinct("guild_name").alias("num_times"))
            .select("host", F.lit(event_type).alias("event_type"), "num_times")
            .orderBy(F.desc("num_times"), F.asc_nulls_last("host")))


def guilds_joined_by_player(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct guilds each host joined."""
    return _distinct_guilds_by_host(guilds(spark, base_dir, columns=GUILD_HOST_COLUMNS), "join_guild")


def guilds_left_by_player(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct existing guilds each host left."""
    return _distinct_guilds_by_host(guilds(spark, base_dir, columns=GUILD_HOST_COLUMNS), "leave_guild")


def table_reports(bought: DataFrame, guild_rows: DataFrame) -> DataFrame:
    """Every published report over landed purchases and guilds tables, one row per report row.

    Columns: report, subject (host, item or guild), value.  Batch and live
    tables give the same rows, as neither holds a record twice.
    """
    timed = guild_rows.withColumn("record_time", F.col("timestamp").cast("timestamp"))
    none = F.lit(None)
    reports = [
        ("distinct_buyers", buyers(bought), "host", none),
        ("purchases_by_player", purchase_counts(bought, "host"), "host", "num_purchases"),
        ("spend_by_player", spend_per_host(bought), "host", "money_spent"),
        ("purchases_by_item", purchase_counts(bought, "type"), "type", "num_purchases"),
        ("guild_event_count", event_count(guild_rows), none, "num_events"),
        ("valid_guild_event_count", event_count(counted(guild_rows)), none, "num_events"),
        ("current_guild_sizes", latest_sizes(timed), "guild_name", "guild_member_cnt"),
        ("guilds_joined_by_player", _distinct_guilds_by_host(guild_rows, "join_guild"), "host", "num_times"),
        ("guilds_left_by_player", _distinct_guilds_by_host(guild_rows, "leave_guild"), "host", "num_times"),
    ]
    parts = []
    for name, rows, subject, value in reports:
        subject, value = (F.col(c) if isinstance(c, str) else c for c in (subject, value))
        parts.append(rows.select(F.lit(name).alias("report"), subject.cast("string").alias("subject"),
                                 value.cast("long").alias("value")))
    return reduce(DataFrame.unionAll, parts)


def landed_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Land the log once, then answer every published report from the landed tables."""
    return table_reports(land_purchases_batch(spark, base_dir), land_guilds_batch(spark, base_dir))


# ---- spending reports ----------------------------------------------------------

def spend_by_item(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue, purchases and distinct buyers per item."""
    return (purchases(spark, base_dir, columns=["type", "cost", "host"]).groupBy("type").agg(
        F.count("*").alias("num_purchases"), _money().alias("money_spent"),
        F.count_distinct("host").alias("num_buyers"))
        .orderBy(F.desc_nulls_last("money_spent"), F.asc_nulls_last("type")))


def daily_spend_by_kind(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue and purchases per UTC day and purchase event type."""
    rows = purchases(spark, base_dir, columns=["record_time", "event_type", "cost"])
    return (rows.groupBy(F.to_date("record_time").alias("day"), "event_type")
            .agg(F.count("*").alias("num_purchases"), _money().alias("money_spent")))


def top_spenders(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """Hosts ranked by spend, keeping everyone within rank ``k`` (ties included).

    Only the ``k`` greatest distinct spend values can hold a rank within
    ``k``; they come from a distributed top-k (at most ``k`` rows), get their
    ranks from cumulative counts, and are joined back by value.
    """
    spend = spend_per_host(purchases(spark, base_dir, columns=["host", "cost"])).filter(
        F.col("host").isNotNull() & F.col("money_spent").isNotNull())
    values = (spend.groupBy("money_spent").agg(F.count("*").alias("n"))
              .orderBy(F.desc("money_spent")).limit(k))
    ahead = Window.orderBy(F.desc("money_spent")).rowsBetween(Window.unboundedPreceding, -1)
    ranked = (values.withColumn("rank", (F.coalesce(F.sum("n").over(ahead), F.lit(0)) + 1).cast("int"))
              .filter(F.col("rank") <= k).select("money_spent", "rank"))
    return (spend.join(F.broadcast(ranked), "money_spent")
            .select("host", "money_spent", "rank").orderBy("rank", "host"))


def unpriced_purchases(spark: SparkSession, base_dir: str) -> DataFrame:
    """Items bought without a price, by purchase type."""
    rows = purchases(spark, base_dir, columns=["event_type", "type", "cost", "host"]).filter(F.col("cost").isNull())
    return (rows.groupBy("event_type", "type").agg(
        F.count("*").alias("num_purchases"), F.count_distinct("host").alias("num_buyers"))
        .orderBy(F.desc("num_purchases"), F.asc_nulls_last("event_type"), F.asc_nulls_last("type")))


def catalog_items_never_bought(spark: SparkSession, base_dir: str) -> DataFrame:
    """Price-list items never bought through their own shop."""
    bought = (purchases(spark, base_dir, columns=["event_type", "type"]).select("event_type", "type").distinct()
              .filter(F.col("event_type").startswith("purchase_")))
    prices = read_item_prices(spark, base_dir)
    cond = ((F.concat(F.lit("purchase_"), prices["kind"]) == bought["event_type"])
            & (prices["item"] == bought["type"]))
    return prices.join(bought, cond, "left_anti").select("kind", "item", "cost")


def player_kind_spend_pivot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sword and shield purchase counts and spend per host, side by side."""
    rows = purchases(spark, base_dir, columns=["host", "event_type", "cost"]).filter(
        F.col("event_type").isin("purchase_sword", "purchase_shield"))
    sword = F.col("event_type") == "purchase_sword"
    shield = F.col("event_type") == "purchase_shield"
    return rows.groupBy("host").agg(
        F.count(F.when(sword, 1)).alias("sword_count"),
        F.sum(F.when(sword, F.col("cost"))).alias("sword_spend"),
        F.count(F.when(shield, 1)).alias("shield_count"),
        F.sum(F.when(shield, F.col("cost"))).alias("shield_spend"))


def spend_rollup_kind_item(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue per (event_type, type), subtotals per event_type and a grand total."""
    rows = purchases(spark, base_dir, columns=["event_type", "type", "cost"])
    rolled = rows.rollup("event_type", "type").agg(
        F.grouping_id().alias("_gid"), F.count("*").alias("num_purchases"), _money().alias("money_spent"))
    level = F.when(F.col("_gid") == 0, 0).when(F.col("_gid") == 1, 1).otherwise(2).cast("int")
    return rolled.select(level.alias("level"), "event_type", "type", "num_purchases", "money_spent")


def cumulative_spend_per_player(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each host's running spend and purchase number after every purchase, in log order."""
    rows = purchases(spark, base_dir, columns=["host", "cost", "record_time", "log_partition", "log_offset"])
    rows = add_buckets(rows, F.unix_micros("record_time"))
    out = running_sums(rows, ["host"], LOG_ORDER, {
        "purchase_number": F.lit(1).cast("long"),
        "running_spend": F.coalesce(F.col("cost"), F.lit(0)).cast("long"),
    })
    return out.select("host", "log_partition", "log_offset", "purchase_number", "running_spend")


def first_purchase_per_player(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each host's first purchase in log order."""
    columns = ["host", "type", "cost", "record_time", "log_partition", "log_offset"]
    rows = purchases(spark, base_dir, columns=columns, dedupe=False).filter(F.col("host").isNotNull())
    first = rows.groupBy("host").agg(F.min_by(
        F.struct(F.col("record_time").alias("first_time"), "type", "cost", "log_partition", "log_offset"),
        F.struct(*LOG_ORDER)).alias("f"))
    return first.select("host", "f.*")


def purchase_gap_per_player(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, mean and longest gap in seconds between a host's consecutive purchases.

    Gaps are differences of consecutive timestamps in log order.  Their mean
    telescopes to (last - first) / (n - 1); the longest gap is the larger of
    the longest gap inside each time bucket and the gaps across bucket
    boundaries, so a hot host is scanned in parallel.
    """
    rows = (purchases(spark, base_dir, columns=["host", "record_time", "log_partition", "log_offset"]).filter(F.col("host").isNotNull())
            .select("host", F.unix_micros("record_time").alias("t"), "log_partition", "log_offset"))
    rows = add_buckets(rows, F.col("t"), stats_df=record_times(spark, base_dir).select(F.unix_micros("record_time").alias("t")))
    w = Window.partitionBy("host", "_bucket").orderBy("t", "log_partition", "log_offset")
    local = rows.withColumn("_gap", F.col("t") - F.lag("t").over(w))
    per_bucket = local.groupBy("host", "_bucket").agg(
        F.count("*").alias("n"), F.min("t").alias("lo"), F.max("t").alias("hi"),
        F.max("_gap").alias("inner_gap"))
    across = per_bucket.withColumn(
        "edge_gap", F.col("lo") - F.lag("hi").over(Window.partitionBy("host").orderBy("_bucket")))
    per_host = across.groupBy("host").agg(
        F.sum("n").alias("n"), F.min("lo").alias("lo"), F.max("hi").alias("hi"),
        F.greatest(F.max("inner_gap"), F.max("edge_gap")).alias("max_gap"))
    return (per_host.filter(F.col("n") >= 2).select(
        "host", (F.col("n") - 1).alias("num_gaps"),
        ((F.col("hi") - F.col("lo")) / (F.col("n") - 1) / 1e6).alias("mean_gap_seconds"),
        (F.col("max_gap") / 1e6).alias("max_gap_seconds")))


def nearest_rank_percentiles(values: DataFrame, col: str, percents: list[int]) -> DataFrame:
    """Exact nearest-rank percentiles of ``col``: one row with n and p<P> columns.

    Counts per distinct value are cumulated in value order with the bucketed
    scan, so no task holds more than a bucket of distinct values.
    """
    counts = values.groupBy(col).agg(F.count("*").alias("_n"))
    counts = add_buckets(counts, F.col(col))
    cum = running_sums(counts.withColumn("_g", F.lit(0)), ["_g"], [col], {"_cum": F.col("_n")})
    n = counts.agg(F.sum("_n")).first()[0] or 0
    aggs = [F.min(F.when(F.col("_cum") * 100 >= F.lit(n * p), F.col(col))).alias(f"p{p}")
            for p in percents]
    return cum.agg(F.lit(n).cast("long").alias("num_players"), *aggs)


def player_spend_percentiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact nearest-rank 50th, 90th and 99th percentile of spend per paying host."""
    spend = spend_per_host(purchases(spark, base_dir, columns=["host", "cost"])).filter(
        F.col("host").isNotNull() & F.col("money_spent").isNotNull())
    return nearest_rank_percentiles(spend, "money_spent", [50, 90, 99])


def item_pair_buyers(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each pair of items, the number of hosts that bought both.

    Hosts are first reduced to their set of distinct items, and hosts with
    the same set are counted together, so pairs are formed once per distinct
    item set (at most one per set and pair of catalogue names) rather than
    once per host.
    """
    rows = (purchases(spark, base_dir, columns=["host", "type"]).filter(F.col("host").isNotNull() & F.col("type").isNotNull())
            .select("host", "type").distinct())
    per_item = rows.groupBy("type").agg(F.count("*").alias("n_item"))
    sets = (rows.groupBy("host").agg(F.array_sort(F.collect_set("type")).alias("items"))
            .groupBy("items").agg(F.count("*").alias("hosts")))
    pairs = (sets.select("hosts", F.posexplode("items").alias("i", "item_a"), "items")
             .select("hosts", "item_a", F.explode(F.slice("items", F.col("i") + 2, F.size("items"))).alias("item_b")))
    counted = pairs.groupBy("item_a", "item_b").agg(F.sum("hosts").alias("num_buyers"))
    a = per_item.select(F.col("type").alias("item_a"), F.col("n_item").alias("num_buyers_a"))
    b = per_item.select(F.col("type").alias("item_b"), F.col("n_item").alias("num_buyers_b"))
    return counted.join(a, "item_a").join(b, "item_b").select(
        "item_a", "item_b", "num_buyers", "num_buyers_a", "num_buyers_b")


# ---- DuckDB reference SQL (over views event_log, item_prices) ------------------

DISTINCT_BUYERS_SQL = LOG_EVENTS_SQL + "SELECT DISTINCT host FROM purchases"
PURCHASES_BY_PLAYER_SQL = LOG_EVENTS_SQL + """
SELECT host, count(*) AS num_purchases FROM purchases GROUP BY host
ORDER BY num_purchases DESC, host ASC NULLS LAST"""
SPEND_BY_PLAYER_SQL = LOG_EVENTS_SQL + """
SELECT host, CAST(sum(cost) AS BIGINT) AS money_spent FROM purchases GROUP BY host
ORDER BY money_spent DESC NULLS LAST, host ASC NULLS LAST"""
PURCHASES_BY_ITEM_SQL = LOG_EVENTS_SQL + """
SELECT type, count(*) AS num_purchases FROM purchases GROUP BY type
ORDER BY num_purchases DESC, type ASC NULLS LAST"""
GUILD_EVENT_COUNT_SQL = LOG_EVENTS_SQL + "SELECT count(*) AS num_events FROM guilds"
VALID_GUILD_EVENT_COUNT_SQL = LOG_EVENTS_SQL + \
    "SELECT count(*) AS num_events FROM guilds WHERE guild_member_cnt IS NOT NULL"
CURRENT_GUILD_SIZES_SQL = LOG_EVENTS_SQL + """
SELECT guild_name, arg_max(guild_member_cnt, (record_time, log_partition, log_offset)) AS guild_member_cnt
FROM guilds WHERE guild_member_cnt IS NOT NULL GROUP BY guild_name
ORDER BY guild_member_cnt DESC, guild_name ASC NULLS LAST"""
GUILDS_JOINED_BY_PLAYER_SQL = LOG_EVENTS_SQL + """
SELECT host, 'join_guild' AS event_type, count(DISTINCT guild_name) AS num_times FROM guilds
WHERE guild_member_cnt IS NOT NULL AND event_type = 'join_guild' GROUP BY host
ORDER BY num_times DESC, host ASC NULLS LAST"""
GUILDS_LEFT_BY_PLAYER_SQL = LOG_EVENTS_SQL + """
SELECT host, 'leave_guild' AS event_type, count(DISTINCT guild_name) AS num_times FROM guilds
WHERE guild_member_cnt IS NOT NULL AND event_type = 'leave_guild' GROUP BY host
ORDER BY num_times DESC, host ASC NULLS LAST"""
SPEND_BY_ITEM_SQL = LOG_EVENTS_SQL + """
SELECT type, count(*) AS num_purchases, CAST(sum(cost) AS BIGINT) AS money_spent,
       count(DISTINCT host) AS num_buyers
FROM purchases GROUP BY type ORDER BY money_spent DESC NULLS LAST, type ASC NULLS LAST"""
DAILY_SPEND_BY_KIND_SQL = LOG_EVENTS_SQL + """
SELECT CAST(timezone('UTC', record_time) AS DATE) AS day, event_type, count(*) AS num_purchases,
       CAST(sum(cost) AS BIGINT) AS money_spent
FROM purchases GROUP BY ALL"""
TOP_SPENDERS_SQL = LOG_EVENTS_SQL + """
, spend AS (SELECT host, CAST(sum(cost) AS BIGINT) AS money_spent FROM purchases
            WHERE host IS NOT NULL GROUP BY host HAVING sum(cost) IS NOT NULL)
SELECT * FROM (SELECT host, money_spent, CAST(rank() OVER (ORDER BY money_spent DESC) AS INTEGER) AS rank
               FROM spend) WHERE rank <= 10 ORDER BY rank, host"""
UNPRICED_PURCHASES_SQL = LOG_EVENTS_SQL + """
SELECT event_type, type, count(*) AS num_purchases, count(DISTINCT host) AS num_buyers
FROM purchases WHERE cost IS NULL GROUP BY event_type, type
ORDER BY num_purchases DESC, event_type ASC NULLS LAST, type ASC NULLS LAST"""
CATALOG_ITEMS_NEVER_BOUGHT_SQL = LOG_EVENTS_SQL + """
SELECT kind, item, cost FROM item_prices p
WHERE NOT EXISTS (SELECT 1 FROM purchases q WHERE q.event_type = 'purchase_' || p.kind AND q.type = p.item)"""
PLAYER_KIND_SPEND_PIVOT_SQL = LOG_EVENTS_SQL + """
SELECT host,
  count(*) FILTER (WHERE event_type = 'purchase_sword') AS sword_count,
  CAST(sum(cost) FILTER (WHERE event_type = 'purchase_sword') AS BIGINT) AS sword_spend,
  count(*) FILTER (WHERE event_type = 'purchase_shield') AS shield_count,
  CAST(sum(cost) FILTER (WHERE event_type = 'purchase_shield') AS BIGINT) AS shield_spend
FROM purchases WHERE event_type IN ('purchase_sword', 'purchase_shield') GROUP BY host"""
SPEND_ROLLUP_KIND_ITEM_SQL = LOG_EVENTS_SQL + """
SELECT CAST(CASE grouping(event_type, type) WHEN 0 THEN 0 WHEN 1 THEN 1 ELSE 2 END AS INTEGER) AS level,
       event_type, type, count(*) AS num_purchases, CAST(sum(cost) AS BIGINT) AS money_spent
FROM purchases GROUP BY ROLLUP (event_type, type)"""
CUMULATIVE_SPEND_PER_PLAYER_SQL = LOG_EVENTS_SQL + """
SELECT host, log_partition, log_offset,
  row_number() OVER w AS purchase_number,
  CAST(coalesce(sum(cost) OVER w, 0) AS BIGINT) AS running_spend
FROM purchases
WINDOW w AS (PARTITION BY host ORDER BY record_time, log_partition, log_offset
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""
FIRST_PURCHASE_PER_PLAYER_SQL = LOG_EVENTS_SQL + """
SELECT host, record_time AS first_time, type, cost, log_partition, log_offset FROM (
  SELECT *, row_number() OVER (PARTITION BY host ORDER BY record_time, log_partition, log_offset) AS rn
  FROM purchases WHERE host IS NOT NULL) WHERE rn = 1"""
PURCHASE_GAP_PER_PLAYER_SQL = LOG_EVENTS_SQL + """
, g AS (SELECT host, epoch_us(record_time) - lag(epoch_us(record_time)) OVER (
          PARTITION BY host ORDER BY record_time, log_partition, log_offset) AS gap
        FROM purchases WHERE host IS NOT NULL)
SELECT host, count(gap) AS num_gaps, avg(gap) / 1e6 AS mean_gap_seconds, max(gap) / 1e6 AS max_gap_seconds
FROM g GROUP BY host HAVING count(gap) >= 1"""
PLAYER_SPEND_PERCENTILES_SQL = LOG_EVENTS_SQL + """
, spend AS (SELECT host, CAST(sum(cost) AS BIGINT) AS v FROM purchases WHERE host IS NOT NULL
            GROUP BY host HAVING sum(cost) IS NOT NULL),
ranked AS (SELECT v, row_number() OVER (ORDER BY v) AS r, count(*) OVER () AS n FROM spend)
SELECT (SELECT count(*) FROM spend) AS num_players,
  (SELECT v FROM ranked WHERE r = CAST(ceil(n * 50 / 100.0) AS BIGINT)) AS p50,
  (SELECT v FROM ranked WHERE r = CAST(ceil(n * 90 / 100.0) AS BIGINT)) AS p90,
  (SELECT v FROM ranked WHERE r = CAST(ceil(n * 99 / 100.0) AS BIGINT)) AS p99"""
ITEM_PAIR_BUYERS_SQL = LOG_EVENTS_SQL + """
, hi AS (SELECT DISTINCT host, type FROM purchases WHERE host IS NOT NULL AND type IS NOT NULL),
ni AS (SELECT type, count(*) AS n FROM hi GROUP BY type)
SELECT a.type AS item_a, b.type AS item_b, count(*) AS num_buyers,
  any_value(na.n) AS num_buyers_a, any_value(nb.n) AS num_buyers_b
FROM hi a JOIN hi b ON a.host = b.host AND a.type < b.type
JOIN ni na ON na.type = a.type JOIN ni nb ON nb.type = b.type
GROUP BY a.type, b.type"""
