"""Behaviour models over the events: bots, revenue forecast, segments, churn risk, recommendations.

Features are built with grouped aggregations on the cluster; models are
Spark ML estimators (k-means, logistic regression, ALS) trained on those
distributed feature tables.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tavern.functions.events import is_purchase
from tavern.operators.scan import add_buckets, running_sums
from tavern.plans.activity import SESSION_COLUMNS, all_events, sessions
from tavern.plans.landing import purchases
from tavern.plans.requests import routed
from tavern.session import stored
from tavern.sources.log import record_times
from tavern.sources.requests import read_requests
from tavern.sources.tables import read_item_prices

# User-Agent fragments of load tools, scripts and HTTP libraries (case-insensitive).
TOOL_AGENTS = r"(?i)(curl|wget|python|requests|go-http|java/|okhttp|apachebench|locust|jmeter|k6/|bot|spider|crawler)"

# Thresholds of the automation score.
BURST_PER_MINUTE = 30
REGULAR_GAP_CV = 0.1
SCORE_FLAG = 2
VOLUME_FACTOR = 10
DOMINANT_SHARE = 0.05


def bot_host_detection(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score every host on signs of automated traffic and flag the likely bots.

    Signals, each worth one point: a tool-like User-Agent on most of its
    requests; more than 10 times the median host's request volume; more than
    a twentieth of everybody's requests together; a peak
    of more than 30 requests in one minute; unusually
    regular spacing between requests (coefficient of variation of the gaps
    below 0.1); most requests outside the game's routes; and, from the
    message log, a share of purchases far above the hosts' median.
    A host with 2 or more points is flagged.
    """
    req = stored(routed(read_requests(spark, base_dir)).select(
        F.try_element_at("headers", F.lit("Host")).alias("host"), "ts", "routed",
        F.try_element_at("headers", F.lit("User-Agent")).alias("ua")).filter(F.col("host").isNotNull()), "bot-requests")
    per_minute = req.groupBy("host", F.date_trunc("minute", "ts").alias("m")).agg(F.count("*").alias("n"))
    peak = per_minute.groupBy("host").agg(F.max("n").alias("peak_per_minute"))
    t = F.unix_micros("ts") / 1e6
    spread = req.groupBy("host").agg(
        F.count("*").alias("requests"),
        F.avg(F.col("ua").rlike(TOOL_AGENTS).cast("int")).alias("tool_agent_share"),
        F.avg((~F.col("routed")).cast("int")).alias("unrouted_share"),
        ((F.max(t) - F.min(t)) / F.greatest(F.count("*") - 1, F.lit(1))).alias("mean_gap"),
    )
    gaps = _gap_cv(req)
    events = all_events(spark, base_dir, ["host", "event_type"]).filter(F.col("host").isNotNull())
    mix = events.groupBy("host").agg(
        F.count("*").alias("events"),
        F.avg(is_purchase(F.col("event_type")).cast("int")).alias("purchase_share"))
    spread, mix = stored(spread, "bot-spread"), stored(mix, "bot-mix")
    median_share = mix.agg(F.percentile_approx("purchase_share", 0.5)).first()[0] or 0.0
    volume = spread.agg(F.percentile_approx("requests", 0.5), F.sum("requests")).first()
    median_requests, all_requests = volume[0] or 0, volume[1] or 0
    feats = (spread.join(peak, "host").join(gaps, "host", "left").join(mix, "host", "full")
             .fillna({"requests": 0, "events": 0, "tool_agent_share": 0.0, "unrouted_share": 0.0,
                      "peak_per_minute": 0, "purchase_share": 0.0}))
    score = (F.when(F.col("tool_agent_share") > 0.5, 1).otherwise(0)
             + F.when(F.col("requests") > VOLUME_FACTOR * F.lit(median_requests), 1).otherwise(0)
             + F.when(F.col("requests") > DOMINANT_SHARE * F.lit(all_requests), 1).otherwise(0)
             + F.when(F.col("peak_per_minute") > BURST_PER_MINUTE, 1).otherwise(0)
             + F.when(F.col("gap_cv") < REGULAR_GAP_CV, 1).otherwise(0)
             + F.when(F.col("unrouted_share") > 0.5, 1).otherwise(0)
             + F.when(F.col("purchase_share") > 3 * F.lit(median_share) + 0.05, 1).otherwise(0))
    return feats.select("host", "requests", "events", "peak_per_minute", "tool_agent_share", "unrouted_share",
                        "gap_cv", "purchase_share", score.alias("bot_score"),
                        (score >= SCORE_FLAG).alias("is_bot"))


def _gap_cv(req: DataFrame) -> DataFrame:
    """Coefficient of variation of each host's gaps between requests (hosts with 3+ requests).

    Gaps come from a time-sorted scan per (host, time bucket) plus the gaps
    across bucket edges, so a host sending a third of all requests stays
    parallel.
    """
    rows = req.select("host", F.unix_micros("ts").alias("t"))
    rows = add_buckets(rows, F.col("t"))
    w = Window.partitionBy("host", "_bucket").orderBy("t")
    local = rows.withColumn("gap", F.col("t") - F.lag("t").over(w))
    inner = local.filter(F.col("gap").isNotNull()).select("host", "gap")
    edges = local.groupBy("host", "_bucket").agg(F.min("t").alias("lo"), F.max("t").alias("hi"))
    edges = edges.select("host", (F.col("lo") - F.lag("hi").over(
        Window.partitionBy("host").orderBy("_bucket"))).alias("gap")).filter(F.col("gap").isNotNull())
    all_gaps = inner.unionByName(edges)
    stats = all_gaps.groupBy("host").agg(F.count("*").alias("n"), F.avg("gap").alias("mu"),
                                         F.stddev_pop("gap").alias("sd"))
    return stats.filter(F.col("n") >= 2).select(
        "host", F.when(F.col("mu") > 0, F.col("sd") / F.col("mu")).otherwise(F.lit(0.0)).alias("gap_cv"))


def spend_forecast(spark: SparkSession, base_dir: str, horizon_days: int = 7) -> DataFrame:
    """Forecast daily revenue per item kind for the week after the last purchase day.

    Per kind (the shop named in the purchase event type), daily revenue is
    fitted with a least-squares line over the day number plus a
    day-of-week offset (the mean residual of that weekday); the fit uses
    only aggregates, so it runs in one pass over the daily totals.
    """
    rows = purchases(spark, base_dir, columns=["record_time", "event_type", "cost"]).filter(
        F.col("event_type").startswith("purchase_"))
    daily = rows.groupBy(F.regexp_extract("event_type", r"^purchase_(.*)$", 1).alias("kind"),
                         F.to_date("record_time").alias("day")).agg(
        F.coalesce(F.sum("cost"), F.lit(0)).cast("double").alias("revenue"))
    x = F.datediff("day", F.lit("1970-01-01")).cast("double")
    daily = daily.withColumn("x", x)
    fit = daily.groupBy("kind").agg(
        F.covar_pop("x", "revenue").alias("cov"), F.var_pop("x").alias("var"),
        F.avg("x").alias("mx"), F.avg("revenue").alias("my"), F.max("day").alias("last_day"),
        F.count("*").alias("days"))
    fit = fit.withColumn("slope", F.when(F.col("var") > 0, F.col("cov") / F.col("var")).otherwise(0.0))
    fit = fit.withColumn("intercept", F.col("my") - F.col("slope") * F.col("mx"))
    resid = daily.join(fit.select("kind", "slope", "intercept"), "kind").groupBy(
        "kind", F.dayofweek("day").alias("dow")).agg(
        F.avg(F.col("revenue") - (F.col("intercept") + F.col("slope") * F.col("x"))).alias("dow_offset"))
    ahead = fit.select("kind", "slope", "intercept", "last_day", "days",
                       F.explode(F.sequence(F.lit(1), F.lit(horizon_days))).alias("h"))
    ahead = ahead.withColumn("day", F.date_add("last_day", F.col("h")))
    out = ahead.join(resid, (ahead["kind"] == resid["kind"]) & (F.dayofweek(ahead["day"]) == resid["dow"]), "left")
    pred = (F.col("intercept") + F.col("slope") * F.datediff(ahead["day"], F.lit("1970-01-01"))
            + F.coalesce(F.col("dow_offset"), F.lit(0.0)))
    return out.select(ahead["kind"], ahead["day"], F.greatest(pred, F.lit(0.0)).alias("forecast_revenue"),
                      F.col("days").alias("history_days"))


def player_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-host behaviour features: spend, purchase mix, guild activity, session habits."""
    events = all_events(spark, base_dir, SESSION_COLUMNS).filter(F.col("host").isNotNull())
    et = F.col("event_type")
    basic = events.groupBy("host").agg(
        F.count("*").alias("events"),
        F.count(F.when(is_purchase(et), 1)).alias("purchases"),
        F.coalesce(F.sum(F.when(is_purchase(et), F.col("cost"))), F.lit(0)).alias("spend"),
        F.count(F.when(et == "purchase_sword", 1)).alias("swords"),
        F.count(F.when(et == "join_guild", 1)).alias("joins"),
        F.count(F.when(et == "leave_guild", 1)).alias("leaves"))
    sess = sessions(events.select("host", "record_time", "log_partition", "log_offset", "event_type", "cost"),
                    times=record_times(spark, base_dir))
    habits = sess.groupBy("host").agg(
        F.count("*").alias("sessions"),
        F.avg((F.unix_micros("session_end") - F.unix_micros("session_start")) / 6e7).alias("session_minutes"))
    feats = basic.join(habits, "host", "left").fillna({"sessions": 0, "session_minutes": 0.0})
    return feats.withColumn("sword_share", F.when(F.col("purchases") > 0, F.col("swords") / F.col("purchases"))
                            .otherwise(0.0))


FEATURES = ["events", "purchases", "spend", "sword_share", "joins", "leaves", "sessions", "session_minutes"]


def player_segments(spark: SparkSession, base_dir: str, k: int = 4, seed: int = 7) -> DataFrame:
    """Cluster hosts into ``k`` behaviour segments (k-means on standardised log features)."""
    feats = player_features(spark, base_dir)
    logged = stored(feats.select("host", *[F.log1p(F.col(c).cast("double")).alias(f"l_{c}") for c in FEATURES], *FEATURES), "segments")
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=[f"l_{c}" for c in FEATURES], outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        KMeans(k=k, seed=seed, featuresCol="features", predictionCol="segment"),
    ])
    model = pipe.fit(logged)
    return model.transform(logged).select("host", "segment", *FEATURES)


def guild_leave_risk(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each host's probability of leaving a guild on the day after its latest active day.

    Training rows are (host, day) activity snapshots labelled by whether the
    host left a guild the next day; a logistic regression on the day's and
    the running activity scores every host's latest snapshot.
    """
    events = all_events(spark, base_dir, ["host", "record_time", "event_type", "cost"]).filter(
        F.col("host").isNotNull())
    et = F.col("event_type")
    daily = events.groupBy("host", F.to_date("record_time").alias("day")).agg(
        F.count("*").alias("events"), F.count(F.when(et == "join_guild", 1)).alias("joins"),
        F.count(F.when(et == "leave_guild", 1)).alias("leaves"),
        F.count(F.when(is_purchase(et), 1)).alias("purchases"),
        F.coalesce(F.sum(F.when(is_purchase(et), F.col("cost"))), F.lit(0)).alias("spend"))
    daily = stored(daily.withColumn("dn", F.datediff("day", F.lit("1970-01-01")).cast("long")), "leave-risk-days")
    daily = add_buckets(daily, F.col("dn"), rows_per_bucket=500_000)
    daily = running_sums(daily, ["host"], ["day"], {"joins_to_date": F.col("joins"),
                                                    "leaves_to_date": F.col("leaves")})
    nxt = daily.select("host", (F.col("dn") - 1).alias("dn"), (F.col("leaves") > 0).cast("double").alias("label"))
    snap = stored(daily.join(nxt, ["host", "dn"], "left").fillna({"label": 0.0}), "leave-risk-snapshots")
    last_day = snap.agg(F.max("dn")).first()[0]
    cols = ["events", "joins", "leaves", "purchases", "spend", "joins_to_date", "leaves_to_date"]
    assembled = VectorAssembler(inputCols=cols, outputCol="raw").transform(
        snap.select("host", "dn", "label", *[F.log1p(F.col(c).cast("double")).alias(c) for c in cols]))
    train = assembled.filter(F.col("dn") < F.lit(last_day))
    model = LogisticRegression(featuresCol="raw", labelCol="label", maxIter=50, regParam=0.01).fit(train)
    latest = assembled.withColumn("_rn", F.row_number().over(
        Window.partitionBy("host").orderBy(F.desc("dn")))).filter("_rn = 1")
    scored = model.transform(latest)
    return scored.select("host", F.date_add(F.lit("1970-01-01"), F.col("dn").cast("int")).alias("as_of"),
                         vector_to_array("probability")[1].alias("leave_risk"))


def item_recommendations(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """Top ``k`` catalogue items each host has not bought yet, from implicit-feedback ALS.

    Hosts and items get dense integer ids by a distributed numbering
    (bucketed running count over their hash order), not a driver-side index.
    """
    bought = purchases(spark, base_dir, columns=["host", "type"]).filter(
        F.col("host").isNotNull() & F.col("type").isNotNull())
    catalogue = read_item_prices(spark, base_dir).select(F.col("item").alias("type")).distinct()
    counts = stored(bought.join(catalogue, "type", "left_semi").groupBy("host", "type").agg(
        F.count("*").cast("float").alias("n")), "item-counts")
    hosts = stored(_dense_ids(counts.select("host").distinct(), "host", "uid"), "host-ids")
    items = stored(_dense_ids(catalogue, "type", "iid"), "item-ids")
    data = stored(counts.join(hosts, "host").join(items, "type"), "item-ratings")
    als = ALS(userCol="uid", itemCol="iid", ratingCol="n", implicitPrefs=True, rank=8, maxIter=8,
              regParam=0.1, seed=11, coldStartStrategy="drop")
    model = als.fit(data)
    # Every catalogue item is scored for every host, so removing items a host
    # already bought never leaves it short of candidates.
    n_items = items.count()
    recs = model.recommendForAllUsers(n_items)
    flat = recs.select("uid", F.posexplode("recommendations").alias("pos", "r")).select(
        "uid", "pos", F.col("r.iid").alias("iid"), F.col("r.rating").alias("score"))
    fresh = flat.join(data.select("uid", "iid"), ["uid", "iid"], "left_anti")
    top = fresh.withColumn("rank", F.row_number().over(Window.partitionBy("uid").orderBy("pos"))).filter(
        F.col("rank") <= k)
    return top.join(hosts, "uid").join(items, "iid").select("host", F.col("type").alias("item"), "rank", "score")


def _dense_ids(df: DataFrame, col: str, out: str) -> DataFrame:
    """Number the distinct values of ``col`` 0..n-1 in (hash, value) order, as int."""
    rows = df.select(col, F.pmod(F.xxhash64(col), F.lit(1 << 40)).alias("_h"))
    rows = add_buckets(rows, F.col("_h"), rows_per_bucket=1_000_000).withColumn("_all", F.lit(0))
    numbered = running_sums(rows, ["_all"], ["_h", col], {"_n": F.lit(1).cast("long")})
    return numbered.select(col, (F.col("_n") - 1).cast("int").alias(out))
