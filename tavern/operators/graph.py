"""Graph algorithms on the host-guild join graph, as iterated DataFrame joins.

Nodes are hosts and guilds (a bipartite graph) and hosts are by far the more
numerous.  The iterations therefore run over guilds: each reads the edge list,
which lies ready by host, and shuffles one partial sum per guild and task, so a
guild joined by a third of all hosts costs no more than any other.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tavern.operators.components import connected_components
from tavern.operators.joins import BROADCAST_ROW_LIMIT
from tavern.session import job_dir, shared_dir, stored

EDGES_PER_TASK = 500_000


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point RDD checkpoints at the shared folder when the session has none."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(f"{shared_dir(spark)}/rdd-checkpoints")


def bipartite_components(edges: DataFrame) -> DataFrame:
    """Connected components of a bipartite graph given as distinct (host, guild) edges.

    Returns (host, component) where component is the smallest host of the component.
    Two guilds are linked when a host joined both, so the search runs over the few
    distinct links between each host's guilds and the smallest of them.
    """
    low = edges.groupBy("host").agg(F.min("guild").alias("low"))
    links = edges.join(low, "host").select(F.col("guild").alias("a"), F.col("low").alias("b")).distinct()
    found = connected_components(links).select(F.col("node").alias("low"), F.col("component").alias("_found"))
    # A guild that shares no host with another has no link: it is its own component.
    hosts = low.join(found, "low", "left").select("host", F.coalesce("_found", "low").alias("_found"))
    smallest = hosts.groupBy("_found").agg(F.min("host").alias("component"))
    return hosts.join(smallest, "_found").select("host", "component")


def pagerank(edges: DataFrame, start: DataFrame, damping: float = 0.85, tolerance: float = 1e-7) -> DataFrame:
    """PageRank of a bipartite graph given as distinct (host, guild) edges.

    Solves r(v) = (1 - d) / N + d * sum over neighbours u of r(u) / deg(u),
    beginning with the ranks of ``start`` (see ``bipartite_start``), until two
    steps, from guilds to hosts and back, change no guild's rank by more than
    ``tolerance`` times itself.  Returns (side, node, rank).

    Two steps are a linear map whose eigenvalues lie between 0 and d^2 in any
    graph, so each round mixes their result with the two rounds before it by
    Chebyshev's weights.  The error then shrinks at least to a third in a
    round, where plain repetition may leave 0.72 of it.
    """
    spark = edges.sparkSession
    n, guild_count = start.agg(F.count("*"), F.count(F.when(F.col("side") == "g", 1))).first()
    if not n:
        return start.select("side", "node", "rank")
    base = (1 - damping) / n
    by_host = Window.partitionBy("host")
    # Kept by host, so that no round moves an edge.
    parts = max(spark.sparkContext.defaultParallelism, edges.count() // EDGES_PER_TASK)
    links = edges.repartition(parts, "host").withColumn("host_deg", F.count("*").over(by_host)).cache()

    def with_shares(ranks: DataFrame) -> DataFrame:
        shares = ranks.select("guild", (F.col("rank") / F.col("deg")).alias("share"))
        return links.join(F.broadcast(shares) if guild_count <= BROADCAST_ROW_LIMIT else shares, "guild")

    folder = job_dir(spark, "pagerank")
    ranks = start.filter(F.col("side") == "g").select(F.col("node").alias("guild"), "deg", "rank", F.col("rank").alias("before"))
    ranks.write.parquet(f"{folder}/0")
    schema = ranks.schema
    ranks = spark.read.schema(schema).parquet(f"{folder}/0")
    middle = 1 / (1 - damping ** 2 / 2)
    spread = damping ** 2 / 2 * middle
    weight = 1.0
    for i in count(1):
        host_rank = base + damping * F.sum("share").over(by_host)
        received = (with_shares(ranks).select("guild", (host_rank / F.col("host_deg")).alias("part"))
                    .groupBy("guild").agg(F.sum("part").alias("received")))
        stepped = base + damping * F.col("received")
        mixed = weight * (middle * stepped + (1 - middle) * F.col("rank")) + (1 - weight) * F.col("before")
        (ranks.join(received, "guild")
         .select("guild", "deg", mixed.alias("rank"), F.col("rank").alias("before"), (F.abs(stepped - F.col("rank")) / F.col("rank")).alias("change"))
         .write.parquet(f"{folder}/{i}"))
        change = spark.read.parquet(f"{folder}/{i}").agg(F.max("change")).first()[0]
        ranks = spark.read.schema(schema).parquet(f"{folder}/{i}")
        if change <= tolerance:
            break
        weight = 1 / (1 - spread ** 2 / 2) if i == 1 else 1 / (1 - spread ** 2 * weight / 4)
    hosts = with_shares(ranks).groupBy("host").agg((base + damping * F.sum("share")).alias("rank"))
    result = stored(hosts.select(F.lit("h").alias("side"), F.col("host").alias("node"), "rank")
                    .unionByName(ranks.select(F.lit("g").alias("side"), F.col("guild").alias("node"), "rank")), "pagerank")
    links.unpersist()
    return result


def bipartite_start(hosts: DataFrame, guilds: DataFrame, damping: float = 0.85) -> DataFrame:
    """Starting ranks that already carry the fixed point's mass on each side of each component.

    ``hosts`` and ``guilds`` are (node, component, deg).  On a bipartite
    graph the random walk has eigenvalue -1 (and +1) per component, whose
    error terms shrink only by ``damping`` per round.  Their weights are the
    side masses, known in closed form: with N nodes and a component of Nh
    hosts and Ng guilds, hosts hold (Nh + d Ng) / ((1 + d) N) and guilds
    (Ng + d Nh) / ((1 + d) N).  Starting there (degree-proportional within a
    side) removes those terms, so the iteration converges at the graph's
    next eigenvalue instead.  Returns (side, node, deg, rank), side h or g.
    """
    nodes = (hosts.withColumn("side", F.lit("h")).unionByName(guilds.withColumn("side", F.lit("g"))))
    n = nodes.count()
    per = nodes.groupBy("component").agg(
        F.count(F.when(F.col("side") == "h", 1)).alias("nh"), F.count(F.when(F.col("side") == "g", 1)).alias("ng"),
        F.sum(F.when(F.col("side") == "h", F.col("deg"))).alias("dh"),
        F.sum(F.when(F.col("side") == "g", F.col("deg"))).alias("dg"))
    d = float(damping)
    mass_h = (F.col("nh") + d * F.col("ng")) / ((1 + d) * n)
    mass_g = (F.col("ng") + d * F.col("nh")) / ((1 + d) * n)
    joined = nodes.join(per, "component")
    rank = F.when(F.col("side") == "h", F.col("deg") / F.col("dh") * mass_h).otherwise(
        F.col("deg") / F.col("dg") * mass_g)
    return joined.select("side", "node", "deg", rank.alias("rank"))
