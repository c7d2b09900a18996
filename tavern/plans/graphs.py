"""Communities and centrality in the graph of hosts and the guilds they joined."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tavern.operators.graph import bipartite_components, bipartite_start, ensure_checkpoint_dir, pagerank
from tavern.plans.landing import guild_events
from tavern.plans.requests import JOIN
from tavern.session import stored
from tavern.sources.log import read_log


def join_edges(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct (host, guild) pairs of join events with both names present."""
    log = read_log(spark, base_dir)
    # Only a record with this text, plain or with escapes, can be a join: the others need no parsing.
    text = F.col("value").cast("string")
    log = log.filter(text.contains(JOIN) | text.contains("\\"))
    # Copies of a record give the same edge, so they are removed with the repeated joins.
    rows = guild_events(log, columns=["event_type", "host", "guild_name"], dedupe=False).filter(
        (F.col("event_type") == JOIN) & F.col("host").isNotNull() & F.col("guild_name").isNotNull())
    return rows.select("host", F.col("guild_name").alias("guild")).distinct()


def guild_player_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each host's community: the smallest host of its connected component, with its size."""
    ensure_checkpoint_dir(spark)
    edges = join_edges(spark, base_dir).checkpoint()
    comp = bipartite_components(edges)
    guild_comp = edges.join(comp, "host").select("guild", "component").distinct()
    sizes = comp.groupBy("component").agg(F.count("*").alias("component_hosts")).join(
        guild_comp.groupBy("component").agg(F.count("*").alias("component_guilds")), "component")
    return comp.join(sizes, "component").select("host", "component", "component_hosts", "component_guilds")


def guild_player_rank(spark: SparkSession, base_dir: str) -> DataFrame:
    """PageRank of every host and guild in the join graph."""
    ensure_checkpoint_dir(spark)
    edges = stored(join_edges(spark, base_dir), "join-edges")
    with_comp = stored(edges.join(bipartite_components(edges), "host"), "join-edges")
    hosts = with_comp.groupBy("host", "component").agg(F.count("*").alias("deg")).withColumnRenamed("host", "node")
    guilds = with_comp.groupBy("guild").agg(F.first("component").alias("component"),
                                            F.count("*").alias("deg")).withColumnRenamed("guild", "node")
    ranks = pagerank(edges, stored(bipartite_start(hosts, guilds), "join-edges"))
    return ranks.select(F.when(F.col("side") == "h", "host").otherwise("guild").alias("node_kind"), "node", "rank")
