"""Connected components of an undirected graph by alternating star contractions.

The number of rounds grows with the logarithm of the graph's diameter, not
with the diameter, so a long chain of links ends as quickly as a star.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tavern.session import job_dir


def _large_star(links: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node around it."""
    both = links.union(links.selectExpr("b as a", "a as b"))
    low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    return both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node's smaller neighbours, and itself, to the smallest of them."""
    low = links.groupBy("a").agg(F.min("b").alias("low"))
    moved = links.join(low, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.union(low.selectExpr("a", "low as b")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (columns a, b of one orderable type).

    ``component`` is the smallest node of the component.  Self-links and null
    ends are ignored.  Each round is written to the job's shared folder, which
    cuts the lineage and survives lost executors; it runs until nothing changes.
    """
    spark = links.sparkSession
    folder = job_dir(spark, "components")
    current = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    schema, step, seen = current.schema, 0, None
    while True:
        path = f"{folder}/{step}"
        current.write.parquet(path)
        current = spark.read.schema(schema).parquet(path)
        state = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen or state[0] == 0:
            break
        seen, step = state, step + 1
        current = _small_star(_large_star(current))
    own = current.select(F.col("b").alias("node")).distinct().withColumn("component", F.col("node"))
    return current.selectExpr("a as node", "b as component").union(own)
