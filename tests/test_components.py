"""Connected components against graphs whose answer is known."""

import glob

import numpy as np
from pyspark.sql import functions as F

from tavern.operators.components import connected_components
from tavern.operators.graph import bipartite_components, bipartite_start, pagerank
from tavern.session import shared_dir


def test_long_chain_and_star(spark):
    chain = [(i, i + 1) for i in range(300)]
    star = [(1000, i) for i in range(1001, 1040)]
    odd = [(5, 5), (2000, 2000), (None, 3), (7, 6)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(chain + star + odd, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(301)} | {i: 1000 for i in range(1000, 1040)}


def test_no_links(spark):
    assert connected_components(spark.createDataFrame([], "a string, b string")).count() == 0


def test_bipartite_components_with_and_without_shared_hosts(spark):
    edges = spark.createDataFrame([("h2", "a"), ("h2", "b"), ("h1", "b"), ("h4", "c"), ("h3", "c")], "host string, guild string")
    found = {r.host: r.component for r in bipartite_components(edges).collect()}
    assert found == {"h1": "h1", "h2": "h1", "h3": "h3", "h4": "h3"}


def test_ranks_of_a_long_chain_need_few_rounds(spark):
    # Hosts 0..59, each in the guilds of its own and the next number: ranks spread slowly along it.
    edges = [(f"h{i:02}", f"g{j:02}") for i in range(60) for j in (i, i + 1)]
    names = sorted({n for e in edges for n in e})
    at = {n: i for i, n in enumerate(names)}
    links = np.zeros((len(names), len(names)))
    for h, g in edges:
        links[at[h], at[g]] = links[at[g], at[h]] = 1
    exact = np.linalg.solve(np.eye(len(names)) - 0.85 * links / links.sum(axis=0), np.full(len(names), 0.15 / len(names)))
    df = spark.createDataFrame(edges, "host string, guild string")
    hosts, guilds = (df.groupBy(F.col(side).alias("node")).agg(F.lit("h00").alias("component"), F.count("*").alias("deg")) for side in ("host", "guild"))
    got = {r.node: r.rank for r in pagerank(df, bipartite_start(hosts, guilds)).collect()}
    assert max(abs(got[n] / exact[at[n]] - 1) for n in names) < 1e-6
    # Each round leaves a numbered folder.
    assert glob.glob(f"{shared_dir(spark)}/pagerank/*/1") and not glob.glob(f"{shared_dir(spark)}/pagerank/*/20")
