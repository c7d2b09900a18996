"""Estimates within their stated bounds; graph results against brute force; models run."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tavern.plans import graphs, models, reports
from tavern.plans.landing import purchases
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def base():
    return data_dir("sf0.01")


def test_exact_percentiles_nearest_rank(spark, base):
    spends = sorted(r.money_spent for r in reports.spend_by_player(spark, base).collect()
                    if r.host is not None and r.money_spent is not None)
    row = reports.player_spend_percentiles(spark, base).first()
    for p in (50, 90, 99):
        assert getattr(row, f"p{p}") == spends[math.ceil(p * len(spends) / 100) - 1]


def test_components_match_union_find(spark, base):
    edges = graphs.join_edges(spark, base).collect()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for e in edges:
        parent[find(("h", e.host))] = find(("g", e.guild))
    members = {}
    for e in edges:
        members.setdefault(find(("h", e.host)), set()).add(e.host)
    smallest = {root: min(hosts) for root, hosts in members.items()}
    got = {r.host: r.component for r in graphs.guild_player_components(spark, base).collect()}
    assert got == {e.host: smallest[find(("h", e.host))] for e in edges}


def test_pagerank_matches_linear_solve(spark):
    small = data_dir("sf0.001")
    edges = graphs.join_edges(spark, small).collect()
    nodes = sorted({("host", e.host) for e in edges} | {("guild", e.guild) for e in edges})
    idx = {v: i for i, v in enumerate(nodes)}
    adj = np.zeros((len(nodes), len(nodes)))
    for e in edges:
        a, b = idx[("host", e.host)], idx[("guild", e.guild)]
        adj[a, b] = adj[b, a] = 1
    walk = adj / adj.sum(axis=0)[None, :]
    exact = np.linalg.solve(np.eye(len(nodes)) - 0.85 * walk, np.full(len(nodes), 0.15 / len(nodes)))
    got = {(r.node_kind, r.node): r.rank for r in graphs.guild_player_rank(spark, small).collect()}
    assert max(abs(got[v] - exact[idx[v]]) / exact[idx[v]] for v in nodes) < 1e-6


def test_models_produce_scores(spark, base):
    bots = models.bot_host_detection(spark, base)
    flagged = {r.host for r in bots.filter("is_bot").collect()}
    assert any("loadlab" in h for h in flagged)
    forecast = models.spend_forecast(spark, base).collect()
    assert len(forecast) == 14 and all(r.forecast_revenue >= 0 for r in forecast)
    segments = models.player_segments(spark, base)
    assert segments.select("segment").distinct().count() <= 4
    risk = models.guild_leave_risk(spark, base).collect()
    assert all(0.0 <= r.leave_risk <= 1.0 for r in risk)
    recs = models.item_recommendations(spark, base).collect()
    assert all(1 <= r.rank <= 5 for r in recs)
