"""Graph operators on small graphs with known answers, and against brute force."""

from __future__ import annotations

import itertools
import math
from collections import deque

import numpy as np
import pytest
from pyspark.sql import functions as F

from hedonic.operators import graph


def _g(spark, edges, vertices=None, weight=False):
    vs = sorted({x for e in edges for x in e[:2]} | set(vertices or []))
    v = spark.createDataFrame([(x,) for x in vs], "id string")
    if weight:
        e = spark.createDataFrame(edges, "src string, dst string, weight double")
    else:
        e = spark.createDataFrame([e[:2] for e in edges], "src string, dst string")
    return v, e


def test_betweenness_path(spark):
    v, e = _g(spark, [("a", "b"), ("b", "c")])
    got = {r["id"]: r["betweenness"] for r in graph.betweenness(v, e).collect()}
    assert got == pytest.approx({"a": 0.0, "b": 0.5, "c": 0.0})


def _brandes(nodes, edges):
    adj = {n: [] for n in nodes}
    for s, d in edges:
        if s != d:
            adj[s].append(d)
    bc = dict.fromkeys(nodes, 0.0)
    for s in nodes:
        sigma = dict.fromkeys(nodes, 0)
        dist = dict.fromkeys(nodes, -1)
        preds = {n: [] for n in nodes}
        sigma[s], dist[s] = 1, 0
        order, q = [], deque([s])
        while q:
            v = q.popleft()
            order.append(v)
            for w in set(adj[v]):
                if dist[w] < 0:
                    dist[w] = dist[v] + 1
                    q.append(w)
                if dist[w] == dist[v] + 1:
                    sigma[w] += sigma[v]
                    preds[w].append(v)
        delta = dict.fromkeys(nodes, 0.0)
        for w in reversed(order):
            for v in preds[w]:
                delta[v] += sigma[v] / sigma[w] * (1 + delta[w])
            if w != s:
                bc[w] += delta[w]
    n = len(nodes)
    return {k: x / ((n - 1) * (n - 2)) for k, x in bc.items()}


def test_betweenness_matches_brute_force(spark):
    rng = np.random.default_rng(7)
    nodes = [f"v{i}" for i in range(12)]
    edges = sorted({(nodes[a], nodes[b]) for a, b in rng.integers(0, 12, size=(30, 2)) if a != b})
    v, e = _g(spark, edges, nodes)
    got = {r["id"]: r["betweenness"] for r in graph.betweenness(v, e).collect()}
    want = _brandes(nodes, edges)
    for k in nodes:
        assert got[k] == pytest.approx(want[k], abs=1e-12)


def test_path_length_of_path(spark):
    v, e = _g(spark, [("a", "b"), ("b", "c"), ("c", "d")])
    v = v.withColumn("g", F.lit(1))
    e = e.withColumn("g", F.lit(1))
    row = graph.bfs_path_stats(v, e, ["g"], directed=False).first()
    assert row["n_pairs"] == 12
    assert row["mean_length"] == pytest.approx(5 / 3)


def test_friendship_paradox_star(spark):
    _, e = _g(spark, [("h", x) for x in "abcd"])
    row = graph.friendship_paradox(e).first()
    assert (row["n_vertices"], row["n_paradox"]) == (5, 4)
    assert row["share"] == pytest.approx(0.8)


def _two_triangles(spark, weight=False):
    edges = [("a", "b"), ("b", "c"), ("a", "c"), ("d", "e"), ("e", "f"), ("d", "f"), ("c", "d")]
    if weight:
        edges = [(s, d, 1.0) for s, d in edges]
    return _g(spark, edges, weight=weight)


def test_party_modularity_two_triangles(spark):
    v, e = _two_triangles(spark)
    labels = v.select("id", F.when(F.col("id") < "d", "x").otherwise("y").alias("group"))
    row = graph.modularity_of_partition(e, labels).first()
    assert row["modularity"] == pytest.approx(5 / 14)


def test_communities_two_triangles(spark):
    v, e = _two_triangles(spark, weight=True)
    got = {r["id"]: r["community"] for r in graph.communities(v, e).collect()}
    assert got == {"a": "a", "b": "a", "c": "a", "d": "d", "e": "d", "f": "d"}


def test_eigenvector_matches_power_iteration(spark):
    edges = [("a", "b"), ("b", "c"), ("c", "a"), ("a", "c"), ("d", "a")]
    v, e = _g(spark, edges)
    nodes = ["a", "b", "c", "d"]
    idx = {n: i for i, n in enumerate(nodes)}
    a = np.zeros((4, 4))
    for s, d in edges:
        a[idx[s], idx[d]] = 1
    x = np.full(4, 1 / 4)
    for _ in range(1000):
        y = x + a.T @ x
        y = y / np.linalg.norm(y)
        done = np.abs(y - x).sum() < 4 * 1e-6
        x = y
        if done:
            break
    got = {r["id"]: r["eigenvector"] for r in graph.eigenvector(v, e).collect()}
    for n in nodes:
        assert got[n] == pytest.approx(x[idx[n]], abs=1e-9)


def test_degrees_loop_counts_two(spark):
    v, e = _g(spark, [("a", "a"), ("a", "b")], ["c"])
    got = {r["id"]: r["degree"] for r in graph.degrees(v, e, directed=False).collect()}
    assert got == {"a": 3, "b": 1, "c": 0}


def _bfs_pairs(nodes, edges, directed):
    adj = {n: set() for n in nodes}
    for s, d in edges:
        if s != d:
            adj[s].add(d)
            if not directed:
                adj[d].add(s)
    lengths = []
    for s in nodes:
        dist, q = {s: 0}, deque([s])
        while q:
            v = q.popleft()
            for w in adj[v]:
                if w not in dist:
                    dist[w] = dist[v] + 1
                    q.append(w)
        lengths.extend(d for t, d in dist.items() if t != s)
    return lengths


@pytest.mark.parametrize("directed", [True, False])
def test_path_stats_match_brute_force(spark, directed):
    rng = np.random.default_rng(11)
    nodes = [f"n{i}" for i in range(15)]
    edges = sorted({(nodes[a], nodes[b]) for a, b in rng.integers(0, 15, size=(22, 2))})
    v, e = _g(spark, edges, nodes)
    row = graph.bfs_path_stats(v.withColumn("g", F.lit(1)), e.withColumn("g", F.lit(1)), ["g"], directed).first()
    want = _bfs_pairs(nodes, edges, directed)
    assert row["n_pairs"] == len(want)
    assert row["mean_length"] == pytest.approx(float(np.mean(want)))
    assert row["stddev_length"] == pytest.approx(float(np.std(want)))


def test_search_starts_only_from_ends_that_touch_every_edge(spark):
    pairs = [("g", 0, k) for k in range(1, 200)] + [("g", 200, k) for k in range(150, 200)]
    edges = spark.createDataFrame(pairs, "g string, v long, w long")
    assert {r["v"] for r in graph._covering_ends(edges, ["g"]).collect()} == {0, 200}


@pytest.mark.parametrize("directed", [True, False])
def test_path_stats_of_hubs_with_many_friends_match_brute_force(spark, directed):
    rng = np.random.default_rng(5)
    nodes = [f"n{i}" for i in range(260)]
    graphs = {}
    for g, hubs in ((1, 4), (2, 90)):
        ends = {(nodes[a], nodes[b]) for a, b in zip(rng.integers(0, hubs, 500), rng.integers(0, 240, 500))}
        graphs[g] = sorted(ends | {(b, a) for a, b in ends if rng.random() < 0.5})
    v = spark.createDataFrame([(g, x) for g in (1, 2, 3) for x in nodes], "g int, id string")
    e = spark.createDataFrame([(g, *x) for g, pairs in graphs.items() for x in pairs], "g int, src string, dst string")
    got = {r["g"]: r for r in graph.bfs_path_stats(v, e, ["g"], directed).collect()}
    for g, pairs in graphs.items():
        want = _bfs_pairs(nodes, pairs, directed)
        assert got[g]["n_pairs"] == len(want)
        assert got[g]["mean_length"] == pytest.approx(float(np.mean(want)))
        assert got[g]["stddev_length"] == pytest.approx(float(np.std(want)))
    assert (got[3]["n_pairs"], got[3]["mean_length"]) == (0, None)


@pytest.mark.parametrize("bounds", [{}, {"SHARE_EDGES": 300, "TURN_VERTICES": 150}])
def test_communities_of_hubs_settle_in_few_rounds(spark, monkeypatch, bounds):
    for name, bound in bounds.items():
        monkeypatch.setattr(graph, name, bound)
    rng = np.random.default_rng(3)
    ends = zip(rng.integers(0, 12, 700), rng.integers(0, 400, 700))
    pairs = sorted({(min(a, b), max(a, b)) for a, b in ends})
    v, e = _g(spark, [(f"n{a:03}", f"n{b:03}", 1.0) for a, b in pairs], weight=True)
    rows = graph.communities(v, e, max_rounds=30).collect()
    of = {int(r["id"][1:]): int(r["community"][1:]) for r in rows}
    near = {x: [] for x in of}
    total, w = dict.fromkeys(of.values(), 0), len(pairs)
    for a, b in pairs:
        total[of[a]] += 1
        total[of[b]] += 1
        if a != b:
            near[a].append(b)
            near[b].append(a)
    q = sum(of[a] == of[b] for a, b in pairs) / w - sum(s * s for s in total.values()) / (4 * w * w)
    assert rows[0]["modularity"] == pytest.approx(q, abs=1e-12)
    assert q > 0.2
    for x, others in near.items():
        k, kin = len(others) + 2 * ((x, x) in pairs), {c: sum(of[y] == c for y in others) for c in {of[x], *(of[y] for y in others)}}
        for c in kin.keys() - {of[x]}:
            assert (kin[c] - kin[of[x]]) / w - k * (total[c] - total[of[x]] + k) / (2 * w * w) <= 1e-9
    for c in total:
        seen, todo = {c}, [c]  # a community bears the name of its smallest member
        while todo:
            more = {y for y in near[todo.pop()] if of[y] == c} - seen
            seen |= more
            todo.extend(more)
        assert seen == {x for x in of if of[x] == c} and min(seen) == c
