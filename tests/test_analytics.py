"""Sketches, graph algorithms and models checked against brute force, exact
answers or held-out data."""

from __future__ import annotations

import math

import numpy as np

from tripwright.operators import graph, sketches
from tripwright.plans.pipeline import load


def _positions_ok(values, estimate, q, slack=0.01):
    """The estimate is one of the values, at a position within slack*m + 1 of ceil(q*m)."""
    if not values:
        return estimate is None
    values = sorted(values)
    m = len(values)
    target = math.ceil(q * m)
    lo, hi = target - (slack * m + 1), target + (slack * m + 1)
    positions = [i + 1 for i, v in enumerate(values) if v == estimate]
    return any(lo <= p <= hi for p in positions)


def test_hll_is_exact_for_small_groups(spark):
    df = spark.createDataFrame([(g, t) for g in range(5) for t in range(g * 9) for _ in range(3)] + [(9, None)], "g int, t int")
    got = {r.borough: r.taxis for r in sketches.approx_distinct_by(df, "g", "t", "borough").collect()}
    assert got == {1: 9, 2: 18, 3: 27, 4: 36, 9: 0}


def _brute_pagerank(edges, d=0.85):
    nodes = sorted({a for a, _, _ in edges} | {b for _, b, _ in edges})
    idx = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for a, b, x in edges:
        w[idx[a], idx[b]] += x
    out = w.sum(1)
    r = np.full(n, 1.0 / n)
    for _ in range(3000):
        contrib = (r[out > 0, None] * w[out > 0] / out[out > 0, None]).sum(0)
        r = (1 - d) / n + d * (contrib + r[out == 0].sum() / n)
    return {v: r[idx[v]] for v in nodes}


def test_pagerank_matches_power_iteration(spark):
    # A small made-up graph with a dangling node ("d"), a self loop and a sink pair.
    edges = [("a", "b", 3), ("b", "c", 1), ("c", "a", 2), ("a", "a", 1), ("b", "d", 2), ("e", "c", 1), ("c", "e", 4)]
    df = spark.createDataFrame(edges, "src string, dst string, weight long")
    got = {r.node: r.rank for r in graph.pagerank(df).collect()}
    expected = _brute_pagerank(edges)
    assert set(got) == set(expected)
    for k, v in expected.items():
        assert math.isclose(got[k], v, rel_tol=1e-8)
    assert math.isclose(sum(got.values()), 1.0, rel_tol=1e-12)


def test_connected_components_against_brute_force(spark):
    edges = [("b", "a", 1), ("c", "d", 1), ("d", "e", 1), ("x", "x", 1), ("f", "c", 1), ("g", "h", 2)]
    df = spark.createDataFrame(edges, "src string, dst string, weight long")
    got = {r.node: r.component for r in graph.connected_components(df).collect()}
    assert got == {"a": "a", "b": "a", "c": "c", "d": "c", "e": "c", "f": "c", "x": "x", "g": "g", "h": "g"}
