"""Graph and similarity operators against brute force on made-up graphs and texts."""

import numpy as np

from postflow.operators import graphs
from postflow.operators.graphs import connected_components, pagerank
from postflow.operators.similarity import pairs_within, similar_pairs


def test_pagerank_matches_power_iteration(spark):
    rng = np.random.default_rng(3)
    edges = {(f"n{a}", f"n{b}") for a, b in rng.integers(0, 25, (80, 2)) if a != b}
    edges.add(("n90", "n91"))
    got = {r.node: r.rank for r in pagerank(spark.createDataFrame(sorted(edges), "src string, dst string")).collect()}
    nodes = sorted({x for e in edges for x in e})
    ix = {v: i for i, v in enumerate(nodes)}
    out = {v: [b for a, b in edges if a == v] for v in nodes}
    p = np.full(len(nodes), 1 / len(nodes))
    for _ in range(500):
        q = np.full(len(nodes), 0.15 / len(nodes)) + 0.85 * sum(p[ix[v]] for v in nodes if not out[v]) / len(nodes)
        for v in nodes:
            for w in out[v]:
                q[ix[w]] += 0.85 * p[ix[v]] / len(out[v])
        p = q
    assert max(abs(got[v] - p[ix[v]]) for v in nodes) < 1e-9
    assert abs(sum(got.values()) - 1) < 1e-12


def test_pagerank_is_the_same_with_the_edges_of_a_hub_in_parts(spark, monkeypatch):
    edges = [("hub", f"n{i}") for i in range(40)] + [(f"n{i}", f"n{i // 2}") for i in range(1, 40)] + [("n3", "hub")]
    df = spark.createDataFrame(edges, "src string, dst string")
    whole = {r.node: r.rank for r in pagerank(df).collect()}
    monkeypatch.setattr(graphs, "MOST_HUBS", 100)
    parts = {r.node: r.rank for r in pagerank(df, edges_per_part=6).collect()}
    assert parts.keys() == whole.keys()
    assert max(abs(parts[n] - whole[n]) for n in whole) < 1e-12


def test_pairs_of_a_large_group_meet_in_several_parts(spark):
    rows = [("big", i) for i in range(60)] + [("small", 1), ("small", 99), ("single", 5), (None, 1), (None, 2)]
    df = spark.createDataFrame(rows, "g string, id bigint")
    got = sorted((r.a, r.b) for r in pairs_within(df, ["g"], "id", chunk=7).collect())
    assert got == sorted([(a, b) for b in range(60) for a in range(b)] + [(1, 99)])


def test_connected_components(spark):
    edges = [("b", "c"), ("c", "d"), ("x", "y"), ("e", "d"), ("a", "e")]
    nodes = spark.createDataFrame([(n,) for n in "abcdexyz"], "node string")
    got = {r.node: r.component for r in connected_components(
        nodes, spark.createDataFrame(edges, "a string, b string")).collect()}
    assert got == {"a": "a", "b": "a", "c": "a", "d": "a", "e": "a", "x": "x", "y": "x", "z": "z"}


def test_similar_pairs_against_brute_force(spark):
    rng = np.random.default_rng(5)
    base = [[f"w{j}" for j in rng.integers(0, 40, 12)] for _ in range(30)]
    docs = []
    for i, b in enumerate(base):
        docs.append((i * 10, sorted(set(b))))
        mutated = list(b)
        mutated[int(rng.integers(0, len(b)))] = "zz"
        docs.append((i * 10 + 1, sorted(set(mutated))))
        docs.append((i * 10 + 2, sorted(set(b))))
    df = spark.createDataFrame(docs, "id bigint, items array<string>")
    got = {(r.id_a, r.id_b): r.similarity for r in similar_pairs(df, "id", "items", 0.8).collect()}
    sets = dict(docs)
    want = {}
    ids = sorted(sets)
    for i, a in enumerate(ids):
        for b in ids[i + 1:]:
            j = len(set(sets[a]) & set(sets[b])) / len(set(sets[a]) | set(sets[b]))
            if j >= 0.8:
                want[(a, b)] = j
    assert set(want) <= set(got) or len(set(want) & set(got)) >= 0.95 * len(want)
    for p, j in got.items():
        assert abs(want.get(p, -1) - j) < 1e-12
