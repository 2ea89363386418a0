"""Iterative jobs on the project tables against plain-Python versions."""

import random

import pytest
from pyspark.sql import functions as F
from graphloom.operators import propagation
from graphloom.plans import link_graph, social_graph, station_graph

from . import brute

SCALES = ["odd", "sf0.01"]


@pytest.mark.parametrize("scale", SCALES)
def test_link_pagerank(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    ids, edges = brute.link_graph(folder)
    want = brute.pagerank(ids, edges)
    got = {r["id"]: r["pagerank"] for r in link_graph.pagerank(spark, folder).collect()}
    assert got.keys() == want.keys()
    for k, v in want.items():
        assert got[k] == pytest.approx(v, rel=1e-9, abs=1e-12)
    top = link_graph.top_pagerank(spark, folder).orderBy("position").collect()
    order = sorted(want, key=lambda k: (-round(want[k], 9), k))[:20]
    assert [r["id"] for r in top] == order
    assert [r["position"] for r in top] == list(range(1, len(order) + 1))


@pytest.mark.parametrize("scale", SCALES)
def test_link_top_by_component(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    ids, edges = brute.link_graph(folder)
    ranks = brute.pagerank(ids, edges)
    parts = brute.components(ids, edges)
    members = {}
    for v, c in parts.items():
        members.setdefault(c, []).append(v)
    want = {}
    for c, vs in members.items():
        best = min(vs, key=lambda v: (-round(ranks[v], 9), v))
        want[c] = (len(vs), best)
    rows = link_graph.pagerank_top_by_component(spark, folder).collect()
    got = {r["component"]: (r["articles"], r["id"]) for r in rows}
    assert got == want
    for r in rows:
        assert r["pagerank"] == pytest.approx(ranks[r["id"]], rel=1e-9, abs=1e-12)


@pytest.mark.parametrize("scale", SCALES)
def test_link_personalized(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    ids, edges = brute.link_graph(folder)
    sources = [r[0] for r in brute.table(folder, "rank_sources") if r[0] in set(ids)]
    got = {}
    for r in link_graph.personalized_pagerank(spark, folder).collect():
        got[(r["source"], r["id"])] = r["pagerank"]
    want = {}
    for s in sources:
        for v, x in brute.personalized(ids, edges, s).items():
            want[(s, v)] = x
    assert got.keys() == want.keys()
    for k, v in want.items():
        assert got[k] == pytest.approx(v, rel=1e-9, abs=1e-15)


def test_link_sweep_against_fresh_runs(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    ids, edges = brute.link_graph(folder)
    log = link_graph.link_pagerank_sweep(spark, folder).collect()
    prev_final = None
    by_prob = {}
    for r in log:
        by_prob.setdefault(r["reset_prob"], []).append(r)
    assert list(by_prob) == [0.7, 0.5, 0.4, 0.3, 0.2, 0.1, 0.05, 0.01]
    for p, rows in by_prob.items():
        last = None
        for r in rows:
            cur = brute.pagerank(ids, edges, p, r["max_iter"])
            base = last or {k: 0.0 for k in cur}
            d = sum((cur[k] - base[k]) ** 2 for k in cur) ** 0.5
            assert r["delta_iter"] == pytest.approx(d, rel=1e-7, abs=1e-9)
            last = cur
        final = rows[-1]
        assert final["converged"] == (final["delta_iter"] < 0.1)
        assert final["converged"] or final["iter"] == 14
        base = prev_final or {k: 0.0 for k in last}
        dr = sum((last[k] - base[k]) ** 2 for k in last) ** 0.5
        assert final["delta_reset"] == pytest.approx(dr, rel=1e-7, abs=1e-9)
        assert all(r["delta_reset"] == 0 for r in rows[:-1])
        prev_final = last


def test_sweep_restart_equals_one_run(spark, data_dir, tmp_path):
    folder = f"{data_dir}/sf0.001"
    whole = link_graph.link_pagerank_sweep(spark, folder).collect()
    resumed = link_graph.sweep_restart(spark, folder, str(tmp_path / "progress"), stops=(1, 2, 1)).collect()
    strip = lambda rows: [(r["reset_prob"], r["iter"], r["max_iter"], round(r["delta_iter"], 9),
                           round(r["delta_reset"], 9), r["converged"]) for r in rows]
    assert strip(resumed) == strip(whole)
    again = link_graph.sweep_restart(spark, folder, str(tmp_path / "progress"), stops=()).collect()
    assert strip(again) == strip(whole)


def test_pagerank_to_tolerance(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    ids, edges = brute.link_graph(folder)
    want = brute.pagerank(ids, edges, 0.1, 400)
    got = {r["id"]: r["pagerank"] for r in link_graph.pagerank_to_tolerance(spark, folder).collect()}
    for k, v in want.items():
        assert abs(got[k] - v) <= 1e-4 * v


@pytest.mark.parametrize("scale", SCALES)
def test_station_paths(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    ids, edges, _, _ = brute.station_graph(folder, need_weight=True)
    want = brute.dijkstra_paths(ids, edges, 1001)
    got = {r["station_id"]: r for r in station_graph.shortest_paths(spark, folder).collect()}
    assert set(got) == set(ids)
    for v in ids:
        if v in want:
            c, h, p = want[v]
            assert (got[v]["cost"], got[v]["hops"], tuple(got[v]["path"])) == (c, h, p)
        else:
            assert got[v]["cost"] is None and got[v]["path"] is None
    costs = {r["station_id"]: r["cost"] for r in station_graph.shortest_path_costs(spark, folder).collect()}
    assert costs == {v: (want[v][0] if v in want else None) for v in ids}


@pytest.mark.parametrize("scale", SCALES)
def test_station_path_edges(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    ids, edges, _, _ = brute.station_graph(folder, need_weight=True)
    want = brute.dijkstra_paths(ids, edges, 1001)
    lightest = {}
    for s, d, w in edges:
        lightest[(s, d)] = min(w, lightest.get((s, d), w))
    steps = {}
    for r in station_graph.station_path_edges(spark, folder).collect():
        steps.setdefault(r["station_id"], []).append((r["step"], r["src"], r["dst"], r["weight"]))
    assert set(steps) == {v for v in want if v != 1001}
    for v, rows in steps.items():
        rows.sort()
        cost, hops, path = want[v]
        assert [r[0] for r in rows] == list(range(1, hops + 1))
        assert tuple(r[1] for r in rows) + (rows[-1][2],) == path
        assert sum(r[3] for r in rows) == cost
        assert all(r[3] == lightest[(r[1], r[2])] for r in rows)


@pytest.mark.parametrize("scale", SCALES)
def test_station_propagation(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    ids, edges, values, _ = brute.station_graph(folder, need_weight=False)
    want_max = brute.ancestors_best(ids, edges, values.get, max)
    got = {r["station_id"]: r["value"] for r in station_graph.max_value_propagation(spark, folder).collect()}
    assert got == want_max
    pregel = {r["station_id"]: r["value"] for r in station_graph.pregel_max_value(spark, folder).collect()}
    assert pregel == want_max
    want_min = brute.ancestors_best(ids, edges, lambda v: v, min)
    got = {r["station_id"]: r["label"] for r in station_graph.min_label_propagation(spark, folder).collect()}
    assert got == want_min
    comp = {r["station_id"]: r["component"] for r in station_graph.weak_component_labels(spark, folder).collect()}
    assert comp == brute.components(ids, edges)
    hops = {r["station_id"]: r["hops"] for r in station_graph.hop_distances(spark, folder).collect()}
    want_hops = brute.bfs_hops(ids, edges, 1001)
    assert hops == {v: want_hops.get(v) for v in ids}


def test_landmarks(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    ids, edges, _, _ = brute.station_graph(folder, need_weight=True)
    got = {(r["origin"], r["station_id"]): r["cost"]
           for r in station_graph.landmark_shortest_costs(spark, folder).collect()}
    want = {}
    for (o,) in brute.table(folder, "origin_stations"):
        for v, (c, _, _) in brute.dijkstra_paths(ids, edges, o).items():
            want[(o, v)] = c
    assert got == want


def test_social_pagerank(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    members = {r[0] for r in brute.table(folder, "members")}
    links = [(s, d) for s, d, _ in brute.table(folder, "member_links")
             if s in members and d in members]
    want = brute.pagerank(sorted(members), links)
    got = {r["member_id"]: r["pagerank"] for r in social_graph.social_pagerank(spark, folder).collect()}
    for k, v in want.items():
        assert got[k] == pytest.approx(v, rel=1e-9)
    follows = [(s, d) for s, d, rel in brute.table(folder, "member_links")
               if s in members and d in members and rel is not None and rel.strip().lower() == "follow"]
    want = brute.pagerank(sorted(members), follows)
    got = {r["member_id"]: r["pagerank"] for r in social_graph.relationship_pagerank(spark, folder).collect()}
    for k, v in want.items():
        assert got[k] == pytest.approx(v, rel=1e-9)


def test_personalized_shuffled_plan_agrees(spark, data_dir):
    from graphloom.operators import ranking

    folder = f"{data_dir}/odd"
    g = link_graph.LinkGraph.read(spark, folder).graph()
    src = spark.read.parquet(f"{folder}/rank_sources.parquet").select(F.col("article_id").alias("id"))
    local = {(r["source"], r["id"]): r["pagerank"] for r in ranking.personalized_pagerank(g, src).collect()}
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        shuffled = {(r["source"], r["id"]): r["pagerank"]
                    for r in ranking.personalized_pagerank(g, src, block=2).collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    assert local.keys() == shuffled.keys()
    for k, v in local.items():
        assert shuffled[k] == pytest.approx(v, rel=1e-9)


def test_sliced_sources_on_tables(spark, data_dir):
    from graphloom.operators.slicing import SLICE_EDGES_CONF

    folder = f"{data_dir}/odd"
    ids, edges = brute.link_graph(folder)
    want = brute.pagerank(ids, edges)
    s_ids, s_edges, _, _ = brute.station_graph(folder, need_weight=True)
    want_paths = brute.dijkstra_paths(s_ids, s_edges, 1001)
    spark.conf.set(SLICE_EDGES_CONF, "3")
    try:
        got = {r["id"]: r["pagerank"] for r in link_graph.pagerank(spark, folder).collect()}
        found = {r["station_id"]: r for r in station_graph.shortest_paths(spark, folder).collect()}
    finally:
        spark.conf.unset(SLICE_EDGES_CONF)
    assert got.keys() == want.keys()
    for k, v in want.items():
        assert got[k] == pytest.approx(v, rel=1e-9, abs=1e-12)
    for v, (c, h, p) in want_paths.items():
        assert (found[v]["cost"], found[v]["hops"], tuple(found[v]["path"])) == (c, h, p)


def test_components_of_a_long_chain(spark):
    n = 10_000
    ids = spark.range(n)
    edges = ids.where(f"id < {n - 1}").select((F.col("id") + 1).alias("src"), F.col("id").alias("dst"))
    parts = propagation.weak_components(ids, edges)
    assert parts.where("component = 0").count() == n


def test_link_graph_summary_reads_links_once(spark, data_dir):
    """The counts of links are taken in one pass, so the row itself joins nothing."""
    row = link_graph.link_graph_summary(spark, f"{data_dir}/odd")
    assert "Join" not in row._jdf.queryExecution().optimizedPlan().toString()


def test_parts_are_joined_by_numbers(spark, data_dir, monkeypatch):
    kinds = []
    plain = propagation.weak_components

    def watched(vertices, edges):
        kinds.extend(dict(edges.select("src", "dst").dtypes).values())
        return plain(vertices, edges)

    monkeypatch.setattr(propagation, "weak_components", watched)
    assert link_graph.pagerank_top_by_component(spark, f"{data_dir}/odd", max_iter=1).count()
    assert kinds == ["bigint", "bigint"]
