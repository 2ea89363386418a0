"""Queries on the structure of the graphs against plain-Python versions."""

import random

import pytest
from pyspark.sql import functions as F

from graphloom.graph import Graph
from graphloom.operators import communities, cores, cuts, neighbours
from graphloom.plans import link_graph, social_graph, station_graph

from . import brute, structure

SCALES = ["odd", "sf0.01"]


@pytest.mark.parametrize("scale", SCALES)
def test_link_bow_tie(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    rows = link_graph.link_bow_tie(spark, folder).collect()
    want = structure.bow_tie(*brute.link_graph(folder))
    assert len(rows) == len(want) and {r["id"]: r["region"] for r in rows} == want


@pytest.mark.parametrize("scale", SCALES)
def test_cheapest_track_network(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    rows = [tuple(r) for r in station_graph.cheapest_track_network(spark, folder).collect()]
    want = structure.cheapest_network(brute.station_graph(folder, need_weight=True)[1])
    assert len(rows) == len(want) and set(rows) == want


@pytest.mark.parametrize("scale", SCALES)
def test_track_usage(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    ids, edges, _, _ = brute.station_graph(folder, need_weight=True)
    origins = {r[0] for r in brute.table(folder, "origin_stations")}
    rows = station_graph.track_usage(spark, folder).collect()
    want = structure.edge_usage(ids, edges, origins)
    assert len(rows) == len(want) and {(r["src"], r["dst"]): (r["weight"], r["journeys"]) for r in rows} == want


@pytest.mark.parametrize("scale", SCALES)
def test_related_articles(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    _, edges = brute.link_graph(folder)
    titles = {r["id"]: r["title"] for r in link_graph.titles(spark, folder).collect()}
    want = structure.similar([e for e in set(edges) if e[0] != e[1]], 10)
    rows = link_graph.related_articles(spark, folder).collect()
    assert len(rows) == len(want)
    assert {(r["id"], r["position"]): (r["related_id"], r["shared"], r["similarity"]) for r in rows} == want
    assert all(r["related_title"] == titles[r["related_id"]] for r in rows)


@pytest.mark.parametrize("scale", SCALES)
def test_members(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    ids, edges = structure.members(folder)
    rows = social_graph.member_triangles(spark, folder).collect()
    assert len(rows) == len(ids) and {r["member_id"]: tuple(r)[1:] for r in rows} == structure.triangles(ids, edges)
    rows = social_graph.member_suggestions(spark, folder).collect()
    want = structure.suggestions(edges, 10)
    assert len(rows) == len(want) and {(r["member_id"], r["position"]): tuple(r)[2:] for r in rows} == want
    rows = social_graph.member_communities(spark, folder).collect()
    assert len(rows) == len(ids) and dict(map(tuple, rows)) == structure.communities(ids, edges, 5)


@pytest.mark.parametrize("scale", SCALES)
def test_cores_and_campaign(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    ids, edges = structure.members(folder)
    rows = social_graph.member_cores(spark, folder).collect()
    assert len(rows) == len(ids) and dict(map(tuple, rows)) == structure.cores(ids, edges)
    rows = social_graph.campaign_members(spark, folder).collect()
    assert [(r["member_id"], *r[3:]) for r in rows] == structure.campaign(edges, 50)
    assert [r["position"] for r in rows] == list(range(1, len(rows) + 1))


@pytest.mark.parametrize("scale", SCALES)
def test_critical_stations(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    pairs = [e[:2] for e in brute.station_graph(folder, need_weight=False)[1]]
    rows = station_graph.critical_stations(spark, folder).collect()
    want = structure.cut_off(pairs, 1001)
    assert len(rows) == len(want) > 0 and {r["station_id"]: r["cut_off"] for r in rows} == want


@pytest.mark.parametrize("scale", SCALES)
def test_article_closeness(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    ids, edges = brute.link_graph(folder)
    want = structure.closeness(ids, edges)
    rows = link_graph.article_closeness(spark, folder).collect()
    assert len(rows) == len(want)
    assert all((r["closeness"] == 0) == (want[r["id"]] == 0) for r in rows)
    near = [abs(r["closeness"] - want[r["id"]]) <= 0.1 * want[r["id"]] for r in rows]
    assert sum(near) >= 0.95 * len(near)


def _graph(spark, ids, edges):
    return Graph(spark.createDataFrame([(i,) for i in ids], "id long"), spark.createDataFrame(edges, "src long, dst long, weight long"))


def test_cuts_on_ladders(spark):
    """Ladders of doubled ways, crossed by long shortcuts, need several corrections of the search tree."""
    edges = [(i, i + step, 1) for i in range(0, 60, 3) for step in (1, 2, 3)] + [(i + 1, i + 3, 1) for i in range(0, 60, 3)]
    edges += [(1, 20, 1), (10, 31, 1), (40, 52, 1), (59, 2, 1), (60, 61, 1), (61, 62, 1), (62, 60, 1)]
    g = _graph(spark, range(70), edges)
    assert dict(map(tuple, cuts.cut_off_counts(g, 0).collect())) == structure.cut_off([e[:2] for e in edges], 0)


def test_pairs_through_a_hub_are_spread(spark):
    """A hub's pairs go to many cells of a grid, and none is lost or repeated."""
    from graphloom.session import Scratch

    left = spark.range(300).select(F.when(F.col("id") < 280, 0).otherwise(F.col("id")).alias("via"), F.col("id").alias("a"))
    right = left.withColumnRenamed("a", "c")
    found = neighbours.pairs_through(left, right, Scratch(spark, "test"), limit=1000)
    assert found.count() == found.distinct().count() == 280 * 280 + 20
    g = Graph(spark.range(40), spark.range(39).select(F.lit(0).cast("long").alias("src"), (F.col("id") + 1).alias("dst")))
    plain, spread = (neighbours.similar_by_inlinks(g, 3, limit).collect() for limit in (1 << 24, 10))
    assert len(plain) == 39 * 3 and sorted(plain) == sorted(spread)


def test_similar_vertices_meet_in_lists(spark, monkeypatch):
    """A source with 40 targets gives one list, not a row for each pair of them."""
    given = []
    plain = neighbours.pairs_through

    def watched(left, right, *rest):
        given.append(right.count())
        return plain(left, right, *rest)

    monkeypatch.setattr(neighbours, "pairs_through", watched)
    g = Graph(spark.range(42), spark.createDataFrame([(s, d) for s in (0, 1) for d in range(2, 42)], "src long, dst long"))
    rows = neighbours.similar_by_inlinks(g, 2).collect()
    assert given == [2] and len(rows) == 80
    assert {(r["shared"], r["similarity"]) for r in rows} == {(2, 1.0)}
