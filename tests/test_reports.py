"""Report and ranking jobs against sentences and figures worked out in plain Python."""

import pytest

from graphloom.plans import link_graph, social_graph, station_graph

from . import brute

SOURCE = 1001


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/odd"


@pytest.fixture(scope="module")
def stations(folder):
    ids, edges, values, labels = brute.station_graph(folder, need_weight=True)
    return ids, values, {k: "null" if v is None else v for k, v in labels.items()}, brute.dijkstra_paths(ids, edges, SOURCE)


def cost_lines(stations):
    ids, _, labels, found = stations
    return [(v, f"Minimum cost to get from {labels[SOURCE]} to {labels[v]} is {found[v][0] if v in found else 'unreachable'}") for v in ids]


def path_lines(stations):
    ids, _, labels, found = stations
    out = []
    for v in ids:
        way = f"[{', '.join(labels[u] for u in found[v][2])}] with cost {found[v][0]}" if v in found else "unreachable"
        out.append((v, f"Shortest path to get from {labels[SOURCE]} to {labels[v]} is {way}"))
    return out


def test_cost_report_is_in_station_order(spark, folder, stations):
    assert [tuple(r) for r in station_graph.shortest_cost_report_job(spark, folder).collect()] == cost_lines(stations)


def test_path_reports_are_in_station_order(spark, folder, stations):
    both = [(v, cost, path) for (v, cost), (_, path) in zip(cost_lines(stations), path_lines(stations), strict=True)]
    assert [tuple(r) for r in station_graph.shortest_path_report(spark, folder).collect()] == both
    assert [tuple(r) for r in station_graph.shortest_path_report_job(spark, folder).collect()] == path_lines(stations)


def test_summary_and_unreachable_stations(spark, folder, stations):
    ids, _, labels, found = stations
    costs = [c for c, _, _ in found.values()]
    want = (SOURCE, len(found), len(ids) - len(found), sum(costs), max(costs), max(h for _, h, _ in found.values()))
    assert tuple(station_graph.shortest_path_summary(spark, folder).first()) == want
    got = {r["station_id"]: r["label"] or "null" for r in station_graph.unreachable_stations(spark, folder).collect()}
    assert got == {v: labels[v] for v in ids if v not in found}


def test_largest_value_is_reported(spark, folder, stations):
    top = max(v for v in stations[1].values() if v is not None)
    assert [tuple(r) for r in station_graph.max_value_job(spark, folder).collect()] == [(top, f"{top} is the maximum value in the graph")]


def test_distances_between_ranks(spark, folder):
    ids, edges = brute.link_graph(folder)

    def distance(a, b, r=0.1):
        x = brute.pagerank(ids, edges, r, a) if a else dict.fromkeys(ids, 0.0)
        y = brute.pagerank(ids, edges, r, b)
        return sum((x[k] - y[k]) ** 2 for k in ids) ** 0.5

    assert link_graph.rank_l2_distance(spark, folder).first()["distance"] == pytest.approx(distance(30, 35), rel=1e-6)
    steps = link_graph.link_pagerank_convergence(spark, folder).collect()
    assert [r["max_iter"] for r in steps] == [steps[0]["max_iter"] + 5 * i for i in range(len(steps))]
    before = 0
    for r in steps:
        assert r["delta_iter"] == pytest.approx(distance(before, r["max_iter"]), rel=1e-6)
        before = r["max_iter"]
    assert [r["converged"] for r in steps] == [False] * (len(steps) - 1) + [steps[-1]["delta_iter"] < 0.1]


def test_ranking_job_writes_its_log_and_returns_the_best(spark, folder, tmp_path):
    ids, edges = brute.link_graph(folder)
    ranks = brute.pagerank(ids, edges)
    top = link_graph.link_rank_job(spark, folder, str(tmp_path / "log")).collect()
    assert [r["id"] for r in top] == sorted(ranks, key=lambda k: (-round(ranks[k], 9), k))[:20]
    lines = [line for f in sorted((tmp_path / "log").glob("part-*")) for line in f.read_text().splitlines()]
    assert lines and len({len(line.split("\t")) for line in lines}) == 1


def test_ranks_as_seen_from_one_member(spark, folder):
    members = {r[0] for r in brute.table(folder, "members")}
    links = [(s, d) for s, d, _ in brute.table(folder, "member_links") if s in members and d in members]
    want = brute.personalized(sorted(members), links, social_graph.DEFAULT_HUB)
    got = {r["member_id"]: r["pagerank"] for r in social_graph.social_personalized_pagerank(spark, folder).collect()}
    assert {k for k, v in got.items() if v} == set(want)
    assert all(got[k] == pytest.approx(v, rel=1e-9) for k, v in want.items())
