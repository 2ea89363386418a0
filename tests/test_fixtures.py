"""Small graphs with hand-checked results."""

import pytest
from pyspark.sql import functions as F

from graphloom.graph import Graph, GraphError
from graphloom.operators import degrees, labels, messaging, propagation, ranking
from graphloom.operators.slicing import SLICE_EDGES_CONF


def valued_graph(spark):
    v = spark.createDataFrame([(1, 9), (2, 1), (3, 6), (4, 8)], "id long, value int")
    e = spark.createDataFrame([(1, 2, 1), (2, 3, 1), (2, 4, 1), (3, 4, 1), (3, 1, 1)],
                              "src long, dst long, weight int")
    return Graph(v, e)


def weighted_graph(spark, extra=()):
    v = spark.createDataFrame([(1, "A"), (2, "B"), (3, "C"), (4, "D"), (5, "E"), (6, "F")],
                              "id long, label string")
    rows = [(1, 2, 4), (1, 3, 2), (2, 3, 5), (2, 4, 10), (3, 5, 3), (5, 4, 4), (4, 6, 11)]
    e = spark.createDataFrame(rows + list(extra), "src long, dst long, weight int")
    return Graph(v, e)


def social(spark):
    v = spark.createDataFrame(
        [("a", "Alice", 34), ("b", "Bob", 36), ("c", "Charlie", 30), ("d", "David", 29),
         ("e", "Esther", 32), ("f", "Fanny", 36), ("g", "Gabby", 60)],
        "id string, name string, age int",
    )
    e = spark.createDataFrame(
        [("a", "b", "friend"), ("b", "c", "follow"), ("c", "b", "follow"), ("f", "c", "follow"),
         ("e", "f", "follow"), ("e", "d", "friend"), ("d", "a", "friend"), ("a", "e", "friend")],
        "src string, dst string, relationship string",
    )
    return Graph(v, e)


def as_dict(df, key="id", value=None):
    cols = df.columns
    value = value or cols[1]
    return {r[key]: r[value] for r in df.collect()}


def test_max_value_reaches_every_vertex(spark):
    g = valued_graph(spark)
    got = as_dict(propagation.max_value_propagation(g.vertices, g.edges))
    assert got == {1: 9, 2: 9, 3: 9, 4: 9}


def test_max_value_no_sentinel(spark):
    v = spark.createDataFrame([(1, 2147483647), (2, 0)], "id long, value int")
    e = spark.createDataFrame([(1, 2)], "src long, dst long")
    got = as_dict(propagation.max_value_propagation(v, e))
    assert got == {1: 2147483647, 2: 2147483647}


def test_max_value_only_downstream(spark):
    v = spark.createDataFrame([(1, 1), (2, 9)], "id long, value int")
    e = spark.createDataFrame([(1, 2)], "src long, dst long")
    assert as_dict(propagation.max_value_propagation(v, e)) == {1: 1, 2: 9}


EXPECTED_PATHS = {
    1: (0, [1]), 2: (4, [1, 2]), 3: (2, [1, 3]), 4: (9, [1, 3, 5, 4]),
    5: (5, [1, 3, 5]), 6: (20, [1, 3, 5, 4, 6]),
}


SOCIAL_RANK = {"a": 0.323459, "b": 2.896784, "c": 2.940905, "d": 0.231894,
               "e": 0.260310, "f": 0.231894, "g": 0.114754}
SOCIAL_ONE_ROUND = {"a": 1.138211, "b": 1.621951, "c": 2.105691, "d": 0.654472,
                    "e": 0.654472, "f": 0.654472, "g": 0.170732}
SOCIAL_PERSONAL = {"a": 0.516129, "b": 0.182732, "c": 0.107590, "d": 0.032257,
                   "e": 0.129036, "f": 0.032257}


def test_social_degrees(spark):
    g = social(spark)
    assert as_dict(degrees.out_degrees(g.edges)) == {"a": 2, "b": 1, "c": 1, "d": 1, "e": 2, "f": 1}
    assert as_dict(degrees.in_degrees(g.edges)) == {"a": 1, "b": 2, "c": 2, "d": 1, "e": 1, "f": 1}
    assert degrees.max_out_degree(g.edges).first()[0] == 2
    assert degrees.vertex_count(g.vertices).first()[0] == 7


def test_pagerank_defaults(spark):
    got = as_dict(ranking.pagerank_scores(social(spark)))
    assert got.keys() == SOCIAL_RANK.keys()
    for k, v in SOCIAL_RANK.items():
        assert got[k] == pytest.approx(v, abs=1e-6)
    assert sum(got.values()) == pytest.approx(7.0)


def test_pagerank_one_round(spark):
    got = as_dict(ranking.pagerank_scores(social(spark), 0.15, 1))
    for k, v in SOCIAL_ONE_ROUND.items():
        assert got[k] == pytest.approx(v, abs=1e-6)


def test_personalized_pagerank(spark):
    g = social(spark)
    src = spark.createDataFrame([("a",)], "id string")
    got = {r["id"]: r["pagerank"] for r in ranking.personalized_pagerank(g, src).collect()}
    assert got.keys() == SOCIAL_PERSONAL.keys()
    for k, v in SOCIAL_PERSONAL.items():
        assert got[k] == pytest.approx(v, abs=1e-6)


def test_top_ranked_order(spark):
    scores = ranking.pagerank_scores(social(spark))
    top = [r["id"] for r in ranking.top_ranked(scores, 20).orderBy("position").collect()]
    assert top == ["c", "b", "a", "e", "d", "f", "g"]


def test_no_edges_every_rank_is_one(spark):
    g = social(spark)
    bare = Graph(g.vertices, g.edges.limit(0))
    got = as_dict(ranking.pagerank_scores(bare))
    assert all(v == pytest.approx(1.0) for v in got.values())
    assert degrees.out_degrees(bare.edges).count() == 0
    assert degrees.max_out_degree(bare.edges).first()[0] is None


def test_l2_matches_by_id(spark):
    a = spark.createDataFrame([(1, 3.0), (2, 0.0)], "id long, pagerank double")
    b = spark.createDataFrame([(2, 4.0), (1, 0.0)], "id long, pagerank double")
    assert ranking.l2_distance(a, b).first()[0] == pytest.approx(5.0)
    empty = a.limit(0)
    assert ranking.l2_distance(empty, empty).first()[0] == 0.0


SWEEP_LAST = {
    0.7: (1, 10, 0.000329, 2.711696, True),
    0.5: (1, 10, 0.006768, 0.560281, True),
    0.4: (1, 10, 0.020643, 0.363633, True),
    0.3: (1, 10, 0.055231, 0.445920, True),
    0.2: (2, 15, 0.040441, 0.561932, True),
    0.1: (4, 25, 0.059461, 0.729119, True),
    0.05: (7, 40, 0.093936, 0.458583, True),
    0.01: (14, 75, 0.316446, 0.457224, False),
}


def test_messages_of_sliced_hubs(spark):
    # Vertex 1 has most out-edges and vertex 2 most in-edges; 99 is no vertex.
    v = spark.createDataFrame([(i, (i * 7) % 11) for i in range(1, 13)], "id long, value int")
    pairs = [(1, d) for d in range(2, 13)] + [(s, 2) for s in range(3, 13)] + [(2, 1), (2, 2), (99, 2), (1, 99), (None, 2)]
    g = Graph(v, spark.createDataFrame(pairs, "src long, dst long"))
    values = {i: (i * 7) % 11 for i in range(1, 13)}
    want = {}
    for s, d in pairs:
        if s in values and d in values and values[s] > values[d]:
            want[d] = max(values[s], want.get(d, 0))
    send = F.when(F.col("src.state") > F.col("dst.state"), F.col("src.state"))
    state = v.select("id", F.col("value").alias("state"))
    spark.conf.set(SLICE_EDGES_CONF, "3")
    try:
        one = messaging.aggregate_messages(g, state, send, F.max)
        blind = messaging.aggregate_messages(g, state, F.col("src.state"), F.max, uses_dst=False)
        last = messaging.pregel(g, F.col("value"), send, F.max, F.greatest("state", "msg"))
        assert as_dict(one) == want
        assert set(as_dict(blind)) == set(values)
        assert as_dict(last) == as_dict(propagation.max_value_propagation(v, g.restricted().edges))
    finally:
        spark.conf.unset(SLICE_EDGES_CONF)
    with pytest.raises(GraphError, match="still sent"):
        messaging.pregel(g, F.col("value"), send, F.max, F.greatest("state", "msg"), max_iter=1)


def test_personalized_pagerank_without_known_sources(spark):
    unknown = spark.createDataFrame([("nobody",)], "id string")
    got = ranking.personalized_pagerank(social(spark), unknown)
    assert got.columns == ["source", "id", "pagerank"] and got.count() == 0


def test_snapshots_of_one_run_equal_separate_runs(spark):
    for ranks, k in zip(ranking.rank_snapshots(social(spark), (3, 7)), (3, 7), strict=True):
        assert as_dict(ranks) == pytest.approx(as_dict(ranking.pagerank_scores(social(spark), 0.1, k)))
