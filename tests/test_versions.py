"""State tables of loops: rounds write what changed, and cycles that lower costs are noticed."""

import pytest
from pyspark.sql import functions as F

from graphloom.graph import GraphError
from graphloom.operators.propagation import propagate
from graphloom.operators.versions import MOST_TABLES, Versions, merge_start
from graphloom.session import Scratch


def test_newest_tables_are_merged_first():
    assert merge_start([1000, 5, 5, 5]) == 1
    assert merge_start([8, 5, 4]) == 0
    assert merge_start([100, 10, 1]) == 3
    assert merge_start([]) == 0


def test_unchanged_rows_are_written_once(spark):
    state = Versions(Scratch(spark, "test"), ("id",), [F.min("value").alias("value")])
    state.add(spark.range(1000).select("id", F.lit(100).alias("value")))
    want = dict.fromkeys(range(1000), 100)
    for r in range(MOST_TABLES + 3):
        state.add(spark.range(r, r + 3).select("id", F.lit(90 - r).alias("value")))
        want |= dict.fromkeys(range(r, r + 3), 90 - r)
    assert {r["id"]: r["value"] for r in state.current().collect()} == want
    assert state.older[0][1] == 1000 and len(state.older) <= MOST_TABLES


def test_a_negative_cycle_ends_the_search(spark):
    # Without a bound on rounds, only the costs can tell.
    edges = spark.createDataFrame([(1, 2, 3), (2, 3, 1), (3, 2, -4)], "src long, dst long, weight long")
    seeds = spark.createDataFrame([(1, 0)], "id long, value long")
    with pytest.raises(GraphError, match="cycle"):
        propagate(edges, seeds, lambda v: v + F.col("weight"), cost=lambda v: v)


def test_propagated_values_stay_in_place(spark, monkeypatch):
    edges = spark.createDataFrame([(i, i + 1) for i in range(6)], "src long, dst long")
    seeds = spark.createDataFrame([(0, 0)], "id long, value int")
    plans, persist = [], type(edges).persist

    def seen(df, *args):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return persist(df, *args)

    monkeypatch.setattr(type(edges), "persist", seen)
    found = propagate(edges, seeds, lambda v: v + 1)
    assert sorted(map(tuple, found.collect())) == [(i, i) for i in range(7)]
    rounds = [plan.split("Union")[0] for plan in plans if "Union" in plan]
    # The first round brings the values into place; the ones after it move only offers.
    assert len(rounds) > 2 and not any("Exchange" in above for above in rounds[1:3])
