"""Jobs on a valued, labelled, weighted graph of stations and tracks.

Vertices are the distinct station ids (a repeated id always repeats its whole
row, so one row per id is kept); each has a ``label`` and a ``value``.  Edges
are tracks with an integer ``weight``.  Iterative jobs use only the tracks
whose ends are both stations (and, for costs, whose weight is not null);
nothing else is cleaned, so the validation and listing jobs below can report
exactly what was dropped.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.formatting import or_null_text
from ..functions.scalars import one_row
from ..graph import Graph
from ..operators import labels as lab
from ..operators import cuts, messaging, path_trees, paths, propagation, spanning

DEFAULT_SOURCE = 1001


@dataclass
class StationGraph:
    stations: DataFrame
    tracks: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> StationGraph:
        return cls(
            spark.read.parquet(f"{folder}/stations.parquet"),
            spark.read.parquet(f"{folder}/tracks.parquet"),
        )

    def vertices(self) -> DataFrame:
        """``(id, label, value)``, one row per distinct station id."""
        return self.stations.dropDuplicates(["station_id"]).select(
            F.col("station_id").alias("id"), "label", "value"
        )

    def graph(self) -> Graph:
        return Graph(self.vertices(), self.tracks.select("src", "dst", "weight"))

    def labels(self) -> DataFrame:
        return self.vertices().select("id", "label")


def _as_station(df: DataFrame, rename: dict[str, str] | None = None) -> DataFrame:
    rename = {"id": "station_id", **(rename or {})}
    return df.select(*[F.col(c).alias(rename.get(c, c)) for c in df.columns])


# ------------------------------------------------------------ construction

def station_graph_from_tables(spark: SparkSession, folder: str) -> Graph:
    """Stations and tracks shaped into a graph with bigint ids.

    Every row of both tables is kept: vertices ``(id, label, value)`` and
    edges ``(src, dst, weight)`` with ``weight`` widened to bigint.
    """
    sg = StationGraph.read(spark, folder)
    g = Graph.from_tables(sg.stations, sg.tracks, id="station_id", src="src", dst="dst",
                          id_type="bigint")
    return Graph(g.vertices, g.edges.withColumn("weight", F.col("weight").cast("bigint")))


def graph_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """The edge table of :func:`station_graph_from_tables`."""
    return station_graph_from_tables(spark, folder).edges


def graph_default_vertices(spark: SparkSession, folder: str, default_value: int = 1) -> DataFrame:
    """The station table completed with every missing track endpoint.

    Added stations get a null label and ``value = default_value``.
    """
    sg = StationGraph.read(spark, folder)
    g = sg.graph().with_default_vertices({"value": default_value}, flag="added")
    return _as_station(g.vertices)


def dangling_tracks(spark: SparkSession, folder: str) -> DataFrame:
    """Tracks with a non-null end that is not a station, naming the end(s)."""
    sg = StationGraph.read(spark, folder)
    ids = sg.vertices().select("id")
    s = ids.select(F.col("id").alias("src"), F.lit(True).alias("_s"))
    d = ids.select(F.col("id").alias("dst"), F.lit(True).alias("_d"))
    t = sg.tracks.join(s, "src", "left").join(d, "dst", "left")
    bad_src = F.col("src").isNotNull() & F.col("_s").isNull()
    bad_dst = F.col("dst").isNotNull() & F.col("_d").isNull()
    missing = (
        F.when(bad_src & bad_dst, "both").when(bad_src, "src").when(bad_dst, "dst")
    )
    return t.where(bad_src | bad_dst).select("src", "dst", "weight", missing.alias("missing"))


def station_graph_validate(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of the eight data problems, as ``(problem, row_count)``."""
    sg = StationGraph.read(spark, folder)
    st = sg.stations
    tr = sg.tracks
    ids = sg.vertices().select("id")
    s = ids.select(F.col("id").alias("src"), F.lit(True).alias("_s"))
    d = ids.select(F.col("id").alias("dst"), F.lit(True).alias("_d"))
    flagged = tr.join(s, "src", "left").join(d, "dst", "left")

    def total(c):
        return F.coalesce(F.sum(c.cast("long")), F.lit(0))

    track_counts = flagged.agg(
        total(F.col("src").isNull() | F.col("dst").isNull()).alias("null_endpoint"),
        total(F.col("weight").isNull()).alias("null_weight"),
        total(F.col("weight") < 0).alias("negative_weight"),
        total(F.col("weight") == 0).alias("zero_weight"),
        total((F.col("src").isNotNull() & F.col("_s").isNull())
              | (F.col("dst").isNotNull() & F.col("_d").isNull())).alias("missing_endpoint"),
        total(F.col("src") == F.col("dst")).alias("self_loop"),
        F.count(F.lit(1)).alias("_rows"),
    )
    # groupBy treats nulls as equal keys, as the repeat count requires.
    distinct_tracks = tr.groupBy("src", "dst", "weight").agg(F.lit(1).alias("_x")).agg(
        F.count(F.lit(1))
    )
    spark = st.sparkSession
    row = one_row(
        spark,
        repeated_station_rows=st.agg(F.count(F.lit(1)) - F.countDistinct("station_id")),
        null_endpoint=track_counts.select("null_endpoint"),
        null_weight=track_counts.select("null_weight"),
        negative_weight=track_counts.select("negative_weight"),
        zero_weight=track_counts.select("zero_weight"),
        missing_endpoint=track_counts.select("missing_endpoint"),
        self_loop=track_counts.select("self_loop"),
        repeated_tracks=track_counts.select("_rows").scalar() - distinct_tracks.scalar(),
    )
    names = [
        "repeated_station_rows", "null_endpoint", "null_weight", "negative_weight",
        "zero_weight", "missing_endpoint", "self_loop", "repeated_tracks",
    ]
    stacked = ", ".join(f"'{n}', bigint({n})" for n in names)
    return row.selectExpr(f"stack({len(names)}, {stacked}) as (problem, row_count)")


# --------------------------------------------------------------- propagation

def max_value_propagation(spark: SparkSession, folder: str) -> DataFrame:
    sg = StationGraph.read(spark, folder)
    g = sg.graph().restricted()
    got = propagation.max_value_propagation(g.vertices, g.edges)
    return _as_station(got)


def graph_max_value(spark: SparkSession, folder: str) -> DataFrame:
    sg = StationGraph.read(spark, folder)
    return sg.stations.agg(F.max("value").alias("max_value"))


@dataclass
class MaxValueResult:
    values: DataFrame
    report: DataFrame


def run_max_value_job(spark: SparkSession, folder: str) -> MaxValueResult:
    """Spread the largest value along tracks, then report the graph maximum.

    ``values`` is the propagated value of every station; ``report`` is one
    row ``(max_value, line)`` with ``line`` such as
    '9 is the maximum value in the graph'.
    """
    sg = StationGraph.read(spark, folder)
    values = max_value_propagation(spark, folder)
    report = values.agg(F.max("value").alias("max_value")).select(
        "max_value",
        F.concat(or_null_text(F.col("max_value")), F.lit(" is the maximum value in the graph")).alias("line"),
    )
    return MaxValueResult(values, report)


def max_value_job(spark: SparkSession, folder: str) -> DataFrame:
    """The max-value job's report row (see :func:`run_max_value_job`)."""
    return run_max_value_job(spark, folder).report


def aggregate_messages(spark: SparkSession, folder: str) -> DataFrame:
    """One round: each track sends its source's value to a destination with a
    smaller value; each destination keeps the largest message."""
    sg = StationGraph.read(spark, folder)
    g = sg.graph()
    state = g.vertices.select("id", F.col("value").alias("state"))
    send = F.when(
        F.col("src.state").isNotNull() & F.col("dst.state").isNotNull()
        & (F.col("src.state") > F.col("dst.state")),
        F.col("src.state"),
    )
    msgs = messaging.aggregate_messages(g, state, send, F.max)
    return _as_station(msgs)


def pregel_max_value(spark: SparkSession, folder: str) -> DataFrame:
    """Maximum-value propagation written with caller-given Pregel rules:
    send the source's value when it is larger than the destination's, merge
    with max, and keep the larger of state and message."""
    sg = StationGraph.read(spark, folder)
    g = sg.graph()
    send = F.when(
        F.col("src.state").isNotNull()
        & (F.col("dst.state").isNull() | (F.col("src.state") > F.col("dst.state"))),
        F.col("src.state"),
    )
    update = F.greatest(F.col("state"), F.col("msg"))
    got = messaging.pregel(g, F.col("value"), send, F.max, update)
    return got.select(F.col("id").alias("station_id"), F.col("state").alias("value"))


def min_label_propagation(spark: SparkSession, folder: str) -> DataFrame:
    sg = StationGraph.read(spark, folder)
    g = sg.graph().restricted()
    return _as_station(propagation.min_label_propagation(g.vertices, g.edges))


def weak_component_labels(spark: SparkSession, folder: str) -> DataFrame:
    sg = StationGraph.read(spark, folder)
    g = sg.graph().restricted()
    return _as_station(propagation.weak_components(g.vertices, g.edges))


# --------------------------------------------------------------------- paths

def shortest_path_costs(spark: SparkSession, folder: str, source=DEFAULT_SOURCE) -> DataFrame:
    sg = StationGraph.read(spark, folder)
    return _as_station(paths.shortest_costs(sg.graph(), source))


def shortest_paths(spark: SparkSession, folder: str, source=DEFAULT_SOURCE) -> DataFrame:
    sg = StationGraph.read(spark, folder)
    return _as_station(paths.shortest_paths(sg.graph(), source))


def station_path_edges(spark: SparkSession, folder: str, source=DEFAULT_SOURCE) -> DataFrame:
    """``(station_id, step, src, dst, weight)``: the tracks along each
    shortest path from ``source``, in order, with the weight each one adds.

    The weights of a station's steps sum to its least cost, so the table
    audits every cost that :func:`shortest_path_costs` reports.  Where
    parallel tracks join two stations, the lightest is the one a least-cost
    path takes.
    """
    sg = StationGraph.read(spark, folder)
    found = paths.shortest_paths(sg.graph(), source, with_weights=True)
    return paths.path_steps(found).select(
        F.col("id").alias("station_id"), "step", "src", "dst", "weight"
    )


def hop_distances(spark: SparkSession, folder: str, source=DEFAULT_SOURCE) -> DataFrame:
    sg = StationGraph.read(spark, folder)
    return _as_station(paths.hop_distances(sg.graph(), source))


def landmark_shortest_costs(spark: SparkSession, folder: str) -> DataFrame:
    """Least costs from each hub station of ``origin_stations``."""
    sg = StationGraph.read(spark, folder)
    origins = spark.read.parquet(f"{folder}/origin_stations.parquet")
    got = paths.multi_source_costs(sg.graph(), origins.select(F.col("station_id").alias("id")))
    return got.select("origin", F.col("id").alias("station_id"), "cost")


def track_usage(spark: SparkSession, folder: str) -> DataFrame:
    """``(src, dst, weight, journeys)``: how many least-cost journeys from the hub
    stations of ``origin_stations`` to all others run over each track."""
    sg = StationGraph.read(spark, folder)
    origins = spark.read.parquet(f"{folder}/origin_stations.parquet").select(F.col("station_id").alias("id"))
    used = path_trees.edge_usage(sg.graph(), origins)
    return used.withColumn("weight", F.col("weight").cast(sg.tracks.schema["weight"].dataType))


def cheapest_track_network(spark: SparkSession, folder: str) -> DataFrame:
    """``(station_a, station_b, weight)``: the cheapest tracks that still join all
    stations that are joined today, whichever way trains run on them."""
    g = StationGraph.read(spark, folder).graph().restricted(require=["weight"])
    kept = spanning.spanning_forest(g.edges)
    return kept.select(F.col("a").alias("station_a"), F.col("b").alias("station_b"), "weight")


def critical_stations(spark: SparkSession, folder: str, source=DEFAULT_SOURCE) -> DataFrame:
    """``(station_id, label, cut_off)``: stations whose closure would cut others off
    from the source station, and how many."""
    sg = StationGraph.read(spark, folder)
    found = cuts.cut_off_counts(sg.graph(), source).join(sg.labels(), "id")
    return found.select(F.col("id").alias("station_id"), "label", "cut_off")


def unreachable_stations(spark: SparkSession, folder: str, source=DEFAULT_SOURCE) -> DataFrame:
    sg = StationGraph.read(spark, folder)
    costs = paths.shortest_costs(sg.graph(), source)
    return (
        costs.where(F.col("cost").isNull())
        .join(sg.labels(), "id")
        .select(F.col("id").alias("station_id"), "label")
    )


def shortest_path_summary(spark: SparkSession, folder: str, source=DEFAULT_SOURCE) -> DataFrame:
    sg = StationGraph.read(spark, folder)
    return paths.path_summary(paths.shortest_paths(sg.graph(), source), source)


def label_vertices(spark: SparkSession, folder: str) -> DataFrame:
    sg = StationGraph.read(spark, folder)
    return lab.label_vertices(sg.tracks.select("src", "dst", "weight"), sg.labels())


def label_paths(spark: SparkSession, folder: str, source=DEFAULT_SOURCE) -> DataFrame:
    """``(station_id, labelled_path)`` for the shortest paths from ``source``."""
    sg = StationGraph.read(spark, folder)
    found = paths.shortest_paths(sg.graph(), source)
    return _as_station(lab.label_paths(found, sg.labels()))


def shortest_path_report(spark: SparkSession, folder: str, source=DEFAULT_SOURCE) -> DataFrame:
    """``(station_id, cost_line, path_line)`` in station id order."""
    sg = StationGraph.read(spark, folder)
    found = paths.shortest_paths(sg.graph(), source)
    labels = sg.labels()
    s_label = lab.source_label(labels, source)
    rendered = lab.label_paths(found, labels)
    rows = found.join(rendered, "id").join(labels, "id", "left")
    return rows.select(
        F.col("id").alias("station_id"),
        lab.cost_sentence(s_label, F.col("label"), F.col("cost")).alias("cost_line"),
        lab.path_sentence(s_label, F.col("label"), F.col("labelled_path"), F.col("cost")).alias("path_line"),
    ).orderBy("station_id")


def shortest_cost_report_job(spark: SparkSession, folder: str, source=DEFAULT_SOURCE) -> DataFrame:
    """The cost-only path job: ``(station_id, line)`` in station id order."""
    sg = StationGraph.read(spark, folder)
    costs = paths.shortest_costs(sg.graph(), source)
    labels = sg.labels()
    s_label = lab.source_label(labels, source)
    return costs.join(labels, "id", "left").select(
        F.col("id").alias("station_id"),
        lab.cost_sentence(s_label, F.col("label"), F.col("cost")).alias("line"),
    ).orderBy("station_id")


def shortest_path_report_job(spark: SparkSession, folder: str, source=DEFAULT_SOURCE) -> DataFrame:
    """The path job: ``(station_id, line)`` in station id order."""
    sg = StationGraph.read(spark, folder)
    report = shortest_path_report(spark, folder, source)
    return report.select("station_id", F.col("path_line").alias("line")).orderBy("station_id")
