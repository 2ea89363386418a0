"""Jobs on a social property graph of members and typed links.

Members are vertices ``(id, name, age)`` and links are edges ``(src, dst,
relationship)``.  Ids are case-sensitive text.  The graph is shown exactly as
stored; ranking and triplets use one vertex per distinct member id and only
the links whose ends are both members.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.scalars import one_row
from ..graph import Graph
from ..operators import degrees as deg
from ..operators import communities, cores, coverage, neighbours, ranking
from ..session import Scratch

DEFAULT_HUB = "u0000000000000001"


@dataclass
class SocialGraph:
    members: DataFrame
    links: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> SocialGraph:
        return cls(
            spark.read.parquet(f"{folder}/members.parquet"),
            spark.read.parquet(f"{folder}/member_links.parquet"),
        )

    def graph(self) -> Graph:
        """The graph exactly as stored: every member row and every link row."""
        return Graph.from_tables(
            self.members, self.links, id="member_id",
            vertex_columns=["name", "age"], edge_columns=["relationship"],
        )

    def rank_graph(self, relationship: str | None = None) -> Graph:
        """Distinct members and their links, for ranking.

        With ``relationship``, only links whose kind equals it after trimming
        and ignoring case (null matches nothing).  Links with an end that is
        not a member stay here; ranking drops them when it indexes the ids.
        """
        g = self.graph()
        v = g.vertices.dropDuplicates(["id"])
        e = g.edges
        if relationship is not None:
            e = e.where(F.lower(F.trim(F.col("relationship"))) == relationship.strip().lower())
        return Graph(v, e)


def social_graph(spark: SparkSession, folder: str) -> Graph:
    """The social graph exactly as stored, with its required columns checked."""
    return SocialGraph.read(spark, folder).graph()


def run_social_graph_show_job(spark: SparkSession, folder: str, rows: int = 20) -> Graph:
    """Build the graph and print the first rows of its two tables; returns both, whole."""
    g = social_graph(spark, folder)
    g.vertices.show(rows, truncate=False)
    g.edges.show(rows, truncate=False)
    return g


def social_graph_show_job(spark: SparkSession, folder: str, edges: str | None = None) -> DataFrame:
    """The vertex table of :func:`run_social_graph_show_job`.

    The edge table is written to ``edges``, or to a fresh folder under the
    checkpoint root.
    """
    g = run_social_graph_show_job(spark, folder)
    g.edges.write.mode("overwrite").parquet(edges or Scratch(spark, "social-graph").new_path("edges"))
    return g.vertices


def graph_vertices(spark: SparkSession, folder: str) -> DataFrame:
    sg = SocialGraph.read(spark, folder)
    return sg.graph().vertices


def graph_edges(spark: SparkSession, folder: str) -> DataFrame:
    sg = SocialGraph.read(spark, folder)
    return sg.graph().edges


def triplets(spark: SparkSession, folder: str) -> DataFrame:
    """Every link between members with both members' attributes."""
    sg = SocialGraph.read(spark, folder)
    g = sg.graph()
    return Graph(g.vertices.dropDuplicates(["id"]), g.edges).triplets()


def relationship_counts(spark: SparkSession, folder: str) -> DataFrame:
    sg = SocialGraph.read(spark, folder)
    return sg.links.groupBy("relationship").agg(F.count(F.lit(1)).alias("edges"))


def member_in_degrees(spark: SparkSession, folder: str) -> DataFrame:
    sg = SocialGraph.read(spark, folder)
    return deg.in_degrees(sg.links)


def member_out_degrees(spark: SparkSession, folder: str) -> DataFrame:
    sg = SocialGraph.read(spark, folder)
    return deg.out_degrees(sg.links)


def _named(sg: SocialGraph, scores: DataFrame) -> DataFrame:
    names = sg.graph().vertices.dropDuplicates(["id"]).select("id", "name")
    return names.join(scores, "id").select(
        F.col("id").alias("member_id"), "name", "pagerank"
    )


def social_pagerank(spark: SparkSession, folder: str, reset_prob: float = 0.1, max_iter: int = 35) -> DataFrame:
    """``(member_id, name, pagerank)`` over all links between members."""
    sg = SocialGraph.read(spark, folder)
    return _named(sg, ranking.pagerank_scores(sg.rank_graph(), reset_prob, max_iter))


def relationship_pagerank(spark: SparkSession, folder: str, kind: str = "follow", reset_prob: float = 0.1,
                          max_iter: int = 35) -> DataFrame:
    """As :func:`social_pagerank`, over the links of one relationship kind."""
    sg = SocialGraph.read(spark, folder)
    return _named(sg, ranking.pagerank_scores(sg.rank_graph(kind), reset_prob, max_iter))


def social_personalized_pagerank(spark: SparkSession, folder: str, source: str = DEFAULT_HUB,
                                 reset_prob: float = 0.5, max_iter: int = 10) -> DataFrame:
    """``(member_id, pagerank)`` as seen from one member."""
    sg = SocialGraph.read(spark, folder)
    g = sg.rank_graph()
    src = g.vertex_ids().where(F.col("id") == F.lit(source))
    if src.limit(1).count() == 0:
        from ..graph import GraphError

        raise GraphError(f"{source!r} is not a member")
    got = ranking.personalized_pagerank(g, src, reset_prob, max_iter)
    return got.select(F.col("id").alias("member_id"), "pagerank")


def member_suggestions(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """``(member_id, position, suggested_id, common)``: whom each member could link to next.

    The ``k`` accounts most often linked by those the member already links to,
    without the member and whom it links to already.
    """
    got = neighbours.suggested_links(SocialGraph.read(spark, folder).graph(), k)
    return got.withColumnRenamed("id", "member_id")


def member_triangles(spark: SparkSession, folder: str) -> DataFrame:
    """``(member_id, neighbours, triangles, clustering)``: how tightly knit each member's circle is."""
    got = neighbours.triangle_counts(SocialGraph.read(spark, folder).graph())
    return got.withColumnRenamed("id", "member_id")


def member_communities(spark: SparkSession, folder: str, rounds: int = 5) -> DataFrame:
    """``(member_id, community)``: groups of members, named by one of them, after
    ``rounds`` rounds of adopting the commonest label around."""
    got = communities.label_voting(SocialGraph.read(spark, folder).graph(), rounds)
    return got.withColumnRenamed("id", "member_id")


def member_cores(spark: SparkSession, folder: str) -> DataFrame:
    """``(member_id, core)``: how deep each member sits in the dense part of the graph,
    once thinly connected accounts are peeled away."""
    return cores.core_numbers(SocialGraph.read(spark, folder).graph()).withColumnRenamed("id", "member_id")


def campaign_members(spark: SparkSession, folder: str, k: int = 50) -> DataFrame:
    """``(position, member_id, name, followers, new_followers, reached)``: the ``k``
    members through whom an announcement reaches the most people, each chosen for
    the followers that the earlier ones don't reach."""
    g = SocialGraph.read(spark, folder).graph()
    chosen = coverage.widest_reach(g, k)
    names = g.vertices.join(F.broadcast(chosen.select("id")), "id").groupBy("id").agg(F.first("name").alias("name"))
    return chosen.join(names, "id").select(
        "position", F.col("id").alias("member_id"), "name", "followers", "new_followers", "reached").orderBy("position")


def social_graph_validate(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of the seven data problems, as ``(problem, row_count)``."""
    sg = SocialGraph.read(spark, folder)
    m = sg.members
    links = sg.links
    ids = m.select(F.col("member_id").alias("id")).distinct()
    s = ids.select(F.col("id").alias("src"), F.lit(True).alias("_s"))
    d = ids.select(F.col("id").alias("dst"), F.lit(True).alias("_d"))
    flagged = links.join(s, "src", "left").join(d, "dst", "left")

    def total(c):
        return F.coalesce(F.sum(c.cast("long")), F.lit(0))

    rel = F.col("relationship")
    counts = flagged.agg(
        total(F.col("src").isNull() | F.col("dst").isNull()).alias("null_end"),
        total((F.col("src").isNotNull() & F.col("_s").isNull())
              | (F.col("dst").isNotNull() & F.col("_d").isNull())).alias("unknown_end"),
        total(F.col("src") == F.col("dst")).alias("self_link"),
        total(rel.isNull()).alias("null_relationship"),
        total(rel.isNotNull() & ~rel.isin("friend", "follow")).alias("irregular_relationship"),
        F.count(F.lit(1)).alias("_rows"),
    )
    distinct_links = links.groupBy("src", "dst", "relationship").agg(F.lit(1).alias("_x")).agg(
        F.count(F.lit(1))
    )
    names = [
        "repeated_member_rows", "null_end", "unknown_end", "self_link",
        "null_relationship", "irregular_relationship", "repeated_links",
    ]
    row = one_row(
        m.sparkSession,
        repeated_member_rows=m.agg(F.count(F.lit(1)) - F.countDistinct("member_id")),
        null_end=counts.select("null_end"),
        unknown_end=counts.select("unknown_end"),
        self_link=counts.select("self_link"),
        null_relationship=counts.select("null_relationship"),
        irregular_relationship=counts.select("irregular_relationship"),
        repeated_links=counts.select("_rows").scalar() - distinct_links.scalar(),
    )
    stacked = ", ".join(f"'{n}', bigint({n})" for n in names)
    return row.selectExpr(f"stack({len(names)}, {stacked}) as (problem, row_count)")
