"""Jobs on a link graph stored as raw vertex and edge lines.

The link graph arrives as two line tables, ``article_lines`` (``id<TAB>title``)
and ``link_lines`` (``src<TAB>dst``), each ``(line_no, line)``.  Lines are
parsed exactly as stored (see :mod:`graphloom.sources.lines`): ids are text,
so case and white space matter, and lines without a tab are set aside.

Two edge sets appear below.  The *edge rows* are every well-formed link line,
including repeats, self-links and links to ids missing from the vertex file;
degree counts of the edge file use them.  The *rank graph* has one vertex per
distinct article id and keeps only the edge rows whose two ends are
articles; ranking and the per-article statistics use it.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..functions.scalars import one_row
from ..graph import Graph
from ..operators import degrees as deg
from ..operators import closeness, neighbours, propagation, ranking, regions, vectors
from ..operators.numbering import Numbered
from ..operators.powers import Powers
from ..operators.sweep import RESET_GRID, pagerank_convergence, pagerank_sweep
from ..session import Scratch, checkpoint_root
from ..sources import lines as L
from ..sources.sweep_log import read_sweep_tsv, write_sweep_tsv


def read_line_tables(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """``article_lines`` and ``link_lines`` from Parquet tables in ``folder``."""
    return (
        spark.read.parquet(f"{folder}/article_lines.parquet"),
        spark.read.parquet(f"{folder}/link_lines.parquet"),
    )


def article_titles(vertex_rows: DataFrame) -> DataFrame:
    """``(id, title, lines, titles)``: one row per distinct article id.

    ``title`` comes from the id's line with the smallest ``line_no``;
    ``lines`` counts its well-formed lines and ``titles`` its distinct titles.
    """
    return vertex_rows.groupBy("id").agg(
        F.min_by("title", "line_no").alias("title"),
        F.count(F.lit(1)).alias("lines"),
        F.countDistinct("title").alias("titles"),
    )


@dataclass
class LinkGraph:
    """The parsed link graph: raw lines, typed rows and the rank graph."""

    article_lines: DataFrame
    link_lines: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> LinkGraph:
        return cls(*read_line_tables(spark, folder))

    @classmethod
    def from_text(cls, spark: SparkSession, articles: str, links: str) -> LinkGraph:
        """The link graph of two headerless tab-separated text files (or folders of them)."""
        return cls(L.read_lines(spark, articles), L.read_lines(spark, links))

    @property
    def vertex_rows(self) -> DataFrame:
        return L.parse_vertex_lines(self.article_lines)

    @property
    def edge_rows(self) -> DataFrame:
        return L.parse_edge_lines(self.link_lines)

    @property
    def titles(self) -> DataFrame:
        """``(id, title)`` per distinct article."""
        return self.vertex_rows.groupBy("id").agg(F.min_by("title", "line_no").alias("title"))

    def graph(self) -> Graph:
        """All parsed edge rows over the distinct articles."""
        return Graph(self.titles, self.edge_rows.select("src", "dst", "relationship"))

    def rank_graph(self) -> Graph:
        """Only the edge rows whose both ends are articles.

        Ranking jobs take :meth:`graph` instead: their id index drops the
        other edges on the way."""
        return self.graph().restricted()

    def malformed(self) -> DataFrame:
        return L.malformed_lines(article_lines=self.article_lines, link_lines=self.link_lines)


# ------------------------------------------------------------------ parsing

def _set_aside(malformed: DataFrame, path: str | None) -> str:
    """Write the lines that cannot be split to ``path``, or to a fresh folder."""
    path = path or scratch_folder(malformed.sparkSession, "quarantine")
    malformed.write.mode("overwrite").parquet(path)
    return path


def read_article_lines(spark: SparkSession, folder: str, quarantine: str | None = None) -> DataFrame:
    """``(line_no, id, title)`` for every well-formed vertex line.

    Lines without a tab are written to ``quarantine`` as (file, line_no, line).
    """
    lg = LinkGraph.read(spark, folder)
    _set_aside(L.malformed_lines(article_lines=lg.article_lines), quarantine)
    return lg.vertex_rows


def read_link_lines(spark: SparkSession, folder: str, quarantine: str | None = None) -> DataFrame:
    """``(line_no, src, dst, relationship)`` for every well-formed edge line.

    Lines without a tab are written to ``quarantine`` as (file, line_no, line).
    """
    lg = LinkGraph.read(spark, folder)
    _set_aside(L.malformed_lines(link_lines=lg.link_lines), quarantine)
    return lg.edge_rows


def malformed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """``(file, line_no, line)`` for every line of either file without a tab."""
    return LinkGraph.read(spark, folder).malformed()


def titles(spark: SparkSession, folder: str) -> DataFrame:
    """``(id, title, lines, titles)`` per distinct article id."""
    return article_titles(LinkGraph.read(spark, folder).vertex_rows)


def link_graph_load(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the typed vertex and edge tables and a quarantine of bad lines.

    Writes ``<out>/vertices`` (line_no, id, title), ``<out>/edges``
    (line_no, src, dst, relationship) and ``<out>/quarantine`` (file,
    line_no, line), each replacing earlier output, and returns the edge table
    as written.  A rerun on the same input leaves the same three tables.
    Without ``out`` a fresh folder under the checkpoint root is used.
    """
    lg = LinkGraph.read(spark, folder)
    out = out or scratch_folder(spark, "link-graph")
    lg.vertex_rows.write.mode("overwrite").parquet(f"{out}/vertices")
    lg.edge_rows.write.mode("overwrite").parquet(f"{out}/edges")
    lg.malformed().write.mode("overwrite").parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/edges")


# --------------------------------------------------------------- statistics

def out_degrees(spark: SparkSession, folder: str) -> DataFrame:
    """``(id, out_degree)`` over every edge row of the edge file."""
    return deg.out_degrees(LinkGraph.read(spark, folder).edge_rows)


def in_degrees(spark: SparkSession, folder: str) -> DataFrame:
    """``(id, in_degree)`` over every edge row of the edge file."""
    return deg.in_degrees(LinkGraph.read(spark, folder).edge_rows)


def max_out_degree(spark: SparkSession, folder: str) -> DataFrame:
    return deg.max_out_degree(LinkGraph.read(spark, folder).edge_rows)


def max_in_degree(spark: SparkSession, folder: str) -> DataFrame:
    return deg.max_in_degree(LinkGraph.read(spark, folder).edge_rows)


def vertex_count(spark: SparkSession, folder: str) -> DataFrame:
    """One row: the number of well-formed vertex lines."""
    return deg.vertex_count(LinkGraph.read(spark, folder).vertex_rows)


def _stats(lg: LinkGraph) -> DataFrame:
    return one_row(
        lg.article_lines.sparkSession,
        max_out_degree=deg.max_out_degree(lg.edge_rows),
        vertex_count=deg.vertex_count(lg.vertex_rows),
    )


def link_graph_stats(spark: SparkSession, folder: str) -> DataFrame:
    """One row: the largest out-degree of the edge file and the vertex rows."""
    return _stats(LinkGraph.read(spark, folder))


def _vertex_degrees(lg: LinkGraph) -> DataFrame:
    g = lg.rank_graph()
    return deg.vertex_degrees(g.vertex_ids(), g.edges)


def vertex_degrees(spark: SparkSession, folder: str) -> DataFrame:
    """``(id, in_degree, out_degree, sink)`` for every article of the rank graph."""
    return _vertex_degrees(LinkGraph.read(spark, folder))


def degree_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """``(out_degree, articles)``: how many articles have each out-degree."""
    return deg.degree_histogram(vertex_degrees(spark, folder), "out_degree")


def top_linked_articles(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The ``k`` articles with the most in-links in the rank graph."""
    lg = LinkGraph.read(spark, folder)
    top = ranking.top_ranked(_vertex_degrees(lg), k, rank="in_degree", key="id")
    return _titled(lg, top.select("position", "id", "in_degree")).select("position", "id", "title", "in_degree")


def sink_vertices(spark: SparkSession, folder: str) -> DataFrame:
    """Articles with no out-edge in the rank graph, with their in-edge count."""
    lg = LinkGraph.read(spark, folder)
    d = _vertex_degrees(lg).where("sink").join(lg.titles, "id")
    return d.select("id", "title", F.col("in_degree").alias("in_edges"))


def parallel_links(spark: SparkSession, folder: str) -> DataFrame:
    """``(src, dst, copies)`` for link pairs that occur at least twice."""
    return (
        LinkGraph.read(spark, folder).edge_rows.groupBy("src", "dst")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def link_graph_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One-row profile of the link graph."""
    lg = LinkGraph.read(spark, folder)
    vrows = lg.vertex_rows
    erows = lg.edge_rows
    ids = vrows.select("id").distinct()
    count = F.count(F.lit(1))

    def total(flag, of=F.lit(1)):
        return F.coalesce(F.sum(F.when(flag, of)), F.lit(0)).cast("bigint")

    # Links move twice, to the articles at either end; everything about them is counted on the way.
    src_ok = ids.select(F.col("id").alias("src"), F.lit(True).alias("_s"))
    dst_ok = ids.select(F.col("id").alias("dst"), F.lit(True).alias("_d"))
    pairs = erows.select("src", "dst").join(src_ok, "src", "left").groupBy("src", "dst", "_s").agg(count.alias("copies"))
    flagged = pairs.join(dst_ok, "dst", "left")
    seen = Observation(f"links-{uuid.uuid4().hex}")
    copies = F.col("copies")
    inner = flagged.observe(
        seen, total(F.lit(True), copies).alias("edge_rows"), count.alias("distinct_edges"),
        total(F.col("src") == F.col("dst"), copies).alias("self_links"),
        total(F.col("_s").isNull() | F.col("_d").isNull(), copies).alias("dangling_edges"),
    ).where("_s AND _d")
    out, into = (F.struct(F.col(end).alias("id"), F.lit(end == "src").alias("out")) for end in ("src", "dst"))
    linked = inner.select(F.inline(F.array(out, into))).groupBy("id").agg(F.max("out").alias("out")).agg(
        count.alias("linked"), F.count_if("out").alias("linking")).first()
    links = {name: F.lit(value).cast("bigint") for name, value in seen.get.items()}
    vertices = ids.agg(count).scalar()
    return one_row(
        spark,
        vertex_rows=vrows.agg(count),
        vertices=vertices,
        edge_rows=links["edge_rows"],
        distinct_edges=links["distinct_edges"],
        self_links=links["self_links"],
        dangling_edges=links["dangling_edges"],
        sinks=vertices - F.lit(linked["linking"]),
        isolated=vertices - F.lit(linked["linked"]),
        malformed_lines=lg.malformed().agg(count),
    )


def link_bow_tie(spark: SparkSession, folder: str) -> DataFrame:
    """``(id, region)``: which articles form the link graph's core, lead into it, are
    reached from it, hang on its side or lie apart."""
    return regions.bow_tie(LinkGraph.read(spark, folder).graph())


def related_articles(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` articles most similar to each, by the pages that link to both.

    Returns ``(id, position, related_id, related_title, shared, similarity)``.
    """
    lg = LinkGraph.read(spark, folder)
    best = neighbours.similar_by_inlinks(lg.graph(), k)
    titles = lg.titles.select(F.col("id").alias("related_id"), F.col("title").alias("related_title"))
    return best.join(titles, "related_id").select("id", "position", "related_id", "related_title", "shared", "similarity")


# ------------------------------------------------------------------ ranking

def article_closeness(spark: SparkSession, folder: str) -> DataFrame:
    """``(id, title, closeness)``: how few clicks lead to each article from all others.

    The sum of 1 / clicks over the articles that lead to it, with a standard error
    of about 2 % (see :func:`graphloom.operators.closeness.harmonic_closeness`).
    """
    lg = LinkGraph.read(spark, folder)
    return lg.titles.join(closeness.harmonic_closeness(lg.graph()), "id").select("id", "title", "closeness")


def article_vectors(spark: SparkSession, folder: str, size: int = 64) -> DataFrame:
    """``(id, title, vector)``: each article's place in the link graph as ``size`` numbers.

    Articles with similar links have a high scalar product, for search and
    classification; one without links to others has only zeros.
    """
    lg = LinkGraph.read(spark, folder)
    return lg.titles.join(vectors.link_vectors(lg.graph(), size), "id").select("id", "title", "vector")


def _titled(lg: LinkGraph, top: DataFrame) -> DataFrame:
    """A top-k table of articles with their titles, in order; only its k ids are looked up."""
    lines = lg.vertex_rows.join(F.broadcast(top), "id")
    return lines.groupBy(*top.columns).agg(F.min_by("title", "line_no").alias("title")).orderBy("position")


def _by_number(lg: LinkGraph, scratch: Scratch) -> tuple[Numbered, Graph]:
    """The rank graph with numbers for ids, in the same order, and the index of the numbers.

    Numbers move fewer bytes than text, so jobs that go through all links several times start here."""
    numbered = Numbered(lg.graph(), scratch)
    return numbered, Graph(numbered.vertices, scratch.write(numbered.edges, "edges")[0])


def _pagerank(lg: LinkGraph, reset_prob: float, max_iter: int) -> DataFrame:
    scores = ranking.pagerank_scores(lg.graph(), reset_prob, max_iter)
    return lg.titles.join(scores, "id").select("id", "title", "pagerank")


def pagerank(spark: SparkSession, folder: str, reset_prob: float = 0.1,
             max_iter: int = 35) -> DataFrame:
    """``(id, title, pagerank)`` for every article; ranks sum to the article count."""
    return _pagerank(LinkGraph.read(spark, folder), reset_prob, max_iter)


def _best_ranked(lg: LinkGraph, scores: DataFrame, k: int) -> DataFrame:
    return _titled(lg, ranking.top_ranked(scores, k)).select("position", "id", "title", "pagerank")


def top_pagerank(spark: SparkSession, folder: str, k: int = 20, reset_prob: float = 0.1,
                 max_iter: int = 35) -> DataFrame:
    """The ``k`` best-ranked articles, ties broken by id."""
    lg = LinkGraph.read(spark, folder)
    return _best_ranked(lg, ranking.pagerank_scores(lg.graph(), reset_prob, max_iter), k)


def pagerank_top_by_component(spark: SparkSession, folder: str, reset_prob: float = 0.1,
                              max_iter: int = 35) -> DataFrame:
    """``(component, articles, id, title, pagerank)``: the best-ranked article
    of each weakly connected part of the link graph.

    Parts join articles linked in either direction; ``component`` is the
    smallest article id of the part and ``articles`` its size.  An article
    without links is a part of its own.  Ranks are those of :func:`pagerank`
    over the whole graph; ties are broken by id after rounding to 9 decimals,
    as in :func:`top_pagerank`.  The pick is one aggregate that is partially
    combined before its shuffle, so a giant part costs no more than many
    small ones.
    """
    lg = LinkGraph.read(spark, folder)
    numbered, g = _by_number(lg, Scratch(spark, "parts"))
    ranks = ranking.pagerank_scores(g, reset_prob, max_iter).join(propagation.weak_components(g.vertices, g.edges), "id")
    best = F.min(F.struct(
        (-F.round("pagerank", 9)).alias("order"), "id", "title", "pagerank"
    ))
    found = (
        numbered.named(ranks, "id").join(lg.titles, "id")
        .groupBy("component")
        .agg(F.count(F.lit(1)).alias("articles"), best.alias("best"))
        .select("component", "articles", "best.id", "best.title", "best.pagerank")
    )
    return numbered.named(found, "component")


def pagerank_edge_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Rank-graph edge rows with ``weight = 1 / outdeg(src)``."""
    g = LinkGraph.read(spark, folder).graph()
    return ranking.edge_weights(g).select("src", "dst", "relationship", "weight")


def rank_l2_distance(spark: SparkSession, folder: str, a_rounds: int = 30,
                     b_rounds: int = 35, reset_prob: float = 0.1) -> DataFrame:
    """Distance between the ranks after ``a_rounds`` and ``b_rounds`` rounds."""
    g = LinkGraph.read(spark, folder).graph()
    return ranking.l2_distance(*ranking.rank_snapshots(g, (a_rounds, b_rounds), reset_prob))


def link_pagerank_convergence(spark: SparkSession, folder: str,
                              reset_prob: float = 0.1) -> DataFrame:
    """Snapshot distances for one reset probability (see the sweep module)."""
    return pagerank_convergence(LinkGraph.read(spark, folder).graph(), reset_prob)


def link_pagerank_sweep(spark: SparkSession, folder: str, progress_dir: str | None = None,
                        stop_after: int | None = None) -> DataFrame:
    """The reset-probability sweep log of the link graph."""
    g = LinkGraph.read(spark, folder).graph()
    return pagerank_sweep(g, RESET_GRID, progress_dir=progress_dir, stop_after=stop_after)


def personalized_pagerank(spark: SparkSession, folder: str, reset_prob: float = 0.5,
                          max_iter: int = 10) -> DataFrame:
    """``(source, id, pagerank)`` restarting at each article of ``rank_sources``."""
    lg = LinkGraph.read(spark, folder)
    src = spark.read.parquet(f"{folder}/rank_sources.parquet").select(
        F.col("article_id").alias("id")
    )
    return ranking.personalized_pagerank(lg.graph(), src, reset_prob, max_iter)


def pagerank_to_tolerance(spark: SparkSession, folder: str, reset_prob: float = 0.1,
                          tolerance: float = 1e-4) -> DataFrame:
    """Ranks at the fixed point, each within ``tolerance`` relative."""
    g = LinkGraph.read(spark, folder).graph()
    return ranking.pagerank_to_tolerance(g, reset_prob, tolerance)


# ---------------------------------------------------------------- whole jobs

def _write_sweep(spark: SparkSession, lg: LinkGraph, path: str, powers: Powers | None = None) -> DataFrame:
    log = pagerank_sweep(lg.graph(), RESET_GRID, powers=powers)
    write_sweep_tsv(log, path)
    return read_sweep_tsv(spark, path)


def write_sweep(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Run the sweep, write its log as a TSV file at ``path``, read it back."""
    path = path or scratch_folder(spark, "sweep-log")
    return _write_sweep(spark, LinkGraph.read(spark, folder), path)


def sweep_restart(spark: SparkSession, folder: str, progress_dir: str | None = None,
                  stops: tuple[int, ...] = (2, 1)) -> DataFrame:
    """Run the sweep with its progress kept in ``progress_dir``.

    Each entry of ``stops`` rehearses a stop: that run ends after recording
    so many snapshots, and the next run resumes from the record.  The last
    run goes to completion.  Rerunning on a finished ``progress_dir`` only
    reads the record.
    """
    from ..operators.sweep import SweepStopped

    progress_dir = progress_dir or scratch_folder(spark, "sweep-progress")
    for n in stops:
        try:
            link_pagerank_sweep(spark, folder, progress_dir, stop_after=n)
        except SweepStopped:
            pass
    return link_pagerank_sweep(spark, folder, progress_dir)


@dataclass
class LinkRankResult:
    stats: DataFrame
    sweep: DataFrame
    top: DataFrame
    malformed: DataFrame


def run_link_rank_job(spark: SparkSession, lg: LinkGraph, sweep_path: str | None = None,
                      quarantine: str | None = None) -> LinkRankResult:
    """The whole link-graph ranking job, from line tables or text files.

    Writes lines without a tab to ``quarantine``, reports the largest
    out-degree and the vertex row count, runs the reset-probability sweep and
    writes its log to ``sweep_path`` (replacing it), and ranks the graph with
    reset probability 0.1 for 35 rounds, from the values of the sweep's rounds.
    ``top`` holds the 20 best-ranked articles.
    """
    malformed = spark.read.parquet(_set_aside(lg.malformed(), quarantine))
    stats = _stats(lg)
    stats.show()
    powers = Powers(lg.graph(), Scratch(spark, "rounds"))
    try:
        sweep = _write_sweep(spark, lg, sweep_path or scratch_folder(spark, "sweep-log"), powers)
        scores = powers.ranks(0.1, 35)
    finally:
        powers.release()
    return LinkRankResult(stats, sweep, _best_ranked(lg, scores, 20), malformed)


def link_rank_job(spark: SparkSession, folder: str, sweep_path: str | None = None) -> DataFrame:
    """The whole ranking job; returns its top 20 (see :func:`run_link_rank_job`)."""
    return run_link_rank_job(spark, LinkGraph.read(spark, folder), sweep_path).top


def rank_text_files(spark: SparkSession, articles: str, links: str, quarantine: str | None = None,
                    reset_prob: float = 0.1, max_iter: int = 35) -> DataFrame:
    """Rank every article of a link graph that is stored as two text files (or folders of them).

    Both texts are read once, in name order of their files, and kept as tables
    of numbered lines under the checkpoint root.  Lines without a tab are
    written to ``quarantine`` with their file and line number, and the largest
    out-degree and the number of vertex lines are printed.

    Returns ``(id, title, in_degree, out_degree, pagerank)`` per distinct article;
    degrees count repeated links and self-links between articles.
    """
    text, scratch = LinkGraph.from_text(spark, articles, links), Scratch(spark, "link-text")
    lg = LinkGraph(scratch.write(text.article_lines, "articles")[0], scratch.write(text.link_lines, "links")[0])
    _set_aside(lg.malformed(), quarantine)
    _stats(lg).show()
    numbered, g = _by_number(lg, scratch)
    ranks = ranking.pagerank_scores(g, reset_prob, max_iter).join(deg.vertex_degrees(g.vertices, g.edges), "id")
    return numbered.named(ranks, "id").join(lg.titles, "id").select("id", "title", "in_degree", "out_degree", "pagerank")


def scratch_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root for a job's output."""
    return f"{checkpoint_root(spark)}/graphloom/{name}-{uuid.uuid4().hex}"
