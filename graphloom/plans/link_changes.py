"""What changed between two dumps of a link graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.ranking import pagerank_scores
from .link_graph import LinkGraph, scratch_folder


def link_changes(old: LinkGraph, new: LinkGraph) -> DataFrame:
    """``(src, dst, change)``: links between articles in only one of the dumps.

    ``change`` is ``added`` or ``removed``.  Repeated links count once.  A link
    also comes or goes with the article at either end.
    """
    sides = [lg.rank_graph().edges.select("src", "dst", F.lit(bit).alias("dumps")) for bit, lg in ((1, old), (2, new))]
    found = sides[0].union(sides[1]).groupBy("src", "dst").agg(F.bit_or("dumps").alias("dumps")).where("dumps < 3")
    return found.select("src", "dst", F.when(F.col("dumps") == 2, "added").otherwise("removed").alias("change"))


def refresh_link_graph(old: LinkGraph, new: LinkGraph, out: str | None = None, reset_prob: float = 0.1,
                       max_iter: int = 35) -> DataFrame:
    """Take in a new dump: list the links that changed and how each article's rank moved.

    Writes ``<out>/links/change=added`` and ``<out>/links/change=removed`` (src,
    dst), and ``<out>/malformed`` (dump, file, line_no, line) with the lines
    without a tab.  ``out`` is a fresh folder under the checkpoint root if it is
    not given.

    Returns ``(id, title, old_pagerank, new_pagerank, links_added,
    links_removed)`` for every article of either dump.  A rank is null where
    that dump lacks the article.  The title is the new one if there is one.
    The last two count the changed links that leave the article.
    """
    spark = new.article_lines.sparkSession
    out = out or scratch_folder(spark, "link-refresh")
    bad = [lg.malformed().withColumn("dump", F.lit(name)) for name, lg in (("old", old), ("new", new))]
    bad[0].unionByName(bad[1]).select("dump", "file", "line_no", "line").write.mode("overwrite").parquet(f"{out}/malformed")
    link_changes(old, new).write.mode("overwrite").partitionBy("change").parquet(f"{out}/links")
    changed = spark.read.schema("src string, dst string, change string").parquet(f"{out}/links")
    counts = changed.groupBy(F.col("src").alias("id")).agg(
        F.count_if(F.col("change") == "added").alias("links_added"), F.count_if(F.col("change") == "removed").alias("links_removed"))

    def ranked(lg: LinkGraph, name: str) -> DataFrame:
        scores = pagerank_scores(lg.graph(), reset_prob, max_iter).withColumnRenamed("pagerank", f"{name}_pagerank")
        return lg.titles.withColumnRenamed("title", f"{name}_title").join(scores, "id")

    both = ranked(old, "old").join(ranked(new, "new"), "id", "full").join(counts, "id", "left")
    title = F.when(F.col("new_pagerank").isNotNull(), F.col("new_title")).otherwise(F.col("old_title"))
    return both.select("id", title.alias("title"), "old_pagerank", "new_pagerank",
                       *[F.coalesce(c, F.lit(0)).alias(c) for c in ("links_added", "links_removed")])
