"""Build conversations from messages that quote each other.

A line that begins with ``>`` signs is quoted, and their number is its level.
Taking one sign off every quoted line of a reply gives the message it answers,
with that message's own quotes one level down.  Both texts are normalised and
hashed, and a join on the hash links reply and original.  When quotes were cut
at a deeper level, the two outermost levels are matched instead, so that an
answer as common as "Yes." is found in the right conversation.  If that fails
too, the outermost quoted passage alone is matched against what other messages
say outside their quotes.

Of several messages with the same text, a reply answers the latest one before it.
Messages are dealt into ranges of ids, and each range is searched by itself, so
a text that a third of all messages share is spread over tasks.  Everything is Spark
SQL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from graphloom.session import Scratch

#: Most messages in one range of ids, about.
RANGE_ROWS = 1 << 16

_SIGNS = r"^(?:> ?)*+"


def _level(line: Column) -> Column:
    return F.length(F.regexp_replace(F.regexp_extract(line, _SIGNS, 0), " ", ""))


def _hashed(lines: Column) -> Column:
    """Hash of lines without regard to case and white space; null without any text."""
    text = F.trim(F.regexp_replace(F.lower(F.array_join(lines, " ")), r"\s+", " "))
    return F.when(text != "", F.xxhash64(text, F.length(text)))


def parsed_quotes(messages: DataFrame, id_col: str = "message_id", text_col: str = "text") -> DataFrame:
    """Per message: its id, ``own_text`` without quotes, the deepest quote level
    ``levels``, and the hashes by which quotes are found."""
    lines = F.split(F.coalesce(F.col(text_col), F.lit("")), "\n")
    split = messages.select(
        F.col(id_col).alias("id"),
        F.transform(lines, lambda x: F.struct(_level(x).alias("level"), x.alias("line"))).alias("lines"),
    )

    def said(level: int) -> Column:
        kept = F.filter("lines", lambda x: x["level"] == level)
        return F.transform(kept, lambda x: F.regexp_replace(x["line"], _SIGNS, ""))

    def levels(first: int, last: int | None = None) -> Column:
        """Hash of the lines of these levels, counted from the first."""
        kept = F.filter("lines", lambda x: x["level"] >= first if last is None else x["level"].between(first, last))
        return _hashed(F.transform(
            kept, lambda x: F.concat_ws(" ", x["level"] - first, F.regexp_replace(x["line"], _SIGNS, ""))
        ))

    quotes = _hashed(said(1)).isNotNull()
    return split.select(
        "id", F.trim(F.array_join(said(0), "\n")).alias("own_text"),
        F.array_max(F.transform("lines", lambda x: x["level"])).alias("levels"),
        levels(0).alias("whole"), levels(0, 1).alias("near"), _hashed(said(0)).alias("own"),
        F.when(quotes, levels(1)).alias("quoted_whole"), F.when(quotes, levels(1, 2)).alias("quoted_near"),
        _hashed(said(1)).alias("quoted"),
    )


def _latest_originals(parsed: DataFrame, scratch: Scratch) -> DataFrame:
    """(id, parent) of the replies whose original is found: the latest earlier message
    with the whole quoted text, else with its two outermost levels, else with the
    outermost passage."""
    spark = parsed.sparkSession
    ways = [("whole", "quoted_whole"), ("near", "quoted_near"), ("own", "quoted")]
    ranges = max(int(spark.conf.get("spark.sql.shuffle.partitions")), parsed.count() // RANGE_ROWS + 1)
    # The partitions are in the order of ids, so their numbers are too.
    dealt, _ = scratch.write(
        parsed.select("id", *(c for way in ways for c in way)).repartitionByRange(ranges, "id").withColumn("range", F.spark_partition_id()),
        "ranges",
    )
    entries = dealt.select("id", "range", F.explode(F.array(*(
        F.struct(F.lit(i).alias("way"), F.col(column).alias("key"), F.lit(column == said).alias("original"))
        for i, (said, quoted) in enumerate(ways) for column in (said, quoted)
    ))).alias("e")).select("id", "range", "e.*").where("key is not null")
    said = F.when(F.col("original"), F.col("id"))
    group = ["way", "key", "range"]
    # A message that quotes its own words comes as a reply first, so it isn't its own original.
    so_far = Window.partitionBy(*group).orderBy("id", "original").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    replies = entries.withColumn("within", F.last(said, ignorenulls=True).over(so_far)).where("not original")
    ranges_before = Window.partitionBy("way", "key").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        entries.groupBy(*group).agg(F.max(said).alias("last"))
        .withColumn("before", F.last("last", ignorenulls=True).over(ranges_before)).where("before is not null").drop("last")
    )
    found = replies.join(carried, group, "left").withColumn("parent", F.coalesce("within", "before")).where("parent is not null")
    return found.groupBy("id").agg(F.min_by("parent", "way").alias("parent"))


def linked_messages(messages: DataFrame, id_col: str = "message_id", text_col: str = "text") -> DataFrame:
    """Messages in conversations, in the order of replies.

    Ids must grow with time, since a message only answers earlier ones.  Returns
    the id, ``parent_id`` (the latest message that it quotes, null if there is none),
    ``conversation_id`` (the first message above it), ``depth`` (replies from
    there), ``levels`` and ``own_text``.  Ordering by conversation_id, depth and
    id gives each conversation from its start.  Rows with a null id are left
    out, and of rows with the same id one is kept.
    """
    scratch = Scratch(messages.sparkSession, "quotations")
    parsed, _ = scratch.write(
        parsed_quotes(messages.where(F.col(id_col).isNotNull()), id_col, text_col).dropDuplicates(["id"]), "parsed"
    )
    links, _ = scratch.write(_latest_originals(parsed, scratch), "links")
    # Every round doubles how far a message looks up.  Only messages that are still
    # below another reply (``open``) take part in the next one.
    answers = links.select(F.col("id").alias("parent"), F.lit(True).alias("open"))
    step = links.join(answers, "parent", "left").select(
        "id", F.col("parent").alias("top"), F.lit(1).alias("depth"), F.coalesce("open", F.lit(False)).alias("open")
    )
    still_open = [F.count_if("open").alias("n")]
    current, left = scratch.write(step, "above", still_open)
    above = current.where("not open")
    while left["n"]:
        higher = above.union(current.where("open")).select(
            F.col("id").alias("top"), F.col("top").alias("next"), F.col("depth").alias("more"), F.col("open").alias("on")
        )
        step = current.where("open").join(higher, "top").select(
            "id", F.col("next").alias("top"), (F.col("depth") + F.col("more")).alias("depth"), F.col("on").alias("open")
        )
        current, left = scratch.write(step, "above", still_open)
        above = above.union(current.where("not open"))
    above = above.drop("open")
    return (
        parsed.select("id", "levels", "own_text").join(links, "id", "left").join(above, "id", "left")
        .select(F.col("id").alias(id_col), F.col("parent").alias("parent_id"), F.coalesce("top", "id").alias("conversation_id"),
                F.coalesce("depth", F.lit(0)).alias("depth"), "levels", "own_text")
    )
