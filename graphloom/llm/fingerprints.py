"""Document fingerprints that tell which paragraphs two versions differ in.

A fingerprint is an invertible Bloom lookup table (Goodrich and Mitzenmacher,
"Invertible Bloom Lookup Tables") of the digests of a document's paragraphs.
Each digest is added to one cell in each of three rows of cells; a cell holds
how many digests it got and their exclusive or.  Subtracting two tables cell by
cell leaves only the digests in which the documents differ, whatever they
share.  A cell left with a single digest gives it away; taking it out of its
other cells frees more, until all cells are empty.  If some stay filled, the
tables were too small for the difference, and wider ones are made from the
digests.

A paragraph counts as several, one for each sentence.  Of a sentence of more
than ``PARAGRAPH`` characters, every ``WORDS`` words count on their own, and so do
every ``PARAGRAPH`` characters of words much longer than that.

Tables are made and peeled as rows, one for each cell, in aggregates that need no
shuffle once the documents are partitioned by their keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graphloom.session import Scratch

PARAGRAPH = 60
WORDS = 8
#: Full stops, question and exclamation marks of several scripts.
STOPS = ".!?。！？।؟።"
#: Cells in each of the three rows of a fingerprint.
WIDTH = 64
#: How much wider the tables get after a later failure.
GROWTH = 4
#: Turns of peeling, each over one of the three rows of cells, before a table counts as too small.
TURNS = 9

#: Cells that one task sums at a time.
TASK_CELLS = 2_000_000

#: Places of figures that travel with the cells: digests peeled so far, those of both
#: documents together, and each peeled digest.
PEELED, TOTAL, FOUND = -1, -2, -3


def _let(value: str, name: str, body: str) -> str:
    """``body`` with ``name`` standing for ``value``, which is computed once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _digest(high: str) -> str:
    """A 32-bit hash with a check of itself in the lower half."""
    return f"(shiftleft({high}, 32) | (xxhash64({high}) & 4294967295L))"


def paragraph_digests(text: str) -> Column:
    """The distinct digests of a text's paragraphs, from an SQL expression."""
    blank = "' \\t\\r\\n'"
    sentences = f"split(coalesce({text}, ''), '(?<=[{STOPS}\\\\n])(?![{STOPS}])')"
    whole = f"filter(transform({sentences}, u -> trim(BOTH {blank} FROM u)), u -> u <> '')"
    phrases = _let("split(u, ' ')", "w", f"transform(sequence(0, size(w) - 1, {WORDS}), i -> array_join(slice(w, i + 1, {WORDS}), ' '))")
    pieces = f"transform(sequence(1, length(p), {PARAGRAPH}), i -> substring(p, i, {PARAGRAPH}))"
    short = f"flatten(transform({phrases}, p -> if(length(p) <= {2 * PARAGRAPH}, array(p), {pieces})))"
    units = f"flatten(transform({whole}, u -> if(length(u) <= {PARAGRAPH}, array(u), {short})))"
    high = "shiftrightunsigned(xxhash64(unit), 32)"
    return F.expr(f"array_distinct(transform({units}, unit -> {_digest(high)}))")


def _cell(digest: Column, row, width: Column) -> Column:
    row = F.lit(row) if isinstance(row, int) else row
    return (F.pmod(F.xxhash64(digest, row), width) + row * width).cast("int")


def _summed(rows: DataFrame, by: list[str]) -> DataFrame:
    """One row for each cell that is not empty."""
    sums = rows.groupBy(*by, "cell", "digest").agg(F.sum("n").alias("n"), F.bit_xor("x").alias("x"))
    return sums.where("cell < 0 or n <> 0 or x <> 0")


def _table(rows: DataFrame, by: list[str], digests: Column, sign: Column) -> DataFrame:
    """The cells of the digests in an array column, and their number under TOTAL.

    ``by`` names the keys and ``width``.
    """
    # A null in front stands for the document itself.
    each = rows.select(*by, sign.alias("sign"), F.size(digests).alias("many"), F.explode(F.concat(F.array(F.lit(None).cast("bigint")), digests)).alias("d"))
    placed = each.select("*", F.explode(F.when(F.col("d").isNull(), F.array(F.lit(0))).otherwise(F.array(*map(F.lit, range(3))))).alias("row"))
    known = F.col("d").isNotNull()
    return _summed(placed.select(
        *by, F.when(known, _cell(F.col("d"), F.col("row"), F.col("width"))).otherwise(TOTAL).alias("cell"), F.lit(0).cast("bigint").alias("digest"),
        F.when(known, F.col("sign")).otherwise(F.col("many")).cast("bigint").alias("n"), F.coalesce("d", F.lit(0)).alias("x")), by)


def fingerprints(docs: DataFrame, keys: list[str], column: str, width: int = WIDTH) -> DataFrame:
    """Columns ``keys`` and ``fingerprint`` of the documents whose digests are in an array column.

    The fingerprint is text: the number of digests, then place, count and
    contents of each filled cell, in hexadecimal.  ``keys`` must be unique, and the
    first of them tells documents apart, as rows are partitioned by it.
    """
    names = [f"k{i}" for i in range(len(keys))]
    rows = docs.select(*[F.col(k).alias(n) for k, n in zip(keys, names, strict=True)], F.lit(width).alias("width"), F.col(column).alias("d"))
    cells = _table(rows.repartition(names[0]), [*names, "width"], F.col("d"), F.lit(1))
    text = F.when(F.col("cell") == TOTAL, F.hex("n")).otherwise(F.concat_ws(":", F.hex("cell"), F.hex("n"), F.hex("x")))
    listed = F.array_sort(F.collect_list(F.struct("cell", text.alias("text"))))
    return cells.groupBy(*names).agg(F.array_join(listed["text"], ",").alias("fingerprint")).select(
        *[F.col(n).alias(k) for k, n in zip(keys, names, strict=True)], "fingerprint")


def _stored(rows: DataFrame, by: list[str]) -> DataFrame:
    """The cells of the fingerprint ``a``, less those of ``b``."""
    sides = F.explode(F.array(F.struct(F.col("a").alias("text"), F.lit(1).alias("sign")), F.struct(F.col("b").alias("text"), F.lit(-1).alias("sign"))))
    each = rows.select(*by, sides.alias("side")).select(*by, "side.sign", F.explode(F.split("side.text", ",")).alias("text"))
    cell, n, x = (F.conv(F.split_part("text", F.lit(":"), F.lit(i)), 16, -10).cast("bigint") for i in (1, 2, 3))
    whole = F.instr("text", ":") > 0
    return _summed(each.select(
        *by, F.when(whole, cell).otherwise(TOTAL).cast("int").alias("cell"), F.lit(0).cast("bigint").alias("digest"),
        F.when(whole, n * F.col("sign")).otherwise(cell).alias("n"), F.when(whole, x).otherwise(0).alias("x")), by)


def _peeled(cells: DataFrame, by: list[str], digests: bool) -> DataFrame:
    """``by``, ``likeness``, ``removed`` and ``added`` after peeling the difference of two tables.

    A turn takes the digests that are alone in a cell of one row out of the
    other two; in one row, no digest is met twice.  The results are null where
    cells stay filled.
    """
    high = F.shiftrightunsigned("x", 32)
    nothing = F.lit(0).cast("bigint")

    def entry(cell, digest, n, x):
        return F.struct(F.lit(cell).cast("int").alias("cell") if isinstance(cell, int) else cell.alias("cell"), digest.alias("digest"), n.alias("n"), x.alias("x"))

    for turn in range(TURNS):
        row = turn % 3
        alone = (F.col("cell") >= 0) & (F.floor(F.col("cell") / F.col("width")) == row) & (F.abs("n") == 1) & (
            F.col("x") == F.shiftleft(high, 32).bitwiseOR(F.xxhash64(high).bitwiseAND(F.lit(4294967295))))
        taken = [entry(_cell(F.col("x"), other, F.col("width")), nothing, -F.col("n"), F.col("x")) for other in range(3) if other != row]
        taken.append(entry(PEELED, nothing, F.lit(1).cast("bigint"), nothing))
        if digests:
            taken.append(entry(FOUND, F.col("x"), F.col("n"), nothing))
        same = F.array(entry(F.col("cell"), F.col("digest"), F.col("n"), F.col("x")))
        cells = _summed(cells.select(*by, F.explode(F.when(alone, F.array(*taken)).otherwise(same)).alias("e")).select(*by, "e.*"), by)
    total, peeled = (F.coalesce(F.sum(F.when(F.col("cell") == at, F.col("n"))), F.lit(0)) for at in (TOTAL, PEELED))
    solved = F.max("cell") < 0
    lists = [F.when(solved, F.collect_list(F.when((F.col("cell") == FOUND) & (F.col("n") == sign), F.col("digest")))).alias(name)
             for name, sign in (("removed", 1), ("added", -1))] if digests else []
    return cells.groupBy(*by).agg(F.when(solved, F.when(total == 0, 1.0).otherwise((total - peeled) / total)).alias("likeness"), *lists)


def compare_fingerprints(pairs: DataFrame, keys: list[str], a: str, b: str, width: int = WIDTH, digests: bool = True) -> DataFrame:
    """What two stored fingerprints of ``width``, in the columns ``a`` and ``b``, tell about their documents.

    Returns ``keys``, ``likeness`` (the share of all digests that both have, 1 for
    two texts without paragraphs) and, with ``digests``, ``removed`` and
    ``added``: those that only the first or only the second has.  They are null
    if the documents differ in more than the tables can tell apart.
    """
    names = [f"k{i}" for i in range(len(keys))]
    rows = pairs.select(*[F.col(k).alias(n) for k, n in zip(keys, names, strict=True)], F.lit(width).alias("width"), F.col(a).alias("a"), F.col(b).alias("b"))
    by = [*names, "width"]
    found = _peeled(_stored(rows.repartition(names[0]), by), by, digests)
    return found.select(*[F.col(n).alias(k) for k, n in zip(keys, names, strict=True)], "likeness", *(["removed", "added"] if digests else []))


def compare(pairs: DataFrame, keys: list[str], scratch: Scratch, digests: bool = True) -> DataFrame:
    """As :func:`compare_fingerprints`, with a result for every pair.

    ``pairs`` holds the digests of the two versions as arrays ``a`` and ``b``.  A
    pair gets tables with three cells for each digest of both, in which even
    texts that share nothing are told apart after a few turns.  The few pairs
    whose tables stay filled get wider ones until all are resolved.
    """
    names = [f"k{i}" for i in range(len(keys))]
    by, turn, done = [*names, "width"], 0, []
    waiting = pairs
    # Digests take little room, but each becomes three cells of several columns.
    many = pairs.agg(F.sum(F.size("a").cast("long") + F.size("b"))).first()[0] or 0
    parts = max(int(scratch.spark.conf.get("spark.sql.shuffle.partitions")), 3 * many // TASK_CELLS + 1)
    while True:
        width = (F.greatest(F.lit(8), F.size("a") + F.size("b")) * GROWTH**turn).cast("int")
        rows = waiting.select(*[F.col(k).alias(n) for k, n in zip(keys, names, strict=True)], width.alias("width"), "a", "b")
        sides = rows.repartition(parts, names[0]).select(*by, F.explode(F.array(
            F.struct(F.col("a").alias("d"), F.lit(1).alias("sign")), F.struct(F.col("b").alias("d"), F.lit(-1).alias("sign")))).alias("side"))
        found = _peeled(_table(sides, by, F.col("side.d"), F.col("side.sign")), by, digests)
        columns = ["likeness", *(["removed", "added"] if digests else [])]
        table, seen = scratch.write(
            found.select(*[F.col(n).alias(k) for k, n in zip(keys, names, strict=True)], *columns), f"compared-{turn}",
            [F.count_if(F.col("likeness").isNull()).alias("left")])
        done.append(table.where("likeness is not null"))
        if not seen["left"]:
            break
        waiting, turn = pairs.join(table.where("likeness is null").select(*keys), keys, "left_semi"), turn + 1
    out = done[0]
    for more in done[1:]:
        out = out.union(more)
    return out
