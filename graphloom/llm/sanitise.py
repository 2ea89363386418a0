"""Information-theoretic sanitisation of personal data.

E-mail addresses, IP addresses, card numbers and phone numbers are found by
pattern.  They are the protected entities.  Words that keep company with one
of them can give it away even after it is masked, so the corpus says how much:

* The disclosure of entity e by word w is their pointwise mutual information
  over the information of e, ``log(n_ew N / (n_e n_w)) / log(N / n_e)``, where
  N is the number of different texts, n_e those with e, n_w those with w and n_ew
  those with both.  It is 1 if w occurs only in texts with e (Sanchez and Batet,
  "C-sanitized: a privacy model for document redaction and sanitization").
* Few common texts may be chance, so the disclosure is multiplied by
  ``n_ew / (n_ew + DISCOUNT)``.
* The words inside an e-mail address name its owner, so each is an entity too.  The
  same word beside the address discloses it as far as the word is rare elsewhere.
  That is no chance meeting, so one text is enough.

Words that disclose more than ``generalise`` are replaced by a general term in
every document, those above ``remove`` are removed.  Everything is Spark SQL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graphloom.session import Scratch

#: Kinds in the order in which spans are listed.
KINDS = ("email", "ip", "card", "phone", "term")

# ``\G`` and the lookbehind let a match begin only where a run of its first
# characters does, or where the last match ended.  That is where the leftmost
# match begins, and a long run is not tried again from each of its characters.
_LOCAL = "A-Za-z0-9._%+-"
EMAIL = rf"(?:\G|(?<![{_LOCAL}]))[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
#: A whole chain of digits with single spaces or hyphens between them, of 13 to 19 digits.
CARD = r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){12,18}(?![0-9]|[ -][0-9])"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"

_SPAN = "array<struct<start:int,stop:int,value:string>>"

#: Texts added to the common ones of a word and an entity when their disclosure is discounted.
DISCOUNT = 0.5

#: Bits for each document with terms in the bitmap of their ids, and bits of one row of it.
_BITS, _BITMAP = 8, 1 << 15


def _quoted(pattern: str) -> str:
    return "'" + pattern.replace("\\", "\\\\").replace("'", "\\'") + "'"


def matches(text: str, pattern: str) -> Column:
    """Start, end (code points, end exclusive) and value of all matches.

    Both arguments are SQL expressions.  The texts between the matches and the
    matches themselves, one after the other, give the positions.
    """
    return F.expr(f"""
        case when {text} rlike {pattern} then transform(array(struct(
            split({text}, {pattern}, -1) as gaps, regexp_extract_all({text}, {pattern}, 0) as hits)), both -> aggregate(
                sequence(0, size(both.hits) - 1),
                struct(0 as at, cast(array() as {_SPAN}) as spans),
                (done, i) -> struct(
                    done.at + length(both.gaps[i]) + length(both.hits[i]) as at,
                    cast(concat(done.spans, array(struct(
                        done.at + length(both.gaps[i]) as start,
                        done.at + length(both.gaps[i]) + length(both.hits[i]) as stop,
                        both.hits[i] as value))) as {_SPAN}) as spans),
                done -> done.spans))[0]
        else cast(array() as {_SPAN}) end""")


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(value: Column) -> Column:
    doubled = F.transform(
        F.split(F.reverse(_digits(value)), ""),
        lambda c, i: F.when(i % 2 == 0, c.cast("int")).otherwise(
            c.cast("int") * 2 - F.when(c.cast("int") > 4, 9).otherwise(0)
        ),
    )
    return F.aggregate(doubled, F.lit(0), lambda a, b: a + F.coalesce(b, F.lit(0))) % 10 == 0


def _labelled(kind: str, spans: Column) -> Column:
    return F.transform(
        spans, lambda s: F.struct(F.lit(kind).alias("kind"), s["start"].alias("start"), s["stop"].alias("stop"), s["value"].alias("value"))
    )


def base_spans(text: str = "text") -> Column:
    """Personal data found by pattern: array of (kind, start, stop, value) by kind, then start."""
    ip_parts = rf"^{_BYTE}\.{_BYTE}\.{_BYTE}\.{_BYTE}$"
    return F.concat(
        _labelled("email", matches(text, _quoted(EMAIL))),
        _labelled("ip", F.filter(matches(text, _quoted(IP)), lambda s: s["value"].rlike(ip_parts))),
        _labelled("card", F.filter(matches(text, _quoted(CARD)), lambda s: _luhn(s["value"]))),
        _labelled("phone", F.filter(matches(text, _quoted(PHONE)), lambda s: F.length(_digits(s["value"])).between(9, 15))),
    )


def _words(text: Column) -> Column:
    """The distinct runs of letters and digits, in lower case."""
    return F.array_remove(F.array_distinct(F.split(F.lower(text), r"[^\p{L}\p{N}]+")), "")


def _different(texts: DataFrame, scratch: Scratch) -> DataFrame:
    """One row of each text that isn't null.  Only texts with copies are moved."""
    rows = texts.where("text is not null").select("text", F.struct(F.xxhash64("text"), F.length("text")).alias("hash"))
    copied, _ = scratch.write(rows.groupBy("hash").agg(F.count("hash").alias("n")).where("n > 1").select("hash"), "copied")
    return rows.join(copied, "hash", "left_anti").union(rows.join(copied, "hash", "left_semi").dropDuplicates(["hash"])).select("text")


def _disclosure(together: Column, holders: Column, documents: Column, total: Column) -> Column:
    return F.log(together * total / (holders * documents)) / F.log(F.greatest(total / holders, F.lit(2.0)))


def disclosing_terms(texts: DataFrame, scratch: Scratch, generalise: float) -> DataFrame:
    """(id, terms) of the documents that hold a disclosing term.

    ``terms`` is an array of (term, disclosure).
    """
    different = _different(texts, scratch)
    found = different.withColumn("found", base_spans()).where("size(found) > 0")
    addresses = F.filter("found", lambda e: e["kind"] == "email")
    beside = found.select(
        F.array_distinct(F.transform("found", lambda e: F.concat_ws(":", e["kind"], F.lower(e["value"])))).alias("entities"),
        _words(F.array_join(F.transform(addresses, lambda e: F.substring_index(e["value"], "@", 1)), " ")).alias("names"),
        _words(F.expr("aggregate(found, text, (rest, e) -> replace(rest, e.value, ' '))")).alias("terms"),
    )
    holders, _ = scratch.write(beside, "holders")
    discount = F.col("together") / (F.col("together") + DISCOUNT)
    # Without the discount no disclosure is above 1, and no word meets an entity in
    # more texts than the entity has.  Most entities drop out here.
    recurring, _ = scratch.write(
        holders.select(F.explode("entities").alias("entity")).groupBy("entity").agg(F.count("entity").alias("holders"))
        .where(F.col("holders") / (F.col("holders") + DISCOUNT) >= generalise), "recurring"
    )
    company = (
        holders.select(F.explode("entities").alias("entity"), "terms").join(recurring, "entity")
        .select("entity", "holders", F.explode("terms").alias("term"))
        .groupBy("entity", "holders", "term").agg(F.count("term").alias("together")).where(discount >= generalise)
        .select("term", "together", "holders", discount.alias("weight"))
    )
    names = holders.select(F.explode("names").alias("term"), F.lit(0).alias("beside")).union(
        holders.select(F.explode(F.array_intersect("names", "terms")), F.lit(1))
    ).groupBy("term").agg(F.count_if(F.col("beside") == 1).alias("together"), F.count_if(F.col("beside") == 0).alias("holders"))
    pairs, _ = scratch.write(company.union(names.where("together > 0").withColumn("weight", F.lit(1.0))), "pairs")
    words = texts.select("id", F.explode(_words(F.col("text"))).alias("term"))
    spread = different.select(F.explode(_words(F.col("text"))).alias("term")).groupBy("term").agg(F.count("term").alias("documents"))
    total = F.lit(float(max(different.count(), 2)))
    disclosure = F.col("weight") * _disclosure(F.col("together"), F.col("holders"), F.col("documents"), total)
    strong, _ = scratch.write(
        pairs.join(spread, "term").withColumn("disclosure", disclosure).where(F.col("disclosure") >= generalise)
        .groupBy("term").agg(F.max("disclosure").alias("disclosure")), "terms",
    )
    by_document = words.join(strong, "term").groupBy("id").agg(
        F.sort_array(F.collect_list(F.struct("term", "disclosure"))).alias("terms")
    )
    out, _ = scratch.write(by_document, "documents")
    for table in (holders, recurring, strong, pairs):
        scratch.release(table)
    return out


def _with_terms(docs: DataFrame, id_col: str, terms: DataFrame, scratch: Scratch) -> DataFrame:
    """``docs`` with the terms of each, null where it has none.

    ``terms`` grows with the documents, so the join may move rows with their texts.
    A bitmap of hashed ids tells nearly all documents without terms, which stay in place.
    """
    bits = F.lit(_BITS * max(terms.count(), 1))

    def place(column: str) -> Column:
        return F.pmod(F.xxhash64(column), bits)

    marks, _ = scratch.write(
        terms.select(place("_term_id").alias("_place")).groupBy(F.expr(f"_place div {_BITMAP}").alias("_part"))
        .agg(F.bitmap_construct_agg(F.col("_place") % _BITMAP).alias("_marks")), "marks")
    known = docs.withColumn("_place", place(id_col)).withColumn("_part", F.expr(f"_place div {_BITMAP}")).join(F.broadcast(marks), "_part", "left")
    byte = F.conv(F.hex(F.expr(f"substring(_marks, cast(_place % {_BITMAP} div 8 as int) + 1, 1)")), 16, 10).cast("int")
    marked = F.coalesce(F.getbit(byte, (F.col("_place") % 8).cast("int")) == 1, F.lit(False))
    some, none = (known.where(rows).select(*docs.columns) for rows in (marked, ~marked))
    joined = some.join(terms, F.col(id_col) == F.col("_term_id"), "left")
    return joined.unionByName(none, allowMissingColumns=True)


def sanitised(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    generalise: float = 0.7, remove: float = 0.95,
) -> DataFrame:
    """All columns of ``docs`` with ``spans`` and ``sanitised_text`` added.

    ``spans`` holds (kind, start, stop, value) by kind as in ``KINDS``, then by
    start, in code points of the text with the end exclusive.  Disclosing terms
    that overlap personal data are left to it.  In the text, personal data
    becomes ``[EMAIL]``, ``[IP]``, ``[CARD]`` or ``[PHONE]``, a general term is
    ``[NUMBER]`` or ``[WORD]``, and removed terms leave nothing.  A null text
    has no spans and stays null.  Columns of ``docs`` with the names of the two
    new ones are replaced.
    """
    scratch = Scratch(docs.sparkSession, "sanitise")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    terms = disclosing_terms(texts, scratch, generalise)
    terms = terms.select(F.col("id").alias("_term_id"), F.col("terms").alias("_terms"))
    joined = _with_terms(docs.drop("spans", "sanitised_text").withColumn("_text", F.col(text_col)), id_col, terms, scratch)
    pattern = (
        "concat('(?iu)(?<![\\\\p{L}\\\\p{N}])(?:', array_join(transform(_terms, t -> t.term), '|'), ')(?![\\\\p{L}\\\\p{N}])')"
    )
    beside = F.when(F.col("_terms").isNotNull(), F.filter(
        _labelled("term", matches("_text", pattern)),
        lambda t: ~F.exists("_base", lambda b: (b["start"] < t["stop"]) & (t["start"] < b["stop"])),
    ))
    marked = (
        joined.withColumn("_base", F.coalesce(base_spans("_text"), F.array()))
        .withColumn("spans", F.when(F.col("_terms").isNull(), F.col("_base")).otherwise(F.concat("_base", beside)))
    )
    label = f"""case when s.kind <> 'term' then concat('[', upper(s.kind), ']')
        when exists(_terms, t -> t.term = lower(s.value) and t.disclosure >= {remove}) then ''
        when s.value rlike '^[0-9]+$' then '[NUMBER]' else '[WORD]' end"""
    clean = F.expr(f"""
        case when size(spans) = 0 then _text else aggregate(
            array_sort(transform(spans, s -> struct(s.start as start, s.stop as stop, {label} as label))),
            struct(0 as at, '' as text),
            (done, s) -> case when s.stop <= done.at then done else struct(
                s.stop as at,
                concat(done.text, substring(_text, done.at + 1, greatest(s.start - done.at, 0)), s.label) as text) end,
            done -> concat(done.text, substring(_text, done.at + 1))) end""")
    return marked.withColumn("sanitised_text", clean).drop("_text", "_term_id", "_terms", "_base")


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")


def personal_data(spark, folder: str) -> DataFrame:
    """Spans of personal data and disclosing terms in all documents."""
    found = sanitised(spark.read.parquet(f"{folder}/documents.parquet"))
    counts = [F.expr(f"cast(size(filter(spans, s -> s.kind = '{kind}')) as long)").alias(f"n_{kind}") for kind in KINDS]
    base = F.filter("spans", lambda s: s["kind"] != "term")
    return found.select(
        "doc_id", *counts[:4], F.sha2(_listed(base).cast("binary"), 256).alias("base_sha256"),
        _listed(F.col("spans")).alias("spans"), counts[4],
        F.sha2(F.coalesce("sanitised_text", F.lit("")).cast("binary"), 256).alias("sanitised_sha256"),
    )
