"""Corpus operators against brute force, on small tables made up for the tests."""

import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from graphloom.llm import decontaminate, fingerprints, licences, packing, quality, quotations, sanitise, similar_sets
from graphloom.llm import token_counts, token_files
from graphloom.llm.encoding import tokenizer_file
from graphloom.session import Scratch

BYTES, WORDS = "byte_bpe_50k.json", "word_bpe_49k.json"
ODD = ["", None, " ", "one", "two  spaces here", "tab\tand\nlines\n\n", "Été, ça va.  x", "a" * 5000, "same text", "same text", "a <|endoftext|> b <|STARTOFTEXT|>.", " leads\n"]


def prose(rng, n):
    return " ".join(rng.choice(["river", "stone", "light", "Wind", "over", "under", "tree", "cloud,", "rain."]) + str(rng.randrange(40)) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    out = list(ODD)
    for _ in range(25):
        words = prose(rng, rng.randrange(3, 160)).split()
        out.append(" ".join(words))
        for edits in (1, 2, 4, 8):
            copy = list(words)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = f"new{rng.randrange(999)}"
            out.append(" ".join(copy))
    return out


@pytest.fixture(scope="module")
def docs(spark, texts):
    # A column whose name an operator might use itself.
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, id string").repartition(3)


def token_ids(name, text):
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def shingles(text, size=5):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def test_near_copies_match_all_pairs(docs, texts):
    sets = [shingles(t) for t in texts]
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in similar_sets.similar_groups(docs).collect()}
    assert got == {i: (len(s), group[i]) for i, s in enumerate(sets)}


def test_leaked_items_match_all_pairs(spark, docs, texts):
    items = [(1, " ".join(texts[len(ODD)].split()[2:40])), (2, "too short"), (3, None), (4, "never seen words in any of these documents"),
             (5, " ".join(texts[len(ODD)].split()[:3]).upper()), (6, "same"), (7, " ")]
    found = decontaminate.leaked_items(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    want = set()
    for item, text in items:
        size = min(5, len((text or "").split()))
        wanted = shingles(text, size)
        want |= {(i, item) for i, t in enumerate(texts) if wanted and 100 * len(wanted & shingles(t, size)) >= 80 * len(wanted)}
    assert {item for _, item in want} == {1, 5, 6} and {(r["doc_id"], r["item_id"]) for r in found} == want


def test_fingerprints_recover_differing_paragraphs(spark):
    lines = [f"Paragraph number {i} stands here." for i in range(300)]
    rows = [(1, "\n".join(lines), "\n".join(lines[:150] + ["other"])), (2, None, ""), (3, "same\nlines", "lines\nsame"), (4, "a\nb", "a\nc")]
    table = spark.createDataFrame(rows, "id long, x string, y string")
    pairs = table.select("id", fingerprints.paragraph_digests("x").alias("a"), fingerprints.paragraph_digests("y").alias("b"))
    scratch = Scratch(spark, "test")
    got = {r["id"]: r for r in fingerprints.compare(pairs, ["id"], scratch).collect()}
    for row in pairs.collect():
        r = got[row["id"]]
        assert (set(r["removed"]), set(r["added"])) == (set(row["a"]) - set(row["b"]), set(row["b"]) - set(row["a"]))
    assert [got[i]["likeness"] for i in (2, 3, 4)] == [1.0, 1.0, 0.5]


def test_half_changed_texts_without_full_stops_stay_alike(spark):
    words = [" ".join(f"{w}{i}" for i in range(n)) for w, n in (("word", 400), ("word", 25))]
    texts = [*words, "".join(map(chr, range(0x4E00, 0x4E00 + 600))), "".join(chr(0x4E00 + i) + "。" * (i % 9 == 8) for i in range(90))]
    rows = [(i, t, t[: len(t) // 2] + " other" * 20) for i, t in enumerate(texts)]
    pairs = spark.createDataFrame(rows, "id long, x string, y string").select(
        "id", fingerprints.paragraph_digests("x").alias("a"), fingerprints.paragraph_digests("y").alias("b"))
    got = {r["id"]: r["likeness"] for r in fingerprints.compare(pairs, ["id"], Scratch(spark, "test")).collect()}
    assert len(got) == 4 and all(0.2 < x < 0.8 for x in got.values()), got


def test_personal_data_is_found_and_masked(spark):
    # Made-up addresses and numbers.
    rows = [(i, f"{w} quandary{i} of Zanzibert a{i}b wrote to jo@example.com today{i}") for i, w in enumerate("abcd")]
    rows += [(10 + i, f"plain text number {i}") for i in range(60)]
    rows += [(90, None), (91, "x@y.org_z@w.net 1.2.3.4 1.2.3.400, 4111 1111 1111 1111 +1 (614) 555-8001"), (92, "Zanzibert again")]
    got = {r["doc_id"]: r for r in sanitise.sanitised(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    spans = [(s["kind"], s["value"]) for s in got[91]["spans"]]
    assert spans == [("email", "x@y.org"), ("email", "_z@w.net"), ("ip", "1.2.3.4"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (614) 555-8001")]
    assert got[91]["sanitised_text"] == "[EMAIL][EMAIL] [IP] 1.2.3.400, [CARD] [PHONE]"
    assert "zanzibert" not in got[92]["sanitised_text"].lower()
    assert got[90]["spans"] == [] and got[90]["sanitised_text"] is None
    assert got[10]["sanitised_text"] == "plain text number 0"


def test_disclosing_words_count_anywhere_in_a_text(spark):
    # Made-up address and name, far from each other in two texts.
    texts = [f"Zanzibert {w} " + "plain text " * 20 + "jo@example.com" for w in ("once", "twice")] + [f"plain text number {i}" for i in range(100)]
    got = [r["sanitised_text"] for r in sanitise.sanitised(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()]
    assert [t.split()[:2] for t in got[:2]] == [["[WORD]", "once"], ["[WORD]", "twice"]] and got[2:] == texts[2:]


def test_names_inside_an_address_disclose_it(spark):
    # Made-up names and addresses: one is short, and one is a common word.
    texts = ["Ask Li Vandermoor, li.vandermoor@example.com, or plain text.", "text about plain.text@example.com"]
    texts += [f"plain text number {i}" for i in range(100)]
    rows = sanitise.sanitised(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r["sanitised_text"] for r in rows] == ["Ask  , [EMAIL], or plain text.", "text about [EMAIL]", *texts[2:]]


def test_copies_do_not_hide_disclosing_words(spark):
    # Made-up address and name: three texts, each copied 50 times.
    texts = [f"{w} Zanzibert wrote to jo@example.com" for w in ("once", "twice", "often")] * 50 + [f"plain text number {i}" for i in range(100)]
    rows = sanitise.sanitised(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert len(rows) == 250 and not any("Zanzibert" in r["sanitised_text"] for r in rows)


def test_counts_after_edits_match_a_full_count(spark, docs, texts):
    rng = random.Random(5)
    edits = [(i, s := rng.randrange(0, len(t or "") + 1), s + rng.randrange(0, 30), rng.choice([" new words", "", "\n", "x", " "]))
             for i, t in enumerate(texts) for _ in range(rng.randrange(3))]
    path = tokenizer_file(BYTES)
    trees = token_counts.segment_trees(docs, path)
    changes = spark.createDataFrame(edits, "doc_id long, start long, end long, replacement string")
    for row in token_counts.recount(docs, trees, changes, path).collect():
        text = texts[row["doc_id"]] or ""
        limit = len(text)
        for _, start, end, new in sorted((e for e in edits if e[0] == row["doc_id"]), reverse=True):
            start = min(start, limit)
            text, limit = text[:start] + new + text[max(min(end, limit), start):], start
        assert (row["edited_n_chars"], row["edited_n_tokens"]) == (len(text), len(token_ids(BYTES, text)))


def test_replies_are_linked_through_quotes(spark):
    # Made-up mail.
    rows = [(1, "Shall we meet?"), (2, "Yes.\n> Shall we meet?"), (3, "When?\n> Yes.\n> > Shall we meet?"), (4, "No.\n> shall  we MEET?"),
            (5, None), (6, "> Never said"), (7, "Noon.\n>> Yes.\n> When?")]
    got = {r["message_id"]: r for r in quotations.linked_messages(spark.createDataFrame(rows, "message_id long, text string")).collect()}
    assert {i: r["parent_id"] for i, r in got.items()} == {1: None, 2: 1, 3: 2, 4: 1, 5: None, 6: None, 7: 3}
    assert (got[7]["conversation_id"], got[7]["depth"], got[7]["own_text"]) == (1, 3, "Noon.")


def test_cut_quotes_are_told_apart_by_their_context(spark):
    # Made-up mail: two messages say "Yes.", and the last reply has lost the deepest quote.
    rows = [(10, "Alpha?"), (11, "Yes.\n> Alpha?"), (12, "Beta?"), (13, "Really?\n> Beta?"),
            (14, "Yes.\n> Really?\n> > Beta?"), (15, "Good.\n> Yes.\n> > Really?")]
    got = quotations.linked_messages(spark.createDataFrame(rows, "message_id long, text string")).collect()
    assert {r["message_id"]: r["parent_id"] for r in got} == {10: None, 11: 10, 12: None, 13: 12, 14: 13, 15: 14}


def test_replies_answer_the_latest_message_with_the_quoted_text(spark):
    # Made-up mail: every conversation opens with the same greeting, and one message repeats what it quotes.
    rows = [row for i in range(0, 400, 2) for row in ((i, "Hi"), (i + 1, f"Question {i}?\n> Hi"))]
    rows += [(900, "Late?\n> Hi"), (901, "Hi\n> Hi"), (902, "So?\n> Question 0?\n> > Hi")]
    got = quotations.linked_messages(spark.createDataFrame(rows, "message_id long, text string").repartition(5)).collect()
    want = {i: i - 1 if i % 2 else None for i in range(400)} | {900: 398, 901: 398, 902: 1}
    assert {r["message_id"]: r["parent_id"] for r in got} == want


def test_long_conversations_reach_their_first_message(spark):
    # Made-up mail: each message answers the one before.
    rows = [(0, "word 0")] + [(i, f"word {i}\n> word {i - 1}") for i in range(1, 23)]
    got = quotations.linked_messages(spark.createDataFrame(rows, "message_id long, text string")).collect()
    assert sorted((r["message_id"], r["conversation_id"], r["depth"]) for r in got) == [(i, 0, i) for i in range(23)]


def test_token_files_round_trip(spark, docs, texts, tmp_path):
    token_files.write_token_files(docs, str(tmp_path / "ids"), tokenizer_file(BYTES))
    got = token_files.read_token_files(spark, str(tmp_path / "ids")).orderBy("doc_id").collect()
    start = 0
    for row, text in zip(got, texts, strict=True):
        ids = [*token_ids(BYTES, text), 2]
        assert tuple(row)[1:] == (start, len(ids), crc(ids))
        start += len(ids)


def test_large_ranks_survive_the_coding():
    ids = np.random.default_rng(1).permutation(np.arange(70_000, dtype=np.uint32) * 61)
    assert (token_files.decode_ids(*token_files.encode_ids(ids), len(ids)) == ids).all()


def test_packing_places_every_token_once(docs, texts):
    rows = packing.packed_pieces(docs, tokenizer_file(WORDS), capacity=128, keep_ids=True).collect()
    pieces, places = {}, {}
    for r in rows:
        pieces.setdefault(r["doc_id"], []).append((r["piece"], r["start"], bytes(r["ids"]), r["ids_crc32"]))
        places.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for i, text in enumerate(texts):
        got = sorted(pieces[i])
        assert b"".join(p[2] for p in got) == np.array([*token_ids(WORDS, text), 0], "<u4").tobytes()
        assert all(p[1] == 128 * p[0] and p[3] == zlib.crc32(p[2]) for p in got)
    for spots in places.values():
        end = 0
        for offset, length in sorted(spots):
            assert offset == end
            end += length
        assert end <= 128


def test_licences_are_stated_or_inherited(spark):
    rows = [(1, "a/LICENSE", "Released under the MIT License."), (2, "a/b/c.txt", "some words"), (3, "a/b/d.txt", "x\nAll rights reserved.\ny"),
            (4, "z/e.txt", None), (5, None, "words"), (6, "a/b/COPYING", "nothing stated")]
    got = {r["doc_id"]: (r["licence"], r["licensed_by"]) for r in
           licences.file_licences(spark.createDataFrame(rows, "doc_id long, path string, text string")).collect()}
    assert got == {1: ("MIT", "a/LICENSE"), 2: ("MIT", "a"), 3: ("Proprietary", "a/b/d.txt"), 4: (None, None), 5: (None, None), 6: ("MIT", "a")}


def test_whole_licence_texts_and_headers_are_found(spark):
    full = {}
    for name, text in licences.full_texts():
        full.setdefault(name, text)
    header = dict(licences.HEADERS)
    code = "\n".join(f"value_{i} = call_{i % 7}(value_{i - 1})" for i in range(300))

    def comment(text, sign):
        parts = text.split()
        return "\n".join(f"{sign} {' '.join(parts[i : i + 9])}" for i in range(0, len(parts), 9))

    notice = "Copyright (c) 2020, Some Authors\nAll rights reserved.\n\n"
    rows = [(name, notice + text) for name, text in full.items()]
    rows += [(name, "import x\n" + comment(text, sign) + "\n" + code) for name, text in header.items() for sign in ("#", "//", " *")]
    rows += [("BSD-3-Clause", comment(notice + full["BSD-3-Clause"].replace("copyright holder nor", "University nor"), "#") + "\n" + code)]
    rows += [("Proprietary", notice + code), (None, code)]
    files = spark.createDataFrame([(i, f"d{i}/LICENSE", text) for i, (_, text) in enumerate(rows)], "doc_id long, path string, text string")
    got = {r["doc_id"]: r["licence"] for r in licences.file_licences(files).collect()}
    assert [got[i] for i in range(len(rows))] == [name for name, _ in rows]


def test_quality_on_rows_held_out(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    labels = {r["doc_id"]: r["quality"] for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    rows = [r for r in quality.document_quality(spark, folder).collect() if r["held_out"] and r["doc_id"] in labels]
    assert np.mean([r["predicted"] == labels[r["doc_id"]] for r in rows]) >= 0.9


def test_word_vectors_sum_over_all_rows(spark, texts):
    rows = [(t,) for t in texts]
    one, many = (quality.word_vectors(spark.createDataFrame(rows, "text string").repartition(n)) for n in (1, 7))
    assert (one == many).all() and one.shape == (quality.BUCKETS, quality.DIMS)
    # A word's vector depends on its neighbours in any document.
    more = quality.word_vectors(spark.createDataFrame([*rows, ("river1 unseen neighbour",)], "text string"))
    assert (one != more).any()


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert similar_sets.similar_groups(none).count() == 0
    assert decontaminate.leaked_items(none, spark.createDataFrame([], "item_id long, text string")).count() == 0
    assert sanitise.sanitised(none).count() == 0
    model = quality.fit_quality(none, spark.createDataFrame([], "doc_id long, quality int"))
    assert quality.score_quality(none, model).count() == 0
    assert packing.packed_pieces(none, tokenizer_file(WORDS)).count() == 0


def test_texts_without_disclosing_terms_are_not_joined(spark, tmp_path):
    docs = spark.range(2000).select(F.when(F.col("id") < 1990, F.col("id") % 1000).alias("doc_id"), F.lit("text").alias("text"))
    terms = spark.range(0, 1000, 10).select(F.col("id").alias("_term_id"), F.array(F.lit("word")).alias("_terms"))
    got = sanitise._with_terms(docs, "doc_id", terms, Scratch(spark, "test"))
    assert got.count() == 2000
    assert got.where("_terms is not null").select("doc_id").exceptAll(docs.where("doc_id % 10 = 0").select("doc_id")).count() == 0
    assert got.where("_terms is not null").count() == docs.where("doc_id % 10 = 0").count()
    # The second part of the union never meets the terms.
    stay = got.where("_term_id is null").count()
    assert stay == 2000 - docs.where("doc_id % 10 = 0").count()
