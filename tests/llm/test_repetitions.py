"""Runs of repeated words against a plain search of all periods, on made-up texts."""

import hashlib
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from graphloom.llm.repetitions import find_runs, periodic_runs, run_report


def plain_runs(words, least=12):
    """(start, length, period) of all runs, by start and period."""
    found = {}
    for q in range(1, len(words) // 2 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j - i + q >= max(least, 2 * q):
                found.setdefault((i, j - i + q), q)
            i = j + 1
    return sorted(((s, n, q) for (s, n), q in found.items()), key=lambda r: (r[0], r[2]))


def plain_collapse(words, runs):
    gone = {i for s, n, q in runs for i in range(s + q, s + n)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(0, 2), max_size=25), st.integers(1, 9), st.lists(st.integers(0, 2), max_size=12))
def test_runs_of_repeated_sequences(unit, times, rest):
    items = unit * times + rest + unit * 2
    got = [tuple(r) for r in np.stack(find_runs(np.array([*items, 99])), 1).tolist()]
    assert got == plain_runs(items)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(8)
    out = ["", None, "  \n", "one", "a " * 3000, "é日 " * 12 + "x", "same text", "same text", "A a " * 20, "a\xa0b c " * 7]
    for _ in range(60):
        words = [f"w{rng.randrange(rng.choice([2, 4, 30]))}" for _ in range(rng.randrange(1, 200))]
        at = rng.randrange(len(words))
        period = rng.randrange(1, 40)
        out.append("\t".join(words[: at + period] + words[at : at + period] * rng.randrange(4) + words[:3]))
    return out


def test_runs_and_collapsed_texts(spark, texts):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, runs string").repartition(3)
    rows = {r["doc_id"]: r for r in periodic_runs(docs).collect()}
    report = {r["doc_id"]: r for r in run_report(docs).collect()}
    assert len(rows) == len(report) == len(texts)
    for i, text in enumerate(texts):
        words = [w.decode() for w in (text or "").encode().split()]
        want = plain_runs(words)
        assert [tuple(r) for r in rows[i]["runs"]] == want, text
        collapsed = plain_collapse(words, want)
        assert rows[i]["collapsed"] == collapsed
        s, n, q = min(want, key=lambda r: (-r[1], r[0], r[2]), default=(None,) * 3)
        lines = "".join(f"{a},{b},{c}\n" for a, b, c in want)
        digests = [hashlib.sha256(t.encode()).hexdigest() for t in (lines, collapsed)]
        assert list(report[i])[1:] == [len(want), s, n, q, n and 1000 * n // q, *digests]


def test_tables_without_rows_and_ids(spark):
    schema = "doc_id long, text string"
    assert run_report(spark.createDataFrame([], schema)).collect() == []
    found = run_report(spark.createDataFrame([(None, "b " * 30), (None, None)], schema)).collect()
    assert sorted(r["n_runs"] for r in found) == [0, 1]
