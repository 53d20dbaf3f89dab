"""Removal of shared passages against a search for every window of words; all texts are made up for the tests."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from repcube.llm import recompression

WORDS = "mill reed river stone bridge ferry lock weir barge tow path heron".split()


def made_up_texts() -> list:
    draw = random.Random(5)
    line = lambda n, kinds=40: [draw.choice(WORDS) + str(draw.randrange(kinds)) for _ in range(n)]
    base, passage, short = line(400), line(60), line(49)
    texts = [line(draw.randrange(30, 200)) for _ in range(20)] + [base] * 5 + [base[:200] + ["new"] + base[201:]] * 2
    for _ in range(12):  # one passage and parts of it in different surroundings
        cut = draw.randrange(0, 12)
        texts += [line(5) + passage + line(60), line(70) + passage[cut:], passage[: 60 - cut] + line(3), line(4) + short + line(4)]
    texts += [base[100:149], base[100:150], ["a"] * 300, ["b"] + ["a"] * 60, ["x", "y"] * 100, ["y", "x"] * 40, line(300, 1), line(300, 1)]
    draw.shuffle(texts)
    return [" ".join(t) for t in texts] + [None, "", " \n\t", "É é x  \x0b y", passage[0].upper() + " " + " ".join(passage[1:50]), "\n".join(passage)]


def without_repeats(texts: dict, window: int) -> dict:
    seen, found = set(), {}
    for k in sorted(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[k] or "")
        own = [tuple(words[p : p + window]) for p in range(len(words) - window + 1)]
        gone = {q for p, w in enumerate(own) if w in seen for q in range(p, p + window)}
        seen |= set(own)
        found[k] = (" ".join(w for q, w in enumerate(words) if q not in gone), len(words), len(gone))
    return found


@pytest.mark.parametrize("window,rounds,block", [(50, 6, 500_000), (50, 6, 120), (8, 2, 500_000), (8, 6, 90)])
def test_same_as_a_search_for_every_window(spark, monkeypatch, window, rounds, block):
    monkeypatch.setattr(recompression, "BLOCK_WORDS", block)
    monkeypatch.setattr(recompression, "FREQUENT_KEYS", 3)
    texts = {k * 7 + 1: t for k, t in enumerate(made_up_texts())}
    docs = spark.createDataFrame([(k, t, -k, "found") for k, t in texts.items()], "doc_id long, text string, least long, found string").repartition(5)
    rows = recompression.remove_shared_passages(docs, window, rounds).collect()
    want = without_repeats(texts, window)
    assert {r["doc_id"]: (r["kept"], r["n_words"], r["n_removed"]) for r in rows} == want and len(rows) == len(texts)
    assert any(w[2] for w in want.values())


def test_rows_repeated_or_without_id_and_empty_tables(spark):
    text = " ".join(f"w{k}" for k in range(60))
    docs = spark.createDataFrame([(None, text), (1, text), (1, text), (2, text), (2, text), (None, None)], "doc_id long, text string")
    rows = [(r["doc_id"], r["n_words"], r["n_removed"]) for r in recompression.remove_shared_passages(docs).collect()]
    assert sorted(rows, key=str) == sorted([(None, 60, 0), (None, 0, 0), (1, 60, 0), (1, 60, 0), (2, 60, 60), (2, 60, 60)], key=str)
    assert recompression.remove_shared_passages(docs.limit(0)).count() == 0


def test_equal_windows_have_equal_symbols():
    draw = np.random.default_rng(2)
    for kinds in (2, 5, 1000):
        passage = draw.integers(0, kinds, 300).astype(np.uint64)
        rows = [np.concatenate([draw.integers(0, kinds, n).astype(np.uint64), passage, draw.integers(0, kinds, 50).astype(np.uint64)]) for n in (3, 77)]
        found = [recompression.window_symbols(r, np.arange(n, n + 251), 50, 6)[:2] for r, n in zip(rows, (3, 77))]
        assert (found[0][0] - 3 == found[1][0] - 77).all() and (found[0][1] - 3 == found[1][1] - 77).all()


def test_a_common_window_asks_once_a_batch():
    same, doc = np.full(1000, 7, np.uint64), np.arange(1000)
    rows = recompression.asked(same, same, doc, doc)
    assert (rows["a"] == 7).sum() == 1 and (rows["least"] == 0).all() and rows["a"].nunique() > 990


def test_frequent_keys_lose_no_rows(spark, monkeypatch):
    monkeypatch.setattr(recompression, "FREQUENT_KEYS", 2)
    rows = spark.range(100).select((F.col("id") % 10 * F.col("id") % 7).alias("k"), "id")
    keys = rows.groupBy("k").agg(F.count("*").alias("times"))
    assert recompression.matched(rows, keys, ["k"]).count() == 100
