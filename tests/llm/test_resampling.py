"""Importance resampling against its definition, worked out in plain Python; all texts are made up for the tests."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from repcube.llm import resampling

SCHEMA = "doc_id long, text string, number long, score string"


def features(text, longest):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return words, [" ".join(words[p : p + n]) for n in range(1, longest + 1) for p in range(len(words) - n + 1)]


def plain(docs, target, longest, count, percent, least):
    bucket = lambda f: zlib.crc32(f.encode()) % count
    own = Counter(bucket(f) for t in docs.values() for f in features(t, longest)[1])
    aim = Counter(bucket(f) for t in target for f in features(t, longest)[1])
    gain = [math.floor(1000 * math.log((aim[b] + 1) * (own.total() + count) / ((own[b] + 1) * (aim.total() + count)))) for b in range(count)]
    rows = {}
    for k, t in docs.items():
        found = features(t, longest)[1]
        weight = sum(gain[bucket(f)] for f in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"2024:{k}".encode()).hexdigest()[:8], 16)
        rows[k] = (len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))))
    able = sorted((k for k in docs if len(features(docs[k], 1)[0]) >= least), key=lambda k: (-rows[k][2], k))
    rank = {k: n + 1 for n, k in enumerate(able[: percent * len(able) // 100])}
    return {k: (*r, rank.get(k)) for k, r in rows.items()}


@pytest.mark.parametrize("longest,head", [(1, 20_000), (1, 3), (2, 20_000), (3, 5)])
def test_same_as_the_definition(spark, monkeypatch, longest, head):
    monkeypatch.setattr(resampling, "HEAD_SIZE", head)
    draw = random.Random(3)
    line = lambda n: " ".join(draw.choice(["Mill", "river-bank", "reed2", "Élan", "größer", "стоит", "x", "日本"]) for _ in range(n))
    docs = {k: line(draw.randrange(0, 60)) for k in range(150)} | {900: None, 901: "", 902: "!? \x00 \x7f", 903: "word " * 20_000, 904: "a" * 50_000}
    target = [line(30).replace("x", "reed2") for _ in range(10)] + [None, ""]
    frame = spark.createDataFrame([(k, t, 5, "s") for k, t in docs.items()], SCHEMA).repartition(4)
    found = resampling.resample(frame, spark.createDataFrame([(t,) for t in target], "text string"), 10, 20, longest, 97)
    assert {r[0]: tuple(r[1:]) for r in found.collect()} == plain(docs, target, longest, 97, 10, 20)


def test_repeated_rows_missing_ids_and_empty_tables(spark):
    text = "one two three " * 10
    docs = spark.createDataFrame([(1, text), (1, text), (None, text), (2, text)], "doc_id long, text string")
    target = docs.select("text")
    rows = resampling.resample(docs, target, percent=100).collect()
    assert sorted(r["rank"] for r in rows if r["doc_id"]) == [1, 2, 3]
    assert [(r["score"], r["rank"]) for r in rows if r["doc_id"] is None] == [(None, None)]
    assert resampling.resample(docs.limit(0), target).count() == 0
    assert resampling.resample(docs, target.limit(0)).count() == 4
