"""Draw documents that look like a target collection, by importance resampling.

Every run of words is a feature and falls into a bucket by its CRC. A bucket's
gain says how much more common it is in the target than in the documents, and a
document's weight is the mean gain of its features. Adding noise drawn from a
hash of the document's id to the weights and taking the highest sums draws
without replacement in proportion to the weights' exponentials.

Few words make up most of every text. The CRC states of frequent words and the
buckets of frequent pairs are therefore worked out once and sent to all tasks;
the long tail gets its CRC where it stands. Both ways give the same buckets, so
totals are exact whatever counts as frequent.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from math import floor, log

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repcube.llm.tables import numbered, stored

# Bytes of words after lower-casing A to Z: digits, letters and all that isn't ASCII; others separate words.
LETTERS = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)
# A run is frequent if it makes up this share of a batch of texts; so many of the most frequent ones are sent to all tasks.
FREQUENT_SHARE, HEAD_SIZE = 1e-4, 20_000
HASH_RANGE = 1 << 32


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(LETTERS).split()


class States(dict):
    """CRC states of words; of words that it doesn't hold, worked out when asked for."""

    def __missing__(self, word: bytes) -> int:
        return zlib.crc32(word)


class Buckets:
    """The buckets of all runs of 1 to ``longest`` words of a text."""

    def __init__(self, longest: int, count: int, head: list[bytes]):
        self.longest, self.count = longest, count
        self.words = States({w: zlib.crc32(w) for w in head if b" " not in w})
        self.pairs = {tuple(w.split()): zlib.crc32(w) for w in head if b" " in w}

    def of(self, words: list[bytes]) -> np.ndarray:
        states = list(map(self.words.__getitem__, words))
        found = [states]
        for more in range(1, min(self.longest, len(words))):
            # A run's state goes on from that of the run without its last word.
            states = [zlib.crc32(b" " + w, s) for s, w in zip(states, words[more:])] if more > 1 else [
                self.pairs[p] if p in self.pairs else zlib.crc32(b" " + p[1], s) for s, p in zip(states, zip(words, words[1:]))
            ]
            found.append(states)
        return np.fromiter((s for states in found for s in states), np.int64) % self.count if len(found) > 1 else np.array(states, np.int64) % self.count


def frequent_runs(docs: DataFrame, longest: int) -> list[bytes]:
    """The most frequent words, and pairs of words if runs are that long: at most ``HEAD_SIZE``."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found: Counter[bytes] = Counter()
            for text in batch["text"]:
                words = words_of(text)
                found.update(words)
                if longest > 1:
                    found.update(map(b" ".join, zip(words, words[1:])))
            least = FREQUENT_SHARE * found.total()
            rows = [(w, n) for w, n in found.items() if n > least]
            yield pd.DataFrame(rows, columns=["run", "n"])

    runs = docs.select("text").mapInPandas(count, "run binary, n long").groupBy("run").agg(F.sum("n").alias("n"))
    return [bytes(r["run"]) for r in runs.orderBy(F.desc("n"), "run").limit(HEAD_SIZE).collect()]


def bucket_totals(docs: DataFrame, buckets: Buckets) -> list[int]:
    """How many features of all texts fall into each bucket."""
    shared = docs.sparkSession.sparkContext.broadcast(buckets)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(shared.value.count, np.int64)
        for batch in batches:
            for text in batch["text"]:
                total += np.bincount(shared.value.of(words_of(text)), minlength=len(total))
        some = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": some, "n": total[some]})

    totals = [0] * buckets.count
    for r in docs.select("text").mapInPandas(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        totals[r["bucket"]] = r["n"]
    return totals


def gains(own: list[int], target: list[int]) -> np.ndarray:
    """Per bucket: 1000 times the logarithm of its share in the target over that in the documents, each count raised by 1."""
    more = len(own)
    s, t = sum(own) + more, sum(target) + more
    return np.array([floor(1000 * log((b + 1) * s / ((a + 1) * t))) for a, b in zip(own, target)], np.int64)


def resample(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 10,
    least_words: int = 20,
    longest: int = 1,
    bucket_count: int = 10_000,
    seed: int = 2024,
) -> DataFrame:
    """Per document: ``doc_id, n_features, weight, score, rank``.

    ``docs`` has ``doc_id`` and ``text``, ``target`` has ``text``; other columns
    are ignored. Of the documents with at least ``least_words`` words,
    ``percent`` percent are drawn, those with the highest scores (the smaller
    doc_id on ties); rank numbers them from 1 and is null for all others. Null
    texts and texts without words have no features and weight 0. Repeated rows
    count and are ranked once each; a row without a doc_id has no score and
    isn't drawn. Empty tables give an empty result, and an empty target leaves
    the weights to the rarity of the documents' own words.
    """
    buckets = Buckets(longest, bucket_count, frequent_runs(docs, longest))
    gain = gains(bucket_totals(docs, buckets), bucket_totals(target, buckets))
    shared = docs.sparkSession.sparkContext.broadcast((buckets, gain))

    def weigh(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own, gain = shared.value
        for batch in batches:
            rows = []
            for text in batch["text"]:
                words = words_of(text)
                found = own.of(words)
                rows.append((len(words), len(found), int(gain[found].sum()) // max(len(found), 1)))
            yield pd.DataFrame(rows, columns=["words", "n_features", "weight"]).assign(doc_id=batch["doc_id"].to_numpy())

    weighed = docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(weigh, "doc_id long, words long, n_features long, weight long")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256)
    chance = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / HASH_RANGE
    noise = F.floor(F.log(-F.log(chance)) * -1000)
    able = (F.col("words") >= least_words) & F.col("doc_id").isNotNull()
    scored = stored(weighed.withColumn("score", F.col("weight") + noise).withColumn("able", able), "scores")
    drawn = scored.where("able").count() * percent // 100
    ranked = numbered(scored, [F.desc("able"), F.desc("score"), F.col("doc_id")])
    rank = F.when(F.col("number") < drawn, F.col("number") + 1)
    return ranked.select("doc_id", "n_features", "weight", "score", rank.alias("rank"))
