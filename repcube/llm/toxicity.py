"""Toxicity scores from a recurrent network over words and their characters.

Every word enters as two kinds of evidence from labelled texts: how much more
often the word itself occurs in toxic ones, and how much more often its
character n-grams do, which also covers inflected and unseen forms. A
bidirectional gated recurrent network with attention pooling reads windows of
words. Windows overlap by half and cover the whole text; the highest one gives
the text's score.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repcube.llm.language_id import held_out
from repcube.llm.recurrent import AttentiveGru, sigmoid

WORD = re.compile(r"\w+")
WINDOW, STRIDE = 64, 32
GRAM = 5
# Weight of the prior against the counted texts.
PRIOR_TEXTS = 4.0
# Words whose features a task remembers, and windows that are scored together.
CACHED_WORDS, WINDOWS_AT_ONCE = 400_000, 2048
FEATURES = 3


def grams(word: str) -> set[str]:
    """Character n-grams of a word with its borders marked."""
    marked = f"^{word}$"
    return {marked[k : k + GRAM] for k in range(max(1, len(marked) - GRAM + 1))}


class Evidence:
    """How much more often each word and character n-gram occurs in toxic texts than in others."""

    def __init__(self, texts: list[set[str]], labels: list[int]):
        self.texts = Counter(labels)
        self.words, self.grams = (Counter(), Counter()), (Counter(), Counter())
        for words, label in zip(texts, labels):
            self.words[label].update(words)
            self.grams[label].update(set().union(*map(grams, words)))
        # What a single text has says nothing about others.
        self.word_odds, self.gram_odds = (
            {k: self._odds(toxic[k], other[k]) for k in toxic.keys() | other.keys() if toxic[k] + other[k] > 1}
            for other, toxic in (self.words, self.grams)
        )

    def _odds(self, toxic: int, other: int) -> float:
        """Log odds of a toxic text among ``toxic + other`` texts, against those among all; 0 without texts."""
        share = self.texts[1] / (self.texts[0] + self.texts[1])
        return math.log((toxic + PRIOR_TEXTS * share) / (other + PRIOR_TEXTS * (1 - share)) * (1 - share) / share)

    def of(self, word: str) -> tuple[float, float, float]:
        """The word's evidence, and the strongest and the mean evidence of its n-grams."""
        parts = [self.gram_odds.get(g, 0.0) for g in grams(word)]
        return self.word_odds.get(word, 0.0), max(parts), sum(parts) / len(parts)

    def without(self, words: set[str], label: int) -> dict[str, tuple[float, float, float]]:
        """The evidence for the words of a counted text as if it had not been counted."""

        def rest(counts: tuple[Counter, Counter], odds: dict[str, float], key: str) -> float:
            if key not in odds:
                return 0.0
            left = [counts[y][key] - (y == label) for y in (1, 0)]
            return self._odds(*left)

        own = {g: rest(self.grams, self.gram_odds, g) for g in set().union(*map(grams, words))}
        found = {}
        for word in words:
            parts = [own[g] for g in grams(word)]
            found[word] = rest(self.words, self.word_odds, word), max(parts), sum(parts) / len(parts)
        return found

    def __getstate__(self):
        return self.__dict__ | {"words": None, "grams": None}


def window_starts(words: int) -> list[int]:
    """Starts of overlapping windows that cover all words, the last one at the end of the text."""
    last = max(0, words - WINDOW)
    return [*range(0, last, STRIDE), last]


def windows(features: np.ndarray, starts: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """The windows of one text and their masks; a text without words is a single blank token."""
    at = np.array(starts)[:, None] + np.arange(WINDOW)
    inside = at < max(1, len(features))
    padded = np.vstack([features, np.zeros((1, FEATURES), np.float32)])
    return padded[np.minimum(at, len(features))], inside.astype(np.float32)


class ToxicityModel:
    """Scores texts. Without both labels to learn from, every score is the known share of toxic texts."""

    def __init__(self, texts: list[str], labels: list[int], share: float):
        self.share, self.network = share, None
        self._rows: dict[str, int] = {}
        self._table = np.zeros((1024, FEATURES), np.float32)
        if len(set(labels)) < 2:
            return
        split = [WORD.findall(t.lower()) for t in texts]
        self.evidence = Evidence([set(w) for w in split], labels)
        sample = []
        for words, label in zip(split, labels):
            x = self._features(words)
            # The window with the most evidence stands for the text.
            strength = np.concatenate([[0.0], np.cumsum(np.maximum(x.max(axis=1, initial=0), 0))])
            best = max(window_starts(len(x)), key=lambda s: strength[min(s + WINDOW, len(x))] - strength[s])
            own = self.evidence.without(set(words[best : best + WINDOW]), label)
            x = np.array([own[w] for w in words[best : best + WINDOW]], np.float32).reshape(-1, FEATURES)
            sample.append(windows(x, [0]))
        self.network = AttentiveGru(FEATURES)
        self.network.fit(*(np.concatenate(p) for p in zip(*sample)), np.array(labels, np.float32))
        # The sample holds more toxic texts than the corpus.
        known = sum(labels) / len(labels)
        self.network.weights["base"] += np.float32(math.log(share / (1 - share)) - math.log(known / (1 - known)))

    def __getstate__(self):
        return self.__dict__ | {"_rows": {}, "_table": self._table[:1024]}

    def _features(self, words: list[str]) -> np.ndarray:
        rows = self._rows
        for word in words:
            if word not in rows:
                if len(rows) == len(self._table):
                    self._table = np.vstack([self._table, np.zeros_like(self._table)])
                self._table[len(rows)] = self.evidence.of(word)
                rows[word] = len(rows)
        return self._table[[rows[w] for w in words]].reshape(-1, FEATURES)

    def score(self, texts: list[str | None]) -> np.ndarray:
        """Scores from 0 to 1 of whole texts."""
        best = np.full(len(texts), -np.inf)
        if not self.network:
            return np.full(len(texts), self.share)

        def flush() -> None:
            if waiting:
                x, mask = (np.concatenate(p) for p in zip(*(w for _, w in waiting)))
                owner = np.repeat([k for k, _ in waiting], [len(w[1]) for _, w in waiting])
                np.maximum.at(best, owner, self.network.logits(x, mask))
                waiting.clear()

        waiting, count = [], 0
        for k, text in enumerate(texts):
            if len(self._rows) > CACHED_WORDS:
                self._rows = {}
            x = self._features(WORD.findall((text or "").lower()))
            starts = window_starts(len(x))
            for at in range(0, len(starts), WINDOWS_AT_ONCE):
                waiting.append((k, windows(x, starts[at : at + WINDOWS_AT_ONCE])))
                count += len(waiting[-1][1][1])
                if count >= WINDOWS_AT_ONCE:
                    flush()
                    count = 0
        flush()
        return sigmoid(best)


def train(docs: DataFrame, labels: DataFrame, texts_per_label: int = 1500) -> ToxicityModel:
    """Learn from at most ``texts_per_label`` texts with each value of ``labels.toxic``, none of them held out.

    The texts are those with the smallest hashes of doc_id. Labels other than
    0 and 1, and labels without a text, are left out.
    """
    known = labels.where(~held_out()).where("toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    counts = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    if not counts:
        return ToxicityModel([], [], 0.0)
    drawn = [known.where(F.col("toxic") == y).orderBy(F.xxhash64("doc_id"), "doc_id").limit(texts_per_label) for y in (0, 1)]
    rows = docs.select("doc_id", "text").where("text is not null").join(F.broadcast(drawn[0].union(drawn[1])), "doc_id").orderBy("doc_id").collect()
    return ToxicityModel([r["text"] for r in rows], [r["toxic"] for r in rows], counts.get(1, 0) / sum(counts.values()))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Per document: ``doc_id, held_out, score, predicted`` (1 from a score of 0.5 on).

    Null and empty texts are scored like a text without evidence. An empty
    table gives an empty result; columns other than ``doc_id`` and ``text`` are
    never looked at.
    """

    # A broadcast value lives as long as its worker, and so do the words that it remembers.
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            score = shared.value.score(batch["text"].tolist()).astype(float)
            yield batch[["doc_id", "held_out"]].assign(score=score, predicted=(score >= 0.5).astype("int32"))

    return docs.select("doc_id", held_out().alias("held_out"), "text").mapInPandas(
        scored, "doc_id long, held_out boolean, score double, predicted int"
    )
