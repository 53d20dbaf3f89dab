"""Document quality by co-training a text view and a metadata view.

One classifier sees only what a text looks like, the other only where it comes
from. Both start from the labelled documents. In each round, either one labels
those of all unlabelled documents that it is most sure of, and the other learns
from them too. Both are then calibrated on labelled documents that they have not
learned from, and their log odds are added up to score every document.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repcube.llm.language_id import held_out
from repcube.llm.tables import stored

# Bytes whose share in a text is a feature: capitals, digits, sentence marks, other marks, beyond ASCII.
BYTE_GROUPS = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:?'\"()-", b"!#$%&*+/<=>@[\\]^_`{|}~", bytes(range(128, 256))]
TEXT_FEATURES = 2 * len(BYTE_GROUPS) + 6
SOURCE_BUCKETS = 64
METADATA_FEATURES = 2 * SOURCE_BUCKETS + 2
SURE = 0.95
# Columns of documents whose text features are stored.
FEATURES = "doc_id long, source string, lang string, n_chars double, looks array<float>"
# Words within which a text's variety is counted.
WINDOW = 50


def text_features(text: str | None) -> np.ndarray:
    """What a text looks like: shares of kinds of bytes, and how words and lines repeat."""
    coded = (text or "").encode("utf-8", "replace")
    counts = np.bincount(np.frombuffer(coded, np.uint8), minlength=256) / max(1, len(coded))
    shares = np.array([counts[list(g)].sum() for g in BYTE_GROUPS])
    words, lines = (text or "").split(), (text or "").split("\n")
    n = max(1, len(words))
    varied = sum(len(set(words[k : k + WINDOW])) for k in range(0, len(words), WINDOW)) / n
    rest = [len(set(words)) / n, len(set(lines)) / len(lines), len(coded) / n / 10, np.log1p(n) / 10, n / (n + 20), varied]
    return np.concatenate([shares, np.sqrt(shares), rest]).astype(np.float32)


def metadata_features(source: str | None, lang: str | None, n_chars: float | None) -> np.ndarray:
    """Where a document comes from: hashed source and language, and its stated size."""
    row = np.zeros(METADATA_FEATURES, np.float32)
    row[zlib.crc32(repr(source).encode("utf-8", "replace")) % SOURCE_BUCKETS] = 1
    row[SOURCE_BUCKETS + zlib.crc32(repr(lang).encode("utf-8", "replace")) % SOURCE_BUCKETS] = 1
    known = n_chars is not None and n_chars == n_chars
    row[-2:] = np.log1p(max(0.0, n_chars)) / 10 if known else 0, not known
    return row


@dataclass
class Logistic:
    """Logistic regression on standardised features, with Newton steps."""

    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(cls, x: np.ndarray, y: np.ndarray, ridge: float = 1.0, steps: int = 25) -> Logistic:
        model = cls(x.mean(axis=0), x.std(axis=0) + 1e-3, np.zeros(x.shape[1] + 1))
        data = model._rows(x)
        for _ in range(steps):
            p = 1 / (1 + np.exp(-np.clip(data @ model.weights, -30, 30)))
            slope = data.T @ (p - y) + ridge * model.weights
            model.weights = model.weights - np.linalg.solve((data.T * (p * (1 - p))) @ data + ridge * np.eye(data.shape[1]), slope)
        return model

    def _rows(self, x: np.ndarray) -> np.ndarray:
        return np.hstack([(x - self.mean) / self.spread, np.ones((len(x), 1))])

    def odds(self, x: np.ndarray) -> np.ndarray:
        return np.clip(self._rows(x) @ self.weights, -30, 30)


def chance(odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-odds))


class CoTrained:
    """Two views of a document and their calibrated sum. Without both labels, every score is the known share of good ones."""

    def __init__(self, views: list[np.ndarray], labels: np.ndarray, surest: Callable[[list[Logistic]], list[tuple[np.ndarray, np.ndarray]]], share: float, rounds: int = 4):
        """``labels`` is 1 or 0, and ``share`` the share of good ones among all labelled documents, of which these can be an uneven sample.

        From the models of a round, ``surest`` gives the rows and labels that each view learns next.
        """
        self.share = share
        self.views: list[Logistic] = []
        if len(set(labels)) < 2:
            return
        spare = np.arange(len(labels)) % 4 == 0
        if len(set(labels[spare])) < 2 or len(set(labels[~spare])) < 2:
            spare = np.zeros(len(labels), bool)
        own = [(x[~spare], labels[~spare]) for x in views]
        for _ in range(rounds):
            new = surest([Logistic.fit(x, y) for x, y in own])
            own = [(np.vstack([x, more]), np.append(y, given)) for (x, y), (more, given) in zip(own, new)]
        self.views = [Logistic.fit(x, y) for x, y in own]
        fresh = spare if spare.any() else ~spare
        odds = np.column_stack([m.odds(x[fresh]) for m, x in zip(self.views, views)])
        self.scales = [Logistic.fit(o[:, None], labels[fresh]) for o in odds.T]
        self.base = np.log(labels.mean() / (1 - labels.mean()))
        self.shift = np.log(share / (1 - share)) - self.base

    def scores(self, views: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Chances of good quality by text, by metadata and by both."""
        if not self.views:
            return (np.full(len(views[0]), self.share),) * 3
        text, meta = (s.odds(m.odds(x)[:, None]) for s, m, x in zip(self.scales, self.views, views))
        # Each view's odds hold the sample's share of good documents once.
        return chance(text + self.shift), chance(meta + self.shift), chance(text + meta - self.base + self.shift)


def _text_view(texts: pd.Series) -> np.ndarray:
    return np.array([text_features(t) for t in texts], np.float32).reshape(-1, TEXT_FEATURES)


def _metadata_view(batch: pd.DataFrame) -> np.ndarray:
    rows = batch[["source", "lang", "n_chars"]].astype(object).itertuples(index=False)
    return np.array([metadata_features(*r) for r in rows], np.float32).reshape(-1, METADATA_FEATURES)


def _views(batch: pd.DataFrame) -> list[np.ndarray]:
    return [_text_view(batch["text"]), _metadata_view(batch)]


def _known_views(rows: pd.DataFrame) -> list[np.ndarray]:
    """Both views of rows whose text features are stored."""
    return [np.array(rows["looks"].tolist(), np.float32).reshape(-1, TEXT_FEATURES), _metadata_view(rows)]


def _first(rows: DataFrame, many: int, label: Column) -> DataFrame:
    """``doc_id, label`` of the ``many`` rows with the smallest hashes."""
    return rows.orderBy(F.xxhash64("doc_id"), "doc_id").limit(many).select("doc_id", label.cast("int").alias("label"))


def surest_documents(pool: DataFrame, models: list[Logistic], taken: list[set[int]], many: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Rows and labels for each view: the ``many`` documents of ``pool`` that the other view is most sure are good, and as many bad ones.

    ``taken`` has the documents that each view was given before, and is brought up to date.
    """
    least = np.log(SURE / (1 - SURE))

    def best(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            views = _known_views(batch)
            for pupil in (0, 1):
                odds = models[1 - pupil].odds(views[1 - pupil])
                free = ~batch["doc_id"].isin(taken[pupil]).to_numpy()
                for label, sure in ((1, odds), (0, -odds)):
                    some = np.flatnonzero(free & (sure >= least))
                    some = some[np.lexsort((batch["place"].to_numpy()[some], -sure[some]))[:many]]
                    yield batch.iloc[some].assign(pupil=pupil, label=label, sure=sure[some])

    found = stored(pool.mapInPandas(best, f"{FEATURES}, place long, pupil int, label int, sure double"), "surest-documents")
    out = []
    for pupil in (0, 1):
        sides = [found.where((F.col("pupil") == pupil) & (F.col("label") == y)).orderBy(F.desc("sure"), "place").limit(many) for y in (1, 0)]
        rows = sides[0].union(sides[1]).toPandas()
        taken[pupil] |= set(rows["doc_id"].tolist())
        out.append((_known_views(rows)[pupil], rows["label"].to_numpy(int)))
    return out


def train(docs: DataFrame, labels: DataFrame, texts_per_label: int = 3000, per_round: int = 200) -> CoTrained:
    """Learn from at most ``texts_per_label`` labelled documents of each quality and the surest of all unlabelled ones, none held out."""

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch[["doc_id", "source", "lang", "n_chars"]].assign(looks=list(_text_view(batch["text"])))

    usable = labels.where(~held_out()).where("quality in (0, 1)")
    counts = {r["quality"]: r["count"] for r in usable.groupBy(F.col("quality").cast("int").alias("quality")).count().collect()}
    share = counts.get(1, 0) / max(1, sum(counts.values()))
    chosen = [_first(usable.where(F.col("quality") == y), texts_per_label, F.lit(y)) for y in (0, 1)]
    fields = docs.where(~held_out()).select("doc_id", "text", "source", "lang", F.col("n_chars").cast("double").alias("n_chars"))
    known = stored(fields.mapInPandas(features, FEATURES), "text-features")
    rows = known.join(F.broadcast(chosen[0].union(chosen[1])), "doc_id").orderBy("doc_id").toPandas()
    pool = stored(known.join(labels.select("doc_id"), "doc_id", "left_anti").withColumn("place", F.xxhash64("doc_id")), "unlabelled-documents")
    taken: list[set[int]] = [set(), set()]
    return CoTrained(_known_views(rows), rows["label"].to_numpy(int), lambda models: surest_documents(pool, models, taken, per_round), share)


def score_quality(docs: DataFrame, model: CoTrained) -> DataFrame:
    """Per document: ``doc_id, held_out, text_score, metadata_score, score, kept`` (score of 0.5 or more).

    Null and empty texts and null metadata are values like any other, and
    repeated rows get the same result each. An empty
    table gives an empty result. Columns other than ``doc_id``, ``text``,
    ``source``, ``lang`` and ``n_chars`` are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            text, meta, both = shared.value.scores(_views(batch))
            yield batch[["doc_id", "held_out"]].assign(text_score=text, metadata_score=meta, score=both, kept=both >= 0.5)

    return docs.select("doc_id", held_out().alias("held_out"), "text", "source", "lang", "n_chars").mapInPandas(
        scored, "doc_id long, held_out boolean, text_score double, metadata_score double, score double, kept boolean"
    )
