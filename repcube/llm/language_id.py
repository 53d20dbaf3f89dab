"""Language identification by prediction by partial matching.

Each language has a variable-order byte context tree: counts of the bytes that
follow every context of up to ``ORDER`` bytes. A byte that a context has not
seen costs its escape probability and is looked up one byte shorter. Counts are
frozen after training, and a text's language is the one whose tree gives it
the shortest exact code. Contexts reach back to the blank before a word and no
further, so equal words cost the same everywhere and are scored once.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ORDER = 3
UNKNOWN = "und"
# Words whose code lengths a task remembers, and texts that are scored together.
CACHED_WORDS, TEXTS_AT_ONCE = 300_000, 256


class ContextTree:
    """Byte counts by context for one language."""

    def __init__(self, texts: Iterable[str]):
        words = Counter(w for t in texts for w in t.split())
        after: dict[bytes, dict[int, int]] = defaultdict(lambda: defaultdict(int))
        for word, times in words.items():
            coded = b" " + word.encode("utf-8", "surrogatepass")
            for at in range(1, len(coded)):
                for order in range(min(ORDER, at) + 1):
                    after[coded[at - order : at]][coded[at]] += times
        # A context's count is that of its bytes and one for each different byte, which stands for the escape.
        self.after = {c: (sum(n.values()) + len(n), dict(n)) for c, n in after.items()}

    def bits(self, context: bytes, byte: int) -> float:
        """Code length of ``byte`` after ``context``; unseen at every order, it is one of 256."""
        cost = 0.0
        for start in range(len(context) + 1):
            if context[start:] in self.after:
                total, seen = self.after[context[start:]]
                if byte in seen:
                    return cost + math.log2(total / seen[byte])
                cost += math.log2(total / len(seen))
        return cost + 8.0


class LanguageModel:
    """Context trees of all learned languages, with remembered code lengths."""

    def __init__(self, texts_by_language: dict[str, list[str]]):
        self.languages = sorted(texts_by_language)
        self.trees = [ContextTree(texts_by_language[x]) for x in self.languages]
        # Code lengths in all languages: of steps (a byte after its context) and, row by row, of words.
        self._steps: dict[int, list[float]] = {}
        self._words: dict[str, int] = {}
        self._bits = np.zeros((0, len(self.languages)))

    def __getstate__(self):
        return self.__dict__ | {"_steps": {}, "_words": {}, "_bits": self._bits[:0]}

    def _step_bits(self, step: int) -> list[float]:
        if step not in self._steps:
            coded = step.to_bytes(ORDER + 1, "big").lstrip(b"\0") or b"\0"
            self._steps[step] = [t.bits(coded[:-1], coded[-1]) for t in self.trees]
        return self._steps[step]

    def _learn(self, words: list[str]) -> None:
        """Remember the code lengths of new words."""
        coded = [b" " + w.encode("utf-8", "surrogatepass") for w in words]
        data = np.frombuffer(b"".join(coded), np.uint8).astype(np.int64)
        sizes = np.array([len(c) for c in coded])
        begin = np.cumsum(sizes) - sizes
        at = np.arange(len(data)) - np.repeat(begin, sizes)
        steps = data.copy()
        for back in range(1, ORDER + 1):
            steps[back:] += np.where(at[back:] >= back, data[:-back], 0) << (8 * back)
        different, where = np.unique(steps, return_inverse=True)
        bits = np.array([self._step_bits(s) for s in different.tolist()])[where]
        # The blank before a word only opens its first context.
        bits[begin] = 0
        self._words |= zip(words, range(len(self._bits), len(self._bits) + len(words)))
        self._bits = np.vstack([self._bits, np.add.reduceat(bits, begin)])

    def predict(self, texts: list[str | None]) -> list[tuple[str, float]]:
        """For each text the language with the shortest code, and its share of the probability of all languages."""
        found = []
        for at in range(0, len(texts), TEXTS_AT_ONCE):
            some = [t if self.languages and t and any(map(str.isalpha, t)) else "" for t in texts[at : at + TEXTS_AT_ONCE]]
            if len(self._words) > CACHED_WORDS:
                self._words, self._bits = {}, self._bits[:0]
            split = [t.split() for t in some]
            if new := list({w for words in split for w in words if w not in self._words}):
                self._learn(new)
            for words in split:
                if not words:
                    found.append((UNKNOWN, 0.0))
                    continue
                total = self._bits[[self._words[w] for w in words]].sum(axis=0)
                best = int(total.argmin())
                found.append((self.languages[best], float(1 / np.exp2(np.maximum(total[best] - total, -1000)).sum())))
        return found


def held_out(key: str = "doc_id", folds: int = 5) -> Column:
    """Rows that no model learns from: the key's CRC-32, as text, is divisible by ``folds``."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds == 0


def train(docs: DataFrame, texts_per_language: int = 300) -> LanguageModel:
    """Learn from about ``texts_per_language`` texts of each language that are not held out.

    The texts are drawn by a hash of doc_id. Rows without text or ``lang`` are
    not learned from; without any other rows no language is known.
    """
    known = docs.where(~held_out()).where("lang is not null and text is not null").select("doc_id", "lang", "text")
    share = {r["lang"]: texts_per_language / r["count"] for r in known.groupBy("lang").count().collect()}
    chance = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / (1 << 30)
    sample = defaultdict(list)
    if share:
        drawn = F.create_map(*[F.lit(x) for kv in share.items() for x in kv])
        for row in known.where(chance < F.element_at(drawn, F.col("lang"))).select("lang", "text").toLocalIterator():
            sample[row["lang"]].append(row["text"])
    return LanguageModel(dict(sample))


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Per document: ``doc_id, held_out, lang_pred, score``.

    ``und`` with score 0 if the text is null or has no letter. Repeated rows get
    the same result each; an empty table gives an empty result. Columns other
    than ``doc_id`` and ``text`` are never looked at.
    """

    # A broadcast value lives as long as its worker, and so do the words that it remembers.
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = shared.value.predict(batch["text"].tolist())
            yield batch[["doc_id", "held_out"]].assign(lang_pred=[x[0] for x in found], score=[x[1] for x in found])

    return docs.select("doc_id", held_out().alias("held_out"), "text").mapInPandas(
        scored, "doc_id long, held_out boolean, lang_pred string, score double"
    )


def keep_identified(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` without the rows whose language is ``und``; a null ``lang`` is filled with the prediction."""

    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("string")
    def predicted(texts: pd.Series) -> pd.Series:
        return pd.Series([x for x, _ in shared.value.predict(texts.tolist())], dtype=object)

    # Deterministic functions can be run once for the filter and once more for the column.
    found = max(docs.columns, key=len) + "_found"  # no column has a name of this length
    return (
        docs.withColumn(found, predicted.asNondeterministic()("text"))
        .where(F.col(found) != UNKNOWN)
        .withColumn("lang", F.coalesce("lang", found))
        .drop(found)
    )
