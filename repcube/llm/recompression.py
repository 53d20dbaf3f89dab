"""Remove runs of words that an earlier document already has, found by recompression.

A text is a row of symbols, at first its words. Every round names neighbours
that belong together: first the runs of one repeated word, then, round after
round, each pair of a left and a right symbol, where a bit of the symbol's name
says which of the two it is. A name is a hash of what it stands for, so all
tasks name alike without asking each other, and equal passages turn into equal
symbols except near their ends. A symbol knows how far around it the words
matter for it; any passage that holds all of these words has the symbol too.

Each window of words is therefore known by a symbol of the highest level inside
it, together with the words that matter for it, and neighbouring windows mostly
by the same one. Such a row of windows is a stretch, and repeats come to light
in three steps:

1. only symbols that two documents have, in the same words, can belong to repeats;
2. of equal stretches around such a symbol, all but those in the smallest
   document are repeats as a whole;
3. where stretches around one symbol differ, the windows of those that are left
   are compared one by one.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from repcube.llm.tables import stored

# With this many rounds, a window of 50 words holds a few symbols of the highest level, and all that matters for them.
WINDOW, ROUNDS = 50, 6
# Words that are looked at together.
BLOCK_WORDS = 500_000
# Keys with the most rows, which are joined without a shuffle.
FREQUENT_KEYS = 1000
FACTOR, MIXER = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


def mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * MIXER
    values = (values ^ (values >> np.uint64(29))) * FACTOR
    return values ^ (values >> np.uint64(32))


class Symbols(NamedTuple):
    """Symbols in a row; the words ``first`` to ``last`` decide that a symbol stands where it stands."""

    name: np.ndarray
    first: np.ndarray
    last: np.ndarray


def name_runs(row: Symbols) -> Symbols:
    """One symbol for each run of equal ones."""
    begin = np.flatnonzero(np.append(True, row.name[1:] != row.name[:-1]))
    end = np.append(begin[1:], len(row.name))
    length = (end - begin).astype(np.uint64)
    name = np.where(length > 1, mixed(row.name[begin] * FACTOR + length), row.name[begin])
    # A run ends where another symbol begins, so its neighbours matter.
    return Symbols(name, np.append(-1, row.first[begin[1:] - 1]), np.append(row.last[end[:-1]], len(row.name)))


def name_pairs(row: Symbols, turn: int, words: int) -> Symbols:
    """One symbol for each pair of a left and a right one; the turn decides which are left."""
    left = mixed(row.name + np.uint64(turn)) >> np.uint64(63) == 1
    head = np.flatnonzero(left[:-1] & ~left[1:])
    # A left symbol without a partner is known by the next symbol, a right one by the one before.
    name, first, last = row.name.copy(), np.append(-1, row.first[:-1]), np.append(row.last[1:], words)
    first[left], last[~left] = row.first[left], row.last[~left]
    name[head] = mixed(row.name[head] * FACTOR + row.name[head + 1])
    last[head] = row.last[head + 1]
    kept = np.ones(len(name), bool)
    kept[head + 1] = False
    return Symbols(name[kept], first[kept], last[kept])


def levels(words: np.ndarray, rounds: int) -> list[Symbols]:
    """The symbols of every level, from the words (as hashes) upwards."""
    at = np.arange(len(words))
    found = [Symbols(words, at, at)]
    row = name_runs(found[0])
    for turn in range(rounds):
        row = name_pairs(row, turn, len(words))
        found.append(row)
    return found


def window_symbols(words: np.ndarray, starts: np.ndarray, window: int, rounds: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each window, where the words that matter for its symbol begin and end, and a number for the symbol's level and place.

    It is the symbol with the least name of the highest level of which the
    window holds one, so it depends on the window's words alone.
    """
    first, after, place = (np.zeros(len(starts), np.int64) for _ in range(3))
    left = np.arange(len(starts))
    for level, row in reversed(list(enumerate(levels(words, rounds)))):
        begin, end = starts[left], starts[left] + window
        here = np.searchsorted(row.first, begin)
        held = here < len(row.name)
        held[held] = row.last[here[held]] < end[held]
        best, end, at = here[held], end[held], here[held]
        more = np.arange(len(best))
        while len(more):
            at = at + 1
            inside = at < len(row.name)
            inside[inside] = row.last[at[inside]] < end[more[inside]]
            more, at = more[inside], at[inside]
            less = row.name[at] < row.name[best[more]]
            best[more[less]] = at[less]
        first[left[held]], after[left[held]] = row.first[best], row.last[best] + 1
        place[left[held]] = best * (rounds + 1) + level
        left = left[~held]
        if not len(left):
            break
    return first, after, place


def run_hashes(words: np.ndarray, begin: np.ndarray, end: np.ndarray, salt: int = 0) -> np.ndarray:
    """64-bit hashes of the words from ``begin`` to before ``end``."""
    factor = FACTOR + np.uint64(2 * salt)
    inverse = np.uint64(pow(int(factor), -1, 1 << 64))
    power = np.cumprod(np.append(np.uint64(1), np.full(len(words), factor)), dtype=np.uint64)
    back = np.cumprod(np.append(np.uint64(1), np.full(len(words), inverse)), dtype=np.uint64)
    total = np.append(np.uint64(0), np.cumsum(mixed(words + np.uint64(salt)) * power[:-1], dtype=np.uint64))
    return mixed((total[end] - total[begin]) * back[begin] + (end - begin).astype(np.uint64))


def word_hashes(text: bytes) -> np.ndarray:
    found = text.split()  # bytes: at ASCII white space only
    return np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))


class Block(NamedTuple):
    """Words of some texts in a row; ``row`` and ``shift`` say to which text and which place a window belongs."""

    words: np.ndarray
    starts: np.ndarray
    row: np.ndarray
    shift: np.ndarray


def blocks(texts: list[bytes], window: int) -> Iterator[Block]:
    """Every window of the texts once, in blocks of about ``BLOCK_WORDS``; long texts are cut, with an overlap."""
    pieces: list[tuple[int, int, np.ndarray]] = []
    held = 0

    def block() -> Block:
        size = np.array([len(p[2]) for p in pieces])
        many, begin = size - window + 1, np.cumsum(size) - size
        within = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
        return Block(
            np.concatenate([p[2] for p in pieces]),
            within + np.repeat(begin, many),
            np.repeat([p[0] for p in pieces], many),
            np.repeat(np.array([p[1] for p in pieces]) - begin, many),
        )

    for row, text in enumerate(texts):
        words = word_hashes(text)
        for at in range(0, len(words) - window + 1, BLOCK_WORDS):
            pieces.append((row, at, words[at : at + BLOCK_WORDS + window - 1]))
            held += len(pieces[-1][2])
            if held >= BLOCK_WORDS:
                yield block()
                pieces, held = [], 0
    if pieces:
        yield block()


def stretches(docs: DataFrame, window: int, rounds: int) -> DataFrame:
    """``name, whole, doc_id, first, last``: rows of windows of ``docs`` (doc_id, body) that share a symbol, and their hash."""

    def found(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids = batch["doc_id"].to_numpy(np.int64)
            for b in blocks(list(batch["body"]), window):
                begin, end, place = window_symbols(b.words, b.starts, window, rounds)
                new = np.flatnonzero((np.diff(place) != 0) | (np.diff(b.starts) != 1)) + 1
                first, last = np.append(0, new), np.append(new, len(place)) - 1
                name = run_hashes(b.words, begin[first], end[first], 1)
                whole = run_hashes(b.words, b.starts[first], b.starts[last] + window)
                shift = b.shift[first]
                yield pd.DataFrame({
                    "name": name.view(np.int64), "whole": whole.view(np.int64), "doc_id": ids[b.row[first]],
                    "first": b.starts[first] + shift, "last": b.starts[last] + shift,
                })

    return docs.mapInPandas(found, "name long, whole long, doc_id long, first long, last long")


def matched(rows: DataFrame, keys: DataFrame, on: list[str]) -> DataFrame:
    """``rows`` joined with ``keys``, one row for each key and with its number of rows as ``times``.

    The most frequent keys are sent to all tasks, so that no task gets all
    rows of such a key; each of the others has few of all rows.
    """
    frequent = F.broadcast(keys.orderBy(F.desc("times"), *on).limit(FREQUENT_KEYS))
    rest = rows.join(frequent.select(*on), on, "left_anti").join(keys, on)
    return rows.join(frequent, on).unionByName(rest).drop("times")


def asked(a: np.ndarray, b: np.ndarray, doc: np.ndarray, first: np.ndarray) -> pd.DataFrame:
    """A row for each window; ``least`` is the smallest document of the batch that has it.

    Only the windows of that document keep their hashes, to be compared with
    other batches. The rest are settled and get hashes of their own, so that a
    window of very many documents sends few rows to the task that compares it.
    """
    order = np.lexsort((doc, b, a))
    a, b, doc, first = a[order], b[order], doc[order], first[order]
    new = np.append(True, (a[1:] != a[:-1]) | (b[1:] != b[:-1]))
    least = doc[new][np.cumsum(new) - 1]
    settled = least < doc
    a = np.where(settled, mixed(doc.view(np.uint64)), a)
    b = np.where(settled, mixed(first.view(np.uint64)), b)
    return pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64), "doc_id": doc, "first": first, "least": least})


def repeated_windows(texts: DataFrame, open_stretches: DataFrame, window: int) -> DataFrame:
    """``doc_id, first, last``: windows of the open stretches that a smaller document has in its own open stretches."""

    def compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for doc, body, spans in zip(batch["doc_id"].tolist(), batch["body"], batch["found"]):
                words = word_hashes(body)
                at = np.unique(np.concatenate([np.arange(s["first"], s["last"] + 1) for s in spans]))
                hashes = (run_hashes(words, at, at + window, salt) for salt in (1, 2))
                found.append((*hashes, np.full(len(at), doc), at))
            if found:
                yield asked(*map(np.concatenate, zip(*found)))

    own = open_stretches.groupBy("doc_id").agg(F.collect_set(F.struct("first", "last")).alias("found"))
    windows = texts.join(own, "doc_id").mapInPandas(compared, "a long, b long, doc_id long, first long, least long")
    least = F.min("least").over(Window.partitionBy("a", "b"))
    return windows.withColumn("least", least).where("least < doc_id").select("doc_id", "first", F.col("first").alias("last"))


def without(text: bytes, found: list | None, window: int) -> tuple[bytes, int, int]:
    """The words outside all found windows, joined by blanks; the number of words, and of those removed."""
    words = text.split()
    gone = np.zeros(len(words) + 1, np.int64)
    for s in [] if found is None else found:
        gone[s["first"]] += 1
        gone[s["last"] + window] -= 1
    kept = [w for w, n in zip(words, np.cumsum(gone).tolist()) if not n]
    return b" ".join(kept), len(words), len(words) - len(kept)


def remove_shared_passages(docs: DataFrame, window: int = WINDOW, rounds: int = ROUNDS) -> DataFrame:
    """Per document: ``doc_id, kept`` (the remaining words, joined by blanks), ``n_words, n_removed``.

    A word is removed if it lies in ``window`` words in a row that also stand
    in a document with a smaller doc_id. Words are what ASCII white space
    separates, and compared as they are; null texts have none, and texts with
    fewer words than a window lose none. Repeated rows of a document are each
    treated alike and take nothing from each other. Rows without a doc_id come
    before or after no other, so they keep their words and take none. An empty
    table gives an empty result; other columns are ignored.
    """
    body = F.encode(F.coalesce("text", F.lit("")), "UTF-8").alias("body")
    # Both joins below need the texts by doc_id; the filter makes their plans alike, so that Spark shuffles the texts once.
    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), body)
    every = stored(stretches(texts, window, rounds), "stretches")
    times = F.count("*").alias("times")
    names = every.groupBy("name").agg(
        (F.min("doc_id") < F.max("doc_id")).alias("shared"), (F.min("whole") < F.max("whole")).alias("differ"), times
    )
    shared = stored(matched(every, stored(names.where("shared").drop("shared"), "shared-symbols"), ["name"]), "shared-stretches")
    least = stored(shared.groupBy("name", "whole").agg(F.min("doc_id").alias("least"), times), "least-documents")
    known = stored(matched(shared, least, ["name", "whole"]).where("differ or doc_id > least"), "known-stretches")
    copies = known.where("doc_id > least").select("doc_id", "first", "last")
    windows = repeated_windows(texts, known.where("doc_id = least"), window)
    own = copies.unionByName(windows).groupBy("doc_id").agg(F.collect_set(F.struct("first", "last")).alias("found"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [without(text, found, window) for text, found in zip(batch["body"], batch["found"])]
            yield pd.DataFrame(rows, columns=["kept", "n_words", "n_removed"]).assign(doc_id=batch["doc_id"].to_numpy())

    result = "doc_id long, kept binary, n_words long, n_removed long"
    unplaced = docs.where("doc_id is null").select(F.col("doc_id").cast("long"), body, F.lit(None).alias("found"))
    placed = texts.join(own, "doc_id", "left")
    found = placed.mapInPandas(cut, result).unionByName(unplaced.mapInPandas(cut, result))
    return found.withColumn("kept", F.decode("kept", "UTF-8"))
