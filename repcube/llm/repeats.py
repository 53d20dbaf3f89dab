"""Remove passages that an earlier document already has, byte for byte.

A string of ``LENGTH`` bytes that also starts in a document with a smaller id
is removed wherever it stands. Every such string is known by its key, the
least hash of the ``GRAM``-byte strings inside it. Neighbouring strings mostly
share their key, so a text has few keys, and only strings whose key occurs in
two documents can be repeats. Those alone are then compared in full:

1. every document hands in its keys, and gets back those that others have too;
2. the stretches of text behind these keys meet by key, and the smallest
   document that holds a string is found for each string in them;
3. every document drops what a smaller one holds.

Texts are read in blocks. A key or stretch that several documents of a task
share is mostly settled inside the task. What is settled doesn't go where its
key is compared but is spread evenly, so a passage that stands in a third of
all documents loads no task with all of them.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LENGTH, GRAM = 50, 16
BLOCK_BYTES = 4 << 20
# Stretches of text that a task remembers.
CACHED_STRETCHES = 200_000
# Text for which there is one group of keys.
BYTES_PER_GROUP = 8 << 20
FACTOR = np.uint64(0x9E3779B97F4A7C15)
MIXER = np.uint64(0xD6E8FEB86659FD93)


def rolling(data: np.ndarray, length: int) -> np.ndarray:
    """64-bit hashes of all strings of ``length`` bytes, put together from those of halves."""
    done, found, have, factor, power = 0, None, 1, FACTOR, data.astype(np.uint64) + np.uint64(1)
    done_factor = np.uint64(1)
    with np.errstate(over="ignore"):
        while True:
            if length & have:
                size = len(data) - done - have + 1
                found = power[:size] if found is None else found[:size] + done_factor * power[done : done + size]
                done, done_factor = done + have, done_factor * factor
            if done == length:
                found = (found ^ (found >> np.uint64(32))) * MIXER
                return found ^ (found >> np.uint64(29))
            power = power[:-have] + factor * power[have:]
            have, factor = have * 2, factor * factor


def least_in(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` neighbouring values."""
    have = 1
    while have * 2 <= width:
        values, have = np.minimum(values[:-have], values[have:]), have * 2
    return values if have == width else np.minimum(values[: len(values) - (width - have)], values[width - have :])


def codes(keys: np.ndarray, groups: int) -> np.ndarray:
    """A group for each key and, below it, 32 more bits of the key; different keys can share a code."""
    mixed = keys * MIXER
    return ((mixed >> np.uint64(33)) % np.uint64(groups) << np.uint64(32) | (mixed >> np.uint64(1)) & np.uint64(0xFFFFFFFF)).astype(np.int64)


class Block:
    """Some texts in a row, with the runs of neighbouring strings that share a key."""

    def __init__(self, ids: np.ndarray, texts: list[bytes]):
        order = np.argsort(ids, kind="stable")
        self.ids = ids[order]
        self.data = b"".join([texts[k] for k in order])
        sizes = np.array([len(texts[k]) for k in order], np.int64)
        self.begin = np.cumsum(sizes) - sizes
        self.first = self.end = self.text = np.zeros(0, np.int64)
        self.keys = np.zeros(0, np.uint64)
        if len(self.data) < LENGTH:
            return
        keys = least_in(rolling(np.frombuffer(self.data, np.uint8), GRAM), LENGTH - GRAM + 1)
        new = np.flatnonzero(keys[1:] != keys[:-1]) + 1
        # Runs end with their text; strings that reach into the next text are none.
        starts = np.unique(np.concatenate([[0], new, self.begin[sizes >= LENGTH]]))
        text = np.searchsorted(self.begin, starts, "right") - 1
        stop = np.minimum(np.append(starts[1:], len(keys)), self.begin[text] + sizes[text] - LENGTH + 1)
        held = stop > starts
        self.first, self.end, self.text = starts[held], stop[held], text[held]
        self.keys = keys[self.first]


def _blocks(batch: pd.DataFrame) -> Iterator[tuple[pd.DataFrame, Block]]:
    """The rows of a batch in blocks of about ``BLOCK_BYTES``; null texts are empty."""
    texts = [t or b"" for t in batch["body"]]
    group = np.cumsum([len(t) for t in texts]) // BLOCK_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(batch)]
    for a, b in zip(cuts, cuts[1:]):
        if b > a:
            yield batch.iloc[a:b], Block(batch["doc_id"].to_numpy(np.int64)[a:b], texts[a:b])


def settled_group(block: Block, groups: int) -> int:
    """A group, below zero and so apart from those of keys, for what a block has settled."""
    return -1 - int(codes(block.ids[:1].astype(np.uint64), groups)[0] >> 32)


def key_rows(block: Block, groups: int) -> list[tuple[int, int, bool, bytes, bytes, bytes]]:
    """``to, group, settled, ids, own, short``: the keys that two documents of the block share, and one document asking for each key."""
    found = codes(block.keys, groups)
    order = np.lexsort((block.text, found))
    found, text = found[order], block.text[order]
    once = np.ones(len(found), bool)
    once[1:] = (found[1:] != found[:-1]) | (text[1:] != text[:-1])
    found, text = found[once], text[once]
    _, first, times = np.unique(found, return_index=True, return_counts=True)
    rows, apart = [], settled_group(block, groups)
    for settled, some in ((True, np.flatnonzero(np.repeat(times, times) > 1)), (False, first)):
        group = found[some] >> 32
        cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(some)]
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                texts, own = np.unique(text[some[a:b]], return_inverse=True)
                short = (found[some[a:b]] & 0xFFFFFFFF).astype(np.uint32)
                to = apart if settled else int(group[a])
                rows.append((to, int(group[a]), settled, block.ids[texts].tobytes(), own.astype(np.uint32 if len(texts) > 65535 else np.uint16).tobytes(), short.tobytes()))
    return rows


def shared_keys(docs: DataFrame, groups: int) -> DataFrame:
    """``doc_id, code`` for the keys of ``docs`` (doc_id, body) that occur in two documents or more."""

    def hand_in(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, block in _blocks(batch):
                yield pd.DataFrame(key_rows(block, groups), columns=["to", "group", "settled", "ids", "own", "short"])

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        ids = np.concatenate(
            [np.frombuffer(i, np.int64)[np.frombuffer(o, np.uint32 if len(i) > 65535 * 8 else np.uint16)] for i, o in zip(rows["ids"], rows["own"])]
        )
        short = np.frombuffer(b"".join(rows["short"]), np.uint32)
        sizes = [len(k) // 4 for k in rows["short"]]
        settled, group = np.repeat(rows["settled"].to_numpy(bool), sizes), np.repeat(rows["group"].to_numpy(np.int64), sizes)
        # One document of each block asks for a code, so a code asked for twice is shared.
        asked, times = np.unique(short[~settled], return_counts=True)
        found = settled | np.isin(short, asked[times > 1])
        return pd.DataFrame({"doc_id": ids[found], "code": (group[found] << 32) + short[found].astype(np.int64)})

    handed = docs.mapInPandas(hand_in, "to long, group long, settled boolean, ids binary, own binary, short binary")
    return handed.groupBy("to").applyInPandas(compare, "doc_id long, code long")


def pack_stretches(rows: list[tuple[int, int, int, bytes | None]]) -> bytes:
    """``doc_id, start, stop, stretch`` in one compressed piece; a stretch that is settled has no text."""
    numbers = np.array([r[:3] for r in rows], np.int64).T
    settled = np.array([r[3] is None for r in rows])
    text = b"".join([r[3] for r in rows if r[3] is not None])
    return zstandard.compress(np.int64(len(rows)).tobytes() + numbers.tobytes() + settled.tobytes() + text, 1)


def held_before(packed: list[bytes]) -> pd.DataFrame:
    """``doc_id, start, stop``: the settled stretches, and the parts of others whose strings a smaller document among them has."""
    numbers, flags, texts = [], [], []
    for piece in map(zstandard.decompress, packed):
        n = int(np.frombuffer(piece, np.int64, 1)[0])
        numbers.append(np.frombuffer(piece, np.int64, 3 * n, 8).reshape(3, n))
        flags.append(np.frombuffer(piece, bool, n, 8 + 24 * n))
        texts.append(piece[8 + 25 * n :])
    every, settled = np.concatenate(numbers, axis=1), np.concatenate(flags)
    found = [every[:, settled]]
    doc, start, stop = every[:, ~settled]
    if len(doc):
        sizes = stop - start
        begin, counts = np.cumsum(sizes) - sizes, sizes - LENGTH + 1
        row = np.repeat(np.arange(len(doc)), counts)
        offset = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
        _, same = np.unique(rolling(np.frombuffer(b"".join(texts), np.uint8), LENGTH)[begin[row] + offset], return_inverse=True)
        least = np.full(same.max() + 1, np.iinfo(np.int64).max)
        np.minimum.at(least, same, doc[row])
        gone = np.flatnonzero(least[same] < doc[row])
        if len(gone):
            new = np.flatnonzero((np.diff(gone) > 1) | (np.diff(row[gone]) > 0)) + 1
            first, last = gone[np.append(0, new)], gone[np.append(new - 1, len(gone) - 1)]
            at = start[row[first]]
            found.append(np.array([doc[row[first]], at + offset[first], at + offset[last] + LENGTH]))
    return pd.DataFrame(np.concatenate(found, axis=1).T, columns=["doc_id", "start", "stop"])


def stretch_rows(block: Block, wanted: np.ndarray, holder: dict[bytes, int], groups: int) -> dict[int, list[tuple[int, int, int, bytes | None]]]:
    """``doc_id, start, stop, stretch`` by group, for the block's stretches with a wanted code.

    ``holder`` has the smallest document so far of each stretch and is brought up to date.
    """
    found = codes(block.keys, groups)
    some = np.flatnonzero(np.isin(found, wanted))
    text, settled = block.text[some], settled_group(block, groups)
    rows: dict[int, list] = defaultdict(list)
    for a, b, doc, begin, group in zip(
        block.first[some].tolist(),
        (block.end[some] + LENGTH - 1).tolist(),
        block.ids[text].tolist(),
        block.begin[text].tolist(),
        (found[some] >> 32).tolist(),
    ):
        stretch = block.data[a:b]
        # What a smaller document of the task holds is settled; the smallest ones so far are compared elsewhere.
        if holder.get(stretch, doc) >= doc:
            holder[stretch] = doc
        else:
            stretch, group = None, settled
        rows[group].append((doc, a - begin, b - begin, stretch))
    return rows


def repeated_spans(docs: DataFrame, shared: DataFrame, groups: int) -> DataFrame:
    """``doc_id, start, stop``: bytes of ``docs`` to remove; spans can overlap."""

    def stretches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        holder: dict[bytes, int] = {}
        for batch in batches:
            for part, block in _blocks(batch):
                if len(holder) > CACHED_STRETCHES:
                    holder.clear()
                wanted = np.unique(np.concatenate([np.asarray(k, np.int64) for k in part["codes"]]))
                rows = stretch_rows(block, wanted, holder, groups)
                yield pd.DataFrame({"to": list(rows), "packed": list(map(pack_stretches, rows.values()))})

    own = shared.groupBy("doc_id").agg(F.collect_set("code").alias("codes"))
    found = docs.join(own, "doc_id").mapInPandas(stretches, "to long, packed binary")
    return found.groupBy("to").applyInPandas(lambda rows: held_before(list(rows["packed"])), "doc_id long, start long, stop long")


def cut_spans(text: bytes, spans: list[tuple[int, int]]) -> tuple[bytes, int]:
    """The text without the spans, and the number of separate runs that they form."""
    kept, runs, at, end = [], 0, 0, -1
    for start, stop in sorted(spans):
        if start > end:
            kept.append(text[at:start])
            runs += 1
        end = max(end, stop)
        at = end
    return b"".join([*kept, text[at:]]), runs


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Per document: ``doc_id, kept`` (the remaining bytes), ``n_bytes, n_removed, n_spans``.

    Texts are UTF-8 bytes and null is empty; matches never reach over two
    documents. Rows without a doc_id come before or after no other, so they
    keep their text and take none. An empty table gives an empty result; columns
    other than ``doc_id`` and ``text`` are ignored. The kept bytes may begin or
    end within a character.
    """
    # Both joins below need the texts by doc_id; the filter makes their plans alike, so that Spark shuffles the texts once.
    body = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    texts = docs.where("doc_id is not null").select("doc_id", body.alias("body"))
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = max(2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), total // BYTES_PER_GROUP)
    spans = repeated_spans(texts, shared_keys(texts, groups), groups)
    own = spans.groupBy("doc_id").agg(F.collect_set(F.struct("start", "stop")).alias("spans"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc, text, found in zip(batch["doc_id"].tolist(), batch["body"], batch["spans"]):
                kept, runs = cut_spans(text, [] if found is None else [(s["start"], s["stop"]) for s in found])
                rows.append((doc, kept, len(text), len(text) - len(kept), runs))
            yield pd.DataFrame(rows, columns=["doc_id", "kept", "n_bytes", "n_removed", "n_spans"])

    none = F.lit(0).cast("long")
    unplaced = docs.where("doc_id is null").select(
        F.col("doc_id").cast("long"), body.alias("kept"), F.octet_length(body).cast("long").alias("n_bytes"), none.alias("n_removed"), none.alias("n_spans")
    )
    found = texts.join(own, "doc_id", "left").mapInPandas(cut, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long")
    return found.unionByName(unplaced)
