"""Near-duplicate groups by 64-bit SimHash fingerprints and BK-trees.

A fingerprint sums up the word shingles of a text; similar texts differ in few
bits. Two fingerprints within ``radius`` bits agree on at least one of
``radius + 1`` equal parts of their bits, so each part's value names a shard
in which they meet. A shard holds its fingerprints in a BK-tree, whose
children are keyed by their Hamming distance to the parent; a search follows
only edges within the radius. Copies share a fingerprint and enter once, and a
shard returns a spanning forest of its links, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repcube.llm.components import connected_components
from repcube.llm.tables import stored

BITS = 64
HASH_SEED = 42


def fingerprint_of(text: str | None, words: int) -> str:
    """16 hex digits. A bit is set if it is set in more than half of the shingles' hashes; zero without words."""
    found = (text or "").encode("utf-8", "surrogatepass").lower().split()  # bytes: only A to Z, only ASCII white space
    if not found:
        return "0" * (BITS // 4)
    shingles = map(b" ".join, zip(*(found[k:] for k in range(words)))) if len(found) >= words else [b" ".join(found)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64).astype(">u8")
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, BITS // 8), axis=1).sum(axis=0, dtype=np.int64)
    return np.packbits(ones * 2 > len(hashes)).tobytes().hex()


def fingerprint(text: str | Column, words: int = 3) -> Column:
    """The SimHash of a text column's lower-cased word shingles as 16 hex digits."""

    @F.pandas_udf("string")
    def of_batch(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint_of(t, words) for t in texts], dtype=object)

    return of_batch(text)


def spanning_links(prints: list[int], radius: int) -> Iterator[tuple[int, int]]:
    """Pairs of positions within ``radius`` bits that connect the same groups as all such pairs."""
    group = list(range(len(prints)))

    def root(k: int) -> int:
        while group[k] != k:
            group[k] = k = group[group[k]]
        return k

    children: list[dict[int, int]] = [{} for _ in prints]
    for new in range(1, len(prints)):
        own, near = prints[new], [0]
        while near:
            node = near.pop()
            apart = (own ^ prints[node]).bit_count()
            if apart <= radius and (r := root(node)) != root(new):
                group[root(new)] = r
                yield node, new
            near += [c for d, c in children[node].items() if apart - radius <= d <= apart + radius]
        node = 0
        while (kept := children[node].setdefault((own ^ prints[node]).bit_count(), new)) != new:
            node = kept


def _shard_links(batches: Iterator[pd.DataFrame], radius: int) -> Iterator[pd.DataFrame]:
    """Links within each run of rows of one shard; rows come sorted by shard."""

    def links(rows: pd.DataFrame) -> pd.DataFrame:
        shards, prints, ids = rows["shard"].to_numpy(), rows["bits"].to_numpy().view(np.uint64).tolist(), rows["id"].tolist()
        ends = np.flatnonzero(np.diff(shards)) + 1
        found = []
        for first, end in zip([0, *ends.tolist()], [*ends.tolist(), len(rows)]):
            if end - first > 1:
                found += [(ids[first + a], ids[first + b]) for a, b in spanning_links(prints[first:end], radius)]
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    open_rows: list[pd.DataFrame] = []
    for batch in batches:
        if batch.empty:
            continue
        last = batch["shard"].iloc[-1]
        cut = int(np.searchsorted((batch["shard"] == last).to_numpy(), True))
        if cut or (open_rows and open_rows[0]["shard"].iloc[0] != last):
            yield links(pd.concat([*open_rows, batch.iloc[:cut]]))
            open_rows = []
        open_rows.append(batch.iloc[cut:])
    if open_rows:
        yield links(pd.concat(open_rows))


def print_links(prints: DataFrame, radius: int) -> DataFrame:
    """Links ``a, b`` between rows of ``id, bits`` (distinct fingerprints) that differ in at most ``radius`` bits."""
    parts, width = radius + 1, -(-BITS // (radius + 1))
    shard = [
        (F.shiftrightunsigned("bits", k * width).bitwiseAND(F.lit((1 << width) - 1)) * parts + k) for k in range(parts)
    ]
    tasks = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        prints.select("id", "bits", F.explode(F.array(*shard)).alias("shard"))
        .repartition(tasks, "shard")
        .sortWithinPartitions("shard", "id")
        .mapInPandas(lambda batches: _shard_links(batches, radius), "a long, b long")
    )


def simhash_groups(docs: DataFrame, words: int = 3, radius: int = 3) -> DataFrame:
    """Per document: ``doc_id, fingerprint, component_id``.

    Fingerprints are linked when they differ in at most ``radius`` bits (up to
    7); component_id is the smallest doc_id reachable over links, the
    document's own included. Texts with fewer words than a shingle count as
    one shingle; rows that repeat a document get the same result; null texts and texts without words have fingerprint zero and
    are linked like any other. An empty table gives an empty result; columns
    other than ``doc_id`` and ``text`` are ignored.
    """
    prints = stored(docs.select("doc_id", fingerprint("text", words).alias("fingerprint")), "fingerprints")
    halves = [F.conv(F.substring("fingerprint", at, 8), 16, 10).cast("long") for at in (1, 9)]
    distinct = stored(
        prints.groupBy("fingerprint").agg(F.min("doc_id").alias("id")).withColumn("bits", F.shiftleft(halves[0], 32).bitwiseOR(halves[1])),
        "distinct-fingerprints",
    )
    found = connected_components(print_links(distinct.select("id", "bits"), radius))
    groups = distinct.join(found, "id", "left").select("fingerprint", F.coalesce("component", "id").alias("component_id"))
    return prints.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_copies(docs: DataFrame, words: int = 3, radius: int = 3) -> DataFrame:
    """``docs`` with one document (the smallest doc_id) of each near-duplicate group, columns unchanged."""
    groups = simhash_groups(docs, words, radius)
    dropped = stored(groups.where("doc_id != component_id").select(F.col("doc_id").alias("_doc_id")), "near-copies")
    return docs.join(dropped, docs["doc_id"] == dropped["_doc_id"], "left_anti")
