"""Exact search for the largest inner products.

Vectors are dealt out in blocks by descending length. All are rotated by the
eigenvectors of the corpus (its singular value decomposition), which puts most
of a product into the leading components: the partial sum over those plus the
Cauchy-Schwarz bound of the rest is an upper bound of the score. Only vectors
whose bound reaches the score that a query already has at rank k are computed
in full, so results are exact whatever the data.

The longest vectors are searched first, for all queries. What a query has at
rank k after them rules out whole blocks of shorter vectors, which it then
never meets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from repcube.llm.tables import numbered, stored

BLOCK_ROWS = 1024
# Candidates that are bounded together; each such step raises the scores to beat.
STEP_ROWS = 256
# Share of the rotated components that the partial sums cover.
LEADING = 0.75

BLOCK = "first long, longest double, n int, ids binary, rows binary"


def scaled(vectors: DataFrame, scale: float, vector: str = "embedding") -> DataFrame:
    """``vec_id, row``: each component x as floor(scale * x); without vectors that are null or hold null, NaN or infinity."""
    x = F.col(vector).cast("array<double>")
    usable = F.forall(x, lambda v: v.isNotNull() & (F.abs(v) < F.lit(float("inf"))))
    return vectors.where(usable).select("vec_id", F.transform(x, lambda v: F.floor(v * scale).cast("double")).alias("row"))


def blocks(rows: DataFrame, dims: int) -> DataFrame:
    """Packed blocks of ``vec_id, row`` by descending length, numbered from 0; short rows are filled up with zeros."""

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), BLOCK_ROWS):
                part = batch.iloc[at : at + BLOCK_ROWS]
                data = np.zeros((len(part), dims))
                for k, row in enumerate(part["row"]):
                    data[k, : len(row)] = row
                ids = part["vec_id"].to_numpy(np.int64)
                longest = float(np.sqrt((data**2).sum(axis=1)).max())
                yield pd.DataFrame([(ids[0], longest, len(ids), ids.tobytes(), data.tobytes())], columns=["first", "longest", "n", "ids", "rows"])

    length = F.aggregate("row", F.lit(0.0), lambda total, v: total + v * v)
    packed = rows.withColumn("length", length).repartitionByRange(F.col("length").desc(), "vec_id")
    packed = packed.sortWithinPartitions(F.col("length").desc(), "vec_id").select("vec_id", "row").mapInPandas(pack, BLOCK)
    return stored(numbered(packed, [F.col("longest").desc(), F.col("first")], "block"), "vector-blocks")


def rotation(vector_blocks: DataFrame, dims: int) -> np.ndarray:
    """Orthogonal axes (columns) of the stored vectors, the one with the largest share of their length first."""

    def products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((dims, dims))
        for batch in batches:
            for rows in batch["rows"]:
                data = np.frombuffer(rows).reshape(-1, dims)
                total += data.T @ data
        yield pd.DataFrame({"at": np.arange(dims * dims), "value": total.ravel()})

    found = vector_blocks.select("rows").mapInPandas(products, "at int, value double").groupBy("at").agg(F.sum("value").alias("value"))
    gram = np.zeros(dims * dims)
    for row in found.collect():
        gram[row["at"]] = row["value"]
    return np.linalg.eigh(gram.reshape(dims, dims))[1][:, ::-1]


def search_block(query_ids, queries, ids, rows, axes, k: int, beat: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The best ``k`` of one block for each query as (query positions, vector ids, scores), less those below the scores in ``beat``.

    ``beat`` is raised to the score at rank k. Rows come by descending length. Equal scores go to the smaller id; a row with the query's own id is left out.
    """
    lead = max(1, int(len(axes) * LEADING))
    turned_q, turned_x = queries @ axes, rows @ axes
    rest_q, rest_x = (np.sqrt((t[:, lead:] ** 2).sum(axis=1)) for t in (turned_q, turned_x))
    length_q, length_x = (np.sqrt((t**2).sum(axis=1)) for t in (queries, rows))
    best = tuple(np.zeros(0, np.int64) for _ in range(3))
    for at in range(0, len(rows), STEP_ROWS):
        step = slice(at, at + STEP_ROWS)
        # Half a unit covers rounding: scores are whole numbers.
        open_q = np.flatnonzero(length_q * length_x[at] > beat - 0.5)
        if not len(open_q):
            break
        bound = turned_q[open_q, :lead] @ turned_x[step, :lead].T + np.outer(rest_q[open_q], rest_x[step])
        q, x = np.nonzero(bound > beat[open_q, None] - 0.5)
        q, x = open_q[q], x + at
        other = query_ids[q] != ids[x]
        q, x = q[other], x[other]
        score = np.einsum("ij,ij->i", queries[q], rows[x]).astype(np.int64)
        q, found, score = (np.concatenate(p) for p in zip(best, (q, ids[x], score)))
        order = np.lexsort((found, -score, q))
        q, found, score = q[order], found[order], score[order]
        rank = np.arange(len(q)) - np.searchsorted(q, q)
        last = rank == k - 1
        beat[q[last]] = np.maximum(beat[q[last]], score[last])
        best = tuple(a[rank < k] for a in (q, found, score))
    return best


def with_scores_to_beat(queries: DataFrame, longest: tuple[bytes, bytes], axes: np.ndarray, k: int) -> DataFrame:
    """Query blocks with the score that each query has at rank k among the longest vectors (``beat``).

    ``reach`` is the length from which on a vector can still beat one of them.
    """
    dims = len(axes)
    shared = queries.sparkSession.sparkContext.broadcast(longest)

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids, rows = np.frombuffer(shared.value[0], np.int64), np.frombuffer(shared.value[1]).reshape(-1, dims)
        for batch in batches:
            found = []
            for packed, data in zip(batch["ids"], batch["rows"]):
                own, turned = np.frombuffer(packed, np.int64), np.frombuffer(data).reshape(-1, dims)
                beat = np.full(len(own), -np.inf)
                search_block(own, turned, ids, rows, axes, k, beat)
                length = np.sqrt((turned**2).sum(axis=1))
                reach = np.where(length > 0, (beat - 0.5) / np.maximum(length, 1), -np.inf)
                found.append((beat.tobytes(), float(reach.min())))
            yield batch.assign(beat=[b for b, _ in found], reach=[r for _, r in found])

    return stored(queries.select("block", "ids", "rows").mapInPandas(search, "block long, ids binary, rows binary, beat binary, reach double"), "query-blocks")


def open_cells(queries: DataFrame, candidates: DataFrame) -> DataFrame:
    """``q, c``: the query and candidate blocks that have to meet."""
    last = max(0, candidates.count() - 1)
    every = queries.select(F.col("block").alias("q"), "reach", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(last).cast("long"))).alias("c"))
    lengths = candidates.select(F.col("block").alias("c"), "longest")
    return every.join(lengths, "c").where("longest > reach").select("q", "c")


def top_products(vectors: DataFrame, is_query: Column, k: int, scale: float = 64) -> DataFrame:
    """``query_id, rank, vec_id, score``: for each query its ``k`` largest inner products with all other vectors.

    ``vectors`` has ``vec_id`` and ``embedding``; components are turned into
    floor(scale * x) and scores are whole numbers. Ties go to the smaller
    vec_id. Vectors that are null or hold null or non-finite components take no
    part; missing trailing components count as zero. Other columns are ignored.
    An empty table gives an empty result.
    """
    rows = stored(scaled(vectors, scale), "scaled-vectors")
    dims = max(1, rows.agg(F.max(F.size("row"))).first()[0] or 1)
    candidates, queries = blocks(rows, dims), blocks(rows.where(is_query), dims)
    axes = rotation(candidates, dims)
    longest = candidates.where("block = 0").select("ids", "rows").first() or (b"", b"")
    queries = with_scores_to_beat(queries, (bytes(longest[0]), bytes(longest[1])), axes, k)
    # Each query block meets each candidate block that can improve it in a cell of its own.
    meeting = stored(open_cells(queries, candidates), "block-pairs")
    cells = meeting.join(queries.select(F.col("block").alias("q"), F.col("ids").alias("query_ids"), F.col("rows").alias("queries"), "beat"), "q").join(
        meeting.join(candidates.select(F.col("block").alias("c"), "ids", "rows"), "c"), ["q", "c"]
    )

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for cell in batch.itertuples():
                query_ids, ids = np.frombuffer(cell.query_ids, np.int64), np.frombuffer(cell.ids, np.int64)
                q, found, score = search_block(
                    query_ids, np.frombuffer(cell.queries).reshape(-1, dims), ids, np.frombuffer(cell.rows).reshape(-1, dims), axes, k,
                    np.frombuffer(cell.beat).copy(),
                )
                yield pd.DataFrame({"query_id": query_ids[q], "vec_id": found, "score": score})

    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id"))
    return (
        cells.select("query_ids", "queries", "beat", "ids", "rows")
        .mapInPandas(search, "query_id long, vec_id long, score long")
        .withColumn("rank", rank)
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
