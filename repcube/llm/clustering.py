"""Exact k-means over integer vectors, with distances that are kept up to date.

The squared distance of a vector v and a centroid c is v.v - 2 v.c + c.c. Every
vector keeps its products v.c with all centroids. When the centroids move, a
product changes by the vector's part of the move, so only the components in
which a centroid did move are looked at, and then the nearest centroid is
looked up anew. All numbers are integers, so nothing is rounded and the result
doesn't depend on how the vectors are dealt out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repcube.llm.tables import stored

# Components from here on could make a distance that no 64-bit integer holds.
LIMIT = 1 << 27
STATE = "vec_id long, row array<int>, products array<long>, cluster int, distance long"


def integer_rows(vectors: DataFrame, dims: int, scale: float) -> DataFrame:
    """``vec_id, row``: each component x as floor(scale * x); only vectors of ``dims`` finite components."""
    x = F.col("embedding").cast("array<double>")
    usable = (F.size(x) == dims) & F.forall(x, lambda v: v.isNotNull() & (F.abs(v) < F.lit(float("inf"))))
    component = lambda v: F.when(F.abs(v * scale) < LIMIT, F.floor(v * scale).cast("int")).otherwise(
        F.raise_error(F.lit(f"a component times {scale} is {LIMIT} or more")).cast("int")
    )
    return vectors.where(usable).select(F.col("vec_id").cast("long"), F.transform(x, component).alias("row"))


def first_centroids(rows: DataFrame, clusters: int, seed: int) -> np.ndarray:
    """The vectors whose ids have the least hashes, in order of the hash; without an id, a vector comes last."""
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    return np.array([r["row"] for r in rows.orderBy(drawn.asc_nulls_last(), "row").limit(clusters).collect()], np.int64)


def assigned(state: DataFrame, before: np.ndarray, after: np.ndarray) -> DataFrame:
    """``state`` after the centroids went from ``before`` to ``after`` (one row for each)."""
    moves = [(k, np.flatnonzero(move), move[move != 0]) for k, move in enumerate(after - before) if move.any()]
    own = (after**2).sum(axis=1)

    def update(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if batch.empty:
                continue
            rows, products = np.stack(batch["row"]).astype(np.int64), np.stack(batch["products"]).astype(np.int64)
            for k, where, by in moves:
                products[:, k] += rows[:, where] @ by
            apart = own - 2 * products
            nearest = apart.argmin(axis=1)  # the first of equals
            distance = apart[np.arange(len(rows)), nearest] + (rows**2).sum(axis=1)
            yield batch.assign(products=list(products), cluster=nearest.astype(np.int32), distance=distance)

    return stored(state.mapInPandas(update, STATE), "clusters")


def moved(state: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid at the floor of its vectors' mean; one without vectors stays."""
    sums = [F.sum(F.get("row", F.lit(k))).alias(f"s{k}") for k in range(centroids.shape[1])]
    after = centroids.copy()
    for r in state.groupBy("cluster").agg(F.count("*").alias("n"), *sums).collect():
        after[r["cluster"]] = [r[f"s{k}"] // r["n"] for k in range(centroids.shape[1])]
    return after


def cluster(vectors: DataFrame, dims: int = 64, clusters: int = 16, rounds: int = 3, scale: float = 64, seed: int = 1) -> DataFrame:
    """Per vector: ``vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256``.

    ``vectors`` has ``vec_id`` and ``embedding``; a component x counts as
    floor(scale * x). Vectors that are null, of another length, or hold null or
    non-finite components are left out. Starting from vectors drawn by hash,
    every round assigns all vectors to the nearest centroid (the smaller number
    on ties) and moves the centroids; then all are assigned once more.
    Repeated rows count once each. With fewer vectors than clusters, each
    starts one; an empty table gives an empty result; other columns are
    ignored. Components of 2**27 or more after scaling raise an error, as
    distances would not be exact.
    """
    rows = integer_rows(vectors, dims, scale)
    centroids = first_centroids(rows, clusters, seed)
    nothing = F.array_repeat(F.lit(0).cast("long"), len(centroids))
    state = rows.select("vec_id", "row", nothing.alias("products"), F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance"))
    if len(centroids):
        state = assigned(state, np.zeros_like(centroids), centroids)
        for _ in range(rounds):
            after = moved(state, centroids)
            state, centroids = assigned(state, centroids, after), after
    sums = state.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia")).collect()
    marks = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    total = sum(r["cluster_inertia"] for r in sums)
    about = state.sparkSession.createDataFrame(
        [(r["cluster"], r["cluster_inertia"], total, marks[r["cluster"]]) for r in sums],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string",
    )
    return state.select("vec_id", "cluster", "distance").join(F.broadcast(about), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
