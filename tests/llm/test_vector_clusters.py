"""Clusters of vectors against plain k-means in whole numbers; all vectors are made up for the tests."""

import hashlib
import math
import random

import pytest

from repcube.llm import clustering

SCHEMA = "vec_id long, embedding array<double>, cluster string, row int"


def plain(vectors: dict, clusters: int, rounds: int) -> dict:
    data = {k: [math.floor(64 * x) for x in v] for k, v in vectors.items()}
    centres = [data[k] for k in sorted(data, key=lambda k: hashlib.sha256(f"1:{k}".encode()).hexdigest())[:clusters]]
    apart = lambda v, c: sum((a - b) ** 2 for a, b in zip(v, c))
    for turn in range(rounds + 1):
        at = {k: min(range(len(centres)), key=lambda c: (apart(v, centres[c]), c)) for k, v in data.items()}
        if turn < rounds:
            for c in range(len(centres)):
                if own := [data[k] for k in at if at[k] == c]:
                    centres[c] = [sum(x) // len(own) for x in zip(*own)]
    far = {k: apart(v, centres[at[k]]) for k, v in data.items()}
    mark = lambda c: hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()
    return {k: (at[k], far[k], sum(far[o] for o in at if at[o] == at[k]), sum(far.values()), mark(centres[at[k]])) for k in data}


@pytest.mark.parametrize("count", [3, 200])
def test_same_as_plain_k_means(spark, count):
    draw = random.Random(count)
    vectors = {k: [draw.gauss(k % 3, 1) for _ in range(6)] for k in range(count)} | {500 + k: [0.5] * 6 for k in range(3)}
    odd = [None, [], [1.0] * 5, [1.0] * 7, [None] * 6, [float("nan")] * 6, [float("-inf")] + [0.0] * 5]
    rows = [(k, v, "x", 1) for k, v in vectors.items()] + [(900 + k, v, None, None) for k, v in enumerate(odd)]
    found = clustering.cluster(spark.createDataFrame(rows, SCHEMA).repartition(4), dims=6, clusters=16, rounds=3)
    assert {r[0]: tuple(r[1:]) for r in found.collect()} == plain(vectors, 16, 3)


def test_repeated_rows_missing_ids_and_empty_tables(spark):
    rows = [(1, [1.0, 2.0])] * 3 + [(None, [5.0, 5.0]), (2, [3.0, 4.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = clustering.cluster(vectors, dims=2, clusters=2)
    assert found.count() == 5 and found.where("vec_id = 1").distinct().count() == 1
    assert clustering.cluster(vectors.limit(0), dims=2).count() == 0


def test_components_too_large_for_exact_distances(spark):
    with pytest.raises(Exception, match="or more"):
        clustering.cluster(spark.createDataFrame([(1, [1e300])], "vec_id long, embedding array<double>"), dims=1)
