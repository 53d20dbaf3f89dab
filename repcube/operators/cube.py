"""The iceberg cube over multi-valued dimensions, and its coverage.

A person counts once in *every* cell whose values all lie in its value sets,
so coarse cells are not sums of fine cells and Spark's ``cube()`` over joined
bridges would count a person once per combination of the dimensions not
grouped.  Instead, each person row (from ``dimension_sets``) is expanded, for
each requested cuboid, into the cross product of just that cuboid's sets:

* ``inline`` emits one row per cuboid, holding the cuboid's sets and ``[null]``
  in unused positions;
* one ``explode`` per position streams the cross product (an empty set emits no
  row, which drops people without a value, as an inner join would);
* one hash aggregate, with one ``count_if`` per population, counts all
  cuboids and populations at once; partial aggregation on the map side
  collapses hot cells (one gender holds most people) before the shuffle.

The cells are then unpivoted to one row per population, zero counts dropped,
and filtered by the threshold of their cuboid size.
"""

from __future__ import annotations

from typing import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..model import POPULATIONS, CubeSpec, Cuboid
from .dimensions import has_values, value_set

CELL_COLUMNS = ("fill_id", "population_id", "properties", "bias_value", "dim_values", "total")


def _int_array(values: Sequence[int]) -> Column:
    return F.array(*[F.lit(int(v)) for v in values]).cast("array<int>")


def _properties_by_index(cuboids: Sequence[Cuboid], index: Column) -> Column:
    table = F.array(*[_int_array(c) for c in cuboids])
    return F.element_at(table, index + 1)


def threshold_filter(thresholds: Mapping[int, int] | None, size: Column, total: Column) -> Column:
    """Keep a cell when its total reaches the threshold of its cuboid size.

    A size without a threshold, or with a null or zero one, keeps every cell.
    """
    cond = F.lit(True)
    for n, t in sorted((thresholds or {}).items()):
        if t:
            cond = F.when(size == n, total >= F.lit(int(t))).otherwise(cond)
    return cond


def bias_cells(
    sets: DataFrame,
    cuboids: Sequence[Cuboid],
    populations: Iterable[int] = (1, 2),
    thresholds: Mapping[int, int] | None = None,
    bias: str = "gender",
) -> DataFrame:
    """Cells ``(fill_id, population_id, properties, bias_value, dim_values, total)``.

    ``sets`` holds one row per person (``fill_id``, the bias column, the person
    columns that populations test, and the value sets); ``cuboids`` are tuples
    of property ids in ascending order.
    """
    cuboids = [tuple(sorted(c)) for c in cuboids]
    populations = list(populations)
    width = max((len(c) for c in cuboids), default=0)
    pad = F.array(F.lit(None).cast("string"))
    per_cuboid = [
        F.struct(
            F.lit(i).alias("_cuboid"),
            *[(value_set(c[j]) if j < len(c) else pad).alias(f"_s{j}") for j in range(width)],
        )
        for i, c in enumerate(cuboids)
    ]
    flags = [POPULATIONS[p].predicate().alias(f"_in{p}") for p in populations]
    rows = sets.where(F.col(bias).isNotNull()).select(
        "fill_id", F.col(bias).cast("bigint").alias("bias_value"), *flags, F.inline(F.array(*per_cuboid))
    )
    keep = ["fill_id", "bias_value", "_cuboid", *[f"_in{p}" for p in populations]]
    for j in range(width):
        rows = rows.select(*keep, *[f"_v{k}" for k in range(j)], *[f"_s{k}" for k in range(j + 1, width)],
                           F.explode(f"_s{j}").alias(f"_v{j}"))
    values = [f"_v{j}" for j in range(width)]
    counted = rows.groupBy("fill_id", "_cuboid", "bias_value", *values).agg(
        *[F.count_if(F.col(f"_in{p}")).alias(f"_t{p}") for p in populations]
    )
    properties = _properties_by_index(cuboids, F.col("_cuboid"))
    dim_values = (
        F.slice(F.array(*[F.col(v) for v in values]), 1, F.size(properties))
        if width
        else F.array().cast("array<string>")
    )
    by_population = F.inline(
        F.array(*[F.struct(F.lit(p).cast("int").alias("population_id"), F.col(f"_t{p}").alias("total")) for p in populations])
    )
    cells = counted.select(
        "fill_id", properties.alias("properties"), "bias_value", dim_values.alias("dim_values"), by_population
    )
    return cells.where(
        (F.col("total") > 0) & threshold_filter(thresholds, F.size("properties"), F.col("total"))
    ).select(
        F.col("fill_id").cast("int"), "population_id", "properties", "bias_value",
        F.col("dim_values").cast("array<string>"), F.col("total").cast("bigint"),
    )


def cube_cells(sets: DataFrame, spec: CubeSpec) -> DataFrame:
    return bias_cells(sets, spec.cuboids(), spec.populations, spec.thresholds)


def eligible(cuboid: Cuboid, bias: str = "gender", presence: Callable[[int], Column] = has_values) -> Column:
    cond = F.col(bias).isNotNull()
    for d in cuboid:
        cond = cond & presence(d)
    return cond


def coverage(
    sets: DataFrame,
    cuboids: Sequence[Cuboid],
    populations: Iterable[int] = (1, 2),
    fill_id: int | None = None,
    bias: str = "gender",
    presence: Callable[[int], Column] = has_values,
) -> DataFrame:
    """Per (population, cuboid): eligible people and the sum of their link counts.

    A person is eligible for a cuboid when its bias is known and it has a value
    in every dimension of the cuboid.  Thresholds do not apply and the bias is
    not split.  All cuboids and populations are computed by one aggregate over
    the person rows (a map-side partial aggregate and a tiny final one).
    ``presence`` tests whether a person has a value of a dimension: on value
    sets (the default) or on the flags of ``dimension_flags``.  With
    ``fill_id`` given, the result has a row per cuboid even for an empty fill.
    """
    cuboids = [tuple(sorted(c)) for c in cuboids]
    populations = list(populations)
    aggs = []
    for i, c in enumerate(cuboids):
        for p in populations:
            cond = eligible(c, bias, presence) & POPULATIONS[p].predicate()
            aggs.append(F.count_if(cond).alias(f"_n_{i}_{p}"))
            aggs.append(F.sum(F.when(cond, F.col("sitelink_count"))).alias(f"_s_{i}_{p}"))
    if fill_id is None:
        totals = sets.groupBy("fill_id").agg(*aggs)
    else:
        totals = sets.agg(*aggs).withColumn("fill_id", F.lit(int(fill_id)))
    entries = [
        F.struct(
            F.lit(p).cast("int").alias("population_id"),
            _int_array(c).alias("properties"),
            F.col(f"_n_{i}_{p}").cast("bigint").alias("entities"),
            F.col(f"_s_{i}_{p}").cast("bigint").alias("link_total"),
        )
        for i, c in enumerate(cuboids)
        for p in populations
    ]
    return totals.select(F.col("fill_id").cast("int").alias("fill_id"), F.inline(F.array(*entries)))
