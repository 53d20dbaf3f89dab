"""Finding cells by their values: by position, by predicate, and stored reads.

A request names one cuboid exactly (a key of another length never matches)
and constrains values; ``"all"`` or ``None`` leave a position free, and a
callable builds any predicate on the value column, such as a numeric range.
Values are text in the key, so numeric tests cast first (``try_cast``) and
never compare years as strings.
"""

from __future__ import annotations

from typing import Callable, Mapping, Sequence, Union

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .keys import properties_equal

WILDCARD = "all"
Constraint = Union[str, int, None, Callable[[Column], Column]]


def _value_test(value: Column, constraint: Constraint) -> Column:
    if constraint is None or constraint == WILDCARD:
        return F.lit(True)
    if callable(constraint):
        return constraint(value)
    return value == F.lit(str(constraint))


def by_position(
    cells: DataFrame,
    properties: Sequence[int],
    values: Sequence[Constraint],
    bias_value: int | None = None,
    population_id: int | None = None,
) -> DataFrame:
    """Cells of exactly ``properties`` whose value at each position passes its constraint."""
    cond = properties_equal(list(properties))
    for i, constraint in enumerate(values):
        cond = cond & _value_test(F.get(F.col("dim_values"), i), constraint)
    if bias_value is not None:
        cond = cond & (F.col("bias_value") == F.lit(int(bias_value)))
    if population_id is not None:
        cond = cond & (F.col("population_id") == F.lit(int(population_id)))
    return cells.where(cond)


def by_predicate(
    cells: DataFrame,
    properties: Sequence[int],
    constraints: Mapping[int, Constraint],
    population_id: int | None = None,
) -> DataFrame:
    """Cells of exactly ``properties`` filtered by ``{property: constraint}``."""
    props = list(properties)
    values: list[Constraint] = [WILDCARD] * len(props)
    for prop, constraint in constraints.items():
        values[props.index(prop)] = constraint
    return by_position(cells, props, values, population_id=population_id)


def numeric_range(low: int | None = None, high: int | None = None, high_inclusive: bool = False) -> Callable[[Column], Column]:
    """Predicate on a text value read as an integer: ``low <= v < high`` (or ``<= high``)."""

    def test(value: Column) -> Column:
        number = value.try_cast("bigint")
        cond = number.isNotNull()
        if low is not None:
            cond = cond & (number >= F.lit(int(low)))
        if high is not None:
            cond = cond & ((number <= F.lit(int(high))) if high_inclusive else (number < F.lit(int(high))))
        return cond

    return test


def read_stored_cells(spark: SparkSession, path: str, fill_id: int, properties: Sequence[int] | None = None) -> DataFrame:
    """Stored cells of one fill (partition pruning on ``fill_id``), optionally one cuboid."""
    cells = spark.read.parquet(path).where(F.col("fill_id") == F.lit(int(fill_id)))
    if properties is not None:
        cells = cells.where(properties_equal(list(properties)))
    return cells
