"""Gender cells of the latest active fill: single cuboids, mixes and whole cubes.

Every query here resolves the newest active fill from the catalog, builds the
people's value sets for just the dimensions it needs (one shuffle), and counts
all of its cuboids and populations in one aggregate.
"""

from __future__ import annotations

from typing import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.catalog import yyyymmdd
from ..model import (
    ALL_PAIRS,
    CITIZENSHIP,
    DATE_OF_BIRTH,
    DATE_OF_DEATH,
    DIMENSIONS,
    FULL_LATTICE,
    GENDER,
    OCCUPATION,
    POPULATIONS,
    PROJECT,
    SHIPPED,
    CubeSpec,
    Cuboid,
)
from ..operators.catalog import resolve_latest
from ..operators.cube import bias_cells, coverage
from ..operators.dimensions import dimension_flags, dimension_sets, has_flag
from ..sources.tables import KnowledgeBase


def latest_sets(kb: KnowledgeBase, dimensions: Sequence[int]) -> tuple[int, DataFrame]:
    fill = resolve_latest(kb.table("fills"))
    return fill.fill_id, dimension_sets(kb, [fill.fill_id], dimensions)


def latest_cells(
    spark: SparkSession,
    root: str,
    cuboids: Sequence[Cuboid],
    thresholds: Mapping[int, int] | None = None,
    populations: Sequence[int] = (1, 2),
) -> DataFrame:
    """Cells of the given cuboids for the newest active fill."""
    kb = KnowledgeBase(spark, root)
    dims = sorted({d for c in cuboids for d in c})
    _, sets = latest_sets(kb, dims)
    return bias_cells(sets, cuboids, populations, thresholds)


def latest_cube(spark: SparkSession, root: str, spec: CubeSpec) -> DataFrame:
    """Cells of every cuboid of ``spec`` for the newest active fill."""
    return latest_cells(spark, root, spec.cuboids(), spec.thresholds, spec.populations)


def bias_counts_project(spark: SparkSession, root: str) -> DataFrame:
    """People by gender and project (every link code as stored), both populations."""
    return latest_cells(spark, root, [(PROJECT,)])


def bias_counts_citizenship(spark: SparkSession, root: str) -> DataFrame:
    """People by gender and country of citizenship, both populations."""
    return latest_cells(spark, root, [(CITIZENSHIP,)])


def bias_counts_occupation(spark: SparkSession, root: str) -> DataFrame:
    """People by gender and directly held occupation, both populations."""
    return latest_cells(spark, root, [(OCCUPATION,)])


def bias_counts_birth_year(spark: SparkSession, root: str) -> DataFrame:
    """People by gender and year of birth, both populations."""
    return latest_cells(spark, root, [(DATE_OF_BIRTH,)])


def bias_counts_death_year(spark: SparkSession, root: str) -> DataFrame:
    """People by gender and year of death, both populations."""
    return latest_cells(spark, root, [(DATE_OF_DEATH,)])


def bias_counts_project_citizenship(spark: SparkSession, root: str) -> DataFrame:
    """People by gender, project and citizenship; a person counts once per cell; threshold 5."""
    return latest_cells(spark, root, [(PROJECT, CITIZENSHIP)], {2: 5})


def bias_counts_citizenship_birth_year(spark: SparkSession, root: str) -> DataFrame:
    """People by gender, citizenship and birth year; threshold 5."""
    return latest_cells(spark, root, [(CITIZENSHIP, DATE_OF_BIRTH)], {2: 5})


def bias_counts_three_dims(spark: SparkSession, root: str) -> DataFrame:
    """People by gender, project, citizenship and birth year; threshold 100."""
    return latest_cells(spark, root, [(PROJECT, CITIZENSHIP, DATE_OF_BIRTH)], {3: 100})


def bias_totals(spark: SparkSession, root: str) -> DataFrame:
    """People by gender alone: the cuboid without dimensions."""
    return latest_cells(spark, root, [()])


def threshold_cells(spark: SparkSession, root: str, thresholds: Mapping[int, int] | None = None) -> DataFrame:
    """Citizenship and project-by-citizenship cells, each kept if its total reaches the
    threshold of its number of dimensions (default 20 for one, 5 for two)."""
    rule = {1: 20, 2: 5} if thresholds is None else thresholds
    return latest_cells(spark, root, [(CITIZENSHIP,), (PROJECT, CITIZENSHIP)], rule)


def bias_cube(spark: SparkSession, root: str) -> DataFrame:
    """Every subset of up to two of the five dimensions, both populations, in one job."""
    return latest_cube(spark, root, ALL_PAIRS)


def bias_cube_full_lattice(spark: SparkSession, root: str) -> DataFrame:
    """All 32 subsets of the five dimensions, both populations."""
    return latest_cube(spark, root, FULL_LATTICE)


def snapshot_metrics_cells(spark: SparkSession, root: str) -> DataFrame:
    """Published cells of the shipped configuration for the newest active fill."""
    return latest_cube(spark, root, SHIPPED)


def latest_coverage(spark: SparkSession, root: str, cuboids: Sequence[Cuboid]) -> DataFrame:
    """Coverage of the cuboids for the newest active fill, from presence flags only."""
    kb = KnowledgeBase(spark, root)
    dims = sorted({d for c in cuboids for d in c})
    fill = resolve_latest(kb.table("fills"))
    flags = dimension_flags(kb, [fill.fill_id], dims)
    return coverage(flags, cuboids, (1, 2), fill_id=fill.fill_id, presence=has_flag)


def coverage_project_citizenship(spark: SparkSession, root: str) -> DataFrame:
    """Eligible people and their summed link counts behind project × citizenship."""
    return latest_coverage(spark, root, [(PROJECT, CITIZENSHIP)]).select(
        "fill_id", "population_id", "entities", "link_total"
    )


def snapshot_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Coverage of every cuboid and population of the shipped configuration."""
    return latest_coverage(spark, root, SHIPPED.cuboids())



def fills_cube(kb: KnowledgeBase, spec: CubeSpec, fill_ids: Sequence[int] | None = None) -> DataFrame:
    """Cells of ``spec`` for several fills in one job (all fills with person rows when ``None``).

    People are keyed by ``(fill_id, qid)``, so every fill is counted on its own
    while sharing one scan, one shuffle and one aggregate.
    """
    dims = sorted({d for c in spec.cuboids() for d in c})
    sets = dimension_sets(kb, fill_ids, dims)
    return bias_cells(sets, spec.cuboids(), spec.populations, spec.thresholds)


def decode_cells(spark: SparkSession, root: str) -> DataFrame:
    """The shipped run's cells with population and property names and the fill date as YYYYMMDD."""
    kb = KnowledgeBase(spark, root)
    fill = resolve_latest(kb.table("fills"))
    names = {GENDER: "gender", **{d.property_id: d.name for d in DIMENSIONS.values()}}
    property_name = F.create_map(*[x for k, v in sorted(names.items()) for x in (F.lit(k), F.lit(v))])
    population_name = F.create_map(*[x for k, p in sorted(POPULATIONS.items()) for x in (F.lit(k), F.lit(p.name))])
    cells = latest_cube(spark, root, SHIPPED)
    return cells.select(
        "fill_id",
        yyyymmdd(F.lit(fill.fill_date)).alias("date_text"),
        population_name[F.col("population_id")].alias("population"),
        "properties",
        F.transform("properties", lambda p: property_name[p]).alias("property_names"),
        "bias_value", "dim_values", "total",
    )
