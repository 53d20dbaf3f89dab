"""Person-level views of the newest active fill: sets, bridge pairs, filters, checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..model import ALL_DIMENSIONS, CITIZENSHIP, DIMENSIONS, PROJECT, SHIPPED
from ..operators.catalog import resolve_latest
from ..operators.cube import coverage
from ..operators.dimensions import bridge_pairs, dimension_flags, dimension_sets, has_flag, sorted_sets
from ..operators.persons import in_population, persons, with_known
from ..sources.tables import KnowledgeBase


def _latest_id(kb: KnowledgeBase) -> int:
    return resolve_latest(kb.table("fills")).fill_id


def entity_dimension_sets(spark: SparkSession, root: str) -> DataFrame:
    """Each person with its merged columns and sorted value sets of all five dimensions."""
    kb = KnowledgeBase(spark, root)
    sets = sorted_sets(dimension_sets(kb, [_latest_id(kb)], ALL_DIMENSIONS))
    return sets.select(
        "qid", "gender", "year_of_birth", "year_of_death", "sitelink_count",
        "projects", "countries", "occupations",
    )


def bridge_join(spark: SparkSession, root: str) -> DataFrame:
    """One row per distinct (person, country of citizenship) of people in the fill."""
    kb = KnowledgeBase(spark, root)
    sets = dimension_sets(kb, [_latest_id(kb)], [CITIZENSHIP])
    return sets.select("qid", "gender", F.explode("countries").alias("country"))


def multi_bridge_join(spark: SparkSession, root: str) -> DataFrame:
    """Every combination of a person's distinct projects and countries."""
    kb = KnowledgeBase(spark, root)
    sets = dimension_sets(kb, [_latest_id(kb)], [PROJECT, CITIZENSHIP])
    links = sets.select("qid", "countries", F.explode("projects").alias("sitelink"))
    return links.select("qid", "sitelink", F.explode("countries").alias("country"))


def population_filter(spark: SparkSession, root: str) -> DataFrame:
    """(population, person) for the named populations of the shipped configuration."""
    kb = KnowledgeBase(spark, root)
    return in_population(persons(kb, [_latest_id(kb)]), SHIPPED.populations)


def known_values_filter(spark: SparkSession, root: str) -> DataFrame:
    """People whose merged gender and birth year are both known."""
    kb = KnowledgeBase(spark, root)
    return with_known(persons(kb, [_latest_id(kb)]), ["gender", "year_of_birth"]).select(
        "qid", "gender", "year_of_birth"
    )


def scan_snapshot(spark: SparkSession, root: str, fill_id: int = 5) -> DataFrame:
    """The stored person rows of one fill, unchanged (repeats and nulls kept)."""
    return KnowledgeBase(spark, root).of_fills("humans", [fill_id]).select(
        "fill_id", "qid", "gender", "year_of_birth", "year_of_death", "sitelink_count"
    )


def dimension_cardinality(spark: SparkSession, root: str, approximate: bool = False) -> DataFrame:
    """Distinct non-null values per dimension over all rows of the fill.

    The exact form adds a row with property -1 holding the product of the five
    counts, an upper bound on the size of the five-dimension cuboid.  The
    approximate form uses HyperLogLog++ sketches (1% relative standard error),
    which merge map-side without shuffling the values.
    """
    kb = KnowledgeBase(spark, root)
    fill_id = _latest_id(kb)
    parts = []
    for d in ALL_DIMENSIONS:
        dim = DIMENSIONS[d]
        if dim.kind == "bridge":
            values = bridge_pairs(kb, d, [fill_id]).select("value")
        else:
            values = kb.of_fills("humans", [fill_id]).select(F.col(dim.column).alias("value"))
        count = (
            F.approx_count_distinct("value", 0.01).cast("double").alias("n")
            if approximate
            else F.count_distinct("value").cast("bigint").alias("n")
        )
        parts.append(values.agg(count).select(F.lit(d).cast("int").alias("property"), "n"))
    counts = parts[0]
    for part in parts[1:]:
        counts = counts.unionByName(part)
    if approximate:
        return counts.withColumnRenamed("n", "estimate")
    product = counts.agg(
        F.aggregate(F.collect_list("n"), F.lit(1).cast("bigint"), lambda acc, x: acc * x).alias("n")
    ).select(F.lit(-1).cast("int").alias("property"), "n")
    return counts.unionByName(product).withColumnRenamed("n", "distinct_values")


def dimension_cardinality_approx(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct values per dimension (HyperLogLog++, 1% relative standard error)."""
    return dimension_cardinality(spark, root, approximate=True)


def coverage_approx(spark: SparkSession, root: str) -> DataFrame:
    """Coverage of every shipped cuboid from presence flags, as estimates (doubles).

    No distinct counting is needed at all: one aggregate keyed by person yields
    presence flags, and one global aggregate counts every cuboid, so the
    "estimate" is exact at the cost an estimate would have.
    """
    kb = KnowledgeBase(spark, root)
    fill_id = _latest_id(kb)
    flags = dimension_flags(kb, [fill_id], SHIPPED.dimensions)
    cov = coverage(flags, SHIPPED.cuboids(), SHIPPED.populations, fill_id=fill_id, presence=has_flag)
    return cov.select(
        "population_id", "properties",
        F.col("entities").cast("double").alias("entities"),
        F.col("link_total").cast("double").alias("link_total"),
    )


def sitelink_count_check(spark: SparkSession, root: str) -> DataFrame:
    """People whose stored link count is null or differs from their distinct link codes."""
    kb = KnowledgeBase(spark, root)
    sets = dimension_sets(kb, None, [PROJECT])
    return sets.select(
        "fill_id", "qid", "sitelink_count", F.size("projects").cast("bigint").alias("links")
    ).where(F.col("sitelink_count").isNull() | (F.col("sitelink_count") != F.col("links")))

