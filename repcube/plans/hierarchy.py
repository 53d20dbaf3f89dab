"""Occupation roll-ups and the counts that use them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..model import OCCUPATION, SHIPPED, cuboids_up_to
from ..operators.catalog import resolve_latest
from ..operators.cube import bias_cells, threshold_filter
from ..operators.dimensions import bridge_pairs, dimension_sets, direct_occupation
from ..operators.hierarchy import ancestor_closure, hierarchy_levels, merge_masks, rollup_one_level, with_ancestors
from ..session import work_folder
from ..sources.tables import KnowledgeBase
from .store import Store

# Stands before an occupation that a person has only through another one.
INHERITED = "^"


def _fill(kb: KnowledgeBase, fill_id: int | None) -> int:
    return resolve_latest(kb.table("fills")).fill_id if fill_id is None else int(fill_id)


def occupation_rollup(spark: SparkSession, root: str, fill_id: int | None = None) -> DataFrame:
    """A fill's direct occupations plus their parents one stored edge up, with level masks."""
    kb = KnowledgeBase(spark, root)
    fid = _fill(kb, fill_id)
    direct = bridge_pairs(kb, OCCUPATION, [fid]).withColumnRenamed("value", "occupation")
    rolled = rollup_one_level(direct, kb.of_fills("occupation_parent", [fid]))
    return rolled.select(F.col("fill_id").cast("int"), "human_id", "occupation", "superclass")


def occupation_rollup_job(
    spark: SparkSession, root: str, fill_id: int | None = None, store_root: str | None = None
) -> DataFrame:
    """Replace a fill's occupation bridge in the store by its roll-up; returns the stored rows.

    Only the fill's partition is replaced; the
    roll-up already holds one row per (person, occupation), so the merge on
    that key is the replacement itself.
    """
    store = Store(spark, store_root or work_folder(spark, "occupation-rollup"))
    rolled = occupation_rollup(spark, root, fill_id)
    fid = _fill(KnowledgeBase(spark, root), fill_id)
    store.replace_fill(rolled, "human_occupation", fid)
    return store.read("human_occupation").where(F.col("fill_id") == fid).select(
        "fill_id", "human_id", "occupation", "superclass"
    )


def bias_cube_occupation_rollup(spark: SparkSession, root: str) -> DataFrame:
    """People by gender and occupation, counting occupations inherited one hop up."""
    kb = KnowledgeBase(spark, root)
    fid = _fill(kb, None)
    rolled = occupation_rollup(spark, root, fid).select("fill_id", "human_id", F.col("occupation").alias("value"))
    sets = dimension_sets(kb, [fid], [OCCUPATION], bridges={OCCUPATION: rolled})
    return bias_cells(sets, [(OCCUPATION,)])


def occupation_cube_with_rollup(spark: SparkSession, root: str) -> DataFrame:
    """The shipped cube with occupation as a fourth dimension that counts parents of held occupations too.

    ``direct_total`` counts those who hold the occupation itself.  A person has
    each occupation once, either directly or only inherited, so both kinds are
    counted apart and added up; thresholds apply to the sum.
    """
    kb = KnowledgeBase(spark, root)
    fid = _fill(kb, None)
    rolled = occupation_rollup(spark, root, fid)
    name = F.col("occupation").cast("string")
    marked = F.when(direct_occupation(), name).otherwise(F.concat(F.lit(INHERITED), name))
    dims = (*SHIPPED.dimensions, OCCUPATION)
    sets = dimension_sets(kb, [fid], dims, bridges={OCCUPATION: rolled.select("fill_id", "human_id", marked.alias("value"))})
    cells = bias_cells(sets, cuboids_up_to(dims, SHIPPED.max_size), SHIPPED.populations)
    place = F.array_position("properties", F.lit(OCCUPATION)).cast("int")
    inherited = F.when(place > 0, F.get("dim_values", place - 1).startswith(INHERITED)).otherwise(False)
    values = F.transform("dim_values", lambda v, i: F.when(i + 1 == place, F.ltrim(v, F.lit(INHERITED))).otherwise(v))
    counted = cells.withColumn("direct", F.when(inherited, 0).otherwise(F.col("total"))).withColumn("dim_values", values)
    merged = counted.groupBy("fill_id", "population_id", "properties", "bias_value", "dim_values").agg(
        F.sum("total").alias("total"), F.sum("direct").alias("direct_total")
    )
    return merged.where(threshold_filter(SHIPPED.thresholds, F.size("properties"), F.col("total")))


def occupation_ancestor_closure(spark: SparkSession, root: str) -> DataFrame:
    """Every ancestor of every occupation per fill, at any depth, with the shortest depth."""
    return ancestor_closure(KnowledgeBase(spark, root).table("occupation_parent"))


def occupation_levels(spark: SparkSession, root: str) -> DataFrame:
    """Each fill's occupation hierarchy without cycles: the group and level of every occupation."""
    return hierarchy_levels(KnowledgeBase(spark, root).table("occupation_parent"))


def occupation_counts_full_depth(spark: SparkSession, root: str) -> DataFrame:
    """People by gender and occupation, where an occupation implies all its ancestors."""
    kb = KnowledgeBase(spark, root)
    fid = _fill(kb, None)
    closure = ancestor_closure(kb.of_fills("occupation_parent", [fid]))
    direct = bridge_pairs(kb, OCCUPATION, [fid]).withColumnRenamed("value", "occupation")
    held = with_ancestors(direct, closure, distinct=False).select(
        "fill_id", "human_id", F.col("occupation").alias("value")
    )
    sets = dimension_sets(kb, [fid], [OCCUPATION], bridges={OCCUPATION: held})
    return bias_cells(sets, [(OCCUPATION,)])


def upsert(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """The occupation bridge after merging the newest active fill's roll-up into it.

    The merged bridge is written to a new location in the store (never over
    the bridge being read) and read back.
    """
    kb = KnowledgeBase(spark, root)
    fid = _fill(kb, None)
    new_rows = occupation_rollup(spark, root, fid)
    merged = merge_masks(kb.table("human_occupation"), new_rows, fid).select(
        F.col("fill_id").cast("int"), "human_id", "occupation", "superclass"
    )
    store = Store(spark, store_root or work_folder(spark, "occupation-merge"))
    store.replace_partitions(merged, "human_occupation", ["fill_id"], [(fid,)])
    return store.read("human_occupation").select("fill_id", "human_id", "occupation", "superclass")
