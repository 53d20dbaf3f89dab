"""How many different people projects have covered over ranges of fills, from stored sketches.

Each fill leaves one small sketch per project and gender.  Sketches of several
fills merge into that of all their people, each counted once, so any range can
be answered without the fills' rows, which may have been purged since.  The
size of a sketch is bounded, whatever the number of people.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..model import PROJECT
from ..operators.catalog import active_fill_ids
from ..operators.dimensions import dimension_sets
from ..session import work_folder
from ..sources.tables import KnowledgeBase, fill_filter
from .metrics_run import fills_with_people
from .store import Store

SKETCHES, SKETCHED = "project_people", "sketched_fills"
# 2**15 registers: a standard error of 0.6 % for merged sketches.
PRECISION = 15


def sketched_fills(store: Store) -> set[int]:
    """The fills whose sketches are complete."""
    return {int(r.fill_id) for r in store.read(SKETCHED).collect()} if store.exists(SKETCHED) else set()


def add_sketches(kb: KnowledgeBase, store: Store) -> None:
    """Sketch the active fills that the store lacks; only their rows are read."""
    new = fills_with_people(kb, sorted(set(active_fill_ids(kb.table("fills"))) - sketched_fills(store)))
    if not new:
        return
    people = dimension_sets(kb, new, [PROJECT]).where("gender is not null")
    links = people.select("fill_id", "qid", F.col("gender").cast("bigint").alias("bias_value"), F.explode("projects").alias("project"))
    sketches = links.groupBy("fill_id", "project", "bias_value").agg(F.hll_sketch_agg("qid", PRECISION).alias("people"))
    store.replace_partitions(sketches, SKETCHES, ["fill_id"], [(f,) for f in new])
    store.append(store.spark.createDataFrame([(f,) for f in new], "fill_id int"), SKETCHED)


def people_over_fill_ranges(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Estimated number of different people per project and gender for every range of active fills.

    A person counts for a range when one of its fills has both the link and the
    gender.  Fills that are new to the store are sketched first.
    """
    kb = KnowledgeBase(spark, root)
    store = Store(spark, store_root or work_folder(spark, "reach"))
    add_sketches(kb, store)
    known = sketched_fills(store) & set(active_fill_ids(kb.table("fills")))
    fills = [int(r.fill_id) for r in kb.table("fills").where(fill_filter(known)).orderBy("fill_date", "fill_id").collect()]
    ranges = [(fills[a], fills[b], fill) for a in range(len(fills)) for b in range(a, len(fills)) for fill in fills[a : b + 1]]
    if not ranges:
        return spark.createDataFrame([], "first_fill int, last_fill int, project string, bias_value bigint, people double")
    members = F.broadcast(spark.createDataFrame(ranges, "first_fill int, last_fill int, fill_id int"))
    merged = store.read(SKETCHES).join(members, "fill_id").groupBy("first_fill", "last_fill", "project", "bias_value").agg(
        F.hll_union_agg("people").alias("people")
    )
    return merged.withColumn("people", F.hll_sketch_estimate("people").cast("double"))
