"""Comparisons across fills: fact history, gender shares over time, project gains, pending loads.

Fills are compared in order of date, then id, and stand for their position in
that order.  The list of fills is read on the driver (one row per fill); facts
are scanned once for all fills and grouped by person or by cell, so the number
of shuffles doesn't grow with the number of fills.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.catalog import ACTIVE, PENDING
from ..model import CITIZENSHIP, DATE_OF_BIRTH, DIMENSIONS, OCCUPATION, PROJECT
from ..operators.catalog import with_status
from ..operators.cube import bias_cells
from ..operators.dimensions import bridge_pairs, dimension_sets, direct_occupation
from ..sources.tables import KnowledgeBase
from .metrics_run import fills_with_people

PERSON_FACTS = {
    "gender": "gender",
    "date_of_birth": "year_of_birth",
    "date_of_death": "year_of_death",
    "sitelink_count": "sitelink_count",
}
BRIDGE_FACTS = {"citizenship": CITIZENSHIP, "occupation": OCCUPATION, "project": PROJECT}
# Key columns of the tables that a load fills.
LOADED_KEYS = {
    "humans": ("qid", None),
    "human_country": ("human_id", "country"),
    "human_occupation": ("human_id", "occupation"),
    "human_sitelink": ("human_id", "sitelink"),
    "occupation_parent": ("occupation", "parent"),
}


def ordered_fills(kb: KnowledgeBase) -> list[int]:
    """Active fills with person rows, by date and id."""
    active = with_status(kb.table("fills")).where(F.col("status") == ACTIVE)
    ids = [int(r.fill_id) for r in active.orderBy("fill_date", "fill_id").select("fill_id").collect()]
    present = set(fills_with_people(kb, ids))
    return [i for i in ids if i in present]


def _ids(fills: list[int]) -> Column:
    return F.array(*[F.lit(i) for i in fills]).cast("array<int>")


def _position(fills: list[int]) -> Column:
    """The place of ``fill_id`` in the order of fills, from 1."""
    return F.array_position(_ids(fills), F.col("fill_id").cast("int")).cast("int")


def facts(kb: KnowledgeBase, fills: list[int]) -> DataFrame:
    """``fill_id, qid, attribute, value`` of the fills; facts from the bridges may repeat."""
    people = kb.of_fills("humans", fills).groupBy("fill_id", "qid").agg(*[F.max(c).alias(c) for c in PERSON_FACTS.values()])
    entries = [F.struct(F.lit(a).alias("attribute"), F.col(c).cast("string").alias("value")) for a, c in PERSON_FACTS.items()]
    out = people.select("fill_id", "qid", F.inline(F.array(*entries))).where(F.col("value").isNotNull())
    for attribute, dimension in BRIDGE_FACTS.items():
        pairs = bridge_pairs(kb, dimension, fills)
        out = out.unionByName(pairs.select(
            "fill_id", F.col("human_id").alias("qid"), F.lit(attribute).alias("attribute"), F.col("value").cast("string").alias("value")
        ))
    return out


def fact_history(spark: SparkSession, root: str) -> DataFrame:
    """Each fact of the active fills with the first and last fill of every unbroken run that has it.

    The facts of a fill are those whose run includes it, so the history can
    stand in for the full copies of old fills.
    """
    kb = KnowledgeBase(spark, root)
    fills = ordered_fills(kb)
    held = facts(kb, fills).groupBy("qid", "attribute", "value").agg(F.array_sort(F.collect_set(_position(fills))).alias("at"))
    starts = F.filter("at", lambda p: ~F.array_contains("at", p - 1))
    ends = F.filter("at", lambda p: ~F.array_contains("at", p + 1))
    runs = held.select("qid", "attribute", "value", F.inline(F.arrays_zip(starts.alias("first"), ends.alias("last"))).alias("first", "last"))
    return runs.select(
        "qid", "attribute", "value", F.get(_ids(fills), F.col("first") - 1).alias("first_fill"), F.get(_ids(fills), F.col("last") - 1).alias("last_fill")
    )


def gender_share_trend(spark: SparkSession, root: str) -> DataFrame:
    """Each gender's share overall and by project, country and birth year, beside its share one fill earlier.

    The earlier share is 0 when the group had people but none of the gender,
    and null when it had none or no fill comes before.
    """
    kb = KnowledgeBase(spark, root)
    fills = ordered_fills(kb)
    sets = dimension_sets(kb, fills, [PROJECT, CITIZENSHIP, DATE_OF_BIRTH])
    cells = bias_cells(sets, [(), (PROJECT,), (CITIZENSHIP,), (DATE_OF_BIRTH,)])
    group = ["population_id", "properties", "dim_values"]
    groups = cells.groupBy("fill_id", *group).agg(
        F.map_from_entries(F.collect_list(F.struct("bias_value", "total"))).alias("totals"), F.sum("total").alias("people")
    ).withColumn("at", _position(fills))
    before = F.lag(F.struct("at", "totals", "people")).over(Window.partitionBy(*group).orderBy("at"))
    rows = groups.withColumn("before", before).select(
        "fill_id", *group, "people", "at", "before", F.explode("totals").alias("bias_value", "total")
    )
    earlier = F.coalesce(F.try_element_at("before.totals", F.col("bias_value")), F.lit(0)) / F.col("before.people")
    return rows.select(
        "fill_id", *group, "bias_value", "total", (F.col("total") / F.col("people")).alias("share"),
        F.when(F.col("before.at") == F.col("at") - 1, earlier).alias("previous_share"),
    )


def project_gains_by_gender(spark: SparkSession, root: str) -> DataFrame:
    """Biographies that each project gained and lost per gender between consecutive fills.

    ``gained_new`` counts those of people whom no project covered in the fill
    before.  A person's fills are compared side by side, so one shuffle by
    person serves all pairs of fills.
    """
    kb = KnowledgeBase(spark, root)
    fills = ordered_fills(kb)
    links = DIMENSIONS[PROJECT].column
    people = dimension_sets(kb, fills, [PROJECT]).select("qid", "gender", F.col(links).alias("links"), _position(fills).alias("at"))
    in_order = Window.partitionBy("qid").orderBy("at")
    none = F.array().cast("array<string>")
    beside = people.select(
        "*", F.lag(F.struct("at", "links")).over(in_order).alias("before"), F.lead(F.struct("at", "links")).over(in_order).alias("after")
    ).where(F.col("gender").isNotNull())
    earlier = F.when(F.col("before.at") == F.col("at") - 1, F.col("before.links")).otherwise(none)
    later = F.when(F.col("after.at") == F.col("at") + 1, F.col("after.links")).otherwise(none)

    def change(at: Column, project: Column, gained: Column, gained_new: Column, lost: Column) -> Column:
        return F.struct(at.alias("at"), project.alias("project"), gained.alias("gained"), gained_new.alias("gained_new"), lost.alias("lost"))

    yes, no = F.lit(1), F.lit(0)
    gained = F.transform(F.array_except("links", earlier), lambda p: change(F.col("at"), p, yes, (F.size(earlier) == 0).cast("int"), no))
    lost = F.transform(F.array_except("links", later), lambda p: change(F.col("at") + 1, p, no, no, yes))
    changes = beside.select(F.col("gender").cast("bigint").alias("bias_value"), F.inline(F.concat(gained, lost)))
    # The first fill has none before it, and what the last one holds isn't lost yet.
    counted = changes.where(F.col("at").between(2, len(fills))).groupBy("at", "project", "bias_value").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ("gained", "gained_new", "lost")]
    )
    return counted.select(
        F.get(_ids(fills), F.col("at") - 1).alias("fill_id"), F.get(_ids(fills), F.col("at") - 2).alias("previous_fill_id"),
        "project", "bias_value", "gained", "gained_new", "lost",
    )


def _newest(kb: KnowledgeBase, status: str) -> int | None:
    """The newest fill of a status; of several of one date, the one with the largest id."""
    rows = with_status(kb.table("fills")).where(F.col("status") == status).orderBy(F.desc("fill_date"), F.desc("fill_id")).limit(1).collect()
    return int(rows[0].fill_id) if rows else None


def pending_load_check(spark: SparkSession, root: str) -> DataFrame:
    """Distinct keys per table in the newest active fill, in the newest pending load, and in both.

    A load that stopped halfway shows as few kept keys.  All tables are
    stacked and grouped by key once.
    """
    kb = KnowledgeBase(spark, root)
    latest, pending = _newest(kb, ACTIVE), _newest(kb, PENDING)
    stacked = None
    for table, (first, second) in LOADED_KEYS.items():
        rows = kb.of_fills(table, [i for i in (latest, pending) if i is not None])
        if table == "human_occupation":
            rows = rows.where(direct_occupation())
        value = F.col(second) if second else F.lit(None)
        part = rows.select(F.lit(table).alias("table_name"), "fill_id", F.col(first).alias("id"), value.cast("string").alias("value"))
        stacked = part if stacked is None else stacked.unionByName(part)
    keys = stacked.groupBy("table_name", "id", "value").agg(
        F.bool_or(F.col("fill_id").eqNullSafe(F.lit(latest))).alias("in_latest"), F.bool_or(F.col("fill_id").eqNullSafe(F.lit(pending))).alias("in_pending")
    )
    counts = keys.groupBy("table_name").agg(
        F.count_if("in_latest").alias("latest_keys"), F.count_if("in_pending").alias("pending_keys"),
        F.count_if(F.col("in_latest") & F.col("in_pending")).alias("kept_keys"),
    )
    tables = spark.createDataFrame([(t,) for t in LOADED_KEYS], "table_name string")
    return tables.join(counts, "table_name", "left").fillna(0)
