"""Fills of recent changes: store only the people who changed, and move the published cells along.

A drop is compared with the newest active fill person by person.  Only people
who were added, removed or changed are stored, with their state before and
after; the knowledge base merges them with the older fill when it is read.

Cells are brought up to date the same way: each changed person leaves the cells
of its old state and enters those of its new one, while nobody else is expanded
into cells.  Thresholds hide small cells that a change can lift over the limit,
so the counts before thresholds are kept in a table of their own, and each new
fill's counts are those of the fill before plus the differences.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..model import CITIZENSHIP, PROJECT, SHIPPED
from ..operators.catalog import resolve_latest
from ..operators.cube import bias_cells, coverage, threshold_filter
from ..operators.dimensions import dimension_flags, dimension_sets, has_flag
from ..session import work_folder
from ..sources import drops as D
from ..sources.tables import CHANGES, KnowledgeBase
from .ingest import next_fill_id, pairs_from_parsed, people_from_parsed, stage_drop
from .metrics_run import complete, partitions, write_cells, write_coverage
from .publish import activate, extend, register_pending
from .store import Store

COUNTS = "cell_counts"
KEYS = ("population_id", "properties", "bias_value", "dim_values")
EFFECT = "population_id int, properties array<int>, bias_value bigint, dim_values array<string>, old_total bigint, new_total bigint"
RECENT_CHANGES = 2


def _state() -> Column:
    """What a person's cells depend on, in a form that can be compared."""
    sets = [F.array_sort(c).alias(c) for c in ("projects", "countries")]
    return F.struct("gender", "year_of_birth", "sitelink_count", *sets)


def person_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """People whose state differs: ``qid, removed``, the new state's columns, ``year_of_death`` and the old state as ``old``."""
    both = before.select("qid", _state().alias("old"), "year_of_death").join(after.select("qid", _state().alias("new")), "qid", "full")
    return both.where(~F.col("old").eqNullSafe(F.col("new"))).select("qid", F.col("new").isNull().alias("removed"), "new.*", "year_of_death", "old")


def drop_sets(parsed: DataFrame, drop: D.Drop, kb: KnowledgeBase, fill_id: int) -> DataFrame:
    """The people of a parsed drop with their projects and countries."""
    fill = F.lit(fill_id).cast("int").alias("fill_id")
    people = people_from_parsed(parsed, drop).select(fill, "*", F.lit(None).cast("smallint").alias("year_of_death"))
    pairs = pairs_from_parsed(parsed, drop)
    bridges = {
        p: pairs.where(F.col("property") == p).select(fill, F.col("id").alias("human_id"), F.col("value").cast(kind).alias("value"))
        for p, kind in ((PROJECT, "string"), (CITIZENSHIP, "bigint"))
    }
    return dimension_sets(kb, [fill_id], SHIPPED.dimensions, bridges, people)


def counts(kb: KnowledgeBase, store: Store, fill_id: int) -> DataFrame:
    """A fill's cells before thresholds; counted and stored at the first call."""
    mine = F.col("fill_id") == F.lit(fill_id)
    if not store.exists(COUNTS) or store.read(COUNTS).where(mine).isEmpty():
        cells = bias_cells(dimension_sets(kb, [fill_id], SHIPPED.dimensions), SHIPPED.cuboids(), SHIPPED.populations)
        rows = cells.select("fill_id", *KEYS, "total", F.lit(0).cast("bigint").alias("before"))
        store.replace_fill(rows, COUNTS, fill_id)
    return store.read(COUNTS).where(mine)


def moved_counts(base: DataFrame, changes: DataFrame) -> DataFrame:
    """``KEYS, total, before``: the counts of ``base`` after and before the changes; cells that emptied have total 0."""
    left = changes.where("old is not null").select(F.lit(-1).alias("fill_id"), "old.*")
    entered = changes.where("not removed").select(F.lit(1).alias("fill_id"), *left.columns[1:])
    # The sign stands in for the fill, so that one pass counts who leaves and who enters a cell.
    cells = bias_cells(left.unionByName(entered), SHIPPED.cuboids(), SHIPPED.populations)
    rows = base.select(*KEYS, "total", F.col("total").alias("before")).unionByName(
        cells.select(*KEYS, (F.col("total") * F.col("fill_id")).alias("total"), F.lit(0).cast("bigint").alias("before"))
    )
    return rows.groupBy(*KEYS).agg(F.sum("total").alias("total"), F.sum("before").alias("before")).where("total > 0 or before > 0")


def published(total: str) -> Column:
    """The total of a cell as published: 0 below its threshold."""
    return F.when(threshold_filter(SHIPPED.thresholds, F.size("properties"), F.col(total)), F.col(total)).otherwise(0).cast("bigint")


def recent_changes_run(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Load the newest complete drop as changes of the newest active fill; returns the published cells that differ.

    The new fill becomes active once its cells and coverage are stored.  The
    result is empty, and nothing changes, when no complete drop is newer.
    """
    store = Store(spark, store_root or work_folder(spark, "recent-changes"))
    kb = extend(store, root)
    base = resolve_latest(kb.table("fills"))
    waiting = D.waiting_drops(kb.table("dump_listing"), base.fill_date)
    if not waiting:
        return spark.createDataFrame([], EFFECT)
    drop, cuboids = waiting[-1], SHIPPED.cuboids()
    fill_id = register_pending(
        kb.table("fills"), store, drop.drop_date, RECENT_CHANGES, overwrite=False, taken=next_fill_id(kb.base) - 1, changes_of=base.fill_id
    )
    after = drop_sets(stage_drop(kb, store, drop, fill_id), drop, kb, fill_id)
    changes = person_changes(dimension_sets(kb, [base.fill_id], SHIPPED.dimensions), after)
    store.replace_fill(changes, CHANGES, fill_id)
    mine = store.read(CHANGES).where(F.col("fill_id") == F.lit(fill_id))
    moved = moved_counts(counts(kb, store, base.fill_id), mine)
    # The new partition is written beside the one that is read.
    store.replace_fill(moved, COUNTS, fill_id)
    moved = store.read(COUNTS).where(F.col("fill_id") == F.lit(fill_id))
    replaced = partitions(spark, [fill_id], cuboids)
    write_cells(store, moved.withColumn("total", published("total")).where("total > 0"), replaced)
    flags = dimension_flags(kb, [fill_id], SHIPPED.dimensions)
    write_coverage(store, coverage(flags, cuboids, SHIPPED.populations, fill_id=fill_id, presence=has_flag), replaced)
    complete(store, [fill_id], cuboids, SHIPPED, kb.table("projects"))
    activate(kb.table("fills"), store, fill_id, overwrite=False)
    effect = moved.select(*KEYS, published("before").alias("old_total"), published("total").alias("new_total"))
    return effect.where("old_total != new_total")
