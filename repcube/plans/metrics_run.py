"""The metrics run of one fill: cells and coverage written by cuboid, dictionaries grown, audit.

The run computes every cuboid that is not yet complete for the fill in one
pass over the facts (one shuffle to build the people's value sets, one
aggregate for all cuboids and populations), then:

1. replaces the ``(fill_id, cuboid_id)`` partitions of the cell and coverage
   tables, so output left by a stopped attempt is overwritten, never added to;
2. appends to the cuboid and key dictionaries only the keys they lack (ids
   are hashes of the keys, so a rerun assigns the same ids), and the long form
   of the new keys;
3. audits the stored tables (cells, distinct keys, long rows per cuboid) and
   stops when they disagree;
4. records the cuboids it completed and what was asked for; a restart skips
   those, and a second run of a finished fill changes nothing unless it asks
   for other thresholds or populations.
"""

from __future__ import annotations

import datetime as dt
import time
from dataclasses import dataclass
from typing import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.ids import cuboid_id, key_id
from ..model import GENDER, SHIPPED, CubeSpec, Cuboid
from ..operators import keys as K
from ..operators.catalog import active_fill_ids, by_date, resolve_latest
from ..operators.cube import bias_cells, coverage
from ..operators.dimensions import dimension_flags, dimension_sets, has_flag
from ..session import work_folder
from ..sources.tables import KnowledgeBase, fill_filter
from .store import Store

CELLS = "cells"
COVERAGE = "coverage"
CUBOIDS = "cuboids"
KEYS = "cell_keys"
KEYS_LONG = "cell_keys_long"
COMPLETED = "completed_cuboids"

CELL_OUTPUT = ("fill_id", "population_id", "properties", "bias_value", "dim_values", "total")


@dataclass(frozen=True)
class RunResult:
    fill_id: int
    computed: tuple[Cuboid, ...]
    skipped: tuple[Cuboid, ...]


def request_of(spec: CubeSpec, cuboid: Cuboid) -> str:
    """What a cuboid's cells depend on besides the facts: its threshold and the populations."""
    return f"{spec.thresholds.get(len(cuboid)) or 0};{sorted(spec.populations)}"


def completed(store: Store, fill_id: int, spec: CubeSpec = SHIPPED) -> set[Cuboid]:
    """Cuboids whose last complete run for the fill was for the same request (a handful of rows, read on the driver)."""
    if not store.exists(COMPLETED):
        return set()
    last = store.read(COMPLETED).where(F.col("fill_id") == fill_id).groupBy("properties").agg(F.max_by("request", "at").alias("request"))
    return {c for r in last.collect() if r.request == request_of(spec, c := tuple(r.properties))}


def stored_cells(store: Store, fill_id: int) -> DataFrame:
    return store.read(CELLS).where(F.col("fill_id") == F.lit(fill_id)).select(*CELL_OUTPUT)


def stored_coverage(store: Store, fill_id: int) -> DataFrame:
    return store.read(COVERAGE).where(F.col("fill_id") == F.lit(fill_id)).select(
        "fill_id", "population_id", "properties", "entities", "link_total"
    )


def partitions(spark: SparkSession, fill_ids: Sequence[int], cuboids: Sequence[Cuboid]) -> list[tuple]:
    """``(fill_id, cuboid_id)`` of every fill and cuboid."""
    rows = spark.createDataFrame([(list(c),) for c in cuboids], "properties array<int>")
    ids = [r[0] for r in rows.select(cuboid_id(F.lit(GENDER), F.col("properties"))).collect()]
    return [(f, c) for f in fill_ids for c in ids]


def write_cells(store: Store, cells: DataFrame, replaced: Sequence[tuple]) -> None:
    """Replace the cells of the written partitions and of those in ``replaced``."""
    with_ids = cells.select(
        *CELL_OUTPUT,
        cuboid_id(F.lit(GENDER), F.col("properties")).alias("cuboid_id"),
        key_id(F.col("properties"), F.col("bias_value"), F.col("dim_values")).alias("key_id"),
    )
    # Few files per partition, however many tasks counted its cells.
    store.replace_partitions(with_ids.hint("rebalance", "fill_id", "cuboid_id"), CELLS, ["fill_id", "cuboid_id"], replaced)


def grow_dictionaries(store: Store, fill_ids: Sequence[int], cuboids: Sequence[Cuboid], projects: DataFrame) -> int:
    """Append new cuboids, new keys and their long rows; return the number of id collisions."""
    spark = store.spark
    cuboid_rows = spark.createDataFrame(
        [(list(c),) for c in cuboids], "properties array<int>"
    )
    new_cuboids = K.cuboid_dictionary(cuboid_rows, GENDER)
    if store.exists(CUBOIDS):
        new_cuboids = new_cuboids.join(store.read(CUBOIDS).select("cuboid_id"), "cuboid_id", "left_anti")
    store.append(new_cuboids, CUBOIDS)

    # One row per cuboid of the run: a bounded side.
    ids = cuboid_rows.select(cuboid_id(F.lit(GENDER), F.col("properties")).alias("cuboid_id"))
    written = (
        store.read(CELLS).where(fill_filter(fill_ids)).join(F.broadcast(ids), "cuboid_id", "left_semi")
    )
    return append_new_keys(store, K.cell_keys(written), projects)


def append_new_keys(store: Store, keys: DataFrame, projects: DataFrame) -> int:
    """Append keys the dictionary lacks, and their long rows; return the number of id collisions."""
    spark = store.spark
    # Materialise the keys once: they feed both dictionary tables.
    keys_path = work_folder(spark, "run-keys")
    K.with_key_id(keys).write.parquet(keys_path)
    own = spark.read.parquet(keys_path)
    fresh = K.new_keys(own, store.read(KEYS)) if store.exists(KEYS) else own
    store.append(fresh.select(*K.KEY_COLUMNS, "key_id"), KEYS)
    # A run can have stopped between the two tables, so each one is asked what it lacks.
    fresh = own.join(store.read(KEYS_LONG).select("key_id"), "key_id", "left_anti") if store.exists(KEYS_LONG) else own
    long_rows = K.keys_to_long(fresh.select(*K.KEY_COLUMNS), projects).join(
        fresh.select(*K.KEY_COLUMNS, "key_id"), list(K.KEY_COLUMNS)
    )
    store.append(long_rows.select("key_id", "properties", "position", "property", "value"), KEYS_LONG)
    return K.id_collisions(store.read(KEYS)).count()


def run_metrics(
    kb: KnowledgeBase,
    store: Store,
    fill_id: int,
    spec: CubeSpec = SHIPPED,
    only: Sequence[Cuboid] | None = None,
    projects: DataFrame | None = None,
) -> RunResult:
    """Compute, write and register the cuboids of ``spec`` that the fill still lacks.

    ``only`` limits the run to some cuboids (a run that is cut short does the
    same, by stopping between or during writes).  ``projects`` is the project
    directory used to store project codes as ids (default: ``kb``'s).
    """
    cuboids = [tuple(sorted(c)) for c in (only if only is not None else spec.cuboids())]
    done = completed(store, fill_id, spec)
    todo = [c for c in cuboids if c not in done]
    if todo:
        compute(kb, store, [fill_id], todo, spec, projects)
    return RunResult(fill_id, tuple(todo), tuple(c for c in cuboids if c in done))


def mark(store: Store, fill_ids: Sequence[int], cuboids: Sequence[Cuboid], requests: Sequence[str]) -> None:
    rows = [(f, list(c), r, time.time_ns()) for f in fill_ids for c, r in zip(cuboids, requests)]
    store.append(store.spark.createDataFrame(rows, "fill_id int, properties array<int>, request string, at bigint"), COMPLETED)


def compute(
    kb: KnowledgeBase,
    store: Store,
    fill_ids: Sequence[int],
    cuboids: Sequence[Cuboid],
    spec: CubeSpec = SHIPPED,
    projects: DataFrame | None = None,
) -> None:
    """Compute and store cuboids of several fills in one pass, whatever the store holds of them."""
    if store.exists(COMPLETED):
        # From here on the stored cells answer no earlier request.
        mark(store, fill_ids, cuboids, ["being written"] * len(cuboids))
    replaced = partitions(store.spark, fill_ids, cuboids)
    sets = dimension_sets(kb, fill_ids, sorted({d for c in cuboids for d in c})).persist(StorageLevel.MEMORY_AND_DISK)
    write_cells(store, bias_cells(sets, cuboids, spec.populations, spec.thresholds), replaced)
    cov = coverage(sets, cuboids, spec.populations, fill_id=fill_ids[0] if len(fill_ids) == 1 else None)
    write_coverage(store, cov, replaced)
    sets.unpersist()
    complete(store, fill_ids, cuboids, spec, projects if projects is not None else kb.table("projects"))


def complete(store: Store, fill_ids: Sequence[int], cuboids: Sequence[Cuboid], spec: CubeSpec, projects: DataFrame) -> None:
    """Enter the keys of written cells in the dictionaries, audit the tables and mark the cuboids as complete."""
    collisions = grow_dictionaries(store, fill_ids, cuboids, projects)
    if collisions:
        raise RuntimeError(f"{collisions} key ids are shared by different keys")
    lacking = audit(store, *fill_ids).where("long_rows != long_rows_found").count()
    if lacking:
        raise RuntimeError(f"{lacking} cuboids of fills {fill_ids} lack rows in {KEYS_LONG}")
    mark(store, fill_ids, cuboids, [request_of(spec, c) for c in cuboids])


def write_coverage(store: Store, rows: DataFrame, replaced: Sequence[tuple]) -> None:
    with_ids = rows.withColumn("cuboid_id", cuboid_id(F.lit(GENDER), F.col("properties")))
    store.replace_partitions(with_ids.hint("rebalance", "fill_id", "cuboid_id"), COVERAGE, ["fill_id", "cuboid_id"], replaced)


def audit(store: Store, *fill_ids: int) -> DataFrame:
    """Per cuboid of the fills: stored cells, distinct keys, long rows expected and found."""
    cells = store.read(CELLS).where(fill_filter(fill_ids))
    per_cuboid = cells.groupBy("properties").agg(
        F.count("*").alias("cells"), F.count_distinct("key_id").alias("distinct_keys")
    )
    keys = cells.select("properties", "key_id").distinct()
    found = (
        store.read(KEYS_LONG).join(keys.select("key_id"), "key_id", "left_semi")
        .groupBy("properties").agg(F.count("*").alias("long_rows_found"))
    )
    return per_cuboid.join(found, "properties", "left").select(
        "properties",
        F.col("cells").cast("bigint"),
        F.col("distinct_keys").cast("bigint"),
        (F.col("distinct_keys") * (F.size("properties") + 1)).cast("bigint").alias("long_rows"),
        F.coalesce(F.col("long_rows_found"), F.lit(0)).cast("bigint").alias("long_rows_found"),
    )


def snapshot_metrics_run(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """The shipped run for the newest active fill, written to a store; returns the stored cells."""
    kb = KnowledgeBase(spark, root)
    store = Store(spark, store_root or work_folder(spark, "metrics"))
    fill = resolve_latest(kb.table("fills"))
    run_metrics(kb, store, fill.fill_id)
    return stored_cells(store, fill.fill_id)


def metrics_for_chosen_date(
    spark: SparkSession, root: str, date: dt.date | str = "2021-02-22", store_root: str | None = None
) -> DataFrame:
    """The shipped run for the only active or pending fill of a date; its status stays as it is."""
    kb = KnowledgeBase(spark, root)
    found = by_date(kb.table("fills"), date).collect()
    if len(found) != 1:
        raise LookupError(f"{len(found)} active or pending fills are dated {date}")
    store = Store(spark, store_root or work_folder(spark, "metrics"))
    run_metrics(kb, store, int(found[0].fill_id))
    return stored_cells(store, int(found[0].fill_id))


def coverage_by_fill(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Stored coverage of every shipped cuboid for every active fill with person rows, in one pass."""
    kb = KnowledgeBase(spark, root)
    store = Store(spark, store_root or work_folder(spark, "coverage"))
    fills = fills_with_people(kb, active_fill_ids(kb.table("fills")))
    cuboids = SHIPPED.cuboids()
    flags = dimension_flags(kb, fills, SHIPPED.dimensions)
    write_coverage(store, coverage(flags, cuboids, SHIPPED.populations, presence=has_flag), partitions(spark, fills, cuboids))
    rows = store.read(COVERAGE).where(fill_filter(fills))
    return rows.join(kb.table("fills").select("fill_id", "fill_date"), "fill_id").select(
        "fill_id", "fill_date", "population_id", "properties", "entities", "link_total"
    )


def snapshot_coverage_run(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """The shipped run's coverage rows, written with the cells and read back."""
    kb = KnowledgeBase(spark, root)
    store = Store(spark, store_root or work_folder(spark, "metrics"))
    fill = resolve_latest(kb.table("fills"))
    run_metrics(kb, store, fill.fill_id)
    return stored_coverage(store, fill.fill_id)


def fills_with_people(kb: KnowledgeBase, fill_ids: Sequence[int]) -> list[int]:
    """Those of the fills that still have person rows (one small aggregate over the fill column)."""
    present = kb.of_fills("humans", fill_ids).select("fill_id").distinct().collect()
    return sorted(int(r.fill_id) for r in present)


def write_fill_cells(store: Store, name: str, cells: DataFrame, fill_ids: Sequence[int]) -> DataFrame:
    """Replace the fills' partitions of a cell table, also where a fill has no cells left, and read the table back."""
    store.replace_partitions(cells, name, ["fill_id"], [(f,) for f in fill_ids])
    return store.read(name).select(*CELL_OUTPUT)


def write_metrics(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Project cells of every active fill with person rows, partitioned by fill, read back."""
    kb = KnowledgeBase(spark, root)
    store = Store(spark, store_root or work_folder(spark, "project-cells"))
    fills = fills_with_people(kb, active_fill_ids(kb.table("fills")))
    sets = dimension_sets(kb, fills, [0])
    return write_fill_cells(store, "project_cells", bias_cells(sets, [(0,)]), fills)


def backfill_all_fills(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """The shipped cube recomputed for every active fill with person rows in one pass.

    Cells, coverage, keys and marks are stored as a run of each fill would.
    """
    kb = KnowledgeBase(spark, root)
    store = Store(spark, store_root or work_folder(spark, "backfill"))
    fills = fills_with_people(kb, active_fill_ids(kb.table("fills")))
    compute(kb, store, fills, SHIPPED.cuboids())
    return store.read(CELLS).where(fill_filter(fills)).select(*CELL_OUTPUT)


def read_metrics(
    spark: SparkSession,
    root: str,
    properties: Sequence[int] = (27, 569),
    store_root: str | None = None,
) -> DataFrame:
    """Stored cells of one cuboid of the newest active fill, read by partition.

    When the store lacks the cuboid, the run completes just that cuboid first
    (a later full run skips it); the read prunes to the fill's and the
    cuboid's partition (the cuboid id is computed from the property list, so
    no dictionary lookup is needed).
    """
    kb = KnowledgeBase(spark, root)
    store = Store(spark, store_root or work_folder(spark, "metrics"))
    fill = resolve_latest(kb.table("fills"))
    run_metrics(kb, store, fill.fill_id, only=[tuple(sorted(properties))])
    wanted = spark.createDataFrame([(list(properties),)], "properties array<int>").select(
        cuboid_id(F.lit(GENDER), F.col("properties")).alias("cuboid_id")
    ).first().cuboid_id
    cells = store.read(CELLS).where((F.col("fill_id") == F.lit(fill.fill_id)) & (F.col("cuboid_id") == F.lit(wanted)))
    return cells.select(*CELL_OUTPUT)
