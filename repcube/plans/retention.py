"""Retention: choose expired fills and purge their entity and bridge rows.

Candidates are fills that still have person rows, dated before ``as_of``
minus ``days``, other than the newest active fill and fills that stored changes
build on; the ``limit`` oldest (by
date, then id) are chosen.  A purge is recorded in the catalog, and from then on
the fact tables of the store's folder hold no row of the fill: no surviving row
is read or copied.  The storage of purged fills can then be freed by their
partition.  Cells, coverage, labels and hierarchy edges are never touched, so
the published numbers of a purged fill stay readable.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.catalog import base_fill, is_purged
from ..model import FACT_TABLES
from ..operators.catalog import resolve_latest, with_status
from ..session import work_folder
from ..sources.tables import KnowledgeBase, fill_filter
from .publish import activate, extend, pending_fill, record_purge
from .store import Store


def _day(value: dt.date | str) -> dt.date:
    return dt.date.fromisoformat(value) if isinstance(value, str) else value


def expired_fills(kb: KnowledgeBase, as_of: dt.date | str, days: int = 90, limit: int = 5) -> DataFrame:
    """``(fill_id, fill_date)`` of the chosen fills, oldest first."""
    fills = kb.table("fills")
    latest = resolve_latest(fills)
    cutoff = F.date_sub(F.lit(_day(as_of)), days)
    # A fill of recent changes is read with the rows of the fill that it changes.
    needed = {latest.fill_id} | {int(r[0]) for r in fills.where(base_fill().isNotNull() & ~is_purged()).select(base_fill()).collect()}
    candidates = fills.where((F.col("fill_date") < cutoff) & ~fill_filter(needed))
    ids = [int(r.fill_id) for r in candidates.select("fill_id").collect()]
    # Only the candidates' rows are probed, so the fill filter reaches the scan.
    with_people = kb.of_fills("humans", ids).select("fill_id").distinct()
    return (
        candidates.join(with_people, "fill_id", "left_semi")
        .orderBy("fill_date", "fill_id")
        .limit(limit)
        .select(F.col("fill_id").cast("int"), "fill_date")
    )


def expired_rows(
    spark: SparkSession, root: str, as_of: dt.date | str = "2021-03-01", days: int = 90, limit: int = 5
) -> DataFrame:
    """Rows a retention run would delete, per chosen fill and fact table (zeros included)."""
    kb = KnowledgeBase(spark, root)
    chosen = [r.fill_id for r in expired_fills(kb, as_of, days, limit).collect()]
    pairs = spark.createDataFrame([(f, t) for f in chosen for t in FACT_TABLES], "fill_id int, table_name string")
    counts = None
    for t in FACT_TABLES:
        part = kb.of_fills(t, chosen).groupBy("fill_id").count().select(
            F.col("fill_id").cast("int"), F.lit(t).alias("table_name"), F.col("count").alias("rows")
        )
        counts = part if counts is None else counts.unionByName(part)
    return pairs.join(counts, ["fill_id", "table_name"], "left").select(
        "fill_id", "table_name", F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows")
    )


def retention_purge(
    spark: SparkSession,
    root: str,
    as_of: dt.date | str = "2021-03-01",
    days: int = 90,
    limit: int = 5,
    store_root: str | None = None,
) -> DataFrame:
    """Purge the expired fills' entity and bridge rows; returns the chosen fills and their person rows."""
    store = Store(spark, store_root or work_folder(spark, "retention"))
    kb = extend(store, root)
    chosen = expired_fills(kb, as_of, days, limit).collect()
    ids = [int(r.fill_id) for r in chosen]
    counts = {r.fill_id: r["count"] for r in kb.of_fills("humans", ids).groupBy("fill_id").count().collect()}
    if ids:
        record_purge(kb.table("fills"), store, ids, _day(as_of))
    return spark.createDataFrame(
        [(r.fill_id, r.fill_date, counts.get(r.fill_id, 0)) for r in chosen], "fill_id int, fill_date date, human_rows bigint"
    )


def release_and_retention(
    spark: SparkSession,
    root: str,
    date: dt.date | str = "2021-02-22",
    as_of: dt.date | str = "2021-04-01",
    days: int = 90,
    limit: int = 5,
    store_root: str | None = None,
) -> DataFrame:
    """Activate the pending fill of ``date``, purge expired fills, and return the catalog with the fact rows left.

    Fails and changes nothing unless exactly one pending fill has the date.
    """
    store = Store(spark, store_root or work_folder(spark, "release"))
    kb = extend(store, root)
    activate(kb.table("fills"), store, pending_fill(kb, _day(date)), overwrite=True)
    retention_purge(spark, root, as_of, days, limit, store.root)
    rows = None
    for t in FACT_TABLES:
        part = kb.table(t).select(F.col("fill_id").cast("int"))
        rows = part if rows is None else rows.unionByName(part)
    fills = with_status(kb.table("fills"))
    return fills.join(rows.groupBy("fill_id").agg(F.count("*").alias("fact_rows")), "fill_id", "left").select(
        "fill_id", "fill_date", "status",
        (F.col("fill_id") == resolve_latest(fills).fill_id).alias("is_latest"),
        F.coalesce(is_purged(), F.lit(False)).alias("purged"),
        F.coalesce("fact_rows", F.lit(0)).cast("bigint").alias("fact_rows"),
    )
