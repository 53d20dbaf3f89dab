"""The snapshot catalog ("fills"): statuses, the latest active fill, lookups.

The catalog is tiny (one row per loaded snapshot), so resolving a fill to its
id on the driver is cheap; the id is then a literal filter that Spark pushes
into the scans of the large fact tables (partition pruning when they are
partitioned by ``fill_id``).
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.catalog import ACTIVE, PENDING, fill_status, fill_type_name, is_purged, yyyymmdd


class CatalogError(RuntimeError):
    """The catalog cannot answer the request unambiguously."""


@dataclass(frozen=True)
class Fill:
    fill_id: int
    fill_date: dt.date


def with_status(fills: DataFrame) -> DataFrame:
    return fills.withColumn("status", fill_status("detail"))


def latest_active(fills: DataFrame) -> DataFrame:
    """Active fills dated on the newest active date (one row when the catalog is sound)."""
    active = with_status(fills).where(F.col("status") == ACTIVE)
    newest = active.agg(F.max("fill_date").alias("_newest"))
    return active.join(newest, active.fill_date == newest._newest).select("fill_id", "fill_date")


def resolve_latest(fills: DataFrame) -> Fill:
    """The newest active fill; no active fill, or a tie on the newest date, raises.

    Reads the two newest active rows (a top-2 over the catalog, no shuffle).
    """
    rows = (
        fills.where(fill_status("detail") == ACTIVE)
        .select("fill_id", "fill_date")
        .orderBy(F.desc("fill_date"), "fill_id")
        .limit(2)
        .collect()
    )
    if not rows:
        raise CatalogError("no active fill in the catalog")
    if len(rows) > 1 and rows[1].fill_date == rows[0].fill_date:
        raise CatalogError(f"two active fills share the newest date {rows[0].fill_date}")
    return Fill(int(rows[0].fill_id), rows[0].fill_date)


def read_latest(fills: DataFrame) -> DataFrame:
    """The newest active fill as a one-row DataFrame, checked for ambiguity first."""
    resolve_latest(fills)
    return latest_active(fills)


def by_date(fills: DataFrame, date: dt.date | str | None) -> DataFrame:
    """Fills dated ``date`` that are active or pending; no date means the newest active fill."""
    if date is None:
        latest = resolve_latest(fills)
        return with_status(fills).where(F.col("fill_id") == latest.fill_id).select("fill_id", "fill_date", "status")
    return (
        with_status(fills)
        .where((F.col("fill_date") == F.lit(date).cast("date")) & F.col("status").isin(ACTIVE, PENDING))
        .select("fill_id", "fill_date", "status")
    )


def by_id(fills: DataFrame, fill_id: int) -> DataFrame:
    """The fill with that id, whatever its status."""
    return with_status(fills).where(F.col("fill_id") == fill_id).select("fill_id", "fill_date", "status")


def active_fill_ids(fills: DataFrame) -> list[int]:
    return sorted(int(r.fill_id) for r in with_status(fills).where(F.col("status") == ACTIVE).select("fill_id").collect())


def decode(fills: DataFrame) -> DataFrame:
    """The catalog with readable type and status names and ``YYYYMMDD`` dates."""
    return fills.select(
        "fill_id",
        yyyymmdd("fill_date").alias("date_text"),
        fill_type_name("fill_type").alias("type_name"),
        fill_status("detail").alias("status"),
        is_purged("detail").alias("purged"),
    )
