"""Catalog queries: the newest active fill, fills by date or id, readable listing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ..operators import catalog as C
from ..sources.tables import KnowledgeBase


def read_latest(spark: SparkSession, root: str) -> DataFrame:
    """The newest active fill; fails when there is none or two share the newest date."""
    return C.read_latest(KnowledgeBase(spark, root).table("fills"))


def read_snapshot(
    spark: SparkSession, root: str, date: dt.date | str | None = "2020-12-28", fill_id: int | None = None
) -> DataFrame:
    """Fills by exact date (active or pending) or, when ``fill_id`` is given, by id."""
    fills = KnowledgeBase(spark, root).table("fills")
    if fill_id is not None:
        return C.by_id(fills, fill_id)
    return C.by_date(fills, date)


def decode_fills(spark: SparkSession, root: str) -> DataFrame:
    """The catalog with type and status names and YYYYMMDD dates."""
    return C.decode(KnowledgeBase(spark, root).table("fills"))
