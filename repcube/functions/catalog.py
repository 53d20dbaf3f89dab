"""Expressions over the snapshot catalog's JSON ``detail`` text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..model import FILL_TYPES

ACTIVE = "active"
SUPERSEDED = "superseded"
PENDING = "pending"
UNKNOWN = "unknown"


def fill_status(detail: Column | str = "detail") -> Column:
    """Status of a fill from ``detail.active``.

    JSON true is active, false superseded, JSON null pending, and a missing
    key (or text that is not a JSON object) unknown.
    """
    detail = F.col(detail) if isinstance(detail, str) else detail
    value = F.get_json_object(detail, "$.active")
    has_key = F.coalesce(F.array_contains(F.json_object_keys(detail), F.lit("active")), F.lit(False))
    return (
        F.when(~has_key, F.lit(UNKNOWN))
        .when(value == "true", F.lit(ACTIVE))
        .when(value == "false", F.lit(SUPERSEDED))
        .when(value.isNull(), F.lit(PENDING))
        .otherwise(F.lit(UNKNOWN))
    )


def is_active(detail: Column | str = "detail") -> Column:
    detail = F.col(detail) if isinstance(detail, str) else detail
    return F.coalesce(F.get_json_object(detail, "$.active") == "true", F.lit(False))


def is_purged(detail: Column | str = "detail") -> Column:
    """True when ``detail.deleted`` is a JSON object (a purge was recorded)."""
    detail = F.col(detail) if isinstance(detail, str) else detail
    return F.json_object_keys(F.get_json_object(detail, "$.deleted")).isNotNull()


def base_fill(detail: Column | str = "detail") -> Column:
    """The fill whose rows a fill of recent changes changes (``detail.changes_of``); null for full copies."""
    detail = F.col(detail) if isinstance(detail, str) else detail
    return F.get_json_object(detail, "$.changes_of").cast("int")


def fill_type_name(fill_type: Column | str = "fill_type") -> Column:
    fill_type = F.col(fill_type) if isinstance(fill_type, str) else fill_type
    expr = F.lit(None).cast("string")
    for code, name in sorted(FILL_TYPES.items(), reverse=True):
        expr = F.when(fill_type == code, F.lit(name)).otherwise(expr)
    return expr


def yyyymmdd(date: Column | str) -> Column:
    date = F.col(date) if isinstance(date, str) else date
    return F.date_format(date, "yyyyMMdd")
