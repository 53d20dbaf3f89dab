"""Data-quality reports over the stored fact tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators.audit import TABLE_KEYS, duplicate_keys
from ..sources.tables import KnowledgeBase


def duplicate_key_report(spark: SparkSession, root: str) -> DataFrame:
    """Repeated and conflicting key rows per table and fill."""
    kb = KnowledgeBase(spark, root)
    out = None
    for name, key in TABLE_KEYS.items():
        part = duplicate_keys(kb.table(name), name, key)
        out = part if out is None else out.unionByName(part)
    return out
