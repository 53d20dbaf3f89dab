"""Access to the stored tables of a knowledge base folder.

Every table lives under ``<root>/<name>.parquet`` (a file or a folder of
Parquet files, optionally partitioned by ``fill_id``).  Reads are lazy, so
filters on ``fill_id`` and column selections reach the Parquet scan.

A folder can extend another one that stays read-only: its table ``base`` names
that folder, its log ``fill_status`` changes the catalog, and its own tables
add rows.  Every query given such a folder sees both as one, less the facts of
fills that the log records as purged.

A fill of recent changes holds no copy of the facts, only the people who differ
from another fill, in the table ``person_changes``.  Reading it merges the two.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import cached_property
from typing import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from ..functions.catalog import base_fill, is_purged
from ..model import FACT_TABLES

BASE = "base"
STATUS_LOG = "fill_status"
CHANGES = "person_changes"


@dataclass(frozen=True)
class KnowledgeBase:
    spark: SparkSession
    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}.parquet"

    def own(self, name: str) -> DataFrame | None:
        """The folder's own table of that name, if it has one."""
        try:
            return self.spark.read.parquet(self.path(name))
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    @cached_property
    def _extends(self) -> tuple[KnowledgeBase, dt.date | None] | None:
        link = self.own(BASE)
        row = link.first() if link is not None else None
        return (KnowledgeBase(self.spark, row.root), row.until) if row else None

    @property
    def base(self) -> KnowledgeBase | None:
        """The knowledge base that this one extends."""
        return self._extends[0] if self._extends else None

    def table(self, name: str) -> DataFrame:
        if not self._extends:
            return self.spark.read.parquet(self.path(name))
        base, until = self._extends
        below = base.table(name)
        if name == "fills":
            known = below if until is None else below.where(F.col("fill_date") <= F.lit(until))
            log = self.own(STATUS_LOG)
            return known if log is None else with_changes(known, log)
        added = self.own(name)
        if added is not None:
            below = below.unionByName(added.select(*[c for c in below.columns if c in added.columns]), allowMissingColumns=True)
        if name in FACT_TABLES:
            catalog = self.table("fills").select("fill_id", base_fill().alias("base"), is_purged().alias("purged")).orderBy("fill_id").collect()
            changes = self.own(CHANGES) if any(r.base for r in catalog) else None
            for r in catalog:
                if r.base and changes is not None:
                    below = below.unionByName(changed_rows(name, below, changes, r.fill_id, r.base), allowMissingColumns=True)
            purged = [int(r.fill_id) for r in catalog if r.purged]
            return below.where(~fill_filter(purged)) if purged else below
        return below

    def of_fills(self, name: str, fill_ids: Iterable[int] | None) -> DataFrame:
        """Rows of ``name`` belonging to the given fills (a pushed-down filter); ``None`` means all."""
        if fill_ids is None:
            return self.table(name)
        return self.table(name).where(fill_filter(fill_ids))


def changed_rows(name: str, rows: DataFrame, changes: DataFrame, fill_id: int, base: int) -> DataFrame:
    """The rows of fill ``base`` in a fact table, with changed people's rows replaced, as rows of ``fill_id``.

    The fill id is a literal, so a query for other fills drops this part from its plan.
    """
    fill = F.lit(fill_id).cast("int").alias("fill_id")
    before = rows.where(F.col("fill_id") == F.lit(base)).select(fill, *[c for c in rows.columns if c != "fill_id"])
    if name == "human_occupation":  # changes don't touch occupations
        return before
    mine = changes.where(F.col("fill_id") == F.lit(fill_id))
    person = "qid" if name == "humans" else "human_id"
    kept = before.join(mine.select(F.col("qid").alias(person)), person, "left_anti")
    now = {
        "humans": ["qid", "gender", "year_of_birth", "year_of_death", "sitelink_count"],
        "human_country": [F.col("qid").alias("human_id"), F.explode("countries").alias("country")],
        "human_sitelink": [F.col("qid").alias("human_id"), F.explode("projects").alias("sitelink")],
    }[name]
    return kept.unionByName(mine.where("not removed").select(fill, *now))


def with_changes(fills: DataFrame, log: DataFrame) -> DataFrame:
    """The catalog ``fill_id, fill_date, fill_type, detail`` after the changes of a log; the largest ``seq`` wins."""
    columns = [F.col("fill_id").cast("int"), "fill_date", F.col("fill_type").cast("tinyint"), "detail"]
    rows = fills.select(*columns, F.lit(0).cast("bigint").alias("seq")).unionByName(log.select(*columns, "seq"))
    latest = rows.groupBy("fill_id").agg(F.max_by(F.struct("fill_date", "fill_type", "detail"), "seq").alias("last"))
    return latest.select("fill_id", "last.*")


def fill_filter(fill_ids: Iterable[int], column: str = "fill_id") -> Column:
    ids = sorted(set(int(i) for i in fill_ids))
    if not ids:
        return F.lit(False)
    if len(ids) == 1:
        return F.col(column) == F.lit(ids[0])
    return F.col(column).isin(ids)
