"""People of a fill: merging repeated rows, populations, known values.

The loader delivers rows raw, so a person can appear more than once in a fill.
Repeated rows merge into one person whose columns take their largest non-null
value; this is a single hash aggregate keyed by ``(fill_id, qid)`` with
map-side partial aggregation.
"""

from __future__ import annotations

from typing import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..model import POPULATIONS
from ..sources.tables import KnowledgeBase

PERSON_COLUMNS = ("gender", "year_of_birth", "year_of_death", "sitelink_count")


def merge_repeats(humans: DataFrame, keys: tuple[str, ...] = ("fill_id", "qid")) -> DataFrame:
    """One row per person, each column its largest non-null value."""
    return humans.groupBy(*keys).agg(*[F.max(c).alias(c) for c in PERSON_COLUMNS])


def persons(kb: KnowledgeBase, fill_ids: Iterable[int]) -> DataFrame:
    return merge_repeats(kb.of_fills("humans", fill_ids))


def in_population(persons_df: DataFrame, population_ids: Iterable[int]) -> DataFrame:
    """One row per (population, person) for the named populations, in one pass."""
    member_of = F.array_compact(
        F.array(*[F.when(POPULATIONS[p].predicate(), F.lit(p).cast("int")) for p in population_ids])
    )
    return persons_df.select(F.explode(member_of).alias("population_id"), "qid")


def with_known(persons_df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Persons whose given columns are all known (any value, negative years included)."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return persons_df.where(cond)
