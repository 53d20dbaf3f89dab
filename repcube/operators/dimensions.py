"""Per-person value sets of the dimensions, built in one shuffle.

The person rows and the rows of every requested bridge are stacked into one
relation keyed by ``(fill_id, qid)`` and aggregated once: the person columns
merge by ``max`` and each bridge collapses to a ``collect_set``.  This replaces
one join per bridge (each a shuffle of both sides) with a single exchange, and
it never multiplies bridges against each other, so no fan-out occurs here.
The sets are bounded by each dimension's number of distinct values, however
many repeated rows a person has.
"""

from __future__ import annotations

from typing import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.catalog import is_purged
from ..model import DIMENSIONS, OCCUPATION, PROJECT
from ..sources.tables import KnowledgeBase, fill_filter
from .persons import PERSON_COLUMNS


# One row per person and fill with all value sets, in a folder that extends the knowledge base.
PERSON_SETS = "person_sets"


def direct_occupation(superclass: str = "superclass") -> Column:
    """Occupation rows held directly: level mask null (never rolled up) or with bit 1 set."""
    return F.col(superclass).isNull() | ((F.col(superclass).cast("int").bitwiseAND(F.lit(1))) == 1)


def bridge_pairs(kb: KnowledgeBase, property_id: int, fill_ids: Iterable[int]) -> DataFrame:
    """``(fill_id, human_id, value)`` rows of one bridge dimension, repeats included."""
    dim = DIMENSIONS[property_id]
    if dim.kind != "bridge":
        raise ValueError(f"property {property_id} is not a bridge dimension")
    rows = kb.of_fills(dim.table, fill_ids)
    if property_id == OCCUPATION:
        rows = rows.where(direct_occupation())
    return rows.select("fill_id", "human_id", F.col(dim.value_column).alias("value"))


def _stacked(
    kb: KnowledgeBase,
    fill_ids: Iterable[int] | None,
    bridge_dims: list[int],
    bridges: Mapping[int, DataFrame] | None,
    people: DataFrame | None = None,
) -> DataFrame:
    stacked = (kb.of_fills("humans", fill_ids) if people is None else people).select(
        "fill_id", "qid", *PERSON_COLUMNS, F.lit(True).alias("_person")
    )
    for d in bridge_dims:
        pairs = (bridges or {}).get(d)
        if pairs is None:
            pairs = bridge_pairs(kb, d, fill_ids)
        stacked = stacked.unionByName(
            pairs.select("fill_id", F.col("human_id").alias("qid"), F.col("value").alias(f"_v{d}")),
            allowMissingColumns=True,
        )
    return stacked


def stored_sets(kb: KnowledgeBase, fill_ids: Iterable[int] | None) -> DataFrame | None:
    """The stored value sets of the fills (see ``plans.stored_people``), or None unless all of them are stored."""
    sets = kb.own(PERSON_SETS) if fill_ids is not None else None
    if sets is None:
        return None
    mine = sets.where(fill_filter(fill_ids))
    stored = {int(r.fill_id) for r in mine.select("fill_id").distinct().collect()}
    purged = {int(r.fill_id) for r in kb.table("fills").where(is_purged()).select("fill_id").collect()}
    return mine if stored and stored == set(fill_ids) - purged and not purged & set(fill_ids) else None


def dimension_sets(
    kb: KnowledgeBase,
    fill_ids: Iterable[int] | None,
    dimensions: Iterable[int],
    bridges: Mapping[int, DataFrame] | None = None,
    people: DataFrame | None = None,
) -> DataFrame:
    """One row per person of the fills with its merged columns and value sets.

    ``bridges`` may replace the stored pairs of a dimension (for example the
    occupations after a roll-up); each replacement has columns
    ``fill_id, human_id, value``; ``people`` may replace the stored person rows.  Bridge rows of people absent from the person
    table of the same fill are ignored.
    """
    fill_ids = None if fill_ids is None else list(fill_ids)
    bridge_dims = sorted(d for d in set(dimensions) if DIMENSIONS[d].kind == "bridge")
    stored = stored_sets(kb, fill_ids) if people is None and not bridges else None
    if stored is not None:
        return stored.select("fill_id", "qid", *PERSON_COLUMNS, *[DIMENSIONS[d].column for d in bridge_dims])
    stacked = _stacked(kb, fill_ids, bridge_dims, bridges, people)
    aggs = [F.max(c).alias(c) for c in PERSON_COLUMNS]
    aggs += [F.collect_set(f"_v{d}").alias(DIMENSIONS[d].column) for d in bridge_dims]
    aggs.append(F.max("_person").alias("_person"))
    # A person's rows lie apart in several tables: sets of them are built once they are together, not before and after.
    dealt = stacked.repartition("fill_id", "qid")
    return dealt.groupBy("fill_id", "qid").agg(*aggs).where(F.col("_person")).drop("_person")


def dimension_flags(
    kb: KnowledgeBase,
    fill_ids: Iterable[int] | None,
    dimensions: Iterable[int],
    bridges: Mapping[int, DataFrame] | None = None,
) -> DataFrame:
    """Like ``dimension_sets`` but keeps only whether each bridge set is non-empty.

    Coverage needs no values, so this uses a plain (code-generated) hash
    aggregate instead of collecting sets; bridge columns become booleans named
    ``has_<set column>``.
    """
    fill_ids = None if fill_ids is None else list(fill_ids)
    bridge_dims = sorted(d for d in set(dimensions) if DIMENSIONS[d].kind == "bridge")
    stored = stored_sets(kb, fill_ids) if not bridges else None
    if stored is not None:
        flags = [(F.size(DIMENSIONS[d].column) > 0).alias(f"has_{DIMENSIONS[d].column}") for d in bridge_dims]
        return stored.select("fill_id", "qid", *PERSON_COLUMNS, *flags)
    stacked = _stacked(kb, fill_ids, bridge_dims, bridges)
    aggs = [F.max(c).alias(c) for c in PERSON_COLUMNS]
    aggs += [(F.count(f"_v{d}") > 0).alias(f"has_{DIMENSIONS[d].column}") for d in bridge_dims]
    aggs.append(F.max("_person").alias("_person"))
    return stacked.groupBy("fill_id", "qid").agg(*aggs).where(F.col("_person")).drop("_person")


def has_flag(property_id: int) -> Column:
    """Presence test on the rows of ``dimension_flags``."""
    dim = DIMENSIONS[property_id]
    if dim.kind == "bridge":
        return F.col(f"has_{dim.column}")
    return F.col(dim.column).isNotNull()


def value_set(property_id: int) -> Column:
    """The person's values of one dimension as ``array<string>`` (empty when none)."""
    dim = DIMENSIONS[property_id]
    if dim.kind == "bridge":
        return F.col(dim.column).cast("array<string>")
    col = F.col(dim.column)
    return F.when(col.isNotNull(), F.array(col.cast("string"))).otherwise(F.array().cast("array<string>"))


def has_values(property_id: int) -> Column:
    dim = DIMENSIONS[property_id]
    if dim.kind == "bridge":
        return F.size(F.col(dim.column)) > 0
    return F.col(dim.column).isNotNull()


def sorted_sets(sets: DataFrame) -> DataFrame:
    """The sets of ``dimension_sets`` in ascending order (code point order for projects)."""
    out = sets
    for d in (PROJECT,) + tuple(k for k, v in DIMENSIONS.items() if v.kind == "bridge" and k != PROJECT):
        name = DIMENSIONS[d].column
        if name in sets.columns:
            out = out.withColumn(name, F.array_sort(F.col(name)))
    return out


def pairs_of_persons(sets: DataFrame, property_id: int) -> DataFrame:
    """``(fill_id, qid, gender, value)`` rows, one per person and value of a dimension."""
    dim = DIMENSIONS[property_id]
    return sets.select("fill_id", "qid", "gender", F.explode(F.col(dim.column)).alias(dim.value_column or "value"))
