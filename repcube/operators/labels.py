"""Labels of items and of other values: first-wins store, normalisation, stacking, exports.

Item labels arrive with every fill; the first delivered label of an
``(item, language)`` stands and later renames are ignored.  "First" is the row
with the smallest fill id (a null fill id first), then the smallest label by
code point.  Every rule here is a keyed aggregate (a partial aggregate per
map task, then one shuffle on the key), never a sort of the whole table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _first_key(fill_id: Column) -> Column:
    return F.struct(fill_id.isNotNull().alias("_has_fill"), F.coalesce(fill_id, F.lit(0)).alias("_fill"))


def first_labels(entity_labels: DataFrame) -> DataFrame:
    """One row per (qid, lang) with a non-null label: the first delivered label and its fill."""
    ranked = entity_labels.where(F.col("label").isNotNull()).select(
        "qid", "lang",
        F.struct(_first_key(F.col("fill_id")).alias("k"), F.col("label"), F.col("fill_id")).alias("r"),
    )
    return ranked.groupBy("qid", "lang").agg(F.min("r").alias("r")).select(
        "qid", "lang", F.col("r.label").alias("label"), F.col("r.fill_id").cast("int").alias("fill_id")
    )


def labels_in(entity_labels: DataFrame, lang: str, ids: DataFrame | None = None) -> DataFrame:
    """First labels in one language (exact match), as ``(qid, label)``.

    With ``ids`` (a one-column frame of item ids), only those items' rows are
    ranked: the semi join runs before the keyed aggregate, so a few hundred
    wanted ids never cost a shuffle of every person's labels.
    """
    rows = entity_labels.where(F.col("lang") == F.lit(lang))
    if ids is not None:
        rows = rows.join(ids.select(F.col(ids.columns[0]).cast("bigint").alias("qid")).distinct(), "qid", "left_semi")
    return first_labels(rows).select("qid", "label")


def absent_labels(new_labels: DataFrame, stored: DataFrame) -> DataFrame:
    """New ``(qid, lang, label)`` rows whose key has no stored row; stored labels always win.

    The store is reduced to its distinct keys first (a partial aggregate
    collapses repeated rows before the shuffle), so a key stored many times
    cannot overload one task of the anti join.
    """
    return new_labels.join(stored.select("qid", "lang").distinct(), ["qid", "lang"], "left_anti")


def normalize_country_labels(entity_labels: DataFrame, label_misc: DataFrame) -> DataFrame:
    """Country names (property 27) and ISO codes as one distinct ``(id, label, lang)`` table.

    ISO rows take their id from ``src`` read as an integer (other rows are
    dropped); null labels are dropped, while the text ``NA`` is a label.
    """
    names = entity_labels.where(F.col("property") == 27).select(
        F.col("qid").cast("bigint").alias("id"), "label", "lang"
    )
    codes = label_misc.where(F.col("type") == "iso_3166").select(
        F.col("src").try_cast("bigint").alias("id"), "label", "lang"
    ).where(F.col("id").isNotNull())
    return names.unionByName(codes).where(F.col("label").isNotNull()).distinct()


def stack(entity_labels: DataFrame, label_misc: DataFrame) -> DataFrame:
    """Every row of both label tables in one layout; missing columns are null."""
    items = entity_labels.select(
        F.lit("item").alias("source"), F.col("fill_id").cast("int"), F.col("qid").cast("bigint"),
        F.lit(None).cast("string").alias("src"), "lang", "label",
        F.lit(None).cast("string").alias("type"), F.col("property").cast("int"),
    )
    misc = label_misc.select(
        F.lit("misc").alias("source"), F.lit(None).cast("int").alias("fill_id"),
        F.lit(None).cast("bigint").alias("qid"), "src", "lang", "label", "type",
        F.lit(None).cast("int").alias("property"),
    )
    return items.unionByName(misc)


def projects_as_misc(projects: DataFrame) -> DataFrame:
    """The project directory in the miscellaneous-label layout (English, type ``project``)."""
    return projects.select(
        F.col("id").cast("int").alias("project_id"), F.col("code").alias("src"), F.lit("en").alias("lang"),
        "label", F.lit("project").alias("type"),
    )


def refreshed_misc(label_misc: DataFrame, projects: DataFrame) -> DataFrame:
    """One label per (type, src, lang): the smallest-id row with a non-null label.

    Project rows count as lower ids than every stored row; the label is null
    only when every candidate is null.
    """
    from_projects = projects_as_misc(projects).select(
        "type", "src", "lang", "label", F.lit(0).alias("_rank"), F.col("project_id").alias("_id")
    )
    stored = label_misc.select("type", "src", "lang", "label", F.lit(1).alias("_rank"), F.col("id").alias("_id"))
    rows = from_projects.unionByName(stored).select(
        "type", "src", "lang",
        F.struct(F.col("label").isNull().alias("_null"), "_rank", "_id", "label").alias("r"),
    )
    return rows.groupBy("type", "src", "lang").agg(F.min("r").alias("r")).select(
        "type", "src", "lang", F.col("r.label").alias("label")
    )


def project_labels(label_misc: DataFrame, projects: DataFrame, lang: str = "en") -> DataFrame:
    """``(code, label)`` for each project code with a project label row (smallest id wins)."""
    rows = label_misc.where((F.col("type") == "project") & (F.col("lang") == F.lit(lang))).select(
        F.col("src").alias("code"), F.struct("id", "label").alias("r")
    )
    first = rows.groupBy("code").agg(F.min("r").alias("r")).select("code", F.col("r.label").alias("label"))
    return first.join(projects.select("code"), "code", "left_semi")


def json_object_per_map(entries: DataFrame) -> DataFrame:
    """One ``(map, json)`` row per map: a JSON object of code to label, keys sorted.

    Each map is gathered into one object, which is what the front end reads;
    its size is bounded by the code list it is keyed on (countries, projects),
    not by the number of people.
    """
    return entries.groupBy("map").agg(
        F.to_json(F.map_from_entries(F.array_sort(F.collect_list(F.struct("code", "label"))))).alias("json")
    )
