"""Dictionaries of cuboids and cell keys, and the long and wide key forms.

Ids are hashes of the key's canonical text (``functions.ids``), so assigning
them is a projection: no id table is joined and the same key has the same id
in every fill, population and rerun.  The long form has one row per key
position with the bias at position 0; project codes are stored there as
project ids, as the front end expects.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.ids import cuboid_id, key_id
from ..functions.sizing import broadcast_if_small
from ..model import GENDER, PROJECT

KEY_COLUMNS = ("properties", "bias_value", "dim_values")


def cuboid_dictionary(properties: DataFrame, bias_property: int = GENDER) -> DataFrame:
    """One row per distinct property list with its stable id."""
    distinct = properties.select(F.col("properties").cast("array<int>").alias("properties")).distinct()
    return distinct.select(
        cuboid_id(F.lit(bias_property), F.col("properties")).alias("cuboid_id"),
        F.lit(bias_property).cast("int").alias("bias_property"),
        "properties",
        F.size("properties").cast("int").alias("properties_len"),
    )


def cuboid_long(cuboids: DataFrame) -> DataFrame:
    """One row per cuboid position; position 0 holds the bias property."""
    return cuboids.select(
        "properties",
        F.posexplode(F.concat(F.array(F.col("bias_property")), F.col("properties"))).alias("position", "property"),
    ).select("properties", F.col("position").cast("int"), F.col("property").cast("int"))


def cell_keys(cells: DataFrame) -> DataFrame:
    """Distinct keys (properties, bias_value, dim_values) of a cell table."""
    return cells.select(*KEY_COLUMNS).distinct()


def with_key_id(keys: DataFrame) -> DataFrame:
    return keys.withColumn("key_id", key_id(F.col("properties"), F.col("bias_value"), F.col("dim_values")))


def id_collisions(dictionary: DataFrame) -> DataFrame:
    """Ids shared by more than one key (expected empty)."""
    return dictionary.groupBy("key_id").agg(F.count("*").alias("keys")).where(F.col("keys") > 1)


def new_keys(keys: DataFrame, stored: DataFrame) -> DataFrame:
    """Keys absent from the stored dictionary; the properties are part of the key."""
    return keys.join(stored.select(*KEY_COLUMNS), list(KEY_COLUMNS), "left_anti")


def encode_projects(values: DataFrame, projects: DataFrame, code_column: str = "sitelink") -> DataFrame:
    """Adds ``project_id``: the id of the project with exactly that code, null if unknown."""
    ids = broadcast_if_small(projects.select(F.col("code").alias("_code"), F.col("id").alias("project_id")))
    return values.join(ids, F.col(code_column) == F.col("_code"), "left").drop("_code")


def keys_to_long(keys: DataFrame, projects: DataFrame) -> DataFrame:
    """One row per key position; project codes replaced by project ids (unknown codes kept)."""
    positions = keys.select(
        *KEY_COLUMNS,
        F.posexplode(
            F.arrays_zip(
                F.concat(F.array(F.lit(GENDER)), F.col("properties")).alias("property"),
                F.concat(F.array(F.col("bias_value").cast("string")), F.col("dim_values")).alias("value"),
            )
        ).alias("position", "pv"),
    ).select(*KEY_COLUMNS, F.col("position").cast("int"), F.col("pv.property").cast("int").alias("property"),
             F.col("pv.value").alias("value"))
    ids = broadcast_if_small(projects.select(F.col("code").alias("_code"), F.col("id").alias("_pid")))
    encoded = positions.join(ids, (F.col("property") == PROJECT) & (F.col("value") == F.col("_code")), "left")
    return encoded.select(
        *KEY_COLUMNS, "position", "property",
        F.coalesce(F.col("_pid").cast("string"), F.col("value")).alias("value"),
    )


def long_to_wide(long_rows: DataFrame, properties: list[int], projects: DataFrame) -> DataFrame:
    """Wide rows ``val_0..val_k`` of the keys whose property list (bias first) is exactly ``properties``.

    ``long_rows`` has ``key_id, position, property, value``.  Each key's rows
    are gathered (at most 1 + dimensions of them) and ordered by position;
    keys whose list is longer or shorter never match.  Project ids decode back
    to their codes.
    """
    gathered = long_rows.groupBy("key_id").agg(
        F.array_sort(F.collect_list(F.struct("position", "property", "value"))).alias("parts")
    )
    wanted = F.array(*[F.lit(int(p)) for p in properties]).cast("array<int>")
    matching = gathered.where(F.transform("parts", lambda p: p["property"].cast("int")) == wanted)
    wide = matching.select(
        "key_id", *[F.col("parts")[i]["value"].alias(f"val_{i}") for i in range(len(properties))]
    )
    codes = broadcast_if_small(projects.select(F.col("id").alias("_pid"), F.col("code").alias("_code")))
    for i, p in enumerate(properties):
        if p == PROJECT and i > 0:
            wide = wide.join(codes, F.col(f"val_{i}").try_cast("int") == F.col("_pid"), "left")
            wide = wide.withColumn(f"val_{i}", F.coalesce(F.col("_code"), F.col(f"val_{i}"))).drop("_pid", "_code")
    return wide


def attach_ids(cells: DataFrame, bias_property: int = GENDER) -> DataFrame:
    """Cells by cuboid id and key id instead of by their values."""
    return cells.select(
        "fill_id", "population_id",
        cuboid_id(F.lit(bias_property), F.col("properties")).alias("cuboid_id"),
        key_id(F.col("properties"), F.col("bias_value"), F.col("dim_values")).alias("key_id"),
        "bias_value", "total",
    )


def properties_equal(properties: list[int]) -> Column:
    return F.col("properties") == F.array(*[F.lit(int(p)) for p in properties]).cast("array<int>")
