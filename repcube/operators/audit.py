"""Checks a keyed store would have enforced, computed as aggregates.

For every table and fill: rows, distinct keys, exact repeats (rows minus
distinct whole rows) and conflicting keys (keys whose rows are not all equal,
nulls equal to nulls).  Rows are first dealt by their values and the split they
come from, where exact repeats collapse, so a hot key cannot overload one task;
then by key.  Both times the number of tasks follows the number of rows, so no
task holds more keys when a table grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.sizing import tasks_for

# Primary keys of the fact tables (the snapshot id leads every key).
TABLE_KEYS = {
    "humans": ("fill_id", "qid"),
    "human_country": ("fill_id", "human_id", "country"),
    "human_occupation": ("fill_id", "human_id", "occupation"),
    "human_sitelink": ("fill_id", "human_id", "sitelink"),
    "occupation_parent": ("fill_id", "occupation", "parent"),
}


def duplicate_keys(table: DataFrame, name: str, key: tuple[str, ...]) -> DataFrame:
    columns, tasks = table.columns, tasks_for(table)
    dealt = table.withColumn("_split", F.spark_partition_id()).repartition(tasks, *columns, "_split")
    per_split = dealt.groupBy(*columns, "_split").agg(F.count("*").alias("_n"))
    whole = per_split.repartition(tasks, *key).groupBy(*columns).agg(F.sum("_n").alias("_rows"))
    if set(columns) == set(key):
        per_key = whole.withColumn("_variants", F.lit(1))
    else:
        per_key = whole.groupBy(*key).agg(F.sum("_rows").alias("_rows"), F.count("*").alias("_variants"))
    per_fill = per_key.groupBy("fill_id").agg(
        F.sum("_rows").alias("rows"),
        F.count("*").alias("distinct_keys"),
        F.sum("_variants").alias("_distinct_rows"),
        F.count_if(F.col("_variants") > 1).alias("conflicting_keys"),
    )
    return per_fill.select(
        F.lit(name).alias("table_name"),
        F.col("fill_id").cast("int"),
        F.col("rows").cast("bigint"),
        F.col("distinct_keys").cast("bigint"),
        (F.col("rows") - F.col("_distinct_rows")).cast("bigint").alias("exact_repeats"),
        F.col("conflicting_keys").cast("bigint"),
    )
