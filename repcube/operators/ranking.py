"""Numbering rows in a global order without sorting them in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import work_folder

# monotonically_increasing_id() holds the task in its upper bits and the row within it in the lower ones.
ROW_BITS = 33


def numbered(df: DataFrame, within: str, *order: Column) -> DataFrame:
    """``df`` with ``number``: the place of each row, from 0, among those with the same ``within`` (a column of few values).

    A range sort deals the rows to tasks.  How many rows of each value lie in
    the tasks before is known from one row per task and value.
    """
    folder = work_folder(df.sparkSession, "numbered")
    df.orderBy(within, *order).withColumn("_at", F.monotonically_increasing_id()).write.parquet(folder)
    placed = df.sparkSession.read.parquet(folder).withColumn("_task", F.shiftright("_at", ROW_BITS))
    tasks = placed.groupBy(within, "_task").agg(F.count("*").alias("_rows"), F.min("_at").alias("_first"))
    earlier = F.sum("_rows").over(Window.partitionBy(within).orderBy("_task")) - F.col("_rows")
    starts = tasks.select(within, "_task", (earlier - F.col("_first")).alias("_shift"))
    return placed.join(F.broadcast(starts), [within, "_task"]).withColumn("number", F.col("_at") + F.col("_shift")).drop("_at", "_task", "_shift")
