"""Intermediate tables in the cluster's shared folder, and a distributed row numbering."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from repcube.session import work_folder

# monotonically_increasing_id() holds the task in its upper bits and the row within it in the lower ones.
ROW_BITS = 33


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to a new shared folder and read it back.

    The copy cuts the lineage, is computed once however often it is read, and
    survives the loss of any executor.
    """
    path = work_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame, order: list[Column], column: str = "number") -> DataFrame:
    """Number all rows from 0 in the given order without a single-task window.

    A range sort deals the rows to tasks; every task numbers its own rows and
    a table with one row per task says how many rows lie before it.
    """
    placed = stored(df.orderBy(*order).withColumn("_at", F.monotonically_increasing_id()), "numbered")
    task = F.shiftright("_at", ROW_BITS)
    before = (
        placed.groupBy(task.alias("_task"))
        .agg(F.count("*").alias("_rows"))
        .select("_task", (F.sum("_rows").over(Window.orderBy("_task")) - F.col("_rows")).alias("_before"))
    )
    row = F.col("_at").bitwiseAND(F.lit((1 << ROW_BITS) - 1))
    return (
        placed.withColumn("_task", task)
        .join(F.broadcast(before), "_task")
        .withColumn(column, F.col("_before") + row)
        .drop("_task", "_at", "_before")
    )
