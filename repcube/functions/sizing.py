"""Decide by row counts: which join sides to broadcast, and over how many tasks to deal rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest number of rows a side may have to be shipped to every executor.
DEFAULT_BROADCAST_ROWS = 2_000_000

# Rows that one task aggregates or sorts.  Sizes in bytes say little about them:
# repeated ids compress so well that one split of a file can hold 50 million rows.
ROWS_PER_TASK = 2_000_000
LEAST_ROWS_PER_TASK = 20_000


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast when ``df`` has at most ``max_rows`` rows.

    The count runs one small job over the side; larger sides are left to the
    planner, which then shuffles both sides of the join (sort-merge join).
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def tasks_for(df: DataFrame) -> int:
    """Over how many tasks to deal the rows of ``df``: a task's share stays the same however many rows there are.

    Few rows are dealt over the task slots as long as each gets a worthwhile share.
    """
    rows, slots = df.count(), df.sparkSession.sparkContext.defaultParallelism
    return max(1, -(-rows // ROWS_PER_TASK), min(slots, rows // LEAST_ROWS_PER_TASK))
