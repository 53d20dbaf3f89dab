"""Folders of Parquet tables that jobs write: partitioned by fill, replaced a partition at a time.

No table format with transactions is assumed.  Writes that replace data replace
whole partitions, so rewriting one fill replaces only that fill's partitions and
other fills are never touched; dictionaries only ever grow by
appending rows whose key is new.  A job never overwrites a path it is reading.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


@dataclass(frozen=True)
class Store:
    spark: SparkSession
    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}.parquet"

    def exists(self, name: str) -> bool:
        try:
            self.spark.read.parquet(self.path(name)).schema
            return True
        except AnalysisException:
            return False

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def read_or_empty(self, name: str, like: DataFrame) -> DataFrame:
        """The stored table, or an empty frame with ``like``'s schema when nothing was written yet."""
        if self.exists(name):
            return self.read(name)
        return self.spark.createDataFrame([], like.schema)

    def replace_partitions(self, df: DataFrame, name: str, by: Sequence[str], replaced: Sequence[tuple]) -> None:
        """Replace the partitions in ``replaced`` (values of ``by``) and those present in ``df``; others stay as they are.

        Replaced partitions for which ``df`` has no row end up empty.
        """
        before = self._files(name, by, replaced)
        (
            df.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*by)
            .parquet(self.path(name))
        )
        after = self._files(name, by, replaced) if before else {}
        empty = self.spark.createDataFrame([], df.drop(*by).schema)
        for values, files in before.items():
            if after.get(values) == files:
                folder = "/".join(f"{c}={v}" for c, v in zip(by, values))
                empty.write.mode("overwrite").parquet(f"{self.path(name)}/{folder}")

    def replace_fill(self, df: DataFrame, name: str, fill_id: int) -> None:
        """Replace the rows of one fill by ``df``, which holds no other fill's and isn't read from that partition.

        They go straight to the fill's folder, so that no task sorts them by fill.
        """
        df.drop("fill_id").write.mode("overwrite").parquet(f"{self.path(name)}/fill_id={int(fill_id)}")

    def _files(self, name: str, by: Sequence[str], partitions: Sequence[tuple]) -> dict[tuple, list[str]]:
        """The files with rows in some partitions, of which only the names are read."""
        if not partitions or not self.exists(name):
            return {}
        first = F.col(by[0]).isin(sorted({p[0] for p in partitions}))
        found = self.read(name).where(first).groupBy(*by).agg(F.array_sort(F.collect_set("_metadata.file_name")).alias("files"))
        wanted = set(partitions)
        return {key: r.files for r in found.collect() if (key := tuple(r[c] for c in by)) in wanted}

    def append(self, df: DataFrame, name: str, by: Sequence[str] = ()) -> None:
        writer = df.write.mode("append")
        if by:
            writer = writer.partitionBy(*by)
        writer.parquet(self.path(name))

    def replace(self, df: DataFrame, name: str) -> None:
        """Replace a whole table (only for tables the plan does not read)."""
        df.write.mode("overwrite").parquet(self.path(name))
