"""A table that grows with every micro-batch of a stream and is merged as it grows.

Batch ``b`` is written to the folder ``level=0/run=b``.  Whenever a whole number of ``fan`` folders
has come together, they are merged into one folder of the next level, so the rows of
``n`` batches are read from about ``fan * log(n)`` folders instead of ``n``.  Which
folders count follows from the number of batches alone, so there is no list to keep, and
a batch that is repeated after a failure writes the same folders again.

Folders that a merge has replaced are never read again and stay until their owner
removes them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


class BatchLog:
    """Rows of ``schema`` under ``root``, in subfolders by ``partition`` if one is named.

    ``merge`` may drop rows that later ones replace.
    """

    def __init__(
        self, root: str, schema: str, partition: str | None = None,
        merge: Callable[[DataFrame], DataFrame] = lambda rows: rows, fan: int = 16,
    ):
        self.root, self.schema, self.partition, self.merge, self.fan = root, schema, partition, merge, fan

    def _folders(self, first: int, n: int) -> list[str]:
        """The fewest folders that hold the batches from ``first`` up to ``n``, largest first."""
        size = level = 1
        while size * self.fan <= n:
            size *= self.fan
            level += 1
        out = []
        while first < n:
            while first + size > n:
                size //= self.fan
                level -= 1
            out.append(self._folder(level - 1, first // size))
            first += size
        return out

    def _folder(self, level: int, run: int) -> str:
        return f"{self.root}/level={level}/run={run}"

    def _load(self, spark: SparkSession, folders: list[str]) -> DataFrame:
        if not folders:
            return spark.createDataFrame([], self.schema)
        # Spark also finds the columns of the subfolders, which are dropped again.
        return spark.read.schema(self.schema).option("basePath", self.root).parquet(*folders).drop("level", "run")

    def read(self, spark: SparkSession, n: int | None = None) -> DataFrame:
        """The rows of the first ``n`` batches, by default of all that are complete."""
        return self._load(spark, self._folders(0, self.batches(spark) if n is None else n))

    def write(self, rows: DataFrame, batch: int) -> None:
        """Write a batch, and before it the merged folder that it completes."""
        n, size, level = batch + 1, 1, 0
        while n % (size * self.fan) == 0:
            size, level = size * self.fan, level + 1
        if level:
            earlier = self._load(rows.sparkSession, self._folders(n - size, batch))
            self._save(self.merge(earlier.unionByName(rows)), self._folder(level, batch // size))
        self._save(rows, self._folder(0, batch))

    def _save(self, rows: DataFrame, folder: str) -> None:
        if self.partition:
            # Neither many small files for each subfolder nor one task for a large one.
            rows.hint("rebalance", self.partition).write.mode("overwrite").partitionBy(self.partition).parquet(folder)
        else:
            rows.write.mode("overwrite").parquet(folder)

    def batches(self, spark: SparkSession) -> int:
        """How many batches there are, found by doubling and halving."""

        def written(batch: int) -> bool:
            try:
                spark.read.schema(self.schema).parquet(self._folder(0, batch))
            except AnalysisException:
                return False
            return True

        high = 1
        while written(high - 1):
            high *= 2
        low = high // 2
        while low < high - 1:
            middle = (low + high) // 2
            low, high = (middle, high) if written(middle - 1) else (low, middle)
        return low
