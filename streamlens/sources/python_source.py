"""A caller-written reader as a Spark data source, read in parallel.

A reader declares its partitions and yields rows for each one; Spark reads every
declared partition in its own task, in batch (``spark.read``) and as a stream
(``spark.readStream``), where each micro-batch covers a new range of offsets.

:class:`RangeSource` is a complete example: ids ``0..n-1`` in ``k`` contiguous
ranges, each row tagged with the partition that produced it.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceStreamReader,
    InputPartition,
)


class IdRange(InputPartition):
    def __init__(self, index: int, start: int, end: int):
        self.index, self.start, self.end = index, start, end


def split_range(start: int, end: int, parts: int) -> list[IdRange]:
    """``parts`` contiguous, nearly equal ranges covering ``start..end-1``."""
    n = max(0, end - start)
    parts = max(1, parts)
    bounds = [start + (n * i) // parts for i in range(parts + 1)]
    return [IdRange(i, bounds[i], bounds[i + 1]) for i in range(parts)]


class _RangeReader(DataSourceReader):
    def __init__(self, n: int, parts: int):
        self.n, self.parts = n, parts

    def partitions(self):
        return split_range(0, self.n, self.parts)

    def read(self, partition: IdRange) -> Iterator[tuple]:
        for i in range(partition.start, partition.end):
            yield (i, partition.index)


class _RangeStreamReader(DataSourceStreamReader):
    """Offsets are row counts; a micro-batch reads every id not read yet."""

    def __init__(self, n: int, parts: int):
        self.n, self.parts = n, parts
        self.tasks = split_range(0, n, parts)

    def initialOffset(self) -> dict:
        return {"next": 0}

    def latestOffset(self) -> dict:
        return {"next": self.n}

    def partitions(self, start: dict, end: dict):
        lo, hi = int(start["next"]), int(end["next"])
        # Keep the batch's rows in the task (and partition index) that owns them.
        out = []
        for t in self.tasks:
            a, b = max(lo, t.start), min(hi, t.end)
            if a < b:
                out.append(IdRange(t.index, a, b))
        return out

    def read(self, partition: IdRange) -> Iterator[tuple]:
        for i in range(partition.start, partition.end):
            yield (i, partition.index)

    def commit(self, end: dict) -> None:
        pass


class RangeSource(DataSource):
    """Options: ``n`` rows and ``parts`` partitions (default 4)."""

    @classmethod
    def name(cls) -> str:
        return "id_range"

    def schema(self) -> str:
        return "id long, part int"

    def reader(self, schema):
        return _RangeReader(int(self.options.get("n", "0")), int(self.options.get("parts", "4")))

    def streamReader(self, schema):
        return _RangeStreamReader(int(self.options.get("n", "0")), int(self.options.get("parts", "4")))


def register(spark: SparkSession) -> None:
    from streamlens.session import ship_package

    ship_package(spark)
    spark.dataSource.register(RangeSource)


def read_ranges(spark: SparkSession, n: int, parts: int = 4) -> DataFrame:
    """Ids ``0..n-1`` read by ``parts`` tasks of contiguous ranges: ``(id, part)``."""
    register(spark)
    return spark.read.format("id_range").option("n", str(int(n))).option("parts", str(int(parts))).load()


def stream_ranges(spark: SparkSession, n: int, parts: int = 4) -> DataFrame:
    """The same ids as a stream."""
    register(spark)
    return spark.readStream.format("id_range").option("n", str(int(n))).option("parts", str(int(parts))).load()
