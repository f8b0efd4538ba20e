"""Replay a large table as a stream in the order of one of its columns.

Spark cuts a file stream into micro-batches by the files' modification times, which need not follow the
order in which their rows arrived.  A replay reads each file's smallest and largest order value, puts files
whose ranges overlap together, and gives the stream one group of files after the other.  Every group
is one micro-batch, so a job sees the rows in order, however the files were written.

The groups that a job has finished are noted under its checkpoint.  A stopped replay goes on with the next
group, and files that were added since are planned with the rest.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from streamlens.streaming.carry import committed_batches, write_batch

#: Characters that Hadoop's path patterns give a meaning.
_SPECIAL = "\\{}[]*?,"


@dataclass
class FileGroup:
    """Files that are read together; no other group has order values between theirs."""

    files: list[str] = field(default_factory=list)
    size: int = 0
    highest: int | None = None


def plan_groups(ranges: list[tuple[str, int, int | None, int | None]], batch_bytes: int) -> list[FileGroup]:
    """Put files, given as name, size, smallest and largest order value, into groups in order.

    Overlapping files always share a group; others share one while it has at most ``batch_bytes``.
    Files without an order value come first.
    """
    groups: list[FileGroup] = []
    for name, size, low, high in sorted(ranges, key=lambda r: (r[2] is not None, r[2] or 0, r[0])):
        last = groups[-1] if groups else None
        overlaps = last is not None and low is not None and last.highest is not None and low <= last.highest
        if last is None or not overlaps and last.size + size > batch_bytes:
            last = FileGroup()
            groups.append(last)
        last.files.append(name)
        last.size += size
        last.highest = max((v for v in (last.highest, high) if v is not None), default=None)
    return groups


def file_ranges(table: DataFrame, order: str) -> list[tuple[str, int, int | None, int | None]]:
    """One row for each file of a table: its path, bytes, and smallest and largest ``order``.

    Only that column is read.
    """
    rows = table.select(order, "_metadata.file_path", "_metadata.file_size").groupBy("file_path", "file_size").agg(
        F.min(order), F.max(order))
    return [tuple(row) for row in rows.collect()]


def _stream_of(spark: SparkSession, files: list[str], schema: StructType) -> DataFrame:
    """A file stream over exactly these files."""
    def quoted(name: str) -> str:
        return "".join(f"\\{c}" if c in _SPECIAL else c for c in name)

    paths = [quoted(unquote(name)) for name in files]
    folder = paths[0].rpartition("/")[0]
    while not all(path.startswith(f"{folder}/") for path in paths):
        folder = folder.rpartition("/")[0]
    names = ",".join(path[len(folder) + 1:] for path in paths)
    return spark.readStream.schema(schema).parquet(f"{folder}/{{{names}}}")


def replay(table: DataFrame, order: str, start: Callable[[DataFrame], StreamingQuery], checkpoint: str,
           batch_bytes: int) -> None:
    """Run the job that ``start`` starts on a stream over all files of ``table``, in order of ``order``.

    ``start`` must use ``checkpoint`` and stop at the end of its input.  Files that a finished group had are not
    read again.  An added file with values below those already read is given to the job like any other;
    jobs that need the order report it.
    """
    spark, schema = table.sparkSession, table.schema
    noted = f"{checkpoint.rstrip('/')}/replayed"
    finished = committed_batches(spark, noted)
    done = {row[0] for row in spark.read.parquet(*finished.values()).collect()} if finished else set()
    ranges = [r for r in file_ranges(table, order) if r[0] not in done]
    for k, group in enumerate(plan_groups(ranges, batch_bytes), start=len(finished)):
        query = start(_stream_of(spark, group.files, schema))
        query.awaitTermination()
        write_batch(spark.createDataFrame([(name,) for name in group.files], "file string").coalesce(1), noted, k)
