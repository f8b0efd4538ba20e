"""Click streams delivered to key-value hash, search index and wide-column stores.

Each micro-batch is shaped and written by :mod:`streamlens.sinks.stores`, through clients from the
caller's factory.  A replayed batch writes the same documents and cells again.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from streamlens.operators.transforms import format_click_lines
from streamlens.sinks import stores
from streamlens.streaming.carry import committed_batches, read_batches, write_batch
from streamlens.streaming.jobs import latest_by_order, read_upserts, start_batches, update_latest

#: Batches after which the log of latest URLs is put together.
COMPACT_EVERY = 16


def stream_latest_urls(clicks: DataFrame, client_factory: Callable[[], object], checkpoint: str, name: str = "clicks",
                       trigger: dict | None = None) -> StreamingQuery:
    """Keep hash ``name`` at each user's URL of the last-arrived click.

    For the users of a batch, the newest URL of all batches is written: a batch replayed after
    later ones never puts an older URL back.
    """
    return latest_by_order(
        clicks.select("seq", "user_name", "url"), "user_name", "url", "seq", f"{checkpoint.rstrip('/')}/latest", checkpoint,
        trigger, COMPACT_EVERY, deliver=lambda newest: stores.write_hash(newest, client_factory, name))


def stream_search(clicks: DataFrame, client_factory: Callable[[], object], checkpoint: str, index: str = "clicks",
                  trigger: dict | None = None) -> StreamingQuery:
    """Index one document per click; its id is the click's ``seq``."""
    return start_batches(
        clicks, lambda batch, _: stores.write_search(stores.search_documents(batch), client_factory, index), checkpoint, trigger)


def stream_cells(records: DataFrame, client_factory: Callable[[], object], checkpoint: str, table: str = "test",
                 record: str = "value", trigger: dict | None = None) -> StreamingQuery:
    """Put each distinct record of a batch as a cell."""
    return start_batches(
        records, lambda batch, _: stores.write_cells(stores.wide_column_cells(batch, record), client_factory, table),
        checkpoint, trigger)


@dataclass(frozen=True)
class ClickStores:
    """Where :func:`stream_click_stores` delivers: each function takes a batch's payload and the batch id.

    ``latest`` gets one URL per user, ``documents`` one document per click and ``cells`` one cell per click line, as
    :mod:`streamlens.sinks.stores` shapes them.  A batch can come twice, so equal rows must overwrite each other.
    """

    latest: Callable[[DataFrame, int], None]
    documents: Callable[[DataFrame, int], None]
    cells: Callable[[DataFrame, int], None]


def client_stores(hash_client: Callable[[], object], search_client: Callable[[], object], table_client: Callable[[], object],
                  name: str = "clicks", index: str = "clicks", table: str = "test") -> ClickStores:
    """Stores behind clients; the connection settings are those of the callers' factories."""
    return ClickStores(
        lambda rows, _: stores.write_hash(rows, hash_client, name),
        lambda rows, _: stores.write_search(rows, search_client, index),
        lambda rows, _: stores.write_cells(rows, table_client, table))


def table_stores(folder: str) -> ClickStores:
    """Stores kept as tables under ``folder``; see :func:`read_table_stores`."""
    return ClickStores(*[lambda rows, k, part=part: write_batch(rows, f"{folder}/{part}", k) and None
                         for part in ("latest", "documents", "cells")])


def read_table_stores(spark: SparkSession, folder: str) -> DataFrame:
    """The fields that the tables hold: ``store``, ``id``, ``name`` and ``value``."""
    latest = read_upserts(spark, f"{folder}/latest", "user_name").select(
        F.lit("hash").alias("store"), F.lit("clicks").alias("id"), F.col("user_name").alias("name"), F.col("url").alias("value"))
    documents = read_batches(spark, f"{folder}/documents").dropDuplicates(["doc_id"]).select(
        F.lit("index").alias("store"), F.col("doc_id").cast("string").alias("id"),
        F.explode(F.from_json("body", "map<string,string>")).alias("name", "value"))
    cells = read_batches(spark, f"{folder}/cells")
    # The cells of one batch are distinct already.
    if len(committed_batches(spark, f"{folder}/cells")) > 1:
        cells = cells.distinct()
    cells = cells.select(
        F.lit("wide").alias("store"), F.col("row_key").alias("id"), F.col("qualifier").alias("name"), "value")
    return latest.unionByName(documents).unionByName(cells)


def stream_click_stores(clicks: DataFrame, to: ClickStores, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Deliver clicks to three stores from one stream with one record of progress.

    A batch counts as done once all three have it.  After a stop between two stores it is delivered to all
    of them again, which changes nothing where it had arrived.  Batches may come in any order.
    """
    log = f"{checkpoint.rstrip('/')}/latest"

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            newest = update_latest(batch.select("seq", "user_name", "url"), batch_id, "user_name", "url", "seq", log, COMPACT_EVERY)
            to.latest(newest.select("user_name", "url"), batch_id)
            to.documents(stores.search_documents(batch), batch_id)
            to.cells(stores.wide_column_cells(format_click_lines(batch).where("line IS NOT NULL"), "line"), batch_id)
        finally:
            batch.unpersist()

    return start_batches(clicks, per_batch, checkpoint, trigger)
