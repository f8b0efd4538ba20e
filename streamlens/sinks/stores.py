"""Key-value hash, search index and wide-column sinks through injected clients.

Each sink is a pure ``DataFrame -> DataFrame`` payload step, which does all of the
data work in Spark, and a thin writer that ships the payload from every task with
one client per task attempt and batched requests.  Clients come from a
caller-supplied zero-argument factory (imported lazily on the executors), so the
same code drives a real client library or a recording fake.

Client methods used:

* hash store:   ``hset(name, mapping)``                 (e.g. a Redis client)
* search index: ``bulk_index(index, docs)``, docs of ``{"id", "body"}``
* wide column:  ``put_cells(table, cells)``, cells of ``(row_key, family, qualifier, value)``

Writes are idempotent on replay: the hash payload keeps one field per user, the
search documents carry their id, and equal cells overwrite each other.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamlens.operators.running import latest_by_arrival
from streamlens.session import ship_package

DEFAULT_BATCH = 500


# ---------------------------------------------------------------- key-value hash

def latest_url_hash(clicks: DataFrame, key: str = "user_name", value: str = "url", order_by: str = "seq") -> DataFrame:
    """Per user, the URL of the last-arrived click; clicks without user or URL skipped.

    Reducing to one field per user before writing keeps partitions from racing to
    set the same field, and makes the write idempotent.
    """
    kept = clicks.where(F.col(key).isNotNull() & F.col(value).isNotNull())
    return latest_by_arrival(kept, key, value, order_by).select(key, value)


def _chunks(rows, size: int):
    batch = []
    for r in rows:
        batch.append(r)
        if len(batch) >= size:
            yield batch
            batch = []
    if batch:
        yield batch


def write_hash(payload: DataFrame, client_factory: Callable[[], object], name: str = "clicks",
               key: str = "user_name", value: str = "url", batch: int = DEFAULT_BATCH) -> None:
    """``HSET name field value`` for every payload row, pipelined per task."""
    ship_package(payload.sparkSession)

    def per_partition(rows):
        client = client_factory()
        try:
            for chunk in _chunks(rows, batch):
                client.hset(name, mapping={r[key]: r[value] for r in chunk})
        finally:
            close = getattr(client, "close", None)
            if close:
                close()

    payload.foreachPartition(per_partition)


# ---------------------------------------------------------------- search index

def search_documents(clicks: DataFrame, id_col: str = "seq", key: str = "user_name", value: str = "url") -> DataFrame:
    """One document per click: ``doc_id`` and a JSON body ``{user_name: url}``.

    The user name is the field name, so clicks without a user are skipped; a null
    URL becomes JSON null.  The click's id makes a replayed write overwrite.
    """
    body = F.to_json(F.create_map(F.col(key), F.col(value)), {"ignoreNullFields": "false"})
    return clicks.where(F.col(key).isNotNull()).select(F.col(id_col).alias("doc_id"), body.alias("body"))


def write_search(payload: DataFrame, client_factory: Callable[[], object], index: str = "clicks",
                 batch: int = DEFAULT_BATCH) -> None:
    """Bulk-index the documents, one bulk request per ``batch`` documents."""
    ship_package(payload.sparkSession)

    def per_partition(rows):
        client = client_factory()
        try:
            for chunk in _chunks(rows, batch):
                client.bulk_index(index, [{"id": r["doc_id"], "body": json.loads(r["body"])} for r in chunk])
        finally:
            close = getattr(client, "close", None)
            if close:
                close()

    payload.foreachPartition(per_partition)


# ---------------------------------------------------------------- wide column

def wide_column_cells(records: DataFrame, record: str = "value", row_key: str = "rowkey",
                      family: str = "info") -> DataFrame:
    """Each distinct record as the qualifier of one cell ``(row_key, family, record) = '1'``.

    Equal records write the same cell, so they are collapsed before writing.  The
    row key is an argument; one constant row key makes one storage region hot.
    """
    cells = records.select(F.col(record).alias("qualifier")).distinct()
    return cells.select(
        F.lit(row_key).alias("row_key"), F.lit(family).alias("family"), "qualifier", F.lit("1").alias("value")
    )


def write_cells(payload: DataFrame, client_factory: Callable[[], object], table: str = "test",
                batch: int = DEFAULT_BATCH) -> None:
    """Put the cells into ``table``, one batched put per ``batch`` cells."""
    ship_package(payload.sparkSession)

    def per_partition(rows):
        client = client_factory()
        try:
            for chunk in _chunks(rows, batch):
                client.put_cells(table, [(r["row_key"], r["family"], r["qualifier"], r["value"]) for r in chunk])
        finally:
            close = getattr(client, "close", None)
            if close:
                close()

    payload.foreachPartition(per_partition)
