"""Caller functions receive whole numbers exactly, also beside nulls."""

from __future__ import annotations

import pytest
from pyspark.sql.types import LongType, StructField, StructType

from streamlens.functions import udfs

#: Above 2**53, where a float would lose the last digit.
LARGE = 9007199254740993


@pytest.fixture()
def numbers(spark):
    return spark.createDataFrame([(1, LARGE), (2, None), (3, LARGE + 2)], "id long, n long").coalesce(1)


class _Same:
    def map(self, row):
        return row["n"]


def _larger(held, row):
    both = [v for v in (held["n"], row["n"]) if v is not None]
    return {"n": max(both, default=None)}


def test_every_operator_keeps_large_numbers(numbers):
    want = {1: LARGE, 2: None, 3: LARGE + 2}
    got = udfs.map_rows(numbers, lambda r: r["n"], "long", ["n"]).collect()
    assert {r["id"]: r["result"] for r in got} == want
    got = udfs.filter_rows(numbers, lambda r: r["n"] == LARGE, ["n"]).collect()
    assert [r["id"] for r in got] == [1]
    got = udfs.flat_map_rows(numbers, lambda r: [r["n"]], "id", LongType()).collect()
    assert {r["id"]: r["value"] for r in got} == want
    got = udfs.map_with_setup(numbers, _Same, LongType(), "id", ["n"]).collect()
    assert {r["id"]: r["result"] for r in got} == want


@pytest.mark.parametrize("associative", [False, True])
def test_running_reduce_keeps_large_numbers(numbers, associative):
    from pyspark.sql import functions as F

    schema = StructType([StructField("n", LongType())])
    got = udfs.running_reduce(numbers.withColumn("k", F.lit("a")), "k", "id", _larger, schema, associative=associative)
    assert {r["id"]: r["n"] for r in got.collect()} == {1: LARGE, 2: LARGE, 3: LARGE + 2}
