"""Batch jobs over the ``click_messages`` log (the raw clicks topic)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from streamlens import tables
from streamlens.operators import transforms


def parse_click_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message parsed into user, url and millis, failures kept with a reason."""
    msgs = tables.click_messages(spark, data_dir)
    return transforms.parse_click_lines(msgs, "value", keep=("kafka_partition", "kafka_offset"))
