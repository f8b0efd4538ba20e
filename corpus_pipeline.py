"""Prepare a training corpus: keep good text once, clean it, and mix its sources.

Each stage takes ``(spark, docs, data_dir)`` and works on all that the stage before it kept.
``data_dir`` holds the tables that stages consult: ``labels`` and ``benchmark``.  All stages but
the last return the columns of ``documents``; the last adds the copies that training should see.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from streamlens.llm.benchmark_overlap import drop_overlapping_documents
from streamlens.llm.mixing import take_mix
from streamlens.llm.near_dups import keep_one_of_each
from streamlens.llm.quality import keep_good_documents
from streamlens.llm.secrets import redact_secrets
from streamlens.session import scratch_dir
from streamlens.tables import read_table


def quality_classifier(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the classifier doesn't reject."""
    return keep_good_documents(spark, docs, data_dir)


def near_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return keep_one_of_each(spark, docs, data_dir)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return drop_overlapping_documents(spark, docs, data_dir)


def secret_scan(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with secrets replaced by a mark."""
    return redact_secrets(spark, docs, data_dir)


def source_mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents of the mix and ``copies_in_mix``."""
    return take_mix(spark, docs, data_dir)


STAGES = [
    ("quality_classifier", quality_classifier),
    ("near_dedup", near_dedup),
    ("benchmark_decontamination", benchmark_decontamination),
    ("secret_scan", secret_scan),
    ("source_mix", source_mix),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each written to the shared scratch folder and reread."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = scratch_dir(spark, f"corpus-{name}")
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
