"""Intermediate tables of the text operators."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from inboxlens.sources.versioned import fresh_folder


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new folder below ``spark.checkpoint.dir`` and read it back.

    Cuts the lineage, so lost executors never force earlier steps to run again,
    and gives Spark the true size for its choice of joins.
    """
    spark = df.sparkSession
    path = fresh_folder(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


# What goes to a Python worker at a time. The work on a batch of texts takes many times its size,
# and a worker keeps most of that memory for as long as it lives, also while later stages run.
# The limit is in bytes alone, so narrow rows still go in large batches.
SMALL_BATCHES = {"spark.sql.execution.arrow.maxBytesPerBatch": str(1 << 20)}


def send_small_batches(spark: SparkSession) -> dict[str, str]:
    """Set ``SMALL_BATCHES`` for the session and return the values from before."""
    before = {key: spark.conf.get(key) for key in SMALL_BATCHES}
    for key, value in SMALL_BATCHES.items():
        spark.conf.set(key, value)
    return before


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Small batches for the Spark jobs that run inside the ``with`` block."""
    before = send_small_batches(spark)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
