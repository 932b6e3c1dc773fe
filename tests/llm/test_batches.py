"""How many rows the functions of the text steps get at a time."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import functions as F

from inboxlens.llm.columnar import map_batches
from inboxlens.llm.storage import small_batches


def sizes(df, least=0):
    """Rows and bytes of each batch that a function gets."""
    size = lambda batch: pa.RecordBatch.from_arrays([pa.array([batch.num_rows]), pa.array([batch.nbytes])], ["n", "size"])
    with small_batches(df.sparkSession):
        return [tuple(r) for r in map_batches(df, size, "n bigint, size bigint", least).collect()]


def test_batches_of_texts_are_small(spark):
    texts = spark.range(0, 3000, 1, 1).select("id", F.repeat(F.lit("word "), 800).alias("text"))
    found = sizes(texts)
    assert sum(n for n, _ in found) == 3000
    assert max(size for _, size in found) < 1.1 * (1 << 20)


def test_small_batches_are_joined_for_costly_calls(spark):
    texts = spark.range(0, 3000, 1, 1).select("id", F.repeat(F.lit("word "), 800).alias("text"))
    found = sizes(texts, 4 << 20)
    assert sum(n for n, _ in found) == 3000
    assert min(size for _, size in found[:-1]) >= 4 << 20


def test_narrow_rows_travel_in_large_batches(spark):
    assert [n for n, _ in sizes(spark.range(0, 10_000, 1, 1))] == [10_000]
