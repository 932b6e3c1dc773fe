"""Month-level results kept current while events stream in.

Monthly cells and the report counters keep sums for each person, so a batch only
adds its new events, however many its months hold already. The sums are added up
when they are read. State lives in the clean table, the logs of sums and the
stream's checkpoint, and a restart never changes the final result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inboxlens.config import ReportConfig
from inboxlens.functions.timecols import month_start
from inboxlens.operators.aggregate import money
from inboxlens.operators.counters import combine_counters, counted_events, fold_cells, profile_counter_parts
from inboxlens.schemas import MONEY
from inboxlens.sources.versioned import path_exists


class PersonSums:
    """An append-only log of each batch's sums per cell and person, and the cells from it.

    A cell is one combination of ``keys``. A replayed batch finds at most the
    events of its first run new, so for each batch and person the fullest row counts.
    """

    def __init__(self, path: str, keys: list[str]):
        self.path = path
        self.keys = keys

    def append(self, events: DataFrame, batch_id: int) -> None:
        sums = events.groupBy(*self.keys, "profile_id").agg(
            F.count(F.lit(1)).alias("n"), F.sum(money(F.col("value"))).cast(MONEY).alias("total")
        )
        sums.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append").parquet(self.path)

    def cells(self, spark: SparkSession) -> DataFrame | None:
        """Events, distinct people and exact value of each cell; None before the first batch."""
        if not path_exists(spark, self.path):
            return None
        # One shuffle brings the rows of a person and cell together for both sums.
        person = [*self.keys, "profile_id"]
        log = spark.read.parquet(self.path).repartition(*person)
        once = log.groupBy("batch_id", *person).agg(F.max_by("total", "n").alias("total"), F.max("n").alias("n"))
        people = once.groupBy(*person).agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
        return people.groupBy(*self.keys).agg(
            F.sum("n").alias("n"), F.count("profile_id").alias("people"), F.sum("total").cast(MONEY).alias("total")
        )


class MonthlyCells:
    """Per ``(metric_id, month)`` over all times and types: events, distinct people and exact value."""

    def __init__(self, log_path: str):
        self.sums = PersonSums(log_path, ["metric_id", "month"])

    def __call__(self, new_events: DataFrame, batch_id: int) -> None:
        self.sums.append(new_events.withColumn("month", month_start(F.col("occurred_at"))), batch_id)

    def result(self, spark: SparkSession) -> DataFrame:
        cells = self.sums.cells(spark)
        if cells is None:
            return spark.createDataFrame([], "metric_id string, month date, n bigint, people bigint, total decimal(18,2)")
        return cells


class StreamingCounters:
    """The report's counter cells per month of the report period, and the counter row from them."""

    def __init__(self, catalog: DataFrame, config: ReportConfig, log_path: str):
        self.catalog = catalog
        self.config = config
        self.sums = PersonSums(log_path, ["metric_id", "name", "dim1", "dim2", "month"])

    def __call__(self, new_clean: DataFrame, batch_id: int) -> None:
        self.sums.append(counted_events(new_clean, self.catalog, self.config, deduplicated=True), batch_id)

    def result(
        self, spark: SparkSession, profiles: DataFrame, segments: DataFrame, members: DataFrame
    ) -> DataFrame:
        cells = self.sums.cells(spark)
        parts = profile_counter_parts(self.catalog, profiles, segments, members, self.config)
        if cells is not None:
            parts = [fold_cells(cells, self.config), *parts]
        return combine_counters(parts)
