"""Versioned Parquet tables on any Hadoop-compatible file system.

A table is a folder of immutable versions, ``_v<sequence>_<run id>``. A write
goes to a new version folder; Spark's output committer writes ``_SUCCESS`` only
when every task has committed, so a version is *published* exactly when that
marker exists. Readers take the published version with the highest sequence.
A job that stops half-way leaves an unpublished folder that readers ignore, and
the history it meant to replace stays current. Nothing is ever overwritten in
place, so reading the current version while writing the next one is safe.
This assumes one writer per table at a time, and that the output committer
writes its success marker (Hadoop's ``mapreduce.fileoutputcommitter.marksuccessfuljobs``,
on by default; the S3A committers write it too).
"""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_VERSION = re.compile(r"^_v(\d{10})_([0-9a-f]{32})$")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system."""
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly below ``path`` (none when it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def remove_own_path(spark: SparkSession, path: str) -> None:
    """Delete a folder this process created during the current run (staging data)."""
    fs, p = _fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def new_run_id() -> str:
    """A random id naming the folders of one run."""
    return uuid.uuid4().hex


def work_dir(spark: SparkSession) -> str:
    """The shared folder for intermediate tables: the session's ``spark.checkpoint.dir``.

    When the setting is absent and Spark runs in local mode, a fresh local
    folder is made and registered; on a cluster the setting is required.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    local = tempfile.mkdtemp(prefix="inboxlens-work-")
    spark.sparkContext.setCheckpointDir(local)
    return spark.sparkContext.getCheckpointDir() or local


def fresh_folder(spark: SparkSession, label: str) -> str:
    """A new, run-unique folder below the work folder."""
    return os.path.join(work_dir(spark), f"{label}-{new_run_id()}")


def written_once(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new folder below the work folder and read it back.

    For a result that a job uses several times: Spark would otherwise compute it
    for each use, and again after losing executors.
    """
    return written_to(df, fresh_folder(df.sparkSession, label))


def written_to(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to the new folder ``path`` and read it back."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class VersionedTable:
    """A folder of immutable Parquet versions with atomic publication."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def versions(self) -> list[tuple[int, str, bool]]:
        """``(sequence, folder name, published)`` of every version folder, oldest first."""
        out = []
        for name in list_children(self.spark, self.path):
            m = _VERSION.match(name)
            if m:
                published = path_exists(self.spark, os.path.join(self.path, name, "_SUCCESS"))
                out.append((int(m.group(1)), name, published))
        return sorted(out)

    def current(self) -> str | None:
        published = [name for _, name, ok in self.versions() if ok]
        return os.path.join(self.path, published[-1]) if published else None

    def exists(self) -> bool:
        return self.current() is not None

    def read(self, schema: StructType | None = None) -> DataFrame:
        cur = self.current()
        if cur is None:
            raise FileNotFoundError(f"no published version under {self.path}")
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(cur)

    def write(self, df: DataFrame, partition_by: list[str] | None = None) -> str:
        """Write ``df`` as the next version; it becomes current once the write has committed."""
        seq = max([s for s, _, _ in self.versions()], default=0) + 1
        target = os.path.join(self.path, f"_v{seq:010d}_{new_run_id()}")
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(target)
        return target
