"""Disk that a run needs for a while: stored relations, and the shuffle files of finished steps."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from martforge.session import scratch_path


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Remove the shuffle files of each step as soon as it ends, for jobs that store what every step returns.

    Otherwise they stay until the driver happens to collect its garbage, and those of many steps add up.
    """
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


class Scratch:
    """A new folder below the session's checkpoint folder; it holds what one run stores."""

    def __init__(self, spark: SparkSession, purpose: str):
        self.spark, self.root = spark, scratch_path(spark, purpose)
        self.names: set[str] = set()

    def store(self, name: str, rows: DataFrame) -> DataFrame:
        """Write ``rows`` under a new name and return them read back, so that a lost executor repeats no earlier step."""
        self.names.add(name)
        rows.write.option("compression", "zstd").parquet(f"{self.root}/{name}")
        return self.spark.read.schema(rows.schema).parquet(f"{self.root}/{name}")

    def drop(self, name: str) -> None:
        """Remove rows that :meth:`store` wrote here."""
        self.names.remove(name)
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
