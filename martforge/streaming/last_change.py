"""Core stat totals with the time each last changed, while dated measurement files arrive.

Files may arrive in any order, and late rows belong to the load they are dated to. The
stream therefore sums each creature's measurements load by load; state and progress live
in the checkpoint folder. A batch passes on the sums it changed, as they now are, so
storing them again after a restart changes nothing. From the stored sums of the creatures
concerned, their totals and last changes are found anew.
"""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from martforge.operators.reshape import rows_named
from martforge.plans.catalogue import CORE_STATS
from martforge.sources.catalog import expire_versions, merge_table, qualified, replace_table, scan

LOAD = ("loaded_at", "file_name")


def load_sums(measurements: DataFrame, stat_kinds: DataFrame) -> DataFrame:
    """Per creature and load: ``added``, the sum of its core stats, and ``n_known``, how many of them are not NULL."""
    core = rows_named(measurements, "stat_id", stat_kinds, "id", "identifier", CORE_STATS)
    return core.groupBy("creature_id", *LOAD).agg(F.sum("base_stat").alias("added"), F.count("base_stat").alias("n_known"))


def last_changes(sums: DataFrame) -> DataFrame:
    """Each creature's ``stat_total`` and the load that changed it last, from all its :func:`load_sums`.

    A load changes the total if it adds something other than 0, and the first load with a
    known value does so even with 0, as the total was NULL before. Both NULL if none did.
    """
    load = F.struct(*LOAD)
    last = F.coalesce(F.max(F.when((F.col("n_known") > 0) & (F.col("added") != 0), load)), F.min(F.when(F.col("n_known") > 0, load)))
    found = sums.groupBy("creature_id").agg(F.sum("added").alias("stat_total"), last.alias("last"))
    return found.select("creature_id", "stat_total", F.col("last.loaded_at").alias("last_changed_at"), F.col("last.file_name").alias("last_changed_file"))


def start_last_changes(
    spark: SparkSession,
    landing: str,
    schema: T.StructType,
    stat_kinds: DataFrame,
    checkpoint: str,
    database: str,
    table: str,
    *,
    max_files_per_trigger: int = 1,
    keep: timedelta = timedelta(hours=1),
) -> StreamingQuery:
    """Process the files that have arrived in ``landing`` and keep ``database.table`` up to date.

    ``schema`` is that of the dated measurement files. The sums behind the totals are
    stored as ``<table>_loads``. Each batch writes only the rows it changes; versions that
    were replaced stay readable for ``keep``. The query stops once all files are processed.
    """
    sums = f"{table}_loads"
    files = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger).parquet(landing)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        batch.persist()
        if batch_id == 0:  # a new stream; what an earlier one left under these names is replaced
            replace_table(batch, database, sums)
            replace_table(last_changes(scan(session, sums, database)), database, table)
        else:
            merge_table(batch, database, sums, ["creature_id", *LOAD])
            touched = scan(session, sums, database).join(batch.select("creature_id").distinct(), "creature_id", "left_semi")
            merge_table(last_changes(touched), database, table, ["creature_id"])
        batch.unpersist()
        for name in (sums, table):
            expire_versions(session, database, datetime.now(UTC) - keep, name)
            spark.catalog.refreshTable(qualified(database, name))

    writer = load_sums(files, stat_kinds).writeStream.outputMode("update").option("checkpointLocation", checkpoint)
    return writer.queryName(f"last_changes_{table}").foreachBatch(write_batch).trigger(availableNow=True).start()
