"""Jobs that build the marts and report on them, each from a folder of exports.

Every job takes ``(spark, folder)``, where ``folder`` holds the nine raw exports
as Parquet (``<folder>/<name>.parquet``), stages them and returns a DataFrame.
The SQL constants beside each job state the same result in plain SQL over
tables named like the exports; the tests compare the two.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.operators.quality import accepted_range, not_null, reconcile
from martforge.plans.catalogue import (
    MEASURES_MART,
    PROFILE_MART,
    STAT_TOTAL_RANGE,
    creature_measures,
    creature_profile,
    read_sources,
    stage_all,
    store,
)
from martforge.sources.catalog import scan

MART_DATABASE = "mart"

MEASURES_SQL = """
SELECT s.creature_id,
       c.identifier AS creature_name,
       c.species_id AS national_dex,
       k.identifier AS stat,
       s.effort AS effort_value
FROM creature_stats s
JOIN creatures c ON s.creature_id = c.id
JOIN stat_kinds k ON s.stat_id = k.id
"""

def build_marts(
    spark: SparkSession, folder: str, database: str = MART_DATABASE
) -> tuple[DataFrame, DataFrame]:
    """Stage the exports, write both mart tables (as two concurrent Spark jobs)
    and return them read back."""
    staged = stage_all(read_sources(spark, folder))
    builders = {PROFILE_MART: creature_profile, MEASURES_MART: creature_measures}

    def write(name: str) -> int:
        return store(builders[name](staged), database, name)

    with ThreadPoolExecutor(max_workers=len(builders)) as pool:
        list(pool.map(write, builders))
    return scan(spark, PROFILE_MART, database), scan(spark, MEASURES_MART, database)


def creature_profile_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Build and store the profile mart; return the stored table."""
    staged = stage_all(read_sources(spark, folder))
    store(creature_profile(staged), MART_DATABASE, PROFILE_MART)
    return scan(spark, PROFILE_MART, MART_DATABASE)


def creature_measures_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Build and store the measures mart; return the stored table."""
    staged = stage_all(read_sources(spark, folder))
    store(creature_measures(staged), MART_DATABASE, MEASURES_MART)
    return scan(spark, MEASURES_MART, MART_DATABASE)


def mart_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Profiled creatures with no row at all in the measures mart."""
    staged = stage_all(read_sources(spark, folder))
    return reconcile(creature_profile(staged), creature_measures(staged), "creature_id", ["creature_id", "creature_name"])


def null_primary_types(spark: SparkSession, folder: str) -> DataFrame:
    """Profiled creatures whose primary type is missing."""
    profile = creature_profile(stage_all(read_sources(spark, folder)))
    return not_null(profile, "primary_type").select("creature_id")


def stat_total_out_of_range(spark: SparkSession, folder: str) -> DataFrame:
    """Profiled creatures whose stat total lies outside the accepted range (a warning)."""
    profile = creature_profile(stage_all(read_sources(spark, folder)))
    low, high = STAT_TOTAL_RANGE
    return accepted_range(profile, "stat_total", low, high).select("creature_id", "stat_total")


def tier_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Number of profiled creatures in each stat tier."""
    profile = creature_profile(stage_all(read_sources(spark, folder)))
    return profile.groupBy("stat_tier").agg(F.count(F.lit(1)).cast("bigint").alias("n_creatures"))
