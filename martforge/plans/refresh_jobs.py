"""Jobs that run the refresh over a folder of exports and return its reports.

The exports stand for the raw tables; the refresh stores the staging tables, the
marts and the check report in their databases. ``FULL_REFRESH_SQL`` states the row
counts in plain SQL over tables named like the exports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martforge.plans.catalogue import read_sources
from martforge.plans.mart_jobs import MEASURES_SQL
from martforge.plans.refresh import refresh

FULL_REFRESH_SQL = f"""
SELECT 'staging' AS layer, 'stg_creatures' AS relation, count(*) AS n_rows FROM creatures
UNION ALL SELECT 'staging', 'stg_species', count(*) FROM species
UNION ALL SELECT 'staging', 'stg_forms', count(*) FROM forms
UNION ALL SELECT 'staging', 'stg_creature_stats', count(*) FROM creature_stats
UNION ALL SELECT 'staging', 'stg_stat_kinds', count(*) FROM stat_kinds
UNION ALL SELECT 'staging', 'stg_creature_types', count(*) FROM creature_types
UNION ALL SELECT 'staging', 'stg_type_kinds', count(*) FROM type_kinds
UNION ALL SELECT 'staging', 'stg_creature_abilities', count(*) FROM creature_abilities
UNION ALL SELECT 'staging', 'stg_abilities', count(*) FROM abilities
UNION ALL SELECT 'intermediate', 'measures_wide', count(DISTINCT creature_id) FROM creature_stats
UNION ALL SELECT 'mart', 'creature_profile', count(*) FROM creatures WHERE species_id IN (SELECT id FROM species)
UNION ALL SELECT 'mart', 'creature_measures', count(*) FROM ({MEASURES_SQL})
"""

def full_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild every layer with the gate off; one row per built relation."""
    result = refresh(spark, read_sources(spark, folder), gate=False)
    return result.relations_frame(spark)


def check_suite_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild every layer with the gate off; one row per declared check (78)."""
    result = refresh(spark, read_sources(spark, folder), gate=False)
    return result.checks_frame(spark)


def gated_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh with the quality gate on; one row per layer with its status."""
    result = refresh(spark, read_sources(spark, folder), gate=True)
    return result.layers_frame(spark)
