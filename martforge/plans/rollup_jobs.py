"""Jobs for the catalogue's roll-ups, pivots and lookups, from a folder of exports.

Each job takes ``(spark, folder)`` with the raw exports stored as
``<folder>/<name>.parquet`` and returns a DataFrame. Each SQL constant states
the same result in plain SQL over tables named like the exports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.operators.joins import enrich, missing_from
from martforge.operators.reshape import distinct_keys, lookup_domain, rows_named
from martforge.operators.sketches import approx_distinct_by
from martforge.sources.catalog import publish_view, scan
from martforge.plans.catalogue import (
    CORE_STATS,
    MEASURES_VIEW,
    ability_slots,
    forms_list,
    measures_wide,
    read_sources,
    stage_source,
    stat_totals,
    type_slots,
    with_tier,
)

# Prefix of the column names listed by the pivot-domain report.
DOMAIN_PREFIX = "base_"

CORE_STAT_LIST_SQL = "('hp', 'attack', 'defense', 'special-attack', 'special-defense', 'speed')"

FORMS_LIST_SQL = """
SELECT creature_id, string_agg(form_identifier, ', ' ORDER BY id, form_identifier) AS forms_list
FROM forms
GROUP BY creature_id
"""

SPECIES_JOIN_SQL = """
SELECT c.id AS creature_id, c.identifier AS creature_name, c.species_id,
       s.identifier AS species_name, s.generation_id
FROM creatures c JOIN species s ON c.species_id = s.id
"""

WITHOUT_SPECIES_SQL = """
SELECT c.id AS creature_id, c.species_id
FROM creatures c
WHERE NOT EXISTS (SELECT 1 FROM species s WHERE s.id = c.species_id)
"""

CORE_STAT_ROWS_SQL = f"""
SELECT s.creature_id, k.identifier AS stat_name, s.base_stat
FROM creature_stats s JOIN stat_kinds k ON s.stat_id = k.id
WHERE k.identifier IN {CORE_STAT_LIST_SQL}
"""

MEASURE_KEYS_SQL = """
SELECT DISTINCT creature_id FROM creature_stats
"""


def _stat_pivot_sql(agg: str, value: str, prefix: str) -> str:
    names = ["hp", "attack", "defense", "special-attack", "special-defense", "speed", "accuracy", "evasion", "special"]
    cells = ",\n       ".join(
        f"{agg}(s.{value}) FILTER (WHERE k.identifier = '{n}') AS {prefix}{n.replace('-', '_')}" for n in names
    )
    return f"""
SELECT * FROM (
SELECT s.creature_id,
       {cells}
FROM creature_stats s LEFT JOIN stat_kinds k ON s.stat_id = k.id
GROUP BY s.creature_id)
"""


MEASURES_WIDE_SQL = _stat_pivot_sql("max", "base_stat", "")

EFFORT_PIVOT_SQL = (
    "SELECT creature_id, "
    + ", ".join(
        f"CAST(ev_{n} AS BIGINT) AS ev_{n}"
        for n in ["hp", "attack", "defense", "special_attack", "special_defense", "speed", "accuracy", "evasion", "special"]
    )
    + " FROM ("
    + _stat_pivot_sql("sum", "effort", "ev_")
    + ")"
)

MEASURE_COUNT_PIVOT_SQL = _stat_pivot_sql("count", "base_stat", "n_")

PIVOT_DOMAIN_SQL = """
SELECT DISTINCT id AS stat_id, identifier AS stat_name,
       'base_' || replace(identifier, '-', '_') AS column_name
FROM stat_kinds
ORDER BY stat_id
"""

STAT_TOTALS_SQL = f"""
SELECT s.creature_id, CAST(sum(s.base_stat) AS BIGINT) AS stat_total
FROM creature_stats s JOIN stat_kinds k ON s.stat_id = k.id
WHERE k.identifier IN {CORE_STAT_LIST_SQL}
GROUP BY s.creature_id
"""

STAT_TOTALS_TIERED_SQL = f"""
SELECT c.id AS creature_id, t.stat_total,
       CASE WHEN t.stat_total >= 580 THEN 'S - Top tier'
            WHEN t.stat_total >= 500 THEN 'A - Strong'
            WHEN t.stat_total >= 420 THEN 'B - Balanced'
            WHEN t.stat_total >= 320 THEN 'C - Below average'
            ELSE 'D - Weak' END AS stat_tier
FROM creatures c LEFT JOIN ({STAT_TOTALS_SQL}) t ON c.id = t.creature_id
"""


def _staged(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    raw = read_sources(spark, folder, names)
    return [stage_source(raw[name], name) for name in names]


def creature_type_slots(spark: SparkSession, folder: str) -> DataFrame:
    """Per creature, the names of its primary (slot 1) and secondary (slot 2) types."""
    links, kinds = _staged(spark, folder, "creature_types", "type_kinds")
    return type_slots(links, kinds)


def creature_ability_slots(spark: SparkSession, folder: str) -> DataFrame:
    """Per creature, the names of its first, second and hidden (slot 3) abilities."""
    links, abilities = _staged(spark, folder, "creature_abilities", "abilities")
    return ability_slots(links, abilities)


def creature_forms_list(spark: SparkSession, folder: str) -> DataFrame:
    """Per creature, its form suffixes joined into one list in form id order."""
    (forms,) = _staged(spark, folder, "forms")
    return forms_list(forms)


def creature_species_join(spark: SparkSession, folder: str) -> DataFrame:
    """Each creature with its species' name and generation; unmatched creatures dropped."""
    creatures, species = _staged(spark, folder, "creatures", "species")
    joined = enrich(
        creatures.select("creature_id", "creature_name", "national_dex"),
        species,
        "national_dex",
        ["species_name", "generation_id"],
    )
    return joined.select(
        "creature_id", "creature_name", F.col("national_dex").alias("species_id"), "species_name", "generation_id"
    )


def creatures_without_species(spark: SparkSession, folder: str) -> DataFrame:
    """Creatures whose species reference is NULL or names no species."""
    raw = read_sources(spark, folder, ("creatures", "species"))
    orphans = missing_from(raw["creatures"], raw["species"], ("species_id", "id"))
    return orphans.select(F.col("id").alias("creature_id"), "species_id")


def core_stat_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Measurements of the six core stats only, selected by stat name."""
    stats, kinds = _staged(spark, folder, "creature_stats", "stat_kinds")
    core = rows_named(stats, "stat_id", kinds, "stat_id", "stat_name", CORE_STATS)
    named = enrich(core, kinds.where(F.col("stat_name").isin(list(CORE_STATS))), "stat_id", ["stat_name"])
    return named.select("creature_id", "stat_name", "base_stat")


def measure_creature_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct creature ids that have at least one measurement."""
    (stats,) = _staged(spark, folder, "creature_stats")
    return distinct_keys(stats, "creature_id")


def measures_wide_view(spark: SparkSession, folder: str) -> DataFrame:
    """The measures view: per creature, the largest base stat of each stat kind.

    Published as the session view ``measures_wide`` (no rows stored) and read
    back by that name; its columns are fixed from the stat lookup when built.
    """
    stats, kinds = _staged(spark, folder, "creature_stats", "stat_kinds")
    publish_view(spark, MEASURES_VIEW, measures_wide(stats, kinds))
    return scan(spark, MEASURES_VIEW)


def effort_pivot_prefixed(spark: SparkSession, folder: str) -> DataFrame:
    """Per creature, summed effort yields per stat kind, columns prefixed ``ev_``."""
    stats, kinds = _staged(spark, folder, "creature_stats", "stat_kinds")
    return measures_wide(stats, kinds, value="effort_value", agg="sum", prefix="ev_")


def measure_count_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """Per creature, the number of measured (non-NULL) base stats per stat kind, prefixed ``n_``."""
    stats, kinds = _staged(spark, folder, "creature_stats", "stat_kinds")
    return measures_wide(stats, kinds, value="base_stat", agg="count", prefix="n_")


def pivot_column_domain(spark: SparkSession, folder: str) -> DataFrame:
    """The pivot's columns: stat id, stat name and the column name under ``base_``."""
    (kinds,) = _staged(spark, folder, "stat_kinds")
    return lookup_domain(kinds, "stat_id", "stat_name", DOMAIN_PREFIX)


def core_stat_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per creature, the sum of base stats over the six core stats."""
    stats, kinds = _staged(spark, folder, "creature_stats", "stat_kinds")
    return stat_totals(stats, kinds)


def stat_totals_tiered(spark: SparkSession, folder: str) -> DataFrame:
    """Every creature with its core stat total (NULL if none) and tier label."""
    creatures, stats, kinds = _staged(spark, folder, "creatures", "creature_stats", "stat_kinds")
    totals = stat_totals(stats, kinds)
    every = creatures.select("creature_id").join(totals, "creature_id", "left")
    return with_tier(every)


def approx_distinct_measure_creatures(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct measured creatures per stat id and overall (stat_id NULL)."""
    (stats,) = _staged(spark, folder, "creature_stats")
    return approx_distinct_by(stats, "creature_id", "stat_id", alias="approx_creatures")
