"""Jobs that build the staging layer from a folder of exports.

Each single-table job stages one raw export, stores it as ``stg.stg_<name>``
(replacing any earlier table) and returns the stored table. Staging renames,
orders and casts columns; it never filters, deduplicates or trims. Each SQL
constant states the same projection in plain SQL over tables named like the
exports.
"""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from martforge.plans.catalogue import STAGING, raw_relation, read_sources, stage_source, store
from martforge.sources.catalog import row_counts, scan

STAGING_DATABASE = "stg"

STAGE_CREATURES_SQL = """
SELECT id AS creature_id, identifier AS creature_name, species_id AS national_dex,
       height AS height_decimetres, weight AS weight_hectograms, base_experience,
       "order" AS national_order, CAST(is_default AS BOOLEAN) AS is_default_form
FROM creatures
"""

STAGE_SPECIES_SQL = """
SELECT id AS national_dex, identifier AS species_name, generation_id, evolves_from_species_id,
       capture_rate, base_happiness, CAST(is_baby AS BOOLEAN) AS is_baby,
       CAST(is_legendary AS BOOLEAN) AS is_legendary, CAST(is_mythical AS BOOLEAN) AS is_mythical
FROM species
"""

STAGE_FORMS_SQL = """
SELECT id AS form_id, form_identifier, creature_id, CAST(is_default AS BOOLEAN) AS is_default_form,
       CAST(is_battle_only AS BOOLEAN) AS is_battle_only_form, CAST(is_mega AS BOOLEAN) AS is_mega_form
FROM forms
"""

STAGE_CREATURE_STATS_SQL = """
SELECT creature_id, stat_id, base_stat, effort AS effort_value FROM creature_stats
"""

STAGE_STAT_KINDS_SQL = """
SELECT id AS stat_id, identifier AS stat_name FROM stat_kinds
"""

STAGE_CREATURE_TYPES_SQL = """
SELECT creature_id, type_id, slot AS type_slot FROM creature_types
"""

STAGE_TYPE_KINDS_SQL = """
SELECT id AS type_id, identifier AS type_name, generation_id FROM type_kinds
"""

STAGE_CREATURE_ABILITIES_SQL = """
SELECT creature_id, ability_id, slot AS ability_slot, CAST(is_hidden AS BOOLEAN) AS is_hidden_ability
FROM creature_abilities
"""

STAGE_ABILITIES_SQL = """
SELECT id AS ability_id, identifier AS ability_name, generation_id,
       CAST(is_main_series AS BOOLEAN) AS is_main_series
FROM abilities
"""

STAGING_COUNTS_SQL = """
SELECT 'stg_creatures' AS relation, count(*) AS n_rows FROM creatures
UNION ALL SELECT 'stg_species', count(*) FROM species
UNION ALL SELECT 'stg_forms', count(*) FROM forms
UNION ALL SELECT 'stg_creature_stats', count(*) FROM creature_stats
UNION ALL SELECT 'stg_stat_kinds', count(*) FROM stat_kinds
UNION ALL SELECT 'stg_creature_types', count(*) FROM creature_types
UNION ALL SELECT 'stg_type_kinds', count(*) FROM type_kinds
UNION ALL SELECT 'stg_creature_abilities', count(*) FROM creature_abilities
UNION ALL SELECT 'stg_abilities', count(*) FROM abilities
"""

RAW_ROW_COUNTS_SQL = """
SELECT 'raw_species' AS table_name, count(*) AS n_rows FROM species
UNION ALL SELECT 'raw_creatures', count(*) FROM creatures
UNION ALL SELECT 'raw_forms', count(*) FROM forms
UNION ALL SELECT 'raw_creature_stats', count(*) FROM creature_stats
UNION ALL SELECT 'raw_stat_kinds', count(*) FROM stat_kinds
UNION ALL SELECT 'raw_creature_types', count(*) FROM creature_types
UNION ALL SELECT 'raw_type_kinds', count(*) FROM type_kinds
UNION ALL SELECT 'raw_creature_abilities', count(*) FROM creature_abilities
UNION ALL SELECT 'raw_abilities', count(*) FROM abilities
"""


def _stage_and_store(spark: SparkSession, folder: str, source: str) -> DataFrame:
    raw = read_sources(spark, folder, (source,))[source]
    relation = f"stg_{source}"
    store(stage_source(raw, source), STAGING_DATABASE, relation)
    return scan(spark, relation, STAGING_DATABASE)


def stage_creatures(spark: SparkSession, folder: str) -> DataFrame:
    """Stage creatures: rename and order columns, default flag to boolean."""
    return _stage_and_store(spark, folder, "creatures")


def stage_species(spark: SparkSession, folder: str) -> DataFrame:
    """Stage species: nine of twenty columns, three flags to boolean, pointer kept as text."""
    return _stage_and_store(spark, folder, "species")


def stage_forms(spark: SparkSession, folder: str) -> DataFrame:
    """Stage forms: six columns, three flags to boolean."""
    return _stage_and_store(spark, folder, "forms")


def stage_creature_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Stage measurements: the four columns, effort renamed to effort_value."""
    return _stage_and_store(spark, folder, "creature_stats")


def stage_stat_kinds(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the stat lookup: id and name."""
    return _stage_and_store(spark, folder, "stat_kinds")


def stage_creature_types(spark: SparkSession, folder: str) -> DataFrame:
    """Stage type links: slot renamed to type_slot."""
    return _stage_and_store(spark, folder, "creature_types")


def stage_type_kinds(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the type lookup: id, name and generation."""
    return _stage_and_store(spark, folder, "type_kinds")


def stage_creature_abilities(spark: SparkSession, folder: str) -> DataFrame:
    """Stage ability links: slot renamed, hidden flag to boolean."""
    return _stage_and_store(spark, folder, "creature_abilities")


def stage_abilities(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the ability lookup: rename, main-series flag to boolean."""
    return _stage_and_store(spark, folder, "abilities")


def build_staging(
    spark: SparkSession,
    raw: Mapping[str, DataFrame],
    database: str = STAGING_DATABASE,
    *,
    parallelism: int = 4,
) -> list[tuple[str, int]]:
    """Stage and store all nine raw tables; returns ``(relation, rows written)``.

    Tables are written as up to ``parallelism`` concurrent Spark jobs; each is
    replaced whole, and its row count is observed during the write.
    """
    def one(spec):
        return spec.relation, store(stage_source(raw[spec.source], spec.source), database, spec.relation)

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        return list(pool.map(one, STAGING))


def staging_build_all(spark: SparkSession, folder: str) -> DataFrame:
    """Build and store all nine staging tables and report their row counts."""
    counts = build_staging(spark, read_sources(spark, folder))
    return spark.createDataFrame(counts, "relation string, n_rows bigint")


def raw_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Exact row count of each of the nine raw tables, as ``raw_<name>``."""
    raw = read_sources(spark, folder)
    return row_counts({raw_relation(name): raw[name] for name in raw})


STAGE_SQL: Mapping[str, str] = {
    "creatures": STAGE_CREATURES_SQL,
    "species": STAGE_SPECIES_SQL,
    "forms": STAGE_FORMS_SQL,
    "creature_stats": STAGE_CREATURE_STATS_SQL,
    "stat_kinds": STAGE_STAT_KINDS_SQL,
    "creature_types": STAGE_CREATURE_TYPES_SQL,
    "type_kinds": STAGE_TYPE_KINDS_SQL,
    "creature_abilities": STAGE_CREATURE_ABILITIES_SQL,
    "abilities": STAGE_ABILITIES_SQL,
}
