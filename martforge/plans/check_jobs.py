"""Jobs that run the declared checks, from a folder of exports.

The layer jobs report one row per declared check: ``relation, check_name,
columns, severity, failures, status``. The single-check jobs return the
offending rows or values of one check. Each SQL constant states the same result
in plain SQL over tables named like the exports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.operators.quality import accepted_values, relationship, run_checks, unique, unique_combination
from martforge.plans.catalogue import (
    MEASURES_MART,
    MEASURES_VIEW,
    PROFILE_MART,
    measures_wide,
    raw_relation,
    read_sources,
    stage_all,
)
from martforge.plans.mart_jobs import build_marts
from martforge.plans.rollup_jobs import MEASURES_WIDE_SQL
from martforge.plans.staging_jobs import STAGE_SQL
from martforge.plans.suite import intermediate_checks, mart_checks, raw_checks, staging_checks

# SQL statements of the checks ---------------------------------------------------

_POINTER_SQL = "TRY_CAST(CASE WHEN regexp_full_match(trim({col}), '[+-]?[0-9]+') THEN trim({col}) END AS BIGINT)"


def _row(relation: str, check: str, columns: str, failures_sql: str, severity: str = "error") -> str:
    return (
        f"SELECT '{relation}' AS relation, '{check}' AS check_name, '{columns}' AS columns, "
        f"'{severity}' AS severity, CAST(({failures_sql}) AS BIGINT) AS failures"
    )


def _not_null(relation: str, src: str, col: str) -> str:
    return _row(relation, "not_null", col, f"SELECT count(*) FROM {src} WHERE {col} IS NULL")


def _unique(relation: str, src: str, col: str) -> str:
    return _row(
        relation,
        "unique",
        col,
        f"SELECT count(*) FROM (SELECT {col} FROM {src} WHERE {col} IS NOT NULL GROUP BY {col} HAVING count(*) > 1)",
    )


def _combination(relation: str, src: str, cols: str) -> str:
    return _row(
        relation,
        "unique_combination",
        cols,
        f"SELECT count(*) FROM (SELECT {cols} FROM {src} GROUP BY {cols} HAVING count(*) > 1)",
    )


def _relationship(relation: str, src: str, col: str, parent: str, field: str, text: bool = False) -> str:
    key = _POINTER_SQL.format(col=f"c.{col}") if text else f"c.{col}"
    return _row(
        relation,
        "relationships",
        col,
        f"SELECT count(*) FROM {src} c WHERE c.{col} IS NOT NULL "
        f"AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{field} = {key})",
    )


def _report(rows: list[str]) -> str:
    body = "\nUNION ALL ".join(rows)
    return (
        "SELECT relation, check_name, columns, severity, failures, "
        "CASE WHEN failures = 0 THEN 'pass' ELSE severity END AS status\n"
        f"FROM ({body})"
    )


def _stg(source: str) -> str:
    return f"({STAGE_SQL[source]})"


RAW_LAYER_CHECKS_SQL = _report(
    [
        _unique("raw_species", "species", "id"),
        _not_null("raw_species", "species", "id"),
        _unique("raw_creatures", "creatures", "id"),
        _not_null("raw_creatures", "creatures", "id"),
        _unique("raw_forms", "forms", "id"),
        _not_null("raw_forms", "forms", "id"),
        _unique("raw_stat_kinds", "stat_kinds", "id"),
        _not_null("raw_stat_kinds", "stat_kinds", "id"),
        _unique("raw_type_kinds", "type_kinds", "id"),
        _not_null("raw_type_kinds", "type_kinds", "id"),
        _unique("raw_abilities", "abilities", "id"),
        _not_null("raw_abilities", "abilities", "id"),
        _not_null("raw_creatures", "creatures", "species_id"),
        _relationship("raw_creatures", "creatures", "species_id", "species", "id"),
        _not_null("raw_forms", "forms", "creature_id"),
        _relationship("raw_forms", "forms", "creature_id", "creatures", "id"),
        _not_null("raw_creature_stats", "creature_stats", "creature_id"),
        _relationship("raw_creature_stats", "creature_stats", "creature_id", "creatures", "id"),
        _not_null("raw_creature_types", "creature_types", "creature_id"),
        _relationship("raw_creature_types", "creature_types", "creature_id", "creatures", "id"),
        _not_null("raw_creature_abilities", "creature_abilities", "creature_id"),
        _relationship("raw_creature_abilities", "creature_abilities", "creature_id", "creatures", "id"),
        _not_null("raw_creature_stats", "creature_stats", "stat_id"),
        _relationship("raw_creature_stats", "creature_stats", "stat_id", "stat_kinds", "id"),
        _not_null("raw_creature_types", "creature_types", "type_id"),
        _relationship("raw_creature_types", "creature_types", "type_id", "type_kinds", "id"),
        _not_null("raw_creature_abilities", "creature_abilities", "ability_id"),
        _relationship("raw_creature_abilities", "creature_abilities", "ability_id", "abilities", "id"),
        _relationship("raw_species", "species", "evolves_from_species_id", "species", "id", text=True),
    ]
)

STAGING_LAYER_CHECKS_SQL = _report(
    [
        _unique("stg_species", _stg("species"), "national_dex"),
        _not_null("stg_species", _stg("species"), "national_dex"),
        _unique("stg_creatures", _stg("creatures"), "creature_id"),
        _not_null("stg_creatures", _stg("creatures"), "creature_id"),
        _unique("stg_forms", _stg("forms"), "form_id"),
        _not_null("stg_forms", _stg("forms"), "form_id"),
        _unique("stg_stat_kinds", _stg("stat_kinds"), "stat_id"),
        _not_null("stg_stat_kinds", _stg("stat_kinds"), "stat_id"),
        _unique("stg_type_kinds", _stg("type_kinds"), "type_id"),
        _not_null("stg_type_kinds", _stg("type_kinds"), "type_id"),
        _unique("stg_abilities", _stg("abilities"), "ability_id"),
        _not_null("stg_abilities", _stg("abilities"), "ability_id"),
        _not_null("stg_creatures", _stg("creatures"), "national_dex"),
        _relationship("stg_creatures", _stg("creatures"), "national_dex", _stg("species"), "national_dex"),
        _not_null("stg_forms", _stg("forms"), "creature_id"),
        _relationship("stg_forms", _stg("forms"), "creature_id", _stg("creatures"), "creature_id"),
        _not_null("stg_creature_stats", _stg("creature_stats"), "creature_id"),
        _relationship("stg_creature_stats", _stg("creature_stats"), "creature_id", _stg("creatures"), "creature_id"),
        _not_null("stg_creature_types", _stg("creature_types"), "creature_id"),
        _relationship("stg_creature_types", _stg("creature_types"), "creature_id", _stg("creatures"), "creature_id"),
        _not_null("stg_creature_abilities", _stg("creature_abilities"), "creature_id"),
        _relationship(
            "stg_creature_abilities", _stg("creature_abilities"), "creature_id", _stg("creatures"), "creature_id"
        ),
        _not_null("stg_creature_stats", _stg("creature_stats"), "stat_id"),
        _relationship("stg_creature_stats", _stg("creature_stats"), "stat_id", _stg("stat_kinds"), "stat_id"),
        _not_null("stg_creature_types", _stg("creature_types"), "type_id"),
        _relationship("stg_creature_types", _stg("creature_types"), "type_id", _stg("type_kinds"), "type_id"),
        _not_null("stg_creature_abilities", _stg("creature_abilities"), "ability_id"),
        _relationship(
            "stg_creature_abilities", _stg("creature_abilities"), "ability_id", _stg("abilities"), "ability_id"
        ),
        _not_null("stg_species", _stg("species"), "generation_id"),
        _not_null("stg_creature_stats", _stg("creature_stats"), "base_stat"),
        _relationship(
            "stg_species", _stg("species"), "evolves_from_species_id", _stg("species"), "national_dex", text=True
        ),
        _combination("stg_creature_stats", _stg("creature_stats"), "creature_id, stat_id"),
        _combination("stg_creature_types", _stg("creature_types"), "creature_id, type_slot"),
        _combination("stg_creature_abilities", _stg("creature_abilities"), "creature_id, ability_slot"),
        _row(
            "stg_creature_types",
            "accepted_values",
            "type_slot",
            f"SELECT count(DISTINCT type_slot) FROM {_stg('creature_types')} "
            "WHERE type_slot IS NOT NULL AND type_slot NOT IN (1, 2)",
        ),
    ]
)

INTERMEDIATE_LAYER_CHECKS_SQL = _report(
    [
        _unique("measures_wide", f"({MEASURES_WIDE_SQL})", "creature_id"),
        _not_null("measures_wide", f"({MEASURES_WIDE_SQL})", "creature_id"),
        _not_null("measures_wide", f"({MEASURES_WIDE_SQL})", "hp"),
    ]
)

ORPHAN_CREATURE_SPECIES_SQL = """
SELECT * FROM creatures c
WHERE c.species_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM species s WHERE s.id = c.species_id)
"""

ORPHAN_MEASURE_STAT_KINDS_SQL = """
SELECT * FROM creature_stats c
WHERE c.stat_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stat_kinds k WHERE k.id = c.stat_id)
"""

ORPHAN_ABILITY_LINKS_SQL = """
SELECT * FROM creature_abilities c
WHERE c.ability_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM abilities a WHERE a.id = c.ability_id)
"""

ORPHAN_FORM_CREATURES_SQL = """
SELECT * FROM forms f
WHERE f.creature_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM creatures c WHERE c.id = f.creature_id)
"""

ORPHAN_EVOLVES_FROM_SQL = f"""
SELECT c.id, c.evolves_from_species_id FROM species c
WHERE c.evolves_from_species_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM species p WHERE p.id = {_POINTER_SQL.format(col='c.evolves_from_species_id')})
"""

REPEATED_FORM_IDS_SQL = """
SELECT id, count(*) AS n_records FROM forms WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
"""

REPEATED_MEASURE_PAIRS_SQL = """
SELECT creature_id, stat_id, count(*) AS n_records FROM creature_stats
GROUP BY creature_id, stat_id HAVING count(*) > 1
"""

REPEATED_TYPE_SLOTS_SQL = """
SELECT creature_id, slot, count(*) AS n_records FROM creature_types
GROUP BY creature_id, slot HAVING count(*) > 1
"""

TYPE_SLOT_NOT_ACCEPTED_SQL = """
SELECT slot, count(*) AS n_records FROM creature_types
WHERE slot IS NOT NULL AND slot NOT IN (1, 2) GROUP BY slot
"""


# Jobs -------------------------------------------------------------------------


def raw_layer_checks(spark: SparkSession, folder: str) -> DataFrame:
    """The 29 raw-layer checks over the exports as given."""
    raw = read_sources(spark, folder)
    return run_checks(spark, raw_checks(), {raw_relation(name): df for name, df in raw.items()})


def staging_layer_checks(spark: SparkSession, folder: str) -> DataFrame:
    """The 35 staging-layer checks over the staged exports."""
    return run_checks(spark, staging_checks(), stage_all(read_sources(spark, folder)))


def intermediate_layer_checks(spark: SparkSession, folder: str) -> DataFrame:
    """The 3 checks of the measures view."""
    staged = stage_all(read_sources(spark, folder, ("creature_stats", "stat_kinds")))
    view = measures_wide(staged["stg_creature_stats"], staged["stg_stat_kinds"])
    return run_checks(spark, intermediate_checks(), {MEASURES_VIEW: view})


def mart_layer_checks(spark: SparkSession, folder: str) -> DataFrame:
    """The 11 mart checks, over both marts as stored, with the reconciliation."""
    profile, measures = build_marts(spark, folder)
    return run_checks(spark, mart_checks(), {PROFILE_MART: profile, MEASURES_MART: measures})


def orphan_creature_species(spark: SparkSession, folder: str) -> DataFrame:
    """Creatures whose non-NULL species id names no species."""
    raw = read_sources(spark, folder, ("creatures", "species"))
    return relationship(raw["creatures"], "species_id", raw["species"], "id")


def orphan_measure_stat_kinds(spark: SparkSession, folder: str) -> DataFrame:
    """Measurements whose non-NULL stat id names no stat kind."""
    raw = read_sources(spark, folder, ("creature_stats", "stat_kinds"))
    return relationship(raw["creature_stats"], "stat_id", raw["stat_kinds"], "id")


def orphan_ability_links(spark: SparkSession, folder: str) -> DataFrame:
    """Ability links whose non-NULL ability id names no ability."""
    raw = read_sources(spark, folder, ("creature_abilities", "abilities"))
    return relationship(raw["creature_abilities"], "ability_id", raw["abilities"], "id")


def orphan_form_creatures(spark: SparkSession, folder: str) -> DataFrame:
    """Forms whose non-NULL creature id names no creature."""
    raw = read_sources(spark, folder, ("forms", "creatures"))
    return relationship(raw["forms"], "creature_id", raw["creatures"], "id")


def orphan_evolves_from(spark: SparkSession, folder: str) -> DataFrame:
    """Species whose text pointer to a parent species names no species."""
    species = read_sources(spark, folder, ("species",))["species"]
    orphans = relationship(species, "evolves_from_species_id", species, "id", parse_text=True)
    return orphans.select("id", "evolves_from_species_id")


def repeated_form_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Form ids occurring more than once, with how often."""
    forms = read_sources(spark, folder, ("forms",))["forms"]
    return unique(forms, "id")


def repeated_measure_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """(creature, stat) pairs measured more than once, with how often."""
    stats = read_sources(spark, folder, ("creature_stats",))["creature_stats"]
    return unique_combination(stats, ["creature_id", "stat_id"])


def repeated_type_slots(spark: SparkSession, folder: str) -> DataFrame:
    """(creature, slot) pairs occurring more than once, with how often."""
    links = read_sources(spark, folder, ("creature_types",))["creature_types"]
    return unique_combination(links, ["creature_id", "slot"])


def type_slot_not_accepted(spark: SparkSession, folder: str) -> DataFrame:
    """Type slot numbers other than 1 and 2, with how often."""
    links = read_sources(spark, folder, ("creature_types",))["creature_types"]
    return accepted_values(links, "slot", [1, 2]).select("slot", F.col("n_records"))
