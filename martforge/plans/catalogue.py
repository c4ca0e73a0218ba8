"""The creature catalogue: its raw exports, staging layer and marts.

This is the only module that knows the catalogue's table and column names; the
operators it composes are domain-free. Raw tables arrive as exported (ids as
longs, flags as 0/1 longs, two numeric-looking columns pinned to text). Staging
renames and casts them one-to-one; the intermediate view pivots measurements
wide per creature; the marts join everything into one profile row per creature
and one measure row per (creature, stat) measurement.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.functions.columns import tier
from martforge.operators.joins import attach, enrich, enrich_all, fits_broadcast_many, lookup_side
from martforge.operators.projection import stage
from martforge.operators.reshape import (
    collect_domain,
    ordered_list,
    pivot_by_lookup,
    pivot_columns,
    pivot_slots,
    total,
)
from martforge.plans.descriptions import MART_COLUMNS, RAW_COLUMNS, RELATIONS
from martforge.sources.catalog import quote, replace_table
from martforge.sources.ingest import DeclaredFile

# The nine exports that make up the raw layer, in load order.
SOURCE_TABLES = (
    "creatures",
    "species",
    "forms",
    "creature_stats",
    "stat_kinds",
    "creature_types",
    "type_kinds",
    "creature_abilities",
    "abilities",
)

# Columns that stay text on load although they look numeric.
PINNED_TYPES = {
    "species": {"evolves_from_species_id": "string"},
    "forms": {"form_order": "string"},
}

MANIFEST = tuple(
    DeclaredFile(f"{name}.csv", PINNED_TYPES.get(name, {}), comment=RELATIONS[f"raw_{name}"], columns=RAW_COLUMNS[name])
    for name in SOURCE_TABLES
)

# The six core stats, by their lookup names.
CORE_STATS = ("hp", "attack", "defense", "special-attack", "special-defense", "speed")

# Stat tiers: inclusive lower bound and label, highest first; below all is the default.
TIER_BANDS = (
    (580, "S - Top tier"),
    (500, "A - Strong"),
    (420, "B - Balanced"),
    (320, "C - Below average"),
)
TIER_DEFAULT = "D - Weak"
TIER_LABELS = tuple(label for _, label in TIER_BANDS) + (TIER_DEFAULT,)

# Accepted range of a profile's stat total; outside it is a warning.
STAT_TOTAL_RANGE = (100, 800)


@dataclass(frozen=True)
class Staging:
    """How one raw table is staged: output name, column map and boolean flags."""

    source: str
    relation: str
    columns: tuple[tuple[str, str], ...]
    flags: tuple[str, ...] = ()


# Staging definitions: output column <- raw column, in output order.
STAGING = (
    Staging(
        "creatures",
        "stg_creatures",
        (
            ("creature_id", "id"),
            ("creature_name", "identifier"),
            ("national_dex", "species_id"),
            ("height_decimetres", "height"),
            ("weight_hectograms", "weight"),
            ("base_experience", "base_experience"),
            ("national_order", "order"),
            ("is_default_form", "is_default"),
        ),
        ("is_default_form",),
    ),
    Staging(
        "species",
        "stg_species",
        (
            ("national_dex", "id"),
            ("species_name", "identifier"),
            ("generation_id", "generation_id"),
            ("evolves_from_species_id", "evolves_from_species_id"),
            ("capture_rate", "capture_rate"),
            ("base_happiness", "base_happiness"),
            ("is_baby", "is_baby"),
            ("is_legendary", "is_legendary"),
            ("is_mythical", "is_mythical"),
        ),
        ("is_baby", "is_legendary", "is_mythical"),
    ),
    Staging(
        "forms",
        "stg_forms",
        (
            ("form_id", "id"),
            ("form_identifier", "form_identifier"),
            ("creature_id", "creature_id"),
            ("is_default_form", "is_default"),
            ("is_battle_only_form", "is_battle_only"),
            ("is_mega_form", "is_mega"),
        ),
        ("is_default_form", "is_battle_only_form", "is_mega_form"),
    ),
    Staging(
        "creature_stats",
        "stg_creature_stats",
        (
            ("creature_id", "creature_id"),
            ("stat_id", "stat_id"),
            ("base_stat", "base_stat"),
            ("effort_value", "effort"),
        ),
    ),
    Staging("stat_kinds", "stg_stat_kinds", (("stat_id", "id"), ("stat_name", "identifier"))),
    Staging(
        "creature_types",
        "stg_creature_types",
        (("creature_id", "creature_id"), ("type_id", "type_id"), ("type_slot", "slot")),
    ),
    Staging(
        "type_kinds",
        "stg_type_kinds",
        (("type_id", "id"), ("type_name", "identifier"), ("generation_id", "generation_id")),
    ),
    Staging(
        "creature_abilities",
        "stg_creature_abilities",
        (
            ("creature_id", "creature_id"),
            ("ability_id", "ability_id"),
            ("ability_slot", "slot"),
            ("is_hidden_ability", "is_hidden"),
        ),
        ("is_hidden_ability",),
    ),
    Staging(
        "abilities",
        "stg_abilities",
        (
            ("ability_id", "id"),
            ("ability_name", "identifier"),
            ("generation_id", "generation_id"),
            ("is_main_series", "is_main_series"),
        ),
        ("is_main_series",),
    ),
)

STAGING_BY_SOURCE = {s.source: s for s in STAGING}
STAGING_BY_RELATION = {s.relation: s for s in STAGING}

MEASURES_VIEW = "measures_wide"
PROFILE_MART = "creature_profile"
MEASURES_MART = "creature_measures"


def raw_relation(source: str) -> str:
    """The raw table name of a source: ``raw_<source>``."""
    return f"raw_{source}"


def store(df: DataFrame, database: str, relation: str) -> int:
    """Replace a raw, staging or mart table, with the descriptions that belong to it; returns rows written."""
    staged = STAGING_BY_RELATION.get(relation)
    if staged:
        comment = "Cleaned names and types: " + RELATIONS[raw_relation(staged.source)]
        columns = {out: RAW_COLUMNS[staged.source][source] for out, source in staged.columns}
    else:
        comment = RELATIONS[relation]
        columns = MART_COLUMNS.get(relation) or RAW_COLUMNS[relation.removeprefix("raw_")]
    return replace_table(df, database, relation, comment=comment, columns=columns)


def read_sources(spark: SparkSession, folder: str, names=SOURCE_TABLES) -> dict[str, DataFrame]:
    """The raw exports stored as ``<folder>/<name>.parquet``, by source name."""
    base = folder.rstrip("/")
    return {name: spark.read.parquet(f"{base}/{name}.parquet") for name in names}


def stage_source(raw: DataFrame, source: str) -> DataFrame:
    """Stage one raw table as its staging definition says."""
    spec = STAGING_BY_SOURCE[source]
    return stage(raw, spec.columns, spec.flags)


def stage_all(raw: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Staging frames of the given raw tables, keyed by staging relation name."""
    return {spec.relation: stage_source(raw[spec.source], spec.source) for spec in STAGING if spec.source in raw}


# Intermediate and roll-ups over staged frames ----------------------------------


def measures_wide(
    stats: DataFrame,
    stat_kinds: DataFrame,
    *,
    value: str = "base_stat",
    agg: str = "max",
    prefix: str = "",
) -> DataFrame:
    """One row per creature with measurements, one column per stat kind.

    Columns are read from ``stat_kinds`` when the plan is built, in stat id
    order; each cell aggregates ``value`` over that creature's rows of that
    stat (the largest base stat by default).
    """
    return pivot_by_lookup(
        stats, "creature_id", "stat_id", value, stat_kinds, "stat_id", "stat_name", agg=agg, prefix=prefix
    )


def measures_wide_query(stat_kinds: DataFrame, stored_stats: str) -> str:
    """:func:`measures_wide` as SQL over a stored staging table, for a view that outlives the session."""
    cells = [
        f"max(CASE WHEN stat_id = {entry.id} THEN base_stat END) AS {quote(entry.column_name)}"
        for entry in collect_domain(stat_kinds, "stat_id", "stat_name")
    ]
    return f"SELECT {', '.join(['creature_id', *cells])} FROM {stored_stats} GROUP BY creature_id"


def measures_wide_columns(stat_kinds: DataFrame) -> dict[str, str]:
    """What each column of :func:`measures_wide` holds."""
    stats = collect_domain(stat_kinds, "stat_id", "stat_name")
    return {"creature_id": "Creature that was measured."} | {
        entry.column_name: f"Largest measured base value of {entry.column_name.replace('_', ' ')}; NULL without measurements."
        for entry in stats
    }


def stat_totals(stats: DataFrame, stat_kinds: DataFrame) -> DataFrame:
    """Per creature, the sum of base stats over the six core stats, by name."""
    return total(
        stats, "creature_id", "base_stat", stat_kinds, "stat_id", "stat_name", CORE_STATS, alias="stat_total"
    )


def with_tier(df: DataFrame, total_col: str = "stat_total", alias: str = "stat_tier") -> DataFrame:
    """Add the tier label of ``total_col``; a NULL total gets the lowest tier."""
    return df.withColumn(alias, tier(total_col, TIER_BANDS, TIER_DEFAULT))


def type_slots(links: DataFrame, type_kinds: DataFrame, *, broadcast: bool | None = None) -> DataFrame:
    """Per creature, the names of its slot 1 and slot 2 types."""
    named = enrich(links, type_kinds, "type_id", ["type_name"], broadcast=broadcast)
    return pivot_slots(named, "creature_id", "type_slot", "type_name", {1: "primary_type", 2: "secondary_type"})


def ability_slots(links: DataFrame, abilities: DataFrame, *, broadcast: bool | None = None) -> DataFrame:
    """Per creature, the names of its slot 1, 2 and 3 (hidden) abilities."""
    named = enrich(links, abilities, "ability_id", ["ability_name"], broadcast=broadcast)
    return pivot_slots(
        named, "creature_id", "ability_slot", "ability_name", {1: "ability_1", 2: "ability_2", 3: "hidden_ability"}
    )


def forms_list(forms: DataFrame) -> DataFrame:
    """Per creature, its form suffixes joined with ', ' in form id order."""
    return ordered_list(forms, "creature_id", "form_identifier", "form_id", ", ", alias="forms_list")


def stat_rollup(stats: DataFrame, stat_kinds: DataFrame) -> DataFrame:
    """The six core stat columns of :func:`measures_wide` and the core total.

    Both come from one aggregation over the measurements, so the largest table
    is scanned and shuffled once for the profile. Only the six core names are looked
    up, whatever else the lookup holds.
    """
    domain = collect_domain(stat_kinds.where(F.col("stat_name").isin(list(CORE_STATS))), "stat_id", "stat_name")
    core_ids = sorted({e.id for e in domain})
    wanted = [name.replace("-", "_") for name in CORE_STATS]
    found = {e.column_name for e in domain}
    absent = [name for name in wanted if name not in found]
    if absent:
        raise ValueError(f"stat kinds lack the core stats {absent}")
    columns = {e.column_name: e for e in domain}
    cells = pivot_columns("stat_id", "base_stat", [columns[name] for name in wanted], "max")
    core_sum = F.sum(F.when(F.col("stat_id").isin(core_ids), F.col("base_stat"))).alias("stat_total")
    return stats.groupBy("creature_id").agg(*cells, core_sum)


PROFILE_COLUMNS = (
    "creature_id",
    "creature_name",
    "is_default_form",
    "forms_list",
    "national_dex",
    "generation_id",
    "is_legendary",
    "is_mythical",
    "is_baby",
    "primary_type",
    "secondary_type",
    "ability_1",
    "ability_2",
    "hidden_ability",
    "hp",
    "attack",
    "defense",
    "special_attack",
    "special_defense",
    "speed",
    "stat_total",
    "stat_tier",
)


def creature_profile(staged: Mapping[str, DataFrame]) -> DataFrame:
    """The profile mart: one wide row per creature whose species exists.

    Creatures are joined to their species (inner), then to four roll-ups keyed
    by creature id (left): stats and total, types, abilities and forms. Every
    roll-up is aggregated before its join, so no join can fan out.
    """
    creatures = staged["stg_creatures"].select("creature_id", "creature_name", "is_default_form", "national_dex")
    species_columns = ["generation_id", "is_legendary", "is_mythical", "is_baby"]
    small = fits_broadcast_many(
        {
            "species": lookup_side(staged["stg_species"], "national_dex", species_columns),
            "types": lookup_side(staged["stg_type_kinds"], "type_id", ["type_name"]),
            "abilities": lookup_side(staged["stg_abilities"], "ability_id", ["ability_name"]),
        }
    )
    base = enrich(creatures, staged["stg_species"], "national_dex", species_columns, broadcast=small["species"])
    rollups = [
        stat_rollup(staged["stg_creature_stats"], staged["stg_stat_kinds"]),
        type_slots(staged["stg_creature_types"], staged["stg_type_kinds"], broadcast=small["types"]),
        ability_slots(staged["stg_creature_abilities"], staged["stg_abilities"], broadcast=small["abilities"]),
        # Forms without a suffix add nothing to a list; without them a creature's list stays NULL.
        forms_list(staged["stg_forms"].where("form_identifier IS NOT NULL")),
    ]
    profile = with_tier(attach(base, "creature_id", rollups))
    return profile.select(*PROFILE_COLUMNS)


def creature_measures(staged: Mapping[str, DataFrame]) -> DataFrame:
    """The measures mart: one row per measurement of a known creature and stat.

    Repeated measurements stay repeated; creatures without a known species are
    kept. The stat name keeps its hyphens.
    """
    stats = staged["stg_creature_stats"].select("creature_id", "stat_id", "effort_value")
    with_creature = enrich_all(
        stats,
        [
            (staged["stg_stat_kinds"], "stat_id", [("stat", "stat_name")]),
            (staged["stg_creatures"], "creature_id", ["creature_name", "national_dex"]),
        ],
    )
    return with_creature.select("creature_id", "creature_name", "national_dex", "stat", "effort_value")
