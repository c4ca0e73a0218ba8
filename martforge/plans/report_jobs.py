"""Summary reports over the catalogue's marts and links, from a folder of exports.

Each job takes ``(spark, folder)`` with the raw exports stored as
``<folder>/<name>.parquet`` and returns a small summary DataFrame; every count
is exact. Each SQL constant states the same result in plain SQL over tables
named like the exports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martforge.functions.columns import integer_pointer
from martforge.operators.joins import enrich
from martforge.plans.catalogue import creature_profile, read_sources, stage_all, stage_source, stat_totals
from martforge.plans.mart_jobs import creature_profile_mart

ABILITY_USAGE_SQL = """
SELECT a.id AS ability_id, a.identifier AS ability_name,
       count_if(l.slot = 1) AS n_slot_1,
       count_if(l.slot = 2) AS n_slot_2,
       count_if(l.slot = 3) AS n_slot_3,
       count_if(l.is_hidden <> 0) AS n_flagged_hidden,
       count(DISTINCT l.creature_id) AS n_creatures
FROM creature_abilities l JOIN abilities a ON l.ability_id = a.id
GROUP BY a.id, a.identifier
"""

EVOLUTION_GAINS_SQL = """
WITH totals AS (
    SELECT s.creature_id, CAST(sum(s.base_stat) AS BIGINT) AS stat_total
    FROM creature_stats s JOIN stat_kinds k ON s.stat_id = k.id
    WHERE k.identifier IN ('hp', 'attack', 'defense', 'special-attack', 'special-defense', 'speed')
    GROUP BY s.creature_id
), standing AS (
    SELECT p.id AS species_id, d.creature_id, t.stat_total
    FROM species p
    LEFT JOIN (SELECT species_id, min(id) AS creature_id FROM creatures WHERE is_default <> 0 GROUP BY species_id) d
        ON d.species_id = p.id
    LEFT JOIN totals t ON t.creature_id = d.creature_id
), pointers AS (
    SELECT id AS species_id,
           TRY_CAST(CASE WHEN regexp_full_match(trim(evolves_from_species_id), '[+-]?[0-9]+')
                         THEN trim(evolves_from_species_id) END AS BIGINT) AS from_species_id
    FROM species
)
SELECT l.species_id, l.from_species_id, a.creature_id, b.creature_id AS from_creature_id,
       a.stat_total, b.stat_total AS from_stat_total, a.stat_total - b.stat_total AS gain
FROM pointers l
JOIN standing a ON a.species_id = l.species_id
JOIN standing b ON b.species_id = l.from_species_id
"""


def generation_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per species generation: profiled creatures, legendary and mythical
    counts, and the count and sum of known stat totals (their mean is the
    ratio)."""
    profile = creature_profile(stage_all(read_sources(spark, folder)))
    return profile.groupBy("generation_id").agg(
        F.count(F.lit(1)).alias("n_creatures"),
        F.count_if(F.col("is_legendary")).alias("n_legendary"),
        F.count_if(F.col("is_mythical")).alias("n_mythical"),
        F.count("stat_total").alias("n_with_total"),
        F.sum("stat_total").alias("stat_total_sum"),
    )


def ability_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Per known ability: link rows in each numbered slot, rows flagged hidden,
    and the number of distinct creatures carrying it.

    Counts are partial aggregates per map task, so a widely used ability costs
    one row per task before the shuffle; the distinct creature count groups by
    (ability, creature) first, which spreads a popular ability over many keys.
    """
    raw = read_sources(spark, folder, ("creature_abilities", "abilities"))
    links = stage_source(raw["creature_abilities"], "creature_abilities")
    abilities = stage_source(raw["abilities"], "abilities")
    per_creature = links.groupBy("ability_id", "creature_id").agg(
        F.count_if(F.col("ability_slot") == 1).alias("s1"),
        F.count_if(F.col("ability_slot") == 2).alias("s2"),
        F.count_if(F.col("ability_slot") == 3).alias("s3"),
        F.count_if(F.col("is_hidden_ability")).alias("hidden"),
    )
    per_ability = per_creature.groupBy("ability_id").agg(
        F.sum("s1").alias("n_slot_1"),
        F.sum("s2").alias("n_slot_2"),
        F.sum("s3").alias("n_slot_3"),
        F.sum("hidden").alias("n_flagged_hidden"),
        F.count(F.lit(1)).alias("n_creatures"),
    )
    named = enrich(per_ability, abilities, "ability_id", ["ability_name"])
    return named.select(
        "ability_id", "ability_name", "n_slot_1", "n_slot_2", "n_slot_3", "n_flagged_hidden", "n_creatures"
    )


def type_pairings(spark: SparkSession, folder: str) -> DataFrame:
    """Number of profiled creatures per (primary type, secondary type) pair;
    a missing type is its own group."""
    profile = creature_profile(stage_all(read_sources(spark, folder)))
    return profile.groupBy("primary_type", "secondary_type").agg(F.count(F.lit(1)).alias("n_creatures"))


def with_ranks(profile: DataFrame) -> DataFrame:
    """Where each creature with a stat total stands: overall, in its generation and in its primary type.

    Equal totals share a rank. Ranks are computed on counts per generation, type and
    total, whose number depends on the range of values and not on that of creatures,
    so no window sorts the catalogue itself. Ranks in an unknown group are NULL.
    """
    known = profile.where("stat_total IS NOT NULL").select("creature_id", "generation_id", "primary_type", "stat_total")
    cells = known.groupBy("generation_id", "primary_type", "stat_total").agg(F.count(F.lit(1)).alias("n"))

    def rank(*group: str):
        greater = Window.partitionBy(*group).orderBy(F.desc("stat_total")).rangeBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum("n").over(greater), F.lit(0)) + 1

    ranks = cells.select(
        F.struct("generation_id", "primary_type", "stat_total").alias("cell"),
        rank().alias("overall_rank"),
        F.when(F.col("generation_id").isNotNull(), rank("generation_id")).alias("generation_rank"),
        F.when(F.col("primary_type").isNotNull(), rank("primary_type")).alias("type_rank"),
    )
    placed = known.withColumn("cell", F.struct("generation_id", "primary_type", "stat_total"))
    return placed.join(ranks, "cell").drop("cell")


def creature_rankings(spark: SparkSession, folder: str) -> DataFrame:
    """Ranks of all profiled creatures by stat total, from the stored profile mart."""
    return with_ranks(creature_profile_mart(spark, folder))


def evolution_stat_gains(spark: SparkSession, folder: str) -> DataFrame:
    """What each species gains in total base stats over the one it evolves from.

    A species stands for its default creature, the one with the smallest id if it has
    several. Species whose pointer names no species are left out.
    """
    raw = read_sources(spark, folder, ("species", "creatures", "creature_stats", "stat_kinds"))
    staged = stage_all(raw)
    totals = stat_totals(staged["stg_creature_stats"], staged["stg_stat_kinds"])
    defaults = raw["creatures"].where("is_default <> 0").groupBy("species_id").agg(F.min("id").alias("creature_id"))
    standing = (
        raw["species"].select(F.col("id").alias("species_id"))
        .join(defaults, "species_id", "left")
        .join(totals, "creature_id", "left")
        .select("species_id", "creature_id", "stat_total")
    )
    pointers = raw["species"].select(
        F.col("id").alias("species_id"), integer_pointer("evolves_from_species_id").alias("from_species_id")
    )
    earlier = standing.toDF("from_species_id", "from_creature_id", "from_stat_total")
    return pointers.join(standing, "species_id").join(earlier, "from_species_id").select(
        "species_id", "from_species_id", "creature_id", "from_creature_id", "stat_total", "from_stat_total",
        (F.col("stat_total") - F.col("from_stat_total")).alias("gain"),
    )
