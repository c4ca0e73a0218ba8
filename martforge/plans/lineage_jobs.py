"""Jobs that follow the species' evolves-from pointers, from a folder of exports.

A pointer names a species when, after removing surrounding blanks, it is a plain
decimal integer equal to an existing species id. Both jobs walk pointers with the
doubling walks of :mod:`martforge.operators.lineage`, so a line of any length
costs a logarithmic number of distributed rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.functions.columns import integer_pointer
from martforge.operators.lineage import find_cycles, walk_to_roots
from martforge.plans.catalogue import read_sources

POINTER = "evolves_from_species_id"


def species_lineages(species: DataFrame) -> DataFrame:
    """Per species: the root of its line, the steps to it and whether the line is
    sound (``ok``), ends at a pointer naming no species (``broken``) or loops
    (``cycle``)."""
    walked = walk_to_roots(species, "id", integer_pointer(F.col(POINTER)), F.col(POINTER).isNotNull())
    return walked.select(
        F.col("id").alias("species_id"), "root_id", F.col("depth").cast("bigint"), "status"
    )


def species_cycles(species: DataFrame) -> DataFrame:
    """Species on a loop of pointers, with the number of species on that loop."""
    loops = find_cycles(species, "id", integer_pointer(F.col(POINTER)), F.col(POINTER).isNotNull())
    return loops.select(F.col("id").alias("species_id"), "cycle_length")


def line_sizes(lineages: DataFrame) -> DataFrame:
    """Per line base (``root_id``), how many species end there and the deepest
    one's number of steps, with the line's status; loops have no base and are
    left out. A base reached by many species is counted with map-side partial
    aggregation, so a very large line is never gathered in one task."""
    return (
        lineages.where(F.col("root_id").isNotNull())
        .groupBy("root_id", "status")
        .agg(F.count(F.lit(1)).alias("n_species"), F.max("depth").alias("max_depth"))
    )


def evolution_line_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Size and depth of every evolution line, by the species at its base."""
    return line_sizes(species_lineage_roots(spark, folder))


def species_lineage_roots(spark: SparkSession, folder: str) -> DataFrame:
    """Root, depth and status of every species' evolution line."""
    return species_lineages(read_sources(spark, folder, ("species",))["species"])


def evolves_from_cycles(spark: SparkSession, folder: str) -> DataFrame:
    """Species whose pointers lead back to themselves, with the loop's length."""
    return species_cycles(read_sources(spark, folder, ("species",))["species"])
