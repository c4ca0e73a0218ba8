"""A small hand-built catalogue, dirty on purpose, through every layer.

The rows are made up for the test. Expected values were worked out by hand:
creature 5 names a species that does not exist, species 12 points at species
'99', creature 3 has a repeated hp row and an unknown stat 42, the ability link
of creature 3 names ability 9, and one type link uses slot 3.
"""

from __future__ import annotations

from collections import Counter

import pytest

from martforge.plans.catalogue import creature_measures, creature_profile, measures_wide, stage_all

SCHEMAS = {
    "species": "id bigint, identifier string, generation_id bigint, evolves_from_species_id string, "
    "evolution_chain_id bigint, color_id bigint, shape_id bigint, habitat_id bigint, gender_rate bigint, "
    "capture_rate bigint, base_happiness bigint, is_baby bigint, hatch_counter bigint, "
    "has_gender_differences bigint, growth_rate_id bigint, forms_switchable bigint, is_legendary bigint, "
    "is_mythical bigint, `order` bigint, conquest_order bigint",
    "creatures": "id bigint, identifier string, species_id bigint, height bigint, weight bigint, "
    "base_experience bigint, `order` bigint, is_default bigint",
    "forms": "id bigint, identifier string, form_identifier string, creature_id bigint, "
    "introduced_in_version_group_id bigint, is_default bigint, is_battle_only bigint, is_mega bigint, "
    "form_order string, `order` bigint",
    "creature_stats": "creature_id bigint, stat_id bigint, base_stat bigint, effort bigint",
    "stat_kinds": "id bigint, damage_class_id bigint, identifier string, is_battle_only bigint, game_index bigint",
    "creature_types": "creature_id bigint, type_id bigint, slot bigint",
    "type_kinds": "id bigint, identifier string, generation_id bigint, damage_class_id bigint",
    "creature_abilities": "creature_id bigint, ability_id bigint, is_hidden bigint, slot bigint",
    "abilities": "id bigint, identifier string, generation_id bigint, is_main_series bigint",
}

STATS = ["hp", "attack", "defense", "special-attack", "special-defense", "speed", "accuracy", "evasion", "special"]


def _frame(spark, name, rows):
    names = [c.strip().split(" ")[0].strip("`") for c in SCHEMAS[name].split(",")]
    full = [tuple(row.get(n) for n in names) for row in rows]
    return spark.createDataFrame(full, SCHEMAS[name])


def fixture_tables(spark):
    species = [
        dict(id=10, identifier="alpha", generation_id=1, evolves_from_species_id=None, is_baby=0, is_legendary=0, is_mythical=0),
        dict(id=11, identifier="beta", generation_id=2, evolves_from_species_id="10", is_baby=0, is_legendary=1, is_mythical=0),
        dict(id=12, identifier="gamma", generation_id=2, evolves_from_species_id="99", is_baby=1, is_legendary=0, is_mythical=0),
    ]
    creatures = [
        dict(id=1, identifier="a", species_id=10, is_default=1),
        dict(id=2, identifier="a-big", species_id=10, is_default=0),
        dict(id=3, identifier="b", species_id=11, is_default=1),
        dict(id=4, identifier="c", species_id=12, is_default=1),
        dict(id=5, identifier="orphan", species_id=77, is_default=1),
    ]
    forms = [
        dict(id=1, identifier="f1", form_identifier=None, creature_id=1),
        dict(id=10, identifier="f10", form_identifier="x", creature_id=2),
        dict(id=9, identifier="f9", form_identifier="y", creature_id=2),
        dict(id=11, identifier="f11", form_identifier=None, creature_id=2),
        dict(id=12, identifier="f12", form_identifier="z", creature_id=3),
    ]
    stats = (
        [dict(creature_id=1, stat_id=i + 1, base_stat=v, effort=1 if i == 0 else 0)
         for i, v in enumerate([50, 50, 50, 50, 60, 60, 100])]
        + [dict(creature_id=2, stat_id=i + 1, base_stat=v, effort=0) for i, v in enumerate([100, 100, 100, 100, 90, 90])]
        + [dict(creature_id=3, stat_id=1, base_stat=40, effort=0), dict(creature_id=3, stat_id=1, base_stat=45, effort=2),
           dict(creature_id=3, stat_id=42, base_stat=9, effort=0)]
        + [dict(creature_id=5, stat_id=1, base_stat=10, effort=1)]
    )
    rows = {
        "species": species,
        "creatures": creatures,
        "forms": forms,
        "creature_stats": stats,
        "stat_kinds": [dict(id=i + 1, identifier=n, is_battle_only=0) for i, n in enumerate(STATS)],
        "creature_types": [dict(creature_id=c, type_id=t, slot=s) for c, t, s in [(1, 1, 1), (2, 1, 1), (2, 2, 2), (3, 2, 3)]],
        "type_kinds": [dict(id=1, identifier="red"), dict(id=2, identifier="blue")],
        "creature_abilities": [
            dict(creature_id=c, ability_id=a, is_hidden=h, slot=s)
            for c, a, h, s in [(1, 1, 0, 1), (1, 2, 1, 3), (2, 2, 1, 2), (3, 9, 0, 1)]
        ],
        "abilities": [dict(id=1, identifier="quick"), dict(id=2, identifier="tough")],
    }
    return {name: _frame(spark, name, r) for name, r in rows.items()}


def test_profile_rows(spark):
    profile = creature_profile(stage_all(fixture_tables(spark)))
    got = {r["creature_id"]: r for r in profile.collect()}
    assert sorted(got) == [1, 2, 3, 4]
    one, two, three, four = got[1], got[2], got[3], got[4]
    assert (one["forms_list"], one["primary_type"], one["secondary_type"]) == (None, "red", None)
    assert (one["ability_1"], one["ability_2"], one["hidden_ability"]) == ("quick", None, "tough")
    assert [one[c] for c in ("hp", "attack", "defense", "special_attack", "special_defense", "speed")] == [50, 50, 50, 50, 60, 60]
    assert (one["stat_total"], one["stat_tier"]) == (320, "C - Below average")
    assert (two["forms_list"], two["primary_type"], two["secondary_type"]) == ("y, x", "red", "blue")
    assert (two["ability_1"], two["ability_2"], two["hidden_ability"]) == (None, "tough", None)
    assert (two["stat_total"], two["stat_tier"]) == (580, "S - Top tier")
    assert (three["forms_list"], three["primary_type"], three["hp"], three["attack"]) == ("z", None, 45, None)
    assert (three["stat_total"], three["stat_tier"]) == (85, "D - Weak")
    assert (four["forms_list"], four["hp"], four["stat_total"], four["stat_tier"]) == (None, None, None, "D - Weak")
    assert (two["is_default_form"], three["is_legendary"], four["is_baby"]) == (False, True, True)


def test_measures_view_and_mart(spark):
    staged = stage_all(fixture_tables(spark))
    wide = measures_wide(staged["stg_creature_stats"], staged["stg_stat_kinds"])
    assert wide.columns == ["creature_id", "hp", "attack", "defense", "special_attack", "special_defense",
                            "speed", "accuracy", "evasion", "special"]
    rows = {r["creature_id"]: r for r in wide.collect()}
    assert sorted(rows) == [1, 2, 3, 5]
    assert rows[1]["accuracy"] == 100 and all(r["evasion"] is None and r["special"] is None for r in rows.values())
    measures = creature_measures(staged).collect()
    assert len(measures) == 16
    assert Counter(r["creature_id"] for r in measures)[5] == 1


def test_profile_needs_only_its_six_stats(spark):
    """A long lookup, with names that clash outside the core stats, leaves the profile as it is."""
    from martforge.plans.catalogue import creature_profile, stage_all

    staged = stage_all(fixture_tables(spark))
    kinds = staged["stg_stat_kinds"]
    extra = spark.range(1000, 13000).selectExpr("id AS stat_id", "concat('other-', id % 7) AS stat_name")
    expected = creature_profile(staged).collect()
    found = creature_profile(staged | {"stg_stat_kinds": kinds.unionByName(extra)}).collect()
    assert len(found) == len(expected) and set(found) == set(expected)
