"""What the catalogue's relations and columns hold, in words stored with the tables.

Staging columns hold what their raw columns do, so only raw and mart columns are
described here, and one column of the measures view stands for each stat kind.
"""

from __future__ import annotations

RELATIONS = {
    "raw_creatures": "One row per creature, as exported, with later changes applied.",
    "raw_species": "One row per species, as exported.",
    "raw_forms": "One row per form of a creature, as exported; a form may be repeated.",
    "raw_creature_stats": "One row per measurement of a creature's stat, as exported or delivered later.",
    "raw_stat_kinds": "One row per kind of stat that can be measured.",
    "raw_creature_types": "One row per type that a creature has, with its slot.",
    "raw_type_kinds": "One row per type.",
    "raw_creature_abilities": "One row per ability that a creature can have, with its slot.",
    "raw_abilities": "One row per ability.",
    "measures_wide": "One row per creature with measurements; one column per kind of stat.",
    "creature_profile": "One row per creature whose species is known, with forms, types, abilities, core stats and their total.",
    "creature_measures": "One row per measurement of a known creature and stat, with their names.",
}

RAW_COLUMNS = {
    "creatures": {
        "id": "Key of the creature.",
        "identifier": "Name of the creature, as a slug.",
        "species_id": "Species the creature belongs to; NULL if unknown.",
        "height": "Height in tenths of a metre.",
        "weight": "Weight in tenths of a kilogram.",
        "base_experience": "Experience gained by defeating the creature.",
        "order": "Place in lists; related creatures stand together.",
        "is_default": "Whether it is the default creature of its species.",
    },
    "species": {
        "id": "Key of the species; its number in the national index.",
        "identifier": "Name of the species, as a slug.",
        "generation_id": "Generation in which the species was introduced.",
        "evolves_from_species_id": "Species it evolves from, as text; NULL at the base of a line.",
        "evolution_chain_id": "Evolution line the species belongs to.",
        "color_id": "Main colour, for searches.",
        "shape_id": "Body shape, for searches.",
        "habitat_id": "Habitat; NULL if none is recorded.",
        "gender_rate": "Share of females in eighths; -1 for species without gender.",
        "capture_rate": "How easily the species is caught; higher is easier.",
        "base_happiness": "Happiness when caught.",
        "is_baby": "Whether it is a baby species.",
        "hatch_counter": "Cycles until an egg of the species hatches.",
        "has_gender_differences": "Whether females and males look different.",
        "growth_rate_id": "How fast the species gains levels.",
        "forms_switchable": "Whether a creature of the species can change its form.",
        "is_legendary": "Whether it is a legendary species.",
        "is_mythical": "Whether it is a mythical species.",
        "order": "Place in lists; families stand together.",
        "conquest_order": "Place in the list of a side game; NULL if it isn't in it.",
    },
    "forms": {
        "id": "Key of the form.",
        "identifier": "Name of the form, as a slug.",
        "form_identifier": "What the form's name adds to its creature's; NULL for a plain form.",
        "creature_id": "Creature that has the form.",
        "introduced_in_version_group_id": "Group of game versions that introduced the form.",
        "is_default": "Whether it is the default form of its creature.",
        "is_battle_only": "Whether the form is only taken in battle.",
        "is_mega": "Whether it is a mega evolution.",
        "form_order": "Place among the forms of its species, as text.",
        "order": "Place in lists of all forms.",
    },
    "creature_stats": {
        "creature_id": "Creature that was measured.",
        "stat_id": "Kind of stat.",
        "base_stat": "Base value of the stat.",
        "effort": "Effort points in this stat for defeating the creature.",
    },
    "stat_kinds": {
        "id": "Key of the stat kind.",
        "damage_class_id": "Kind of damage the stat matters for; NULL if none.",
        "identifier": "Name of the stat, as a slug.",
        "is_battle_only": "Whether the stat exists in battle only.",
        "game_index": "Number of the stat inside the games; NULL if it has none.",
    },
    "creature_types": {
        "creature_id": "Creature that has the type.",
        "type_id": "Type of the creature.",
        "slot": "1 for the primary type, 2 for the secondary one.",
    },
    "type_kinds": {
        "id": "Key of the type.",
        "identifier": "Name of the type, as a slug.",
        "generation_id": "Generation in which the type was introduced.",
        "damage_class_id": "Kind of damage that moves of the type once did; NULL if none.",
    },
    "creature_abilities": {
        "creature_id": "Creature that can have the ability.",
        "ability_id": "Ability of the creature.",
        "is_hidden": "Whether it is a hidden ability.",
        "slot": "1 or 2 for normal abilities, 3 for the hidden one.",
    },
    "abilities": {
        "id": "Key of the ability.",
        "identifier": "Name of the ability, as a slug.",
        "generation_id": "Generation in which the ability was introduced.",
        "is_main_series": "Whether the ability exists in the main games.",
    },
}

MART_COLUMNS = {
    "creature_profile": {
        "creature_id": "Key of the creature.",
        "creature_name": "Name of the creature, as a slug.",
        "is_default_form": "Whether it is the default creature of its species.",
        "forms_list": "Names of its forms, joined by commas; NULL if no form has a name of its own.",
        "national_dex": "Number of its species in the national index.",
        "generation_id": "Generation in which its species was introduced.",
        "is_legendary": "Whether its species is legendary.",
        "is_mythical": "Whether its species is mythical.",
        "is_baby": "Whether its species is a baby species.",
        "primary_type": "Name of its primary type.",
        "secondary_type": "Name of its secondary type; NULL if it has only one.",
        "ability_1": "Name of its first normal ability.",
        "ability_2": "Name of its second normal ability; NULL if it has only one.",
        "hidden_ability": "Name of its hidden ability; NULL if it has none.",
        "hp": "Largest measured base value of hit points.",
        "attack": "Largest measured base value of attack.",
        "defense": "Largest measured base value of defense.",
        "special_attack": "Largest measured base value of special attack.",
        "special_defense": "Largest measured base value of special defense.",
        "speed": "Largest measured base value of speed.",
        "stat_total": "Sum of all measured base values of the six core stats.",
        "stat_tier": "Tier that the stat total falls in.",
    },
    "creature_measures": {
        "creature_id": "Creature that was measured.",
        "creature_name": "Name of the creature, as a slug.",
        "national_dex": "Number of its species in the national index; NULL if unknown.",
        "stat": "Name of the stat, as a slug.",
        "effort_value": "Effort points in this stat for defeating the creature.",
    },
}
