"""Rows set aside, against a plain search that removes faulty rows until none is left."""

from __future__ import annotations

import re
from collections import Counter

import pytest

from martforge.operators import joins
from martforge.plans import quarantine
from martforge.plans.catalogue import raw_relation, read_sources
from tests.conftest import data_dir

REFERENCES = {
    "creatures": {"species_id": "species"},
    "forms": {"creature_id": "creatures"},
    "creature_stats": {"creature_id": "creatures", "stat_id": "stat_kinds"},
    "creature_types": {"creature_id": "creatures", "type_id": "type_kinds"},
    "creature_abilities": {"creature_id": "creatures", "ability_id": "abilities"},
}
KEYED = ("species", "creatures", "forms", "stat_kinds", "type_kinds", "abilities")


def faulty(name: str, row: dict, ids: dict[str, set]) -> bool:
    if name in KEYED and row["id"] is None:
        return True
    if name == "species" and row["evolves_from_species_id"] is not None:
        text = row["evolves_from_species_id"].strip(" \t")
        return not re.fullmatch("[+-]?[0-9]+", text) or int(text) not in ids["species"]
    return any(row[c] not in ids[to] for c, to in REFERENCES.get(name, {}).items())


def plain_quarantine(tables: dict[str, list[dict]]) -> Counter:
    left, out, cause = dict(tables), Counter(), quarantine.OWN
    while True:
        ids = {name: {r["id"] for r in left[name]} - {None} for name in KEYED}
        bad = {name: [r for r in rows if faulty(name, r, ids)] for name, rows in left.items()}
        if not any(bad.values()):
            break
        for name, rows in bad.items():
            out.update((raw_relation(name), next(iter(r.values())), cause) for r in rows)
            left[name] = [r for r in left[name] if not faulty(name, r, ids)]
        cause = quarantine.KNOCK_ON
    for name in KEYED:
        for key, n in Counter(r["id"] for r in left[name]).items():
            if n > 1:
                out[raw_relation(name), key, quarantine.REPEAT] += n - 1
    return out


def test_rows_are_not_sorted_to_find_what_they_refer_to(spark, monkeypatch):
    """A creature may hold a large share of the measurements; they pass its task one by one."""
    monkeypatch.setattr(joins, "fits_broadcast", lambda *_: False)
    raw = read_sources(spark, data_dir("sf0.001"))
    judged = {raw_relation(name): raw[name].selectExpr("*", "string(NULL) AS cause") for name in ("creatures", "stat_kinds")}
    plan = quarantine.judge("raw_creature_stats", raw["creature_stats"], judged)._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan
