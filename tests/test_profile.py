"""The profile mart, and all reports on it, against a walk over the rows in plain Python."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from martforge.plans import check_jobs, mart_jobs, report_jobs, rollup_jobs
from tests.conftest import as_multiset, data_dir, duck_over

CORE = ("hp", "attack", "defense", "special-attack", "special-defense", "speed")


class Walk:
    """Looks every creature's details up one by one."""

    def __init__(self, folder: str):
        con = duck_over(folder)

        def rows(name: str, *columns: str) -> list[tuple]:
            return con.sql(f"SELECT {', '.join(columns)} FROM {name}").fetchall()

        self.types = self.slots(rows("creature_types", "creature_id", "slot", "type_id"), dict(rows("type_kinds", "id", "identifier")), 2)
        self.abilities = self.slots(rows("creature_abilities", "creature_id", "slot", "ability_id"), dict(rows("abilities", "id", "identifier")), 3)
        kinds = dict(rows("stat_kinds", "id", "identifier"))
        self.stats = defaultdict(lambda: defaultdict(list))
        self.measured = set()
        for creature, kind, value in rows("creature_stats", "creature_id", "stat_id", "base_stat"):
            if kind in kinds:
                self.measured.add(creature)
                if value is not None:
                    self.stats[creature][kinds[kind]].append(value)
        forms = defaultdict(list)
        for creature, form, suffix in rows("forms", "creature_id", "id", "form_identifier"):
            if suffix is not None:
                forms[creature].append((form, suffix))
        species = {s[0]: s for s in rows("species", "id", "generation_id", "is_legendary", "is_mythical", "is_baby")}
        self.profile = []
        for creature, name, parent, default in rows("creatures", "id", "identifier", "species_id", "is_default"):
            if parent in species:
                values = self.stats[creature]
                core = [v for stat in CORE for v in values[stat]]
                total = sum(core) if core else None
                flags = [None if f is None else f != 0 for f in (default, *species[parent][2:])]
                self.profile.append((
                    creature, name, flags[0], ", ".join(s for _, s in sorted(forms[creature])) or None, parent, species[parent][1], *flags[1:],
                    *self.types.get(creature, (None,) * 2), *self.abilities.get(creature, (None,) * 3),
                    *(max(values[stat], default=None) for stat in CORE), total, self.tier(total),
                ))

    @staticmethod
    def slots(links: list[tuple], names: dict, count: int) -> dict[int, tuple]:
        """For each creature the last name by letters in each slot."""
        found: dict[int, list] = {}
        for creature, slot, key in links:
            if key in names:
                own = found.setdefault(creature, [None] * count)
                if slot in range(1, count + 1):
                    own[slot - 1] = max(filter(None, (own[slot - 1], names[key])))
        return {k: tuple(v) for k, v in found.items()}

    @staticmethod
    def tier(total: int | None) -> str:
        bounds = ((580, "S - Top tier"), (500, "A - Strong"), (420, "B - Balanced"), (320, "C - Below average"))
        return next((label for least, label in bounds if total is not None and total >= least), "D - Weak")


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def walk(request):
    folder = data_dir(request.param)
    return folder, Walk(folder)


def same(df, rows) -> None:
    assert as_multiset(map(tuple, df.collect())) == as_multiset(rows)


def test_profile(spark, walk):
    same(mart_jobs.creature_profile_mart(spark, walk[0]), walk[1].profile)


def test_slots(spark, walk):
    same(rollup_jobs.creature_type_slots(spark, walk[0]), [(k, *v) for k, v in walk[1].types.items()])
    same(rollup_jobs.creature_ability_slots(spark, walk[0]), [(k, *v) for k, v in walk[1].abilities.items()])


def test_reports(spark, walk):
    folder, plain = walk
    rows = plain.profile
    same(mart_jobs.null_primary_types(spark, folder), [(r[0],) for r in rows if r[9] is None])
    same(mart_jobs.stat_total_out_of_range(spark, folder), [(r[0], r[20]) for r in rows if r[20] is not None and not 100 <= r[20] <= 800])
    same(mart_jobs.tier_counts(spark, folder), Counter(r[21] for r in rows).items())
    same(mart_jobs.mart_reconciliation(spark, folder), [r[:2] for r in rows if r[0] not in plain.measured])
    same(report_jobs.type_pairings(spark, folder), [(*k, n) for k, n in Counter((r[9], r[10]) for r in rows).items()])
    groups = defaultdict(list)
    for r in rows:
        groups[r[5]].append(r)
    expected = []
    for generation, own in groups.items():
        totals = [r[20] for r in own if r[20] is not None]
        expected.append((generation, len(own), sum(r[6] is True for r in own), sum(r[7] is True for r in own), len(totals), sum(totals) if totals else None))
    same(report_jobs.generation_summary(spark, folder), expected)


def test_mart_checks(spark, walk):
    rows, found = walk[1].profile, {(r.relation, r.check_name, r.columns): r.failures for r in check_jobs.mart_layer_checks(spark, walk[0]).collect()}
    assert len(found) == 11
    assert found["creature_profile", "not_null", "primary_type"] == sum(r[9] is None for r in rows)
    assert found["creature_profile", "not_null", "stat_total"] == sum(r[20] is None for r in rows)
    assert found["creature_profile", "reconciliation", "creature_id"] == sum(r[0] not in walk[1].measured for r in rows)
