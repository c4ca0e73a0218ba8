"""Declared checks, single-check reports and the refresh against plain SQL."""

from __future__ import annotations

import pytest

from martforge.plans import check_jobs as C
from martforge.plans import refresh_jobs as RJ
from tests.conftest import assert_same_rows, data_dir, duck_over

CASES = [
    (C.raw_layer_checks, C.RAW_LAYER_CHECKS_SQL),
    (C.staging_layer_checks, C.STAGING_LAYER_CHECKS_SQL),
    (C.intermediate_layer_checks, C.INTERMEDIATE_LAYER_CHECKS_SQL),
    (C.orphan_creature_species, C.ORPHAN_CREATURE_SPECIES_SQL),
    (C.orphan_measure_stat_kinds, C.ORPHAN_MEASURE_STAT_KINDS_SQL),
    (C.orphan_ability_links, C.ORPHAN_ABILITY_LINKS_SQL),
    (C.orphan_form_creatures, C.ORPHAN_FORM_CREATURES_SQL),
    (C.orphan_evolves_from, C.ORPHAN_EVOLVES_FROM_SQL),
    (C.repeated_form_ids, C.REPEATED_FORM_IDS_SQL),
    (C.repeated_measure_pairs, C.REPEATED_MEASURE_PAIRS_SQL),
    (C.repeated_type_slots, C.REPEATED_TYPE_SLOTS_SQL),
    (C.type_slot_not_accepted, C.TYPE_SLOT_NOT_ACCEPTED_SQL),
    (RJ.full_refresh, RJ.FULL_REFRESH_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_check_job_matches_sql(spark, scale, job, sql):
    folder = data_dir(scale)
    assert_same_rows(job(spark, folder), duck_over(folder), sql)
