"""Roll-up, pivot and staging jobs against plain SQL over the same tables."""

from __future__ import annotations

import pytest

from martforge.plans import rollup_jobs as R
from martforge.plans import staging_jobs as S
from tests.conftest import assert_same_rows, data_dir, duck_over

CASES = [
    (R.creature_forms_list, R.FORMS_LIST_SQL),
    (R.creature_species_join, R.SPECIES_JOIN_SQL),
    (R.creatures_without_species, R.WITHOUT_SPECIES_SQL),
    (R.core_stat_rows, R.CORE_STAT_ROWS_SQL),
    (R.measure_creature_keys, R.MEASURE_KEYS_SQL),
    (R.measures_wide_view, R.MEASURES_WIDE_SQL),
    (R.effort_pivot_prefixed, R.EFFORT_PIVOT_SQL),
    (R.measure_count_pivot, R.MEASURE_COUNT_PIVOT_SQL),
    (R.pivot_column_domain, R.PIVOT_DOMAIN_SQL),
    (R.core_stat_totals, R.STAT_TOTALS_SQL),
    (R.stat_totals_tiered, R.STAT_TOTALS_TIERED_SQL),
    (S.stage_creatures, S.STAGE_CREATURES_SQL),
    (S.stage_species, S.STAGE_SPECIES_SQL),
    (S.stage_forms, S.STAGE_FORMS_SQL),
    (S.stage_creature_stats, S.STAGE_CREATURE_STATS_SQL),
    (S.stage_stat_kinds, S.STAGE_STAT_KINDS_SQL),
    (S.stage_creature_types, S.STAGE_CREATURE_TYPES_SQL),
    (S.stage_type_kinds, S.STAGE_TYPE_KINDS_SQL),
    (S.stage_creature_abilities, S.STAGE_CREATURE_ABILITIES_SQL),
    (S.stage_abilities, S.STAGE_ABILITIES_SQL),
    (S.staging_build_all, S.STAGING_COUNTS_SQL),
    (S.raw_row_counts, S.RAW_ROW_COUNTS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, scale, job, sql):
    folder = data_dir(scale)
    assert_same_rows(job(spark, folder), duck_over(folder), sql)


def test_pivot_domain_is_ordered(spark):
    rows = R.pivot_column_domain(spark, data_dir("odd")).collect()
    assert [r["stat_id"] for r in rows] == sorted(r["stat_id"] for r in rows)
    assert rows[3]["column_name"] == "base_special_attack"


def test_approx_distinct_within_five_percent(spark):
    folder = data_dir("sf0.001")
    con = duck_over(folder)
    exact = dict(
        con.sql(
            "SELECT stat_id, count(DISTINCT creature_id) FROM creature_stats GROUP BY stat_id "
            "UNION ALL SELECT NULL, count(DISTINCT creature_id) FROM creature_stats"
        ).fetchall()
    )
    rows_exact = dict(
        con.sql(
            "SELECT stat_id, count(*) FROM creature_stats GROUP BY stat_id "
            "UNION ALL SELECT NULL, count(*) FROM creature_stats"
        ).fetchall()
    )
    got = R.approx_distinct_measure_creatures(spark, folder).collect()
    assert len(got) == len(exact)
    for row in got:
        truth = exact[row["stat_id"]]
        assert abs(row["approx_creatures"] - truth) <= 0.05 * truth
        assert row["n_rows"] == rows_exact[row["stat_id"]]
