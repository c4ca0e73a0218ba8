"""Summary reports against plain SQL over the same tables."""

from __future__ import annotations

import pytest

from martforge.plans import report_jobs as R
from tests.conftest import assert_same_rows, data_dir, duck_over

CASES = [
    (R.ability_usage, R.ABILITY_USAGE_SQL),
    (R.evolution_stat_gains, R.EVOLUTION_GAINS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, scale, job, sql):
    folder = data_dir(scale)
    assert_same_rows(job(spark, folder), duck_over(folder), sql)


def test_ranks_count_the_greater_totals(spark):
    rows = [
        (1, 1, "fire", 500), (2, 1, "fire", 500), (3, 1, None, 400), (4, 2, "fire", 600),
        (5, None, "water", 300), (6, 2, "Fire", 600), (7, 1, "fire", None), (8, 1, "fire", 499),
    ]
    profile = spark.createDataFrame(rows, "creature_id long, generation_id long, primary_type string, stat_total long")
    known = [r for r in rows if r[3] is not None]

    def rank(row, column):
        if column is not None and row[column] is None:
            return None
        return 1 + sum(o[3] > row[3] for o in known if column is None or o[column] == row[column])

    expected = {(*r, rank(r, None), rank(r, 1), rank(r, 2)) for r in known}
    assert {tuple(r) for r in R.with_ranks(profile).collect()} == expected


def test_every_profiled_creature_with_a_total_is_ranked(spark):
    ranked = R.creature_rankings(spark, data_dir("odd")).toPandas()
    totals = ranked["stat_total"]
    assert ranked["creature_id"].is_unique and len(ranked)
    assert (ranked["overall_rank"] == totals.rank(method="min", ascending=False)).all()
