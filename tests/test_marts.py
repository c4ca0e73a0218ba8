"""The marts and their reports against plain SQL over the same tables."""

from __future__ import annotations

import pytest

from martforge.plans import mart_jobs
from tests.conftest import assert_same_rows, data_dir, duck_over

CASES = [
    (mart_jobs.creature_measures_mart, mart_jobs.MEASURES_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_mart_job_matches_sql(spark, scale, job, sql):
    folder = data_dir(scale)
    assert_same_rows(job(spark, folder), duck_over(folder), sql)
