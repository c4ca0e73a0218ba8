"""Plan shape and invariants of the catalogue's jobs."""

from __future__ import annotations

from collections import Counter

from martforge.plans.catalogue import creature_measures, creature_profile, read_sources, stage_all
from martforge.plans.rollup_jobs import core_stat_totals
from tests.conftest import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_profile_plan_stays_in_the_jvm(spark):
    plan = _plan(creature_profile(stage_all(read_sources(spark, data_dir("sf0.001")))))
    for python_or_cross in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert python_or_cross not in plan
    # The measurements are read once, for the six stat cells and the total together.
    assert plan.count("creature_stats.parquet") == 1
    assert "ReadSchema: struct<creature_id:bigint,stat_id:bigint,base_stat:bigint>" in plan


def test_core_total_filter_reaches_the_scan(spark):
    plan = _plan(core_stat_totals(spark, data_dir("sf0.001")))
    assert "PushedFilters: [In(stat_id, [1,2,3,4,5,6])]" in plan
    assert plan.count("Exchange hashpartitioning") == 1


def test_marts_do_not_depend_on_partitioning(spark):
    raw = read_sources(spark, data_dir("odd"))
    one = {name: df.coalesce(1) for name, df in raw.items()}
    many = {name: df.repartition(13) for name, df in raw.items()}
    for build in (creature_profile, creature_measures):
        first = Counter(tuple(r) for r in build(stage_all(one)).collect())
        second = Counter(tuple(r) for r in build(stage_all(many)).collect())
        assert first == second
