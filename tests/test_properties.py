"""Randomized checks of the reshaping and check operators against plain Python."""

from __future__ import annotations

from collections import Counter, defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from martforge.operators import Check, count_failures, ordered_list, pivot_by_lookup, pivot_slots
from martforge.operators.quality import unique_combination

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

keys = st.integers(min_value=0, max_value=6)


def maybe(inner):
    return st.one_of(st.none(), inner)


names = st.text(alphabet="abcé ß-", min_size=0, max_size=4)


@SETTINGS
@given(
    facts=st.lists(st.tuples(keys, maybe(st.integers(0, 4)), maybe(st.integers(-50, 50))), max_size=40),
    lookup_ids=st.sets(st.integers(0, 5), max_size=5),
    agg=st.sampled_from(["max", "min", "sum", "count"]),
)
def test_pivot_matches_python(spark, facts, lookup_ids, agg):
    lookup = [(i, f"c{i}") for i in sorted(lookup_ids)]
    df = spark.createDataFrame(facts, "k bigint, pid bigint, v bigint")
    lk = spark.createDataFrame(lookup, "id bigint, name string")
    got = {tuple(r)[0]: tuple(r)[1:] for r in pivot_by_lookup(df, "k", "pid", "v", lk, "id", "name", agg=agg).collect()}
    cells = defaultdict(list)
    for k, pid, v in facts:
        cells[(k, pid)].append(v)
    expected = {}
    for k in {k for k, _, _ in facts}:
        row = []
        for i, _ in lookup:
            values = [v for v in cells.get((k, i), []) if v is not None]
            if agg == "count":
                row.append(len(values))
            elif not values:
                row.append(None)
            else:
                row.append({"max": max, "min": min, "sum": sum}[agg](values))
        expected[k] = tuple(row)
    assert got == expected


@SETTINGS
@given(links=st.lists(st.tuples(keys, maybe(st.integers(1, 4)), maybe(names)), max_size=40))
def test_slots_match_python(spark, links):
    df = spark.createDataFrame(links, "k bigint, slot bigint, name string")
    got = {r["k"]: (r["a"], r["b"]) for r in pivot_slots(df, "k", "slot", "name", {1: "a", 2: "b"}).collect()}
    expected = {}
    for k in {k for k, _, _ in links}:
        pick = []
        for slot in (1, 2):
            values = [n for kk, s, n in links if kk == k and s == slot and n is not None]
            pick.append(max(values, key=lambda text: text.encode("utf-8")) if values else None)
        expected[k] = tuple(pick)
    assert got == expected


@SETTINGS
@given(rows=st.lists(st.tuples(maybe(keys), maybe(names), maybe(st.integers(0, 5))), max_size=30))
def test_ordered_list_matches_python(spark, rows):
    df = spark.createDataFrame(rows, "k bigint, v string, o bigint")
    got = {r["k"]: r["list"] for r in ordered_list(df, "k", "v", "o").collect()}
    expected = {}
    for k in {k for k, _, _ in rows}:
        present = [(o, v) for kk, v, o in rows if kk == k and v is not None]
        present.sort(key=lambda pair: (pair[0] is None, pair[0] if pair[0] is not None else 0, pair[1].encode("utf-8")))
        expected[k] = ", ".join(v for _, v in present) if present else None
    assert got == expected


@SETTINGS
@given(
    child=st.lists(st.tuples(maybe(keys), maybe(keys)), max_size=30),
    parent=st.lists(maybe(keys), max_size=10),
)
def test_failure_counts_match_python(spark, child, parent):
    tables = {
        "child": spark.createDataFrame(child, "id bigint, ref bigint"),
        "parent": spark.createDataFrame([(p,) for p in parent], "key bigint"),
    }
    checks = [
        Check("parent", "unique", ("key",)),
        Check("child", "relationships", ("ref",), to="parent", field="key"),
        Check("child", "not_null", ("ref",)),
        Check("child", "unique_combination", ("id", "ref")),
        Check("child", "accepted_range", ("ref",), min_value=1, max_value=4),
    ]
    got = count_failures(checks, tables)
    parents = Counter(p for p in parent if p is not None)
    expected = [
        sum(1 for n in parents.values() if n > 1),
        sum(1 for _, r in child if r is not None and r not in parents),
        sum(1 for _, r in child if r is None),
        sum(1 for n in Counter(child).values() if n > 1),
        sum(1 for _, r in child if r is not None and (r < 1 or r > 4)),
    ]
    assert got == expected
    assert unique_combination(tables["child"], ["id", "ref"]).count() == expected[3]
