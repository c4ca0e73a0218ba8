"""Streaming core totals: files arrive in waves, the job stops and restarts."""

from __future__ import annotations

import os
import random
from collections import defaultdict
from datetime import datetime, timedelta

import pytest

from martforge.streaming.last_change import start_last_changes

SCHEMA = "creature_id bigint, stat_id bigint, base_stat bigint, effort bigint"
KINDS = [(1, None, "hp", 0, 1), (2, None, "attack", 0, 2), (7, None, "accuracy", 1, None)]
KINDS_SCHEMA = "id bigint, damage_class_id bigint, identifier string, is_battle_only bigint, game_index bigint"

# Made-up measurement files: repeated rows, a NULL value, a non-core stat and an
# unknown stat id.
WAVES = [
    [[(1, 1, 10, 0), (1, 1, 10, 0), (2, 2, None, 0)], [(1, 7, 99, 0), (3, 42, 5, 0)]],
    [[(2, 1, 4, 1), (1, 2, 1, 0)]],
    [],
]


def expected(rows):
    totals: dict[int, list] = defaultdict(list)
    for creature, stat, value, _ in rows:
        if stat in (1, 2):
            totals[creature].append(value)
    return {c: (sum(v for v in vals if v is not None) if any(v is not None for v in vals) else None)
            for c, vals in totals.items()}


DATED = SCHEMA + ", file_name string, loaded_at timestamp_ntz"


def plain_last_changes(rows):
    out = {}
    for creature in {r[0] for r in rows if r[1] in (1, 2)}:
        total, changed = None, (None, None)
        own = [r for r in rows if r[0] == creature and r[1] in (1, 2)]
        for at, file in sorted({(r[5], r[4]) for r in own}):
            known = [r[2] for r in own if (r[5], r[4]) == (at, file) and r[2] is not None]
            after = (total or 0) + sum(known) if known else total
            if after != total:
                total, changed = after, (at, file)
        out[creature] = (total, *changed)
    return out


@pytest.mark.parametrize("seed", [1, 2])
def test_last_changes_in_any_order_with_restarts_and_a_replay(spark, tmp_path, seed, monkeypatch):
    """Made-up loads, cut into files that hold rows of several loads and arrive out of order."""
    pick = random.Random(seed)
    loads = [(f"day-{i}", datetime(2024, 5, 1) + timedelta(days=i // 2)) for i in range(6)]
    rows = [(pick.randrange(12), pick.choice([1, 2, 2, 7, 42]), pick.choice([None, 0, 0, 5, 9, -5]), 0, *pick.choice(loads)) for _ in range(160)]
    rows += [(99, 1, None, 0, *loads[0]), (98, 1, 0, 0, *loads[3]), (98, 2, 0, 0, *loads[1])]
    landing, checkpoint = str(tmp_path / "landing"), str(tmp_path / "checkpoint")
    os.makedirs(landing)
    kinds, schema = spark.createDataFrame(KINDS, KINDS_SCHEMA), spark.createDataFrame([], DATED).schema
    pick.shuffle(rows)
    target = ("stream_test", f"changes_{seed}")
    fail = [True]

    def failing_once(*args, **options):
        """The second table of a later batch can't be written the first time; the batch is then replayed."""
        if args[2] == target[1] and fail.pop():
            fail.append(False)
            raise RuntimeError("stopped")
        fail.append(False)
        return merge(*args, **options)

    from martforge.streaming import last_change

    merge = last_change.merge_table
    monkeypatch.setattr(last_change, "merge_table", failing_once)
    for i in range(0, len(rows), 50):
        staging = str(tmp_path / f"staging-{i}")
        spark.createDataFrame(rows[i : i + 50], DATED).coalesce(1).write.parquet(staging)
        (part,) = [f for f in os.listdir(staging) if f.endswith(".parquet")]
        os.rename(os.path.join(staging, part), os.path.join(landing, f"{i}.parquet"))
        for attempt in range(2):
            query = start_last_changes(spark, landing, schema, kinds, checkpoint, *target, keep=timedelta(0))
            try:
                query.awaitTermination()
                break
            except Exception:
                assert attempt == 0 and i > 0
        got = {r[0]: tuple(r)[1:] for r in spark.table(".".join(target)).collect()}
        assert got == plain_last_changes(rows[: i + 50])
    stored = [t.name for t in spark.catalog.listTables("stream_test") if t.name.startswith(target[1] + "__v")]
    assert len(stored) <= 5  # replaced versions are gone, however many files came
