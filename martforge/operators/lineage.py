"""Walks along parent pointers: roots of each line, and loops.

A table of nodes with a nullable parent pointer forms a forest with possible
loops. Walking it one step per join would need as many joins as the longest
line. Instead both walks use pointer doubling: every round, each unresolved node
jumps to its target's target, so a line of length L is resolved in about
log2(L) rounds. Every round is one shuffled join of the unresolved nodes with the
current state; its result is checkpointed to the session's shared checkpoint
folder, so the plan stays short and a lost executor only repeats one round.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martforge.session import checkpoint_root

OK = "ok"
BROKEN = "broken"
CYCLE = "cycle"

# The nodes still walking are broadcast once at most this many are left: their
# rows are fixed-width (ids, a distance, a flag), so the count bounds the size.
WALKING_BROADCAST_ROWS = 1_000_000


def _walking_side(walking: DataFrame, count: int) -> DataFrame:
    """Broadcast the open nodes when their counted number is small enough, so
    the large resolved side is joined without being shuffled."""
    return F.broadcast(walking) if count <= WALKING_BROADCAST_ROWS else walking


def _cut(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint folder and cut its lineage.

    A broadcast join keeps the streamed side's partitions, and that side is a
    union of earlier rounds; the result is coalesced to the session's shuffle
    partitions so the partition count stays flat from round to round.
    """
    checkpoint_root(df.sparkSession)
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.coalesce(partitions).checkpoint(eager=True)


def _parent_links(nodes: DataFrame, id_col: str, parent: Column, has_pointer: Column) -> DataFrame:
    """``(id, parent, has_pointer, parent_known)``: whether the pointer names a node."""
    links = nodes.select(
        F.col(id_col).alias("id"), parent.alias("parent"), has_pointer.alias("has_pointer")
    )
    known = nodes.select(F.col(id_col).alias("known_id")).where(F.col("known_id").isNotNull()).distinct()
    # Nodes without a parent look up themselves, so that they don't all meet in one task. Ids
    # pack so well that many would still look small enough to broadcast, so they are hashed.
    sought = F.coalesce("parent", "id") == F.col("known_id")
    return links.join(known.hint("shuffle_hash"), sought, "left").select(
        "id", "parent", "has_pointer", (F.col("parent").isNotNull() & F.col("known_id").isNotNull()).alias("parent_known")
    )


def _union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def walk_to_roots(nodes: DataFrame, id_col: str, parent: Column, has_pointer: Column) -> DataFrame:
    """Follow each node's parent pointer to the base of its line.

    ``parent`` is the parsed parent id (NULL when there is none or it cannot be
    parsed) and ``has_pointer`` whether the node gave a pointer at all. Returns
    one row per node: ``id``, ``root_id``, ``depth`` and ``status``:

    * ``ok``: the walk ends at a node without a pointer; ``root_id`` is that
      node and ``depth`` the number of steps (0 for the node itself);
    * ``broken``: it ends at a pointer naming no node; ``root_id`` is the last
      node reached;
    * ``cycle``: it comes back to a node already visited; ``root_id`` and
      ``depth`` are NULL.

    Lines of any length are followed to the end. Resolved nodes are kept in
    append-only checkpointed parts, so each round rewrites only the nodes still
    walking.
    """
    links = _parent_links(nodes, id_col, parent, has_pointer)
    start = _cut(
        links.select(
            "id",
            F.when(F.col("parent_known"), F.col("parent")).alias("nxt"),
            F.when(F.col("parent_known"), F.lit(1)).otherwise(F.lit(0)).cast("bigint").alias("dist"),
            (~F.col("parent_known")).alias("done"),
            F.when(~F.col("has_pointer"), F.lit(OK))
            .when(~F.col("parent_known"), F.lit(BROKEN))
            .alias("status"),
            F.when(~F.col("parent_known"), F.col("id")).alias("root"),
        )
    )
    resolved = [start.where(F.col("done"))]
    walking = start.where(~F.col("done"))
    open_count = walking.count()
    jump = 1
    # A node still open after a round whose jump is ``jump`` lies more than
    # ``jump - 1`` steps from its end, and all nodes of that stretch are open too,
    # so its distance is below ``open + jump``; once the jump reaches that bound,
    # whatever is still open can never end and lies on or leads into a loop.
    bound = open_count + jump
    while open_count > 0 and jump < bound:
        targets = _union_all(resolved + [walking]).select(
            F.col("id").alias("t_id"),
            F.col("nxt").alias("t_nxt"),
            F.col("dist").alias("t_dist"),
            F.col("done").alias("t_done"),
            F.col("status").alias("t_status"),
            F.col("root").alias("t_root"),
        )
        stepped = _cut(
            _walking_side(walking, open_count).join(targets, F.col("nxt") == F.col("t_id"), "inner").select(
                "id",
                F.when(~F.col("t_done"), F.col("t_nxt")).alias("nxt"),
                (F.col("dist") + F.col("t_dist")).alias("dist"),
                F.col("t_done").alias("done"),
                F.col("t_status").alias("status"),
                F.col("t_root").alias("root"),
            )
        )
        resolved.append(stepped.where(F.col("done")))
        walking = stepped.where(~F.col("done"))
        open_count = walking.count()
        jump *= 2
        bound = min(bound, open_count + jump)
    return _union_all(resolved + [walking]).select(
        "id",
        F.col("root").alias("root_id"),
        F.when(F.col("done"), F.col("dist")).alias("depth"),
        F.when(F.col("done"), F.col("status")).otherwise(F.lit(CYCLE)).alias("status"),
    )


def find_cycles(nodes: DataFrame, id_col: str, parent: Column, has_pointer: Column) -> DataFrame:
    """Nodes whose pointers lead back to themselves, with their loop's length.

    Returns ``(id, cycle_length)``: one row per node on a loop, where
    ``cycle_length`` counts the distinct nodes of that loop (1 for a node naming
    itself). Nodes that merely lead into a loop are not returned.
    """
    walked = walk_to_roots(nodes, id_col, parent, has_pointer)
    looping = walked.where(F.col("status") == CYCLE).select("id")
    links = _parent_links(nodes, id_col, parent, has_pointer)
    # Every node left open has a known parent that is itself left open.
    state = _cut(
        links.join(looping, "id", "left_semi").select(
            "id", F.col("parent").alias("jump"), F.col("id").alias("low")
        )
    )
    size = state.count()
    span = 1
    # The loop set keeps its size every round, so one count bounds it throughout.
    # After ``span >= size`` steps every walk has entered its loop, and the
    # lowest id seen over ``span`` steps from a loop node is its loop's label.
    while span < size:
        targets = state.select(
            F.col("id").alias("t_id"), F.col("jump").alias("t_jump"), F.col("low").alias("t_low")
        )
        state = _cut(
            _walking_side(state, size).join(targets, F.col("jump") == F.col("t_id"), "inner").select(
                "id", F.col("t_jump").alias("jump"), F.least("low", "t_low").alias("low")
            )
        )
        span *= 2
    # A jump of ``span`` steps maps each loop onto itself, so the jump targets
    # are exactly the nodes on loops.
    on_loop = state.select(F.col("jump").alias("id")).distinct()
    labelled = state.join(on_loop, "id", "left_semi")
    sizes = labelled.groupBy("low").agg(F.count(F.lit(1)).alias("cycle_length"))
    return labelled.join(sizes, "low").select("id", F.col("cycle_length").cast("bigint"))
