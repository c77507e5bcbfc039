"""Parent-link hierarchies: top ancestor, depth and values rolled up the tree.

Roots are found by pointer jumping: every round replaces each node's ancestor by
its ancestor's ancestor, so a path of length d is resolved in about log2(d) rounds
of one self-join each. A node whose path revisits a node never reaches a root; it
is marked cyclic once it has jumped further than there are nodes.

Roll-ups of acyclic nodes run level by level from the deepest nodes upwards: each
round sums a level's subtree totals into their parents, so every node is touched
once. Nodes on or leading into a cycle are rolled up by walking their paths, which
stops at the first revisited node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.session import new_run_dir


def _cut(df: DataFrame) -> DataFrame:
    """Write an iteration's result to the shared folder and read it back.

    This cuts the lineage of the loop (a lost executor recomputes one round, not
    all of them) with a single job per round.
    """
    path = new_run_dir(df.sparkSession, "hierarchy-round")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def resolve_roots(nodes: DataFrame, id_col: str = "id", parent_col: str = "parent") -> DataFrame:
    """``(id, parent, root, depth)`` for every node.

    ``parent`` is kept only when it names another existing node. ``root`` is the
    last node reached by following parents and ``depth`` the steps taken; both are
    NULL when the path revisits a node (a self-reference included).
    """
    base = nodes.select(F.col(id_col).alias("id"), F.col(parent_col).alias("parent")).dropDuplicates(["id"])
    known = base.select(F.col("id").alias("k"))
    edges = base.join(known, base["parent"] == known["k"], "left").select(
        "id", F.when(F.col("k").isNotNull(), F.col("parent")).alias("parent")
    )
    edges = _cut(edges)
    total = edges.count()
    state = _cut(
        edges.select(
            "id",
            "parent",
            F.col("parent").alias("anc"),
            F.when(F.col("parent").isNotNull(), F.lit(1)).otherwise(F.lit(0)).cast("long").alias("dist"),
        )
    )
    while True:
        nxt_src = state.select(F.col("id").alias("n_id"), F.col("anc").alias("n_anc"), F.col("dist").alias("n_dist"))
        joined = state.join(nxt_src, state["anc"] == nxt_src["n_id"], "left")
        open_ = F.col("n_anc").isNotNull() & (F.col("dist") <= F.lit(total))
        stepped = joined.select(
            "id",
            "parent",
            F.when(open_, F.col("n_anc")).otherwise(F.col("anc")).alias("anc"),
            F.when(open_, F.col("dist") + F.col("n_dist")).otherwise(F.col("dist")).alias("dist"),
            open_.alias("_moved"),
        )
        stepped = _cut(stepped)
        if stepped.where("_moved").isEmpty():
            state = stepped.drop("_moved")
            break
        state = stepped.drop("_moved")
    cyclic = F.col("dist") > F.lit(total)
    return state.select(
        "id",
        "parent",
        F.when(cyclic, F.lit(None)).when(F.col("anc").isNull(), F.col("id")).otherwise(F.col("anc")).alias("root"),
        F.when(cyclic, F.lit(None)).otherwise(F.col("dist")).cast("int").alias("depth"),
    )


def subtree_totals(resolved: DataFrame, values: DataFrame, value_col: str = "value") -> DataFrame:
    """``(id, total)``: the sum of ``value`` over each node and every node whose path
    passes through it. NULL values are skipped; NULL when all are NULL."""
    vals = values.select(F.col("id").alias("v_id"), F.col(value_col).alias("v"))
    nodes = resolved.join(vals, resolved["id"] == vals["v_id"], "left").drop("v_id")
    nodes = _cut(nodes)
    acyclic = nodes.where(F.col("depth").isNotNull())
    depth = acyclic.agg(F.max("depth")).first()[0]
    done: DataFrame | None = None
    incoming: DataFrame | None = None
    for level in range(depth if depth is not None else -1, -1, -1):
        at = acyclic.where(F.col("depth") == level).select("id", "parent", "v")
        if incoming is not None:
            at = at.join(incoming, at["id"] == incoming["c_parent"], "left").drop("c_parent")
        else:
            at = at.withColumn("c_total", F.lit(None).cast(vals.schema["v"].dataType))
        totals = at.select(
            "id",
            "parent",
            F.when(F.col("v").isNull() & F.col("c_total").isNull(), F.lit(None)).otherwise(
                F.coalesce(F.col("v"), F.lit(0)) + F.coalesce(F.col("c_total"), F.lit(0))
            ).alias("total"),
        )
        totals = _cut(totals)
        incoming = totals.where(F.col("parent").isNotNull()).groupBy(F.col("parent").alias("c_parent")).agg(
            F.sum("total").alias("c_total")
        )
        part = totals.select("id", "total")
        done = part if done is None else done.unionByName(part)
    cyclic = _cyclic_totals(nodes.where(F.col("depth").isNull()))
    out = cyclic if done is None else done.unionByName(cyclic)
    return out


def _cyclic_totals(nodes: DataFrame) -> DataFrame:
    """Roll-ups for nodes whose paths end in a cycle, by walking each path once."""
    frontier = nodes.select(F.col("id").alias("src"), F.col("id").alias("cur"), "v")
    parents = nodes.select(F.col("id").alias("p_id"), F.col("parent").alias("p_parent"))
    visited = frontier.select("src", "cur", "v")
    frontier = _cut(frontier)
    while not frontier.isEmpty():
        step = frontier.join(parents, frontier["cur"] == parents["p_id"]).select(
            "src", F.col("p_parent").alias("cur"), "v"
        ).where(F.col("cur").isNotNull())
        new = step.join(visited, ["src", "cur"], "left_anti")
        new = _cut(new)
        visited = _cut(visited.unionByName(new))
        frontier = new
    return visited.groupBy(F.col("cur").alias("id")).agg(F.sum("v").alias("total"))
