"""Connected components of an edge table, by randomised contraction.

Every round gives each node a pseudo-random priority, hooks it to its best neighbour and
replaces both ends of every edge by the nodes they were hooked to. The edge table shrinks
by a constant factor in expectation whatever the graph's shape, so long chains take a
logarithmic number of rounds. Nothing is collected: the driver sees one flag per round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.shared import materialize


def connected_components(edges: DataFrame, max_rounds: int = 200) -> DataFrame:
    """``node, component`` for every node named in ``edges(a, b)`` (both BIGINT).

    ``component`` is the smallest node reachable. Self-loops, repeated edges and either
    direction are accepted; rows with a null end are ignored; no edges give no rows.
    """
    current = materialize(
        edges.where("a IS NOT NULL AND b IS NOT NULL")
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct(),
        "edges",
    )
    nodes = current.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    hooks: list[DataFrame] = []
    for round_no in range(max_rounds):
        live = current.where("a <> b")
        if live.isEmpty():
            break
        both = live.select(
            F.explode(
                F.array(
                    F.struct(F.col("a").alias("node"), F.col("b").alias("other")),
                    F.struct(F.col("b").alias("node"), F.col("a").alias("other")),
                )
            ).alias("e")
        ).select("e.*")

        def ranked(column: str, seed: int = round_no):
            return F.struct(
                F.xxhash64(F.lit(seed), F.col(column)).alias("priority"), F.col(column).alias("id")
            )

        hook = materialize(
            both.groupBy("node")
            .agg(F.min(ranked("other")).alias("best"))
            .select("node", F.least(F.col("best"), ranked("node"))["id"].alias("hook")),
            "hooks",
        )
        hooks.append(hook)
        current = materialize(
            live.join(hook.select(F.col("node").alias("a"), F.col("hook").alias("ha")), "a")
            .join(hook.select(F.col("node").alias("b"), F.col("hook").alias("hb")), "b")
            .select(F.least("ha", "hb").alias("a"), F.greatest("ha", "hb").alias("b"))
            .where("a <> b")
            .distinct(),
            "edges",
        )
    else:
        raise RuntimeError(f"components not found within {max_rounds} rounds")
    if not hooks:
        return nodes.select("node", F.col("node").alias("component"))
    rooted = nodes.withColumn("root", F.col("node"))
    for hook in hooks:
        rooted = rooted.join(
            hook.select(F.col("node").alias("root"), "hook"), "root", "left"
        ).select("node", F.coalesce("hook", "root").alias("root"))
    rooted = materialize(rooted, "roots")
    smallest = rooted.groupBy("root").agg(F.min("node").alias("component"))
    return rooted.join(smallest, "root").select("node", "component")
