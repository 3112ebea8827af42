"""Weighted PageRank over an edge DataFrame, by power iteration in Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import session_settings

# Rank vectors up to this many nodes are broadcast to the join with the
# transitions (16 bytes a node); larger ones are shuffled.
MAX_BROADCAST_NODES = 2_000_000


def weighted_pagerank(edges: DataFrame, damping: float = 0.85, rel_error: float = 1e-6,
                      max_iter: int = 400, check_every: int = 10) -> DataFrame:
    """Stationary ranks of the random surfer over weighted directed edges.

    ``edges`` has columns ``src``, ``dst`` and ``weight``. Nodes are the ids
    at either end. Each step moves ``damping`` of a node's rank along its
    out-edges in proportion to their weight, spreads the rank of nodes
    without out-edges evenly over all nodes, and teleports the rest
    uniformly. The result ``(id, rank)`` sums to 1.

    Because the spread of dangling nodes and the teleport use the same
    uniform vector, the ranks are the normalised solution of
    ``x = damping * P^T x + (1 - damping) / N`` with no transitions out of
    dangling nodes; iterating that needs no global sum per step. Transitions
    are stored hash-partitioned by destination, so a step is a broadcast join
    with the (size-checked) rank vector and a per-destination sum that needs
    no shuffle. Steps are chained lazily and checkpointed every
    ``check_every`` steps, which cuts the lineage and measures the L1 change.
    ``k`` steps shrink the distance to the solution by ``damping ** k`` at
    least, so the change over them bounds what is left; as no rank is below
    the teleport, iteration stops once every rank is within ``rel_error`` of
    its value, and raises ``ArithmeticError`` if ``max_iter`` steps do not
    get there.
    """
    spark = edges.sparkSession
    e = edges.groupBy("src", "dst").agg(F.sum("weight").cast("double").alias("weight"))
    nodes = (e.select(F.col("src").alias("id")).union(e.select(F.col("dst").alias("id")))
             .distinct().checkpoint(eager=True))
    n = nodes.count()
    if n == 0:
        return spark.createDataFrame([], "id long, rank double")
    out_w = e.groupBy("src").agg(F.sum("weight").alias("__out"))
    moves = e.join(out_w, "src").select("src", "dst", (F.col("weight") / F.col("__out")).alias("p"))
    # A zero-weight self edge per node gives every node a row in each step.
    keep = nodes.select(F.col("id").alias("src"), F.col("id").alias("dst"), F.lit(0.0).alias("p"))
    trans = moves.unionByName(keep).repartition("dst").checkpoint(eager=True)
    teleport = (1.0 - damping) / n
    small = n <= MAX_BROADCAST_NODES

    def step(x: DataFrame) -> DataFrame:
        side = F.broadcast(x) if small else x
        return (trans.join(side, trans["src"] == side["id"])
                .groupBy("dst").agg(F.sum(F.col("p") * F.col("rank")).alias("c"))
                .select(F.col("dst").alias("id"), (F.lit(teleport) + F.lit(damping) * F.col("c")).alias("rank")))

    x = nodes.select("id", F.lit(1.0 / n).alias("rank"))
    done = 0
    shrunk = damping ** check_every
    # Half of the error is left for the division by the sum of ranks.
    enough = rel_error / 2 * teleport * (1 - shrunk) / shrunk if shrunk else float("inf")
    # The iterated data keep one fixed size, so run-time re-planning only
    # adds latency to every step.
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        while done < max_iter:
            previous = x
            for _ in range(check_every):
                x = step(x)
            done += check_every
            x = x.checkpoint(eager=True)
            change = (x.join(previous.withColumnRenamed("rank", "__prev"), "id")
                      .agg(F.sum(F.abs(F.col("rank") - F.col("__prev")))).first()[0])
            if change is not None and change < enough:
                break
        else:
            raise ArithmeticError(f"ranks still change by {change} after {max_iter} steps")
        total = x.agg(F.sum("rank")).first()[0]
    return x.select("id", (F.col("rank") / F.lit(total)).alias("rank"))
