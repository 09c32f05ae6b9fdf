"""Following each row's parent to the top, by doubling the distance in every step.

A chain of length n takes about log2(n) joins, and no group is ever brought into one task, however many rows a
workbook or a manager has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylens.session import cut_lineage

# Rows that one task sorts for a join. Larger tables get more tasks, not larger ones.
ROWS_PER_TASK = 500_000


def _spread(df: DataFrame, key: str, rows: int) -> DataFrame:
    """``df`` dealt out by ``key`` for a join of ``rows`` rows, if the session's own number of partitions is too small for it."""
    parts = -(-rows // ROWS_PER_TASK)
    return df.repartition(parts, key) if parts > int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) else df


def _loops(nodes: DataFrame, rows: int) -> DataFrame:
    """(node, loop): nodes whose chain never ends; ``loop`` is the smallest node of the loop a node lies in, else null."""
    ahead = nodes.where("parent is not null").select("node", F.col("parent").alias("far"), F.least("node", "parent").alias("least"))
    before = None
    while True:
        # Chains that end drop out, because their last node has no row to go on from.
        step = ahead.select(F.col("node").alias("far"), F.col("far").alias("next"), F.col("least").alias("next_least"))
        ahead = cut_lineage(_spread(ahead, "far", rows).join(step, "far").select(
            "node", F.col("next").alias("far"), F.least("least", "next_least").alias("least"), (F.col("next_least") < F.col("least")).alias("sank")))
        left, reached, sinking = ahead.agg(F.count("*"), F.count_distinct("far"), F.count_if("sank")).first()
        if left == 0 or (sinking == 0 and (left, reached) == before):
            break
        before = left, reached
    # By now every way into a loop has been walked to its end, so exactly the loops' own nodes are still reached.
    inside = ahead.select(F.col("far").alias("node")).distinct().withColumn("inside", F.lit(True))
    return ahead.join(inside, "node", "left").select("node", F.when(F.col("inside"), F.col("least")).alias("loop"))


def follow_parents(nodes: DataFrame) -> DataFrame:
    """For ``nodes`` (node, parent; node unique, parent null or another node) give node, parent, level, top, in_loop, children, below.

    ``level`` is the length of the chain of parents and ``top`` its last node, the node itself at level 0; both are
    null where the chain never ends. ``children`` counts the nodes whose parent it is, ``below`` all other nodes
    that have it in their chain.
    """
    nodes = cut_lineage(nodes.select("node", "parent"))
    rows = nodes.count()
    loops = cut_lineage(_loops(nodes, rows))
    df = _spread(nodes, "node", rows).join(loops.withColumn("endless", F.lit(True)), "node", "left")
    # Loops are cut open: each of their nodes becomes the top of the branch that leads into it.
    state = cut_lineage(df.select("node", F.when(F.col("loop").isNull(), F.col("parent")).alias("up")).select(
        "node", "up", F.coalesce("up", "node").alias("top"), F.col("up").isNotNull().cast("int").alias("level"), F.lit(1).cast("long").alias("size")))
    while not state.where("up is not null").isEmpty():
        above = state.select(F.col("node").alias("up"), F.col("up").alias("next"), F.col("top").alias("next_top"), F.col("level").alias("more"))
        gained = state.where("up is not null").groupBy(F.col("up").alias("node")).agg(F.sum("size").alias("gained"))
        # Nodes that have reached their top stay out of the join: without a key to go on from, they would all meet in one task.
        moved = _spread(state.where("up is not null"), "up", rows).join(above, "up").select(
            "node", F.col("next").alias("up"), F.col("next_top").alias("top"), (F.col("level") + F.col("more")).alias("level"), "size")
        state = cut_lineage(_spread(moved.unionByName(state.where("up is null")), "node", rows).join(gained, "node", "left").withColumn(
            "size", F.col("size") + F.coalesce("gained", F.lit(0))).drop("gained"))
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("children"))
    df = df.join(state.drop("up"), "node").join(children, "node", "left")
    inside = df.where("loop is not null")
    whole = inside.select("node", "loop").join(inside.groupBy("loop").agg(F.sum("size").alias("loop_size")), "loop").drop("loop")
    ends = F.col("endless").isNull()
    return df.join(whole, "node", "left").select(
        "node", "parent", F.when(ends, F.col("level")).alias("level"), F.when(ends, F.col("top")).alias("top"),
        F.col("loop").isNotNull().alias("in_loop"), F.coalesce("children", F.lit(0)).alias("children"),
        (F.coalesce("loop_size", "size") - 1).alias("below"))
