"""Connected components of a link table, without collecting any links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.shared import fixed


def connected_components(links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node that it can reach.

    ``links`` has columns ``a`` and ``b`` (BIGINT).  Returns ``node`` and
    ``component`` for every node that reaches a smaller one; all other nodes
    are the smallest of their component.

    Each round hangs the larger neighbours of every node, then the node itself
    and its smaller neighbours, under the smallest neighbour.  Links only ever
    move to smaller ends, so hubs stay stars and long chains halve.  The work
    ends when a round changes nothing.
    """
    pairs = fixed(links.where("a <> b").select(F.greatest("a", "b").alias("node"),
                                               F.least("a", "b").alias("to")).distinct())
    before = None
    while (state := _state(pairs)) != before:
        before = state
        both = pairs.unionByName(pairs.select(F.col("to").alias("node"), F.col("node").alias("to")))
        lowest = both.groupBy("node").agg(F.min("to").alias("low")).withColumn("low", F.least("node", "low"))
        pairs = (both.join(lowest, "node").where("to > node")
                 .select(F.col("to").alias("node"), F.col("low").alias("to")).distinct())
        lowest = pairs.groupBy("node").agg(F.min("to").alias("low"))
        pairs = fixed(pairs.join(lowest, "node")
                      .select(F.explode(F.array(F.struct("node", F.col("low").alias("to")),
                                                F.struct(F.col("to").alias("node"), F.col("low").alias("to")))).alias("x"))
                      .select("x.*").where("node <> to").distinct())
    return pairs.select("node", F.col("to").alias("component"))


def _state(pairs: DataFrame) -> tuple:
    return tuple(pairs.agg(F.count("*"), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)"))).first())
