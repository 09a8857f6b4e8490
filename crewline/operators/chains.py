"""Following links from row to row in few rounds, however long the chains are."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crewline.operators.columns import require_columns
from crewline.session import written


def follow_links(links: DataFrame, node: str, following: str) -> DataFrame:
    """Where each chain of ``links`` leads: ``node``, ``last``, ``steps`` and ``ring``.

    Each node is a whole number and has one row; ``following`` is another node, or null at the end of a chain. No
    node may follow two others. In a ring ``last`` is the ring's smallest node, and ``steps`` its length.

    Every round joins each node with the one that it has reached so far, which doubles the steps taken, so a
    chain of a thousand nodes takes ten rounds.
    """
    require_columns(links, [node, following])
    ends = F.col(following).isNull()
    at = written(links.select(F.col(node).alias("node"), F.coalesce(following, node).alias("at"), F.when(ends, 0).otherwise(1).cast("long").alias("steps"),
                              ends.alias("ended"), F.least(node, following).alias("low")), "links")
    before = None
    while True:
        # Each round more nodes reach an end, or the smallest node of their ring.
        state = at.agg(F.count_if(~F.col("ended")), F.sum(F.when(~F.col("ended"), F.col("low")).cast("decimal(38,0)"))).first()
        if state[0] == 0 or state == before:
            break
        before = state
        reached = at.select(*[F.col(c).alias(f"r_{c}") for c in at.columns])
        at = written(at.join(reached, F.col("at") == F.col("r_node")).select(
            "node", F.col("r_at").alias("at"), (F.col("steps") + F.col("r_steps")).alias("steps"), F.col("r_ended").alias("ended"),
            F.least("low", "r_low").alias("low")), "links")
    rings = at.where(~F.col("ended")).groupBy(F.col("low").alias("ring_low")).agg(F.count(F.lit(1)).alias("size"))
    return at.join(rings, (F.col("low") == F.col("ring_low")) & ~F.col("ended"), "left").select(
        F.col("node").alias(node), F.when(F.col("ended"), F.col("at")).otherwise(F.col("low")).alias("last"),
        F.coalesce("size", "steps").alias("steps"), (~F.col("ended")).alias("ring"))
