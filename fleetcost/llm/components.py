"""Connected components of a link table, as a distributed union-find."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from fleetcost.llm.store import stored


def components(links: DataFrame) -> DataFrame:
    """The smallest reachable id (``root``) of every ``id`` that has a link.

    ``links`` has BIGINT columns ``a`` and ``b``. Each round hangs every node's
    larger neighbours, then its smaller ones, under the smallest of them, which
    at least halves the depth of the trees. Rounds end when nothing moves. Each
    is written to the shared folder, so a lost executor costs one round.
    """
    edges, state = _stored(_downward(links))
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        upper = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        upper = _downward(upper)
        lowest = upper.groupBy("a").agg(F.min("b").alias("low"))
        lower = upper.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        before = state
        edges, state = _stored(_downward(lower.unionByName(lowest.withColumnRenamed("low", "b"))))
        if state == before:
            break
    roots = edges.select(F.col("a").alias("id"), F.col("b").alias("root"))
    return roots.unionByName(edges.select(F.col("b").alias("id"), F.col("b").alias("root")).distinct())


def _downward(links: DataFrame) -> DataFrame:
    """Each link once, from the larger to the smaller id; none to itself."""
    return links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _stored(edges: DataFrame) -> tuple[DataFrame, dict]:
    """Stored links with their number and checksums, taken while they are written."""
    state = Observation()
    checksums = F.bit_xor(F.xxhash64("a", "b")).alias("down"), F.bit_xor(F.xxhash64("b", "a")).alias("up")
    return stored(edges.observe(state, F.count("*").alias("links"), *checksums), "components"), state.get
