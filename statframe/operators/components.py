"""Connected components of a graph whose links are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statframe.session import ensure_checkpoint_dir


def _contract(links: DataFrame) -> DataFrame:
    """Hang every node, and what it is linked with, on the smallest node around it.

    First each node passes its larger neighbours to its smallest neighbour, then
    its smaller ones.  Both steps keep components whole and make them flatter.
    """
    both = links.unionByName(links.select(F.col("low").alias("node"), F.col("node").alias("low")))
    least = both.groupBy("node").agg(F.min("low").alias("least")).select("node", F.least("node", "least").alias("least"))
    larger = (both.join(least, "node").where(F.col("low") > F.col("node"))
              .select(F.col("low").alias("node"), F.col("least").alias("low")).distinct())
    least = larger.groupBy("node").agg(F.min("low").alias("least"))
    smaller = larger.join(least, "node")
    return (smaller.select(F.col("low").alias("node"), F.col("least").alias("low")).where("node > low")
            .unionByName(least.select("node", F.col("least").alias("low"))).distinct())


def connected_components(links: DataFrame) -> DataFrame:
    """From links (node, low) to each linked node's smallest reachable node, as (node, low).

    The smallest node of a component has no row, nor has a node without links.
    Each round ends in a checkpoint on shared storage.
    """
    ensure_checkpoint_dir(links.sparkSession)
    links = (links.select(F.greatest("node", "low").alias("node"), F.least("node", "low").alias("low"))
             .where("node > low").distinct())
    before = None
    while True:
        links = _contract(links).checkpoint()
        now = links.agg(F.count("*"), F.sum(F.xxhash64("node", "low").cast("decimal(38,0)"))).first()
        if now == before:
            return links
        before = now
