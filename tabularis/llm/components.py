"""Connected components of a link table, as repeated star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabularis.operators.persist import frozen


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from each linked node.

    ``links`` has two integer columns (any names), one row per undirected
    link; nulls and self-links are ignored.  Returns ``node`` and ``root``
    for every node that is not the smallest of its component.

    Each pass points all larger neighbours of a node to its smallest
    neighbour, then does the same among the smaller ones, which halves the
    depth at least; every pass is checkpointed in the shared folder.  Minima
    are aggregated before the shuffle, so a node with very many links does not
    gather them in one task.
    """
    a, b = links.columns
    star = frozen(
        links.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root"))
        .distinct()
    )
    state = _state(star)
    while True:
        both = star.unionByName(star.select(F.col("root").alias("node"), F.col("node").alias("root")))
        low = both.groupBy("node").agg(F.min("root").alias("low"))
        large = (
            both.join(low, "node")
            .where("root > node")
            .select(F.col("root").alias("node"), F.least("low", "node").alias("root"))
            .distinct()
        )
        low = large.groupBy("node").agg(F.min("root").alias("low"))
        small = (
            large.join(low, "node")
            .select(F.when(F.col("root") == F.col("low"), F.col("node")).otherwise(F.col("root")).alias("node"),
                    F.col("low").alias("root"))
            .where("node != root")
            .distinct()
        )
        star = frozen(small)
        before, state = state, _state(star)
        if state == before:
            return star


def _state(star: DataFrame) -> tuple:
    """Row count and order-free checksum: equal when no link has moved."""
    mixed = F.xxhash64("node", "root").cast("decimal(38,0)")
    return tuple(star.agg(F.count("*"), F.sum(mixed)).first())
