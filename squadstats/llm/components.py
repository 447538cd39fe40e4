"""Connected components of a link table, by alternating star contractions.

Each round points the larger neighbours of every node at its smallest
neighbour, then does the same for the smaller ones. Only minima are
aggregated and only single links are joined, so a hub with very many links is
never gathered in one task. The number of rounds grows with the logarithm of
the longest chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from squadstats.llm.staging import ensure_checkpoint_dir


def _fingerprint(links: DataFrame) -> tuple:
    row = links.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "component"))).first()
    return tuple(row)


def connected_components(links: DataFrame) -> DataFrame:
    """``node``, ``component`` for every node that has a link to another one.

    ``links`` holds two bigint columns in any order and direction; repeats and
    self links are harmless, rows with a null end are ignored. ``component``
    is the smallest node reachable. An empty table gives an empty result.
    Nodes equal to their component are not listed.
    """
    ensure_checkpoint_dir(links.sparkSession)
    a, b = (F.col(f"`{c}`") for c in links.columns[:2])
    stars = (
        links.where(a != b)
        .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("component"))
        .distinct()
        .checkpoint()
    )
    seen = _fingerprint(stars)
    while seen[0]:
        both = stars.unionByName(stars.select(F.col("component").alias("node"), F.col("node").alias("component")))
        least = both.groupBy("node").agg(F.min("component").alias("least"))
        larger = (
            both.join(least, "node")
            .where("component > node")
            .select(F.col("component").alias("node"), F.least("node", "least").alias("component"))
            .distinct()
        )
        least = larger.groupBy("node").agg(F.min("component").alias("least"))
        stars = (
            larger.join(least, "node")
            .where("component != least")
            .select(F.col("component").alias("node"), F.col("least").alias("component"))
            .unionByName(least.withColumnRenamed("least", "component"))
            .distinct()
            .checkpoint()
        )
        now = _fingerprint(stars)
        if now == seen:
            break
        seen = now
    return stars
