"""Near-duplicate vectors by an exact metric range join.

Vectors of unit length have a cosine of at least ``t`` exactly if they are no
further apart than ``sqrt(2 - 2 t)``. A few pivots divide the vectors into
cells, each vector belonging to its nearest pivot. By the triangle inequality,
a vector can only be that close to members of another cell if its distance to
that cell's pivot exceeds the distance to its own by at most twice the range;
it visits those cells and no others. Cells are then joined on their own.

A cell can hold any part of the data, so its members and its visitors are
dealt into blocks, and every pair of blocks is one task's work: products of
small matrices, tile by tile. Blocks return numbers of links and, instead of the
links, a few that connect the same vectors.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from squadstats.llm.components import connected_components
from squadstats.llm.rows import pack, unpack
from squadstats.llm.staging import stage

# Room for rounding in distances; cosines are compared exactly afterwards.
ROUNDING = 1e-6
# Rows of either side that are multiplied at once.
TILE_ROWS = 2_000


def unit_rows(vectors) -> np.ndarray:
    rows = np.stack([np.asarray(v, np.float64) for v in vectors])
    # The largest component first, so that squares neither overflow nor vanish.
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def smallest_reachable(close: np.ndarray, members: np.ndarray, visitors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest of the given numbers that each member and each visitor reaches by links inside the tile."""
    rows, columns = np.nonzero(close)
    if not len(rows):
        return members, visitors
    by_column = np.argsort(columns, kind="stable")
    row_starts = np.flatnonzero(np.diff(rows, prepend=-1))
    column_starts = np.flatnonzero(np.diff(columns[by_column], prepend=-1))
    linked_rows, linked_columns = rows[row_starts], columns[by_column][column_starts]
    members, visitors = members.copy(), visitors.copy()
    while True:
        least = np.minimum(members[linked_rows], np.minimum.reduceat(visitors[columns], row_starts))
        changed = (least != members[linked_rows]).any()
        members[linked_rows] = least
        least = np.minimum(visitors[linked_columns], np.minimum.reduceat(members[rows[by_column]], column_starts))
        changed |= (least != visitors[linked_columns]).any()
        visitors[linked_columns] = least
        if not changed:
            return members, visitors


def join_block(block: pd.DataFrame, least_cosine: float, tile_rows: int = TILE_ROWS) -> pd.DataFrame:
    """Links between the members and the visitors of one block.

    Gives every member's number of links, and pairs of nodes that connect what the
    links connect. Each vector carries the smallest node it has reached so far;
    where a tile lowers it, the old and the new one are a pair.
    """
    member = block["member"].to_numpy(bool)
    members, visitors = block[member], block[~member]
    if members.empty or visitors.empty:
        return pd.DataFrame({"node": [], "reaches": [], "links": []})
    rows, columns = unit_rows(members["vector"]), unit_rows(visitors["vector"])
    nodes, others = members["node"].to_numpy(np.int64), visitors["node"].to_numpy(np.int64)
    copies = visitors["copies"].to_numpy(np.float64)
    links, least, others_least, pairs = np.zeros(len(nodes)), nodes.copy(), others.copy(), []
    for i in range(0, len(nodes), tile_rows):
        mine = slice(i, i + tile_rows)
        for j in range(0, len(others), tile_rows):
            theirs = slice(j, j + tile_rows)
            close = rows[mine] @ columns[theirs].T >= least_cosine
            # A vector is as close to itself as can be, whatever rounding says.
            close |= nodes[mine, None] == others[None, theirs]
            links[mine] += close @ copies[theirs]
            before = np.concatenate([least[mine], others_least[theirs]])
            least[mine], others_least[theirs] = smallest_reachable(close, least[mine], others_least[theirs])
            after = np.concatenate([least[mine], others_least[theirs]])
            lowered = before != after
            pairs.append(np.unique(np.stack([before[lowered], after[lowered]]), axis=1))
    before, after = np.concatenate(pairs, axis=1)
    return pd.DataFrame(
        {
            "node": np.concatenate([nodes, before]),
            "reaches": np.concatenate([nodes, after]),
            "links": np.concatenate([links, np.zeros(len(before))]).astype(np.int64),
        }
    )


def link_vectors(
    vectors: DataFrame,
    least_cosine: float = 0.93,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
    pivots: int = 8,
    block_rows: int = 16_000,
) -> DataFrame:
    """``vectors`` with the struct ``links``: ``n_links`` and ``component_id``.

    Vectors link if their labels are equal and their cosine is at least
    ``least_cosine``. ``n_links`` counts the other vectors linked directly,
    ``component_id`` is the smallest id reachable. Rows with a null id, label
    or vector, a null or non-finite component, or only zeros link with
    nothing, nor do vectors of different lengths. Equal vectors are compared
    once. Ids are whole numbers; rows that share one are vectors of their own. More
    ``pivots`` pay for clustered data. Each vector is shuffled once for every
    ``block_rows`` vectors of the cells it visits. A column ``links`` of
    ``vectors`` is replaced; an empty table gives an empty one.
    """
    vector, spark = F.col(f"`{vector_column}`"), vectors.sparkSession
    rows = pack(vectors, id=F.col(f"`{id_column}`").cast("bigint"), label=F.col(f"`{label_column}`"), vector=vector)
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col("id").isNotNull() & F.col("label").isNotNull() & finite & F.exists("vector", lambda x: x != 0)
    usable = F.coalesce(usable, F.lit(False))
    different = rows.where(usable).groupBy("label", "vector").agg(F.min("id").alias("id"), F.count("*").alias("copies"))
    # The numbers hold from here on because they are read from the written table.
    classes = stage(different.withColumn("node", F.monotonically_increasing_id()), "vectors")
    chosen = classes.select("vector").orderBy(F.xxhash64("vector"), "vector").limit(pivots).collect()
    centres: dict[int, list] = {}
    for row in chosen:
        centres.setdefault(len(row["vector"]), []).append(row["vector"])
    shared = spark.sparkContext.broadcast({length: unit_rows(found) for length, found in centres.items()})
    reach = 2 * math.sqrt(max(0.0, 2 - 2 * least_cosine)) + ROUNDING

    @F.pandas_udf("own int, visits array<int>")
    def cells(found: pd.Series) -> pd.DataFrame:
        own, visits = np.zeros(len(found), np.int32), [[0]] * len(found)
        lengths = found.map(len).to_numpy()
        for length, near in shared.value.items():
            at = np.flatnonzero(lengths == length)
            if len(at):
                distance = np.sqrt(np.maximum(0.0, 2 - 2 * unit_rows(found.iloc[at]) @ near.T))
                own[at] = distance.argmin(axis=1)
                for i, row in zip(at, distance <= distance.min(axis=1, keepdims=True) + reach):
                    visits[i] = np.flatnonzero(row).tolist()
        return pd.DataFrame({"own": own, "visits": visits})

    placed = classes.withColumn("cell", cells("vector")).select("*", F.size("vector").alias("length"), "cell.*").drop("cell")
    placed = stage(placed, "cells")
    key = ["label", "length", "own"]
    members = placed.groupBy(*key).agg(F.ceil(F.count("*") / block_rows).alias("member_blocks"))
    arrivals = placed.select("label", "length", F.explode("visits").alias("own")).groupBy(*key).count()
    blocks = stage(
        members.join(arrivals, key).select(*key, "member_blocks", F.ceil(F.col("count") / block_rows).alias("visitor_blocks")),
        "blocks",
    )

    def dealt(found: DataFrame, member: bool) -> DataFrame:
        """One side of every cell: each vector in one of its side's blocks, for every block of the other side."""
        mine, others = ("member_blocks", "visitor_blocks") if member else ("visitor_blocks", "member_blocks")
        block = F.pmod(F.xxhash64("node"), F.col(mine)).alias("mine")
        each = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(others) - 1)).alias("theirs")
        sides = ["mine", "theirs"] if member else ["theirs", "mine"]
        return (
            found.join(blocks, key)
            .select(*key, "node", "copies", "vector", block, each)
            .select(*key, *(F.col(s).alias(n) for s, n in zip(sides, ["i", "j"])), "node", "copies", "vector", F.lit(member).alias("member"))
        )

    both = dealt(placed, True).unionByName(dealt(placed.withColumn("own", F.explode("visits")), False))
    joined = stage(
        both.groupBy(*key, "i", "j").applyInPandas(
            lambda block: join_block(block, least_cosine), "node bigint, reaches bigint, links bigint"
        ),
        "links",
    )
    components = connected_components(joined.select("node", "reaches")).withColumnRenamed("node", "linked_node")
    linked = joined.groupBy("node").agg(F.sum("links").alias("links"))
    grouped = stage(
        classes.join(linked, "node")
        .join(components, F.col("node") == F.col("linked_node"), "left")
        .select("label", "vector", "id", "links", F.coalesce("component", "node").alias("group")),
        "linked-vectors",
    )
    smallest = grouped.groupBy("group").agg(F.min("id").alias("component_id"))
    found = grouped.join(smallest, "group").select(
        F.col("label").alias("of_label"),
        F.col("vector").alias("of_vector"),
        (F.col("links") - 1).alias("n_links"),
        "component_id",
    )
    rows = rows.withColumn("usable", usable)
    result = rows.join(
        found, F.col("usable") & (F.col("label") == F.col("of_label")) & (F.col("vector") == F.col("of_vector")), "left"
    )
    links = F.struct(
        F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "id").alias("component_id")
    )
    return unpack(result, links=links)
