"""Even shards by consistent hashing with bounded loads.

Every shard has many places (virtual nodes) on a ring of hash values, and owns
the keys between each place and the one before it. A shard takes no more than
its load allows: keys that find it full go on clockwise to the next shard with
room. Shards therefore come out even, while most keys stay with their owner
when shards are added or removed.

Keys are counted in small cells of the ring. Only the totals between places,
as many as there are places, meet on the driver, which decides how many keys of
each stretch go where; rows find their shard and their slot from their rank on
the ring.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from squadstats.llm.rows import pack, unpack
from squadstats.llm.staging import stage

# The ring's places lie on a grid of so many steps; cells subdivide them further.
GRID_BITS = 16


def ring_places(shards: int, places_per_shard: int) -> list[tuple[int, int]]:
    """(grid step, shard) of all places in clockwise order, one to a step."""
    places: dict[int, int] = {}
    for shard in range(shards):
        for replica in range(places_per_shard):
            places.setdefault(xxh64_intdigest(f"{shard}/{replica}") >> (64 - GRID_BITS), shard)
    return sorted(places.items())


def divide(totals: list[int], owners: list[int], room: list[int]) -> list[list[tuple[int, int]]]:
    """How the keys of each stretch of the ring are divided: (shard, number of keys) in rank order.

    Owners take their own keys first, as far as they have room. What is left
    goes on clockwise, to every shard on the way that still has room.
    """
    room = list(room)
    parts: list[list[tuple[int, int]]] = []
    left = []
    for total, owner in zip(totals, owners):
        own = min(total, room[owner])
        room[owner] -= own
        parts.append([(owner, own)] if own else [])
        left.append(total - own)
    for i, rest in enumerate(left):
        step = i
        while rest:
            step = (step + 1) % len(owners)
            more = min(rest, room[owners[step]])
            if more:
                room[owners[step]] -= more
                parts[i].append((owners[step], more))
                rest -= more
    return parts


def assign_shards(
    docs: DataFrame,
    shards: int,
    key_column: str = "doc_id",
    slack: float = 0.0,
    places_per_shard: int = 128,
    rows_per_cell: int = 400,
) -> DataFrame:
    """``docs`` with ``shard`` (0 to ``shards`` - 1) and ``slot``, the row's gapless place in its shard.

    No shard takes more than its even part of the rows times ``1 + slack``.
    Without slack, numbers of rows differ by one at most; with more slack,
    fewer keys leave their owner. Null keys share one place on the ring, as do
    repeated ones. Columns ``shard`` and ``slot`` of ``docs`` are replaced. An
    empty table gives an empty result. ``docs`` is read twice.
    """
    spark = docs.sparkSession
    rows = docs.count()
    cell_bits = max(GRID_BITS, math.ceil(math.log2(max(1, rows / rows_per_cell))))
    keyed = pack(docs, key=F.col(f"`{key_column}`")).withColumn("position", F.xxhash64("key"))
    keyed = keyed.withColumn("cell", F.shiftrightunsigned("position", 64 - cell_bits))

    places = ring_places(shards, places_per_shard)
    owners = [shard for _, shard in places]
    # A stretch runs from behind one place up to the next; the first one also holds what follows the last place.
    ends = [step for step, _ in places]
    spans = [(0, 0, ends[0]), *((i, a + 1, b) for i, (a, b) in enumerate(zip(ends, ends[1:]), 1))]
    if ends[-1] + 1 < 1 << GRID_BITS:
        spans.append((0, ends[-1] + 1, (1 << GRID_BITS) - 1))
    steps = spark.createDataFrame(spans, "stretch int, first bigint, last bigint").select(
        "stretch", F.explode(F.sequence("first", "last")).alias("step")
    )
    counted = keyed.groupBy("cell").agg(F.count("*").alias("n"))
    cells = stage(
        counted.withColumn("step", F.shiftrightunsigned("cell", cell_bits - GRID_BITS)).join(F.broadcast(steps), "step"),
        "ring-cells",
    )

    found = {r["stretch"]: r["n"] for r in cells.groupBy("stretch").agg(F.sum("n").alias("n")).collect()}
    if slack:
        room = [math.ceil((1 + slack) * rows / shards)] * shards
    else:
        room = [rows // shards + (shard < rows % shards) for shard in range(shards)]
    filled = [0] * shards
    parts = []
    for stretch, division in enumerate(divide([found.get(i, 0) for i in range(len(owners))], owners, room)):
        rank, pieces = 0, []
        for shard, n in division:
            pieces.append((rank + n, shard, filled[shard] - rank))
            filled[shard] += n
            rank += n
        parts.append((stretch, pieces))
    division = spark.createDataFrame(parts, "stretch int, pieces array<struct<until: bigint, shard: int, shift: bigint>>")

    earlier = Window.partitionBy("stretch").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    ranked_cells = stage(
        cells.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
        .join(F.broadcast(division), "stretch")
        .select("cell", "before", "pieces"),
        "ring-ranks",
    )
    in_cell = Window.partitionBy("cell").orderBy("position", "key")
    ranked = keyed.join(ranked_cells, "cell").withColumn("rank", F.col("before") + F.row_number().over(in_cell) - 1)
    placed = ranked.withColumn("piece", F.filter("pieces", lambda p: F.col("rank") < p["until"])[0])
    return unpack(placed, shard=F.col("piece.shard"), slot=F.col("rank") + F.col("piece.shift"))
