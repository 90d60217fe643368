"""Shards from a consistent-hash ring with bounded loads.

Every shard owns many points on a ring of cells; a row belongs to the next
point clockwise from the hash of its key.  A shard takes no more rows than its
share: what finds it full goes on clockwise to the next shard with room.  So
loads are even, and when shards are added most rows stay where they are.

Rows are counted by cell first.  Only these counts, whose number is fixed, are
walked through on the driver; the rows get their places in Spark.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CELLS = 1 << 14
POINTS = 128


def ring(shards: int, points: int = POINTS) -> list[tuple[int, int]]:
    """The sorted ``(cell, shard)`` points.  A shard's points don't depend on
    how many others there are."""
    return sorted((int.from_bytes(hashlib.sha256(f"{s}/{p}".encode()).digest()[:8], "big") % CELLS, s)
                  for s in range(shards) for p in range(points))


def places(counts: dict[int, int], shards: int, spare: float = 0.0) -> list[tuple[int, int, int, int, int]]:
    """``(cell, first, last, shard, slot)``: rows ``first`` to ``last`` of a cell
    go to ``shard``, in slots from ``slot`` on.

    Each shard has room for its even share and ``spare`` of it more.  Without
    spare room, shard sizes differ by one row at most."""
    total, points = sum(counts.values()), ring(shards)
    room = [total // shards + (s < total % shards) for s in range(shards)]
    room = [r + int(r * spare) for r in room]
    used, out, over = [0] * shards, [], []

    def take(cell: int, first: int, n: int, shard: int) -> int:
        n = min(n, room[shard] - used[shard])
        if n > 0:
            out.append((cell, first, first + n - 1, shard, used[shard]))
            used[shard] += n
        return max(n, 0)

    starts = [c for c, _ in points]
    for cell, n in sorted(counts.items()):
        at = bisect_left(starts, cell) % len(points)
        taken = take(cell, 1, n, points[at][1])
        if taken < n:
            over.append((cell, 1 + taken, n - taken, at))
    for cell, first, n, at in over:
        while n:
            at = (at + 1) % len(points)
            taken = take(cell, first, n, points[at][1])
            first, n = first + taken, n - taken
    return out


def assign_shards(rows: DataFrame, key: Column, shards: int, spare: float = 0.0) -> DataFrame:
    """``rows`` with ``shard`` (0 to ``shards`` - 1) and ``slot``, which counts a
    shard's rows from 0 without gaps.

    Rows with equal keys start from the same cell, in an order that their other
    columns settle.  Rows with a null key are spread by their other columns.
    Existing columns of the two names are replaced.
    """
    spark, rows = rows.sparkSession, rows.drop("shard", "slot")
    others = F.xxhash64(*[F.col(f"`{c}`") for c in rows.columns])
    hashed = F.when(key.isNull(), others).otherwise(F.xxhash64(key))
    celled = rows.withColumns({"_cell": F.pmod(hashed, F.lit(CELLS)).cast("int"), "_hash": hashed, "_rest": others})
    counts = {r["_cell"]: r["count"] for r in celled.groupBy("_cell").count().collect()}
    found = spark.createDataFrame(places(counts, shards, spare),
                                  "_in int, _first long, _last long, shard int, _slot long")
    order = Window.partitionBy("_cell").orderBy("_hash", "_rest")
    numbered = celled.withColumn("_rank", F.row_number().over(order))
    # at most a row for each cell and for each time a shard becomes full
    return numbered.join(F.broadcast(found), (F.col("_cell") == F.col("_in")) & F.col("_rank").between(
        F.col("_first"), F.col("_last"))).select(
        *[f"`{c}`" for c in rows.columns], "shard", (F.col("_slot") + F.col("_rank") - F.col("_first")).alias("slot"))
