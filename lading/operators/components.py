"""Connected components of a graph held as an edge table.

Each round points every node at the smallest neighbour it knows and hands its
other neighbours on to that one, first for larger neighbours, then for smaller
ones.  Distances shrink by a factor every round, so long chains settle in a few
rounds, and no node ever gathers its neighbours in one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lading.session import stored

#: The neighbours of one node are spread over so many groups.
SPREAD = 32
#: Links written to one file.
FILE_LINKS = 500_000


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node on an edge between two different
    nodes; ``component`` is the smallest node it is connected with.

    ``edges`` has two columns of one orderable type.  Rows with a null or with
    equal ends are ignored, repeated rows count once.
    """
    spark = edges.sparkSession
    a, b = edges.columns
    links = edges.where(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct()
    links, before = stored(spark, links), None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        # few links fit few files; a file for each shuffle partition would cost more than they hold
        files = 1 + state[0] // FILE_LINKS
        links = stored(spark, _to_smallest(_to_smallest(links, larger=True), larger=False).coalesce(files))
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        links.select("v", "v").distinct())


def _to_smallest(links: DataFrame, larger: bool) -> DataFrame:
    """Join each node's larger (or smaller) neighbours to its smallest one."""
    around = links.union(links.select("v", "u")) if larger else links
    around = around.withColumn("part", F.pmod(F.xxhash64("v"), F.lit(SPREAD)))
    # each part of a node's neighbours learns the smallest of all parts
    least = around.groupBy("u", "part").agg(F.min("v").alias("m")).select(
        F.col("u").alias("at"), F.col("part").alias("own"),
        F.least("u", F.min("m").over(Window.partitionBy("u"))).alias("m"))
    moved = around.join(least, (F.col("u") == F.col("at")) & (F.col("part") == F.col("own")))
    if larger:
        moved = moved.where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v"))
    else:
        moved = moved.select(F.col("v").alias("u"), F.col("m").alias("v")).union(
            least.select("at", "m"))
    return moved.where(F.col("u") != F.col("v")).distinct()
