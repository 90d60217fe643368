"""Near-duplicate texts and carrier identity clusters.

Near duplicates: files with the same set of 5-token shingles form a class.
Every class gets ``bands * rows`` minimum hashes of its shingles (MinHash), and
classes that agree on a whole band share a bucket.  All pairs in a bucket are
compared with the exact Jaccard similarity of their shingle sets.  Large buckets
are cut into tiles, each of which compares two parts, so no task gets a whole one.

Carrier clusters are the connected components of the graph linking MC
numbers to shared name and phone keys, found by min-label propagation with
DataFrame joins and aggregations until no label changes; lineage is cut
with reliable checkpoints every iteration.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lading.functions.regex import S
from lading.functions.text import normalize_text
from lading.operators.analytics import text_key
from lading.plans.template import FREIGHT, Template
from lading.operators.components import connected_components
from lading.session import ship_package, stored

SHINGLE_TOKENS = 5
TILE_ROWS = 1024
#: Shingle sets that are hashed together.
HASHED_ROWS = 512


def _runs_of(k: int):
    """The sorted distinct hashes of every run of ``k`` hashed tokens, for ``mapInArrow``."""
    def runs(tokens: pa.ListArray) -> pa.ListArray:
        sizes, hashes = pc.list_value_length(tokens).to_numpy(), tokens.flatten().to_numpy().view(np.uint64)
        n, odd = len(hashes) - k + 1, np.uint64(0x9E3779B97F4A7C15)
        mixed = np.zeros(n, np.uint64)
        for j in range(k):
            mixed = (mixed ^ hashes[j:j + n]) * odd
            mixed ^= mixed >> np.uint64(32)
        sets = [np.unique(mixed[end - size:end - k + 1]) for size, end in zip(sizes, np.cumsum(sizes), strict=True)]
        return pa.ListArray.from_arrays(np.cumsum([0, *map(len, sets)]).astype(np.int32), np.concatenate(sets).view(np.int64))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pc.fill_null(pc.greater_equal(pc.list_value_length(batch["tokens"]), k), False))
            for at in range(0, batch.num_rows, HASHED_ROWS):
                part = batch.slice(at, HASHED_ROWS)
                yield pa.RecordBatch.from_arrays([part["source_file"], runs(part["tokens"])], ["source_file", "shingles"])
    return run


def shingle_sets(texts: DataFrame, template: Template = FREIGHT, k: int = SHINGLE_TOKENS) -> DataFrame:
    """``(source_file, shingles)``: sorted distinct 64-bit hashes of every run of
    ``k`` whitespace-separated tokens of the normalized text; files with
    fewer than ``k`` tokens are left out."""
    ship_package(texts.sparkSession)
    norm = normalize_text(F.col("text"), template.label_rewrites)
    tokens = F.transform(F.split(norm, f"{S}+"), lambda x: F.xxhash64(x))
    # short files are left out there: a condition here would clean every text twice
    return texts.select("source_file", tokens.alias("tokens")).mapInArrow(
        _runs_of(k), "source_file string, shingles array<long>")


def _least_hashes(bands: int, rows: int):
    """Band keys of Arrow batches with ``shingles``, for ``mapInArrow``."""
    # a shingle is a hash already: an odd factor each puts them in another order
    factors = np.random.default_rng(1).integers(0, 1 << 63, (bands, rows), np.uint64) * np.uint64(2) + np.uint64(1)

    def keys_of(shingles: pa.ListArray) -> pa.ListArray:
        sizes = pc.list_value_length(shingles).to_numpy()
        hashes, starts = shingles.flatten().to_numpy().view(np.uint64), np.cumsum(sizes) - sizes
        keys = np.zeros((len(shingles), bands), np.uint64)
        for band, own in enumerate(factors):
            for factor in own:
                keys[:, band] = (keys[:, band] ^ np.minimum.reduceat(hashes * factor, starts)) * own[0]
                keys[:, band] ^= keys[:, band] >> np.uint64(32)
        return pa.ListArray.from_arrays(np.arange(0, keys.size + 1, bands, np.int32), keys.view(np.int64).ravel())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, HASHED_ROWS):
                part = batch.slice(at, HASHED_ROWS)
                yield pa.RecordBatch.from_arrays([*part.columns, keys_of(part["shingles"])], [*part.schema.names, "keys"])
    return run


def with_band_keys(sets: DataFrame, bands: int, rows: int) -> DataFrame:
    """``(set_id, shingles, keys)``: MinHash signatures of the column ``shingles``,
    hashed by band.  Sets must not be empty.  Nothing is shuffled."""
    ship_package(sets.sparkSession)
    return sets.select("set_id", "shingles").mapInArrow(
        _least_hashes(bands, rows), "set_id long, shingles array<long>, keys array<long>")


def _tiled(members: DataFrame, bucket: list[str], item: str) -> DataFrame:
    """``members`` with ``part``, ``x`` and ``y``: one row for each tile of its
    bucket that a member takes part in.  Tile (x, y) compares parts x and y;
    members without a partner are left out."""
    parts = members.groupBy(*bucket).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(
        *bucket, F.ceil(F.col("n") / TILE_ROWS).cast("int").alias("parts"))
    own = members.join(parts, bucket).withColumn("part", F.pmod(F.xxhash64(item), F.col("parts")).cast("int"))
    return own.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).select(
        *members.columns, "part", F.least("part", "other").alias("x"), F.greatest("part", "other").alias("y"))


def _tile_pairs(tiled: DataFrame, bucket: list[str], item: str) -> DataFrame:
    """Every pair of a bucket's members once, as columns ``a`` and ``b``."""
    rest = [c for c in tiled.columns if c not in (*bucket, "x", "y")]
    a, b = (tiled.select(*bucket, "x", "y", F.struct(*rest).alias(side)) for side in "ab")
    return a.join(b, [*bucket, "x", "y"]).where(
        ((F.col("x") < F.col("y")) & (F.col("a.part") < F.col("b.part")))
        | ((F.col("x") == F.col("y")) & (F.col(f"a.{item}") < F.col(f"b.{item}"))))


def similar_classes(texts: DataFrame, threshold: float = 0.9, bands: int = 12, rows: int = 10,
                    template: Template = FREIGHT) -> tuple[DataFrame, DataFrame]:
    """``(source_file, set_id)``, the class of every file, and ``(set_a, set_b,
    jaccard)``, the pairs of different classes that are at least ``threshold``
    alike.  Both stay small where many files are copies of each other."""
    spark = texts.sparkSession
    sets = stored(spark, shingle_sets(texts, template).withColumn("set_id", F.xxhash64("shingles")))
    members = sets.select("source_file", "set_id").distinct()
    classes = stored(spark, with_band_keys(sets.dropDuplicates(["set_id"]), bands, rows))
    buckets = classes.select("set_id", "keys", F.posexplode("keys").alias("band", "key"))
    tiled = _tiled(buckets, ["band", "key"], "set_id").join(classes.select("set_id", "shingles"), "set_id")
    # a pair counts in the first band that it shares
    shared = F.array_position(F.zip_with("a.keys", "b.keys", lambda a, b: a == b), True) == F.col("band") + 1
    both = F.size(F.array_intersect("a.shingles", "b.shingles"))
    jaccard = both / (F.size("a.shingles") + F.size("b.shingles") - both)
    links = _tile_pairs(tiled, ["band", "key"], "set_id").where(shared).select(
        F.col("a.set_id").alias("set_a"), F.col("b.set_id").alias("set_b"), jaccard.cast("double").alias("jaccard"))
    return members, links.where(F.col("jaccard") >= threshold)


def near_duplicate_texts(texts: DataFrame, threshold: float = 0.9, bands: int = 12,
                         rows: int = 10, template: Template = FREIGHT) -> DataFrame:
    """Pairs ``(file_a, file_b, jaccard)`` with ``file_a < file_b`` whose
    shingle Jaccard similarity is at least ``threshold``.

    With 12 bands of 10 hashes a pair at similarity 0.9 is found with
    probability 0.994, and copies always.  ``m`` copies are ``m * (m - 1) / 2``
    pairs; ``similar_classes`` tells the same in fewer rows.
    """
    members, links = similar_classes(texts, threshold, bands, rows, template)
    members = stored(texts.sparkSession, members)
    copies = _tile_pairs(_tiled(members, ["set_id"], "source_file"), ["set_id"], "source_file").select(
        F.col("a.source_file").alias("f"), F.col("b.source_file").alias("g"), F.lit(1.0).alias("jaccard"))
    # the second class comes in parts, so that two large classes meet in several tasks
    sizes = members.groupBy("set_id").agg(F.ceil(F.count(F.lit(1)) / TILE_ROWS).cast("int").alias("parts"))
    parted = members.join(sizes, "set_id").select(
        F.col("set_id").alias("set_b"), F.col("source_file").alias("g"),
        F.pmod(F.xxhash64("source_file"), F.col("parts")).cast("int").alias("part"))
    across = (links.join(sizes.withColumnRenamed("set_id", "set_b"), "set_b")
              .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
              .join(members.select(F.col("set_id").alias("set_a"), F.col("source_file").alias("f")), "set_a")
              .join(parted, ["set_b", "part"]).where("f != g").select("f", "g", "jaccard"))
    return copies.union(across).select(F.least("f", "g").alias("file_a"), F.greatest("f", "g").alias("file_b"), "jaccard")


def carrier_links(records: DataFrame) -> DataFrame:
    """``(carrier_mc, key)`` edges: a normalized name key and a 10-digit phone
    key per record with an MC number."""
    rec = records.where(F.col("carrier_mc") != "")
    name = text_key(F.col("carrier_name"))
    phone = F.regexp_replace(F.col("carrier_phone"), r"[^\p{Nd}]", "")
    keys = F.array(
        F.when(name != "", F.concat(F.lit("name:"), name)),
        F.when(F.length(phone) == 10, F.concat(F.lit("phone:"), phone)),
    )
    edges = rec.select("carrier_mc", F.explode(keys).alias("key")).where(F.col("key").isNotNull())
    return edges.distinct()


def carrier_identity_clusters(records: DataFrame) -> DataFrame:
    """``(carrier_mc, cluster_id, cluster_size)``: MC numbers linked through
    shared keys, over any number of links; the cluster id is its smallest MC."""
    # the condition comes after storing: before, it would repeat the extraction
    rows = stored(records.sparkSession, records.select("carrier_mc", "carrier_name", "carrier_phone").distinct()).where(
        "carrier_mc != ''")
    keys = carrier_links(rows)
    first = keys.groupBy("key").agg(F.min("carrier_mc").alias("first_mc"))
    found = connected_components(keys.join(first, "key").select("carrier_mc", "first_mc"))
    labels = rows.select("carrier_mc").distinct().join(
        found.withColumnRenamed("node", "carrier_mc"), "carrier_mc", "left").select(
        "carrier_mc", F.coalesce("component", "carrier_mc").alias("cluster_id"))
    sizes = labels.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "cluster_id").select("carrier_mc", "cluster_id", "cluster_size")
