"""Groups of documents whose word n-grams overlap by a given Jaccard share.

The join is exact.  It runs in four steps, none of which lists all pairs:

1. Documents with the same set of shingles form one class (a hash of the set).
2. Every class spreads its shingles over numbered segments and hashes each
   segment.  Two sets within the threshold differ in at most ``k`` shingles, so
   with more than ``k`` filled segments one segment is equal in both.  Classes
   that share no segment hash can't be linked.  If chance hits chain many classes
   to one large group, its members are hashed anew among themselves.
3. Classes that do are compared in tiles: a small group is one tile, a large
   one is cut by size band and hash.  In a tile, bitmap signatures bound the
   overlap from above by bit counts; only pairs that pass have their sorted
   shingle arrays intersected.  A pair that is connected already is skipped.
4. The links' connected components are the groups.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lading.llm.arrow_text import WHITESPACE, hash_words, mix, pieces, returning_memory, words
from lading.operators.components import connected_components
from lading.session import ship_package, stored

TILE_ROWS = 8192
SIZE_STEP = 1.5
#: Members of a group of more than ``TILE_ROWS`` are spread over so many tasks.
SALTS = 64


def shingle_sets(column: pa.Array, width: int) -> list[np.ndarray]:
    """Each text's distinct shingles as sorted 64-bit hashes.  Words are runs
    of non-space characters, A-Z lower-cased.  A text with fewer than ``width``
    words has one shingle, without words none."""
    distinct, codes, starts = words(column, WHITESPACE)
    hashed = hash_words(distinct)[codes]
    step = np.uint64(0x9E3779B97F4A7C15)
    joined = np.zeros(max(len(hashed) - width + 1, 0), np.uint64)
    for i in range(width):
        joined = joined * step + hashed[i:i + len(joined)]
    joined = mix(joined)
    out = []
    for a, b in zip(starts[:-1].tolist(), starts[1:].tolist(), strict=True):
        if b - a >= width:
            out.append(np.unique(joined[a:b - width + 1]))
        elif b > a:
            short = np.array([b - a], np.uint64)
            for h in hashed[a:b]:
                short = mix(short * step + h)
            out.append(short)
        else:
            out.append(np.zeros(0, np.uint64))
    return out


def set_id(values: np.ndarray) -> int | None:
    """A 64-bit hash of a set of shingles; null for the empty set."""
    if not len(values):
        return None
    total = mix(values + np.uint64(len(values))).sum(dtype=np.uint64)
    return int(mix(np.array([total])).view(np.int64)[0])


def _band_start(band: int) -> int:
    return math.ceil(SIZE_STEP ** band)


def _differing(size: int, band: int, percent: int) -> int:
    """In how many shingles a set of ``size`` may differ from a linked one
    within the band."""
    return (size + _band_start(band + 1) - 1) * (100 - percent) // (100 + percent)


@lru_cache
def _segments(band: int, percent: int) -> int:
    """So many segments that the band's largest and smallest sets both fill
    more of them than may differ."""
    least = -(-_band_start(band) * percent // 100)
    wanted = 1.1 * _differing(least, band, percent) + 2
    segments = 11 * _differing(_band_start(band + 1) - 1, band, percent) // 10 + 4
    while segments * (1 - math.exp(-least / segments)) < min(wanted, 0.95 * least):
        segments += 1 + segments // 16
    return segments


def segment_keys(values: np.ndarray, percent: int) -> np.ndarray:
    """Hashes of the segments of a set, such that any two different sets with
    a Jaccard share of ``percent`` or more have a hash in common.

    Segments are numbered per size band.  A set also takes part in the next
    band if a partner there could be linked with it.  If too few segments are
    filled to be sure of a common one, another spread is added: of two linked
    sets, the first to fill enough shares a segment with the other in that
    spread.

    One segment more than may differ is enough, and the fullest are taken: a
    segment of one or two shingles is often equal in texts that only share a
    common phrase.  Both sets order segments by what they hold, so of the set
    that stops at the fuller segment, one that is equal is taken by both.
    """
    n, out = len(values), []
    band = max(0, int(math.log(n, SIZE_STEP)) - 1)
    while _band_start(band + 1) <= n:
        band += 1
    while _band_start(band) * percent <= n * 100:
        differing, segments = _differing(n, band, percent), _segments(band, percent)
        filled, spread = 0, 0
        while 2 * _band_start(band + 1) * (100 - percent) >= 100 + percent and filled <= differing:
            spread += 1
            scattered = mix(values + np.uint64(spread * 1_000_003 + band))
            segment = scattered % np.uint64(segments)
            order = np.argsort(segment, kind="stable")
            segment = segment[order]
            heads = np.flatnonzero(np.concatenate([[True], segment[1:] != segment[:-1]]))
            sums = np.add.reduceat(mix(scattered[order]), heads)
            keys = mix(sums + segment[heads] * np.uint64(0x9E3779B97F4A7C15) + np.uint64(spread << 8 | band))
            fullest = np.lexsort((keys, -np.diff(heads, append=n)))
            out.append(keys[fullest[:differing + 1]])
            filled = len(heads)
        band += 1
    return np.concatenate(out) if out else np.zeros(0, np.uint64)


def _set_rows(width: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch, "text"):
                sets = shingle_sets(part["text"], width)
                yield pa.RecordBatch.from_arrays([
                    part["doc_id"], pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([set_id(s) for s in sets], pa.int64())], ["doc_id", "n_shingles", "set_id"])
    return rows


def _star(keys: np.ndarray, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(keys, nodes, edges)``: one node for each key, and edges from the
    key's other nodes to that one."""
    order = np.lexsort((nodes, keys))
    keys, nodes = keys[order], nodes[order]
    head = np.concatenate([[True], keys[1:] != keys[:-1]])[: len(keys)]
    lead = nodes[np.flatnonzero(head)[np.cumsum(head) - 1]]
    other = nodes != lead
    edges = np.unique(np.stack([nodes[other], lead[other]], 1), axis=0)
    return keys[head], nodes[head], edges


def _key_rows(width: int, percent: int, buckets: int, flush: int = 1_000_000):
    schema = pa.schema([("bucket", pa.int32()), ("keys", pa.binary()), ("nodes", pa.binary()),
                        ("edges", pa.binary())])

    def packed(keys: list, nodes: list) -> Iterator[pa.RecordBatch]:
        if not keys:
            return
        key, node, edges = _star(np.concatenate(keys), np.concatenate(nodes))
        bucket = (key % np.uint64(buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        key, node, cuts = key[order], node[order], np.searchsorted(bucket[order], np.arange(buckets + 1))
        at = np.linspace(0, len(edges), buckets + 1).astype(int)
        yield pa.RecordBatch.from_arrays([
            pa.array(range(buckets), pa.int32()),
            pa.array([key[a:b].tobytes() for a, b in zip(cuts, cuts[1:], strict=False)], pa.binary()),
            pa.array([node[a:b].tobytes() for a, b in zip(cuts, cuts[1:], strict=False)], pa.binary()),
            pa.array([edges[a:b].tobytes() for a, b in zip(at, at[1:], strict=False)], pa.binary()),
        ], schema=schema)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, nodes, held = [], [], 0
        for batch in batches:
            for part in pieces(batch, "text"):
                wanted = zip(*(part[c].to_pylist() for c in ("set_id", "salt")), strict=True)
                for (only, salt), values in zip(wanted, shingle_sets(part["text"], width), strict=True):
                    node = set_id(values)
                    if node is None or only not in (None, node):  # a repeated doc_id may bring in another text
                        continue
                    if len(own := segment_keys(mix(values ^ np.uint64(salt % 2**64)), percent)):
                        keys.append(own)
                        nodes.append(np.full(len(own), node, np.int64))
                        held += len(own)
                if held >= flush:
                    yield from packed(keys, nodes)
                    keys, nodes, held = [], [], 0
        yield from packed(keys, nodes)
    return rows


def _bucket_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    keys, nodes = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    edges = [np.zeros((0, 2), np.int64)]
    for batch in batches:
        for k, n, e in zip(*(batch[c].to_pylist() for c in ("keys", "nodes", "edges")), strict=True):
            keys.append(np.frombuffer(k, np.uint64))
            nodes.append(np.frombuffer(n, np.int64))
            edges.append(np.frombuffer(e, np.int64).reshape(-1, 2))
    edges.append(_star(np.concatenate(keys), np.concatenate(nodes))[2])
    found = np.unique(np.concatenate(edges), axis=0)
    yield pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], ["u", "v"])


def tile_links(ids: list[int], sets: list[np.ndarray], sides: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that connect what is connected within one tile.

    ``sides`` are 0 or 1; if both occur, only pairs across the sides count.
    """
    order = np.argsort([len(s) for s in sets], kind="stable")
    sets, sides = [sets[i] for i in order], sides[order]
    sizes = np.array([len(s) for s in sets])
    across = len(np.unique(sides)) > 1
    bits = 1 << int(np.clip(math.ceil(math.log2(2 * sizes[len(sizes) // 2] + 1)), 6, 14))
    maps = np.zeros((len(sets), bits), bool)
    for row, values in zip(maps, sets, strict=True):
        row[values & np.uint64(bits - 1)] = True
    maps = np.packbits(maps, axis=1).view(np.uint64)
    group, links = np.arange(len(sets)), []
    for i, own in enumerate(sets):
        end = np.searchsorted(sizes * percent, sizes[i] * 100, side="right")
        open_to = group[i + 1:end] != group[i]
        if across:
            open_to &= sides[i + 1:end] != sides[i]
        others = np.flatnonzero(open_to) + i + 1
        if not len(others):
            continue
        theirs = maps[others]
        lacking = np.bitwise_count(maps[i] & ~theirs).sum(1, dtype=np.int64)
        extra = np.bitwise_count(~maps[i] & theirs).sum(1, dtype=np.int64)
        most = np.minimum(sizes[i] - lacking, sizes[others] - extra)
        for j in others[(100 + percent) * most >= percent * (sizes[i] + sizes[others])].tolist():
            if group[j] != group[i]:
                at = np.minimum(np.searchsorted(sets[j], own), sizes[j] - 1)
                both = int((sets[j][at] == own).sum())
                if 100 * both >= percent * (sizes[i] + sizes[j] - both):
                    group[group == group[j]] = group[i]
                    links.append((ids[order[i]], ids[order[j]]))
    return links


def _tile_rows(width: int, percent: int):
    def links(sets: dict) -> pa.RecordBatch:
        found = []
        if len(sets) > 1:
            sides = np.array([side for _, side in sets])
            found = tile_links([i for i, _ in sets], list(sets.values()), sides, percent)
        return pa.RecordBatch.from_pylist([{"u": u, "v": v} for u, v in found],
                                          schema=pa.schema([("u", pa.int64()), ("v", pa.int64())]))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile, held = None, {}
        for batch in batches:
            for part in pieces(batch, "text"):
                keys = zip(*(part[c].to_pylist() for c in ("tile", "set_id", "side")), strict=True)
                for (t, i, side), values in zip(keys, shingle_sets(part["text"], width), strict=True):
                    if t != tile:
                        yield links(held)
                        tile, held = t, {}
                    if set_id(values) == i:  # a repeated doc_id may bring in another text
                        held[i, side] = values
        yield links(held)
    return rows


def _tiles(members: DataFrame, percent: int) -> DataFrame:
    """``members`` (set_id, doc_id, n_shingles, rough) with ``tiles``: the tiles
    that a class is compared in, each with its side."""
    # what is joined to the members of a large group comes in copies, one for each salt
    salts = F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt")
    salt = F.pmod(F.xxhash64("set_id"), F.lit(SALTS)).cast("int")
    large = members.groupBy("rough").agg(F.count("*").alias("all")).where(F.col("all") > TILE_ROWS)
    band = F.floor(F.log(F.col("n_shingles").cast("double")) / math.log(103 / percent))
    sized = members.withColumn("salt", salt).join(large.select("rough", F.lit(True).alias("large"), salts), ["rough", "salt"], "left")
    sized = sized.select("doc_id", "set_id", "rough", F.when(F.col("large"), band).otherwise(0).alias("band"),
                         F.when(F.col("large"), F.col("salt")).otherwise(0).alias("salt"), "large")
    counts = sized.groupBy("rough", "band").agg(
        F.ceil(F.count("*") / TILE_ROWS).cast("int").alias("parts"), F.first("large").alias("large"))
    up = counts.select("rough", (F.col("band") - 1).alias("band"), F.col("parts").alias("parts_up"))
    down = counts.select("rough", (F.col("band") + 1).alias("band"), F.col("parts").alias("parts_down"))
    own = F.pmod(F.xxhash64("set_id"), F.col("parts")).cast("int")

    def pairs(parts, tile):
        return F.when(F.coalesce(parts, F.lit(0)) > 0, F.transform(F.sequence(F.lit(0), parts - 1), tile)).otherwise(
            F.array().cast("array<struct<tile:string,side:int>>"))

    def name(*what):
        return F.concat_ws(".", F.col("rough"), *[w.cast("string") for w in what]).alias("tile")

    b, x = F.col("band"), F.col("part")
    beside = counts.join(up, ["rough", "band"], "left").join(down, ["rough", "band"], "left").withColumn(
        "salt", F.explode(F.sequence(F.lit(0), F.when(F.col("large"), SALTS - 1).otherwise(0)))).drop("large")
    return (beside.join(sized, ["rough", "band", "salt"]).withColumn("part", own)
            .select("doc_id", "set_id", F.concat(
                pairs(F.col("parts"), lambda y: F.struct(name(b, F.least(x, y), b, F.greatest(x, y)),
                                                         (x > y).cast("int").alias("side"))),
                pairs(F.col("parts_up"), lambda y: F.struct(name(b, x, b + 1, y), F.lit(0).alias("side"))),
                pairs(F.col("parts_down"), lambda y: F.struct(name(b - 1, y, b, x), F.lit(1).alias("side"))),
            ).alias("tiles")))


def _rough_groups(texts: DataFrame, width: int, percent: int) -> DataFrame:
    """``(set_id, rough)`` for every class that has a segment in common with another.
    ``texts`` have a ``salt``; only rows with the same one are compared.  With a
    ``set_id``, a row counts only if its text is of that class."""
    partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = texts.select("text", "set_id", "salt").mapInArrow(
        returning_memory(_key_rows(width, percent, 4 * partitions)), "bucket int, keys binary, nodes binary, edges binary")
    edges = keys.repartition(partitions, "bucket").mapInArrow(returning_memory(_bucket_edges), "u long, v long")
    return connected_components(edges).withColumnsRenamed({"node": "set_id", "component": "rough"})


def _split_large(docs: DataFrame, members: DataFrame, width: int, percent: int) -> DataFrame:
    """``members`` with large groups split where chance hits joined them.

    Linked classes share a segment however shingles are spread, unlinked ones
    rarely do so twice.  So a large group's members are spread anew, as long as that
    at least halves the number of classes in large groups."""
    spark, before, turn = docs.sparkSession, math.inf, 0
    while True:
        large = members.groupBy("rough").count().where(F.col("count") > TILE_ROWS).select("rough")
        crowded = members.join(F.broadcast(large), "rough")
        count = crowded.count()
        if not count or 2 * count > before:
            return members
        before, turn = count, turn + 1
        texts = docs.join(crowded.select("doc_id", "set_id", F.xxhash64("rough", F.lit(turn)).alias("salt")), "doc_id")
        again = _rough_groups(texts, width, percent).join(crowded.drop("rough"), "set_id").select(members.columns)
        members = stored(spark, members.join(F.broadcast(large), "rough", "left_anti").select(members.columns).union(again))


def similar_groups(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for every row of ``docs`` (doc_id,
    text).

    Two documents are linked if they share ``percent`` or more of all distinct
    shingles of ``width`` words that either has (70 at least); ``component_id`` is the
    smallest doc_id reachable over links.  A null, empty or blank text has no
    shingles and stays alone.  Rows without a doc_id get a null component and
    link nothing.  Repeated rows are kept.
    """
    if not 70 <= percent <= 100:
        raise ValueError("percent must be from 70 to 100")
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    width, percent = int(width), int(percent)
    sets = stored(spark, docs.mapInArrow(returning_memory(_set_rows(width)), "doc_id long, n_shingles long, set_id long"))
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rough = _rough_groups(docs.where("doc_id is not null").select(
        "text", F.lit(None).cast("long").alias("set_id"), F.lit(0).cast("long").alias("salt")), width, percent)
    classes = sets.where("set_id is not null").groupBy("set_id").agg(
        F.min("doc_id").alias("first_id"), F.max("n_shingles").alias("n_shingles"), F.count("*").alias("copies"))
    classes = stored(spark, classes)
    members = stored(spark, rough.join(classes, "set_id").select(
        "set_id", F.col("first_id").alias("doc_id"), "n_shingles", "rough"))
    members = _split_large(docs, members, width, percent)
    tiles = docs.join(_tiles(members, percent), "doc_id").select("set_id", "text", F.inline("tiles"))
    links = (tiles.repartition(partitions, "tile").sortWithinPartitions("tile")
             .mapInArrow(returning_memory(_tile_rows(width, percent)), "u long, v long"))
    linked = connected_components(links).withColumnRenamed("node", "set_id")
    named = linked.join(classes, "set_id").select("set_id", "component", "first_id")
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    groups = named.join(smallest, "component").select("set_id", "component_id")
    known = classes.where("copies > 1").join(groups, "set_id", "left_anti").select(
        "set_id", F.col("first_id").alias("component_id")).union(groups)
    return sets.join(known, "set_id", "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias(
            "component_id"))
