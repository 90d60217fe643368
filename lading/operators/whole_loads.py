"""One complete record per load, and reports that need it.

A load is confirmed by several files: the original, copies and revisions.  Its
record takes each group of fields from the newest file that has any of them.  All
picks are part of one aggregation that merges inside tasks, so a load or carrier with
very many files needs neither a window over them nor a join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lading.functions.fields import STOP_ATTRS, empty_stop
from lading.operators.analytics import newest_first
from lading.operators.extract import BROKER_FIELDS, CARRIER_FIELDS, STOP_COLUMNS

NUMBER = "loadConfirmationNumber"
#: Fields that one file gives together, so that values of two files never mix.
GROUPS = (BROKER_FIELDS, ("totalCarrierPay",), CARRIER_FIELDS, STOP_COLUMNS[:3], STOP_COLUMNS[3:])


def _filled(fields: tuple[str, ...]) -> Column:
    values = [F.col(f"{f}.{a}") for f in fields for a in STOP_ATTRS] if fields[0] in STOP_COLUMNS else map(F.col, fields)
    return F.concat_ws("", *values) != ""


def best_record_per_load(records: DataFrame, stop_attrs: tuple[str, ...] = STOP_ATTRS) -> DataFrame:
    """One record for each distinct, non-empty load number, with ``n_files``.

    ``records`` are extracted loads with their ``modification_time``.  Each of five
    groups (broker, pay, carrier, pickups, deliveries) comes whole from the newest
    file with any field of it, ties from the lowest ``source_file``.  Stops come with
    ``stop_attrs``; a report that needs few of them moves and sorts only these.
    """
    def part(field: str) -> Column:
        return F.struct(*[F.col(f"{field}.{a}") for a in stop_attrs]).alias(field) if field in STOP_COLUMNS else F.col(field)

    no_stop = F.struct(*[empty_stop()[a].alias(a) for a in stop_attrs])
    picks = [F.min_by(F.struct(*map(part, fields)), F.when(_filled(fields), newest_first())).alias(f"g{i}")
             for i, fields in enumerate(GROUPS)]
    # the condition is put on an aggregate: put on the key, it would move before the
    # extraction and clean every text twice
    best = records.groupBy(NUMBER).agg(F.max(NUMBER).alias("number"), F.count(F.lit(1)).alias("n_files"), *picks)
    fields = [F.coalesce(F.col(f"g{i}.{f}"), no_stop if f in STOP_COLUMNS else F.lit("")).alias(f)
              for i, group in enumerate(GROUPS) for f in group]
    return best.where("number != ''").select(NUMBER, "n_files", *fields)


def _extreme(kind: str, field: str, pick) -> Column:
    """The earliest or latest non-empty time of a kind's three stops."""
    times = F.array(*[F.col(f"{kind}_{i}.{field}") for i in (1, 2, 3)])
    return pick(F.filter(times, lambda t: t != ""))


def carrier_peak_loads(loads: DataFrame) -> DataFrame:
    """The most loads that each carrier had under way at the same moment, and the
    first such moment.

    A load is under way from its earliest pickup start to its latest delivery
    end, both included.  Starts and ends are counted per carrier and moment, then
    summed up day by day: days of one carrier are separate groups that only
    need the number of loads still open from the days before.
    """
    spans = loads.select("carrier_mc", _extreme("pickup", "start_datetime", F.array_min).alias("start"),
                         _extreme("delivery", "end_datetime", F.array_max).alias("end"))
    spans = spans.where("carrier_mc != '' and start <= end")
    moments = spans.select("carrier_mc", F.inline(F.array(
        F.struct(F.col("start").alias("at"), F.lit(1).alias("starts"), F.lit(0).alias("ends")),
        F.struct(F.col("end").alias("at"), F.lit(0).alias("starts"), F.lit(1).alias("ends")))))
    moments = moments.groupBy("carrier_mc", "at").agg(F.sum("starts").alias("starts"), F.sum("ends").alias("ends"))
    moments = moments.withColumn("day", F.substring("at", 1, 10))
    before = Window.partitionBy("carrier_mc").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = moments.groupBy("carrier_mc", "day").agg(F.sum(F.col("starts") - F.col("ends")).alias("change"))
    days = days.select("carrier_mc", "day", F.coalesce(F.sum("change").over(before), F.lit(0)).alias("open"))
    until = Window.partitionBy("carrier_mc", "day").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    # loads that end at a moment are still under way then
    now = F.sum(F.col("starts") - F.col("ends")).over(until) + F.col("ends")
    busy = moments.withColumn("now", now).join(days, ["carrier_mc", "day"]).withColumn("loads", F.col("open") + F.col("now"))
    return busy.groupBy("carrier_mc").agg(
        F.sum("starts").alias("n_loads"), F.max("loads").alias("peak_loads"),
        F.min_by("at", F.struct(-F.col("loads"), "at")).alias("peak_at"))


def load_ends(loads: DataFrame) -> DataFrame:
    """Where and when every load starts and ends: ``start`` and ``start_state`` of its
    earliest pickup, ``end`` and ``end_state`` of its latest delivery.  Stops without
    a time don't count; what is missing is null."""
    def stop(kind: str, field: str, pick) -> Column:
        stops = F.array(*[F.struct(F.col(f"{kind}_{i}.{field}").alias("at"), F.lit(i), F.upper(f"{kind}_{i}.state").alias("state"))
                          for i in (1, 2, 3)])
        return pick(F.filter(stops, lambda s: s["at"] != ""))

    ends = loads.select(NUMBER, stop("pickup", "start_datetime", F.array_min).alias("a"),
                        stop("delivery", "end_datetime", F.array_max).alias("b"))
    return ends.select(NUMBER, F.col("a.at").alias("start"), F.col("a.state").alias("start_state"),
                       F.col("b.at").alias("end"), F.col("b.state").alias("end_state"))


def follow_on_loads(ends: DataFrame, days: int = 2) -> DataFrame:
    """How many other loads start in the state where a load ends, at most ``days``
    later, and which of them starts first.  ``ends`` come from :func:`load_ends`.

    Loads are never paired.  Those that start in one state at one moment are counted
    first, and ends are looked up once per state and moment, so the join compares
    the minutes of a few days, however many loads there are.
    """
    starts = ends.where("start_state != ''").select(F.col("start_state").alias("state"), F.col("start").alias("at"), NUMBER)
    # a load may be the first to follow itself, so the second is needed, too
    rank = F.row_number().over(Window.partitionBy("state", "at").orderBy(NUMBER))
    first = starts.withColumn("rank", rank).where("rank <= 2").groupBy("state", "at").agg(
        F.array_sort(F.collect_list(F.struct("at", NUMBER))).alias("first"))
    then = F.lead("first").over(Window.partitionBy("state").orderBy("at"))
    moments = starts.groupBy("state", "at").agg(F.count(F.lit(1)).alias("n")).join(first, ["state", "at"]).select(
        "state", "at", "n", F.when(then.isNull(), F.col("first")).otherwise(F.concat("first", then)).alias("first"),
        F.substring("at", 1, 10).alias("day"))

    until = F.date_format(F.col("end").try_cast("timestamp_ntz") + F.expr(f"interval {days} days"), "yyyy-MM-dd'T'HH:mm:ss")
    own = ends.where("end_state != ''").withColumn("until", until)
    day = F.explode(F.transform(F.sequence(F.lit(0), F.lit(days)), lambda i: F.date_add(
        F.substring("end", 1, 10).try_cast("date"), i).cast("string")))
    asked = own.select(F.col("end_state").alias("state"), "end", "until").distinct().withColumn("day", day)
    found = asked.join(moments, ["state", "day"]).where("at between end and until").groupBy(
        F.col("state").alias("end_state"), "end").agg(F.sum("n").alias("n"), F.min_by("first", "at").alias("first"))

    itself = F.coalesce((F.col("start_state") == F.col("end_state")) & F.col("start").between(F.col("end"), F.col("until")), F.lit(False))
    n_next = F.coalesce("n", F.lit(0)) - itself.cast("int")
    following = F.get(F.filter("first", lambda x: x[NUMBER] != F.col(NUMBER)), 0)
    rows = own.join(found, ["end_state", "end"], "left").select(NUMBER, n_next.cast("long").alias("n_next"), following.alias("next"))
    return rows.select(NUMBER, "n_next", *[F.when(F.col("n_next") > 0, F.col(f"next.{c}")).otherwise("").alias(name)
                                           for c, name in ((NUMBER, "next_load"), ("at", "next_start"))])
