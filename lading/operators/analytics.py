"""Reports over extracted load records.

Every aggregate here is a ``groupBy().agg()`` with functions that support
map-side partial aggregation (count, sum, min/max, ``min_by``, HLL, KLL-style
percentiles), so a hot key (one carrier or customer on a large share of the
loads) is reduced inside each task before the shuffle instead of landing
whole in one task.  "Latest file per key" uses ``min_by`` over a
``(-modification_time, source_file)`` ordering instead of a window, for the
same reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lading.functions.regex import S, strip
from lading.functions.text import normalize_text
from lading.operators.extract import ALL_FIELDS, extract_loads, flatten_loads
from lading.plans.template import FREIGHT, Template

PAY_TYPE = "decimal(18,2)"


def newest_first(time_col: str = "modification_time", name_col: str = "source_file") -> Column:
    """Ordering key whose minimum is the newest row, ties to the lowest name."""
    return F.struct(-F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"),
                                      F.col(time_col)), F.col(name_col))


def text_key(col: Column) -> Column:
    """Upper-cased, whitespace runs made one space, stripped."""
    return strip(F.regexp_replace(F.upper(col), f"{S}+", " "))


def loads_with_time(texts: DataFrame, template: Template = FREIGHT) -> DataFrame:
    """Extracted records keeping each file's source and modification time."""
    return extract_loads(texts, template, keep=("source_file", "source", "modification_time"))


def latest_load_per_trip(records: DataFrame) -> DataFrame:
    """One record per non-empty trip number: the newest file wins, ties go to
    the lowest ``source_file``.  Trip numbers compare exactly."""
    # a condition on the trip number itself would move before the extraction and
    # clean every text twice; on the picked row it can't
    best = records.groupBy("loadConfirmationNumber").agg(F.min_by(F.struct(*records.columns), newest_first()).alias("r"))
    return best.where(F.col("r.loadConfirmationNumber") != "").select("r.*")


def pay_by_lane(loads: DataFrame) -> DataFrame:
    """Total and average pay per origin-destination state lane."""
    lanes = (
        loads.select(
            F.upper(F.col("pickup_1.state")).alias("origin_state"),
            F.upper(F.col("delivery_1.state")).alias("destination_state"),
            F.col("totalCarrierPay").alias("pay_text"),
        )
        .where((F.col("origin_state") != "") & (F.col("destination_state") != "")
               & (F.col("pay_text") != ""))
        .withColumn("pay", F.col("pay_text").try_cast(PAY_TYPE))
    )
    out = lanes.groupBy("origin_state", "destination_state").agg(
        F.count(F.lit(1)).alias("n_loads"), F.sum("pay").alias("total_pay")
    )
    return out.select(
        "origin_state", "destination_state", "n_loads",
        F.col("total_pay").try_cast(PAY_TYPE).alias("total_pay"),
        (F.col("total_pay").cast("double") / F.col("n_loads")).alias("avg_pay"),
    )


def approx_pay_quantiles_by_lane(loads: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile pay per lane from a mergeable
    quantile sketch; rank error at most ``n / accuracy``."""
    lanes = (
        loads.select(
            F.upper(F.col("pickup_1.state")).alias("origin_state"),
            F.upper(F.col("delivery_1.state")).alias("destination_state"),
            F.col("totalCarrierPay").alias("pay_text"),
        )
        .where((F.col("origin_state") != "") & (F.col("destination_state") != "")
               & (F.col("pay_text") != ""))
        .withColumn("pay", F.col("pay_text").try_cast(PAY_TYPE).cast("double"))
    )
    q = lanes.groupBy("origin_state", "destination_state").agg(
        F.count(F.lit(1)).alias("n_loads"),
        F.percentile_approx("pay", [0.5, 0.9, 0.99], accuracy).alias("q"),
    )
    return q.select(
        "origin_state", "destination_state", "n_loads",
        F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"),
    )


def carrier_load_counts(loads: DataFrame) -> DataFrame:
    """Loads, distinct names, most frequent name and total pay per MC number.

    Two partial aggregations: per (MC, name) and then per MC, so the most
    frequent name needs no collected list even for a very large carrier."""
    rec = loads.where(F.col("carrier_mc") != "").select(
        "carrier_mc", "carrier_name",
        F.when(F.col("totalCarrierPay") != "", F.col("totalCarrierPay").try_cast(PAY_TYPE)).alias("pay"),
    )
    per_name = rec.groupBy("carrier_mc", "carrier_name").agg(
        F.count(F.lit(1)).alias("n"), F.sum("pay").alias("pay")
    )
    out = per_name.groupBy("carrier_mc").agg(
        F.min_by("carrier_name", F.struct(-F.col("n"), F.col("carrier_name"))).alias("carrier_name"),
        F.sum("n").alias("n_loads"),
        F.count(F.lit(1)).alias("n_names"),
        F.sum("pay").alias("total_pay"),
    )
    return out.select(
        "carrier_mc", "carrier_name", F.col("n_loads").cast("bigint"), "n_names",
        F.coalesce(F.col("total_pay"), F.lit(0)).try_cast(PAY_TYPE).alias("total_pay"),
    )


def field_fill_rates(records: DataFrame) -> DataFrame:
    """Share of files per source in which each of the 61 fields was found."""
    flat = flatten_loads(records)
    agg = flat.groupBy("source").agg(
        F.count(F.lit(1)).alias("n_files"),
        *[F.count_if(F.col(f) != "").alias(f) for f in ALL_FIELDS],
    )
    stacked = agg.select(
        "source", "n_files",
        F.explode(F.array(*[
            F.struct(F.lit(f).alias("field"), F.col(f).alias("n_filled")) for f in ALL_FIELDS
        ])).alias("x"),
    )
    return stacked.select(
        "source", F.col("x.field").alias("field"), "n_files",
        F.col("x.n_filled").alias("n_filled"),
        (F.col("x.n_filled") / F.col("n_files")).cast("double").alias("fill_rate"),
    )


def duplicate_trip_numbers(records: DataFrame) -> DataFrame:
    """Trip numbers found in two or more files, with their pays and files."""
    out = records.groupBy("loadConfirmationNumber").agg(
        F.max("loadConfirmationNumber").alias("number"), F.count(F.lit(1)).alias("n_files"),
        F.count_distinct("totalCarrierPay").alias("n_pays"),
        F.min("source_file").alias("first_file"),
        F.min_by("source_file", newest_first()).alias("latest_file"),
    )
    return out.where((F.col("n_files") >= 2) & (F.col("number") != "")).drop("number")


def resent_documents(texts: DataFrame, template: Template = FREIGHT) -> DataFrame:
    """Groups of two or more files with byte-identical text.

    Rows are grouped by a SHA-256 digest and the length of the text, so only
    fixed-size keys are shuffled, not the texts themselves."""
    keyed = texts.where(normalize_text(F.col("text"), template.label_rewrites) != "").select(
        "source_file", F.sha2(F.col("text"), 256).alias("digest"),
        F.length("text").alias("n_chars"),
    )
    groups = keyed.groupBy("digest", "n_chars").agg(
        F.count(F.lit(1)).alias("n_files"),
        F.min("source_file").alias("first_file"),
        F.collect_list("source_file").alias("files"),
    )
    return groups.where(F.col("n_files") >= 2).select(
        "first_file", "n_files", F.array_sort("files").alias("files")
    )


def appointment_window_checks(stops: DataFrame) -> DataFrame:
    """Duration and a check flag for every stop window with both ends read."""
    fmt = "yyyy-MM-dd'T'HH:mm:ss"
    w = stops.where((F.col("start_datetime") != "") & (F.col("end_datetime") != "")).select(
        "source_file", "kind", "slot",
        F.to_timestamp_ntz("start_datetime", F.lit(fmt)).alias("s"),
        F.to_timestamp_ntz("end_datetime", F.lit(fmt)).alias("e"),
    )
    return w.select(
        "source_file", "kind", "slot",
        F.timestamp_diff("MINUTE", F.col("s"), F.col("e")).cast("bigint").alias("duration_minutes"),
        F.when(F.col("e") < F.col("s"), "ends_before_start")
        .when(F.col("e") == F.col("s"), "zero_length")
        .otherwise("ok").alias("check"),
    )


def quarantine_unreadable_texts(texts: DataFrame, template: Template = FREIGHT) -> DataFrame:
    """Files without a trip number, with the reason and what else was found."""
    flat = flatten_loads(extract_loads(texts.withColumn("n_chars", F.length("text").cast("bigint")), template,
                                       keep=("source_file", "source", "n_chars"), with_emptiness="is_empty"))
    others = [f for f in ALL_FIELDS if f != "loadConfirmationNumber"]
    row = F.struct(
        "source_file", "source", F.when(F.col("is_empty"), "empty").otherwise("no_trip_number").alias("reason"), "n_chars",
        F.size(F.filter(F.array(*others), lambda x: x != "")).alias("n_fields_found"), "loadConfirmationNumber")
    # chosen inside an array, because a plain condition would move before the
    # extraction and clean every text again
    return flat.select(F.inline(F.filter(F.array(row), lambda r: r["loadConfirmationNumber"] == ""))).drop(
        "loadConfirmationNumber")


def customer_stop_counts(stops: DataFrame) -> DataFrame:
    """Stops and distinct files per customer name and kind."""
    keyed = stops.select(text_key(F.col("customer")).alias("customer"), "kind", "source_file")
    keyed = keyed.where(F.col("customer") != "")
    # Pre-aggregate per file first: the per-customer distinct count then runs
    # over (customer, kind, file) groups that partial aggregation has merged.
    per_file = keyed.groupBy("customer", "kind", "source_file").agg(F.count(F.lit(1)).alias("n"))
    return per_file.groupBy("customer", "kind").agg(
        F.sum("n").cast("bigint").alias("n_stops"), F.count(F.lit(1)).alias("n_files")
    )


def snapshot_field_changes(old_table: DataFrame, new_records: DataFrame) -> DataFrame:
    """Fields whose stored value differs from a fresh extraction, per file."""
    old = old_table.select("source_file", *ALL_FIELDS).dropDuplicates()
    new = flatten_loads(new_records).select("source_file", *ALL_FIELDS)
    pairs = [
        F.struct(F.lit(f).alias("field"), F.col(f"o.{f}").alias("old_value"),
                 F.col(f"n.{f}").alias("new_value"))
        for f in ALL_FIELDS
    ]
    joined = old.alias("o").join(new.alias("n"), "source_file")
    out = joined.select("source_file", F.explode(F.array(*pairs)).alias("x")).select(
        "source_file", "x.*"
    )
    return out.where(~F.col("old_value").eqNullSafe(F.col("new_value")))


def late_files_by_source(texts: DataFrame) -> DataFrame:
    """Files whose time is before the month folder they sit in, per source."""
    pat = r"/([0-9]{4})/([0-9]{2})/"
    month = F.try_make_timestamp_ntz(
        F.regexp_extract("source_file", pat, 1).try_cast("int"),
        F.regexp_extract("source_file", pat, 2).try_cast("int"),
        F.lit(1), F.lit(0), F.lit(0), F.lit(0),
    )
    late = F.coalesce(F.col("modification_time") < month, F.lit(False))
    df = texts.select("source", "modification_time", late.alias("late"))
    return df.groupBy("source").agg(
        F.count(F.lit(1)).alias("n_files"),
        F.count_if("late").alias("n_late"),
        F.min(F.when(F.col("late"), F.col("modification_time"))).alias("earliest_late"),
    )


def review_sample_by_source(texts: DataFrame, fraction: float = 0.01, seed: int = 17,
                            template: Template = FREIGHT) -> DataFrame:
    """A reproducible sample of ``max(1, round(f * n))`` files per source.

    Each file gets a uniform number from a seeded hash of its name.  A first
    pass keeps the files below a per-source threshold set a few standard
    deviations above the target, so only about ``f * n`` rows per source
    reach the ranking window; the smallest numbers then form the sample.
    Texts are read for the sampled files only.
    """
    u = (F.xxhash64(F.col("source_file"), F.lit(seed)).bitwiseAND(F.lit((1 << 53) - 1))
         .cast("double") / float(1 << 53))
    files = texts.select("source_file", "source", u.alias("u"))
    sizes = texts.groupBy("source").agg(F.count(F.lit(1)).alias("n")).select(
        "source",
        F.greatest(F.lit(1), F.round(F.col("n") * fraction)).cast("long").alias("k"),
        "n",
    ).withColumn(
        "cut", F.least(F.lit(1.0), (F.col("k") + F.sqrt(F.col("k")) * 6 + 10) / F.col("n"))
    )
    candidates = files.join(sizes, "source").where(F.col("u") <= F.col("cut"))
    from pyspark.sql import Window

    w = Window.partitionBy("source").orderBy("u", "source_file")
    picked = candidates.withColumn("rank", F.row_number().over(w)).where(
        F.col("rank") <= F.col("k")
    )
    sampled = texts.join(picked.select("source_file", "source"), ["source_file", "source"], "left_semi")
    rec = extract_loads(sampled.select("source_file", "source", "text"), template,
                        keep=("source_file", "source"))
    return rec.select("source_file", "source", "loadConfirmationNumber", "totalCarrierPay")


def extraction_counts(texts: DataFrame, source: str | None = None,
                      template: Template = FREIGHT) -> DataFrame:
    """Files read and records written per source (lower-case ``.txt`` only)."""
    files = texts.where(F.col("source_file").endswith(".txt"))
    if source is not None:
        files = files.where(F.col("source") == source)
    rec = extract_loads(files, template, keep=("source_file", "source"))
    read = files.groupBy("source").agg(F.count(F.lit(1)).alias("files_read"))
    written = rec.groupBy("source").agg(F.count(F.lit(1)).alias("records_written"))
    return read.join(written, "source", "full").select(
        "source",
        F.coalesce("files_read", F.lit(0)).cast("bigint").alias("files_read"),
        F.coalesce("records_written", F.lit(0)).cast("bigint").alias("records_written"),
    )


def approx_distinct_carriers_per_source(records: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct non-empty carrier MCs per source."""
    mc = F.when(F.col("carrier_mc") != "", F.col("carrier_mc"))
    return records.groupBy("source").agg(
        F.approx_count_distinct(mc, rsd).cast("double").alias("approx_carriers")
    )

