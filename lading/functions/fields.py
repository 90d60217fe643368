"""Segmentation and field rules as Spark Column expressions.

Every function here takes normalized text (or a part of it) and a
:class:`~lading.plans.template.Template` and returns a Column built only from
Spark built-ins (``regexp_extract``, ``split``, ``regexp_extract_all``, ...).
No Python runs per row.  A rule that does not match gives ``""``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lading.functions.regex import CI, CIS, S, extract, strip
from lading.plans.template import StopRules, Template

STOP_ATTRS = (
    "customer", "address", "city", "state", "zipcode", "start_datetime", "end_datetime",
)
CARRIER_ATTRS = (
    "name", "mc", "address", "city", "state", "zipcode", "phone", "fax", "contact",
)
#: The part of a template's carrier rule that holds city, state and ZIP.
CARRIER_PLACE = 3



# ----------------------------------------------------------------- sections
def has_section(text: Column, t: Template) -> Column:
    """Whether the text holds the broker's invoicing section."""
    return F.coalesce(text, F.lit("")).rlike(t.section_start)


def section(text: Column, t: Template) -> Column:
    """Text after the first section start up to the section end, unstripped."""
    return extract(text, t.section)


# ------------------------------------------------------------ broker fields
def known_name(sec: Column, t: Template) -> Column:
    """The template's broker name with an optional final dot, as written."""
    return strip(extract(sec, t.broker_pattern))


def labelled_phone(sec: Column, pattern: str) -> Column:
    """A 3-3-4 digit phone number after a label, kept as written."""
    return strip(extract(sec, pattern))


def email_list(sec: Column, t: Template) -> Column:
    """All e-mail addresses, de-duplicated, sorted by code point, ``"; "``-joined."""
    found = F.regexp_extract_all(F.coalesce(sec, F.lit("")), F.lit(t.email), F.lit(0))
    return F.array_join(F.array_sort(F.array_distinct(found)), "; ")


def postal_address(sec: Column, t: Template) -> Column:
    """Street, city, state and ZIP read from one match; all four or none."""
    street = F.regexp_replace(strip(extract(sec, t.postal_address, 1)), f"{S}+", " ")
    return F.struct(
        street.alias("address"),
        strip(extract(sec, t.postal_address, 2)).alias("city"),
        strip(extract(sec, t.postal_address, 3)).alias("state"),
        strip(extract(sec, t.postal_address, 4)).alias("zipcode"),
    )


# ------------------------------------------------------------- load fields
def load_number(text: Column, t: Template) -> Column:
    """The trip number after ``Trip #``, anywhere in the text."""
    return strip(extract(text, t.load_number))


def total_pay(text: Column, t: Template) -> Column:
    """Total pay with exactly two decimals, thousands separators removed."""
    return F.replace(strip(extract(text, t.total_pay)), F.lit(","), F.lit(""))


def with_carrier_block(df: DataFrame, text: str, t: Template) -> DataFrame:
    """``df`` with ``carrier``, the struct of the nine carrier fields of the
    column ``text``; all or nothing.

    The labels must follow one another, each with a readable value.  From the
    last label back, the last place is found where each can still be read
    before the ones after it; without such a place there is no reading.  Then
    each label is read from the front, at its first place and with its longest
    value that ends before the next label's last place.  Every step passes over
    the text once, however many near misses it holds.

    Each step is a column of its own, so that it is computed once.
    """
    columns, last = df.columns, len(t.carrier) - 1
    before = F.col(text)
    for i, part in reversed(list(enumerate(t.carrier))):
        df = df.withColumn(f"_before_{i}", F.regexp_extract(before, f"{CIS}^(.*){part}", 1))
        before = F.col(f"_before_{i}")
    found = before.rlike(CI + t.carrier_start)
    start = F.regexp_extract(text, f"{CIS}^(.*?{t.carrier_start})", 1)
    df = df.withColumn("_at_0", F.when(found, F.length(start)))
    values = []
    for i, part in enumerate(t.carrier):
        at, end = F.col(f"_at_{i}"), F.length(text if i == last else f"_before_{i + 1}")
        df = df.withColumn(f"_window_{i}", F.substr(text, at + 1, end - at))
        window = F.col(f"_window_{i}")
        df = df.withColumn(f"_at_{i + 1}", at + F.length(F.regexp_extract(window, f"{CIS}^(.*?{part})", 1)))
        values += [F.regexp_extract(window, CIS + part, g) for g in ((1, 2, 3) if i == CARRIER_PLACE else (1,))]
    fields = [F.coalesce(strip(v), F.lit("")).alias(a) for a, v in zip(CARRIER_ATTRS, values, strict=True)]
    return df.select(*columns, F.struct(*fields).alias("carrier"))


# ------------------------------------------------------------ stop blocks
def numbered_blocks(text: Column, rules: StopRules, t: Template, limit: int | None = None) -> Column:
    """Blocks after each numbered marker of one kind, cut at the first closing
    word and stripped.  A block runs to the next marker of the same kind."""
    parts = F.split(F.coalesce(text, F.lit("")), rules.marker, -1)
    n = F.size(parts) - 1
    blocks = F.slice(parts, 2, F.least(n, F.lit(limit)) if limit else n)
    return F.transform(blocks, lambda b: strip(F.regexp_replace(b, t.block_cutoff, "")))


def keyword_blocks(text: Column, rules: StopRules, limit: int | None = None) -> Column:
    """Blocks opened by the bare kind word, for layouts without markers."""
    found = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(rules.keyword_block), F.lit(1))
    if limit:
        found = F.slice(found, 1, limit)
    return F.transform(found, lambda b: strip(b))


def has_markers(text: Column, rules: StopRules) -> Column:
    return F.coalesce(text, F.lit("")).rlike(rules.marker)


def stop_blocks(text: Column, rules: StopRules, t: Template, limit: int | None = 3) -> Column:
    """Numbered blocks when the kind has any marker, else keyword blocks;
    the first ``limit`` of them, in text order."""
    return F.when(has_markers(text, rules), numbered_blocks(text, rules, t, limit)).otherwise(
        keyword_blocks(text, rules, limit)
    )


# -------------------------------------------------------------- stop fields
def stop_customer(block: Column, rules: StopRules) -> Column:
    return strip(extract(block, rules.customer))


def stop_address(block: Column, rules: StopRules) -> Column:
    value = extract(block, rules.address)
    if rules.address_cleanup:
        value = F.regexp_replace(value, rules.address_cleanup, "")
    return strip(value)


def city_state(block: Column, rules: StopRules) -> Column:
    return F.struct(
        strip(extract(block, rules.city_state, 1)).alias("city"),
        strip(extract(block, rules.city_state, 2)).alias("state"),
    )


def zipcode(block: Column, rules: StopRules) -> Column:
    return extract(block, rules.zipcode)


_DATE = r"^(1[0-2]|0[1-9]|[1-9])/(3[01]|[12][0-9]|0[1-9]|[1-9])/([0-9]{4})$"
_TIME = r"^(2[0-3]|[01][0-9]|[0-9]):([0-5][0-9]|[0-9])(?::([0-5][0-9]|[0-9]))?$"


def combine_datetime(date: Column, time: Column) -> Column:
    """``M/D/YYYY`` plus ``H:MM[:SS]`` (24-hour) as ``YYYY-MM-DDTHH:MM:SS``.

    The shape is checked first (1-2 digits per part, a 4-digit year, hours
    below 24, minutes and seconds below 60), then the calendar date with
    ``try_make_timestamp_ntz``, which has no zone and so no daylight-saving
    shift.  Anything else gives ``""``.
    """
    def part(col, pattern, i):
        return F.regexp_extract(col, pattern, i)

    ok_shape = date.rlike(_DATE) & time.rlike(_TIME)
    y = part(date, _DATE, 3).cast("int")
    mo = part(date, _DATE, 1).cast("int")
    d = part(date, _DATE, 2).cast("int")
    h = part(time, _TIME, 1).cast("int")
    mi = part(time, _TIME, 2).cast("int")
    sec = F.coalesce(F.nullif(part(time, _TIME, 3), F.lit("")), F.lit("0")).cast("int")
    real = F.try_make_timestamp_ntz(y, mo, d, h, mi, sec).isNotNull() & (y >= 1)

    def two(c):
        return F.lpad(c.cast("string"), 2, "0")

    rendered = F.concat(
        F.lpad(y.cast("string"), 4, "0"), F.lit("-"), two(mo), F.lit("-"), two(d), F.lit("T"),
        two(h), F.lit(":"), two(mi), F.lit(":"), two(sec),
    )
    return F.when(ok_shape & real, rendered).otherwise(F.lit(""))


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def time_window(block: Column, rules: StopRules) -> Column:
    """Start and end datetimes from the stop's date and time range; both
    ``""`` unless the date and both times are present."""
    def window(read: Column) -> Column:
        present = (read["date"] != "") & (read["start"] != "")
        return F.struct(*[F.when(present, combine_datetime(read["date"], read[t])).otherwise(F.lit("")).alias(f"{t}_datetime")
                          for t in ("start", "end")])

    return _once(F.struct(extract(block, rules.date).alias("date"), extract(block, rules.times, 1).alias("start"),
                          extract(block, rules.times, 2).alias("end")), window)


def stop_fields(block: Column, rules: StopRules) -> Column:
    """The seven attributes of one stop block; a null block gives all ``""``."""
    place = city_state(block, rules)
    return _once(time_window(block, rules), lambda window: F.struct(
        stop_customer(block, rules).alias("customer"),
        stop_address(block, rules).alias("address"),
        place["city"].alias("city"),
        place["state"].alias("state"),
        zipcode(block, rules).alias("zipcode"),
        window["start_datetime"].alias("start_datetime"),
        window["end_datetime"].alias("end_datetime"),
    ))


def empty_stop() -> Column:
    return F.struct(*[F.lit("").alias(a) for a in STOP_ATTRS])
