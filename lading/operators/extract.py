"""Document-to-record extraction over a DataFrame of texts.

``extract_loads`` turns every row of a ``(source_file, text)`` DataFrame into
one wide load record.  It is a chain of narrow projections, so it runs in the
scan's stage with no shuffle, and every rule is a built-in expression:

1. normalize the text once (its own projection, so the 61 rules share it);
2. cut the broker section and the stop blocks (again their own projection);
3. read the seven fields of every kept stop block with one ``transform``;
4. read the remaining fields.

Keeping the shared intermediate values in separate projections stops the
optimizer from copying the normalization into every field expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lading.functions import fields as FL
from lading.functions.regex import S
from lading.functions.text import normalize_text, strip_emphasis
from lading.plans.template import FREIGHT, Template

BROKER_FIELDS = (
    "broker_name", "broker_phone", "broker_fax", "broker_address",
    "broker_city", "broker_state", "broker_zipcode", "broker_email",
)
LOAD_FIELDS = ("loadConfirmationNumber", "totalCarrierPay")
CARRIER_FIELDS = tuple(f"carrier_{a}" for a in FL.CARRIER_ATTRS)
FLAT_FIELDS = BROKER_FIELDS + LOAD_FIELDS + CARRIER_FIELDS
STOP_KINDS = ("pickup", "delivery")
STOP_SLOTS = (1, 2, 3)
STOP_COLUMNS = tuple(f"{k}_{i}" for k in STOP_KINDS for i in STOP_SLOTS)
# The 42 flattened stop columns, ordered by attribute first within a kind.
FLAT_STOP_FIELDS = tuple(
    f"{k}_{a}_{i}" for k in STOP_KINDS for a in FL.STOP_ATTRS for i in STOP_SLOTS
)
# The 61 load fields in their table order.
ALL_FIELDS = FLAT_FIELDS + FLAT_STOP_FIELDS
# The stored loads table: source file, 61 fields, processing time.
TABLE_COLUMNS = ("source_file",) + ALL_FIELDS + ("processed_at",)
# Columns of a record in its nested layout.
RECORD_COLUMNS = ("source_file",) + FLAT_FIELDS + STOP_COLUMNS

_N = "_normalized"


def with_normalized(df: DataFrame, text_col: str = "text", template: Template = FREIGHT,
                    name: str = _N) -> DataFrame:
    """Add the normalized text as its own column."""
    return df.withColumn(name, normalize_text(F.col(text_col), template.label_rewrites))


def _segments(df: DataFrame, t: Template) -> DataFrame:
    n = F.col(_N)
    return df.select(
        "*",
        FL.section(n, t).alias("_section"),
        FL.stop_blocks(n, t.pickup, t, t.max_stops).alias("_pickups"),
        FL.stop_blocks(n, t.delivery, t, t.max_stops).alias("_deliveries"),
    )


def _broker_columns(t: Template) -> dict[str, Column]:
    sec = F.col("_section")
    addr = FL.postal_address(sec, t)
    cols = {
        "broker_name": FL.known_name(sec, t),
        "broker_phone": FL.labelled_phone(sec, t.phone),
        "broker_fax": FL.labelled_phone(sec, t.fax),
        "broker_address": addr["address"],
        "broker_city": addr["city"],
        "broker_state": addr["state"],
        "broker_zipcode": addr["zipcode"],
        "broker_email": FL.email_list(sec, t),
    }
    return {name: c.alias(name) for name, c in cols.items()}


def _stop_structs(df: DataFrame, t: Template) -> DataFrame:
    """Read the stop fields of every kept block.  The rules are written once,
    inside ``transform`` over the block array, so the generated code stays
    small however many slots are kept."""
    return df.select(
        "*",
        F.transform("_pickups", lambda b: FL.stop_fields(b, t.pickup)).alias("_pickup_stops"),
        F.transform("_deliveries", lambda b: FL.stop_fields(b, t.delivery)).alias("_delivery_stops"),
    )


def _stop_columns() -> list[Column]:
    return [
        F.coalesce(F.get(F.col(f"_{kind}_stops"), i - 1), FL.empty_stop()).alias(f"{kind}_{i}")
        for kind in STOP_KINDS for i in STOP_SLOTS
    ]


def extract_loads(texts: DataFrame, template: Template = FREIGHT, text_col: str = "text",
                  keep: tuple[str, ...] = ("source_file",), with_emptiness: str | None = None) -> DataFrame:
    """One record per text row: ``keep`` columns, 19 flat fields, 6 stop structs.
    With a name for it, a last column tells whether the cleaned text is empty.

    No row is dropped or added; no value is null; an empty or non-matching
    text gives 61 ``""`` values.  The result of a row depends only on its text.
    """
    t = template
    df = with_normalized(texts.select(*keep, text_col), text_col, t).drop(text_col)
    df = FL.with_carrier_block(_stop_structs(_segments(df, t), t), _N, t)
    n = F.col(_N)
    carrier_cols = [F.col("carrier")[a].alias(f"carrier_{a}") for a in FL.CARRIER_ATTRS]
    return df.select(
        *keep,
        *_broker_columns(t).values(),
        FL.load_number(n, t).alias("loadConfirmationNumber"),
        FL.total_pay(n, t).alias("totalCarrierPay"),
        *carrier_cols,
        *_stop_columns(),
        *([(n == "").alias(with_emptiness)] if with_emptiness else []),
    )


def split_bundles(texts: DataFrame) -> DataFrame:
    """``(source_file, part_no, text)``: texts that bundle several confirmations, cut
    before every trip number label but the first.  Others stay one part."""
    label = f"Trip{S}*+#"
    part = f"(?is)(?:\\A.*?(?:{label}|\\z)|{label}).*?(?={label}|\\z)"
    parts = F.regexp_extract_all(strip_emphasis(F.coalesce("text", F.lit(""))), F.lit(part), F.lit(0))
    return texts.select("source_file", F.posexplode(parts)).select(
        "source_file", (F.col("pos") + 1).alias("part_no"), F.col("col").alias("text"))


def flatten_loads(records: DataFrame) -> DataFrame:
    """Nested record layout to the stored table layout: the stop structs are
    spread over ``<kind>_<attr>_<slot>`` columns; other columns follow."""
    stops = [
        F.col(f"{k}_{i}")[a].alias(f"{k}_{a}_{i}")
        for k in STOP_KINDS for a in FL.STOP_ATTRS for i in STOP_SLOTS
    ]
    extra = [c for c in records.columns if c not in RECORD_COLUMNS]
    return records.select("source_file", *FLAT_FIELDS, *stops, *extra)


def nest_loads(table: DataFrame) -> DataFrame:
    """Stored table layout to the nested record layout."""
    stops = [
        F.struct(*[F.col(f"{k}_{a}_{i}").alias(a) for a in FL.STOP_ATTRS]).alias(f"{k}_{i}")
        for k in STOP_KINDS for i in STOP_SLOTS
    ]
    extra = [c for c in table.columns if c not in TABLE_COLUMNS or c == "processed_at"]
    return table.select("source_file", *FLAT_FIELDS, *stops, *extra)


# ------------------------------------------------------------ partial views
def normalized_texts(texts: DataFrame, template: Template = FREIGHT) -> DataFrame:
    return texts.select("source_file", normalize_text(F.col("text"), template.label_rewrites)
                        .alias("text_out"))


def broker_sections(texts: DataFrame, template: Template = FREIGHT) -> DataFrame:
    """``(source_file, has_section, section)`` per text."""
    df = with_normalized(texts.select("source_file", "text"), template=template)
    n = F.col(_N)
    return df.select(
        "source_file",
        FL.has_section(n, template).alias("has_section"),
        FL.section(n, template).alias("section"),
    )


def broker_fields(texts: DataFrame, names: tuple[str, ...], template: Template = FREIGHT) -> DataFrame:
    """Selected broker fields per text."""
    df = with_normalized(texts.select("source_file", "text"), template=template)
    df = df.select("source_file", FL.section(F.col(_N), template).alias("_section"))
    cols = _broker_columns(template)
    return df.select("source_file", *[cols[n] for n in names])


def pay_per_load(texts: DataFrame, template: Template = FREIGHT) -> DataFrame:
    """Trip number and total carrier pay per text."""
    df = with_normalized(texts.select("source_file", "text"), template=template)
    n = F.col(_N)
    return df.select(
        "source_file",
        FL.load_number(n, template).alias("loadConfirmationNumber"),
        FL.total_pay(n, template).alias("totalCarrierPay"),
    )


def carrier_blocks(texts: DataFrame, template: Template = FREIGHT) -> DataFrame:
    df = FL.with_carrier_block(with_normalized(texts.select("source_file", "text"), template=template),
                               _N, template)
    return df.select(
        "source_file", *[F.col("carrier")[a].alias(f"carrier_{a}") for a in FL.CARRIER_ATTRS]
    )


def _all_blocks(df: DataFrame, t: Template, numbered: bool) -> DataFrame:
    n = F.col(_N)
    per_kind = []
    for kind in STOP_KINDS:
        rules = t.stops(kind)
        blocks = (FL.numbered_blocks(n, rules, t) if numbered else FL.keyword_blocks(n, rules))
        per_kind.append(F.struct(F.lit(kind).alias("kind"), blocks.alias("blocks")))
    return (
        df.select("source_file", F.explode(F.array(*per_kind)).alias("k"))
        .select("source_file", F.col("k.kind").alias("kind"),
                F.posexplode(F.col("k.blocks")).alias("pos", "block"))
        .select("source_file", "kind", (F.col("pos") + 1).cast("int").alias("block_no"), "block")
    )


def numbered_stop_blocks(texts: DataFrame, template: Template = FREIGHT) -> DataFrame:
    """One row per file, kind and numbered marker, with the marker's block."""
    return _all_blocks(with_normalized(texts.select("source_file", "text"), template=template),
                       template, numbered=True)


def keyword_stop_blocks(texts: DataFrame, template: Template = FREIGHT) -> DataFrame:
    """One row per file, kind and block opened by the bare kind word."""
    return _all_blocks(with_normalized(texts.select("source_file", "text"), template=template),
                       template, numbered=False)


def kept_stop_blocks(texts: DataFrame, template: Template = FREIGHT,
                     keep: tuple[str, ...] = ("source_file",)) -> DataFrame:
    """The first three blocks per file and kind: ``(kind, slot, block)``."""
    df = with_normalized(texts.select(*keep, "text"), template=template)
    df = _segments(df.select(*keep, _N), template)
    per_kind = [
        F.struct(F.lit("pickup").alias("kind"), F.col("_pickups").alias("blocks")),
        F.struct(F.lit("delivery").alias("kind"), F.col("_deliveries").alias("blocks")),
    ]
    return (
        df.select(*keep, F.explode(F.array(*per_kind)).alias("k"))
        .select(*keep, F.col("k.kind").alias("kind"),
                F.posexplode(F.col("k.blocks")).alias("pos", "block"))
        .select(*keep, "kind", (F.col("pos") + 1).cast("int").alias("slot"), "block")
    )


def stop_records(texts: DataFrame, template: Template = FREIGHT,
                 keep: tuple[str, ...] = ("source_file",)) -> DataFrame:
    """Every kept stop as one long-form row with its seven attributes."""
    df = with_normalized(texts.select(*keep, "text"), template=template).drop("text")
    df = _stop_structs(_segments(df, template), template)
    per_kind = F.array(*[F.struct(F.lit(kind).alias("kind"), F.col(f"_{kind}_stops").alias("stops")) for kind in STOP_KINDS])
    return df.select(*keep, F.explode(per_kind).alias("k")).select(
        *keep, F.col("k.kind").alias("kind"), F.posexplode("k.stops").alias("pos", "s")).select(
        *keep, "kind", (F.col("pos") + 1).cast("int").alias("slot"), "s.*")
