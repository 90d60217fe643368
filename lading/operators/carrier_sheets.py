"""Carrier sheets that can't be read, and the values at fault.

Extraction reads a carrier block whole or not at all.  This report takes the
blocks that have every label but a value outside its alphabet, so that people
see what to correct.  A text can hold dozens of such sheets.  Each is cut at its
labels in one pass without steps back, so the time grows with the text's length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lading.functions.regex import S, WS, strip
from lading.functions.text import normalize_text
from lading.plans.template import FREIGHT, Template, carrier_values

#: The labels of a sheet in their order, each with the value after it.
LABELS = {"name": f"Carrier{S}", "mc": f"MC{S}*+#", "address": "Address", "place": "City", "phone": "Phone", "fax": "Fax",
          "contact": "Contact"}
_CLOSING = r"Truck VIN Number|Total|Please Sign|\z"


def carrier_near_misses(texts: DataFrame, template: Template = FREIGHT) -> DataFrame:
    """``(source_file, sheet_no, carrier_name .. carrier_contact, faults)``: every
    sheet with all labels and at least one value at fault.

    A sheet begins at a ``Trailer VIN Number`` and ends at the next; all of a file's
    sheets are counted.  Values are returned as written; ``faults`` names the
    columns whose value holds a character, or has a form, that extraction can't read.
    """
    normalized = texts.select("source_file", normalize_text(F.col("text"), template.label_rewrites).alias("text"))
    sheets = normalized.select("source_file", F.posexplode(F.split("text", f"(?i){template.carrier_start}", -1))).where(
        "pos > 0")
    # a group in (?> ) is never tried again with another length
    parts = "".join(f"(?>(.*?){label})" for label in LABELS.values())
    cut = F.regexp_extract("col", f"(?is)\\A{parts}", 0)
    labelled = sheets.select("source_file", F.col("pos").alias("sheet_no"), "col", cut.alias("head")).where("head != ''")
    values = {}
    for i, name in enumerate(LABELS):
        if name == "contact":
            value = F.regexp_extract(F.substr("col", F.length("head") + 1), f"(?is)\\A(.*?)(?:{_CLOSING})", 1)
        else:
            value = F.regexp_extract("head", f"(?is)\\A{parts}", i + 2)
        values[name] = strip(F.regexp_replace(value, f"\\A[:{WS}]+", "")).alias(f"carrier_{name}")
    read = labelled.select("source_file", "sheet_no", *values.values())
    faults = F.array_compact(F.array(*[
        F.when(~F.col(f"carrier_{name}").rlike(f"(?i)\\A(?:{fits})\\z"), F.lit(f"carrier_{name}"))
        for name, fits in carrier_values().items()]))
    return read.withColumn("faults", faults).where(F.size("faults") > 0)
