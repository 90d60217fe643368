"""Fields learned from hand-keyed records, scored on records held back."""

from __future__ import annotations

import os
import re
import time
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lading.operators.learned_fields import FIELDS, learn_places, read_places
from lading.sources.files import read_table


def comparable(value: str | None) -> str:
    return re.sub(r"\s+", " ", (value or "").replace(",", "").lower()).strip()


@pytest.mark.parametrize("renamed", [{}, {"Trip #": "Ref No", "Carrier": "Haulier", "MC #": "Docket", "Phone": "Line"}])
def test_held_back_values_are_read(spark, data_dir, renamed):
    tables = os.path.join(data_dir, "sf0.01")
    texts, records = read_table(spark, tables, "load_texts"), read_table(spark, tables, "expected_loads")
    for label, other in renamed.items():
        texts = texts.withColumn("text", F.replace("text", F.lit(label), F.lit(other)))
    held_back = F.crc32("source_file") % 5 == 0
    got = {r["source_file"]: r for r in read_places(texts, learn_places(texts, records.where(~held_back))).collect()}
    by_file = {r["source_file"]: comparable(r["text"]) for r in texts.collect()}
    assert got.keys() == by_file.keys() and all(v is not None for r in got.values() for v in r)
    n, right = Counter(), Counter()
    for r in records.collect():
        text = by_file.get(r["source_file"])
        if text is None or zlib.crc32(r["source_file"].encode()) % 5:
            continue
        for field in FIELDS:
            value = comparable(r[field])
            if value and re.search(rf"(?<![^\W_]){re.escape(value)}(?![^\W_])", text):
                n[field] += 1
                right[field] += comparable(got[r["source_file"]][field]) == value
    assert min(n[f] for f in FIELDS) > 15
    assert right.total() >= 0.9 * n.total() and all(right[f] >= 0.8 * n[f] for f in FIELDS), (n, right)


def test_odd_texts_and_missing_records(spark):
    texts = spark.createDataFrame([("a", r"No\E: 5, end"), ("b", r"No\E: 6 end"), ("c", ""), ("d", None), ("e", r"**No\E:** 7" + "\nend")],
                                  "source_file string, text string")
    schema = "source_file string, " + ", ".join(f"{f} string" for f in FIELDS)
    none = spark.createDataFrame([], schema)
    assert {tuple(r)[1:] for r in read_places(texts, learn_places(texts, none)).collect()} == {("",) * len(FIELDS)}
    some = spark.createDataFrame([("a", "5", *[None] * 6), ("b", "6", *[""] * 6), ("x", "1", *["1"] * 6)], schema)
    got = {r["source_file"]: r["loadConfirmationNumber"] for r in read_places(texts, learn_places(texts, some)).collect()}
    assert got == {"a": "5", "b": "6", "c": "", "d": "", "e": "7"}


def test_a_long_word_does_not_slow_learning(spark):
    # made up for the test: an attachment that was left in every text as one long word
    texts = spark.createDataFrame([(str(i), f"{'x1' * 20_000} was the file sent with Trip: {100 + i} end") for i in range(20)], "source_file string, text string")
    records = spark.createDataFrame([(str(i), str(100 + i), *[None] * 6) for i in range(10)],
                                    "source_file string, " + ", ".join(f"{f} string" for f in FIELDS))
    start = time.monotonic()
    got = {r["source_file"]: r["loadConfirmationNumber"] for r in read_places(texts, learn_places(texts, records)).collect()}
    assert got == {str(i): str(100 + i) for i in range(20)}
    assert time.monotonic() - start < 40
