"""Broker layouts, bundles and carrier sheets against plain Python readings.

Brokers, people and numbers in built texts are made up for the tests.
"""

from __future__ import annotations

import os
import re
import time

import pytest

from lading.functions.text import normalize_text
from lading.operators.carrier_sheets import carrier_near_misses
from lading.operators.extract import RECORD_COLUMNS, extract_loads, split_bundles
from lading.sources.files import read_table
from test_text_and_fields import GOLDEN

TEMPLATES = [
    ("b", ["Load  No", "PAY", None, "pay", " "], ["load no", None], ["Pay"], ["Haulier"], None),
    ("a", ["load no", "Pay"], ["Ref"], ["pay"], ["haulier"], ["MC"]),
    ("long", ["Load No", "Pay", "Straße"], ["load no", "ref"], ["pay"], None, ["mc"]),
    ("none", [], ["x"], ["x"], ["x"], ["x"]), ("null", None, None, None, None, None)]
TEXTS = [
    ("1", "**LOAD\xa0 no** : A-1 x\r\nPay: $1,234.50 or 9.99\rHaulier:  Blue Line \nmc:"), ("2", "Load no: 7\nPAY:\nSTRASSE: 1\nSTRAßE: 2: 3\nRef: 9"),
    ("3", "Pay: 3.00"), ("4", ""), ("5", ": load no\nload no pay"), ("6", "pay: 1.5\nPay: 2.00\nload no:\nload no: 5")]
_SCHEMA = ("template string, anchors array<string>, load_labels array<string>, pay_labels array<string>, "
           "carrier_labels array<string>, mc_labels array<string>")


def key(label: str) -> str:
    return re.sub("[ \t\xa0]+", " ", label).strip().lower()


def keys(labels) -> set[str]:
    return {key(x) for x in labels or [] if x is not None} - {""}


def test_bundles_are_cut_at_trip_numbers(spark, data_dir):
    second = GOLDEN.replace("700123", "700200")
    texts = {"one": GOLDEN, "two": GOLDEN + "\n" + second, "start": "TRIP\xa0\n#1 x trip#2", "none": "no label", "empty": "", "**": "a Trip **# 5"}
    df = spark.createDataFrame(list(texts.items()), "source_file string, text string")
    parts = {}
    for r in split_bundles(df).collect():
        parts.setdefault(r["source_file"], {})[r["part_no"]] = r["text"]
    for name, text in texts.items():
        text = re.sub(r"\*{2,}", "", text)
        cuts = [m.start() for m in re.finditer(r"(?i)Trip\s*#", text)][1:]
        assert [parts[name][i + 1] for i in range(len(parts[name]))] == [
            text[a:b] for a, b in zip([0, *cuts], [*cuts, len(text)], strict=True)]
    records = {(r["source_file"], r["part_no"]): tuple(r)[2:] for r in
               extract_loads(split_bundles(df), keep=("source_file", "part_no")).collect()}
    alone = {r["source_file"]: tuple(r)[1:] for r in extract_loads(df).collect()}
    assert all(records[name, 1] == alone[name] for name in texts if name not in ("two", "start"))
    assert [records["two", i][RECORD_COLUMNS.index("loadConfirmationNumber") - 1] for i in (1, 2)] == ["700123", "700200"]


def test_near_misses_name_the_values_at_fault(spark, data_dir):
    texts = read_table(spark, os.path.join(data_dir, "sf0.01"), "mixed_texts")
    alphabets = {"name": r"[A-Za-z0-9 &.\-]+", "mc": r"\d+", "address": r"[0-9A-Za-z\s#.,\-]+",
                 "place": r"[A-Za-z\s]+,\s*[A-Za-z]{2}\s*\d{5}", "phone": r"[\d\-\s()]+", "fax": r"[\d\-\s()]*",
                 "contact": r"[A-Za-z\s\-.,()]+"}
    expected = {}
    for name, text in texts.select("source_file", normalize_text(texts["text"])).collect():
        for i, sheet in enumerate(re.split("(?i)Trailer VIN Number", text)[1:], 1):
            at, values = 0, []
            for label in (r"Carrier\s", r"MC\s*#", "Address", "City", "Phone", "Fax", "Contact"):
                found = re.compile(label, re.I).search(sheet, at)
                if not found:
                    break
                values.append(sheet[at:found.start()])
                at = found.end()
            else:
                values = [*values[1:], re.split("(?i)Truck VIN Number|Total|Please Sign", sheet[at:])[0]]
                values = [re.sub(r"^[:\s]+", "", v).strip() for v in values]
                faults = [f"carrier_{k}" for (k, a), v in zip(alphabets.items(), values, strict=True) if not re.fullmatch(a, v)]
                if faults:
                    expected[name, i] = (*values, faults)
    got = {tuple(r)[:2]: tuple(r)[2:] for r in carrier_near_misses(texts).collect()}
    assert len(got) > 20 and got == expected


def test_many_faulty_sheets_take_time_by_length(spark):
    sheet = GOLDEN[GOLDEN.index("Trailer VIN"):] + "\nCarrier MC # Address City Phone Fax " * 20

    def seconds(n: int) -> float:
        df = spark.createDataFrame([("x", (sheet + "\n") * n)], "source_file string, text string")
        begin = time.perf_counter()
        carrier_near_misses(df).count()
        return time.perf_counter() - begin

    seconds(10)
    assert seconds(800) < 40 * max(seconds(80), 0.1)
