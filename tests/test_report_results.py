"""What the reports return, against counting by hand.

File names, texts and PDFs that are built here are made up for the tests.
"""

from __future__ import annotations

import os
from collections import Counter, defaultdict
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from lading import entrypoints as q
from lading.functions.text import normalize_text
from lading.operators.extract import ALL_FIELDS, extract_loads, flatten_loads
from lading.plans import jobs
from lading.sources.files import read_table
from test_text_and_fields import GOLDEN


@pytest.fixture(scope="module")
def tables(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="module")
def files(spark, tables):
    """Every file's flat record, text and cleaned text."""
    texts = read_table(spark, tables, "load_texts").withColumn("clean", normalize_text(F.col("text")))
    keep = ("source_file", "source", "modification_time", "clean")
    flat = flatten_loads(extract_loads(texts.withColumn("raw", F.col("text")), keep=(*keep, "raw")))
    return [r.asDict() for r in flat.collect()]


def rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def newest(files: list[dict]) -> list[dict]:
    best = {}
    for r in sorted(files, key=lambda r: r["source_file"], reverse=True):
        k = r["loadConfirmationNumber"]
        if k and (k not in best or r["modification_time"] >= best[k]["modification_time"]):
            best[k] = r
    return list(best.values())


def test_fill_rates_and_carriers(spark, tables, files):
    n, filled, carriers = Counter(), Counter(), defaultdict(set)
    for r in files:
        n[r["source"]] += 1
        carriers[r["source"]].add(r["carrier_mc"])
        filled.update((r["source"], f) for f in ALL_FIELDS if r[f])
    assert set(rows(q.field_fill_rates(spark, tables))) == {
        (s, f, n[s], filled[s, f], filled[s, f] / n[s]) for s in n for f in ALL_FIELDS}
    got = dict(rows(q.approx_distinct_carriers_per_source(spark, tables)))
    assert got.keys() == n.keys()
    assert all(abs(got[s] - len(own - {""})) <= 0.05 * len(own) + 1 for s, own in carriers.items())


def test_pay_quantiles(spark, tables, files):
    lanes = defaultdict(list)
    for r in newest(files):
        key = r["pickup_state_1"].upper(), r["delivery_state_1"].upper()
        if all(key) and r["totalCarrierPay"]:
            lanes[key].append(float(r["totalCarrierPay"]))
    got = {r[:2]: r[2:] for r in rows(q.approx_pay_quantiles_by_lane(spark, tables))}
    assert got.keys() == lanes.keys()
    for key, pays in lanes.items():
        pays.sort()
        assert got[key] == (len(pays), *[pays[max(-(-len(pays) * p // 100) - 1, 0)] for p in (50, 90, 99)])


def test_files_set_aside_and_sent_again(spark, tables, files):
    assert set(rows(q.quarantine_unreadable_texts(spark, tables))) == {
        (r["source_file"], r["source"], "no_trip_number" if r["clean"] else "empty", len(r["raw"]), sum(bool(r[f]) for f in ALL_FIELDS))
        for r in files if not r["loadConfirmationNumber"]}
    groups = defaultdict(list)
    for r in files:
        if r["clean"]:
            groups[r["raw"]].append(r["source_file"])
    assert sorted(rows(q.resent_documents(spark, tables))) == sorted(
        (min(g), len(g), sorted(g)) for g in groups.values() if len(g) > 1)


def test_stop_reports(spark, tables):
    stops = [r.asDict() for r in q.stop_records(spark, tables).collect()]
    n, own = Counter(), defaultdict(set)
    for s in stops:
        key = " ".join(s["customer"].upper().split()), s["kind"]
        if key[0]:
            n[key] += 1
            own[key].add(s["source_file"])
    assert set(rows(q.customer_stop_counts(spark, tables))) == {(*k, n[k], len(own[k])) for k in n}
    expected = set()
    for s in stops:
        if s["start_datetime"] and s["end_datetime"]:
            span = (datetime.fromisoformat(s["end_datetime"]) - datetime.fromisoformat(s["start_datetime"])).total_seconds()
            check = "ends_before_start" if span < 0 else "ok" if span else "zero_length"
            expected.add((s["source_file"], s["kind"], s["slot"], int(span / 60), check))
    assert set(rows(q.appointment_window_checks(spark, tables))) == expected


def test_changes_since_the_snapshot(spark, tables, files):
    now = {r["source_file"]: r for r in files}
    old = {tuple(r) for r in read_table(spark, tables, "loads_snapshot").select("source_file", *ALL_FIELDS).collect()}
    assert sorted(rows(q.snapshot_field_changes(spark, tables))) == sorted(
        (name, f, a, now[name][f]) for name, *values in old if name in now
        for f, a in zip(ALL_FIELDS, values, strict=True) if a != now[name][f])


def test_review_sample_has_a_hundredth_of_each_source(spark, tables, files):
    got, n = rows(q.review_sample_by_source(spark, tables)), Counter(r["source"] for r in files)
    assert Counter(r[1] for r in got) == {s: max(1, round(k / 100)) for s, k in n.items()}
    assert set(got) <= {(r["source_file"], r["source"], r["loadConfirmationNumber"], r["totalCarrierPay"]) for r in files}
    assert sorted(got) == sorted(rows(q.review_sample_by_source(spark, tables)))


def test_pdfs_become_texts_and_loads(spark, tables):
    texts = {}
    for path, content in read_table(spark, tables, "pdf_files").select("path", "content").collect():
        if path.lower().endswith(".pdf"):
            whole = content.startswith(b"%PDF-1.7\n") and content.endswith(b"\n%%EOF\n")
            try:
                texts[path] = bytes(content[9:-7]).decode().replace("\f", "\n") if whole else None
            except UnicodeDecodeError:
                texts[path] = None
    got = {r["path"]: r for r in q.stream_pdfs_to_texts(spark, tables).collect()}
    assert {p: r["text"] for p, r in got.items()} == texts
    assert all((r["text"] is None) == bool(r["error"]) for r in got.values())
    readable = spark.createDataFrame([(got[p]["text_path"], t) for p, t in texts.items() if t is not None],
                                     "source_file string, text string")
    expected = {r[0].replace("file:/data", "file:///data").replace("file:////", "file:///").replace(" ", "%20"): tuple(r)[1:]
                for r in extract_loads(readable).collect()}
    loads = q.pdf_files_to_loads(spark, tables).drop("processed_at")
    assert {r[0]: tuple(r)[1:] for r in loads.collect()} == expected


def test_one_source_is_read_from_its_folder(spark, scratch):
    for name in ("source=a/2024/x y.txt", "source=a/z.TXT", "source=b/x.txt"):
        path = os.path.join(scratch, "txt", name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8") as f:
            f.write(GOLDEN)
    counts = jobs.source_to_loads_table(spark, f"file:{scratch}", "a", f"{scratch}/table", "2024-01-01T00:00:00")
    assert counts == {"files_read": 1, "records_written": 1}
    stored = spark.read.parquet(f"{scratch}/table").first()
    assert stored["source_file"] == f"file://{scratch}/txt/source=a/2024/x%20y.txt" and stored["loadConfirmationNumber"] == "700123"
