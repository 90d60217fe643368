"""Validation, file conversion and table jobs on small rows built here.

All records and documents are made up for the tests.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from lading.operators import validate as VA
from lading.operators.extract import TABLE_COLUMNS, extract_loads, flatten_loads
from lading.plans import jobs as J
from lading.sources.files import scan_documents, scan_texts, truth_table
from lading.sources.sinks import PathCollision, read_by_source, with_source_column, write_table, write_text_files
from test_text_and_fields import GOLDEN

FIELDS = ["source_file", "loadConfirmationNumber", "carrier_name", "broker_fax", "totalCarrierPay"]


def test_report_statuses(spark):
    truth = truth_table(spark, [
        {"source_file": "a", "loadConfirmationNumber": "AB-1", "carrier_name": "ACME",
         "broker_fax": "", "totalCarrierPay": "10.00"},
        {"source_file": "b", "loadConfirmationNumber": "X9", "carrier_name": "Z",
         "broker_fax": None, "totalCarrierPay": "1.00"},
        {"source_file": "b", "loadConfirmationNumber": "X9", "carrier_name": "Z",
         "broker_fax": None, "totalCarrierPay": "1.00"},
    ], FIELDS)
    target = spark.createDataFrame([
        ("a", "ab-1 ", " acme ", None, "10.0"),
        ("0", "AB-1", "other", "", "10.00"),  # lower source_file wins
    ], "source_file string, loadConfirmationNumber string, carrier_name string, "
       "broker_fax string, totalCarrierPay string")
    report = VA.validation_report(target, truth)
    got = {(r["key"], r["field"]): (r["status"], r["actual"]) for r in report.collect()}
    assert len(got) == 10  # the repeated truth row counts once
    assert got[("AB-1", "source_file")] == ("mismatch", "0")
    assert got[("AB-1", "carrier_name")] == ("mismatch", "other")
    assert got[("AB-1", "broker_fax")] == ("match", "")
    assert got[("AB-1", "loadConfirmationNumber")] == ("match", "ab-1")
    assert all(v == ("missing_record", None) for (k, _), v in got.items() if k == "X9")
    gate = VA.validation_gate(report).first()
    assert (gate["n_checked"], gate["n_missing"], gate["n_failed"], gate["passed"]) == (10, 5, 7, False)
    with pytest.raises(VA.ValidationError, match="7 fields"):
        VA.assert_valid(report)
    text_compare = VA.validation_report(
        target.where("source_file = 'a'"), truth.where("source_file = 'a'"))
    assert {r["field"]: r["status"] for r in text_compare.collect()}["totalCarrierPay"] == "mismatch"


def test_empty_truth_passes(spark):
    truth = truth_table(spark, [], FIELDS)
    target = spark.createDataFrame([("a", "1", "", "", "")], ", ".join(f"{f} string" for f in FIELDS))
    gate = VA.validation_gate(VA.validation_report(target, truth)).first()
    assert (gate["n_checked"], gate["n_failed"], gate["passed"]) == (0, 0, True)


def _pdf(text: str) -> bytes:
    return b"%PDF-1.7\n" + text.encode("utf-8") + b"\n%%EOF\n"


def _tree(root: str):
    files = {
        "pdf/source=A/one.pdf": _pdf(GOLDEN),
        "pdf/source=A/two words.PDF": _pdf(GOLDEN.replace("700123", "700124")),
        "pdf/source=A/2022/v1.2.pdf": _pdf("page one\fpage two"),
        "pdf/source=A/broken.pdf": b"%PDF-1.7\n\xff\xfe garbage",
        "pdf/source=A/notes.doc": _pdf("not a pdf name"),
        "pdf/source=B/broken.pdf": b"%PDF-1.7\nno trailer",
    }
    for rel, data in files.items():
        path = os.path.join(root, rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as f:
            f.write(data)


def test_pipeline_end_to_end(spark, scratch):
    _tree(scratch)
    base = "file:" + scratch
    docs = scan_documents(spark, f"{base}/pdf/")
    assert sorted(r["path"].rsplit("/", 1)[1] for r in docs.collect()) == [
        "broken.pdf", "broken.pdf", "one.pdf", "two words.PDF", "v1.2.pdf"]
    truth = truth_table(spark, [
        {"source_file": f"file://{scratch}/txt/source=A/one.txt", "loadConfirmationNumber": "700123",
         "totalCarrierPay": "2450.00", "carrier_name": "blue line hauling llc", "broker_fax": "305-555-0101"},
    ], FIELDS)
    stale = os.path.join(scratch, "txt/source=A/stale.txt")
    os.makedirs(os.path.dirname(stale))
    with open(stale, "w") as f:
        f.write(GOLDEN)

    def run(source="A", expected=truth):
        return J.run_pipeline(spark, docs, expected, base, source, "loads_of_a", "2024-01-02T03:04:05",
                              os.path.join(scratch, "report"))

    assert {r["status"] for r in run().collect()} == {"match"}
    written = spark.table("loads_of_a")
    assert tuple(written.columns) == TABLE_COLUMNS
    # 2022/v1.2.txt was converted too; stale.txt is from an earlier run
    assert sorted(r["source_file"].rsplit("/", 1)[1] for r in written.collect()) == [
        "one.txt", "two%20words.txt", "v1.2.txt"]
    assert {r["processed_at"] for r in written.collect()} == {"2024-01-02T03:04:05"}
    files = scan_texts(spark, f"{base}/txt/source=A/", recursive=True)
    names = sorted(r["source_file"].rsplit("/", 1)[1] for r in files.collect())
    assert names == ["one.txt", "stale.txt", "two%20words.txt", "v1.2.txt"]
    assert all(r["source_file"].startswith("file:///") for r in files.collect())
    with pytest.raises(J.NoFilesConverted):
        run("B")
    # a failed validation leaves the table and the report
    with pytest.raises(VA.ValidationError, match="1 fields"):
        run(expected=truth.withColumn("totalCarrierPay", F.lit("1.00")))
    report = spark.read.parquet(os.path.join(scratch, "report")).where("status = 'mismatch'").collect()
    assert [(r["field"], r["expected"], r["actual"]) for r in report] == [("totalCarrierPay", "1.00", "2450.00")]
    assert spark.table("loads_of_a").count() == 3


def test_text_files_under_another_root(spark, scratch):
    rows = spark.createDataFrame([("store:/x/a b%20.txt", "é"), ("store:/x/a b%20.txt", "é"), ("store:/x/none.txt", None),
                                  (None, "lost")], "text_path string, text string")
    write_text_files(rows, root="store:/x", written_root=f"file:{scratch}/out")
    assert os.listdir(f"{scratch}/out") == ["a b%20.txt"]
    with open(f"{scratch}/out/a b%20.txt", encoding="utf-8") as f:
        assert f.read() == "é"
    clash = spark.createDataFrame([("store:/x/c.txt", "1"), ("store:/x/c.txt", "2")], rows.schema)
    with pytest.raises(PathCollision):
        write_text_files(clash, root="store:/x", written_root=f"file:{scratch}/clash")
    assert not os.path.exists(f"{scratch}/clash")


def _by_source(spark, location):
    return sorted((r["source"], r["source_file"].rsplit("/", 1)[1], r["processed_at"])
                  for r in read_by_source(spark, location).collect())


def test_partitioned_table(spark, scratch):
    texts = spark.createDataFrame([(f"file:///s/txt/source={s}/{n}.txt", GOLDEN) for s, n in (
        ("01", "a"), ("01", "b"), ("2", "c"), ("x%20y", "d"))], "source_file string, text string")
    loc = f"{scratch}/loads"
    write_table(with_source_column(flatten_loads(J.loads_batch(texts, "T0"))), loc, partition_by=["source"])
    start = [("01", "a.txt", "T0"), ("01", "b.txt", "T0"), ("2", "c.txt", "T0"), ("x%20y", "d.txt", "T0")]
    assert _by_source(spark, loc) == start
    J.replace_source(J.loads_batch(texts.where("source_file like '%d.txt'"), "T1"), loc, "x%20y")
    J.replace_source(J.loads_batch(texts.where("false"), "T1"), loc, "2")  # no files are left
    assert _by_source(spark, loc) == [*start[:2], ("x%20y", "d.txt", "T1")]

    batch = J.loads_batch(texts.where("source_file like '%b.txt' or source_file like '%c.txt'"), "T2")
    merged = [("01", "a.txt", "T0"), ("01", "b.txt", "T2"), ("2", "c.txt", "T2"), ("x%20y", "d.txt", "T1")]
    J.merge_into_partitioned(spark, batch, loc, f"{scratch}/staging")
    assert _by_source(spark, loc) == merged
    # a run that stopped while it overwrote a partition has lost its rows
    J.replace_source(batch.where("false"), loc, "01")
    J.merge_into_partitioned(spark, batch, loc, f"{scratch}/staging")
    assert _by_source(spark, loc) == merged


def test_table_jobs(spark, scratch):
    texts = spark.createDataFrame([
        ("file:///s/txt/source=A/a.txt", "A", GOLDEN),
        ("file:///s/txt/source=A/b.TXT", "A", GOLDEN),
        ("file:///s/txt/source=B/c.txt", "B", ""),
    ], "source_file string, source string, text string")
    loc = os.path.join(scratch, "t")
    counts = J.texts_to_loads_table(texts, loc, "2024-05-06T07:08:09", source="A")
    assert counts == {"files_read": 1, "records_written": 1}
    batch = J.with_schema_merge(J.loads_batch(J.text_files_of(texts), "T2"), {"extractor_version": "2"})
    write_table(flatten_loads(batch), loc)
    back = spark.read.parquet(loc)
    assert back.columns == list(TABLE_COLUMNS) + ["extractor_version"]
    assert back.count() == 2
    old = J.loads_batch(texts.where("source = 'B'"), "T0").withColumn(
        "source_file", F.lit("file:///s/txt/source=B/old.txt"))
    table = old.unionByName(J.loads_batch(J.text_files_of(texts, "A"), "T0"))
    batch = J.loads_batch(J.text_files_of(texts), "T3")
    merged = J.merge_by_file(table, batch)
    again = J.merge_by_file(merged, batch)
    assert sorted(map(tuple, merged.collect())) == sorted(map(tuple, again.collect()))
    assert merged.count() == 3


def test_extract_keeps_every_row(spark):
    df = spark.createDataFrame([("a", GOLDEN), ("a", GOLDEN), ("b", None)], "source_file string, text string")
    assert extract_loads(df).count() == 3
