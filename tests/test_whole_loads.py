"""Complete records, peaks, and the upkeep of loads tables against brute force.

Load numbers, carriers and times are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re
from collections import defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from lading.operators import analytics as A
from lading.operators.extract import  flatten_loads
from lading.operators.whole_loads import GROUPS, best_record_per_load, carrier_peak_loads, follow_on_loads, load_ends
from lading.plans.jobs import run_all_sources
from lading.operators.validate import ValidationError, validation_report
from lading.sources.files import read_table
from test_text_and_fields import GOLDEN

PDF = "%PDF-1.7\n{}\n%%EOF\n"


def test_best_records_take_groups_from_the_newest_file(spark, data_dir):
    texts = read_table(spark, os.path.join(data_dir, "sf0.01"), "load_texts")
    # more revisions than the table has, with parts missing
    gaps = texts.where("source_file like '%1%'").select(
        F.concat("source_file", F.lit("_x")).alias("source_file"), "source",
        (F.col("modification_time") + F.expr("interval 1 day")).alias("modification_time"),
        F.regexp_replace("text", "(?i)delivery|carrier", "-").alias("text"))
    records = A.loads_with_time(texts.union(gaps)).cache()
    files = defaultdict(list)
    for r in records.collect():
        files[r["loadConfirmationNumber"]].append(r)
    files.pop("")
    expected = {}
    for number, rows in files.items():
        rows.sort(key=lambda r: r["source_file"])
        rows.sort(key=lambda r: r["modification_time"], reverse=True)
        groups = [[tuple(r[f]) if isinstance(r[f], tuple) else r[f] for f in fields] for fields in GROUPS
                  for r in [next((r for r in rows if any("".join(r[f]) for f in fields)), rows[0])]]
        expected[number] = (number, len(rows), *sum(groups, []))
    got = {r[0]: tuple(tuple(v) if isinstance(v, tuple) else v for v in r) for r in best_record_per_load(records).collect()}
    assert got == expected


def test_best_records_may_carry_few_stop_fields(spark):
    texts = spark.createDataFrame([("a", "s", datetime(2024, 1, 1), GOLDEN), ("b", "s", datetime(2024, 1, 2), GOLDEN[:200])],
                                  "source_file string, source string, modification_time timestamp_ntz, text string")
    records = A.loads_with_time(texts)
    few = best_record_per_load(records, ("state", "start_datetime", "end_datetime"))
    assert few.schema["pickup_1"].dataType.names == ["state", "start_datetime", "end_datetime"]
    assert load_ends(few).collect() == load_ends(best_record_per_load(records)).collect() != []


def test_peaks_equal_counting_at_every_start(spark):
    r = random.Random(8)
    loads = defaultdict(list)
    for _ in range(900):  # one carrier has most of the loads
        a = r.randrange(2000)
        loads["1" if r.random() < 0.8 else str(r.randrange(2, 30))].append((a, a + r.choice([-5, 0, 1, 30, 90])))

    def moment(n: int) -> str:
        return f"2024-{1 + n // 720:02}-{1 + n // 24 % 30:02}T{n % 24:02}:00:00"

    rows = [(mc, [moment(a + 9), moment(a), ""], ["", moment(b), moment(min(a, b) - 1) if b else ""])
            for mc, own in loads.items() for a, b in own] + [("", [moment(1)] * 3, [moment(2)] * 3), ("7", [""] * 3, [moment(2)] * 3)]
    df = spark.createDataFrame(rows, "carrier_mc string, s array<string>, e array<string>").repartition(4)
    df = df.select("carrier_mc", *[F.struct(F.col("s")[i].alias("start_datetime")).alias(f"pickup_{i + 1}") for i in range(3)],
                   *[F.struct(F.col("e")[i].alias("end_datetime")).alias(f"delivery_{i + 1}") for i in range(3)])
    expected = set()
    for mc, own in loads.items():
        own = [(a, b) for a, b in own if a <= b]
        if own:
            under_way = {a: sum(x <= a <= y for x, y in own) for a, _ in own}
            peak = max(under_way.values())
            expected.add((mc, len(own), peak, moment(min(a for a, n in under_way.items() if n == peak))))
    assert {tuple(r) for r in carrier_peak_loads(df).collect()} == expected


def test_follow_on_loads_equal_comparing_all_pairs(spark):
    r = random.Random(4)

    def stops(late: int) -> list:
        return [("" if r.random() < 0.3 else f"2024-{r.choice(['02-28', '02-29', '03-01', '03-02'])}T{r.randrange(late, 24):02}:00:00",
                 r.choice(["TX", "tx", "TX", "ME", ""])) for _ in range(3)]

    loads = [(f"{i}", stops(0), stops(9)) for i in range(400)]
    df = spark.createDataFrame(loads, "loadConfirmationNumber string, p array<struct<t:string,s:string>>, d array<struct<t:string,s:string>>")
    df = df.select("loadConfirmationNumber", *[F.struct(F.col(c)[i]["t"].alias(t), F.col(c)[i]["s"].alias("state")).alias(f"{kind}_{i + 1}")
                                               for c, t, kind in (("p", "start_datetime", "pickup"), ("d", "end_datetime", "delivery"))
                                               for i in range(3)])
    starts, expected = [], set()
    for number, pickups, _ in loads:
        timed = [(t, i, s.upper()) for i, (t, s) in enumerate(pickups) if t]
        starts += [(min(timed)[0], number, min(timed)[2])] if timed else []
    for number, _, deliveries in loads:
        timed = [(t, i, s.upper()) for i, (t, s) in enumerate(deliveries) if t]
        if timed and max(timed)[2]:
            end, _, state = max(timed)
            until = (datetime.fromisoformat(end) + timedelta(hours=48)).isoformat()
            after = sorted(x for x in starts if x[1] != number and x[2] == state and end <= x[0] <= until)
            expected.add((number, len(after), after[0][1] if after else "", after[0][0] if after else ""))
    assert len(expected) > 100 and {tuple(r) for r in follow_on_loads(load_ends(df)).collect()} == expected


@pytest.mark.parametrize("report", [
    lambda r, t: A.pay_by_lane(A.latest_load_per_trip(r)), lambda r, t: A.approx_pay_quantiles_by_lane(A.latest_load_per_trip(r)),
    lambda r, t: A.carrier_load_counts(A.latest_load_per_trip(r)), lambda r, t: A.duplicate_trip_numbers(r),
    lambda r, t: best_record_per_load(r), lambda r, t: A.quarantine_unreadable_texts(t)])
def test_reports_clean_every_text_once(spark, data_dir, report):
    texts = read_table(spark, os.path.join(data_dir, "sf0.001"), "load_texts")
    plan = report(A.loads_with_time(texts), texts)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Miami Lake,s") == 1


def test_huge_pays_end_no_report(spark):
    most = "9999999999999999.00"
    stop = {"state": "FL"}
    rows = [("1", "A", most, stop, stop), ("1", "A", most, stop, stop)]
    df = spark.createDataFrame(rows, "carrier_mc string, carrier_name string, totalCarrierPay string, "
                                     "pickup_1 struct<state:string>, delivery_1 struct<state:string>")
    assert A.pay_by_lane(df).collect()[0]["total_pay"] is None
    assert A.carrier_load_counts(df).collect()[0]["n_loads"] == 2


def _runs(spark, data_dir):
    return read_table(spark, os.path.join(data_dir, "sf0.01"), "loads_runs")
