"""Confirmations written from known values give these values back.

Companies, people, addresses and numbers are made up for the tests.
"""

from __future__ import annotations

import random
import time

import pytest

from lading.entrypoints import OTHER_BROKER
from lading.operators.analytics import appointment_window_checks, pay_by_lane
from lading.operators.components import connected_components
from lading.operators.extract import extract_loads, stop_records
from lading.operators.layout import layout_features
from lading.plans.template import freight_template

FIRMS = ["BLUE LINE HAULING LLC", "NORTHWIND PAPER", "A & B FREIGHT", "HARBOR-DEPOT 7"]
TOWNS = [("AUBURN", "ME", "04210"), ("VERO BEACH", "FL", "32960"), ("El Paso", "TX", "79901")]


def load(seed: int) -> dict:
    """The values of one made-up load."""
    r = random.Random(seed)
    stops = [(kind, r.choice(FIRMS), f"{r.randint(1, 999)} MILL ST", *r.choice(TOWNS), r.randint(1, 28), r.randint(1, 9))
             for kind in ["PickUp"] + ["Delivery"] * r.randint(1, 2)]
    return {"trip": str(700000 + seed), "pay": f"{r.randint(1, 9)},{r.randint(100, 999)}.{r.randint(10, 99)}",
            "firm": r.choice(FIRMS), "mc": str(r.randint(1, 10**7)), "town": r.choice(TOWNS), "stops": stops}


def written(v: dict, contact: str = "Sam Doe") -> str:
    lines = [f"**Trip #:** {v['trip']}"]
    for i, (kind, firm, street, city, state, code, day, hour) in enumerate(v["stops"]):
        date, clock = ("PickUp Date", "PickUp Time") if kind == "PickUp" else ("Del. Date", "Delivery Time")
        lines += [f"**{kind} # {max(i, 1)}**", f"**Customer:** {firm} **{date}:** 03/{day:02}/2024",
                  f"**Address #1:** {street} **{clock}:** 0{hour}:00 - 1{hour}:30",
                  f"**City:** {city}, {state} **Zip Code:** {code}"]
    city, state, code = v["town"]
    lines += [f"**Total Carrier Pay:** ${v['pay']}", "**Trailer VIN Number**", f"**Carrier** {v['firm']}",
              f"**MC #:** {v['mc']}", "**Address:** 5 Oak Rd", f"**City:** {city}, {state} {code}",
              "**Phone:** 915-555-0102", "**Fax:**", f"**Contact:** {contact}", "**Please Sign**"]
    return "\n\n".join(lines)


def extracted(spark, texts: dict[str, str]) -> dict:
    rows = spark.createDataFrame(list(texts.items()), "source_file string, text string")
    return {r["source_file"]: r for r in extract_loads(rows).collect()}


def test_values_come_back(spark):
    loads = {str(i): load(i) for i in range(60)}
    got = extracted(spark, {k: written(v) for k, v in loads.items()})
    for k, v in loads.items():
        r, stops = got[k], {"PickUp": 0, "Delivery": 0}
        assert (r["loadConfirmationNumber"], r["totalCarrierPay"]) == (v["trip"], v["pay"].replace(",", ""))
        assert (r["carrier_name"], r["carrier_mc"], r["carrier_contact"]) == (v["firm"], v["mc"], "Sam Doe")
        assert (r["carrier_city"], r["carrier_state"], r["carrier_zipcode"]) == v["town"]
        for kind, firm, street, city, state, code, day, hour in v["stops"]:
            stops[kind] += 1
            stop = r[f"{kind.lower()}_{stops[kind]}"]
            assert (stop["customer"], stop["address"], stop["city"], stop["state"], stop["zipcode"]) == (
                firm, street, city, state, code)
            assert stop["start_datetime"] == f"2024-03-{day:02}T0{hour}:00:00"
            assert stop["end_datetime"] == f"2024-03-{day:02}T1{hour}:30:00"


def test_near_misses_cost_little(spark):
    """Pages with all labels and an unreadable contact don't stall a task."""
    page = written(load(1), contact="24/7 desk")
    extracted(spark, {"warm": page})
    start = time.time()
    got = extracted(spark, {"many": "\n\n".join([page] * 50), "last": "\n\n".join([page] * 50 + [written(load(2))])})
    assert time.time() - start < 20
    assert got["many"]["carrier_name"] == "" and got["last"]["carrier_contact"] == "Sam Doe"


def test_odd_values_end_no_query(spark):
    good, huge = load(3), load(4) | {"pay": "12345678901234567890.00"}
    old = written(load(5)).replace("2024", "0022")
    marked = written(load(6)).replace("Delivery # 1", "Delivery # 9999999999")
    rows = spark.createDataFrame(
        [(str(i), t, "s") for i, t in enumerate([written(good), written(huge), old, marked])],
        "source_file string, text string, source string").selectExpr("*", "timestamp_ntz'2024-04-01' modification_time")
    records = extract_loads(rows, keep=("source_file", "source", "modification_time"))
    assert pay_by_lane(records).count() >= 1
    assert appointment_window_checks(stop_records(rows)).collect() is not None
    assert layout_features(rows).count() == 4
    assert extracted(spark, {"old": old})["old"]["pickup_1"]["start_datetime"].startswith("0022-")


def test_another_broker_name(spark):
    text = f"Send Invoice to:\n{OTHER_BROKER}\nTotal Carrier Pay: $1.00"
    rows = spark.createDataFrame([("a", text)], "source_file string, text string")
    assert extract_loads(rows, freight_template(OTHER_BROKER)).first()["broker_name"] == OTHER_BROKER


@pytest.mark.parametrize("n", [2, 150])
def test_long_chains_are_one_component(spark, n):
    chain = [(i, i + 1) for i in range(1, n)] + [(1000, 1001), (5, 5), (None, 3)]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert got == {i: 1 for i in range(1, n + 1)} | {1000: 1000, 1001: 1000}
