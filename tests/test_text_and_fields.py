"""Hand-traced cases for the clean-up, segmentation and field rules.

The confirmation texts below are made up for the tests (invented companies,
addresses and phone numbers).
"""

from __future__ import annotations

from pyspark.sql import functions as F

from lading.functions import fields as FL
from lading.functions import text as TX
from lading.operators.extract import extract_loads, keyword_stop_blocks, stop_records
from lading.plans.template import FREIGHT as T

GOLDEN = """**Trip #:** 700123

**PickUp # 1**

**Customer:** NORTHWIND PAPER **PickUp Date:** 03/07/2022

**Address #1:** 18 MILL ST **PickUp Time:** 08:00 - 15:30

**City:** AUBURN, ME **Zip Code:** 04210

**Delivery # 1**

**Customer:** HARBOR DEPOT **Del. Date:** 03/09/2022

**Address #1:** 77 DOCK RD **Delivery Time:** 12:00 - 12:00

**City:** OCALA, FL **Zip Code:** 34470

**Delivery # 2**

**Customer:** PALM R&D **Del. Date:** 03/09/2022

**Address #1:** 9 Ridge Blvd **Delivery Time:** 19:00 - 21:00

**City:** VERO BEACH, FL **Zip Code:** 32960

**Send Invoice to:**

Example Brokers Inc.

500 NW 10 Court Suite 300
Lake Town, FL 33000

Tel: 305-555-0100 Fax: 305-555-0101

pay@example.com ap@example.com pay@example.com

**Total Carrier Pay:** $2,450.00

**Trailer VIN Number**

**Carrier** BLUE LINE HAULING LLC

**MC #:** 1000001

**Address:** 42 5th st #210

**City:** EL PASO, TX 79901

**Phone:** 915-555-0102 **Fax:**

**Contact:** Sam Doe (dispatcher)

**Please Sign**
"""


def one(spark, expr, value):
    df = spark.createDataFrame([(value,)], "x string")
    return df.select(expr(F.col("x")).alias("y")).first()["y"]


def many(spark, expr, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, x string")
    return [r["y"] for r in df.select("i", expr(F.col("x")).alias("y")).orderBy("i").collect()]


def test_clean_up_rules(spark):
    assert one(spark, TX.strip_emphasis, "***x** *y*") == "x *y*"
    assert many(spark, TX.canonicalize_labels, ["XPICKUP:", "pickups", "Del.  Date", "miami LAKE,s"]) == [
        "XPickup:", "pickups", "Delivery Date", "Miami Lakes"]
    assert one(spark, TX.collapse_whitespace, "a \t b\r\n\r\n\r\nc") == "a b\n\nc"
    assert many(spark, TX.unwrap_lines, ["a\nB\nC", "a \nB", "a\nb", "a.\n1", "é\n2"]) == [
        "a B C", "a \nB", "a\nb", "a.\n1", "é 2"]
    assert one(spark, TX.compact_lines, " a \r\n\n  b") == "a\nb"
    assert many(spark, TX.compact_lines, ["   ", "x\x1f\ny", "　a "]) == ["", "x\ny", "a"]
    assert many(spark, TX.normalize_text, ["a\nB", "a \nB", "a\n\n\nB", "a\nb", None, ""]) == [
        "a B", "a\nB", "a\nB", "a\nb", "", ""]


def test_golden_document(spark):
    df = spark.createDataFrame([("f1", GOLDEN)], "source_file string, text string")
    r = extract_loads(df).first().asDict(recursive=True)
    assert r["loadConfirmationNumber"] == "700123"
    assert r["totalCarrierPay"] == "2450.00"
    assert (r["broker_name"], r["broker_address"], r["broker_city"], r["broker_state"],
            r["broker_zipcode"]) == ("Example Brokers Inc.", "500 NW 10 Court Suite 300",
                                     "Lake Town", "FL", "33000")
    assert (r["broker_phone"], r["broker_fax"]) == ("305-555-0100", "305-555-0101")
    assert r["broker_email"] == "ap@example.com; pay@example.com"
    assert [r[f"carrier_{a}"] for a in FL.CARRIER_ATTRS] == [
        "BLUE LINE HAULING LLC", "1000001", "42 5th st #210", "EL PASO", "TX", "79901",
        "915-555-0102", "", "Sam Doe (dispatcher)"]
    assert r["pickup_1"] == {"customer": "NORTHWIND PAPER", "address": "18 MILL ST",
                             "city": "AUBURN", "state": "ME", "zipcode": "04210",
                             "start_datetime": "2022-03-07T08:00:00",
                             "end_datetime": "2022-03-07T15:30:00"}
    assert r["delivery_1"] == {"customer": "HARBOR DEPOT", "address": "77 DOCK RD",
                               "city": "OCALA", "state": "FL", "zipcode": "34470",
                               "start_datetime": "2022-03-09T12:00:00",
                               "end_datetime": "2022-03-09T12:00:00"}
    assert r["delivery_2"]["customer"] == "PALM R&D"
    assert r["delivery_2"]["end_datetime"] == "2022-03-09T21:00:00"
    empty = dict.fromkeys(FL.STOP_ATTRS, "")
    assert r["pickup_2"] == r["pickup_3"] == r["delivery_3"] == empty


def test_empty_and_null_texts_give_empty_records(spark):
    df = spark.createDataFrame([("a", None), ("b", ""), ("c", "   \n ")],
                               "source_file string, text string")
    out = extract_loads(df).collect()
    assert len(out) == 3
    for r in out:
        d = r.asDict(recursive=True)
        flat = [v for k, v in d.items() if k != "source_file" and not isinstance(v, dict)]
        nested = [x for v in d.values() if isinstance(v, dict) for x in v.values()]
        assert set(flat + nested) == {""}


def test_quirks_are_kept(spark):
    missing_zip = GOLDEN.replace("**City:** AUBURN, ME **Zip Code:** 04210", "**City:** AUBURN, ME")
    no_fax = GOLDEN.replace("**Phone:** 915-555-0102 **Fax:**", "**Phone:** 915-555-0102")
    reordered = "\n\n".join(
        f"**Delivery # {n}**\n\n**Customer:** C{n} DEPOT" for n in (7, 2, 9, 1))
    df = spark.createDataFrame(
        [("zip", missing_zip), ("fax", no_fax), ("order", reordered)],
        "source_file string, text string")
    r = {x["source_file"]: x.asDict(recursive=True) for x in extract_loads(df).collect()}
    # a pickup block runs past the deliveries, so the next ZIP fills the gap
    assert r["zip"]["pickup_1"]["zipcode"] == "34470"
    # the carrier block is all or nothing
    assert all(r["fax"][f"carrier_{a}"] == "" for a in FL.CARRIER_ATTRS)
    # position, not the written number, picks the slot; a fourth stop is dropped
    assert [r["order"][f"delivery_{i}"]["customer"] for i in (1, 2, 3)] == [
        "C7 DEPOT", "C2 DEPOT", "C9 DEPOT"]


def test_field_edge_cases(spark):
    sec = "Tel: (305) 555-0100 Fax: 305.555.0101"
    assert one(spark, lambda c: FL.labelled_phone(c, T.phone), sec) == "(305) 555-0100"
    assert one(spark, lambda c: FL.labelled_phone(c, T.fax), sec) == ""
    assert one(spark, lambda c: FL.email_list(c, T),
               "b@example.com B@example.com b@example.com") == "B@example.com; b@example.com"
    addr = lambda c: F.concat_ws("|", *[FL.postal_address(c, T)[k] for k in
                                        ("address", "city", "state", "zipcode")])
    assert many(spark, addr, ["12 Oak Road, Salem, OR 97301", "12 Oak Road Salem, OR 97301"]) == [
        "12 Oak Road|Salem|OR|97301", "12 O|ak Road Salem|OR|97301"]
    assert many(spark, lambda c: FL.total_pay(c, T),
                ["Total To Pay: $1,200", "Total To Pay $1,200.509"]) == ["", "1200.50"]
    assert many(spark, lambda c: FL.stop_customer(c, T.pickup),
                ["Customer: RIVER CITY FOODS", "Customer: O'NEIL FOODS"]) == ["RIVER", ""]
    assert one(spark, lambda c: FL.stop_customer(c, T.delivery),
               "Customer: PALM R&D Delivery Date: 3/9/2022") == "PALM R&D"
    assert one(spark, lambda c: FL.stop_address(c, T.delivery),
               "Address #1: 5 ELM ST\nCity: OCALA, FL") == "5 ELM ST\nCity"
    place = lambda c: F.concat_ws("|", FL.city_state(c, T.pickup)["city"],
                                  FL.city_state(c, T.pickup)["state"])
    assert many(spark, place, ["City: BANGOR, Maine", "City: ST. LOUIS, MO"]) == ["BANGOR|Ma", "|"]


def test_time_windows(spark):
    def window(c):
        w = FL.time_window(c, T.pickup)
        return F.concat_ws("|", w["start_datetime"], w["end_datetime"])

    blocks = [
        "Pick Date: 3/7/2022 Time: 8:00 AM - 5:00 PM",
        "Pick Date: 3/7/2022 Time: 8:00 - 5:00 PM",
        "Pick Date: 3/7/2022 Time: 22:00 - 24:00",
        "Pick Date: 3/7/22 Time: 9:05 - 9:05",
        "Pick Date: 2/30/2022 Time: 9:05 - 9:05",
        "Pick Date: 3/7/2022 Time: 9:05:30 - 0905",
        "Pick Date: 3/8/2020 Time: 2:30 - 2:30",
        "Time: 2:30 - 2:30",
    ]
    assert many(spark, window, blocks) == [
        "|", "2022-03-07T08:00:00|2022-03-07T05:00:00", "2022-03-07T22:00:00|",
        "|", "|", "2022-03-07T09:05:30|", "2020-03-08T02:30:00|2020-03-08T02:30:00", "|"]


def test_keyword_blocks_and_stop_records(spark):
    df = spark.createDataFrame([("k", "Delivery Customer: ACME Delivery Date: 1/2/2022 Total")],
                               "source_file string, text string")
    got = [(r["kind"], r["block_no"], r["block"]) for r in
           keyword_stop_blocks(df).orderBy("kind", "block_no").collect()]
    assert got == [("delivery", 1, "Customer: ACME"), ("delivery", 2, "Date: 1/2/2022")]
    g = spark.createDataFrame([("g", GOLDEN)], "source_file string, text string")
    recs = stop_records(g).orderBy("kind", "slot").collect()
    assert [(r["kind"], r["slot"], r["customer"]) for r in recs] == [
        ("delivery", 1, "HARBOR DEPOT"), ("delivery", 2, "PALM R&D"), ("pickup", 1, "NORTHWIND PAPER")]
