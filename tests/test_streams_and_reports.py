"""Streams that stop and restart, and reports checked against brute force.

Texts and file names are made up for the tests.
"""

from __future__ import annotations

import collections
import itertools
import os
import time
from decimal import Decimal

from lading.operators import analytics as A
from lading.operators import similarity
from lading.operators.extract import extract_loads, with_normalized
from lading.operators.similarity import carrier_identity_clusters, near_duplicate_texts
from lading.sources.files import read_table


def _write(root, rel, text, mtime):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    os.utime(path, (mtime, mtime))


def _records(spark, d):
    texts = read_table(spark, d, "load_texts")
    found = extract_loads(texts, keep=("source_file", "source", "modification_time"))
    return [r.asDict(recursive=True) for r in found.collect()]


def _latest(recs):
    best = {}
    for r in recs:
        k = r["loadConfirmationNumber"]
        if k == "":
            continue
        if k not in best or (r["modification_time"], _neg(r["source_file"])) > (
                best[k]["modification_time"], _neg(best[k]["source_file"])):
            best[k] = r
    return best


def _neg(s):
    return tuple(-ord(c) for c in s) + (1,)


def test_reports_match_brute_force(spark, data_dir):
    d = os.path.join(data_dir, "sf0.001")
    recs = _records(spark, d)
    texts = read_table(spark, d, "load_texts")
    spark_recs = A.loads_with_time(texts)
    latest = A.latest_load_per_trip(spark_recs)

    lanes = collections.defaultdict(list)
    for r in _latest(recs).values():
        o, t, p = r["pickup_1"]["state"].upper(), r["delivery_1"]["state"].upper(), r["totalCarrierPay"]
        if o and t and p:
            lanes[(o, t)].append(Decimal(p))
    got = {(x["origin_state"], x["destination_state"]): (x["n_loads"], x["total_pay"])
           for x in A.pay_by_lane(latest).collect()}
    assert got == {k: (len(v), sum(v)) for k, v in lanes.items()}

    dup = collections.defaultdict(list)
    for r in recs:
        if r["loadConfirmationNumber"]:
            dup[r["loadConfirmationNumber"]].append(r)
    expected = {}
    for k, rs in dup.items():
        if len(rs) >= 2:
            newest = max(rs, key=lambda r: (r["modification_time"], _neg(r["source_file"])))
            expected[k] = (len(rs), len({r["totalCarrierPay"] for r in rs}),
                           min(r["source_file"] for r in rs), newest["source_file"])
    got = {x["loadConfirmationNumber"]: (x["n_files"], x["n_pays"], x["first_file"], x["latest_file"])
           for x in A.duplicate_trip_numbers(spark_recs).collect()}
    assert got == expected

    carriers = collections.defaultdict(list)
    for r in _latest(recs).values():
        if r["carrier_mc"]:
            carriers[r["carrier_mc"]].append(r)
    got = {x["carrier_mc"]: (x["n_loads"], x["n_names"], x["carrier_name"]) for x in
           A.carrier_load_counts(latest).collect()}
    exp = {}
    for mc, rs in carriers.items():
        names = collections.Counter(r["carrier_name"] for r in rs)
        top = min(names, key=lambda n: (-names[n], n))
        exp[mc] = (len(rs), len(names), top)
    assert got == exp


def test_clusters_and_near_duplicates(spark, data_dir):
    d = os.path.join(data_dir, "sf0.01")
    texts = read_table(spark, d, "load_texts")
    recs = [r for r in _records(spark, d) if r["carrier_mc"]]
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    by_key = collections.defaultdict(set)
    for r in recs:
        name = " ".join(r["carrier_name"].upper().split())
        phone = "".join(c for c in r["carrier_phone"] if c.isdigit())
        find(r["carrier_mc"])
        if name:
            by_key["n" + name].add(r["carrier_mc"])
        if len(phone) == 10:
            by_key["p" + phone].add(r["carrier_mc"])
    for mcs in by_key.values():
        mcs = sorted(mcs)
        for m in mcs[1:]:
            a, b = find(mcs[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = collections.defaultdict(list)
    for m in parent:
        groups[find(m)].append(m)
    exp = {m: (min(g), len(g)) for g in groups.values() for m in g}
    got = {r["carrier_mc"]: (r["cluster_id"], r["cluster_size"])
           for r in carrier_identity_clusters(extract_loads(texts)).collect()}
    assert got == exp

    shingles = {}
    for t in with_normalized(texts, name="clean").collect():
        toks = t["clean"].split()
        if len(toks) >= 5:
            shingles[t["source_file"]] = {" ".join(toks[i:i + 5]) for i in range(len(toks) - 4)}
    files = sorted(shingles)
    true_pairs = set()
    for i, a in enumerate(files):
        for b in files[i + 1:]:
            sa, sb = shingles[a], shingles[b]
            if len(sa & sb) / len(sa | sb) >= 0.9:
                true_pairs.add((a, b))
    got = {(r["file_a"], r["file_b"]): r["jaccard"] for r in near_duplicate_texts(texts).collect()}
    assert len(true_pairs & set(got)) >= 0.9 * len(true_pairs)
    for (a, b), j in got.items():
        sa, sb = shingles[a], shingles[b]
        exact = len(sa & sb) / len(sa | sb)
        assert exact >= 0.8 and abs(j - exact) <= 0.1


def test_all_pairs_of_many_copies_and_revisions(spark, monkeypatch):
    monkeypatch.setattr(similarity, "TILE_ROWS", 16)  # several tiles
    # made-up texts: 60 copies, 2 of which end otherwise, and 40 revisions of another text
    copied, revised = (" ".join(f"{w}{i}" for i in range(300)) for w in ("copied", "revised"))
    texts = {f"c{i:02}": copied + " x" * (i < 2) for i in range(60)} | {f"r{i:02}": f"{revised} v{i}" for i in range(40)}
    df = spark.createDataFrame(list(texts.items()), "source_file string, text string")
    got = [(r["file_a"], r["file_b"]) for r in near_duplicate_texts(df).collect()]
    assert sorted(got) == [(a, b) for a, b in itertools.combinations(sorted(texts), 2) if a[0] == b[0]]
    members, links = similarity.similar_classes(df)
    assert members.count() == 100 and links.count() == 1 + 40 * 39 // 2


def test_texts_are_cleaned_once_for_their_shingles(spark, capsys):
    # texts made up for the test; the short one and the missing one have no run of five tokens
    df = spark.createDataFrame([("a", "one two three four five six"), ("b", "one two"), ("c", None)], "source_file string, text string")
    sets = similarity.shingle_sets(df)
    assert [(r["source_file"], len(r["shingles"])) for r in sets.collect()] == [("a", 2)]
    sets.explain()
    assert "Filter" not in capsys.readouterr().out
