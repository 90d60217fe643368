"""Search, phrase mining and quality rules against brute force.

All texts are made up for the tests.
"""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from lading.llm import lexical_search
from lading.llm.lexical_search import search, share_terms
from lading.llm.phrase_counts import build, distinct_paths, phrase_collocations, spell, text_paths, Paths
from lading.llm.quality_rules import RULES, Cascade, filter_quality, text_counts

ODD_TEXTS = [None, "", " \n\t ", "a", "a, b. a b", "é à\n\né à\n é à", "x" * 5000, "one two three four five " * 400, "日本 語。\n日本 語。",
             "# * $ a b c d e f g h i j k l m", "\r\n a\x0bb a b\n", "1 2 3 4 5 6 7 8 9 10 11 12 13 14"]


@pytest.fixture(scope="module")
def texts():
    r = random.Random(3)
    words = ["".join(r.choice("abcdeé") for _ in range(r.randint(1, 3))) for _ in range(60)]
    made = [" ".join(r.choice(words) + r.choice(["", "", "", ",", ".\n", " \t"]) for _ in range(r.choice([2, 12, 60, 300])))
            for _ in range(120)]
    return ODD_TEXTS + made + made[:3]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, [None, "en", "de"][i % 3], "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, term string").repartition(5)


def lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def terms(text: str | None) -> list[str]:
    return re.findall(r"[a-z0-9\x80-\U0010ffff]+", lower(text or ""))


@pytest.mark.parametrize("block", [50_000, 10])
def test_search_equals_scoring_all(spark, docs, texts, block, monkeypatch):
    monkeypatch.setattr(lexical_search, "BLOCK_WORDS", block)
    items = [(1, texts[20]), (2, texts[21]), (2, "A b!"), (3, None), (4, "?"), (None, "a"), (5, "nowhere"), (6, texts[20] + " a"), (7, "a")]
    wanted = {}
    for i, t in items:
        if i:
            wanted.setdefault(i, set()).update(terms(t))
    counts = [Counter(terms(t)) for t in texts]
    n_docs, total = sum(bool(c) for c in counts), sum(sum(c.values()) for c in counts)
    df = Counter(t for c in counts for t in c)
    expected = set()
    for i, own in wanted.items():
        scores = []
        for d, c in enumerate(counts):
            m = 50 + 50 * sum(c.values()) * n_docs // total
            s = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m))
                    for t in own if c[t])
            if s > 0:
                scores.append((-s, d))
        expected |= {(i, rank, d, -s) for rank, (s, d) in enumerate(sorted(scores)[:7], 1)}
    got = search(docs, spark.createDataFrame(items, "item_id long, text string"), top=7).collect()
    assert len(got) == len(expected) and {tuple(r) for r in got} == expected


def test_shared_terms_add_up():
    r = np.random.default_rng(4)
    has = r.random((30, 80)) < 0.3
    has[5:12, :20] = True
    plan = share_terms(has)
    parts = [{t} for t in range(80)]
    for node in plan.nodes:
        parts.append(set().union(*(parts[i] for i in node)))
    for row, query in zip(has, plan.queries, strict=True):
        assert sorted(t for i in query for t in parts[i]) == np.flatnonzero(row).tolist()
    assert sum(map(len, plan.nodes)) + sum(map(len, plan.queries)) < has.sum()


def phrase_table(texts: list, least: int, top: int) -> set[tuple]:
    count = Counter()
    for i, t in enumerate(texts):
        lang = ["und", "en", "de"][i % 3]
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower(t or "")):
            w = re.findall(r"[^\x20\x09]+", piece)
            count.update((lang, tuple(w[i:i + n])) for n in (1, 2, 3) for i in range(len(w) - n + 1))
            count[lang, ()] += len(w)
    found = []
    for (lang, p), a in count.items():
        if len(p) < 2 or a < least or any(
                100 * b >= 50 * a for (other, q), b in count.items()
                if other == lang and b >= least and len(q) == 3 > len(p) and p in (q[:2], q[1:])):
            continue
        cut = min((10**6 * a * a // (count[lang, p[:k]] * count[lang, p[k:]]), k, count[lang, p[:k]], count[lang, p[k:]])
                  for k in range(1, len(p)))
        found.append((lang, -cut[0], -a, " ".join(p).encode(), cut[2], cut[3], count[lang, ()]))
    found.sort()
    return {(f[0], rank, f[3].decode(), -f[2], f[4], f[5], f[6], -f[1])
            for lang in ("und", "en", "de") for rank, f in enumerate([f for f in found if f[0] == lang][:top], 1)}


@pytest.mark.parametrize(("least", "top"), [(10, 2000), (2, 50)])
def test_phrases_equal_counting(docs, texts, least, top):
    got = phrase_collocations(docs, top=top, least=least).collect()
    expected = phrase_table(texts, least, top)
    assert len(got) == len(expected) and {tuple(r) for r in got} == expected


def test_automata_spell_their_paths(texts):
    import pyarrow as pa

    alphabet, labels = text_paths(pa.array(texts, pa.string()), 3)
    labels, weights = distinct_paths(labels)
    for a, b in ((0, len(labels)), (7, 9), (len(labels) // 2, len(labels) - 3)):
        got = spell(build(Paths(alphabet, labels[a:b], weights[a:b])))
        names, own = [b"", *alphabet.to_pylist()], [b"", *got.alphabet.to_pylist()]
        assert [[own[i] for i in p] for p in got.labels] == [[names[i] for i in p] for p in labels[a:b]]
        assert got.weights.tolist() == weights[a:b].tolist()


def test_quality_counts_equal_scanning(docs, texts):
    got = {r["doc_id"]: r for r in filter_quality(docs).collect()}
    assert len(got) == len(texts)
    for i, t in enumerate(texts):
        w = re.findall(r"[^\x20\x09-\x0D]+", t or "")
        lines = [x for x in (t or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        seen = Counter(tuple(w[k:k + 5]) for k in range(len(w) - 4))
        again = {k + j for k in range(len(w) - 4) if seen[tuple(w[k:k + 5])] > 1 for j in range(5)}
        failed = len(w) < 10 or 100 * len(again) > 20 * len(w)
        assert tuple(got[i])[1:7] == (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", t or "")),
                                      len(lines) - len(set(lines)), len(again), failed)
        assert not (failed and got[i]["kept"])


def test_order_of_rules_changes_no_verdict(texts):
    import pyarrow as pa

    column = pa.array([t or "" for t in texts])
    counts = text_counts(column)
    learned, fresh = Cascade(RULES, sample=1), Cascade(RULES, sample=10**9)
    everything = fresh.passes(column, counts)
    assert 0 < everything.sum() < len(texts)
    learned.passes(column, counts)
    assert learned.seen and (learned.passes(column, counts) == everything).all()
    gains = [learned.rejected[r] / max(learned.cost[r], 1e-9) for r in learned.order]
    assert gains == sorted(gains, reverse=True)


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    items = spark.createDataFrame([], "item_id long, text string")
    filled = spark.createDataFrame([(1, "a")], "item_id long, text string")
    for found in (search(docs, items), search(docs, filled), phrase_collocations(docs), filter_quality(docs)):
        assert found.count() == 0
