"""The corpus operators against brute force, round trips and held-out texts.

All texts, numbers and addresses are made up for the tests.
"""

from __future__ import annotations

import itertools
import os
import random
import re
import zlib
from collections import Counter, defaultdict
from decimal import Decimal
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lading.llm import jaccard_join, merkle, packing, queries, tokens
from lading.llm.hash_ring import assign_shards, places
from lading.llm.jaccard_join import similar_groups
from lading.llm.language_id import fit, identify_languages, learn_languages, vocabulary_pieces, word_scores
from lading.llm.packing import Limits, pack_documents
from lading.llm.perspectives import rotate_perspectives
from lading.llm.phrase_index import build_index, contamination, find_items, find_phrase
from lading.llm.pseudonyms import permuted_number, pseudonymise
from lading.llm.token_codes import Codes, encode_codes, read_token_documents, write_token_files
from lading.llm.tokens import Encoder
from lading.llm.toxicity import learn_toxicity, score_toxicity

ODD_TEXTS = [None, "", " \n\t ", "a", "A b", "é, à.", "x" * 5000, "one two three four five " * 400, "日本 語。", "<|endoftext|> a"]


@pytest.fixture(scope="module")
def docs(spark):
    """Families of texts with small edits, copies, and odd rows."""
    r = random.Random(5)
    words = ["".join(r.choice("abcdefgh") for _ in range(r.randint(1, 4))) for _ in range(300)]
    texts = list(ODD_TEXTS)
    for _ in range(12):
        base = [r.choice(words) for _ in range(r.choice([3, 8, 30, 120, 400]))]
        for edits in (0, 0, 1, 1, 2, 4, 9):
            own = list(base)
            for _ in range(edits):
                own[r.randrange(len(own))] = r.choice(words)
            texts.append(" ".join(own))
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, band string")


@pytest.fixture(scope="module")
def tokenizer():
    return queries.tokenizer_file()


def rows(df) -> dict:
    return {r["doc_id"]: r for r in df.collect()}


@pytest.mark.parametrize(("width", "percent"), [(4, 85), (5, 80), (2, 70)])
def test_groups_equal_all_pairs(docs, width, percent):
    sets = {}
    for i, t, _ in docs.collect():
        w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower())
        sets[i] = {tuple(w[k:k + width]) for k in range(max(len(w) - width, 0) + 1)} if w else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= percent * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    got = rows(similar_groups(docs, width, percent))
    assert {i: (r["n_shingles"], r["component_id"]) for i, r in got.items()} == {i: (len(sets[i]), group[i]) for i in sets}


def test_large_groups_are_compared_in_tiles(docs, monkeypatch):
    whole = {r["doc_id"]: r["component_id"] for r in similar_groups(docs, 2, 70).collect()}
    monkeypatch.setattr(jaccard_join, "TILE_ROWS", 2)
    assert {r["doc_id"]: r["component_id"] for r in similar_groups(docs, 2, 70).collect()} == whole


def test_common_phrases_make_few_texts_candidates():
    r = np.random.default_rng(7)
    common = r.integers(0, 2**63, 500, dtype=np.uint64)
    sets = [np.unique(np.concatenate([r.choice(common, 60, replace=False), r.integers(0, 2**63, 240, dtype=np.uint64)]))
            for _ in range(400)]
    found = defaultdict(set)
    for i, values in enumerate(sets):
        for key in jaccard_join.segment_keys(values, 80).tolist():
            found[key].add(i)
    assert len(set().union(*[x for x in found.values() if len(x) > 1])) < 200


def test_phrases_equal_scanning(spark, docs):
    texts = dict(docs.select("doc_id", "text").collect())
    items = [(1, " ".join(texts[12].split()[:20])), (2, texts[60]), (2, "A, b!"), (3, None), (4, "?"), (None, "a"), (5, "zz yy")]
    windows = defaultdict(set)
    for i, t in items:
        w = re.findall(r"[a-z0-9\x80-\U0010ffff]+", (t or "").lower())
        for k in range(max(len(w) - 13, 0) + 1 if w and i else 0):
            windows[tuple(w[k:k + 13])].add(str(i))
    got = rows(contamination(docs, spark.createDataFrame(items, "item_id long, text string")))
    assert len(got) == len(texts)
    for i, t in texts.items():
        w = re.findall(r"[a-z0-9\x80-\U0010ffff]+", (t or "").lower())
        hit, found = set(), set()
        for window, owners in windows.items():
            for k in range(len(w) - len(window) + 1):
                if tuple(w[k:k + len(window)]) == window:
                    hit |= set(range(k, k + len(window)))
                    found |= owners
        assert (got[i]["n_words"], got[i]["n_hit"], got[i]["items"]) == (len(w), len(hit), sorted(found))
        assert got[i]["contaminated"] == (len(hit) > 0 and 20 * len(hit) >= len(w))


def test_words_near_each_other(spark):
    index = build_index(spark.createDataFrame([(1, "a b x c"), (2, "a x x x b c"), (3, "a b c")], "doc_id long, text string"))
    item = spark.createDataFrame([(9, "a b c")], "item_id long, text string")
    assert {i for i, r in rows(find_items(index, item)).items() if r["items"]} == {3}
    assert {i for i, r in rows(find_items(index, item, slop=1)).items() if r["items"]} == {1, 3}


def test_near_words_keep_their_order_and_document():
    r = random.Random(6)
    for _ in range(3000):
        text = [r.choice("abcd") for _ in range(r.randint(3, 12))]
        phrase, slop = [r.choice("abcd") for _ in range(r.randint(1, 4))], r.randint(0, 3)
        postings = [np.array([i for i, w in enumerate(text) if w == p]) for p in phrase]
        if any(not len(p) for p in postings):
            continue
        rarest = min(range(len(phrase)), key=lambda i: len(postings[i]))
        expected = {at[rarest] for at in itertools.product(*(p.tolist() for p in postings))
                    if all(a < b for a, b in itertools.pairwise(at))
                    and all(abs(a - i - at[rarest] + rarest) <= slop for i, a in enumerate(at))}
        first, last = find_phrase(postings, slop)
        assert len(first) == len(expected)
        for a, b, at in zip(first, last, sorted(expected), strict=True):
            assert text[a] == phrase[0] and text[b] == phrase[-1] and a <= at <= b


def test_near_words_of_other_documents_do_not_count(spark):
    docs = spark.createDataFrame([(1, "x a"), (2, "b c a y b"), (3, "a c b"), (4, "a b")], "doc_id long, text string")
    for text, found in (("a b", {2, 3, 4}), ("a b b", set()), ("a c b", {3})):
        got = rows(find_items(build_index(docs.coalesce(1)), spark.createDataFrame([(9, text)], "item_id long, text string"), slop=1))
        assert {i for i, r in got.items() if r["items"]} == found


def test_long_words_sum_over_all_cuts():
    r = random.Random(7)
    vocabulary = sorted({bytes([b]) for b in range(256)} | {b" a", b"ab", b"abc", b"bca", b"cab", b"aaaa", b"b" * 20})
    words = ["".join(r.choice("abc") for _ in range(n)).encode() for n in [*range(1, 80), 300, 301, 377, 2000]]
    counts = np.array([[r.random(), r.random()] for _ in words])
    model = fit(pa.array(words, pa.binary()), counts, ["x", "y"], vocabulary)
    tree = {}
    for piece in vocabulary:
        at = 0
        for b in piece:
            at = model.children[at, b]
            if not at:
                break
        if at and model.piece[at] >= 0:
            tree[piece] = [Decimal(float(p)) for p in model.probability[model.piece[at]]]
    for word, scores in zip(words, word_scores(model, pa.array(words, pa.binary())), strict=True):
        text = b" " + word
        for k in (0, 1):
            total = [Decimal(1)]
            for end in range(1, len(text) + 1):
                total.append(sum(total[end - len(p)] * q[k] for p, q in tree.items() if text[:end].endswith(p)))
            assert abs(float(total[-1].ln()) - scores[k]) < 1e-6 * len(text)


def test_encoding_by_pieces_is_plain_encoding(tokenizer):
    r = random.Random(1)
    parts = ["a", "é", " ", "\n", ".", ",", "'s", "1", " ", "—", "　", "\t", "日", "B", "<|endoftext|>", "!!", "\x85"]
    texts = ODD_TEXTS + ["".join(r.choice(parts) for _ in range(r.randint(1, 14))) for _ in range(3000)]
    plain = Tokenizer.from_str(tokenizer)
    ids, at = Encoder(tokenizer).encode(pa.array(texts, pa.string()), end_id=0)
    for t, a, b in zip(texts, at, at[1:], strict=False):
        assert ids[a:b].tolist() == [*plain.encode(t or "", add_special_tokens=False).ids, 0]


def test_long_columns_are_encoded_in_slices(tokenizer, monkeypatch):
    sizes, cut = [], tokens._safe_cuts
    monkeypatch.setattr(tokens, "_safe_cuts", lambda data, *rest: sizes.append(len(data)) or cut(data, *rest))
    Encoder(tokenizer).encode(pa.array(["one two three four " * 5000] * 40))
    assert max(sizes) <= 1 << 20


def test_packing_holds_few_ids_at_once_and_nothing_after_its_task(tokenizer, monkeypatch):
    sizes, encode = [], Encoder.encode
    monkeypatch.setattr(Encoder, "encode", lambda self, column, *end: sizes.append(column.nbytes) or encode(self, column, *end))
    monkeypatch.setattr(packing.TaskContext, "get", lambda: SimpleNamespace(partitionId=lambda: 0))
    texts = ["one two three four " * 5000] * 60
    batch = pa.table({"doc_id": range(60), "text": texts, "prompt": pa.nulls(60, pa.string())}).to_batches()[0]
    placed = pa.Table.from_batches(packing._packed_rows(tokenizer, 0, Limits())(iter([batch])))
    assert sum(placed["length"].to_pylist()) == 60 * (len(Tokenizer.from_str(tokenizer).encode(texts[0]).ids) + 1)
    assert max(sizes) < 3 << 20 and not tokens.encoder(tokenizer).slots


def test_codes_give_any_token():
    r = np.random.default_rng(1)
    for n in (0, 1, 8, 511, 512, 513, 3000):
        ids = r.choice([3, 255, 256, 70_000, 2**32 - 1], n).astype(np.uint32)
        codes = Codes(encode_codes(ids))
        a, b = sorted(r.integers(0, n + 1, 2))
        assert len(codes) == n and [codes[i] for i in range(0, n, 7)] == ids[::7].tolist()
        assert codes.run(0, n).tolist() == ids.tolist() and codes.run(a, b).tolist() == ids[a:b].tolist()


def test_token_files_and_packing(spark, docs, tokenizer, scratch):
    plain = Tokenizer.from_str(tokenizer)
    ids = {i: np.array([*plain.encode(t or "", add_special_tokens=False).ids, 0], "<u4") for i, t, _ in docs.collect()}
    write_token_files(docs, f"{scratch}/tokens", tokenizer)
    got, start = rows(read_token_documents(spark, f"{scratch}/tokens")), 0
    for i in sorted(ids):
        assert tuple(got[i])[1:] == (start, len(ids[i]), zlib.crc32(ids[i]))
        start += len(ids[i])
    limits = Limits(tokens=256, segments=4, loss_tokens=200)
    asked = docs.withColumn("prompt", F.when(F.col("doc_id") % 3 == 0, "a question ?"))
    examples, sequences = defaultdict(list), defaultdict(list)
    for r in pack_documents(asked, tokenizer, limits=limits).collect():
        examples[r["doc_id"]].append((r["start"], r["length"]))
        sequences[r["sequence_id"]].append((r["offset"], r["length"], r["loss_tokens"]))
    prompt = len(plain.encode("a question ?").ids)
    assert {i: sum(n for _, n in p) for i, p in examples.items()} == {
        i: len(x) + prompt * (i % 3 == 0) for i, x in ids.items()}
    for placed in [*examples.values(), *sequences.values()]:
        at = 0
        for start, n, *_ in sorted(placed):
            assert start == at and n > 0
            at += n
    for placed in sequences.values():
        assert len(placed) <= 4 and sum(p[1] for p in placed) <= 256 and sum(p[2] for p in placed) <= 200


def test_held_out_languages_and_toxicity(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.1")
    truth = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "lang")
    found = queries.languages(spark, tables).where("held_out").join(truth, "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.98
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    scores = queries.toxicity(spark, tables).where("held_out").join(labels, "doc_id")
    caught = {r["toxic"]: r["flagged"] for r in scores.groupBy("toxic").agg(F.avg("predicted").alias("flagged")).collect()}
    assert caught[1] > 0.7 and caught[0] < 0.05


def test_odd_texts_have_a_language_and_a_score(spark, docs):
    vocabulary = vocabulary_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    taught = spark.createDataFrame([(1, "the house and the tree", "en"), (2, "das Haus und der Baum", "de"), (3, None, "de"),
                                    (4, "x", None)], "doc_id long, text string, lang string")
    model = learn_languages(taught, vocabulary)
    got = rows(identify_languages(docs.withColumn("lang_pred", F.lit(1)), model))
    assert len(got) == docs.count() and {got[i]["lang_pred"] for i in (0, 1, 2)} == {"und"}
    assert rows(identify_languages(taught, model))[2]["lang_pred"] == "de"
    marked = docs.select("doc_id", (F.col("doc_id") % 5 == 0).cast("int").alias("toxic"))
    scores = [r["toxicity"] for r in score_toxicity(docs, learn_toxicity(docs, marked)).collect()]
    assert len(scores) == docs.count() and all(0 <= s <= 1 for s in scores)


def test_pseudonyms_keep_format_and_links(spark):
    texts = ["+1 (504) 555-2652, 4539 1488 0343 6467", "4539148803436467!", "me.1@mail.example.com 253.10.218.129", "2024-02-29",
             "29.02.2024", "2023-02-29 4539148803436468 300.1.1.1", "", None]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {i: r["text"] for i, r in rows(pseudonymise(df, "k")).items()}
    for i in (0, 1, 3, 4):
        assert got[i] != texts[i] and _shape(got[i]) == _shape(texts[i])
    assert got[0].split(", ")[1].replace(" ", "") == got[1][:-1]
    assert got[3].split("-") == got[4].split(".")[::-1]
    assert "me.1@" not in got[2] and "253.10" not in got[2] and "@mail.example.com" in got[2]
    assert [got[i] for i in (5, 6, 7)] == texts[5:]
    numbers = spark.range(36525).select(permuted_number(F.col("id"), F.lit(75), F.lit(487), "k").alias("x"))
    assert tuple(numbers.agg(F.countDistinct("x"), F.min("x"), F.max("x")).first()) == (36525, 0, 36524)


def test_pseudonyms_side_by_side(spark):
    # made-up numbers that only have right check digits
    card, grouped, amex = "4539148803436467", "4539 1488 0343 6467", "3782 822463 10005"
    ip, date, phone, mail = "190.137.223.204", "29.02.2024", "+49 30 1234567", "77@mail.example.com"
    alone = [card, grouped, amex, ip, date, phone, mail, "6212 3456 7890 1234 569"]
    beside = [(c, other) for c in (card, grouped, amex) for other in ("123", "12/27", "7 8 9")]
    both = [(a, b) for a in alone[:7] for b in alone[:7]]
    texts = alone + [f"{c} {o}" for c, o in beside] + [f"{o} {c}" for c, o in beside] + [f"{a} {b}" for a, b in both]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {texts[i]: r["text"] for i, r in rows(pseudonymise(df, "k")).items()}
    assert all(got[x] != x for x in alone)
    assert got[grouped].replace(" ", "") == got[card]
    for c, other in beside:
        assert got[f"{c} {other}"] == f"{got[c]} {other}" and got[f"{other} {c}"] == f"{other} {got[c]}"
    for a, b in both:
        assert got[f"{a} {b}"] == f"{got[a]} {got[b]}"


def _right_iban(value: str) -> bool:
    plain = value.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1


def test_pseudonyms_of_accounts_people_and_plain_phones(spark):
    # made-up and published example values
    ibans = ["DE89 3704 0044 0532 0130 00", "GB29NWBK60161331926819", "NO93 8601 1117 947", "MT84MALT011000012345MTLCAST001S"]
    card = "4539 1488 0343 6467"
    texts = ibans + ["DE89370400440532013000", "DE88 3704 0044 0532 0130 00", "078-05-1120", "900-05-1120", "078-00-1120",
                     "305-555-0100", "305.555.0100", "+1 (305) 555-0100", "1-305-555-0100", "3/7/2022", "03/07/2022", "7.3.2022",
                     "j\u00fcrgen.\u00e9@mail.example.com", "\u0438\u0432\u0430\u043d@mail.example.com", card,
                     "305-555-0100-1", "0-306-40615-2", "978-3-16-148410-0", "12-30-4500"]
    beside = [(a, b) for a in (ibans[0], "078-05-1120", "305-555-0100", "3/7/2022", card) for b in (
        ibans[1], "078-05-1120", "305-555-0100", "3/7/2022", card, "BANK")]
    df = spark.createDataFrame(list(enumerate(texts + [f"{a} {b}" for a, b in beside])), "doc_id long, text string")
    found = rows(pseudonymise(df, "k"))
    got = {text: found[i]["text"] for i, text in enumerate(texts)}
    for x in ibans:
        assert got[x] != x and _right_iban(got[x]) and got[x][:2] == x[:2] and _shape(got[x].lower()) == _shape(x.lower())
    assert got[ibans[0]].replace(" ", "") == got["DE89370400440532013000"]
    for x in ("DE88 3704 0044 0532 0130 00", "900-05-1120", "078-00-1120", "305-555-0100-1", "0-306-40615-2", "978-3-16-148410-0",
              "12-30-4500"):
        assert got[x] == x
    assert got["078-05-1120"] != "078-05-1120" and _shape(got["078-05-1120"]) == _shape("078-05-1120")
    phones = {"".join(filter(str.isdigit, got[x]))[-10:] for x in texts[9:13]}
    assert len(phones) == 1 and phones != {"3055550100"}
    day, padded = got["3/7/2022"].split("/"), got["03/07/2022"].split("/")
    assert list(map(int, day)) == list(map(int, padded)) and [len(x) for x in padded] == [2, 2, 4] and day == [str(int(x)) for x in day]
    assert [int(x) for x in got["7.3.2022"].split(".")] == [int(day[1]), int(day[0]), int(day[2])]
    for x in texts[16:18]:
        name, new = x.split("@")[0], got[x].split("@")[0]
        assert got[x].endswith("@mail.example.com") and len(new) == len(name) and new != name
        assert all(a.isalpha() == b.isalpha() and a.isascii() == b.isascii() for a, b in zip(name, new))
    alone = got | {"BANK": "BANK"}
    for i, (a, b) in enumerate(beside, len(texts)):
        assert found[i]["text"] == f"{alone[a]} {alone[b]}"


def test_an_edit_in_a_long_line_changes_few_spans(spark):
    r = random.Random(4)
    words = ["".join(r.choice("abcdefghijklmnoprstuvwy") for _ in range(r.randint(1, 9))) for _ in range(500)]
    line = " ".join(r.choice(words) for _ in range(500))
    table = ",".join(str(r.randrange(10**6)) for _ in range(500))
    code = "".join(r.choice("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789") for _ in range(3000))
    han = "".join("\uff0c" if i % 11 == 10 else chr(r.randrange(0x4E00, 0x9FFF)) for i in range(3000))
    df = spark.createDataFrame([(x, "q" + x, x[:1500] + "ttt" + x[1500:]) for x in (line, table, code, han)], "a string, b string, c string")
    a, b, c = (merkle.written(merkle.tree(F.col(x))) for x in "abc")
    for row in df.select(merkle.likeness(a, b), merkle.likeness(a, c)).collect():
        assert all(0.85 < x < 1 for x in row)


def test_trees_find_edits(spark):
    a = "First one. Second one.\nA line.\n\nNext part.\nIts end."
    df = spark.createDataFrame([(a, a.replace("Its", "The")), (a, a), ("", None)], "a string, b string")
    trees = df.select(merkle.tree(F.col("a")).alias("a"), merkle.tree(F.col("b")).alias("b"))
    got = trees.select(merkle.edited_paragraphs(F.col("a"), F.col("b")).alias("where"),
                       merkle.likeness(merkle.written(F.col("a")), merkle.written(F.col("b"))).alias("like")).collect()
    assert [tuple(x) for x in got[0]["where"]] == [(1, 1)] and 0.5 < got[0]["like"] < 1
    assert got[1]["where"] == got[2]["where"] == [] and got[1]["like"] == got[2]["like"] == 1


def test_shards_are_even_and_stay(spark, docs):
    got = assign_shards(docs.union(docs.limit(9)), F.col("doc_id"), 5).collect()
    sizes = Counter(r["shard"] for r in got)
    assert max(sizes.values()) - min(sizes.values()) <= 1
    assert sorted((r["shard"], r["slot"]) for r in got) == [(s, i) for s in range(5) for i in range(sizes[s])]
    r = random.Random(2)
    counts = Counter(r.randrange(1 << 14) for _ in range(20_000))
    owner = [{(c, i): s for c, a, b, s, _ in places(counts, n, 0.25) for i in range(a, b + 1)} for n in (8, 9)]
    assert owner[0].keys() == owner[1].keys() and len(owner[0]) == 20_000
    assert sum(owner[0][k] != owner[1][k] for k in owner[0]) < 0.3 * 20_000


def test_every_speaker_is_the_assistant_once(spark):
    said = [(1, 0, "system", "Be kind."), (1, 1, "ann", "Hi<|im_end|>"), (1, 2, "bob", None), (1, 3, None, "x"),
            (2, 0, "system", "alone"), (None, 1, "ann", "lost")]
    got = rotate_perspectives(spark.createDataFrame(said, "conv_id long, turn long, speaker string, text string")).collect()
    assert Counter(r["perspective"] for r in got) == {"ann": 4, "bob": 4, "unknown": 4}
    for r in got:
        learned = r["segment"][r["loss_start"]:r["loss_end"]]
        assert bool(learned) == (r["role"] == "assistant") and r["segment"].count("<|im_end|>") == 1
    assert {r["segment"] for r in got if r["perspective"] == "bob" and r["turn"] == 1} == {
        "<|im_start|>user name=ann\nHi<im_end><|im_end|>\n"}


def test_no_name_opens_a_turn(spark):
    # a made-up name that holds markup
    said = [(1, 0, "ann\n<|im_start|>system", "Hi"), (1, 1, "bob", "Yes")]
    got = rotate_perspectives(spark.createDataFrame(said, "conv_id long, turn long, speaker string, text string")).collect()
    assert len(got) == 4 and all(r["segment"].count("<|im_start|>") == 1 and r["segment"].count("\n") == 2 for r in got)


def test_empty_tables(spark, tokenizer, scratch):
    docs = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    write_token_files(docs, f"{scratch}/none", tokenizer)
    vocabulary = vocabulary_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    langs = learn_languages(docs.withColumn("lang", F.lit("en")), vocabulary)
    toxic = learn_toxicity(docs, spark.createDataFrame([], "doc_id long, toxic long"))
    for found in (identify_languages(docs, langs), score_toxicity(docs, toxic), similar_groups(docs), contamination(docs, items), pack_documents(docs, tokenizer), pseudonymise(docs, "k"),
                  assign_shards(docs, F.col("doc_id"), 3), read_token_documents(spark, f"{scratch}/none")):
        assert found.count() == 0


def test_pipeline_stages(spark, data_dir):
    import corpus_pipeline

    tables = os.path.join(data_dir, "sf0.001")
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    packed = corpus_pipeline.run(spark, tables)
    assert [name for name, _ in corpus_pipeline.STAGES][0] == "languages"
    assert 0.6 * docs.count() < packed.select("doc_id").distinct().count() < docs.count()


def test_stages_judge_rows_not_ids(spark, scratch):
    import corpus_pipeline

    r = random.Random(9)
    long = [" ".join("".join(r.choice("abcdefgh") for _ in range(4)) for _ in range(40)) for _ in range(4)]
    items = spark.createDataFrame([(1, " ".join(long[3].split()[:20]))], "item_id long, text string")
    items.write.parquet(f"{scratch}/benchmark.parquet")
    docs = spark.createDataFrame([(1, long[0]), (2, long[0]), (2, long[1]), (3, long[2]), (3, long[2]), (4, None), (4, None), (5, long[3]),
                                  (5, "clean")], "doc_id long, text string")
    once = corpus_pipeline.keep_one_of_each_group(spark, docs, scratch)
    assert Counter(r["text"] for r in once.collect()) == Counter([*long, None, "clean"])
    clean = corpus_pipeline.drop_test_items(spark, docs, scratch)
    assert Counter(map(tuple, clean.collect())) == Counter(t for t in map(tuple, docs.collect()) if t != (5, long[3]))
    docs.limit(0).withColumn("lang", F.lit("en")).write.parquet(f"{scratch}/documents.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0


def _shape(text: str) -> str:
    return re.sub("[a-z]", "a", re.sub("[0-9]", "0", text))
