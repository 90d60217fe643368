"""Document fingerprints as hash trees over sections, paragraphs and spans.

A text's sections are parted by blank lines, their paragraphs by line ends, and
a paragraph's spans end with a sentence or, after 16 characters, where the text
itself sets an end: at a space, a punctuation mark or one of a few letters and
digits.  So the spans after an edit soon fall back in step, also in a long line
without sentences.  Every node is the hash of its children's hashes, so equal
roots mean equal texts, and where two roots differ, following the differing
branches leads to the edits.

All of it is column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: White space stays with the span before it, so the spans make up the text.
_SPAN = r"(?s).{1,24}?[.!?]+\s+|.{16,47}?[\s\p{P}08HPXhpx]|.{1,48}"
#: Hex digits of a span's hash that the written fingerprint keeps.
SHORT = 10


def _node(children: Column) -> Column:
    return F.sha2(F.array_join(children, ","), 256)


def tree(text: Column) -> Column:
    """``struct(root, sections)``; a section has ``hash`` and ``paragraphs``, a
    paragraph ``hash`` and ``spans`` (hashes).  A null text is empty."""
    def paragraph(p: Column) -> Column:
        spans = F.transform(F.regexp_extract_all(p, F.lit(_SPAN), F.lit(0)), lambda s: F.sha2(s, 256))
        return spans

    def section(s: Column) -> Column:
        paragraphs = F.transform(F.transform(F.split(s, "\n", -1), paragraph),
                                 lambda spans: F.struct(_node(spans).alias("hash"), spans.alias("spans")))
        return paragraphs

    sections = F.transform(F.transform(F.split(F.coalesce(text, F.lit("")), "\n\n", -1), section), lambda p: F.struct(
        _node(F.transform(p, lambda x: x["hash"])).alias("hash"), p.alias("paragraphs")))
    return F.struct(_node(F.transform(sections, lambda s: s["hash"])).alias("root"), sections.alias("sections"))


def written(hashes: Column) -> Column:
    """A tree as one string: the root, a colon, then the start of every span's
    hash, without repeats."""
    spans = F.flatten(F.transform(hashes["sections"], lambda s: F.flatten(
        F.transform(s["paragraphs"], lambda p: p["spans"]))))
    short = F.array_distinct(F.transform(spans, lambda h: F.left(h, F.lit(SHORT))))
    return F.concat(hashes["root"], F.lit(":"), F.array_join(short, ","))


def likeness(a: Column, b: Column) -> Column:
    """From 0 to 1, how many spans two written fingerprints have in common: 1
    for equal roots, else twice the common spans over the spans of both."""
    def spans(x: Column) -> Column:
        return F.filter(F.split(F.substring_index(x, ":", -1), ","), lambda s: s != "")

    total = F.size(spans(a)) + F.size(spans(b))
    same = F.substring_index(a, ":", 1) == F.substring_index(b, ":", 1)
    return F.when(same, 1.0).when(total == 0, 0.0).otherwise(
        2.0 * F.size(F.array_intersect(spans(a), spans(b))) / F.greatest(total, F.lit(1)))


def edited_paragraphs(a: Column, b: Column) -> Column:
    """Where two trees differ: ``(section, paragraph)`` numbers, from 0, of the
    branches whose hashes differ or that only one tree has."""
    def differing(x: Column, y: Column) -> Column:
        both = F.sequence(F.lit(0), F.greatest(F.size(x), F.size(y), F.lit(1)) - 1)
        return F.filter(both, lambda i: ~F.get(x, i)["hash"].eqNullSafe(F.get(y, i)["hash"]))

    def within(i: Column) -> Column:
        x, y = (F.coalesce(F.get(t["sections"], i)["paragraphs"], F.filter(
            a["sections"][0]["paragraphs"], lambda _: F.lit(False))) for t in (a, b))
        return F.transform(differing(x, y), lambda j: F.struct(i.alias("section"), j.alias("paragraph")))

    return F.flatten(F.transform(differing(a["sections"], b["sections"]), within))
