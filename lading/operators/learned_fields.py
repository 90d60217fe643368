"""Load and carrier fields read by rules that are learned from hand-keyed records.

A rule is a place in a text: the words right before a value and the word after it.
Every known value found in its text proposes such places, with one to three words
before it.  Each place that recurs is then tried on all texts with known values, and
those that are most often right come first when other texts are read.  Labels, their
spelling and their order are never given.

Texts are searched for a value, or for the words before a place, from start to end
once.  Only what follows is compared with a pattern, so the work on a text grows with
its length alone, and places that it lacks cost little.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lading.functions.regex import S, strip
from lading.functions.text import strip_emphasis
from lading.session import stored

FIELDS = ("loadConfirmationNumber", "totalCarrierPay", "carrier_name", "carrier_mc", "carrier_address", "carrier_phone",
          "carrier_contact")
_WORDS_BEFORE = 3


def plain(text: Column) -> Column:
    """A text or value on one line, without emphasis and commas."""
    return strip(F.regexp_replace(F.replace(strip_emphasis(text), F.lit(",")), f"{S}+", " "))


def _quoted(text: str) -> str:
    return "\\Q" + text.replace("\\E", "\\E\\\\E\\Q") + "\\E"


def place_pattern(before: str, after: str) -> str:
    """What stands between two texts; at the end of the text, nothing comes after.
    The match takes the rest of the text, so that there is only one."""
    return rf"(?<!\S){_quoted(before)}(\S.*?)" + (rf"{_quoted(after)}(?!\S).*" if after else "$")


def _line(text: Column) -> Column:
    """A plain text with a space in front, so that each of its words follows one."""
    return F.concat(F.lit(" "), plain(text))


def _has(line: Column, before: Column) -> Column:
    return F.contains(line, F.concat(F.lit(" "), before))


def _read(line: Column, before: Column, pattern: Column) -> Column:
    """What stands at a place in a line that has the words before it, or null."""
    start = F.position(F.concat(F.lit(" "), before), line) + 1
    return F.get(F.regexp_extract_all(F.substr(line, start), pattern, F.lit(1)), 0)


def _places(known: DataFrame) -> DataFrame:
    """``(field, before, after, n)``: where known values stand in their texts."""
    value = F.concat(F.lit(r"(?<![\p{L}\p{N}])\Q"), F.replace("value", F.lit("\\E")), F.lit(r"\E(?![\p{L}\p{N}])"))
    until = F.get(F.regexp_extract_all("line", F.concat(F.lit("(?iu)^(.*?)"), "pattern"), F.lit(1)), 0)
    # the line from the last words before the value on
    near = F.substr("line", F.length("until") - F.length(F.substring_index("until", " ", -_WORDS_BEFORE - 1)) + 1)
    around = F.concat(F.lit(rf"(?iu)((?:\S+ ){{0,{_WORDS_BEFORE}}}\S*?)"), "pattern", F.lit(r"(\S* \S+|\S*$).*"))
    found = known.select("field", "line", value.alias("pattern")).select("field", "line", "pattern", until.alias("until")).select(
        "field", near.alias("near"), around.alias("around")).select(
        "field", *[F.get(F.regexp_extract_all("near", "around", F.lit(i)), 0).alias(name) for i, name in ((1, "before"), (2, "after"))])
    # the last part is what touches the value, such as a currency sign, or empty
    parts = F.split("before", " ", -1)
    befores = F.transform(F.filter(F.sequence(F.lit(2), F.lit(_WORDS_BEFORE + 1)), lambda k: k <= F.size(parts)),
                          lambda k: F.array_join(F.slice(parts, -k, k), " "))
    return found.select("field", F.explode_outer(befores).alias("before"), "after").where("before is not null").groupBy(
        "field", "before", "after").agg(F.count(F.lit(1)).alias("n"))


def learn_places(texts: DataFrame, records: DataFrame, share: float = 0.01, most: int = 8) -> dict[str, list[tuple[str, str]]]:
    """For each field, up to ``most`` places that hold it, best first: the text before
    and the text after it.

    ``records`` are hand-keyed values by ``source_file``; empty ones teach nothing.
    A place counts if it has at least ``share`` of a field's known values, and two,
    so the driver gets a few hundred places at most, however many records there are.
    """
    files = stored(texts.sparkSession, texts.select("source_file", "text").join(
        records.select("source_file", *FIELDS), "source_file").select(
        _line(F.col("text")).alias("line"), *[plain(F.col(f)).alias(f) for f in FIELDS]))
    cells = F.inline(F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("value")) for f in FIELDS]))
    known = files.select("line", cells).where("value != ''")
    places = _places(known)
    least = places.groupBy("field").agg((F.sum("n") * share / _WORDS_BEFORE).alias("least"))
    often = places.join(F.broadcast(least), "field").where("n >= 2 and n >= least").collect()
    if not often:
        return {}
    rules = known.sparkSession.createDataFrame(
        [(r["field"], r["before"], r["after"], place_pattern(r["before"], r["after"])) for r in often],
        "of string, before string, after string, pattern string")
    tried = known.join(F.broadcast(rules), (F.col("field") == F.col("of")) & _has(F.col("line"), F.col("before"))).select(
        "field", "before", "after", "value", _read(F.col("line"), F.col("before"), F.col("pattern")).alias("read"))
    scores = tried.groupBy("field", "before", "after").agg(
        F.count("read").alias("n"), F.count_if(F.lower("read") == F.lower("value")).alias("n_right")).collect()
    # two wrong answers more for each keep places with few values from coming first
    ranked = sorted((-r["n_right"] / (r["n"] + 2), place_pattern(r["before"], r["after"]), r["field"], (r["before"], r["after"]))
                    for r in scores if 2 * r["n_right"] > r["n"])
    return {f: [place for *_, field, place in ranked if field == f][:most] for f in FIELDS}


def read_places(texts: DataFrame, places: dict[str, list[tuple[str, str]]]) -> DataFrame:
    """``source_file`` and every field, from the first of its places that a text has.
    Values are on one line and without commas; what isn't found is empty."""
    line = F.col("line")

    def field(name: str) -> Column:
        found = [F.when(_has(line, F.lit(before)), _read(line, F.lit(before), F.lit(place_pattern(before, after))))
                 for before, after in places.get(name, [])]
        return F.coalesce(*found, F.lit("")).alias(name)

    return texts.select("source_file", _line(F.col("text")).alias("line")).select("source_file", *map(field, FIELDS))
