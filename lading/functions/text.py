"""Text normalization: the clean-up every field rule runs on.

Each function takes and returns a string ``Column`` and is a built-in Spark
expression (``regexp_replace``/``btrim``), so a projection of them stays inside
whole-stage code generation.  The rules run in a fixed order; running the whole
chain twice may change the text again, because lines are joined before they
are stripped.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from lading.functions.regex import CI, HWS, LINE_BREAKS, NOT_WORD_AFTER, S, WORD, strip


@dataclass(frozen=True)
class Rewrite:
    """A case-insensitive regex rewrite applied to every match, left to right."""

    pattern: str
    replacement: str


# The freight template's label rewrites, in the order they apply: any
# ``pickup`` ending a word becomes ``Pickup``; ``Del.`` then ``Date`` becomes
# ``Delivery Date``; the misspelt city ``Miami Lake,s`` becomes ``Miami Lakes``.
FREIGHT_LABEL_REWRITES = (
    Rewrite(CI + "pickup" + NOT_WORD_AFTER, "Pickup"),
    Rewrite(CI + r"Del\." + S + "*Date", "Delivery Date"),
    Rewrite(CI + "Miami Lake,s", "Miami Lakes"),
)


def strip_emphasis(text: Column) -> Column:
    """Delete every run of two or more ``*``; a single ``*`` stays."""
    return F.regexp_replace(text, r"\*{2,}", "")


def canonicalize_labels(text: Column, rules=FREIGHT_LABEL_REWRITES) -> Column:
    """Apply the template's label rewrites in order."""
    for rule in rules:
        text = F.regexp_replace(text, rule.pattern, rule.replacement)
    return text


def collapse_whitespace(text: Column) -> Column:
    """Runs of space/tab/no-break space become one space, CR LF and CR become
    LF, and three or more LFs become two."""
    text = F.regexp_replace(text, "[ \\t\\x{A0}]+", " ")
    text = F.regexp_replace(text, "\\r\\n?", "\n")
    return F.regexp_replace(text, "\\n{3,}", "\n\n")


def unwrap_lines(text: Column) -> Column:
    """An LF between a word character and an ASCII capital or digit becomes a
    space; all qualifying LFs are judged on the input at once."""
    return F.regexp_replace(text, f"(?<={WORD})\\n(?=[A-Z0-9])", " ")


def compact_lines(text: Column) -> Column:
    """Split at every line boundary, strip each line, drop blank lines and
    join with LF.

    Written as three linear regex passes instead of split/filter/join so it
    keeps whole-stage codegen: every line boundary becomes LF, then each
    whitespace run that holds an LF becomes one LF (the lookbehind anchors the
    match at the run's start, so long runs cost linear time), then the ends
    are stripped.
    """
    text = F.regexp_replace(text, f"\\r\\n|[{LINE_BREAKS}]", "\n")
    text = F.regexp_replace(text, f"(?<![{HWS}])[{HWS}]*+\\n[{HWS}\\n]*+", "\n")
    return strip(text)


def normalize_text(text: Column, rules=FREIGHT_LABEL_REWRITES) -> Column:
    """The template's full clean-up, applied once: emphasis, labels,
    whitespace, unwrapping, then line compaction.  Null or empty gives ``""``."""
    text = F.coalesce(text, F.lit(""))
    text = strip_emphasis(text)
    text = canonicalize_labels(text, rules)
    text = collapse_whitespace(text)
    text = unwrap_lines(text)
    return compact_lines(text)
