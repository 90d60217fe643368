"""Character classes and small Column helpers shared by every text rule.

Spark evaluates regular expressions with ``java.util.regex``.  The field
rules of a template are written against the usual scripting-language regex
semantics, where ``\\w``, ``\\s`` and ``\\d`` are Unicode-aware and letter
case folds across Unicode.  Java's shorthands are ASCII-only, so every rule is
built from the explicit classes below, which keep the two engines in step.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character that counts as whitespace for the rules (the full Unicode
# ``isspace`` set): TAB LF VT FF CR, U+001C-U+001F, SPACE, NEL, NBSP, OGHAM
# SPACE MARK, U+2000-U+200A, LINE SEPARATOR, PARAGRAPH SEPARATOR, NARROW NBSP,
# MEDIUM MATHEMATICAL SPACE and IDEOGRAPHIC SPACE.
WS_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# The same set written as the body of a Java character class.
WS = (
    r"\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
)
# Whitespace that does not end a line.
HWS = r"\t\x{1F} \x{A0}\x{1680}\x{2000}-\x{200A}\x{202F}\x{205F}\x{3000}"
# Characters that end a line: LF, CR, VT, FF, U+001C-U+001E, NEL, LS, PS.
LINE_BREAKS = r"\n\r\x{0B}\f\x{1C}-\x{1E}\x{85}\x{2028}\x{2029}"

S = f"[{WS}]"  # one whitespace character
WORD = r"[\p{L}\p{N}_]"  # one word character: Unicode letter, digit or underscore
DIGIT = r"\p{Nd}"  # one Unicode decimal digit
NOT_WORD_AFTER = r"(?![\p{L}\p{N}_])"  # word boundary after a word character
NOT_WORD_BEFORE = r"(?<![\p{L}\p{N}_])"  # word boundary before a word character

# Case-insensitive with Unicode case folding, optionally dot-all.
CI = "(?iu)"
CIS = "(?isu)"


def quote(literal: str) -> str:
    """Quote a literal for a Java regex (the ``\\Q...\\E`` form)."""
    return r"\Q" + literal.replace(r"\E", r"\E\\E\Q") + r"\E"


def strip(col: Column) -> Column:
    """Remove leading and trailing whitespace (the full Unicode set)."""
    return F.btrim(col, F.lit(WS_CHARS))


def extract(text: Column, pattern: str, group: int = 1) -> Column:
    """First match's group, ``""`` on no match and on a null text."""
    return F.regexp_extract(F.coalesce(text, F.lit("")), pattern, group)
