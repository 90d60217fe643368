"""Format-preserving pseudonyms for numbers, dates and addresses in text.

A value is split in two halves, and each half in turn is shifted by amounts that
a keyed hash of the other half yields: a Feistel network.  It maps the values of
a format one to one onto values of the same format, so equal values get equal
pseudonyms in all documents, different ones stay different, and the text keeps
its shape.  Only values that pass their format's test are replaced.

========  =====================================  ================================
kind      test                                   kept
========  =====================================  ================================
card      13 to 19 digits with a right check     separators; the new check digit
          digit                                  is right, too
account   an IBAN of its country's length with   country, spaces; the new check
          right check digits                     digits are right, too
phone     country code, area code in brackets,   country code, layout
          or as 305-555-0100 or 305.555.0100
person    a US social security number that can   hyphens; being such a number
          be given out, as 078-05-1120
ip        four numbers up to 255                 being such an address
date      a day of the calendar, as 2024-02-29,  layout, hundred years from
          29.02.2024 or 02/29/2024, or with      ..30 to ..29
          single digits as 2/9/2024
email     an @ between a name and a domain       domain, letters stay letters
                                                 of their alphabet
========  =====================================  ================================

Values may stand side by side: one ends where the next begins, and a card number
is found among other numbers, too.

All of it is column expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
#: Latin, Greek and Cyrillic letters.  Other scripts may stand beside a value without a space.
_LETTER = r"A-Za-z\u00C0-\u00D6\u00D8-\u00F6\u00F8-\u024F\u0370-\u04FF"
_EMAIL = rf"[{_LETTER}\u0300-\u036F0-9._%+-]++@[{_LETTER}0-9-]+(?:\.[{_LETTER}0-9-]+)+"
_IP = r"(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\.?\d)"
_DATE = r"\d{4}-\d{2}-\d{2}(?!\d)|\d{1,2}\.\d{1,2}\.\d{4}(?!\d)|\d{1,2}/\d{1,2}/\d{4}(?!\d)"
_PLAIN_PHONE = r"(?:1-)?\d{3}-\d{3}-\d{4}(?![-.]?\d)|(?:1\.)?\d{3}\.\d{3}\.\d{4}(?![-.]?\d)"
_PERSON = r"(?!000|666|9)\d{3}-(?!00)\d{2}-(?!0000)\d{4}(?![-.]?\d)"
_GROUPED = r"\d{4}[ -](?:\d{4}[ -]\d{4}[ -]\d|\d{6}[ -]\d{4})"
#: Where a row of numbers with spaces ends, as another value begins.
_NEXT = f"{_EMAIL}|{_IP}|{_DATE}|{_PLAIN_PHONE}|{_PERSON}"
#: Characters in an IBAN, and the countries whose IBANs have so many.
IBAN_COUNTRIES = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST", 26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HU LB NI PL SV",
    29: "BR EG PS QA UA", 30: "JO KW MU", 31: "MT SC", 32: "LC", 33: "RU",
}
_FORMS = {
    "email": _EMAIL,
    "account": r"(?=[A-Z]{2}\d{2})(?:" + "|".join(
        rf"(?:{countries.replace(' ', '|')})\d\d(?: ?[A-Z0-9]){{{n - 4}}}" for n, countries in IBAN_COUNTRIES.items())
               + r")(?![A-Za-z0-9])",
    "ip": _IP,
    "date": _DATE,
    "person": _PERSON,
    "phone": rf"{_PLAIN_PHONE}|"
             r"(?:\+\d{1,3}[ .-]?)?\(\d{3}\)[ .-]?\d{3}[ .-]?\d{4}(?!\d)|"
             rf"\+\d{{1,3}}[ .-]?\d{{2,4}}(?:(?:[.-]| (?!{_NEXT}|{_GROUPED}))?\d{{2,4}}){{2,3}}(?!\d)",
    # all numbers in a row; _cards looks for the card numbers among them
    "card": rf"(?=\d(?:[ -]?\d){{12}})\d++(?:(?:-| (?!{_NEXT}))\d++)*+",
}
#: How card numbers are written.  Where two begin at one place, the first counts:
#: only some issuers' numbers, from 50, 56 to 58 and 6, often have more than 16 digits.
_LAYOUTS = [
    r"\d{13,19}",
    r"(?=5[0678]|6)\d{4}(?<s>[ -])(?:\d{4}\k<s>){3}\d{1,3}",
    r"\d{4}(?<s>[ -])(?:\d{4}\k<s>){2}\d{4}",
    r"\d{4}(?<s>[ -])(?:\d{4}\k<s>){2,3}\d{1,3}",
    r"\d{4}(?<s>[ -])\d{6}\k<s>\d{4,5}",
    r"\d{4}(?<s>[ -])\d{3}\k<s>\d{3}\k<s>\d{3}",
    r"\d{6}(?<s>[ -])\d{13}",
]
#: A match doesn't start inside a word, number or address.
_ANY = rf"(?<![{_LETTER}0-9._%+-])(?:" + "|".join(f"(?:{p})" for p in _FORMS.values()) + ")"


#: First and last characters of the alphabets in which a letter moves.
_ALPHABETS = ["09", "az", "AZ", "\u00c0\u00d6", "\u00d8\u00de", "\u00df\u00f6", "\u00f8\u00ff", "\u0100\u017f",
              "\u0391\u03a1", "\u03a3\u03a9", "\u03b1\u03c9", "\u0410\u042f", "\u0430\u044f"]


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, r"[^0-9]", "")


def _number(hex_digits: Column) -> Column:
    return F.conv(hex_digits, 16, 10).cast("long")


def _shifted(half: Column, other: Column, key: str, step: Column) -> Column:
    """``half`` with every digit and letter moved within its kind by a keyed
    hash of ``other``."""
    stream = F.sha2(F.concat_ws("|", F.lit(key), step.cast("string"), other), 256)

    def moved(char: Column, i: Column) -> Column:
        by, code = _number(F.substr(stream, i % 32 * 2 + 1, F.lit(2))), F.ascii(char)
        out = None
        for first, last in _ALPHABETS:
            new = (code - ord(first) + by) % (ord(last) - ord(first) + 1) + ord(first)
            new = F.char(new) if ord(last) < 256 else F.decode(F.unhex(F.lpad(F.hex(new), 4, "0")), "UTF-16BE")
            within = code.between(ord(first), ord(last))
            out = F.when(within, new) if out is None else out.when(within, new)
        return out.otherwise(char)

    return F.when(half == "", "").otherwise(F.array_join(F.transform(F.split(half, ""), moved), ""))


def permuted_text(value: Column, key: str) -> Column:
    """A one-to-one map on the texts with the same kinds of characters."""
    left = F.floor(F.length(value) / 2).cast("int")
    start = F.struct(F.substr(value, F.lit(1), left).alias("a"), F.substr(value, left + 1).alias("b"))

    def step(s: Column, i: Column) -> Column:
        return F.when(i % 2 == 0, F.struct(_shifted(s["a"], s["b"], key, i).alias("a"), s["b"].alias("b"))).otherwise(
            F.struct(s["a"].alias("a"), _shifted(s["b"], s["a"], key, i).alias("b")))

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, step, lambda s: F.concat(s["a"], s["b"]))


def permuted_number(value: Column, rows: Column, columns: Column, key: str) -> Column:
    """A one-to-one map on the numbers from 0 to before ``rows * columns``."""
    def by(step: Column, other: Column) -> Column:
        return _number(F.substr(F.sha2(F.concat_ws("|", F.lit(key), step.cast("string"), other.cast("string")), 256),
                                F.lit(1), F.lit(12)))

    start = F.struct(F.floor(value / columns).cast("long").alias("a"), (value % columns).cast("long").alias("b"))

    def step(s: Column, i: Column) -> Column:
        a = F.when(i % 2 == 0, (s["a"] + by(i, s["b"])) % rows).otherwise(s["a"])
        b = F.when(i % 2 == 1, (s["b"] + by(i, s["a"])) % columns).otherwise(s["b"])
        return F.struct(a.alias("a"), b.alias("b"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, step, lambda s: s["a"] * columns + s["b"])


def _in_layout(original: Column, digits: Column) -> Column:
    """The digits of ``original`` replaced one after the other."""
    return F.array_join(F.transform(F.split(original, ""), lambda c, i: F.when(
        c.rlike("[0-9]"), F.substr(digits, F.length(_digits(F.substr(original, F.lit(1), i + 1))), F.lit(1))
    ).otherwise(c)), "")


def check_digit(payload: Column) -> Column:
    """The last digit of a card number, from the digits before it."""
    def add(total: Column, x: Column) -> Column:
        return total + F.when(x > 9, x - 9).otherwise(x)

    each = F.transform(F.split(F.reverse(payload), ""), lambda c, i: c.cast("int") * F.when(i % 2 == 0, 2).otherwise(1))
    return ((10 - F.aggregate(each, F.lit(0), add) % 10) % 10).cast("string")


def _replaced(text: Column, pattern: Column, new: Callable[[Column], Column]) -> Column:
    """``text`` with ``new`` of each match in the match's place."""
    found = F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), new)
    between = F.split(text, pattern, -1)
    return F.array_join(F.flatten(F.zip_with(between, found, lambda a, b: F.array(a, F.coalesce(b, F.lit(""))))), "")


def _is_card(value: Column) -> Column:
    digits = _digits(value)
    return check_digit(F.substr(digits, F.lit(1), F.length(digits) - 1)) == F.right(digits, F.lit(1))


def _card(value: Column, key: str) -> Column:
    digits = _digits(value)
    new = permuted_text(F.substr(digits, F.lit(1), F.length(digits) - 1), f"{key}|card")
    return _in_layout(value, F.concat(new, check_digit(new)))


def _cards(value: Column, key: str) -> Column:
    """A row of numbers with the card numbers among them replaced.  If it has
    none in a usual layout, the whole row may be one."""
    # looking ahead finds numbers that overlap, so a wrong one hides none
    written = F.flatten(F.array(*[
        F.regexp_extract_all(value, F.lit(rf"(?<!\d)(?=({layout})(?!\d))"), F.lit(1)) for layout in _LAYOUTS]))
    right = F.array_join(F.filter(written, _is_card), "|")
    whole = value.rlike(r"^\d(?:[ -]?\d){12,18}$") & _is_card(value)
    return F.transform(F.array(right), lambda cards: F.when(cards != "", _replaced(
        value, F.concat(F.lit(r"(?<!\d)(?:"), cards, F.lit(r")(?!\d)")), lambda v: _card(v, key))).when(
            whole, _card(value, key)).otherwise(value))[0]


def _iban_digits(country: Column, account: Column) -> Column:
    """The check digits of an IBAN: with them at its end, letters as the numbers
    from 10 to 35, the whole number leaves 1 when divided by 97."""
    def add(rest: Column, c: Column) -> Column:
        return F.when(c.rlike("[0-9]"), rest * 10 + c.cast("int")).otherwise(rest * 100 + F.ascii(c) - 55) % 97

    rest = F.aggregate(F.split(F.concat(account, country, F.lit("00")), ""), F.lit(0), add)
    return F.lpad((98 - rest).cast("string"), 2, "0")


def _is_iban(value: Column) -> Column:
    plain = F.replace(value, F.lit(" "), F.lit(""))
    return _iban_digits(F.left(plain, F.lit(2)), F.substr(plain, F.lit(5))) == F.substr(plain, F.lit(3), F.lit(2))


def _iban(value: Column, key: str) -> Column:
    plain = F.replace(value, F.lit(" "), F.lit(""))
    country, account = F.left(plain, F.lit(2)), permuted_text(F.substr(plain, F.lit(5)), f"{key}|account")
    new = F.concat(country, _iban_digits(country, account), account)
    return F.array_join(F.transform(F.split(value, ""), lambda c, i: F.when(c == " ", c).otherwise(F.substr(
        new, F.length(F.replace(F.substr(value, F.lit(1), i + 1), F.lit(" "), F.lit(""))), F.lit(1)))), "")


def _person(value: Column, key: str) -> Column:
    """Areas are 001 to 899 without 666, groups 01 to 99, serials 0001 to 9999."""
    area, group, serial = (F.split(value, "-")[i].cast("long") for i in range(3))
    area = area - F.when(area > 666, 2).otherwise(1)
    new = permuted_number((area * 99 + group - 1) * 9999 + serial - 1, F.lit(898 * 99), F.lit(9999), f"{key}|person")
    area, group, serial = F.floor(new / (99 * 9999)), F.floor(new / 9999) % 99 + 1, new % 9999 + 1
    area = area + F.when(area >= 665, 2).otherwise(1)
    return F.format_string("%03d-%02d-%04d", area, group, serial)


def _phone(value: Column, key: str) -> Column:
    digits = _digits(value)
    code = F.length(_digits(F.regexp_extract(value, r"^\+\d{1,3}(?=[ .(-])", 0)))
    code = F.when(code > 0, code).otherwise(F.greatest(F.length(digits) - 10, F.lit(0)))
    return _in_layout(value, F.concat(F.substr(digits, F.lit(1), code),
                                      permuted_text(F.substr(digits, code + 1), f"{key}|phone")))


def _ip(value: Column, key: str) -> Column:
    number = F.aggregate(F.split(value, r"\."), F.lit(0).cast("long"), lambda n, part: n * 256 + part.cast("long"))
    new = permuted_number(number, F.lit(65536), F.lit(65536), f"{key}|ip")
    return F.concat_ws(".", *[(F.shiftright(new, s) % 256).cast("string") for s in (24, 16, 8, 0)])


def _date(value: Column, key: str) -> Column:
    layout = F.when(value.contains("-"), "yyyy-MM-dd").when(value.contains("."), "dd.MM.yyyy").otherwise("MM/dd/yyyy")
    cut = F.split(value, "[-./]")
    y, m, d = (F.when(layout == "yyyy-MM-dd", cut[a]).when(layout == "dd.MM.yyyy", cut[b]).otherwise(cut[c])
               for a, b, c in ((0, 2, 2), (1, 1, 0), (2, 0, 1)))
    day = F.concat_ws("-", y, m, d).try_cast("date")
    century = F.floor((F.year(day) - 30) / 100) * 100 + 30
    first = F.make_date(century.cast("int"), F.lit(1), F.lit(1))
    # 36,525 days, or a day less if the year ..00 has no leap day
    leap = F.datediff(F.make_date((century + 100).cast("int"), F.lit(1), F.lit(1)), first) == 36525
    new = permuted_number(F.datediff(day, first), F.when(leap, 75).otherwise(92), F.when(leap, 487).otherwise(397),
                          f"{key}|date")
    moved = F.date_add(first, new.cast("int"))
    single = value.rlike(r"^(?:\d\d[./])?\d[./]")
    parts = F.date_format(moved, "yyyy"), *[
        F.when(single, F.date_format(moved, x)).otherwise(F.date_format(moved, x * 2)) for x in "Md"]
    written = F.when(layout == "yyyy-MM-dd", F.concat_ws("-", *parts)).when(
        layout == "dd.MM.yyyy", F.concat_ws(".", *parts[::-1])).otherwise(F.concat_ws("/", parts[1], parts[2], parts[0]))
    return F.when((F.year(day) >= 130) & (F.year(day) < 9930), written).otherwise(value)


def _email(value: Column, key: str) -> Column:
    name = F.substring_index(value, "@", 1)
    return F.concat(permuted_text(name, f"{key}|email"), F.substr(value, F.length(name) + 1))


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one value that has one of the formats; a value that
    fails its format's test is returned as it is."""
    kinds = {"email": _email, "account": _iban, "ip": _ip, "date": _date, "person": _person, "phone": _phone, "card": _cards}
    out = None
    for kind, replace in kinds.items():
        # what only looks like an account may hold a card number
        form = f"{_FORMS['card']}|{_FORMS['account']}" if kind == "card" else _FORMS[kind]
        matches = value.rlike(f"^(?:{form})$")
        if kind == "account":
            matches = matches & _is_iban(value)
        out = F.when(matches, replace(value, key)) if out is None else out.when(matches, replace(value, key))
    return out.otherwise(value)


def pseudonymise(docs: DataFrame, key: str, column: str = "text") -> DataFrame:
    """``docs`` with every personal value in ``column`` replaced.

    ``key`` is secret; the same key gives the same pseudonyms.  Null and empty
    texts, texts without such values, and all other columns stay as they are.
    """
    if not key:
        raise ValueError("pseudonyms need a key")
    text = F.col(f"`{column}`")
    joined = _replaced(text, F.lit(_ANY), lambda v: pseudonym(v, key))
    return docs.withColumn(column, F.when(text.rlike("[0-9@]") & text.rlike(_ANY), joined).otherwise(text))
