"""Replace personal data in texts by keyed pseudonyms of the same format.

E-mail addresses, phone numbers, network addresses, dates, social security, payment card and bank
account numbers are found by pattern and validated (value ranges, calendar, check digit). Each is read as
a row of small digits and permuted by a Feistel network whose shifts come from a keyed SHA-256.
So a value always gets the same pseudonym, which keeps documents linked, different values get
different ones, the pseudonym is valid in its format, and whoever holds the key can reverse it.
Everything is built from Spark SQL functions.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
MONTH = "(?:January|February|March|April|May|June|July|August|September|October|November|December)"
# A pseudonym has the digits of its original in the same places, so patterns look at places and at
# those digits that stay. The order counts: the first pattern that fits names the kind.
PRIVATE = "|".join(
    (
        r"(?<![\w.+-])[A-Za-z0-9._+-]{1,64}@[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63}){0,6}\.[A-Za-z]{2,24}(?![\w-])",  # mail
        r"(?<!\w)[A-Z]{2}\d\d ?[A-Z\d]{4}(?: ?(?=[A-Z]{0,3}\d)[A-Z\d]{4}){1,6}(?: ?(?=[A-Z]{0,2}\d)[A-Z\d]{1,3})?(?!\w)",  # bank account (IBAN)
        rf"(?<!\w)(?:{MONTH} [1-9]\d?, \d{{4}}|[1-9]\d? {MONTH} \d{{4}})(?!\w)",  # date with its month in words
        r"(?<![\w+])(?:\+\d{1,3}[ -]?)?\(\d{2,5}\)[ -]?\d{3,4}[ -]?\d{3,4}(?!\d)",  # phone with area in brackets
        r"(?<![\w+])\+(?=(?:[ ./-]?(?:\(0\) ?)?\d){7})\d{1,15}(?:[ -]?\(0\))?(?:[ ./-]?\d{1,8})?(?:[ ./-]\d{2,8}){0,5}(?!\d)",  # international phone
        r"(?<![\w.])(?:\d{1,3}\.){3}\d{1,3}(?!\w|\.\d)",  # network address
        r"(?<![\w/.-])(?:\d{4}-\d{2}-\d{2}(?=T\d{2}:\d{2})|(?:\d{4}-\d{2}-\d{2}|\d{4}/\d{2}/\d{2}|\d{1,2}(?:/\d{1,2}/|\.\d{1,2}\.|-\d{1,2}-)\d{4})(?![\w/-]|\.\d))",  # date
        r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])",  # social security number
        r"(?<![\w+./-])(?:1[ .-])?\d{3}[ .-]\d{3}[ .-]\d{4}(?![\w-])",  # phone in groups of 3, 3 and 4
        r"(?<![\w-])\d(?:[ -]?\d){12,18}(?![\w-])",  # payment card
        r"(?<![\w+./-])0(?=(?:[ ./-]?\d){8,11}(?![ ./-]?\d))\d{1,10}(?:[ ./-]\d{2,8}){0,4}(?![\w-])",  # phone with a leading 0
    )
)
COUNTRY = r"^\+(?:\d{1,3}(?!\d)|[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})(?:[ -]?\(0\))?"
FIRST_DAY = "1920-01-01"  # dates are permuted among the 256 * 256 days from here, up to June 2099


def _days_by_style(leap: bool) -> str:
    """All ways to write the days of a year, day or month first: styles parted by ``;``, days by ``,``.

    Each text stands once; one that can be read both ways counts as day first.
    """
    styles: dict[tuple, dict[str, None]] = {}
    seen = set()
    for day_first in (True, False):
        for month, length in enumerate((31, 29 if leap else 28, 31, 30, 31, 30, 31, 31, 30, 31, 30, 31), 1):
            for day, (a, b) in product(range(1, length + 1), product(("{}", "{:02}"), repeat=2)):
                first, second = (a.format(day), b.format(month)) if day_first else (a.format(month), b.format(day))
                text = f"{first}/{second}"
                if text not in seen:
                    seen.add(text)
                    mixed = len(text) == 4 and "0" in (first[0], second[0])  # one number with a leading 0, one without
                    styles.setdefault((day_first, len(first), len(second), mixed), {})[text] = None
    return ";".join(",".join(days) for days in styles.values())


COMMON_YEAR, LEAP_YEAR = _days_by_style(False), _days_by_style(True)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _permuted(digits: Column, bases: Column, key: Column, reverse: bool) -> Column:
    """Feistel permutation of a row of digits, each below its own base.

    In turn, the digits of one half are shifted by numbers drawn from the key and the other half.
    """
    middle = F.floor(F.size(digits) / 2)

    def turn(state: Column, number: Column) -> Column:
        first = number % 2 == 0
        other = F.filter(state, lambda _, i: (i >= middle) == first)
        seed = F.sha2(F.concat_ws(",", key, number.cast("string"), other.cast("array<string>")), 256)

        def shifted(drawn: Column, digit: Column, i: Column) -> Column:
            draw = F.conv(F.substring(F.sha2(F.concat(drawn, i.cast("string")), 256), 1, 8), 16, 10).cast("long")
            moved = F.pmod(digit - draw if reverse else digit + draw, F.get(bases, i)).cast("int")
            return F.when((i < middle) == first, moved).otherwise(digit)

        return _let(seed, lambda drawn: F.transform(state, lambda digit, i: shifted(drawn, digit, i)))

    rounds = F.sequence(F.lit(0), F.lit(ROUNDS - 1))
    return F.aggregate(F.reverse(rounds) if reverse else rounds, digits, turn)


def _characters(value: Column, key: Column, reverse: bool) -> Column:
    """Permute digits among digits and letters among letters of their case; other marks stay."""

    def first_of_kind(code: Column) -> Column:
        return F.when(code.between(48, 57), 48).when(code.between(65, 90), 65).when(code.between(97, 122), 97).otherwise(code)

    def permuted(codes: Column) -> Column:
        digits = F.transform(codes, lambda c: c - first_of_kind(c))
        bases = F.transform(codes, lambda c: F.when(c.between(48, 57), 10).when(first_of_kind(c) == c, F.when(c.isin(65, 97), 26).otherwise(1)).otherwise(26))
        moved = _permuted(digits, bases, key, reverse)
        return F.array_join(F.zip_with(moved, codes, lambda d, c: F.char(first_of_kind(c) + d)), "")

    return _let(F.transform(F.split(value, ""), F.ascii), permuted)


def _luhn(number: Column) -> Column:
    """The Luhn sum of the digits in a string, the last of which counts once."""
    digits = F.transform(F.split(F.reverse(F.regexp_replace(number, "[^0-9]", "")), ""), lambda d: d.cast("int"))
    worth = F.transform(digits, lambda d, i: F.when(i % 2 == 0, d).otherwise(d * 2 - F.when(d > 4, 9).otherwise(0)))
    return F.aggregate(worth, F.lit(0), lambda total, d: total + d)


def _account(value: Column, key: Column, reverse: bool) -> Column:
    """The pseudonym of a bank account number with its country and new check digits; null if those of
    ``value`` are wrong."""
    number = value.substr(F.lit(5), F.length(value))

    def check(number: Column) -> Column:
        codes = F.transform(F.split(F.concat(F.replace(number, F.lit(" "), F.lit("")), F.left(value, F.lit(2)), F.lit("00")), ""), F.ascii)
        rest = F.aggregate(codes, F.lit(0), lambda total, c: F.when(c < 65, total * 10 + c - 48).otherwise(total * 100 + c - 55) % 97)
        return F.lpad((98 - rest).cast("string"), 2, "0")

    moved = _let(_characters(number, key, reverse), lambda n: F.concat(F.left(value, F.lit(2)), check(n), n))
    return F.when(value.substr(3, 2) == check(number), moved)


def _date(value: Column, pattern: str, key: Column, reverse: bool) -> Column:
    """The pseudonym of a date; null if it isn't in the calendar or out of range."""
    start = F.lit(FIRST_DAY).cast("date")
    day = F.date_diff(F.try_to_date(value, pattern), start)
    moved = _permuted(F.array(F.shiftright(day, 8), day % 256), F.array(F.lit(256), F.lit(256)), key, reverse)
    shown = _let(moved, lambda d: F.date_format(F.date_add(start, F.get(d, F.lit(0)) * 256 + F.get(d, F.lit(1))), pattern))
    return F.when(day.between(0, 65535), shown)


def _written_date(value: Column, key: Column, reverse: bool) -> Column:
    """The pseudonym of a date that ends with the year, in the same style and with a year of the
    same length; null if it isn't in the calendar or not of 1920 to 2099."""
    mark = F.regexp_extract(value, "[./-]", 0)
    years = F.right(value, F.lit(4)).cast("int") - 1920
    leap = years % 4 == 0
    text = F.regexp_replace(value.substr(F.lit(1), F.length(value) - 5), "[.-]", "/")
    styles = F.split(F.when(leap, LEAP_YEAR).otherwise(COMMON_YEAR), ";")
    days = F.split(F.get(F.filter(styles, lambda s: F.concat(F.lit(","), s, F.lit(",")).contains(F.concat(F.lit(","), text, F.lit(",")))), F.lit(0)), ",")

    def shown(days: Column) -> Column:
        year = F.when(leap, F.shiftright(years, 2)).otherwise(F.shiftright(years, 2) * 3 + years % 4 - 1)
        place = (F.array_position(days, text) - 1).cast("int")
        moved = _permuted(F.array(year, place), F.array(F.when(leap, 45).otherwise(135), F.size(days)), key, reverse)
        return _let(moved, lambda m: F.concat(F.replace(F.get(days, F.get(m, F.lit(1))), F.lit("/"), mark), mark, (1920 + new_years(F.get(m, F.lit(0)))).cast("string")))

    def new_years(year: Column) -> Column:
        return F.when(leap, year * 4).otherwise(F.floor(year / 3) * 4 + year % 3 + 1)

    return F.when(years.between(0, 179) & days.isNotNull(), _let(days, shown))


def pseudonym(value: Column, key: Column, reverse: bool = False) -> Column:
    """The pseudonym of one match of ``PRIVATE``; the value itself if it isn't valid.

    Mail domains stay, and so do the country codes and leading zeros of phone numbers.
    """
    at = F.instr(value, "@")
    mail = F.concat(_characters(value.substr(F.lit(1), at - 1), key, reverse), value.substr(at, F.length(value)))

    def phone(stays: str) -> Column:
        start = F.length(F.regexp_extract(value, stays, 0))
        return F.concat(value.substr(F.lit(1), start), _characters(value.substr(start + 1, F.length(value)), key, reverse))

    octets = F.transform(F.split(value, r"\."), lambda o: o.cast("int"))
    address = F.array_join(_permuted(octets, F.array(*[F.lit(256)] * 4), key, reverse).cast("array<string>"), ".")
    payload = _characters(value.substr(F.lit(1), F.length(value) - 1), key, reverse)
    card = _let(payload, lambda p: F.concat(p, F.pmod(-_luhn(F.concat(p, F.lit("0"))), F.lit(10)).cast("string")))
    return F.coalesce(
        F.when(at > 0, mail)
        .when(value.rlike(r"^[A-Z]{2}\d"), _account(value, key, reverse))
        .when(value.rlike("^[A-Z]"), _date(value, "MMMM d, yyyy", key, reverse))
        .when(value.rlike(r"^\d\d? [A-Z]"), _date(value, "d MMMM yyyy", key, reverse))
        .when(value.rlike(r"^[+(]"), phone(COUNTRY))
        .when(value.rlike(r"^(?:\d{1,3}\.){3}\d{1,3}$"), F.when(F.forall(octets, lambda o: o < 256), address))
        .when(value.rlike(r"^\d{4}-\d\d-\d\d$"), _date(value, "yyyy-MM-dd", key, reverse))
        .when(value.rlike(r"^\d{4}/\d\d/\d\d$"), _date(value, "yyyy/MM/dd", key, reverse))
        .when(value.rlike(r"^\d{1,2}[./-]\d{1,2}[./-]\d{4}$"), _written_date(value, key, reverse))
        .when(value.rlike(r"^\d{3}-\d\d-\d{4}$"), _characters(value, key, reverse))
        .when(value.rlike(r"^(?:1[ .-])?\d{3}[ .-]\d{3}[ .-]\d{4}$"), phone(r"^1[ .-]"))
        .when(F.length(F.regexp_replace(value, "[^0-9]", "")) < 13, phone("^0"))
        .when(_luhn(value) % 10 == 0, card),
        value,
    )


def with_secret(rows: DataFrame, secret: str, name: str = "secret") -> DataFrame:
    """``rows`` with a column that holds the secret key, joined as a table of one row.

    Plans, and with them logs, name the column but never show what it holds.
    """
    return rows.crossJoin(F.broadcast(rows.sparkSession.createDataFrame([(secret,)], f"`{name}` string")))


def pseudonymized(text: Column, key: Column, reverse: bool = False) -> Column:
    """A struct of the text with all personal data replaced, and n_private, how many there were.

    ``key`` should be a column (see :func:`with_secret`), as literals are shown in plans and logs.
    ``reverse`` gives back the original from a text made with the same key. A null text stays
    null with n_private 0; texts without personal data stay as they are.
    """

    def rebuilt(found: Column) -> Column:
        return _let(
            F.transform(found, lambda value: pseudonym(value, key, reverse)),
            lambda new: F.struct(
                F.array_join(F.zip_with(F.split(text, PRIVATE, -1), new, lambda kept, n: F.concat(kept, F.coalesce(n, F.lit("")))), "").alias("text"),
                F.size(F.filter(F.zip_with(found, new, lambda a, b: a != b), lambda changed: changed)).alias("n_private"),
            ),
        )

    same = F.struct(text.alias("text"), F.lit(0).alias("n_private"))
    return F.when(text.rlike("[0-9@]"), _let(F.regexp_extract_all(text, F.lit(PRIVATE), F.lit(0)), rebuilt)).otherwise(same)
