"""Pseudonyms that keep the format of personal numbers, dates and addresses.

What looks like a card number, account number, phone number and so on is
validated first (check digits, calendar, ranges). A keyed Feistel network then
permutes all values of that kind among each other, so a pseudonym is valid too,
equal values have equal pseudonyms in every document, and only who has the key
can turn them back.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from datetime import date
from hashlib import shake_256
from ipaddress import IPv6Address
from math import isqrt
from string import ascii_lowercase, ascii_uppercase, digits

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from screenwise.llm.workers import frees_memory
from screenwise.session import ship_package

FOUND = "text string, found array<struct<kind:string,start:long,end:long>>"
ACCENTED = [chr(code) for code in range(0xC0, 0x100) if chr(code).isalpha()]
CLASSES = (digits, ascii_lowercase, ascii_uppercase, "".join(filter(str.islower, ACCENTED)), "".join(filter(str.isupper, ACCENTED)))
#: First day and the one after the last, for years of four digits and of two.
DAYS = {4: (date(1900, 1, 1).toordinal(), date(2100, 1, 1).toordinal()), 2: (date(1930, 1, 1).toordinal(), date(2030, 1, 1).toordinal())}
KINDS = {
    "email": r"(?<![\w.+-])[\w.+-]++@[\w-]++(?:\.[\w-]++)+",
    "secret": r"(?i:token|secret|password|api[_-]?key)[\"']?\s{0,9}[=:]\s{0,9}[\"']?[A-Za-z0-9_-]{16,}",
    "iban": r"\b(?:[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?|[a-z]{2}\d{2}(?: ?[a-z]{4})?(?: ?\d{4}){2,7}(?: ?\d{1,3})?)\b",
    "date": r"(?<![\d./-])(?:\d{4}-\d{2}-\d{2}|\d{1,2}[./]\d{1,2}[./]\d{4}|\d{1,2}/\d{1,2}/\d{2})(?![\d/-])",
    "ip": r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d)",
    "ipv6": r"(?<![\w:.])[0-9A-Fa-f]{3,4}:(?:[0-9A-Fa-f]{0,4}:){1,6}[0-9A-Fa-f]{0,4}(?![\w:])",
    "ssn": r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])",
    "card": r"(?<![\d-])\d(?:[ -]?\d){12,18}(?!-?\d)",
    "phone": r"(?<![\w(])(?:(?:\+33[ .-]?[1-9]|0[1-9])(?:[ .-]\d{2}){4}(?!\d)|(?:\+\d{1,3}[ .-]?(?:\(\d{2,4}\)|\d{2,4})|\(\d{3}\)|\d{3}(?=[ .-]))[ .-]?\d{3,4}[ .-]?\d{3,4}(?!\d))",
}
PATTERN = re.compile("|".join(f"(?P<{kind}>{pattern})" for kind, pattern in KINDS.items()))
EACH = {kind: re.compile(pattern) for kind, pattern in KINDS.items()}
#: Card numbers as they are printed. A part of a longer row of digits has to look like this, or tables of numbers would hold many.
PRINTED_CARD = re.compile(r"\d{13,19}|\d{4}([ -]?)\d{4}\1\d{4}\1\d{1,4}(?:\1\d{3})?|\d{4}([ -]?)\d{6}\2\d{4,5}")
HINT = re.compile(r"[0-9@]|(?i:token|secret|password|api[_-]?key)")


def permute(value: int, size: int, key: bytes, valid: Callable[[int], bool] = lambda _: True, back: bool = False) -> int:
    """A keyed permutation of the valid numbers below ``size``: eight Feistel rounds, walked on until the result is valid."""
    left = isqrt(size - 1) + 1
    right = -(-size // left)
    width = right.bit_length() // 8 + 9

    def shift(turn: int, half: int) -> int:
        return int.from_bytes(shake_256(b"%b|%d|%d" % (key, turn, half)).digest(width), "big")

    while True:
        a, b = divmod(value, right)
        for turn in reversed(range(8)) if back else range(8):
            sign = -1 if back else 1
            if turn % 2:
                b = (b + sign * shift(turn, a)) % right
            else:
                a = (a + sign * shift(turn, b)) % left
        value = a * right + b
        if value < size and valid(value):
            return value


def permute_text(text: str, key: bytes, valid: Callable[[str], bool] = lambda _: True, back: bool = False) -> str:
    """Permutes the Latin letters and digits of ``text``, each within its class; other characters stay."""
    classes = [next((group for group in CLASSES if char in group), char) for char in text]

    def written(value: int) -> str:
        out = []
        for group in reversed(classes):
            value, at = divmod(value, len(group))
            out.append(group[at])
        return "".join(reversed(out))

    value, size = 0, 1
    for char, group in zip(text, classes):
        value, size = value * len(group) + group.index(char), size * len(group)
    return written(permute(value, size, key, lambda x: valid(written(x)), back)) if size > 1 else text


def luhn(number: str) -> bool:
    """Whether the check digit of a card number is right."""
    values = [int(char) for char in reversed(number) if char.isdigit()]
    return sum(values[::2]) % 10 == -sum(sum(divmod(2 * value, 10)) for value in values[1::2]) % 10


def iban(number: str) -> bool:
    """Whether the check digits of an account number are right."""
    compact = number.replace(" ", "")
    return int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97 == 1


def _ssn(number: str) -> bool:
    area, group, serial = number.split("-")
    return area not in ("000", "666") and area < "900" and group != "00" and serial != "0000"


def _compact(text: str, change: Callable[[str], str]) -> str:
    """``change`` applied to the letters and digits alone, so separators don't matter."""
    changed = iter(change("".join(char for char in text if char.isalnum())))
    return "".join(next(changed) if char.isalnum() else char for char in text)


def _date(value: str, key: bytes, back: bool) -> str | None:
    """The pseudonym of a date: year first, day first or, if that isn't a date, month first.

    Month-first dates are permuted among those that can't be read otherwise, so
    the pseudonym is read as it was written.
    """
    mark = re.search(r"\D", value).group()
    written = re.split(r"\D", value)
    parts, digits_of_year = [int(part) for part in written], 4 if mark == "-" else len(written[2])
    low, high = DAYS[digits_of_year]
    if digits_of_year == 2:
        parts[2] += 1900 if parts[2] >= 30 else 2000
    # places of year, month and day
    for order in [(0, 1, 2)] if mark == "-" else [(2, 1, 0), (2, 0, 1)]:
        try:
            day = date(*[parts[place] for place in order]).toordinal()
        except ValueError:
            continue
        if not low <= day < high:
            return None
        month_first = order == (2, 0, 1)
        valid = lambda x: not month_first or date.fromordinal(low + x).day > 12
        new = date.fromordinal(low + permute(day - low, high - low, key, valid, back))
        written = dict(zip(order, (f"{new.year:04}"[-digits_of_year:], f"{new.month:02}", f"{new.day:02}")))
        return mark.join(written[place] for place in range(3))
    return None


def pseudonym(kind: str, value: str, key: bytes, back: bool = False) -> str | None:
    """The pseudonym of a value, or None if it isn't a valid one of its kind; ``back`` undoes it."""
    key = b"%b|%b" % (kind.encode(), key)
    if not value.isascii() and kind != "email":
        return None
    if kind == "email":
        name, _, host = value.partition("@")
        return f"{permute_text(name, key, back=back)}@{host}"
    if kind == "secret":
        at = re.search(r"[A-Za-z0-9_-]+$", value).start()
        return value[:at] + permute_text(value[at:], key, back=back)
    if kind == "date":
        return _date(value, key, back)
    if kind == "ip":
        parts = [int(part) for part in value.split(".")]
        if max(parts) > 255:
            return None
        return ".".join(map(str, permute(int.from_bytes(bytes(parts), "big"), 1 << 32, key, back=back).to_bytes(4, "big")))
    if kind == "ipv6":
        try:
            return str(IPv6Address(permute(int(IPv6Address(value)), 1 << 128, key, back=back)))
        except ValueError:
            return None
    if kind == "iban":
        return _compact(value, lambda x: x[:2] + permute_text(x[2:], key, lambda y: iban(x[:2] + y), back)) if iban(value) else None
    if kind == "ssn":
        return permute_text(value, key, _ssn, back) if _ssn(value) else None
    if kind == "card":
        return _compact(value, lambda x: permute_text(x, key, luhn, back)) if luhn(value) else None
    country = re.match(r"\+\d{1,3}(?=\D)|0(?=\d[ .-])|", value).end()
    return value[:country] + _compact(value[country:], lambda x: permute_text(x, key, back=back))


def _valid_at(line: str, match: re.Match, inside: int, key: bytes) -> tuple[str, int, str] | None:
    """Kind, end and pseudonym of the longest valid value where ``match`` starts; ``inside`` ends the last match that failed."""
    start = match.start()
    for kind in list(KINDS)[list(KINDS).index(match.lastgroup) :]:
        found = EACH[kind].match(line, start)
        if not found:
            continue
        ends = [found.end()]
        if kind in ("card", "iban"):  # these may have taken in what follows them
            ends += [start + gap.start() for gap in re.finditer(r"[ -]", found.group())][::-1]
        for end in ends:
            value = line[start:end]
            if kind == "card" and (end < found.end() or start < inside) and not PRINTED_CARD.fullmatch(value):
                continue
            if kind == "iban" and end < found.end() and not EACH[kind].fullmatch(value):
                continue
            new = pseudonym(kind, value, key)
            if new is not None:
                return kind, end, new
    return None


def pseudonymise(text: str, key: bytes) -> tuple[str, list[tuple[str, int, int]]]:
    """The text with pseudonyms, and kind, start and end (in the original) of everything replaced.

    Where a match isn't valid, its shorter parts are tried, and the search goes
    on right after its first character.
    """
    found: list[tuple[str, int, int]] = []
    if not HINT.search(text):
        return text, found
    parts, start = [], 0
    for line in text.split("\n"):
        kept = at = inside = 0
        while match := PATTERN.search(line, at) if at or HINT.search(line) else None:
            valid = _valid_at(line, match, inside, key)
            if valid is None:
                at, inside = match.start() + 1, max(inside, match.end())
                continue
            kind, end, new = valid
            parts += [line[kept : match.start()], new]
            found.append((kind, start + match.start(), start + end))
            kept = at = end
        parts += [line[kept:], "\n"]
        start += len(line) + 1
    return "".join(parts[:-1]), found


def with_pseudonyms(text: Column | str, key: str) -> Column:
    """A struct of the new ``text`` and the list of what was ``found`` (``kind, start, end``).

    A null text stays null, with nothing found. Numbers that fail their
    validation stay as they are.
    """

    @F.pandas_udf(FOUND)
    @frees_memory
    def changed(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            rows = [(None, []) if text is None else pseudonymise(text, key.encode()) for text in batch]
            found = [[{"kind": k, "start": a, "end": b} for k, a, b in spans] for _, spans in rows]
            yield pd.DataFrame({"text": pd.Series([row[0] for row in rows], dtype=object), "found": pd.Series(found, dtype=object)})

    return changed(text)


def replace_private(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with pseudonyms in ``text`` and a column ``found`` (replaced if there is one); see ``with_pseudonyms``."""
    ship_package(docs.sparkSession)
    marked = docs.select(F.struct("*").alias("row"), with_pseudonyms(F.col("text"), key).alias("new"))
    kept = [F.col("new.text").alias(n) if n == "text" else F.col("row")[n].alias(n) for n in docs.columns if n != "found"]
    return marked.select(*kept, F.col("new.found").alias("found"))
