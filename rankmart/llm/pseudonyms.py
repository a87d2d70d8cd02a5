"""Personal data replaced by format-preserving pseudonyms.

A found value is read as a whole number inside the set of all values of its
format, permuted there with a key, and written back in the same form. The
permutation is a Feistel network; results outside the set go round again
(cycle walking). So equal values get equal pseudonyms in every document,
different values never get the same one, and a pseudonym passes the checks that
the value passed: card numbers keep their check digit, dates stay dates. Who
holds the key can undo it with ``reverse=True``.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, StructField, StructType

from rankmart.llm.batches import small

ROUNDS = 8
FIRST_DAY, LAST_DAY = dt.date(1900, 1, 1).toordinal(), dt.date(2099, 12, 31).toordinal()

# Countries by the length of their bank account numbers (IBAN).
ACCOUNTS = {15: "NO", 16: "BE", 18: "DK FI FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU XK", 21: "CH HR LI LV",
            22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST",
            26: "IS TR", 27: "FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HU LB PL SV", 29: "BR EG PS QA UA",
            30: "JO KW MU", 31: "MT SC", 32: "LC"}
_ACCOUNT = "|".join(rf"(?:{'|'.join(names.split())})\d\d(?: ?[A-Z0-9]){{{size - 4}}}" for size, names in ACCOUNTS.items())
COUNTRY_CODE = re.compile(r"7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3}")

FOUND = re.compile(
    # Names may hold letters of any alphabet, also with accents as marks of their own.
    r"(?P<email>(?u:(?<![\w.+\u0300-\u036f-])[^\W_][\w.+\u0300-\u036f-]*@(?:[\w-]+\.)+[^\W\d_]{2,}(?!\w)))"
    r"|(?P<ip>(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?![\d]|\.\d))"
    r"|(?P<date>(?<![\d/-])(?:\d{4}-\d\d-\d\d|\d\d/\d\d/\d{4}|\d\d\.\d\d\.\d{4})(?![\d/-]))"
    r"|(?P<ssn>(?<![\d-])\d{3}-\d\d-\d{4}(?![\d-]))"
    r"|(?P<phone>(?<![\w+])(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\d))"
    # Behind a country code any grouping; a date behind the number isn't part of it.
    r"|(?P<abroad>(?<![\w+])\+(?:1\d{10}|[2-9]\d{1,2}"
    r"(?:(?:[ ./-](?!\d{4}-\d\d-\d\d|\d\d[./]\d\d[./]\d{4}))?\(?\d\)?){6,12})(?!\d))"
    rf"|(?P<iban>(?<![A-Za-z0-9])(?:{_ACCOUNT})(?![A-Za-z0-9]))"
    r"|(?P<card>(?<!\d)(?:\d{13,19}|\d{4}(?P<space>[ -])\d{6}(?P=space)\d{5}|\d{4}(?P<gap>[ -])\d{4}(?P=gap)\d{4}(?P=gap)\d{4})(?!\d))", re.ASCII)


def permute(value: int, size: int, key: bytes, kind: str, reverse: bool = False) -> int:
    """A keyed permutation of ``range(size)``, another one for each ``kind``."""
    half = max(1, ((size - 1).bit_length() + 1) // 2)
    mask, order = (1 << half) - 1, range(ROUNDS)
    while True:
        left, right = value >> half, value & mask
        for number in reversed(order) if reverse else order:
            seen = left if reverse else right
            mixed = int.from_bytes(hashlib.blake2b(f"{kind}:{size}:{number}:{seen}".encode(), key=key).digest()) & mask
            left, right = (right ^ mixed, left) if reverse else (right, left ^ mixed)
        value = left << half | right
        if value < size:
            return value


def check_digit(digits: str) -> str:
    """The Luhn check digit that belongs behind ``digits``."""
    total = sum(sum(divmod(int(d) * (2 - i % 2), 10)) for i, d in enumerate(reversed(digits)))
    return str(-total % 10)


def _account_check(country: str, body: str) -> str:
    """The two check digits of a bank account number."""
    return f"{98 - int(''.join(str(int(c, 36)) for c in f'{body}{country}00')) % 97:02}"


def _refill(shape: str, digits: str) -> str:
    """``shape`` with its digits replaced in order."""
    left = iter(digits)
    return "".join(next(left) if c.isdigit() else c for c in shape)


def _mixed(text: str, alphabets: list[str], key: bytes, kind: str, reverse: bool) -> str:
    """Permute a text among all texts whose i-th character comes from ``alphabets[i]``."""
    value, size = 0, 1
    for character, alphabet in zip(text, alphabets):
        value, size = value * len(alphabet) + alphabet.index(character), size * len(alphabet)
    value, out = permute(value, size, key, kind, reverse), []
    for alphabet in reversed(alphabets):
        value, place = divmod(value, len(alphabet))
        out.append(alphabet[place])
    return "".join(reversed(out))


_DIGITS, _LOWER = "0123456789", "abcdefghijklmnopqrstuvwxyz"


@lru_cache(maxsize=10_000)
def _alike(character: str) -> str:
    """The characters that may stand for this one: digits, or letters of the same case and alphabet."""
    for alphabet in (_DIGITS, _LOWER, _LOWER.upper()):
        if character in alphabet:
            return alphabet
    if character.isascii() or not character.isalpha():
        return character
    first, kind = ord(character) // 128 * 128, unicodedata.category(character)
    return "".join(c for c in map(chr, range(first, first + 128)) if unicodedata.category(c) == kind)


@lru_cache(maxsize=100_000)
def pseudonym(kind: str, value: str, key: bytes, reverse: bool = False) -> str | None:
    """The pseudonym of a value of this kind; None if it isn't a valid one."""
    digits = re.sub(r"\D", "", value)
    if kind == "email":
        name, _, domain = value.partition("@")
        return f"{_mixed(name, [_alike(c) for c in name], key, kind, reverse)}@{domain}"
    if kind == "card":
        if check_digit(digits[:-1]) != digits[-1] or digits[0] == "0":
            return None
        body = digits[0] + _mixed(digits[1:-1], [_DIGITS] * (len(digits) - 2), key, kind, reverse)
        return _refill(value, body + check_digit(body))
    if kind == "iban":
        plain = value.replace(" ", "")
        body = plain[4:]
        if plain[2:4] != _account_check(plain[:2], body):
            return None
        body = _mixed(body, [_DIGITS if c.isdigit() else _LOWER.upper() for c in body], key, f"{kind}:{plain[:2]}", reverse)
        left = iter(plain[:2] + _account_check(plain[:2], body) + body)
        return "".join(c if c == " " else next(left) for c in value)
    if kind == "abroad" and digits[0] != "1":
        code = COUNTRY_CODE.match(digits)[0]
        sets = [_DIGITS[1:] if digits[len(code)] != "0" else "0", *[_DIGITS] * (len(digits) - len(code) - 1)]
        return _refill(value, code + _mixed(digits[len(code):], sets, key, f"{kind}:{code}", reverse))
    if kind in ("phone", "abroad"):
        # Area codes and exchanges start with 2 to 9 in assigned numbers; others stay others.
        starts = [next(a for a in ("23456789", "01") if digits[at] in a) for at in (-10, -7)]
        sets = [starts[0], _DIGITS, _DIGITS, starts[1], _DIGITS, _DIGITS, *[_DIGITS] * 4]
        own = _mixed(digits[-10:], sets, key, "phone", reverse)
        return _refill(value, digits[:-10] + own)
    if kind == "ip":
        parts = [int(part) for part in value.split(".")]
        if max(parts) > 255:
            return None
        return ".".join(map(str, permute(int.from_bytes(parts), 1 << 32, key, kind, reverse).to_bytes(4)))
    if kind == "ssn":
        areas = [a for a in range(1, 900) if a != 666]
        area, group, serial = int(digits[:3]), int(digits[3:5]), int(digits[5:])
        if area not in areas or not group or not serial:
            return None
        rank = permute((areas.index(area) * 99 + group - 1) * 9999 + serial - 1, 898 * 99 * 9999, key, kind, reverse)
        return f"{areas[rank // 9999 // 99]:03}-{rank // 9999 % 99 + 1:02}-{rank % 9999 + 1:04}"
    form = "%Y-%m-%d" if value[4] == "-" else "%d/%m/%Y" if value[2] == "/" else "%d.%m.%Y"
    for form in (form, form.replace("%d/%m", "%m/%d")):
        try:
            day = old = dt.datetime.strptime(value, form).date()
        except ValueError:
            continue
        while FIRST_DAY <= old.toordinal() <= LAST_DAY:
            rank = permute(day.toordinal() - FIRST_DAY, LAST_DAY - FIRST_DAY + 1, key, kind, reverse)
            day = dt.date.fromordinal(FIRST_DAY + rank)
            if (day.day > 12) == (old.day > 12):  # day and month can be told apart as before
                return day.strftime(form)
    return None


def pseudonymise(text: str, key: bytes) -> tuple[str, list[tuple[str, int, int]]]:
    """The text with pseudonyms, and kind, start and end of each value in the old text."""
    found = []

    def swap(match: re.Match) -> str:
        new = pseudonym(match.lastgroup, match[0], key)
        if new is None:
            return match[0]
        found.append(("phone" if match.lastgroup == "abroad" else match.lastgroup, *match.span()))
        return new

    return FOUND.sub(swap, text), found


def replace_personal_data(docs: DataFrame, key: bytes) -> DataFrame:
    """``docs`` with pseudonyms in ``text`` and a column ``personal_data`` of what was replaced.

    Covered are e-mail addresses, IPv4 addresses, dates, US social security
    numbers, North American and international phone numbers, bank account
    numbers (IBAN) and payment card numbers; what fails the checks of its format
    stays as it is. Spans count characters of the old text. A null text stays
    null. All other columns are kept.
    """
    columns = [c for c in docs.columns if c not in ("text", "personal_data")]
    spans = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small(batches):
            texts, found = [], []
            for value in batch.column(batch.num_columns - 1).to_pylist():
                text, own = (None, []) if value is None else pseudonymise(value, key)
                texts.append(text)
                found.append([dict(zip(("kind", "start", "end"), span)) for span in own])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(texts, pa.string()), pa.array(found, spans)],
                [*batch.schema.names, "personal_data"])

    source = docs.select(*[f"`{c}`" for c in columns], "text")
    added = StructField("personal_data", DataType.fromDDL("array<struct<kind:string,start:int,end:int>>"))
    schema = StructType([*source.schema.fields, added])
    return source.mapInArrow(run, schema).select(*[f"`{c}`" for c in docs.columns if c != "personal_data"], "personal_data")
