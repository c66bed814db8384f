"""Private values replaced by keyed pseudonyms of the same format.

Every value is read as a number within its format (digits, letters, days of the calendar) and sent through a keyed
permutation of that range. So the text keeps its shape, check digits stay right, different values never get the same
pseudonym, and equal values get equal ones in every document. Whoever has the key can compute the way back.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from datetime import date
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
FIRST_DAY, LAST_DAY = date(1900, 1, 1).toordinal(), date(2099, 12, 31).toordinal()
_RADIX = {"digit": 10, "letter": 26}


@lru_cache(maxsize=1 << 14)
def permuted(value: int, size: int, key: bytes, kind: str) -> int:
    """A keyed permutation of range(size): a Feistel network, walked until its value lies in the range again."""
    half = max(1, ((size - 1).bit_length() + 1) // 2)
    mask = (1 << half) - 1
    while True:
        left, right = value >> half, value & mask
        for step in range(ROUNDS):
            message = f"{kind}:{size}:{step}:{right}".encode()
            mixed = hashlib.blake2b(message, key=key, digest_size=(half + 7) // 8).digest()
            left, right = right, left ^ (int.from_bytes(mixed, "big") & mask)
        value = left << half | right
        if value < size:
            return value


def same_shape(text: str, key: bytes, kind: str, hexadecimal: bool = False) -> str:
    """ASCII digits become digits and letters letters of the same case; all else stays where it is."""

    def place(char: str) -> tuple[int, int] | None:
        if hexadecimal and char in "0123456789abcdefABCDEF":
            return int(char, 16), 16
        if "0" <= char <= "9":
            return ord(char) - 48, _RADIX["digit"]
        if char.isascii() and char.isalpha():
            return ord(char.lower()) - 97, _RADIX["letter"]
        return None

    places, value, size = [place(c) for c in text], 0, 1
    for digit, radix in filter(None, places):
        value, size = value * radix + digit, size * radix
    if size == 1:
        return text
    value, out = permuted(value, size, key, kind), []
    for char, found in zip(reversed(text), reversed(places)):
        if found:
            value, digit = divmod(value, found[1])
            new = f"{digit:x}" if found[1] <= 16 else chr(97 + digit)
            char = new.upper() if char.isupper() or hexadecimal and text.isupper() else new
        out.append(char)
    return "".join(reversed(out))


def _refilled(text: str, digits: str) -> str:
    """The text with its digits replaced in order."""
    new = iter(digits)
    return "".join(next(new) if "0" <= c <= "9" else c for c in text)


def _luhn_sum(digits: str) -> int:
    doubled = [int(d) * (2 if i % 2 else 1) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled)


def card(text: str, key: bytes) -> str | None:
    digits = re.sub(r"\D", "", text)
    if not 13 <= len(digits) <= 19 or _luhn_sum(digits) % 10:
        return None
    new = same_shape(digits[:-1], key, "card")
    return _refilled(text, new + str(-_luhn_sum(new + "0") % 10))


def account(text: str, key: bytes) -> str | None:
    """An international bank account number, whose check digits are right modulo 97."""
    plain = text.replace(" ", "").upper()
    number = lambda s: int("".join(str(int(c, 36)) for c in s))
    if not 15 <= len(plain) <= 34 or number(plain[4:] + plain[:4]) % 97 != 1:
        return None
    new = same_shape(plain[4:], key, "account")
    new = f"{plain[:2]}{98 - number(new + plain[:2] + '00') % 97:02d}{new}"
    chars = iter(new)
    return "".join(c if c == " " else next(chars) for c in text)


def social_security(text: str, key: bytes) -> str | None:
    valid = lambda d: d[:3] not in ("000", "666") and d[0] != "9" and d[3:5] != "00" and d[5:] != "0000"
    digits = text.replace("-", "")
    if not valid(digits):
        return None
    digits = same_shape(digits, key, "social")
    while not valid(digits):
        digits = same_shape(digits, key, "social")
    return _refilled(text, digits)


def address(text: str, key: bytes) -> str | None:
    parts = [int(p) for p in text.split(".")]
    if max(parts) > 255:
        return None
    new = permuted(int.from_bytes(bytes(parts), "big"), 1 << 32, key, "address")
    return ".".join(map(str, new.to_bytes(4, "big")))


def calendar_day(text: str, key: bytes) -> str | None:
    """A day from 1900 to 2099, written year first or year last; then the day comes before the month unless only the other order is valid.

    Days after the 12th of a month stay such days, so that a pseudonym is read in the same order as its value.
    """
    parts = [int(p) for p in re.split(r"\D", text)]
    for order in ("%Y%m%d",) if text[:4].isdigit() else ("%d%m%Y", "%m%d%Y"):
        named = dict(zip(order[1::2], parts))
        try:
            day = date(named["Y"], named["m"], named["d"])
        except ValueError:
            continue
        if not FIRST_DAY <= day.toordinal() <= LAST_DAY:
            return None
        new = None
        while new is None or (new.day > 12) != (day.day > 12):
            new = date.fromordinal(FIRST_DAY + permuted((new or day).toordinal() - FIRST_DAY, LAST_DAY - FIRST_DAY + 1, key, "day"))
        return _refilled(text, new.strftime(order))
    return None


def _subscriber(text: str, key: bytes) -> str:
    """The digits after a prefix. A first digit 0 or 1 stays and no other becomes one, as these have a meaning when dialled."""
    first = lambda t: min(int(re.search(r"\d", t)[0]), 2)
    new = same_shape(text, key, "phone")
    while first(new) != first(text):
        new = same_shape(new, key, "phone")
    return new


def phone(text: str, key: bytes) -> str | None:
    """A number with an international prefix, which stays. After +1 there are ten digits at most."""
    prefix = re.match(r"\+(?:1|\d{1,3})", text)[0]
    rest = text[len(prefix) :]
    return prefix + _subscriber(rest, key) if 7 <= len(re.sub(r"\D", "", rest)) <= (10 if prefix == "+1" else 14) else None


def national_phone(text: str, key: bytes) -> str | None:
    """A number as dialled within its country. The 0 or 1 before the area code stays, and the rest changes as after an international prefix."""
    prefix = re.match(r"\(?0|1(?=\D)|", text)[0]
    rest = text[len(prefix) :]
    return prefix + _subscriber(rest, key) if 8 <= len(re.sub(r"\D", "", rest)) <= 11 else None


def mail(text: str, key: bytes) -> str:
    name, _, ending = text.rpartition(".")
    return f"{same_shape(name, key, 'mail')}.{ending}"


def credential(text: str, key: bytes) -> str:
    return same_shape(text, key, "credential", hexadecimal=re.fullmatch(r"[0-9a-fA-F]+", text) is not None)


#: A quoted value after one of these names, which may be quoted or an index itself; quotes may be escaped.
_CREDENTIAL = (
    r"(?i:token|secret|passw(?:or)?d|api[_ -]?key)(?:\\?[\"'])?\]?\s*(?::=?|=>?)\s*"
    r"(?P<quote>\\?[\"'])(?P<value>(?:(?!(?P=quote))\S){8,})(?P=quote)"
)
#: Three, three and four digits, or an area code that begins with 0, or five pairs of digits.
_NATIONAL = (
    r"(?<![\w-])(?<!\d\.)(?:(?:1[ .-]?)?\([2-9]\d\d\)[ -]?\d{3}[ .-]?\d{4}"
    r"|(?:1[ .-])?[2-9]\d\d(?:[./-]\d{3}[.-]| \d{3}-)\d{4}"
    r"|(?<!\d )(?:1 )?[2-9]\d\d [2-9]\d\d \d{4}"
    r"|(?<!\d )0[1-9](?P<gap>[ .-])\d\d(?:(?P=gap)\d\d){3}(?![ .-]\d\d(?!\d))"
    r"|(?<!\d )(?:\(0[1-9]\d{0,4}\)[ -]?|0[1-9]\d{1,4}(?: ?[/-] ?| ))\d{2,9}(?:[ -]\d{2,5}){0,3})(?![\w-]|\.\d)"
)
#: Kind, pattern, the function that validates a match and returns its pseudonym, or None to leave it, and the characters
#: between groups. A match that is not valid may hold a value beside other words or numbers: shorter endings and later
#: starts at these characters are tried. Cards in unusual groups count only as a whole, or any table of numbers had some.
KINDS: list[tuple[str, str, Callable[[str, bytes], str | None], str]] = [
    ("credential", _CREDENTIAL, credential, ""),
    ("mail", r"(?<![\w.+%-])[\w.+%-]{1,64}@(?:[A-Za-z0-9-]+\.)+[A-Za-z]{2,}", mail, ""),
    ("phone", r"(?<!\w)\+\d{1,3}(?:[ ./-]?\(?\d\)?){7,17}(?!\w)", phone, " ./-"),
    ("address", r"(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?![\w]|\.\d)", address, ""),
    ("day", r"(?<![\w.-])(?:\d{4}([-/.])\d{2}\1\d{2}|\d{2}([-/.])\d{2}\2\d{4})(?![\w-]|\.\d)", calendar_day, ""),
    ("social", r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])", social_security, ""),
    ("account", r"(?<!\w)[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)", account, " "),
    ("card", r"(?<!\w)(?<![A-Za-z_]-)(?:(?:2[2-7]|[3-6]\d|81|97)\d\d(?:([ -])\d{4}\1\d{4}\1\d{4}|([ -])\d{6}\2\d{4,5})|\d{13,19})(?!\w|-[A-Za-z_])", card, " -"),
    ("card", r"(?<![\w-])\d(?:[ -]?\d){12,18}(?![\w-])", card, ""),
    ("phone", _NATIONAL, national_phone, " /-"),
]
_PATTERNS = [(re.compile(pattern, re.ASCII if kind != "mail" else 0), replace, between) for kind, pattern, replace, between in KINDS]
_WORTH_READING = re.compile(r"[0-9@]|(?i:passw|secret|token|api[_ -]?key)")


def _values(text: str, at: int, end: int, pattern: re.Pattern, replace: Callable, between: str, key: bytes) -> Iterator[tuple[int, int, str]]:
    """Start, end and pseudonym of each valid value in text[at:end]."""
    part = "value" if "value" in pattern.groupindex else 0
    while match := pattern.search(text, at, end):
        start, at = match.span(part)
        borders = [i for i in range(start + 1, at) if text[i] in between] if between else []
        for stop in (at, *reversed(borders)):
            found = match if stop == at else pattern.fullmatch(text, start, stop)
            new = replace(found[part], key) if found else None
            if new is not None:
                yield start, stop, new
                at = stop
                break
        else:
            at = borders[0] if borders else at


def replace_private(text: str, key: bytes) -> tuple[str, int]:
    """The text with pseudonyms, and how many values were replaced. No part of the text is replaced twice."""
    if not _WORTH_READING.search(text):
        return text, 0
    found: list[tuple[int, int, str]] = []
    for pattern, replace, between in _PATTERNS:
        starts, ends = [0, *(f[1] for f in found)], [*(f[0] for f in found), len(text)]
        found = sorted([*found, *(v for at, end in zip(starts, ends) for v in _values(text, at, end, pattern, replace, between, key))])
    out, at = [], 0
    for start, end, new in found:
        out += text[at:start], new
        at = end
    return "".join([*out, text[at:]]), len(found)


def pseudonymise(documents: DataFrame, key: str) -> DataFrame:
    """The rows with private values in `text` replaced, and their number in `n_replaced` (in place of such a column).

    Mail and network addresses, phone, card, account and social-security numbers, dates and quoted credentials count;
    numbers and dates only if they are valid. NULL texts stay NULL, with nothing replaced. All other columns and
    repeated rows stay as they are.
    """
    secret = hashlib.blake2b(key.encode(), digest_size=32).digest()
    names = [c for c in documents.columns if c != "n_replaced"]
    documents = documents.select(names)

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = [replace_private(t, secret) if t is not None else (None, 0) for t in batch.column("text").to_pylist()]
            columns = [
                pa.array([t for t, _ in pairs], pa.string()) if name == "text" else batch.column(name) for name in names
            ]
            yield pa.RecordBatch.from_arrays([*columns, pa.array([n for _, n in pairs], pa.int32())], [*names, "n_replaced"])

    return documents.mapInArrow(per_batch, documents.withColumn("n_replaced", F.lit(0)).schema)
