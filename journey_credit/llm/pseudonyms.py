"""Personal data: keyed pseudonyms of the same format, equal for equal values in every document."""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections.abc import Callable
from datetime import date, timedelta
from functools import lru_cache
from math import isqrt

import pyarrow as pa
from pyspark.sql import DataFrame

from journey_credit.llm.batches import map_texts

ROUNDS = 8
FIRST_DAY, LAST_DAY = date(1900, 1, 1), date(2099, 12, 31)
DAYS = [FIRST_DAY + timedelta(i) for i in range((LAST_DAY - FIRST_DAY).days + 1)]
# Days up to the 12th, which could be months, and later ones.
EARLY, LATE = [d for d in DAYS if d.day <= 12], [d for d in DAYS if d.day > 12]
MAY_HOLD_DATA = re.compile(r"[0-9@]")
# Kinds in order of precedence where they could overlap.
PATTERNS = {
    # Only tried where a name can begin, and names have at most 64 characters, so long tokens take no longer than others.
    "email": r"(?<![A-Za-z0-9._%+\-])[A-Za-z0-9._%+\-]{1,64}+@[A-Za-z0-9\-]+(?:\.[A-Za-z0-9\-]+)+",
    "secret": r"(?<![A-Za-z0-9])(?:[0-9a-f]{32,128}|[0-9A-F]{32,128})(?![A-Za-z0-9])",
    "date": r"(?<![\d.\-/])(?:\d{4}-\d\d?-\d\d?|\d\d?[./\-]\d\d?[./\-]\d{4})(?![\d\-/])",
    "address": r"(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?!\.?\d)",
    "phone": r"(?<![\w+])(?:\+\d{1,3}[ \-]?|00[1-9]\d{0,2}[ \-])\(?\d{1,4}\)?(?:[ \-]?\d{2,4}){2,4}(?!\d)",
    "social": r"(?<![\d\-])\d{3}-\d\d-\d{4}(?![\d\-])",
    "card": r"(?<![\d.\-])\d(?:[ \-]?\d){12,18}(?![\d\-])",
    # With a leading 0, or in the North American form of 3, 3 and 4 digits.
    "national": r"(?<![\w+.,\-/])(?:\(?0[1-9](?:\)?[ \-/]?\d){7,10}"
    r"|(?:1[ .\-])?(?:\([2-9]\d\d\) ?|[2-9]\d\d[ .\-])[2-9]\d\d[ .\-]\d{4})(?![\w\-/])",
}
# Country calling codes of one and two digits; all others have three.
COUNTRY_CODES = (
    "1 7 20 27 30 31 32 33 34 36 39 40 41 43 44 45 46 47 48 49 51 52 53 54 55 56 57 58 60 61 62 63 64 65 66 "
    "81 82 84 86 90 91 92 93 94 95 98"
).split()
NORTH_AMERICAN = re.compile(r"(?:[2-9]\d\d){2}\d{4}")
FOUND = re.compile("|".join(f"(?P<{kind}>{pattern})" for kind, pattern in PATTERNS.items()))


def permuted(value: int, size: int, key: bytes, kind: str) -> int:
    """A keyed permutation of the numbers below ``size``.

    A Feistel network over pairs of digits in base ``side``, the root of
    ``size`` rounded up; numbers that leave the range go through it again.
    """
    side = isqrt(size - 1) + 1
    while True:
        left, right = divmod(value, side)
        for round_ in range(ROUNDS):
            text = f"{kind}:{size}:{round_}:{right}".encode()
            mask = int.from_bytes(hashlib.blake2b(text, key=key, digest_size=64).digest())
            left, right = right, (left + mask) % side
        value = left * side + right
        if value < size:
            return value


def characters_permuted(text: str, key: bytes, kind: str, hexadecimal: bool = False) -> str:
    """``text`` with its digits and letters permuted together, each staying a digit or a letter of its case."""
    sets = ["0123456789abcdef", "0123456789ABCDEF"] if hexadecimal else [
        "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    ]
    if hexadecimal and text != text.lower():
        sets.reverse()
    places = [next((s for s in sets if c in s), "") for c in text]
    value, size = 0, 1
    for c, s in zip(text, places, strict=True):
        if s:
            value, size = value * len(s) + s.index(c), size * len(s)
    value, out = permuted(value, size, key, kind), []
    for c, s in zip(reversed(text), reversed(places), strict=True):
        if s:
            value, at = divmod(value, len(s))
            c = s[at]
        out.append(c)
    return "".join(reversed(out))


def check_digit(digits: str) -> str:
    """The digit that makes a card number valid when it follows ``digits``."""
    doubled = [int(d) * (2 - i % 2) for i, d in enumerate(reversed(digits))]
    return str(-sum(d // 10 + d % 10 for d in doubled) % 10)


def _email(text: str, key: bytes) -> str:
    name, _, domain = text.partition("@")
    return characters_permuted(name, key, "email " + domain.lower()) + "@" + domain


def _date(text: str, key: bytes) -> str | None:
    """Another date in the same order of parts: day first where that is possible, else month first.

    Days after the 12th stay after it, so that a month-first date can't turn into a day-first one.
    """
    first, mark, second, other_mark, third = re.split(r"(\D)", text)
    if len(first) == 4:
        order = "Ymd"
    else:
        order = "mdY" if int(second) > 12 else "dmY"
    parts = dict(zip(order, (first, second, third), strict=True))
    try:
        day = date(*(int(parts[p]) for p in "Ymd"))
    except ValueError:
        return None
    if not FIRST_DAY <= day <= LAST_DAY:
        return None
    days = EARLY if day.day <= 12 else LATE
    new = days[permuted(bisect_left(days, day), len(days), key, "date")]
    width = min(len(parts["d"]), len(parts["m"]))
    shown = {"Y": str(new.year), "m": f"{new.month:0{width}}", "d": f"{new.day:0{width}}"}
    return shown[order[0]] + mark + shown[order[1]] + other_mark + shown[order[2]]


def _address(text: str, key: bytes) -> str | None:
    parts = [int(p) for p in text.split(".")]
    if max(parts) > 255:
        return None
    return ".".join(map(str, permuted(int.from_bytes(bytes(parts)), 2**32, key, "address").to_bytes(4)))


def _phone(text: str, key: bytes) -> str:
    """Another number of the same country in the same form.

    Only the digits after the country code or leading 0 count, so all ways to write a number get one
    pseudonym.  North American numbers are alike with and without their code.  The country
    of a number that starts with a single 0 is unknown, so it isn't linked to its international form.
    """
    digits = re.sub(r"\D", "", text)
    if text[0] == "+" or digits.startswith("00"):
        lead = 0 if text[0] == "+" else 2
        code = next((digits[lead : lead + n] for n in (1, 2) if digits[lead : lead + n] in COUNTRY_CODES), digits[lead : lead + 3])
        lead += len(code)
    else:
        code, lead = ("0", 1) if digits[0] == "0" else ("1", len(digits) - 10)
    number = digits[lead:]
    possible = NORTH_AMERICAN if code == "1" and NORTH_AMERICAN.fullmatch(number) else re.compile(r"\d*" if number[0] == "0" else r"[1-9]\d*")
    while True:
        number = characters_permuted(number, key, "phone " + code)
        if possible.fullmatch(number):
            break
    new = iter(digits[:lead] + number)
    return re.sub(r"\d", lambda _: next(new), text)


def _social(text: str, key: bytes) -> str | None:
    area, group, serial = text.split("-")
    if area in ("000", "666") or area[0] == "9" or group == "00" or serial == "0000":
        return None
    return characters_permuted(text, key, "social")


def _card(text: str, key: bytes) -> str | None:
    digits = re.sub(r"\D", "", text)
    if check_digit(digits[:-1]) != digits[-1] or len(set(digits)) == 1:
        return None
    new = digits[0] + characters_permuted(digits[1:-1], key, "card " + digits[0])
    new = iter(new + check_digit(new))
    return re.sub(r"\d", lambda _: next(new), text)


REPLACE: dict[str, Callable[[str, bytes], str | None]] = {
    "email": _email,
    "secret": lambda text, key: characters_permuted(text, key, "secret", hexadecimal=True),
    "date": _date,
    "address": _address,
    "phone": _phone,
    "social": _social,
    "card": _card,
    "national": _phone,
}


@lru_cache(maxsize=100_000)
def pseudonym(kind: str, text: str, key: bytes) -> str | None:
    """What stands for ``text``; None if it is not a valid value of its kind."""
    return REPLACE[kind](text, key)


def pseudonymized(text: str, key: bytes) -> tuple[str, int]:
    """``text`` with pseudonyms for personal data, and how many there are."""
    if not MAY_HOLD_DATA.search(text):
        return text, 0
    count = 0

    def replace(match: re.Match) -> str:
        nonlocal count
        new = pseudonym(match.lastgroup, match[0], key)
        count += new is not None
        return match[0] if new is None else new

    return FOUND.sub(replace, text), count


def pseudonymize(docs: DataFrame, key: bytes) -> DataFrame:
    """Texts with personal data replaced by pseudonyms of the same format.

    Card numbers with a right check digit, possible dates, IPv4 addresses,
    phone and social security numbers, e-mail names and hexadecimal secrets are permuted
    within their format by a Feistel network under ``key``.  Phone numbers without a country code count if they
    start with 0 or are grouped in the North American way.  One value gets one pseudonym in all
    documents, so records stay linked; no table of values is kept.  Other numbers stay.

    Returns per row ``doc_id``, ``text`` and ``n_replaced``.  Null texts become
    empty.  Repeated rows give equal results; other columns are ignored.
    """

    def replace(texts: list[str]) -> dict[str, pa.Array]:
        new, counts = zip(*(pseudonymized(t, key) for t in texts), strict=True)
        return {"text": pa.array(new, pa.string()), "n_replaced": pa.array(counts, pa.int64())}

    return map_texts(docs, replace, "text string, n_replaced long")
