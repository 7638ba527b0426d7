"""Format-preserving pseudonyms for personal numbers, dates and addresses.

A value is found by its form, validated, read as a number within the set of all values of that
form, and replaced by another of the set. The replacement is a keyed permutation (a Feistel
network), so equal values get equal pseudonyms in every document, different values stay
different, and card numbers keep a valid check digit.
"""

from __future__ import annotations

import re
import secrets
from collections.abc import Callable, Iterator
from datetime import date
from hashlib import blake2b
from math import isqrt

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kgspark.config import read_table

KEY_SETTING = "spark.kgspark.pseudonymKey"
_ROUNDS = 8
_FIRST_DAY, _LAST_DAY = date(1900, 1, 1).toordinal(), date(2099, 12, 31).toordinal()


def permute(value: int, size: int, key: bytes, kind: str) -> int:
    """A keyed permutation of the numbers ``0 .. size-1``, different for every kind.

    The number is split in two halves that are shifted in turn by a hash of the other. Results
    outside the range are permuted again until one falls inside.
    """
    low = isqrt(size - 1) + 1
    high = -(-size // low)
    width = (low.bit_length() + 7) // 8 + 8

    def shift(turn: int, half: int) -> int:
        seed = f"{kind}|{size}|{turn}|{half}".encode()
        return int.from_bytes(blake2b(seed, key=key, digest_size=min(64, width)).digest())

    while True:
        a, b = divmod(value, low)
        for turn in range(0, _ROUNDS, 2):
            a = (a + shift(turn, b)) % high
            b = (b + shift(turn + 1, a)) % low
        value = a * low + b
        if value < size:
            return value


def luhn_digit(digits: str) -> str:
    """The check digit that completes a card number."""
    total = 0
    for place, digit in enumerate(reversed(digits)):
        value = int(digit) * (1 if place % 2 else 2)
        total += value - 9 * (value > 9)
    return str(-total % 10)


def _refill(form: str, digits: str) -> str:
    """``form`` with its digits replaced in order."""
    left = iter(digits)
    return re.sub(r"\d", lambda _: next(left), form, flags=re.ASCII)


def _digits(text: str) -> str:
    return re.sub(r"\D", "", text, flags=re.ASCII)


def _card(found: str, key: bytes) -> str | None:
    digits = _digits(found)
    if luhn_digit(digits[:-1]) != digits[-1]:
        return None
    size = len(digits) - 1
    new = str(permute(int(digits[:-1]), 10**size, key, "card")).zfill(size)
    return _refill(found, new + luhn_digit(new))


def _national(found: str, key: bytes) -> str | None:
    """A ten-digit number without its country code, linked to the same number with ``+1``."""
    digits = _digits(found)
    if digits[0] in "01" or digits[3] in "01":
        return None
    return _refill(found, str(permute(int(digits), 10**10, key, "phone +1")).zfill(10))


def _iban(found: str, key: bytes) -> str | None:
    """An account number with valid check digits: country and form are kept."""
    plain = found.replace(" ", "")

    def check(own: str) -> int:
        return int("".join(str(int(char, 36)) for char in own)) % 97

    if not 15 <= len(plain) <= 34 or check(plain[4:] + plain[:4]) != 1:
        return None
    own = _characters(plain[4:], key, f"account {plain[:2]}")
    left = iter(f"{plain[:2]}{98 - check(own + plain[:2] + '00'):02}{own}")
    return re.sub(r"[^ ]", lambda _: next(left), found)


def _phone(found: str, key: bytes) -> str | None:
    country = re.match(r"\+(?:1|\d{1,3})", found, re.ASCII)[0]
    own = _digits(found[len(country) :])
    if not 7 <= len(own) <= 16 - len(country):
        return None
    new = str(permute(int(own), 10 ** len(own), key, f"phone {country}")).zfill(len(own))
    return country + _refill(found[len(country) :], new)


def _address(found: str, key: bytes) -> str | None:
    parts = [int(part) for part in found.split(".")]
    if max(parts) > 255:
        return None
    new = permute(int.from_bytes(bytes(parts)), 1 << 32, key, "address")
    return ".".join(map(str, new.to_bytes(4)))


def _day(year: str, month: str, day: str) -> int | None:
    try:
        at = date(int(year), int(month), int(day)).toordinal()
    except ValueError:
        return None
    return at if _FIRST_DAY <= at <= _LAST_DAY else None


def _date(found: str, key: bytes) -> str | None:
    """Numeric dates are read year first, day first, or else month first; a date without leading
    zeros is replaced by one without."""
    mark = re.search(r"\D", found)[0]
    parts = found.split(mark)
    if len(parts) != 3:
        return None
    for order in ((0, 1, 2),) if len(parts[0]) == 4 else ((2, 1, 0), (2, 0, 1)):
        at = _day(*(parts[place] for place in order))
        if at is not None:
            break
    else:
        return None
    size = _LAST_DAY - _FIRST_DAY + 1
    new = date.fromordinal(_FIRST_DAY + permute(at - _FIRST_DAY, size, key, "date"))
    width = 2 if min(map(len, parts)) == 2 else 1
    values = (str(new.year), str(new.month).zfill(width), str(new.day).zfill(width))
    for place, value in zip(order, values, strict=True):
        parts[place] = value
    return mark.join(parts)


def _characters(text: str, key: bytes, kind: str) -> str:
    """Letters stay letters and digits digits; case and marks are kept."""
    value, size, sizes = 0, 1, []
    for char in text.lower():
        among = "0123456789" if char.isdigit() else "abcdefghijklmnopqrstuvwxyz"
        at = among.find(char)
        sizes.append(among if at >= 0 else char)
        if at >= 0:
            value, size = value * len(among) + at, size * len(among)
    if size == 1:
        return text
    form = "".join(among if len(among) == 1 else "0" if len(among) == 10 else "a" for among in sizes)
    value, new = permute(value, size, key, f"{kind} {form}"), []
    for among, old in zip(reversed(sizes), reversed(text), strict=True):
        if len(among) > 1:
            value, at = divmod(value, len(among))
            new.append(among[at].upper() if old.isupper() else among[at])
        else:
            new.append(old)
    return "".join(reversed(new))


def _email(found: str, key: bytes) -> str | None:
    """The domain is kept."""
    name, _, domain = found.rpartition("@")
    return f"{_characters(name, key, f'email {domain.lower()}')}@{domain}"


_KINDS: dict[str, tuple[str, Callable[[str, bytes], str | None]]] = {
    "email": (r"(?<![\w.+-])[A-Za-z0-9][A-Za-z0-9._+-]*@(?:[A-Za-z0-9-]+\.)+[A-Za-z]{2,}", _email),
    "phone": (
        r"(?<![\w+])(?:\+1[ .-]?\(?\d{3}\)?[ .-]?\d{3}[ .-]?\d{4}"
        r"|\+[2-9]\d{0,2}(?:[ .-]?\(?\d{2,4}\)?){2,5})(?!\w|\.\d)",
        _phone,
    ),
    "iban": (r"(?<!\w)[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)", _iban),
    "national": (r"(?<![\w+.-])(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\w|[.-]\d)", _national),
    "address": (r"(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?![\w]|\.\d)", _address),
    "date": (r"(?<![\w./-])(?:\d{4}[-/.]\d\d?[-/.]\d\d?|\d\d?[-/.]\d\d?[-/.]\d{4})(?![\w]|[./-]\d)", _date),
    "card": (r"(?<![\w.])\d(?:[ -]?\d){12,18}(?![\w]|\.\d)", _card),
}
_VALUE = re.compile(
    "|".join(f"(?P<{kind}>{pattern})" for kind, (pattern, _) in _KINDS.items()), re.ASCII
)
_HINT = re.compile(r"\d|@", re.ASCII)


def pseudonymise(text: str, key: bytes) -> tuple[str, list[str]]:
    """The whole text with pseudonyms in place, and the kind of each value replaced."""
    found = []

    def swap(match: re.Match) -> str:
        new = _KINDS[match.lastgroup][1](match[0], key)
        if new is None:
            return match[0]
        found.append(match.lastgroup)
        return new

    return (_VALUE.sub(swap, text) if _HINT.search(text) else text), found


def pseudonymise_documents(docs: DataFrame, key: bytes) -> DataFrame:
    """One row per row of ``docs`` (``doc_id, text``): ``doc_id, text, n_replaced, kinds``.

    Replaced are e-mail addresses, phone numbers with a country code or in ten grouped digits, IPv4
    addresses, full dates from 1900 to 2099, and card and account numbers with valid check digits. All
    other text is left as it is; NULL text stays NULL. Repeated rows get equal texts.
    """

    @F.pandas_udf("text string, n_replaced int, kinds array<string>")
    def replace(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = [pseudonymise(text, key) if text is not None else (None, []) for text in texts]
            yield pd.DataFrame(
                {
                    "text": [text for text, _ in rows],
                    "n_replaced": [len(kinds) for _, kinds in rows],
                    "kinds": [sorted(set(kinds)) for _, kinds in rows],
                }
            )

    return docs.select("doc_id", replace("text").alias("new")).select("doc_id", "new.*")


def session_key(spark: SparkSession) -> bytes:
    """The key in the setting ``spark.kgspark.pseudonymKey``; without it a new random key, so
    that pseudonyms are linked within one run only."""
    own = spark.conf.get(KEY_SETTING, None)
    return blake2b(own.encode()).digest() if own else secrets.token_bytes(32)


def pseudonymous_documents(spark: SparkSession, root: str) -> DataFrame:
    """The whole ``documents`` table with personal values replaced by pseudonyms."""
    return pseudonymise_documents(read_table(spark, root, "documents"), session_key(spark))
