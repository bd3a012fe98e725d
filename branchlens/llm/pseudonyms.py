"""Format-preserving pseudonyms for personal data in texts.

Numbers, addresses and dates that pass their format's check are replaced by a
keyed permutation within that format: a card number becomes another card number,
a date another date. Equal values get equal pseudonyms in every document, so they
stay linked. The permutation is a Feistel network; results that fail the
format's check are permuted again until one passes, which keeps it one to one.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from datetime import date, timedelta
from hashlib import blake2b
from math import isqrt, prod

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

ROUNDS = 8
DIGITS, LOWER, UPPER = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
CHUNK = 64  # signs of a secret permuted together; half of them must hold less than the 256 bits of a hash
NAME_WORD = r"(?i:password|passwd|pwd|secret|token|api[_-]?key|bearer)"
# A name with its sign, as in name=value, name: value or "name": "value". Behind a colon and a space, or the word
# bearer, prose may follow, so there only quoted values and those with a digit count.
SECRET_NAME = rf"(?:{NAME_WORD}[\"']?(?: ?[=:] ?[\"']|[=:](?! )| ?= | ?: (?=\S*\d))|(?i:bearer) (?=\S*\d))"
SECRET_PREFIX = r"(?:AKIA|ASIA|(?:sk|pk|ghp|gho|xox[abp])[-_])"
FIRST_DAY, DAYS = date(1900, 1, 1), 73_049  # dates up to 2099-12-31


def permute(value: int, left_size: int, right_size: int, key: bytes, purpose: str) -> int:
    """Keyed permutation of the numbers below left_size * right_size."""
    left, right = divmod(value, right_size)
    for turn in range(ROUNDS):
        source = right if turn % 2 == 0 else left
        mixed = blake2b(f"{purpose}|{left_size}|{right_size}|{turn}|{source:x}".encode(), key=key, digest_size=32)
        amount = int.from_bytes(mixed.digest(), "big")
        if turn % 2 == 0:
            left = (left + amount) % left_size
        else:
            right = (right + amount) % right_size
    return left * right_size + right


def permute_signs(
    value: str, key: bytes, purpose: str, valid: Callable[[str], bool] = lambda _: True, alphabets: tuple = (DIGITS, LOWER, UPPER)
) -> str:
    """Replace each sign by one of its alphabet; other signs stay. ``value`` itself must be valid."""
    places = [(i, a) for i, c in enumerate(value) for a in alphabets if c in a]
    sizes = [len(a) for _, a in places]
    half = len(places) // 2
    number = 0
    for (i, alphabet), size in zip(places, sizes):
        number = number * size + alphabet.index(value[i])
    while True:
        number = permute(number, prod(sizes[:half]), prod(sizes[half:]), key, purpose)
        signs, rest = list(value), number
        for (i, alphabet), size in zip(reversed(places), reversed(sizes)):
            rest, sign = divmod(rest, size)
            signs[i] = alphabet[sign]
        if valid("".join(signs)):
            return "".join(signs)


def luhn_valid(value: str) -> bool:
    """Whether the digits of a card number match its check digit."""
    digits = [int(c) for c in reversed(value) if c in DIGITS]
    return sum(digits[::2]) % 10 == -sum(sum(divmod(2 * d, 10)) for d in digits[1::2]) % 10


def iban_valid(value: str) -> bool:
    """Whether an international account number matches its check digits."""
    plain = value.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1


def social_number_valid(value: str) -> bool:
    """Whether area, group and serial of a US social security number can occur."""
    area, group, serial = value.split("-")
    return area not in ("000", "666") and area < "900" and group != "00" and serial != "0000"


def _number(value: str, key: bytes) -> str:
    is_card = luhn_valid(value)
    return permute_signs(value, key, "number", lambda other: luhn_valid(other) == is_card)


def _iban(value: str, key: bytes) -> str | None:
    if not iban_valid(value):
        return None
    return value[:2] + permute_signs(value[2:], key, value[:2], lambda other: iban_valid(value[:2] + other))


def _social_number(value: str, key: bytes) -> str | None:
    return permute_signs(value, key, "social", social_number_valid) if social_number_valid(value) else None


def _phone(value: str, key: bytes) -> str:
    code = re.match(r"\+\d{1,3}[ .-]|\+\d|", value).end()  # the country code stays
    return value[:code] + permute_signs(value[code:], key, "phone")


def _email(value: str, key: bytes) -> str:
    end = value.rindex(".")  # the top-level domain stays
    return permute_signs(value[:end], key, "email") + value[end:]


def _ip_address(value: str, key: bytes) -> str | None:
    parts = [int(part) for part in value.split(".")]
    if max(parts) > 255:
        return None
    number = permute(int.from_bytes(bytes(parts), "big"), 2**16, 2**16, key, "ip")
    return ".".join(map(str, number.to_bytes(4, "big")))


def _secret(value: str, key: bytes) -> str:
    """Keep a secret's name; each chunk's permutation depends on the chunks before it."""
    name = re.match(SECRET_NAME, value)
    start = name.end() if name else 0
    is_hex = re.fullmatch(r"[0-9a-fA-F]+\W*", value[start:])
    alphabets = (DIGITS, LOWER[:6], UPPER[:6]) if is_hex else (DIGITS, LOWER, UPPER)
    done, purpose = [value[:start]], "secret"
    for at in range(start, len(value), CHUNK):
        chunk = value[at : at + CHUNK]
        done.append(permute_signs(chunk, key, purpose, alphabets=alphabets))
        purpose = "secret" + blake2b((purpose + chunk).encode("utf-8", "surrogatepass"), key=key, digest_size=16).hexdigest()
    return "".join(done)


def _date(value: str, key: bytes) -> str | None:
    """Year first, or day and month first; of the latter, month first where that is a date."""
    numbers = [int(n) for n in re.findall(r"\d+", value)]
    orders = [(0, 1, 2)] if numbers[0] > 31 else [(2, 0, 1), (2, 1, 0)]
    for order in orders:
        try:
            day = (date(*(numbers[i] for i in order)) - FIRST_DAY).days
        except ValueError:
            continue
        if not 0 <= day < DAYS:
            return None
        side = isqrt(DAYS) + 1
        day = permute(day, side, side, key, "date")
        while day >= DAYS:
            day = permute(day, side, side, key, "date")
        other = FIRST_DAY + timedelta(day)
        new = dict(zip(order, (other.year, other.month, other.day)))
        parts = iter(range(3))
        return re.sub(r"\d+", lambda m: str(new[next(parts)]).zfill(len(m[0])), value)
    return None


# What is looked for, in order of precedence; a match that a check rejects stays as it is.
FORMATS: dict[str, tuple[str, Callable[[str, bytes], str | None]]] = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}", _email),
    "secret": (SECRET_NAME + r"(?:(?<=[\"'])[^\"'\s]{6,}|(?<![\"'])\S{6,})|\b(?!(?P<same>[0-9a-fA-F])(?P=same)*\b)[0-9a-fA-F]{32,}\b|\b(?:AKIA|ASIA)[0-9A-Z]{16}\b|\b(?:sk|pk|ghp|gho|xox[abp])[-_][A-Za-z0-9_-]{16,}", _secret),
    "iban": (r"\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b", _iban),
    "date": (
        r"(?<![\d./-])(?:\d{4}(?P<d1>[-/.])\d{1,2}(?P=d1)\d{1,2}|\d{1,2}(?P<d2>[-/.])\d{1,2}(?P=d2)\d{4})(?![\d/-])",
        _date,
    ),
    "ip": (r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d)", _ip_address),
    "social": (r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])", _social_number),
    "phone": (
        r"\+1[ .-]?(?:\(\d{3}\)|\d{3})[ .-]?\d{3}[ .-]?\d{4}(?!\d)|\+(?!1)\d{1,3}[ .-]?(?:\(\d{1,4}\)|\d{1,4})(?:[ .-]?\d{2,4}){2,4}(?!\d)|(?<!\d)\(\d{3}\) ?\d{3}[ .-]\d{4}(?!\d)"
        r"|(?<![\d.-])\d{3}(?P<d3>[.-])\d{3}(?P=d3)\d{4}(?![\d-])",
        _phone,
    ),
    "number": (r"(?<![\d.,])(?:\d{4}(?P<d4>[ -])\d{4}(?P=d4)\d{4}(?P=d4)\d{4}|\d{13,19})(?!\d)", _number),
}
ANY_FORMAT = re.compile("|".join(f"(?P<{name}>{source})" for name, (source, _) in FORMATS.items()))
# Only runs of words with a digit, an @ or a secret's name or prefix can hold any of these; an account number may have
# a word of four capitals, and a secret follow an equals sign or colon.
WORD = rf"\S*(?:[\d@]|{NAME_WORD}|{SECRET_PREFIX})\S*"
CANDIDATES = re.compile(rf"(?<!\S){WORD}(?: (?:{WORD}|[A-Z]{{4}}(?!\S)|[=:](?!\S)|(?<=[=:] )\S+))*")


def pseudonymise(text: str, key: bytes) -> tuple[str, int]:
    """The text with its personal data replaced, and the number of replacements."""
    count = 0

    def replace(match: re.Match) -> str:
        nonlocal count
        new = FORMATS[match.lastgroup][1](match[0], key)
        count += new is not None
        return match[0] if new is None else new

    return CANDIDATES.sub(lambda run: ANY_FORMAT.sub(replace, run[0]), text), count


def with_pseudonyms(text: Column, key: str) -> Column:
    """Struct of the ``text`` with pseudonyms and ``n_replaced``.

    Null stays null; a text without personal data stays as it is. The same key
    gives the same pseudonyms in every run; keep it secret.
    """
    secret = blake2b(key.encode()).digest()

    def of_batch(texts: pa.Array) -> pa.Array:
        done = [(None, 0) if t.as_py() is None else pseudonymise(t.as_py(), secret) for t in texts]
        columns = [pa.array([text for text, _ in done], pa.string()), pa.array([n for _, n in done], pa.int64())]
        return pa.StructArray.from_arrays(columns, names=["text", "n_replaced"])

    return F.arrow_udf(of_batch, "text string, n_replaced long").asNondeterministic()(text)
