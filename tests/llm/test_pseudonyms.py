"""Pseudonyms keep their format, stay linked and leave other text alone. All personal data here is made up."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from branchlens.llm import pseudonyms as p

KEY = b"k" * 32
VALUES = {
    "anna.32@mail.example.com": r"[a-z]{4}\.\d\d@[a-z]{4}\.[a-z]{7}\.com",
    "+1 (017) 555-7713": r"\+1 \(\d{3}\) \d{3}-\d{4}",
    "+44 20 7946 0958": r"\+44 \d\d \d{4} \d{4}",
    "4111 1111 1111 1111": r"\d{4} \d{4} \d{4} \d{4}",
    "4467920212765298": r"\d{16}",
    "97.51.17.173": r"\d{1,3}(\.\d{1,3}){3}",
    "123-45-6789": r"\d{3}-\d\d-\d{4}",
    "1980-02-29": r"\d{4}-\d\d-\d\d",
    "31.12.1999": r"\d\d\.\d\d\.\d{4}",
    "GB29 NWBK 6016 1331 9268 19": r"GB\d\d [A-Z]{4} \d{4} \d{4} \d{4} \d\d",
    "b44e15e09fd311c3cf3163b66d5a9875b883d8ce": r"[0-9a-f]{40}",
    "password=30eeb55d79857bcce0": r"password=[0-9a-f]{18}",
}


@pytest.mark.parametrize("value", VALUES)
def test_values_change_within_their_format(value):
    text, count = p.pseudonymise(f"Before {value} and after {value}!!", KEY)
    found = re.fullmatch(rf"Before ({VALUES[value]}) and after (.*)!!", text)
    assert count == 2 and found and found[1] == found[found.re.groups] != value
    assert p.pseudonymise(f"x {value}", b"other" * 6)[0] != f"x {found[1]}"


@pytest.mark.parametrize("secret", ["token=" + "eyJhbGciOi.J9_x-" * 40, "0123456789abcdef" * 40, "password=correcthorse",
                                    "password=correct:horse=", "sk-" + "abcdefgh" * 3, "token=" + "a=" * 3000])
def test_secrets_of_any_length_and_without_digits(secret):
    text, count = p.pseudonymise(f"My {secret} here", KEY)
    assert count == 1 and len(text) == len(secret) + 8 and text[3:-5] != secret
    hidden = secret.split("=", 1)[-1]
    assert not any(hidden[i : i + 8] == text[3:-5][-len(hidden) :][i : i + 8] for i in range(len(hidden) - 7))


@pytest.mark.parametrize("before, secret, after", [
    ('{"api_key": "', "correcthorse", '", "user": "bob"}'), ('{"api_key":"', "correcthorse", '","user":"bob"}'),
    ("api_key = ", "correcthorse", " # set"), ("PASSWORD: ", "hunter2hunter", ""), ("password='", "correcthorse", "'"),
    ("Authorization: Bearer ", "eyJhbGciOi9.x-y", " sent"), ("api-key : ", "a1b2c3d4", ""),
])
def test_secrets_in_files_and_headers(before, secret, after):
    """Made-up secrets; only the value changes."""
    text, count = p.pseudonymise(before + secret + after, KEY)
    hidden = text[len(before) : len(before) + len(secret)]
    assert count == 1 and text == before + hidden + after and hidden[:8] != secret[:8]


def test_checks_still_pass():
    card = p.pseudonymise("4111111111111111", KEY)[0]
    assert p.luhn_valid(card) and not p.luhn_valid(p.pseudonymise("4111111111111112", KEY)[0])
    assert p.iban_valid(p.pseudonymise("GB29NWBK60161331926819", KEY)[0])


@pytest.mark.parametrize("text", ["", "version 3.0", "Licensed under CC BY-NC 4.0.", "in 2024 for 1,000.50", "99/99/2001",
                                  "300.1.1.1", "The secret: patience and practice", "a bearer of news", "her secret = love", "token 7 of the tokens",
                                  "000-12-3456", "GB30 NWBK 6016 1331 9268 19", "a @ b", "7 of 12"])
def test_other_text_stays(text):
    assert p.pseudonymise(text, KEY) == (text, 0)


def test_permutation_is_one_to_one():
    assert sorted(p.permute(i, 7, 11, KEY, "x") for i in range(77)) == list(range(77))
    assert len({p.permute_signs(f"{i:03}", KEY, "y") for i in range(1000)}) == 1000


def test_column(spark):
    rows = [(1, None), (2, ""), (3, "ip 10.0.0.1"), (3, "ip 10.0.0.1"), (None, "x" * 200_000 + " 10.0.0.1"), (5, "1" * 100_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = [tuple(r.done) for r in docs.select(p.with_pseudonyms(F.col("text"), "secret").alias("done")).collect()]
    assert got[0] == (None, 0) and got[1] == ("", 0) and got[2] == got[3] and got[2][1] == 1 and got[5][1] == 0
    assert got[4][0].endswith(got[2][0][2:])


def test_runs_of_one_digit_stay_whatever_their_length():
    """Made-up strings; a filler of one repeated sign is no secret."""
    for length in (32, 256, 257, 5000):
        assert p.pseudonymise("0" * length, b"key") == ("0" * length, 0)
        assert p.pseudonymise("0" * length + "a1", b"key")[1] == 1
