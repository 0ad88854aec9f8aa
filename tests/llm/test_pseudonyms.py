"""Tests for format-preserving pseudonyms. All numbers, addresses and secrets are synthetic."""

import ipaddress
import re
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from policymart.llm.feistel import FeistelCipher
from policymart.llm.pseudonyms import pseudonymise, depseudonymise
from tests.comparing import rows
from tests.llm import made_up

SECRET = "made-up secret"
VALID_IDENTIFIERS = {
    "4111111111111111": "card",
    "4111 1111 1111 1111": "card",
    "3782-822463-10005": "card",
    "DE89370400440532013000": "iban",
    "GB82 WEST 1234 5698 7654 32": "iban",
    "667-01-0001": "ssn",
    "+1 (202) 555-0143": "phone",
    "202.555.0143": "phone",
    "+12025550143": "phone",
    "+44 20 7946 0958": "phone",
    "203.0.113.42": "ipv4",
    "2024-02-29": "date",
    "02/29/2024": "date",
    "29.02.2024": "date",
    "1987/11/05": "date",
    "Ann.Lee42@example.com": "email",
    "ann.lee42@example.com": "email",
}
INVALID_IDENTIFIERS = [
    "4111111111111112",
    "DE88370400440532013000",
    "666-01-0001",
    "123-00-4567",
    "256.1.1.1",
    "10.01.1.1",
    "1.2.3.4.5",
    "2023-02-29",
    "13/13/2020",
    "ab4111111111111111",
    "0.4111111111111111",
    "+1 2 3",
    "version 4.0.",
]


@pytest.fixture(scope="module")
def pseudonym_of(spark):
    values = [*VALID_IDENTIFIERS, *INVALID_IDENTIFIERS]
    docs = made_up.documents(
        spark, [(n, f"see ({value})!") for n, value in enumerate(values)]
    )
    masked = rows(pseudonymise(docs, SECRET), "doc_id", "text", "pii_kinds")
    return {values[n]: (text[5:-2], kinds) for n, text, kinds in masked}


def shape(value):
    return re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub(r"\d", "9", value)))


def symbols(value):
    return re.sub("[^0-9A-Z]", "", value.upper())


@pytest.mark.parametrize("value", VALID_IDENTIFIERS)
def test_pseudonym_is_different_valid_value_with_same_format(pseudonym_of, value):
    pseudonym, (kind,) = pseudonym_of[value]
    assert (
        kind == VALID_IDENTIFIERS[value]
        and pseudonym != value
        and shape(pseudonym) == shape(value)
    )
    normalized = symbols(pseudonym)
    if kind == "card":
        luhn_digits = "".join(
            str(int(digit) * (1 + pos % 2))
            for pos, digit in enumerate(normalized[::-1])
        )
        assert sum(map(int, luhn_digits)) % 10 == 0 and normalized[0] == value[0]
    if kind == "iban":
        assert (
            int("".join(str(int(char, 36)) for char in normalized[4:] + normalized[:4]))
            % 97
            == 1
        )
    if kind == "ipv4":
        ipaddress.IPv4Address(pseudonym)


@pytest.mark.parametrize("value", INVALID_IDENTIFIERS)
def test_invalid_identifier_is_unchanged(pseudonym_of, value):
    assert pseudonym_of[value] == (value, [])


def test_pseudonyms_are_consistent_across_formats(pseudonym_of):
    pseudonyms = {value: pseudonym for value, (pseudonym, _) in pseudonym_of.items()}
    assert symbols(pseudonyms["4111 1111 1111 1111"]) == pseudonyms["4111111111111111"]
    assert symbols(pseudonyms["+1 (202) 555-0143"]) == "1" + symbols(
        pseudonyms["202.555.0143"]
    )
    assert symbols(pseudonyms["+1 (202) 555-0143"]) == symbols(
        pseudonyms["+12025550143"]
    )
    assert (
        pseudonyms["Ann.Lee42@example.com"].lower()
        == pseudonyms["ann.lee42@example.com"]
    )
    day = datetime.fromisoformat(pseudonyms["2024-02-29"])
    assert (pseudonyms["02/29/2024"], pseudonyms["29.02.2024"]) == (
        f"{day:%m/%d/%Y}",
        f"{day:%d.%m.%Y}",
    )


def test_feistel_cipher_is_secret_dependent_permutation(spark):
    digits = F.array(
        F.col("id") % 7, F.floor(F.col("id") / 7) % 10, F.floor(F.col("id") / 70)
    )
    encrypted_cols = [
        FeistelCipher(secret).digits(digits, F.lit([7, 10, 3]), "t")
        for secret in ("one", "two")
    ]
    inputs, first, second = zip(
        *spark.range(210).select(digits, *encrypted_cols).collect()
    )
    assert sorted(first) == sorted(second) == sorted(inputs)
    assert sum(a == b for a, b in zip(first, second)) < 10


def test_depseudonymise_restores_original_text(spark):
    timestamps = " ".join(
        f"{date(1895, 1, 1) + timedelta(n * 131)}T10:00" for n in range(400)
    )
    ssns_and_ips = (
        f"{n * 3 + 1:03}-{n % 99 + 1:02}-{n + 1:04} {n}.9.10.255" for n in range(256)
    )
    long_text = made_up.generate_text(1, 9000) + " a@b.cd"
    texts = [
        " ".join(VALID_IDENTIFIERS),
        " ".join(INVALID_IDENTIFIERS),
        timestamps,
        " ".join(ssns_and_ips),
        long_text,
    ]
    docs = made_up.documents(
        spark, made_up.edge_case_rows() + list(enumerate(texts, 100))
    )
    masked = pseudonymise(made_up.with_colliding_columns(docs), SECRET)
    actual = rows(masked, "doc_id", "text", "pii_kinds")
    assert [len(kinds) for n, _, kinds in actual if n and n >= 100] == [
        len(VALID_IDENTIFIERS),
        0,
        400,
        512,
        1,
    ]
    assert all(kinds == [] for n, _, kinds in actual if not n or n < 100)
    restored = depseudonymise(
        made_up.documents(spark, [row[:2] for row in actual]), SECRET
    )
    assert rows(restored, "doc_id", "text") == rows(docs, "doc_id", "text")
    made_up.assert_colliding_columns_preserved(masked)
    made_up.assert_no_python_udfs(masked)


def test_accepts_empty_input_and_rejects_empty_secret(spark):
    assert pseudonymise(made_up.documents(spark, []), SECRET).isEmpty()
    with pytest.raises(ValueError):
        pseudonymise(made_up.documents(spark, []), "")
