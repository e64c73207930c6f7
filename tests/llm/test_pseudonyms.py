"""All numbers, addresses and keys in this file are synthetic test data."""

import re
from datetime import date, datetime

import pytest
from hypothesis import given
from hypothesis import strategies as st

from appmarts.llm.feistel import Feistel, KeyedPermutation
from appmarts.llm.pseudonyms import (
    SECRET_CONF_KEY,
    pseudonymize,
    pseudonymized_documents,
    pseudonymize_text,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted,
    sort_rows,
    read_sample_rows,
)

KEY = b"key of the tests"

VALUES = [
    ("email", "Jo.Doe+42@mail.example.com"),
    ("email", "müller.ñ7@example.org"),
    ("iban", "DE89 3704 0044 0532 0130 00"),
    ("iban", "GB82WEST12345698765432"),
    ("card", "4111111111111111"),
    ("card", "3782-822463-10005"),
    ("ssn", "219-09-9999"),
    ("ipv4", "192.0.2.14"),
    ("phone", "+1 (202) 555-0143"),
    ("phone", "202.555.0143"),
    ("phone", "+44 20 7946 0958"),
    ("date", "1984-02-29"),
    ("date", "31.12.2009"),
]


def hidden(text, key=KEY):
    return pseudonymize_text(text, KeyedPermutation(key))[0]


def layout(text):
    return [
        (char.isdigit(), char.isupper()) if char.isalnum() else char for char in text
    ]


def extract_digits(text):
    return re.sub(r"\D", "", text)


@pytest.mark.parametrize("size", [1, 2, 7, 100, 1001])
def test_cipher_permutes_its_domain(size):
    cipher = Feistel(KEY, "tweak", size)
    ciphertexts = [cipher.encrypt(number) for number in range(size)]
    assert (
        sorted(ciphertexts)
        == [cipher.decrypt(ciphertext) for ciphertext in ciphertexts]
        == list(range(size))
    )


def test_pseudonyms_are_unique_and_differ_from_original_values():
    pseudonyms = [
        KeyedPermutation(KEY).replace("kind", [n], [range(300)])[0] for n in range(300)
    ]
    assert sorted(pseudonyms) == list(range(300))
    assert all(pseudonym != number for number, pseudonym in enumerate(pseudonyms))


@pytest.mark.parametrize(("kind", "value"), VALUES)
def test_pseudonym_is_format_preserving_valid_and_reversible(kind, value):
    text = f"Write ({value}), or {value}."
    result, counts = pseudonymize_text(text, KeyedPermutation(KEY))
    assert (
        value not in result and layout(result) == layout(text) and counts == {kind: 2}
    )
    assert result == f"Write ({hidden(value)}), or {hidden(value)}."
    assert pseudonymize_text(result, KeyedPermutation(KEY, -1)) == (text, {kind: 2})
    assert hidden(text, b"another key") != result


def test_pseudonym_is_consistent_across_formats():
    assert extract_digits(hidden("4111 1111 1111 1111")) == hidden("4111111111111111")
    assert extract_digits(hidden("+1 (202) 555-0143")) == "1" + extract_digits(
        hidden("202-555-0143")
    )
    assert hidden("JO.DOE@EXAMPLE.COM").lower() == hidden("jo.doe@example.com")
    day = date.fromisoformat(hidden("1984-03-25"))
    assert day.year // 10 == 198
    for date_format in ("%d.%m.%Y", "%m/%d/%Y", "%B %d, %Y", "%d %B %Y"):
        assert (
            datetime.strptime(
                hidden(date(1984, 3, 25).strftime(date_format)), date_format
            ).date()
            == day
        )


def test_adjacent_values_are_pseudonymized_separately():
    values = [value for _, value in VALUES]
    assert hidden(" ".join(values[::-1])) == " ".join(map(hidden, values[::-1]))
    assert hidden("BE68 5390 0754 7034 AND") == hidden("BE68 5390 0754 7034") + " AND"


def test_invalid_values_are_unchanged():
    text = (
        "4111111111111112, DE88 3704 0044 0532 0130 00, 666-12-3456, 256.1.1.1, 1.2.3.4.5,"
        " 2021-02-30, version 2.0, 3.4111111111111111, x4111111111111111, @home, 12345"
    )
    assert pseudonymize_text(text, KeyedPermutation(KEY)) == (text, {})


@given(st.text("0123456789 .-+()/@aÉ_²"))
def test_preserves_separators_in_arbitrary_text(text):
    assert re.sub(r"\w", "", hidden(text)) == re.sub(r"\w", "", text)


def test_edge_case_rows_preserve_columns_and_round_trip(spark):
    long_text = "word " * 200_000 + VALUES[0][1]
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, long_text, "1" * 100_000]),
        *[(None, VALUES[4][1])] * 2,
    ]
    docs = documents(spark, rows)
    result = pseudonymize(docs, KEY)
    assert result.columns == docs.columns
    assert collect_sorted(result, "doc_id", "text") == sort_rows(
        (i, t and hidden(t)) for i, t in rows
    )
    assert collect_sorted(pseudonymize(result, KEY, restore=True)) == collect_sorted(
        docs
    )
    assert collect_sorted(pseudonymize(docs.limit(0), KEY)) == []


def test_job_uses_session_key_and_replaces_all_pii(spark, sample_dir):
    session = spark.newSession()
    session.conf.set(SECRET_CONF_KEY, KEY.decode())
    result = dict(
        collect_sorted(
            pseudonymized_documents(session, sample_dir(0.01)), "doc_id", "text"
        )
    )
    pii_pattern = re.compile(r"\w+\.\d+@\S+\.com|\d+\.\d+\.\d+\.\d+|\(\d+\) \d+-\d+")
    for doc_id, text in read_sample_rows(
        sample_dir(0.01), "documents", "doc_id", "text"
    ):
        assert result[doc_id] == hidden(text)
        assert not [
            value for value in pii_pattern.findall(text) if value in result[doc_id]
        ]
