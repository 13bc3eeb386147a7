"""Tests that pseudonymization is reversible and preserves format, linkability and validity. All PII and keys are fake."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from cellmill.llm import queries
from cellmill.llm.pseudonyms import feistel, pseudonymize, pseudonymize_text
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents,
    sort_rows,
    generate_text,
    values,
)

KEY = b"made-up test key"
PII_VALUES = [
    ("card", "4111111111111111"),
    ("card", "4111 1111 1111 1111"),
    ("card", "3782-822463-10005"),
    ("iban", "DE89370400440532013000"),
    ("iban", "GB82 WEST 1234 5698 7654 32"),
    ("ssn", "078-05-1120"),
    ("phone", "+1 (202) 555-0143"),
    ("phone", "202-555-0143"),
    ("phone", "+44 20 7946 0958"),
    ("ipv4", "192.0.2.17"),
    ("ipv6", "2001:db8:85a3::8a2e:370:7334"),
    ("mac", "00:00:5E:00:53:AF"),
    ("mac", "00-00-5e-00-53-01"),
    ("date", "2024-02-29"),
    ("date", "2024/02/29"),
    ("date", "12/31/1999"),
    ("date", "31.12.1999"),
    ("email", "Jo.Doe7@mail3.example.com"),
    ("phone", "202 555 0143"),
    ("phone", "(202) 555 0143"),
    ("ssn", "078 05 1120"),
    ("date", "25/12/1990"),
    ("date", "3/4/1985"),
    ("date", "4.3.1985"),
    ("date", "25-3-1985"),
]


def shape(text):
    return re.sub("[A-Z]", "A", re.sub("[a-z]", "a", re.sub("[0-9]", "0", text)))


@pytest.mark.parametrize("size", [1, 2, 10, 97, 1000])
def test_feistel_is_an_invertible_permutation(size):
    ciphertexts = [feistel(KEY, "tweak", value, size) for value in range(size)]
    assert sorted(ciphertexts) == list(range(size))
    assert [
        feistel(KEY, "tweak", ciphertext, size, inverse=True)
        for ciphertext in ciphertexts
    ] == list(range(size))


@pytest.mark.parametrize(("kind", "value"), PII_VALUES)
@settings(max_examples=25)
@given(key=st.binary(min_size=1))
def test_pseudonym_is_valid_and_preserves_format(kind, value, key):
    text = f"Écrit: {value}!! Fin."
    pseudonymized, findings = pseudonymize_text(text, key)
    assert findings == [{"kind": kind, "start": 7, "end": 7 + len(value)}]
    assert shape(pseudonymized) == shape(text)
    assert pseudonymize_text(pseudonymized, key, inverse=True) == (text, findings)


@pytest.mark.parametrize(("kind", "value"), PII_VALUES)
def test_pseudonym_depends_on_the_key(kind, value):
    assert (
        len(
            {
                value,
                pseudonymize_text(value, KEY)[0],
                pseudonymize_text(value, b"other")[0],
            }
        )
        == 3
    )


def test_pseudonym_is_independent_of_adjacent_values():
    pseudonyms = {value: pseudonymize_text(value, KEY)[0] for _, value in PII_VALUES}
    for first in pseudonyms:
        for second in pseudonyms:
            assert (
                pseudonymize_text(f"{first} {second}", KEY)[0]
                == f"{pseudonyms[first]} {pseudonyms[second]}"
            )


@pytest.mark.parametrize(
    "spellings",
    [
        ("4111111111111111", "4111-1111-1111-1111"),
        ("+1 (202) 555-0143", "+12025550143"),
        ("jo@example.org", "JO@Example.ORG"),
        ("00:00:5E:00:53:AF", "00-00-5e-00-53-af"),
        ("2024-02-29", "2024/02/29"),
    ],
)
def test_format_variants_get_equivalent_pseudonyms(spellings):
    assert (
        len(
            {
                re.sub(r"\W", "", pseudonymize_text(text, KEY)[0].lower())
                for text in spellings
            }
        )
        == 1
    )


@pytest.mark.parametrize(
    "text",
    [
        "4111111111111112",
        "DE00370400440532013000",
        "666-12-3456",
        "300.1.2.3",
        "1.2.3.4.5",
        "2023-02-29",
        "2.0",
        "a@b",
    ],
)
def test_invalid_values_are_unchanged(text):
    assert pseudonymize_text(text, KEY) == (text, [])


@pytest.mark.parametrize(
    "text",
    ["12:30:45", "values[1::2]", "bad::face::add", "::1", "00:11:22:33:44:55:66"],
)
def test_times_and_source_code_are_not_detected_as_addresses(text):
    assert pseudonymize_text(text, KEY) == (text, [])


def test_only_date_part_of_timestamp_is_pseudonymized():
    assert (
        pseudonymize_text("2024-02-29T10:15:00Z", KEY)[0]
        == pseudonymize_text("2024-02-29", KEY)[0] + "T10:15:00Z"
    )


@pytest.mark.parametrize(
    "layout",
    ["7,{},{},12/25", '{{"a":"{}","b":[1,{}]}}', "Call {} or see {}.", "{}/24 9/{}"],
)
def test_embedded_pii_is_detected_at_correct_offsets(layout):
    for kind, value in PII_VALUES:
        # The start of a slash-separated date is ambiguous when it follows a digit and a slash.
        if not ("9/" in layout and "/" in value):
            text = layout.format(value, value)
            starts = text.find(value), text.rfind(value)
            expected = [
                {"kind": kind, "start": start, "end": start + len(value)}
                for start in starts
            ]
            pseudonymized, findings = pseudonymize_text(text, KEY)
            assert findings == expected and value not in pseudonymized
            assert pseudonymize_text(pseudonymized, KEY, inverse=True)[0] == text


@pytest.mark.parametrize("name", ["иван", "Σοφίας", "山田太郎", "İéß٣"])
def test_non_ascii_email_addresses_are_pseudonymized(name):
    for address in (f"{name}@example.com", f"me@{name}.рф"):
        pseudonymized = pseudonymize_text(address, KEY)[0]
        assert name[:2] not in pseudonymized and name[-2:] not in pseudonymized
        assert pseudonymize_text(pseudonymized, KEY, inverse=True)[0] == address


def test_edge_case_rows_round_trip(spark):
    pii_texts = [
        f"{generate_text(n, 5)} {value}" for n, (_, value) in enumerate(PII_VALUES)
    ] + [generate_text(0, 50_000) + " 192.0.2.17"]
    rows = [
        (None, text)
        for text in [*EDGE_CASE_TEXTS, *pii_texts, "7" * 100_000, "@." * 50_000] * 2
    ]
    pseudonymized_df = pseudonymize(
        create_documents(spark, rows).withColumn("findings", lit("old")), KEY
    )
    assert pseudonymized_df.where(F.size("findings") == 1).count() == 2 * len(pii_texts)
    assert not {text for text, in values(pseudonymized_df, "text")} & set(pii_texts)
    assert values(
        pseudonymize(pseudonymized_df, KEY, inverse=True).drop("findings")
    ) == sort_rows(rows)
    assert pseudonymize(create_documents(spark, []), KEY).count() == 0


def test_query_changes_exactly_the_texts_with_findings(spark, small_data, configure):
    configure({queries.PSEUDONYM_KEY_SETTING: KEY.decode()})
    original_texts = dict(
        values(queries.read_table(spark, small_data, "documents"), "doc_id", "text")
    )
    result_rows = values(
        queries.pseudonymized_documents(spark, small_data),
        "doc_id",
        "text",
        "n_findings",
    )
    assert any(n_findings for *_, n_findings in result_rows)
    for doc_id, text, n_findings in result_rows:
        assert (text != original_texts[doc_id]) == (
            n_findings > 0
        ) and "@mail" not in text.lower()
        assert pseudonymize_text(text, KEY, inverse=True)[0] == original_texts[doc_id]


def test_warns_when_key_is_not_configured(spark):
    with pytest.warns(UserWarning, match="anyone can undo"):
        queries.get_pseudonym_key(spark)
