"""Format-preserving pseudonymisation. All PII, credentials and keys here are synthetic."""

import ipaddress
import re
from datetime import date, datetime, timedelta

import pytest

from tests.llm.support import (
    create_corpus_df,
    collect_documents,
    make_documents,
    create_edge_case_corpus_df,
    make_edge_case_documents,
    prose,
    load_sample_documents,
)
from tests.support import sample_dir
from tidemark.llm.feistel import Permutation
from tidemark.llm.pseudonyms import pseudonymise, restore
from tidemark.llm.queries import PSEUDONYM_KEY_SETTING, pseudonymised_texts

KEY = b"key for the tests"
PII_PATTERN = re.compile(
    r"\S+@\S+|\d{16}|\d{3}\) \d{3}-\d{4}|(?:\d+\.){3}\d+|AKIA\w+|[0-9a-f]{18,}"
)
PII_SAMPLES = {
    "Jo.Doe+7@mail.example.com": "email",
    "4111111111111111": "card",
    "4111 1111 1111 1111": "card",
    "3782-822463-10005": "card",
    "DE89 3704 0044 0532 0130 00": "iban",
    "GB82WEST12345698765432": "iban",
    "123-45-6789": "social_security",
    "+1 (212) 555-0123": "phone",
    "212.555.0123": "phone",
    "+44 20 7946 0958": "phone",
    "192.0.2.14": "ip_address",
    "212 555 0123": "phone",
    "2001:db8::8a2e:370:7334": "ip_address",
    "2001:0DB8:0000:0000:0000:8A2E:0370:7334": "ip_address",
    "00:00:5E:00:53:AF": "mac_address",
    "00-00-5e-00-53-af": "mac_address",
    "2020-02-29": "date",
    "29.02.2020": "date",
    "02/29/2020": "date",
    "29/02/2020": "date",
    "02-29-2020": "date",
    "29-02-2020": "date",
}


def extract_digits(value: str) -> str:
    return re.sub(r"\D", "", value)


def shape(value: str) -> str:
    return re.sub("[A-Z]", "A", re.sub("[a-z]", "a", re.sub("[0-9]", "9", value)))


def is_luhn_valid(number: str) -> bool:
    doubled = "".join(str(2 * int(digit)) for digit in number[-2::-2])
    return sum(map(int, number[::-2] + doubled)) % 10 == 0


def pseudonymise_texts(spark, texts, key: bytes = KEY) -> list:
    return pseudonymise(create_corpus_df(spark, make_documents(texts)), key).collect()


@pytest.fixture(scope="module")
def twins(spark) -> dict[str, str]:
    rows = pseudonymise_texts(spark, [f"Schön, {value}. Bye" for value in PII_SAMPLES])
    assert [row.replaced for row in rows] == [
        [(7, 7 + len(v), k)] for v, k in PII_SAMPLES.items()
    ]
    return {
        value: re.fullmatch(r"Schön, (.*)\. Bye", r.text)[1]
        for value, r in zip(PII_SAMPLES, rows)
    }


@pytest.mark.parametrize("size", [1, 2, 10, 97, 1_000])
def test_feistel_permutation_is_invertible_for_any_domain_size(size):
    permuted = [
        Permutation(KEY).of_number("test", number, size) for number in range(size)
    ]
    assert sorted(permuted) == list(range(size))
    inverse = Permutation(KEY, backwards=True)
    assert [inverse.of_number("test", value, size) for value in permuted] == list(
        range(size)
    )


def test_pseudonyms_differ_from_originals_and_preserve_valid_format(twins):
    assert all(
        pseudonym != value and shape(pseudonym) == shape(value)
        for value, pseudonym in twins.items()
    )
    assert is_luhn_valid(twins["4111111111111111"]) and is_luhn_valid(
        extract_digits(twins["3782-822463-10005"])
    )
    iban = twins["GB82WEST12345698765432"]
    assert int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1
    assert ipaddress.ip_address(twins["192.0.2.14"])
    assert datetime.strptime(twins["29/02/2020"], "%d/%m/%Y").day > 12


def test_pseudonyms_are_consistent_across_formats(twins):
    assert twins["4111111111111111"] == extract_digits(twins["4111 1111 1111 1111"])
    assert extract_digits(twins["+1 (212) 555-0123"]) == "1" + extract_digits(
        twins["212.555.0123"]
    )
    assert extract_digits(twins["212 555 0123"]) == extract_digits(
        twins["212.555.0123"]
    )
    compressed = twins["2001:db8::8a2e:370:7334"]
    expanded = twins["2001:0DB8:0000:0000:0000:8A2E:0370:7334"]
    assert ipaddress.ip_address(compressed) == ipaddress.ip_address(expanded)
    assert twins["00:00:5E:00:53:AF"].lower().split(":") == twins[
        "00-00-5e-00-53-af"
    ].split("-")
    day = date.fromisoformat(twins["2020-02-29"])
    assert (twins["29.02.2020"], twins["02/29/2020"]) == (
        f"{day:%d.%m.%Y}",
        f"{day:%m/%d/%Y}",
    )


def test_pseudonyms_depend_on_key_but_not_on_adjacent_values(spark, twins):
    text = prose(1, 20_000) + "\n" + " ".join(PII_SAMPLES)
    assert pseudonymise_texts(spark, [text])[0].text == prose(
        1, 20_000
    ) + "\n" + " ".join(twins.values())
    other_key_rows = pseudonymise_texts(spark, PII_SAMPLES, b"another key")
    assert not {row.text for row in other_key_rows} & set(twins.values())


@pytest.mark.parametrize(
    "layout", ["%Y-%m-%dT10:00", "%-m/%-d/%Y", "%B %-d, %Y", "%-d %B %Y"]
)
def test_dates_map_to_distinct_valid_dates_and_round_trip(spark, layout):
    dates = [
        f"{date(2020, 1, 1) + timedelta(offset):{layout}}" for offset in range(366)
    ]
    result = pseudonymise(create_corpus_df(spark, make_documents(dates)), KEY)
    pseudonyms = [row.text for row in result.collect()]
    assert (
        len(
            {
                datetime.strptime(pseudonym, layout.replace("%-", "%"))
                for pseudonym in pseudonyms
            }
        )
        == 366
    )
    assert all(
        pseudonym != day and len(pseudonym) == len(day)
        for day, pseudonym in zip(dates, pseudonyms)
    )
    assert [row.text for row in restore(result, KEY).collect()] == dates


def test_credential_prefixes_are_preserved(spark):
    texts = [
        "password=a1b2c3d4e5",
        'TOKEN = "0123456789abcdef"',
        "AKIA" + "EXAMPLEONLYAAAAA",
    ]
    texts += ["Bearer " + "example0" * 3, "ghp_" + "Example00" * 4]
    for text, row, prefix_len in zip(
        texts, pseudonymise_texts(spark, texts), (9, 9, 4, 7, 4), strict=True
    ):
        assert row.text != text and row.text[:prefix_len] == text[:prefix_len]
        assert shape(row.text) == shape(text)


def test_non_ascii_emails_are_fully_pseudonymised_and_round_trip(spark):
    texts = [
        "José.García@example.com",
        "jörg.weiß@müller.example",
        "Иван.Петров@example.org",
    ]
    result = pseudonymise(create_corpus_df(spark, make_documents(texts)), KEY)
    for text, row in zip(texts, result.collect(), strict=True):
        assert row.replaced == [(0, len(text), "email")]
        assert not any(part in row.text for part in re.split("[.@]", text)[:-1])
    assert [row.text for row in restore(result, KEY).collect()] == texts


def test_adjacent_tokens_do_not_prevent_card_or_iban_detection(spark):
    card = "4111 1111 1111 1111"
    iban = "BE68 5390 0754 7034"
    texts = [card, iban, f"1234 {card}", f"{iban} BANK", f"{iban} 2024"]
    card_pseudonym, iban_pseudonym, *with_context = (
        row.text for row in pseudonymise_texts(spark, texts)
    )
    assert card_pseudonym != card and iban_pseudonym != iban
    assert with_context == [
        f"1234 {card_pseudonym}",
        f"{iban_pseudonym} BANK",
        f"{iban_pseudonym} 2024",
    ]


def test_values_that_fail_validation_are_unchanged(spark):
    texts = [
        "4111111111111112",
        "GB83WEST12345698765432",
        "666-45-6789",
        "300.1.2.3",
        "1.2.3.4.5",
    ]
    texts += [
        "2021-02-29",
        "0.4111111111111111",
        "Version 2.0",
        "in 1999",
        "password: required",
    ]
    texts += ["at 10:20:30", "rows[1::2]", "100 200 3000", ":".join(["a1"] * 16)]
    assert [(row.text, row.replaced) for row in pseudonymise_texts(spark, texts)] == [
        (t, []) for t in texts
    ]


def test_sample_pii_is_replaced_and_restored_with_key(spark, setting):
    setting(PSEUDONYM_KEY_SETTING, KEY.decode())
    originals = {doc_id: text for doc_id, text, _ in load_sample_documents("sf0.01")}
    result = pseudonymised_texts(spark, sample_dir("sf0.01"))
    for doc_id, text, replaced_count in result.collect():
        pii_values = [
            v
            for v in PII_PATTERN.findall(originals[doc_id])
            if not v.isdigit() or is_luhn_valid(v)
        ]
        assert replaced_count == len(pii_values) and not any(
            value in text for value in pii_values
        )
        assert pii_values or text == originals[doc_id]
    assert {row.doc_id: row.text for row in restore(result, KEY).collect()} == originals


def test_every_format_is_restored(spark):
    restored_df = restore(
        pseudonymise(create_corpus_df(spark, make_documents(PII_SAMPLES)), KEY), KEY
    )
    assert [row.text for row in restored_df.collect()] == list(PII_SAMPLES)


def test_edge_cases(spark):
    assert (
        collect_documents(
            pseudonymise(create_edge_case_corpus_df(spark), KEY).drop("replaced")
        )
        == make_edge_case_documents()
    )
    repetitive_texts = [
        "1" * 200_000,
        "a." * 100_000 + "@",
        "1 " * 100_000,
        "a@" * 100_000,
        "1:" * 100_000,
    ]
    assert [
        row.text for row in pseudonymise_texts(spark, repetitive_texts)
    ] == repetitive_texts
    assert pseudonymise_texts(spark, []) == []
    with pytest.raises(ValueError, match="key"):
        pseudonymise_texts(spark, [], b"")
