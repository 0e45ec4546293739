"""Pseudonyms are format-preserving, deterministic and reversible. All PII and secrets here are synthetic."""

import datetime
import ipaddress
import re

import pytest

from tablewright.llm import jobs
from tablewright.llm.feistel import permute
from tablewright.llm.pseudonyms import pseudonymise, restore
from tests.helpers import assert_same_rows, column, physical_plan, read_pandas, rows

SECRET = "made up for the test"


def passes_luhn(text: str) -> bool:
    digits = [int(char) for char in reversed(re.sub(r"\D", "", text))]
    return (
        sum(sum(divmod(digit * (1 + i % 2), 10)) for i, digit in enumerate(digits)) % 10
        == 0
    )


def is_iban(text: str) -> bool:
    return (
        int(
            "".join(
                str(int(char, 36)) for char in (text[4:] + text[:4]).replace(" ", "")
            )
        )
        % 97
        == 1
    )


def shape(text: str) -> str:
    return re.sub("[A-Z]", "A", re.sub("[a-z]", "a", re.sub("[0-9]", "0", text)))


EXAMPLES = {
    "4111111111111111": ("card", passes_luhn),
    "4111 1111 1111 1111": ("card", passes_luhn),
    "3782-822463-10005": ("card", passes_luhn),
    "GB82WEST12345698765432": ("iban", is_iban),
    "DE89 3704 0044 0532 0130 00": ("iban", is_iban),
    "219-09-9999": (
        "ssn",
        lambda text: re.fullmatch(r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}", text),
    ),
    "192.0.2.44": ("ip_address", ipaddress.ip_address),
    "+1 (202) 555-0143": ("phone", lambda text: text.startswith("+1 ")),
    "202-555-0143": ("phone", bool),
    "+44 20 7946 0958": ("phone", lambda text: text.startswith("+44 ")),
    "2020-02-29": ("date", datetime.date.fromisoformat),
    "29.02.2020": ("date", lambda text: datetime.datetime.strptime(text, "%d.%m.%Y")),
    "02/29/2020": ("date", lambda text: datetime.datetime.strptime(text, "%m/%d/%Y")),
    "2020-02-29T10:30:00": (
        "date",
        lambda text: datetime.datetime.fromisoformat(text).hour == 10,
    ),
    "29/02/2020": ("date", lambda text: datetime.datetime.strptime(text, "%d/%m/%Y")),
    "March 5, 1990": (
        "date",
        lambda text: datetime.datetime.strptime(text, "%B %d, %Y"),
    ),
    "Zoé.Doe42@mail.example.com": ("email", lambda text: text.endswith(".com")),
}


def test_pseudonyms_are_valid_and_determined_by_value_and_secret(table):
    docs = table("text string", *(f"({value}), {value}." for value in EXAMPLES))
    result = pseudonymise(docs, SECRET)
    pseudonyms = {}
    for (value, (kind, is_valid)), row in zip(EXAMPLES.items(), result.collect()):
        pseudonym = pseudonyms[value] = row.text[1 : 1 + len(value)]
        assert tuple(row) == (f"({pseudonym}), {pseudonym}.", 2, [kind, kind])
        assert (
            pseudonym != value
            and shape(pseudonym) == shape(value)
            and is_valid(pseudonym)
        )
    assert (
        pseudonyms["4111 1111 1111 1111"].replace(" ", "")
        == pseudonyms["4111111111111111"]
    )
    assert pseudonyms["+1 (202) 555-0143"][-8:] == pseudonyms["202-555-0143"][-8:]
    assert pseudonyms["29.02.2020"].split(".")[::-1] == pseudonyms["2020-02-29"].split(
        "-"
    )
    assert column(restore(result, SECRET), "text") == column(docs, "text")
    assert not set(column(pseudonymise(docs, "another one"), "text")) & set(
        column(result, "text")
    )


def test_pii_near_misses_are_unchanged(table):
    text = (
        "4111111111111112 GB83WEST12345698765432 666-12-3456 256.1.1.1 10.01.2.3 1.2.3.4.5 2021-02-29 1850-01-01 "
        "13/13/2020 x4111111111111111 0.4111111111111111 version 4.0 a@b +1 23 "
        "31/4/2020 0/5/2020 29-02-2021 45/1/2020 3/5-2020 February 30, 2020 5 March 1850 Mayor 5, 2020 7.1.2.2020"
    )
    assert rows(pseudonymise(table("text string", text), SECRET)) == [(text, 0, [])]


def test_non_iso_dates_preserve_format_and_round_trip(table):
    date_formats = {
        "{0:%d/%m/%Y}": "%d/%m/%Y",
        "{0:%m-%d-%Y}": "%m-%d-%Y",
        "{0.month}/{0.day}/{0.year}": "%m/%d/%Y",
        "{0.day}.{0.month}.{0.year}": "%d.%m.%Y",
        "{0.day} {0:%B %Y}": "%d %B %Y",
        "{0:%d-%b-%Y}": "%d-%b-%Y",
        "{0:%b}. {0.day}, {0.year}": "%b. %d, %Y",
    }
    days = [
        datetime.date(1996, 1, 1) + datetime.timedelta(offset) for offset in range(366)
    ]
    # Zero-padded dates with slashes are parsed month-first if the first field is at most 12.
    # "May" is treated as an abbreviated month name.
    cases = [
        (
            template.format(day),
            date_format.replace("%B", "%b") if day.month == 5 else date_format,
        )
        for template, date_format in date_formats.items()
        for day in days
        if day.day > 12 or date_format != "%d/%m/%Y"
    ]
    result = pseudonymise(table("text string, layout string", *cases), SECRET)
    pseudonyms = column(result, "text")
    for (value, date_format), pseudonym in zip(cases, pseudonyms, strict=True):
        assert shape(pseudonym) == shape(value) and datetime.datetime.strptime(
            pseudonym, date_format
        )
    assert len(set(pseudonyms)) == len(cases)
    assert (
        sum(pseudonym == value for (value, _), pseudonym in zip(cases, pseudonyms)) < 8
    )
    assert rows(restore(result, SECRET).select("text", "layout")) == cases


def test_feistel_network_is_an_invertible_permutation(spark):
    df = spark.range(7 * 10 * 26).selectExpr(
        "array(int(id % 7), int(id DIV 7 % 10), int(id DIV 70)) AS plain"
    )
    images = df.selectExpr("*", f"{permute('plain', 'array(7, 10, 26)', '1')} AS image")
    plain, image, restored = zip(
        *rows(
            images.selectExpr(
                "*", permute("image", "array(7, 10, 26)", "1", inverse=True)
            )
        )
    )
    assert restored == plain and sorted(image) == sorted(plain)
    assert sum(a == b for a, b in zip(plain, image)) < 8


def test_job_replaces_all_and_only_pii_without_shuffle_or_udfs(spark, medium_data):
    pii_pattern = re.compile(
        r"[\w.]+@[\w.]+\.com|\b\d{16}\b|\b\d+\.\d+\.\d+\.\d+\b|\+1 \(\d{3}\) \d{3}-\d{4}",
        re.I,
    )
    originals = read_pandas(medium_data, "documents").set_index("doc_id").text
    result = jobs.pseudonymise_documents(spark, medium_data)
    assert not re.search("Exchange|Python|Arrow", physical_plan(result))
    num_matches = 0
    for row in result.collect():
        original = originals[row.doc_id]
        matches = [
            match
            for match in pii_pattern.finditer(original)
            if not match[0].isdigit() or passes_luhn(match[0])
        ]
        pii_offsets = {i for match in matches for i in range(*match.span())}
        assert {
            i for i, (a, b) in enumerate(zip(original, row.text, strict=True)) if a != b
        } <= pii_offsets
        assert row.n_replaced == len(matches) and not any(
            match[0] in row.text for match in matches
        )
        num_matches += len(matches)
    assert num_matches > 50


def test_edge_case_rows_are_unchanged_and_trailing_pii_is_replaced(
    odd_docs, odd_rows, no_docs
):
    result = pseudonymise(odd_docs, SECRET)
    assert_same_rows(
        result.select("doc_id", "text", "source", "kinds"),
        [(*row, []) for row in odd_rows],
    )
    with_ip = pseudonymise(
        odd_docs.selectExpr("* EXCEPT (text)", "concat(text, ' 192.0.2.44') AS text"),
        SECRET,
    )
    suffixes = rows(
        with_ip.selectExpr("right(text, 10)", "n_replaced", "_found", "_value")
        .dropna()
        .distinct()
    )
    assert (
        len(suffixes) == 1
        and suffixes[0][0] != "192.0.2.44"
        and suffixes[0][1:] == (1, "own", "own")
    )
    assert pseudonymise(no_docs, SECRET).count() == 0


def test_empty_secret_raises(no_docs):
    with pytest.raises(ValueError, match="secret"):
        pseudonymise(no_docs, "")
