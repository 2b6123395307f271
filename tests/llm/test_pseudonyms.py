"""All addresses, numbers and secrets in this module are synthetic test data."""

import datetime
import ipaddress
import random
import re
import unicodedata

import pytest
from pyspark.sql import functions as F

from tests.llm import plain_pseudonyms as plain
from tests.llm.corpus import (
    collect_by_id,
    make_documents,
    make_edge_case_documents,
    prose,
)
from tests.support import get_physical_plan, collect_rows, get_tables_dir
from threshfold.llm.pseudonyms import feistel, pseudonymize, pseudonymize_column
from threshfold.llm.queries import feistel_pseudonyms
from threshfold.sources.tables import read_table

KEY = "test key"
PII_SAMPLES = {
    "card": [
        "4111111111111111",
        "4111 1111 1111 1111",
        "4111-1111-1111-1111",
        "3782 822463 10005",
    ],
    "date": [
        "2024-02-29",
        "2024/02/29",
        "02/29/2024",
        "29.02.2024",
        "1900-01-01",
        "2099-12-31",
    ],
    "email": [
        *[
            "Jo.Example+7@mail.example.com",
            "jo.example+7@mail.example.com",
            "für.34@mail7.example.org",
        ],
        *[
            "Иван.Петров@почта.рф",
            "иван.петров@почта.рф",
            "张伟@example.com",
            "Σοφίας@δοκιμή.gr",
            "राम@उदाहरण.भारत",
        ],
    ],
    "iban": [
        "DE89370400440532013000",
        "DE89 3704 0044 0532 0130 00",
        "GB82WEST12345698765432",
    ],
    "ip_address": ["192.0.2.55", "0.10.100.255"],
    "phone": [
        "+1 (202) 555-0143",
        "202-555-0143",
        "+1 202 555 0143",
        "+12025550143",
        "+44 20 7946 0958",
    ],
    "secret": [
        "0123456789abcdef0123456789abcdef01234567",
        "0123456789ABCDEF0123456789ABCDEF",
    ],
    "ssn": ["123-45-6789", "899-01-0001", "667-99-9999"],
}
INVALID_PII_SAMPLES = [
    "4111111111111112",
    "2023-02-29",
    "1850-01-01",
    "13/13/1990, 31 June 1990, 1990 1991 1992 1993 1994 1995",
    "𐐨𐐩@𐐪𐐫.org",
    "192.0.2.256",
    "1.2.3.4.5",
    "666-12-3456",
    "DE88370400440532013000",
    "Version 2.0, page 12345, x4111111111111111, +5 points, me@home",
]


def pseudonymize_texts(spark, texts, key=KEY, **options):
    return collect_rows(
        make_documents(spark, texts).select(
            F.inline(F.array(pseudonymize_column("text", key, **options)))
        )
    )


def shape(value):
    """Map each alphanumeric character to (Unicode category, script, is ASCII), leaving other characters unchanged."""
    return [
        (
            (unicodedata.category(c), unicodedata.name(c).split()[0], c.isascii())
            if c.isalnum()
            else c
        )
        for c in value
    ]


def digits(value):
    return re.sub(r"\D", "", value)


@pytest.fixture(scope="module")
def pseudonyms(spark):
    kinds = [kind for kind, values in PII_SAMPLES.items() for _ in values]
    rows = pseudonymize_texts(
        spark, [value for values in PII_SAMPLES.values() for value in values]
    )
    assert [row["kinds"] for row in rows] == [[kind] for kind in kinds]
    return {
        kind: [row["text"] for row in rows if row["kinds"] == [kind]]
        for kind in PII_SAMPLES
    }


def test_feistel_is_a_permutation_of_a_mixed_radix_domain(spark):
    numerals = F.expr("array(id % 7, id div 7 % 10, id div 70)")
    radices = F.lit([7, 10, 3])
    domain_df = (
        spark.range(210)
        .select(numerals.alias("plain"))
        .withColumn("new", feistel(F.col("plain"), radices, KEY))
    )
    rows = collect_rows(
        domain_df.withColumn("back", feistel(F.col("new"), radices, KEY, reverse=True))
    )
    assert sorted(row["new"] for row in rows) == sorted(row["plain"] for row in rows)
    assert (
        all(row["back"] == row["plain"] for row in rows)
        and sum(row["new"] == row["plain"] for row in rows) < 8
    )


def test_pseudonyms_differ_from_input_and_preserve_format_and_validity(pseudonyms):
    for kind, values in PII_SAMPLES.items():
        assert all(
            original != pseudonym and shape(original) == shape(pseudonym)
            for original, pseudonym in zip(values, pseudonyms[kind])
        )
    for card in map(digits, pseudonyms["card"]):
        assert (
            sum(
                sum(divmod(int(digit) * (1 + i % 2), 10))
                for i, digit in enumerate(card[::-1])
            )
            % 10
            == 0
        )
    for iban in pseudonyms["iban"]:
        assert (
            int(
                "".join(
                    str(int(char, 36))
                    for char in (iban[4:] + iban[:4]).replace(" ", "")
                )
            )
            % 97
            == 1
        )
    assert all(map(ipaddress.IPv4Address, pseudonyms["ip_address"]))


def test_pseudonyms_are_consistent_across_formats(pseudonyms):
    date_formats = ["%Y-%m-%d", "%Y/%m/%d", "%m/%d/%Y", "%d.%m.%Y"]
    assert (
        len(set(map(datetime.datetime.strptime, pseudonyms["date"], date_formats))) == 1
    )
    assert len(set(map(digits, pseudonyms["card"][:3]))) == 1
    assert len({digits(phone)[-10:] for phone in pseudonyms["phone"][:4]}) == 1
    assert pseudonyms["email"][0].lower() == pseudonyms["email"][1]
    assert pseudonyms["email"][3].lower() == pseudonyms["email"][4] and not set(
        "张伟"
    ) & set(pseudonyms["email"][5])


def test_long_text_is_reversible_only_with_the_same_key(spark, pseudonyms):
    def build_text(values_by_kind):
        mentions = [
            f' then "{value}", or {value}.\n'
            for values in values_by_kind.values()
            for value in values
        ]
        return prose(1, 30_000) + "".join(mentions)

    assert pseudonymize_texts(spark, [build_text(PII_SAMPLES)])[0][
        "text"
    ] == build_text(pseudonyms)
    assert pseudonymize_texts(spark, [build_text(pseudonyms)], reverse=True)[0][
        "text"
    ] == build_text(PII_SAMPLES)
    assert pseudonymize_texts(
        spark, [build_text(pseudonyms)], "another key", reverse=True
    )[0]["text"] != build_text(PII_SAMPLES)


def test_adjacent_values_do_not_prevent_pseudonymization(spark):
    adjacent_values = [
        ("ES91 2100 0418 4502 0005 1332", "BIC"),
        ("BE68 5390 0754 7034", "2024-02-29"),
        ("+44 20 7946 0958", "2024-02-29"),
        ("12/2027", "4111 1111 1111 1111"),
        ("order 1234", "4111 1111 1111 1111"),
        ("2024", "4111 1111 1111 1111", "5555 5555 5555 4444", "2024-02-29"),
    ]
    texts = list(map(" ".join, adjacent_values))
    pseudonymized = [row["text"] for row in pseudonymize_texts(spark, texts)]
    assert pseudonymized == [
        row["text"].replace("; ", " ")
        for row in pseudonymize_texts(spark, list(map("; ".join, adjacent_values)))
    ]
    assert (
        not set(pseudonymized) & set(texts)
        and [
            row["text"]
            for row in pseudonymize_texts(spark, pseudonymized, reverse=True)
        ]
        == texts
    )


def test_values_in_random_context_match_reference_implementation(spark):
    rng, pairs = random.Random(4), []
    for _ in range(150):
        fragments = []
        for _ in range(4):
            prefix = rng.choice(["order 1234 ", "2024 ", "(", "\n", "7 ", "é: "])
            suffix = rng.choice([")", ". ", " x "])
            fragments.append(
                [
                    prefix + value + suffix
                    for value in rng.choice(plain.VALUE_GENERATORS)(rng, KEY)
                ]
            )
        pairs.append(list(map("".join, zip(*fragments))))
    texts, expected = map(list, zip(*pairs))
    assert [row["text"] for row in pseudonymize_texts(spark, texts)] == expected
    assert [
        row["text"] for row in pseudonymize_texts(spark, expected, reverse=True)
    ] == texts


def test_invalid_values_and_unselected_kinds_are_unchanged(spark):
    assert pseudonymize_texts(spark, INVALID_PII_SAMPLES) == [
        {"text": text, "kinds": []} for text in INVALID_PII_SAMPLES
    ]
    assert [
        row["text"]
        for row in pseudonymize_texts(spark, PII_SAMPLES["date"], kinds=["card"])
    ] == PII_SAMPLES["date"]
    with pytest.raises(ValueError):
        pseudonymize_column("text", "")


def test_edge_case_rows_and_empty_table(spark, pseudonyms):
    docs = make_edge_case_documents(spark)
    text_with_ssn, text_with_pseudonym = (
        F.concat("text", F.lit(f" {values['ssn'][0]}"))
        for values in (PII_SAMPLES, pseudonyms)
    )
    assert collect_rows(pseudonymize(docs, KEY)) == collect_rows(docs)
    assert collect_rows(
        pseudonymize(docs.withColumn("text", text_with_ssn), KEY)
    ) == collect_rows(docs.withColumn("text", text_with_pseudonym))
    assert collect_rows(pseudonymize(docs.where("doc_id > 99"), KEY)) == []


def test_query_pseudonymizes_emails_phones_and_ips_without_python_udfs(spark):
    tables_dir = get_tables_dir("sf0.01")
    result_df = feistel_pseudonyms(spark, tables_dir)
    n_found = 0
    results = collect_by_id(result_df)
    for doc in collect_rows(read_table(spark, tables_dir, "documents")):
        values = re.findall(
            r"\S+@\S+|\(\d{3}\) \d{3}-\d{4}|\d+\.\d+\.\d+\.\d+", doc["text"]
        )
        pseudonymized, n_found = results[doc["doc_id"]]["text"], n_found + len(values)
        assert len(pseudonymized) == len(doc["text"]) and not any(
            value in pseudonymized for value in values
        )
    assert n_found > 30 and not re.search(
        "Python|Arrow|Pandas", get_physical_plan(result_df)
    )
