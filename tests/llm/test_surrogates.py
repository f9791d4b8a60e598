"""Surrogates keep the form of what they replace.  All people, numbers and
addresses here are invented for the test."""

from __future__ import annotations

import re

import pytest

from loomkit.llm import surrogates


def luhn(number: str) -> int:
    digits = [int(c) for c in re.sub(r"\D", "", number)][::-1]
    return (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10


def iban_rest(number: str) -> int:
    plain = number.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97


@pytest.fixture(scope="module")
def replaced(spark):
    def of(*texts: str) -> list[str]:
        docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
        rows = surrogates.without_personal_data(docs, "secret").orderBy("doc_id").collect()
        assert all((r["text"] != t) == (r["n_replaced"] > 0) for r, t in zip(rows, texts))
        return [r["text"] for r in rows]

    return of


def test_plain_numbers_stay(replaced):
    texts = ("12 345 678 euros", "ISBN 978-3-16-148410-0", "ISBN 9783161484100", "at 1700000000000 ms", "order 4111111111111112",
             "at 2026-03-01 12:30:15", "code GB00 WEST 1234 5698 7654 32")
    assert replaced(*texts) == list(texts)


def test_check_digits_are_right(replaced):
    cards = ["4111 1111 1111 1111", "4111111111111111", "5500-0000-0000-0004", "3400 000000 00009"]
    accounts = ["GB82 WEST 1234 5698 7654 32", "DE89370400440532013000"]
    new = replaced(*cards, *accounts)
    form = lambda value: re.sub(r"\d", "0", value)
    assert all(a != b and form(a) == form(b) for a, b in zip(cards + accounts, new))
    assert all(luhn(card) == 0 for card in new[:4]) and all(iban_rest(account) == 1 for account in new[4:])
    assert new[0].replace(" ", "") != new[2].replace("-", "")


def test_other_kinds_keep_their_form(replaced):
    security, network, phone = replaced("123-45-6789", "from 2001:db9:0:1::7 on", "030 123 4567")
    assert re.fullmatch(r"1\d\d-\d\d-\d{4}", security) and re.fullmatch(r"0\d\d \d{3} \d{4}", phone)
    assert re.fullmatch(r"from 2001:db8(:[0-9a-f]{4}){6} on", network)


def test_names_keep_script_and_gender(replaced):
    greek, russian, latin = replaced("Κύριος Νίκος Παππάς", "Госпожа Анна Иванова", "Frau Berta Huber and Herr Emil Huber")
    assert re.fullmatch(r"Κύριος [Α-Ω][α-ω]+ος [Α-Ω][α-ωά]+", greek) and "Νίκος" not in greek
    assert re.fullmatch(r"Госпожа [А-Я][а-я]+а [А-Я][а-я]+ова", russian) and "Иванова" not in russian
    assert re.fullmatch(r"Frau [A-Z][a-z]+a ([A-Z][a-z]+n) and Herr [A-Z][a-z]+n \1", latin)


def test_no_key_is_shared_between_runs(spark, tmp_path):
    docs = spark.createDataFrame([(1, "a.b@x.example")], "doc_id long, text string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    first, second = (surrogates.private_documents(spark, str(tmp_path)).first()["text"] for _ in range(2))
    assert first != second and "a.b" not in first + second
