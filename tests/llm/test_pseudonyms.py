"""Pseudonyms: a permutation of each format, valid, linked across documents; all values here are made up."""

from __future__ import annotations

import re

from hacienda.llm import pseudonyms
from tests.llm.rows import ODD_TEXTS, documents

KEY = b"k" * 32


def test_every_value_has_its_own_pseudonym():
    for size in (1, 2, 10, 97, 1000):
        assert sorted(pseudonyms.permuted(i, size, KEY, "x") for i in range(size)) == list(range(size))
    assert {pseudonyms.same_shape(f"{i:03d}", KEY, "x") for i in range(1000)} == {f"{i:03d}" for i in range(1000)}


def test_formats_stay_valid():
    assert pseudonyms._luhn_sum(re.sub(r"\D", "", pseudonyms.card("4111 1111 1111 1111", KEY))) % 10 == 0
    assert pseudonyms.card("4111 1111 1111 1112", KEY) is None
    account = pseudonyms.account("DE89 3704 0044 0532 0130 00", KEY)
    assert account != "DE89 3704 0044 0532 0130 00" and pseudonyms.account(account, KEY)
    for day in ("1999-02-28", "28.02.1999", "28/02/1999"):
        new = pseudonyms.calendar_day(day, KEY)
        assert re.sub(r"\d", "9", new) == re.sub(r"\d", "9", day) and pseudonyms.calendar_day(new, KEY)
    assert pseudonyms.calendar_day("1999-02-30", KEY) is None
    assert pseudonyms.address("300.1.1.1", KEY) is None


def test_documents(spark):
    private = ["ann.b7@mail.example.com", "+1 (555) 555-0100", "192.0.2.17", "4111111111111111", "123-45-6789", "2001-02-03", "0123456789abcdef0123"]
    text = 'Write to {}, {} or {}. Card {}, number {}, born {}; token = "{}" end'.format(*private)
    plain = "Version 2.0, 12 of 345, page 1/2, 4111111111111112 and 1999-13-45 stay."
    texts = [*ODD_TEXTS, text, f"{text.upper()}!!", plain]
    rows = {r.doc_id: r for r in pseudonyms.pseudonymise(documents(spark, texts), "secret").collect()}
    n = len(ODD_TEXTS)
    assert [(rows[i].text, rows[i].n_replaced) for i in range(n)] == [(t, 0) for t in ODD_TEXTS]
    assert rows[n].n_replaced == rows[n + 1].n_replaced == len(private)
    assert not any(value in rows[n].text for value in private)
    assert rows[n + 1].text == f"{rows[n].text.upper()}!!"  # equal values keep equal pseudonyms
    assert (rows[n + 2].text, rows[n + 2].n_replaced, rows[n + 2].rank) == (plain, 0, "x")
    assert pseudonyms.pseudonymise(documents(spark, []), "secret").count() == 0


def test_values_beside_other_numbers_and_words():
    cases = {
        "4111 1111 1111 1111": ["{} 12/25", "{} 123", "7 {}", "5234 {} 99", "12-{}", "{}\n12"],
        "4111-1111-1111-1111": ["{} 12/25", "{}-123", "2024 {}"],
        "4111111111111111": ["{} 12/25", "12 {} 345"],
        "3782 822463 10005": ["{} 12/25", "1 {}"],
        "AT61 1904 3002 3457 3201": ["{} EUR", "{} BIC ABCD", "AB12 CODE TEXT {}"],
        "+1 555 555 0100": ["{} 12 2024", "{} 4000 5000", "7 {} 12"],
    }
    for value, places in cases.items():
        alone, n = pseudonyms.replace_private(value, KEY)
        assert n == 1 and alone != value
        for place in places:
            assert pseudonyms.replace_private(place.format(value), KEY) == (place.format(alone), n)


def test_an_account_is_not_read_again_as_a_card():
    for i in range(60):
        plain = f"{i:04d}0044053201300"
        number = f"DE{98 - int(plain + '0' + '131400') % 97:02d}{plain}0"
        text = " ".join(number[j : j + 4] for j in range(0, len(number), 4))
        assert pseudonyms.replace_private(text, KEY) == (pseudonyms.account(text, KEY), 1)


def test_spellings_of_credentials():
    value = "Zx81-qwErty_77"
    new = pseudonyms.credential(value, KEY)
    for text in (
        'token="{}"', "token = '{}'", 'password: "{}"', '"api_key": "{}"', "'secret' : '{}'", 'API-KEY => "{}"', 'env["PASSWORD"] = "{}"',
        r'{{\"access_token\":\"{}\"}}', 'passwd:="{}"',
    ):
        assert pseudonyms.replace_private(text.format(value), KEY) == (text.format(new), 1)
    for text in ('token = "short"', 'password: "please type it here"', "the secret 'ingredient'"):
        assert pseudonyms.replace_private(text, KEY) == (text, 0)


def test_national_phone_numbers():
    digits = lambda text: re.sub(r"\D", "", text)
    linked = digits(pseudonyms.phone("+1 555 123 4567", KEY))[1:]
    for text in ("(555) 123-4567", "(555)123-4567", "555-123-4567", "555.123.4567", "1-555-123-4567", "555 123-4567"):
        new, n = pseudonyms.replace_private(f"Call {text}, or 12", KEY)
        assert n == 1 and digits(new)[-12:-2] == linked and re.sub(r"\d", "9", new) == re.sub(r"\d", "9", f"Call {text}, or 12")
    for text in ("604 555 0123", "030 12345678", "(030) 1234567", "0171/1234567", "020 7946 0958", "01 23 45 67 89", "+43 1 5550100", "+4915550100123"):
        new, n = pseudonyms.replace_private(f"{text} (home)", KEY)
        assert n == 1 and new != f"{text} (home)" and pseudonyms.replace_private(new, KEY)[1] == 1
    for text in ("01 02 03 04 05 06 07", "250 300 400", "12.555.123", "0317-8471", "1990-1995"):
        assert pseudonyms.replace_private(text, KEY) == (text, 0)


def test_month_first_dates():
    months_first = [f"{m:02d}/{d}/1990" for m in range(1, 13) for d in range(13, 29)]
    days_first = [f"{d:02d}/{m:02d}/1990" for m in range(1, 13) for d in range(1, 29)]
    new = [pseudonyms.replace_private(t, KEY) for t in months_first + days_first]
    assert all(n == 1 for _, n in new) and len({t for t, _ in new}) == len(new)
    year, month, day = pseudonyms.calendar_day("1990-03-25", KEY).split("-")
    assert pseudonyms.calendar_day("03/25/1990", KEY) == f"{month}/{day}/{year}"
    assert pseudonyms.calendar_day("25.03.1990", KEY) == f"{day}.{month}.{year}"
    assert pseudonyms.calendar_day("13/32/1990", KEY) is None
