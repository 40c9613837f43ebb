"""Pseudonyms of personal data. Every name, number, address and credential here is made up."""

from __future__ import annotations

import random
import re
from datetime import datetime

from pyspark.sql import functions as F

from tiegraph.llm import pseudonyms

KEY = "test key"


def luhn(digits):
    values = [int(c) for c in reversed(digits)]
    return (sum(values[::2]) + sum(2 * v - 9 * (v > 4) for v in values[1::2])) % 10 == 0


def changed(spark, values, key=KEY):
    docs = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "doc_id int, text string")
    rows = pseudonyms.pseudonymize(docs, key, count="n").collect()
    return [r.text for r in sorted(rows)], [r.n for r in sorted(rows)]


def test_permutation_is_one_to_one(spark):
    for rows, columns in ((7, 11), (189, 773)):
        numbers = spark.range(rows * columns)
        moved = numbers.select(pseudonyms.permuted(F.col("id"), F.lit(rows), F.lit(columns), KEY, "x").alias("new"))
        assert moved.agg(F.countDistinct("new"), F.min("new"), F.max("new")).first()[:] == (
            rows * columns, 0, rows * columns - 1)


def test_values_keep_their_format(spark):
    rng = random.Random(7)
    cards = []
    while len(cards) < 40:
        digits = "".join(rng.choices("0123456789", k=rng.choice([13, 16, 16, 19])))
        if luhn(digits):
            cards.append(digits if len(digits) != 16 else rng.choice("- ").join(re.findall("....", digits)))
    groups = {
        r"[\d -]+": cards,
        r"\+1 \([2-9]\d\d\) [2-9]\d\d-\d{4}": [f"+1 ({rng.randint(200, 999)}) 555-{rng.randint(0, 9999):04}" for _ in range(40)],
        r"[2-9]\d\d\.[2-9]\d\d\.\d{4}": [f"{rng.randint(200, 999)}.{rng.randint(200, 999)}.0{i:03}" for i in range(40)],
        r"\+44 \d\d \d{4} \d{4}": [f"+44 20 7946 {i:04}" for i in range(40)],
        r"\d+\.\d+\.\d+\.\d+": [f"{i}.{255 - i}.0.{i * 3}" for i in range(40)],
        r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}": [f"{i or 899:03}-{i % 99 + 1:02}-{i + 1:04}" for i in range(640, 690) if i != 666],
        r"\d{4}-\d\d-\d\d": ["1800-01-01", "2199-12-31", "2000-02-29", *[f"19{i}-07-0{i % 9 + 1}" for i in range(50, 90)]],
        r"\d\d\.\d\d\.\d{4}": [f"{i:02}.12.1999" for i in range(1, 32)],
        r"user-[0-9a-f]{16}@mail\.invalid": [f"person.{i}@mail{i}.example.com" for i in range(40)],
        r"AKIA[0-9A-F]{16}": [f"AKIA{i:016}" for i in range(10)],
        r'token = "[0-9a-f]{40}"': [f'token = "{i:040x}"' for i in range(10)],
    }
    flat = [v for values in groups.values() for v in values]
    got, counts = changed(spark, [f"Über {v}, und" for v in flat])
    got = [g.removeprefix("Über ").removesuffix(", und") for g in got]
    assert set(counts) == {1} and len(set(got)) == len(set(flat))
    assert sum(a == b for a, b in zip(flat, got)) <= 1
    at = 0
    for pattern, values in groups.items():
        for old, new in zip(values, got[at:at + len(values)]):
            assert re.fullmatch(pattern, new), (old, new)
        at += len(values)
    for old, new in zip(cards, got):
        assert luhn(re.sub(r"\D", "", new)) and re.sub(r"\d", "9", old) == re.sub(r"\d", "9", new) and old[0] == new[0]
    for new in got:
        if re.fullmatch(r"\d{4}-\d\d-\d\d", new):
            datetime.strptime(new, "%Y-%m-%d")


def test_phone_numbers_of_every_form(spark):
    groups = {
        r"\+1 \(\d{3}\) \d{3}-\d{4}": ["+1 (017) 555-7713", "+1 (136) 555-7479", "+1 (999) 055-0000", "+1 (000) 000-0000"],
        r"\+1\d{10}": ["+12125551234", "+10175557713"],
        r"\+33 \d( \d\d){4}": ["+33 1 23 45 67 89", "+33 1 23 45 67 80"],
        r"\+44\d{10}": ["+442079460123"],
        r"\d{3}-\d{3}-\d{4}": [f"{i:03}-{i % 7}55-0000" for i in range(0, 1000, 9)],
    }
    flat = [v for values in groups.values() for v in values]
    got, counts = changed(spark, [f"call {v}." for v in flat])
    patterns = [pattern for pattern, values in groups.items() for _ in values]
    assert set(counts) == {1} and len(set(got)) == len(flat)
    for old, new, pattern in zip(flat, got, patterns):
        assert re.fullmatch(f"call {pattern}\\.", new) and old not in new, (old, new)


def test_long_credentials_are_replaced_whole(spark):
    # Made-up credentials, longer than any hash.
    (new, other), counts = changed(spark, [f'token = "{"Ab3." * 250}" ends', f"secret={'x' * 300}"])
    assert counts == [1, 1]
    assert re.fullmatch(r'token = "[0-9a-f]{1000}" ends', new) and re.fullmatch(r"secret=[0-9a-f]{300}", other)


def test_credentials_by_name_and_by_start(spark):
    # Made-up credentials; the part in brackets is to be replaced.
    marked = ["DB_PASSWORD=[hunter2hunter2]", "client_secret: [9f8e7d6c5b4a]", '{"password": "[correcthorse]", "n": 1}',
              "{'api_key':'[abcdefgh]'}", 'clientSecret = "[abcdefgh]"', "AWS_SECRET_ACCESS_KEY=[wJalrXUtnFEMI/K7MDENG]",
              "password=[letmeinplease]", "use ghp_[" + "a1B2" * 9 + "] here", "sk-[" + "Zz09" * 6 + "]",
              "xoxb-[123456789012-abcdef]", "x-api-key: [A1b2C3d4E5]"]
    got, counts = changed(spark, [m.replace("[", "").replace("]", "") for m in marked])
    assert counts == [1] * len(marked)
    for old, new in zip(marked, got):
        before, value, after = re.fullmatch(r"(.*)\[(.*)\](.*)", old).groups()
        assert re.fullmatch(re.escape(before) + f"[0-9a-f]{{{len(value)}}}" + re.escape(after), new), (old, new)
    prose = ["the secret = something else", "Password: Required.", "token: whatever, really", "a secret: patience!",
             "the tokens: everything", "secretary: somebody7"]
    assert changed(spark, prose) == (prose, [0] * len(prose))


def test_equal_values_stay_linked_and_the_key_matters(spark):
    texts = ["card 4539578763621486 by 2001-02-03", "4539 5787 6362 1486 and 2001/02/03, 03.02.2001"]
    (first, second), _ = changed(spark, texts)
    a, b = re.findall(r"\d[\d-]{9,}", first)
    c, d, e = re.fullmatch(r"([\d ]+) and (\S+), (\S+)", second).groups()
    assert a == c.replace(" ", "") and b == d.replace("/", "-") == "-".join(reversed(e.split(".")))
    assert changed(spark, texts, "other")[0] != [first, second]


def test_clean_and_odd_texts_stay(spark):
    texts = [None, "", "No data here: 12, 3.14, 1/2, v1.2.3", "4539578763621487 300.1.1.1 2001-02-30 000-12-3456",
             "order 12345 a@b", "x" * 200_000, "x." * 40_000 + "a@" + "b." * 9_000, "x4539578763621486"]
    assert changed(spark, texts) == (texts, [0] * len(texts))


def test_empty_table_and_clashing_columns(spark):
    docs = spark.createDataFrame([("a@b.example", "value", True)], "text string, value string, changed boolean")
    row = pseudonyms.pseudonymize(docs, KEY).first()
    assert row.value == "value" and row.changed and row.text.endswith("@mail.invalid")
    assert pseudonyms.pseudonymize(docs.limit(0), KEY).count() == 0
