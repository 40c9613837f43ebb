"""License statements against a plain scan of the words. All texts are made up."""

from __future__ import annotations

import re

from tiegraph.llm import licenses

PHRASES = {"under the mit license": "mit", "cc by cc": "chain"}
TEXTS = ["Released under the MIT License.", "MIT license; under the mit licensed", "cc-by-cc by cc BY CC",
         "This work is licensed under the GNU General Public License, version 3.", None, "", "!!", "mit",
         "under the mit license " * 2500, "É under_the\nMIT\tLicense ümit license", "SPDX-License-Identifier: Apache-2.0",
         "Licensed under CC BY-NC 4.0. All rights reserved.", "Licensed under the Apache License, Version 2.0.",
         "x permit license", "Licensed under CC BY-NC 4.0. All rights reserved."]


def plain_words(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def plain_statements(words, rules):
    found = set()
    for order, rule in enumerate(rules):
        for start in range(len(words)):
            rest = " ".join(words[start:start + 40])
            match = re.match(f"(?:{rule.pattern})(?= |$)", rest)
            if match and rule.keyword in " ".join(words):
                found.add((rule.label, rule.priority, start, start + match[0].count(" ") + 1, order))
    ordered = sorted(found, key=lambda f: (f[2], -f[3], -f[1], f[4]))
    kept = []
    for one in ordered:
        if not any(k[3] >= one[3] and k[1] >= one[1] for k in kept):
            kept.append(one[:4])
    return kept


def test_statements_match_a_plain_scan(spark):
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(TEXTS)],
                                 "doc_id int, text string, words string, n_words int")
    got = sorted(licenses.scan_licenses(docs, PHRASES).collect())
    rules = licenses.signature_rules()
    assert len(rules) > 300 and len(got) == len(TEXTS)
    for row, text in zip(got, TEXTS):
        words = plain_words(text)
        assert row.n_words == len(words)
        want = [(label, i) for phrase, label in PHRASES.items() for i in range(len(words))
                if words[i:i + len(phrase.split())] == phrase.split()]
        assert [tuple(p) for p in row.phrase_places] == want
        if len(words) < 100:
            assert [tuple(s) for s in row.statements] == plain_statements(words, rules)
        assert 0 <= row.score <= 1 and (row.score > 0) == bool(row.statements)
    assert [{s.label for s in got[i].statements} for i in (0, 3, 8, 10, 11, 12, 13)] == [
        {"mit"}, {"gpl-3"}, {"mit"}, {"apache-2"}, {"cc-by-nc", "all-rights-reserved"}, {"apache-2"}, set()]


def test_names_without_a_version_and_license_texts(spark):
    texts = {"Released under the BSD license.": "bsd", "It is under the GPL.": "gpl", "Under the Apache License": "apache",
             "Permission is hereby granted, free of charge, to any person": "mit", "Under the GPL version 3": "gpl-3",
             "Redistribution and use in source and binary forms, with": "bsd", "Under the new BSD license": "bsd-3-clause",
             "Licensed under the GPLv2.": "gpl-2", "GPLv3 license": "gpl-3", "Released under the LGPLv2.1": "lgpl-2.1",
             "Licensed under 0BSD": "0bsd", "Apache License, Version 2.0": "apache-2", "Licensed under the Apache License, Version 2.0": "apache-2"}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    got = sorted(licenses.scan_licenses(docs).collect())
    assert [[s.label for s in row.statements] for row in got] == [[label] for label in texts.values()]


def test_empty_table(spark):
    assert licenses.scan_licenses(spark.createDataFrame([], "doc_id int, text string")).count() == 0
