"""License statements in texts, found by ordered signature rules in Spark expressions only.

A rule is a regular expression over the text's words, with a keyword that must occur before
the expression is tried, a label and a priority. Where detections overlap, one that lies
within another of the same or a higher priority is dropped: "mit license" within "released
under the mit license". Of equal detections, that of the earlier rule stays.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# After lower-casing, words are runs of ASCII letters and digits and of all other characters beyond ASCII.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Label, required keyword and names of each license, as patterns over lower-case words.
VERSION = r"(?: version| ?v)? ?"
LICENSES = [
    ("mit", "mit", r"mit"),
    ("mit-0", "mit", r"mit no attribution|mit 0"),
    ("apache-1.1", "apache", rf"apache(?: software)?(?: license)?{VERSION}1 1"),
    ("apache-2", "apache", rf"apache(?: software)?(?: license)?{VERSION}2(?: 0)?"),
    ("gpl-2", "general public", rf"gnu general public license{VERSION}2(?: 0)?"),
    ("gpl-3", "general public", rf"gnu general public license{VERSION}3(?: 0)?"),
    ("gpl-2", "gpl", rf"(?:gnu )?gpl{VERSION}2(?: 0)?"),
    ("gpl-3", "gpl", rf"(?:gnu )?gpl{VERSION}3(?: 0)?"),
    ("gpl", "general public", r"gnu general public(?: license)?"),
    ("lgpl-2.1", "lesser general", rf"gnu lesser general public license{VERSION}2 1"),
    ("lgpl-3", "lesser general", rf"gnu lesser general public license{VERSION}3(?: 0)?"),
    ("lgpl-2.1", "lgpl", rf"(?:gnu )?lgpl{VERSION}2 1"),
    ("lgpl-3", "lgpl", rf"(?:gnu )?lgpl{VERSION}3(?: 0)?"),
    ("lgpl", "lgpl", rf"(?:gnu )?lgpl(?:{VERSION}[23](?: [01])?)?"),
    ("agpl-3", "affero", rf"gnu affero general public license(?:{VERSION}3(?: 0)?)?"),
    ("agpl-3", "agpl", rf"(?:gnu )?agpl(?:{VERSION}3(?: 0)?)?"),
    ("fdl", "free documentation", r"gnu free documentation license"),
    ("bsd-2-clause", "bsd", r"bsd 2 clause|2 clause bsd|simplified bsd"),
    ("bsd-3-clause", "bsd", r"bsd 3 clause|3 clause bsd|new bsd|revised bsd|modified bsd"),
    ("bsd-4-clause", "bsd", r"bsd 4 clause|4 clause bsd|original bsd"),
    ("0bsd", "bsd", r"zero clause bsd|bsd zero clause"),
    ("0bsd", "0bsd", r"0bsd"),
    ("isc", "isc", r"isc"),
    ("mpl-1.1", "mozilla", rf"mozilla public license{VERSION}1 1"),
    ("mpl-2", "mozilla", rf"mozilla public license{VERSION}2(?: 0)?"),
    ("mpl-2", "mpl", rf"mpl{VERSION}2(?: 0)?"),
    ("epl-1", "eclipse", rf"eclipse public license{VERSION}1(?: 0)?"),
    ("epl-2", "eclipse", rf"eclipse public license{VERSION}2(?: 0)?"),
    ("cddl-1", "common development", r"common development and distribution license"),
    ("cpl-1", "common public", rf"common public license(?:{VERSION}1(?: 0)?)?"),
    ("eupl-1.2", "european union public", rf"european union public licen[cs]e(?:{VERSION}1 2)?"),
    ("artistic-2", "artistic", rf"artistic license{VERSION}2(?: 0)?"),
    ("bsl-1", "boost", rf"boost software license(?:{VERSION}1(?: 0)?)?"),
    ("busl-1.1", "business source", r"business source license"),
    ("sspl-1", "server side", r"server side public license"),
    ("elastic-2", "elastic", rf"elastic license(?:{VERSION}2(?: 0)?)?"),
    ("zlib", "zlib", r"zlib(?: libpng)?"),
    ("unlicense", "unlicense", r"unlicense"),
    ("wtfpl", "wtfpl", r"wtfpl"),
    ("postgresql", "postgresql", r"postgresql"),
    ("psf-2", "python software", r"python software foundation license"),
    ("openssl", "openssl", r"openssl"),
    ("ofl-1.1", "open font", r"(?:sil )?open font license"),
    ("odbl-1", "open database", r"open (?:data commons )?(?:open )?database license"),
    ("ms-pl", "microsoft public", r"microsoft public license"),
    ("ncsa", "ncsa", r"(?:university of illinois )?ncsa(?: open source)?"),
    ("upl-1", "universal permissive", r"universal permissive license"),
    ("cc0", "cc0", r"cc0(?: 1 0)?"),
    ("public-domain", "public domain", r"public domain"),
]
# Names without a version; their statements are a tenth less certain than those of the names above.
UNVERSIONED = [
    ("apache", "apache", r"apache(?: software)?"),
    ("gpl", "gpl", r"(?:gnu )?gpl"),
    ("gpl", "general public", r"general public license"),
    ("lgpl", "lesser general", r"(?:gnu )?lesser general public license"),
    ("bsd", "bsd", r"bsd(?: style)?"),
    ("mpl", "mozilla", r"mozilla public license"),
    ("mpl", "mpl", r"mpl"),
    ("epl", "eclipse", r"eclipse public license"),
    ("artistic", "artistic", r"artistic"),
]
# Creative Commons terms: the short form and the words of the full name.
COMMONS = {"by": "attribution", "by sa": "attribution share ?alike", "by nd": "attribution no ?deriv(?:ative)?s?",
           "by nc": "attribution non ?commercial", "by nc sa": "attribution non ?commercial share ?alike",
           "by nc nd": "attribution non ?commercial no ?deriv(?:ative)?s?"}
# Ways to state a license, with the certainty of each in tenths; {} is the license's name.
STATEMENTS = [
    (10, r"spdx license identifier (?:{})"),
    (9, r"(?:licensed|released|distributed|available|published|provided|offered|shared) under (?:an? |the )?"
        r"(?:terms of (?:an? |the )?)?(?:{})(?: licen[cs]e)?(?: version \d(?: \d)?)?"),
    (8, r"subject to (?:the )?(?:terms of (?:the )?)?(?:{})(?: licen[cs]e)?"),
    (7, r"under (?:the )?(?:terms of (?:the )?)?(?:{})(?: licen[cs]e)?"),
    (6, r"licen[cs]e (?:is )?(?:the )?(?:{})"),
    (5, r"(?:{}) licen[cs]e"),
]
OTHERS = [(4, "all-rights-reserved", "rights reserved", r"all rights reserved")]
# Sentences of the license texts themselves.
GRANT = "permission is hereby granted free of charge"
TEXTS = [
    (4, "apache-2", "apache license", r"apache license version 2(?: 0)?"),
    (4, "mit", GRANT, rf"{GRANT}(?: to any person obtaining a copy)?"),
    (4, "bsl-1", GRANT, rf"{GRANT} to any person or organization obtaining a copy"),
    (4, "ofl-1.1", GRANT, rf"{GRANT} to any person obtaining a copy of the font software"),
    (4, "bsd", "redistribution and use", r"redistribution and use in source and binary forms"),
    (4, "unlicense", "unencumbered software", r"this is free and unencumbered software released into the public domain"),
]


# Keywords that must be words of their own; the others may also begin a longer word, as in "gplv2".
WHOLE_WORDS = {"mit", "isc"}


@dataclass(frozen=True)
class Rule:
    label: str
    keyword: str
    pattern: str
    priority: int


def signature_rules() -> list[Rule]:
    """Every way to state every known license."""
    commons = [(f"cc-{short.replace(' ', '-')}", keyword, names) for short, full in COMMONS.items()
               for keyword, names in ((f"cc {short}", rf"cc {short}(?: \d \d)?"),
                                      ("creative commons", rf"creative commons {full}(?: \d \d)?"))]
    return [Rule(label, keyword, statement.format(names), priority) for label, keyword, names in LICENSES + commons
            for priority, statement in STATEMENTS] + [
        Rule(label, keyword, p, n) for n, label, keyword, p in OTHERS + TEXTS] + [
        Rule(label, keyword, statement.format(names), priority - 1) for label, keyword, names in UNVERSIONED
        for priority, statement in STATEMENTS]


def with_words(docs: DataFrame, text_col: str, out: str) -> DataFrame:
    """``docs`` with the text's lower-case words, each after one space, and a space at the end.

    Empty and null texts give one space."""
    words = F.regexp_replace(F.translate(F.coalesce(text_col, F.lit("")), UPPER, LOWER), SEPARATORS, " ")
    return docs.withColumn(out, F.regexp_replace(F.concat(F.lit(" "), words, F.lit(" ")), "  +", " "))


def word_count(words: Column) -> Column:
    return (F.length(words) - F.length(F.replace(words, F.lit(" "), F.lit(""))) - 1).cast("long")


def places(words: Column, pattern: Column) -> Column:
    """Where whole words match ``pattern``: an array of (start, end), counted in words from 0.

    Every start counts, also within an earlier match."""
    here = F.concat(F.lit("(?=( (?:"), pattern, F.lit(") ))"))
    sizes = F.transform(F.regexp_extract_all(words, here, F.lit(1)), word_count)
    # A leading mark keeps the piece before a match at the very start of the text.
    gaps = F.transform(F.split(F.concat(F.lit("."), words), here, -1), lambda piece: word_count(piece) + 1)
    starts = F.aggregate(
        gaps, F.struct(F.lit(0).cast("long").alias("total"), F.array().cast("array<long>").alias("totals")),
        lambda at, gap: F.struct((at["total"] + gap).alias("total"),
                                 F.concat(at["totals"], F.array(at["total"] + gap)).alias("totals")),
        lambda at: at["totals"])
    return F.zip_with(F.slice(starts, 1, F.size(sizes)), sizes, lambda start, size: F.struct(
        start.alias("start"), (start + size).alias("end")))


def _gate(keyword: str) -> str:
    """What a text's words must contain for a keyword's rules to be tried."""
    return f" {keyword} " if keyword in WHOLE_WORDS else f" {keyword}"


def detections(words: Column, rules: list[Rule]) -> Column:
    """The license statements that remain after suppression: label, priority, start and end word."""
    known: dict[str, list[Column]] = {}
    for order, r in enumerate(rules):
        known.setdefault(_gate(r.keyword), []).append(F.struct(
            F.lit(r.label).alias("label"), F.lit(r.pattern).alias("pattern"), F.lit(r.priority).alias("priority"),
            F.lit(order).alias("order")))
    by_keyword = F.array(*[F.struct(F.lit(gate).alias("gate"), F.array(*group).alias("rules")) for gate, group in known.items()])
    found = F.flatten(F.transform(
        F.flatten(F.filter(by_keyword, lambda group: words.contains(group["gate"]))["rules"]),
        lambda rule: F.transform(places(words, rule["pattern"]), lambda at: F.struct(
            at["start"].alias("start"), (-at["end"]).alias("back"), (-rule["priority"]).alias("rank"),
            rule["order"].alias("order"), rule["label"].alias("label")))))
    # In text order, longest first: a detection lies within an earlier one if that one ends no
    # earlier. The furthest end so far is kept for each priority.
    levels = max((r.priority for r in rules), default=0) + 1
    kept = "array<struct<label:string,priority:int,start:bigint,end:bigint>>"
    start = F.struct(F.array_repeat(F.lit(0).cast("long"), levels).alias("ends"), F.array().cast(kept).alias("kept"))

    def resolve(at: Column, one: Column) -> Column:
        priority, end = -one["rank"], -one["back"]
        covered = F.array_max(F.slice(at["ends"], priority + 1, F.lit(levels))) >= end
        ends = F.transform(at["ends"], lambda e, level: F.when(level == priority, F.greatest(e, end)).otherwise(e))
        new = F.struct(one["label"].alias("label"), priority.alias("priority"), one["start"].alias("start"), end.alias("end"))
        return F.struct(F.when(covered, at["ends"]).otherwise(ends).alias("ends"),
                        F.when(covered, at["kept"]).otherwise(F.concat(at["kept"], F.array(new))).alias("kept"))

    return F.aggregate(F.array_sort(found), start, resolve, lambda at: at["kept"])


def _phrase_places(words: Column, phrase: str, label: str) -> Column:
    return F.when(words.contains(f" {phrase} "), F.transform(
        places(words, F.lit(phrase)), lambda at: F.struct(F.lit(label).alias("label"), at["start"].alias("start"))))


def scan_licenses(docs: DataFrame, phrases: dict[str, str] | None = None, text_col: str = "text",
                  id_col: str = "doc_id") -> DataFrame:
    """License statements of every text, one row per row of ``docs``.

    Returns the id, ``n_words``, ``statements`` (label, priority, start and end word, in text
    order), ``phrase_places`` (label and start word of each phrase in ``phrases``, which maps
    phrases to labels) and ``score``, the certainty of the surest statement from 0 to 1. Only
    texts that hold some rule's keyword are searched. Null and empty texts have no words and
    no statements; repeated rows are kept, and further columns ignored.
    """
    rules = signature_rules()
    source = with_words(docs.select(F.col(id_col), F.col(text_col).alias("text")), "text", "words")
    words = F.col("words")
    listed = [_phrase_places(words, phrase, label) for phrase, label in (phrases or {}).items()]
    none = F.array().cast("array<struct<label:string,start:bigint>>")
    held = reduce(Column.__or__, [words.contains(gate) for gate in sorted({_gate(r.keyword) for r in rules})])
    found = F.when(held, detections(words, rules)).otherwise(
        F.array().cast("array<struct<label:string,priority:int,start:bigint,end:bigint>>"))
    return source.select(
        id_col, word_count(words).alias("n_words"), found.alias("statements"),
        F.concat(none, *[F.coalesce(at, none) for at in listed]).alias("phrase_places")).withColumn(
        "score", F.coalesce(F.array_max(F.transform("statements", lambda s: s["priority"])) / 10, F.lit(0.0)))
