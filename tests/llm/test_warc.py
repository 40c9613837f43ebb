"""WARC archives: exact round trips and lookups through the index. All pages are made up."""

from __future__ import annotations

import hashlib

import pytest

from tiegraph.llm import warc

LONG = "<p>é repeated</p>" * 20
PAGES = [(5, "http://b.example/x?q=1#top", LONG), (3, "https://User@B.example:80/x?q=1", LONG), (9, None, LONG),
         (4, "http://a.example", "short"), (2, "http://a.example/", "short"), (7, "not a url\n at all", None),
         (8, "http://www.a.example/ü b", ""), (6, "http://b.example/y", "\r\n\r\nWARC/1.1\r\n" * 30),
         (3, "http://twice.example/", LONG), (None, "http://null.example/", LONG)]


@pytest.fixture
def archive(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "BLOCK_LINES", 2)
    pages = spark.createDataFrame([(*p, "x", "y") for p in PAGES],
                                  "page_id long, url string, html string, digest string, key string").repartition(3)
    warc.write_archive(pages, str(tmp_path / "archive"), "2024-01-01T00:00:00Z")
    return str(tmp_path / "archive"), pages


def test_every_record_comes_back(spark, archive):
    got = warc.find_captures(spark, archive[0], archive[1]).collect()
    assert len(got) == len(PAGES)
    want = []
    for i, _, html in PAGES:
        body = (html or "").encode()
        revisit = html == LONG and i not in (3, None)
        want.append((str(i) if i else "", "revisit" if revisit else "response", "3" if revisit else "", len(body),
                     hashlib.sha256(body).hexdigest(), b"" if revisit else body))
    assert sorted((r.page_id or "", r.record_type, r.refers_to or "", r.payload_bytes, r.payload_digest,
                   bytes(r.payload or b"")) for r in got) == sorted(want)


def test_lookup_by_url(spark, archive):
    urls = spark.createDataFrame([("http://b.example/x?q=1",), ("http://b.example/none",), ("//a.example/",)], "url string")
    assert sorted(r.page_id for r in warc.find_captures(spark, archive[0], urls).collect()) == ["2", "3", "4", "5"]


def test_url_keys():
    assert warc.url_key("HTTP://me@News.Example.org:8080/A?b#c") == "org,example,news)/A?b"
    assert warc.url_key("http://example.org") == "org,example)/"
    assert warc.url_key(None) == "" and warc.url_key("a b") == "a%20b"


def test_empty_table(spark, tmp_path):
    empty = spark.createDataFrame([], "page_id long, url string, html string")
    warc.write_archive(empty, str(tmp_path / "a"), "2024-01-01T00:00:00Z")
    assert warc.find_captures(spark, str(tmp_path / "a"), empty).count() == 0
