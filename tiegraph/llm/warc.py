"""WARC archives of web pages with a two-level capture index.

The first level holds one line per record, sorted by URL key and packed into compressed
blocks. The second is a sparse directory with one row per block. A lookup binary-searches the
directory, reads the blocks that can hold its keys, then only the byte ranges of the records.
"""

from __future__ import annotations

import hashlib
import json
import re
import zlib
from bisect import bisect_left
from collections.abc import Iterator
from urllib.parse import quote

import pandas as pd
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiegraph.llm.shared_files import dealt_reads, new_file, open_folder
from tiegraph.session import staged

MIN_REVISIT_BYTES = 100
BLOCK_LINES = 3000
URL = re.compile(r"(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#]*@)?([^/?#:]*)(?::\d*)?([^#]*)", re.IGNORECASE)
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = "page_id string, url string, record_type string, refers_to string, payload_bytes long, " \
         "payload_digest string, payload binary"


def url_key(url: str | None) -> str:
    """The sort key of a URL: host labels from the top-level domain down, then path and query.

    Scheme, user, port and fragment are left out; text that is no URL is its own key, and a
    null URL has the empty key. White space is percent-encoded."""
    match = URL.match(url or "")
    key = f"{','.join(reversed(match[1].lower().split('.')))}){match[2] or '/'}" if match else url or ""
    return re.sub(r"\s", lambda m: quote(m[0]), key)


def write_archive(pages: DataFrame, folder: str, captured_at: str, id_col: str = "page_id",
                  url_col: str = "url", html_col: str = "html") -> None:
    """Write every page as one WARC record below ``folder`` and index all records.

    Of equal payloads of at least 100 bytes, the one with the smallest id is stored as a
    response and the others as revisits that refer to it; shorter ones are all responses. A
    null html is an empty payload. Repeated rows are written again, each as the response if
    theirs is the smallest id; a row with a null id is always a response. Each task writes
    its own file, and only files of finished tasks get into the index. Further columns are
    ignored, and an empty table gives an empty index.
    """
    source = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"),
                          F.coalesce(F.col(html_col), F.lit("")).cast("binary").alias("payload"))
    source = source.withColumn("digest", F.sha2("payload", 256))
    shared = source.where(F.octet_length("payload") >= MIN_REVISIT_BYTES).groupBy("digest").agg(
        F.min("id").alias("first_id"), F.count("*").alias("copies")).where("copies > 1")
    marked = source.join(shared.select("digest", "first_id"), "digest", "left").select(
        F.col("id").cast("string"), "url", "payload", "digest",
        F.when(F.col("first_id") < F.col("id"), F.col("first_id")).cast("string").alias("refers_to"))
    records = staged(marked.mapInPandas(lambda b: _write_records(b, folder, captured_at),
                                        "key string, file string, offset long, length long"), "warc_records")
    (records.repartitionByRange("key", "file", "offset").sortWithinPartitions("key", "file", "offset")
     .mapInPandas(lambda b: _write_index(b, folder),
                  "file string, first_key string, last_key string, offset long, length long")
     .write.parquet(f"{folder}/directory"))


def _write_records(batches: Iterator[pd.DataFrame], folder: str, captured_at: str) -> Iterator[pd.DataFrame]:
    name, system, path = new_file(folder, ".warc.gz")
    with system.open_output_stream(path, compression=None) as out:
        for batch in batches:
            offsets, lengths = [], []
            for page in batch.itertuples():
                packer = zlib.compressobj(6, wbits=31)
                record = packer.compress(_record(page, captured_at)) + packer.flush()
                offsets.append(out.tell())
                lengths.append(len(record))
                out.write(record)
            yield pd.DataFrame({"key": [url_key(u) for u in batch["url"]], "file": name,
                                "offset": offsets, "length": lengths})


def _record(page, captured_at: str) -> bytes:
    revisit = page.refers_to is not None
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(page.payload)}\r\n\r\n").encode()
    block = http if revisit else http + page.payload
    headers = {"WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": f"<urn:page:{page.id or ''}>",
               "WARC-Date": captured_at, "WARC-Target-URI": None if page.url is None else quote(page.url, safe="%/:=&?~#+!$,;'@()*[]"),
               "WARC-Payload-Digest": f"sha256:{page.digest}",
               "WARC-Profile": IDENTICAL if revisit else None,
               "WARC-Refers-To": f"<urn:page:{page.refers_to}>" if revisit else None,
               "Content-Type": "application/http;msgtype=response", "Content-Length": len(block)}
    lines = "".join(f"{k}: {v}\r\n" for k, v in headers.items() if v is not None)
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def _write_index(batches: Iterator[pd.DataFrame], folder: str) -> Iterator[pd.DataFrame]:
    """Write sorted lines as separately compressed blocks and yield one directory row for each."""
    name, system, path = new_file(folder, ".cdx.gz")
    with system.open_output_stream(path, compression=None) as out:
        for batch in batches:
            for at in range(0, len(batch), BLOCK_LINES):
                rows = batch.iloc[at:at + BLOCK_LINES]
                lines = "\n".join(f"{r.key} {json.dumps([r.file, r.offset, r.length])}" for r in rows.itertuples())
                packer = zlib.compressobj(6, wbits=31)
                block = packer.compress(lines.encode()) + packer.flush()
                yield pd.DataFrame({"file": [name], "first_key": rows["key"].iloc[0], "last_key": rows["key"].iloc[-1],
                                    "offset": out.tell(), "length": len(block)})
                out.write(block)


def find_captures(spark: SparkSession, folder: str, urls: DataFrame, url_col: str = "url") -> DataFrame:
    """Every archived record whose URL has the key of one in ``urls``, with its payload.

    Returns ``page_id``, ``url``, ``record_type`` (response or revisit), ``refers_to``,
    ``payload_bytes``, ``payload_digest`` and ``payload`` (null for a revisit, whose payload
    is that of the record it refers to). Repeated URLs find a record once; a null URL finds
    the records without one. URLs that were never archived give no rows.
    """
    @F.pandas_udf("string")
    def key(values: pd.Series) -> pd.Series:
        return values.map(url_key, na_action=None)

    wanted = urls.select(key(F.col(url_col)).alias("key")).distinct().repartitionByRange("key").sortWithinPartitions("key")
    blocks = staged(wanted.mapInPandas(lambda b: _find_blocks(b, folder),
                                       "file string, offset long, length long, keys array<string>"), "index_blocks")
    return dealt_reads(blocks).mapInPandas(lambda b: _read_captures(b, folder), RECORD)


def _find_blocks(batches: Iterator[pd.DataFrame], folder: str) -> Iterator[pd.DataFrame]:
    """The index blocks that may hold the sorted keys, each with the keys to look for in it.

    Only the part of the directory between a batch's first and last key is read."""
    system, root = open_folder(folder)
    for batch in batches:
        keys = batch["key"].tolist()
        if not keys:
            continue
        near = pq.read_table(f"{root}/directory", filesystem=system, filters=[
            ("last_key", ">=", keys[0]), ("first_key", "<=", keys[-1])]).to_pandas().sort_values(["first_key", "last_key"])
        spans = [(bisect_left(keys, b.first_key), bisect_left(keys, b.last_key + "\0")) for b in near.itertuples()]
        near["keys"] = [keys[a:b] for a, b in spans]
        yield near.loc[[a < b for a, b in spans], ["file", "offset", "length", "keys"]]


def _read_captures(batches: Iterator[pd.DataFrame], folder: str) -> Iterator[pd.DataFrame]:
    system, root = open_folder(folder)
    for batch in batches:
        for block in batch.itertuples():
            lines = zlib.decompress(_read_range(system, f"{root}/{block.file}", [(block.offset, block.length)])[0], 31)
            keys, found = set(block.keys), {}
            for line in lines.decode().split("\n"):
                key, place = line.split(" ", 1)
                if key in keys:
                    name, offset, length = json.loads(place)
                    found.setdefault(name, []).append((offset, length))
            for name, ranges in found.items():
                records = [_parse(zlib.decompress(r, 31)) for r in _read_range(system, f"{root}/{name}", sorted(ranges))]
                yield pd.DataFrame(records, columns=[c.split()[0] for c in RECORD.split(", ")])


def _read_range(system, path: str, ranges: list[tuple[int, int]]) -> list[bytes]:
    with system.open_input_file(path) as source:
        return [source.read_at(length, offset) for offset, length in ranges]


def _parse(record: bytes) -> tuple:
    """The fields of one record; a stored payload must match its digest."""
    head, block = record.split(b"\r\n\r\n", 1)
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, payload = block[:int(fields["Content-Length"])].split(b"\r\n\r\n", 1)
    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
    kind = fields["WARC-Type"]
    if kind == "response" and hashlib.sha256(payload).hexdigest() != digest:
        raise ValueError(f"the payload of {fields['WARC-Record-ID']} does not match its digest")

    def page(name: str) -> str | None:
        return fields.get(name, "")[len("<urn:page:"):-1] or None

    return (page("WARC-Record-ID"), fields.get("WARC-Target-URI"), kind, page("WARC-Refers-To"), size, digest,
            payload if kind == "response" else None)
