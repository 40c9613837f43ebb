"""Made-up feed rows and table folders for tests (actors, publishers and scores are invented)."""

from __future__ import annotations

import datetime as dt
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq

from tiegraph.sources.tables import RAW_COLUMNS

ARROW_TYPES = {"event_id": pa.int64(), "story_id": pa.int64(), "sentence_number": pa.int32(),
               "latitude": pa.float64(), "longitude": pa.float64(), "loaded_at": pa.timestamp("us")}
ARROW_SCHEMA = pa.schema([(c, ARROW_TYPES.get(c, pa.string())) for c in RAW_COLUMNS])


def feed_row(event_id, date, src, tgt, intensity="3.0", loaded=(2001, 1, 1), cameo="042",
             src_country="Zarvona", tgt_country="Zarvona", src_sectors="Rebel", tgt_sectors="Dissident",
             publisher="Daily One"):
    return {"event_id": event_id, "event_date": date, "source_name": src, "source_sectors": src_sectors,
            "source_country": src_country, "cameo_code": cameo, "intensity": intensity, "target_name": tgt,
            "target_sectors": tgt_sectors, "target_country": tgt_country, "story_id": event_id * 10,
            "sentence_number": 1, "publisher": publisher, "city": None, "location_country": "Zarvona",
            "latitude": None, "longitude": None, "source_file": "events.test.tab",
            "loaded_at": dt.datetime(*loaded)}


MEMBERSHIP_SCHEMA = pa.schema([("line_no", pa.int64()), ("location", pa.string()), ("actor", pa.string()),
                               ("actor_type", pa.string()), ("affiliation", pa.string()),
                               ("start_date", pa.string()), ("end_date", pa.string()), ("aliases", pa.string())])


def table_folder(spark, rows, memberships=()) -> str:
    """A folder of input tables with the given feed rows, memberships (actor, group, start,
    end) and small dictionaries."""
    root = tempfile.mkdtemp(prefix="tables-")
    if memberships:
        pq.write_table(pa.Table.from_pylist(
            [{"line_no": i, "location": None, "actor": a, "actor_type": "Individual", "affiliation": g,
              "start_date": s, "end_date": e, "aliases": None} for i, (a, g, s, e) in enumerate(memberships, 1)],
            schema=MEMBERSHIP_SCHEMA), f"{root}/actor_memberships.parquet")
    pq.write_table(pa.Table.from_pylist(rows, schema=ARROW_SCHEMA), f"{root}/raw_events.parquet")
    pq.write_table(pa.table({"line_no": pa.array([1, 2], pa.int32()), "country": ["Zarvona", "Halvenia"],
                             "iso": ["ZRV", "HLV"], "cow": pa.array([512, 513], pa.int32())}),
                   f"{root}/country_codes.parquet")
    pq.write_table(pa.table({"line_no": pa.array([1, 2, 3], pa.int32()), "phrase": ["Rebel", "Dissident", "Government"],
                             "agent": ["REB", "OPP", "GOV"], "parent": pa.array([None] * 3, pa.string())}),
                   f"{root}/sector_codes.parquet")
    return root
