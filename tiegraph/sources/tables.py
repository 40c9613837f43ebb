"""Table access by name in a folder of Parquet tables, and safe writers."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The event feed: every field is text as delivered, except ids, coordinates and the load time.
RAW_EVENTS_SCHEMA = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("event_date", T.StringType()),
    T.StructField("source_name", T.StringType()),
    T.StructField("source_sectors", T.StringType()),
    T.StructField("source_country", T.StringType()),
    T.StructField("cameo_code", T.StringType()),
    T.StructField("intensity", T.StringType()),
    T.StructField("target_name", T.StringType()),
    T.StructField("target_sectors", T.StringType()),
    T.StructField("target_country", T.StringType()),
    T.StructField("story_id", T.LongType()),
    T.StructField("sentence_number", T.IntegerType()),
    T.StructField("publisher", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("location_country", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("loaded_at", T.TimestampType()),
])

RAW_COLUMNS = [f.name for f in RAW_EVENTS_SCHEMA.fields]


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A Parquet table ``<root>/<name>.parquet``."""
    return spark.read.parquet(table_path(root, name))


def read_raw_events(spark: SparkSession, root: str) -> DataFrame:
    """The event feed with its explicit schema; nothing is inferred."""
    return spark.read.schema(RAW_EVENTS_SCHEMA).parquet(table_path(root, "raw_events"))


def write_new(df: DataFrame, path: str, partition_by: list[str] | None = None,
              fmt: str = "parquet", **options: str) -> None:
    """Write to a path that must not exist yet; an existing path is an error, never overwritten."""
    writer = df.write.mode("errorifexists").format(fmt)
    for key, value in options.items():
        writer = writer.option(key, value)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


# Every field quoted, so that commas, quote marks, line breaks and outer spaces come back unchanged.
_CSV_OPTIONS = {"header": "true", "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def read_csv_table(spark: SparkSession, path: str, schema: T.StructType | str, null_text: str = "NA",
                   list_sep: str = "; ") -> DataFrame:
    """A CSV table with a header under an explicit schema; ``null_text`` marks missing values. Array
    columns are split at every ``list_sep``, a missing value giving an empty list."""
    schema = schema if isinstance(schema, T.StructType) else T.StructType.fromDDL(schema)
    lists = [f.name for f in schema.fields if isinstance(f.dataType, T.ArrayType)]
    flat = T.StructType([T.StructField(f.name, T.StringType() if f.name in lists else f.dataType) for f in schema.fields])
    table = spark.read.schema(flat).options(**_CSV_OPTIONS, nullValue=null_text, multiLine="true", mode="PERMISSIVE").csv(path)
    parts = {c: F.coalesce(F.split(F.col(c), re.escape(list_sep), -1), F.array().cast("array<string>")) for c in lists}
    return table.withColumns(parts) if parts else table


def write_csv_table(df: DataFrame, path: str, list_sep: str = "; ", null_text: str = "NA") -> None:
    """Write a result table as CSV with a header; array columns are joined with ``list_sep``
    and missing values written as ``null_text``. An existing path is an error."""
    cols = [F.array_join(F.col(f.name), list_sep).alias(f.name) if isinstance(f.dataType, T.ArrayType)
            else F.col(f.name) for f in df.schema.fields]
    write_new(df.select(*cols), path, fmt="csv", nullValue=null_text, quoteAll="true", **_CSV_OPTIONS)


def read_dictionary_tsv(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """A small tab-separated dictionary file without header, with ``line_no`` from 1 in file order.

    Each file is read whole as one text value and split into numbered lines, so the line
    order a later-line-wins lookup needs is kept; fields beyond ``columns`` are ignored and
    missing ones are null. Only for dictionaries, never for event files.
    """
    files = spark.read.text(path, wholetext=True)
    lines = files.select(F.posexplode(F.split(F.regexp_replace("value", "\r?\n$", ""), "\r?\n")).alias("_i", "_line"))
    fields = F.split(F.col("_line"), "\t", -1)
    return lines.where(F.col("_line") != "").select(
        (F.col("_i") + 1).cast("int").alias("line_no"),
        *[F.try_element_at(fields, F.lit(i + 1)).alias(c) for i, c in enumerate(columns)])
