"""The tab-separated event feed and the coded-event text export.

Feed files are tab separated with a header and no quoting: a stray '"' in a name must not
swallow the next field, and codes keep their leading zeros because every field is read as
text under an explicit schema.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tiegraph.sources.tables import RAW_EVENTS_SCHEMA, write_new

# Column order of the coded-event text export.
CODED_TSV_SCHEMA = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("event_date", T.DateType()),
    T.StructField("location_country", T.StringType()),
    T.StructField("source_name", T.StringType()),
    T.StructField("target_name", T.StringType()),
    T.StructField("iso_src", T.StringType()),
    T.StructField("cow_src", T.IntegerType()),
    T.StructField("agent_src", T.StringType()),
    T.StructField("iso_tgt", T.StringType()),
    T.StructField("cow_tgt", T.IntegerType()),
    T.StructField("agent_tgt", T.StringType()),
    T.StructField("cameo_code", T.StringType()),
    T.StructField("goldstein", T.DoubleType()),
    T.StructField("quad", T.IntegerType()),
    T.StructField("publisher", T.StringType()),
])

NULL_TEXT = "NULL"

_TSV_OPTIONS = {"sep": "\t", "quote": "", "escape": "", "nullValue": NULL_TEXT,
                "emptyValue": "", "ignoreLeadingWhiteSpace": "false",
                "ignoreTrailingWhiteSpace": "false"}


# Field positions of the original feed files, counted from 0.
ORIGINAL_POSITIONS = {"event_id": 0, "event_date": 1, "source_name": 2, "source_sectors": 3, "source_country": 4,
                      "cameo_code": 6, "intensity": 7, "target_name": 8, "target_sectors": 9, "target_country": 10,
                      "publisher": 13, "location_country": 17}


def _feed_lines(spark: SparkSession, root: str, glob: str) -> tuple[DataFrame, int]:
    """Every line below ``root`` as text columns _0, _1, ..., with ``_damaged``, the text of lines that
    have more or fewer fields than the header, and ``_file``."""
    options = {"recursiveFileLookup": "true", "pathGlobFilter": glob, "lineSep": "\n"}
    header = spark.read.options(**options).text(root).first()
    if header is None:
        raise FileNotFoundError(f"no feed file {glob} under {root}")
    fields = header["value"].count("\t") + 1
    schema = T.StructType([T.StructField(f"_{i}", T.StringType()) for i in range(fields)] + [
        T.StructField("_damaged", T.StringType())])
    lines = spark.read.schema(schema).options(
        **options, header="true", sep="\t", quote="", escape="", mode="PERMISSIVE", columnPruning="false",
        columnNameOfCorruptRecord="_damaged", ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false").csv(root)
    return lines.withColumn("_file", F.col("_metadata.file_path")), fields


def read_feed_tsv(spark: SparkSession, root: str, glob: str = "*.tab",
                  positions: Mapping[str, int] | None = None) -> DataFrame:
    """Read every feed file under ``root`` (recursively), all fields as text.

    The header line is skipped; ``positions`` says at which position (from 0) each wanted column
    stands, by default those of the feed table in order. Lines whose number of fields differs from
    the header's are left out: ``damaged_lines`` lists them. A folder without feed files is an error.
    """
    positions = positions or {f.name: i for i, f in enumerate(RAW_EVENTS_SCHEMA.fields)}
    lines, _ = _feed_lines(spark, root, glob)
    types = {f.name: f.dataType for f in RAW_EVENTS_SCHEMA.fields}
    return lines.where(F.col("_damaged").isNull()).select(*[
        (F.col(f"_{i}") if isinstance(types[name], T.StringType) else F.col(f"_{i}").try_cast(types[name])).alias(name)
        for name, i in positions.items()])


def damaged_lines(spark: SparkSession, root: str, glob: str = "*.tab") -> DataFrame:
    """The lines ``read_feed_tsv`` leaves out: ``file``, ``first_field``, ``n_fields``, ``reason``
    ('short' or 'long') and the whole ``line``."""
    lines, fields = _feed_lines(spark, root, glob)
    n_fields = F.size(F.split("_damaged", "\t", -1))
    return lines.where(F.col("_damaged").isNotNull()).select(
        F.col("_file").alias("file"), F.col("_0").alias("first_field"), n_fields.alias("n_fields"),
        F.when(n_fields < fields, "short").otherwise("long").alias("reason"), F.col("_damaged").alias("line"))


def load_feed(spark: SparkSession, root: str, output: str, positions: Mapping[str, int] | None = None,
              glob: str = "*.tab") -> DataFrame:
    """Load all feed files into the table ``events`` under ``output`` and set damaged lines aside in
    the table ``damaged``, which is returned as written."""
    write_new(read_feed_tsv(spark, root, glob, positions), f"{output}/events")
    write_new(damaged_lines(spark, root, glob), f"{output}/damaged")
    return spark.read.parquet(f"{output}/damaged")


def write_coded_tsv(coded: DataFrame, path: str) -> None:
    """Headerless, tab-separated, unquoted text partitioned by event year; nulls as NULL."""
    out = coded.select(*[F.col(f.name) for f in CODED_TSV_SCHEMA.fields],
                       F.year("event_date").alias("year"))
    write_new(out, path, partition_by=["year"], fmt="csv", header="false",
              dateFormat="yyyy-MM-dd", **_TSV_OPTIONS)


def read_coded_tsv(spark: SparkSession, path: str) -> DataFrame:
    """Read the export back with its schema (the year comes from the partition folders).

    Lines are split on tabs directly: the CSV reader would turn an unquoted empty field
    into null, while the export keeps empty text and null ('NULL') apart.
    """
    lines = spark.read.text(path)
    fields = F.split(F.col("value"), "\t", -1)
    cols = []
    for i, f in enumerate(CODED_TSV_SCHEMA.fields):
        text = fields.getItem(i)
        text = F.when(text != NULL_TEXT, text)
        cols.append((text if isinstance(f.dataType, T.StringType) else text.try_cast(f.dataType)).alias(f.name))
    return lines.select(*cols, F.col("year").cast("int").alias("year"))
