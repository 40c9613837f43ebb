"""Jobs over the raw feed: coding, validation, current deliveries, exports and feed checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tiegraph.functions import month_start, parse_date
from tiegraph.operators.coding import (code_events, country_lookup as country_codes, drop_uncoded,
                                       sector_lookup as sector_codes, with_country)
from tiegraph.operators.conflicts import conflict_country_months as country_months
from tiegraph.operators.deliveries import failed_check
from tiegraph.operators.labels import named
from tiegraph.operators.quality import sector_phrases, value_counts
from tiegraph.plans import sql_parts as q
from tiegraph.plans.inputs import Feed
from tiegraph.session import fresh_path, work_dir
from tiegraph.sources.feed import read_coded_tsv, write_coded_tsv
from tiegraph.sources.merge import BUCKET, merge_into
from tiegraph.sources.tables import RAW_COLUMNS, read_dictionary_tsv, write_new

CODED_COLUMNS = ["event_id", "loaded_at", "event_date", "source_name", "target_name", "iso_src", "cow_src",
                 "agent_src", "iso_tgt", "cow_tgt", "agent_tgt", "cameo_code", "goldstein", "quad",
                 "location_country", "publisher"]


def coded_feed(feed: Feed, frame: DataFrame | None = None) -> DataFrame:
    """Every feed row coded; ``event_date`` becomes the parsed date."""
    coded = code_events(feed.raw if frame is None else frame, feed.dicts)
    return coded.withColumn("event_date", F.col("date")).drop("date")


def code_raw_events(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Code both actors' countries and roles and the action class of every feed row; the
    coded events are written partitioned by event year (never over an existing path) and
    read back."""
    coded = coded_feed(Feed(spark, root)).select(*CODED_COLUMNS, F.year("event_date").alias("year"))
    path = output or fresh_path(spark, "coded_events")
    write_new(coded, path, partition_by=["year"])
    return spark.read.parquet(path).select(*CODED_COLUMNS)


def quarantine_bad_events(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Split the feed into a clean table and a quarantine table of failing rows with the
    first failed check; returns the quarantine table as written."""
    raw = Feed(spark, root).raw.withColumn("reason", failed_check(Feed(spark, root).raw))
    base = output or fresh_path(spark, "validated_feed")
    write_new(raw.where(F.col("reason").isNull()).drop("reason"), f"{base}/clean")
    write_new(raw.where(F.col("reason").isNotNull()).select("event_id", "loaded_at", "source_file", "reason"),
              f"{base}/quarantine")
    return spark.read.parquet(f"{base}/quarantine")


# Per-id state of the deliveries table: the current row, and every distinct row delivered
# with the number of times it came.
def delivery_state(raw: DataFrame) -> DataFrame:
    """The distinct rows of a batch with their counts, each as a state of its own for ``_combined``.

    Whole rows are dealt by event id once; counting them and combining an id's states need no other shuffle."""
    rows = raw.repartition("event_id").groupBy(*RAW_COLUMNS).agg(F.count("*").alias("times"))
    row = F.struct(F.xxhash64(*RAW_COLUMNS).alias("row"), "times", "loaded_at", "cameo_code", "intensity")
    return rows.select(*RAW_COLUMNS, F.array(row).alias("delivered"))


def _combined(state: DataFrame) -> DataFrame:
    """One state per event id. A row found in several states counts as often as in the one
    that has it most, so merging a batch again changes nothing."""
    newest = F.struct(F.col("loaded_at").alias("_order"), *[F.col(c) for c in RAW_COLUMNS])
    dealt = [c for c in state.columns if c == BUCKET]
    merged = state.groupBy("event_id", *dealt).agg(
        F.max(newest).alias("_cur"), F.array_sort(F.flatten(F.collect_list("delivered"))).alias("_all"))
    # Sorted by row and count: the last entry of each row holds its largest count.
    last = F.filter("_all", lambda d, i: (i == F.size("_all") - 1) | (
        F.get(F.col("_all"), i + 1)["row"] != d["row"]))
    return merged.select(*[F.col(f"_cur.{c}").alias(c) for c in RAW_COLUMNS], last.alias("delivered"), *dealt)


def merge_deliveries(spark: SparkSession, batch: DataFrame, table: str, buckets: int = 16) -> None:
    """Upsert a batch of feed rows into the deliveries table by event id.

    Batches may come in any order and more than once, and one load may be split over several:
    the table ends up the same as after one batch with all rows. Only exact repeats of a row
    must come in one batch to be counted, as later they look like a rerun.
    """
    merge_into(spark, delivery_state(batch), table, "event_id", _combined, buckets)


def read_deliveries(spark: SparkSession, table: str) -> DataFrame:
    delivered = F.col("delivered")
    codes = F.array_distinct(F.transform(delivered, lambda d: F.struct(d["cameo_code"], d["intensity"])))
    return spark.read.parquet(table).select(
        "event_id", "loaded_at", F.array_min(delivered["loaded_at"]).alias("first_loaded_at"),
        F.aggregate(delivered, F.lit(0).cast("long"), lambda n, d: n + d["times"]).alias("n_deliveries"),
        (F.size(codes) > 1).alias("corrected"), "event_date", "source_name", "target_name",
        "cameo_code", "intensity")


def latest_event_deliveries(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """One current row per event id, merged into the deliveries table."""
    work_dir(spark)
    path = table or fresh_path(spark, "event_deliveries")
    merge_deliveries(spark, Feed(spark, root).raw, path)
    return read_deliveries(spark, path)


def drop_uncoded_events(spark: SparkSession, root: str) -> DataFrame:
    """Feed rows whose actor countries and roles were all coded."""
    coded = coded_feed(Feed(spark, root))
    return drop_uncoded(coded).select("event_id", "loaded_at", "iso_src", "iso_tgt", "agent_src", "agent_tgt")


def country_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Country name to one ISO and one numeric code; the later line wins."""
    return Feed(spark, root).dicts.countries.select("country", "iso", F.col("cow").cast("int"))


def sector_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Sector phrase to one agent code; the later line wins."""
    return Feed(spark, root).dicts.sectors.select("phrase", "agent")


def load_dictionaries(spark: SparkSession, country_file: str, sector_file: str) -> DataFrame:
    """The country and sector dictionaries from their text files, one row per entry; of several lines
    with the same entry the last one counts. A missing file is an error."""
    countries = country_codes(read_dictionary_tsv(spark, country_file, ["country", "iso", "cow"]))
    sectors = sector_codes(read_dictionary_tsv(spark, sector_file, ["phrase", "agent", "parent"]))
    return countries.select(F.lit("country").alias("dictionary"), F.col("country").alias("entry"), F.col("iso").alias("code"),
                            F.col("cow").try_cast("int").alias("cow")).unionByName(
        sectors.select(F.lit("sector").alias("dictionary"), F.col("phrase").alias("entry"), F.col("agent").alias("code"),
                       F.lit(None).cast("int").alias("cow")))


def export_coded_events_tsv(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Coded events as headerless tab-separated files by event year, verified on read-back.

    Returns rows written per year. Verification compares per year the row count and an
    order-independent checksum of the rows read back with those of the rows written.
    """
    coded = coded_feed(Feed(spark, root))
    path = output or fresh_path(spark, "coded_tsv")
    write_coded_tsv(coded, path)
    back = read_coded_tsv(spark, path)
    cols = [c for c in back.columns if c != "year"]

    def fingerprint(df: DataFrame) -> DataFrame:
        return df.groupBy("year").agg(F.count(F.lit(1)).alias("n_rows"),
                                      F.sum(F.xxhash64(*cols).cast("decimal(38,0)")).alias("_h"))

    expected = fingerprint(coded.select(*cols, F.year("event_date").alias("year")))
    got = fingerprint(back)
    diff = expected.join(got, expected["year"].eqNullSafe(got["year"]), "full").where(
        ~(expected["n_rows"].eqNullSafe(got["n_rows"]) & expected["_h"].eqNullSafe(got["_h"])))
    if diff.limit(1).count():
        raise RuntimeError(f"exported files at {path} do not read back to the coded rows")
    return got.select(F.col("year").cast("int").alias("year"), "n_rows")


def feed_file_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per feed file: rows, distinct ids, exact repeats, event date range and load range."""
    raw = Feed(spark, root).raw
    whole = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_n"))
    day = parse_date("event_date")
    return whole.groupBy("source_file").agg(
        F.sum("_n").alias("n_rows"), F.count_distinct("event_id").alias("n_ids"),
        (F.sum("_n") - F.count(F.lit(1))).alias("n_exact_repeats"),
        F.min(day).alias("min_date"), F.max(day).alias("max_date"),
        F.min("loaded_at").alias("first_loaded"), F.max("loaded_at").alias("last_loaded"))


def late_delivery_report(spark: SparkSession, root: str, late_days: int = 30) -> DataFrame:
    """Per feed file: rows, rows without a valid date, rows over 30 days late, the longest delay."""
    raw = Feed(spark, root).raw
    delay = F.datediff(F.to_date("loaded_at"), parse_date("event_date"))
    df = raw.select("source_file", delay.alias("delay"))
    return df.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col("delay").isNull()).alias("n_bad_date"),
        F.count_if(F.col("delay") > late_days).alias("n_late"),
        F.max("delay").cast("int").alias("max_delay_days"))


def value_frequencies(spark: SparkSession, root: str) -> DataFrame:
    """Frequencies of actor countries (both ends) and action codes, ranked within each field."""
    raw = Feed(spark, root).raw
    counts = value_counts(raw, "country", [F.col("source_country"), F.col("target_country")]).unionByName(
        value_counts(raw, "cameo_code", [F.col("cameo_code")]))
    # A field's values form a bounded vocabulary (countries, action codes), so ranking them
    # in one window per field gathers a small table, not rows of the feed.
    w = Window.partitionBy("field").orderBy(F.col("n").desc(), F.col("value").desc_nulls_last())
    return counts.withColumn("rank", F.row_number().over(w).cast("int")).select("field", "value", "n", "rank")


def sector_shares(spark: SparkSession, root: str) -> DataFrame:
    """Each sector phrase over both ends: occurrences, agent code and share in basis points."""
    feed = Feed(spark, root)
    counts = sector_phrases(feed.raw).groupBy("phrase").agg(F.count(F.lit(1)).alias("n"))
    total = counts.agg(F.sum("n")).first()[0] or 1
    shares = counts.withColumn("share_bp", F.floor(F.col("n") * 10000 / F.lit(total)).cast("long"))
    return shares.join(feed.dicts.sectors, "phrase", "left").select("phrase", "n", "agent", "share_bp")


def unmapped_dictionary_values(spark: SparkSession, root: str) -> DataFrame:
    """Sector phrases and country names in the feed that the dictionaries do not know."""
    feed = Feed(spark, root)
    known_phrases = feed.table("sector_codes").select("phrase").distinct()
    phrases = sector_phrases(feed.raw).join(known_phrases, "phrase", "left_anti")
    known_countries = feed.table("country_codes").select(F.col("country").alias("value")).distinct()
    countries = (feed.raw.select(F.explode(F.array("source_country", "target_country")).alias("value"))
                 .where(F.col("value").isNotNull()).join(known_countries, "value", "left_anti"))
    return (phrases.groupBy(F.col("phrase").alias("value")).agg(F.count(F.lit(1)).alias("n"))
            .withColumn("dictionary", F.lit("sector"))
            .unionByName(countries.groupBy("value").agg(F.count(F.lit(1)).alias("n"))
                         .withColumn("dictionary", F.lit("country")))
            .select("dictionary", "value", "n"))


def conflict_country_months(spark: SparkSession, root: str) -> DataFrame:
    """Months each country was at conflict, with conflict count and top intensity."""
    return country_months(Feed(spark, root).table("conflict_years")).select(
        "gwno_loc", "ym", "n_conflicts", "max_intensity")


def events_in_conflict_months(spark: SparkSession, root: str) -> DataFrame:
    """Current dated events located in a country-month at conflict, with its count and intensity."""
    feed = Feed(spark, root)
    ev = with_country(feed.events(attributed=False), "location_country", None, "cow_loc", feed.dicts)
    ev = ev.withColumn("ym", month_start("date"))
    known = feed.dicts.countries.select(F.col("country").alias("location_country"))
    ev = ev.join(known, "location_country", "left_semi")
    months = country_months(feed.table("conflict_years")).withColumnRenamed("gwno_loc", "cow_loc")
    return ev.join(months, ["cow_loc", "ym"], "inner").select(
        "event_id", "cow_loc", "ym", "n_conflicts", "max_intensity")


def approx_active_actors_by_month(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct named source actors per month (HyperLogLog++), with exact event counts."""
    feed = Feed(spark, root)
    ev = named(feed.events(frame=feed.raw), roles=("src",))
    return ev.groupBy(month_start("date").alias("ym")).agg(
        F.approx_count_distinct("alt_src", rsd).cast("double").alias("n_actors_est"),
        F.count(F.lit(1)).alias("n_events"))


def approx_actor_median_scores(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median score per source actor from a bounded-memory quantile sketch."""
    ev = Feed(spark, root).events(dated=False, attributed=False)
    ev = ev.where(F.col("alt_src").isNotNull() & F.col("goldstein").isNotNull())
    return ev.groupBy("alt_src").agg(F.count(F.lit(1)).alias("n_scores"),
                                     F.percentile_approx("goldstein", 0.5, accuracy).alias("approx_median"))


CODE_RAW_EVENTS_SQL = f"""
WITH {q.LOOKUPS}, {q.events_cte(source='raw_events', dated=False, coded=True)}
SELECT event_id, loaded_at, date AS event_date, source_name, target_name, iso_src, CAST(cow_src AS INTEGER) AS cow_src,
       agent_src, iso_tgt, CAST(cow_tgt AS INTEGER) AS cow_tgt, agent_tgt, cameo_code, goldstein,
       CAST(quad AS INTEGER) AS quad, location_country, publisher FROM ev
"""

QUARANTINE_BAD_EVENTS_SQL = f"""
SELECT event_id, loaded_at, source_file, reason FROM (
  SELECT *, CASE
    WHEN {q.parsed_date('event_date')} IS NULL THEN 'bad_date'
    WHEN NOT coalesce(regexp_full_match(trim(cameo_code), '[0-9]{{2,4}}')
                      AND substr(trim(cameo_code), 1, 2) BETWEEN '01' AND '20', false) THEN 'bad_code'
    WHEN TRY_CAST(intensity AS DOUBLE) IS NULL OR NOT (TRY_CAST(intensity AS DOUBLE) BETWEEN -10 AND 10) THEN 'bad_score'
    WHEN source_name IS NULL OR trim(source_name) = '' OR target_name IS NULL OR trim(target_name) = ''
      THEN 'missing_actor' END AS reason FROM raw_events) WHERE reason IS NOT NULL
"""

LATEST_EVENT_DELIVERIES_SQL = f"""
WITH {q.CURRENT},
st AS (SELECT event_id, count(*) AS n_deliveries, min(loaded_at) AS first_loaded_at,
       count(DISTINCT (cameo_code, intensity)) > 1 AS corrected FROM raw_events GROUP BY event_id)
SELECT cur.event_id, loaded_at, first_loaded_at, n_deliveries, corrected, event_date, source_name, target_name,
       cameo_code, intensity FROM cur JOIN st USING (event_id)
"""

DROP_UNCODED_EVENTS_SQL = f"""
WITH {q.LOOKUPS}, {q.events_cte(source='raw_events', dated=False, coded=True)}
SELECT event_id, loaded_at, iso_src, iso_tgt, agent_src, agent_tgt FROM ev
WHERE iso_src <> '---' AND iso_tgt <> '---' AND agent_src <> '---' AND agent_tgt <> '---'
"""

COUNTRY_LOOKUP_SQL = f"WITH {q.LOOKUPS} SELECT country, iso, CAST(cow AS INTEGER) AS cow FROM cc"

SECTOR_LOOKUP_SQL = f"WITH {q.LOOKUPS} SELECT phrase, agent FROM sc"

EXPORT_CODED_EVENTS_TSV_SQL = f"""
SELECT CAST(year({q.parsed_date('event_date')}) AS INTEGER) AS year, count(*) AS n_rows FROM raw_events GROUP BY 1
"""

FEED_FILE_SUMMARY_SQL = f"""
SELECT source_file, count(*) AS n_rows, count(DISTINCT event_id) AS n_ids,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_events r2 WHERE r2.source_file IS NOT DISTINCT FROM r.source_file)) AS n_exact_repeats,
       min({q.parsed_date('event_date')}) AS min_date, max({q.parsed_date('event_date')}) AS max_date,
       min(loaded_at) AS first_loaded, max(loaded_at) AS last_loaded
FROM raw_events r GROUP BY source_file
"""

LATE_DELIVERY_REPORT_SQL = f"""
WITH d AS (SELECT source_file, date_diff('day', {q.parsed_date('event_date')}, CAST(loaded_at AS DATE)) AS delay
           FROM raw_events)
SELECT source_file, count(*) AS n_rows, count(*) FILTER (WHERE delay IS NULL) AS n_bad_date,
       count(*) FILTER (WHERE delay > 30) AS n_late, CAST(max(delay) AS INTEGER) AS max_delay_days
FROM d GROUP BY 1
"""

VALUE_FREQUENCIES_SQL = """
WITH c AS (SELECT 'country' AS field, v AS value, count(*) AS n FROM (
             SELECT source_country AS v FROM raw_events UNION ALL SELECT target_country FROM raw_events) GROUP BY v
           UNION ALL SELECT 'cameo_code', cameo_code, count(*) FROM raw_events GROUP BY cameo_code)
SELECT field, value, n, CAST(row_number() OVER (PARTITION BY field ORDER BY n DESC, value DESC NULLS LAST)
       AS INTEGER) AS rank FROM c
"""

_PHRASES = """ph AS (SELECT unnest(string_split(s, ',')) AS phrase FROM (
  SELECT source_sectors AS s FROM raw_events UNION ALL SELECT target_sectors FROM raw_events) WHERE s IS NOT NULL)"""

SECTOR_SHARES_SQL = f"""
WITH {q.LOOKUPS}, {_PHRASES}, c AS (SELECT phrase, count(*) AS n FROM ph GROUP BY phrase)
SELECT c.phrase, n, sc.agent, CAST(floor(n * 10000 / sum(n) OVER ()) AS BIGINT) AS share_bp
FROM c LEFT JOIN sc ON sc.phrase = c.phrase
"""

UNMAPPED_DICTIONARY_VALUES_SQL = f"""
WITH {_PHRASES}
SELECT 'sector' AS dictionary, phrase AS value, count(*) AS n FROM ph
WHERE phrase NOT IN (SELECT phrase FROM sector_codes) GROUP BY phrase
UNION ALL
SELECT 'country', v, count(*) FROM (SELECT source_country AS v FROM raw_events UNION ALL
  SELECT target_country FROM raw_events) WHERE v IS NOT NULL AND v NOT IN (SELECT country FROM country_codes)
GROUP BY v
"""

_COUNTRY_MONTHS = """cm AS (
  SELECT gwno_loc, make_date(year, m, 1) AS ym, count(DISTINCT conflict_id) AS n_conflicts,
         CAST(max(intensity) AS INTEGER) AS max_intensity
  FROM (SELECT *, unnest(generate_series(
          CASE WHEN year = year(start_date) THEN month(start_date) ELSE 1 END,
          CASE WHEN episode_end IS NOT NULL AND year = year(episode_end) THEN month(episode_end) ELSE 12 END)) AS m
        FROM conflict_years WHERE gwno_loc IS NOT NULL)
  GROUP BY 1, 2)"""

CONFLICT_COUNTRY_MONTHS_SQL = f"WITH {_COUNTRY_MONTHS} SELECT * FROM cm"

EVENTS_IN_CONFLICT_MONTHS_SQL = f"""
WITH {q.CURRENT}, {q.LOOKUPS}, {q.events_cte(attributed_labels=False)}, {_COUNTRY_MONTHS}
SELECT ev.event_id, CAST(cc.cow AS INTEGER) AS cow_loc, cm.ym, cm.n_conflicts, cm.max_intensity
FROM ev JOIN cc ON cc.country = ev.location_country
JOIN cm ON cm.gwno_loc = cc.cow AND cm.ym = date_trunc('month', ev.date)::DATE
"""


def conflict_lead_months(spark: SparkSession, root: str, lead_years: int = 1) -> DataFrame:
    """Months each country was at conflict, including a run-up of ``lead_years`` whole years
    before each onset month, with conflict count and top intensity."""
    return country_months(Feed(spark, root).table("conflict_years"), lead_years=lead_years).select(
        "gwno_loc", "ym", "n_conflicts", "max_intensity")


CONFLICT_LEAD_MONTHS_SQL = """
WITH r AS (
  SELECT *, CASE WHEN year = year(start_date) THEN month(start_date) - 12 ELSE 1 END AS a,
         CASE WHEN episode_end IS NOT NULL AND year = year(episode_end) THEN month(episode_end) ELSE 12 END AS b
  FROM conflict_years WHERE gwno_loc IS NOT NULL)
SELECT gwno_loc, CAST(make_date(year, 1, 1) + to_months(CAST(m - 1 AS INTEGER)) AS DATE) AS ym,
       count(DISTINCT conflict_id) AS n_conflicts, CAST(max(intensity) AS INTEGER) AS max_intensity
FROM (SELECT *, unnest(generate_series(a, b)) AS m FROM r WHERE a <= b)
GROUP BY 1, 2
"""
