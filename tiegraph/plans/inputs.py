"""The input tables of a folder, and the event views most queries start from."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiegraph.functions import parse_date, parse_score
from tiegraph.operators.aliases import resolve_aliases
from tiegraph.operators.coding import Dictionaries, with_agent, with_country
from tiegraph.operators.deliveries import current_deliveries
from tiegraph.operators.labels import with_labels
from tiegraph.operators.memberships import group_periods, periods_by_year, prepare_memberships
from tiegraph.operators.rules import RuleList, load_rules
from tiegraph.session import staged
from tiegraph.sources.tables import RAW_EVENTS_SCHEMA, read_raw_events, read_table

# The home country of the conflict studied by default, and its numeric code.
HOME = "Zarvona"
HOME_COW = 512

# Who did what to whom and when: what most queries need of an event.
ACTION_COLUMNS = ("event_id", "event_date", "source_name", "source_sectors", "source_country", "cameo_code", "intensity",
                  "target_name", "target_sectors", "target_country")


class Feed:
    """Lazily loaded inputs of one folder; each property is a DataFrame, never collected.

    ``current`` may name a Parquet table that already holds one current delivery per event
    id with the feed's columns (as the delivery merge keeps it); jobs then read it instead
    of regrouping the whole feed by event id.
    """

    def __init__(self, spark: SparkSession, root: str, current: str | None = None):
        self.spark = spark
        self.root = root
        self.current_path = current
        self._rules: dict[str, RuleList] = {}
        self._exclusions: dict[str, RuleList] = {}

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @cached_property
    def raw(self) -> DataFrame:
        return read_raw_events(self.spark, self.root)

    @cached_property
    def memberships(self) -> DataFrame:
        """Individuals' dated memberships."""
        return prepare_memberships(self.table("actor_memberships"))

    @cached_property
    def group_periods(self) -> DataFrame:
        """Every person's groups by period and year, worked out once for all lookups."""
        return staged(periods_by_year(group_periods(self.memberships)), "group_periods")

    def rules(self, role: str) -> RuleList:
        """The ordered label rules of one end ('src' or 'tgt')."""
        if role not in self._rules:
            self._rules[role] = load_rules(self.table("label_rules"), role)
        return self._rules[role]

    @cached_property
    def final_names(self) -> DataFrame:
        """The undated label rules as aliases of both ends, each followed to its final label."""
        plain = self.table("label_rules").where(
            "match_label IS NOT NULL AND match_name IS NULL AND date_from IS NULL AND date_to IS NULL AND match_label <> new_label")
        aliases = plain.groupBy("role", F.col("match_label").alias("label")).agg(F.min_by("new_label", "rule_seq").alias("new_label"))
        return resolve_aliases(aliases, scope=["role"])

    def exclusions(self, role: str) -> RuleList:
        """The exclusion list of one end ('src' or 'tgt')."""
        if role not in self._exclusions:
            table = self.table("actor_exclusions").withColumnRenamed("exclusion_seq", "rule_seq")
            self._exclusions[role] = load_rules(table, role, with_result=False)
        return self._exclusions[role]

    @cached_property
    def dicts(self) -> Dictionaries:
        return Dictionaries.build(self.table("country_codes"), self.table("sector_codes"))

    @cached_property
    def current(self) -> DataFrame:
        """The current delivery of every event id."""
        return self.deliveries()

    def deliveries(self, columns: Sequence[str] | None = None) -> DataFrame:
        """The current delivery of every event id, with at least the given feed columns (all by default)."""
        if self.current_path:
            return self.spark.read.schema(RAW_EVENTS_SCHEMA).parquet(self.current_path)
        return current_deliveries(self.raw, columns=columns)

    def events(self, dated: bool = True, attributed: bool = True, frame: DataFrame | None = None,
               columns: Sequence[str] | None = None) -> DataFrame:
        """Current events with ``date`` (parsed), ``goldstein`` (score) and labels.

        ``dated`` drops events whose date is not a valid year-month-day; ``attributed``
        turns own-country names into 'Unattributed'. ``columns`` names the feed columns the caller
        needs, as in ``deliveries``; fewer of them make a smaller shuffle.
        """
        df = self.deliveries(columns) if frame is None else frame
        df = df.withColumns({"date": parse_date("event_date"), "goldstein": parse_score("intensity")})
        if dated:
            df = df.where(F.col("date").isNotNull())
        return with_labels(df, attributed=attributed)

    def coded(self, df: DataFrame, roles: tuple[str, ...] = ("src", "tgt"), countries: bool = True,
              agents: bool = True) -> DataFrame:
        """Add the country and agent codes of the given ends."""
        for role in roles:
            prefix = "source" if role == "src" else "target"
            if countries:
                df = with_country(df, f"{prefix}_country", f"iso_{role}", f"cow_{role}", self.dicts)
            if agents:
                df = with_agent(df, f"{prefix}_sectors", f"agent_{role}", self.dicts)
        return df
