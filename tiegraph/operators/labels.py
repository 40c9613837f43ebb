"""Actor labels: specific names, unnamed actors and label clean-up steps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiegraph.functions import UNATTRIBUTED, attributed_label, specific_name

ROLES = {"src": ("source_name", "source_country"), "tgt": ("target_name", "target_country")}


def with_labels(df: DataFrame, attributed: bool = True, roles: Sequence[str] = ("src", "tgt")) -> DataFrame:
    """Add ``alt_src`` / ``alt_tgt``: the specific name, 'Unattributed' for own-country names
    when ``attributed`` is set."""
    cols = {}
    for role in roles:
        name, country = ROLES[role]
        cols[f"alt_{role}"] = attributed_label(name, country) if attributed else specific_name(name)
    return df.withColumns(cols)


def named(df: DataFrame, roles: Sequence[str] = ("src", "tgt")) -> DataFrame:
    """Drop rows whose label at any of the given ends is null or 'Unattributed'."""
    cond = F.lit(True)
    for role in roles:
        c = F.col(f"alt_{role}")
        cond = cond & c.isNotNull() & (c != UNATTRIBUTED)
    return df.where(cond)


def drop_self_loops(df: DataFrame, left: str = "alt_src", right: str = "alt_tgt") -> DataFrame:
    """Drop events whose two resolved labels are equal."""
    return df.where(F.col(left) != F.col(right))


def revert_generic_labels(df: DataFrame, generic: Sequence[str], label: str = "label",
                          name: str = "source_name") -> DataFrame:
    """An unhelpful generic label (a bare country, an office) goes back to the raw name."""
    return df.withColumn(label, F.when(F.col(label).isin(list(generic)), F.col(name)).otherwise(F.col(label)))


def collapse_foreign_governments(df: DataFrame, home_cow: int, label: str = "label",
                                 agent: str = "agent_src", cow: str = "cow_src",
                                 country: str = "source_country") -> DataFrame:
    """A foreign actor coded GOV becomes 'Government of <country>', one node per foreign state."""
    foreign_gov = (F.col(agent) == "GOV") & (F.col(cow) != home_cow) & F.col(country).isNotNull()
    return df.withColumn(label, F.when(foreign_gov, F.concat(F.lit("Government of "), F.col(country)))
                         .otherwise(F.col(label)))


def attach_display_labels(labels: DataFrame, actor_labels: DataFrame, label: str = "label") -> DataFrame:
    """Add the short display name of each label; unknown labels get the empty string."""
    abbrevs = actor_labels.select(F.col("actor").alias("_actor"), "abbrev").dropDuplicates(["_actor"])
    joined = labels.join(abbrevs, labels[label] == abbrevs["_actor"], "left")
    return joined.withColumn("abbrev", F.coalesce("abbrev", F.lit(""))).drop("_actor")
