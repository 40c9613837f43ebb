"""Aliases of actors: spellings, factions and people that stand for another label."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiegraph.session import staged


def resolve_aliases(aliases: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Follow every alias to the label at the end of its chain.

    ``aliases`` has one row per ``label`` (within the columns ``scope``) and its ``new_label``. Returns
    one row for each: ``final_label``, ``n_steps`` and ``circular``. Where a chain never ends, the first
    two are null. Each round doubles the steps followed, so chains of n aliases take about log n rounds.
    """
    scope = list(scope)
    links = staged(aliases.where("label <> new_label").select(*scope, "label", F.col("new_label").alias("reached"),
                                                              F.lit(1).cast("long").alias("steps")), "alias_links")
    followed, left, passed = links, links.count(), 1
    while True:
        onward = followed.select(*scope, F.col("label").alias("reached"), F.col("reached").alias("_next"),
                                 F.col("steps").alias("_more"))
        joined = followed.join(onward, [*scope, "reached"], "left")
        if passed > left or joined.where("_next IS NOT NULL").isEmpty():
            break
        followed = staged(joined.select(*scope, "label", F.coalesce("_next", "reached").alias("reached"),
                                        (F.col("steps") + F.coalesce("_more", F.lit(0))).alias("steps")), "alias_links")
        passed *= 2
    ends = F.col("_next").isNull()              # after more steps than there are aliases, the rest run in circles
    return joined.select(*scope, "label", F.when(ends, F.col("reached")).alias("final_label"),
                         F.when(ends, F.col("steps")).cast("int").alias("n_steps"), (~ends).alias("circular"))


def apply_aliases(df: DataFrame, aliases: DataFrame, label: str = "label", name: str | None = "source_name") -> DataFrame:
    """Replace labels by what they are an alias of.

    ``aliases`` has ``alias`` (a label or a raw name) and ``new_label``, one step each: resolve chains
    first. A match on the raw name wins over one on the label; without ``name`` only labels count.
    No match keeps the label. The alias table is cut to one row per alias.
    """
    table = aliases.dropDuplicates(["alias"])
    found = [F.col(label)]
    for column in (label, name):
        if column:
            look = table.select(F.col("alias").alias(f"_alias_{column}"), F.col("new_label").alias(f"_new_{column}"))
            df = df.join(look, df[column] == look[f"_alias_{column}"], "left")
            found.insert(0, F.col(f"_new_{column}"))
    return df.withColumn(label, F.coalesce(*found)).drop(
        *[f"_{part}_{column}" for column in (label, name) for part in ("alias", "new")])
