"""Event coding expressions: numeric scores, action classes and agent priority."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Agent codes in the order in which a multi-sector actor is assigned one of them:
# the first code present among an actor's sector phrases wins; none gives 'OTH'.
AGENT_PRIORITY = ["GOV", "MIL", "REB", "OPP", "PTY", "COP", "JUD", "SPY", "IGO", "MED", "EDU",
                  "BUS", "CRM", "CVL", "---"]
NO_AGENT = "OTH"

# Action classes by number.
QUAD_NAMES = {1: "Verbal Cooperation", 2: "Material Cooperation", 3: "Verbal Conflict",
              4: "Material Conflict"}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_score(text: Column | str) -> Column:
    """Intensity text ('-6.5') to a double; anything that is not a plain decimal number, such as
    'NaN', 'Infinity' or '5d', gives null."""
    number = F.when(_col(text).rlike(r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"), _col(text))
    return number.try_cast("double")


def quad_class(cameo: Column | str) -> Column:
    """Action class from the two-digit root of the trimmed action code.

    Roots 01-05 give 1, 06-09 give 2, 10-14 give 3 and 15-20 give 4; other roots give null.
    """
    root = F.substring(F.trim(_col(cameo)), 1, 2)
    num = F.when(root.rlike("^[0-9]{2}$"), root.cast("int"))
    return (F.when(num.between(1, 5), 1).when(num.between(6, 9), 2)
            .when(num.between(10, 14), 3).when(num.between(15, 20), 4)
            .otherwise(F.lit(None)).cast("int"))


def quad_name(quad: Column | str) -> Column:
    """Name of an action class number, null for null."""
    pairs = []
    for k, v in QUAD_NAMES.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*pairs), _col(quad))


def agent_from_ranks(sectors: Column | str, phrase_rank: Column) -> Column:
    """Agent code of a comma-separated sector list.

    ``phrase_rank`` maps a phrase to the position (1-based) of its agent code in
    ``AGENT_PRIORITY``. Phrases are split on ',' without trimming; the best-ranked code
    wins, and no known phrase (or null sectors) gives 'OTH'.
    """
    ranks = F.transform(F.split(_col(sectors), ",", -1), lambda p: F.try_element_at(phrase_rank, p))
    best = F.array_min(ranks)
    priority = F.array(*[F.lit(a) for a in AGENT_PRIORITY])
    return F.coalesce(F.try_element_at(priority, best), F.lit(NO_AGENT))


def fill_missing(text: Column | str, token: str = "NULL") -> Column:
    """A text field with empty or null values replaced by ``token``, as in a text export."""
    return F.coalesce(F.nullif(_col(text), F.lit("")), F.lit(token))
