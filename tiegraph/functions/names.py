"""Actor names: the specific part of 'Generic (Specific)' names, and unnamed actors."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Label given to an actor that is named only by its own country.
UNATTRIBUTED = "Unattributed"

# A bracketed text that itself holds no brackets and at least one character.
_INNER_BRACKETS = r"\(([^()]+)\)"


def specific_name(name: Column | str, pick: str = "first") -> Column:
    """First (or, with ``pick='last'``, last) innermost bracketed text of a name, else the name.

    'A (B)' gives 'B', 'A (B) (C)' gives 'B' ('C' with 'last'), 'A (B (C))' gives 'C',
    while 'A ()' and 'A' stay whole. A null name stays null.
    """
    name = F.col(name) if isinstance(name, str) else name
    if pick == "first":
        inner = F.regexp_extract(name, _INNER_BRACKETS, 1)
    elif pick == "last":
        inner = F.coalesce(F.try_element_at(F.regexp_extract_all(name, F.lit(_INNER_BRACKETS), 1), F.lit(-1)),
                           F.lit(""))
    else:
        raise ValueError(f"unknown pick {pick!r}")
    return F.when(inner == "", name).otherwise(inner)


def attributed_label(name: Column | str, country: Column | str) -> Column:
    """The specific name, or 'Unattributed' when it is exactly the actor's own country."""
    country = F.col(country) if isinstance(country, str) else country
    label = specific_name(name)
    return F.when(label == country, F.lit(UNATTRIBUTED)).otherwise(label)
