"""Shared pieces of the SQL that states, in plain SQL over the input tables,
what several queries return. The SQL serves as an independent check of the DataFrame
code in the tests; the jobs themselves never run it.
"""

from __future__ import annotations

from tiegraph.functions.coding import AGENT_PRIORITY
from tiegraph.sources.tables import RAW_COLUMNS


def label(name: str) -> str:
    """First innermost bracketed text of a name, else the name."""
    inner = f"regexp_extract({name}, '\\(([^()]+)\\)', 1)"
    return f"(CASE WHEN {inner} = '' THEN {name} ELSE {inner} END)"


def attributed(name: str, country: str) -> str:
    return f"(CASE WHEN {label(name)} = {country} THEN 'Unattributed' ELSE {label(name)} END)"


def parsed_date(text: str) -> str:
    return (f"(CASE WHEN regexp_full_match({text}, '[0-9]{{4,}}-[0-9]{{1,2}}-[0-9]{{1,2}}') "
            f"THEN CAST(try_strptime({text}, '%Y-%m-%d') AS DATE) END)")


def score(text: str) -> str:
    return f"TRY_CAST({text} AS DOUBLE)"


def quad(cameo: str) -> str:
    root = f"substr(trim({cameo}), 1, 2)"
    num = f"(CASE WHEN regexp_full_match({root}, '[0-9]{{2}}') THEN CAST({root} AS INTEGER) END)"
    return (f"(CASE WHEN {num} BETWEEN 1 AND 5 THEN 1 WHEN {num} BETWEEN 6 AND 9 THEN 2 "
            f"WHEN {num} BETWEEN 10 AND 14 THEN 3 WHEN {num} BETWEEN 15 AND 20 THEN 4 END)")


_ORDER = ", ".join(f"{c} DESC NULLS LAST" for c in ["loaded_at"] + RAW_COLUMNS)

# cur: the current delivery of each event id.
CURRENT = f"""cur AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY {_ORDER}) AS _rn FROM raw_events
  ) WHERE _rn = 1)"""

_PRIO = ", ".join(f"('{a}', {i + 1})" for i, a in enumerate(AGENT_PRIORITY))

# cc, sc: dictionaries with the later line winning; sec_agent: agent code of each sector list.
LOOKUPS = f"""cc AS (SELECT country, arg_max(iso, line_no) AS iso, arg_max(cow, line_no) AS cow
         FROM country_codes GROUP BY country),
sc AS (SELECT phrase, arg_max(agent, line_no) AS agent FROM sector_codes GROUP BY phrase),
prio AS (SELECT * FROM (VALUES {_PRIO}) t(agent, r)),
sec_list AS (SELECT DISTINCT s FROM (SELECT source_sectors AS s FROM raw_events
             UNION ALL SELECT target_sectors FROM raw_events) WHERE s IS NOT NULL),
sec_ph AS (SELECT s, unnest(string_split(s, ',')) AS ph FROM sec_list),
sec_rank AS (SELECT sec_ph.s, min(prio.r) AS r FROM sec_ph LEFT JOIN sc ON sc.phrase = sec_ph.ph
             LEFT JOIN prio ON prio.agent = sc.agent GROUP BY sec_ph.s),
sec_agent AS (SELECT sec_rank.s, coalesce(prio.agent, 'OTH') AS agent FROM sec_rank
              LEFT JOIN prio ON prio.r = sec_rank.r)"""


def events_cte(source: str = "cur", name: str = "ev", attributed_labels: bool = True,
               dated: bool = True, coded: bool = False) -> str:
    """An events CTE with date, goldstein, alt_src, alt_tgt (and codes when ``coded``)."""
    if attributed_labels:
        labels = (f"{attributed('e.source_name', 'e.source_country')} AS alt_src, "
                  f"{attributed('e.target_name', 'e.target_country')} AS alt_tgt")
    else:
        labels = f"{label('e.source_name')} AS alt_src, {label('e.target_name')} AS alt_tgt"
    codes = joins = ""
    if coded:
        codes = (", coalesce(c1.iso, '---') AS iso_src, coalesce(c1.cow, 0) AS cow_src, "
                 "coalesce(a1.agent, 'OTH') AS agent_src, coalesce(c2.iso, '---') AS iso_tgt, "
                 "coalesce(c2.cow, 0) AS cow_tgt, coalesce(a2.agent, 'OTH') AS agent_tgt")
        joins = (" LEFT JOIN cc c1 ON c1.country = e.source_country LEFT JOIN cc c2 ON c2.country = e.target_country"
                 " LEFT JOIN sec_agent a1 ON a1.s = e.source_sectors"
                 " LEFT JOIN sec_agent a2 ON a2.s = e.target_sectors")
    where = f" WHERE {parsed_date('e.event_date')} IS NOT NULL" if dated else ""
    return (f"{name} AS (SELECT e.*, {parsed_date('e.event_date')} AS date, {score('e.intensity')} AS goldstein, "
            f"{quad('e.cameo_code')} AS quad, {labels}{codes} FROM {source} e{joins}{where})")
