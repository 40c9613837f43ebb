"""A plain Python model of the feed's coding and name resolution, row by row, for checking
the Spark jobs on small tables (read with pyarrow)."""

from __future__ import annotations

import datetime as dt
import re

import pyarrow.parquet as pq

from tiegraph.functions.coding import AGENT_PRIORITY
from tiegraph.plans import jobs

HOME, HOME_COW = "Zarvona", 512
GENERIC = set(jobs.YEARLY.generic_labels)
INNER = re.compile(r"\(([^()]+)\)")
DATE = re.compile(r"[0-9]{4,}-[0-9]{1,2}-[0-9]{1,2}")


def rows(root, name):
    return pq.read_table(f"{root}/{name}.parquet").to_pylist()


def order_key(r, cols):
    return tuple((r[c] is not None, r[c]) for c in ["loaded_at"] + cols)


def parse_day(text):
    if text is None or not DATE.fullmatch(text):
        return None
    y, m, d = (int(x) for x in text.split("-"))
    try:
        return dt.date(y, m, d)
    except ValueError:
        return None


def parse_score(text):
    try:
        return float(text)
    except (TypeError, ValueError):
        return None


def label_of(name):
    if name is None:
        return None
    m = INNER.search(name)
    return m.group(1) if m else name


def matches(rule, label, name, day):
    return ((rule["match_label"] is None or rule["match_label"] == label)
            and (rule["match_name"] is None or rule["match_name"] == name)
            and (rule["date_from"] is None or (day is not None and day >= rule["date_from"]))
            and (rule["date_to"] is None or (day is not None and day <= rule["date_to"])))


def context(root):
    """The current deliveries and the coding and resolution steps over one table folder."""
    raw = rows(root, "raw_events")
    cols = list(raw[0].keys())
    current = {}
    for r in raw:
        k = r["event_id"]
        if k not in current or order_key(r, cols) > order_key(current[k], cols):
            current[k] = r
    countries, sectors = {}, {}
    for r in sorted(rows(root, "country_codes"), key=lambda r: r["line_no"]):
        countries[r["country"]] = (r["iso"], r["cow"])
    for r in sorted(rows(root, "sector_codes"), key=lambda r: r["line_no"]):
        sectors[r["phrase"]] = r["agent"]
    rank = {a: i for i, a in enumerate(AGENT_PRIORITY)}

    def agent(text):
        if text is None:
            return "OTH"
        found = [rank[sectors[p]] for p in text.split(",") if p in sectors and sectors[p] in rank]
        return AGENT_PRIORITY[min(found)] if found else "OTH"

    def cow(country):
        return countries.get(country, ("---", 0))[1]

    open_start, open_end = dt.date(1995, 1, 1), dt.date(2014, 12, 31)
    members = {}
    for r in sorted(rows(root, "actor_memberships"), key=lambda r: r["line_no"]):
        if r["actor_type"] != "Individual":
            continue
        start = open_start if r["start_date"] == "beginning of time" else parse_strict(r["start_date"])
        end = open_end if r["end_date"] == "end of time" else parse_strict(r["end_date"])
        members.setdefault(r["actor"], []).append((start, end, r["affiliation"]))
    rules = sorted(rows(root, "label_rules"), key=lambda r: r["rule_seq"])
    exclusions = rows(root, "actor_exclusions")

    def resolve(ev, role, steps, grouped=True):
        name, alt, ag, cw, country = jobs.ROLE_COLUMNS[role]
        out = []
        for e in ev:
            spans = [g for s, t, g in members.get(e[name], []) if None not in (s, t, g)
                     and s <= e["date"] <= t]
            for g in spans if spans and grouped else [e[alt]]:
                lab, dropped = g, False
                for step in steps:
                    if step == "revert" and lab in GENERIC:
                        lab = e[name]
                    elif step == "collapse" and e[ag] == "GOV" and e[cw] != HOME_COW and e[country] is not None:
                        lab = "Government of " + e[country]
                    elif step == "named":
                        dropped |= lab is None or lab == "Unattributed"
                    elif step == "named_both":
                        other = e["label_src"] if role == "tgt" else e["alt_tgt"]
                        dropped |= lab is None or lab == "Unattributed" or other is None or other == "Unattributed"
                    elif step == "exclude":
                        dropped |= any(x["role"] == role and matches(x, lab, e[name], e["date"]) for x in exclusions)
                    elif step == "rules":
                        for rule in rules:
                            if rule["role"] == role and matches(rule, lab, e[name], e["date"]):
                                lab = rule["new_label"]
                    if dropped:
                        break
                if dropped:
                    continue
                for part in (lab.split("; ") if lab is not None else [None]):
                    if "split" in steps and part in (None, "Unattributed"):
                        continue
                    out.append(dict(e, **{f"label_{role}": part}))
        return out

    return current, agent, cow, resolve


def coded_events(current, agent, cow):
    out = []
    for e in current.values():
        day = parse_day(e["event_date"])
        if day is None:
            continue
        ev = dict(e, date=day, goldstein=parse_score(e["intensity"]), agent_src=agent(e["source_sectors"]),
                  agent_tgt=agent(e["target_sectors"]), cow_src=cow(e["source_country"]),
                  cow_tgt=cow(e["target_country"]))
        for role, name, country in (("src", "source_name", "source_country"), ("tgt", "target_name", "target_country")):
            lab = label_of(e[name])
            ev[f"alt_{role}"] = "Unattributed" if lab is not None and lab == e[country] else lab
        ev["gov_score"] = ev["goldstein"] if ev["cow_tgt"] == HOME_COW and ev["agent_tgt"] == "GOV" else None
        out.append(ev)
    return out


def parse_strict(text):
    if text is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        return None
    try:
        return dt.date.fromisoformat(text)
    except ValueError:
        return None
