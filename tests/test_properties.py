"""Properties checked on many random cases at once, against plain Python models."""

from __future__ import annotations

import datetime as dt
import random
from tiegraph.operators.dedupe import keep_first

CAP = 60  # month index of the cap in these cases


def month(i: int) -> dt.date:
    return dt.date(1995 + (i - 1) // 12, (i - 1) % 12 + 1, 1)


def spine_model(obs: dict[int, float | None], max_age: int = 24, cap: int = CAP) -> dict[int, tuple]:
    """Every month from the first observation to the cap, with the latest non-null score at
    most ``max_age`` months old: the dense month spine, filled forward and expired."""
    out = {}
    first = min(obs)
    last_seen = None
    for m in range(first, cap + 1):
        if obs.get(m) is not None:
            last_seen = m
        if last_seen is not None and m - last_seen <= max_age:
            out[m] = (obs[last_seen], last_seen)
    return out


def month_index_py(d: dt.date) -> int:
    return (d.year - 1995) * 12 + d.month


def test_dedupe_ignores_partitioning(spark):
    rng = random.Random(2)
    rows = [(i, rng.choice("ABC"), rng.choice("ABC"), rng.randint(1, 5)) for i in range(400)]
    df = spark.createDataFrame(rows, "event_id int, s string, t string, d int")
    want = sorted(keep_first(df, ["s", "t", "d"]).collect())
    for parts in (1, 7, 32):
        assert sorted(keep_first(df.repartition(parts), ["s", "t", "d"]).collect()) == want
