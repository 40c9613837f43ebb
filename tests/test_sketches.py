"""Moving medians from monthly sketches against the scores themselves. All rows are made up."""

from __future__ import annotations

import datetime as dt
import random

from tiegraph.operators.sketches import moving_median, score_sketches


def test_moving_median_is_near_the_middle(spark):
    rng = random.Random(2)
    months = [dt.date(2000 + i // 12, i % 12 + 1, 1) for i in range(0, 40, 3)]
    rows = [("busy", m, float(rng.randrange(1000))) for m in months for _ in range(700)]
    rows += [("calm", months[0], 1.5), ("calm", months[9], -2.0), ("calm", months[3], None)]
    events = spark.createDataFrame(rows, "actor string, ym date, score double")
    got = moving_median(score_sketches(events, ["actor"], "score"), ["actor"], months=24).collect()
    assert {(r.actor, r.ym) for r in got} == {(a, m) for a, m, s in rows if s is not None}
    for r in got:
        age = lambda m: 12 * (r.ym.year - m.year) + r.ym.month - m.month
        scores = sorted(s for a, m, s in rows if a == r.actor and s is not None and 0 <= age(m) < 24)
        places = [i for i, s in enumerate(scores, 1) if s == r.approx_median]
        middle = -(-len(scores) // 2)
        assert r.n_scores == len(scores)
        assert min(abs(i - middle) for i in places) <= max(1, len(scores) / 100)
