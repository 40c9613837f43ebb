"""Queries whose result is not fixed to the row: approximate answers within their stated
error, an export that melts back to its input, and source resolution against a model."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from tests.oracle import duckdb_frame
from tests.models import coded_events, context
from tiegraph.plans import feed_jobs, resolution
from tiegraph.plans import sql_parts as q


def test_active_actor_estimate_within_five_percent(spark, mid_dir):
    got = {r.ym: (r.n_actors_est, r.n_events) for r in feed_jobs.approx_active_actors_by_month(spark, mid_dir).collect()}
    want = duckdb_frame(mid_dir, f"""
        WITH {q.events_cte(source='raw_events')}
        SELECT date_trunc('month', date)::DATE AS ym, count(DISTINCT alt_src) AS n, count(*) AS e FROM ev
        WHERE alt_src IS NOT NULL AND alt_src <> 'Unattributed' GROUP BY 1""")
    assert len(got) == len(want)
    for r in want.itertuples():
        est, events = got[r.ym.date()]
        assert events == r.e
        assert abs(est - r.n) <= 0.05 * r.n


def test_median_estimate_rank_within_one_percent(spark, mid_dir):
    got = {r.alt_src: (r.n_scores, r.approx_median) for r in feed_jobs.approx_actor_median_scores(spark, mid_dir).collect()}
    scores = duckdb_frame(mid_dir, f"""
        WITH {q.CURRENT}, {q.events_cte(dated=False, attributed_labels=False)}
        SELECT alt_src, list(goldstein ORDER BY goldstein) AS s FROM ev
        WHERE alt_src IS NOT NULL AND goldstein IS NOT NULL GROUP BY 1""")
    assert len(got) == len(scores)
    for r in scores.itertuples():
        values = list(r.s)
        n, est = got[r.alt_src]
        assert n == len(values)
        middle = math.ceil(n / 2)
        slack = max(1, 0.01 * n)
        ranks = [i for i, v in enumerate(values, 1) if v == est]
        assert ranks and min(abs(i - middle) for i in ranks) <= slack


def test_wide_export_melts_back(spark, mid_dir):
    long = resolution.load_memberships(spark, mid_dir)
    wide = resolution.wide_membership_export(spark, mid_dir)
    top = long.agg(F.max("num")).first()[0]
    melted = wide.select("actor", F.inline(F.array(*[
        F.struct(F.lit(n).alias("num"), F.col(f"group_{n}").alias("affiliation"),
                 F.col(f"start_{n}").alias("start_date"), F.col(f"end_{n}").alias("end_date"))
        for n in range(1, top + 1)])))
    present = long.select("actor", "num").distinct()
    melted = melted.join(present, ["actor", "num"], "left_semi")
    want = long.select("actor", "num", "affiliation", "start_date", "end_date")
    assert wide.count() == long.select("actor").distinct().count()
    assert melted.exceptAll(want).count() == 0 and want.exceptAll(melted).count() == 0


def test_source_resolution_matches_model(spark, odd_dir, small_dir):
    for root in (small_dir, odd_dir):
        current, agent, cow, resolve = context(root)
        events = coded_events(current, agent, cow)
        want = sorted(((r["event_id"], r["label_src"]) for r in resolve(events, "src", ("rules", "exclude"))),
                      key=lambda t: (t[0], t[1] is None, t[1] or ""))
        got = sorted(((r.event_id, r.label) for r in resolution.resolve_source_actors(spark, root).collect()),
                     key=lambda t: (t[0], t[1] is None, t[1] or ""))
        assert got == want
