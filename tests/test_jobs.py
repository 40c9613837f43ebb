"""Whole network jobs on the small tables: every output is written and holds together."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from tiegraph.plans import jobs


@pytest.fixture(scope="module")
def out_root():
    return tempfile.mkdtemp(prefix="jobs-")


def test_yearly_network_tables_agree(spark, mid_dir, out_root):
    base = f"{out_root}/yearly"
    edges = jobs.period_network(spark, mid_dir, jobs.YEARLY, output=base)
    assert edges.count() > 0
    assert edges.where(~(F.col("mean_gold") > 0)).count() == 0
    ids = spark.read.parquet(f"{base}/ids")
    n = ids.count()
    assert sorted(r.id for r in ids.collect()) == list(range(1, n + 1))
    assert ids.select("actor").distinct().count() == n
    nodes = spark.read.parquet(f"{base}/nodes")
    assert nodes.where(F.col("start") > F.col("end")).count() == 0
    # Every edge joins two numbered actors, and its source is a node.
    assert edges.join(ids, edges["srcnum"] == ids["id"], "left_anti").count() == 0
    assert edges.join(ids, edges["tgtnum"] == ids["id"], "left_anti").count() == 0
    assert edges.join(nodes, "srcnum", "left_anti").count() == 0
    hostile = spark.read.parquet(f"{base}/hostile_events")
    assert hostile.where(~(F.col("gov_score") < 0)).count() == 0
    assert edges.where(F.col("label_src") == F.col("label_tgt")).count() == 0


def test_wave_network_periods(spark, small_dir, out_root):
    edges = jobs.period_network(spark, small_dir, jobs.WAVES, output=f"{out_root}/waves")
    periods = {r.period for r in edges.select("period").distinct().collect()}
    assert periods and periods <= {0, 1, 2, 3, 4}


def test_monthly_network_members_only(spark, mid_dir, out_root):
    base = f"{out_root}/monthly"
    edges = jobs.monthly_membership_network(spark, mid_dir, output=base)
    members = spark.read.parquet(f"{base}/members")
    assert members.where(~(F.col("gov_gold") < 0)).count() == 0
    for end in ("label_src", "label_tgt"):
        m = members.select(F.col("label_src").alias(end), "ym")
        assert edges.join(m, [end, "ym"], "left_anti").count() == 0
    assert edges.where(F.col("label_src") == F.col("label_tgt")).count() == 0


def test_event_network_is_deduplicated(spark, small_dir, out_root):
    base = f"{out_root}/events"
    edges = jobs.actor_event_network(spark, small_dir, output=base)
    assert edges.count() > 0
    keys = ["label_src", "label_tgt", "date", "cameo_code"]
    assert edges.groupBy(*keys).count().where("count > 1").count() == 0
    summary = spark.read.parquet(f"{base}/actor_summary")
    assert summary.where(F.col("min_gold") > F.col("max_gold")).count() == 0


def test_dynamic_network_density_bounds(spark, mid_dir, out_root):
    base = f"{out_root}/dynamic"
    series = jobs.dynamic_network(spark, mid_dir, output=base).collect()
    assert len(series) == 47
    for r in series:
        assert r.density is None or 0.0 <= r.density <= 1.0
        assert (r.density is None) == (r.n_nodes < 2)
    spells = spark.read.parquet(f"{base}/node_spells")
    assert spells.where(F.col("onset") > F.col("last")).count() == 0
    assert spells.count() >= spells.select("actor").distinct().count()


def test_job_reads_maintained_current_table(spark, small_dir, out_root):
    from tiegraph.operators.deliveries import current_deliveries
    from tiegraph.sources.tables import read_raw_events
    current = f"{out_root}/current"
    current_deliveries(read_raw_events(spark, small_dir)).write.parquet(current)
    plain = jobs.period_network(spark, small_dir, jobs.YEARLY, output=f"{out_root}/plain")
    reused = jobs.period_network(spark, small_dir, jobs.YEARLY, output=f"{out_root}/reused", current=current)
    assert plain.count() == reused.count() > 0
    assert plain.exceptAll(reused).count() == 0


def test_selecting_actors_leaves_events_where_they_lie(spark):
    # Made-up events: a domestic actor, a hostile foreign one, and a friendly foreign one.
    ev = spark.createDataFrame([(1, "Alpha Front", 512, 1.0, None), (2, "Beta League", 513, -9.0, -9.0),
                                (3, "Gamma Union", 513, 8.0, 8.0)],
                               "event_id long, label_src string, cow_src int, goldstein double, gov_score double")
    kept = jobs.select_actors(ev, jobs.YEARLY)
    assert "Exchange hashpartitioning" not in kept._jdf.queryExecution().executedPlan().toString()
    assert sorted(r.event_id for r in kept.collect()) == [1, 2]
