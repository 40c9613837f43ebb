"""Plan checks: no Python in the hot path, no pairs of all rows, and filters and columns
pushed into the scan."""

from __future__ import annotations

import contextlib
import io

import pytest

from tiegraph.plans import feed_jobs, jobs, resolution, selection

QUERIES = [
    selection.yearly_cooperation_edges, selection.dedupe_event_reports, selection.opposed_actor_filter,
    selection.number_events, selection.actor_ids_by_first_appearance, resolution.enrich_events,
    resolution.active_group_lists, resolution.resolve_source_actors,
    
    feed_jobs.events_in_conflict_months, feed_jobs.sector_shares, feed_jobs.code_raw_events,
]

BANNED = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "PythonUDF"]


def physical_plan(df) -> str:
    """The physical plan as ``explain`` prints it."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


@pytest.mark.parametrize("query", QUERIES, ids=lambda q: q.__name__)
def test_no_python_or_all_pairs(spark, small_dir, query):
    plan = physical_plan(query(spark, small_dir))
    for word in BANNED:
        assert word not in plan, f"{word} in plan of {query.__name__}"


def test_network_job_has_no_all_pairs(spark, small_dir, tmp_path):
    plan = physical_plan(jobs.period_network(spark, small_dir, jobs.YEARLY, output=str(tmp_path / "net")))
    for word in BANNED:
        assert word not in plan


def test_dictionary_coding_needs_no_join(spark, small_dir):
    plan = physical_plan(feed_jobs.drop_uncoded_events(spark, small_dir))
    assert "Join" not in plan and "Exchange" not in plan


def test_filters_reach_the_scan(spark, small_dir):
    plan = physical_plan(selection.hostile_events_toward_government(spark, small_dir))
    assert "FileScan parquet" in plan
    scan = physical_plan(feed_jobs.conflict_country_months(spark, small_dir))
    assert "PushedFilters: [IsNotNull(gwno_loc)]" in scan
    assert "ReadSchema: struct<conflict_id:bigint,gwno_loc:int,year:int,intensity:int,start_date:date," \
           "episode_end:date>" in scan


def test_dedupe_is_a_group_limit(spark, small_dir):
    plan = physical_plan(selection.dedupe_event_reports(spark, small_dir))
    assert "WindowGroupLimit" in plan
