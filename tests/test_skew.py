"""Hot keys: one source name holds a third of all rows and one group of copies another
third. Results must stay whole and equal to the SQL statement of each result. All rows are
made up for the test."""

from __future__ import annotations

import random

import pytest

from tests.feeds import feed_row, table_folder
from tests.oracle import assert_same
from tiegraph.plans import resolution, selection
from tiegraph.plans.inputs import Feed


@pytest.fixture(scope="module")
def skewed(spark):
    rng = random.Random(4)
    rows = []
    for i in range(300):
        kind = i % 3
        if kind == 0:
            src, tgt = "Militant (Hot Front)", rng.choice(["Beta League", "Gamma Union", "Person A"])
            day = f"2001-{rng.randint(1, 12)}-{rng.randint(1, 28)}"
        elif kind == 1:
            src, tgt, day = "Person A", "Beta League", "2002-05-05"
        else:
            src, tgt = rng.choice(["Gamma Union", "Delta Party", "Person B"]), "Militant (Hot Front)"
            day = f"2003-{rng.randint(1, 12)}-{rng.randint(1, 28)}"
        score = rng.choice(["-6.5", "-2", "1.5", "4", "N/A"]) if kind != 1 else "2.5"
        rows.append(feed_row(1000 + i, day, src, tgt, score, (2004, 1, 1 + i % 28), cameo="042"))
    rows += rows[:40]
    memberships = [("Person A", f"Group {k}", "beginning of time", "end of time") for k in range(30)]
    memberships += [("Person B", "Group X", "2003-01-01", "2003-06-30")]
    return table_folder(spark, rows, memberships)


@pytest.mark.parametrize("query", ["yearly_cooperation_edges", "dedupe_event_reports", "actor_score_summary",
                                   "opposed_actor_filter", "actor_ids_by_first_appearance", "number_events"])
def test_selection_queries_stay_whole(spark, skewed, query):
    assert_same(getattr(selection, query)(spark, skewed), skewed, getattr(selection, f"{query.upper()}_SQL"))


def test_groups_stay_whole(spark, skewed):
    assert_same(resolution.active_group_lists(spark, skewed), skewed, resolution.ACTIVE_GROUP_LISTS_SQL)
