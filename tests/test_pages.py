"""Page jobs against the direct SQL statement of each result, and by hand where rules meet."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from eventflow.operators import pages as operators
from eventflow.plans import pages as P
from eventflow.plans import pages_sql as Q
from tests.compare import assert_same, duck
from tests.conftest import data_root

CASES = [
    (P.purchase_attribution, Q.PURCHASE_ATTRIBUTION_SQL),
    (P.page_flow, Q.PAGE_FLOW_SQL),
    (P.related_pages, Q.RELATED_PAGES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["odd", "sf0.001"])
def test_matches_sql(spark, job, sql, which):
    tables = os.path.join(data_root(), which)
    assert_same(job(spark, tables), duck(tables), sql)


def test_sessions_with_many_pages_are_cut_into_blocks(spark, tiny_dir, monkeypatch):
    monkeypatch.setattr(operators, "BLOCK", 3)
    assert_same(P.related_pages(spark, tiny_dir), duck(tiny_dir), Q.RELATED_PAGES_SQL)


def test_busy_user_is_not_sorted_as_a_whole(spark, tiny_dir):
    plan = P.purchase_attribution(spark, tiny_dir)._jdf.queryExecution().executedPlan().toString()
    over_events = [line for line in plan.splitlines() if "Sort [" in line and "event_time" in line]
    assert over_events and all("_bucket" in line for line in over_events)


def test_referral_rules(spark):
    day = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    at = lambda hours: day + dt.timedelta(hours=hours)
    events = [
        (1, "a", "view", at(0)), (2, "a", "purchase", at(30)), (3, "a", "purchase", at(31)), (4, "a", "purchase", at(31)),
        (4, "a", "purchase", at(31)), (5, "b", "purchase", at(1)), (6, "a ", "purchase", at(2)), (7, "a", None, at(40)),
        (8, "a", "purchase", at(41)),
    ]
    pages = [
        (1, "/", "https://Seek.Example:80/x"), (3, "/", "android-app://mail"), (5, None, "about:blank"), (6, "/", "https://"),
        (7, None, "http://late.example?q"), (8, "/", "https://shop.example/"), (9, "/", "http://no.event"),
    ]
    found = operators.purchase_sources(
        spark.createDataFrame(events, "event_id long, user_id string, event_type string, event_time timestamp"),
        spark.createDataFrame(pages, "event_id long, page string, referrer string"), "shop.example",
    )
    assert {(r["event_id"], r["source"]) for r in found.collect()} == {
        (2, "seek.example"), (3, "mail"), (4, "mail"), (5, None), (6, None), (8, "late.example"),
    }
    assert found.count() == 6
