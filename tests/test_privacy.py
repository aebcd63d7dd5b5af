"""Erasure of departed users against SQL, and what a repeated run finds."""

from __future__ import annotations

import os

import pytest

from eventflow.operators.erasure import erase
from eventflow.plans.privacy import departed_user_erasure
from eventflow.plans.privacy_sql import DEPARTED_USER_ERASURE_SQL
from tests.compare import assert_same, duck
from tests.conftest import data_root


@pytest.mark.parametrize("which", ["odd", "sf0.001"])
def test_matches_sql_and_a_second_run_erases_nothing(spark, which, tmp_path):
    tables = os.path.join(data_root(), which)
    first = departed_user_erasure(spark, tables, out_dir=str(tmp_path / "first"))
    assert_same(first, duck(tables), DEPARTED_USER_ERASURE_SQL)
    again = departed_user_erasure(spark, tables, stores_dir=str(tmp_path / "first"), out_dir=str(tmp_path / "second")).collect()
    assert [r["erased_rows"] for r in again] == [0, 0, 0]
    assert {r["table_name"]: r["kept_rows"] for r in again} == {r["table_name"]: r["kept_rows"] for r in first.collect()}


def test_who_is_erased(spark, tmp_path):
    events = [(1, " a"), (1, " a"), (2, "A"), (3, None), (None, "a "), (4, "b"), (5, "a\t")]
    stores = {
        "web_events": spark.createDataFrame(events, "event_id long, user_id string"),
        "page_views": spark.createDataFrame([(1, "x"), (2, "x"), (None, "x"), (9, "x")], "event_id long, key string"),
        "session_history": spark.createDataFrame([], "user_id string, erased int"),
    }
    departed = spark.createDataFrame([("a",), ("a ",), (None,)], "user_id string")
    found = {r["table_name"]: (r["erased_rows"], r["kept_rows"]) for r in erase(stores, departed, str(tmp_path / "out")).collect()}
    assert found == {"web_events": (3, 4), "page_views": (1, 3), "session_history": (0, 0)}
    assert spark.read.parquet(str(tmp_path / "out" / "page_views.parquet")).columns == ["event_id", "key"]
