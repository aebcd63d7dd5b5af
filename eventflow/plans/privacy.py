"""Privacy jobs over the website's stores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventflow.config import run_dir, use_utc
from eventflow.operators.erasure import erase
from eventflow.sources.tables import read_table, table_path

STORES = ("web_events", "page_views", "session_history")


def departed_user_erasure(spark: SparkSession, tables_dir: str, stores_dir: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Erase all that the website's stores hold about users who have left, and count what went and what stayed.

    The stores are read from ``stores_dir``, by default ``tables_dir``, and
    written without those users to ``out_dir``, by default a new run folder.
    """
    use_utc(spark)
    departed = read_table(spark, tables_dir, "user_outcomes").where("churned = 1")
    stores = {name: spark.read.parquet(table_path(stores_dir or tables_dir, name)) for name in STORES}
    return erase(stores, departed, out_dir or run_dir(spark, "erasure"))
