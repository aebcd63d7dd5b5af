"""Jobs over the click log (``web_events``) and the pages of its events (``page_views``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventflow.operators import pages as P
from eventflow.plans.clicks import valid_clicks
from eventflow.sources.tables import read_table

OWN_HOST = "www.shop.example"


def viewed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.page_views(valid_clicks(spark, tables_dir), read_table(spark, tables_dir, "page_views"))


def purchase_attribution(spark: SparkSession, tables_dir: str, own_host: str = OWN_HOST) -> DataFrame:
    """The outside site that last referred the buyer of each purchase."""
    return P.purchase_sources(valid_clicks(spark, tables_dir), read_table(spark, tables_dir, "page_views"), own_host)


def page_flow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where visitors go next from each page of the site, and how often they leave."""
    return P.page_flow(viewed(spark, tables_dir))


def related_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each page, the ten pages most closely tied to it by being viewed in the same sessions."""
    return P.related_pages(viewed(spark, tables_dir))
