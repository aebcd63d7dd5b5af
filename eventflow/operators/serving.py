"""Reports over the per-minute totals serving table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_windows(totals: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` rows with the latest window start (then user, then type), ranked from 1."""
    order = [F.col("window_start").desc(), F.col("user_id").asc(), F.col("event_type").asc()]
    top = totals.orderBy(*order).limit(n)
    # ``top`` holds at most n rows, so numbering them in one partition is cheap.
    rank = F.row_number().over(Window.orderBy(*order)).cast("int")
    return top.select(rank.alias("rank"), *totals.columns)


def hourly_rollup(totals: DataFrame) -> DataFrame:
    """Minute totals rolled up to (hour, device, type), with 64-bit sums."""
    return totals.groupBy(
        F.date_trunc("hour", "window_start").alias("hour_start"), "user_id", "event_type"
    ).agg(
        F.sum(F.col("total_value").cast("bigint")).alias("total_value"),
        F.sum(F.col("event_count").cast("bigint")).alias("event_count"),
        F.count(F.lit(1)).alias("windows"),
    )


def top_k_per_group(
    rows: DataFrame,
    group: list[str],
    order: list[Column],
    k: int,
    salt_column: str,
    salt_buckets: int = 64,
) -> DataFrame:
    """The first ``k`` rows per ``group`` in ``order``, with a ``rank`` column.

    Two rounds: rows are ranked within (group, hash(salt_column) mod
    ``salt_buckets``) and only each bucket's first ``k`` survive, then the
    survivors (at most ``k * salt_buckets`` per group) are ranked per group.
    A group with very many rows is so spread over ``salt_buckets`` tasks.
    """
    salt = F.pmod(F.xxhash64(F.col(salt_column)), F.lit(salt_buckets))
    salted = rows.withColumn("_salt", salt)
    first = Window.partitionBy(*group, "_salt").orderBy(*order)
    kept = salted.withColumn("_r", F.row_number().over(first)).where(F.col("_r") <= k).drop("_r", "_salt")
    final = Window.partitionBy(*group).orderBy(*order)
    return kept.withColumn("rank", F.row_number().over(final).cast("int")).where(F.col("rank") <= k)


def top_devices_daily(totals: DataFrame, k: int = 3) -> DataFrame:
    """Per UTC day, the ``k`` devices with the largest summed total value."""
    daily = totals.groupBy(F.to_date("window_start").alias("day"), "user_id").agg(
        F.sum(F.col("total_value").cast("bigint")).alias("total_value"),
        F.sum(F.col("event_count").cast("bigint")).alias("events"),
    )
    order = [F.col("total_value").desc(), F.col("user_id").asc()]
    ranked = top_k_per_group(daily, ["day"], order, k, salt_column="user_id")
    return ranked.select("day", "rank", "user_id", "total_value", "events")
