"""Generated connector settings and SQL statements."""

from __future__ import annotations

from pyspark.sql import functions as F

from eventflow.config import s3a_settings, use_utc
from eventflow.sinks.jdbc import merge_sql


def test_s3a_settings_from_environment():
    # Made-up credentials for the test.
    env = {"AWS_ACCESS_KEY_ID": "AKIAEXAMPLE", "AWS_SECRET_ACCESS_KEY": "not-a-real-secret", "AWS_REGION": "eu-west-1"}
    out = s3a_settings(env)
    assert out["spark.hadoop.fs.s3a.access.key"] == "AKIAEXAMPLE"
    assert out["spark.hadoop.fs.s3a.secret.key"] == "not-a-real-secret"
    assert out["spark.hadoop.fs.s3a.endpoint.region"] == "eu-west-1"
    assert "spark.hadoop.fs.s3a.session.token" not in out
    assert s3a_settings({}) == {"spark.hadoop.fs.s3a.impl": "org.apache.hadoop.fs.s3a.S3AFileSystem"}


def test_default_region():
    assert s3a_settings({"AWS_DEFAULT_REGION": "us-east-2"})["spark.hadoop.fs.s3a.endpoint.region"] == "us-east-2"


def test_mysql_upsert_assigns_values():
    (sql,) = merge_sql("mysql", "t", "s", ["k"], ["v"], created="created_at", updated="updated_at")
    assert sql.startswith("INSERT INTO t (key_hash, k, v, created_at, updated_at) SELECT s.key_hash, s.k, s.v, NOW(6), NOW(6) FROM s s")
    assert "ON DUPLICATE KEY UPDATE v = VALUES(v), updated_at = GREATEST(NOW(6), created_at)" in sql


def test_tasks_are_merged_up_to_a_bounded_size(spark):
    use_utc(spark)
    # Merge as far as the size allows, whatever the number of cores.
    setting = "spark.sql.adaptive.coalescePartitions.parallelismFirst"
    spark.conf.set(setting, "false")
    try:
        rows = spark.range(5_000_000).select(F.xxhash64("id").alias("x")).distinct()
        assert rows.rdd.getNumPartitions() > 1
    finally:
        spark.conf.unset(setting)
