"""Session settings and scratch locations shared by all jobs."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every eventflow job relies on.  Times are read, bucketed and
# formatted in UTC; AQE re-plans shuffles and splits skewed join partitions.
# Partition overwrites are requested per write, not for the whole session.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Times and ids take up to 25 times as much memory in a sort as in a compressed
    # shuffle, so tasks are merged only up to this size, however much there is to read.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    # A payload may repeat a field that is ignored anyway.
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def use_utc(spark: SparkSession) -> SparkSession:
    """Apply :data:`SESSION_SETTINGS` to ``spark`` and return it."""
    for key, value in SESSION_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir``, or else the context's checkpoint folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under :func:`shared_dir` for one run of a job."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def s3a_settings(environ: dict | None = None) -> dict:
    """Hadoop S3A settings for reading and writing ``s3a://`` paths.

    Credentials and region come from the standard AWS environment variables
    (``AWS_ACCESS_KEY_ID``, ``AWS_SECRET_ACCESS_KEY``, optional
    ``AWS_SESSION_TOKEN``, ``AWS_REGION`` or else ``AWS_DEFAULT_REGION``); settings whose variable is unset
    are left out, so the S3A default credential chain applies.  Pass the
    result to ``SparkSession.builder.config(map=...)``; the hadoop-aws
    package must be on the classpath.
    """
    import os

    env = os.environ if environ is None else environ
    out = {"spark.hadoop.fs.s3a.impl": "org.apache.hadoop.fs.s3a.S3AFileSystem"}
    pairs = {
        "AWS_ACCESS_KEY_ID": "spark.hadoop.fs.s3a.access.key",
        "AWS_SECRET_ACCESS_KEY": "spark.hadoop.fs.s3a.secret.key",
        "AWS_SESSION_TOKEN": "spark.hadoop.fs.s3a.session.token",
        "AWS_REGION": "spark.hadoop.fs.s3a.endpoint.region",
    }
    for var, key in pairs.items():
        if env.get(var):
            out[key] = env[var]
    if not env.get("AWS_REGION") and env.get("AWS_DEFAULT_REGION"):
        out[pairs["AWS_REGION"]] = env["AWS_DEFAULT_REGION"]
    if env.get("AWS_SESSION_TOKEN"):
        out["spark.hadoop.fs.s3a.aws.credentials.provider"] = (
            "org.apache.hadoop.fs.s3a.TemporaryAWSCredentialsProvider"
        )
    return out
