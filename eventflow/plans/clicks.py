"""Jobs over the raw click log (``web_events``).

The click log is dirty: repeated deliveries, late rows, null or padded user
ids, malformed times.  Basic queries (filter, count, preview) read it as it
is; session jobs first drop rows that :mod:`eventflow.operators.validate`
rejects.  User ids and event types are compared exactly throughout.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventflow.config import run_dir, use_utc
from eventflow.operators import session_reports as reports
from eventflow.operators import sessions as S
from eventflow.operators.validate import quarantine_split, valid_events
from eventflow.sources.tables import WEB_EVENTS_SCHEMA, read_table

KEY, TIME, KIND = "user_id", "event_time", "event_type"
QUARANTINE_SCHEMA = T.StructType(WEB_EVENTS_SCHEMA.fields + [T.StructField("reason", T.StringType())])
CLICK = "click"


def click_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, "web_events")


def clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose event type is exactly ``click``, all columns, repeats kept."""
    return click_log(spark, tables_dir).where(F.col(KIND) == CLICK)


def click_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The user id of every click row (filter first, then project)."""
    return clicks(spark, tables_dir).select(KEY)


def click_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of click rows, repeats counted each time."""
    return clicks(spark, tables_dir).agg(F.count(F.lit(1)).alias("clicks"))


def count_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per exact event type, null forming one group."""
    return click_log(spark, tables_dir).groupBy(KIND).count()


# Per-type row count over the registered view ``web_events``.
COUNT_BY_TYPE_SQL = """
SELECT event_type, count(*) AS cnt
FROM web_events
GROUP BY event_type
"""


def count_by_type_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    """:func:`count_by_type` written as SQL over a temporary view."""
    click_log(spark, tables_dir).createOrReplaceTempView("web_events")
    return spark.sql(COUNT_BY_TYPE_SQL)


def first_clicks(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """Preview: the first ``n`` click rows by event id, numbered from 1."""
    top = clicks(spark, tables_dir).orderBy(F.col("event_id").asc()).limit(n)
    rank = F.row_number().over(Window.orderBy(F.col("event_id").asc()))
    return top.select(rank.cast("int").alias("n"), "event_id", KEY, KIND, TIME)


def doubled_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row's event id and the id times two, as a JVM-side expression."""
    ids = click_log(spark, tables_dir).select("event_id")
    return ids.withColumn("doubled", (F.col("event_id") * F.lit(2)).cast("bigint"))


def event_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The event type field of every row."""
    return click_log(spark, tables_dir).select(KIND)


def partition_profile(spark: SparkSession, tables_dir: str, partitions: int = 4) -> DataFrame:
    """Rows per partition after dealing all rows evenly over ``partitions``.

    Each file's rows are numbered on from those of the files before it, so even
    a few rows in as many files reach every partition."""
    rows = click_log(spark, tables_dir).select(F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("place"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row a part of the input
    counts = rows.groupBy("part").agg(F.count("*").alias("n")).select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    # A place counts from the start of its part in the lower 33 bits.
    number = F.col("before") + F.col("place").bitwiseAND(2**33 - 1)
    spread = rows.join(counts, "part").repartitionById(partitions, F.pmod(number, F.lit(partitions)).cast("int"))
    return spread.groupBy(F.spark_partition_id().alias("partition_id")).agg(F.count("*").alias("rows"))


def quarantine(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rows sessionization cannot use, unchanged, with the first failing reason.

    The rows are written to a quarantine table (``quarantine/`` under
    ``out_dir``, by default a new run folder) and read back from it; the
    usable rows pass on unchanged to sessionization."""
    out = out_dir or run_dir(spark, "quarantine")
    quarantine_split(click_log(spark, tables_dir), f"{out}/quarantine", KEY, TIME)
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(f"{out}/quarantine")


def valid_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable click-log rows with ``event_time`` parsed to a UTC timestamp."""
    return valid_events(click_log(spark, tables_dir), KEY, TIME)


def sequenced(spark: SparkSession, tables_dir: str, with_key_totals: bool = False) -> DataFrame:
    """Usable events with previous time, gap, session start flag and session number."""
    return S.sequence_events(
        valid_clicks(spark, tables_dir), KEY, TIME, tiebreak=("event_id",), with_key_totals=with_key_totals
    )


def with_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable events with their session number (no per-event ordering needed)."""
    return S.assign_sessions(valid_clicks(spark, tables_dir), KEY, TIME)


def event_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each usable event with its user's previous event time and the gap in minutes."""
    return sequenced(spark, tables_dir).select(
        "event_id", KEY, KIND, TIME, "prev_event_time", "time_diff_min"
    )


def sessionize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable events with session starts marked and sessions numbered per user."""
    return sequenced(spark, tables_dir).select(
        "event_id", KEY, KIND, TIME, "prev_event_time", "time_diff_min", "new_session", "session_id"
    )


def session_metrics(spark: SparkSession, tables_dir: str, bounce_rule: str = "single_type") -> DataFrame:
    """One row per user session: bounds, events, distinct types, duration, bounce."""
    return S.session_metrics(valid_clicks(spark, tables_dir), KEY, TIME, KIND, bounce_rule).select(
        KEY, "session_id", "session_start", "session_end", "total_events",
        "unique_event_types", "session_duration_sec", "is_bounce",
    )


def bounce_single_event(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Session metrics where a bounce is a session of exactly one event."""
    return session_metrics(spark, tables_dir, bounce_rule="single_event")


def user_session_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every usable event with its user's total number of sessions."""
    return sequenced(spark, tables_dir, with_key_totals=True).select(
        "event_id", KEY, KIND, TIME, "new_session", "session_count"
    )


def user_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per user: sessions, first and last time, span, events, types."""
    return S.user_activity(valid_clicks(spark, tables_dir), KEY, TIME, KIND).select(
        KEY, "session_count", "first_event_time", "last_event_time",
        "total_events", "unique_event_types", "span_sec",
    )


def session_duration_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shortest and longest session duration."""
    return session_metrics(spark, tables_dir).agg(
        F.min("session_duration_sec").alias("min_session_duration"),
        F.max("session_duration_sec").alias("max_session_duration"),
    )


def export_rows(sessions: DataFrame) -> DataFrame:
    """Session metrics with the export columns: date, key, times as text."""
    keyed = S.with_session_key(sessions, KEY)
    return S.format_session_times(keyed).select(*EXPORT_COLUMNS)


EXPORT_COLUMNS = (
    KEY, "session_id", "session_start", "session_end", "total_events", "unique_event_types",
    "session_duration_sec", "is_bounce", "session_date", "session_key",
)


def session_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Session metrics with session date, composite key and text times."""
    return export_rows(session_metrics(spark, tables_dir))


def keyed_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Session metrics with date and key, times kept as timestamps."""
    return S.with_session_key(session_metrics(spark, tables_dir), KEY).select(*EXPORT_COLUMNS)


def daily_session_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.daily_session_summary(session_metrics(spark, tables_dir), KEY)


def session_entry_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions per type of their first event, and each type's share."""
    starts = S.session_starts(valid_clicks(spark, tables_dir), KEY, TIME, [KIND], order=["event_id"])
    return reports.entry_types(starts.withColumn("new_session", F.lit(1)), KIND)


def user_behavior_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.user_features(session_metrics(spark, tables_dir), KEY)


def conversion_rate_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per session date, the share of sessions holding a purchase."""
    purchases = {"purchases": F.when(F.col(KIND) == "purchase", 1).otherwise(0)}
    sessions = S.session_metrics(valid_clicks(spark, tables_dir), KEY, TIME, KIND, sums=purchases)
    return reports.conversion_daily(sessions.withColumn("converted", (F.col("purchases") > 0).cast("int")))


def funnel_conversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.funnel(with_sessions(spark, tables_dir), KEY, TIME, KIND)


def daily_active_users_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.daily_active_users(valid_clicks(spark, tables_dir), KEY, TIME)


def session_duration_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.duration_quantiles(session_metrics(spark, tables_dir))


def churn_prediction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cross-fitted churn score for every labelled user seen in the click log."""
    from eventflow.operators.churn import churn_features, cross_fitted_scores

    labels = read_table(spark, tables_dir, "user_outcomes")
    rows = churn_features(user_behavior_features(spark, tables_dir), labels, KEY)
    return cross_fitted_scores(rows, KEY)


def user_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five segments of users with similar behaviour, from the least to the most active."""
    from eventflow.operators.segments import user_segments as segments

    return segments(user_behavior_features(spark, tables_dir), KEY)


def session_length_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions per duration band and session date, for the dashboard."""
    return reports.duration_histogram(session_metrics(spark, tables_dir))


def weekly_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of the users active in a week, Monday to Sunday, who return the next week."""
    return reports.weekly_retention(valid_clicks(spark, tables_dir), KEY, TIME)
