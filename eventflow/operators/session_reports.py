"""Reports over sessions: daily summaries, entry types, user features, funnels,
conversion, and approximate distinct counts and quantiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventflow.config import shared_dir


# Hour buckets over which a funnel's per-session times are spread for joins.
FUNNEL_BUCKET_SECONDS = 3600

# Funnel of the shop: view, then click, then add_to_cart, then purchase.
SHOP_FUNNEL = ("view", "click", "add_to_cart", "purchase")

# HLL sketch size (log2 of buckets).  2^14 buckets give about 0.8% relative
# standard error; small groups stay in the sketch's exact coupon mode.
HLL_LG_K = 14


def daily_session_summary(sessions: DataFrame, key: str = "user_id") -> DataFrame:
    """Per UTC date of ``session_start``: sessions, distinct users, bounces,
    bounce rate, mean duration and events."""
    return (
        sessions.groupBy(F.to_date("session_start").alias("session_date"))
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            F.count_distinct(key).alias("users"),
            F.sum("is_bounce").cast("bigint").alias("bounces"),
            F.avg("session_duration_sec").alias("avg_duration_sec"),
            F.sum("total_events").cast("bigint").alias("total_events"),
        )
        .withColumn("bounce_rate", F.col("bounces") / F.col("sessions"))
        .select("session_date", "sessions", "users", "bounces", "bounce_rate", "avg_duration_sec", "total_events")
    )


def history_bounce_daily(history: DataFrame) -> DataFrame:
    """Per ``session_date`` of a session table: rows, bounces, rows with an
    unknown bounce flag, bounce rate over known flags and mean duration."""
    out = history.groupBy("session_date").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count(F.when(F.col("is_bounce") == 1, 1)).alias("bounces"),
        F.count(F.when(F.col("is_bounce").isNull(), 1)).alias("unknown"),
        F.avg("session_duration_sec").alias("avg_duration_sec"),
    )
    known = F.col("sessions") - F.col("unknown")
    return out.withColumn(
        "bounce_rate", F.when(known > 0, F.col("bounces") / known)
    ).select("session_date", "sessions", "bounces", "unknown", "bounce_rate", "avg_duration_sec")


def entry_types(sequenced: DataFrame, kind: str = "event_type") -> DataFrame:
    """Sessions per type of their first event, and each type's share."""
    counts = (
        sequenced.where(F.col("new_session") == 1)
        .groupBy(F.col(kind).alias("entry_type"))
        .agg(F.count(F.lit(1)).alias("sessions"))
    )
    # One row per distinct entry type: the total is taken over that small result.
    total = F.sum("sessions").over(Window.partitionBy())
    return counts.withColumn("share", F.col("sessions") / total)


def user_features(sessions: DataFrame, key: str = "user_id") -> DataFrame:
    """Per-user behaviour features over session metrics."""
    return (
        sessions.groupBy(key)
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            F.sum("total_events").cast("bigint").alias("total_events"),
            F.avg("session_duration_sec").alias("avg_duration_sec"),
            F.avg(F.col("is_bounce").cast("double")).alias("bounce_rate"),
            F.count_distinct(F.to_date("session_start")).alias("active_days"),
            F.min("session_start").alias("first_seen"),
            F.max("session_end").alias("last_seen"),
        )
        .withColumn("avg_events_per_session", F.col("total_events") / F.col("sessions"))
        .select(
            key, "sessions", "total_events", "avg_events_per_session", "avg_duration_sec",
            "bounce_rate", "active_days", "first_seen", "last_seen",
        )
    )


def conversion_daily(sessions: DataFrame) -> DataFrame:
    """Per session date: sessions, sessions with a purchase, and their share.

    ``sessions`` needs a 0/1 column ``converted``."""
    return (
        sessions.groupBy(F.to_date("session_start").alias("session_date"))
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            F.sum("converted").cast("bigint").alias("converted"),
        )
        .withColumn("conversion_rate", F.col("converted") / F.col("sessions"))
    )


def funnel(
    sequenced: DataFrame,
    key: str = "user_id",
    time: str = "event_time",
    kind: str = "event_type",
    steps: Sequence[str] = SHOP_FUNNEL,
    bucket_seconds: int = FUNNEL_BUCKET_SECONDS,
) -> DataFrame:
    """Sessions reaching each step of an ordered funnel.

    A session reaches step 1 at its earliest event of ``steps[0]``, and step
    k+1 at its earliest event of ``steps[k]`` not before the time it reached
    step k (the same second counts).  Output: ``step``, ``event_type``,
    ``sessions`` and ``rate`` (share of the sessions reaching step 1).

    Each step is one aggregation over the events of that step's type.  The
    previous step's time is attached with a join on (key, session, hour
    bucket), the per-session time being repeated over the buckets the session
    spans, so a long, busy session is spread over many tasks.
    """
    sid = "session_id"
    bucket = F.floor(F.unix_seconds(F.col(time)) / F.lit(bucket_seconds))
    # Every step reads these events; checkpoint them once to the shared
    # folder so the sessionization behind them is not re-run per step.
    shared_dir(sequenced.sparkSession)
    ev = (
        sequenced.where(F.col(kind).isin(*steps))
        .select(key, sid, time, kind)
        .withColumn("_bucket", bucket)
        .checkpoint(eager=True)
    )
    last = ev.groupBy(key, sid).agg(F.max(time).alias("_last"))
    reached = ev.where(F.col(kind) == steps[0]).groupBy(key, sid).agg(F.min(time).alias("_reached"))
    per_step = [reached.select(F.lit(1).alias("step"))]
    for number, step in enumerate(steps[1:], start=2):
        spread = reached.join(last, [key, sid]).withColumn(
            "_bucket",
            F.explode(
                F.sequence(
                    F.floor(F.unix_seconds("_reached") / F.lit(bucket_seconds)),
                    F.floor(F.unix_seconds("_last") / F.lit(bucket_seconds)),
                )
            ),
        ).select(key, sid, "_bucket", "_reached")
        reached = (
            ev.where(F.col(kind) == step)
            .join(spread, [key, sid, "_bucket"])
            .where(F.col(time) >= F.col("_reached"))
            .groupBy(key, sid)
            .agg(F.min(time).alias("_reached"))
        )
        per_step.append(reached.select(F.lit(number).alias("step")))
    tagged = per_step[0]
    for more in per_step[1:]:
        tagged = tagged.unionAll(more)
    counts = tagged.agg(
        *[F.count(F.when(F.col("step") == n, 1)).alias(f"s{n}") for n in range(1, len(steps) + 1)]
    )
    return _with_rate(counts, steps)


def _with_rate(counts: DataFrame, steps: Sequence[str]) -> DataFrame:
    rows = ", ".join(f"{n}, '{name}', s{n}" for n, name in enumerate(steps, start=1))
    out = counts.selectExpr(f"stack({len(steps)}, {rows}) AS (step, event_type, sessions)", "s1")
    return out.select(
        F.col("step").cast("int").alias("step"),
        "event_type",
        F.col("sessions").cast("bigint").alias("sessions"),
        F.when(F.col("s1") > 0, F.col("sessions") / F.col("s1")).alias("rate"),
    )


def approx_distinct(col: str, lg_k: int = HLL_LG_K):
    """Estimated distinct count of the non-null values of ``col`` from an HLL sketch.

    Sketches skip empty strings, so text is counted with a character before it."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("="), F.col(col).cast("string")), lg_k))


def daily_active_users(valid: DataFrame, key: str = "user_id", time: str = "event_time") -> DataFrame:
    """Per UTC date: estimated distinct users and the exact number of events."""
    return valid.groupBy(F.to_date(time).alias("event_date")).agg(
        approx_distinct(key).cast("bigint").alias("users"),
        F.count(F.lit(1)).alias("events"),
    )


def duration_quantiles(sessions: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Session count and approximate p50, p90 and p99 of session duration.

    ``percentile_approx`` returns actual durations with rank error at most
    ``1 / accuracy`` of the count, merged from per-partition summaries."""
    q = F.percentile_approx("session_duration_sec", [0.5, 0.9, 0.99], accuracy)
    return sessions.agg(F.count(F.lit(1)).alias("sessions"), q.alias("_q")).select(
        "sessions",
        F.col("_q")[0].cast("bigint").alias("p50"),
        F.col("_q")[1].cast("bigint").alias("p90"),
        F.col("_q")[2].cast("bigint").alias("p99"),
    )


# Session length bands for the dashboard histogram: label and upper bound in
# seconds (exclusive), so a session of exactly 30 minutes is not over 30
# minutes; the last band is open.
DURATION_BANDS = (
    ("0s", 1),
    ("under_1m", 60),
    ("1m_10m", 600),
    ("10m_30m", 1801),
    ("over_30m", None),
)


def duration_histogram(sessions: DataFrame) -> DataFrame:
    """Sessions per duration band and session date, with each band's share of the day."""
    band = None
    for label, upper in DURATION_BANDS:
        if upper is None:
            band = band.otherwise(F.lit(label))
        elif band is None:
            band = F.when(F.col("session_duration_sec") < upper, F.lit(label))
        else:
            band = band.when(F.col("session_duration_sec") < upper, F.lit(label))
    counts = sessions.groupBy(F.to_date("session_start").alias("session_date"), band.alias("band")).agg(
        F.count(F.lit(1)).alias("sessions")
    )
    # At most five bands per date, so the per-date total is a small window.
    day_total = F.sum("sessions").over(Window.partitionBy("session_date"))
    return counts.withColumn("share", F.col("sessions") / day_total)


def weekly_retention(valid: DataFrame, key: str = "user_id", time: str = "event_time") -> DataFrame:
    """Per calendar week (``week_start``, a Monday): active users, and how many return the week after.

    The latest week has no week after it yet, so its ``returned_users`` and
    ``retention`` are null."""
    active = valid.select(F.col(key).alias("user"), F.to_date(F.date_trunc("week", time)).alias("week_start")).distinct()
    next_week = F.lead("week_start").over(Window.partitionBy("user").orderBy("week_start"))  # one row a week of a user
    returns = F.coalesce(next_week == F.date_add("week_start", 7), F.lit(False))
    weeks = active.withColumn("returns", returns).groupBy("week_start").agg(
        F.count(F.lit(1)).alias("active_users"), F.count_if("returns").alias("returned")
    )
    latest = F.max("week_start").over(Window.partitionBy(F.lit(0)))  # one row a week
    weeks = weeks.withColumn("returned_users", F.when(F.col("week_start") < latest, F.col("returned")))
    return weeks.select("week_start", "active_users", "returned_users", (F.col("returned_users") / F.col("active_users")).alias("retention"))
