"""Daily activity, errors, devices, sessions and load figures of the log.

Distinct counts are computed in two levels: first the distinct (group, user)
pairs, then counts per group. Both levels are ordinary aggregates with
map-side combining, so a hot user or day is reduced before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunestar.operators.events import (
    event_date, event_time, has_user, is_play, plays, session_key, unique_rows,
)


def daily_active_users(raw: DataFrame) -> DataFrame:
    """Per UTC day: users with any event, and users with a song play."""
    rows = raw.filter(F.col("ts").isNotNull() & has_user())
    per_user = rows.groupBy(event_date().alias("activity_date"), "userId").agg(
        F.max(is_play().cast("int")).alias("listened")
    )
    return per_user.groupBy("activity_date").agg(
        F.count(F.lit(1)).alias("active_users"),
        F.sum("listened").cast("bigint").alias("listening_users"),
    )


def plays_by_level_daily(raw: DataFrame) -> DataFrame:
    """Per UTC day and level: plays, distinct listeners, seconds played."""
    p = plays(raw).filter(F.col("ts").isNotNull())
    return p.groupBy(event_date().alias("play_date"), "level").agg(
        F.count(F.lit(1)).alias("plays"),
        F.countDistinct(F.when(has_user(), F.col("userId"))).alias("listeners"),
        F.sum("length").alias("seconds"),
    )


def weekday_hour_heatmap(raw: DataFrame) -> DataFrame:
    """Plays by UTC day of week (0 Sunday) and hour."""
    p = plays(raw).filter(F.col("ts").isNotNull())
    t = event_time()
    return p.groupBy(
        (F.dayofweek(t) - 1).alias("weekday"), F.hour(t).alias("hour")
    ).agg(F.count(F.lit(1)).alias("plays"))


def error_rate_daily(raw: DataFrame) -> DataFrame:
    """Per UTC day: requests, 404 errors and their share, 307 redirects."""
    rows = raw.filter(F.col("ts").isNotNull())
    status = F.col("status")
    out = rows.groupBy(event_date().alias("activity_date")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(status == 404).alias("errors"),
        F.count_if(status == 307).alias("redirects"),
        F.count_if((status == 404) & (F.col("auth") == "Logged In")).alias("logged_in_errors"),
    )
    return out.select(
        "activity_date", "requests", "errors",
        (F.col("errors") / F.col("requests")).alias("error_rate"),
        "redirects", "logged_in_errors",
    )


# Browser families and operating systems, tested in this order against the
# user agent text (case-sensitive); the first marker found names the family.
BROWSERS = [("Firefox/", "Firefox"), ("Chrome/", "Chrome"), ("Safari/", "Safari")]
SYSTEMS = [
    ("Android", "Android"), ("iPhone", "iOS"), ("iPad", "iOS"),
    ("Windows", "Windows"), ("Macintosh", "Mac"), ("Linux", "Linux"),
]


def _first_marker(text, markers):
    expr = None
    for marker, name in markers:
        cond = text.contains(marker)
        expr = F.when(cond, name) if expr is None else expr.when(cond, name)
    return expr.otherwise("Other")


def user_agent_breakdown(raw: DataFrame) -> DataFrame:
    """Users and plays per browser family and operating system."""
    rows = unique_rows(raw.filter(F.col("userAgent").isNotNull()))
    agent = F.col("userAgent")
    return rows.groupBy(
        _first_marker(agent, BROWSERS).alias("browser"),
        _first_marker(agent, SYSTEMS).alias("os"),
    ).agg(
        F.countDistinct(F.when(has_user(), F.col("userId"))).alias("users"),
        F.count_if(is_play()).alias("plays"),
    )


def session_summary(raw: DataFrame) -> DataFrame:
    """One row per (sessionId, userId): span, events, plays, final level."""
    rows = unique_rows(raw)
    ts = F.col("ts")
    last = F.max(F.struct(
        F.col("itemInSession"), F.coalesce(ts, F.lit(-(2**63))), F.col("level")
    )).alias("_last")
    out = rows.groupBy(*session_key()).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(is_play()).alias("plays"),
        F.min(ts).alias("_start"),
        F.max(ts).alias("_end"),
        last,
    )
    return out.select(
        F.col("sessionId").alias("session_id"),
        F.when(F.col("userId") != "", F.col("userId")).alias("user_id"),
        "events",
        "plays",
        F.timestamp_millis("_start").alias("session_start"),
        F.timestamp_millis("_end").alias("session_end"),
        F.floor((F.col("_end") - F.col("_start")) / 1000).cast("bigint").alias("duration_seconds"),
        F.col("_last.level").alias("level_at_end"),
    )


def _session_order():
    return Window.partitionBy(*session_key()).orderBy(
        F.col("itemInSession"), F.col("ts").asc_nulls_last(), F.col("page")
    )


def page_transitions(raw: DataFrame) -> DataFrame:
    """Counts of (page, next page) moves within sessions.

    The window is partitioned by session, a group bounded by one listening
    session, never by user or page.
    """
    w = _session_order()
    rows = unique_rows(raw).select(
        *session_key(), "itemInSession", "ts", "page",
        F.lead("page").over(w).alias("next_page"),
        F.lead(F.lit(1)).over(w).alias("_has_next"),
    )
    return rows.filter(F.col("_has_next").isNotNull()).groupBy("page", "next_page").agg(
        F.count(F.lit(1)).alias("transitions")
    )


_SLOT_US = 300_000_000


def slot_of(us):
    """Start of the five minutes holding an epoch-microsecond instant."""
    return F.floor(us / _SLOT_US) * _SLOT_US


def peak_concurrent_plays(raw: DataFrame) -> DataFrame:
    """Per UTC day, the most plays sounding at one instant, and its first instant.

    A play occupies [ts, ts + length). Time is cut into slots of five minutes; each
    starts with the plays carried in across its start, then a running sum of
    +1 at starts and -1 at ends inside the slot gives the count after every
    instant. Windows are partitioned by slot, so no task sorts more than five
    minutes of instants.
    """
    p = plays(raw).filter(F.col("ts").isNotNull() & F.col("length").isNotNull() & (F.col("length") > 0))
    iv = p.select(
        (F.col("ts") * 1000).alias("s"),
        (F.col("ts") * 1000 + F.round(F.col("length") * 1_000_000).cast("bigint")).alias("e"),
    )
    starts = iv.select(slot_of(F.col("s")).alias("bucket"), F.col("s").alias("at"), F.lit(1).alias("delta"))
    ends = iv.select(slot_of(F.col("e")).alias("bucket"), F.col("e").alias("at"), F.lit(-1).alias("delta")).filter(
        F.col("at") != F.col("bucket")
    )
    # Slots that begin strictly inside (s, e): the play is sounding then.
    first_cross = slot_of(F.col("s")) + _SLOT_US
    crossings = iv.filter(first_cross < F.col("e")).select(
        F.explode(F.sequence(first_cross, F.col("e") - 1, F.lit(_SLOT_US))).alias("bucket")
    )
    carry = crossings.groupBy("bucket").agg(F.count(F.lit(1)).alias("carry"))
    marks = carry.select("bucket", F.col("bucket").alias("at"), F.lit(0).alias("delta"))
    deltas = starts.unionByName(ends).unionByName(marks).groupBy("bucket", "at").agg(
        F.sum("delta").alias("delta")
    )
    w = Window.partitionBy("bucket").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    running = deltas.join(carry, "bucket", "left").select(
        "bucket", "at",
        (F.coalesce(F.col("carry"), F.lit(0)) + F.sum("delta").over(w)).alias("level"),
    )
    best = running.filter(F.col("level") > 0).groupBy(
        F.to_date(F.timestamp_micros("at")).alias("activity_date")
    ).agg(F.max(F.struct(F.col("level").alias("level"), (-F.col("at")).alias("neg_at"))).alias("_b"))
    return best.select(
        "activity_date",
        F.col("_b.level").cast("bigint").alias("peak"),
        F.timestamp_micros(-F.col("_b.neg_at")).alias("peak_at"),
    )


_WEEK_HOURS = 7 * 24


def hourly_error_spikes(raw: DataFrame) -> DataFrame:
    """Hours with a greater share of failed requests than the same hour a week before."""
    hours = raw.filter(F.col("ts").isNotNull()).groupBy(F.floor(F.col("ts") / 3_600_000).alias("hour")).agg(
        F.count("*").alias("requests"), F.count_if(F.col("status") == 404).alias("errors")
    ).checkpoint()
    before = hours.select(
        (F.col("hour") + _WEEK_HOURS).alias("hour"),
        F.col("requests").alias("baseline_requests"), F.col("errors").alias("baseline_errors"),
    )
    exact = "decimal(19,0)"
    higher = F.col("errors").cast(exact) * F.col("baseline_requests").cast(exact) > F.col("baseline_errors").cast(exact) * F.col("requests").cast(exact)
    return hours.join(before, "hour").filter(higher).select(
        F.timestamp_seconds(F.col("hour") * 3600).alias("hour_start"), "requests", "errors",
        (F.col("errors") / F.col("requests")).alias("error_rate"), "baseline_requests", "baseline_errors",
        (F.col("baseline_errors") / F.col("baseline_requests")).alias("baseline_rate"),
    )


# Reference SQL (DuckDB) for the activity queries.
HOURLY_ERROR_SPIKES_SQL = (
    "WITH h AS (SELECT date_trunc('hour', epoch_ms(ts)) AS hour_start, count(*) AS requests, count(*) FILTER (status = 404) "
    "AS errors FROM listen_events WHERE ts IS NOT NULL GROUP BY 1) SELECT h.hour_start, h.requests, h.errors, h.errors / "
    "h.requests AS error_rate, b.requests AS baseline_requests, b.errors AS baseline_errors, b.errors / b.requests AS "
    "baseline_rate FROM h JOIN h b ON h.hour_start = b.hour_start + INTERVAL 7 DAY WHERE h.errors * b.requests > b.errors * h.requests"
)
DAILY_ACTIVE_USERS_SQL = (
    "SELECT CAST(epoch_ms(ts) AS DATE) AS activity_date, count(DISTINCT userId) AS active_users, "
    "count(DISTINCT CASE WHEN page = 'NextSong' THEN userId END) AS listening_users FROM listen_events "
    "WHERE ts IS NOT NULL AND userId IS NOT NULL AND userId <> '' GROUP BY 1"
)
PLAYS_BY_LEVEL_DAILY_SQL = (
    "SELECT CAST(epoch_ms(ts) AS DATE) AS play_date, level, count(*) AS plays, count(DISTINCT CASE WHEN userId <> '' "
    "THEN userId END) AS listeners, sum(length) AS seconds FROM (SELECT DISTINCT * FROM listen_events) "
    "WHERE page = 'NextSong' AND ts IS NOT NULL GROUP BY 1, 2"
)
WEEKDAY_HOUR_HEATMAP_SQL = (
    "SELECT CAST(dayofweek(epoch_ms(ts)) AS INTEGER) AS weekday, CAST(hour(epoch_ms(ts)) AS INTEGER) AS hour, "
    "count(*) AS plays FROM (SELECT DISTINCT * FROM listen_events) WHERE page = 'NextSong' AND ts IS NOT NULL "
    "GROUP BY 1, 2"
)
ERROR_RATE_DAILY_SQL = (
    "SELECT CAST(epoch_ms(ts) AS DATE) AS activity_date, count(*) AS requests, count(*) FILTER (WHERE status = 404) "
    "AS errors, (count(*) FILTER (WHERE status = 404))::DOUBLE / count(*) AS error_rate, count(*) FILTER "
    "(WHERE status = 307) AS redirects, count(*) FILTER (WHERE status = 404 AND auth = 'Logged In') AS "
    "logged_in_errors FROM listen_events WHERE ts IS NOT NULL GROUP BY 1"
)
USER_AGENT_BREAKDOWN_SQL = (
    "SELECT CASE WHEN contains(userAgent, 'Firefox/') THEN 'Firefox' WHEN contains(userAgent, 'Chrome/') THEN "
    "'Chrome' WHEN contains(userAgent, 'Safari/') THEN 'Safari' ELSE 'Other' END AS browser, CASE WHEN "
    "contains(userAgent, 'Android') THEN 'Android' WHEN contains(userAgent, 'iPhone') OR contains(userAgent, 'iPad') "
    "THEN 'iOS' WHEN contains(userAgent, 'Windows') THEN 'Windows' WHEN contains(userAgent, 'Macintosh') THEN 'Mac' "
    "WHEN contains(userAgent, 'Linux') THEN 'Linux' ELSE 'Other' END AS os, count(DISTINCT CASE WHEN userId <> '' "
    "THEN userId END) AS users, count(*) FILTER (WHERE page = 'NextSong') AS plays FROM (SELECT DISTINCT * FROM "
    "listen_events) WHERE userAgent IS NOT NULL GROUP BY 1, 2"
)
SESSION_SUMMARY_SQL = (
    "SELECT sessionId AS session_id, CASE WHEN userId <> '' THEN userId END AS user_id, count(*) AS events, "
    "count(*) FILTER (WHERE page = 'NextSong') AS plays, epoch_ms(min(ts)) AS session_start, epoch_ms(max(ts)) AS "
    "session_end, CAST(floor((max(ts) - min(ts)) / 1000) AS BIGINT) AS duration_seconds, arg_max(level, "
    "(itemInSession, coalesce(ts, -9223372036854775807), level)) AS level_at_end FROM (SELECT DISTINCT * FROM "
    "listen_events) GROUP BY sessionId, userId"
)
PAGE_TRANSITIONS_SQL = (
    "WITH t AS (SELECT page, lead(page) OVER w AS next_page, lead(1) OVER w AS has_next FROM (SELECT DISTINCT * "
    "FROM listen_events) WINDOW w AS (PARTITION BY sessionId, userId ORDER BY itemInSession, ts NULLS LAST, page)) "
    "SELECT page, next_page, count(*) AS transitions FROM t WHERE has_next IS NOT NULL GROUP BY 1, 2"
)
PEAK_CONCURRENT_PLAYS_SQL = (
    "WITH iv AS (SELECT ts * 1000 AS s, ts * 1000 + CAST(round(length * 1000000) AS BIGINT) AS e FROM (SELECT "
    "DISTINCT * FROM listen_events) WHERE page = 'NextSong' AND ts IS NOT NULL AND length IS NOT NULL AND length > 0), "
    "bounds AS (SELECT min(s) // 86400000000 * 86400000000 AS lo, max(e) + 1 AS hi FROM iv), "
    "days AS (SELECT unnest(range(lo, hi, 86400000000)) AS instant FROM bounds), ev AS (SELECT s AS instant, 1 AS d FROM iv UNION ALL SELECT e, -1 FROM "
    "iv UNION ALL SELECT instant, 0 FROM days), g AS (SELECT instant, sum(d) AS d FROM ev GROUP BY instant), run AS (SELECT instant, "
    "sum(d) OVER (ORDER BY instant ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS level FROM g), per AS (SELECT "
    "CAST(make_timestamp(instant) AS DATE) AS activity_date, instant, level FROM run WHERE level > 0), best AS (SELECT *, "
    "max(level) OVER (PARTITION BY activity_date) AS mx FROM per) SELECT activity_date, CAST(max(level) AS BIGINT) "
    "AS peak, make_timestamp(min(instant) FILTER (WHERE level = mx)) AS peak_at FROM best GROUP BY activity_date"
)
