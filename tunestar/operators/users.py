"""Per-user analytics: profiles, favourites, conversion, churn, retention.

Per-user results are aggregates (grouped with map-side combining); the only
windows run over one row per user and day or week, never over raw events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunestar.functions.calendar import week_start
from tunestar.operators.events import event_date, has_user, is_play, plays, unique_rows

CANCELLED = "Cancellation Confirmation"


def user_listening_profile(raw: DataFrame) -> DataFrame:
    p = plays(raw).filter(has_user())
    out = p.groupBy(F.col("userId").alias("user_id")).agg(
        F.count(F.lit(1)).alias("plays"),
        F.countDistinct("song", "artist").alias("distinct_songs"),
        F.countDistinct("artist").alias("distinct_artists"),
        F.sum("length").alias("seconds"),
        F.countDistinct("sessionId").alias("sessions"),
        F.min("ts").alias("_first"),
        F.max("ts").alias("_last"),
    )
    return out.select(
        "user_id", "plays", "distinct_songs", "distinct_artists", "seconds", "sessions",
        F.timestamp_millis("_first").alias("first_play"),
        F.timestamp_millis("_last").alias("last_play"),
    )


def repeat_listens(raw: DataFrame, min_plays: int = 5) -> DataFrame:
    """(user, song, artist) played at least ``min_plays`` times."""
    p = plays(raw).filter(has_user() & F.col("song").isNotNull() & F.col("artist").isNotNull())
    out = p.groupBy(F.col("userId").alias("user_id"), "song", "artist").agg(
        F.count(F.lit(1)).alias("plays"), F.min("ts").alias("_f"), F.max("ts").alias("_l")
    )
    return out.filter(F.col("plays") >= min_plays).select(
        "user_id", "song", "artist", "plays",
        F.timestamp_millis("_f").alias("first_play"), F.timestamp_millis("_l").alias("last_play"),
    )


def free_to_paid_conversion(raw: DataFrame) -> DataFrame:
    """Users whose earliest level is free and who later pay; time to convert."""
    rows = raw.filter(has_user() & F.col("ts").isNotNull() & F.col("level").isin("free", "paid"))
    first = rows.groupBy("userId").agg(F.min(F.struct("ts", "level")).alias("_first")).filter("_first.level = 'free'")
    later = rows.filter("level = 'paid'").join(first, "userId").filter(F.col("ts") > F.col("_first.ts"))
    converted = later.groupBy(F.col("userId").alias("user_id"), "_first").agg(F.min("ts").alias("_paid"))
    return converted.select(
        "user_id",
        F.timestamp_millis("_first.ts").alias("first_seen"),
        F.timestamp_millis("_paid").alias("first_paid"),
        ((F.col("_paid") - F.col("_first.ts")) / 86_400_000.0).alias("days_to_convert"),
    )


def churned_users(raw: DataFrame) -> DataFrame:
    """Users who confirmed a cancellation: when, at which level, activity around it."""
    cancels = raw.filter(has_user() & (F.col("page") == CANCELLED) & F.col("ts").isNotNull())
    churn = cancels.groupBy("userId").agg(F.min(F.struct("ts", "level")).alias("_c")).select(
        "userId", F.col("_c.ts").alias("_at"), F.col("_c.level").alias("level")
    )
    # Only churned users' rows are deduplicated: the semi join runs first.
    theirs = raw.filter(has_user() & F.col("ts").isNotNull()).join(churn.select("userId"), "userId", "left_semi")
    rows = unique_rows(theirs).select("userId", "ts", "page")
    activity = rows.join(churn.select("userId", "_at"), "userId").groupBy("userId").agg(
        F.count_if(is_play() & (F.col("ts") < F.col("_at"))).alias("plays_before"),
        F.count_if(F.col("ts") > F.col("_at")).alias("events_after"),
    )
    return churn.join(activity, "userId", "left").select(
        F.col("userId").alias("user_id"),
        F.timestamp_millis("_at").alias("cancelled_at"),
        "level",
        F.coalesce("plays_before", F.lit(0)).alias("plays_before"),
        F.coalesce("events_after", F.lit(0)).alias("events_after"),
    )


def _user_days(raw: DataFrame) -> DataFrame:
    """Distinct (userId, UTC date) of events of real users with a time."""
    rows = raw.filter(has_user() & F.col("ts").isNotNull())
    return rows.select("userId", event_date().alias("day")).distinct()


def weekly_retention_cohorts(raw: DataFrame) -> DataFrame:
    """Users first seen in a week (Monday start) and how many return each later week."""
    weeks = _user_days(raw).select("userId", week_start(F.col("day")).alias("week")).distinct()
    cohort = weeks.groupBy("userId").agg(F.min("week").alias("cohort_week"))
    sizes = cohort.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = weeks.join(cohort, "userId").groupBy(
        "cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_offset")
    ).agg(F.count(F.lit(1)).alias("active_users"))
    return active.join(sizes, "cohort_week").select("cohort_week", "week_offset", "cohort_size", "active_users")


def new_vs_returning_daily(raw: DataFrame) -> DataFrame:
    days = _user_days(raw)
    first = days.groupBy("userId").agg(F.min("day").alias("first_day"))
    return days.join(first, "userId").groupBy(F.col("day").alias("activity_date")).agg(
        F.count_if(F.col("day") == F.col("first_day")).alias("new_users"),
        F.count_if(F.col("day") > F.col("first_day")).alias("returning_users"),
    )


def rolling_7day_active_users(raw: DataFrame, days: int = 7) -> DataFrame:
    """Distinct users per day and over the ``days`` days ending each day, gaps included."""
    user_days = _user_days(raw)
    spine = user_days.agg(F.min("day").alias("lo"), F.max("day").alias("hi")).select(
        F.explode(F.sequence("lo", "hi")).alias("activity_date")
    )
    # Each active day counts towards itself and the following days-1 days.
    spread = user_days.select(
        "userId", F.explode(F.sequence("day", F.date_add("day", days - 1))).alias("activity_date")
    ).distinct()
    window = spread.groupBy("activity_date").agg(F.count(F.lit(1)).alias("active_7d"))
    single = user_days.groupBy(F.col("day").alias("activity_date")).agg(F.count(F.lit(1)).alias("active_1d"))
    return spine.join(window, "activity_date", "left").join(single, "activity_date", "left").select(
        "activity_date",
        F.coalesce("active_1d", F.lit(0)).cast("bigint").alias("active_1d"),
        F.coalesce("active_7d", F.lit(0)).cast("bigint").alias("active_7d"),
    )


# Pages counted as churn-model features, with their output column names.
FEATURE_PAGES = [
    ("NextSong", "plays"), ("Thumbs Up", "thumbs_up"), ("Thumbs Down", "thumbs_down"),
    ("Add Friend", "add_friend"), ("Add to Playlist", "add_playlist"),
    ("Roll Advert", "adverts"), ("Error", "errors"),
]


def churn_features(raw: DataFrame) -> DataFrame:
    """One row per user of activity counts and the churn label."""
    rows = unique_rows(raw.filter(has_user()))
    page = F.col("page")
    latest = F.max(F.when(F.col("ts").isNotNull(), F.struct(F.col("ts"), (F.col("level") == "paid").alias("paid"))))
    out = rows.groupBy(F.col("userId").alias("user_id")).agg(
        F.max(page == CANCELLED).alias("churned"),
        *[F.count_if(page == p).alias(name) for p, name in FEATURE_PAGES],
        F.countDistinct("sessionId").alias("sessions"),
        F.countDistinct(event_date()).alias("active_days"),
        F.sum("length").alias("seconds"),
        latest.alias("_latest"),
        F.min("gender").alias("gender"),
    )
    return out.select(
        "user_id", F.coalesce("churned", F.lit(False)).alias("churned"),
        *[name for _, name in FEATURE_PAGES],
        "sessions", "active_days", "seconds",
        F.coalesce(F.col("_latest.paid"), F.lit(False)).alias("paid"),
        "gender",
    )


def listening_streaks(raw: DataFrame) -> DataFrame:
    """Per user: play days, longest run of consecutive play days and its start.

    Runs are found on distinct (user, day) rows: consecutive days share
    ``day - row_number``. The window holds one row per day a user played.
    """
    days = raw.filter(is_play() & has_user() & F.col("ts").isNotNull()).select(
        "userId", event_date().alias("day")
    ).distinct()
    w = Window.partitionBy("userId").orderBy("day")
    runs = days.select("userId", "day", F.date_sub("day", F.row_number().over(w)).alias("_run"))
    streaks = runs.groupBy("userId", "_run").agg(F.count(F.lit(1)).alias("len"), F.min("day").alias("start"))
    best = streaks.groupBy("userId").agg(
        F.sum("len").alias("active_days"),
        F.min(F.struct((-F.col("len")).alias("neg_len"), F.col("start").alias("start"))).alias("_b"),
    )
    return best.select(
        F.col("userId").alias("user_id"),
        F.col("active_days").cast("bigint"),
        (-F.col("_b.neg_len")).cast("int").alias("longest_streak"),
        F.col("_b.start").alias("streak_start"),
    )


# Reference SQL (DuckDB) for the per-user queries.
_PLAYS = "(SELECT DISTINCT * FROM listen_events) WHERE page = 'NextSong'"
USER_LISTENING_PROFILE_SQL = (
    "SELECT userId AS user_id, count(*) AS plays, count(DISTINCT {'s': song, 'a': artist}) FILTER (WHERE song IS "
    "NOT NULL AND artist IS NOT NULL) AS distinct_songs, count(DISTINCT artist) AS distinct_artists, sum(length) AS "
    "seconds, count(DISTINCT sessionId) AS sessions, epoch_ms(min(ts)) AS first_play, epoch_ms(max(ts)) AS last_play "
    "FROM " + _PLAYS + " AND userId <> '' GROUP BY userId"
)
REPEAT_LISTENS_SQL = (
    "SELECT userId AS user_id, song, artist, count(*) AS plays, epoch_ms(min(ts)) AS first_play, epoch_ms(max(ts)) "
    "AS last_play FROM " + _PLAYS + " AND userId <> '' AND song IS NOT NULL AND artist IS NOT NULL GROUP BY 1, 2, 3 "
    "HAVING count(*) >= 5"
)
FREE_TO_PAID_CONVERSION_SQL = (
    "WITH u AS (SELECT userId, min(ts) AS first_ts, min(ts) FILTER (WHERE level = 'paid') AS paid_ts, "
    "arg_min(level, (ts, level)) AS first_level FROM listen_events WHERE userId <> '' AND ts IS NOT NULL AND level "
    "IN ('free', 'paid') GROUP BY userId) SELECT userId AS user_id, epoch_ms(first_ts) AS first_seen, "
    "epoch_ms(paid_ts) AS first_paid, (paid_ts - first_ts) / 86400000.0 AS days_to_convert FROM u "
    "WHERE first_level = 'free' AND paid_ts IS NOT NULL"
)
CHURNED_USERS_SQL = (
    "WITH c AS (SELECT userId, min(ts) AS at, arg_min(level, (ts, level)) AS level FROM listen_events WHERE "
    "userId <> '' AND page = 'Cancellation Confirmation' AND ts IS NOT NULL GROUP BY userId), d AS (SELECT DISTINCT "
    "* FROM listen_events WHERE userId IN (SELECT userId FROM c)) SELECT c.userId AS user_id, epoch_ms(c.at) AS "
    "cancelled_at, c.level, (SELECT count(*) FROM d WHERE d.userId = c.userId AND d.page = 'NextSong' AND d.ts < "
    "c.at) AS plays_before, (SELECT count(*) FROM d WHERE d.userId = c.userId AND d.ts > c.at) AS events_after FROM c"
)
_USER_DAYS = (
    "(SELECT DISTINCT userId, CAST(epoch_ms(ts) AS DATE) AS day FROM listen_events WHERE userId <> '' AND ts IS "
    "NOT NULL)"
)
WEEKLY_RETENTION_COHORTS_SQL = (
    "WITH w AS (SELECT DISTINCT userId, CAST(date_trunc('week', day) AS DATE) AS wk FROM " + _USER_DAYS + "), "
    "c AS (SELECT userId, min(wk) AS cohort_week FROM w GROUP BY userId), s AS (SELECT cohort_week, count(*) AS "
    "cohort_size FROM c GROUP BY 1) SELECT c.cohort_week, CAST((w.wk - c.cohort_week) // 7 AS INTEGER) AS "
    "week_offset, s.cohort_size, count(*) AS active_users FROM w JOIN c USING (userId) JOIN s USING (cohort_week) "
    "GROUP BY 1, 2, 3"
)
NEW_VS_RETURNING_DAILY_SQL = (
    "WITH d AS " + _USER_DAYS + ", f AS (SELECT userId, min(day) AS first_day FROM d GROUP BY userId) SELECT day AS "
    "activity_date, count(*) FILTER (WHERE day = first_day) AS new_users, count(*) FILTER (WHERE day > first_day) "
    "AS returning_users FROM d JOIN f USING (userId) GROUP BY day"
)
ROLLING_7DAY_ACTIVE_USERS_SQL = (
    "WITH d AS " + _USER_DAYS + ", spine AS (SELECT CAST(generate_series AS DATE) AS activity_date FROM "
    "generate_series(CAST((SELECT min(day) FROM d) AS TIMESTAMP), CAST((SELECT max(day) FROM d) AS TIMESTAMP), "
    "INTERVAL 1 DAY)) SELECT s.activity_date, (SELECT count(*) FROM d WHERE d.day = s.activity_date) AS active_1d, "
    "(SELECT count(DISTINCT userId) FROM d WHERE d.day BETWEEN s.activity_date - 6 AND s.activity_date) AS "
    "active_7d FROM spine s"
)
CHURN_FEATURES_SQL = (
    "SELECT userId AS user_id, bool_or(page = 'Cancellation Confirmation') AS churned, "
    + ", ".join(f"count(*) FILTER (WHERE page = '{p}') AS {n}" for p, n in FEATURE_PAGES)
    + ", count(DISTINCT sessionId) AS sessions, count(DISTINCT CAST(epoch_ms(ts) AS DATE)) AS active_days, "
    "sum(length) AS seconds, coalesce(arg_max(level = 'paid', (ts, level = 'paid')) FILTER (WHERE ts IS NOT NULL), "
    "false) AS paid, min(gender) AS gender FROM (SELECT DISTINCT * FROM listen_events) WHERE userId <> '' "
    "GROUP BY userId"
)
LISTENING_STREAKS_SQL = (
    "WITH d AS (SELECT DISTINCT userId, CAST(epoch_ms(ts) AS DATE) AS day FROM listen_events WHERE page = "
    "'NextSong' AND userId <> '' AND ts IS NOT NULL), g AS (SELECT userId, day, day - CAST(row_number() OVER "
    "(PARTITION BY userId ORDER BY day) AS INTEGER) AS grp FROM d), s AS (SELECT userId, grp, count(*) AS len, "
    "min(day) AS start FROM g GROUP BY 1, 2) SELECT userId AS user_id, CAST(sum(len) AS BIGINT) AS active_days, "
    "CAST(max(len) AS INTEGER) AS longest_streak, arg_min(start, (-len, start)) AS streak_start FROM s GROUP BY userId"
)
