"""How accounts are used: page funnels, session lengths by level, shared accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunestar.functions.calendar import week_start
from tunestar.operators.events import has_user, is_play, plays, session_key, unique_rows
from tunestar.operators.ids import running_totals

# Funnel, the page that opens it, the page that completes it.
FUNNELS = [
    ("upgrade", "Upgrade", "Submit Upgrade"),
    ("downgrade", "Downgrade", "Submit Downgrade"),
    ("cancel", "Cancel", "Cancellation Confirmation"),
    ("register", "Register", "Submit Registration"),
]


def account_funnels(raw: DataFrame) -> DataFrame:
    """Weekly sessions that entered each funnel, and those that went through with it.

    A session is one aggregated row per funnel: it completed the funnel if its last
    completing event comes after its first opening event.
    """
    opens = F.create_map(*[F.lit(x) for funnel, page, _ in FUNNELS for x in (page, funnel)])
    completes = F.create_map(*[F.lit(x) for funnel, _, page in FUNNELS for x in (page, funnel)])
    steps = raw.filter(F.col("page").isin([page for _, *pages in FUNNELS for page in pages])).select(
        *session_key(), "ts", "itemInSession", opens[F.col("page")].alias("opened"), completes[F.col("page")].alias("completed")
    )
    opening = F.col("opened").isNotNull() & F.col("ts").isNotNull()
    sessions = steps.groupBy(*session_key(), F.coalesce("opened", "completed").alias("funnel")).agg(
        F.min(F.when(opening, F.col("ts"))).alias("entered_at"),
        F.min(F.when(opening, F.col("itemInSession"))).alias("first_opening"),
        F.max(F.when(F.col("completed").isNotNull(), F.col("itemInSession"))).alias("last_completing"),
    )
    week = week_start(F.to_date(F.timestamp_millis("entered_at")))
    counts = sessions.filter("entered_at IS NOT NULL").groupBy("funnel", week.alias("week_start")).agg(
        F.count("*").alias("entered"), F.count_if(F.col("last_completing") > F.col("first_opening")).alias("completed")
    )
    return counts.withColumn("completion_rate", F.col("completed") / F.col("entered"))


def _medians(rows: DataFrame, group: str, value: str) -> DataFrame:
    """Exact median of a column per group, from running totals of how often each value occurs."""
    counts = rows.filter(F.col(value).isNotNull()).groupBy(group, value).agg(F.count("*").alias("n"))
    placed = running_totals(counts, [group, value], "n", "last").withColumn("first", F.col("last") - F.col("n") + 1).checkpoint()
    # The places of the middle value, or of the two in the middle, doubled to stay whole.
    ends = placed.groupBy(group).agg((F.min("first") + F.max("last")).alias("ends"))
    middle = (2 * F.col("first") <= F.col("ends") + 1) & (2 * F.col("last") >= F.col("ends") - 1)
    return placed.join(F.broadcast(ends), group).filter(middle).groupBy(group).agg(F.avg(value).alias("median"))


def session_length_by_level(raw: DataFrame) -> DataFrame:
    """Average and median length and plays of the sessions of each level.

    A session has the level of its last event.
    """
    last = F.struct(-F.col("itemInSession"), F.col("ts").isNull(), -F.col("ts"), "level")
    sessions = unique_rows(raw.filter(has_user())).groupBy(*session_key()).agg(
        F.min(last)["level"].alias("level"),
        (F.max("ts") - F.min("ts")).alias("millis"),
        F.count_if(is_play()).alias("plays"),
    )
    sessions = sessions.select("level", "millis", "plays").checkpoint()
    means = sessions.groupBy("level").agg(
        F.count("*").alias("sessions"),
        (F.avg("millis") / 1000).alias("avg_duration_seconds"),
        F.avg("plays").alias("avg_plays"),
    )
    durations = _medians(sessions, "level", "millis").select("level", (F.col("median") / 1000).alias("median_duration_seconds"))
    songs = _medians(sessions, "level", "plays").withColumnRenamed("median", "median_plays")
    return means.join(durations, "level", "left").join(songs, "level", "left").select(
        "level", "sessions", "avg_duration_seconds", "median_duration_seconds", "avg_plays", "median_plays"
    )


_HOUR = 3_600_000_000  # microseconds


def shared_accounts(raw: DataFrame) -> DataFrame:
    """Users with songs playing in two sessions at once, for how long and since when.

    Overlapping plays of a session are merged, then cut at full hours, so that a busy
    account is spread over many groups of at most an hour.
    """
    finite = (F.col("length") > 0) & (F.col("length") < float("inf"))
    starts, length = F.col("ts") * 1000, F.round(F.col("length") * 1_000_000).cast("bigint")
    times = plays(raw.filter(has_user() & F.col("ts").isNotNull() & finite)).select(
        F.col("userId").alias("user_id"), "sessionId", starts.alias("start"), (starts + length).alias("end")
    )
    session = Window.partitionBy("user_id", "sessionId").orderBy("start", "end")
    earlier = F.max("end").over(session.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce((F.col("start") > earlier).cast("int"), F.lit(1))
    runs = times.withColumn("begins", begins).withColumn("run", F.sum("begins").over(session))
    merged = runs.groupBy("user_id", "sessionId", "run").agg(F.min("start").alias("start"), F.max("end").alias("end"))

    first_hour = F.col("start") - F.pmod(F.col("start"), F.lit(_HOUR))
    hours = merged.filter("end > start").withColumn("hour", F.explode(F.sequence(first_hour, F.col("end") - 1, F.lit(_HOUR))))
    pieces = hours.select(
        "user_id", "hour", "sessionId",
        F.greatest("start", "hour").alias("start"), F.least("end", F.col("hour") + _HOUR).alias("end"),
    ).checkpoint()

    changes = pieces.select("user_id", "hour", F.explode(F.array(
        F.struct(F.col("start").alias("at"), F.lit(1).alias("change")), F.struct(F.col("end").alias("at"), F.lit(-1).alias("change"))
    )).alias("c")).groupBy("user_id", "hour", "c.at").agg(F.sum("c.change").alias("change"))
    hour = Window.partitionBy("user_id", "hour").orderBy("at")
    playing = changes.select("user_id", "at", F.sum("change").over(hour).alias("sessions"), F.lead("at").over(hour).alias("until"))
    shared = playing.filter("sessions > 1").groupBy("user_id").agg(
        F.timestamp_micros(F.min("at")).alias("first_clash"), (F.sum(F.col("until") - F.col("at")) / 1_000_000).alias("shared_seconds")
    )

    other = pieces.toDF("user_id", "hour", "other", "other_start", "other_end")
    clash = (F.col("sessionId") < F.col("other")) & (F.col("start") < F.col("other_end")) & (F.col("other_start") < F.col("end"))
    pairs = pieces.join(other, ["user_id", "hour"]).filter(clash).select("user_id", "sessionId", "other").distinct()
    counts = pairs.groupBy("user_id").agg(F.count("*").alias("session_pairs"))
    return counts.join(shared, "user_id").select("user_id", "session_pairs", "first_clash", "shared_seconds")


# Reference SQL (DuckDB) for the account queries.
ACCOUNT_FUNNELS_SQL = (
    "WITH f(funnel, opens, completes) AS (VALUES ('upgrade', 'Upgrade', 'Submit Upgrade'), ('downgrade', 'Downgrade', "
    "'Submit Downgrade'), ('cancel', 'Cancel', 'Cancellation Confirmation'), ('register', 'Register', 'Submit Registration')), "
    "o AS (SELECT funnel, completes, sessionId, userId, min(ts) AS ts, min(itemInSession) AS item FROM listen_events "
    "JOIN f ON page = opens WHERE ts IS NOT NULL GROUP BY ALL), "
    "d AS (SELECT o.funnel, o.sessionId, o.userId, o.ts, bool_or(c.itemInSession > o.item) AS done FROM o LEFT JOIN "
    "listen_events c ON c.page = o.completes AND c.sessionId = o.sessionId AND c.userId = o.userId GROUP BY ALL) "
    "SELECT funnel, CAST(date_trunc('week', epoch_ms(ts)) AS DATE) AS week_start, count(*) AS entered, "
    "count(*) FILTER (done) AS completed, count(*) FILTER (done) / count(*) AS completion_rate FROM d GROUP BY 1, 2"
)
SESSION_LENGTH_BY_LEVEL_SQL = (
    "WITH u AS (SELECT DISTINCT * FROM listen_events WHERE userId <> ''), r AS (SELECT *, row_number() OVER (PARTITION BY "
    "sessionId, userId ORDER BY itemInSession DESC, ts DESC NULLS LAST, level) AS rn FROM u), s AS (SELECT min(level) "
    "FILTER (rn = 1) AS level, (max(ts) - min(ts)) / 1000 AS seconds, count(*) FILTER (page = 'NextSong') AS plays "
    "FROM r GROUP BY sessionId, userId) SELECT level, count(*) AS sessions, avg(seconds) AS avg_duration_seconds, "
    "median(seconds) AS median_duration_seconds, avg(plays) AS avg_plays, median(plays) AS median_plays FROM s GROUP BY level"
)
SHARED_ACCOUNTS_SQL = (
    "WITH p AS (SELECT userId AS u, sessionId AS s, ts * 1000 AS b, ts * 1000 + CAST(round(length * 1000000) AS BIGINT) AS e "
    "FROM (SELECT DISTINCT * FROM listen_events) WHERE page = 'NextSong' AND userId <> '' AND ts IS NOT NULL AND length > 0 "
    "AND isfinite(length)), clash AS (SELECT x.u, x.s AS s1, y.s AS s2, greatest(x.b, y.b) AS b, least(x.e, y.e) AS e FROM p x "
    "JOIN p y ON x.u = y.u AND x.s < y.s AND x.b < y.e AND y.b < x.e), runs AS (SELECT *, max(e) OVER (PARTITION BY u "
    "ORDER BY b, e ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen FROM clash) SELECT u AS user_id, "
    "count(DISTINCT (s1, s2)) AS session_pairs, make_timestamp(min(b)) AS first_clash, "
    "sum(greatest(e - greatest(b, coalesce(seen, b)), 0)) / 1000000 AS shared_seconds FROM runs GROUP BY u"
)
