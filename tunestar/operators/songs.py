"""Song and artist analytics over the log: daily charts, regional charts,
trends, listener feedback and co-listening."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunestar.functions.calendar import week_start
from tunestar.operators.events import event_date, is_play, plays, session_key, unique_rows
from tunestar.operators.ids import dense_ids


def _named_plays(raw: DataFrame) -> DataFrame:
    return plays(raw).filter(F.col("song").isNotNull() & F.col("artist").isNotNull())


def _rank_within(counts: DataFrame, group: str, order, k: int) -> DataFrame:
    """Top ``k`` rows per ``group``; the window sees one row per counted item."""
    w = Window.partitionBy(group).orderBy(*order)
    return counts.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)


def top_songs_per_day(raw: DataFrame, k: int = 5) -> DataFrame:
    p = _named_plays(raw).filter(F.col("ts").isNotNull())
    counts = p.groupBy(event_date().alias("play_date"), "song", "artist").agg(F.count(F.lit(1)).alias("plays"))
    ranked = _rank_within(counts, "play_date", [F.col("plays").desc(), F.col("song"), F.col("artist")], k)
    return ranked.select("play_date", F.col("rank").cast("int"), "song", "artist", "plays")


def top_artists_by_state(raw: DataFrame, k: int = 3) -> DataFrame:
    """Top artists among listeners of each state (text after the last ', ')."""
    p = plays(raw).filter(F.col("artist").isNotNull() & F.col("location").contains(", "))
    state = F.substring_index(F.col("location"), ", ", -1)
    counts = p.groupBy(state.alias("state"), "artist").agg(F.count(F.lit(1)).alias("plays"))
    ranked = _rank_within(counts, "state", [F.col("plays").desc(), F.col("artist")], k)
    return ranked.select("state", F.col("rank").cast("int"), "artist", "plays")


def plays_by_release_decade(fact: DataFrame, keyed_songs: DataFrame) -> DataFrame:
    """Fact plays by release decade of the song ('unknown' for year 0 or NULL)."""
    per_song = fact.groupBy("song_id").agg(F.count(F.lit(1)).alias("_plays"))
    joined = per_song.join(keyed_songs.select("song_id", "year"), "song_id")
    year = F.col("year")
    decade = F.when(year.isNull() | (year == 0), F.lit("unknown")).otherwise(
        F.concat((F.floor(year / 10) * 10).cast("string"), F.lit("s"))
    )
    return joined.groupBy(decade.alias("decade")).agg(
        F.sum("_plays").cast("bigint").alias("plays"), F.countDistinct("song_id").alias("songs")
    )


def weekly_song_trends(raw: DataFrame) -> DataFrame:
    """Plays per song and week (Monday start) with the change from the week before."""
    p = _named_plays(raw).filter(F.col("ts").isNotNull())
    weekly = p.groupBy("song", "artist", week_start(event_date()).alias("week_start")).agg(
        F.count(F.lit(1)).alias("plays")
    )
    prev = weekly.select(
        "song", "artist", F.date_add("week_start", 7).alias("week_start"), F.col("plays").alias("prev_plays")
    )
    joined = weekly.join(prev, ["song", "artist", "week_start"], "left")
    return joined.select(
        "song", "artist", "week_start", "plays",
        F.coalesce("prev_plays", F.lit(0)).alias("prev_plays"),
        (F.col("plays") - F.coalesce("prev_plays", F.lit(0))).alias("change"),
    )


FEEDBACK = {"Thumbs Up": "thumbs_up", "Thumbs Down": "thumbs_down", "Add to Playlist": "playlist_adds"}


def song_feedback(raw: DataFrame) -> DataFrame:
    """Plays and feedback per song; feedback goes to the song playing at the time.

    Within a session (ordered by itemInSession, then time), a thumbs or
    playlist row is credited to the nearest earlier play. The window is
    partitioned by session, one listening session per group.
    """
    rows = unique_rows(raw)
    # Rows tied on (itemInSession, ts) are ordered by page, song and artist so
    # the credit does not depend on the order rows happen to arrive in.
    order = Window.partitionBy(*session_key()).orderBy(
        F.col("itemInSession"), F.col("ts").asc_nulls_last(), F.col("page").asc_nulls_last(),
        F.col("song").asc_nulls_last(), F.col("artist").asc_nulls_last(),
    )
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    playing = F.last(F.when(is_play(), F.struct("song", "artist")), ignorenulls=True).over(before)
    marked = rows.select(
        "page", "song", "artist", playing.alias("_playing")
    ).filter(is_play() | (F.col("page").isin(*FEEDBACK) & F.col("_playing").isNotNull()))
    credited = marked.select(
        F.when(is_play(), F.col("song")).otherwise(F.col("_playing.song")).alias("song"),
        F.when(is_play(), F.col("artist")).otherwise(F.col("_playing.artist")).alias("artist"),
        "page",
    )
    out = credited.groupBy("song", "artist").agg(
        F.count_if(is_play()).alias("plays"),
        *[F.count_if(F.col("page") == p).alias(name) for p, name in FEEDBACK.items()],
    ).filter(F.col("plays") > 0)
    votes = F.col("thumbs_up") + F.col("thumbs_down")
    return out.withColumn("like_ratio", F.when(votes > 0, F.col("thumbs_up") / votes))


# Groups that the partners of one song are dealt into, so that no task has all of a popular song's.
PARTNER_GROUPS = 8


def song_cooccurrence_similar(raw: DataFrame, k: int = 5) -> DataFrame:
    """For each song, the ``k`` songs played in the most of the same sessions.

    Songs are numbered in the order of their names, so pairs are two numbers and ties
    are settled without the names. Pairs are formed only inside a session and shuffled
    once, by song and group of partners: each group is counted and ranked where it is,
    and only the first ``k`` of each group meet.
    """
    p = plays(raw, distinct=False).filter(F.col("song").isNotNull() & F.col("artist").isNotNull())
    songs = dense_ids(p.select("song", "artist").distinct(), ["song", "artist"], "id").checkpoint()
    in_session = p.join(songs, ["song", "artist"]).select(*session_key(), "id").distinct().checkpoint()
    pairs = in_session.join(in_session.withColumnRenamed("id", "other"), session_key()).filter("id != other")
    dealt = pairs.select("id", "other", (F.col("other") % PARTNER_GROUPS).alias("part")).repartition("id", "part")
    counts = dealt.groupBy("id", "part", "other").agg(F.count("*").alias("sessions"))
    order = (F.col("sessions").desc(), F.col("other"))
    first = counts.withColumn("rank", F.row_number().over(Window.partitionBy("id", "part").orderBy(*order)))
    ranked = _rank_within(first.filter(F.col("rank") <= k).drop("rank", "part"), "id", order, k)
    others = songs.toDF("other", "other_song", "other_artist")
    return ranked.join(songs, "id").join(others, "other").select(
        "song", "artist", F.col("rank").cast("int"), "other_song", "other_artist", "sessions"
    )


def artist_plays_by_state_share(raw: DataFrame) -> DataFrame:
    """Each artist's share of the plays in a state, against the share in all states."""
    located = raw.filter(is_play() & F.col("artist").isNotNull() & F.contains(F.col("location"), F.lit(", ")))
    state = F.substring_index("location", ", ", -1)
    counts = unique_rows(located).groupBy(state.alias("state"), "artist").agg(F.count("*").alias("plays")).checkpoint()
    states = counts.groupBy("state").agg(F.sum("plays").alias("in_state"))
    artists = counts.groupBy("artist").agg(F.sum("plays").alias("of_artist"))
    everything = counts.agg(F.sum("plays").alias("all_plays"))
    shares = counts.join(states, "state").join(artists, "artist").crossJoin(F.broadcast(everything)).select(
        "state", "artist", "plays",
        (F.col("plays") / F.col("in_state")).alias("state_share"), (F.col("of_artist") / F.col("all_plays")).alias("national_share"),
    )
    return shares.withColumn("lift", F.col("state_share") / F.col("national_share"))


# Reference SQL (DuckDB) for the song queries.
_NAMED_PLAYS = (
    "(SELECT DISTINCT * FROM listen_events) WHERE page = 'NextSong' AND song IS NOT NULL AND artist IS NOT NULL"
)
TOP_SONGS_PER_DAY_SQL = (
    "WITH p AS (SELECT CAST(epoch_ms(ts) AS DATE) AS play_date, song, artist, count(*) AS plays FROM "
    + _NAMED_PLAYS + " AND ts IS NOT NULL GROUP BY 1, 2, 3), r AS (SELECT *, row_number() OVER (PARTITION BY "
    "play_date ORDER BY plays DESC, song, artist) AS rank FROM p) SELECT play_date, CAST(rank AS INTEGER) AS rank, "
    "song, artist, plays FROM r WHERE rank <= 5"
)
TOP_ARTISTS_BY_STATE_SQL = (
    "WITH p AS (SELECT regexp_extract(location, '.*, (.*)$', 1) AS state, artist, count(*) AS plays FROM (SELECT "
    "DISTINCT * FROM listen_events) WHERE page = 'NextSong' AND artist IS NOT NULL AND contains(location, ', ') "
    "GROUP BY 1, 2), r AS (SELECT *, row_number() OVER (PARTITION BY state ORDER BY plays DESC, artist) AS rank "
    "FROM p) SELECT state, CAST(rank AS INTEGER) AS rank, artist, plays FROM r WHERE rank <= 3"
)
WEEKLY_SONG_TRENDS_SQL = (
    "WITH w AS (SELECT song, artist, CAST(date_trunc('week', CAST(epoch_ms(ts) AS DATE)) AS DATE) AS week_start, "
    "count(*) AS plays FROM " + _NAMED_PLAYS + " AND ts IS NOT NULL GROUP BY 1, 2, 3) SELECT a.song, a.artist, "
    "a.week_start, a.plays, coalesce(b.plays, 0) AS prev_plays, a.plays - coalesce(b.plays, 0) AS change FROM w a "
    "LEFT JOIN w b ON a.song = b.song AND a.artist = b.artist AND b.week_start = a.week_start - 7"
)
SONG_FEEDBACK_SQL = (
    "WITH o AS (SELECT page, song, artist, last(CASE WHEN page = 'NextSong' THEN {'song': song, 'artist': artist} "
    "END IGNORE NULLS) OVER (PARTITION BY sessionId, userId ORDER BY itemInSession, ts NULLS LAST, page NULLS LAST, "
    "song NULLS LAST, artist NULLS LAST ROWS BETWEEN "
    "UNBOUNDED PRECEDING AND 1 PRECEDING) AS playing FROM (SELECT DISTINCT * FROM listen_events)), c AS (SELECT "
    "CASE WHEN page = 'NextSong' THEN song ELSE playing.song END AS song, CASE WHEN page = 'NextSong' THEN artist "
    "ELSE playing.artist END AS artist, page FROM o WHERE page = 'NextSong' OR (page IN ('Thumbs Up', 'Thumbs Down', "
    "'Add to Playlist') AND playing IS NOT NULL)), g AS (SELECT song, artist, count(*) FILTER (WHERE page = "
    "'NextSong') AS plays, count(*) FILTER (WHERE page = 'Thumbs Up') AS thumbs_up, count(*) FILTER (WHERE page = "
    "'Thumbs Down') AS thumbs_down, count(*) FILTER (WHERE page = 'Add to Playlist') AS playlist_adds FROM c GROUP "
    "BY song, artist) SELECT *, CASE WHEN thumbs_up + thumbs_down > 0 THEN thumbs_up / (thumbs_up + thumbs_down) "
    "END AS like_ratio FROM g WHERE plays > 0"
)
SONG_COOCCURRENCE_SIMILAR_SQL = (
    "WITH s AS (SELECT DISTINCT sessionId, userId, song, artist FROM listen_events WHERE page = 'NextSong' AND song "
    "IS NOT NULL AND artist IS NOT NULL), p AS (SELECT a.song, a.artist, b.song AS other_song, b.artist AS "
    "other_artist, count(*) AS sessions FROM s a JOIN s b ON a.sessionId = b.sessionId AND a.userId = b.userId AND "
    "(a.song <> b.song OR a.artist <> b.artist) GROUP BY 1, 2, 3, 4), r AS (SELECT *, row_number() OVER (PARTITION "
    "BY song, artist ORDER BY sessions DESC, other_song, other_artist) AS rank FROM p) SELECT song, artist, "
    "CAST(rank AS INTEGER) AS rank, other_song, other_artist, sessions FROM r WHERE rank <= 5"
)
PLAYS_BY_RELEASE_DECADE_SQL = (
    "{staged}{star} SELECT CASE WHEN k.year IS NULL OR k.year = 0 THEN 'unknown' ELSE CAST(k.year // 10 * 10 AS "
    "VARCHAR) || 's' END AS decade, count(*) AS plays, count(DISTINCT f.song_id) AS songs FROM fact f JOIN "
    "songs_keyed k ON f.song_id = k.song_id GROUP BY 1"
)
ARTIST_PLAYS_BY_STATE_SHARE_SQL = (
    "WITH p AS (SELECT regexp_extract(location, '.*, (.*)$', 1, 's') AS state, artist FROM (SELECT DISTINCT * FROM listen_events) "
    "WHERE page = 'NextSong' AND artist IS NOT NULL AND contains(location, ', ')), n AS (SELECT state, artist, count(*) AS plays "
    "FROM p GROUP BY 1, 2), w AS (SELECT *, plays / sum(plays) OVER (PARTITION BY state) AS state_share, sum(plays) OVER "
    "(PARTITION BY artist) / sum(plays) OVER () AS national_share FROM n) SELECT *, state_share / national_share AS lift FROM w"
)
