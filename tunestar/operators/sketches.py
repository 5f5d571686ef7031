"""Cheap estimates at scale: distinct counts, quantiles, heavy hitters, and
similar listener pairs by prefix filtering.

HyperLogLog++ (``approx_count_distinct``) and the Greenwald-Khanna quantile
summary (``percentile_approx``) are mergeable aggregates: each task keeps a
fixed-size sketch per group and only sketches cross the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunestar.operators.activity import session_summary
from tunestar.operators.events import event_date, has_user, is_play
from tunestar.operators.ids import dense_ids


def approx_distinct_listeners_per_song(raw: DataFrame, log_size: int = 14) -> DataFrame:
    """Per (song, artist): exact plays and estimated distinct listeners.

    Sketches start as short lists and grow to 2 ** ``log_size`` bytes only for songs
    with many listeners; the error is then about 1 %.
    """
    p = raw.filter(is_play() & F.col("song").isNotNull() & F.col("artist").isNotNull() & has_user())
    return p.groupBy("song", "artist").agg(
        F.count(F.lit(1)).alias("plays"),
        F.hll_sketch_estimate(F.hll_sketch_agg("userId", log_size)).alias("listeners"),
    )


def approx_daily_active_users(raw: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Per UTC day: exact events and estimated distinct users."""
    rows = raw.filter(has_user() & F.col("ts").isNotNull())
    return rows.groupBy(event_date().alias("activity_date")).agg(
        F.count(F.lit(1)).alias("events"),
        F.approx_count_distinct("userId", rsd).alias("active_users"),
    )


QUANTILES = [0.5, 0.9, 0.99]


def approx_session_length_quantiles(raw: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median and tail quantiles of session length in events and in seconds.

    The rank error of ``percentile_approx`` is at most 1/accuracy of the
    number of values.
    """
    sessions = session_summary(raw)
    measures = sessions.select(
        F.col("events").cast("double").alias("events"),
        F.col("duration_seconds").cast("double").alias("seconds"),
    )
    agg = measures.agg(
        F.percentile_approx("events", QUANTILES, accuracy).alias("events_q"),
        F.count("events").alias("events_n"),
        F.percentile_approx("seconds", QUANTILES, accuracy).alias("seconds_q"),
        F.count("seconds").alias("seconds_n"),
    )
    rows = []
    for m in ("events", "seconds"):
        for i, q in enumerate(QUANTILES):
            rows.append(F.struct(
                F.lit(m).alias("measure"), F.lit(q).alias("q"),
                F.col(f"{m}_q")[i].cast("double").alias("value"), F.col(f"{m}_n").alias("sessions"),
            ))
    return agg.select(F.inline(F.array(*rows)))


def approx_heavy_hitter_songs(raw: DataFrame, share: float = 0.001) -> DataFrame:
    """Songs with more than ``share`` of all plays, in one aggregation pass.

    Counts per (song, artist) are combined map-side, so the hottest song costs
    one partial count per task; the total comes from the same counts.
    """
    p = raw.filter(is_play() & F.col("song").isNotNull() & F.col("artist").isNotNull())
    counts = p.groupBy("song", "artist").agg(F.count(F.lit(1)).alias("plays_estimate"))
    total = counts.agg(F.sum("plays_estimate").alias("_n"))
    out = counts.crossJoin(F.broadcast(total)).filter(F.col("plays_estimate") > F.col("_n") * share)
    return out.select("song", "artist", "plays_estimate", (F.col("plays_estimate") / F.col("_n")).alias("share"))


# Longs in the signature of a set, with a bit for the parity of each of its parts.
SIGNATURE = 16


def artist_sets(played: DataFrame, min_artists: int) -> DataFrame:
    """``user``, their ``artists`` as numbers from the least to the most widely played, and a signature."""
    user_artists = played.select(F.col("userId").alias("user"), "artist").distinct().checkpoint()
    spread = user_artists.groupBy("artist").agg(F.count(F.lit(1)).alias("users"))
    numbers = dense_ids(spread, ["users", "artist"], "number").select("artist", F.col("number").cast("int"))
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.col("number") % 64)
    part = F.floor(F.col("number") / 64) % SIGNATURE
    sets = user_artists.join(numbers, "artist").groupBy("user").agg(
        F.array_sort(F.collect_list("number")).alias("artists"),
        *[F.bit_xor(F.when(part == i, bit).otherwise(F.lit(0).cast("bigint"))).alias(f"bits_{i}") for i in range(SIGNATURE)],
    )
    return sets.filter(F.size("artists") >= min_artists).checkpoint()


def close_listeners(sets: DataFrame, threshold: float) -> DataFrame:
    """Pairs of users that may be as similar as ``threshold``, among them all that are.

    What two users share begins with one artist, and from there on both must have as
    many left as sets that similar share. Each artist that only one of them has changes
    one bit of a signature, so signatures that differ in more bits are of other sets.
    """
    # A hair less than the threshold, so that rounding never loses a pair.
    least = threshold - 1e-9
    size = F.size("artists")
    prefix = F.slice("artists", F.lit(1), (size - F.ceil(size * least) + 1).cast("int"))
    heads = sets.select("*", size.alias("size"), F.posexplode(prefix).alias("place", "artist"))
    heads = heads.withColumn("left", F.col("size") - F.col("place")).drop("artists", "place")
    one, two = (heads.withColumnsRenamed({c: f"{c}_{s}" for c in heads.columns if c != "artist"}) for s in "ab")
    both = F.col("size_a") + F.col("size_b")
    enough = F.least("left_a", "left_b") >= both * (least / (1 + least))
    changed = sum(F.bit_count(F.col(f"bits_{i}_a").bitwiseXOR(F.col(f"bits_{i}_b"))) for i in range(SIGNATURE))
    alike = changed <= both * ((1 - least) / (1 + least))
    return one.join(two, "artist").filter((F.col("user_a") < F.col("user_b")) & enough & alike).select("user_a", "user_b").distinct()


def similar_listeners(raw: DataFrame, min_artists: int = 10, threshold: float = 0.6) -> DataFrame:
    """Every pair of users whose played-artist sets have Jaccard index >= ``threshold``.

    Only pairs that may be that similar get their sets; similarities are exact.
    """
    sets = artist_sets(raw.filter(is_play() & has_user() & F.col("artist").isNotNull()), min_artists)
    a, b = (sets.select(F.col("user").alias(f"user_{s}"), F.col("artists").alias(f"set_{s}")) for s in "ab")
    common = F.size(F.array_intersect("set_a", "set_b"))
    scored = close_listeners(sets, threshold).join(a, "user_a").join(b, "user_b").select(
        "user_a", "user_b", (common / (F.size("set_a") + F.size("set_b") - common)).alias("similarity")
    )
    return scored.filter(F.col("similarity") >= threshold)


# Registers of a listener sketch, as a power of two: a standard error of 0.8 %.
LISTENER_REGISTERS = 14


def daily_listeners(raw: DataFrame) -> DataFrame:
    """Plays and a mergeable sketch of the listeners of every song on every day."""
    known = has_user() & F.col("ts").isNotNull() & F.col("song").isNotNull() & F.col("artist").isNotNull()
    return raw.filter(is_play() & known).groupBy("song", "artist", event_date().alias("date")).agg(
        F.count("*").alias("plays"), F.hll_sketch_agg("userId", LISTENER_REGISTERS).alias("listeners")
    )


def merge_listeners(summaries: DataFrame, keys: list[str]) -> DataFrame:
    """Plays and estimated distinct listeners of groups of daily summaries."""
    merged = summaries.groupBy(*keys).agg(F.sum("plays").alias("plays"), F.hll_union_agg("listeners").alias("listeners"))
    return merged.withColumn("listeners", F.hll_sketch_estimate("listeners"))


def listeners_in_period(summaries: DataFrame) -> DataFrame:
    """Plays and estimated listeners of every song by calendar week, month and quarter."""
    periods = F.explode(F.array(*[
        F.struct(F.lit(unit).alias("period"), F.to_date(F.date_trunc(unit, "date")).alias("period_start"))
        for unit in ("week", "month", "quarter")
    ]))
    return merge_listeners(summaries.select("*", periods.alias("p")).select("*", "p.*"), ["period", "period_start", "song", "artist"])


# Reference SQL (DuckDB): the exact values the estimates approximate.
APPROX_DISTINCT_LISTENERS_PER_SONG_SQL = (
    "SELECT song, artist, count(*) AS plays, count(DISTINCT userId) AS listeners FROM listen_events WHERE page = "
    "'NextSong' AND song IS NOT NULL AND artist IS NOT NULL AND userId <> '' GROUP BY 1, 2"
)
APPROX_DAILY_ACTIVE_USERS_SQL = (
    "SELECT CAST(epoch_ms(ts) AS DATE) AS activity_date, count(*) AS events, count(DISTINCT userId) AS active_users "
    "FROM listen_events WHERE userId <> '' AND ts IS NOT NULL GROUP BY 1"
)
APPROX_HEAVY_HITTER_SONGS_SQL = (
    "WITH c AS (SELECT song, artist, count(*) AS plays_estimate FROM listen_events WHERE page = 'NextSong' AND song "
    "IS NOT NULL AND artist IS NOT NULL GROUP BY 1, 2), n AS (SELECT sum(plays_estimate) AS n FROM c) SELECT song, "
    "artist, plays_estimate, plays_estimate / n AS share FROM c, n WHERE plays_estimate > n * 0.001"
)
