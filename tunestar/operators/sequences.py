"""Songs that many sessions play in the same order."""

from __future__ import annotations

import math

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunestar.operators.events import plays, session_key

LEAST_SHARE = 0.05
LEAST_SESSIONS = 10


def song_sequences(raw: DataFrame, least_share: float = LEAST_SHARE, least_sessions: int = LEAST_SESSIONS) -> DataFrame:
    """Every ordered list of two or more songs that enough sessions play in that order.

    Other plays may come between the songs, and a song may recur. Songs that too few
    sessions play at all are left out first, since no sequence with them can be frequent.
    """
    known = plays(raw.filter(F.col("song").isNotNull() & F.col("artist").isNotNull()))
    song = F.to_json(F.array("song", "artist")).alias("item")
    played = known.select(*session_key(), "itemInSession", "ts", "song", "artist", song).checkpoint()
    sessions = played.select(*session_key()).distinct().count()
    least = max(math.ceil(least_share * sessions), least_sessions)
    frequent = played.select(*session_key(), "item").distinct().groupBy("item").count().where(F.col("count") >= least)
    place = F.struct("itemInSession", F.col("ts").isNull().alias("untimed"), "ts", "song", "artist", "item")
    ordered = played.join(frequent.select("item"), "item").groupBy(*session_key()).agg(F.array_sort(F.collect_list(place)).alias("plays"))
    sequences = ordered.where(F.size("plays") > 1).select(F.transform("plays", lambda p: F.array(p["item"])).alias("sequence")).checkpoint()
    # Sessions with fewer than two frequent songs hold no sequence; the least share is of those left.
    held = max(sequences.count(), 1)
    span = PrefixSpan(minSupport=min((least - 0.5) / held, 1.0), maxPatternLength=2**31 - 1)
    found = span.findFrequentSequentialPatterns(sequences).where((F.size("sequence") > 1) & (F.col("freq") >= least))
    songs = F.transform("sequence", lambda s: F.from_json(s[0], "array<string>"))
    return found.select(songs.alias("s"), "freq").select(
        F.transform("s", lambda s: s[0]).alias("songs"), F.transform("s", lambda s: s[1]).alias("artists"),
        F.col("freq").alias("sessions"), (F.col("freq") / sessions).alias("share"),
    )
