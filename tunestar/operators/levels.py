"""Listening within subscription periods."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def plays_at_level(periods: DataFrame, plays: DataFrame) -> DataFrame:
    """Plays, active days and seconds of every subscription period, also those without plays.

    ``periods`` has user_id, level, valid_from and valid_to, as a level history gives
    them; ``plays`` has user_id, ts and length. A play belongs to the last period that
    began at or before it. That period is looked for within the user's day, and only
    each day's first plays take it from the days before, so that a busy user is spread
    over as many groups as days.
    """
    began = F.struct("valid_from", "level").alias("began")
    starts = periods.select("user_id", F.col("valid_from").alias("ts"), F.lit(0.0).alias("length"), F.lit(False).alias("is_play"), began)
    seconds = F.when(F.abs("length") < float("inf"), F.col("length")).otherwise(0.0)
    played = plays.select("user_id", "ts", seconds.alias("length"), F.lit(True).alias("is_play"), F.lit(None).alias("began"))
    rows = starts.unionByName(played).withColumn("day", F.to_date("ts"))

    in_day = Window.partitionBy("user_id", "day").orderBy("ts", "is_play", "began.level")
    rows = rows.withColumn("period", F.last("began", ignorenulls=True).over(in_day))
    by_day = Window.partitionBy("user_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = rows.groupBy("user_id", "day").agg(F.max("began").alias("last"))
    days = days.select("user_id", "day", F.last("last", ignorenulls=True).over(by_day).alias("earlier"))
    found = rows.where("is_play").join(days, ["user_id", "day"]).withColumn("period", F.coalesce("period", "earlier"))

    daily = found.groupBy("user_id", "period", "day").agg(F.count("*").alias("plays"), F.sum("length").alias("seconds"))
    totals = daily.groupBy("user_id", "period.valid_from", "period.level").agg(
        F.sum("plays").alias("plays"), F.count("*").alias("active_days"), F.sum("seconds").alias("seconds")
    )
    joined = periods.join(totals, ["user_id", "valid_from", "level"], "left").fillna(0, ["plays", "active_days", "seconds"])
    return joined.select("user_id", "level", "valid_from", "valid_to", "plays", "active_days", "seconds")
