"""What changed between two versions of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def table_changes(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """Rows of ``new`` that were inserted, updated or deleted since ``old``.

    Both have one row per ``key`` and the same columns. Returns ``key_value`` as text,
    ``change`` and, for updates, the names of the columns that differ. NULLs are equal.
    """
    values = [c for c in new.columns if c != key]
    before = old.select(F.col(key).alias("_key"), F.struct(*values).alias("before"))
    after = new.select(F.col(key).alias("_key"), F.struct(*values).alias("after"))
    both = before.join(after, "_key", "full").where(~F.col("before").eqNullSafe(F.col("after")))
    differing = F.concat_ws(",", *[F.when(~F.col(f"before.{c}").eqNullSafe(F.col(f"after.{c}")), F.lit(c)) for c in values])
    change = F.when(F.col("before").isNull(), "inserted").when(F.col("after").isNull(), "deleted").otherwise("updated")
    found = both.select(F.col("_key").cast("string").alias("key_value"), change.alias("change"), differing.alias("changed_columns"))
    return found.withColumn("changed_columns", F.when(F.col("change") == "updated", F.col("changed_columns")))
