"""Benchmark passages in documents, found by a prefix-filtered set join.

A window is ten consecutive words of a benchmark item (all of a shorter one). A
document can only contain a window if it contains every word of it, so it is enough
to join on one: the window's rarest word among the documents. Where that word
occurs, the window's place in the document follows from the word's place in the
window; it must lie inside the document, and there the words are compared exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunestar.llm.joins import broadcast_if_small

WINDOW = 10
# Everything in ASCII but digits and letters separates words.
_BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.coalesce(text.cast("string"), F.lit("")), _BETWEEN), "")


def _lower(text: Column) -> Column:
    """A to Z in lower case; other letters stay."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def benchmark_windows(items: DataFrame, size: int = WINDOW) -> DataFrame:
    """Every window of every item: ``item_id``, ``words`` (text) and ``length``."""
    words = items.select(F.col("item_id").cast("string"), _words(_lower(F.col("text"))).alias("all")).where("size(all) > 0")
    starts = F.sequence(F.lit(1), F.greatest(F.size("all") - size + 1, F.lit(1)))
    windows = words.select("item_id", F.explode(F.transform(starts, lambda s: F.slice("all", s, size))).alias("w"))
    return windows.select("item_id", F.array_join("w", " ").alias("words"), F.size("w").alias("length")).distinct()


def _anchors(windows: DataFrame, docs: DataFrame) -> DataFrame:
    """Windows with their rarest word in the documents (``anchor``) and its place.

    Anchors are in Unicode lower case, which equal words share; it is cheaper than
    lowering A to Z alone and only adds places to compare.
    """
    places = windows.select("*", F.posexplode(F.split("words", " ")).alias("place", "word"))
    places = places.withColumn("anchor", F.lower("word")).drop("word")
    vocabulary = broadcast_if_small(places.select("anchor").distinct())
    used = docs.select(F.explode(_words(F.col("text"))).alias("word")).select(F.lower("word").alias("anchor"))
    counts = used.join(vocabulary, "anchor").groupBy("anchor").agg(F.count("*").alias("n"))
    # A window with a word that no document has cannot occur: the inner join and the
    # count of places drop it.
    rarest = F.min(F.struct("n", "anchor", "place"))
    found = places.join(counts, "anchor").groupBy("item_id", "words", "length")
    complete = found.agg(rarest.alias("r"), F.count("*").alias("known")).where("known = length")
    return complete.select("item_id", "words", "length", "r.anchor", "r.place")


def find_contamination(docs: DataFrame, items: DataFrame, size: int = WINDOW) -> DataFrame:
    """How much of each document lies inside benchmark windows.

    Words are runs of ASCII digits and letters (A to Z as a to z) and non-ASCII
    characters. Gives doc_id, ``n_words``, ``n_hit`` (words inside any occurrence of a
    window), ``n_items`` (items with an occurring window), ``items`` (their ids as text,
    sorted) and ``contaminated``. NULL texts have no words; items without words match
    nothing; items with a NULL id count as hits but are not listed. Repeated rows get
    the same result each.
    """
    # Rows are told apart by id and text, so that repeated ids do not mix.
    key = [F.coalesce(F.col("doc_id").cast("bigint"), F.lit(0)).alias("id_key"), F.xxhash64("doc_id", "text").alias("text_key")]
    anchors = broadcast_if_small(_anchors(benchmark_windows(items, size), docs).checkpoint())
    words = docs.select(*key, _words(F.col("text")).alias("all"))
    at = words.select("*", F.posexplode("all").alias("at", "word")).withColumn("anchor", F.lower("word"))
    start = F.col("at") - F.col("place")
    inside = at.join(anchors, "anchor").where((start >= 0) & (start + F.col("length") <= F.size("all")))
    same = _lower(F.array_join(F.slice("all", start + 1, F.col("length")), " ")) == F.col("words")
    hits = inside.where(same).select("id_key", "text_key", "item_id", start.alias("start"), (start + F.col("length")).alias("end"))

    earlier = Window.partitionBy("id_key", "text_key").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    covered = F.coalesce(F.max("end").over(earlier), F.lit(0))
    new = F.greatest(F.col("end") - F.greatest("start", covered), F.lit(0))
    by_doc = (
        hits.withColumn("new", new)
        .groupBy("id_key", "text_key")
        .agg(F.sum("new").alias("n_hit"), F.array_sort(F.collect_set("item_id")).alias("items"))
    )
    counted = docs.select("doc_id", *key, F.size(_words(F.col("text"))).cast("bigint").alias("n_words"))
    found = counted.join(by_doc, ["id_key", "text_key"], "left")
    listed = F.coalesce("items", F.array().cast("array<string>"))
    return found.select(
        "doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("bigint").alias("n_hit"),
        F.size(listed).cast("bigint").alias("n_items"),
        listed.alias("items"),
        F.col("n_hit").isNotNull().alias("contaminated"),
    )
