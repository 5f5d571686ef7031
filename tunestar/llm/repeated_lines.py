"""Lines that repeat an earlier line, exactly or with one word changed.

Equal lines are found by their hash. For the others, a line stands for what is left
around each of its gaps: the words before and after a place where a word is left out,
or where one is missing. All lines that agree around the same gap are within one
inserted, deleted or replaced word of each other, so the earliest of them makes all
others repeats, and grouping by hashes finds every such pair.

Two such lines also share their first or their second half, whichever the changed word
is not in. Only lines that share a half with another are given gaps, and only in the
other half.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunestar.llm.joins import broadcast_if_small

MIN_WORDS = 5
"""Shorter lines are never repeats."""
MIN_WORDS_EDITED = 10
"""Shorter lines are repeats only of equal lines."""

_SPACE = r"[\x09-\x0D\x20]+"
_LINE = ["doc_id", "line_no"]


def _has_words(least: int) -> Column:
    """Whether the line has that many words; reads no further than needed."""
    return F.col("line").rlike(rf"^[\x09-\x0D\x20]*([^\x09-\x0D\x20]+{_SPACE}){{{least - 1}}}[^\x09-\x0D\x20]")


def _lines(docs: DataFrame) -> DataFrame:
    lines = docs.select(F.col("doc_id").cast("bigint"), F.posexplode(F.split(F.col("text").cast("string"), "\n")).alias("line_no", "line"))
    return lines.where(_has_words(MIN_WORDS))


def _hashed(lines: DataFrame) -> DataFrame:
    return lines.withColumns({"hash_a": F.xxhash64("line"), "hash_b": F.xxhash64(F.lit(1), "line")})


def _halves(lines: DataFrame) -> DataFrame:
    """Two halves of every line for each length that the longer line of a pair can have.

    ``long`` is that length, ``half`` 0 or 1 and ``shared`` the hash of its words.
    """
    n, words = F.size("words"), F.col("words")

    def half(more: int, second: int) -> Column:
        long = n + more
        first_size = F.floor(long / 2).cast("int")
        part = F.slice(words, first_size + 1 - more, long - first_size) if second else F.slice(words, 1, first_size)
        return F.struct(
            long.alias("long"), F.lit(second).alias("half"), F.lit(more == 0).alias("is_long"), F.xxhash64(long, F.lit(second), part).alias("shared")
        )

    return lines.select(*_LINE, "hash_a", F.inline(F.array(*(half(more, second) for more in (0, 1) for second in (0, 1)))))


def _gaps(lines: DataFrame) -> DataFrame:
    """Hashes ``before`` and ``after`` of the words around each gap of every line.

    ``sides`` lists the (``long``, ``half``) that the line shares with others; gaps are
    made in the other half. A line of ``long`` words leaves out the word at the gap, one
    of a word less has its gap between two words or at an end.
    """
    key = [*_LINE, "hash_a"]
    n = F.size("words")
    placed = F.transform("words", lambda w, i: F.xxhash64(w, i - n))
    after = F.aggregate(placed, F.lit(0).cast("bigint"), lambda a, h: a.bitwiseXOR(h))
    # The end of the line is a place for a gap too.
    ended = F.concat("words", F.array(F.lit(None).cast("bigint")))
    # Beside posexplode, the total would be summed again for every word.
    totals = lines.select(*key, "sides", "words", n.alias("n"), after.alias("total"))
    words = totals.select(*key, "sides", "n", "total", F.posexplode(ended).alias("place", "word"))
    from_start = F.when(F.col("word").isNull(), F.lit(0)).otherwise(F.xxhash64("word", "place"))
    from_end = F.when(F.col("word").isNull(), F.lit(0)).otherwise(F.xxhash64("word", F.col("place") - F.col("n")))
    earlier = Window.partitionBy(*key).orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    words = words.select(*key, "sides", "n", "total", "place", from_start.alias("from_start"), from_end.alias("from_end"))
    summed = words.withColumns(
        {
            "before": F.coalesce(F.bit_xor("from_start").over(earlier), F.lit(0)),
            "rest": F.col("total").bitwiseXOR(F.coalesce(F.bit_xor("from_end").over(earlier), F.lit(0))),
        }
    )
    gaps = summed.select(*_LINE, "n", "place", "from_end", "before", "rest", F.inline("sides"))
    is_long = F.col("long") == F.col("n")
    in_second = F.col("place") >= F.floor(F.col("long") / 2)
    after = F.when(is_long, F.col("rest").bitwiseXOR(F.col("from_end"))).otherwise(F.col("rest"))
    return gaps.where((in_second == (F.col("half") == 0)) & (F.col("place") < F.col("long"))).select(
        *_LINE, F.xxhash64("long", "place", "before").alias("before"), F.xxhash64("long", "place", after).alias("after")
    )


def repeated_lines(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``line_no`` (from 0) of every line that repeats an earlier one.

    Earlier means a smaller document id, or a line further up in the same document.
    Lines under five words are left alone. A line counts as a repeat of an equal line,
    or, from ten words on, of one that differs in a single word.
    """
    lines = _lines(docs)
    first = F.min(F.struct(*_LINE)).alias("first")
    equal = _hashed(lines).groupBy("hash_a", "hash_b").agg(F.count("*").alias("n"), first).where("n > 1")
    equal = broadcast_if_small(equal.select("hash_a", "hash_b", "first").checkpoint())
    is_first = F.struct(*_LINE) == F.col("first")
    exact = _hashed(lines).join(equal, ["hash_a", "hash_b"]).where(~is_first).select(*_LINE)

    single = _hashed(lines).join(equal, ["hash_a", "hash_b"], "left").where(F.col("first").isNull() | is_first)
    words = F.transform(F.array_remove(F.split("line", _SPACE), ""), lambda w: F.xxhash64(w))
    single = single.where(_has_words(MIN_WORDS_EDITED)).select(*_LINE, "hash_a", words.alias("words"))
    halves = _halves(single)
    shared = halves.groupBy("shared").agg(F.count("*").alias("n"), F.max("is_long").alias("any_long")).where("n > 1 AND any_long")
    shared = broadcast_if_small(shared.select("shared").checkpoint())
    sides = F.collect_set(F.struct("long", "half")).alias("sides")
    sides = halves.join(shared, "shared", "left_semi").groupBy(*_LINE, "hash_a").agg(sides).checkpoint()
    # Repeated rows of a document have the same lines; one of each is enough.
    matched = single.join(broadcast_if_small(sides), [*_LINE, "hash_a"]).dropDuplicates([*_LINE, "hash_a"])
    gaps = _gaps(matched).checkpoint()
    earliest = gaps.groupBy("before", "after").agg(F.count("*").alias("n"), first).where("n > 1")
    earliest = broadcast_if_small(earliest.select("before", "after", "first").checkpoint())
    edited = gaps.join(earliest, ["before", "after"]).where(~is_first).select(*_LINE)
    return exact.union(edited).distinct()


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` without repeated lines, plus ``dropped_lines``, their numbers from 0.

    All columns stay; only ``text`` changes, and NULL stays NULL. A column that is
    already called ``dropped_lines`` is replaced. A text whose lines all repeat becomes
    empty. Rows that repeat a document id lose the same lines.
    """
    docs = docs.drop("dropped_lines")
    repeated = repeated_lines(docs).groupBy("doc_id").agg(F.array_sort(F.collect_set("line_no")).alias("dropped_lines"))
    found = docs.join(broadcast_if_small(repeated.checkpoint()), "doc_id", "left")
    kept = F.filter(F.split("text", "\n"), lambda _, i: ~F.array_contains("dropped_lines", i))
    text = F.when(F.col("dropped_lines").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))
    columns = [text.alias(c) if c == "text" else F.col(f"`{c}`") for c in docs.columns]
    return found.select(*columns, F.coalesce("dropped_lines", F.array().cast("array<int>")).alias("dropped_lines"))
