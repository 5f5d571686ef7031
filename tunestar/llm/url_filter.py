"""URL filtering: fixed rules first, then a naive Bayes judgement of the words in
the host and path.

Host names often run words together. A unigram model splits them into the most
likely words (Viterbi), and multinomial naive Bayes scores those words and the words
of the path. Its labels come from the urls themselves: a url whose host holds one
of the seed words is taken as unwanted, so words that keep such company count as
evidence too. Every word of every url counts. Tasks hold the evidence of words that make
up at least ``1 / FREQUENT`` of all; that of rarer words is joined to the urls they occur
in, so no task's memory follows the data.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FREQUENT = 100_000
LONGEST = 20
SMOOTHING = 0.1
"""Occurrences of every word that each class starts with."""
_WORD = re.compile(r"[a-z]+|[^\W\d_a-z]+")

# Words of hosts that mostly serve gambling, pornography, spam or malware.
SEEDS = (
    "adult bet bets betting bingo bitcoin casino cialis crack escort farm gambling hentai jackpot keygen loan loans "
    "lottery malware nude phishing pills poker porn replica roulette sex slots spam torrent viagra warez xxx"
).split()
# Common words of host names, so that names made of them are split from the start.
COMMON = (
    "article best blog book buy car cheap city club daily deal digital direct easy fast forum free game games global "
    "good group guide health help home host info job live local mail market media mobile money my net new news now "
    "online page photo play press pro school search shop site smart social sport sports store tech the time today top "
    "travel video web wiki win work world zone"
).split()


class Rule(NamedTuple):
    """``verdict`` for a host, its subdomains, and paths that start with ``path``."""

    verdict: str
    host: str
    path: str


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A to Z in lower case) and path; both empty for NULL or without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, pattern, i), F.lit("")) for i in (1, 2))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def matching_rule(host: Column, path: Column, rules: list[Rule]) -> tuple[Column, Column]:
    """The longest rule that fits, written as host and path, and its verdict; NULL if none."""
    name, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        name = F.when(fits, rule.host + rule.path).otherwise(name)
        verdict = F.when(fits, rule.verdict).otherwise(verdict)
    return name, verdict


class Segmenter:
    """Splits letters that run together into the most likely words."""

    def __init__(self, counts: dict[str, int]) -> None:
        total = sum(counts.values()) + 1
        self.cost = {word: math.log(total / n) for word, n in counts.items()}
        self.unknown = math.log(total)
        self.longest = max(LONGEST, *map(len, counts)) if counts else LONGEST
        self.split = lru_cache(maxsize=100_000)(self._split)

    def _split(self, name: str) -> tuple[str, ...]:
        """An unknown word costs more with every letter; known words may be as long as they are."""
        best: list[tuple[float, int]] = [(0.0, 0)]
        for end in range(1, len(name) + 1):
            options = []
            for start in range(max(0, end - self.longest), end):
                size = end - start
                cost = self.cost.get(name[start:end], self.unknown + 2.3 * size)
                options.append((best[start][0] + cost, start))
            best.append(min(options))
        words, end = [], len(name)
        while end:
            start = best[end][1]
            words.append(name[start:end])
            end = start
        return tuple(reversed(words))

    def words(self, host: str, path: str) -> tuple[list[str], list[str]]:
        """Words of the host, each after ``h:``, and of the path, after ``p:``."""
        in_host = ["h:" + word for name in _WORD.findall(host) for word in self.split(name)]
        return in_host, ["p:" + word for word in _WORD.findall(path.lower())]


def _word_slices(counts: dict[str, int]) -> Callable:
    unwanted = {"h:" + word for word in SEEDS}

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        segmenter = Segmenter(counts)
        for batch in batches:
            seen: dict[str, list[int]] = {}
            for host, path in zip(batch.host, batch.path, strict=True):
                in_host, in_path = segmenter.words(host, path)
                label = not unwanted.isdisjoint(in_host)
                for word in in_host + in_path:
                    seen.setdefault(word, [0, 0])[label] += 1
            rows = [(word, good, bad) for word, (good, bad) in seen.items()]
            yield pd.DataFrame(rows, columns=["word", "good", "bad"])

    return run


def _score_slices(counts: dict[str, int], evidence: dict[str, float]) -> Callable:
    """Sum the frequent words' evidence of each url and list its other words."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        segmenter = Segmenter(counts)
        for batch in batches:
            odds, rare = [], []
            for host, path in zip(batch.host, batch.path, strict=True):
                words = [word for part in segmenter.words(host, path) for word in part]
                odds.append(sum(evidence.get(word, 0.0) for word in words))
                rare.append([word for word in words if word not in evidence])
            yield batch.assign(log_odds=odds, rare=rare)

    return run


class _Words(NamedTuple):
    segments: dict[str, int]
    """Frequent words and how often they occur, to split hosts with."""
    evidence: dict[str, float]
    """Log odds of frequent words."""
    rare: DataFrame
    """``word`` and ``odds`` of all other words."""
    prior: float


def _fit(urls: DataFrame) -> _Words:
    # Hyphens and dots show where words end; names without a hyphen may be several words.
    parts = F.explode(F.split(F.concat_ws("/", F.when(F.col("host").contains("-"), F.col("host")), F.lower("path")), r"[^\p{L}]+"))
    counted = urls.select(parts.alias("word")).where(F.length("word") > 1).groupBy("word").count()
    total = counted.agg(F.coalesce(F.sum("count"), F.lit(0))).first()[0]
    words = {r["word"]: r["count"] for r in counted.where(F.col("count") * FREQUENT >= total).collect()}
    floor = total // 1000 + 1
    words |= {word: max(words.get(word, 0), floor) for word in SEEDS + COMMON}

    labelled = urls.mapInPandas(_word_slices(words), "word string, good bigint, bad bigint")
    by_word = labelled.groupBy("word").agg(F.sum("good").alias("good"), F.sum("bad").alias("bad")).checkpoint()
    good, bad, distinct = by_word.agg(F.coalesce(F.sum("good"), F.lit(0)), F.coalesce(F.sum("bad"), F.lit(0)), F.count("*")).first()
    balance = math.log((good + SMOOTHING * distinct + 1) / (bad + SMOOTHING * distinct + 1))
    odds = (F.log((F.col("bad") + SMOOTHING) / (F.col("good") + SMOOTHING)) + balance).alias("odds")
    is_frequent = (F.col("good") + F.col("bad")) * FREQUENT >= good + bad
    evidence = {r["word"]: r["odds"] for r in by_word.where(is_frequent).select("word", odds).collect()}
    return _Words(words, evidence, by_word.where(~is_frequent).select("word", odds), math.log((bad + 1) / (good + 1)))


def judge_urls(pages: DataFrame, rules: list[Rule]) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` (allow or block) of every page.

    The longest fitting rule decides; without one, naive Bayes blocks a url that is
    more likely unwanted than not. A url without a host or path has no words and is
    allowed while unwanted urls are the minority. Repeated rows are judged each.
    """
    host, path = url_parts(F.col("url").cast("string"))
    urls = pages.select(F.col("page_id").cast("bigint"), host.alias("host"), path.alias("path"))
    words = _fit(urls.select("host", "path"))
    numbered = urls.withColumn("row", F.monotonically_increasing_id())
    schema = "page_id bigint, host string, path string, row bigint, log_odds double, rare array<string>"
    scored = numbered.mapInPandas(_score_slices(words.segments, words.evidence), schema)
    if not words.rare.isEmpty():
        # Stored, so that a lost task can't number the rows anew between the two readings.
        scored = scored.checkpoint()
        more = scored.select("row", F.explode("rare").alias("word")).join(words.rare, "word").groupBy("row").agg(F.sum("odds").alias("odds"))
        scored = scored.join(more, "row", "left").withColumn("log_odds", F.col("log_odds") + F.coalesce("odds", F.lit(0.0)))
    scored = scored.withColumn("log_odds", F.col("log_odds") + words.prior)
    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    learned = F.when(F.col("log_odds") > 0, "block").otherwise("allow")
    return scored.select("page_id", "host", "path", rule.alias("rule"), F.coalesce(verdict, learned).alias("verdict"), "log_odds")
