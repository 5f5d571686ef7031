"""Log probabilities of texts under a class-based bigram model.

Every word belongs to a class. A word's chance is that of its class after the class of
the word before, times its share of its own class.

Classes are made in two steps of exchange clustering. The first settles 32 classes on the
driver, from pairs of units: words that make up at least ``1 / UNITS`` of the training
tokens, and all rarer words by their last three bytes. At most ``2 * UNITS + 1`` units
exist, however large the corpus. The second counts on Spark, for every word of the
vocabulary, the classes of the words before it, and in each sweep moves every word to
the class that makes its own occurrences most likely. What stands before a word is always
seen by its unit's class.

Words with at least ``1 / FREQUENT`` of the tokens (at most ``FREQUENT`` of them) go to
every task with their class; the occurrences of all rarer words are joined with theirs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunestar.llm.wordhash import LOWER, Texts, find_words, mix, text_slices

UNITS = 1000
FREQUENT = 1_000_000
CLASSES = 32
SWEEPS = 6
END = np.uint64(1)
_BUFFERED = 500_000


class Tokens(NamedTuple):
    """Words of some texts with one end token after each text."""

    words: np.ndarray
    endings: np.ndarray
    text: np.ndarray


def _tokens(texts: Texts) -> Tokens:
    n = len(texts.offsets) - 1
    found = find_words(texts)
    size = len(found.hashes) + n
    place = np.arange(len(found.hashes)) + found.text
    words, endings = np.full(size, END), np.zeros(size, np.int64)
    words[place] = found.hashes
    data, last = LOWER[texts.data], found.starts + found.lengths - 1
    for i in range(3):
        inside = found.lengths > i
        endings[place[inside]] += data[last[inside] - i].astype(np.int64) << (8 * i)
    return Tokens(words, endings, np.repeat(np.arange(n), np.bincount(found.text, minlength=n) + 1))


def _summed(parts: Iterator[list[np.ndarray]], names: list[str]) -> Iterator[pa.RecordBatch]:
    """Count equal rows of the arrays (first one decides), half a million or so at a time."""

    def flush(held: list[list[np.ndarray]]) -> pa.RecordBatch:
        columns = [np.concatenate(c) for c in zip(*held, strict=True)]
        _, first, counts = np.unique(columns[0], return_index=True, return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(c[first].view(np.int64)) for c in columns] + [pa.array(counts)], names)

    held, size = [], 0
    for part in parts:
        held.append(part)
        size += len(part[0])
        if size >= _BUFFERED:
            yield flush(held)
            held, size = [], 0
    if held:
        yield flush(held)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    tokens = (_tokens(texts) for batch in batches for _, texts in text_slices(batch))
    return _summed(([t.words, t.endings] for t in tokens), ["word", "ending", "n"])


class Units(NamedTuple):
    """What is clustered: frequent words, then frequent endings, then all the rest."""

    words: np.ndarray
    endings: np.ndarray

    def of(self, tokens: Tokens) -> np.ndarray:
        unit = np.full(len(tokens.words), len(self.words) + len(self.endings))
        for keys, values, base in ((self.endings, tokens.endings, len(self.words)), (self.words, tokens.words, 0)):
            if len(keys):
                place = np.minimum(np.searchsorted(keys, values), len(keys) - 1)
                found = keys[place] == values
                unit[found] = place[found] + base
        return unit


def _count_pairs(units: Units) -> Callable:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = len(units.words) + len(units.endings) + 1
        # Each text starts after an end token, and so does every slice.
        end = units.of(Tokens(np.array([END]), np.array([0]), np.array([0])))
        each = (units.of(_tokens(texts)) for batch in batches for _, texts in text_slices(batch))
        return _summed(([np.concatenate([end, u[:-1]]) * size + u] for u in each), ["pair", "n"])

    return count


def _xlogx(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1))


def exchange_clusters(pairs: np.ndarray, classes: int = CLASSES, sweeps: int = 12) -> np.ndarray:
    """Class of each unit, from the matrix of how often unit follows unit.

    Starts with units dealt out by frequency and moves each to its best class until
    a sweep moves none, which maximises the likelihood of the class bigrams step by step.
    """
    size = len(pairs)
    order = np.argsort(-pairs.sum(axis=0), kind="stable")
    group = np.empty(size, np.int64)
    group[order] = np.arange(size) % classes
    member = np.eye(classes)[group]
    follows, precedes = pairs @ member, pairs.T @ member
    between = member.T @ follows
    for _ in range(sweeps):
        moved = 0
        for u in order:
            old, twice = group[u], pairs[u, u]
            out, into = follows[u].copy(), precedes[u].copy()
            out[old] -= twice
            into[old] -= twice
            between[old] -= out
            between[:, old] -= into
            between[old, old] -= twice
            now = _xlogx(between)
            row = _xlogx(between + out) - now
            column = _xlogx(between + into[:, None]) - now
            own = np.diagonal(between)
            gain = row.sum(axis=1) - np.diagonal(row) + column.sum(axis=0) - np.diagonal(column)
            gain += _xlogx(own + out + into + twice) - _xlogx(own)
            for sums, more in ((between.sum(axis=1) + into, out.sum()), (between.sum(axis=0) + out, into.sum())):
                gain -= _xlogx(sums + more + twice) - _xlogx(sums)
            new = int(np.argmax(gain))
            if gain[new] <= gain[old] + 1e-9:
                new = old
            between[new] += out
            between[:, new] += into
            between[new, new] += twice
            if new != old:
                moved += 1
                group[u] = new
                for table, counts in ((follows, pairs[:, u]), (precedes, pairs[u])):
                    table[:, old] -= counts
                    table[:, new] += counts
        if not moved:
            break
    return group


def _classes_before(units: Units, group: np.ndarray, tokens: Tokens) -> np.ndarray:
    """Class of what stands before each token. Each text starts after an end token."""
    end = Tokens(np.array([END]), np.array([0]), np.array([0]))
    return np.concatenate([group[units.of(end)], group[units.of(tokens)][:-1]])


def _count_contexts(units: Units, group: np.ndarray) -> Callable:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        each = (_tokens(texts) for batch in batches for _, texts in text_slices(batch))
        found = ((t.words, _classes_before(units, group, t)) for t in each)
        return _summed(([mix(words + mix(before)), words, before] for words, before in found), ["key", "word", "before", "n"])

    return count


def best_classes(seen: np.ndarray, between: np.ndarray) -> np.ndarray:
    """The class that makes each word's occurrences most likely.

    ``seen`` has a row per word with how often it follows each class, ``between`` how often
    the words of each class (column) follow each class (row).
    """
    between = between + 0.5
    return (seen @ np.log(between / between.sum(axis=0))).argmax(axis=1)


def _seen(batch: pa.RecordBatch) -> np.ndarray:
    lists = batch.column("contexts")
    owner = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
    before, n = lists.flatten().flatten()
    seen = np.zeros((len(lists), CLASSES))
    seen[owner, before.to_numpy()] = n.to_numpy()
    return seen


def _sum_classes(between: np.ndarray) -> Callable:
    """For each class: how often its words follow each class, its words, and those seen once."""

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((CLASSES + 2, CLASSES))
        for batch in batches:
            seen = _seen(batch)
            member = np.eye(CLASSES)[best_classes(seen, between)]
            sums += np.vstack([seen.T @ member, member.sum(axis=0), (seen.sum(axis=1) == 1) @ member])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(sums.size)), pa.array(sums.ravel().astype(np.int64))], ["cell", "n"])

    return total


def _assign(between: np.ndarray) -> Callable:
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = _seen(batch)
            columns = [batch.column("word"), pa.array(seen.sum(axis=1).astype(np.int64)), pa.array(best_classes(seen, between))]
            yield pa.RecordBatch.from_arrays(columns, ["word", "n", "class"])

    return assign


def log_chances(between: np.ndarray, words: np.ndarray, unseen: int) -> np.ndarray:
    """log10 of a word's chance after each class (row), by its own class (column), less log10(count + 1).

    Each word counts once more than it occurred, and a word never seen once, in the class
    ``unseen``. Transitions are smoothed by the classes' sizes, so all chances add up to 1.
    """
    size = between.sum(axis=0) + words
    size[unseen] += 1
    transition = (between + 10 * size / size.sum()) / (between.sum(axis=1, keepdims=True) + 10)
    # A class without words is never looked up.
    return np.log10(np.maximum(transition, 1e-300) / np.maximum(size, 1))


class Model(NamedTuple):
    units: Units
    group: np.ndarray
    """Class of each unit."""
    chances: np.ndarray
    """As ``log_chances`` gives them."""
    unseen: int
    frequent: np.ndarray
    log_count: np.ndarray
    """log10(count + 1) of each frequent word."""
    own: np.ndarray
    """Class of each frequent word."""
    base: float
    """log10 of what a word's count + 1 is divided by in the unigram model."""


def _score_slices(model: Model) -> Callable:
    """Rows of two kinds: one with the sums of a text (rare 0), one per rare word of it (rare 1)."""
    names = ["row", "doc_id", "word", "before", "rare", "n_tokens", "n_known", "log_counts", "log_model"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in text_slices(batch):
                n = rows.num_rows
                tokens = _tokens(texts)
                before = _classes_before(model.units, model.group, tokens)
                distinct, where = np.unique(tokens.words, return_inverse=True)
                place = np.minimum(np.searchsorted(model.frequent, distinct), len(model.frequent) - 1)
                known = (model.frequent[place] == distinct)[where]
                place = place[where]
                log_count = np.where(known, model.log_count[place], 0.0)
                log_model = np.where(known, model.chances[before, model.own[place]] + log_count, 0.0)
                row = rows.column("row").to_numpy(zero_copy_only=False)
                per_text = [np.bincount(tokens.text, w, minlength=n) for w in (None, known, log_count, log_model)]
                rare = np.flatnonzero(~known)
                none, nil = np.zeros(len(rare), np.int64), np.zeros(len(rare))
                columns = [
                    np.concatenate([row, row[tokens.text[rare]]]),
                    rows.column("doc_id").take(pa.array(np.concatenate([np.arange(n), tokens.text[rare]]))),
                    np.concatenate([mix(row), tokens.words[rare]]).view(np.int64),
                    np.concatenate([np.zeros(n, np.int64), before[rare]]),
                    np.concatenate([np.zeros(n, np.int64), none + 1]),
                    np.concatenate([per_text[0], none]),
                    np.concatenate([per_text[1].astype(np.int64), none]),
                    np.concatenate([per_text[2], nil]),
                    np.concatenate([per_text[3], nil]),
                ]
                yield pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], names)

    return score


def _arrays(rows: DataFrame) -> list[np.ndarray]:
    """Columns of a DataFrame of bounded size, sorted by the first as unsigned."""
    table = rows.toPandas()
    columns = [table[c].to_numpy() for c in table]
    columns[0] = columns[0].astype(np.int64).view(np.uint64)
    order = np.argsort(columns[0])
    return [c[order] for c in columns]


def _units(training: DataFrame) -> tuple[Units, np.ndarray, np.ndarray]:
    """The units, the class of each, and how often each class follows each."""
    counted = training.mapInArrow(_count_words, "word bigint, ending bigint, n bigint")
    counts = counted.groupBy("word").agg(F.max("ending").alias("ending"), F.sum("n").alias("n")).checkpoint()
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    words, _ = _arrays(counts.where(F.col("n") * UNITS >= total).select("word", "n"))
    # Rarer words by ending.
    rest = counts.where(F.col("n") * UNITS < total).groupBy("ending").agg(F.sum("n").alias("n"))
    endings, _ = _arrays(rest.where(F.col("n") * UNITS >= total))
    units = Units(words, endings.view(np.int64))
    size = len(words) + len(endings) + 1
    pairs = np.zeros((size, size))
    counted = training.mapInArrow(_count_pairs(units), "pair bigint, n bigint")
    for pair, times in zip(*_arrays(counted.groupBy("pair").agg(F.sum("n"))), strict=True):
        pairs[divmod(int(pair), size)] = times
    group = exchange_clusters(pairs)
    member = np.eye(CLASSES)[group]
    return units, group, member.T @ pairs @ member


def _fit(training: DataFrame) -> tuple[Model, int, DataFrame]:
    """The model, the number of training tokens, and ``word``, ``n`` and ``class`` of every rarer word."""
    units, group, between = _units(training)
    contexts = training.mapInArrow(_count_contexts(units, group), "key bigint, word bigint, before bigint, n bigint")
    # One shuffle by word serves both steps; the tasks above have already added up what they could.
    contexts = contexts.repartition("word").groupBy("word", "before").agg(F.sum("n").alias("n"))
    vocabulary = contexts.groupBy("word").agg(F.collect_list(F.struct("before", "n")).alias("contexts")).checkpoint()
    for _ in range(SWEEPS):
        last, sums = between, np.zeros((CLASSES + 2) * CLASSES)
        cells, n = _arrays(vocabulary.mapInArrow(_sum_classes(last), "cell bigint, n bigint").groupBy("cell").agg(F.sum("n")))
        sums[cells.view(np.int64)] = n
        between, (words, once) = np.split(sums.reshape(-1, CLASSES), [CLASSES])
    classed = vocabulary.mapInArrow(_assign(last), "word bigint, n bigint, class bigint").checkpoint()
    total = int(between.sum())
    is_frequent = F.col("n") * FREQUENT >= total
    frequent, n, own = _arrays(classed.where(is_frequent))
    if not len(frequent):
        frequent, n, own = np.zeros(1, np.uint64), np.zeros(1), np.zeros(1, np.int64)  # no word has this hash
    unseen = int(np.argmax(once))
    base = np.log10(total + words.sum() + 1.0)
    model = Model(units, group, log_chances(between, words, unseen), unseen, frequent, np.log10(n + 1.0), own, base)
    return model, total, classed.where(~is_frequent)


def score_texts(docs: DataFrame, training: Column) -> DataFrame:
    """``doc_id`` of every row of ``docs`` with the log10 probability of its whole text.

    ``training`` says which rows the counts and classes are learned from. Tokens are
    runs of anything but ASCII white space, with A to Z in lower case, and one end
    token; NULL and empty texts are the end token alone. Adds ``n_tokens``,
    ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score`` (unigram
    model with one added to each count) and ``score`` (class model). Without training
    rows every token is unknown. Rows that repeat are scored each.
    """
    spark = docs.sparkSession
    model, total, rare = _fit(docs.where(F.coalesce(training, F.lit(False))).select(F.col("text").cast("string")))
    shared = spark.sparkContext.broadcast(model)
    row = F.monotonically_increasing_id().alias("row")
    parts = docs.select(row, F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
        lambda batches: _score_slices(shared.value)(batches),
        "row bigint, doc_id bigint, word bigint, before bigint, rare bigint, n_tokens bigint, n_known bigint, log_counts double, log_model double",
    )
    cells = [(g, c, float(model.chances[g, c])) for g in range(CLASSES) for c in range(CLASSES)]
    chances = F.broadcast(spark.createDataFrame(cells, "before bigint, class bigint, chance double"))
    found = parts.join(rare, "word", "left").withColumn("class", F.coalesce("class", F.lit(model.unseen)))
    log_rare = F.col("rare") * F.log10(F.coalesce("n", F.lit(0)) + 1)
    return (
        found.join(chances, ["before", "class"])
        .groupBy("row", "doc_id")
        .agg(
            F.sum("n_tokens").alias("n_tokens"),
            F.sum(F.col("n_known") + F.when(F.col("n").isNotNull(), F.col("rare")).otherwise(0)).alias("n_known"),
            (F.sum(F.col("log_counts") + log_rare) - F.sum("n_tokens") * float(model.base)).alias("base_score"),
            F.sum(F.col("log_model") + log_rare + F.col("rare") * F.col("chance")).alias("score"),
        )
        .drop("row")
        .withColumn("train_tokens", F.lit(total).cast("bigint"))
    )
