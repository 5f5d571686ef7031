"""Toxicity of texts: terms of abuse, misspelled or not, judged by the words around them.

Terms are words far more common in texts labelled toxic than in others. They form a
trie, and the automaton of all words within one edit of a term is followed through it:
one pass over a word's letters tells whether it is a misspelling of any of the terms.
Each state is worked out the first time a word leads there, so the automaton stays as
small as the words it meets.

A term can also be quoted or reported. The words and quotation marks within WINDOW
places of each match say which: their weights come from how often they stand near terms
in toxic texts and in others. A logistic model turns the evidence of a whole text into
the probability that it is toxic.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LABELLED = 10_000
"""About how many documents of each label the model is fitted on."""
WINDOW = 5
FUZZY_FROM = 5
"""Shorter terms match only as they are written."""
TELLING = 3.0
"""How many times as common in one kind of text a word must be to count as evidence."""
_FEATURES = 5
_REMEMBERED = 1_000_000

# Letters and digits, also with the signs that stand in for letters in masked words.
_WORD = r"[\p{L}\p{N}]+(?:[*@$]+[\p{L}\p{N}]+)*"
_TOKEN = re.compile(_WORD.replace(r"[\p{L}\p{N}]", r"[^\W_]") + '|["“”„«»‹›‘’]')


class FuzzyLexicon:
    """Finds the term that a word is, or is within one edit of.

    An edit is a wrong, missing or additional letter, or two neighbours swapped. A state is
    the set of places in the trie that the letters so far can have led to, with the edits
    made on the way and a letter that must follow to complete a swap.
    """

    def __init__(self, terms: dict[str, float]) -> None:
        self.terms = terms
        self.children: list[dict[str, int]] = [{}]
        self.term_at: dict[int, str] = {}
        for term in terms:
            node = 0
            for letter in term:
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                node = self.children[node][letter]
            self.term_at[node] = term
        self.states: dict[frozenset, int] = {}
        self.places: list[frozenset] = []
        self.next: list[dict[str, int]] = []
        self.accepts: list[tuple[str, int] | None] = []
        self._state(set())
        self.start = self._state(self._skipping({(0, 0, "")}))

    def _skipping(self, places: set[tuple[int, int, str]]) -> set[tuple[int, int, str]]:
        """Add the places reached if the word leaves out the term's next letter."""
        skipped = {(child, 1, "") for node, edits, due in places if not edits for child in self.children[node].values()}
        return places | skipped

    def _state(self, places: set[tuple[int, int, str]]) -> int:
        exact = {node for node, edits, due in places if not edits}
        key = frozenset(p for p in places if not p[1] or p[2] or p[0] not in exact)
        if key not in self.states:
            self.states[key] = len(self.places)
            self.places.append(key)
            self.next.append({})
            ends = [(edits, -self.terms[self.term_at[node]], self.term_at[node]) for node, edits, due in key if node in self.term_at and not due]
            ends = [end for end in ends if not end[0] or len(end[2]) >= FUZZY_FROM]
            self.accepts.append((min(ends)[2], min(ends)[0]) if ends else None)
        return self.states[key]

    def _follow(self, state: int, letter: str) -> int:
        reached = set()
        for node, edits, due in self.places[state]:
            if due:
                if due == letter:
                    reached.add((node, edits, ""))
                continue
            children = self.children[node]
            if letter in children:
                reached.add((children[letter], edits, ""))
            if not edits:
                reached.add((node, 1, ""))
                for other, child in children.items():
                    reached.add((child, 1, ""))
                    if letter in self.children[child]:
                        reached.add((self.children[child][letter], 1, other))
        return self._state(self._skipping(reached))

    def find(self, word: str) -> tuple[str, int] | None:
        """The term and the number of edits, fewest first, then the term that says most."""
        state = self.start
        for letter in word:
            following = self.next[state].get(letter)
            if following is None:
                following = self.next[state][letter] = self._follow(state, letter)
            if not following:
                return None
            state = following
        return self.accepts[state]


class Match(NamedTuple):
    place: int
    weight: float
    edits: int


class Matcher:
    """Finds terms in texts; words already looked up are remembered."""

    def __init__(self, terms: dict[str, float]) -> None:
        self.lexicon = FuzzyLexicon(terms)
        self.seen: set[str] = set()
        self.found: dict[str, tuple[float, int]] = {}

    def __call__(self, text: str) -> tuple[list[str], list[Match]]:
        """The text's words and quotation marks, and the matches among them."""
        tokens = _TOKEN.findall(text.lower())
        new = set(tokens) - self.seen
        if len(self.seen) > _REMEMBERED:
            self.seen, self.found, new = set(), {}, set(tokens)
        for word in new:
            hit = self.lexicon.find(word)
            if hit:
                self.found[word] = self.lexicon.terms[hit[0]], hit[1]
        self.seen |= new
        return tokens, [Match(i, *self.found[word]) for i, word in enumerate(tokens) if word in self.found]


def _around(tokens: list[str], place: int) -> list[str]:
    return tokens[max(place - WINDOW, 0) : place] + tokens[place + 1 : place + 1 + WINDOW]


class Model(NamedTuple):
    terms: dict[str, float]
    context: dict[str, float]
    coefficients: np.ndarray

    def features(self, matcher: Matcher, text: str) -> list[float]:
        """Evidence of the text: correct and misspelled terms, the strongest, and their density."""
        tokens, matches = matcher(text)
        sums, strongest = [0.0, 0.0], 0.0
        for match in matches:
            around = sum(self.context.get(word, 0.0) for word in _around(tokens, match.place))
            worth = max(match.weight + around, 0.0)
            sums[match.edits] += worth
            strongest = max(strongest, worth)
        density = math.log1p(1000 * sum(sums) / max(len(tokens), 1))
        return [1.0, math.log1p(sums[0]), math.log1p(sums[1]), strongest, density]

    def scores(self, matcher: Matcher, texts: list[str]) -> np.ndarray:
        rows = np.array([self.features(matcher, text) for text in texts]).reshape(-1, _FEATURES)
        return 1 / (1 + np.exp(-np.clip(rows @ self.coefficients, -500, 500)))


def fit_logistic(features: np.ndarray, labels: np.ndarray, weights: np.ndarray, steps: int = 50) -> np.ndarray:
    """Coefficients of a weighted logistic regression, by Newton's method with a small penalty."""
    coefficients = np.zeros(features.shape[1])
    penalty = np.full(features.shape[1], 0.1)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(features @ coefficients, -30, 30)))
        slope = features.T @ (weights * (labels - p)) - penalty * coefficients
        curve = (features * (weights * p * (1 - p))[:, None]).T @ features + np.diag(penalty)
        step = np.linalg.solve(curve, slope)
        coefficients += step * min(1.0, 5 / (np.abs(step).max() + 1e-12))
        if np.abs(step).max() < 1e-8:
            break
    return coefficients


def _telling_words(words: DataFrame, toxic: int, clean: int) -> dict[str, float]:
    """Words that tell toxic texts from others, with the log of how much more common they are.

    ``words`` has one row per text and distinct ``word``; ``toxic`` and ``clean`` are the
    numbers of texts. A likelihood-ratio test leaves out words whose counts could be
    chance, given how many words are looked at.
    """
    counts = words.groupBy("word").agg(F.count_if("toxic").alias("t"), F.count_if(~F.col("toxic")).alias("c")).checkpoint()
    least = 2 * math.log(counts.count() + 1)
    t, c, share = F.col("t"), F.col("c"), toxic / max(toxic + clean, 1)

    def part(seen: Column, expected: Column) -> Column:
        return F.when(seen > 0, seen * F.log(seen / expected)).otherwise(0.0)

    tested = part(t, (t + c) * share) + part(c, (t + c) * (1 - share))
    tested += part(toxic - t, (toxic + clean - t - c) * share) + part(clean - c, (toxic + clean - t - c) * (1 - share))
    weight = F.log((t + 0.5) / (toxic + 1.0)) - F.log((c + 0.5) / (clean + 1.0))
    telling = counts.select("word", weight.alias("weight")).where((2 * tested > least) & (F.abs("weight") > math.log(TELLING)))
    return {r["word"]: r["weight"] for r in telling.collect()}


def _contexts(terms: dict[str, float]) -> Callable:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        matcher = Matcher(terms)
        for batch in batches:
            rows = []
            for toxic, text in zip(batch.toxic, batch.text, strict=True):
                tokens, matches = matcher(text)
                if matches:
                    rows.append((toxic, sorted({word for match in matches for word in _around(tokens, match.place)})))
            yield pd.DataFrame(rows, columns=["toxic", "words"])

    return run


def _measured(model: Model) -> Callable:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        matcher = Matcher(model.terms)
        for batch in batches:
            yield pd.DataFrame({"toxic": batch.toxic, "features": [model.features(matcher, text) for text in batch.text]})

    return run


def fit(docs: DataFrame, labels: DataFrame) -> Model:
    """Learn from the ``text`` of documents with ``toxic`` 1 or 0 in ``labels``, joined on ``doc_id``.

    Beyond about LABELLED documents of one label, a part of them chosen by hash is used;
    equal texts with the same label count once, and rows with a NULL are left out. With
    texts of one label only, or none, every score is the share of toxic ones (a half
    without any).
    """
    known = labels.select(F.col("doc_id").cast("bigint"), (F.col("toxic") == 1).alias("toxic")).dropna()
    found = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    sizes = F.when(F.col("toxic"), found.get(True, 1)).otherwise(found.get(False, 1))
    # The chosen labels are few enough for every task, whatever the number of documents.
    chosen = F.broadcast(known.where(F.pmod(F.xxhash64("doc_id"), sizes) < LABELLED))
    texts = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string").alias("text"), F.xxhash64("text").alias("hash")).dropna()
    sample = texts.join(chosen, "doc_id").dropDuplicates(["toxic", "hash"]).select("toxic", "text").checkpoint()
    used = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    toxic, clean = used.get(True, 0), used.get(False, 0)
    if not toxic or not clean:
        odds = math.log((toxic + 0.5) / (clean + 0.5))
        return Model({}, {}, np.array([odds] + [0.0] * (_FEATURES - 1)))

    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(_WORD), F.lit(0)))
    telling = _telling_words(sample.select("toxic", F.explode(words).alias("word")), toxic, clean)
    terms = {word: weight for word, weight in telling.items() if weight > 0}
    near = sample.mapInPandas(_contexts(terms), "toxic boolean, words array<string>").checkpoint()
    matched = near.agg(F.count_if("toxic"), F.count_if(~F.col("toxic"))).first()
    context = _telling_words(near.select("toxic", F.explode("words").alias("word")), *matched)
    context = {word: weight for word, weight in context.items() if word not in terms}

    model = Model(terms, context, np.zeros(_FEATURES))
    measured = sample.mapInPandas(_measured(model), "toxic boolean, features array<double>").toPandas()
    labels = measured.toxic.to_numpy(dtype=bool)
    # Where one label was thinned out, its texts stand for those left out too.
    weights = np.where(labels, max(found[True] / LABELLED, 1.0), max(found[False] / LABELLED, 1.0))
    weights *= len(weights) / weights.sum()
    return model._replace(coefficients=fit_logistic(np.stack(measured.features), labels.astype(float), weights))


def score_toxicity(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id`` of every row of ``docs`` and ``score``, the probability that its text is toxic.

    Whole texts are read; a NULL text counts as empty. Rows that repeat are scored each,
    and other columns are ignored.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        matcher = Matcher(model.terms)
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch.doc_id, "score": model.scores(matcher, batch.text.tolist())})

    texts = docs.select(F.col("doc_id").cast("bigint"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    return texts.mapInPandas(run, "doc_id bigint, score double")
