"""Quality decisions by weak supervision: rules vote or abstain, and their
accuracies are learned from how they agree.

Every rule looks at one measure of a text and votes for keeping it, against it,
or not at all. Expectation-maximisation over the counts of vote patterns
estimates how often each rule is right and how common good texts are; a text's
posterior probability of being good replaces a filter that all rules must pass.
There are at most 3 ** len(RULES) vote patterns, so what leaves the cluster does
not grow with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunestar.llm.wordhash import find_lines, find_words, mix, text_slices, windows

REPEAT_WINDOW = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_LETTER = np.zeros(256, bool)
_LETTER[65:91] = _LETTER[97:123] = _LETTER[192:] = True
_UPPER = np.zeros(256, bool)
_UPPER[65:91] = True

MEASURES = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_letters",
    "n_upper",
    "n_plain_words",
]


def _repeats(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key: how often it occurs, and whether it occurred before."""
    _, first, inverse, counts = np.unique(keys, return_index=True, return_inverse=True, return_counts=True)
    later = np.ones(len(keys), bool)
    later[first] = False
    return counts[inverse], later


def _measure_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, texts in text_slices(batch):
            n = rows.num_rows
            words = find_words(texts, lower=False)
            inside = np.zeros(len(texts.data) + 1, np.int8)
            inside[words.starts] += 1
            inside[words.starts + words.lengths] -= 1
            in_word = np.cumsum(inside[:-1], dtype=np.int8) > 0
            lines = find_lines(texts, words)
            _, later = _repeats(lines.hashes ^ mix(lines.text))
            runs, first = windows(words, REPEAT_WINDOW)
            count, _ = _repeats(runs ^ mix(words.text[first]))
            cover = np.zeros(len(words.hashes) + 1, np.int64)
            repeated = first[count > 1]
            np.add.at(cover, repeated, 1)
            np.add.at(cover, repeated + REPEAT_WINDOW, -1)
            covered = np.cumsum(cover[:-1]) > 0
            letters = _LETTER[texts.data]
            with_letter = np.add.reduceat(letters, words.starts, dtype=np.int64) > 0 if len(words.starts) else np.zeros(0, bool)
            measures = [
                np.bincount(words.text, minlength=n),
                texts.sums(in_word & (texts.data & 0xC0 != 0x80)),
                texts.sums(_SYMBOL[texts.data]),
                np.bincount(lines.text[later], minlength=n),
                np.bincount(words.text[covered], minlength=n),
                np.bincount(lines.text, minlength=n),
                texts.sums(letters),
                texts.sums(_UPPER[texts.data]),
                np.bincount(words.text[with_letter], minlength=n),
            ]
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), *(pa.array(m.astype(np.int64)) for m in measures)], ["doc_id", *MEASURES]
            )


def measure_texts(docs: DataFrame) -> DataFrame:
    """Count words, symbols, repeated lines and repeated word runs of every text.

    Words are runs of anything but ASCII white space. ``n_dup_lines`` counts lines
    with a word that equal an earlier line of the text; ``n_repeat_words`` counts
    the words inside runs of five words that occur more than once in the text. A
    NULL text has no words. Each row is measured alone, so repeated rows stay.
    """
    schema = "doc_id bigint, " + ", ".join(f"{m} bigint" for m in MEASURES)
    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(_measure_slices, schema)


def _band(value: str, good: tuple[float, float], fair: tuple[float, float]) -> str:
    """+1 inside ``good``, -1 outside ``fair``, 0 (no vote) between or without a value."""
    return (
        f"CASE WHEN {value} BETWEEN {good[0]} AND {good[1]} THEN 1 "
        f"WHEN {value} < {fair[0]} OR {value} > {fair[1]} THEN -1 ELSE 0 END"
    )


# What each rule votes on: the measure, the range that speaks for a text and the
# range outside which it speaks against it.
RULES = {
    "length": _band("n_words", (30, 100000), (10, 1000000)),
    "word_length": _band("word_chars / nullif(n_words, 0)", (3.0, 9.0), (2.0, 14.0)),
    "symbols": _band("n_symbols / nullif(n_words, 0)", (0.0, 0.02), (0.0, 0.2)),
    "repeated_lines": _band("n_dup_lines / nullif(n_lines, 0)", (0.0, 0.05), (0.0, 0.5)),
    "repeated_words": _band("n_repeat_words / nullif(n_words, 0)", (0.0, 0.02), (0.0, 0.2)),
    "letters": _band("n_letters / nullif(word_chars, 0)", (0.75, 2.0), (0.7, 2.0)),
    "capitals": _band("n_upper / nullif(n_letters, 0)", (0.0, 0.3), (0.0, 0.6)),
    "plain_words": _band("n_plain_words / nullif(n_words, 0)", (0.9, 1.0), (0.8, 1.0)),
}


def fit_rules(patterns: np.ndarray, counts: np.ndarray, steps: int = 100) -> tuple[np.ndarray, np.ndarray]:
    """Posterior of "good" for each vote pattern, and what the rules turned out to be worth.

    The second result holds, for each class (bad, good) and rule, the chance that
    the rule votes against, abstains and votes for a text of that class. Votes are
    independent given the class. The start is the filter that all rules must pass,
    held with some doubt; this also fixes which class is the good one.
    """
    votes = (patterns[:, :, None] == np.array([-1, 0, 1])).astype(float)
    good = np.where((patterns < 0).any(axis=1), 0.2, 0.9)
    chances = np.zeros((2, patterns.shape[1], 3))
    for _ in range(steps):
        weight = np.stack([counts * (1 - good), counts * good])
        # A small prior count keeps votes that a class has not shown yet possible.
        seen = np.einsum("cp,prv->crv", weight, votes) + 0.5
        chances = seen / seen.sum(axis=2, keepdims=True)
        share = (weight.sum(axis=1) + 1) / (counts.sum() + 2)
        log = np.log(share)[:, None] + np.einsum("prv,crv->cp", votes, np.log(chances))
        good = 1 / (1 + np.exp(np.clip(log[0] - log[1], -500, 500)))
    return good, chances


def judge_quality(docs: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Measures of each text, ``base_failed``, ``quality`` (posterior) and ``kept``.

    ``base_failed`` marks texts under ten words or with more than a fifth of their
    words in repeated runs; these are never kept. An empty table gives no rows.
    """
    rules = ", ".join(f"CAST({rule} AS INT)" for rule in RULES.values())
    measured = measure_texts(docs).withColumn("votes", F.expr(f"array({rules})")).checkpoint()
    seen = measured.groupBy("votes").count().collect()
    base_failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")
    )
    schema = "votes array<int>, quality double"
    posteriors = []
    if seen:
        posterior, _ = fit_rules(np.array([r["votes"] for r in seen]), np.array([r["count"] for r in seen]))
        posteriors = [(r["votes"], float(p)) for r, p in zip(seen, posterior, strict=True)]
    # One row per vote pattern, so the broadcast is bounded by the number of rules.
    learned = F.broadcast(docs.sparkSession.createDataFrame(posteriors, schema))
    return (
        measured.join(learned, "votes")
        .withColumn("base_failed", base_failed)
        .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= threshold))
    )
