"""Language identification with a small convolutional network over bytes.

Filters of several widths slide over a window of bytes; the strongest response of
each filter anywhere in the window feeds a softmax over languages. A text is cut
into windows of fixed length that overlap by one filter width, so every run of
bytes is seen, and the windows' probabilities are averaged by their length.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunestar.llm.wordhash import LOWER, Texts, text_slices

WIDTHS = (2, 3, 4)
FILTERS = 16
WINDOW = 192
STRIDE = WINDOW - max(WIDTHS) + 1
TRAIN_PER_LANGUAGE = 1000
"""About how many labelled texts per language the network is trained on."""
SNIPPET = 400
UNDETERMINED = "und"


class Network(NamedTuple):
    filters: list[np.ndarray]
    """Per width w: response of each filter to each byte in each of w places (w, 256, FILTERS)."""
    weights: np.ndarray
    bias: np.ndarray
    languages: list[str]


def _pool(filters: list[np.ndarray], windows: np.ndarray, where: bool = False) -> tuple[np.ndarray, list[np.ndarray]]:
    """Strongest response of every filter in each window and, if asked for, where it is.

    ``windows`` holds one window per column, which keeps the pooling fast.
    """
    pooled, places = [], []
    for table in filters:
        span = len(windows) - len(table) + 1
        total = np.take(table[0], windows[:span], axis=0, mode="clip")
        for j in range(1, len(table)):
            total += np.take(table[j], windows[j : j + span], axis=0, mode="clip")
        if where:
            places.append(total.argmax(axis=0))
        pooled.append(total.max(axis=0))
    return np.maximum(np.concatenate(pooled, axis=1), 0), places


def _softmax(scores: np.ndarray) -> np.ndarray:
    scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    return scores / scores.sum(axis=1, keepdims=True)


def train(snippets: list[bytes], labels: list[str], steps: int = 1500, batch: int = 96, seed: int = 7) -> Network:
    """Fit the network to labelled snippets by Adam on cross-entropy.

    Each step looks at random pieces of 8 to WINDOW bytes, so that short texts are
    recognised too. Languages are drawn equally often.
    """
    rng = np.random.default_rng(seed)
    languages = sorted(set(labels))
    by_language = [[s for s, x in zip(snippets, labels, strict=True) if x == name] for name in languages]
    params = [rng.normal(0, 0.1, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS]
    params += [rng.normal(0, 0.1, (FILTERS * len(WIDTHS), len(languages))).astype(np.float32)]
    params += [np.zeros(len(languages), np.float32)]
    mean, square = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
    for step in range(1, steps + 1):
        truth = rng.integers(len(languages), size=batch)
        windows = np.zeros((WINDOW, batch), np.uint8)
        for row, language in enumerate(truth):
            text = by_language[language][rng.integers(len(by_language[language]))]
            size = int(np.exp(rng.uniform(np.log(8), np.log(WINDOW))))
            start = int(rng.integers(max(len(text) - size, 0) + 1))
            piece = text[start : start + size]
            windows[: len(piece), row] = LOWER[np.frombuffer(piece, np.uint8)]
        pooled, places = _pool(params[:-2], windows, where=True)
        error = _softmax(pooled @ params[-2] + params[-1])
        error[np.arange(batch), truth] -= 1
        error /= batch
        back = (error @ params[-2].T) * (pooled > 0)
        gradients = [np.zeros_like(p) for p in params[:-2]] + [pooled.T @ error, error.sum(axis=0)]
        for i, (gradient, place) in enumerate(zip(gradients[:-2], places, strict=True)):
            part = back[:, i * FILTERS : (i + 1) * FILTERS]
            for j in range(len(gradient)):
                seen = windows[place + j, np.arange(batch)[:, None]]
                np.add.at(gradient[j], (seen, np.arange(FILTERS)), part)
        for p, g, m, s in zip(params, gradients, mean, square, strict=True):
            m += 0.1 * (g - m)
            s += 0.001 * (g * g - s)
            p -= 0.01 * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-8)
    return Network(params[:-2], params[-2], params[-1], languages)


def predict(network: Network, texts: Texts, batch: int = 64) -> np.ndarray:
    """Probability of each language for each text, averaged over all its windows."""
    sizes = np.diff(texts.offsets)
    counts = np.maximum(-(-(sizes - max(WIDTHS) + 1) // STRIDE), 1)
    owner = np.repeat(np.arange(len(sizes)), counts)
    starts = texts.offsets[:-1][owner] + (np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)) * STRIDE
    lengths = np.minimum(texts.offsets[1:][owner] - starts, WINDOW)
    data = np.concatenate([LOWER[texts.data], np.zeros(WINDOW, np.uint8)])
    place = np.arange(WINDOW)[:, None]
    total = np.zeros((len(sizes), len(network.languages)))
    for i in range(0, len(owner), batch):
        part = slice(i, i + batch)
        windows = data[starts[part] + place] * (place < lengths[part])
        pooled, _ = _pool(network.filters, windows)
        np.add.at(total, owner[part], _softmax(pooled @ network.weights + network.bias) * lengths[part, None])
    return total / np.maximum(total.sum(axis=1, keepdims=True), 1e-9)


def _predict_slices(network: Network, keep: list[str]) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in text_slices(batch):
                rows = rows.select(keep)
                chances = predict(network, texts)
                names = np.array(network.languages, object)[chances.argmax(axis=1)]
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns, pa.array(names, pa.string()), pa.array(chances.max(axis=1))],
                    [*keep, "_lang", "_score"],
                )

    return run


def fit(docs: DataFrame, training: Column, per_language: int = TRAIN_PER_LANGUAGE) -> Network | None:
    """Train on snippets of about ``per_language`` labelled texts of each language.

    The texts are those with the smallest hashes of their id; each gives two snippets
    of SNIPPET characters, from places drawn by hash over the whole text. None if nothing
    is labelled.
    """
    text = F.col("text").cast("string")
    labelled = docs.where(training & F.col("lang").isNotNull() & text.rlike(r"\p{L}"))
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return None
    chance = F.lit(0.0)
    for language, size in sizes.items():
        chance = F.when(F.col("lang") == language, min(1.0, per_language / size)).otherwise(chance)
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / float(1 << 30)
    places = F.greatest(F.length(text) - SNIPPET, F.lit(0)) + 1
    starts = [F.pmod(F.xxhash64("doc_id", F.lit(i)), places).cast("int") + 1 for i in (1, 2)]
    sample = (
        labelled.where(draw <= chance)
        .select("doc_id", "lang", F.array(*(text.substr(start, F.lit(SNIPPET)) for start in starts)).alias("s"))
        .orderBy("doc_id", "s")
        .collect()
    )
    pairs = [(snippet.encode(), r["lang"]) for r in sample for snippet in r["s"] if snippet]
    return train([s for s, _ in pairs], [x for _, x in pairs])


def identify_languages(docs: DataFrame, network: Network | None, keep: list[str] | None = None) -> DataFrame:
    """The columns ``keep`` of every row, its ``lang_pred`` and ``score`` (0 to 1).

    The whole text is read. Texts that are NULL or have no letter, and all texts if
    there is no network, get ``und`` with score 0. Rows that repeat are judged each.
    """
    keep = [name for name in keep or ["doc_id"] if name not in ("lang_pred", "score")]
    letter = F.coalesce(F.col("text").cast("string").rlike(r"\p{L}"), F.lit(False)).alias("_letter")
    source = docs.select(*dict.fromkeys([*keep, "text"]), letter)
    if network is None:
        judged = source.withColumns({"_lang": F.lit(UNDETERMINED), "_score": F.lit(0.0)})
    else:
        names = [*keep, "_letter"]
        fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in source.select(names).schema)
        judged = source.mapInArrow(_predict_slices(network, names), f"{fields}, _lang string, _score double")
    return judged.select(
        *keep,
        F.when(F.col("_letter"), F.col("_lang")).otherwise(UNDETERMINED).alias("lang_pred"),
        F.when(F.col("_letter"), F.col("_score")).otherwise(0.0).alias("score"),
    )
