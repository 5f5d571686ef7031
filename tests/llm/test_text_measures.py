"""Scores, quality measures and languages of texts against direct computations."""

import math
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from tests.llm.rows import ODD, documents, sentence
from tunestar.llm.class_ngrams import best_classes, exchange_clusters, log_chances, score_texts
from tunestar.llm.language import UNDETERMINED, fit, identify_languages
from tunestar.llm.quality import fit_rules, judge_quality


def _tokens(text):
    return (text or "").encode().lower().split() + [None]


def test_base_scores_equal_direct_counts(spark):
    texts = [*ODD, *(sentence(i % 30) for i in range(60))]
    found = {r["doc_id"]: r for r in score_texts(documents(spark, texts), F.col("doc_id") % 4 != 0).collect()}
    counts = Counter(t for i, text in enumerate(texts) if i % 4 for t in _tokens(text))
    total = sum(counts.values())
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        tokens, row = _tokens(text), found[i]
        base = sum(math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in tokens)
        assert (row["n_tokens"], row["train_tokens"]) == (len(tokens), total)
        assert row["n_known"] == sum(counts[t] > 0 for t in tokens)
        assert abs(row["base_score"] - base) < 1e-6 * max(1, abs(base))
        assert row["score"] < 0


def test_scores_without_training_rows_or_documents(spark):
    assert score_texts(documents(spark, ["a b"]), F.lit(False)).first()["n_known"] == 0
    assert score_texts(documents(spark, []), F.lit(True)).count() == 0


def test_classes_follow_who_stands_next_to_whom():
    # Units 0 to 4 and 5 to 9 alternate, so two classes explain all pairs.
    pairs = np.zeros((10, 10))
    pairs[:5, 5:] = pairs[5:, :5] = 20
    group = exchange_clusters(pairs, classes=2)
    assert len(set(group[:5])) == len(set(group[5:])) == 1 and group[0] != group[5]


def test_every_word_joins_the_class_that_explains_it_best():
    seen = np.array([[9, 0, 1], [0, 3, 0], [1, 1, 5], [0, 0, 1]])
    between = np.array([[50, 2, 3], [1, 60, 4], [2, 5, 40]])
    smoothed = between + 0.5
    for counts, found in zip(seen, best_classes(seen, between), strict=True):
        chances = [math.prod((smoothed[g, c] / smoothed[:, c].sum()) ** n for g, n in enumerate(counts)) for c in range(3)]
        assert found == np.argmax(chances)


def test_chances_of_all_words_add_up_to_one():
    # Counts of four words after each of two classes; the first two words are one class.
    after = np.array([[5, 1, 0, 2], [3, 0, 4, 1]])
    own = np.array([0, 0, 1, 1])
    between, words = after @ np.eye(2)[own], np.array([2.0, 2.0])
    chances = 10 ** log_chances(between, words, unseen=1)
    for row in chances:
        assert abs(sum(row[c] * (n + 1) for c, n in zip(own, after.sum(axis=0), strict=True)) + row[1] - 1) < 1e-9


def test_rare_words_are_scored_by_what_they_follow(spark):
    # Words made up for the test: rare ones follow "un la" or "du ro", and only their first letter tells which.
    draw = np.random.default_rng(3)

    def text(markers, letters):
        return " ".join(f"{markers[i % 2]} {letters[i % 2]}{n}x" for i, n in enumerate(draw.integers(4000, size=30)))

    texts = [text(("un la", "du ro"), "ab") for _ in range(1500)] + [text(("un la", "du ro"), "ba") for _ in range(50)]
    found = score_texts(documents(spark, texts), F.col("doc_id") < 1400).where("doc_id >= 1400").toPandas()
    gain = (found.score - found.base_score) / found.n_tokens
    usual, swapped = gain[found.doc_id < 1500], gain[found.doc_id >= 1500]
    assert usual.min() > swapped.max() + 0.3


def _measures(text):
    text = text or ""
    words = text.encode().split()
    runs = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    often = {r for r, n in Counter(runs).items() if n > 1}
    repeated = {i + j for i, r in enumerate(runs) if r in often for j in range(5)}
    lines = [line for line in text.split("\n") if line.encode().split()]
    chars = sum(len(w.decode()) for w in words)
    return len(words), chars, len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_quality_measures_equal_direct_counts(spark):
    texts = [*ODD, "b a b a b a b a\nx\n\nx\n y", *(sentence(i) for i in range(30))]
    rows = judge_quality(documents(spark, texts)).collect()
    assert len(rows) == len(texts)
    for row in rows:
        n_words, chars, symbols, lines, repeated = _measures(texts[row["doc_id"]])
        found = (row["n_words"], row["word_chars"], row["n_symbols"], row["n_dup_lines"], row["n_repeat_words"])
        assert found == (n_words, chars, symbols, lines, repeated)
        assert row["base_failed"] == (n_words < 10 or 100 * repeated > 20 * n_words)
        assert not (row["kept"] and row["base_failed"])
    assert all(row["kept"] for row in rows if row["doc_id"] > len(ODD))
    assert judge_quality(documents(spark, [])).count() == 0


def test_rules_learn_that_agreeing_votes_against_a_text_are_right():
    patterns = np.array([[1, 1, 1], [-1, -1, 1], [1, 1, -1], [0, 1, 1]])
    good, _ = fit_rules(patterns, np.array([900, 80, 5, 60]))
    assert good[0] > 0.9 and good[3] > 0.9 and good[1] < 0.1


# Sentences made up for the test.
ENGLISH = "the weather was fine and they went with their friends through the old town to the harbour"
GERMAN = "das wetter war schön und sie gingen mit ihren freunden durch die alte stadt zum hafen"


def test_languages(spark):
    def shuffled(text, seed):
        words = text.split()
        return " ".join(words[(seed * 7 + i * 5) % len(words)] for i in range(12))

    texts = [shuffled(ENGLISH if i % 2 else GERMAN, i) for i in range(120)]
    docs = documents(spark, texts).withColumn("lang", F.when(F.col("doc_id") % 2 == 1, "en").otherwise("de"))
    network = fit(docs, F.col("doc_id") < 80)
    judged = identify_languages(docs, network, keep=docs.columns)
    assert judged.columns == [*docs.columns, "lang_pred", "score"]
    held_out = judged.where("doc_id >= 80")
    assert held_out.where("lang = lang_pred").count() >= 0.95 * held_out.count()
    odd = {r["doc_id"]: r for r in identify_languages(documents(spark, ODD), network).collect()}
    assert len(odd) == len(ODD) and all(0 <= r["score"] <= 1 for r in odd.values())
    assert {i for i, r in odd.items() if r["lang_pred"] == UNDETERMINED} == {0, 1, 2, 7, 8}
    assert fit(documents(spark, ODD), F.lit(True)) is None
    assert identify_languages(documents(spark, ["abc"]), None).first()["lang_pred"] == UNDETERMINED
