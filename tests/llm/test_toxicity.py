"""Toxicity: the automaton against edit distances, and learning from made-up texts."""

import random

import numpy as np
import pandas as pd

from tests.llm.rows import ODD, documents, sentence
from tunestar.llm import jobs
from tunestar.llm.toxicity import FuzzyLexicon, fit, fit_logistic, score_toxicity

# Nonsense words that stand for terms of abuse.
TERMS = ["grobnik", "splundge", "varkling", "mofferd", "zinzel"]


def _edits(a, b):
    """Edit distance with swapped neighbours, by the full table."""
    table = [[i + j if not i * j else 0 for j in range(len(b) + 1)] for i in range(len(a) + 1)]
    for i in range(1, len(a) + 1):
        for j in range(1, len(b) + 1):
            table[i][j] = min(table[i - 1][j] + 1, table[i][j - 1] + 1, table[i - 1][j - 1] + (a[i - 1] != b[j - 1]))
            if i > 1 and j > 1 and a[i - 2 : i] == b[j - 2 : j][::-1]:
                table[i][j] = min(table[i][j], table[i - 2][j - 2] + 1)
    return table[-1][-1]


def test_automaton_equals_edit_distances():
    draw = random.Random(4)
    words = ["".join(draw.choices("abc", k=draw.randint(1, 9))) for _ in range(1500)]
    terms = {word: float(i) for i, word in enumerate(words[:60])}
    lexicon = FuzzyLexicon(terms)
    hits = 0
    for word in words:
        near = [(_edits(term, word), -weight, term) for term, weight in terms.items()]
        near = [x for x in near if x[0] == 0 or x[0] == 1 and len(x[2]) >= 5]
        assert lexicon.find(word) == ((min(near)[2], min(near)[0]) if near else None), word
        hits += bool(near)
    assert 100 < hits < 1400
    assert FuzzyLexicon({}).find("abc") is None
    assert lexicon.find("") is None


def _made_up(seed):
    """A text and whether it is toxic: terms are thrown at the reader, quoted, or absent."""
    draw = random.Random(seed)
    words, kind = sentence(seed, 60).split(" "), (0, 0, 1, 2, 2, 2, 2)[seed % 7]
    for _ in range(3 if kind < 2 else 0):
        term = draw.choice(TERMS)
        words.insert(draw.randrange(len(words)), f"you {term}" if kind == 0 else f'reported the word "{term}"')
    return " ".join(words), int(kind == 0)


def test_abuse_quotation_and_misspellings(spark):
    texts = pd.DataFrame([(i, *_made_up(i)) for i in range(900)], columns=["doc_id", "text", "toxic"])
    labelled = spark.createDataFrame(texts)
    model = fit(labelled.drop("toxic"), labelled.drop("text"))
    assert set(TERMS) <= set(model.terms)
    held_out = [_made_up(i) for i in range(1000, 1090)]
    docs = documents(spark, [text for text, _ in held_out])
    scores = [r["score"] for r in sorted(score_toxicity(docs, model).collect())]
    assert [score >= 0.5 for score in scores] == [toxic == 1 for _, toxic in held_out]
    # A letter is swapped, missing, wrong, doubled or masked.
    plain, clean = sentence(5, 50), sentence(6, 50)
    misspelled = f"you gorbnik {plain} you splunge {clean} you v@rkling you mofferdd"
    scores = [r["score"] for r in sorted(score_toxicity(documents(spark, [misspelled, plain, "", None, "grobnik" + "x" * 9]), model).collect())]
    assert scores[0] > 0.5 > max(scores[1:])


def test_odd_texts_and_labels(spark):
    labels = spark.createDataFrame([(4, 1), (0, 0), (5, None), (None, 0)], "doc_id bigint, toxic int")
    for rows in (labels, labels.limit(0)):
        scored = score_toxicity(documents(spark, ODD), fit(documents(spark, ODD), rows)).collect()
        assert len(scored) == len(ODD)
        assert all(0 <= r["score"] <= 1 for r in scored)
    assert score_toxicity(documents(spark, []), fit(documents(spark, []), labels)).count() == 0


def test_weighted_logistic_regression():
    features, labels = np.array([[1.0, 0], [1, 0], [1, 1], [1, 1]]), np.array([0.0, 1, 0, 1])
    found = fit_logistic(features, labels, np.array([3e4, 1e4, 1e4, 4e4]))
    assert np.allclose(found, [np.log(1 / 3), np.log(4) + np.log(3)], atol=1e-3)


def test_stored_documents(spark, scratch):
    texts = [_made_up(i) for i in range(600)]
    documents(spark, [text for text, _ in texts]).write.parquet(f"{scratch}/documents.parquet")
    labels = spark.createDataFrame([(i, toxic) for i, (_, toxic) in enumerate(texts)], "doc_id bigint, toxic int")
    labels.write.parquet(f"{scratch}/labels.parquet")
    found = jobs.toxic_documents(spark, scratch).toPandas().sort_values("doc_id")
    held_out = found.held_out.to_numpy()
    assert 80 < held_out.sum() < 160
    right = found.predicted.to_numpy() == np.array([toxic for _, toxic in texts])
    assert right[held_out].mean() > 0.95
    assert ((found.score >= 0.5) == (found.predicted == 1)).all()
