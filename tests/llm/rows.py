"""Documents made up for the tests: ordinary, odd and repeated ones."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, count string, word int"


def sentence(seed: int, words: int = 40) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefghiklmnoprstu", k=draw.randint(2, 8))) for _ in range(words))


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """One row per text, with extra columns whose names an operator may use itself."""
    rows = [(i, t, None, None, None if t is None else len(t), "x", i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


ODD = [None, "", " \n\t ", "One.", "é È ß 中文  x", "a " * 3000, "x" * 70000, "###\n###\n<>", "12 34", sentence(1) + "\n" + sentence(1)]
