"""Clean and pack a corpus: language, repeated lines, near-duplicates, benchmark
leaks, packing.

Each stage takes the documents that the stage before kept. Its result is written as
Parquet under the shared checkpoint folder and read again, so a lost executor costs
at most one stage's work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestar.llm.decontaminate import find_contamination
from tunestar.llm.jobs import read_table
from tunestar.llm.joins import broadcast_if_small
from tunestar.llm.language import UNDETERMINED, fit, identify_languages
from tunestar.llm.near_duplicates import near_duplicates
from tunestar.llm.packing import pack_documents
from tunestar.llm.repeated_lines import drop_repeated_lines
from tunestar.session import prepare, scratch_path


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    return docs.join(broadcast_if_small(ids.distinct().checkpoint()), "doc_id", "left_anti").select(docs.columns)


def _set_aside(docs: DataFrame, *names: str) -> DataFrame:
    """Rename the documents' own columns of these names, which a stage needs for itself."""
    return docs.withColumnsRenamed({name: f"_own_{name}" for name in names})


def _restored(found: DataFrame, columns: list[str], *names: str) -> DataFrame:
    """The documents' own columns under their own names."""
    return found.select(*[F.col(f"`_own_{c}`").alias(c) if c in names else F.col(f"`{c}`") for c in columns])


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without a letter and those whose language stays unclear (score under 0.5)."""
    names = ("lang_pred", "score", "_letter", "_lang", "_score")
    own = _set_aside(docs, *names)
    judged = identify_languages(own, fit(own, F.lit(True)), keep=own.columns)
    known = judged.where((F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= 0.5))
    return _restored(known, docs.columns, *names)


def drop_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop lines that repeat an earlier one, and documents of which no word is left."""
    changed = F.size("dropped_lines") > 0
    deduplicated = drop_repeated_lines(_set_aside(docs, "dropped_lines")).where(~changed | F.col("text").rlike(r"\S"))
    length = F.when(changed, F.length("text")).otherwise(F.col("n_chars")).cast("bigint")
    return _restored(deduplicated.withColumn("n_chars", length), docs.columns, "dropped_lines")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each class of near-duplicates."""
    return _without(docs, near_duplicates(docs).where("doc_id != class_id").select("doc_id"))


def drop_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    found = find_contamination(docs, read_table(spark, data_dir, "benchmark"))
    return _without(docs, found.where("contaminated").select("doc_id"))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place the remaining documents in sequences of at most 1024 tokens."""
    return pack_documents(docs)


STAGES = [
    ("language", keep_known_languages),
    ("repeated_lines", drop_lines),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_leaks", drop_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the packed pieces."""
    prepare(spark)
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, f"corpus-{name}")
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
