"""Jobs over stored tables: each reads the tables it needs from a folder of Parquet
tables and returns what its operator finds for every row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestar.llm.class_ngrams import score_texts
from tunestar.llm.decontaminate import find_contamination
from tunestar.llm.hard_negatives import mine_hard_negatives
from tunestar.llm.html_text import extract_text
from tunestar.llm.language import fit, identify_languages
from tunestar.llm.near_duplicates import near_duplicates
from tunestar.llm.packing import pack_documents
from tunestar.llm.quality import judge_quality
from tunestar.llm.repeated_lines import drop_repeated_lines
from tunestar.llm.shards import assign_shards
from tunestar.llm.toxicity import fit as fit_toxicity
from tunestar.llm.toxicity import score_toxicity
from tunestar.llm.url_filter import Rule, judge_urls
from tunestar.llm.whitening import whiten
from tunestar.session import prepare

URL_RULES = [
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return prepare(spark).read.parquet(f"{data_dir}/{name}.parquet")


def _fold(folds: int, fold: int) -> Column:
    """Whether a document belongs to one of ``folds`` equal parts, by its id."""
    return F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(folds)) == fold, F.lit(False))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    return extract_text(read_table(spark, data_dir, "pages"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from two thirds of the labelled ones."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _fold(3, 1)
    judged = identify_languages(docs, fit(docs, ~held_out))
    return judged.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document goes in sequences of at most 1024 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sixteen equal shards of the documents along language, source and size."""
    data = F.encode(F.col("text").cast("string"), "UTF-8")
    rows = read_table(spark, data_dir, "documents").select(
        "doc_id",
        "lang",
        "source",
        (F.coalesce(F.length(data), F.lit(0)) + 1).cast("bigint").alias("size"),
        F.coalesce(F.crc32(data), F.lit(0)).cast("bigint").alias("text_crc32"),
    )
    sharded = assign_shards(rows, ["lang", "source", "size"], ties=["doc_id", "text_crc32"])
    rule = [F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")]
    return sharded.select("doc_id", "size", "text_crc32", *rule, "curve")


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document, learned from six sevenths of them."""
    held_out = _fold(7, 2)
    scored = score_texts(read_table(spark, data_dir, "documents"), training=~held_out)
    return scored.select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near-duplicates that every document belongs to."""
    return near_duplicates(read_table(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures and the decision to keep or drop every document."""
    return judge_quality(read_table(spark, data_dir, "documents")).drop("votes")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that repeat an earlier one."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document lies inside benchmark passages."""
    items = read_table(spark, data_dir, "benchmark")
    found = find_contamination(read_table(spark, data_dir, "documents"), items)
    digest = F.sha2(F.array_join("items", ","), 256)
    return found.select("doc_id", "n_words", "n_hit", "n_items", digest.alias("items_sha256"), "contaminated")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether every page's url is allowed or blocked."""
    return judge_urls(read_table(spark, data_dir, "pages"), URL_RULES)


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is toxic, learned from four fifths of the labelled ones."""
    docs, held_out = read_table(spark, data_dir, "documents"), _fold(5, 0)
    labels = read_table(spark, data_dir, "labels").where(~held_out)
    scored = score_toxicity(docs, fit_toxicity(docs, labels))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def _finite_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embeddings without a NULL, NaN or infinite entry."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return read_table(spark, data_dir, "embeddings").where(finite)


def hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives of every fiftieth embedding, components in steps of 1/256.

    Every seventh embedding takes the next label, which leaves some near vectors under
    different labels.
    """
    rows = _finite_vectors(spark, data_dir).select(
        "vec_id",
        F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label")).alias("label"),
        F.transform("embedding", lambda x: F.floor(256 * x.cast("double"))).alias("vector"),
    )
    return mine_hard_negatives(rows, is_anchor=F.col("vec_id") % 50 == 0)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding's coordinates on the 32 strongest components, with unit variance.

    Entries are taken in steps of 1/64 and moved far from zero, where only exact sums keep
    the small differences between rows.
    """
    steps = F.transform("embedding", lambda x: F.floor(64 * x.cast("double")) + 1_000_000)
    return whiten(_finite_vectors(spark, data_dir).select("vec_id", steps.alias("vector")))
