"""The jobs over stored tables against direct computations on a small table."""

import hashlib
import re
import zlib

import pytest

from tests.llm.rows import ODD, sentence
from tunestar.llm import jobs


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    """Documents made up for the test, in two languages that use different letters."""
    folder = str(tmp_path_factory.mktemp("tables"))
    texts = [*ODD, *(sentence(i).translate(str.maketrans("aeo", "xyz")) if i % 2 else sentence(i) for i in range(300))]
    texts[50] = f"{texts[50]} {sentence(5000, 15)} {texts[51]}"
    rows = [(i, t, None if i < len(ODD) else "ab"[i % 2], f"source {i % 5}", 0) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint").write.parquet(f"{folder}/documents.parquet")
    items = [(7, sentence(5000, 15)), (12, sentence(5000, 12)), (3, "nowhere to be found")]
    spark.createDataFrame(items, "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, texts


def _part(doc_id, folds):
    return zlib.crc32(str(doc_id).encode()) % folds


def test_languages(spark, stored):
    folder, texts = stored
    rows = {r["doc_id"]: r for r in jobs.document_languages(spark, folder).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        assert rows[i]["held_out"] == (_part(i, 3) == 1)
        assert (rows[i]["lang_pred"] == "und") == (not re.search(r"[^\W\d_]", text or ""))
    held_out = [r for i, r in rows.items() if r["held_out"] and i >= len(ODD)]
    assert sum(r["lang_pred"] == "ab"[r["doc_id"] % 2] for r in held_out) >= 0.95 * len(held_out)


def test_shards(spark, stored):
    folder, texts = stored
    rows = jobs.document_shards(spark, folder).toPandas().sort_values("doc_id")
    data = [(text or "").encode() for text in texts]
    assert rows["size"].tolist() == [len(d) + 1 for d in data]
    assert rows.text_crc32.tolist() == [zlib.crc32(d) for d in data]
    sizes = rows.groupby("shard").size()
    assert len(sizes) == 16
    assert sizes.max() - sizes.min() <= 1
    assert all(sorted(own.slot) == list(range(len(own))) for _, own in rows.groupby("shard"))


def test_scores(spark, stored):
    folder, texts = stored
    rows = {r["doc_id"]: r for r in jobs.document_scores(spark, folder).collect()}

    def tokens(text):
        return [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), None]

    known = {t for i, text in enumerate(texts) if _part(i, 7) != 2 for t in tokens(text)}
    total = sum(len(tokens(text)) for i, text in enumerate(texts) if _part(i, 7) != 2)
    for i, text in enumerate(texts):
        own = tokens(text)
        assert (rows[i]["held_out"], rows[i]["n_tokens"], rows[i]["n_known"]) == (_part(i, 7) == 2, len(own), sum(t in known for t in own))
        assert rows[i]["train_tokens"] == total
        assert rows[i]["score"] < 0


def test_benchmark_leaks(spark, stored):
    folder, texts = stored
    rows = {r["doc_id"]: r for r in jobs.benchmark_leaks(spark, folder).collect()}
    assert len(rows) == len(texts)
    assert {i for i, r in rows.items() if r["contaminated"]} == {50}
    assert rows[50]["n_hit"] >= 15
    leaked = [i for i, item in (("12", sentence(5000, 12)), ("7", sentence(5000, 15))) if item[:60] in texts[50]]
    assert rows[50]["n_items"] == len(leaked)
    assert rows[50]["items_sha256"] == hashlib.sha256(",".join(leaked).encode()).hexdigest()
    assert rows[0]["items_sha256"] == hashlib.sha256(b"").hexdigest()


@pytest.mark.parametrize("job", [jobs.document_quality, jobs.duplicate_classes, jobs.deduplicated_lines, jobs.packed_pieces])
def test_every_document_is_returned(spark, stored, job):
    folder, texts = stored
    assert {r["doc_id"] for r in job(spark, folder).select("doc_id").collect()} == set(range(len(texts)))


def test_url_rules(spark, tmp_path):
    urls = {
        "http://a.com/x": ("com/", "allow"), "http://en.example.com/en/1": ("example.com/en/", "block"), "http://example.com/de/": ("com/", "allow"),
        "http://www.example.com/en/": ("www.example.com/en/", "allow"), "http://b.net/es/1": ("net/es/", "block"), "http://b.net/fr/": ("net/fr/", "block"),
    }
    table = spark.createDataFrame([(i, url, "") for i, url in enumerate(urls)], "page_id bigint, url string, html string")
    table.write.parquet(f"{tmp_path}/pages.parquet")
    rows = {r["page_id"]: (r["rule"], r["verdict"]) for r in jobs.url_verdicts(spark, str(tmp_path)).collect()}
    assert [rows[i] for i in range(len(urls))] == list(urls.values())
    assert jobs.page_texts(spark, str(tmp_path)).where("text = '' AND n_chars = 0").count() == len(urls)
