"""Packing, sharding and the whole pipeline."""

import os
import zlib
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from corpus_pipeline import STAGES, run
from tests.llm.rows import ODD, documents, sentence
from tunestar.llm.packing import cut, pack_documents, plan_sequences
from tunestar.llm.shards import assign_shards, hilbert_index, write_shards


def test_pieces_carry_the_tokenizers_ids_and_fill_sequences(spark):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = [*ODD, "a  b   c", " a", "a ", "\n a\n\n b c", "it's 1,2 \t x", "x y\n", "x  y z \n", "a <|endoftext|> b<|endoftext|>\n", *(sentence(i, 5 + 37 * i) for i in range(30)), "same", "same"]
    pieces = pack_documents(documents(spark, texts)).toPandas()
    for doc_id, own in pieces.sort_values("piece").groupby("doc_id"):
        ids = tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids + [2]
        assert list(zip(own.start, own.length, strict=True)) == cut(len(ids), 1024)
        for row in own.itertuples():
            assert row.ids_crc32 == zlib.crc32(np.array(ids[row.start : row.start + row.length], "<u4").tobytes())
    assert pieces.doc_id.nunique() == len(texts)
    ordered = pieces.sort_values(["sequence_id", "offset"])
    used = ordered.groupby("sequence_id").length
    assert (used.cumsum() - ordered.length == ordered.offset).all() and used.sum().max() <= 1024
    assert pack_documents(documents(spark, [])).count() == 0


@pytest.mark.parametrize("counts", [{1: 5}, {10: 3, 7: 4, 3: 9, 1: 2}, {6: 7, 5: 7, 4: 7, 2: 1}, {n: 13 * n % 11 + 1 for n in range(1, 11)}])
def test_plan_places_every_piece_once(counts):
    plan = plan_sequences(counts, 10)
    taken = set()
    for length, n in counts.items():
        sequence, offset = plan.place(np.full(n, length), np.arange(n))
        for s, o in zip(sequence, offset, strict=True):
            cells = {(int(s), int(o) + i) for i in range(length)}
            assert o + length <= 10 and not cells & taken
            taken |= cells
    sequences = len({s for s, _ in taken})
    assert sequences <= -(-sum(k * n for k, n in counts.items()) // 10) + 1


def test_curve_visits_neighbouring_cells():
    for bits, dimensions in ((3, 2), (2, 3)):
        cells = sorted(product(range(1 << bits), repeat=dimensions), key=lambda c: hilbert_index(c, bits))
        assert sorted(hilbert_index(c, bits) for c in cells) == list(range(len(cells)))
        steps = [sum(abs(a - b) for a, b in zip(*pair, strict=True)) for pair in zip(cells, cells[1:], strict=False)]
        assert set(steps) == {1}


def test_shards_are_equal_and_narrow(spark, scratch):
    docs = documents(spark, [*ODD, *(sentence(i, 5 + i) for i in range(150))]).selectExpr("*", "doc_id % 7 AS part")
    sharded = assign_shards(docs, ["n_chars", "part", "lang"], ties=["doc_id"], shards=8)
    rows = sharded.toPandas()
    assert sorted(rows.doc_id) == list(range(160))
    assert (rows.groupby("shard").size() == 20).all()
    assert all(sorted(own.slot) == list(range(20)) for _, own in rows.groupby("shard"))
    assert rows.groupby("shard").part.agg(lambda p: p.max() - p.min()).mean() < 5
    write_shards(sharded, scratch)
    assert spark.read.parquet(scratch).where("shard = 3").count() == 20
    assert assign_shards(docs.where("false"), ["n_chars"], ["doc_id"]).count() == 0


def test_shards_tell_long_names_apart(spark):
    rows = [(i, f"a common beginning {i % 100:02d}", i * 7919 % 1000) for i in range(4000)] + [(4000, None, None)]
    table = spark.createDataFrame(rows, "doc_id bigint, source string, size int")
    sharded = assign_shards(table, ["source", "size"], ties=["doc_id"]).toPandas()
    assert len(sharded) == 4001
    # One of 16 shards is a quarter of the range in each of two columns.
    assert sharded.groupby("shard").source.nunique().max() <= 40
    assert sharded.groupby("shard")["size"].agg(lambda n: n.max() - n.min()).mean() < 400


def test_pipeline_keeps_clean_documents_and_packs_them(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    packed = run(spark, small_dir)
    kept = packed.select("doc_id").distinct()
    assert 0.5 * docs.count() < kept.count() <= docs.count()
    assert kept.join(docs, "doc_id", "left_anti").count() == 0


@pytest.mark.parametrize("stage", [stage for _, stage in STAGES[:-1]])
def test_stages_keep_columns_they_use_themselves(spark, small_dir, stage):
    names = ["score", "lang_pred", "dropped_lines", "class_id", "contaminated", "sketch", "_letter"]
    docs = documents(spark, [sentence(i) for i in range(9)]).selectExpr("*", *(f"'{n} ' || doc_id AS {n}" for n in names))
    rows = stage(spark, docs.withColumn("lang", F.lit("xx")), small_dir).collect()
    assert len(rows) == 9
    assert all(r[n] == f"{n} {r['doc_id']}" for r in rows for n in names)


@pytest.mark.parametrize("stage", [stage for _, stage in STAGES])
def test_stages_take_odd_and_no_documents(spark, small_dir, stage):
    odd = documents(spark, ODD)
    assert stage(spark, odd, small_dir).count() >= 0
    assert stage(spark, odd.where("false"), small_dir).count() == 0
    if stage is not STAGES[-1][1]:
        assert stage(spark, odd, small_dir).columns == odd.columns
