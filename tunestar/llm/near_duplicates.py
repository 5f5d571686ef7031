"""Near-duplicate documents by order-preserving MinHash and banded alignment.

A text is the sequence of its runs of five words, each labelled with how often it
occurred before. A sketch holds the two labelled runs with the smallest hashes, in
the order in which they stand in the text, so texts share sketches when they are
close in edit distance and not merely in vocabulary. Texts that share one of SKETCHES
sketches are candidates. Their sequences are then aligned within the band that the
required similarity leaves possible, and the aligned runs decide.

Equal texts are merged before anything else. In a bucket of up to ALL_PAIRS texts
all pairs are compared. In a larger one every text is first compared with the bucket's
centres: the text that shares the most sketches with others, which is the original
among edited copies, and the first and last text by id. Where that leaves texts of one
bucket in different classes, as among pages of one template, they are compared again
wherever they share one of their rarest runs. Two texts as similar as required always
share one of these. A run of many texts first pairs them with two of its texts only, and
those that are still in different classes are then all compared, so no link is lost.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunestar.llm.components import connected_components
from tunestar.llm.joins import broadcast_if_small, compact
from tunestar.llm.wordhash import Texts, find_words, mix, text_slices, windows

RUN = 5
SIMILARITY = 0.8
SKETCHES = 12
ALL_PAIRS = 8
PAIRS_AT_ONCE = 200
BLOCK = 500
SLOT_BITS = 16
_LAST = np.uint64(2**64 - 1)


def labelled_runs(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the labelled runs of all texts, and where each text's begin (and the end).

    A text of one to four words is a single run.
    """
    n = len(texts.offsets) - 1
    words = find_words(texts)
    runs, first = windows(words, RUN)
    owner = words.text[first]
    counts = np.bincount(words.text, minlength=n)
    short = np.flatnonzero((counts > 0) & (counts < RUN))
    if len(short):
        begins = (np.cumsum(counts) - counts)[short]
        whole = np.zeros(len(short), np.uint64)
        for i in range(RUN - 1):
            inside = counts[short] > i
            whole[inside] = mix(whole[inside] + words.hashes[begins[inside] + i])
        place = np.searchsorted(owner, short)
        runs, owner = np.insert(runs, place, whole), np.insert(owner, place, short)
    key = runs ^ mix(owner)
    order = np.argsort(key, kind="stable")
    begins = np.flatnonzero(np.concatenate([[True], key[order][1:] != key[order][:-1]])) if len(key) else order
    earlier = np.empty(len(key), np.int64)
    earlier[order] = np.arange(len(key)) - np.repeat(begins, np.diff(np.append(begins, len(key))))
    return mix(runs + earlier.astype(np.uint64)), np.searchsorted(owner, np.arange(n + 1))


def sketch(runs: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """SKETCHES sketches of each text that has a run (one row each, in text order)."""
    sizes = np.diff(begins)
    starts = begins[:-1][sizes > 0]
    sizes = sizes[sizes > 0]
    sketches = np.zeros((len(starts), SKETCHES), np.uint64)
    if not len(starts):
        return sketches
    for i, odd in enumerate(mix(np.arange(SKETCHES)) | np.uint64(1)):
        values = runs * odd
        places = []
        for _ in range(2):
            smallest = np.minimum.reduceat(values, starts)
            place = np.flatnonzero(values == np.repeat(smallest, sizes))
            # Equal hashes within a text are as good as impossible; the first would count.
            place = place[np.searchsorted(place, starts)]
            places.append(place)
            values[place] = _LAST
        first, second = np.minimum(*places), np.maximum(*places)
        sketches[:, i] = mix(mix(runs[first] + np.uint64(i)) + runs[second])
    return sketches


def _sketch_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, texts in text_slices(batch):
            runs, begins = labelled_runs(texts)
            values = pa.array(sketch(runs, begins).view(np.int64).ravel())
            lengths = np.where(np.diff(begins) > 0, SKETCHES, 0)
            offsets = pa.array(np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32))
            columns = [*rows.columns[:-1], pa.ListArray.from_arrays(offsets, values)]
            yield pa.RecordBatch.from_arrays(columns, [*rows.schema.names[:-1], "sketches"])


def aligned_similarity(a: np.ndarray, b: np.ndarray, least: float = SIMILARITY) -> float:
    """Share of runs that two texts have in common in the same order.

    The longest common subsequence c of the two sequences gives c / (|a| + |b| - c).
    Texts at ``least`` or above leave at most a known number of runs unmatched, so runs
    further apart than that cannot both belong to such an alignment and are skipped.
    """
    total = len(a) + len(b)
    if not total:
        return 0.0
    _, in_a, in_b = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    near = np.abs(in_a - in_b) <= total * (1 - least) / (1 + least)
    order = np.argsort(in_a[near])
    places = in_b[near][order]
    common = len(places)
    if (np.diff(places) < 0).any():
        # Smallest last place of an increasing subsequence of each length.
        ends = np.full(common + 1, len(b))
        common = 0
        for place in places:
            at = int(np.searchsorted(ends[:common], place))
            ends[at] = place
            common = max(common, at + 1)
    return common / (total - common)


def _verify_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, texts in text_slices(batch, "text"):
            runs, begins = labelled_runs(texts)
            similar = []
            done = 0
            for part, others in text_slices(rows, "other_text"):
                other_runs, other_begins = labelled_runs(others)
                for i in range(part.num_rows):
                    own = runs[begins[done + i] : begins[done + i + 1]]
                    similar.append(aligned_similarity(own, other_runs[other_begins[i] : other_begins[i + 1]]))
                done += part.num_rows
            kept = pa.array(np.array(similar) >= SIMILARITY)
            yield rows.select(["doc_id", "other"]).filter(kept)


def _count_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many runs fall in each of 2 ** SLOT_BITS slots by their hash."""
    counts = np.zeros(1 << SLOT_BITS, np.int64)
    for batch in batches:
        for _, texts in text_slices(batch):
            counts += np.bincount(_slot(labelled_runs(texts)[0]), minlength=len(counts))
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["slot", "n"])


def _slot(runs: np.ndarray) -> np.ndarray:
    return (runs >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def rarest_runs(runs: np.ndarray, begins: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The runs of each text that a text with the required similarity can't all lack, and their text.

    Any order of runs is right if it is the same for all texts; ``counts`` puts common ones last.
    The third array tells how many runs a text has from each of these on.
    """
    sizes = np.diff(begins)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    order = np.lexsort((runs, counts[_slot(runs)], owner))
    lacking = sizes - np.ceil(sizes * SIMILARITY - 1e-9).astype(np.int64) + 1
    place = np.arange(len(runs)) - begins[:-1][owner]
    first = place < lacking[owner]
    return runs[order][first], owner[first], (sizes[owner] - place)[first]


def _rare_slices(counts: np.ndarray) -> Callable:
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in text_slices(batch):
                labelled, begins = labelled_runs(texts)
                runs, owner, left = rarest_runs(labelled, begins, counts)
                columns = [rows.column(c).take(pa.array(owner)) for c in ("doc_id", "class_id")]
                columns += [pa.array(runs.view(np.int64)), pa.array(left), pa.array(np.diff(begins)[owner])]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "class_id", "run", "left", "runs"])

    return emit


def _ordered(pairs: DataFrame) -> DataFrame:
    pairs = pairs.where("doc_id != other")
    return pairs.select(F.greatest("doc_id", "other").alias("doc_id"), F.least("doc_id", "other").alias("other")).distinct()


def _buckets(sketched: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Members (``doc_id``, ``sketch``) of the small and of the large buckets."""
    buckets = sketched.select("doc_id", F.explode("sketches").alias("sketch"))
    shared = compact(buckets.groupBy("sketch").agg(F.count("*").alias("size")).where("size > 1"))
    members = compact(buckets.join(broadcast_if_small(shared), "sketch"))
    return members.where(F.col("size") <= ALL_PAIRS), members.where(F.col("size") > ALL_PAIRS)


def _candidates(small: DataFrame, large: DataFrame) -> DataFrame:
    """Pairs ``doc_id`` > ``other`` of different texts to compare first."""
    groups = small.groupBy("sketch").agg(F.collect_list("doc_id").alias("others"))
    met = large.groupBy("doc_id").agg(F.sum("size").alias("met"))
    central = F.max(F.struct("met", (-F.col("doc_id")).alias("id")))
    centres = (
        large.join(met, "doc_id")
        .groupBy("sketch")
        .agg(F.array(-central["id"], F.min("doc_id"), F.max("doc_id")).alias("others"))
    )
    all_pairs = groups.select(F.explode("others").alias("doc_id"), "others").select("doc_id", F.explode("others").alias("other"))
    with_centres = large.join(broadcast_if_small(compact(centres)), "sketch").select("doc_id", F.explode("others").alias("other"))
    return _ordered(all_pairs.union(with_centres))


def _classified(docs: DataFrame, classes: DataFrame) -> DataFrame:
    """``docs`` with their ``class_id``, which is their own id if they have no link."""
    found = docs.join(broadcast_if_small(classes.toDF("doc_id", "component")), "doc_id", "left")
    return found.withColumn("class_id", F.coalesce("component", "doc_id")).drop("component")


def _may_link(a: str, b: str) -> Column:
    """Whether two texts of different classes can be similar if a shared run is their rarest common one.

    They then have in common at most what both hold from that run on.
    """
    common = F.least(f"{a}.left", f"{b}.left") * (1 + SIMILARITY)
    enough = common >= (F.col(f"{a}.runs") + F.col(f"{b}.runs")) * SIMILARITY - 1e-6
    return (F.col(f"{a}.class_id") != F.col(f"{b}.class_id")) & enough


def _rare_members(large: DataFrame, classes: DataFrame, texts: DataFrame) -> DataFrame:
    """The rarest runs of texts whose large bucket holds several classes, where the run does too.

    Of n runs, a text with the required similarity to another may lack a known number;
    one more than that, taken by rarity, must hold a run of the other's (prefix filter).
    """
    members = _classified(large, classes)
    mixed = members.groupBy("sketch").agg(F.min("class_id").alias("low"), F.max("class_id").alias("high")).where("low < high")
    open_texts = compact(members.join(mixed.select("sketch"), "sketch", "left_semi").select("doc_id", "class_id").distinct())
    opened = texts.join(broadcast_if_small(open_texts), "doc_id").select("doc_id", "class_id", "text")
    slots = opened.mapInArrow(_count_slots, "slot bigint, n bigint").groupBy("slot").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(1 << SLOT_BITS, np.int64)
    counts[slots["slot"]] = slots["n"]
    rare = opened.mapInArrow(_rare_slices(counts), "doc_id bigint, class_id bigint, run bigint, left bigint, runs bigint")
    rare = rare.select("run", F.struct(F.xxhash64("doc_id").alias("hash"), "doc_id", "class_id", "left", "runs").alias("own")).checkpoint()
    return _in_mixed_runs(rare)


def _in_mixed_runs(rare: DataFrame) -> DataFrame:
    """``rare`` (run, own) of runs that several classes hold, with the run's ``texts`` and two of them."""
    ends = (F.min("own").alias("a"), F.max("own").alias("b"))
    spread = (F.min("own.class_id").alias("low"), F.max("own.class_id").alias("high"))
    shared = rare.groupBy("run").agg(F.count("*").alias("texts"), *ends, *spread).where("low < high").drop("low", "high")
    return compact(rare.join(broadcast_if_small(compact(shared)), "run"))


def _linkable(met: DataFrame) -> DataFrame:
    return _ordered(met.where(_may_link("own", "partner")).select("own.doc_id", F.col("partner.doc_id").alias("other")))


def _remaining_candidates(members: DataFrame) -> DataFrame:
    """Pairs of different classes that share one of their rarest runs.

    A run of up to ALL_PAIRS texts gives all their pairs, a more common one pairs with
    the texts that stand first and last by hash.
    """
    few = members.where(F.col("texts") <= ALL_PAIRS).groupBy("run").agg(F.collect_list("own").alias("partners"))
    small = few.select(F.explode("partners").alias("own"), "partners").select("own", F.explode("partners").alias("partner"))
    large = members.where(F.col("texts") > ALL_PAIRS).select("own", F.explode(F.array("a", "b")).alias("partner"))
    return _linkable(small.union(large))


def _last_candidates(members: DataFrame, classes: DataFrame) -> DataFrame:
    """All pairs that share a common run and are in different classes even now.

    The texts of a run are dealt into blocks, and each pair of blocks is met on its own.
    """
    common = members.where(F.col("texts") > ALL_PAIRS).select("run", "own", F.col("own.doc_id").alias("doc_id"))
    own = F.col("own").withField("class_id", F.col("class_id"))
    open_runs = _in_mixed_runs(_classified(common, classes).select("run", own.alias("own")))
    blocks = F.ceil(F.col("texts") / BLOCK).cast("int")
    dealt = open_runs.select("run", "own", F.pmod("own.hash", blocks).cast("int").alias("block"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other_block"))
    partners = dealt.select("run", F.col("own").alias("partner"), F.col("other_block").alias("block"), F.col("block").alias("other_block"))
    met = dealt.join(partners, ["run", "block", "other_block"]).where("own.doc_id > partner.doc_id")
    return _linkable(met)


def _with_text(pairs: DataFrame, parts: DataFrame, texts: DataFrame, column: str, name: str) -> DataFrame:
    """Add the text of one side. The pairs of a text are dealt to as many tasks as ``parts`` says."""
    dealt = pairs.join(parts, column).withColumn("part", F.pmod(F.xxhash64("doc_id", "other"), "parts").cast("int")).drop("parts")
    copies = texts.toDF(column, name).join(parts, column).withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).drop("parts")
    return dealt.join(copies, [column, "part"]).drop("part")


def _links(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Those of the pairs that are near-duplicates."""
    both = pairs
    for column, name in (("doc_id", "text"), ("other", "other_text")):
        parts = pairs.groupBy(column).agg(F.ceil(F.count("*") / PAIRS_AT_ONCE).cast("int").alias("parts"))
        both = _with_text(both, broadcast_if_small(compact(parts)), texts, column, name)
    return compact(both.select("doc_id", "other", "text", "other_text").mapInArrow(_verify_slices, "doc_id bigint, other bigint"))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``class_id`` of every row of ``docs``.

    Documents have the same class if a chain of near-duplicates joins them; it is named
    by its smallest document id. Case of A to Z and white space don't matter. Texts
    without a word, NULL included, are in a class of their own. Repeated rows stay.
    """
    text = F.col("text").cast("string")
    hashed = docs.select(
        F.col("doc_id").cast("bigint"), F.xxhash64(text).alias("hash_a"), F.xxhash64(F.lit(1), text).alias("hash_b"), text.alias("text")
    )
    schema = "doc_id bigint, hash_a bigint, hash_b bigint, sketches array<bigint>"
    sketched = hashed.mapInArrow(_sketch_slices, schema).checkpoint()
    with_words = sketched.where("size(sketches) > 0")
    distinct = with_words.groupBy("hash_a", "hash_b").agg(F.min(F.struct("doc_id", "sketches")).alias("first"), F.count("*").alias("n"))
    distinct = distinct.select("hash_a", "hash_b", "n", "first.*").checkpoint()

    small, large = _buckets(distinct.select("doc_id", "sketches"))
    needed = small.select("doc_id").union(large.select("doc_id")).distinct()
    # Repeated ids with different texts are compared by one of them.
    first = broadcast_if_small(compact(distinct.join(needed, "doc_id").select("doc_id", "hash_a", "hash_b")))
    texts = hashed.join(first, ["doc_id", "hash_a", "hash_b"]).select("doc_id", "text").dropDuplicates(["doc_id"]).checkpoint()
    links = _links(compact(_candidates(small, large)), texts)
    if not large.isEmpty():
        members = _rare_members(large, connected_components(links), texts)
        links = links.union(_links(compact(_remaining_candidates(members)), texts))
        last = compact(_last_candidates(members, connected_components(links)))
        if not last.isEmpty():
            links = links.union(_links(last, texts))
    classes = connected_components(links).toDF("first", "component")

    copies = compact(distinct.where("n > 1").select("hash_a", "hash_b", F.col("doc_id").alias("copy_of")))
    found = sketched.drop("sketches").join(broadcast_if_small(copies), ["hash_a", "hash_b"], "left")
    found = found.select("doc_id", F.coalesce("copy_of", "doc_id").alias("first"))
    return found.join(broadcast_if_small(classes), "first", "left").select("doc_id", F.coalesce("component", "first").alias("class_id"))
