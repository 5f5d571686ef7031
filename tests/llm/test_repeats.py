"""Near-duplicates, repeated lines and benchmark passages against brute force."""

import random
import re
from collections import Counter

import pyarrow as pa

from tests.llm.rows import ODD, documents, sentence
from tunestar.llm.components import connected_components
from tunestar.llm.decontaminate import find_contamination
from tunestar.llm.near_duplicates import aligned_similarity, labelled_runs, near_duplicates
from tunestar.llm.repeated_lines import drop_repeated_lines
from tunestar.llm.wordhash import text_slices


def _edited(text, seed, edits=1):
    words, draw = text.split(" "), random.Random(seed)
    for _ in range(edits):
        at = draw.randrange(len(words))
        words[at : at + 1] = draw.choice([[], ["changed"], [words[at], "added"]])
    return " ".join(words)


def test_components(spark):
    chain = [(i, i + 1) for i in range(50)] + [(70, 60), (60, 70), (80, 80)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(chain, "a bigint, b bigint")).collect()}
    assert found == {i: 0 for i in range(51)} | {60: 60, 70: 60}


def test_few_links_stay_in_few_partitions(spark):
    """Each partition leaves files in every shuffle, however few links it holds."""
    links = spark.range(300).selectExpr("id AS a", "id + 1 AS b").repartition(90)
    found = connected_components(links)
    assert found.rdd.getNumPartitions() <= spark.sparkContext.defaultParallelism
    assert {r["component"] for r in found.collect()} == {0}


def test_near_duplicates(spark):
    # Forty edited copies of one text, pairs of others, exact copies, and texts that
    # only share a passage.
    original, passage = sentence(100, 300), sentence(101, 60)
    texts = [original, *(_edited(original, i, 4) for i in range(40))]
    texts += [t for i in range(20) for t in (sentence(200 + i, 120), _edited(sentence(200 + i, 120), i))]
    texts += [sentence(300, 30)] * 30 + [f"{sentence(400 + i, 150)} {passage}" for i in range(40)] + ["a b c", "A  b c\n", "a b d"]
    expected = [0] * 41 + [41 + i // 2 * 2 for i in range(40)] + [81] * 30 + list(range(111, 151)) + [151, 151, 153]
    texts, expected = texts + [None, "", " "], expected + [154, 155, 156]
    rows = near_duplicates(documents(spark, texts)).collect()
    assert [r["class_id"] for r in sorted(rows)] == expected
    assert near_duplicates(documents(spark, [])).count() == 0
    assert near_duplicates(documents(spark, ODD)).count() == len(ODD)


def _similarity(a, b):
    """Share of labelled runs in the longest common subsequence, by the full table."""

    def runs(text):
        words, seen = text.lower().split(), Counter()
        for run in zip(*(words[i:] for i in range(5)), strict=False):
            yield run, seen[run]
            seen[run] += 1

    a, b = list(runs(a)), list(runs(b))
    row = [0] * (len(b) + 1)
    for x in a:
        last = row
        row = [0]
        for j, y in enumerate(b):
            row.append(last[j] + 1 if x == y else max(row[j], last[j + 1]))
    return row[-1] / (len(a) + len(b) - row[-1])


def _template_pages(count, words, own):
    """Pages that share all but ``own`` words, each with a copy that differs in one word."""
    shared = sentence(700, words - own)
    pages = [f"{shared} {sentence(800 + i, own)}" for i in range(count)]
    return pages + [_edited(page, i) for i, page in enumerate(pages)]


def test_alignment_equals_the_full_table():
    texts = _template_pages(6, 60, 12) + [_edited(sentence(900, 80), i, i) for i in range(9)]
    texts += [" ".join(reversed(sentence(900, 80).split())), sentence(900, 80)[200:] + " " + sentence(900, 80)[:200]]
    array = pa.record_batch([pa.array(texts)], ["text"])
    (_, slices), = text_slices(array)
    runs, begins = labelled_runs(slices)
    for i, a in enumerate(texts):
        for j, b in enumerate(texts[:i]):
            exact = _similarity(a, b)
            found = aligned_similarity(runs[begins[i] : begins[i + 1]], runs[begins[j] : begins[j + 1]])
            assert (found >= 0.8) == (exact >= 0.8), (i, j, found, exact)
            assert exact < 0.8 or found == exact


def test_copies_among_pages_of_one_template(spark):
    pages = _template_pages(300, 200, 30)
    classes = [r["class_id"] for r in sorted(near_duplicates(documents(spark, pages)).collect())]
    assert _similarity(pages[0], pages[1]) < 0.8 < _similarity(pages[0], pages[300])
    assert classes == [*range(300), *range(300)]


def test_copies_among_texts_of_common_passages(spark):
    # Each text takes one of two passages in 20 places, so many texts hold each run. Its copy differs in one place.
    passages, draw = [[sentence(1000 + 2 * i + k, 10) for k in range(2)] for i in range(20)], random.Random(11)
    choices = []
    while len(choices) < 300:
        own = [draw.randrange(2) for _ in range(20)]
        if all(sum(c != d for c, d in zip(own, other, strict=True)) > 3 for other in choices):
            choices.append(own)
    choices += [[c ^ (place == i % 20) for place, c in enumerate(own)] for i, own in enumerate(choices)]
    texts = [" ".join(passages[place][c] for place, c in enumerate(own)) for own in choices]
    classes = [r["class_id"] for r in sorted(near_duplicates(documents(spark, texts)).collect())]
    assert _similarity(texts[0], texts[1]) < 0.8 < _similarity(texts[0], texts[300])
    assert classes == [*range(300), *range(300)]


def _one_word_apart(a, b):
    if abs(len(a) - len(b)) > 1:
        return False
    longer, shorter = (a, b) if len(a) >= len(b) else (b, a)
    same = next((i for i, (x, y) in enumerate(zip(longer, shorter, strict=False)) if x != y), len(shorter))
    return longer[same + 1 :] == shorter[same + (len(a) == len(b)) :]


def test_repeated_lines_equal_brute_force(spark):
    lines = [sentence(i, n) for i, n in enumerate([5, 9, 10, 11, 15, 16, 17, 31, 32, 33, 64, 65, 130] * 4)]
    lines += [_edited(line, i) for i, line in enumerate(lines)] + lines[:20] + ["to be or", "to be or"]
    random.Random(5).shuffle(lines)
    texts = ["\n".join(lines[i : i + 4]) for i in range(0, len(lines), 4)]
    expected, seen = {}, []
    for doc, text in enumerate(texts):
        for i, line in enumerate(text.split("\n")):
            words = line.split()
            if len(words) >= 5:
                if any(line == x or min(len(words), len(w)) >= 10 and _one_word_apart(words, w) for x, w in seen):
                    expected.setdefault(doc, []).append(i)
                seen.append((line, words))
    rows = drop_repeated_lines(documents(spark, texts)).collect()
    assert {r["doc_id"]: r["dropped_lines"] for r in rows if r["dropped_lines"]} == expected
    for r in rows:
        kept = [x for i, x in enumerate(texts[r["doc_id"]].split("\n")) if i not in expected.get(r["doc_id"], [])]
        assert r["text"] == "\n".join(kept)


def test_copies_repeat_edited_copies(spark):
    # Many copies of one line, each with one word changed: most resemble a later copy and not the first.
    line, draw = sentence(7, 48).split(), random.Random(7)
    lines = []
    for i in range(200):
        at = draw.randrange(len(line))
        lines.append([*line[:at], f"changed{i}", *line[at + 1 :]])
    expected = [i for i, own in enumerate(lines) if any(_one_word_apart(own, other) for other in lines[:i])]
    rows = drop_repeated_lines(documents(spark, [" ".join(own) for own in lines])).collect()
    assert sorted(r["doc_id"] for r in rows if r["dropped_lines"]) == expected


def test_repeated_lines_of_odd_texts(spark):
    rows = {r["doc_id"]: r for r in drop_repeated_lines(documents(spark, ODD)).collect()}
    assert {i: r["dropped_lines"] for i, r in rows.items() if r["dropped_lines"]} == {len(ODD) - 1: [1]}
    assert all(rows[i]["text"] == ODD[i] for i in range(len(ODD) - 1))
    assert drop_repeated_lines(documents(spark, [])).count() == 0


def test_contamination_equals_brute_force(spark):
    long, short = sentence(1, 25), "Où est LA gare"
    items = [(1, long), (2, short), (10, sentence(2, 10)), (3, None), (4, "..."), (1, long), (5, sentence(3, 12)), (None, short)]
    cut = " ".join(long.split()[3:14])
    texts = [
        f"{sentence(50)} {cut.upper()}, {sentence(51)}; où  est la gare!", f"{sentence(2, 10)} {long}", short, "où est la",
        " ".join(sentence(3, 12).split()[:9]), f"{short} est la gare {short}", *ODD, *(sentence(i) for i in range(60, 80)),
    ]

    def words(text):
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)

    table = spark.createDataFrame(items, "item_id bigint, text string")
    found = {r["doc_id"]: r for r in find_contamination(documents(spark, texts), table).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        own, hit, ids = words(text), set(), set()
        for item_id, item in items:
            item = words(item)
            size = min(len(item), 10)
            for s in range(len(item) - size + 1 if item else 0):
                for at in range(len(own) - size + 1):
                    if own[at : at + size] == item[s : s + size]:
                        hit.update(range(at, at + size))
                        ids |= {str(item_id)} - {"None"}
        row = found[i]
        assert (row["n_words"], row["n_hit"], row["items"], row["contaminated"]) == (len(own), len(hit), sorted(ids), bool(hit))
    assert found[0]["contaminated"] and found[5]["n_hit"] == 8 and not found[3]["contaminated"]
    assert find_contamination(documents(spark, texts), table.where("false")).where("contaminated").count() == 0
