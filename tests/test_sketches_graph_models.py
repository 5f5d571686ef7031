"""Estimates, similarity, PageRank and models against direct computations."""

import itertools
import random

import numpy as np
from pyspark.sql import functions as F

from tunestar.operators import  sketches, songs, users
from tunestar.schemas import LISTEN_EVENTS
from tunestar.sources import tables


def _plays(spark, pairs):
    names = [f.name for f in LISTEN_EVENTS.fields]
    rows = []
    for i, (user, artist) in enumerate(pairs):
        r = dict.fromkeys(names)
        r.update(file_path="f", auth="Logged In", itemInSession=i, level="free", method="PUT", page="NextSong",
                 sessionId=int(user) if user else 0, status=200, ts=1541990258796 + i * 1000, userId=user,
                 artist=artist, song=f"s-{artist}")
        rows.append(tuple(r[n] for n in names))
    return spark.createDataFrame(rows, LISTEN_EVENTS)


def test_similar_listeners_finds_every_close_pair(spark):
    rnd = random.Random(3)
    base = [f"a{i}" for i in range(30)]
    sets = {}
    for u in range(40):
        core = rnd.sample(base, 14)
        sets[str(100 + u)] = set(core)
    sets["200"] = set(sets["100"]) | {"x1"}
    sets["201"] = set(list(sets["101"])[:12]) | {"y1", "y2"}
    pairs = [(u, a) for u, s in sets.items() for a in sorted(s)]
    out = {(r["user_a"], r["user_b"]): r["similarity"] for r in sketches.similar_listeners(_plays(spark, pairs)).collect()}
    for a, b in itertools.combinations(sorted(sets), 2):
        j = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        if j >= 0.6:
            assert (a, b) in out
        if (a, b) in out:
            assert abs(out[(a, b)] - j) < 1e-9 and j >= 0.4


def test_listeners_who_share_few_artists_are_not_compared(spark):
    """Twenty users share their rarest artist and little else; two of them are alike."""
    sets = {str(100 + u): {"rare"} | {f"a{u}-{i}" for i in range(14)} for u in range(20)}
    sets["101"] = (sets["100"] - {"a0-0"}) | {"b"}
    made = sketches.artist_sets(_plays(spark, [(u, a) for u, s in sets.items() for a in sorted(s)]), 10)
    assert [tuple(r) for r in sketches.close_listeners(made, 0.6).collect()] == [("100", "101")]


def test_approximate_counts_within_tolerance(spark, small_dir):
    raw = tables.listen_events(spark, small_dir)
    est = {r["activity_date"]: r["active_users"] for r in sketches.approx_daily_active_users(raw).collect()}
    exact = raw.filter((F.col("userId") != "") & F.col("ts").isNotNull()).groupBy(
        F.to_date(F.timestamp_millis("ts")).alias("d")).agg(F.countDistinct("userId").alias("n")).collect()
    for r in exact:
        assert abs(est[r["d"]] - r["n"]) <= 0.02 * r["n"]
    q = {(r["measure"], r["q"]): r for r in sketches.approx_session_length_quantiles(raw).collect()}
    assert set(q) == {(m, x) for m in ("events", "seconds") for x in (0.5, 0.9, 0.99)}


def test_similar_songs_shuffle_pairs_as_numbers(spark, capsys):
    heard = {"1": "abcdefg", "2": "abcdef", "3": "abg", "4": "b"}
    found = songs.song_cooccurrence_similar(_plays(spark, [(u, a) for u, played in heard.items() for a in played]))
    got = {(r["artist"], r["rank"]): (r["other_artist"], r["sessions"]) for r in found.collect()}
    for a in "abcdefg":
        shared = {b: sum(a in s and b in s for s in heard.values()) for b in "abcdefg" if b != a}
        best = sorted(((b, n) for b, n in shared.items() if n), key=lambda x: (-x[1], x[0]))[:5]
        assert [got[a, i + 1] for i in range(len(best))] == best
    capsys.readouterr()
    found.explain()
    exchanges = [line for line in capsys.readouterr().out.splitlines() if "hashpartitioning(" in line]
    assert exchanges and not any("other_song" in line for line in exchanges)
