"""Best-fit packing of tokenised documents into sequences of bounded length.

The plan is made from a histogram: how many pieces have each length. Best-fit
places whole runs of equal pieces at once, so planning costs the same for a
thousand documents as for a billion, and the plan's size depends on the capacity
alone. Pieces then take the planned places by their rank among pieces of equal
length. All pieces are numbered in order of length, by ranges that many tasks share
however common a length is; the histogram tells at which number each length begins.
"""

from __future__ import annotations

import base64
import json
import os
import re
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunestar.operators.ids import dense_ids

CAPACITY = 1024
END_ID = 2
RANKS_FILE = "byte_bpe_50k.tiktoken"
VOCABULARY_FILE = "byte_bpe_50k.json"

# How the byte-level vocabulary splits text before merging bytes.
_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_LONE_SPACE = re.compile(r"(?<=\S) (?=\S)")
_REMEMBERED = 600_000


def _touches_space(chunk: str) -> bool:
    return not chunk or chunk[0].isspace() or chunk[-1].isspace()


class Tokenizer:
    """Byte-level BPE from a rank file, with a bounded memory of words seen.

    A single space between two other characters always begins a token, so the text
    between such spaces can be encoded apart and remembered. New words of many texts
    are encoded in one call. ``added`` has the ids of tokens that stand for a whole
    string, such as an end mark; texts that hold one are encoded by themselves.
    """

    def __init__(self, ranks: bytes, added: dict[str, int]) -> None:
        merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.encoding = tiktoken.Encoding("byte_bpe", pat_str=_PATTERN, mergeable_ranks=merges, special_tokens=added)
        self.added = list(added)
        self.sizes = np.zeros(max(merges.values()) + 1, np.int64)
        self.sizes[list(merges.values())] = [len(token) for token in merges]
        self.known: dict[str, bytes] = {}

    def _learn(self, words: list[str]) -> None:
        ids = np.array(self.encoding.encode_ordinary(" " + " ".join(words)), "<u4")
        ends = np.cumsum([len(word.encode()) + 1 for word in words])
        bounds = 4 * (np.searchsorted(np.cumsum(self.sizes[ids]), ends) + 1)
        data, start = ids.tobytes(), 0
        for word, end in zip(words, bounds.tolist(), strict=True):
            self.known[word] = data[start:end]
            start = end

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """Token ids of each text as little-endian 32-bit integers."""
        whole = {i for i, text in enumerate(texts) if any(token in text for token in self.added)}
        others = self._encode_ordinary([text for i, text in enumerate(texts) if i not in whole])
        for i, text in enumerate(texts):
            yield np.array(self.encoding.encode(text, allowed_special="all"), "<u4").tobytes() if i in whole else next(others)

    def _encode_ordinary(self, texts: list[str]) -> Iterator[bytes]:
        if len(self.known) > _REMEMBERED:
            self.known.clear()
        split = [text.split(" ") for text in texts]
        new = {chunk for chunks in split for chunk in chunks[1:]}.difference(self.known)
        # Longer runs of white space are tokens of their own; such texts are cut with more care.
        touching = {chunk for chunk in new if _touches_space(chunk)}
        for i, (text, chunks) in enumerate(zip(texts, split, strict=True)):
            if chunks[0][-1:].isspace() or touching and not touching.isdisjoint(chunks[1:]):
                split[i] = _LONE_SPACE.split(text)
                new.update(split[i][1:])
        new.difference_update(touching, self.known)
        if new:
            self._learn(list(new))
        for first, *later in split:
            # White space at the end of a text depends on nothing after it, so it is never remembered.
            last = " " + later.pop() if later and later[-1][-1:].isspace() else ""
            start, end = (np.array(self.encoding.encode_ordinary(part), "<u4").tobytes() for part in (first, last))
            yield start + b"".join(map(self.known.__getitem__, later)) + end


@lru_cache(maxsize=1)
def _tokenizer(ranks: bytes, added: tuple[tuple[str, int], ...]) -> Tokenizer:
    return Tokenizer(ranks, dict(added))


def cut(length: int, capacity: int) -> list[tuple[int, int]]:
    """(start, length) of a document's pieces; all but the first are full."""
    first = length % capacity or capacity
    return [(0, first), *((start, capacity) for start in range(first, length, capacity))]


def _tokenize(ranks: bytes, added: tuple[tuple[str, int], ...], capacity: int, end_id: int) -> Callable:
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = _tokenizer(ranks, added)
        for batch in batches:
            pieces = []
            encoded = (ids for i in range(0, len(batch), 500) for ids in tokenizer.encode(batch.text[i : i + 500].tolist()))
            for doc_id, ids in zip(batch.doc_id, encoded, strict=True):
                ids += end
                for i, (start, length) in enumerate(cut(len(ids) // 4, capacity)):
                    pieces.append((doc_id, i, start, length, zlib.crc32(ids[4 * start : 4 * (start + length)])))
            yield pd.DataFrame(pieces, columns=["doc_id", "piece", "start", "length", "ids_crc32"])

    return run


class Plan(NamedTuple):
    """Runs of equal pieces: from rank ``rank`` on, ``each`` go side by side into every
    sequence from ``sequence`` on, starting at ``offset``. Sorted by length and rank."""

    length: np.ndarray
    rank: np.ndarray
    sequence: np.ndarray
    each: np.ndarray
    offset: np.ndarray

    def place(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of the pieces with these lengths and ranks."""
        run = np.searchsorted(self.length * 2**48 + self.rank, length * 2**48 + rank, side="right") - 1
        ahead = rank - self.rank[run]
        return self.sequence[run] + ahead // self.each[run], self.offset[run] + ahead % self.each[run] * length


def plan_sequences(counts: dict[int, int], capacity: int) -> Plan:
    """Best-fit decreasing over a histogram of piece lengths.

    Pieces go longest first, each into the fullest sequence that still has room.
    ``free`` holds, per room left, runs of consecutive sequences with that room.
    """
    free: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]
    runs: list[tuple[int, int, int, int, int]] = []
    opened = 0
    for length in sorted(counts, reverse=True):
        left, rank, room = counts[length], 0, length
        while left:
            while room < capacity and not free[room]:
                room += 1
            each = room // length
            if room < capacity:
                first, size = free[room].pop()
            else:
                first, size = opened, -(-left // each)
                opened += size
            full = min(size, left // each)
            for sequence, n, per in ((first, full, each), (first + full, int(full < size), left - full * each)):
                per = min(per, each)
                if n and per:
                    runs.append((length, rank, sequence, per, capacity - room))
                    free[room - per * length].append((sequence, n))
                    rank, left = rank + n * per, left - n * per
                    used = sequence + n
            if used < first + size:
                free[room].append((used, first + size - used))
    columns = np.array(sorted(runs), np.int64).reshape(-1, 5).T
    return Plan(*columns)


def _place(plan: Plan, begins: np.ndarray) -> Callable:
    """Places for pieces that are numbered in order of length; ``begins`` has each length's first number."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            length = batch.length.to_numpy()
            sequence, offset = plan.place(length, batch.number.to_numpy() - begins[length])
            yield batch.drop(columns="number").assign(sequence_id=sequence, offset=offset)

    return run


def pack_documents(
    docs: DataFrame, tokenizer_dir: str | None = None, capacity: int = CAPACITY, end_id: int = END_ID
) -> DataFrame:
    """Where each piece of each document goes: one row per piece.

    A document is its token ids and one end id; a NULL text has the end id alone.
    Only documents longer than ``capacity`` are cut, into full pieces after a first
    one that may be shorter. Gives doc_id, piece, start, length, ids_crc32 (of the
    ids as little-endian 32-bit integers), sequence_id and offset; pieces fill each
    sequence from 0 without gaps. Repeated rows are packed each. ``tokenizer_dir``
    (by default the folder in TOKENIZER_DIR) holds the vocabulary and its rank file.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, RANKS_FILE), "rb") as file:
        ranks = file.read()
    with open(os.path.join(folder, VOCABULARY_FILE), encoding="utf-8") as file:
        added = tuple((token["content"], token["id"]) for token in json.load(file)["added_tokens"])
    schema = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
    texts = docs.select(F.col("doc_id").cast("bigint"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    pieces = texts.mapInPandas(_tokenize(ranks, added, capacity, end_id), schema).checkpoint()
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    begins = np.cumsum([0, *(counts.get(length, 0) for length in range(capacity))])
    numbered = dense_ids(pieces, ["length", "doc_id", "piece", "ids_crc32"], "number")
    placed = numbered.select("doc_id", "piece", "start", "length", "ids_crc32", "number")
    return placed.mapInPandas(_place(plan_sequences(counts, capacity), begins), f"{schema}, sequence_id bigint, offset bigint")
