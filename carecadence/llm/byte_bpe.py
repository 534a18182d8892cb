"""Byte-level BPE encoding and decoding with a rank queue.

Pairs waiting to be merged lie in one bucket per merge rank. A two-level bitmap over
the ranks finds the lowest bucket in use by find-first-set, so a merge costs the same
in a word and in a run of a million characters. Merges leave stale entries behind,
which are skipped when they come up.
"""

from __future__ import annotations

import base64
import hashlib
from array import array
from collections.abc import Callable, Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

#: Splits text into pre-tokens: contractions, words, numbers, other marks, white space.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
                 r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
#: Rank bits per word of the lower bitmap.
WORD = 256
#: A worker forgets the pieces it remembers beyond this number: about 70 MB for words, as much for pre-tokens.
REMEMBERED = 400_000
#: Rows returned at once, so a worker holds few results beside its input.
ROWS = 500


def read_ranks(spark: SparkSession, path: str) -> dict[bytes, int]:
    """Token bytes and their ranks from a .tiktoken file; a vocabulary's size bounds it."""
    rows = spark.read.text(path).where("value != ''").collect()
    return {base64.b64decode(token): int(rank) for token, rank in (r[0].split() for r in rows)}


def merger(ranks: dict[bytes, int]) -> Callable[[bytes], list[int]]:
    """A function from a pre-token's bytes to its token ids.

    It merges the lowest-ranked pair, leftmost first, until none is left. The queue is
    empty after each call, so its buckets and bitmaps are made once and used again.
    """
    buckets: list[list[int]] = [[] for _ in range(max(ranks.values(), default=0) + 1)]
    lower = [0] * (len(buckets) // WORD + 1)
    bit = [1 << i for i in range(max(WORD, len(lower)))]
    rank_of = ranks.get

    def merge(piece: bytes) -> list[int]:
        whole = rank_of(piece)
        if whole is not None:
            return [whole]
        n = len(piece)
        after, before = list(range(1, n + 2)), list(range(-1, n))
        pair = [rank_of(piece[i:i + 2], -1) for i in range(n)]
        pair[-1:] = [-1]
        upper = 0
        for i, rank in enumerate(pair):
            if rank >= 0:
                bucket = buckets[rank]
                if not bucket:
                    lower[rank // WORD] |= bit[rank % WORD]
                    upper |= bit[rank // WORD]
                bucket.append(i)
        while upper:
            high = (upper & -upper).bit_length() - 1
            word = lower[high]
            rank = high * WORD + (word & -word).bit_length() - 1
            bucket = buckets[rank]
            at = heappop(bucket)
            if not bucket:
                word &= word - 1
                lower[high] = word
                if not word:
                    upper &= upper - 1
            if pair[at] != rank:
                continue  # the pair changed since it was queued
            gone = after[at]
            end = after[at] = after[gone]
            pair[gone] = pair[at] = -1
            if end < n:
                before[end] = at
                new = rank_of(piece[at:after[end]])
                if new is not None:
                    pair[at] = new
                    bucket = buckets[new]
                    if not bucket:
                        lower[new // WORD] |= bit[new % WORD]
                        upper |= bit[new // WORD]
                    heappush(bucket, at)
            left = before[at]
            if left >= 0:
                new = rank_of(piece[left:end], -1)
                pair[left] = new
                if new >= 0:
                    bucket = buckets[new]
                    if not bucket:
                        lower[new // WORD] |= bit[new % WORD]
                        upper |= bit[new // WORD]
                    heappush(bucket, left)
        ids, at = [], 0
        while at < n:
            ids.append(ranks[piece[at:after[at]]])
            at = after[at]
        return ids

    return merge


def remembering(encode_piece: Callable[[str], bytes], most: int = REMEMBERED) -> Callable[[str], bytes]:
    """Encode whole texts piece by piece and remember the pieces' ids.

    A space before a character that isn't white space always begins a pre-token, so texts
    can be cut there, and the same words between spaces come up again and again.
    """
    known: dict[str, bytes] = {}
    get = known.get

    def encode(text: str) -> bytes:
        first, *rest = text.split(" ")
        try:
            return encode_piece(first) + b"".join([known[p] for p in rest])
        except KeyError:
            pass
        if len(known) > most:
            known.clear()
        out = [encode_piece(first)]
        for p in rest:
            ids = get(p)
            if ids is None:
                if not p or p[0].isspace():  # never remembered, so this is seen each time
                    return encode_piece(text)
                ids = encode_piece(" " + p)
                if len(p) < 100:
                    known[p] = ids
            out.append(ids)
        return b"".join(out)

    return encode


def text_encoder(ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> Callable[[str], bytes]:
    """A function from text to its token ids, packed as little-endian unsigned 32-bit integers."""
    split = regex.compile(pattern).findall
    merge = merger(ranks)
    known: dict[str, bytes] = {}

    def encode_piece(text: str) -> bytes:
        out = []
        for piece in split(text):
            ids = known.get(piece)
            if ids is None:
                ids = array("I", merge(piece.encode())).tobytes()
                if len(known) > REMEMBERED:
                    known.clear()
                if len(piece) < 100:
                    known[piece] = ids
            out.append(ids)
        return b"".join(out)

    return remembering(encode_piece) if pattern == SPLIT_PATTERN else encode_piece


_MADE: dict[str, object] = {}


def once(key: str, make: Callable[[], object]) -> object:
    """What ``make`` returns, made once per Python worker and kept for its later tasks."""
    if key not in _MADE:
        _MADE[key] = make()
    return _MADE[key]


def _mark(ranks: dict[bytes, int]) -> str:
    return hashlib.sha256(repr(sorted(ranks.items(), key=lambda x: x[1])).encode()).hexdigest()


def unpacked(ids: bytes, tokens: dict[int, bytes]) -> bytes:
    """The bytes that packed token ids stand for."""
    return b"".join(map(tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def encode(text: Column, ranks: dict[bytes, int], spark: SparkSession) -> Column:
    """Token ids of each text as binary, four little-endian bytes per id; null texts have none.

    The vocabulary is broadcast: its file has a fixed size, whatever the corpus.
    """
    shared, mark = spark.sparkContext.broadcast(ranks), _mark(ranks)

    @F.arrow_udf("binary")
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        run = once(f"encode {mark}", lambda: text_encoder(shared.value))
        for texts in batches:
            for at in range(0, len(texts), ROWS):
                yield pa.array([run(t.as_py() or "") for t in texts.slice(at, ROWS)], pa.binary())

    return ids(text)


def decode(ids: Column, ranks: dict[bytes, int], spark: SparkSession) -> Column:
    """The bytes that packed token ids stand for; null ids give none. Unknown ids fail."""
    shared, mark = spark.sparkContext.broadcast(ranks), _mark(ranks)

    @F.arrow_udf("binary")
    def text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokens = once(f"decode {mark}", lambda: {i: token for token, i in shared.value.items()})
        for packed in batches:
            for at in range(0, len(packed), ROWS):
                yield pa.array([unpacked(p.as_py() or b"", tokens) for p in packed.slice(at, ROWS)], pa.binary())

    return text(ids)


def round_trip(text: Column, ranks: dict[bytes, int], spark: SparkSession) -> Column:
    """``encode`` and ``decode`` of each text at once, as a struct of ``ids`` and ``decoded``.

    One worker does both, so it holds the vocabulary once and the ids aren't sent to a second one.
    """
    shared, mark = spark.sparkContext.broadcast(ranks), _mark(ranks)

    @F.arrow_udf("ids binary, decoded binary")
    def both(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        run = once(f"encode {mark}", lambda: text_encoder(shared.value))
        tokens = once(f"decode {mark}", lambda: {i: token for token, i in shared.value.items()})
        for texts in batches:
            for at in range(0, len(texts), ROWS):
                ids = [run(t.as_py() or "") for t in texts.slice(at, ROWS)]
                yield pa.StructArray.from_arrays(
                    [pa.array(ids, pa.binary()), pa.array([unpacked(i, tokens) for i in ids], pa.binary())],
                    names=["ids", "decoded"])

    return both(text)
