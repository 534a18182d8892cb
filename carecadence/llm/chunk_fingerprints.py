"""Document fingerprints from content-defined chunks.

A rolling gear hash of the last 16 bytes decides where a text is cut, so an edit only
changes the chunks around it. A strict test below the normal chunk length and a loose one
above it keep lengths even. A fingerprint is the set of the chunks' digests with their
lengths; containment is the share of one text's length whose chunks the other one has.
"""

from __future__ import annotations

from base64 import b64decode, b64encode
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Chunk lengths in bytes. The least one holds a whole hash window, so cuts depend on the chunk alone.
LEAST, NORMAL, MOST = 16, 64, 255
#: Top hash bits that must be zero for a cut before and after the normal length.
STRICT_BITS, LOOSE_BITS = 7, 4
#: Bytes hashed at once; longer texts are taken whole.
BLOCK = 1 << 20
ROWS = 500
#: A random number per byte value.
GEAR = np.array([xxhash.xxh32_intdigest(bytes([b])) for b in range(256)], np.uint32)


def _cut_points(data: np.ndarray) -> tuple[list[int], list[int]]:
    """Ends of possible chunks in ``data``: by the strict test and by the loose one."""
    h = GEAR[data]
    for width in (1, 2, 4, 8):  # windows double: two windows of w bytes make one of 2w
        h[width:] += h[:-width] << np.uint32(width)
    loose = np.flatnonzero(h >> np.uint32(32 - LOOSE_BITS) == 0)
    strict = loose[h[loose] >> np.uint32(32 - STRICT_BITS) == 0]
    return (strict + 1).tolist(), (loose + 1).tolist()


def chunk_ends(start: int, end: int, strict: list[int], loose: list[int]) -> Iterator[int]:
    """Ends of the chunks of the text at [start, end)."""
    while start < end:
        cut = min(start + MOST, end)
        k = bisect_left(strict, start + LEAST)
        if k < len(strict) and strict[k] < start + NORMAL:
            cut = min(strict[k], end)
        else:
            k = bisect_left(loose, start + NORMAL)
            if k < len(loose) and loose[k] < cut:
                cut = loose[k]
        yield cut
        start = cut


def fingerprints(texts: list[bytes]) -> Iterator[str]:
    """One fingerprint per text: its distinct chunks, sorted, eight characters each.

    A chunk takes 40 bits of its digest and 8 bits for its length. An empty text has none.
    """
    at = 0
    digest = xxhash.xxh3_64_intdigest
    while at < len(texts):
        stop, size = at, 0
        while stop < len(texts) and (stop == at or size + len(texts[stop]) <= BLOCK):
            size += len(texts[stop])
            stop += 1
        data = b"".join(texts[at:stop])
        strict, loose = _cut_points(np.frombuffer(data, np.uint8))
        start = 0
        for text in texts[at:stop]:
            end, chunks = start + len(text), set()
            for cut in chunk_ends(start, end, strict, loose):
                chunks.add((digest(data[start:cut]) & 0xFFFFFFFFFF) << 8 | cut - start)
                start = cut
            packed = np.array(sorted(chunks), ">u8").view(np.uint8).reshape(-1, 8)[:, 2:]
            yield b64encode(packed.tobytes()).decode()
        at = stop


def fingerprint(text: Column) -> Column:
    """The fingerprint of each text; null texts count as empty. Equal texts have equal ones."""
    # Not an iterator function: Spark runs several of these in one worker, and only one of those.
    @F.arrow_udf("string")
    def made(texts: pa.Array) -> pa.Array:
        # A few rows at a time: only their texts are copied out of the batch.
        parts = (texts.slice(at, ROWS).cast(pa.binary()).to_pylist() for at in range(0, len(texts), ROWS))
        return pa.array((f for part in parts for f in fingerprints([t or b"" for t in part])), pa.string())

    return made(text)


def _chunks(print_: str) -> np.ndarray:
    packed = np.frombuffer(b64decode(print_), np.uint8).reshape(-1, 6)
    whole = np.zeros((len(packed), 8), np.uint8)
    whole[:, 2:] = packed
    return whole.view(">u8").ravel().astype(np.uint64)


def contained(one: str, other: str) -> float:
    """Share of the length of ``one``, from 0 to 1, that lies in chunks ``other`` has too."""
    if one == other:
        return 1.0
    if not one or not other:
        return 0.0
    a, b = _chunks(one), _chunks(other)
    weight = (a & np.uint64(255)).astype(np.int64)
    at = np.minimum(np.searchsorted(b, a), len(b) - 1)
    return float(weight[b[at] == a].sum() / weight.sum())


def containment(one: Column, other: Column) -> Column:
    """``contained`` for each row's two fingerprints. Two empty texts contain each other."""
    @F.arrow_udf("double")
    def share(a: pa.Array, b: pa.Array) -> pa.Array:
        return pa.array((contained(x.as_py() or "", y.as_py() or "") for x, y in zip(a, b, strict=True)), pa.float64())

    return share(one, other)
