"""SimHash near-duplicates, searched by the generalised pigeonhole principle.

Two fingerprints that differ in at most d of 64 bits must, in any split of the bits
into parts, agree up to t_i bits in at least one part, if the parts' t_i + 1 add up to
d + 1. Bits that tend to flip together share a part, and the t_i are chosen to keep the
number of probes and expected candidates low. All pairs within d bits are found.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations
from math import comb, exp, lgamma

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carecadence.llm.common import col, whole_row
from carecadence.operators.components import connected_components
from carecadence.storage import checkpoint_root

BITS = 64
SEED = 42


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """The SimHash of a text as an unsigned 64-bit number; 0 for a text without words.

    ASCII letters are lower-cased. Words stand between runs of ASCII white space; shingles
    of fewer words than asked for are the whole text. Repeated shingles count each time.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined, k = b" ".join(words), min(shingle, len(words))
    starts = [0, *accumulate(len(w) + 1 for w in words)]
    digest = xxhash.xxh64_intdigest
    hashes = [digest(joined[a:b - 1], SEED) for a, b in zip(starts, starts[k:], strict=False)]
    bits = np.zeros(BITS, np.int64)
    packed = np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8)
    for at in range(0, len(packed), 1 << 16):
        bits += np.unpackbits(packed[at:at + (1 << 16)], axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * bits > len(hashes), bitorder="little").tobytes(), "little")


def with_fingerprint(docs: DataFrame, text: str = "text", shingle: int = 3) -> DataFrame:
    """Each row as ``document``, without its text, and its ``fingerprint`` as a signed long."""
    @F.arrow_udf("long")
    def simhash(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = np.array([fingerprint(t.as_py(), shingle) for t in texts], np.uint64)
            yield pa.array(found.view(np.int64))

    rest = docs.select(*[col(c) for c in docs.columns if c != text])
    return docs.select(whole_row(rest), simhash(col(text)).alias("fingerprint"))


def bit_statistics(prints: DataFrame) -> tuple[int, np.ndarray]:
    """Number of fingerprints, and how many have both bit a and bit b set, for all a and b.

    Each task sends 4,096 sums, whatever its input, and Spark adds them up.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both, n = np.zeros((BITS, BITS)), 0
        for batch in batches:
            packed = np.asarray(batch.column(0)).view(np.uint8).reshape(-1, 8)
            bits = np.unpackbits(packed, axis=1, bitorder="little").astype(np.float32)
            both += bits.T @ bits
            n += len(bits)
        if n:
            yield pa.RecordBatch.from_pydict({"at": np.arange(BITS * BITS + 1, dtype=np.int32),
                                              "n": np.append(both.ravel(), n).astype(np.int64)})

    rows = (prints.select("fingerprint").mapInArrow(count, "at int, n long")
                  .groupBy("at").agg(F.sum("n").alias("n")).collect())
    sums = np.zeros(BITS * BITS + 1)
    for at, n in rows:
        sums[at] = n
    return int(sums[-1]), sums[:-1].reshape(BITS, BITS)


def _difference(n: int, both: np.ndarray) -> np.ndarray:
    """How likely two random fingerprints differ in bit a and in bit b alike."""
    p11 = both / n
    p1 = np.diag(p11)
    p10 = p1[:, None] - p11
    p00 = 1 - p1[:, None] - p1[None, :] + p11
    return 2 * (p11 * p00 + p10 * p10.T)


def group_bits(differ: np.ndarray, parts: int) -> list[list[int]]:
    """Deal the bits to equally large parts so that bits which differ together share a part."""
    p = np.diag(differ)
    tied = np.abs(differ - np.outer(p, p))
    left, groups = set(range(BITS)), []
    for i in range(parts):
        size = -(-len(left) // (parts - i))
        group = [max(left, key=lambda b: (tied[b, sorted(left)].sum(), -b))]
        left.remove(group[0])
        while len(group) < size:
            group.append(max(left, key=lambda b: (tied[b, group].sum(), -b)))
            left.remove(group[-1])
        groups.append(sorted(group))
    return groups


def _share_within(differ: np.ndarray, bits: list[int], most: int) -> float:
    """Estimated share of pairs that differ in at most ``most`` of ``bits``.

    A beta-binomial law with the exact mean and variance of the number of differing bits;
    correlated bits spread it out, which raises the share of near-equal parts.
    """
    n, inside = len(bits), differ[np.ix_(bits, bits)]
    p = np.diag(inside)
    mean, variance = p.sum() / n, inside.sum() - p.sum() ** 2
    if mean <= 0:
        return 1.0
    mean = min(mean, 1 - 1e-9)
    spread = min(max((variance / (n * mean * (1 - mean)) - 1) / max(n - 1, 1), 1e-6), 0.999)
    a, b = mean * (1 / spread - 1), (1 - mean) * (1 / spread - 1)

    def beta(x: float, y: float) -> float:
        return lgamma(x) + lgamma(y) - lgamma(x + y)

    return min(1.0, sum(comb(n, k) * exp(beta(k + a, n - k + b) - beta(a, b)) for k in range(most + 1)))


def plan_probes(n: int, both: np.ndarray, distance: int) -> list[tuple[list[int], int]]:
    """Parts of the bits, each with its own threshold, of least expected cost.

    For each number of parts, dynamic programming deals distance + 1 units to the parts. A
    part with u units allows u - 1 differing bits; one with none is not searched. The cost
    counts the keys to write and probe and the candidate pairs to verify.
    """
    if n == 0:
        return []
    differ, best = _difference(n, both), (float("inf"), [])
    for parts in range(1, distance + 2):
        table = {0: (0.0, [])}
        for bits in group_bits(differ, parts):
            costs = [0.0] + [n + n * sum(comb(len(bits), k) for k in range(t + 1))
                             + n * n / 2 * _share_within(differ, bits, t) for t in range(distance + 1)]
            table = {total: min((cost + costs[u], plan + [(bits, u - 1)])
                                for used, (cost, plan) in table.items() for u in [total - used] if u >= 0)
                     for total in range(distance + 2)}
        best = min(best, table[distance + 1])
    return [(bits, most) for bits, most in best[1] if most >= 0]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _probes(part: int, own: Column, flips: list[int]) -> Column:
    """All keys of one part that differ from a fingerprint's own in the bits of one of ``flips``."""
    return F.transform(F.lit(flips).cast("array<long>"),
                       lambda flip: F.struct(F.lit(part).alias("part"), own.bitwiseXOR(flip).alias("key")))


def near_pairs(prints: DataFrame, distance: int = 3) -> DataFrame:
    """All pairs (a, b), a < b, of distinct fingerprints that differ in at most ``distance`` bits.

    ``prints`` has one row per distinct ``fingerprint``. A pair that meets in several parts
    comes once.
    """
    keys, probes = [], []
    for part, (bits, most) in enumerate(plan_probes(*bit_statistics(prints), distance)):
        own = F.col("fingerprint").bitwiseAND(F.lit(_signed(sum(1 << b for b in bits))))
        flips = [_signed(sum(1 << b for b in some)) for k in range(most + 1) for some in combinations(bits, k)]
        keys.append(F.struct(F.lit(part).alias("part"), own.alias("key")))
        probes.append(_probes(part, own, flips))
    if not keys:
        return prints.select(F.col("fingerprint").alias("a"), F.col("fingerprint").alias("b")).where("false")
    index = prints.select(F.col("fingerprint").alias("b"), F.explode(F.array(*keys)).alias("k")).select("b", "k.*")
    asked = (prints.select(F.col("fingerprint").alias("a"), F.explode(F.flatten(F.array(*probes))).alias("k"))
                   .select("a", "k.*"))
    near = (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance)
    return asked.join(index, ["part", "key"]).where(near).select("a", "b").distinct()


def _grouped(docs: DataFrame, text: str, distance: int, shingle: int) -> DataFrame:
    """``doc_id`` and other small columns of each row with ``fingerprint``, ``group`` and ``component_id``."""
    checkpoint_root(docs.sparkSession)
    found = with_fingerprint(docs, text, shingle).select("document.*", "fingerprint").checkpoint()
    prints = found.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")).checkpoint()
    groups = connected_components(near_pairs(prints, distance), "a", "b").checkpoint()
    linked = prints.join(groups, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", F.coalesce("component", "fingerprint").alias("group"), "first_id")
    smallest = linked.groupBy("group").agg(F.min("first_id").alias("component_id"))
    return found.join(linked.join(smallest, "group").select("fingerprint", "group", "component_id"), "fingerprint")


def near_duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                          distance: int = 3, shingle: int = 3) -> DataFrame:
    """Each row's id, fingerprint and group: the smallest id it reaches over close fingerprints.

    Returns one row (doc_id, fingerprint, component_id) per input row. Equal fingerprints are
    searched once, however many rows share them. Null and empty texts have fingerprint 0 and
    link like any other. A null id gets a group but never names one, unless all ids in it are null.
    """
    rows = docs.select(col(doc_id).alias("doc_id"), col(text).alias("text"))
    return _grouped(rows, "text", distance, shingle).select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                         distance: int = 3, shingle: int = 3) -> DataFrame:
    """Exactly one row of each near-duplicate group: the one with the smallest id.

    Rows without an id come last; among equal ids the smallest hash of the text decides, then
    the smallest row. Ids need not be unique: a row is known by its id and text. Texts are not
    shuffled where Spark can broadcast the dropped keys, except those of repeated rows.
    """
    text_key = F.xxhash64(col(text))
    rows = docs.select(col(doc_id).alias("doc_id"), text_key.alias("text_key"), col(text).alias("text"))
    keys = (_grouped(rows, "text", distance, shingle)
            .groupBy("group", "doc_id", "text_key").agg(F.count(F.lit(1)).alias("n")).checkpoint())
    kept = keys.groupBy("group").agg(F.min(F.struct(
        F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key", "n")).alias("k")).select("k.*")

    def same(right: DataFrame, left_id: Column, left_key: Column) -> Column:
        return left_id.eqNullSafe(right["doc_id"]) & (left_key == right["text_key"])

    copies = keys.join(kept, same(kept, keys["doc_id"], keys["text_key"]), "left_anti").select("doc_id", "text_key")
    repeated = kept.where("n > 1").select("doc_id", "text_key")
    own_id, own_key = docs[f"`{doc_id}`"], F.xxhash64(docs[f"`{text}`"])
    special = copies.unionByName(repeated)
    single = docs.join(special, same(special, own_id, own_key), "left_anti")
    several = docs.join(repeated, same(repeated, own_id, own_key), "left_semi")
    one = (several.select(whole_row(docs), col(doc_id).alias("id"), text_key.alias("text_key"))
                  .groupBy("id", "text_key").agg(F.min("document").alias("document")))
    return single.unionByName(one.select(*[F.col("document").getField(c).alias(c) for c in docs.columns]))
