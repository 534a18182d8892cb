"""Near-duplicate embeddings, found with a neighbour graph that NN-descent refines.

Every vector keeps a short list of its nearest vectors. The first lists come from cells cut
by random hyperplanes; then the neighbours of one vector are compared with each other, since
a neighbour's neighbour is likely a neighbour, until hardly any new link turns up. A list
full of links can't tell how many more there are, so it is enlarged to the whole group the
vector belongs to. A bounded sample of vectors is compared with all others to audit how many
links were found, and the search goes on while too many are missing.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import acos, ceil, cos, log2

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from carecadence.llm.common import col, shared_folder
from carecadence.operators.components import connected_components

#: Most vectors compared with each other at once; larger cells and hubs are dealt into pieces.
PIECE = 1024
#: Vectors a cell should hold.
CELL = 512
#: Vectors that set the cuts and audit the recall.
SAMPLE = 1000
#: Rounding of a cosine in doubles stays far below this.
ROUNDING = 1e-12

FOUND = "id long, near long, cosine double, star boolean"


def _units(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length one; scaling by the largest entry first avoids overflow."""
    vectors = vectors.astype(np.float64)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _numpy(batch: pa.RecordBatch) -> dict[str, np.ndarray]:
    """Columns as arrays; the column ``vector`` as a matrix of unit rows."""
    return {name: _units(c.flatten().to_numpy(zero_copy_only=False).reshape(len(c), -1)) if name == "vector"
            else c.to_numpy(zero_copy_only=False) for name, c in zip(batch.schema.names, batch.columns, strict=True)}


def _runs(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[dict[str, np.ndarray]]:
    """Rows with equal keys, which follow each other, together."""
    held: dict[str, np.ndarray] = {}
    for batch in batches:
        if not len(batch):
            continue
        rows = _numpy(batch)
        rows = {k: np.concatenate([held[k], v]) for k, v in rows.items()} if held else rows
        new = np.any([rows[k][1:] != rows[k][:-1] for k in keys], axis=0)
        cuts = [0, *(np.flatnonzero(new) + 1)]
        for a, b in zip(cuts, cuts[1:], strict=False):
            yield {k: v[a:b] for k, v in rows.items()}
        held = {k: v[cuts[-1]:] for k, v in rows.items()}
    if held:
        yield held


def _in_runs(rows: DataFrame, keys: list[str], work: Callable, schema: str) -> DataFrame:
    """Apply ``work`` to each group of ``rows`` with equal keys; it returns columns for ``schema``."""
    names = [field.split()[0] for field in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made, n = [], 0
        for rows in _runs(batches, keys):
            made.append(work(rows))
            n += len(made[-1][0])
            if n > 50_000:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*made, strict=True)], names)
                made, n = [], 0
        if made:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*made, strict=True)], names)

    return rows.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(run, schema)


def _dealt(rows: DataFrame, keys: list[str], seed: int) -> DataFrame:
    """``rows`` with a ``piece``: groups of over ``PIECE`` rows are dealt at random, others have piece 0."""
    large = (rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > PIECE)
                 .select(*keys, F.ceil(F.col("n") / PIECE).alias("pieces")))
    return (rows.join(large, keys, "left")
                .withColumn("piece", F.coalesce(F.pmod(F.xxhash64("id", F.lit(seed)), "pieces"), F.lit(0)))
                .drop("pieces"))


def _compare(threshold: float, neighbours: int) -> Callable:
    """Work on one piece: each row's nearest others that beat its list, and a link to the smallest id.

    The latter, marked as ``star``, ties large groups together, whose lists may not.
    """
    def work(rows: dict[str, np.ndarray]) -> tuple[np.ndarray, ...]:
        ids, fresh = rows["id"], rows["fresh"]
        near = rows["vector"] @ rows["vector"].T
        np.fill_diagonal(near, -2)
        stars = np.where(near >= threshold, ids, np.iinfo(np.int64).max)
        first = stars.argmin(axis=1)
        a = np.flatnonzero((near[np.arange(len(ids)), first] >= threshold) & (ids[first] < ids))
        better = (near > rows["weakest"][:, None]) & (fresh[:, None] | fresh)
        if len(ids) > neighbours:
            best = np.argpartition(-np.where(better, near, -2), neighbours - 1, axis=1)[:, :neighbours]
            x = np.repeat(np.arange(len(ids)), neighbours)
            y = best.ravel()
            x, y = x[better[x, y]], y[better[x, y]]
        else:
            x, y = np.nonzero(better)
        return (np.concatenate([ids[x], ids[a]]), np.concatenate([ids[y], ids[first[a]]]),
                np.concatenate([near[x, y], near[a, first[a]]]), np.arange(len(x) + len(a)) >= len(x))

    return work


def _cells(nodes: DataFrame, n: int, sample: np.ndarray, looks: int, seed: int) -> DataFrame:
    """Each vector once per look, in the cell where the look's random hyperplanes put it.

    Each hyperplane cuts the sample in half, so cells stay even when all vectors lean one way.
    """
    bits = min(60, max(0, ceil(log2(max(n, 1) / CELL))))
    normals = np.random.default_rng(seed).standard_normal((looks, sample.shape[1], bits))
    middle = np.stack([np.median(sample @ look, axis=0) for look in normals])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            units = _numpy(batch)["vector"]
            for look in range(looks):
                cell = (units @ normals[look] > middle[look]) @ (1 << np.arange(bits, dtype=np.int64))
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(np.full(len(batch), look)), pa.array(cell.astype(np.int64))],
                    ["id", "vector", "look", "cell"])

    kind = dict(nodes.dtypes)["vector"]
    return (nodes.select("id", "vector").mapInArrow(cut, f"id long, vector {kind}, look long, cell long")
                 .withColumns({"weakest": F.lit(-2.0), "fresh": F.lit(True)}))


def _merge(graph: DataFrame | None, found: DataFrame, neighbours: int) -> DataFrame:
    """The lists with what was found: the nearest ``neighbours`` of each vector, new ones ``fresh``."""
    rows = found.where("not star").select("id", "near", "cosine", F.lit(True).alias("fresh"))
    if graph is not None:
        rows = rows.unionByName(graph.withColumn("fresh", F.lit(False)))
    once = rows.groupBy("id", "near").agg(F.max("cosine").alias("cosine"), F.min("fresh").alias("fresh"))
    order = Window.partitionBy("id").orderBy(F.desc("cosine"), "near")
    return once.withColumn("place", F.row_number().over(order)).where(F.col("place") <= neighbours).drop("place")


def _meetings(graph: DataFrame, nodes: DataFrame, neighbours: int) -> DataFrame:
    """For each vector (the hub), all that list it or that it lists, to be compared with each other."""
    ends = graph.select(F.explode(F.array(F.struct(F.col("near").alias("hub"), F.col("id").alias("id")),
                                          F.struct(F.col("id").alias("hub"), F.col("near").alias("id")))).alias("e"), "fresh")
    members = ends.groupBy("e.hub", "e.id").agg(F.max("fresh").alias("fresh"))
    weakest = graph.groupBy("id").agg(F.when(F.count(F.lit(1)) >= neighbours, F.min("cosine"))
                                       .otherwise(-2.0).alias("weakest"))
    return members.join(nodes.join(weakest, "id"), "id")


def _count_links(asking: DataFrame, others: DataFrame, threshold: float) -> DataFrame:
    """How many of ``others`` in its component each asking row links to, itself left out.

    Both sides are dealt into blocks and every pair of blocks meets in one group, which
    returns counts only.
    """
    def blocks(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / PIECE).alias(name))

    sizes = blocks(asking, "rows").join(blocks(others, "columns"), "component")

    def own(blocks: str) -> Column:
        return F.pmod(F.xxhash64("id"), blocks)

    def every(blocks: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(blocks) - 1))

    both = (asking.join(sizes, "component")
                  .select("component", own("rows").alias("row"), every("columns").alias("column"), "id", "vector", F.lit(True).alias("asks"))
                  .unionByName(others.join(sizes, "component")
                                     .select("component", every("rows").alias("row"), own("columns").alias("column"), "id", "vector",
                                             F.lit(False).alias("asks"))))

    def work(rows: dict[str, np.ndarray]) -> tuple[np.ndarray, ...]:
        asks, ids = rows["asks"], rows["id"]
        near = rows["vector"][asks] @ rows["vector"][~asks].T >= threshold
        return ids[asks], (near & (ids[asks][:, None] != ids[~asks])).sum(axis=1).astype(np.int64)

    return (_in_runs(both, ["component", "row", "column"], work, "id long, n long")
            .groupBy("id").agg(F.sum("n").alias("n")))


def _links_of(groups: DataFrame, links: DataFrame, full: DataFrame, threshold: float) -> DataFrame:
    """(id, component, n_links) of each row of ``groups``, which has its component and vector.

    Two vectors within half the link angle of a third are linked, as angles obey the triangle
    inequality. So rows this close to their component's first vector, its core, need no
    comparison among themselves, however many they are. Rows whose lists are full of links are
    compared with what is outside the core, and if outside themselves, with the core too.
    """
    half = cos(acos(threshold) / 2) + ROUNDING

    @F.arrow_udf("boolean")
    def close(pairs: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for a, b in pairs:
            x, y = (_units(v.flatten().to_numpy(zero_copy_only=False).reshape(len(v), -1)) for v in (a, b))
            yield pa.array((x * y).sum(axis=1) >= half)

    first = groups.where("id = component").select("component", F.col("vector").alias("first"))
    folder = shared_folder(groups.sparkSession, "embedding-groups")
    groups.join(first, "component").join(full, "id", "left").select(
        "id", "component", "vector", close("vector", "first").alias("core"),
        F.coalesce("full", F.lit(False)).alias("full")).write.parquet(folder)
    rows = groups.sparkSession.read.parquet(folder)
    outside = _count_links(rows.where("full"), rows.where("not core"), threshold)
    inside = _count_links(rows.where("full and not core"), rows.where("core"), threshold)
    core = rows.where("core").groupBy("component").agg(F.count(F.lit(1)).alias("in_core"))
    more = outside.unionByName(inside).groupBy("id").agg(F.sum("n").alias("more"))
    listed = links.groupBy("id").agg(F.count(F.lit(1)).alias("listed"))
    certain = F.when(F.col("core"), F.col("in_core") - 1).otherwise(0) + F.coalesce("more", F.lit(0))
    return (rows.drop("vector").join(core, "component").join(more, "id", "left").join(listed, "id", "left")
                .select("id", "component", F.greatest(certain, F.coalesce("listed", F.lit(0))).alias("n_links")))


def _true_links(nodes: DataFrame, ids: np.ndarray, sample: np.ndarray, threshold: float) -> DataFrame:
    """(id, n_true): links of the sampled vectors to all vectors, by comparing each pair."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = np.zeros(len(ids), np.int64)
        for batch in batches:
            if len(batch):
                rows = _numpy(batch)
                for at in range(0, len(batch), PIECE):
                    near = sample @ rows["vector"][at:at + PIECE].T >= threshold
                    n += (near & (ids[:, None] != rows["id"][at:at + PIECE])).sum(axis=1)
        yield pa.RecordBatch.from_arrays([pa.array(ids[n > 0]), pa.array(n[n > 0])], ["id", "n"])

    return (nodes.select("id", "vector").mapInArrow(count, "id long, n long")
                 .groupBy("id").agg(F.sum("n").alias("n_true")))


def link_embeddings(rows: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", threshold: float = 0.9,
                    neighbours: int = 6, looks: int = 4, recall: float = 0.97, tries: int = 4) -> DataFrame:
    """Number of links, component and whether it is kept, for every vector.

    Two vectors link if their cosine, in doubles, is ``threshold`` or more. Returns one row
    (vec_id, n_links, component_id, kept) per input row; ``component_id`` is the smallest id
    reachable over links and ``kept`` says that this is the row's own. No pair below the
    threshold ever links. Links can be missed, but a sample of ``SAMPLE`` vectors is compared
    with all others, and the search is repeated, ``tries`` times at most, until ``recall`` of
    the sample's links are found.

    A vector that is null, empty or zero, or has null or non-finite entries, links with
    nothing. Zeros are added to vectors shorter than the longest. Rows that repeat an id count
    once, with the smallest of their usable vectors, and get the same answer; a row without an
    id has no links and no component.
    """
    spark, v = rows.sparkSession, F.col("vector")
    usable = (rows.select(col(vec_id).cast("long").alias("id"), col(vector).alias("vector")).where(
        F.col("id").isNotNull() & F.exists(v, lambda x: x != 0)
        & F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))))
    kind = dict(usable.dtypes)["vector"]
    folder = shared_folder(spark, "embeddings")
    usable.groupBy("id").agg(F.min("vector").alias("vector")).write.parquet(f"{folder}/once")
    nodes = spark.read.parquet(f"{folder}/once")
    n, dims = nodes.agg(F.count(F.lit(1)), F.max(F.size("vector"))).first()
    answer = rows.select(col(vec_id).alias("vec_id"))
    if not n:
        return answer.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"),
                             F.col("vec_id").isNotNull().alias("kept"))
    nodes = nodes.withColumn("vector", F.concat("vector", F.array_repeat(F.lit(0), F.lit(dims) - F.size("vector")).cast(kind)))
    some = nodes.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).collect()
    ids, sample = np.array([r["id"] for r in some]), _units(np.array([r["vector"] for r in some]))

    def kept(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    true = kept(_true_links(nodes, ids, sample, threshold), "true")
    compare, graph, stars = _compare(threshold, neighbours), None, None
    for attempt in range(tries):
        met = _dealt(_cells(nodes, n, sample, looks, attempt), ["look", "cell"], attempt)
        keys, links_before = ["look", "cell", "piece"], 0
        for step in range(10):
            found = kept(_in_runs(met, keys, compare, FOUND), f"found-{attempt}-{step}")
            graph = kept(_merge(graph, found, neighbours), f"graph-{attempt}-{step}")
            links = found.where("star").select("id", "near")
            stars = links if stars is None else stars.unionByName(links)
            n_links = graph.where(F.col("cosine") >= threshold).count()
            if step and n_links <= 1.01 * links_before:
                break
            links_before = n_links
            met, keys = _dealt(_meetings(graph, nodes, neighbours), ["hub"], step), ["hub", "piece"]
        listed = graph.where(F.col("cosine") >= threshold).select("id", "near")
        full = listed.groupBy("id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= neighbours).select("id", F.lit(True).alias("full"))
        links = listed.unionByName(stars)
        links = links.unionByName(links.select(F.col("near").alias("id"), F.col("id").alias("near"))).distinct()
        groups = connected_components(links, "id", "near").withColumnRenamed("node", "id").join(nodes, "id")
        answers = kept(_links_of(groups, links, full, threshold), f"answers-{attempt}")
        got, all_links = true.join(answers, "id", "left").agg(F.sum("n_links"), F.sum("n_true")).first()
        if (got or 0) >= recall * (all_links or 0):
            break
    return answer.join(answers, F.col("vec_id") == F.col("id"), "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component", "vec_id").alias("component_id"),
        F.coalesce(F.coalesce("component", "vec_id") == F.col("vec_id"), F.lit(False)).alias("kept"))
