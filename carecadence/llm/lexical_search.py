"""Exact ranked search of many queries at once, with one tree over queries and one over documents.

A document's score for a query adds up, over the query's terms, a weight for rare terms times
a saturating count. Each node of a tree holds, for every term, the largest value below it. The
product of two nodes' maxima bounds every score between their leaves, so a whole batch of
queries and documents is skipped when the bound stays below the weakest score that its
queries still need. All scores are whole numbers.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from math import ceil, floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from carecadence.llm.common import col, shared_folder

#: Text of the queries that are looked up in one pass over the documents, and in one pass over their counts.
PASS_BYTES, BLOCK_BYTES = 16 << 20, 128 << 10
#: Entries of the largest matrix of documents and terms a worker holds.
CELLS = 6_000_000
#: Documents searched first, whose scores the others have to reach.
FIRST = 20_000
LEAF_QUERIES, LEAF_DOCUMENTS = 8, 32
#: What separates terms becomes a space, A to Z lower case; all other bytes stay.
TERM_BYTES = bytes(b | 0x20 if 0x41 <= b <= 0x5A else b if 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b > 0x7F else 0x20
                   for b in range(256))


def terms(text: str | None) -> list[bytes]:
    """Runs of ASCII digits, ASCII letters and all non-ASCII characters; only A to Z are lower-cased."""
    return (text or "").encode().translate(TERM_BYTES).split()


def _count_terms(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """(doc_id, n_terms, terms, counts) per document: its length and the vocabulary's terms in it."""
    known = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookup = known.value.get
        for batch in batches:
            lengths, found, counts, ends = [], [], [], [0]
            for text in batch["text"]:
                words = terms(text.as_py())
                seen = Counter(map(lookup, words))
                seen.pop(None, None)
                lengths.append(len(words))
                found.extend(seen)
                counts.extend(seen.values())
                ends.append(len(found))
            ends = pa.array(ends, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(lengths, pa.int64()), pa.ListArray.from_arrays(ends, pa.array(found, pa.int32())),
                 pa.ListArray.from_arrays(ends, pa.array(counts, pa.int32()))], ["doc_id", "n_terms", "terms", "counts"])

    return docs.mapInArrow(count, f"doc_id {dict(docs.dtypes)['doc_id']}, n_terms long, terms array<int>, counts array<int>")


class Node:
    """Some ``rows`` of a matrix, the largest value of each column among them, and what they split into."""

    def __init__(self, matrix: np.ndarray, rows: np.ndarray, leaf: int):
        own = matrix[rows]
        self.rows, self.top, self.parts = rows, own.max(axis=0), []
        if len(rows) > leaf:
            having = np.count_nonzero(own, axis=0)
            term = np.abs(2 * having - len(rows)).argmin()
            has = own[:, term] > 0
            if not has.any() or has.all():
                has = np.arange(len(rows)) < len(rows) // 2
            self.parts = [Node(matrix, rows[has], leaf), Node(matrix, rows[~has], leaf)]


class Search:
    """The best ``k`` documents of each query so far; ``weakest`` is what a new one has to reach."""

    def __init__(self, queries: np.ndarray, weakest: np.ndarray, k: int):
        self.queries, self.k = queries, k
        self.weakest = np.maximum(weakest, 1)
        self.tree = Node(queries, np.arange(len(queries)), LEAF_QUERIES)
        self.best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(queries)

    def add(self, ids: np.ndarray, documents: np.ndarray) -> None:
        """Search more documents: a row of ``documents`` for each of ``ids``."""
        self._visit(self.tree, Node(documents, np.arange(len(ids)), LEAF_DOCUMENTS), ids, documents)

    def _visit(self, some: Node, docs: Node, ids: np.ndarray, documents: np.ndarray) -> None:
        if float(some.top @ docs.top) * (1 + 1e-9) < self.weakest[some.rows].min():
            return
        if not some.parts and not docs.parts:
            self._score(some.rows, docs.rows, ids, documents)
            return
        pairs = [(a, b) for a in some.parts or [some] for b in docs.parts or [docs]]
        for a, b in sorted(pairs, key=lambda pair: -float(pair[0].top @ pair[1].top)):
            self._visit(a, b, ids, documents)

    def _score(self, some: np.ndarray, rows: np.ndarray, ids: np.ndarray, documents: np.ndarray) -> None:
        scores = self.queries[some] @ documents[rows].T
        good = scores >= self.weakest[some][:, None]
        for at in np.flatnonzero(good.any(axis=1)):
            query, (best, of) = some[at], self.best[some[at]]
            best = np.concatenate([best, scores[at, good[at]].astype(np.int64)])
            of = np.concatenate([of, ids[rows[good[at]]]])
            order = np.lexsort((of, -best))[:self.k]
            self.best[query] = best[order], of[order]
            if len(order) == self.k:
                self.weakest[query] = best[order[-1]]


def _search(vectors: DataFrame, queries: list[tuple[int, Counter]], weights: dict[int, int], n_docs: int, n_terms: int,
            weakest: np.ndarray, k: int) -> DataFrame:
    """(query, doc_id, score): each task's best ``k`` documents for each query, by way of both trees."""
    columns = np.array(sorted({t for _, counts in queries for t in counts if t in weights}), np.int64)
    if not len(columns):
        return vectors.select(F.lit(0).alias("query"), "doc_id", F.lit(0).cast("long").alias("score")).where("false")
    wanted = np.zeros((len(queries), len(columns)), np.int64)
    for row, (_, counts) in enumerate(queries):
        for term, n in counts.items():
            if term in weights:
                wanted[row, np.searchsorted(columns, term)] = n
    weight = np.array([weights[t] for t in columns.tolist()])
    # Doubles hold whole numbers below 2^53 exactly, and multiply matrices much faster.
    exact = np.float64 if int((wanted.astype(object) @ weight).max()) * 1_000_000 < 1 << 53 else np.int64
    numbers, size = np.array([number for number, _ in queries], np.int32), max(64, CELLS // len(columns))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Search(wanted.astype(exact), weakest, k)
        for batch in batches:
            for at in range(0, len(batch), size):
                part = batch.slice(at, size)
                lists = part["terms"]
                row = np.repeat(np.arange(len(part)), lists.value_lengths().to_numpy())
                term, count = lists.flatten().to_numpy(), part["counts"].flatten().to_numpy().astype(np.int64)
                place = np.minimum(np.searchsorted(columns, term), len(columns) - 1)
                ours = columns[place] == term
                row, place, count = row[ours], place[ours], count[ours]
                length = 75 + 25 * part["n_terms"].to_numpy() * n_docs // n_terms
                documents = np.zeros((len(part), len(columns)), exact)
                documents[row, place] = weight[place] * (1_000_000_000 * count // (1000 * count + 12 * length[row]))
                found.add(part["doc_id"].to_numpy(), documents)
        sizes = [len(scores) for scores, _ in found.best]
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(numbers, sizes)), pa.array(np.concatenate([of for _, of in found.best])),
             pa.array(np.concatenate([scores for scores, _ in found.best]))], ["query", "doc_id", "score"])

    return vectors.where("size(terms) > 0").mapInArrow(search, "query int, doc_id long, score long")


def _best(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _answer(spark: SparkSession, docs: DataFrame, texts: list[str | None], k: int) -> DataFrame:
    """(query, rank, doc_id, score) for the queries ``texts``, known by their places."""
    folder, vocabulary, queries = shared_folder(spark, "lexical-search"), {}, []
    for number, text in enumerate(texts):
        queries.append((number, Counter(vocabulary.setdefault(t, len(vocabulary)) for t in terms(text))))
    _count_terms(docs, vocabulary).write.parquet(f"{folder}/vectors")
    vectors = spark.read.parquet(f"{folder}/vectors")
    n_docs, n_terms = vectors.where("n_terms > 0").agg(F.count(F.lit(1)), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    holding = vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect()
    weights = {term: floor(1000 * log((2 * n_docs + 2) / (2 * df + 1))) for term, df in holding}
    vectors = vectors.where("doc_id is not null").withColumn("doc_id", F.col("doc_id").cast("long"))
    blocks, size = [[]], 0
    for number, counts in queries:
        size += len((texts[number] or "").encode())
        if size > BLOCK_BYTES and blocks[-1]:
            blocks.append([])
            size = len((texts[number] or "").encode())
        blocks[-1].append((number, counts))
    weakest = np.zeros(len(texts), np.int64)
    if n_docs > 2 * FIRST:
        some = vectors.where(F.pmod(F.xxhash64("doc_id"), F.lit(n_docs // FIRST)) == 0)
        for block in blocks:
            for query, score in _best(_search(some, block, weights, n_docs, n_terms, weakest[[q for q, _ in block]], k), k).where(
                    F.col("rank") == k).select("query", "score").collect():
                weakest[query] = score
    found = None
    for block in blocks:
        own = _search(vectors, block, weights, n_docs, n_terms, weakest[[q for q, _ in block]], k)
        found = own if found is None else found.unionByName(own)
    return _best(found, k)


def rank_documents(docs: DataFrame, queries: DataFrame, k: int = 20, doc_id: str = "doc_id", text: str = "text",
                   query_id: str = "item_id", query_text: str = "text") -> DataFrame:
    """The ``k`` best documents of each query: (item_id, rank, doc_id, score).

    With N documents that have terms, L terms in all, n terms in a document and df documents
    that hold a term, the score adds w * (10^9 * tf div (1000 * tf + 12 * m)) over the query's
    terms, repeats included, where w = floor(1000 * ln((2 * N + 2) / (2 * df + 1))) and
    m = 75 + 25 * n * N div L. Equal scores rank by ascending id. Only scores above 0 count, so
    a query can have fewer answers, and one that is null or shares no term with any document
    has none.

    ``doc_id`` is a whole number; documents without one count in N, L and df but are never an
    answer. Repeated documents rank one by one. Equal query rows are answered once; a query id
    with several texts gets a ranking for each. The queries pass through the driver, in parts
    of about ``PASS_BYTES`` of text, each of which reads all documents.
    """
    spark = docs.sparkSession
    asked = queries.select(col(query_id).alias("item_id"), col(query_text).alias("query_text")).distinct()
    size = asked.agg(F.coalesce(F.sum(F.octet_length("query_text")), F.lit(0))).first()[0]
    parts, answers = ceil(max(size, 1) / PASS_BYTES), None
    texts = docs.select(col(doc_id).alias("doc_id"), col(text).alias("text"))
    for part in range(parts):
        rows = asked.where(F.pmod(F.xxhash64("item_id", "query_text"), F.lit(parts)) == part).collect()
        if not rows and part + 1 < parts:
            continue
        names = spark.createDataFrame([(i, r["item_id"]) for i, r in enumerate(rows)],
                                      f"query int, item_id {dict(asked.dtypes)['item_id']}")
        own = _answer(spark, texts, [r["query_text"] for r in rows], k).join(names, "query").select("item_id", "rank", "doc_id", "score")
        answers = own if answers is None else answers.unionByName(own)
    return answers
