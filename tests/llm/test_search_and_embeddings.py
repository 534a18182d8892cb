"""Ranked search, embedding links and whitening against plain versions, on small made-up rows."""

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from carecadence.llm import embedding_links, lexical_search, whitening

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
VECTORS = "vec_id long, embedding array<float>, id string, component string, near int"


def counted(text):
    return Counter(TERM.findall((text or "").translate({c: c + 32 for c in range(65, 91)})))


def ranking(docs, queries, k):
    """Every document scored for every query."""
    counts = [(i, counted(t)) for i, t in docs]
    n_docs = sum(1 for _, c in counts if c)
    n_terms = sum(c.total() for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    for item, text in queries:
        scores = []
        for doc_id, c in counts:
            m = 75 + 25 * c.total() * n_docs // max(n_terms, 1)
            score = sum(n * math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m))
                        for t, n in counted(text).items() if t in c)
            if score > 0 and doc_id is not None:
                scores.append((-score, doc_id))
        yield from ((item, place, doc_id, -score) for place, (score, doc_id) in enumerate(sorted(scores)[:k], 1))


@pytest.fixture(scope="module")
def texts():
    pick = np.random.default_rng(5)
    words = [f"w{i}" for i in range(60)] + ["Été", "ÉTÉ", "日本", "x\x7fy", "A-b", "½"]
    odds = 1 / np.arange(1, len(words) + 1)
    docs = [(i, " ".join(pick.choice(words, pick.integers(1, 80), p=odds / odds.sum()))) for i in range(300)]
    docs += [(300, None), (301, ""), (302, " .,\n"), (303, docs[7][1]), (304, docs[7][1]), (305, "w59 " * 50_000), (None, docs[7][1])]
    queries = [(i, docs[i * 7][1]) for i in range(20)] + [(20, None), (21, "unseen"), (22, "w1 w1 W1 w59")]
    return docs, queries


@pytest.mark.parametrize("limits", [{}, {"BLOCK_BYTES": 300, "PASS_BYTES": 2000, "FIRST": 40, "CELLS": 1}])
def test_ranking_equals_scoring_every_document(spark, texts, limits, monkeypatch):
    for name, value in limits.items():
        monkeypatch.setattr(lexical_search, name, value)
    docs, queries = texts
    found = lexical_search.rank_documents(
        spark.createDataFrame([(i, t, "x", 1) for i, t in docs], "doc_id long, text string, query string, score int").repartition(5),
        spark.createDataFrame(queries + queries[:3], "item_id int, text string"), k=5)
    assert sorted(map(tuple, found.collect())) == sorted(ranking(docs, queries, 5))


def test_ranking_of_nothing(spark, texts):
    docs = spark.createDataFrame(texts[0], "doc_id long, text string")
    queries = spark.createDataFrame(texts[1], "item_id int, text string")
    assert lexical_search.rank_documents(docs.where("false"), queries).count() == 0
    assert lexical_search.rank_documents(docs, queries.where("false")).count() == 0


def links_of(vectors, threshold):
    """(n_links, component) per id from all cosines; ``vectors`` maps ids to usable vectors."""
    ids = sorted(vectors)
    unit = np.array([vectors[i] / np.linalg.norm(vectors[i]) for i in ids])
    near = unit @ unit.T >= threshold
    component = np.array(ids)
    for _ in ids:
        component = np.where(near, component, np.iinfo(np.int64).max).min(axis=1)
    return {i: (int(n) - 1, int(c)) for i, n, c in zip(ids, near.sum(axis=1), component, strict=True)}


def test_links_equal_comparing_all_vectors(spark, monkeypatch):
    monkeypatch.setattr(embedding_links, "PIECE", 40)
    monkeypatch.setattr(embedding_links, "CELL", 50)
    pick = np.random.default_rng(1)
    rows = [pick.standard_normal(16) for _ in range(300)]
    rows += [rows[0] + 0.02 * pick.standard_normal(16) for _ in range(150)]     # a tight group
    rows += [rows[1] + 0.4 * pick.standard_normal(16) for _ in range(120)]      # a loose one
    rows += [rows[2]] * 30                                                      # exact copies
    rows = [np.float32(r).astype(float) for r in rows]
    want = links_of(dict(enumerate(rows)), 0.9)
    odd = [None, [], [0.0] * 16, [math.nan] * 16, [math.inf] + [1.0] * 15, [None] + [1.0] * 15]
    n = len(rows)
    table = [(i, r.tolist()) for i, r in enumerate(rows)] + [(n + i, v) for i, v in enumerate(odd)]
    table += [(0, rows[0].tolist()), (None, rows[0].tolist())]
    found = embedding_links.link_embeddings(spark.createDataFrame([(*r, "x", "y", 0) for r in table], VECTORS), recall=1.0).collect()
    assert len(found) == len(table)
    for vec_id, n_links, component, kept in found:
        assert (n_links, component) == want.get(vec_id, (0, vec_id))
        assert kept == (vec_id is not None and vec_id == component)


def test_links_of_nothing(spark):
    rows = spark.createDataFrame([(1, None, "", "", 0)], VECTORS)
    assert [tuple(r) for r in embedding_links.link_embeddings(rows).collect()] == [(1, 0, 1, True)]
    assert embedding_links.link_embeddings(rows.where("false")).count() == 0


def test_whitening_equals_a_plain_decomposition(spark):
    pick = np.random.default_rng(3)
    rows = np.float32(pick.standard_normal((200, 6)) * [3, 2, 1, 0.5, 0.2, 0.1] + 5).tolist()
    odd = [None, [], [1.0], [math.nan] * 6, [None] * 6, [math.inf] * 6]
    table = [(i, r) for i, r in enumerate(rows + rows[:50] + odd)]
    found = whitening.whiten(spark.createDataFrame([(*r, "x", "y", 0) for r in table], VECTORS)).toPandas()
    x = np.floor(256 * np.array(rows + rows[:50])).astype(int)
    distinct = np.unique(x, axis=0)
    n, mean = len(distinct), distinct.mean(axis=0)
    values, unit = np.linalg.eigh(np.cov(distinct.T, bias=True))
    assert len(found) == 4 * len(x) and set(found.n) == {n} and found.identity_error.max() < 1e-9
    far = ((n * x - distinct.sum(axis=0)) ** 2).sum(axis=1)
    for k in range(4):
        own = found[found.component == k + 1].sort_values("vec_id")
        want = (x - mean) @ unit[:, -1 - k] / np.sqrt(values[-1 - k])
        assert min(np.abs(own.whitened - want).max(), np.abs(own.whitened + want).max()) < 1e-9
        assert [int(d) for d in own.deviation] == far.tolist()
        assert np.allclose(own.explained, values[-1 - k] / values.sum())


def test_whitening_of_few_or_huge_values(spark):
    def run(*vectors):
        return whitening.whiten(spark.createDataFrame([(i, v, "", "", 0) for i, v in enumerate(vectors)], VECTORS))

    assert run(None).count() == 0
    one = run([1.0, 2.0], [1.0, 2.0])
    assert one.count() == 4 and one.where(~F.isnan("whitened") | (F.col("deviation") != 0)).count() == 0
    huge = run([2.0**30, 0.0], [0.0, 1.0]).where("component = 1").collect()
    assert {int(r["deviation"]) for r in huge} == {2**76 + 2**16}
    assert sorted(abs(r["whitened"]) for r in huge) == pytest.approx([1, 1])
