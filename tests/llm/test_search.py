"""Ranked search against a plain scoring of every document. All texts are made up for the tests."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np

from widecol.llm import search

rng = np.random.default_rng(11)
SCHEMA = "doc_id long, text string, score string, rank string, n string"


def terms(text: str | None) -> list[str]:
    return [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"(?:[0-9A-Za-z]|[^\x00-\x7F])+", text or "")]


def brute_force(docs: list[tuple], items: list[tuple], top: int) -> list[tuple]:
    docs = [(i, Counter(terms(text))) for i, text in docs]
    n_docs = sum(1 for _, c in docs if c)
    n_terms = sum(c.total() for _, c in docs)
    held = Counter(t for _, c in docs for t in c)
    ranked = []
    for item, text in items:
        scores = []
        for i, c in docs:
            length = 75 + 25 * c.total() * n_docs // max(n_terms, 1)
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * length))
                for t in terms(text)
                if t in c
            )
            if score > 0:
                scores.append((-score, i))
        ranked += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:top], 1)]
    return ranked


def text(size: int) -> str:
    return " ".join(f"w{int(i)}" for i in rng.zipf(1.4, size) % 300)


def test_ranking_matches_brute_force(spark):
    """Ties, copies, null, empty and very long texts, signs inside words and upper case."""
    docs = [(i, text(int(rng.integers(1, 120)))) for i in range(700)]
    docs += [(700 + i, docs[3][1]) for i in range(50)]
    docs += [(800, None), (801, ""), (802, " .-, "), (803, text(30_000)), (804, "W7-w9_É w7's"), (805, "É")]
    many = " ".join(f"w{i}" for i in range(200))
    items = [(1, text(40)), (2, "w1"), (3, None), (4, "absent"), (5, many), (6, "w7 W7 w9 É"), (7, docs[3][1]), (None, "w5 w6")]
    frame = spark.createDataFrame([(*d, "a", "b", "c") for d in docs], SCHEMA).repartition(3)
    queries = spark.createDataFrame([*items, items[0]], "item_id long, text string")
    for top in (3, 20):
        got = [tuple(r) for r in search.search_documents(frame, queries, top).collect()]
        assert sorted(got, key=str) == sorted(brute_force(docs, items, top), key=str)


def test_many_queries_take_several_passes(spark, monkeypatch):
    monkeypatch.setattr(search, "PASS_TERMS", 5)
    docs, items = [(i, text(50)) for i in range(60)], [(i, text(4)) for i in range(4)]
    got = search.search_documents(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    )
    assert sorted(tuple(r) for r in got.collect()) == sorted(brute_force(docs, items, 20))


def test_equal_scores_follow_the_order_of_text_ids(spark):
    docs = spark.createDataFrame([(i, "same words") for i in ("b", None, "a", "é", "B")] + [("z", "other")] * 9, "doc_id string, text string")
    items = spark.createDataFrame([(1, "words")], "item_id long, text string")
    assert [r["doc_id"] for r in search.search_documents(docs, items).orderBy("rank").collect()] == ["B", "a", "b", "é", None]


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    items = spark.createDataFrame([(1, "words")], "item_id long, text string")
    assert search.search_documents(none, items).count() == 0
    result = search.search_documents(spark.createDataFrame([(1, "words")], "doc_id long, text string"), items.limit(0))
    assert result.count() == 0 and result.columns == ["item_id", "rank", "doc_id", "score"]
