"""Ranked search: the documents of a corpus that match each query text best.

Each task groups the documents of a batch by presence mask, the bitmap that says
which of a query's terms a document holds. All documents of a mask share an upper
bound of their score. Masks are evaluated from the highest bound down, until no
further one can reach the best documents found so far.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from widecol.llm.buffers import byte_classes, text_slices, word_codes
from widecol.session import read_table, ship_package, stage

#: ASCII characters that are no letters and no digits end a term.
TERMS = byte_classes("".join(chr(c) for c in range(128) if not chr(c).isalnum()))
#: Query terms, repeats included, that one pass over the corpus looks for; more of them take several passes.
PASS_TERMS = 500_000


def text_terms(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """First row, term codes and each row's bounds in them, slice by slice."""
    for first, _, data, bounds in text_slices(texts):
        yield first, *word_codes(data, bounds, TERMS)


def _postings(batches: Iterator[pa.RecordBatch], vocabulary) -> Iterator[pa.RecordBatch]:
    """Each document's number of terms, and places in ``vocabulary`` with occurrences."""
    known = vocabulary.value
    lists = pa.list_(pa.int32())
    for batch in batches:
        for first, codes, bounds in text_terms(batch.column("_text")):
            rows = len(bounds) - 1
            place = np.searchsorted(known, codes)
            found = np.flatnonzero(known[np.minimum(place, len(known) - 1)] == codes)
            row = np.searchsorted(bounds, found, "right") - 1
            pairs, times = np.unique(row * len(known) + place[found], return_counts=True)
            ends = pa.array(np.searchsorted(pairs, np.arange(rows + 1) * len(known)), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("_id").slice(first, rows),
                    pa.array(np.diff(bounds), pa.int64()),
                    pa.ListArray.from_arrays(ends, pa.array(pairs % len(known), pa.int32())).cast(lists),
                    pa.ListArray.from_arrays(ends, pa.array(times, pa.int32())).cast(lists),
                ],
                ["_id", "n", "terms", "times"],
            )


class Queries:
    """The queries of one pass: distinct terms (places in the vocabulary) with their weights, repeats included."""

    def __init__(self, terms: list[np.ndarray], weights: np.ndarray, n_docs: int, n_terms: int, top: int):
        self.n_docs, self.n_terms, self.top, self.size = n_docs, n_terms, top, len(weights)
        self.terms = []
        for found in terms:
            distinct, repeats = np.unique(found, return_counts=True)
            weight = weights[distinct] * repeats
            self.terms.append((distinct[weight > 0], weight[weight > 0]))


class Batch:
    """Documents with their terms, and what each term can add to a score."""

    def __init__(self, queries: Queries, n: np.ndarray, ends: np.ndarray, terms: np.ndarray, times: np.ndarray):
        self.ends, self.terms, self.rows = ends, terms, len(n)
        length = 75 + 25 * n * queries.n_docs // queries.n_terms
        row = np.repeat(np.arange(self.rows), np.diff(ends))
        self.parts = 1_000_000_000 * times // (1000 * times + 12 * length[row])
        order = np.argsort(terms, kind="stable")
        self.by_term, self.holders = terms[order], row[order]
        self.present, starts = np.unique(self.by_term, return_index=True)
        self.bounds = np.append(starts, len(order))
        self.most = np.maximum.reduceat(self.parts[order], starts) if len(order) else np.empty(0, np.int64)

    def masks(self, terms: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The documents that hold any of ``terms``, the number of each one's mask, and the upper bound of each mask."""
        masks = np.zeros((-(-len(terms) // 64), self.rows), dtype=np.uint64)
        limit = np.zeros(self.rows, dtype=np.int64)
        at = np.searchsorted(self.present, terms)
        for bit, place in enumerate(at.tolist()):
            if place < len(self.present) and self.present[place] == terms[bit]:
                holders = self.holders[self.bounds[place] : self.bounds[place + 1]]
                masks[bit // 64, holders] |= np.uint64(1 << bit % 64)
                limit[holders] += weights[bit] * self.most[place]
        docs = np.flatnonzero(limit)
        number = np.zeros(len(docs), dtype=np.int64)
        for word in masks[:, docs]:
            _, own = np.unique(word, return_inverse=True)
            _, number = np.unique(number * (self.rows + 1) + own, return_inverse=True)
        _, example = np.unique(number, return_index=True)
        return docs, number, limit[docs[example]]

    def scores(self, docs: np.ndarray, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """The exact score of each of ``docs``."""
        sizes = self.ends[docs + 1] - self.ends[docs]
        sums = np.concatenate([[0], np.cumsum(sizes)])
        own = np.arange(sums[-1]) + np.repeat(self.ends[docs] - sums[:-1], sizes)
        place = np.minimum(np.searchsorted(terms, self.terms[own]), len(terms) - 1)
        parts = np.where(terms[place] == self.terms[own], weights[place] * self.parts[own], 0)
        total = np.concatenate([[0], np.cumsum(parts)])
        return total[sums[1:]] - total[sums[:-1]]

    def best(self, terms: np.ndarray, weights: np.ndarray, floor: int, top: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents and scores: all that may be among the ``top`` best and reach ``floor``."""
        docs, number, limits = self.masks(terms, weights)
        groups = np.argsort(-limits, kind="stable")
        place = np.empty(len(groups), np.int64)
        place[groups] = np.arange(len(groups))
        order = np.argsort(place[number], kind="stable")
        docs, limit = docs[order], limits[number[order]]
        taken, scores, step, at = [docs[:0]], np.empty(0, np.int64), 4 * top, 0
        while at < len(docs) and limit[at] >= floor:
            end = int(np.searchsorted(-limit, -limit[min(at + step, len(docs)) - 1], "right"))
            taken.append(docs[at:end])
            scores = np.concatenate([scores, self.scores(docs[at:end], terms, weights)])
            if len(scores) >= top:
                floor = max(floor, int(np.partition(scores, -top)[-top]))
            at, step = end, 2 * step
        docs = np.concatenate(taken)
        return docs[scores >= floor], scores[scores >= floor]


def _rank(batches: Iterator[pa.RecordBatch], shared) -> Iterator[pa.RecordBatch]:
    """Each batch's best documents for each query, leaving out those that earlier batches of the task surpass."""
    queries: Queries = shared.value
    top = queries.top
    leaders = [np.empty(0, np.int64)] * len(queries.terms)
    for batch in batches:
        terms, times = (batch.column(name) for name in ("terms", "times"))
        ends = terms.offsets.to_numpy().astype(np.int64)
        values = [c.values.to_numpy()[ends[0] : ends[-1]].astype(np.int64) for c in (terms, times)]
        docs = Batch(queries, batch.column("n").to_numpy(), ends - ends[0], *values)
        ids = batch.column("_id")
        place = pc.rank(ids, sort_keys="ascending", null_placement="at_end", tiebreaker="first").to_numpy()
        found = []
        for query, (wanted, weights) in enumerate(queries.terms):
            if not len(wanted):
                continue
            floor = int(leaders[query][0]) if len(leaders[query]) == top else 1
            rows, scores = docs.best(wanted, weights, floor, top)
            first = np.lexsort([place[rows], -scores])[:top]
            found.append((np.full(len(first), query), rows[first], scores[first]))
            leaders[query] = np.sort(np.concatenate([leaders[query], scores[first]]))[-top:]
        if found:
            query, rows, scores = (np.concatenate(column) for column in zip(*found))
            yield pa.RecordBatch.from_arrays(
                [pa.array(query, pa.int32()), ids.take(pa.array(rows)), pa.array(scores, pa.int64())],
                ["_query", "_id", "score"],
            )


def _search(rows: DataFrame, texts: list[str], top: int) -> DataFrame:
    """Places in ``texts`` with their ranked documents."""
    spark, sc = rows.sparkSession, rows.sparkSession.sparkContext
    terms = [codes for text in texts for _, codes, _ in text_terms(pa.array([text]))]
    vocabulary = np.unique(np.concatenate(terms))
    if not len(vocabulary):
        vocabulary = np.zeros(1, np.uint64)
    id_type = rows.schema["_id"].dataType.simpleString()
    schema = f"_id {id_type}, n long, terms array<int>, times array<int>"
    postings = stage(rows.mapInArrow(partial(_postings, vocabulary=sc.broadcast(vocabulary)), schema), "postings")
    size = postings.agg(F.count_if(F.col("n") > 0), F.sum("n")).first()
    held = np.zeros(len(vocabulary), dtype=np.int64)
    for place, count in postings.select(F.explode("terms").alias("t")).groupBy("t").count().toLocalIterator():
        held[place] = count
    n_docs = size[0]
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in held.tolist()])
    queries = Queries([np.searchsorted(vocabulary, t) for t in terms], weights, n_docs, max(size[1] or 0, 1), top)
    found = postings.where("size(terms) > 0").mapInArrow(
        partial(_rank, shared=sc.broadcast(queries)), f"_query int, _id {id_type}, score long"
    )
    best = Window.partitionBy("_query").orderBy(F.desc("score"), F.asc_nulls_last("_id"))
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)


def search_documents(
    docs: DataFrame,
    items: DataFrame,
    top: int = 20,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """The ``top`` best documents for the text of each item: item id, ``rank``, document id and ``score``.

    Terms are runs of letters, digits and non-ASCII characters, A-Z in lower
    case. Rare terms weigh more, repeats in a document count less and less, and
    long documents need more of them. Only scores above 0 are listed; equal
    scores are in order of the document's id, null last.

    Null and empty texts hold no terms: such documents are never found, such
    items find nothing. Each row of ``docs`` is a document of its own. Rows of
    ``items`` that agree in id and text are one item; rows that agree in the id
    alone are ranked apart.

    A first pass over the texts stores which query terms each document holds.
    The second reads only that. Items are sent to the tasks in parts of at most
    ``PASS_TERMS`` terms (or one item), each with passes of its own. No more
    than ``top`` documents a query and batch leave a task.
    """
    spark = docs.sparkSession
    ship_package(spark)
    rows = docs.select(F.col(id_col).alias("_id"), F.col(text_col).cast("string").alias("_text"))
    items = items.select(F.col(item_col).alias("_item"), F.coalesce(F.col(item_text_col).cast("string"), F.lit("")).alias("_text"))
    item_schema = f"_query int, _item {items.schema['_item'].dataType.simpleString()}"
    found = []

    def one_pass(part: list) -> None:
        places = spark.createDataFrame([(i, item) for i, (item, _) in enumerate(part)], item_schema)
        ranked = _search(rows, [text for _, text in part], top)
        found.append(
            ranked.join(F.broadcast(places), "_query").select(
                F.col("_item").alias(item_col), "rank", F.col("_id").alias(id_col), "score"
            )
        )

    part, size = [], 0
    for item, text in items.distinct().toLocalIterator():
        terms = sum(len(codes) for _, codes, _ in text_terms(pa.array([text])))
        if part and size + terms > PASS_TERMS:
            one_pass(part)
            part, size = [], 0
        part.append((item, text))
        size += terms
    if part or not found:
        one_pass(part or [(None, "")])
    result = found[0]
    for more in found[1:]:
        result = result.unionByName(more)
    return result


def search_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty documents that match each benchmark item best."""
    return search_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
