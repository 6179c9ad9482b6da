"""Toxicity scores from a lexicon that is learned from labels and also finds misspelled terms.

Terms are whole words or word stems that toxic documents hold more densely than
others. They form a trie. A Levenshtein automaton for each word of a text walks
the trie, all words of a slice together, and reports the terms within a few
edits. The words around a find then tell a quotation from abuse: each word near
finds, and being quoted, has a weight of its own, learned from the labels. A
logistic model turns the weighted finds of a text into its score.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from widecol.llm.buffers import byte_classes, measured_words, mix, text_slices
from widecol.session import read_table, ship_package, stage

#: Words end at white space and ASCII signs, except those that stand in for letters.
STAND_INS = "*@$"
SIGNS = "".join(chr(c) for c in range(128) if not chr(c).isalnum() and chr(c) not in STAND_INS)
WORDS = byte_classes(SIGNS)
WORD = re.compile(rf"[^{re.escape(SIGNS)}]+")
#: Labels that the model is fitted to, about; more are thinned out by a hash of their id.
SAMPLE_LABELS = 20_000
#: A text holds a term if one word in so many is near it.
DENSE = 200
#: Toxic documents that must hold a term at least, and the chance that any term enters the lexicon without cause.
MIN_DOCS = 6
ERROR_RATE = 0.001
#: Shortest and longest stem and longest word, in characters.
STEM = (4, 12)
LONGEST = 32
#: Words on each side of a find that count as its context, and characters to look for them.
REACH = 6
SPAN = 160
QUOTES = {'"': '"', "“": "”", "„": "“”", "«": "»", "»": "«", "‘": "’", "「": "」"}
MARKS = "".join(sorted({*"".join([*QUOTES, *QUOTES.values()])})) + "–—…"
QUOTED = "“”"
END = "$"
#: Before labels are counted, how often a find with 0, 1 or 2 edits is toxic, and what quotation marks add to its log-odds.
TOXIC_FINDS = (0.95, 0.9, 0.8)
QUOTED_ODDS = -4.0
#: The most that a term, or its context, can add to the log-odds of a find.
SURE = 4.0


def edits(term: str) -> int:
    """How many edits a misspelling of ``term`` may have."""
    size = len(term.rstrip(END))
    return 0 if size < 5 else 1 if size < 8 else 2


class Lexicon:
    """A trie of terms. A term that ends in ``END`` is a whole word, any other one a stem."""

    def __init__(self, terms: list[str]):
        self.terms = terms
        self.root: dict = {}
        self.depth = 1 + max((len(t) + edits(t) for t in terms), default=0)
        for number, term in enumerate(terms):
            node = self.root
            for letter in term.rstrip(END):
                node = node.setdefault(letter, {})
            node.setdefault(None, []).append((number, term.endswith(END), edits(term)))

    def search(self, words: list[str]) -> list[tuple[int, int, int]]:
        """For each word that is near a term: its place in ``words``, the nearest term and the number of edits."""
        if not words or not self.terms:
            return []
        letters = np.array([w[: self.depth] for w in words], dtype=f"<U{self.depth}")
        letters = letters.view(np.uint32).reshape(len(words), self.depth)
        sizes = np.array([min(len(w), self.depth) for w in words], dtype=np.uint64)
        one = np.uint64(1)
        inside = (one << (sizes + one)) - one
        places = one << np.arange(self.depth, dtype=np.uint64)
        masks: dict[str, np.ndarray] = {}
        best: dict[int, tuple[int, int, int]] = {}

        def walk(node: dict, rows: np.ndarray, states: list[np.ndarray]) -> None:
            # Bit i of states[d]: the path so far is d edits or fewer away from the word's first i letters.
            for number, whole, most in node.get(None, ()):
                left = np.ones(len(rows), dtype=bool)
                for d, state in enumerate(states[: most + 1]):
                    hit = left & ((state >> sizes[rows] & one) > 0 if whole else state > 0)
                    left &= ~hit
                    for word in rows[hit].tolist():
                        key = (d, -len(self.terms[number]), number)
                        if word not in best or key < best[word]:
                            best[word] = key
            for letter, child in node.items():
                if letter is None:
                    continue
                if letter not in masks:
                    masks[letter] = ((letters == ord(letter)) * places).sum(1, dtype=np.uint64)
                same, after = masks[letter][rows], []
                for d, state in enumerate(states):
                    moved = (state & same) << one
                    if d:
                        moved |= states[d - 1] | ((states[d - 1] | after[d - 1]) << one)
                    after.append(moved & inside[rows])
                alive = np.flatnonzero(after[-1])
                if len(alive):
                    walk(child, rows[alive], [a[alive] for a in after])

        start = [np.full(len(words), (1 << (d + 1)) - 1, np.uint64) & inside for d in range(3)]
        walk(self.root, np.arange(len(words)), start)
        return [(word, number, d) for word, (d, _, number) in sorted(best.items())]


class Slice:
    """The different words of some texts and where they stand."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray):
        self.data, self.bounds = data, bounds
        codes, ends, sizes = measured_words(data, bounds, WORDS)
        inside = WORDS[0][data]
        begins = inside & ~np.concatenate([[False], inside[:-1]]) if len(data) else inside
        first = bounds[:-1][np.diff(bounds) > 0]
        begins[first] = inside[first]
        self.starts = np.flatnonzero(begins)
        self.stops = self.starts + sizes
        _, example, self.number = np.unique(codes, return_index=True, return_inverse=True)
        self.row = np.repeat(np.arange(len(bounds) - 1), np.diff(ends))
        raw = data.tobytes()
        spans = zip(self.starts[example].tolist(), self.stops[example].tolist())
        self.words = [raw[a:b].decode().lower().strip(STAND_INS + MARKS) for a, b in spans]
        self.codes, self.ends = codes, ends

    def context(self, word: int) -> list[str]:
        """The words near a word, and ``QUOTED`` if quotation marks on its line enclose it."""
        start, stop, row = self.starts[word], self.stops[word], self.row[word]
        before = self.data[max(self.bounds[row], start - SPAN) : start].tobytes().decode(errors="ignore").rpartition("\n")[2]
        after = self.data[stop : min(self.bounds[row + 1], stop + SPAN)].tobytes().decode(errors="ignore").partition("\n")[0]
        near = {w.lower().strip(MARKS) for w in [*WORD.findall(before)[-REACH:], *WORD.findall(after)[:REACH]]} - {""}
        own = self.data[start:stop].tobytes().decode()
        before += own[: len(own) - len(own.lstrip(MARKS))]
        after = own[len(own.rstrip(MARKS)) :] + after
        for opening, closing in QUOTES.items():
            last = before.rfind(opening)
            open_here = last >= 0 and not any(c in before[last + 1 :] for c in closing)
            if opening == closing:
                open_here = before.count(opening) % 2 == 1
            if open_here and any(c in after for c in closing):
                near.add(QUOTED)
        return sorted(near)


def _sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add ``_copy``, the smallest hash of five words in a row (of all words, if fewer); near copies mostly agree in it."""
    for batch in batches:
        for first, end, data, bounds in text_slices(batch.column("_text")):
            words = Slice(data, bounds)
            runs = words.codes
            for ahead in range(1, 5):
                runs = mix(runs[:-1] * np.uint64(3) + words.codes[ahead:]) if len(runs) > 1 else runs[:0]
            sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words.codes, dtype=np.uint64)])
            least = sums[words.ends[1:]] - sums[words.ends[:-1]]
            inside = words.row[: len(runs)] == words.row[len(words.row) - len(runs) :]
            held, starts = np.unique(words.row[: len(runs)][inside], return_index=True)
            if len(held):
                least[held] = np.minimum.reduceat(runs[inside], starts)
            part = batch.slice(first, end - first)
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(least.view(np.int64))], [*part.schema.names, "_copy"])


def _term_counts(batches: Iterator[pa.RecordBatch], among: frozenset[str] | None) -> Iterator[pa.RecordBatch]:
    """How many texts hold each word and stem (of those ``among``, if given) densely."""
    for batch in batches:
        for _, _, data, bounds in text_slices(batch.column("_text")):
            words = Slice(data, bounds)
            names: dict[str, int] = {}
            pairs = []
            for number, word in enumerate(words.words):
                terms = {word[:k] for k in range(STEM[0], min(STEM[1], len(word)) + 1)}
                if STEM[0] <= len(word) <= LONGEST:
                    terms.add(word + END)
                for term in terms if among is None else terms & among:
                    pairs.append((number, names.setdefault(term, len(names))))
            if not pairs:
                continue
            word, term = np.array(pairs).T
            first = np.searchsorted(word, np.arange(len(words.words) + 1))
            held, times = np.unique(words.row * len(words.words) + words.number, return_counts=True)
            row, number = np.divmod(held, len(words.words))
            sizes = first[number + 1] - first[number]
            own = np.arange(sizes.sum()) + np.repeat(first[number] - np.cumsum(sizes) + sizes, sizes)
            texts, which = np.unique(np.repeat(row, sizes) * len(names) + term[own], return_inverse=True)
            times = np.bincount(which, np.repeat(times, sizes))
            texts = texts[times * DENSE >= np.bincount(words.row)[texts // len(names)]]
            counts = np.bincount(texts % len(names), minlength=len(names))
            yield pa.RecordBatch.from_arrays([pa.array(list(names)), pa.array(counts, pa.int64())], ["term", "n"])


def choose_terms(toxic: dict[str, int], other: dict[str, int], n_toxic: int, n_other: int) -> list[str]:
    """Terms that mark toxic texts, given how many texts of either kind hold each one.

    A term must be so much more frequent in toxic texts that chance explains it
    with probability ``ERROR_RATE`` at most, all terms together. Of nested terms
    the longest counts that is about as frequent; what extends it further counts
    only where it is much surer.
    """
    rate, proof = n_toxic / max(n_toxic + n_other, 1), math.log(max(len(toxic), 1) / ERROR_RATE)
    shares = {term: n / (n + other.get(term, 0)) for term, n in toxic.items()}

    def proven(term: str) -> bool:
        a, b, share = toxic[term], other.get(term, 0), shares[term]
        gain = a * math.log(share / rate) + (b * math.log((1 - share) / (1 - rate)) if b else 0)
        return share > 2 * rate and gain >= proof

    extended: dict[str, int] = {}
    for term, n in toxic.items():
        extended[term[:-1]] = max(extended.get(term[:-1], 0), n)
    chosen: set[str] = set()
    for term in sorted(toxic, key=len):
        covered = any(term[:k] in chosen and shares[term[:k]] > 0.8 * shares[term] for k in range(STEM[0], len(term)))
        if not covered and extended.get(term, 0) < 0.9 * toxic[term] and proven(term):
            chosen.add(term)
    return sorted(chosen)


class Model:
    """A lexicon with the log-odds of its finds, the weights of context words and those of a text's features."""

    def __init__(self, terms: list[str]):
        self.lexicon = Lexicon(terms)
        self.odds: dict[tuple[int, int], float] = {}
        self.near: dict[str, float] = {}
        self.weights = np.zeros(5)

    def finds(self, texts: pa.Array) -> Iterator[tuple[int, list[tuple[int, int, list[str]]]]]:
        """For each text its number of words and its finds: term, edits and context."""
        for first, end, data, bounds in text_slices(texts):
            words = Slice(data, bounds)
            near = {word: (term, d) for word, term, d in self.lexicon.search(words.words) if not self.odds or (term, d) in self.odds}
            known = np.zeros(len(words.words), dtype=bool)
            known[list(near)] = True
            rows: list[list] = [[] for _ in range(end - first)]
            for word in np.flatnonzero(known[words.number]).tolist():
                rows[words.row[word]].append((*near[int(words.number[word])], words.context(word)))
            yield from zip(np.bincount(words.row, minlength=end - first).tolist(), rows)

    def features(self, size: int, finds: list[tuple[int, int, list[str]]]) -> list[float]:
        """What a text's score depends on, given its number of words and its finds."""
        odds = [0.0]
        for term, d, near in finds:
            if (term, d) in self.odds:
                around = sum(self.near.get(word, 0.0) for word in near)
                odds.append(max(0.0, self.odds[term, d] + min(max(around, -SURE), SURE)))
        total = sum(odds)
        return [1.0, math.log1p(total), math.log1p(size), max(odds), 100 * total / (size + 20)]

    def learn_terms(self, found: DataFrame, n_toxic: int, n_other: int) -> None:
        """Log-odds of each term and number of edits over the share of toxic texts, from texts that hold them densely."""
        cells: dict[tuple[int, int], Counter] = {
            (t, d): Counter() for t, term in enumerate(self.lexicon.terms) for d in range(edits(term) + 1)
        }
        each = found.select("_toxic", "n", F.monotonically_increasing_id().alias("_text"), F.explode("finds").alias("f"))
        held = each.groupBy("_toxic", "n", "_text", "f.term", "f.edits").count().where(F.col("count") * DENSE >= F.col("n"))
        for toxic, term, d, n in held.groupBy("_toxic", "term", "edits").count().collect():
            cells[term, d][toxic] = n
        for cell, n in cells.items():
            share = (n[1] + TOXIC_FINDS[cell[1]]) / (n.total() + 1)
            odds = math.log(share / (1 - share)) - math.log((n_toxic + 0.5) / (n_other + 0.5))
            if odds > 1:
                self.odds[cell] = min(odds, SURE)

    def learn_contexts(self, found: DataFrame) -> None:
        """Weights of the words near finds: one step of a logistic fit to what the terms leave unexplained."""
        each = found.select("_toxic", F.monotonically_increasing_id().alias("_text"), F.inline("finds"))
        usual = each.groupBy("term", "edits", "_text").agg(F.first("_toxic").alias("t")).groupBy("term", "edits").agg(F.avg("t").alias("p"))
        words = each.join(usual, ["term", "edits"]).withColumn("word", F.explode("near"))
        texts = words.groupBy("word", "_text").agg((F.first("_toxic") - F.avg("p")).alias("gap"), F.avg(F.col("p") * (1 - F.col("p"))).alias("room"))
        sums = texts.groupBy("word").agg(F.sum("gap").alias("gap"), F.sum("room").alias("room"), F.count("*").alias("n"))
        clear = (F.col("n") >= MIN_DOCS) & (F.abs("gap") > 4 * F.sqrt(F.col("room") + 1))
        self.near[QUOTED] = QUOTED_ODDS
        for word, gap, room in sums.where(clear | (F.col("word") == QUOTED)).select("word", "gap", "room").toLocalIterator():
            prior = QUOTED_ODDS if word == QUOTED else 0.0
            self.near[word] = (gap + prior) / (room + 1)

    def learn_weights(self, features: np.ndarray, toxic: np.ndarray) -> None:
        """A logistic fit by Newton's method, drawn slightly to zero."""
        for _ in range(30):
            p = 1 / (1 + np.exp(-features @ self.weights))
            slope = features.T @ (toxic - p) - 0.1 * self.weights
            bend = (features * (p * (1 - p))[:, None]).T @ features + 0.1 * np.eye(len(self.weights))
            self.weights = self.weights + np.clip(np.linalg.solve(bend, slope), -2, 2)

    def score(self, size: int, finds: list[tuple[int, int, list[str]]]) -> float:
        """How likely a text with these finds is toxic."""
        odds = float(self.weights @ self.features(size, finds))
        return 1 / (1 + math.exp(-min(max(odds, -30.0), 30.0)))


FOUND = "_toxic int, n int, finds array<struct<term: int, edits: int, near: array<string>>>"


def _find(batches: Iterator[pa.RecordBatch], model) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("term", pa.int32()), ("edits", pa.int32()), ("near", pa.list_(pa.string()))]))
    for batch in batches:
        sizes, rows = zip(*model.value.finds(batch.column("_text"))) if len(batch) else ((), ())
        rows = [[dict(zip(("term", "edits", "near"), f)) for f in row] for row in rows]
        yield pa.RecordBatch.from_arrays([batch.column("_toxic"), pa.array(sizes, pa.int32()), pa.array(rows, kind)], ["_toxic", "n", "finds"])


def _features(batches: Iterator[pa.RecordBatch], model) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = zip(batch.column("n").to_pylist(), batch.column("finds").to_pylist())
        rows = [model.value.features(n, [tuple(f.values()) for f in finds]) for n, finds in texts]
        yield pa.RecordBatch.from_arrays([batch.column("_toxic"), pa.array(rows, pa.list_(pa.float64()))], ["_toxic", "features"])


def _score(batches: Iterator[pa.RecordBatch], model) -> Iterator[pa.RecordBatch]:
    known: Model = model.value
    for batch in batches:
        texts = list(known.finds(batch.column("_text")))
        terms = [sorted({known.lexicon.terms[t].rstrip(END) for t, _, _ in finds}) for _, finds in texts]
        scores = pa.array([known.score(*text) for text in texts], pa.float64())
        yield pa.RecordBatch.from_arrays([batch.column("row"), scores, pa.array(terms, pa.list_(pa.string()))], ["row", "score", "terms"])


def fit(docs: DataFrame, labels: DataFrame) -> Model:
    """A model of the labelled texts: ``_id`` and ``_text`` of documents, ``_id`` and ``_toxic`` (0 or 1) of labels.

    At most about ``SAMPLE_LABELS`` labels are used. Texts that are probably
    near copies of one another count once.
    """
    context = docs.sparkSession.sparkContext
    share = SAMPLE_LABELS / max(labels.count(), 1)
    chosen = labels.where(F.pmod(F.xxhash64("_id"), F.lit(1 << 20)) < int(share * (1 << 20)))
    chosen = stage(chosen.groupBy("_id").agg(F.max("_toxic").alias("_toxic")), "label-sample")
    texts = docs.join(chosen, "_id").select("_text", "_toxic").mapInArrow(_sample, "_text string, _toxic int, _copy long")
    sample = stage(texts.dropDuplicates(["_copy", "_toxic"]).drop("_copy"), "toxicity-sample")

    def counts(toxic: int, among: frozenset[str] | None, least: int) -> dict[str, int]:
        held = sample.where(F.col("_toxic") == toxic).mapInArrow(partial(_term_counts, among=among), "term string, n long")
        return dict(held.groupBy("term").agg(F.sum("n").alias("n")).where(F.col("n") >= least).collect())

    sizes = dict(sample.groupBy("_toxic").count().collect())
    toxic = counts(1, None, MIN_DOCS)
    other = counts(0, frozenset(toxic), 1)
    model = Model(choose_terms(toxic, other, sizes.get(1, 0), sizes.get(0, 0)))
    found = stage(sample.mapInArrow(partial(_find, model=context.broadcast(model)), FOUND), "toxicity-finds")
    model.learn_terms(found, sizes.get(1, 0), sizes.get(0, 0))
    model.learn_contexts(found)
    rows = found.mapInArrow(partial(_features, model=context.broadcast(model)), "_toxic int, features array<double>").collect()
    model.learn_weights(np.array([r[1] for r in rows]).reshape(-1, len(model.weights)), np.array([r[0] for r in rows]))
    return model


def score_toxicity(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic"
) -> DataFrame:
    """``docs`` as the struct ``row`` with ``held_out``, ``score`` (0 to 1) and ``terms``, the lexicon terms found.

    Rows whose crc32 of the id (as text) leaves 1 when divided by 3 are held
    out: their labels are not used. Ids serve to find labels only; scores depend
    on the text alone, so equal texts get equal scores. Null texts are empty.
    A text without finds scores as toxic as such texts are among the labels;
    without any label every score is 0.5. Null labels are ignored; of several labels of one id the
    highest counts.
    """
    ship_package(docs.sparkSession)
    text = F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("_text")

    def held_out(column: str):
        return F.coalesce(F.crc32(F.col(column).cast("string")) % 3 == 1, F.lit(False))

    known = labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull() & ~held_out(id_col))
    known = known.select(F.col(id_col).alias("_id"), (F.col(label_col) > 0).cast("int").alias("_toxic"))
    model = docs.sparkSession.sparkContext.broadcast(fit(docs.select(F.col(id_col).alias("_id"), text), known))
    rows = docs.select(F.struct(*docs.columns).alias("row"), text)
    kind = rows.schema["row"].dataType.simpleString()
    scored = rows.mapInArrow(partial(_score, model=model), f"row {kind}, score double, terms array<string>")
    return scored.select("row", held_out(f"row.{id_col}").alias("held_out"), "score", "terms")


def toxicity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How toxic every document is, learned from two thirds of the labels."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = score_toxicity(docs, read_table(spark, data_dir, "labels"))
    return scored.select("row.doc_id", "held_out", "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
