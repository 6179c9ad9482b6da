"""Log-likelihood of whole documents under a gated recurrent language model.

The probability of a word has two factors: that of its class, given all earlier
words of the document, and that of the word within its class. The most frequent
words are classes of their own; others share a class with words of their length.
A recurrent network with gates gives the first factor, counts over the whole
training corpus the second, so every possible text has a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from widecol.llm.buffers import byte_classes, measured_words, text_slices
from widecol.llm.tables import BLANKS, identify, same_document
from widecol.session import read_table, ship_package, stage

WORDS = byte_classes(BLANKS)
#: Code of the end of a document, which counts as a word.
END = np.uint64(1)
#: Frequent words with classes of their own, and classes for the lengths of all others.
OWN_CLASSES, LENGTHS = 200, 32
CLASSES = OWN_CLASSES + LENGTHS
#: Frequent words whose counts every task gets; counts of rarer ones are joined.
SHARED_WORDS = 1 << 16
HIDDEN = 16
#: Training: sequences side by side, steps through which errors flow back, and step size.
LANES, WINDOW, RATE = 128, 16, 0.01
#: Texts scored side by side.
SIDE_BY_SIDE = 512


def tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes of all words and ends of documents in ``column``, their lengths, and the number of them by text."""
    codes, lengths, sizes = [np.empty(0, np.uint64)], [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for _, _, data, bounds in text_slices(column):
        own, words, length = measured_words(data, bounds, WORDS)
        n = np.diff(words)
        at = np.arange(len(own)) + np.repeat(np.arange(len(n)), n)
        with_ends, all_lengths = np.full(len(own) + len(n), END), np.zeros(len(own) + len(n), np.int64)
        with_ends[at], all_lengths[at] = own, length
        codes.append(with_ends)
        lengths.append(all_lengths)
        sizes.append(n + 1)
    return np.concatenate(codes), np.concatenate(lengths), np.concatenate(sizes)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        codes, lengths, _ = tokens(batch.column("_text"))
        kinds, first, n = np.unique(codes, return_index=True, return_counts=True)
        length = np.minimum(lengths[first], LENGTHS - 1).astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [pa.array(kinds.view(np.int64)), pa.array(length), pa.array(n)], ["code", "length", "n"]
        )


class Vocabulary:
    """Classes and counts of the most frequent words."""

    def __init__(self, codes: np.ndarray, counts: np.ndarray):
        order = np.argsort(codes)
        self.codes, self.counts = codes[order], counts[order]
        self.own = np.where(order < OWN_CLASSES, order, -1)

    def look_up(self, codes: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The class of each word, and its count (0 if it is not among the frequent ones)."""
        shape = OWN_CLASSES + np.minimum(lengths, LENGTHS - 1)
        if not len(self.codes):
            return shape, np.zeros(len(codes), np.int64)
        at = np.minimum(np.searchsorted(self.codes, codes), len(self.codes) - 1)
        known = self.codes[at] == codes
        return np.where(known & (self.own[at] >= 0), self.own[at], shape), np.where(known, self.counts[at], 0)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


class Network:
    """A gated recurrent unit with a softmax over word classes."""

    SHAPES = {"inputs": (CLASSES + 1, 3 * HIDDEN), "state": (HIDDEN, 3 * HIDDEN), "out": (HIDDEN, CLASSES), "bias": (CLASSES,)}

    def __init__(self, flat: np.ndarray):
        self.flat, at = flat.astype(np.float32), 0
        for name, shape in self.SHAPES.items():
            size = int(np.prod(shape))
            setattr(self, name, self.flat[at : at + size].reshape(shape))
            at += size

    @classmethod
    def start(cls, shares: np.ndarray) -> Network:
        """Small random weights, and the share of each class as its first guess."""
        size = sum(int(np.prod(s)) for s in cls.SHAPES.values())
        net = cls(np.random.default_rng(0).normal(0, 0.1, size))
        net.bias[:] = np.log(shares)
        return net

    def step(self, before: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, ...]:
        """The next state after the classes ``before``, and what the way back needs."""
        given, own = self.inputs[before], h @ self.state
        gates = _sigmoid(given[:, : 2 * HIDDEN] + own[:, : 2 * HIDDEN])
        keep, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
        new = np.tanh(given[:, 2 * HIDDEN :] + reset * own[:, 2 * HIDDEN :])
        return new + keep * (h - new), keep, reset, new, own[:, 2 * HIDDEN :]

    def log_share(self, h: np.ndarray, after: np.ndarray) -> np.ndarray:
        """Natural log of the probability of one class for each state."""
        x = h @ self.out + self.bias
        own = x[np.arange(len(x)), after]
        top = x.max(axis=1)
        x -= top[:, None]
        return own - top - np.log(np.exp(x, out=x) @ np.ones(CLASSES, np.float32))

    def gradient(self, before: np.ndarray, after: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Gradient of the mean loss over a window (steps by lanes), and the last state."""
        grad, steps = Network(np.zeros_like(self.flat)), []
        for x in before:
            out = self.step(x, h)
            steps.append((h, *out))
            h = out[0]
        last, back, to_inputs = h, np.zeros_like(h), []
        states = np.concatenate([out[1] for out in steps])
        errors = states @ self.out + self.bias
        errors -= errors.max(axis=1, keepdims=True)
        np.exp(errors, out=errors)
        errors /= (errors @ np.ones(CLASSES, np.float32))[:, None] * before.size
        errors[np.arange(len(errors)), after.ravel()] -= 1 / before.size
        grad.out += states.T @ errors
        grad.bias += np.ones(len(errors), np.float32) @ errors
        from_out = (errors @ self.out.T).reshape(*before.shape, HIDDEN)
        for error, (old, h, keep, reset, new, own) in zip(from_out[::-1], steps[::-1]):
            back = back + error
            d_new = back * (1 - keep) * (1 - new * new)
            d_keep = back * (old - new) * keep * (1 - keep)
            d_reset = d_new * own * reset * (1 - reset)
            to_inputs.append(np.concatenate([d_keep, d_reset, d_new], axis=1))
            to_state = np.concatenate([d_keep, d_reset, d_new * reset], axis=1)
            grad.state += old.T @ to_state
            back = back * keep + to_state @ self.state.T
        order = np.argsort(before[::-1].ravel(), kind="stable")
        seen, first = np.unique(before[::-1].ravel()[order], return_index=True)
        grad.inputs[seen] = np.add.reduceat(np.concatenate(to_inputs)[order], first)
        return grad.flat, last

    def train(self, classes: np.ndarray) -> None:
        """One pass over a stream of classes by Adam, with states carried from window to window."""
        lanes = min(LANES, max(len(classes) // (64 * WINDOW), 1))
        length = len(classes) // lanes
        after = classes[: lanes * length].reshape(lanes, length).T
        before = np.concatenate([np.full((1, lanes), CLASSES), after[:-1]])
        h, mean, square = np.zeros((lanes, HIDDEN), np.float32), np.zeros_like(self.flat), np.zeros_like(self.flat)
        for i, at in enumerate(range(0, length, WINDOW), 1):
            grad, h = self.gradient(before[at : at + WINDOW], after[at : at + WINDOW], h)
            mean += 0.1 * (grad - mean)
            square += 0.01 * (grad * grad - square)
            self.flat -= RATE / (1 + i / 500) * (mean / (1 - 0.9**i)) / (np.sqrt(square / (1 - 0.99**i)) + 1e-8)

    def score(self, classes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Natural log-probability of the classes of each text; its state runs through the whole text."""
        starts, total = np.cumsum(sizes) - sizes, np.zeros(len(sizes))
        order = np.argsort(-sizes, kind="stable")
        for at in range(0, len(order), SIDE_BY_SIDE):
            texts = order[at : at + SIDE_BY_SIDE]
            left, h, before = sizes[texts], np.zeros((len(texts), HIDDEN), np.float32), np.full(len(texts), CLASSES)
            for t in range(0, int(left[0]), WINDOW):
                states, after, whose = [], [], []
                for i in range(t, min(t + WINDOW, int(left[0]))):
                    going = int(np.searchsorted(-left, -i, "left"))
                    h = self.step(before[:going], h[:going])[0]
                    before = classes[starts[texts[:going]] + i]
                    states.append(h)
                    after.append(before)
                    whose.append(texts[:going])
                total += np.bincount(np.concatenate(whose), self.log_share(np.concatenate(states), np.concatenate(after)), len(total))
        return total


def _train(batches: Iterator[pa.RecordBatch], shared) -> Iterator[pa.RecordBatch]:
    """Train a copy of the first network on the texts of one task; give out its weights."""
    vocabulary, first = shared.value
    net, seen = Network(first.copy()), 0
    for batch in batches:
        codes, lengths, _ = tokens(batch.column("_text"))
        if len(codes):
            net.train(vocabulary.look_up(codes, lengths)[0])
            seen += len(codes)
    if seen:
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(len(net.flat), dtype=np.int32)), pa.array(net.flat.astype(float)), pa.array(np.full(len(net.flat), float(seen)))],
            ["place", "weight", "seen"],
        )


def _score(batches: Iterator[pa.RecordBatch], shared) -> Iterator[pa.RecordBatch]:
    vocabulary, weights, totals = shared.value
    net = Network(weights)
    for batch in batches:
        codes, lengths, sizes = tokens(batch.column("_text"))
        classes, counts = vocabulary.look_up(codes, lengths)
        starts = np.cumsum(sizes) - sizes
        add = lambda x: np.add.reduceat(x, starts) if len(x) else np.empty(0)
        known = counts > 0
        in_class = np.where(classes < OWN_CLASSES, 0.0, -np.log10(totals[np.maximum(classes - OWN_CLASSES, 0)]))
        from_counts = np.where(known, np.log10(counts + 0.5), 0.0)
        rare = np.flatnonzero(~known)
        ends = np.searchsorted(rare, np.append(starts, len(codes)))
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("_id"),
                batch.column("_row"),
                pa.array(sizes),
                pa.array(add(known.astype(np.int64)).astype(np.int64)),
                pa.array(add(from_counts)),
                pa.array(net.score(classes, sizes) / np.log(10) + add(in_class + np.where(classes < OWN_CLASSES, 0.0, from_counts))),
                pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(codes[rare].view(np.int64))),
            ],
            ["_id", "_row", "n_tokens", "n_frequent", "from_counts", "score", "rare"],
        )


def score_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log10 probabilities of each text under the network and under single-word counts.

    Four fifths of the documents, told by a checksum of their ids, are the
    training corpus; the others are ``held_out``. Returns one row per input row:
    the id, ``held_out``, ``n_tokens`` (words and the end), ``n_known`` (seen in
    training), ``train_tokens``, ``base_score`` (by counts) and ``score``. A null
    text is empty and has just its end. A null id counts as an empty one.

    Words are counted over the whole training corpus. Every task trains a copy
    of the network on its texts, and the copies are averaged by the words they
    saw. Only the most frequent words, a fixed number, are sent to the tasks; the
    counts of rarer ones are joined.
    """
    spark = docs.sparkSession
    ship_package(spark)
    rows = identify(docs, id_col, text_col)
    kind = rows.schema["_id"].dataType.simpleString()
    held_out = F.crc32(F.coalesce(F.col("_id").cast("string"), F.lit("")).cast("binary")) % 5 == 1
    training = rows.where(~held_out).select("_text")
    counts = stage(
        training.mapInArrow(_count, "code bigint, length int, n bigint").groupBy("code").agg(F.sum("n").alias("n"), F.min("length").alias("length")),
        "word-counts",
    )
    whole = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count(F.lit(1)).alias("kinds")).first()
    frequent = counts.orderBy(F.desc("n"), "code").limit(SHARED_WORDS).toPandas()
    vocabulary = Vocabulary(frequent["code"].to_numpy(np.int64).view(np.uint64), frequent["n"].to_numpy(np.int64))

    # The counts of all words of a length, less those with classes of their own, and of one word never seen.
    totals, seen = np.full(LENGTHS, 0.5), np.ones(CLASSES)
    for row in counts.groupBy("length").agg(F.sum(F.col("n") + 0.5).alias("n")).collect():
        totals[row["length"]] += row["n"]
    own = frequent.head(OWN_CLASSES)
    np.subtract.at(totals, own["length"].to_numpy(np.int64), own["n"].to_numpy(float) + 0.5)
    seen[: len(own)] += own["n"].to_numpy(float)
    seen[OWN_CLASSES:] += totals

    first = spark.sparkContext.broadcast((vocabulary, Network.start(seen / seen.sum()).flat))
    trained = (
        training.mapInArrow(partial(_train, shared=first), "place int, weight double, seen double")
        .groupBy("place")
        .agg((F.sum(F.col("weight") * F.col("seen")) / F.sum("seen")).alias("weight"))
        .orderBy("place")
        .toPandas()["weight"]
        .to_numpy(np.float32)
    )
    final = spark.sparkContext.broadcast((vocabulary, trained if len(trained) else first.value[1], totals))
    scored = stage(
        rows.mapInArrow(
            partial(_score, shared=final),
            f"_id {kind}, _row bigint, n_tokens bigint, n_frequent bigint, from_counts double, score double, rare array<bigint>",
        ),
        "scored",
    )
    # Copies of a document have the same rare words; one of them is looked up.
    rare = (
        scored.dropDuplicates(["_id", "_row"])
        .select("_id", "_row", F.explode("rare").alias("code"))
        .join(counts.select("code", "n"), "code", "left")
        .groupBy(F.col("_id").alias("_rare_id"), F.col("_row").alias("_rare_row"))
        .agg(F.count("n").alias("n_rare"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("from_rare"))
    )
    scale = float(np.log10(whole["n"] + 0.5 * (whole["kinds"] + 1)))
    from_rare = F.coalesce("from_rare", F.lit(0.0))
    return scored.join(rare, F.col("_id").eqNullSafe(F.col("_rare_id")) & (F.col("_row") == F.col("_rare_row")), "left").select(
        F.col("_id").alias(id_col),
        held_out.alias("held_out"),
        "n_tokens",
        (F.col("n_frequent") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(int(whole["n"])).cast("long").alias("train_tokens"),
        (F.col("from_counts") + from_rare - F.col("n_tokens") * F.lit(scale)).alias("base_score"),
        (F.col("score") + from_rare).alias("score"),
    )


def language_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is under a language model of the corpus."""
    return score_documents(read_table(spark, data_dir, "documents"))
