"""Search for passages of benchmark items in a corpus.

The patterns are all runs of thirteen consecutive words of an item (all its
words, if it has fewer). They are sought together by the multi-pattern method
of Wu and Manber, with words as letters. A table tells for each block of two
words how far the search may jump ahead, as no pattern can end sooner. Where it
may not jump, the patterns that end in the block are compared word by word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from widecol.llm.buffers import byte_classes, mix, text_slices, word_codes
from widecol.session import read_table, ship_package

#: ASCII characters that are no letters and no digits end a word.
WORDS = byte_classes("".join(chr(c) for c in range(128) if not chr(c).isalnum()))
WINDOW = 13
JUMP_BITS = 18
#: Positions that one lane of the search covers; all lanes of a slice move together.
LANE = 4096
#: Benchmark words that one pass looks for; larger benchmarks take several passes.
PASS_WORDS = 1_000_000


def _blocks(codes: np.ndarray, size: int) -> np.ndarray:
    """A code for the block of ``size`` (1 or 2) words that ends at each position."""
    if size == 1:
        return codes
    ends = codes.copy()
    ends[1:] = mix(codes[:-1] * np.uint64(3) + codes[1:])
    return ends


class Patterns:
    """Patterns of one length, with their jump table and suffix buckets."""

    def __init__(self, windows: np.ndarray, items: np.ndarray):
        self.length = windows.shape[1]
        self.block = min(2, self.length)
        blocks = np.stack([_blocks(w, self.block) for w in windows])[:, self.block - 1 :]
        order = np.argsort(blocks[:, -1], kind="stable")
        self.windows, self.items, self.suffixes = windows[order], items[order], blocks[order, -1]
        self.jumps = np.full(1 << JUMP_BITS, self.length - self.block + 1, dtype=np.int64)
        for i in range(blocks.shape[1]):
            np.minimum.at(self.jumps, blocks[:, i] >> np.uint64(64 - JUMP_BITS), blocks.shape[1] - 1 - i)

    def search(self, codes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """End positions and pattern numbers of all occurrences within the texts that ``bounds`` delimit."""
        first, last = bounds[:-1] + self.length - 1, bounds[1:]
        lanes = np.maximum(-(-(last - first) // LANE), 0)
        text = np.repeat(np.arange(len(first)), lanes)
        nth = np.arange(len(text)) - np.repeat(np.cumsum(lanes) - lanes, lanes)
        at = first[text] + nth * LANE
        stop = np.minimum(at + LANE, last[text])
        blocks = _blocks(codes, self.block)
        jump = self.jumps[blocks >> np.uint64(64 - JUMP_BITS)]
        halts = []
        while len(at):
            step = jump[at]
            halts.append(at[step == 0])
            at = at + np.maximum(step, 1)
            going = at < stop
            at, stop = at[going], stop[going]
        ends = np.concatenate(halts) if halts else np.empty(0, np.int64)
        number, bucket_end = (np.searchsorted(self.suffixes, blocks[ends], side) for side in ("left", "right"))
        found = [(np.empty(0, np.int64), np.empty(0, np.int64))]
        while True:
            more = number < bucket_end
            ends, number, bucket_end = ends[more], number[more], bucket_end[more]
            if not len(ends):
                break
            same = np.ones(len(ends), dtype=bool)
            for i in range(self.length):
                same &= codes[ends - self.length + 1 + i] == self.windows[number, i]
            found.append((ends[same], number[same]))
            number = number + 1
        return np.concatenate([e for e, _ in found]), np.concatenate([n for _, n in found])


def item_patterns(texts: list[str]) -> list[Patterns]:
    """The patterns of all ``texts`` by length; ``items`` holds places in ``texts``."""
    by_length: dict[int, list[tuple[np.ndarray, int]]] = {}
    for item, text in enumerate(texts):
        data = np.frombuffer((text or "").encode(), np.uint8)
        codes, _ = word_codes(data, np.array([0, len(data)]), WORDS)
        size = min(WINDOW, len(codes))
        for i in range(len(codes) - size + 1 if size else 0):
            by_length.setdefault(size, []).append((codes[i : i + size], item))
    return [Patterns(np.stack([w for w, _ in ws]), np.array([i for _, i in ws])) for ws in by_length.values()]


def _search_batches(batches: Iterator[pa.RecordBatch], shared, names: list[str]) -> Iterator[pa.RecordBatch]:
    """Add what this pass finds to the columns ``_n_words``, ``_hits`` (word positions) and ``_items``."""
    ids, patterns = shared.value
    for batch in batches:
        counts, hits, items = [], [], []
        text, old_hits, old_items = batch.column("_text"), *(batch.column(n).to_pylist() for n in ("_hits", "_items"))
        for first, end, data, bounds in text_slices(text):
            codes, words = word_codes(data, bounds, WORDS)
            counts.append(np.diff(words))
            found = [(p.length, p.items[n], e) for p in patterns for e, n in [p.search(codes, words)] if len(e)]
            new: dict[int, tuple[set, set]] = {}
            for length, which, ends in found:
                rows = np.searchsorted(words, ends, "right") - 1
                for row, item, stop in zip(rows.tolist(), which.tolist(), (ends - words[rows]).tolist()):
                    own = new.setdefault(row, (set(), set()))
                    own[0].update(range(stop - length + 1, stop + 1))
                    if ids[item] is not None:
                        own[1].add(ids[item])
            for row in range(end - first):
                own = new.get(row, ((), ()))
                hits.append(sorted({*own[0], *old_hits[first + row]}))
                items.append(sorted({*own[1], *old_items[first + row]}))
        made = {
            "_n_words": pa.array(np.concatenate(counts) if counts else [], pa.int64()),
            "_hits": pa.array(hits, pa.list_(pa.int32())),
            "_items": pa.array(items, pa.list_(pa.string())),
        }
        yield pa.RecordBatch.from_arrays([made[n] if n in made else batch.column(n) for n in names], names)


def find_items(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """``docs`` as the struct ``doc`` with ``n_words``, ``n_hit`` and ``items``.

    ``n_hit`` counts the words inside any occurrence of a pattern, ``items`` the
    ids (as strings, in order) of the items that occur; an item without an id is
    sought but not listed. Null texts have no words. Nothing is shuffled. The
    benchmark is sent to the tasks in parts of at most ``PASS_WORDS`` words and
    the documents pass by each part.
    """
    spark = docs.sparkSession
    ship_package(spark)
    state = docs.select(
        F.struct(*docs.columns).alias("doc"),
        F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("_text"),
        F.lit(0).cast("long").alias("_n_words"),
        F.array().cast("array<int>").alias("_hits"),
        F.array().cast("array<string>").alias("_items"),
    )

    def one_pass(frame: DataFrame, part: list) -> DataFrame:
        shared = spark.sparkContext.broadcast(([i for i, _ in part], item_patterns([t for _, t in part])))
        return frame.mapInArrow(partial(_search_batches, shared=shared, names=frame.columns), frame.schema)

    part, size = [], 0
    for row in benchmark.select(F.col(item_col).cast("string"), F.col(item_text_col)).toLocalIterator():
        words = len((row[1] or "").split())
        if part and size + words > PASS_WORDS:
            state, part, size = one_pass(state, part), [], 0
        part.append((row[0], row[1]))
        size += words
    return one_pass(state, part).select(
        "doc",
        F.col("_n_words").alias("n_words"),
        F.size("_hits").cast("long").alias("n_hit"),
        F.col("_items").alias("items"),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` of which less than a twentieth is benchmark text."""
    return find_items(docs, benchmark).where(~contaminated()).select("doc.*")


def contaminated():
    """Whether at least one word in twenty belongs to a benchmark passage."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def decontamination_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in every document and whether they make it unfit for training."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = find_items(docs, read_table(spark, data_dir, "benchmark"))
    return found.select(
        "doc.doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        contaminated().alias("contaminated"),
    )
