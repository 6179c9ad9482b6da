"""Removal of long passages that occur more than once in a corpus.

Positions are told apart as in a suffix array that is built by refining buckets.
Each position starts in the bucket of its first eight bytes. Its bucket is then
refined by the bucket of a later position, which doubles the length that a
bucket stands for, and the refined buckets are used again for the next step.
Buckets are named by fingerprints, so equal strings share a bucket wherever they
lie, and only few positions ever need to meet: out of every passage, the one
whose bucket of ``GRAM`` bytes has the smallest name.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from widecol.llm.buffers import mix, text_slices
from widecol.llm.tables import identify, same_document
from widecol.session import read_table, ship_package, short_lived_stages, stage

#: Bytes of a passage that counts as repeated, and of the buckets that choose its anchor.
PASSAGE = 200
GRAM = 40
SLICE = 1 << 19
#: Different contexts of an anchor bucket up to which they are compared side by side in one task.
CROWD = 200
#: Neighbouring passages that are counted as one where an anchor is crowded, and the bytes that they have in common.
WIDTH = 16
CORE = PASSAGE - WIDTH + 1
#: Bits for a position within a slice; longer texts are worked on in overlapping parts.
PLACE_BITS = 24
PART = 1 << 23


def refine(buckets: np.ndarray, later: np.ndarray, offset: int) -> np.ndarray:
    """Buckets of longer strings: each of ``buckets`` told apart by the one of ``later`` that lies ``offset`` on."""
    size = max(min(len(buckets), len(later) - offset), 0)
    return mix(buckets[:size] * np.uint64(0xD6E8FEB86659FD93) + later[offset : offset + size])


def passage_buckets(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the ``GRAM`` and of the ``PASSAGE`` bytes that start at each position."""
    names = data.astype(np.uint64)
    for width in (1, 2, 4):
        size = max(len(names) - width, 0)
        names = names[:size] | (names[width : width + size] << np.uint64(8 * width))
    eight, sixteen = names, refine(names, names, 8)
    thirty_two = refine(sixteen, sixteen, 16)
    gram = refine(thirty_two, eight, GRAM - 8)
    longest = refine(refine(thirty_two, thirty_two, 32), refine(thirty_two, thirty_two, 32), 64)
    return gram, refine(longest, longest, PASSAGE - 128)


def anchors(data: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Runs of passages that choose the same anchor: text, first start, last start, anchor's and run's bucket."""
    for begin in range(0, max(len(data) - PASSAGE + 1, 0), PART):
        part = data[begin : begin + PART + PASSAGE - 1]
        gram, passage = passage_buckets(part)
        n = len(passage)
        inside = np.zeros(n + 1, dtype=np.int32)
        first, last = np.clip(bounds[:-1] - begin, 0, n), np.clip(bounds[1:] - PASSAGE + 1 - begin, 0, n)
        long_enough = last > first
        np.add.at(inside, first[long_enough], 1)
        np.add.at(inside, last[long_enough], -1)
        at = np.flatnonzero(np.cumsum(inside[:n]))
        if not len(at):
            continue
        low = np.uint64((1 << PLACE_BITS) - 1)
        least = (gram & ~low) | np.arange(len(gram), dtype=np.uint64)
        width, span = 1, PASSAGE - GRAM + 1
        while 2 * width <= span:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        least = np.minimum(least[: len(least) - (span - width)], least[span - width :])
        chosen = (least[at] & low).astype(np.int64)
        new = np.concatenate([[True], (np.diff(chosen) != 0) | (np.diff(at) != 1)])
        text = np.searchsorted(bounds, at + begin, "right") - 1
        new[1:] |= np.diff(text) != 0
        heads = np.flatnonzero(new)
        start, end = at[heads], at[np.append(heads[1:], len(at)) - 1]
        run = mix(refine(passage[start], passage[end], 0) + (end - start).astype(np.uint64))
        own = text[heads]
        yield own, start + begin - bounds[own], end + begin - bounds[own], gram[chosen[heads]], run


def _anchor_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["_id", "_row", "start", "end", "gram", "run"]
    for batch in batches:
        for first, _, data, bounds in text_slices(batch.column("_text"), SLICE):
            for text, start, end, gram, run in anchors(data, bounds):
                rows = pa.array(text + first)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("_id").take(rows),
                        batch.column("_row").take(rows),
                        pa.array(start.astype(np.int32)),
                        pa.array(end.astype(np.int32)),
                        pa.array(gram.view(np.int64)),
                        pa.array(run.view(np.int64)),
                    ],
                    names,
                )


def _context_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The text around each anchor that is still to be compared: all bytes of the passages that choose it."""
    for batch in batches:
        rows = []
        names, keys, texts, runs = (batch.column(c).to_pylist() for c in ("_id", "_row", "_text", "runs"))
        for name, key, text, found in zip(names, keys, texts, runs):
            data = text.encode()
            rows += [
                (name, key, x["start"], x["gram"], x["single"], x["crowded"], data[x["start"] : x["end"] + PASSAGE])
                for x in found
                if x["compare"]
            ]
        columns = list(zip(*rows)) or [()] * 7
        kinds = [batch.schema.field("_id").type, pa.int64(), pa.int32(), pa.int64(), pa.bool_(), pa.bool_(), pa.binary()]
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, k) for c, k in zip(columns, kinds)],
            ["_id", "_row", "start", "gram", "single", "crowded", "context"],
        )


def _passages(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, offset and bucket of each passage in the contexts of ``column``."""
    found = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64))]
    for first, _, data, bounds in text_slices(column, SLICE):
        _, passage = passage_buckets(data)
        n = np.diff(bounds) - PASSAGE + 1
        row = np.repeat(np.arange(len(n)), n)
        offset = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        found.append((row + first, offset, passage[bounds[row] + offset]))
    return tuple(np.concatenate(x) for x in zip(*found))


def _spans(batch: pa.RecordBatch, row: np.ndarray, offset: np.ndarray) -> pa.RecordBatch:
    """Runs of neighbouring passages as columns of the document, ``start`` and ``end`` (of passage starts)."""
    new = np.concatenate([[True], (np.diff(row) != 0) | (np.diff(offset) != 1)])[: len(row)]
    heads = np.flatnonzero(new)
    tails = np.append(heads[1:], len(row))[: len(heads)] - 1
    own = pa.array(row[heads])
    starts = batch.column("start").to_numpy()[row[heads]]
    return pa.RecordBatch.from_arrays(
        [
            batch.column("_id").take(own),
            batch.column("_row").take(own),
            pa.array((starts + offset[heads]).astype(np.int32)),
            pa.array((starts + offset[tails]).astype(np.int32)),
        ],
        ["_id", "_row", "start", "end"],
    )


def _compare_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare the contexts of each anchor bucket, which follow each other, and give out the repeated passages."""
    rest = None

    def compare(group: pa.RecordBatch) -> pa.RecordBatch:
        row, offset, passage = _passages(group.column("context"))
        _, which, times = np.unique(passage, return_inverse=True, return_counts=True)
        single = group.column("single").to_numpy(zero_copy_only=False)
        wanted = (times[which] > 1) & single[row]
        return _spans(group, row[wanted], offset[wanted])

    for batch in batches:
        if not batch.num_rows:
            continue
        batch = pa.concat_batches([rest, batch]) if rest is not None else batch
        gram = batch.column("gram").to_numpy()
        whole = int(np.flatnonzero(gram != gram[-1])[-1]) + 1 if gram[0] != gram[-1] else 0
        if whole:
            yield compare(batch.slice(0, whole))
        rest = batch.slice(whole)
    if rest is not None:
        yield compare(rest)


def _part_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut the passages of each context into parts by their distance from the anchor.

    Equal passages are equally far from their anchors, so they lie in parts with the same ``core``, the bytes that
    all passages of a part share.
    """
    for batch in batches:
        anchor = batch.column("gram").to_numpy().view(np.uint64)
        for first, end, data, bounds in text_slices(batch.column("context"), SLICE):
            gram, passage = passage_buckets(data)
            wanted = np.repeat(anchor[first:end], np.diff(bounds))[: len(gram)]
            places = np.flatnonzero(gram == wanted)
            places = places[np.searchsorted(places, bounds[:-1])]
            n = np.diff(bounds) - PASSAGE + 1
            row = np.repeat(np.arange(len(n)), n)
            at = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n - bounds[:-1], n)
            part = (places[row] - at) // WIDTH
            heads = np.flatnonzero(np.concatenate([[True], (np.diff(row) != 0) | (np.diff(part) != 0)]))
            stops = np.append(heads[1:], len(row))
            own, start, last = row[heads], at[heads], at[stops - 1]
            begin = places[own] - part[heads] * WIDTH
            core = gram[begin]
            for step in (*range(GRAM, CORE - GRAM, GRAM), CORE - GRAM):
                core = refine(core, gram[begin + step], 0)
            run = mix(refine(passage[start], passage[last], 0) + (last - start).astype(np.uint64))
            rows = pa.array(own + first)
            shift = batch.column("start").to_numpy()[own + first] - bounds[own]
            yield pa.RecordBatch.from_arrays(
                [
                    *[batch.column(c).take(rows) for c in ("_id", "_row", "single")],
                    pa.array((start + shift).astype(np.int32)),
                    pa.array((last + shift).astype(np.int32)),
                    pa.array(core.view(np.int64)),
                    pa.array(run.view(np.int64)),
                    pa.ListArray.from_arrays(pa.array(np.append(heads, len(row)).astype(np.int32)), pa.array(passage[at].view(np.int64))),
                ],
                ["_id", "_row", "single", "start", "end", "core", "run", "passages"],
            )


def count_crowded(contexts: DataFrame) -> DataFrame:
    """Repeated passages in the ``contexts`` of crowded anchors, counted over the cluster.

    Passages are counted in parts of up to ``WIDTH`` neighbours. Only where equal cores stand in different parts, as
    at the edges of a repeat, are they counted one by one.
    """
    kind = contexts.schema["_id"].dataType.simpleString()
    schema = f"_id {kind}, _row bigint, single boolean, start int, end int, core bigint, run bigint, passages array<bigint>"
    parts = stage(contexts.mapInArrow(_part_rows, schema), "passage-parts")
    one = F.first(F.struct("_id", "_row", "start", "single", "passages")).alias("one")
    kinds = stage(parts.groupBy("core", "run").agg(F.count(F.lit(1)).alias("n"), one), "part-kinds")
    whole = parts.where("single").join(kinds.where("n > 1"), ["core", "run"], "left_semi").select("_id", "_row", "start", "end")
    mixed = kinds.groupBy("core").agg(F.count(F.lit(1)).alias("kinds"), F.min("n").alias("least")).where("kinds > 1 and least = 1")
    passages = kinds.join(mixed, "core", "left_semi").select(
        "one._id", "one._row", "one.start", (F.col("one.single") & (F.col("n") == 1)).alias("open"), F.posexplode("one.passages").alias("at", "passage")
    )
    twice = passages.groupBy("passage").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    at = F.col("start") + F.col("at")
    edges = passages.where("open").join(twice, "passage", "left_semi").select("_id", "_row", at.alias("start"), at.alias("end"))
    return whole.unionByName(edges)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Remove from each text all bytes of the passages that start in its ``spans``."""
    for batch in batches:
        rows = []
        for text, spans in zip(batch.column("_text").to_pylist(), batch.column("spans").to_pylist()):
            data, kept, at, removed, runs = text.encode(), [], 0, 0, 0
            for x in sorted(spans or [], key=lambda x: x["start"]):
                stop = x["end"] + PASSAGE
                if x["start"] > at or not runs:
                    kept.append(data[at : x["start"]])
                    removed, runs, at = removed + stop - x["start"], runs + 1, stop
                elif stop > at:
                    removed, at = removed + stop - at, stop
            rows.append((len(data), removed, runs, b"".join([*kept, data[at:]])))
        columns = list(zip(*rows)) or [()] * 4
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
        yield pa.RecordBatch.from_arrays(
            [batch.column("_id"), *[pa.array(c, k) for c, k in zip(columns, kinds)]],
            ["_id", "n_bytes", "n_removed", "n_spans", "kept"],
        )


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each text without the bytes of any 200-byte string that also starts elsewhere in the corpus.

    Returns one row per input row: the id, ``n_bytes``, ``n_removed``,
    ``n_spans`` (maximal runs removed) and ``kept``, the other bytes. Strings are
    judged on the input as UTF-8 and never span texts; null is empty. Copies of a row repeat each other.

    Runs of passages that choose one anchor are counted first. Runs that occur
    twice are repeats as a whole; runs that are alone with their anchor are done.
    Only the edges of repeats are left, where equal anchors stand in different
    contexts. These are compared passage by passage: anchors with few contexts
    within a task, crowded ones by counting over the cluster.
    """
    ship_package(docs.sparkSession)
    rows = identify(docs, id_col, text_col)
    kind = rows.schema["_id"].dataType.simpleString()
    place = f"_id {kind}, _row bigint, start int"
    with short_lived_stages(docs.sparkSession) as keep:
        found = stage(rows.mapInArrow(_anchor_rows, f"{place}, end int, gram bigint, run bigint"), "passage-runs")
        token = F.xxhash64("_id", "_row", "start")
        runs = found.groupBy("gram", "run").agg(F.count(F.lit(1)).alias("n"), F.min(token).alias("sample"))
        buckets = runs.groupBy("gram").agg(F.sum("n").alias("all"), F.count(F.lit(1)).alias("kinds"), F.min("n").alias("least"))
        shared = stage(runs.join(buckets.where(F.col("all") > 1), "gram").drop("all"), "shared-runs")
        mixed = (F.col("kinds") > 1) & (F.col("least") == 1)
        lists = (
            found.join(shared, ["gram", "run"])
            .where((F.col("n") > 1) | mixed)
            .select(
                "_id",
                "_row",
                F.struct(
                    "start",
                    "end",
                    "gram",
                    (F.col("n") == 1).alias("single"),
                    (F.col("kinds") > CROWD).alias("crowded"),
                    (mixed & (token == F.col("sample"))).alias("compare"),
                ).alias("run"),
            )
            .groupBy("_id", "_row")
            .agg(F.collect_set("run").alias("runs"))
        )
        listed = stage(
            rows.join(lists, same_document(rows, lists), "left").select(rows["_id"], rows["_row"], "_text", "runs"), "listed"
        )
        keep(listed)
    contexts = stage(
        listed.where("runs is not null").dropDuplicates(["_id", "_row"]).mapInArrow(
            _context_rows, f"{place}, gram bigint, single boolean, crowded boolean, context binary"
        ),
        "contexts",
    )
    few = contexts.where("not crowded").repartition("gram").sortWithinPartitions("gram")
    compared = few.mapInArrow(_compare_groups, f"{place}, end int")
    counted = count_crowded(contexts.where("crowded"))
    edges = compared.unionByName(counted).groupBy("_id", "_row").agg(F.collect_list(F.struct("start", "end")).alias("edges"))
    whole = F.transform(F.filter("runs", lambda x: ~x["single"]), lambda x: F.struct(x["start"], x["end"]))
    touched = listed.where("runs is not null")
    cut = touched.join(edges, same_document(touched, edges), "left").select(
        touched["_id"], "_text", F.concat(whole, F.coalesce("edges", F.array().cast("array<struct<start:int,end:int>>"))).alias("spans")
    )
    plain = listed.where("runs is null").select(
        F.col("_id"),
        F.octet_length("_text").cast("long").alias("n_bytes"),
        F.lit(0).cast("long").alias("n_removed"),
        F.lit(0).cast("long").alias("n_spans"),
        F.col("_text").cast("binary").alias("kept"),
    )
    shortened = cut.mapInArrow(_cut, f"_id {kind}, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")
    return plain.unionByName(shortened).withColumnRenamed("_id", id_col)


def repeats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sizes and digests of all documents without the passages that the corpus holds more than once."""
    kept = remove_repeats(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
