"""Token ids of a corpus in compressed blocks that can be read from any position.

Documents are encoded in ascending order of their ids, an end id after each.
A block holds whole documents of one shard and is compressed by Re-Pair: pairs of
neighbouring ids that occur often are replaced by a new symbol, again and again.
The rules of the symbols and the number of ids that each stands for are stored
with the block, so that a range of ids is decoded without the rest.
"""

from __future__ import annotations

import functools
import os
import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from widecol.llm.buffers import BASE, SLICE_BYTES, span_codes
from widecol.llm.tables import identify
from widecol.session import output_dir, read_table, ship_package, shuffles_removed, stage

TOKENIZER = "byte_bpe_50k.json"
END_ID = 2
#: Ids after which a block is closed.
BLOCK_IDS = 1 << 20
#: A pair is replaced if it occurs this often in its block; rounds end when they shorten it by less than 1 in 100.
#: A rule takes 16 bytes and saves 3 wherever it is used, so it pays from the sixth time on.
MIN_COUNT = 6
#: Different pieces of text after which a worker forgets all but those of the texts at hand.
KNOWN_PIECES = 1 << 20
#: New pieces that are encoded as one text.
JOINED = 100
#: Bits of the slots by which known pieces of text are found, and pairs in a block.
PIECE_BITS = 23
PAIR_BITS = 19
_bytes = np.arange(256)
#: Bytes of ASCII letters, ASCII white space, other visible ASCII characters with the letters, and the
#: first bytes of characters that are certainly no white space.
LETTER = ((_bytes | 32) >= 97) & ((_bytes | 32) <= 122) & (_bytes < 128)
SPACE = (_bytes == 32) | ((_bytes >= 9) & (_bytes <= 13))
VISIBLE = (_bytes > 32) & (_bytes < 127)
SOLID = VISIBLE | ((_bytes >= 0xC3) & ~np.isin(_bytes, [0xE1, 0xE2, 0xE3]))
#: What a byte is to the next one and to the one before it. A bit that both have says that a letter ends (1),
#: that white space follows a visible character (2), or that a blank (4) or a line end (8) stands before a character.
BEFORE = (LETTER * 1 + VISIBLE * 2 + (_bytes == 32) * 4 + (_bytes == 10) * 8).astype(np.uint8)
AFTER = ((~LETTER & (_bytes < 128)) * 1 + SPACE * 2 + SOLID * 12).astype(np.uint8)


def piece_starts(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Where texts can be cut so that their pieces, encoded alone, give the tokens of the whole.

    The tokenizer first splits a text into words with the blank before them,
    numbers, punctuation and white space. Of these places, those are taken that
    neighbouring bytes prove.
    """
    cut = np.zeros(len(data) + 1, dtype=bool)
    before = BEFORE[data[:-1]]
    met = before & AFTER[data[1:]]
    cut[1:-1] = met & 3
    cut[:-2] |= (met & 4) > 0
    # A single line end between characters that are no white space.
    cut[2:-1] |= ((before[:-1] & 2) > 0) & (met[1:] >= 8)
    cut[bounds] = True
    return np.flatnonzero(cut[:-1])


class Encoder:
    """Encodes texts as the tokenizer does, but each different piece of them once.

    Pieces are known by a 64-bit code; their ids lie one after the other in one array.
    The first bits of a code are the slot that tells where it is kept. Of codes with
    one slot the latest is known, and the others are encoded again when they return.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        vocabulary = self.tokenizer.get_vocab()
        #: Whether a token begins with a blank, which byte-level vocabularies write as Ġ.
        self.opens = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.opens[[i for token, i in vocabulary.items() if token.startswith("Ġ")]] = True
        self._forget()

    def _forget(self) -> None:
        # The first place stands for empty slots.
        self.codes, self.starts, self.sizes = np.zeros(1, np.uint64), np.zeros(1, np.int64), np.zeros(1, np.int64)
        self.places = np.zeros(1 << PIECE_BITS, dtype=np.int32)
        self.ids = np.empty(0, np.uint32)

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, dtype=np.uint32) for x in found]

    def _encode_pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all ``pieces`` in a row, and how many each has.

        Pieces with a blank only at their start are joined, encoded together and
        told apart by the tokens that begin with a blank.
        """
        plain = np.array([p[0] == " " and p.rfind(" ") == 0 and not p[-1].isspace() for p in pieces], dtype=bool)
        order, sizes, ids = [], [], []
        joined = np.flatnonzero(plain)
        groups = [joined[at : at + JOINED] for at in range(0, len(joined), JOINED)]
        for group, found in zip(groups, self._encode(["".join([pieces[i] for i in group]) for group in groups])):
            starts = np.flatnonzero(self.opens[found])
            if len(starts) == len(group):
                order.append(group)
                sizes.append(np.diff(starts, append=len(found)))
                ids.append(found)
            else:
                plain[group] = False
        alone = np.flatnonzero(~plain)
        found = self._encode([pieces[i] for i in alone])
        order, sizes = np.concatenate([*order, alone]), np.concatenate([*sizes, [len(x) for x in found]]).astype(np.int64)
        starts = np.cumsum(sizes) - sizes
        back = np.argsort(order)
        return _gather(np.concatenate([*ids, *found]), starts[back], sizes[back]), sizes[back]

    def _learn(self, codes: np.ndarray, pieces: list[str]) -> None:
        """Remember the ids of new ``pieces`` with these ``codes``, behind all others."""
        ids, sizes = self._encode_pieces(pieces)
        self.places[slots(codes, PIECE_BITS)] = len(self.codes) + np.arange(len(codes))
        self.codes = np.concatenate([self.codes, codes])
        self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(sizes) - sizes])
        self.sizes = np.concatenate([self.sizes, sizes])
        self.ids = np.concatenate([self.ids, ids])

    def __call__(self, texts: list[str]) -> list[np.ndarray]:
        # Added tokens are found before a text is split, so texts that hold one are encoded whole.
        whole = [i for i, text in enumerate(texts) if any(token in text for token in self.added)]
        encoded = [text.encode() for text in texts]
        for i in whole:
            encoded[i] = b""
        text = b"".join(encoded)
        bounds = np.cumsum([0, *map(len, encoded)])
        data = np.frombuffer(text, np.uint8)
        counts, ids = np.zeros(len(texts), dtype=np.int64), np.empty(0, np.uint32)
        if len(data):
            starts = piece_starts(data, bounds)
            ends = np.append(starts[1:], len(data))
            codes = span_codes(data, starts, ends)
            if len(self.codes) > KNOWN_PIECES:
                self._forget()
            at = self.places[slots(codes, PIECE_BITS)]
            new = np.flatnonzero(self.codes[at] != codes)
            if len(new):
                kinds, first, which = np.unique(codes[new], return_index=True, return_inverse=True)
                at[new] = len(self.codes) + which
                places = zip(starts[new[first]].tolist(), ends[new[first]].tolist())
                self._learn(kinds, [text[a:b].decode() for a, b in places])
            sizes = self.sizes[at]
            ids = _gather(self.ids, self.starts[at], sizes)
            counts = np.diff(np.concatenate([[0], np.cumsum(sizes)])[np.searchsorted(starts, bounds)])
        stops = np.cumsum(counts)
        parts = np.split(np.insert(ids, stops, END_ID), (stops + np.arange(1, len(texts) + 1))[:-1])
        for i, own in zip(whole, self._encode([texts[i] for i in whole])):
            parts[i] = np.append(own, np.uint32(END_ID))
        return parts


def slots(codes: np.ndarray, bits: int) -> np.ndarray:
    """The first ``bits`` of each of ``codes``."""
    return codes >> np.uint64(64 - bits)


def _gather(ids: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The stretches of ``ids`` from each of ``starts``, in a row."""
    return ids[np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())]


@functools.cache
def encoder(path: str) -> Encoder:
    """The encoder of this worker, which later tasks use again."""
    return Encoder(path)


def compress(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Symbols for ``ids``, the rules (two symbols each), and the number of ids behind each rule.

    Symbols from ``base`` = largest id + 1 on are rules, in order.
    """
    symbols = ids.astype(np.uint64)
    base = int(ids.max()) + 1 if len(ids) else 0
    rules = np.empty((0, 2), dtype=np.uint32)
    sizes = np.ones(base, dtype=np.int64)
    places = np.zeros(1 << PAIR_BITS, dtype=np.int32)
    while len(symbols) > 1:
        pairs = (symbols[:-1] << np.uint64(32)) | symbols[1:]
        kinds, counts = np.unique(pairs, return_counts=True)
        kinds = kinds[counts >= MIN_COUNT]
        if not len(kinds):
            break
        # Of pairs with one slot the last is replaced now, the others in a later round.
        places[slots(kinds * np.uint64(BASE), PAIR_BITS)] = np.arange(len(kinds))
        which = places[slots(pairs * np.uint64(BASE), PAIR_BITS)]
        at = np.flatnonzero(kinds[np.minimum(which, len(kinds) - 1)] == pairs)
        # Of pairs that overlap, every other one is replaced.
        opening = np.concatenate([[True], np.diff(at) > 1])
        run = np.maximum.accumulate(np.where(opening, np.arange(len(at)), 0))
        at = at[(np.arange(len(at)) - run) % 2 == 0]
        which = which[at]
        used = np.bincount(which, minlength=len(kinds)) > 0
        number = (np.cumsum(used) - 1)[which]
        new = np.stack([kinds[used] >> np.uint64(32), kinds[used] & np.uint64(0xFFFFFFFF)], axis=1)
        before = len(symbols)
        symbols[at] = len(sizes) + number.astype(np.uint64)
        symbols = np.delete(symbols, at + 1)
        rules = np.concatenate([rules, new.astype(np.uint32)])
        sizes = np.concatenate([sizes, sizes[new].sum(axis=1)])
        if len(symbols) > 0.99 * before:
            break
    return symbols.astype(np.uint32), rules, sizes[base:]


def expand(symbols: np.ndarray, rules: np.ndarray, base: int) -> np.ndarray:
    """The ids behind ``symbols``."""
    while len(rules) and len(symbols) and symbols.max() >= base:
        rule = symbols >= base
        at = np.cumsum(rule + 1) - 1
        opened = np.empty(at[-1] + 1, dtype=np.uint32)
        pair = rules[np.where(rule, symbols - base, 0)]
        opened[at] = np.where(rule, pair[:, 1], symbols)
        opened[at[rule] - 1] = pair[rule, 0]
        symbols = opened
    return symbols


def decode_range(block: dict, start: int, stop: int) -> np.ndarray:
    """Ids ``start`` to ``stop`` (exclusive) of a stored ``block``, opening only the symbols that hold them."""
    packed = np.frombuffer(block["symbols"], np.uint8).reshape(-1, 3)
    symbols = np.pad(packed, ((0, 0), (0, 1))).view(np.uint32).ravel()
    rules = np.frombuffer(block["rules"], np.uint32).reshape(-1, 2)
    base = block["base"]
    if start > 0 or stop < block["n_ids"]:
        sizes = np.frombuffer(block["rule_sizes"], np.int64)
        own = np.ones(len(symbols), dtype=np.int64)
        own[symbols >= base] = sizes[symbols[symbols >= base] - base]
        ends = np.cumsum(own)
        first, last = np.searchsorted(ends, start, "right"), np.searchsorted(ends, stop, "left") + 1
        skipped = int(ends[first - 1]) if first else 0
        return expand(symbols[first:last], rules, base)[start - skipped : stop - skipped]
    # Each rule is opened once, and its ids are copied to wherever it stands.
    sizes = np.frombuffer(block["rule_sizes"], np.int64)
    opened = expand(np.arange(base, base + len(rules), dtype=np.uint32), rules, base)
    ids = np.concatenate([np.arange(base, dtype=np.uint32), opened])
    sizes = np.concatenate([np.ones(base, dtype=np.int64), sizes])
    return _gather(ids, (np.cumsum(sizes) - sizes)[symbols], sizes[symbols])


def _blocks(batches: Iterator[pa.RecordBatch], tokenizer: str) -> Iterator[pa.RecordBatch]:
    """Encode the documents of one shard, in order, and give them out in compressed blocks."""
    encode, shard, number, before = encoder(tokenizer), TaskContext.get().partitionId(), 0, 0
    docs, ids, total, id_type = [], [], 0, None

    def block() -> pa.RecordBatch:
        stream = np.concatenate(ids)
        symbols, rules, sizes = compress(stream)
        if int(symbols.max()) >= 1 << 24:
            raise ValueError("a single text needs more symbols than three bytes can tell apart")
        row = {
            "shard": pa.array([shard], pa.int32()),
            "block": pa.array([number], pa.int32()),
            "before": pa.array([before], pa.int64()),
            "n_ids": pa.array([len(stream)], pa.int64()),
            "base": pa.array([int(stream.max()) + 1], pa.int32()),
            "symbols": pa.array([symbols.view(np.uint8).reshape(-1, 4)[:, :3].tobytes()], pa.binary()),
            "rules": pa.array([rules.tobytes()], pa.binary()),
            "rule_sizes": pa.array([sizes.tobytes()], pa.binary()),
            "sizes": pa.array([[len(x) for x in ids]], pa.list_(pa.int64())),
            "docs": pa.array([docs], pa.list_(id_type)),
        }
        return pa.RecordBatch.from_arrays(list(row.values()), list(row))

    for batch in batches:
        id_type = batch.schema.field("_id").type
        names, texts, first = batch.column("_id").to_pylist(), batch.column("_text").to_pylist(), 0
        while first < len(texts):
            end, size = first, 0
            while end < len(texts) and (end == first or size + len(texts[end]) <= SLICE_BYTES):
                size += len(texts[end])
                end += 1
            for i, own in enumerate(encode(texts[first:end]), first):
                docs.append(names[i])
                ids.append(own)
                total += len(own)
                if total >= BLOCK_IDS:
                    yield block()
                    docs, ids, total, number, before = [], [], 0, number + 1, before + total
            first = end
    if docs:
        yield block()


def write_tokens(docs: DataFrame, path: str, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Write the ids of all texts to ``path``, a Parquet table of one block a row.

    ``tokenizer`` is a tokenizer file that every worker can read. Shards are
    ranges of document ids, so shards, blocks and documents are in ascending
    order, null ids first. Null texts are empty and have just the end id.
    """
    ship_package(docs.sparkSession)
    rows = identify(docs, id_col, text_col)
    kind = rows.schema["_id"].dataType.simpleString()
    schema = (
        "shard int, block int, before bigint, n_ids bigint, base int, symbols binary, rules binary, rule_sizes binary, "
        f"sizes array<bigint>, docs array<{kind}>"
    )
    ordered = rows.repartitionByRange("_id").sortWithinPartitions("_id", "_row").select("_id", "_text")
    with shuffles_removed(docs.sparkSession):
        ordered.mapInArrow(partial(_blocks, tokenizer=tokenizer), schema).write.parquet(path)


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in batch.to_pylist():
            ids = decode_range(block, 0, block["n_ids"])
            ends = np.cumsum(block["sizes"])
            starts = ends - block["sizes"]
            sums = [zlib.crc32(ids[a:b].tobytes()) for a, b in zip(starts, ends)]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(block["docs"], batch.schema.field("docs").type.value_type),
                    pa.array(starts + block["before"], pa.int64()),
                    pa.array(block["sizes"], pa.int64()),
                    pa.array(sums, pa.int64()),
                ],
                ["doc_id", "start", "n_tokens", "ids_crc32"],
            )


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` in the whole corpus, ``n_tokens`` and a checksum of the ids of each document in ``path``.

    Blocks know their place in their shard, so only one number for each shard
    has to meet them and they need not be shuffled.
    """
    ship_package(spark)
    blocks = spark.read.parquet(path)
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = blocks.groupBy("shard").agg(F.sum("n_ids").alias("_own"))
    starts = stage(shards.select("shard", F.coalesce(F.sum("_own").over(earlier), F.lit(0)).alias("_start")), "shard-starts")
    placed = blocks.join(starts, "shard").withColumn("before", F.col("before") + F.col("_start"))
    kind = blocks.schema["docs"].dataType.elementType.simpleString()
    return placed.mapInArrow(
        _documents, f"doc_id {kind}, start bigint, n_tokens bigint, ids_crc32 bigint"
    )


def tokens_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and store all documents, then read them back with their places and checksums."""
    return store_tokens(read_table(spark, data_dir, "documents"))


def store_tokens(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Write ``docs`` as token files to the shared folder and list what the files hold.

    ``tokenizer_dir`` defaults to the environment variable TOKENIZER_DIR.
    """
    path = output_dir(docs.sparkSession, "tokens")
    write_tokens(docs, path, os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER))
    return read_documents(docs.sparkSession, path)
