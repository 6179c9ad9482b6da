"""Short codes for vectors: each part of a vector becomes the number of its nearest codebook entry.

Codebooks are trained with ball k-means. The parts that an entry holds lie in a
ball around it. Only entries whose distance is at most twice the ball's radius
can take a part away. Parts nearer to their entry than half the way to the next
one form the stable core and keep their entry. The rest lies in rings: a part is
compared with just those entries that are at most twice as far from its own
entry as the part is. All distances are squared whole numbers, so results are
exact.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from widecol.session import read_table, ship_package, stage

#: Components are kept as whole multiples of 1/256, up to this many either way.
SCALE = 256
LARGEST = 1 << 26


def nearest(parts: np.ndarray, book: np.ndarray, own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each part and its squared distance, ties to the lower number.

    ``parts`` is (rows, positions, width), ``book`` (positions, entries, width)
    and ``own`` the entries (rows, positions) that the parts are held by.
    """
    rows, positions, width = parts.shape
    entries = book.shape[1]
    flat = parts.reshape(-1, width)
    centres = book.reshape(-1, width)
    held = (own + np.arange(positions) * entries).reshape(-1)
    distance = np.square(flat - centres[held]).sum(1)
    between = np.square(book[:, :, None] - book[:, None]).sum(3)
    between[:, np.arange(entries), np.arange(entries)] = -1
    near = np.argsort(between, axis=2, kind="stable")
    gaps = np.take_along_axis(between, near, 2).reshape(-1, entries)
    near = near.reshape(-1, entries)
    radius = np.zeros(len(centres), np.int64)
    np.maximum.at(radius, held, distance)
    neighbours = (gaps <= 4 * radius[:, None]).sum(1)
    best, least = own.reshape(-1).copy(), distance.copy()
    at = np.arange(len(flat))
    for rank in range(1, int(neighbours.max(initial=0))):
        at = at[neighbours[held[at]] > rank]
        at = at[gaps[held[at], rank] <= 4 * distance[at]]
        if not len(at):
            break
        entry = near[held[at], rank]
        found = np.square(flat[at] - centres[held[at] // entries * entries + entry]).sum(1)
        closer = (found < least[at]) | ((found == least[at]) & (entry < best[at]))
        best[at[closer]], least[at[closer]] = entry[closer], found[closer]
    return best.reshape(rows, positions), least.reshape(rows, positions)


def _matrix(column: pa.Array, positions: int) -> np.ndarray:
    values = column.flatten().to_numpy().astype(np.int64)
    return values.reshape(len(column), positions, -1)


def _assign(batches: Iterator[pa.RecordBatch], book: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Renew the columns ``_codes`` (one byte a part) and ``_error``."""
    positions = len(book)
    for batch in batches:
        parts = _matrix(batch.column("_parts"), positions)
        old = np.frombuffer(b"".join(batch.column("_codes").to_pylist()), np.uint8).reshape(len(parts), positions)
        codes, error = nearest(parts, book, old.astype(np.int64))
        made = {
            "_codes": pa.array([row.tobytes() for row in codes.astype(np.uint8)], pa.binary()),
            "_error": pa.array(error.sum(1), pa.int64()),
        }
        names = batch.schema.names
        yield pa.RecordBatch.from_arrays([made.get(n, batch.column(n)) for n in names], names)


def _sums(batches: Iterator[pa.RecordBatch], positions: int, entries: int) -> Iterator[pa.RecordBatch]:
    """How many parts each entry holds in a batch, and their component sums."""
    for batch in batches:
        parts = _matrix(batch.column("_parts"), positions)
        codes = np.frombuffer(b"".join(batch.column("_codes").to_pylist()), np.uint8).reshape(len(parts), positions)
        place = (codes.astype(np.int64) + np.arange(positions) * entries).reshape(-1)
        used, number, count = np.unique(place, return_inverse=True, return_counts=True)
        sums = np.zeros((len(used), parts.shape[2]), np.int64)
        np.add.at(sums, number, parts.reshape(len(place), -1))
        yield pa.RecordBatch.from_arrays(
            [pa.array(used, pa.int32()), pa.array(count, pa.int64()), pa.array(list(sums), pa.list_(pa.int64()))],
            ["place", "n", "sums"],
        )


def _means(rows: DataFrame, book: np.ndarray) -> np.ndarray:
    """The codebooks with every used entry moved to the mean of its parts, rounded down."""
    positions, entries, width = book.shape
    moved = book.copy()
    totals = (
        rows.mapInArrow(partial(_sums, positions=positions, entries=entries), "place int, n long, sums array<long>")
        .groupBy("place")
        .agg(F.sum("n"), *[F.sum(F.get("sums", F.lit(i)).cast("decimal(38,0)")) for i in range(width)])
    )
    for place, n, *sums in totals.toLocalIterator():
        moved[divmod(place, entries)] = [int(s) // n for s in sums]
    return moved


def compress_vectors(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    positions: int = 16,
    entries: int = 64,
    rounds: int = 2,
) -> tuple[DataFrame, np.ndarray]:
    """Codes for all vectors, and the codebooks (positions, entries, width) that turn them back.

    The result holds the columns of ``vectors`` as the struct ``row``, ``codes``
    (binary, one byte a part) and ``error``, the squared distance between the
    vector and what its codes stand for, in units of 1/256. Rows are left out if
    their vector is null or empty or has null or non-finite components. Vectors that differ
    in length from the first one (by id) get null codes. Components beyond
    ``LARGEST`` / 256 count as that. A length that ``positions`` does not divide
    is an error.

    Codebooks start as the parts of the ``entries`` (at most 256) vectors with
    the smallest ids and move to the mean of their parts ``rounds`` times. Only
    codebooks and their sums reach the driver: positions x entries rows.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    vector = F.col(vector_col).cast("array<double>")
    usable = F.coalesce((F.size(vector) > 0) & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))
    scaled = F.transform(vector, lambda x: F.greatest(F.least(F.floor(x * SCALE), F.lit(LARGEST)), F.lit(-LARGEST)).cast("int"))
    rows = vectors.where(usable).select(F.struct(*vectors.columns).alias("row"), F.col(id_col).alias("_id"), scaled.alias("_parts"))
    first = [r[0] for r in rows.orderBy(F.asc_nulls_last("_id"), "_parts").select("_parts").limit(1).collect()]
    length = len(first[0]) if first else positions
    if length % positions:
        raise ValueError(f"vectors of length {length} cannot be cut into {positions} equal parts")
    fits = rows.where(F.size("_parts") == length)
    seeds = [r[0] for r in fits.orderBy(F.asc_nulls_last("_id"), "_parts").select("_parts").limit(entries).collect()]
    book = np.array(seeds or [[0] * length], np.int64).reshape(-1, positions, length // positions).transpose(1, 0, 2)
    state = fits.drop("_id").withColumns({"_codes": F.lit(bytes(positions)), "_error": F.lit(0).cast("long")})
    for _ in range(rounds):
        state = stage(state.mapInArrow(partial(_assign, book=book), state.schema), "vector-codes")
        book = _means(state, book)
    coded = state.mapInArrow(partial(_assign, book=book), state.schema)
    other = rows.where(F.size("_parts") != length).select("row", F.lit(None).cast("binary").alias("codes"), F.lit(None).cast("long").alias("error"))
    return coded.select("row", F.col("_codes").alias("codes"), F.col("_error").alias("error")).unionByName(other), book


def restore_vectors(coded: DataFrame, book: np.ndarray) -> DataFrame:
    """``coded`` with ``vector``, the vector that ``codes`` stand for."""
    entries = F.lit(book.reshape(len(book), book.shape[1], -1).tolist())
    parts = F.transform(
        F.sequence(F.lit(1), F.lit(len(book))),
        lambda i: F.get(F.element_at(entries, i), F.conv(F.hex(F.substring(F.col("codes"), i, F.lit(1))), 16, 10).cast("int")),
    )
    return coded.withColumn("vector", F.when(F.col("codes").isNotNull(), F.transform(F.flatten(parts), lambda x: x / SCALE)))


def vector_codes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable embedding as sixteen one-byte codes, with its error and that of all embeddings of its label."""
    coded, book = compress_vectors(read_table(spark, data_dir, "embeddings").select("vec_id", "embedding", "label"))
    rows = stage(
        coded.select("row.vec_id", F.lower(F.hex("codes")).alias("code"), "error", F.col("row.label").alias("_label")), "coded-vectors"
    )
    sums = rows.groupBy(F.col("_label").alias("_group")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, book.reshape(-1).tolist())).encode()).hexdigest()
    return rows.join(sums, F.col("_label").eqNullSafe(F.col("_group")), "left").select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
