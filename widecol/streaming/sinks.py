"""Exactly-once outputs for micro-batch streams, in a number of folders that stays small.

Each micro-batch overwrites a folder of its own. After a crash Spark replays the
last uncommitted batch with the same id and the same input offsets, so the
replay replaces any partial output instead of adding to it. Progress (source
offsets and operator state) lives in the query's checkpoint folder.

The folders are slots that are used in turn, like the digits of a counter. Level
0 has a slot for each of ``FAN`` batches. When all of them are full, their rows
are merged into one slot of level 1, and so on. The next batches then overwrite
the slots of level 0. Which slots are in use follows from the id of the last
finished batch, which is stored beside the folder. A row is thus written once
for each level, and a million batches take no more than 60 folders.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from widecol.session import task_count

DEFAULT_TRIGGER = {"processingTime": "1 second"}


#: Batches, or merged slots, that are merged into one of the next level.
FAN = 10


def _slot(folder: str, level: int, number: int) -> str:
    return f"{folder}/level={level}/slot={number % FAN}"


def _finished(folder: str, batch_id: int) -> str:
    """Where the id of a finished batch is kept. Two places in turn: one is whole while the other is written."""
    return f"{folder}_finished/slot={batch_id % 2}"


def write_batch(df: DataFrame, folder: str, batch_id: int) -> None:
    """Write the rows of one micro-batch; doing so again changes nothing. Batches must come in order."""
    spark = df.sparkSession
    rows = df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
    rows.write.mode("overwrite").parquet(_slot(folder, 0, batch_id))
    level, done = 0, batch_id + 1
    while done % FAN == 0:
        full = spark.read.schema(rows.schema).parquet(*[_slot(folder, level, i) for i in range(FAN)])
        level, done = level + 1, done // FAN
        full.coalesce(task_count(full)).write.mode("overwrite").parquet(_slot(folder, level, done - 1))
    spark.range(batch_id, batch_id + 1, 1, 1).write.mode("overwrite").parquet(_finished(folder, batch_id))


def write_text_batch(df: DataFrame, folder: str, batch_id: int) -> None:
    """Write one micro-batch's lines to a text folder of its own, for readers that take the whole folder as text."""
    df.write.mode("overwrite").text(f"{folder}/batch_id={batch_id}")


def start(
    writer: DataStreamWriter,
    checkpoint: str,
    trigger: dict | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Start a query with its checkpoint and trigger (one-second micro-batches by default)."""
    w = writer.option("checkpointLocation", checkpoint).trigger(**(trigger or DEFAULT_TRIGGER))
    if name:
        w = w.queryName(name)
    return w.start()


def foreach_batch(stream: DataFrame, handler: Callable[[DataFrame, int], None], output_mode: str = "append") -> DataStreamWriter:
    """A writer that hands each micro-batch (cached while handled) to ``handler``."""

    def run(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            handler(batch, batch_id)
        finally:
            batch.unpersist()

    return stream.writeStream.outputMode(output_mode).foreachBatch(run)


def _read_if_present(spark: SparkSession, schema: str, path: str) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def read_batches(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """All rows of finished batches that ``write_batch`` wrote to ``folder``, with their ``batch_id``."""
    schema = f"{schema}, batch_id bigint"
    last = _read_if_present(spark, "id bigint", f"{folder}_finished/slot=*").agg(F.max("id")).first()[0]
    done, level, slots = 0 if last is None else last + 1, 0, []
    while done:
        slots += [_slot(folder, level, i) for i in range(done % FAN)]
        level, done = level + 1, done // FAN
    return spark.read.schema(schema).parquet(*slots) if slots else spark.createDataFrame([], schema)


def write_once(df: DataFrame, folder: str) -> None:
    """Write ``df`` to ``folder`` unless that has been completed before; a write that was broken off is done again."""
    spark, mark = df.sparkSession, f"{folder}_finished"
    if _read_if_present(spark, "id bigint", mark).isEmpty():
        df.write.mode("overwrite").parquet(folder)
        spark.range(0, 1, 1, 1).write.mode("overwrite").parquet(mark)


def latest_by_key(updates: DataFrame, keys: list[str]) -> DataFrame:
    """Running-aggregate updates reduced to the last value per key (greatest ``batch_id``)."""
    values = [c for c in updates.columns if c not in (*keys, "batch_id")]
    last = updates.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("_v"))
    return last.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def file_stream(
    spark: SparkSession, path: str, schema: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Parquet files landing in ``path`` as a stream (each new file read once)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)
