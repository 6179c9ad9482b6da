"""Removal of lines that many documents share, such as licences and menus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from widecol.llm.tables import BLANKS, identify, lower_ascii, same_document
from widecol.session import read_table, stage


def drop_common_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_docs: int = 5, min_length: int = 40
) -> DataFrame:
    """Drop each line whose key is found in at least ``min_docs`` documents.

    A line's key is the line without white space at both ends, A-Z in lower
    case. Keys below ``min_length`` code points never count. The document with
    the largest id among those that hold a key keeps its lines.

    Returns one row per input row: the id, ``n_lines`` (before), ``n_dropped``
    and ``text`` (the other lines, joined by line feeds). A null or empty text
    is one empty line. Copies of a row count as one document; rows without an
    id count towards no key, though they lose the lines that others share.

    Only fingerprints of long lines are shuffled to find the shared ones; texts
    are shuffled once, to meet the positions of the lines they lose.
    """
    rows = identify(docs, id_col, text_col).withColumn("_lines", F.split("_text", "\n", -1))

    def fingerprint(line, pos):
        key = lower_ascii(F.btrim(line, F.lit(BLANKS)))
        long_enough = F.length(key) >= min_length
        return F.when(
            long_enough,
            F.struct(pos.alias("pos"), F.xxhash64(key).alias("h1"), F.xxhash64(F.lit(1), key).alias("h2")),
        )

    keys = stage(
        rows.select("_id", "_row", F.explode(F.transform("_lines", fingerprint)).alias("k"))
        .where(F.col("k").isNotNull())
        .select("_id", "_row", "k.*"),
        "line-keys",
    )
    common = (
        keys.groupBy("h1", "h2")
        .agg(F.countDistinct("_id").alias("n"), F.max("_id").alias("keeper"))
        .where(F.col("n") >= min_docs)
        .drop("n")
    )
    lost = (
        keys.join(common, ["h1", "h2"])
        .where(~F.col("_id").eqNullSafe(F.col("keeper")))
        .groupBy("_id", "_row")
        .agg(F.collect_set("pos").alias("lost"))
    )
    joined = rows.join(lost, same_document(rows, lost), "left").select(rows["_id"], "_lines", "lost")
    every = F.sequence(F.lit(0), F.size("_lines") - 1)
    kept = F.when(F.col("lost").isNull(), F.col("_lines")).otherwise(
        F.transform(F.array_except(every, "lost"), lambda i: F.get(F.col("_lines"), i))
    )
    return joined.select(
        F.col("_id").alias(id_col),
        F.size("_lines").cast("long").alias("n_lines"),
        F.coalesce(F.size("lost"), F.lit(0)).cast("long").alias("n_dropped"),
        F.array_join(kept, "\n").alias("text"),
    )


def common_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the lines that five or more of them share, as a digest of what is left."""
    kept = drop_common_lines(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
