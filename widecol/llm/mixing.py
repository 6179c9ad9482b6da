"""Mixing of sources to target weights by temperature.

A source that holds a share p of all tokens gets a weight proportional to
p**a. With a = 1 sources keep their natural shares, with a = 0 all weigh the
same. The exponent is found by bisection, so that the mix reaches a target
entropy or the smallest sources are not repeated more than a given number of
times. The weights become token budgets, and each source fills its budget with
whole passes over its documents and one partial pass, in a fixed random order.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from widecol.session import read_table, stage

#: Exponents tried in each pass over the source totals: four halvings at once.
PROBES = 15
PASSES = 8


def find_exponent(totals: DataFrame, max_repeats: float, target_entropy: float | None = None) -> float:
    """The smallest exponent in [0, 1] that keeps to both limits.

    ``totals`` has ``tokens`` (positive) per source. The largest source is read
    once, so a source of share p is read (p_max / p) ** (1 - a) times; that must
    not exceed ``max_repeats``. ``target_entropy`` (nats) is the highest
    entropy wanted; None sets no target.
    """
    whole = totals.agg(F.sum("tokens").alias("n"), F.max("tokens").alias("most"), F.min("tokens").alias("least")).first()
    if not whole["n"]:
        return 1.0
    share = F.col("tokens") / F.lit(float(whole["n"]))
    low, high = 0.0, 1.0

    def fits(a: float, norm: float, weighted: float) -> bool:
        entropy = math.log(norm) - a * weighted / norm
        repeats = (whole["most"] / whole["least"]) ** (1 - a)
        return repeats <= max_repeats and (target_entropy is None or entropy <= target_entropy)

    for _ in range(PASSES):
        tried = [low + (high - low) * i / (PROBES + 1) for i in range(PROBES + 1)]
        sums = totals.agg(
            *[F.sum(F.pow(share, F.lit(a))).alias(f"z{i}") for i, a in enumerate(tried)],
            *[F.sum(F.pow(share, F.lit(a)) * F.log(share)).alias(f"l{i}") for i, a in enumerate(tried)],
        ).first()
        good = [i for i, a in enumerate(tried) if fits(a, sums[f"z{i}"], sums[f"l{i}"])]
        if good and good[0] == 0:
            return low
        first = good[0] if good else PROBES + 1
        low, high = tried[first - 1], tried[first] if good else high
    return high


def plan_mix(
    docs: DataFrame,
    max_repeats: float = 2.0,
    target_entropy: float | None = None,
    block_tokens: int = 100_000,
    seed: int = 0,
) -> DataFrame:
    """Rows of ``docs`` as often as the mix reads them.

    ``docs`` has ``_source`` (null is a source of its own), ``_tokens``, and a
    fingerprint ``_row``; every other column is carried along. Adds ``weight``
    of the source, ``pass`` (from 0) and ``position`` from 0 to 1: reading in
    order of position gives each stretch of the mix the target weights.

    The largest source is read once, so every document with a token occurs at
    least once, and so does one without. Each source is dealt into blocks of
    about ``block_tokens`` by a hash of seed, pass and row. In the last,
    partial pass each block gives documents in hash order up to its part of the
    budget, to the nearest document. No source is gathered in one task.
    """
    source = F.coalesce(F.col("_source").cast("string"), F.lit(""))
    named = docs.withColumn("_source", source)
    totals = stage(
        named.groupBy("_source").agg(F.sum("_tokens").alias("tokens")).where(F.col("tokens") > 0), "source-totals"
    )
    exponent = find_exponent(totals, max_repeats, target_entropy)
    whole = totals.agg(F.max("tokens").alias("most"), F.sum("tokens").alias("n")).first()
    most, n = float(whole["most"] or 1), float(whole["n"] or 1)
    norm = totals.agg(F.sum(F.pow(F.col("tokens") / n, F.lit(exponent))).alias("z")).first()["z"] or 1.0
    weights = stage(
        totals.select(
            F.col("_source").alias("_name"),
            (F.pow(F.col("tokens") / n, F.lit(exponent)) / norm).alias("weight"),
            F.pow(most / F.col("tokens"), F.lit(1 - exponent)).alias("_passes"),
            F.ceil(F.col("tokens") / block_tokens).alias("_blocks"),
        ),
        "source-weights",
    )
    passes = F.coalesce(F.col("_passes"), F.lit(1.0))
    last = F.greatest(F.ceil(passes - 1e-9), F.lit(1)).cast("int") - 1
    dealt = (
        named.join(weights, F.col("_source") == F.col("_name"), "left")
        .withColumn("pass", F.explode(F.sequence(F.lit(0), last)))
        .withColumn("_deal", F.xxhash64(F.lit(seed), "pass", "_row"))
        .withColumn("_blocks", F.coalesce("_blocks", F.lit(1)))
        .withColumn("_block", F.pmod("_deal", F.col("_blocks")))
        .withColumn("_share", F.least(passes - F.col("pass"), F.lit(1.0)))
    )
    block = Window.partitionBy("_source", "pass", "_block")
    tokens = F.greatest(F.col("_tokens"), F.lit(0))
    run = F.sum(tokens).over(block.orderBy("_deal", "_row").rowsBetween(Window.unboundedPreceding, 0))
    placed = dealt.withColumn("_size", F.sum(tokens).over(block)).withColumn("_middle", run - tokens / 2)
    part = F.col("_middle") / F.greatest(F.col("_size"), F.lit(1))
    position = (F.col("pass") + (F.col("_block") + part) / F.col("_blocks")) / passes
    return (
        placed.where((F.col("_share") >= 1) | (F.col("_middle") <= F.col("_share") * F.col("_size")))
        .withColumn("position", position)
        .drop("_name", "_passes", "_blocks", "_block", "_deal", "_share", "_size", "_middle")
    )


def count_words(text):
    """Words of ``text`` by its changes from white space to anything else."""
    return F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+"))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text", **limits) -> DataFrame:
    """Which documents the mix reads, and when: id, source, ``n_tokens``, ``weight``, ``pass``, ``position``.

    Tokens are words; a null text has none. See ``plan_mix`` for the limits.
    Only ids and counts are shuffled. Copies of a row are read as often as each other.
    """
    named = docs.withColumn("_source", F.col(source_col))
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    sized = stage(
        named.select(
            F.col(id_col).alias("_id"),
            "_source",
            count_words(text).cast("long").alias("_tokens"),
            F.xxhash64(id_col, text).alias("_row"),
        ),
        "mix-sizes",
    )
    return plan_mix(sized, **limits).select(
        F.col("_id").alias(id_col),
        F.col("_source").alias(source_col),
        F.col("_tokens").alias("n_tokens"),
        "weight",
        "pass",
        "position",
    )


def mix_documents(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text", **limits) -> DataFrame:
    """The rows of ``docs`` with their own columns, repeated as the mix asks."""
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    sized = docs.select(
        F.struct(*docs.columns).alias("_doc"),
        F.col(source_col).alias("_source"),
        count_words(text).cast("long").alias("_tokens"),
        F.xxhash64(id_col, text).alias("_row"),
    )
    return plan_mix(sized, **limits).select("_doc.*")


def mixing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reading plan of a mix in which no source is read more than twice."""
    return mix_sources(read_table(spark, data_dir, "documents"))
