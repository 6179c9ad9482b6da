"""Quality rules whose cutoffs are proven, on labelled documents, to spare good text.

Each document gets a few signals (symbols per word, share of repeated lines and
so on). For every stratum, such as a language, cutoffs are added one by one, first
those that catch the most bad documents. They hold only while the exact binomial
test rejects the hypothesis that all of them together would turn away more than
the allowed share of good documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from widecol.llm.tables import BLANK_RUN, words
from widecol.session import read_table, stage

#: Signals and the cutoffs that are tried for them, mildest first. A document above a cutoff is rejected.
CUTOFFS = {
    "symbols_per_word": [2.0, 1.0, 0.8, 0.6, 0.4, 0.3, 0.2, 0.1],
    "shouts_per_word": [1.5, 1.0, 0.8, 0.6, 0.4, 0.3, 0.2, 0.1],
    "dup_line_share": [0.9, 0.8, 0.7, 0.6, 0.5, 0.4, 0.3, 0.2],
    "repeat_share": [0.45, 0.4, 0.35, 0.3, 0.25, 0.2, 0.15, 0.1],
}
SIGNALS = list(CUTOFFS)


def measure(docs: DataFrame, text_col: str = "text", keep: dict[str, Column] | None = None) -> DataFrame:
    """The counts and signals of every row, after the columns in ``keep``.

    A null text has no words. Counts: ``n_words``, ``word_chars``,
    ``n_symbols`` (``#*$%&|<>``), ``n_dup_lines`` (lines with a word that equal
    an earlier line) and ``n_repeat_words`` (words in a window of three words
    that occurs twice or more). All of it is computed within the row.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    kept = [c.alias(n) for n, c in (keep or {}).items()]
    names = list(keep or {})
    base = docs.select(*kept, text.alias("_text")).select(
        *names, "_text", words(F.col("_text")).alias("_words"), F.split("_text", "\n", -1).alias("_all_lines")
    )
    split = base.select(
        *names,
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace("_text", r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        F.length(F.regexp_replace("_text", r"[^!?]+", "")).cast("long").alias("_shouts"),
        F.filter("_all_lines", lambda x: F.regexp_replace(x, BLANK_RUN, "") != "").alias("_lines"),
        F.slice(
            F.transform(
                "_words",
                lambda w, i: F.xxhash64(w, F.get(F.col("_words"), i + 1), F.get(F.col("_words"), i + 2)),
            ),
            1,
            F.greatest(F.size("_words") - 2, F.lit(0)),
        ).alias("_windows"),
    )
    # Windows in order of their fingerprint: equal ones are neighbours.
    ordered = F.when(
        F.size(F.array_distinct("_windows")) < F.size("_windows"),
        F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))),
    )
    counts = split.select(
        *names,
        "n_words",
        "word_chars",
        "n_symbols",
        "_shouts",
        F.size("_lines").alias("_n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        ordered.alias("_ordered"),
    )

    def repeated(x, i):
        others = F.col("_ordered")
        before, after = F.get(others, i - 1)["h"], F.get(others, i + 1)["h"]
        return F.coalesce(before == x["h"], F.lit(False)) | F.coalesce(after == x["h"], F.lit(False))

    covered = F.flatten(
        F.transform(F.filter("_ordered", repeated), lambda x: F.array(x["i"], x["i"] + 1, x["i"] + 2))
    )
    n_repeat = F.when(F.col("_ordered").isNull(), 0).otherwise(F.size(F.array_distinct(covered)))
    per_word = F.greatest(F.col("n_words"), F.lit(1))
    return counts.withColumn("n_repeat_words", n_repeat.cast("long")).select(
        *names,
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (F.col("n_symbols") / per_word).alias("symbols_per_word"),
        (F.col("_shouts") / per_word).alias("shouts_per_word"),
        (F.col("n_dup_lines") / F.greatest(F.col("_n_lines"), F.lit(1))).alias("dup_line_share"),
        (F.col("n_repeat_words") / per_word).alias("repeat_share"),
        ((F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))).alias("base_failed"),
    )


def log_binomial_tail(n: Column, k: Column, p: float) -> Column:
    """Natural log of P(X <= k) for X binomial over ``n`` trials at rate ``p``, summed term by term.

    From the mean on, where the tail is no evidence, it is 0 (certainty).
    """
    step = F.log(F.lit(p / (1 - p)))

    def add(acc, i):
        term = acc["term"] + F.log((n - i + 1) / i) + step
        top = F.greatest(acc["total"], term)
        return F.struct(term.alias("term"), (top + F.log1p(F.exp(-F.abs(acc["total"] - term)))).alias("total"))

    first = n * F.log1p(F.lit(-p))
    start = F.struct(first.alias("term"), first.alias("total"))
    steps = F.when(k > 0, F.sequence(F.lit(1).cast("long"), k)).otherwise(F.array().cast("array<bigint>"))
    return F.when(k >= n * p, F.lit(0.0)).otherwise(F.aggregate(steps, start, add)["total"])


def certify_cutoffs(labelled: DataFrame, max_false_rejection: float = 0.01, error_rate: float = 0.05) -> DataFrame:
    """One row per ``stratum`` with a cutoff for each signal, null where none is proven.

    ``labelled`` holds ``stratum``, ``good`` (boolean) and the signals of the
    labelled documents. The bad ones alone decide in which order cutoffs are
    added, and those that catch no further one are left out. The good ones then
    test each set of cutoffs as a whole, and testing ends at the first set that
    fails. So the sets of a stratum need no correction for each other, and the
    error rate is split over the strata only (Bonferroni). Strata with too few
    labels prove nothing and reject nothing.
    """
    mildest = [F.coalesce(*[F.when(F.col(s) > c, i) for i, c in enumerate(CUTOFFS[s])], F.lit(len(CUTOFFS[s]))) for s in SIGNALS]
    kinds = stage(labelled.groupBy("stratum", "good", F.array(*mildest).alias("ranks")).agg(F.count(F.lit(1)).alias("n")), "labelled-kinds")
    bad = kinds.where(~F.col("good"))
    tries = [F.struct(F.lit(j).alias("signal"), F.lit(i).alias("rank"), F.lit(c).alias("cutoff")) for j, s in enumerate(SIGNALS) for i, c in enumerate(CUTOFFS[s])]
    step = F.struct((-F.sum("n")).alias("order"), F.col("t.rank").alias("rank"), F.col("t.signal").alias("signal"), F.col("t.cutoff").alias("cutoff"))
    ordered = (
        bad.select("stratum", "n", "ranks", F.explode(F.array(*tries)).alias("t"))
        .where(F.get("ranks", F.col("t.signal")) == F.col("t.rank"))
        .groupBy("stratum", "t")
        .agg(step.alias("step"))
        .groupBy("stratum")
        .agg(F.sort_array(F.collect_list("step")).alias("steps"))
    )

    def caught(rows: DataFrame, steps: DataFrame) -> DataFrame:
        """``rows`` with the number of the first step that rejects them, 0 if none does."""
        rejects = F.transform("steps", lambda x: F.get("ranks", x["signal"]) <= x["rank"])
        return rows.join(steps, "stratum").withColumn("first", F.array_position(rejects, True).cast("int"))

    useful = (
        caught(bad, ordered)
        .where("first > 0")
        .groupBy("stratum")
        .agg(F.sort_array(F.collect_set(F.element_at("steps", F.col("first")))).alias("steps"))
    )
    counted = (
        caught(kinds.where("good"), useful)
        .select("stratum", "n", "first", F.posexplode("steps").alias("i", "step"))
        .groupBy("stratum", "i", "step")
        .agg(F.sum("n").alias("n"), F.sum(F.when(F.col("first").between(1, F.col("i") + 1), F.col("n")).otherwise(0)).alias("k"))
    )
    strata = kinds.agg(F.countDistinct("stratum").alias("strata"))
    allowed = F.log(F.lit(error_rate) / F.col("strata"))
    so_far = Window.partitionBy("stratum").orderBy("i").rowsBetween(Window.unboundedPreceding, 0)
    tail = log_binomial_tail(F.col("n"), F.col("k"), max_false_rejection)
    tested = counted.join(F.broadcast(strata)).withColumn("proven", F.min(tail <= allowed).over(so_far))
    return (
        tested.where("proven")
        .groupBy("stratum")
        .agg(*[F.min(F.when(F.col("step.signal") == j, F.col("step.cutoff"))).alias(f"max_{s}") for j, s in enumerate(SIGNALS)])
    )


def judge(measured: DataFrame, labels: DataFrame, id_col: str, stratum_col: str) -> DataFrame:
    """``measured`` with ``kept``: false if the base rules or a proven cutoff of its stratum reject the row.

    ``labels`` has the id and ``quality`` (1 good, 0 bad, null ignored). An id
    with several labels counts as good if any of them says so. Rows of a null
    stratum form a stratum of their own.
    """
    known = (
        labels.where(F.col("quality").isNotNull())
        .groupBy(F.col(id_col).alias("_label_id"))
        .agg((F.max("quality") > 0).alias("good"))
    )
    stratum = F.coalesce(F.col(stratum_col).cast("string"), F.lit(""))
    labelled = (
        measured.where(~F.col("base_failed"))
        .select(F.col(id_col).alias("_id"), stratum.alias("stratum"), *SIGNALS)
        .join(known, F.col("_id") == F.col("_label_id"))
    )
    cutoffs = stage(certify_cutoffs(labelled), "quality-cutoffs")
    fails = F.lit(False)
    for s in SIGNALS:
        fails = fails | F.coalesce(F.col(s) > F.col(f"max_{s}"), F.lit(False))
    return (
        measured.join(cutoffs, stratum == cutoffs["stratum"], "left")
        .withColumn("kept", ~F.col("base_failed") & ~fails)
        .select(*measured.columns, "kept")
    )


def quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of every document and whether the quality rules keep it."""
    docs = read_table(spark, data_dir, "documents")
    measured = stage(measure(docs, keep={"doc_id": F.col("doc_id"), "lang": F.col("lang")}), "quality-signals")
    judged = judge(measured, read_table(spark, data_dir, "labels"), "doc_id", "lang")
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select("doc_id", *counts, "base_failed", "kept")


def keep_good(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", stratum_col: str = "lang") -> DataFrame:
    """The rows of ``docs`` that the quality rules keep, with their own columns."""
    own = {"_doc": F.struct(*docs.columns), "_doc_id": F.col(id_col), "_stratum": F.col(stratum_col)}
    measured = stage(measure(docs, keep=own), "quality-docs")
    named = labels.withColumnRenamed(id_col, "_doc_id")
    return judge(measured, named, "_doc_id", "_stratum").where("kept").select("_doc.*")
