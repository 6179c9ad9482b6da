"""From raw documents to token files: the stages that prepare a training corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from widecol.llm.decontamination import drop_contaminated
from widecol.llm.mixing import mix_documents
from widecol.llm.near_duplicates import drop_near_duplicates
from widecol.llm.quality import keep_good
from widecol.llm.token_files import store_tokens
from widecol.session import read_table, short_lived_stages, stage


def quality_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    return keep_good(docs, read_table(spark, data_dir, "labels"))


def near_duplicate_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def decontamination_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without much text from the benchmark."""
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def mixing_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Every document at least once; those of small sources up to twice."""
    return mix_documents(docs)


def token_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token files, and what they hold of each document."""
    return store_tokens(docs)


STAGES = [
    ("quality rules", quality_stage),
    ("near duplicates", near_duplicate_stage),
    ("decontamination", decontamination_stage),
    ("source mixing", mixing_stage),
    ("token files", token_stage),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each reads what the one before it has written."""
    docs = read_table(spark, data_dir, "documents")
    with short_lived_stages(spark) as keep:
        for name, apply in STAGES:
            with short_lived_stages(spark) as keep_output:
                docs = stage(apply(spark, docs, data_dir), name.replace(" ", "-"))
                keep_output(docs)
        keep(docs)
    return docs
