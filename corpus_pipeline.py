"""Clean a document corpus and pack it for training, stage by stage.

Each stage takes the session, the documents that its predecessor kept and the
folder of tables, and returns a DataFrame.  ``run`` writes each result as
Parquet to the shared folder and reads it back for the next stage, so a lost
executor never repeats more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loglens.llm import jobs
from loglens.llm.decontamination import drop_contaminated
from loglens.llm.near_duplicates import drop_near_duplicates
from loglens.llm.packing import pack_documents
from loglens.llm.quality import keep_good_texts, learn_quality
from loglens.llm.rules import keep_sound_texts
from loglens.llm.saved import saved
from loglens.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose make-up is sound for their language and source."""
    return keep_sound_texts(docs)


def quality_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that a model of trusted text finds likely enough."""
    return keep_good_texts(docs, learn_quality(docs, read_table(spark, sf_dir, "labels")))


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that hold no benchmark passage."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into training sequences; each piece carries its token ids."""
    return pack_documents(docs, jobs.tokenizer_path(), jobs.SEQUENCE)


STAGES = [
    ("quality_rules", quality_rules),
    ("quality_classifier", quality_classifier),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder and return the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name)
    return docs
