"""A document table turned into packed training sequences, stage by stage.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame, which is written as Parquet and read
again as the next stage's ``docs``. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from encore.llm.mixing import mix_documents
from encore.llm.packing import pack_documents
from encore.llm.private_data import mask_private_data
from encore.llm.queries import table, tokenizer_file
from encore.llm.repetition import drop_repetitive
from encore.llm.similar import one_of_each_group
from encore.session import new_run_dir
from encore.sources.tables import materialize


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that are long enough and not repetitive."""
    return drop_repetitive(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group that shares 80 percent of its five-word shingles."""
    return one_of_each_group(docs)


def private_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with personal data replaced by its kind."""
    return mask_private_data(docs)


def source_mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents taken as often as their sources' target weights ask for."""
    return mix_documents(docs)


def packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids in sequences of at most 1024, one row per piece."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), end_id=0)


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("personal data", private_data),
    ("source mix", source_mix),
    ("packing", packing),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of ``data_dir``; each one's result is a written table."""
    folder = new_run_dir(spark, "corpus_pipeline")
    docs = table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = materialize(stage(spark, docs, data_dir), posixpath.join(folder, f"stage={number}"))
    return docs
