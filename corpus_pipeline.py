"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, folder)``, with ``docs`` in the columns of the
``documents`` table and ``folder`` holding the tables it needs beside them, and
works on everything that the stage before kept.  All stages but the last return
documents in the same columns.
"""

from __future__ import annotations

import warnings

from pyspark.sql import DataFrame, SparkSession

from factsift.llm import decontamination, near_duplicates, packing, pseudonyms, toxicity
from factsift.llm.queries import SAMPLE_KEY, toxicity_model
from factsift.session import scratch_path
from factsift.sources.tables import read_table


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops the documents that reach their language's toxicity threshold.

    Without labelled texts of both kinds nothing tells toxic texts apart: all
    documents are kept, with a warning.
    """
    if docs.isEmpty():
        return docs
    try:
        model = toxicity_model(spark, folder)
    except toxicity.MissingLabels as missing:
        warnings.warn(f"no document was checked for toxicity: {missing}", stacklevel=2)
        return docs
    return toxicity.without_toxic(docs, model)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps the first document of each class at 80 % of equal five-word shingles."""
    return near_duplicates.without_copies(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops the documents that hold a benchmark passage."""
    return decontamination.without_matches(docs, read_table(spark, folder, "benchmark"))


def with_pseudonyms(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replaces personal values by pseudonyms of the same format."""
    return pseudonyms.pseudonymised(docs, SAMPLE_KEY)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenises the documents and packs them into sequences of 1024 tokens."""
    return packing.pack(docs, packing.read_vocabulary())


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_duplicates),
    ("decontamination", without_benchmark),
    ("pseudonyms", with_pseudonyms),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the ``documents`` table; each result is written to the checkpoint folder and read again."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name)
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
