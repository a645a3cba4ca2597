"""From raw documents to packed training sequences, stage by stage.

Each stage is a function of the session, the documents that the stage before
kept, and the folder with the other tables.  Its result is written as Parquet
and read again, so a lost executor repeats one stage at most.

    python -c "import corpus_pipeline as p; p.run(spark, '/data/corpus')"
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from lumenpost.llm.exact_copies import drop_exact_copies
from lumenpost.llm.near_copies import drop_near_copies
from lumenpost.llm.packing import pack
from lumenpost.llm.personal_data import mask_personal_data
from lumenpost.llm.quality_views import keep_good_documents
from lumenpost.llm.texts import read_documents
from lumenpost.session import new_work_dir


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the classifier rejects."""
    return keep_good_documents(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def without_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave one document of each group with the same text."""
    return drop_exact_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave one document of each group with nearly the same fingerprint."""
    return drop_near_copies(docs)


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind."""
    return mask_personal_data(docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the tokenised documents into sequences; ``TOKENIZER_DIR`` names the vocabulary's folder."""
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("quality classifier", keep_good),
    ("exact dedup", without_exact_copies),
    ("SimHash near-dedup", without_near_copies),
    ("personal data", without_personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` under ``sf_dir``; returns the packed pieces."""
    folder = new_work_dir(spark, "corpus")
    docs = read_documents(spark, sf_dir)
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
