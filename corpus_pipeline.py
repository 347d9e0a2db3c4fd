"""From raw documents to packed training sequences.

Each stage takes (spark, docs, data_dir) and returns a DataFrame; the runner writes
it as Parquet and the next stage reads that.  All but the last return the columns of
``documents``.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.llm import jobs
from cartwise.llm.decontaminate import drop_contaminated
from cartwise.llm.near_dup import keep_first_of_class
from cartwise.llm.packing import pack_sequences
from cartwise.llm.quality import keep_quality
from cartwise.llm.secret_scan import mask_secrets
from cartwise.session import checkpoint_dir


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    return keep_quality(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate class."""
    return keep_first_of_class(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without a passage of the benchmark."""
    return drop_contaminated(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def mask_credentials(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, secrets masked and ``n_chars`` counted anew."""
    masked = mask_secrets(docs)
    return masked.withColumn("n_chars", F.length("text").cast(dict(docs.dtypes)["n_chars"]))


def pack_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pieces of documents, as token ids, placed in sequences of 4,096 tokens."""
    return pack_sequences(docs, os.path.join(os.environ["TOKENIZER_DIR"], jobs.TOKENIZER), jobs.END_OF_DOCUMENT)


STAGES = [
    ("quality rules", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret scan", mask_credentials),
    ("packing", pack_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents; their outputs stay in the shared checkpoint folder."""
    path = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{path}/{number}")
        docs = spark.read.parquet(f"{path}/{number}")
    return docs
