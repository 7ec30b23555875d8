"""Turns raw documents into packed training sequences, one written stage after the other."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.decontamination import remove_leaked
from starmart.llm.jaccard_join import near_duplicate_groups
from starmart.llm.packing import pack_documents
from starmart.llm.personal_data import mask_personal_data
from starmart.llm.quality import keep_good
from starmart.session import checkpoint_dir

ROW = "corpus_pipeline_row"  # names a row where doc_id is null or shared; written with the rows, so that retries keep it


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that no quality rule rejects, and number them; empty texts go."""
    return keep_good(docs).withColumn(ROW, F.monotonically_increasing_id())


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every near-duplicate group, that with the smallest id; rows without an id come last.

    Documents are told apart by their row number, so different texts with one id, or without any, all stay.
    """
    groups = near_duplicate_groups(docs.select(ROW, "text"), ROW)
    order = F.struct(F.col("doc_id").isNull(), "doc_id", ROW)
    first = (docs.select("doc_id", ROW).join(groups, ROW).groupBy("component_id")
             .agg(F.min(order).alias("first")).select(f"first.{ROW}"))
    return docs.join(first, ROW, "left_semi").drop(ROW)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that contain a benchmark item."""
    return remove_leaked(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mask_private(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask personal data in the texts."""
    return mask_personal_data(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into training sequences, token ids included."""
    return pack_documents(docs, with_ids=True)


STAGES = [
    ("quality rules", quality_rules),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("benchmark decontamination", decontaminate),
    ("personal data", mask_private),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each stage's rows are written to shared storage."""
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
