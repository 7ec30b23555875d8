"""Deals documents into shards that all hold the same mixture of sources.

The rows of each source are shuffled by a seeded hash and ranked; sorting all rows by their rank as a
fraction of their source's size interleaves the sources in proportion, and cutting that order into
equal runs gives shards whose row counts differ by one at most.  Ranks come from range-partitioned
sorts with per-partition offsets, so neither a large source nor the whole table meets in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.keys import with_dense_index
from starmart.session import shuffle_partitions

SHARDS = 8


def proportional_shards(docs: DataFrame, n_shards: int = SHARDS, seed: int = 0, id_column: str = "doc_id",
                        text_column: str = "text", source_column: str = "source") -> DataFrame:
    """Assign every row of ``docs`` to a shard and a slot in it.

    Returns ``(<id_column>, <source_column>, size, text_crc32, shard, slot)`` per row: ``size`` is the text's UTF-8
    bytes plus one, slots are gapless from 0.  A null text counts as empty, rows without a source form
    a source of their own, and repeated rows each get a slot.
    """
    text = F.coalesce(text_column, F.lit("")).cast("binary")
    parts = shuffle_partitions(docs.sparkSession)
    rows = docs.select(F.col(id_column).alias("id"), F.col(source_column).alias("source"),
                       (F.octet_length(text) + 1).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32"),
                       F.xxhash64(F.lit(seed), id_column).alias("shuffled"))
    ranked = with_dense_index(rows, ["source", "shuffled", "id", "text_crc32"], "place", num_partitions=parts)
    sources = ranked.groupBy(F.col("source").alias("of")).agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n"))
    fraction = (F.col("place") - F.col("first") + 0.5) / F.col("n")
    mixed = (ranked.join(sources, F.col("source").eqNullSafe(F.col("of")))
             .select("id", "source", "size", "text_crc32", fraction.alias("fraction"), F.xxhash64("source").alias("turn"), "place"))
    dealt = with_dense_index(mixed, ["fraction", "turn", "place"], "position", num_partitions=parts)
    total = docs.count()
    return (dealt.withColumn("shard", F.expr(f"position * {n_shards} div {total}"))
            .select(F.col("id").alias(id_column), F.col("source").alias(source_column), "size", "text_crc32",
                    F.col("shard").cast("int").alias("shard"),
                    F.expr(f"position - (shard * {total} + {n_shards - 1}) div {n_shards}").alias("slot")))


def write_shards(docs: DataFrame, folder: str, n_shards: int = SHARDS, seed: int = 0, id_column: str = "doc_id") -> None:
    """Write ``docs``, whose ids must be unique, as one sub-folder per shard, in the order of the slots."""
    slots = proportional_shards(docs, n_shards, seed, id_column).select(id_column, "shard", "slot")
    (docs.join(slots, id_column).repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(folder))


def shard_documents_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents dealt into eight shards with equal row counts and mixtures."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    return proportional_shards(docs).select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                                            F.lit(None).cast("int").alias("grown_shard"), "source")
