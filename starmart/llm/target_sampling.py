"""Draws the documents whose words are distributed most like those of a target collection.

Every run of 1 to ``longest`` consecutive words of a text is a feature, and the CRC-32 of its bytes
names the bucket it counts in.  A bucket weighs as much as its share of the target exceeds its share
of the documents, and a document as much as its features together.  Gumbel noise, seeded by the
document's id, turns the weights into a draw without replacement in proportion to them.

Few words make up most of a corpus, so a table of the most frequent features and their CRC states is
sent to every task.  All others are hashed directly, once per block of text.  Both ways give the same
bucket, so the totals are exact whatever the table holds.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.words import ASCII_SEPARATORS, mix, text_bytes, text_slices, word_hashes, word_spans
from starmart.operators.keys import with_dense_index
from starmart.session import checkpoint_dir

HEAD_FEATURES = 16_384  # frequent features sent to every task, 12 bytes each
HEAD_SHARE = 8_192  # a feature is a candidate if it makes up 1 / HEAD_SHARE of some block of text

_SMALL_LETTERS = np.arange(256, dtype=np.uint8)
_SMALL_LETTERS[65:91] += 32


class Head(NamedTuple):
    """Codes of frequent features in ascending order, and the CRC-32 state after each."""

    codes: np.ndarray
    states: np.ndarray


_NO_HEAD = Head(np.zeros(1, np.uint64), np.zeros(1, np.uint32))


def _states(codes: np.ndarray, head: Head, crc: Callable[[int], int]) -> np.ndarray:
    """CRC-32 of every feature: from the head where it is listed, else by ``crc``, once for equal ones."""
    at = np.minimum(np.searchsorted(head.codes, codes), len(head.codes) - 1)
    states = head.states[at]
    tail = np.flatnonzero(head.codes[at] != codes)
    if len(tail):
        _, first, back = np.unique(codes[tail], return_index=True, return_inverse=True)
        states[tail] = np.fromiter(map(crc, tail[first].tolist()), np.uint32, len(first))[back]
    return states


def features(texts: pa.Array, longest: int, head: Head = _NO_HEAD) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Code, CRC-32 and text number of every feature, and the number of words of every text."""
    data, limits = text_bytes(texts)
    start, end, counts = word_spans(data, limits, ASCII_SEPARATORS)
    words, _ = word_hashes(texts, bare=True)
    raw = memoryview(_SMALL_LETTERS[data].tobytes())
    codes, states = words, _states(words, head, lambda i: zlib.crc32(raw[start[i]:end[i]]))
    owner = np.repeat(np.arange(len(counts)), counts)
    found = [(codes, states, owner)]
    for size in range(2, longest + 1):
        run = np.flatnonzero(owner[size - 1:] == owner[:len(owner) - size + 1])  # those that end in their text
        before, last = states[run], run + size - 1
        codes = mix(codes[run] + words[last] * np.uint64(2 * size + 1))
        grown = _states(codes, head, lambda i: zlib.crc32(raw[start[last[i]]:end[last[i]]], zlib.crc32(b" ", int(before[i]))))
        found.append((codes, grown, owner[run]))
        # The next length continues the runs by their first word.
        held_codes, held_states = np.zeros(len(owner), np.uint64), np.zeros(len(owner), np.uint32)
        held_codes[run], held_states[run] = codes, grown
        codes, states = held_codes, held_states
    return *(np.concatenate(part) for part in zip(*found)), counts


def _frequent(batches: Iterator[pa.RecordBatch], longest: int) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        codes, states, *_ = features(batch.column("text"), longest)
        codes, first, n = np.unique(codes, return_index=True, return_counts=True)
        much = n * HEAD_SHARE >= n.sum()
        yield pa.record_batch({"code": pa.array(codes[much].view(np.int64)), "n": pa.array(n[much]),
                               "state": pa.array(states[first[much]].astype(np.int64))})


def frequent_features(texts: DataFrame, longest: int) -> Head:
    """The most frequent features of a table of texts with their CRC states, ``HEAD_FEATURES`` at most."""
    rows = (texts.mapInArrow(partial(_frequent, longest=longest), "code bigint, n bigint, state bigint")
            .groupBy("code", "state").agg(F.sum("n").alias("n"))
            .orderBy(F.desc("n"), "code").limit(HEAD_FEATURES).collect())
    if not rows:
        return _NO_HEAD
    codes = np.array([r["code"] for r in rows], np.int64).view(np.uint64)
    order = np.argsort(codes)
    return Head(codes[order], np.array([r["state"] for r in rows], np.int64)[order].astype(np.uint32))


def _totals(batches: Iterator[pa.RecordBatch], longest: int, buckets: int, head: Head) -> Iterator[pa.RecordBatch]:
    total = np.zeros(buckets, np.int64)
    for batch in text_slices(batches):
        total += np.bincount(features(batch.column("text"), longest, head)[1] % buckets, minlength=buckets)
    used = np.flatnonzero(total)
    yield pa.record_batch({"bucket": pa.array(used), "n": pa.array(total[used])})


def bucket_totals(texts: DataFrame, longest: int, buckets: int, head: Head, name: str) -> DataFrame:
    """Features per bucket over all texts: ``(bucket, <name>)``, without the buckets that have none."""
    count = partial(_totals, longest=longest, buckets=buckets, head=head)
    return texts.mapInArrow(count, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias(name))


def _gains(docs: DataFrame, target: DataFrame, buckets: int) -> np.ndarray:
    """Gain of every bucket in thousandths of a natural logarithm."""
    both = docs.sparkSession.range(buckets).withColumnRenamed("id", "bucket").join(docs, "bucket", "left").join(
        target, "bucket", "left").na.fill(0).collect()  # one row per bucket
    gain = np.zeros(buckets)
    all_docs, all_target = sum(r["s"] for r in both), sum(r["t"] for r in both)
    for r in both:
        ratio = (r["t"] + 1) * (all_docs + buckets) / ((r["s"] + 1) * (all_target + buckets))
        gain[r["bucket"]] = np.floor(1000 * np.log(ratio))
    return gain.astype(np.int64)


def _weights(batches: Iterator[pa.RecordBatch], longest: int, head: Head, gain: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        _, states, owner, words = features(batch.column("text"), longest, head)
        order = np.argsort(owner, kind="stable")
        sums = np.concatenate([[0], np.cumsum(gain[states[order] % len(gain)])])
        ends = np.searchsorted(owner[order], np.arange(len(words) + 1))
        yield pa.record_batch({"id": batch.column("id"), "n_words": pa.array(words.astype(np.int64)),
                               "n_features": pa.array(np.diff(ends).astype(np.int64)),
                               "weight": pa.array(sums[ends[1:]] - sums[ends[:-1]])})


def _noise(seed: str, id_column: Column) -> Column:
    """Gumbel noise in thousandths, from the first 32 bits of a hash of the seed and the id."""
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(id_column.cast("string"), F.lit("")))
    h = F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((h + 0.5) / 4294967296.0)))


def draw_like_target(docs: DataFrame, target: DataFrame, percent: int = 10, longest: int = 2, buckets: int = 10_000,
                     least_words: int = 20, seed: str = "2024", id_column: str = "doc_id",
                     text_column: str = "text") -> DataFrame:
    """Draw ``percent`` of the documents with at least ``least_words`` words, by likeness to ``target``.

    Returns ``(<id_column>, n_features, weight, score, rank)`` for every row of ``docs``; ``rank``
    counts from 1 and is null for rows that are not drawn.  A null or empty text has no features and
    the weight 0.  Equal scores go to the smaller id, rows without an id last; the noise of such rows
    is that of an empty id.  Repeated rows are counted, scored and drawn one by one.  An empty target
    weighs by rarity alone, an empty ``docs`` gives no rows, and other columns are ignored.
    """
    checkpoint_dir(docs.sparkSession)
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    wanted = target.select(F.col(text_column).alias("text"))
    head = frequent_features(texts.select("text"), longest)
    gain = _gains(bucket_totals(texts.select("text"), longest, buckets, head, "s"),
                  bucket_totals(wanted, longest, buckets, head, "t"), buckets)
    kind = docs.schema[id_column].dataType.simpleString()
    weighed = texts.mapInArrow(partial(_weights, longest=longest, head=head, gain=gain),
                               f"id {kind}, n_words bigint, n_features bigint, weight bigint")
    scored = weighed.withColumn("score", F.col("weight") + _noise(seed, F.col("id"))).checkpoint()
    eligible = scored.where(F.col("n_words") >= least_words)
    drawn = percent * eligible.count() // 100
    ranked = with_dense_index(eligible, [F.desc("score"), F.asc_nulls_last("id")], "rank", start=1)
    result = ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank"))).unionByName(
        scored.where(F.col("n_words") < least_words).withColumn("rank", F.lit(None).cast("bigint")))
    return result.select(F.col("id").alias(id_column), "n_features", "weight", "score", "rank")


def draw_like_benchmark_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """A tenth of all documents, drawn by how much their single words are like those of the benchmark."""
    return draw_like_target(spark.read.parquet(f"{source_dir}/documents.parquet"),
                            spark.read.parquet(f"{source_dir}/benchmark.parquet"), longest=1)
