"""Finds benchmark items that occur inside training documents, however long the documents are.

An item counts as leaked into a document that contains at least 75 % of its distinct 5-word shingles.
The whole of a long document resembles no short item, so documents are searched through overlapping
windows.  Items are partitioned by size, and each size class has its own window length, half as long
again as its largest item, so that a leaked passage always fills a good part of some window.  An item
becomes a candidate if one of ``HASHES`` MinHash values agrees with a window's; a passage at exactly
the threshold is missed with a probability below 0.00001.  Candidates are verified on the exact sets.

The items form an index that every task holds.  It is built from blocks of ``BLOCK_BYTES`` of item text
at most, and a larger benchmark takes one pass over the documents per block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.words import distinct_sets, mix, shingles, text_slices, word_hashes

HASHES = 32
BLOCK_BYTES = 16 << 20
STEP = 4  # shingles whose minima are computed once for all size classes
SMALL = 8  # items with fewer shingles are looked up by each of their shingles
THRESHOLD = 75  # percent

_FACTORS = mix(np.arange(1, HASHES + 1, dtype=np.uint64)) | np.uint64(1)


class _Lookup:
    """Which of a few sorted values occur in a long array, with a bit table that rejects most at once."""

    def __init__(self, values: np.ndarray, owners: np.ndarray) -> None:
        order = np.argsort(values, kind="stable")
        self.values, self.owners = values[order], owners[order]
        self.low_bits = np.zeros(1 << 16, bool)
        self.low_bits[(values & np.uint64(0xFFFF)).astype(np.int64)] = True

    def hits(self, found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions in ``found`` and the owners of the equal values."""
        at = np.flatnonzero(self.low_bits[(found & np.uint64(0xFFFF)).astype(np.int64)])
        a, b = (np.searchsorted(self.values, found[at], side) for side in ("left", "right"))
        many = b - a
        place = np.repeat(a - np.concatenate([[0], np.cumsum(many)[:-1]]), many) + np.arange(many.sum())
        return np.repeat(at, many), self.owners[place]


class ItemIndex:
    """MinHash index of items by size class, for containment in longer texts."""

    def __init__(self, texts: pa.Array) -> None:
        sets, self.sizes = distinct_sets(*shingles(*word_hashes(texts)))
        ends = np.cumsum(self.sizes)
        self.sets = [sets[b - n : b] for b, n in zip(ends, self.sizes)]
        small = np.flatnonzero((self.sizes > 0) & (self.sizes < SMALL))
        self.small = _Lookup(np.concatenate([self.sets[i] for i in small]), np.repeat(small, self.sizes[small])) if len(small) else None
        self.classes: list[tuple[int, list[_Lookup]]] = []
        level = np.floor(2 * np.log2(np.maximum(self.sizes, 1))).astype(int)
        for k in np.unique(level[self.sizes >= SMALL]):
            items = np.flatnonzero((level == k) & (self.sizes >= SMALL))
            steps = -(-int(2 ** ((k + 1) / 2)) // (2 * STEP))  # half of the largest item
            least = [[(self.sets[i] * f).min() for i in items] for f in _FACTORS]
            self.classes.append((steps, [_Lookup(np.array(m, np.uint64), items) for m in least]))

    def _candidates(self, values: np.ndarray, owner: np.ndarray) -> np.ndarray:
        """Pairs of text and item, coded as text * number of items + item."""
        n, pairs = len(self.sizes), []
        if self.small:
            at, item = self.small.hits(values)
            pairs.append(np.unique(owner[at] * n + item))
        padded = np.full(-(-len(values) // STEP) * STEP, np.iinfo(np.uint64).max, np.uint64)
        for i, factor in enumerate(_FACTORS):
            np.multiply(values, factor, out=padded[: len(values)])
            least = np.minimum(np.minimum(padded[0::STEP], padded[1::STEP]), np.minimum(padded[2::STEP], padded[3::STEP]))
            for steps, lookups in self.classes:
                halves = np.minimum.reduceat(least, np.arange(0, len(least), steps))
                windows = np.minimum(halves, np.minimum(np.append(halves[1:], halves[-1]), np.append(halves[2:], halves[-2:])))
                at, item = lookups[i].hits(windows)
                first = at * steps * STEP
                last = np.minimum(first + 3 * steps * STEP, len(values)) - 1
                a, b = owner[first], owner[last]
                for text in range(int((b - a).max(initial=-1)) + 1):  # a window can span several short texts
                    inside = a + text <= b
                    pairs.append(np.unique((a[inside] + text) * n + item[inside]))
        return np.unique(np.concatenate(pairs)) if pairs else np.empty(0, np.int64)

    def leaks(self, texts: pa.Array) -> list[tuple[int, int, int]]:
        """Text, item and number of shared shingles for every leaked item."""
        values, counts = shingles(*word_hashes(texts))
        if not len(values):
            return []
        found, ends = [], np.cumsum(counts)
        text_now, own = -1, None
        for pair in self._candidates(values, np.repeat(np.arange(len(counts)), counts)).tolist():
            text, item = divmod(pair, len(self.sizes))
            if text != text_now:
                text_now, own = text, np.unique(values[ends[text] - counts[text] : ends[text]])
            place = np.minimum(np.searchsorted(own, self.sets[item]), len(own) - 1) if len(own) else None
            shared = 0 if place is None else int((own[place] == self.sets[item]).sum())
            if 100 * shared >= THRESHOLD * self.sizes[item]:
                found.append((text, item, shared))
        return found


def _item_blocks(items: DataFrame, id_column: str, text_column: str) -> Iterator[tuple[pa.Array, Broadcast]]:
    """Ids and index of the items, in blocks of bounded size."""
    size = items.agg(F.sum(F.octet_length(text_column))).first()[0] or 0
    blocks = 1 + 2 * size // BLOCK_BYTES
    block = F.pmod(F.xxhash64(text_column), F.lit(blocks))
    for k in range(blocks):
        rows = items.where(block == k).select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).toArrow().combine_chunks()
        ids, texts = (rows.column(c).combine_chunks() for c in ("id", "text"))
        yield ids, items.sparkSession.sparkContext.broadcast(ItemIndex(texts))


def find_leaks(docs: DataFrame, items: DataFrame, id_column: str = "doc_id", text_column: str = "text",
               item_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """Every pair of a document and an item of which it contains 75 % of the shingles or more.

    Rows ``(<id_column>, <item_column>, n_shingles, n_shared)`` with the item's number of distinct shingles and those
    found in the document.  Items and documents without words take no part; items of fewer than five words
    match only documents that consist of the same words.  Repeated rows and null ids are reported as they come.
    """
    kinds = [docs.schema[id_column].dataType.simpleString(), items.schema[item_column].dataType.simpleString()]
    found = None
    for ids, index in _item_blocks(items, item_column, item_text_column):

        def search(batches: Iterator[pa.RecordBatch], ids: pa.Array = ids, index: Broadcast = index) -> Iterator[pa.RecordBatch]:
            for batch in text_slices(batches):
                if leaks := index.value.leaks(batch.column("text")):
                    text, item, shared = map(pa.array, zip(*leaks))
                    sizes = pa.array(index.value.sizes[item.to_numpy()], pa.int64())
                    yield pa.record_batch([batch.column("id").take(text), ids.take(item), sizes, shared], ["id", "item", "n", "shared"])

        part = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).mapInArrow(
            search, f"id {kinds[0]}, item {kinds[1]}, n bigint, shared bigint")
        found = part if found is None else found.union(part)
    return found.toDF(id_column, item_column, "n_shingles", "n_shared")


def remove_leaked(docs: DataFrame, items: DataFrame, text_column: str = "text", item_text_column: str = "text") -> DataFrame:
    """The documents that contain no leaked item, with all of their columns."""
    for _, index in _item_blocks(items, item_text_column, item_text_column):

        def keep(batches: Iterator[pa.RecordBatch], index: Broadcast = index) -> Iterator[pa.RecordBatch]:
            for batch in text_slices(batches, text_column):
                clean = np.ones(len(batch), bool)
                clean[[text for text, _, _ in index.value.leaks(batch.column(text_column))]] = False
                yield batch.filter(pa.array(clean))

        docs = docs.mapInArrow(keep, docs.schema)
    return docs


def benchmark_leaks_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Benchmark items found inside documents."""
    docs, items = (spark.read.parquet(f"{source_dir}/{t}.parquet") for t in ("documents", "benchmark"))
    return find_leaks(docs, items)
