"""Packs tokenized documents into training sequences of a fixed length, as densely as possible.

Tokenizing runs where the texts are read; only the lengths travel on to the packing tasks.  Each
task fills sequences by bounded-space best fit: at most ``OPEN_SEQUENCES`` are open, a piece goes
into the open sequence that it fills best, and when one too many is open the fullest closes.  The
open sequences are found through one integer whose bits mark the free spaces that occur, so placing
a piece takes a few machine instructions however many are open.  Pieces arrive in batches, and each
batch is placed from the longest piece to the shortest, which leaves short ones to fill the gaps.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starmart.llm.words import text_slices

SEQUENCE_TOKENS = 2048
OPEN_SEQUENCES = 16_384
END_OF_DOCUMENT = 0
LONG_BLANK = 10_000

# How byte-level vocabularies split a text before merging bytes.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


class ByteBpe:
    """Ids of a byte-level BPE ``tokenizer.json`` whose ids follow its merges.

    The same vocabulary runs several times faster as plain merge ranks, which serve all texts but those
    that hold a special token or a very long run of white space.
    """

    def __init__(self, tokenizer_json: str) -> None:
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes written as themselves
        hidden = [b for b in range(256) if b not in shown]  # written as the characters from 256 on
        to_byte = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
        spec = json.loads(tokenizer_json)
        special = {t["content"] for t in spec["added_tokens"]}
        ranks = {bytes(to_byte[c] for c in token): i
                 for token, i in spec["model"]["vocab"].items() if token not in special}
        self._fast = tiktoken.Encoding("byte-bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self._full = Tokenizer.from_str(tokenizer_json)
        self._unusual = re.compile("|".join([*map(re.escape, special), rf"\s{{{LONG_BLANK}}}"]))
        self._special = special

    def encode(self, text: str) -> list[int]:
        if any(t in text for t in self._special) or len(text) >= LONG_BLANK and self._unusual.search(text):
            return self._full.encode(text, add_special_tokens=False).ids
        return self._fast.encode_ordinary(text)


class BestFit:
    """Places lengths into sequences of ``size``, of which at most ``most_open`` can still take more."""

    def __init__(self, size: int, most_open: int) -> None:
        self.size, self.most_open = size, most_open
        self.spaces = 0  # bit f is set if an open sequence has f places free
        self.by_space: list[list[int]] = [[] for _ in range(size + 1)]
        self.n_open = self.n_made = 0

    def _take(self, space: int) -> int:
        sequences = self.by_space[space]
        sequence = sequences.pop()
        if not sequences:
            self.spaces ^= 1 << space
        self.n_open -= 1
        return sequence

    def place(self, length: int) -> tuple[int, int]:
        """Sequence number and offset for a piece of ``length``."""
        fitting = self.spaces >> length
        if fitting:
            space = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(space)
        else:
            space, sequence = self.size, self.n_made
            self.n_made += 1
        left = space - length
        if left:
            if self.n_open == self.most_open:
                self._take((self.spaces & -self.spaces).bit_length() - 1)
            self.by_space[left].append(sequence)
            self.spaces |= 1 << left
            self.n_open += 1
        return sequence, self.size - space


def piece_limits(n_tokens: int, size: int) -> Iterable[int]:
    """Starts of the pieces of a document, then its end: whole pieces at the back, the rest in front."""
    return [0, *range(n_tokens % size or size, n_tokens, size), n_tokens]


def tokenized_pieces(docs: DataFrame, tokenizer_json: str, id_column: str = "doc_id", text_column: str = "text",
                     size: int = SEQUENCE_TOKENS, with_ids: bool = False) -> DataFrame:
    """Token pieces of at most ``size`` ids, each document closed by id 0.

    Rows ``(<id_column>, piece, start, length, ids_crc32[, ids])``; a null text counts as empty and is
    one piece that holds the closing id alone.
    """

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = ByteBpe(tokenizer_json)
        for batch in text_slices(batches):
            rows, ids_out = [], []
            for row, text in enumerate(batch.column("text").to_pylist()):
                ids = array("I", bpe.encode(text or ""))
                ids.append(END_OF_DOCUMENT)
                limits = piece_limits(len(ids), size)
                for piece, (a, b) in enumerate(zip(limits[:-1], limits[1:])):
                    cut = ids if len(limits) == 2 else ids[a:b]
                    rows.append((row, piece, a, b - a, zlib.crc32(cut)))
                    if with_ids:
                        ids_out.append(cut)
            row, piece, start, length, code = zip(*rows)
            columns = {"id": batch.column("id").take(pa.array(row)), "piece": pa.array(piece, pa.int32()),
                       "start": pa.array(start, pa.int64()), "length": pa.array(length, pa.int64()),
                       "ids_crc32": pa.array(code, pa.int64())}
            if with_ids:
                columns["ids"] = pa.array(ids_out, pa.list_(pa.int32()))
            yield pa.record_batch(columns)

    kind = docs.schema[id_column].dataType.simpleString()
    schema = f"id {kind}, piece int, start bigint, length bigint, ids_crc32 bigint"
    return (docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
            .mapInArrow(pieces, schema + ", ids array<int>" * with_ids).withColumnRenamed("id", id_column))


def pack_pieces(pieces: DataFrame, size: int = SEQUENCE_TOKENS, most_open: int = OPEN_SEQUENCES) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows that have a ``length`` of 1 to ``size``.

    Pieces are dealt to the packing tasks by hash, in tasks that adaptive execution sizes by bytes, so
    each task sees a fair mix of lengths and leaves at most its own last sequences unfilled.
    """

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fit, base = BestFit(size, most_open), TaskContext.get().partitionId() << 40
        for batch in batches:
            lengths = batch.column("length").to_numpy()
            batch = batch.take(pa.array(np.argsort(-lengths, kind="stable")))
            places = [fit.place(n) for n in batch.column("length").to_pylist()]
            yield (batch.append_column("sequence_id", pa.array([base + s for s, _ in places], pa.int64()))
                   .append_column("offset", pa.array([o for _, o in places], pa.int64())))

    order = [F.xxhash64(*pieces.columns), *pieces.columns]
    return (pieces.repartition(order[0]).sortWithinPartitions(*order)
            .mapInArrow(packed, ", ".join(f"`{n}` {t}" for n, t in pieces.dtypes) + ", sequence_id bigint, offset bigint"))


def pack_documents(docs: DataFrame, tokenizer_path: str | None = None, id_column: str = "doc_id",
                   text_column: str = "text", size: int = SEQUENCE_TOKENS, with_ids: bool = False) -> DataFrame:
    """Pack every document into sequences of at most ``size`` tokens.

    ``tokenizer_path`` names a byte-level BPE ``tokenizer.json`` (default: ``byte_bpe_50k.json`` in the
    folder ``$TOKENIZER_DIR``).  A document is its ids and a closing id 0; only longer ones are cut.
    Returns one row per piece: id, ``piece`` (from 0), ``start`` (ids of the document before it),
    ``length``, ``ids_crc32`` (of little-endian 32-bit ids), ``sequence_id`` and ``offset`` in it, and
    with ``with_ids`` the token ids.  Null texts count as empty, rows without an id are packed like
    others, repeated rows each take their own place, and an empty table gives no rows.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        tokenizer_json = file.read()
    return pack_pieces(tokenized_pieces(docs, tokenizer_json, id_column, text_column, size, with_ids), size)


def pack_documents_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return pack_documents(spark.read.parquet(f"{source_dir}/documents.parquet"))
