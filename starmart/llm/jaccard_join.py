"""Finds all texts whose word-shingle sets have a Jaccard similarity of 0.75 or more.

The symmetric difference of two such sets holds at most a seventh of their summed sizes.  A parity
sketch deals the shingles of a set to cells and XORs the codes of each cell, so the number of cells
in which two sketches differ never exceeds the symmetric difference, and similar sets agree in many
cells.  Sketches are therefore joined on equal cells, within bands of similar set size:

1. every text becomes a *node*, named by a hash of its shingle set, so copies cost one node;
2. each node offers ``CELLS`` cells per size band it can meet a partner in.  A cell holds about five
   shingles; a pair at exactly the threshold disagrees in all of its cells with a probability below
   0.00001, a pair at 0.8 below 0.00000001.  Two texts that merely quote the same passage
   rarely agree in a cell, because their own words fall into it too;
3. the nodes that share a cell are paired with the smallest of them; pairs whose bit sketches differ too
   much are dropped, the others verified on their exact shingle sets;
4. where that leaves the nodes of a cell in several components, the pairs between components whose
   bit sketches are close enough to be similar are verified too, so no link between components is
   lost.  A large group meets the nodes outside it once, whatever number of cells they share, and
   never expands into all of its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.graph import connected_components
from starmart.llm.words import distinct_sets, mix, shingles, text_slices, word_hashes
from starmart.session import checkpoint_dir

CELLS = 64
SHINGLES_PER_CELL = 5
SKETCH_BITS = 1024
BLOCK_ROWS = 8192  # nodes of one cell that are compared in one task
MARK_BITS = 1 << 26  # bits that mark the texts to be read again: 8 MB, whatever the input

_LIMITS = np.unique(np.ceil(2.0 ** (np.arange(80) / 2)).astype(np.int64))
_MIDDLE = np.sqrt(_LIMITS[:-1] * _LIMITS[1:].astype(float))
_BAND_CELLS = np.maximum(np.rint(_MIDDLE / SHINGLES_PER_CELL).astype(np.int64),
                         np.minimum(2 * (_LIMITS[1:] - 1) // 7 + 1, 4)).astype(np.uint64)


def _cells(sets: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codes of the cells that every set offers for the join, and the set each belongs to."""
    own = np.searchsorted(_LIMITS, sizes, "right") - 1
    codes, owners = [], []
    for step in (0, 1):
        # A set meets partners of the next band only if one a third larger can lie there.
        meets = (sizes > 0) if step == 0 else (sizes > 0) & (4 * sizes >= 3 * _LIMITS[own + 1])
        band = own + step
        cells = _BAND_CELLS[band]
        rounds = np.where(cells == 1, 1, -(-CELLS // cells.astype(np.int64)))
        for deal in range(int(rounds[meets].max(initial=0))):
            takes = np.repeat(meets & (rounds > deal), sizes)
            owner = np.repeat(np.arange(len(sizes)), sizes)[takes]
            code = mix(sets[takes] + np.uint64(deal * 0x9E3779B97F4A7C15 % 2**64))
            cell = (code >> np.uint64(32)) * cells[owner] >> np.uint64(32)
            kept = cell < CELLS
            owner, cell, code = owner[kept], cell[kept].astype(np.int64), mix(code[kept])
            place = owner * CELLS + cell
            order = np.argsort(place, kind="stable")
            first = np.flatnonzero(np.diff(place[order], prepend=-1))
            if len(first):
                at = order[first]
                salt = (cell[at] * 4096 + deal) * 128 + band[owner[at]]
                codes.append(mix(np.bitwise_xor.reduceat(code[order], first) + mix(salt.astype(np.uint64))))
                owners.append(owner[at])
    if not codes:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    return np.concatenate(codes), np.concatenate(owners)


def _bit_sketches(sets: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Per set, ``SKETCH_BITS`` parities of the shingles dealt to each bit, packed in bytes."""
    place = np.repeat(np.arange(len(sizes)) * SKETCH_BITS, sizes) + (sets >> np.uint64(54)).astype(np.int64)
    odd = np.bincount(place, minlength=len(sizes) * SKETCH_BITS) & 1
    return np.packbits(odd.astype(bool).reshape(len(sizes), SKETCH_BITS), axis=1)


def _node_names(sets: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(sets ^ np.uint64(0x5851F42D4C957F2D)))])
    ends = np.cumsum(sizes)
    return mix(sums[ends] - sums[ends - sizes] + sizes.astype(np.uint64)).view(np.int64)


def _list_array(values: np.ndarray, counts: np.ndarray, kind: pa.DataType) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32()),
                                    pa.array(values, kind))


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        sets, sizes = distinct_sets(*shingles(*word_hashes(batch.column("text"))))
        names = _node_names(sets, sizes)
        codes, owners = _cells(sets, sizes)
        order = np.argsort(owners, kind="stable")
        lone = np.zeros(len(sizes), bool)
        lone[np.unique(names, return_index=True)[1]] = True  # copies within a batch offer cells once
        order = order[lone[owners[order]]]
        offered = np.bincount(owners[order], minlength=len(sizes))
        yield pa.record_batch({
            "id": batch.column("id"), "text_code": batch.column("text_code"),
            "node": pa.array(names), "n_shingles": pa.array(sizes, pa.int64()),
            "bits": _list_array(_bit_sketches(sets, sizes).view(np.int64).ravel(),
                                np.full(len(sizes), SKETCH_BITS // 64), pa.int64()),
            "cells": _list_array(codes[order].view(np.int64), offered, pa.int64()),
        })


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        sets, sizes = distinct_sets(*shingles(*word_hashes(batch.column("text"))))
        yield pa.record_batch({"node": pa.array(_node_names(sets, sizes)),
                               "shingles": _list_array(sets.view(np.int64), sizes, pa.int64())})


def _stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pair the nodes of each cell with the first of them; rows come sorted by cell and node."""
    cell_now = first_now = last_node = None
    for batch in batches:
        if not len(batch):
            continue
        cell, node = (batch.column(c).to_numpy() for c in ("cell", "node"))
        new = np.concatenate([[cell[0] != cell_now], cell[1:] != cell[:-1]])
        start = np.maximum.accumulate(np.where(new, np.arange(len(cell)), -1))
        first = np.where(start >= 0, node[start], first_now if first_now is not None else 0)
        repeat = np.concatenate([[node[0] == last_node], node[1:] == node[:-1]]) & ~new
        out = ~new & ~repeat & (node != first)
        cell_now, first_now, last_node = cell[-1], first[-1], node[-1]
        yield pa.record_batch({"cell": cell[out], "first": first[out], "node": node[out]})


def _close_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of one cell in different components whose bit sketches allow the similarity.

    Rows come sorted by cell and block pair, of which each holds a bounded number of nodes.
    """
    held: list[pa.RecordBatch] = []
    key = ("cell", "low", "high")

    def compared(group: pa.Table) -> Iterator[pa.RecordBatch]:
        node, part, size, block = (group.column(c).to_numpy() for c in ("node", "component", "n_shingles", "block"))
        bits = group.column("bits").combine_chunks().flatten().to_numpy().view(np.uint64).reshape(len(node), -1)
        low, high = group.column("low")[0].as_py(), group.column("high")[0].as_py()
        others = np.flatnonzero(block == high)
        for i in np.flatnonzero(block == low):
            far = others[(part[others] != part[i]) & ((node[others] > node[i]) | (low != high))]
            far = far[(4 * size[far] >= 3 * size[i]) & (3 * size[far] <= 4 * size[i])]
            apart = np.bitwise_count(bits[far] ^ bits[i]).sum(axis=1, dtype=np.int64)
            far = far[7 * apart <= size[far] + size[i]]
            if len(far):
                yield pa.record_batch({"first": np.minimum(node[far], node[i]), "node": np.maximum(node[far], node[i])})

    for batch in batches:
        if not len(batch):
            continue
        codes = [batch.column(c).to_numpy() for c in key]
        cuts = np.flatnonzero(np.any([c[1:] != c[:-1] for c in codes], axis=0)) + 1
        for a, b in zip([0, *cuts], [*cuts, len(batch)]):
            piece = batch.slice(a, b - a)
            if held and any(held[-1].column(c)[0] != piece.column(c)[0] for c in key):
                yield from compared(pa.Table.from_batches(held))
                held = []
            held.append(piece)
    if held:
        yield from compared(pa.Table.from_batches(held))


def _within_bound(pairs: DataFrame, described: DataFrame) -> DataFrame:
    """The pairs whose bit sketches differ in no more places than similar sets can."""
    sketches = described.where("size(cells) > 0").select("node", F.col("n_shingles").alias("n"), "bits")
    other = sketches.select(F.col("node").alias("first"), F.col("n").alias("m"), F.col("bits").alias("other_bits"))
    apart = F.aggregate(F.zip_with("bits", "other_bits", lambda a, b: F.bit_count(a.bitwiseXOR(b))),
                        F.lit(0), lambda total, n: total + n)
    return pairs.join(other, "first").join(sketches, "node").where(7 * apart <= F.col("n") + F.col("m")).select("first", "node").distinct()


def _marked(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """The texts whose code meets a marked bit, which those of ``wanted`` all do; spares the others a shuffle."""
    place = F.pmod("text_code", F.lit(MARK_BITS)) + 1
    marks = (wanted.select(F.bitmap_bucket_number(place).alias("bucket"), F.bitmap_bit_position(place).alias("bit"))
             .groupBy("bucket").agg(F.bitmap_construct_agg("bit").alias("bits")))
    bit = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring("bits", (F.floor(bit / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("bigint")
    return (texts.withColumn("bucket", F.bitmap_bucket_number(place)).join(F.broadcast(marks), "bucket")
            .where(F.getbit(byte, (bit % 8).cast("int")) == 1).select(texts.columns))


def _sets_of(pairs: DataFrame, nodes: DataFrame, texts: DataFrame) -> DataFrame:
    """Shingle sets ``(node, shingles)`` of all nodes that occur in ``pairs``, each from one text of its own."""
    ends = pairs.select(F.explode(F.array("first", "node")).alias("node")).distinct()
    wanted = nodes.join(ends, "node", "left_semi").select("sample.*")
    marked = _marked(texts, wanted)
    same = marked["id"].eqNullSafe(wanted["id"]) & (marked["text_code"] == wanted["text_code"])
    # An inner join, as a semi-join would be moved below the marks.
    return (marked.join(wanted, same).select("text")
            .mapInArrow(_shingle_sets, "node bigint, shingles array<bigint>").checkpoint())


def _verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs ``(first, node)`` whose exact shingle sets reach the similarity."""
    left = sets.select(F.col("node").alias("first"), F.col("shingles").alias("others"))
    shared = F.size(F.array_intersect("shingles", "others"))
    return (pairs.join(left, "first").join(sets, "node")
            .select("first", "node", shared.alias("shared"), (F.size("shingles") + F.size("others")).alias("both"))
            .where("100 * shared >= 75 * (both - shared)").select("first", "node").distinct())


def near_duplicate_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Group documents that are linked by shingle-set similarities of 0.75 or more.

    Returns one row ``(<id_column>, n_shingles, component_id)`` per row of ``docs``: the size of its
    set of distinct 5-word shingles, and the smallest id that links reach from it, its own included.
    A null or wordless text has an empty set and is linked with nothing, not even another empty text.
    Rows without an id take part and get a component if a linked row has an id, else null; repeated
    rows are returned as often as they come.  Other columns are ignored.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"),
                        F.xxhash64(text_column).alias("text_code"))
    kind = docs.schema[id_column].dataType.simpleString()
    described = texts.mapInArrow(
        _describe, f"id {kind}, text_code bigint, node bigint, n_shingles bigint, bits array<bigint>, cells array<bigint>"
    ).checkpoint()
    nodes = described.where("n_shingles > 0").groupBy("node").agg(
        F.min(F.struct("id", "text_code")).alias("sample"))
    stars = (described.select(F.explode("cells").alias("cell"), "node").repartition("cell")
             .sortWithinPartitions("cell", "node")
             .mapInArrow(_stars, "cell bigint, first bigint, node bigint").checkpoint())
    pairs = stars.select("first", "node").distinct()
    near = _within_bound(pairs, described).checkpoint()
    sets = _sets_of(near, nodes, texts)
    links = _verified(near, sets).checkpoint()
    parts = connected_components(links)
    open_pairs = _open_pairs(stars, parts, described).join(pairs, ["first", "node"], "left_anti").checkpoint()
    if not open_pairs.isEmpty():
        rest = nodes.join(sets.select("node"), "node", "left_anti")  # few, as most nodes were compared before
        more = _verified(open_pairs, sets.union(_sets_of(open_pairs, rest, texts)))
        parts = connected_components(parts.union(more))
    found = described.select("id", "n_shingles", "node").join(parts, "node", "left")
    group = F.coalesce("component", "node")
    least = (found.where("n_shingles > 0").groupBy(group.alias("component"))
             .agg(F.min("id").alias("least"), F.count(F.lit(1)).alias("members")).where("members > 1"))
    return (found.select("id", "n_shingles", group.alias("component")).join(least, "component", "left")
            .select(F.col("id").alias(id_column), "n_shingles",
                    F.when(F.col("n_shingles") > 0, F.coalesce("least", "id")).otherwise(F.col("id"))
                    .alias("component_id")))


def _open_pairs(stars: DataFrame, parts: DataFrame, described: DataFrame) -> DataFrame:
    """Pairs that share a cell, lie in different components and have close bit sketches.

    The first node of a cell was compared with all others, so only cells with others of two components or more are left.
    There the component with most nodes is the main one.  The nodes outside it meet all of its nodes once, not in every cell
    that they share, and meet one another within the cell.
    """
    named = stars.join(parts, "node", "left").select("cell", "node", F.coalesce("component", "node").alias("component"))
    main = (named.groupBy("cell", "component").agg(F.count(F.lit(1)).alias("n"))
            .groupBy("cell").agg(F.max(F.struct("n", "component"))["component"].alias("main"), F.count(F.lit(1)).alias("parts"))
            .where("parts > 1"))
    others = named.join(main, "cell").where("component <> main").checkpoint()
    outside = others.select(F.col("main").alias("cell"), "node", F.lit(0).cast("bigint").alias("component")).distinct()
    mains = outside.select("cell").distinct()
    inside = mains.select("cell", F.col("cell").alias("node")).union(
        parts.select(F.col("component").alias("cell"), "node").join(mains, "cell", "left_semi"))
    across = _close(outside.union(inside.select("cell", "node", F.lit(1).cast("bigint"))), described)
    # Similar texts agree in many cells; of cells with the same nodes, one shows all of their pairs.
    within = others.where("parts > 2")
    one = (within.groupBy("cell").agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("node")).alias("x"),
                                      F.bit_xor(F.xxhash64("node", F.lit(1))).alias("y"))
           .groupBy("n", "x", "y").agg(F.min("cell").alias("cell")))
    return across.union(_close(within.join(one, "cell", "left_semi").select("cell", "node", "component"), described)).distinct()


def _close(rows: DataFrame, described: DataFrame) -> DataFrame:
    """Pairs of nodes of one cell and different components whose bit sketches allow the similarity."""
    rows = rows.checkpoint()
    blocks = rows.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).alias("blocks"))
    sketches = (described.select("node", "n_shingles", "bits").where("size(cells) > 0")
                .join(rows.select("node").distinct(), "node", "left_semi").dropDuplicates(["node"]))
    return (rows.join(blocks, "cell").join(sketches, "node")
            .withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")))
            .withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)))
            .select("cell", "node", "component", "n_shingles", "bits", "block",
                    F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
            .repartition("cell", "low", "high").sortWithinPartitions("cell", "low", "high")
            .mapInArrow(_close_pairs, "first bigint, node bigint"))


def near_duplicate_groups_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate groups over all documents."""
    return near_duplicate_groups(spark.read.parquet(f"{source_dir}/documents.parquet"))
