"""Links vectors of high cosine similarity that fall into the same or neighbouring cells of the E8 lattice.

Every table projects the unit vectors to eight dimensions at random and rounds them to the nearest point of the
lattice, its home cell; a vector also visits the neighbouring cells that it lies closest to.  Two vectors are compared
where one is at home and the other at home or visiting.  Equal vectors are compared as one.

A group of near copies meets in many cells.  A link counts only in the first cell that both share, and a cell reports
per vector the number of its links and one tie that keeps linked vectors together.  So the rows grow with the vectors,
not with their pairs, and crowded cells are split into blocks that are compared pair by pair in tasks of their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, partial
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.graph import connected_components
from starmart.llm.vectors import matrix, usable
from starmart.llm.words import mix
from starmart.session import checkpoint_dir

TABLES = 6
NEIGHBOURS = 4  # cells that a vector visits in each table
SPREAD = 1.5  # standard deviation of a projected coordinate, in units of the lattice
BLOCK_ROWS = 2048  # vectors of a cell in one block
_GROUP = ("label", "dims", "cell", "low", "high")  # what one comparison of two blocks has in common
_STEPS = 1 << 20  # unit vectors are rounded to these fractions, so that every task finds the same cells


@cache
def _shortest() -> np.ndarray:
    """The 240 shortest vectors of the lattice, which lead to the neighbours of a point."""
    whole = [v for v in product((-1, 0, 1), repeat=8) if np.abs(v).sum() == 2]
    halves = [v for v in product((-0.5, 0.5), repeat=8) if sum(v) % 2 == 0]
    return np.array(whole + halves, float)


def nearest_point(x: np.ndarray) -> np.ndarray:
    """The point of the E8 lattice closest to each row: all whole or all half numbers, with an even sum."""
    best = None
    for shift in (0.0, 0.5):
        point = np.rint(x - shift)
        off = x - shift - point
        odd = np.flatnonzero(point.sum(axis=1) % 2)
        worst = np.abs(off[odd]).argmax(axis=1)
        point[odd, worst] += np.where(off[odd, worst] >= 0, 1, -1)
        point += shift
        if best is None:
            best = point
        else:
            closer = ((x - point) ** 2).sum(axis=1) < ((x - best) ** 2).sum(axis=1)
            best[closer] = point[closer]
    return best


@cache
def _projection(dims: int, table: int) -> np.ndarray:
    """Random directions as whole multiples of 1/1024, so that sums are exact in any order."""
    return np.rint(np.random.default_rng([dims, table]).normal(0, 1024 * SPREAD, (dims, 8)))


def cells(unit: np.ndarray, table: int) -> tuple[np.ndarray, np.ndarray]:
    """Code of every vector's home cell in a table, and of the neighbouring cells that it visits."""
    codes = np.random.default_rng([8, table]).integers(1, 2**63, 8, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def name(points: np.ndarray) -> np.ndarray:
        twice = (2 * points).astype(np.int64).view(np.uint64)
        return mix((twice * codes).sum(axis=-1, dtype=np.uint64) + np.uint64(table)).view(np.int64)

    x = np.rint(unit * _STEPS) @ _projection(unit.shape[1], table) / (1024 * _STEPS)
    home = nearest_point(x)
    toward = (x - home) @ _shortest().T
    visits = np.argpartition(-toward, NEIGHBOURS, axis=1)[:, :NEIGHBOURS]
    return name(home), name(home[:, None, :] + _shortest()[visits])


def _by_length(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in batches:
        lengths = batch.column("dims").to_numpy()
        for dims in np.unique(lengths):
            yield int(dims), batch.filter(pa.array(lengths == dims))


def _unit_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Scale the vectors to length 1; those of length 0 go."""
    for _, part in _by_length(batches):
        x = matrix(part.column("vector"))
        largest = np.abs(x).max(axis=1)
        part, x = part.filter(pa.array(largest > 0)), x[largest > 0] / largest[largest > 0, None]
        x /= np.sqrt((x * x).sum(axis=1))[:, None]
        yield part.drop_columns(["vector"]).append_column("unit", pa.array([row.tobytes() for row in x], pa.binary()))


def _offers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every vector's cells, one row for each."""
    for dims, part in _by_length(batches):
        unit, n = _rows(part.column("unit"), dims), len(part)
        part = part.drop_columns(["unit"]).take(pa.array(np.concatenate([np.arange(n), np.repeat(np.arange(n), NEIGHBOURS)])))
        at_home = pa.array(np.arange(len(part)) < n)
        for table in range(TABLES):
            home, visits = cells(unit, table)
            yield part.append_column("cell", pa.array(np.concatenate([home, visits.ravel()]))).append_column("home", at_home)


def _rows(units: pa.Array, dims: int) -> np.ndarray:
    return np.frombuffer(b"".join(units.to_pylist()), np.float64).reshape(-1, dims)


def _first_shared(unit: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Code of the first cell in which the vectors ``a[i]`` and ``b[i]`` are compared, for pairs that share one."""
    first = np.zeros(len(a), np.int64)
    for table in reversed(range(TABLES)):
        home, visits = cells(unit, table)
        same = home[a] == home[b]
        at_a = same | (visits[b] == home[a][:, None]).any(axis=1)
        at_b = same | (visits[a] == home[b][:, None]).any(axis=1)
        code = np.where(at_a & at_b, np.minimum(home[a], home[b]), np.where(at_a, home[a], home[b]))
        first = np.where(at_a | at_b, code, first)
    return first


def linked_roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For ``n`` places with links ``a[i]`` - ``b[i]``: the smallest place that links reach from each."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def _compared(group: pa.Table, similarity: float) -> Iterator[pa.RecordBatch]:
    """Links between two blocks of one cell: per vector their number, and the vector that it is tied to."""
    low, high, cell = (group.column(c)[0].as_py() for c in ("low", "high", "cell"))
    unit = _rows(group.column("unit").combine_chunks(), group.column("dims")[0].as_py())
    node, home, block, members = (group.column(c).to_numpy() for c in ("node", "home", "block", "members"))
    a, b = np.flatnonzero(block == low), np.flatnonzero(block == high)
    close = unit[a] @ unit[b].T >= similarity
    close &= (home[a][:, None] | home[b]) & ((node[a][:, None] < node[b]) if low == high else True)
    i, j = np.nonzero(close)
    i, j = a[i], b[j]
    links = np.zeros(len(node), np.int64)
    ends, place = np.unique(np.concatenate([i, j]), return_inverse=True)
    here = _first_shared(unit[ends], *place.reshape(2, -1)) == cell
    np.add.at(links, i[here], members[j[here]])
    np.add.at(links, j[here], members[i[here]])
    root = linked_roots(len(node), i, j)
    told = np.flatnonzero((links > 0) | (root != np.arange(len(node))))
    yield pa.record_batch({"node": node[told], "tie": node[root[told]], "links": links[told]})


def _compare(batches: Iterator[pa.RecordBatch], similarity: float) -> Iterator[pa.RecordBatch]:
    """Rows come sorted by cell and pair of blocks, of which each holds a bounded number of vectors."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        keys = [batch.column(c) for c in _GROUP]
        cuts = np.flatnonzero(np.any([pc.not_equal(k[1:], k[:-1]).to_numpy(zero_copy_only=False) for k in keys], axis=0)) + 1
        for start, end in zip([0, *cuts], [*cuts, len(batch)]):
            piece = batch.slice(start, end - start)
            if held and any(held[-1].column(c)[0] != piece.column(c)[0] for c in _GROUP):
                yield from _compared(pa.Table.from_batches(held), similarity)
                held = []
            held.append(piece)
    if held:
        yield from _compared(pa.Table.from_batches(held), similarity)


def near_duplicate_vectors(vectors: DataFrame, similarity: float = 0.98, id_column: str = "vec_id",
                           vector_column: str = "embedding", label_column: str | None = "label") -> DataFrame:
    """Link vectors whose cosine reaches ``similarity`` and name the group that links reach.

    Vectors are compared only with those of the same length and, if ``label_column`` is given, of the same label that is not
    null.  Returns ``(<id_column>, n_links, component_id, kept)`` per row of ``vectors``: the number of other rows linked
    directly, the smallest id that links reach, and whether that is the row's own.  A pair at a cosine of exactly 0.98 is
    missed with a probability of about 0.01, a closer one less often; no pair below the similarity is linked.

    Vectors that are null, empty, of length 0, or hold a null or non-finite component link with nothing.  Repeated rows
    link with one another.  Rows without an id take part and get a linked row's id, or null.  Other columns are ignored.
    """
    spark = vectors.sparkSession
    checkpoint_dir(spark)
    label = F.lit(0) if label_column is None else F.col(label_column)
    rows = vectors.select(F.col(id_column).alias("id"), label.alias("label"), F.col(vector_column).alias("vector"))
    # Two hashes with different starts name a vector; equal ones are compared once.
    named = rows.withColumns({
        "a": F.xxhash64("label", "vector"),
        "b": F.when(usable(F.col("vector")) & F.col("label").isNotNull(), F.xxhash64(F.lit(1), "label", "vector"))})
    classes = (named.where("b is not null").groupBy("a", "b")
               .agg(F.min("id").alias("least"), F.count(F.lit(1)).alias("members"),
                    F.first(F.struct("label", "vector")).alias("sample"))
               .select("a", "b", "least", "members", "sample.*").withColumn("node", F.monotonically_increasing_id()).checkpoint())
    kind = classes.schema["label"].dataType.simpleString()
    about = f"node bigint, label {kind}, members bigint, dims int"
    units = (classes.select("node", "label", "members", F.size("vector").alias("dims"), F.col("vector").cast("array<double>").alias("vector"))
             .mapInArrow(_unit_vectors, f"{about}, unit binary").checkpoint())
    links = _links(units.mapInArrow(_offers, f"{about}, cell bigint, home boolean").checkpoint(), units, similarity).checkpoint()
    counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    parts = connected_components(links.select("node", "tie"))
    found = (classes.join(units.select("node"), "node").join(counts, "node", "left").join(parts, "node", "left")
             .select("a", "b", "least", "members", F.coalesce("links", F.lit(0)).alias("links"), F.coalesce("component", "node").alias("component")).checkpoint())
    first = found.groupBy("component").agg(F.min("least").alias("first"))
    answers = found.join(first, "component").select("a", "b", "first", (F.col("links") + F.col("members") - 1).alias("n_links"))
    component = F.when(F.col("n_links") > 0, F.col("first")).otherwise(F.col("id"))
    return (named.select("id", "a", "b").join(answers, ["a", "b"], "left")
            .select(F.col("id").alias(id_column), F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
                    component.alias("component_id"), F.col("id").eqNullSafe(component).alias("kept")))


def _links(offers: DataFrame, units: DataFrame, similarity: float) -> DataFrame:
    """Compare the vectors of every cell in which one at home meets another: rows ``(node, tie, links)``."""
    place = ["label", "dims", "cell"]
    shared = (offers.groupBy(place).agg(F.count(F.lit(1)).alias("n"), F.max("home").alias("met"))
              .where("n > 1 and met").select(*place, F.ceil(F.col("n") / BLOCK_ROWS).alias("blocks")))
    other = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1))
    members = (offers.join(shared, place).join(units.select("node", "unit"), "node")
               .withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks"))).withColumn("other", other)
               .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")}))
    return (members.repartition(*_GROUP).sortWithinPartitions(*_GROUP)
            .select(*_GROUP, "block", "node", "home", "members", "unit")
            .mapInArrow(partial(_compare, similarity=similarity), "node bigint, tie bigint, links bigint"))


def near_duplicate_embeddings_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate groups over all embeddings of equal label."""
    return near_duplicate_vectors(spark.read.parquet(f"{source_dir}/embeddings.parquet"))
