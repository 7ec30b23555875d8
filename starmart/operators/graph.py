"""Graph operators over tables of links: random-walk ranking and connected components.

The ranking is PageRank with dangling-node redistribution.  Each iteration is one join of the rank
vector with the normalised edge list and one aggregation by destination; the dangling mass is a
scalar subquery.  Ranks are checkpointed every iteration (cutting the lineage in the shared
checkpoint folder), and the L1 change is summed over the checkpointed rank table, a node-sized read.

Components are found by pointer jumping, so that long chains take few iterations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.keys import with_dense_index
from starmart.session import checkpoint_dir, written_once


def pagerank(edges: DataFrame, src: str = "src", dst: str = "dst", weight: str = "weight",
             damping: float = 0.85, tol: float = 1e-10, max_iter: int = 1000) -> DataFrame:
    """Ranks of the nodes on ``edges`` (weighted, directed), summing to 1.

    r(v) = (1-d)/N + d * (sum over u->v of r(u) w(u,v) / out(u) + sum over dangling u of r(u)/N).
    Iterates until the L1 change is below ``tol`` and raises if ``max_iter`` iterations do not reach it.
    The edges are added up once, and the iterations move numbers in place of the nodes' names.
    """
    spark = edges.sparkSession
    checkpoint_dir(spark)
    named = written_once(edges.groupBy(F.col(src).alias("from"), F.col(dst).alias("to")).agg(
        F.sum(weight).cast("double").alias("w")))
    names = named.select(F.col("from").alias("name")).union(named.select(F.col("to").alias("name"))).distinct()
    names = written_once(with_dense_index(names, ["name"], "number"))
    e = written_once(named.join(names.toDF("src", "from"), "from").join(names.toDF("dst", "to"), "to").select("src", "dst", "w"))
    out = e.groupBy("src").agg(F.sum("w").alias("out_w"))
    norm = e.join(out, "src").select("src", "dst", (F.col("w") / F.col("out_w")).alias("p"))
    norm = norm.checkpoint()
    nodes = e.select(F.col("src").alias("node")).union(e.select(F.col("dst").alias("node")))
    nodes = nodes.distinct().join(out.select(F.col("src").alias("node"), F.lit(True).alias("has_out")),
                                  "node", "left").checkpoint()
    n = nodes.count()
    if n == 0:
        return spark.createDataFrame([], "node string, rank double")
    ranks = nodes.select("node", "has_out", F.lit(1.0 / n).alias("rank")).checkpoint()
    base = (1.0 - damping) / n
    for _ in range(max_iter):
        dangling = ranks.where(F.col("has_out").isNull()).agg(
            F.coalesce(F.sum("rank"), F.lit(0.0))).scalar()
        contrib = ranks.join(norm, ranks.node == norm.src).groupBy("dst").agg(
            F.sum(F.col("rank") * F.col("p")).alias("c"))
        new = ranks.select("node", "has_out", F.col("rank").alias("old")).join(
            contrib, F.col("node") == F.col("dst"), "left")
        new = new.select(
            "node", "has_out",
            (F.lit(base) + F.lit(damping) * (F.coalesce("c", F.lit(0.0)) + dangling / F.lit(n)))
            .alias("rank"),
            "old",
        )
        ranks = new.checkpoint()
        # The change is summed over the checkpointed (node-sized) table, not the whole lineage.
        l1 = ranks.agg(F.sum(F.abs(F.col("rank") - F.col("old")))).first()[0]
        ranks = ranks.select("node", "has_out", "rank")
        if l1 < tol:
            return ranks.join(names, F.col("node") == F.col("number")).select(F.col("name").alias("node"), "rank")
    raise RuntimeError(f"the ranks still change by {l1} after {max_iter} iterations")


def _shortened(links: DataFrame) -> DataFrame:
    """Hang every node, and all but the smallest of its parents, on the parent of its smallest parent.

    ``links`` lead from a node ``a`` to smaller ones ``b``.  The parent of a root is the root itself.
    """
    least = links.groupBy("a").agg(F.min("b").alias("low"))
    hung = links.join(least, "a").select(F.when(F.col("b") > F.col("low"), F.col("b")).otherwise(F.col("a")).alias("a"), "low")
    above = least.select(F.col("a").alias("low"), F.col("low").alias("above"))
    return hung.join(above, "low", "left").select("a", F.coalesce("above", "low").alias("b")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Component of every linked node: rows ``(node, component)``, the smallest node naming it.

    ``links`` has two columns of one ordered type; direction, repeats and links of a node to itself
    do not matter, and rows with a null end are ignored.  The smallest node of a component and nodes
    without a link to another one are absent from the result.  Only node pairs move between tasks,
    and no task gathers a component.
    """
    checkpoint_dir(links.sparkSession)
    now = links.toDF("a", "b").where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).checkpoint()
    seen = None
    while True:
        mark = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == seen:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component"))
        seen = mark
        now = _shortened(now).checkpoint()
