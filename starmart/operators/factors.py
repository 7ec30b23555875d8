"""The best new items of every user by the factors that a recommendation model has learned.

Users and items meet in blocks.  Each pair of blocks gives at most ``n`` rows a user, so memory is bounded
by the blocks, and what moves between tasks is a small part of all scores.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

USER_BLOCK = 32_768
ITEM_BLOCK = 65_536
_ROWS = 64  # users scored at once
_FOLD = 64  # items whose best score is compared first


def _best_columns(scores: np.ndarray, n: int) -> np.ndarray:
    """Columns of the ``n`` largest scores of each row, in any order; the width must be a multiple of ``_FOLD``.

    The largest scores lie in the ``n`` groups of columns with the largest maxima.
    """
    groups = scores.reshape(len(scores), _FOLD, -1)
    width = groups.shape[2]
    chosen = np.argpartition(-groups.max(axis=1), min(n, width) - 1, axis=1)[:, :n]
    columns = (np.arange(_FOLD)[None, :, None] * width + chosen[:, None, :]).reshape(len(scores), -1)
    best = np.argpartition(-np.take_along_axis(scores, columns, 1), min(n, columns.shape[1]) - 1, axis=1)[:, :n]
    return np.take_along_axis(columns, best, 1)


def best_unseen(users: DataFrame, items: DataFrame, seen: DataFrame, n: int) -> DataFrame:
    """The ``n`` items with the largest product of factors that each user has not seen.

    ``users`` (user, features) and ``items`` (item, features) hold the factors, with items numbered from 0, and ``seen``
    the distinct pairs (user, item) to leave out.  Returns ``(user, item, score, rank)``.
    """
    last = items.agg(F.max("item")).first()[0] or 0
    parts = max(users.sparkSession.sparkContext.defaultParallelism, users.count() // USER_BLOCK + 1)
    part = F.pmod(F.hash("user"), F.lit(parts)).alias("part")
    block = F.floor(F.col("item") / ITEM_BLOCK).cast("int").alias("block")
    asking = users.select(part, F.explode(F.sequence(F.lit(0), F.lit(last // ITEM_BLOCK))).alias("block"), "user",
                          F.lit(None).cast("int").alias("item"), "features")
    known = seen.select(part, block, "user", "item", F.lit(None).cast("array<float>").alias("features"))
    offered = items.select(F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"), block, "item", "features")

    def best(asked: pd.DataFrame, offer: pd.DataFrame) -> pd.DataFrame:
        new, old = asked[asked["item"].isna()], asked[asked["item"].notna()]
        found = []
        if len(new) and len(offer):
            offer = offer.sort_values("item")
            numbers, factors = offer["item"].to_numpy(), np.stack(offer["features"].to_numpy()).T
            factors = np.pad(factors, ((0, 0), (0, -len(numbers) % _FOLD)))
            names, wishes = new["user"].to_numpy(), np.stack(new["features"].to_numpy())
            row, column = pd.Index(names).get_indexer(old["user"]), np.searchsorted(numbers, old["item"].to_numpy())
            order = np.argsort(row)
            row, column = row[order], column[order]
            for start in range(0, len(names), _ROWS):
                scores = wishes[start:start + _ROWS] @ factors
                a, b = np.searchsorted(row, [start, start + _ROWS])
                scores[row[a:b] - start, column[a:b]] = -np.inf
                scores[:, len(numbers):] = -np.inf
                top = _best_columns(scores, n)
                score = np.take_along_axis(scores, top, 1)
                at, place = np.nonzero(score > -np.inf)
                found.append(pd.DataFrame({"user": names[start + at], "item": numbers[top[at, place]], "score": score[at, place]}))
        return pd.concat(found) if found else pd.DataFrame({"user": [], "item": [], "score": []})

    pairs = asking.unionByName(known).groupBy("part", "block").cogroup(offered.groupBy("part", "block"))
    ranked = Window.partitionBy("user").orderBy(F.desc("score"), "item")
    return pairs.applyInPandas(best, "user int, item int, score float").withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= n)
