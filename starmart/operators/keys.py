"""Dense, deterministic surrogate keys without moving every row to one task.

``row_number()`` over an unpartitioned window gathers the whole table in one task, and
``monotonically_increasing_id()`` leaves gaps.  ``with_dense_index`` gives each row its 0-based
rank under a total order in three distributed steps:

1. range-partition on the order and sort within partitions, then tag each row with
   ``monotonically_increasing_id()`` (partition number in the upper bits, position in the lower);
2. checkpoint, so the partition contents are fixed before they are counted;
3. count rows per partition (one row per partition), turn the counts into running offsets and
   broadcast that partition-sized table back; rank = offset + position.

The only data moved to a single task is one row per partition, a bound set by the partition count
and not by the data.  Because the order is total, the ranks do not depend on how many partitions
are used.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.session import checkpoint_dir, shuffle_partitions

ROW_TAG = "__row_tag"


def with_dense_index(
    df: DataFrame,
    order_by: Sequence[str | Column],
    name: str,
    start: int | Column = 0,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``name`` = start + 0-based rank of each row under ``order_by`` (ties broken arbitrarily).

    ``start`` may be a literal or a one-value column expression such as a scalar subquery result.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    # As many ranges as the input has splits (which grow with the data), at least the session's
    # shuffle partition count, so each range stays a split-sized unit of work.
    n = num_partitions or max(shuffle_partitions(spark), df.rdd.getNumPartitions())
    order = [F.col(c) if isinstance(c, str) else c for c in order_by]
    columns = df.columns
    return index_tagged(with_row_tags(df.repartitionByRange(n, *order), order).checkpoint(eager=True), columns, name, start)


def with_row_tags(ranges: DataFrame, order: Sequence[str | Column]) -> DataFrame:
    """Sort every partition and tag its rows in that order.  Write the result before it is counted."""
    return ranges.sortWithinPartitions(*order).withColumn(ROW_TAG, F.monotonically_increasing_id())


def tag_ranges(tagged: DataFrame) -> DataFrame:
    """Per partition of written rows with tags: ``id_range``, the ``shift`` from tag to dense index, and the index after its last row.

    The tags of a partition must have no gaps.  There is one row per partition, however many rows were tagged.
    """
    counts = tagged.groupBy(_range_of(F.col(ROW_TAG)).alias("id_range")).agg(F.count(F.lit(1)).alias("__n"), F.min(ROW_TAG).alias("__first"))
    through = F.sum("__n").over(Window.orderBy("id_range").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return counts.select("id_range", (through - F.col("__n") - F.col("__first")).alias("shift"), through.alias("next_index"))


def index_by_range(tagged: DataFrame, ranges: DataFrame, columns: Sequence[str], name: str, start: int | Column = 0,
                   keys: Sequence[str] = ()) -> DataFrame:
    """``columns`` of rows with tags, and the dense index that their ``tag_ranges`` give them.

    ``keys`` names columns that tell several written sets of rows apart, in the rows and in the ranges.
    """
    start_col = start if isinstance(start, Column) else F.lit(start)
    rows = tagged.withColumn("id_range", _range_of(F.col(ROW_TAG)))
    joined = rows.join(F.broadcast(ranges.select(*keys, "id_range", "shift")), [*keys, "id_range"])
    return joined.select((start_col + F.col(ROW_TAG) + F.col("shift")).cast("bigint").alias(name), *[F.col(c) for c in columns])


def index_tagged(tagged: DataFrame, columns: Sequence[str], name: str, start: int | Column = 0) -> DataFrame:
    """``columns`` of written rows with tags, and their dense index; the tags of a partition must have no gaps."""
    return index_by_range(tagged, tag_ranges(tagged), columns, name, start)


def _range_of(tag: Column) -> Column:
    return F.shiftright(tag, 33)
