"""Tables in the session catalog with atomic replacement, appends and physical layout.

Every replacement writes the new contents to a fresh folder and then points the catalog table at
it (``ALTER TABLE ... SET LOCATION``), so a reader sees either the old or the new table, never a
half-written one, and a job stopped part-way leaves each table whole.  Superseded folders are not
removed by the job (they may still be read by running queries); expire them with the storage's
lifecycle rules.

Layouts:

* ``bucket_by`` / ``sort_by``: hash-bucketed files sorted within each bucket (``bucketBy`` +
  ``sortBy``), so joins and aggregations on the bucket key read the fact without a shuffle;
* ``range_sort``: range-partitioned and sorted files, so Parquet min/max statistics let a filter
  on the leading sort columns skip row groups.
"""

from __future__ import annotations

import posixpath
import time
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


class Warehouse:
    """A database of the session catalog whose tables live under ``root``."""

    def __init__(self, spark: SparkSession, database: str, root: str | None = None):
        self.spark = spark
        self.database = database
        base = root or posixpath.join(spark.conf.get("spark.sql.warehouse.dir"), "starmart")
        self.root = posixpath.join(base, database)
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")

    def qualified(self, name: str) -> str:
        return f"`{self.database}`.`{name}`"

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{name}")

    def table(self, name: str) -> DataFrame:
        return self.spark.table(self.qualified(name))

    def drop(self, name: str) -> None:
        """Forget a table in the catalog (its files stay where they are)."""
        self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(name)}")

    def _new_location(self, name: str) -> str:
        token = f"{int(time.time() * 1000)}-{uuid.uuid4().hex[:12]}"
        return posixpath.join(self.root, name, f"v-{token}")

    def _bucket_count(self, name: str) -> int | None:
        """Bucket count that the catalog holds for a table, if it exists and has buckets."""
        if not self.exists(name):
            return None
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.qualified(name)}").where("col_name = 'Num Buckets'").collect()
        return int(rows[0]["data_type"]) if rows else None

    def replace(
        self,
        name: str,
        df: DataFrame,
        bucket_by: str | None = None,
        buckets: int | None = None,
        sort_by: Sequence[str] = (),
        range_sort: Sequence[str] = (),
    ) -> DataFrame:
        """Write ``df`` as the new contents of ``name`` and switch the table to it atomically."""
        location = self._new_location(name)
        staging_name = f"{name}__{posixpath.basename(location).replace('-', '_')}"
        data = df
        if range_sort:
            data = data.repartitionByRange(*range_sort).sortWithinPartitions(*range_sort)
        writer = data.write.format("parquet").option("path", location)
        if bucket_by:
            # The catalog entry keeps its bucket count when it moves to new files, so they must have it too.
            n = self._bucket_count(name) or buckets or int(self.spark.conf.get("spark.sql.shuffle.partitions"))
            data = data.repartition(n, bucket_by)
            writer = data.write.format("parquet").option("path", location).bucketBy(n, bucket_by)
            if sort_by:
                writer = writer.sortBy(*sort_by)
        writer.mode("errorifexists").saveAsTable(self.qualified(staging_name))
        if self.exists(name):
            self.spark.sql(f"ALTER TABLE {self.qualified(name)} SET LOCATION '{location}'")
            self.spark.sql(f"REFRESH TABLE {self.qualified(name)}")
            self.drop(staging_name)
        else:
            self.spark.sql(
                f"ALTER TABLE {self.qualified(staging_name)} RENAME TO {self.qualified(name)}"
            )
        return self.table(name)

    def create(self, name: str, ddl: str) -> DataFrame:
        """Create an empty typed table (``ddl`` is a column list); fails if it exists."""
        location = self._new_location(name)
        self.spark.sql(
            f"CREATE TABLE {self.qualified(name)} ({ddl}) USING parquet LOCATION '{location}'"
        )
        return self.table(name)

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append rows by position to an existing table, or create it."""
        if not self.exists(name):
            return self.replace(name, df)
        df.write.insertInto(self.qualified(name))
        self.spark.sql(f"REFRESH TABLE {self.qualified(name)}")
        return self.table(name)

    def add_files(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` into new files of a table that only ever grows, and return these rows alone, read back.

        The table is created if it does not exist.  A write that stops part-way adds nothing.
        """
        location = self._new_location(name)
        df.write.parquet(location)
        rows = self.spark.read.parquet(location)
        if self.exists(name):
            self.spark.sql(f"REFRESH TABLE {self.qualified(name)}")
        else:
            self.spark.catalog.createTable(f"{self.database}.{name}", path=posixpath.dirname(location), source="parquet",
                                           schema=rows.schema, recursiveFileLookup="true")
        return rows

    def rewrite(self, name: str, df: DataFrame, **layout) -> DataFrame:
        """Put ``df`` in the place of a table and empty the table's old files, so that no row left out of ``df`` stays in them.

        ``df`` may read the table.  It is written once, and ``finish_rewrite`` can complete the work if this run stops.
        Readers should wait, as the change is not atomic.
        """
        buckets = self._bucket_count(name)
        if buckets is None:  # the table keeps the kind of layout that it has
            layout = {k: v for k, v in layout.items() if k not in ("bucket_by", "sort_by")}
        elif "bucket_by" in layout:
            layout["buckets"] = buckets
        self.replace(self._kept(name), df, **layout)
        return self.finish_rewrite(name)

    def finish_rewrite(self, name: str) -> DataFrame | None:
        """Complete a ``rewrite`` whose rows are written, if there is one."""
        kept, old = self._kept(name), f"{name}__old"
        if self.exists(old) and self.exists(name):
            self._clear(old)
        if self.exists(kept):
            if self.exists(name):
                self._rename(name, old)
            self._rename(kept, name)
            self._clear(old)
        return self.table(name) if self.exists(name) else None

    def _clear(self, name: str) -> None:
        """Overwrite the files of a table by an empty one, and forget it."""
        self.spark.createDataFrame([], self.table(name).schema).write.insertInto(self.qualified(name), overwrite=True)
        self.drop(name)

    def _rename(self, name: str, new_name: str) -> None:
        self.spark.sql(f"ALTER TABLE {self.qualified(name)} RENAME TO {self.qualified(new_name)}")

    def _kept(self, name: str) -> str:
        return f"{name}__kept"

    def replace_partitions(self, name: str, df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
        """Replace the partitions that ``df`` has rows for; all others keep their files.

        ``df`` may read the table.  The table is created if it does not exist.
        """
        data = df.select(*[c for c in df.columns if c not in partition_by], *partition_by).repartition(*partition_by)
        if self.exists(name):
            data.write.insertInto(self.qualified(name), overwrite=True)
            self.spark.sql(f"REFRESH TABLE {self.qualified(name)}")
        else:
            (data.write.format("parquet").partitionBy(*partition_by).option("path", self._new_location(name))
             .option("partitionOverwriteMode", "dynamic").saveAsTable(self.qualified(name)))
        return self.table(name)
