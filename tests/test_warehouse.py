"""Tables keep all of their rows when they are written anew, and no others."""

import uuid

import pytest
from pyspark.sql import functions as F

from starmart.sources.warehouse import Warehouse


@pytest.mark.parametrize("before, after", [(4, 16), (16, 4)])
def test_refresh_with_another_bucket_count_keeps_all_rows(spark, before, after):
    warehouse = Warehouse(spark, f"buckets_{uuid.uuid4().hex[:8]}")
    rows = spark.range(1000).withColumnRenamed("id", "songplay_id")
    for buckets in (before, after):
        table = warehouse.replace("songplays", rows, bucket_by="songplay_id", buckets=buckets)
        assert table.count() == 1000
        assert table.groupBy("songplay_id").count().count() == 1000
        assert table.join(rows.hint("merge"), "songplay_id").agg(F.count("*")).first()[0] == 1000


@pytest.mark.parametrize("layout", [{}, {"bucket_by": "id"}])
def test_rewrite_stores_the_kept_rows_once(spark, scratch_dir, layout):
    warehouse = Warehouse(spark, f"rewrite_{uuid.uuid4().hex[:8]}", root=scratch_dir)
    table = warehouse.replace("numbers", spark.range(1000), **layout)
    kept = warehouse.rewrite("numbers", table.where("id >= 400"), bucket_by="id")
    assert kept.agg(F.min("id"), F.count("*"), F.count_distinct("id")).first() == (400, 600, 600)
    assert spark.read.option("recursiveFileLookup", "true").parquet(scratch_dir).count() == 600
    # A run that stopped between its steps is completed.
    warehouse.replace("numbers__kept", kept.where("id >= 900"))
    warehouse._rename("numbers", "numbers__old")
    assert warehouse.finish_rewrite("numbers").count() == 100 and warehouse.finish_rewrite("numbers").count() == 100
    assert spark.read.option("recursiveFileLookup", "true").parquet(scratch_dir).count() == 100
