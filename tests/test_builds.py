"""Jobs that write a table, on small made-up rows."""

import uuid

import pytest
from pyspark.sql import functions as F

from starmart.plans import approx, builds, star
from starmart.sources.warehouse import Warehouse
from starmart.spec import ARTISTS, STAGING_SONGS, USERS


@pytest.fixture()
def warehouse(spark):
    return Warehouse(spark, f"case_{uuid.uuid4().hex[:8]}")


def songs_of(spark, rows):
    """Staged songs from (song_id, artist_id, artist_name, title, year)."""
    df = spark.createDataFrame(rows, "song_id string, artist_id string, artist_name string, title string, year int")
    return df.select(*[F.col(c.name) if c.name in df.columns else F.lit(None).cast(c.type).alias(c.name)
                       for c in STAGING_SONGS.columns])


def test_a_missing_required_value_leaves_the_old_table(spark, warehouse):
    good = songs_of(spark, [("S1", "A1", "Ann", "T", 1)])
    builds.write_star_table(warehouse, star.build_artists(good), ARTISTS)
    with pytest.raises(Exception, match="NOT NULL violated"):
        builds.write_star_table(warehouse, star.build_artists(songs_of(spark, [("S2", None, "Bob", "T", 1)])), ARTISTS)
    assert [r["name"] for r in warehouse.table("artists").collect()] == ["Ann"]


def test_song_folders_are_appended(spark, warehouse):
    files = spark.createDataFrame([("x/a/1.json", '{"song_id":"S1"}'), ("x/b/2.json", '{"song_id":"S2"}'),
                                   ("y/3.json", '{"song_id":"S3"}')], "file_path string, body string")
    builds.append_song_folders(warehouse, files, ["x/a/"])
    got = builds.append_song_folders(warehouse, files, ["x/b/", "x/"])
    assert sorted(r["song_id"] for r in got.collect()) == ["S1", "S1", "S2"]


def test_unique_dimensions_have_one_row_per_id(spark):
    songs = songs_of(spark, [("S1", "A1", "Zoe", None, 1), ("S1", "A1", "Ann", "T", 2), ("S2", "A1", None, "B", 1)])
    assert [(r["song_id"], r["title"], r["year"]) for r in star.build_songs_unique(songs).orderBy("id").collect()] == [
        ("S1", "T", 2), ("S2", "B", 1)]
    assert [(r["artist_id"], r["name"]) for r in star.build_artists_unique(songs).collect()] == [("A1", "Ann")]


def test_rows_of_one_busy_user_are_split(spark, warehouse):
    rows = spark.range(20_000).select(F.col("id"), F.lit(77).alias("user_id"), *[
        F.lit("x").alias(c) for c in ("first_name", "last_name", "gender", "level")])
    # So few rows would otherwise be merged into one file.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        written = builds.write_star_table(warehouse, rows, USERS)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    sizes = [r["count"] for r in written.groupBy(F.input_file_name()).count().collect()]
    assert sum(sizes) == 20_000 and max(sizes) < 10_000


def test_distinct_counts_take_one_path_for_small_and_large_groups(spark):
    rows = spark.range(60_000).select(F.when(F.col("id") < 7, "few").otherwise("many").alias("g"), F.col("id").alias("v"))
    rows = rows.union(rows).union(spark.sql("select 'none', cast(null as bigint)"))
    got = {r["g"]: r["n"] for r in approx.distinct_estimate(rows, "g", "v", "n").collect()}
    assert got["few"] == 7 and got["none"] == 0 and abs(got["many"] / 59_993 - 1) < 0.05


def test_plays_without_a_start_time_are_left_out_of_the_time_join(spark, scratch_dir):
    from .test_golden import PATHS
    from .test_rejections import log_of

    log_of(spark, ['{"artist":"A","song":"T","ts":1000}', '{"artist":"A","song":"T"}']).write.parquet(f"{scratch_dir}/listen_log.parquet")
    spark.createDataFrame([("s.json", '{"song_id":"S","artist_id":"A","artist_name":"A","title":"T"}')],
                          "file_path string, body string").write.parquet(f"{scratch_dir}/song_files.parquet")
    spark.createDataFrame(list(enumerate(PATHS, start=1)), "position int, json_path string").write.parquet(
        f"{scratch_dir}/log_json_paths.parquet")
    assert [r["songplay_id"] for r in star.plays_join_time_job(spark, scratch_dir).collect()] == [0]
    with pytest.raises(Exception, match="NOT NULL violated"):
        builds.build_time_job(spark, scratch_dir)
