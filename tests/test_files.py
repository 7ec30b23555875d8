"""Reading raw JSON files from nested folders gives the same staging as the raw-line tables."""

import collections
import os

from starmart.sources.event_log import stage_events
from starmart.sources.files import read_log_files, read_song_files
from starmart.sources.song_files import select_prefixes, stage_songs

from .test_golden import EVENTS, PATHS, SONGS


def write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def test_nested_folders_round_trip(spark, scratch_dir):
    songs_root = os.path.join(scratch_dir, "song-data")
    folders = ["A/B/C", "A/B/D", "B/B/A", "A/C/E"]
    for i, body in enumerate(SONGS):
        write(os.path.join(songs_root, folders[i % 4], f"TR{i}.json"), body)
    log_root = os.path.join(scratch_dir, "log-data")
    write(os.path.join(log_root, "2018", "11", "2018-11-04-0000-events.json"),
          "\n".join(EVENTS[:5]) + "\n")
    write(os.path.join(log_root, "2018", "12", "2018-12-01-0000-events.json"),
          "\r\n".join(EVENTS[5:]))

    files = read_song_files(spark, songs_root)
    assert files.count() == len(SONGS)
    staged = collections.Counter(r["song_id"] for r in stage_songs(files).collect())
    assert staged == collections.Counter(["S1", "S2", "S3", "S4", "S5", "S6", "S6", "S6", "S7"])

    # A partial load lists only the chosen sub-folders.
    some = read_song_files(spark, [os.path.join(songs_root, "A/B"), os.path.join(songs_root, "B/B")])
    assert some.count() == sum(1 for i in range(len(SONGS)) if folders[i % 4] != "A/C/E")
    prefix = "file:" + songs_root + "/A/B/"
    assert select_prefixes(files, [prefix, prefix]).count() == \
        sum(1 for i in range(len(SONGS)) if folders[i % 4].startswith("A/B"))

    log = read_log_files(spark, log_root)
    assert sorted((r["line_no"], r["line"]) for r in log.collect()) == sorted(
        [(i + 1, line) for i, line in enumerate(EVENTS[:5])]
        + [(i + 1, line) for i, line in enumerate(EVENTS[5:])])
    events = stage_events(log, PATHS)
    assert events.count() == len(EVENTS)


def test_refresh_from_files(spark, scratch_dir):
    from starmart.plans.refresh import refresh_star_from_files, star_counts

    songs_root = os.path.join(scratch_dir, "song-data")
    for i, body in enumerate(SONGS):
        write(os.path.join(songs_root, "A", "B", str(i), f"TR{i}.json"), body)
    log_root = os.path.join(scratch_dir, "log-data")
    write(os.path.join(log_root, "2018", "11", "2018-11-04-0000-events.json"), "\n".join(EVENTS))
    wh = refresh_star_from_files(spark, log_root, songs_root, PATHS, database="golden_files")
    assert dict(star_counts(wh).collect()) == {
        "staging_events_table": 8, "staging_songs_table": 9, "songplays": 7, "users": 8,
        "songs": 8, "artists": 5, "time": 5}
    assert [tuple(r) for r in wh.table("top_songs").orderBy("play_count", "song_title").collect()][-1] == ("Dawn", 3)


def test_large_log_files_are_numbered_across_byte_ranges(spark, scratch_dir):
    # Made-up lines of uneven length, blank ones and both kinds of line break included.
    files = {"one.json": [f"{i}:" + "x" * (i * 37 % 90) for i in range(4000)], "two.json": ["é", "", "last"], "none.json": []}
    for name, lines in files.items():
        with open(os.path.join(scratch_dir, name), "w", newline="") as out:
            out.write("".join(line + ("\r\n" if i % 3 == 0 else "\n") for i, line in enumerate(lines)))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")
    try:
        found = read_log_files(spark, scratch_dir)
        assert found.rdd.getNumPartitions() > 8
        rows = found.collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted((os.path.basename(r.file_path), r.line_no, r.line) for r in rows) == sorted(
        (name, i + 1, line) for name, lines in files.items() for i, line in enumerate(lines))
