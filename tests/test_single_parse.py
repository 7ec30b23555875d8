"""Loads parse every log line once: what they write is read from the parsed lines, never parsed again."""

import datetime

import pytest
from pyspark.sql import functions as F

from starmart.plans import incremental
from starmart.sources.event_log import number_staged, parse_in_load_order, rejected
from starmart.sources.warehouse import Warehouse
from starmart.spec import STAGING_EVENTS
from starmart.streaming.log_stream import LOG_SCHEMA, LogBatchWriter, staged_events

PATHS = [f"$['{name}']" for name in STAGING_EVENTS.names[1:]]


def log_of(spark):
    """Made-up lines, of which every third is deliberately broken."""
    landed = datetime.datetime(2026, 1, 1)
    return spark.createDataFrame([("a.json" if i < 50 else "b.json", i, landed, "{broken" if i % 3 == 0 else f'{{"ts": {i}}}')
                                  for i in range(100)], LOG_SCHEMA)


def recorded(monkeypatch, owner, method, place):
    plans, plain = [], getattr(owner, method)

    def record(self, *args):
        plans.append(args[place]._jdf.queryExecution().optimizedPlan().toString())
        return plain(self, *args)

    monkeypatch.setattr(owner, method, record)
    return plans


def test_ids_have_no_gaps_where_lines_are_refused(spark, scratch_dir):
    parse_in_load_order(log_of(spark), PATHS).write.parquet(f"{scratch_dir}/lines")
    parsed = spark.read.parquet(f"{scratch_dir}/lines")
    events = number_staged(parsed, 7).orderBy("event_id").select("event_id", "ts").collect()
    assert [tuple(e) for e in events] == list(enumerate([i for i in range(100) if i % 3], 7))
    assert sorted(r["line_no"] for r in rejected(parsed).collect()) == list(range(0, 100, 3))


def test_incremental_load_writes_lines_parsed_before(spark, scratch_dir, monkeypatch):
    log_of(spark).write.parquet(f"{scratch_dir}/listen_log.parquet")
    spark.createDataFrame(list(enumerate(PATHS, 1)), "position int, json_path string").write.parquet(f"{scratch_dir}/log_json_paths.parquet")
    plans = recorded(monkeypatch, Warehouse, "append", 1)
    wh = Warehouse(spark, "single_parse_load")
    assert incremental.load_new_log_files(spark, scratch_dir, wh)
    assert len(plans) == 3 and not any("from_json" in plan for plan in plans)
    assert incremental.visible_staging(wh).agg(F.count("*"), F.max("event_id")).first()[:] == (66, 65)


def test_loaded_events_are_numbered_where_they_are_stored(spark, scratch_dir, monkeypatch):
    """A load stores every event once and appends only small tables; one that stops before its last step leaves no gap in the ids."""
    log_of(spark).write.parquet(f"{scratch_dir}/listen_log.parquet")
    spark.createDataFrame(list(enumerate(PATHS, 1)), "position int, json_path string").write.parquet(f"{scratch_dir}/log_json_paths.parquet")
    wh, append, columns = Warehouse(spark, "numbered_in_place"), Warehouse.append, []

    def stop_at_manifest(self, name, df):
        columns.extend(df.columns)
        if name == incremental.MANIFEST:
            raise InterruptedError
        return append(self, name, df)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Warehouse, "append", stop_at_manifest)
        incremental.load_new_log_files(spark, scratch_dir, wh)
    assert "userAgent" not in columns
    assert incremental.load_new_log_files(spark, scratch_dir, wh)
    events = incremental.visible_staging(wh).orderBy("event_id").select("event_id", "ts").collect()
    assert [tuple(e) for e in events] == list(enumerate(i for i in range(100) if i % 3))


def test_stream_batch_writes_lines_parsed_before(spark, scratch_dir, monkeypatch):
    plans = recorded(monkeypatch, LogBatchWriter, "_write", 0)
    LogBatchWriter(PATHS, scratch_dir)(log_of(spark), 0)
    assert len(plans) == 2 and not any("from_json" in plan for plan in plans)


def test_stream_numbers_events_where_they_are_stored(spark, scratch_dir, monkeypatch):
    columns, write = [], LogBatchWriter._write
    monkeypatch.setattr(LogBatchWriter, "_write", lambda self, df, *args: (columns.extend(df.columns), write(self, df, *args)))
    for batch_id in range(2):
        LogBatchWriter(PATHS, scratch_dir)(log_of(spark), batch_id)
    assert "userAgent" not in columns
    events = staged_events(spark, scratch_dir).orderBy("event_id").select("event_id", "ts").collect()
    assert [tuple(e) for e in events] == list(enumerate([i for i in range(100) if i % 3] * 2))
