"""Readers of the raw input tables kept as Parquet under one folder.

* ``listen_log``     - activity log lines (file_path, line_no, landed_at, line)
* ``song_files``     - catalog files (file_path, body)
* ``log_json_paths`` - the field-path list of the event load (position, json_path)
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from starmart.sources.event_log import read_json_paths


def table_path(source_dir: str, name: str) -> str:
    return posixpath.join(source_dir.rstrip("/"), f"{name}.parquet")


def listen_log(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(source_dir, "listen_log"))


def song_files(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(source_dir, "song_files"))


def json_paths(spark: SparkSession, source_dir: str) -> list[str]:
    return read_json_paths(spark.read.parquet(table_path(source_dir, "log_json_paths")))
