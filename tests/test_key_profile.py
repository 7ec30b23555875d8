"""Keys and value types of log lines."""

import collections

import pytest

from starmart.plans import key_profile


def test_types_and_odd_lines(spark):
    # Made-up lines; the last five are not one JSON object.
    lines = ['{"a": 1, "A": "1", "b": {"a": 2}}', ' {"a": 1.5e3, "b": [1], "c": null, "d": true} ', '{"\\u0061": "x"}', '{"a": 1, "a": 2}', "{}",
             "", None, '{"a": 1} {"a": 2}', '[{"a": 1}]', '{"a": ']
    log = spark.createDataFrame([("f", i, line) for i, line in enumerate(lines)], "file_path string, line_no int, line string").selectExpr(
        "*", "timestamp_seconds(line_no) AS landed_at")
    found = {(r.json_key, r.value_type): (r.lines, r.mapped) for r in key_profile.log_key_profile(log, ["$['a']"]).collect()}
    assert found == {("a", "number"): (3, True), ("A", "string"): (1, False), ("b", "object"): (1, False), ("b", "array"): (1, False),
                     ("c", "null"): (1, False), ("d", "boolean"): (1, False), ("a", "string"): (1, True)}
