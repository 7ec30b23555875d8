"""Conversion of JSON texts: forms that are read directly and those that need a closer look."""

from pyspark.sql import functions as F

from starmart.functions.convert import is_blank, is_single_json_object, needs_type, numeric_value


def test_integers_in_every_form(spark):
    forms = {"12": 12, " 12 ": 12, "1.746570967203E12": 1746570967203, "1.5E0": None, "2E3": 2000, "2e3": 2000, "12.0": 12, "12.5": None,
             "": None, "E": None, "twelve": None, "9E99": None, None: None}
    rows = spark.createDataFrame([(text,) for text in forms], "text string")
    assert {r.text: r.n for r in rows.select("text", numeric_value(F.col("text"), "bigint").alias("n")).collect()} == forms


def test_one_object_and_nothing_else(spark):
    # Lines made up for the test, some deliberately damaged; the reader takes the value at the start of each.
    lines = {'{"a":1}': True, ' {"a":1} ': True, '{"a":"}"}': True, '{"a":{"b":1}}': True, '{"a":"]"}': True, "{}": True,
             '{"a":1}}': False, '{"a":1} x': False, '{"a":1}{"a":2}': False, '{"a":1},{"a":2}': False, '{"a":1}] x': False, '{"a":1} }': False, "[1]": False}
    rows = spark.createDataFrame([(line,) for line in lines], "line string")
    assert {r.line: r.one for r in rows.select("line", is_single_json_object(F.col("line"), F.lit(True)).alias("one")).collect()} == lines


def test_blank_lines_and_unsure_texts(spark):
    rows = spark.createDataFrame([("",), (" \t",), ("{",), (" {",), ("-1",), ("7 Lakes",), ("[x]",), ("{x}",), ("Mia",)], "t string")
    found = rows.select("t", is_blank(F.col("t")).alias("blank"), needs_type(F.col("t")).alias("unsure")).collect()
    assert [r.t for r in found if r.blank] == ["", " \t"]
    assert [r.t for r in found if r.unsure] == ["{", "-1", "7 Lakes", "[x]", "{x}"]
