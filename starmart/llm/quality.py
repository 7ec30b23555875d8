"""Quality rules for documents, applied as a short-circuit cascade of column expressions.

Each rule rejects documents by one measure of their text.  A bounded sample shows what every rule
costs and how much it rejects; the rules then run in the order of rejections per cost, and a document
that one rule has rejected is not measured for the next.  The order changes the work, never the result.
"""

from __future__ import annotations

import time
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.convert import fence
from starmart.session import checkpoint_dir

SAMPLE_ROWS = 2000  # documents on which costs and rejections are estimated
_BLANK = r"[\x20\x09-\x0D]+"


@dataclass(frozen=True)
class Rule:
    """Rejects the texts for which ``rejects`` holds; ``measure`` names the measure it waits for."""

    name: str
    measure: str
    rejects: str


RULES = (
    Rule("few_words", "n_words", "n_words < 50"),
    Rule("word_length", "word_chars", "word_chars < 3 * n_words or word_chars > 12 * n_words"),
    Rule("symbols", "n_symbols", "10 * n_symbols > n_words"),
    Rule("capitals", "n_capitals", "2 * n_capitals > word_chars"),
    Rule("repeated_lines", "n_dup_lines", "2 * n_dup_lines > n_lines"),
    Rule("repeated_words", "n_repeat_words", "100 * n_repeat_words > 30 * n_words"),
)


def _shift_left(x: Column, bits: Column) -> Column:
    return F.call_function("shiftleft", x, bits)


def _with_measure(docs: DataFrame, measure: str, needed: Column) -> DataFrame:
    """Add one measure of ``_text``, computed where ``needed`` holds and null elsewhere."""

    def add(df: DataFrame, name: str, value: Column) -> DataFrame:
        return df.withColumn(name, F.when(needed, value))

    if measure == "n_symbols":
        return add(docs, measure, F.char_length(F.regexp_replace("_text", r"[^#*$%&|<>]+", "")).cast("bigint"))
    if measure == "n_capitals":
        return add(docs, measure, F.char_length(F.regexp_replace("_text", r"\P{Lu}+", "")).cast("bigint"))
    if measure == "n_dup_lines":
        lines = F.filter(F.split("_text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
        docs = add(docs, "_lines", lines)
        docs = docs.withColumn("n_lines", F.size("_lines").cast("bigint"))
        return add(docs, measure, F.col("n_lines") - F.size(F.array_distinct("_lines")))
    # Most texts repeat no window of three words; only the others are worth the positions of theirs.
    windows = F.transform("_codes", lambda code, i: F.xxhash64(code, F.get("_codes", i + 1), F.get("_codes", i + 2)))
    docs = add(docs, "_windows", windows)
    docs = docs.withColumn("_repeats", F.size(F.array_distinct("_windows")) < F.size("_windows"))
    # A hash with the position in its low bits: sorting brings equal windows together.
    docs = docs.withColumn("_place", _shift_left(F.lit(1).cast("bigint"), F.length(F.bin(F.size("_windows")))) - 1)
    placed = F.transform("_windows", lambda x, i: F.coalesce(
        x.bitwiseAND(F.bitwise_not("_place")).bitwiseOR(i.cast("bigint")), F.lit(0).cast("bigint")))
    docs = docs.withColumn("_windows", F.when(F.col("_repeats"), F.sort_array(placed)))

    def equal(x: Column, other: Column) -> Column:
        return F.coalesce(x.bitwiseXOR(other).between(F.lit(0).cast("bigint"), F.col("_place")), F.lit(False))

    found = F.filter("_windows", lambda x, i: equal(x, F.get("_windows", i + 1)) | equal(x, F.get("_windows", i - 1)))
    docs = docs.withColumn("_places", F.sort_array(F.transform(found, lambda x: x.bitwiseAND(F.col("_place")))))
    covered = F.transform("_places", lambda p, i: F.least(F.lit(3).cast("bigint"), F.get("_places", i + 1) - p))
    total = F.aggregate(covered, F.lit(0).cast("bigint"), lambda so_far, n: so_far + n)
    return add(docs, measure, F.when(F.col("_repeats"), total).otherwise(0)).drop("_windows", "_places")


def measure(docs: DataFrame, rules: Sequence[Rule], text_column: str = "text", report: Sequence[str] = ()) -> DataFrame:
    """Add the measures of ``rules`` and the boolean ``kept``, true if no rule rejects the text.

    Measures named in ``report`` are computed for every row, the others only until a rule rejects the
    text.  A null text counts as empty.  Columns of ``docs`` must not be named like a measure.
    """
    df = docs.withColumn("_text", F.coalesce(text_column, F.lit("")))
    df = df.withColumn("_words", F.array_remove(F.split("_text", _BLANK), ""))
    df = df.select(*docs.columns, "_text", F.size("_words").cast("bigint").alias("n_words"),
                   F.char_length(F.array_join("_words", "")).cast("bigint").alias("word_chars"),
                   F.transform("_words", lambda word: F.xxhash64(word)).alias("_codes"), F.lit(True).alias("kept"))
    measured = {"n_words", "word_chars"}
    for name in report:
        if name not in measured:
            df = _with_measure(df, name, F.lit(True))
            measured.add(name)
    for rule in rules:
        if rule.measure not in measured:
            df = _with_measure(df, rule.measure, F.col("kept"))
            measured.add(rule.measure)
        df = df.withColumn("kept", F.col("kept") & ~F.coalesce(F.expr(rule.rejects), F.lit(False)))
    return df


def cascade_order(docs: DataFrame, rules: Sequence[Rule] = RULES, text_column: str = "text",
                  sample_rows: int = SAMPLE_ROWS) -> list[Rule]:
    """The rules by rejections per second on a sample of about ``sample_rows`` documents."""
    checkpoint_dir(docs.sparkSession)
    share = min(1.0, sample_rows / max(1, docs.count()))
    sample = docs.select(F.col(text_column).alias("text")).sample(share, seed=1).checkpoint()

    def worth(rule: Rule) -> float:
        start = time.perf_counter()
        rejected = measure(sample, [rule]).agg(F.count_if(~F.col("kept"))).first()[0]
        return rejected / (time.perf_counter() - start)

    measure(sample, rules[:1]).agg(F.count_if("kept")).first()  # compile once before timing
    return sorted(rules, key=worth, reverse=True)


def keep_good(docs: DataFrame, rules: Sequence[Rule] = RULES, text_column: str = "text") -> DataFrame:
    """The documents that no rule rejects, with their own columns only; an empty text is rejected."""
    packed = docs.select(F.struct("*").alias("_row"), F.col(text_column).alias("_source"))
    order = cascade_order(docs, rules, text_column)
    judged = measure(packed, order, "_source").select("_row", "kept")
    return fence(judged).where("kept").select("_row.*")


def document_quality(docs: DataFrame, rules: Sequence[Rule] = RULES, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Measures and verdict per document.

    Returns the id, ``n_words``, ``word_chars`` (characters in words), ``n_symbols`` (``# * $ % & | < >``),
    ``n_dup_lines`` (non-blank lines equal to an earlier one), ``n_repeat_words`` (words inside 3-word
    windows that occur more than once), ``base_failed`` (under 50 words, or over half of them repeated)
    and ``kept``.  Null texts count as empty; ids may be null or repeated.
    """
    report = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    rows = docs.select(F.col(id_column).alias("_id"), F.col(text_column).alias("_source"))
    failed = F.expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words")
    return measure(rows, cascade_order(docs, rules, text_column), "_source", report).select(
        F.col("_id").alias(id_column), *report, failed.alias("base_failed"), (F.col("kept") & ~failed).alias("kept"))


def document_quality_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality measures and verdicts of all documents."""
    return document_quality(spark.read.parquet(f"{source_dir}/documents.parquet"))
