"""Finds and masks personal data with column expressions only.

Strict patterns find e-mail and IP addresses, card numbers that pass their check digit, and
international phone numbers; these spans are always selected.  Two loose patterns propose further spans
that look like numbers or addresses but miss the strict form.  Boosted trees, fitted on the candidates of
all documents, judge those by their format and context; strict finds serve as the examples to recognise.  A
threshold keeps the wanted precision; for it every candidate is scored by trees that have not seen it.  The
fitted trees become one nested CASE expression, so whole texts are searched without a join or a shuffle.

Positions are code points.  They follow from splitting a text at a pattern's matches and adding up the
lengths of what lies between and inside them.  Long lists of matches are added up, searched and masked
in blocks of about the root of their length, so that a text full of addresses takes little longer a
character than any other.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.session import checkpoint_dir

PRECISION = 0.99  # share of strict finds among the candidates above the threshold
MAX_BINS = 1024  # more than any feature has values, so that each value can split a tree
CONTEXT = 24  # characters before a candidate that may name it

# Matches start at the beginning of a run of allowed characters, or where the last match ended, which
# finds the leftmost matches without trying every character of a long run.
_LOCAL = "A-Za-z0-9._%+-"
KINDS = {
    "email": rf"(?:(?<![{_LOCAL}])|\G)[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){12,18}+(?![\x20-]?[0-9])",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
LOOSE = {
    "email": r"(?<![A-Za-z0-9])[A-Za-z0-9._%+-]{1,64}+\x20?(?:@|\(at\)|\[at\])\x20?[A-Za-z0-9-]{1,63}(?:\x20?(?:\.|\(dot\)|\[dot\])\x20?[A-Za-z0-9-]{1,63}){1,5}",
    "phone": r"(?<![A-Za-z0-9])[+(]?[0-9][0-9().\x20-]{5,30}[0-9](?![A-Za-z0-9])",
}
FEATURES = ("length", "digits", "separators", "dots", "groups", "plus", "bracket", "at", "check_digit", "zero", "named")


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _check_digit_fits(text: Column) -> Column:
    """Whether the digits of ``text`` pass the Luhn check of card numbers."""
    digits = F.transform(F.split(F.reverse(_digits(text)), ""), lambda d: F.coalesce(d.try_cast("int"), F.lit(0)))
    doubled = F.transform(digits, lambda d, i: F.when(i % 2 == 0, d).when(d > 4, 2 * d - 9).otherwise(2 * d))
    return F.aggregate(doubled, F.lit(0), lambda total, d: total + d) % 10 == 0


def _fits(kind: str, text: Column) -> Column:
    if kind == "ip":
        return F.forall(F.split(text, r"\."), lambda part: F.length(F.regexp_replace(part, "^0+", "")).between(0, 3)
                        & (F.coalesce(part.try_cast("int"), F.lit(0)) <= 255))
    if kind == "card":
        return _check_digit_fits(text)
    if kind == "phone":
        return F.length(_digits(text)).between(9, 15)
    return F.lit(True)


def _bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed only once."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _blocks(items: Column | str) -> Column:
    """An array cut into arrays of about the root of its length."""
    return _bound(F.ceil(F.sqrt(F.size(items))).cast("int"), lambda size: F.filter(F.transform(
        F.sequence(F.lit(0), size), lambda k: F.slice(items, k * size + 1, F.greatest(size, F.lit(1)))), lambda part: F.size(part) > 0))


def _running(numbers: str, combine: Callable[[Column, Column], Column]) -> Column:
    """For each of some whole numbers from 0 on, the sum or the largest of all up to it."""

    def scan(part: Column, start: Column) -> Column:
        state = F.struct(start.alias("last"), F.array().cast("array<int>").alias("all"))
        return F.aggregate(part, state, lambda state, x: _bound(combine(state["last"], x), lambda now: F.struct(
            now.alias("last"), F.concat(state["all"], F.array(now)).alias("all"))), lambda state: state["all"])

    return _bound(_blocks(numbers), lambda parts: _bound(
        scan(F.transform(parts, lambda part: F.aggregate(part, F.lit(0), combine)), F.lit(0)),
        lambda totals: F.flatten(F.transform(parts, lambda part, k: scan(part, F.coalesce(F.get(totals, k - 1), F.lit(0)))))))


def _with_matches(docs: DataFrame, name: str, pattern: str) -> DataFrame:
    """Add array ``name`` of ``(start, end, value, before)`` for all matches of ``pattern`` in ``_text``."""
    docs = docs.withColumn("_found", F.when(F.col("_text").rlike(pattern), F.regexp_extract_all("_text", F.lit(pattern), F.lit(0))))
    docs = docs.withColumn("_between", F.when(F.col("_found").isNotNull(), F.split("_text", pattern)))
    docs = docs.withColumn("_lengths", F.transform("_found", lambda value, i: F.char_length(F.get("_between", i)) + F.char_length(value)))
    ends = F.when(F.size("_found") > 0, _running("_lengths", lambda a, b: a + b))
    spans = _bound(ends, lambda ends: F.transform("_found", lambda value, i: F.struct(
        (F.get(ends, i) - F.char_length(value)).alias("start"), F.get(ends, i).alias("end"), value.alias("value"),
        F.right(F.get("_between", i), F.lit(CONTEXT)).alias("before"))))
    none = F.array().cast("array<struct<start:int,end:int,value:string,before:string>>")
    return docs.withColumn(name, F.coalesce(F.when(F.col("_found").isNotNull(), spans), none)).drop("_found", "_between", "_lengths")


def _with_strict(docs: DataFrame) -> DataFrame:
    """Add the strict finds of each kind as ``_<kind>``, and as ``_base`` those of all kinds as ``(kind, start, end)``."""
    for kind, pattern in KINDS.items():
        docs = _with_matches(docs, f"_{kind}", pattern)
        docs = docs.withColumn(f"_{kind}", F.transform(F.filter(f"_{kind}", lambda s: _fits(kind, s["value"])), lambda s: F.struct(
            F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end"))))
    return docs.withColumn("_base", F.concat(*(f"_{kind}" for kind in KINDS)))


def _features(span: Column) -> list[Column]:
    """Format and context of a candidate, in the order of ``FEATURES``."""
    value = span["value"]

    def count(pattern: str) -> Column:
        return F.regexp_count(value, F.lit(pattern))

    named = span["before"].rlike(r"(?i)(?:mail|phone|tel|fon|mobil|call|fax|card|karte|tarjeta|carte|contact|ip)\W*(?:\w+\W+)?$")
    return [c.cast("double") for c in (
        F.char_length(value), count("[0-9]"), count(r"[\x20()-]"), count(r"\."), count("[0-9]+"), value.startswith("+"),
        value.contains("("), value.contains("@"), _check_digit_fits(value), value.startswith("0"), named)]


def _tree_value(node, features: list[Column]) -> Column:
    """The prediction of a fitted tree as nested conditions."""
    if node.subtreeDepth() == 0:
        return F.lit(float(node.prediction()))
    split = node.split()
    return F.when(features[split.featureIndex()] <= float(split.threshold()), _tree_value(node.leftChild(), features)).otherwise(
        _tree_value(node.rightChild(), features))


class SpanModel:
    """Boosted trees and the margin from which a candidate is selected; without trees none is."""

    def __init__(self, trees: GBTClassificationModel | None = None, threshold: float = 0.0) -> None:
        self.trees, self.threshold = trees, threshold

    def selects(self, span: Column) -> Column:
        if self.trees is None:
            return F.lit(False)
        features = _features(span)
        parts = [_tree_value(tree._call_java("rootNode"), features) * float(weight)
                 for tree, weight in zip(self.trees.trees, self.trees.treeWeights)]
        return sum(parts[1:], parts[0]) >= self.threshold


def _overlaps_strict(span: Column) -> Column:
    """Whether a span meets a strict find.  Those of one kind are in order and apart, so halving finds the next one."""

    def meets(found: str) -> Column:
        def skip(passed: Column, bit: Column) -> Column:
            step = F.call_function("shiftleft", F.lit(1), bit)
            return F.when(F.get(found, passed + step - 1)["end"] <= span["start"], passed + step).otherwise(passed)

        bits = F.sequence(F.length(F.bin(F.size(found))) - 1, F.lit(0))
        passed = F.aggregate(bits, F.lit(0), skip)
        return (F.size(found) > 0) & F.coalesce(F.get(found, passed)["start"] < span["end"], F.lit(False))

    return reduce(lambda a, b: a | b, (meets(f"_{kind}") for kind in KINDS))


def fit_span_model(docs: DataFrame, text_column: str = "text") -> SpanModel:
    """Fit the trees and calibrate the threshold, both on the candidates of all documents.

    Each half of the texts is scored by trees fitted on the other half, which gives the threshold; the trees of the
    model are fitted on both.  Candidates of equal features and label are counted first, so the trees read each kind
    once, by its weight.
    """
    checkpoint_dir(docs.sparkSession)
    texts = docs.select(F.col(text_column).alias("_text")).where(F.col("_text").rlike("[0-9@]"))
    spans = _with_strict(texts)
    for kind, pattern in LOOSE.items():
        spans = _with_matches(spans, f"_loose_{kind}", pattern)
    rows = spans.select("_text", *(f"_{k}" for k in KINDS), F.explode(F.concat(*(f"_loose_{k}" for k in LOOSE))).alias("span"))
    rows = rows.select(F.pmod(F.xxhash64("_text", F.lit(1)), F.lit(2)).alias("half"),
                       _overlaps_strict(F.col("span")).cast("double").alias("label"),
                       *(f.alias(name) for name, f in zip(FEATURES, _features(F.col("span")))))
    kinds = rows.groupBy("half", "label", *FEATURES).agg(F.count(F.lit(1)).cast("double").alias("weight"))
    table = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(kinds).select("half", "label", "features", "weight").checkpoint()
    labels = {row["half"]: row["n"] for row in table.groupBy("half").agg(F.count_distinct("label").alias("n")).collect()}
    if labels != {0: 2, 1: 2}:
        return SpanModel()
    boosting = GBTClassifier(maxIter=8, maxDepth=3, stepSize=0.3, maxBins=MAX_BINS, seed=1, weightCol="weight")
    halves = [table.where(F.col("half") == half) for half in (0, 1)]
    scored = boosting.fit(halves[0]).transform(halves[1]).unionByName(boosting.fit(halves[1]).transform(halves[0]))
    trees = boosting.fit(table)
    margin = F.round(vector_to_array("rawPrediction")[1], 3)  # the weighted sum of the trees, as SpanModel.selects adds it up
    steps = scored.groupBy(margin.alias("margin")).agg(
        F.sum(F.col("label") * F.col("weight")).alias("right"), F.sum("weight").alias("n")).orderBy(F.desc("margin")).collect()
    right = n = 0
    threshold = None
    for step in steps:
        right, n = right + step["right"], n + step["n"]
        if right >= PRECISION * n:
            threshold = step["margin"] - 0.001
    return SpanModel() if threshold is None else SpanModel(trees, threshold)


def _with_spans(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Add ``_base`` and ``_spans``, the strict finds and those that the trees add to them."""
    docs = _with_strict(docs)
    extra = []
    for kind, pattern in LOOSE.items():
        docs = _with_matches(docs, f"_loose_{kind}", pattern)
        chosen = F.filter(f"_loose_{kind}", lambda s: ~_overlaps_strict(s) & model.selects(s))
        extra.append(F.transform(chosen, lambda s: F.struct(F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end"))))
    by_kind = [F.filter("_all", lambda s: s["kind"] == kind) for kind in KINDS]
    return docs.withColumn("_all", F.array_sort(F.concat("_base", *extra))).withColumn("_spans", F.concat(*by_kind)).drop(
        "_all", *(f"_loose_{k}" for k in LOOSE))


def _listed(spans: str) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def find_personal_data(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", model: SpanModel | None = None) -> DataFrame:
    """Personal data of every document.

    Returns the id, the counts ``n_email``, ``n_ip``, ``n_card`` and ``n_phone`` of strict finds, the SHA-256
    ``base_sha256`` of their list, and ``spans``, the list of all selected spans as ``kind:start:end``.  A
    null text counts as empty; repeated rows and null ids are reported as they come.
    """
    model = model or fit_span_model(docs, text_column)
    rows = docs.select(F.col(id_column).alias("_id"), F.coalesce(text_column, F.lit("")).alias("_text"))
    counts = [F.size(f"_{kind}").cast("bigint").alias(f"n_{kind}") for kind in KINDS]
    return _with_spans(rows, model).select(F.col("_id").alias(id_column), *counts, F.sha2(_listed("_base"), 256).alias("base_sha256"),
                                           _listed("_spans").alias("spans"))


def mask_personal_data(docs: DataFrame, text_column: str = "text", model: SpanModel | None = None) -> DataFrame:
    """Replace every selected span by its kind in angle brackets; null texts stay null."""
    model = model or fit_span_model(docs, text_column)
    rows = _with_spans(docs.select(F.struct("*").alias("_row"), F.col(text_column).alias("_text")), model)
    rows = rows.withColumn("_order", F.array_sort(F.transform("_spans", lambda s: F.struct(s["start"], s["end"], s["kind"]))))
    rows = rows.withColumn("_ends", F.transform("_order", lambda s: s["end"]))
    rows = rows.withColumn("_reach", F.when(F.size("_order") > 0, _running("_ends", lambda a, b: F.greatest(a, b))))

    def cut(s: Column, i: Column) -> Column:
        """The text kept before a span, from ``start`` to ``end``, and the mark that follows it."""
        before = F.coalesce(F.get("_reach", i - 1), F.lit(0))
        mark = F.when(s["start"] >= before, F.concat(F.lit("<"), s["kind"], F.lit(">"))).otherwise("")
        return F.struct(before.alias("start"), F.greatest(s["start"], before).alias("end"), mark.alias("mark"))

    def masked_block(cuts: Column) -> Column:
        first = F.get(cuts, F.lit(0))["start"]
        part = F.substring(F.col("_text"), first + 1, F.element_at(cuts, -1)["end"] - first)
        return _bound(part, lambda part: F.array_join(F.transform(cuts, lambda c: F.concat(
            F.substring(part, c["start"] - first + 1, c["end"] - c["start"]), c["mark"])), ""))

    rows = rows.withColumn("_cuts", F.transform("_order", cut))
    masked = F.concat(F.array_join(F.transform(_blocks("_cuts"), masked_block), ""),
                      F.substring(F.col("_text"), F.element_at("_reach", -1) + 1, F.char_length("_text")))
    text = F.when(F.size("_order") > 0, masked).otherwise(F.col("_text"))
    return rows.select(*(text.alias(c) if c == text_column else F.col("_row")[c].alias(c) for c in docs.columns))


def personal_data_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data found in all documents."""
    return find_personal_data(spark.read.parquet(f"{source_dir}/documents.parquet"))
