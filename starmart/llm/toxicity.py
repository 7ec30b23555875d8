"""Scores texts for toxicity with one Kneser-Ney language model per class.

A class predicts every word from the one before it by its own discounted pair counts.  What the discount
takes goes to the class's single-word model, and what is discounted there to a backoff that both classes
share, in which a word counts by the number of different words it follows.  Rare expressions thus weigh
nearly alike in both models, and only what one class clearly prefers moves the score.  The score is the
difference of the length-normalised log-likelihoods, mapped to a probability by a logistic curve fitted
on labelled texts that the counts have not seen.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.words import mix, text_slices, word_hashes
from starmart.session import checkpoint_dir

MAX_LABELLED = 20_000  # labelled texts the models are fitted on, chosen by hash
DISCOUNT = 1.0  # occurrences taken from every count of a class; the backoff gets them
SHARED = 20.0  # occurrences that the shared backoff weighs as, for a word that follows many others
PAIR_SHARED = 60.0  # the same for the backoff of word pairs
CHANCE_RATIO = 0.7  # log-ratio that ordinary words reach by chance; only what exceeds it counts
FOLDS = 5


def _fold(id_column: str) -> Column:
    return F.crc32(F.coalesce(F.col(id_column).cast("string"), F.lit("")).cast("binary")) % FOLDS


def _before(words: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The word before each word, 0 for the first of a text."""
    before = np.zeros_like(words)
    before[1:] = words[:-1]
    before[(np.cumsum(counts) - counts)[counts > 0]] = 0
    return before


def _pair_codes(words: np.ndarray, counts: np.ndarray) -> np.ndarray:
    return mix(_before(words, counts)) + words


def _pair_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Word pairs of each slice with their counts in toxic and in other texts."""
    for batch in text_slices(batches):
        words, counts = word_hashes(batch.column("text"), bare=True)
        if not len(words):
            continue
        before = _before(words, counts)
        toxic = np.repeat(batch.column("toxic").to_numpy() == 1, counts)
        _, first, pair = np.unique(mix(before) + words, return_index=True, return_inverse=True)
        yield pa.record_batch({"word": words[first].view(np.int64), "before": before[first].view(np.int64),
                               "toxic": np.bincount(pair[toxic], minlength=len(first)),
                               "other": np.bincount(pair[~toxic], minlength=len(first))})


def _looked_up(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, missing: np.ndarray | float = 0.0) -> np.ndarray:
    """The value of every wanted key among the sorted ``keys``, or ``missing``."""
    if not len(keys):
        return np.broadcast_to(missing, wanted.shape).astype(float)
    place = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[place] == wanted, values[place], missing)


class ToxicityModel:
    """Log-likelihood ratio of words and word pairs, and the logistic curve that turns a text's mean into a score.

    ``words`` and ``pairs`` need only hold what one class has seen more than once: the discount takes the
    first occurrence, so all others have the ratio of their backoff.
    """

    def __init__(self, words: pa.Table, pairs: pa.Table, sizes: np.ndarray) -> None:
        codes = words["word"].to_numpy().view(np.uint64)
        order = np.argsort(codes)
        self.word = codes[order]
        share = (sizes + 1) / (sizes + 1).sum()
        seen = np.stack([words[c].to_numpy()[order] for c in ("toxic", "other")]).astype(float)
        follows = words["follows"].to_numpy()[order].astype(float)
        shared = SHARED * follows / (follows + 1)
        taken = np.minimum(seen, DISCOUNT).sum(axis=0) + shared
        lift = (np.maximum(seen - DISCOUNT, 0) / share[:, None] + taken) / (seen.sum(axis=0) + shared)
        self.word_ratio = np.log(lift[0] / lift[1])

        before, word = (pairs[c].to_numpy().view(np.uint64) for c in ("before", "word"))
        seen = np.stack([pairs[c].to_numpy() for c in ("toxic", "other")]).astype(float)
        at, last = np.searchsorted(self.word, before), np.searchsorted(self.word, word)
        heads = np.stack([words[c].to_numpy()[order][at] for c in ("toxic", "other")]) + PAIR_SHARED * share[:, None]
        taken = np.minimum(seen, DISCOUNT).sum(axis=0) + PAIR_SHARED / SHARED * shared[last]
        chances = np.maximum(seen - DISCOUNT, 0) / heads + taken / heads.sum(axis=0) * lift[:, last]
        code = mix(before) + word
        order = np.argsort(code)
        self.pair, self.pair_ratio = code[order], np.log(chances[0] / chances[1])[order]
        self.curve = np.array([-2.0, 0.0, 0.0])

    def features(self, texts: pa.Array) -> np.ndarray:
        """Per text: one, the mean ratio of its words, and the mean scaled by the root of the length."""
        words, counts = word_hashes(texts, bare=True)
        ratio = _looked_up(self.pair, self.pair_ratio, _pair_codes(words, counts), _looked_up(self.word, self.word_ratio, words))
        sums = np.zeros(len(words) + 1)
        np.cumsum(np.sign(ratio) * np.maximum(np.abs(ratio) - CHANCE_RATIO, 0), out=sums[1:])
        ends = np.cumsum(counts)
        total = sums[ends] - sums[ends - counts]
        length = np.maximum(counts, 1)
        return np.column_stack([np.ones(len(counts)), total / length, total / np.sqrt(length)])

    def calibrate(self, x: np.ndarray, y: np.ndarray) -> None:
        """Fit the curve by Newton steps with a small ridge; it stays low unless both classes are seen."""
        if len(np.unique(y)) < 2:
            return
        self.scale = np.maximum(x.std(axis=0), 1e-9)
        self.scale[0] = 1
        x, w = x / self.scale, np.zeros(3)
        for _ in range(30):
            p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
            w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(3), x.T @ (p - y) + 0.1 * w)
        self.curve = w / self.scale

    def scores(self, texts: pa.Array) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.features(texts) @ self.curve, -30, 30)))


def fit_toxicity(labelled: DataFrame, max_labelled: int = MAX_LABELLED) -> ToxicityModel:
    """Fit on rows ``(id, text, toxic)``; every fourth text fits the curve, the others the counts."""
    share = max(1, -(-labelled.count() // max_labelled))
    code = F.xxhash64("id")
    rows = labelled.where(F.pmod(code, F.lit(share)) == 0).withColumn("part", F.pmod(F.shiftright(code, 32), F.lit(4)))
    checkpoint_dir(labelled.sparkSession)
    classes = [F.sum("toxic").alias("toxic"), F.sum("other").alias("other")]
    pairs = (rows.where("part <> 0").select("text", "toxic")
             .mapInArrow(_pair_counts, "word bigint, before bigint, toxic bigint, other bigint")
             .groupBy("word", "before").agg(*classes).checkpoint())
    repeated = "toxic > 1 or other > 1"  # all others have the ratio of their backoff, see ToxicityModel
    words = pairs.groupBy("word").agg(*classes, F.count(F.lit(1)).alias("follows")).where(repeated)
    sizes = np.array([size or 0 for size in pairs.agg(*classes).first()], float)
    model = ToxicityModel(words.toArrow(), pairs.where("before <> 0").where(repeated).toArrow(), sizes)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            _, mean, scaled = model.features(batch.column("text")).T
            yield pa.record_batch({"mean": mean, "scaled": scaled, "toxic": batch.column("toxic").cast(pa.int32())})

    seen = (rows.where("part = 0").select("text", "toxic")
            .mapInArrow(features, "mean double, scaled double, toxic int").toArrow())
    x = np.column_stack([np.ones(len(seen)), seen["mean"].to_numpy(), seen["scaled"].to_numpy()])
    model.calibrate(x, seen["toxic"].to_numpy().astype(float))
    return model


def score_toxicity(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   label_column: str = "toxic") -> DataFrame:
    """Score every document: ``(<id_column>, held_out, score, predicted)``.

    Only labels of rows with crc32(id as text) mod 5 other than 0 are learned; the rest are ``held_out``.
    Null and empty texts get the score of a text without evidence.  Null labels are ignored, a null id is
    never joined to a label.  Without labels of both classes there is nothing to tell them apart by, and all
    scores are low.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    known = (labels.select(F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("toxic"))
             .where(F.col("toxic").isNotNull() & (_fold("id") != 0)))
    model = docs.sparkSession.sparkContext.broadcast(fit_toxicity(texts.where(_fold("id") != 0).join(known, "id")))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            yield pa.record_batch([batch.column("id"), pa.array(model.value.scores(batch.column("text")))], ["id", "score"])

    kind = docs.schema[id_column].dataType.simpleString()
    return texts.mapInArrow(score, f"id {kind}, score double").select(
        F.col("id").alias(id_column), (_fold("id") == 0).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def score_toxicity_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity scores of all documents, learned from the labels table."""
    return score_toxicity(*(spark.read.parquet(f"{source_dir}/{t}.parquet") for t in ("documents", "labels")))
