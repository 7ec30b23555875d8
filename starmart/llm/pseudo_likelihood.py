"""Scores texts by how well a small masked language model predicts each word from both of its sides.

The network sees the two words before and the two words after a masked word, adds up their vectors,
and predicts the word in two steps: first its group of 64 words of similar frequency, then the word
within the group.  Frequent words of the corpus have a number of their own, the others share numbers by
hash.  A word that shares its number has that number's probability times its own share of the number's
occurrences in the corpus, so the network stays small while every word of the corpus counts.  The sum of
the conditional log-probabilities of all words is the text's pseudo-log-likelihood.

Training runs where the texts are: every task passes over its own documents with numpy, starting from
the same network, and the networks are then averaged, once per round.  Each round takes its share of the
texts, so that every word of the corpus is predicted once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.words import text_slices, word_hashes
from starmart.session import checkpoint_dir

GROUP = 64
WORDS = GROUP * GROUP  # word numbers, of which the first FREQUENT belong to one word each
FREQUENT = 3072
SHARED = WORDS - FREQUENT
WIDTH = 16
SIDES = (-2, -1, 1, 2)
ROUNDS = 2
AVERAGED_TASKS = 1000  # networks averaged at once, so that no group holds those of all tasks
STEP_WORDS = 1024
CHUNKS = 256
BUCKET_WORDS = 1 << 20  # occurrences of words with shared numbers that one task counts at a time

_SHAPES = [(len(SIDES), WORDS + 1, WIDTH), (WIDTH, GROUP), (GROUP,), (GROUP, WIDTH), (WIDTH, GROUP), (GROUP, GROUP)]


def _new_weights() -> np.ndarray:
    random = np.random.default_rng(7)
    return np.concatenate([random.normal(0, 0.1, int(np.prod(s))).astype(np.float32) for s in _SHAPES])


def _views(weights: np.ndarray) -> list[np.ndarray]:
    """The weight matrices as views of the flat vector."""
    cuts = np.cumsum([int(np.prod(s)) for s in _SHAPES])[:-1]
    return [part.reshape(shape) for part, shape in zip(np.split(weights, cuts), _SHAPES)]


def word_numbers(texts: pa.Array, frequent: np.ndarray, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash and number of every word, the numbers around it (``WORDS`` outside the text), and words per text."""
    words, counts = word_hashes(texts)
    number = FREQUENT + (words % np.uint64(SHARED)).astype(np.int64)
    if len(frequent) and len(words):
        place = np.minimum(np.searchsorted(frequent, words), len(frequent) - 1)
        number = np.where(frequent[place] == words, ranks[place], number)
    text = np.repeat(np.arange(len(counts)), counts)
    around = np.full((len(SIDES), len(words)), WORDS)
    for k, side in enumerate(SIDES):
        to, of = (slice(side, None), slice(None, -side)) if side > 0 else (slice(None, side), slice(-side, None))
        around[k, of] = np.where(text[to] == text[of], number[to], WORDS)
    return words, number, around, counts


def _lowered(x: np.ndarray) -> np.ndarray:
    """Take its maximum from ``x``, or from each row its own where one maximum would let other rows vanish in ``exp``."""
    top = x.max()
    x -= top if top - x.min() < 80 else x.max(axis=1, keepdims=True)
    return x


def _softmax(x: np.ndarray) -> np.ndarray:
    np.exp(_lowered(x), out=x)
    x /= (x @ np.ones(x.shape[1], x.dtype))[:, None]
    return x


def log_chances(weights: np.ndarray, number: np.ndarray, around: np.ndarray) -> np.ndarray:
    """Log-probability of every number given the numbers around it."""
    vectors, to_group, group_bias, shift, to_word, word_bias = _views(weights)
    out, ones = np.empty(len(number), np.float32), np.ones(GROUP, np.float32)
    for a in range(0, len(number), STEP_WORDS):
        group, word = np.divmod(number[a : a + STEP_WORDS], GROUP)
        hidden = np.tanh(sum(v.take(i, axis=0) for v, i in zip(vectors, around[:, a : a + STEP_WORDS])))
        rows = np.arange(len(group))
        total = np.zeros(len(group), np.float32)
        for logits, target in ((hidden @ to_group + group_bias, group),
                               ((hidden + shift.take(group, axis=0)) @ to_word + word_bias.take(group, axis=0), word)):
            logits = _lowered(logits)
            total += logits[rows, target]
            total -= np.log(np.exp(logits, out=logits) @ ones)
        out[a : a + STEP_WORDS] = total
    return out


def _row_sums(index: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values of ``index``, and the sum of the rows of each; ``rows`` repeat as often as needed."""
    order = np.argsort(index.astype(np.int16), kind="stable")
    index = index[order]
    starts = np.flatnonzero(np.concatenate([[True], index[1:] != index[:-1]]))
    return index[starts], np.add.reduceat(rows.take(order % len(rows), axis=0), starts)


def train_step(weights: np.ndarray, speed: np.ndarray, number: np.ndarray, around: np.ndarray, rate: float = 0.1) -> None:
    """One Adagrad step on a group of words; ``speed`` sums the squared slopes so far.

    The vectors of words that do not occur have no slope and are left alone.
    """
    vectors, to_group, group_bias, shift, to_word, word_bias = _views(weights)
    group, word = np.divmod(number, GROUP)
    rows, n = np.arange(len(number)), np.float32(len(number))
    hidden = np.tanh(sum(v.take(i, axis=0) for v, i in zip(vectors, around)))
    moved = hidden + shift.take(group, axis=0)
    d_group = _softmax(hidden @ to_group + group_bias)
    d_word = _softmax(moved @ to_word + word_bias.take(group, axis=0))
    d_group[rows, group] -= 1
    d_word[rows, word] -= 1
    d_moved = d_word @ to_word.T
    d_hidden = (d_group @ to_group.T + d_moved) * (1 - hidden**2)
    of_group = np.zeros((GROUP, len(number)), np.float32)
    of_group[group, rows] = 1
    dense = [hidden.T @ d_group, np.ones(len(number), np.float32) @ d_group, of_group @ d_moved, moved.T @ d_word, of_group @ d_word]

    def move(part: np.ndarray, squares: np.ndarray, slopes: np.ndarray, at: np.ndarray | slice) -> None:
        slopes = slopes / n
        squares[at] += slopes**2
        part[at] -= rate * slopes / (np.sqrt(squares[at]) + 1e-6)

    at, slopes = _row_sums((around + np.arange(len(SIDES))[:, None] * (WORDS + 1)).ravel(), d_hidden)
    move(vectors.reshape(-1, WIDTH), _views(speed)[0].reshape(-1, WIDTH), slopes, at)
    move(weights[vectors.size :], speed[vectors.size :], np.concatenate([d.ravel() for d in dense]), slice(None))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches, max_bytes=1 << 24):
        words, n = np.unique(word_hashes(batch.column("text"))[0], return_counts=True)
        yield pa.record_batch({"word": words.view(np.int64), "n": n})


def _train(batches: Iterator[pa.RecordBatch], frequent: np.ndarray, ranks: np.ndarray, weights: np.ndarray, turn: int) -> Iterator[pa.RecordBatch]:
    """Train on all words of every text whose turn it is; the network comes back in chunks."""
    own, speed, trained, texts = weights.copy(), np.full(len(weights), 1e-8, np.float32), 0, 0
    for batch in text_slices(batches):
        chosen = np.arange((turn - texts) % ROUNDS, len(batch), ROUNDS)
        texts += len(batch)
        _, number, around, _ = word_numbers(batch.column("text").take(pa.array(chosen)), frequent, ranks)
        order = np.random.default_rng(trained).permutation(len(number))
        for a in range(0, len(order), STEP_WORDS):
            at = order[a : a + STEP_WORDS]
            train_step(own, speed, number[at], around[:, at])
        trained += len(order)
    if trained:
        yield pa.record_batch({"chunk": pa.array(range(CHUNKS), pa.int32()), "n": pa.array([trained] * CHUNKS, pa.int64()),
                               "weights": pa.array([c.tobytes() for c in np.array_split(own, CHUNKS)], pa.binary())})


def _average(parts: pd.DataFrame) -> pd.DataFrame:
    """Mean of one chunk of some networks, weighted by the words they were trained on."""
    weights = np.stack([np.frombuffer(w, np.float32) for w in parts["weights"]])
    mean = np.average(weights, axis=0, weights=parts["n"]).astype(np.float32)
    return pd.DataFrame({"chunk": parts["chunk"][:1], "n": [parts["n"].sum()], "weights": [mean.tobytes()]})


def fit_masked_model(docs: DataFrame, text_column: str = "text") -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Sorted hashes of the frequent words, their numbers, the trained weights, and how often each shared number occurs."""
    checkpoint_dir(docs.sparkSession)
    texts = docs.select(F.col(text_column).alias("text"))
    counts = texts.mapInArrow(_count_words, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n")).checkpoint()
    top = counts.orderBy(F.desc("n"), "word").limit(FREQUENT).toArrow()
    top_words = top["word"].to_numpy().view(np.uint64)
    sums = counts.groupBy(F.pmod("word", F.lit(SHARED)).alias("number")).agg(F.sum("n").alias("n")).toArrow()
    shared = np.zeros(SHARED, np.int64)
    shared[sums["number"].to_numpy()] = sums["n"].to_numpy()
    np.subtract.at(shared, (top_words % np.uint64(SHARED)).astype(np.int64), top["n"].to_numpy())
    ranks = np.argsort(top_words)
    frequent, weights = top_words[ranks], _new_weights()
    for turn in range(ROUNDS):
        start = docs.sparkSession.sparkContext.broadcast(weights)

        def train(batches: Iterator[pa.RecordBatch], turn: int = turn, start=start) -> Iterator[pa.RecordBatch]:
            return _train(batches, frequent, ranks, start.value, turn)

        parts = "chunk int, n bigint, weights binary"
        block = F.floor(F.spark_partition_id() / AVERAGED_TASKS).alias("block")  # first few tasks each, then all
        mean = (texts.mapInArrow(train, parts).select("*", block).groupBy("chunk", "block").applyInPandas(
            _average, parts).groupBy("chunk").applyInPandas(_average, parts).orderBy("chunk").collect())
        if mean:
            weights = np.concatenate([np.frombuffer(row.weights, np.float32) for row in mean])
    return frequent, ranks, weights, shared


def _joined(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    """The numbers that the binary values of a column hold, one value after the other."""
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def _with_shares(rows: pa.Table, shared: np.ndarray) -> pa.Table:
    """Replace the words of one bucket by the sums of their log-shares in each text.

    The bucket holds all occurrences of its words in the corpus.  Every shared number keeps one more
    occurrence in reserve for words that the corpus lacks.
    """
    words, times = _joined(rows["words"], np.uint64), _joined(rows["times"], np.int32)
    _, place = np.unique(words, return_inverse=True)
    found = np.bincount(place, weights=times)
    share = np.log(found[place] / (shared[(words % np.uint64(SHARED)).astype(np.int64)] + 1))
    places, sums, done = [], [], 0
    for size, texts, own in zip(rows["words"].to_pylist(), rows["places"].to_pylist(), rows["sums"].to_pylist()):
        part = slice(done, done + len(size) // 8)
        done = part.stop
        if len(size):
            in_text = np.bincount(np.frombuffer(texts, np.int32), weights=np.repeat(share[part], times[part]))
            kept = np.flatnonzero(in_text)
            texts, own = kept.astype(np.int32).tobytes(), in_text[kept].tobytes()
        places.append(texts)
        sums.append(own)
    return pa.table({"slice": rows["slice"], "ids": rows["ids"], "n_words": rows["n_words"],
                     "places": pa.array(places, pa.binary()), "sums": pa.array(sums, pa.binary())})


def _summed(rows: pa.Table) -> pa.Table:
    """The texts of one slice with the sums of all buckets."""
    n_words = _joined(rows["n_words"], np.int64)
    total = np.bincount(_joined(rows["places"], np.int32), weights=_joined(rows["sums"], np.float64), minlength=len(n_words))
    return pa.table({"id": pa.chunked_array([c.flatten() for c in rows["ids"].chunks], rows["ids"].type.value_type),
                     "n_words": n_words, "log_likelihood": total})


def score_pseudo_likelihood(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Score every document with a model trained on all of them.

    Rows ``(<id_column>, n_words, log_likelihood, per_word)``; a text without words, or a null one, has
    the likelihood 0 and a null ``per_word``.  Repeated rows and null ids are scored as they come.
    ``docs`` must give its rows in the same order whenever it is read, as a stored table does.
    """
    fitted = fit_masked_model(docs, text_column)
    model, shared = docs.sparkSession.sparkContext.broadcast(fitted[:3]), fitted[3]
    buckets = 1 + int(shared.sum()) // BUCKET_WORDS
    kind = docs.schema[id_column].dataType.simpleString()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, ranks, weights = model.value
        for at, batch in enumerate(text_slices(batches, max_bytes=1 << 24), TaskContext.get().partitionId() << 32):
            words, number, around, counts = word_numbers(batch.column("text"), frequent, ranks)
            sums = np.concatenate([[0.0], np.cumsum(log_chances(weights, number, around), dtype=float)])
            ends = np.cumsum(counts)
            rare = np.flatnonzero(number >= FREQUENT)
            rare = rare[np.argsort(words[rare])]
            text = np.searchsorted(ends, rare, "right").astype(np.int32)
            word, first, times = np.unique(words[rare], return_index=True, return_counts=True)
            bucket = ((word >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)
            used, cuts = np.unique(bucket, return_index=True)
            cuts, first = np.append(cuts, len(word)), np.append(first, len(rare))
            spans = list(zip(cuts[:-1], cuts[1:]))
            ids = pa.ListArray.from_arrays(pa.array([0, len(batch)], pa.int32()), batch.column("id"))
            yield pa.record_batch({
                "slice": pa.array([at] * (len(used) + 1), pa.int64()), "bucket": pa.array([at % buckets, *used], pa.int64()),
                "ids": pa.concat_arrays([ids, pa.nulls(len(used), ids.type)]),
                "n_words": pa.array([counts.astype(np.int64).tobytes()] + [b""] * len(used), pa.binary()),
                "words": pa.array([b""] + [word[a:b].tobytes() for a, b in spans], pa.binary()),
                "times": pa.array([b""] + [times[a:b].astype(np.int32).tobytes() for a, b in spans], pa.binary()),
                "places": pa.array([np.arange(len(batch), dtype=np.int32).tobytes()] + [text[first[a]:first[b]].tobytes() for a, b in spans], pa.binary()),
                "sums": pa.array([(sums[ends] - sums[ends - counts]).tobytes()] + [b""] * len(used), pa.binary())})

    parts = f"slice bigint, ids array<{kind}>, n_words binary, places binary, sums binary"
    return (docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
            .mapInArrow(score, f"slice bigint, bucket bigint, ids array<{kind}>, n_words binary, words binary, times binary, places binary, sums binary")
            .groupBy("bucket").applyInArrow(lambda rows: _with_shares(rows, shared), parts)
            .groupBy("slice").applyInArrow(_summed, f"id {kind}, n_words bigint, log_likelihood double")
            .select(F.col("id").alias(id_column), "n_words", "log_likelihood",
                    F.when(F.col("n_words") > 0, F.col("log_likelihood") / F.col("n_words")).alias("per_word")))


def score_pseudo_likelihood_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Masked-model scores of all documents."""
    return score_pseudo_likelihood(spark.read.parquet(f"{source_dir}/documents.parquet"))
