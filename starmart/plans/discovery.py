"""Listening-graph and learning jobs: artist transition rank, recommendations, churn, clusters.

All learning uses Spark ML estimators on features built with DataFrame aggregations; nothing is
collected to the driver except model parameters.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.temporal import epoch_ms_to_date
from starmart.operators.factors import best_unseen
from starmart.operators.graph import pagerank
from starmart.operators.keys import with_dense_index
from starmart.operators.sequences import with_previous
from starmart.plans.star import StarInputs
from starmart.session import written_once

# ---------------------------------------------------------------------------------------------
# Artist transition rank
# ---------------------------------------------------------------------------------------------


def artist_transitions(songplays: DataFrame) -> DataFrame:
    """Edges a -> b, weight = times a play of b follows a play of a in the same session."""
    rows = songplays.where(
        F.col("user_id").isNotNull() & F.col("session_id").isNotNull()
        & F.col("start_time").isNotNull() & F.col("artist_id").isNotNull()
    ).select("user_id", "session_id", "start_time", "songplay_id", "song_id", "artist_id")
    prev = with_previous(rows, ["user_id", "session_id"], F.to_date("start_time"),
                         ["start_time", "songplay_id", "song_id", "artist_id"], ["artist_id"])
    moves = prev.where(F.col("prev_artist_id").isNotNull()
                       & (F.col("prev_artist_id") != F.col("artist_id")))
    return moves.groupBy(F.col("prev_artist_id").alias("src"), F.col("artist_id").alias("dst")).agg(
        F.count(F.lit(1)).alias("weight"))


def artist_transition_rank(songplays: DataFrame, tol: float = 1e-10) -> DataFrame:
    ranks = pagerank(artist_transitions(songplays), tol=tol)
    return ranks.select(F.col("node").alias("artist_id"), "rank")


# ---------------------------------------------------------------------------------------------
# Recommendations from implicit feedback
# ---------------------------------------------------------------------------------------------


def song_recommendations(songplays: DataFrame, n: int = 10, rank: int = 16, max_iter: int = 10,
                         reg: float = 0.05, alpha: float = 10.0, seed: int = 7) -> DataFrame:
    """Top ``n`` songs each listener has not played, from an implicit-feedback ALS model."""
    plays = songplays.where(F.col("user_id").isNotNull() & F.col("song_id").isNotNull())
    counts = written_once(plays.groupBy("user_id", "song_id").agg(F.count(F.lit(1)).cast("float").alias("plays")))
    songs = with_dense_index(counts.select("song_id").distinct(), ["song_id"], "song_ix")
    songs = songs.select(F.col("song_ix").cast("int").alias("song_ix"), "song_id")
    ratings = written_once(counts.join(songs, "song_id").select("user_id", "song_ix", "plays"))
    model = ALS(userCol="user_id", itemCol="song_ix", ratingCol="plays", implicitPrefs=True,
                rank=rank, maxIter=max_iter, regParam=reg, alpha=alpha, seed=seed,
                coldStartStrategy="drop").fit(ratings)
    best = best_unseen(model.userFactors.toDF("user", "features"), model.itemFactors.toDF("item", "features"),
                       ratings.select(F.col("user_id").alias("user"), F.col("song_ix").alias("item")), n)
    return best.join(songs, F.col("item") == F.col("song_ix")).select(
        F.col("user").alias("user_id"), F.col("rank").cast("int"), "song_id", F.col("score").cast("double"))


# ---------------------------------------------------------------------------------------------
# Churn model
# ---------------------------------------------------------------------------------------------

CANCEL_PAGE = "cancel_confirmed"
HORIZON_DAYS = 30
# Pages counted as features over the 30 days before a cut-off date.
FEATURE_PAGES = ("play", "like", "dislike", "ad", "add_playlist", "add_friend", "help", "error",
                 "downgrade", "upgrade", "settings", "logout")


def churn_features(events: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Per (user, cutoff): activity counts in the 30 days before the cutoff and the label."""
    rows = events.where(F.col("userId").isNotNull() & F.col("ts").isNotNull()).select(
        F.col("userId").alias("user_id"), epoch_ms_to_date("ts").alias("day"), "page", "level",
        "sessionId", "ts")
    joined = rows.join(F.broadcast(cutoffs), (rows.day < cutoffs.cutoff)
                       & (rows.day >= F.date_sub(cutoffs.cutoff, HORIZON_DAYS)))
    aggs = [F.count(F.lit(1)).alias("events"),
            F.count_distinct("sessionId").alias("sessions"),
            F.count_distinct("day").alias("active_days"),
            F.max_by(F.when(F.col("level") == "paid", 1.0).otherwise(0.0), "ts").alias("paid")]
    aggs += [F.count_if(F.col("page") == p).alias(f"n_{p}") for p in FEATURE_PAGES]
    feats = joined.groupBy("user_id", "cutoff").agg(*aggs)
    cancels = rows.where(F.col("page") == CANCEL_PAGE).select("user_id", F.col("day").alias("cday"))
    future = feats.join(cancels, (feats.user_id == cancels.user_id)
                        & (cancels.cday >= feats.cutoff)
                        & (cancels.cday < F.date_add(feats.cutoff, HORIZON_DAYS)), "left_semi")
    labelled = feats.join(future.select("user_id", "cutoff", F.lit(1.0).alias("label")),
                          ["user_id", "cutoff"], "left")
    return labelled.withColumn("label", F.coalesce("label", F.lit(0.0)))


def _monthly_cutoffs(events: DataFrame) -> DataFrame:
    days = events.where(F.col("ts").isNotNull()).select(epoch_ms_to_date("ts").alias("d"))
    span = days.agg(F.min("d").alias("lo"), F.max("d").alias("hi"))
    return span.select(F.explode(F.sequence(F.date_add("lo", HORIZON_DAYS), F.col("hi"),
                                            F.expr("INTERVAL 7 DAYS"))).alias("cutoff"))


def churn_model(events: DataFrame, seed: int = 11):
    """Fit a logistic model of cancellation within 30 days; return (model, scored current users).

    Training cut-offs are weekly dates whose 30-day label window is fully observed; current users
    are scored on the 30 days before the day after the last logged event.
    """
    cutoffs = _monthly_cutoffs(events)
    last_day = events.where(F.col("ts").isNotNull()).agg(F.max(epoch_ms_to_date("ts"))).scalar()
    train_cut = cutoffs.where(F.col("cutoff") <= F.date_sub(last_day, HORIZON_DAYS))
    feature_cols = ["events", "sessions", "active_days", "paid"] + [f"n_{p}" for p in FEATURE_PAGES]
    assembler = VectorAssembler(inputCols=feature_cols, outputCol="features")
    # Cut the lineage once: the optimiser reads the training set many times.
    train = assembler.transform(churn_features(events, train_cut)).checkpoint()
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01,
                            standardization=True)
    model = lr.fit(train)
    now = events.sparkSession.range(1).select(F.date_add(last_day, 1).alias("cutoff"))
    current = assembler.transform(churn_features(events, now))
    scored = model.transform(current).select(
        "user_id", F.col("cutoff").alias("as_of"),
        vector_to_array(F.col("probability"))[1].alias("churn_probability"),
        (F.col("prediction") == 1.0).alias("at_risk"))
    return model, scored


# ---------------------------------------------------------------------------------------------
# Taste clusters
# ---------------------------------------------------------------------------------------------


@F.udf(VectorUDT())
def _share_vector(size, indices, values):
    """Sparse vector of one user's play shares (a per-user helper, not per event)."""
    order = sorted(range(len(indices)), key=lambda i: indices[i])
    return SparseVector(size, [indices[i] for i in order], [values[i] for i in order])


def user_taste_clusters(songplays: DataFrame, k: int = 6, seed: int = 5) -> DataFrame:
    """K-means clusters of listeners by the share of their plays going to each artist."""
    plays = songplays.where(F.col("user_id").isNotNull() & F.col("artist_id").isNotNull())
    per = plays.groupBy("user_id", "artist_id").agg(F.count(F.lit(1)).alias("n"))
    artists = with_dense_index(per.select("artist_id").distinct(), ["artist_id"], "artist_ix")
    size = artists.count()
    totals = per.groupBy("user_id").agg(F.sum("n").alias("plays"))
    shares = per.join(artists, "artist_id").join(totals, "user_id").select(
        "user_id", "plays", F.col("artist_ix").cast("int").alias("ix"),
        (F.col("n") / F.col("plays")).alias("share"))
    # One row per user with the (artist, share) pairs it has; bounded by the number of artists.
    vectors = shares.groupBy("user_id", "plays").agg(
        F.collect_list("ix").alias("ix"), F.collect_list("share").alias("sh")
    ).select("user_id", "plays", _share_vector(F.lit(size), "ix", "sh").alias("features"))
    vectors = vectors.checkpoint()
    n_users = vectors.count()
    model = KMeans(k=max(1, min(k, n_users)), seed=seed, featuresCol="features").fit(vectors)
    return model.transform(vectors).select(
        "user_id", F.col("prediction").cast("int").alias("cluster"), "plays")


# ---------------------------------------------------------------------------------------------
# Jobs
# ---------------------------------------------------------------------------------------------


def artist_transition_rank_job(spark, source_dir):
    return artist_transition_rank(StarInputs(spark, source_dir).songplays())


def song_recommendations_job(spark, source_dir):
    return song_recommendations(StarInputs(spark, source_dir).plays())


def churn_model_job(spark, source_dir):
    events = StarInputs(spark, source_dir).events_unnumbered().select("userId", "ts", "page", "level", "sessionId")
    return churn_model(written_once(events))[1]  # the dates and both feature tables read the events again


def user_taste_clusters_job(spark, source_dir):
    return user_taste_clusters(StarInputs(spark, source_dir).plays())
