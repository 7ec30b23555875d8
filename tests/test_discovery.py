"""Graph rank against a brute-force power iteration; learned jobs checked on their guarantees."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from starmart.operators import factors
from starmart.operators.graph import pagerank
from starmart.plans import discovery
from starmart.plans.star import StarInputs

from .conftest import data_dir


def brute_pagerank(edges, d=0.85, tol=1e-12):
    nodes = sorted({a for a, _, _ in edges} | {b for _, b, _ in edges})
    ix = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    for a, b, w in edges:
        m[ix[b], ix[a]] += w
    out = m.sum(axis=0)
    r = np.full(n, 1.0 / n)
    while True:
        dangling = r[out == 0].sum()
        step = np.where(out > 0, r / np.where(out > 0, out, 1), 0.0)
        new = (1 - d) / n + d * (m @ step + dangling / n)
        if np.abs(new - r).sum() < tol:
            return dict(zip(nodes, new))
        r = new


def test_pagerank_matches_power_iteration(spark):
    # A made-up graph with a repeated edge, a cycle and a dangling node ("d").
    edges = [("a", "b", 1), ("a", "b", 2), ("b", "c", 1), ("c", "a", 1), ("c", "d", 4), ("b", "d", 1)]
    df = spark.createDataFrame(edges, "src string, dst string, weight long")
    got = {r["node"]: r["rank"] for r in pagerank(df).collect()}
    want = brute_pagerank(edges)
    assert got.keys() == want.keys()
    assert all(abs(got[k] - want[k]) < 1e-8 for k in want)
    assert abs(sum(got.values()) - 1) < 1e-9


@pytest.fixture(scope="module")
def plays(spark):
    return StarInputs(spark, data_dir("sf0.01")).plays().checkpoint()


def test_recommendations_are_unplayed_and_ten_per_listener(spark, plays):
    recs = discovery.song_recommendations(plays)
    played = plays.select("user_id", "song_id").distinct()
    assert recs.join(played, ["user_id", "song_id"]).count() == 0
    per_user = recs.groupBy("user_id").agg(F.count("*").alias("n"), F.countDistinct("rank").alias("r"))
    assert per_user.where((F.col("n") != 10) | (F.col("r") != 10)).count() == 0


def test_best_unseen_items_equal_all_scores_ranked(spark, monkeypatch):
    monkeypatch.setattr(factors, "ITEM_BLOCK", 300)
    rng = np.random.default_rng(3)
    users, items = rng.normal(size=(70, 4)).astype("float32"), rng.normal(size=(1000, 4)).astype("float32")
    # Made-up listening: user 0 has heard nearly everything, the others some of their favourites.
    scores = users @ items.T
    seen = [(0, i) for i in range(995)] + [(u, int(i)) for u in range(1, 70) for i in np.argsort(-scores[u])[:u]]
    got = factors.best_unseen(
        spark.createDataFrame([(u, v.tolist()) for u, v in enumerate(users)], "user int, features array<float>"),
        spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(items)], "item int, features array<float>"),
        spark.createDataFrame(seen, "user int, item int"), 10).orderBy("user", "rank").collect()
    for u, i in seen:
        scores[u, i] = -np.inf
    assert [(r["user"], r["item"]) for r in got] == [
        (u, i) for u in range(70) for i in np.argsort(-scores[u])[:10] if scores[u, i] > -np.inf]


def test_taste_clusters_cover_each_listener_once(spark, plays):
    clusters = discovery.user_taste_clusters(plays, k=4)
    listeners = plays.where(F.col("user_id").isNotNull() & F.col("artist_id").isNotNull()) \
        .select("user_id").distinct().count()
    assert clusters.count() == listeners == clusters.select("user_id").distinct().count()
    assert clusters.where((F.col("cluster") < 0) | (F.col("cluster") >= 4)).count() == 0


def test_churn_scores_are_probabilities(spark):
    events = StarInputs(spark, data_dir("sf0.01")).events_unnumbered()
    model, scored = discovery.churn_model(events)
    rows = scored.collect()
    assert rows and all(0.0 <= r["churn_probability"] <= 1.0 for r in rows)
    assert len({r["user_id"] for r in rows}) == len(rows)
