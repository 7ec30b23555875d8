"""Operators checked against brute-force versions on small made-up rows, odd rows included."""

import collections

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from starmart.operators.keys import with_dense_index
from starmart.operators.reports import top_per_group
from starmart.operators.sequences import running_count, time_bucket, with_previous
from starmart.plans.activity import sessionize_by_gap

from .conftest import data_dir


def test_dense_index_is_a_total_rank(spark):
    df = spark.range(0, 1000).select((F.col("id") * 7919 % 1000).alias("k"))
    for parts in (1, 3, 17):
        got = with_dense_index(df, ["k"], "ix", start=5, num_partitions=parts)
        assert sorted(tuple(r) for r in got.collect()) == [(i + 5, i) for i in range(1000)]


def test_previous_and_running_count_match_plain_window(spark):
    # Made-up timelines: two users, ties on ts, gaps around bucket edges, one hot user.
    rows = [("u1", t, i) for i, t in enumerate([0, 5, 5, 599_999, 600_000, 2_400_000, 9_999_999])]
    rows += [("hot", t * 1000, 100 + t) for t in range(0, 5000, 7)]
    rows += [("u2", 42, 7)]
    df = spark.createDataFrame(rows, "user string, ts long, seq int")
    order = ["ts", "seq"]
    got = with_previous(df, ["user"], time_bucket(F.col("ts")), order, ["ts", "seq"])
    w = Window.partitionBy("user").orderBy(*order)
    want = df.select("user", "ts", "seq", F.lag("ts").over(w).alias("prev_ts"),
                     F.lag("seq").over(w).alias("prev_seq"))
    assert sorted(map(tuple, got.select(*want.columns).collect())) == sorted(map(tuple, want.collect()))
    flag = F.col("seq") % 3 == 0
    got = running_count(df, ["user"], time_bucket(F.col("ts")), order, flag, "n")
    want = df.withColumn("n", F.sum(flag.cast("int")).over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).cast("int"))
    assert sorted(map(tuple, got.select(*want.columns).collect())) == sorted(map(tuple, want.collect()))


def test_sessionize_matches_python(spark):
    evs = [(1, t, i) for i, t in enumerate([0, 1_800_000, 3_600_001, 3_600_001, 10**8])]
    evs += [(2, 5, 10), (None, 7, 11), (3, None, 12)]
    df = spark.createDataFrame(evs, "userId int, ts long, event_id long")
    got = sorted(tuple(r) for r in sessionize_by_gap(df, order=("event_id",)).select(
        "user_id", "session_no", "events").collect())
    assert got == [(1, 1, 2), (1, 2, 2), (1, 3, 1), (2, 1, 1)]


def test_top_per_group_matches_full_sort(spark):
    rows = [("g%d" % (i % 3), "label%03d" % i, (i * 37) % 11) for i in range(300)]
    rows.append(("g0", None, 99))
    df = spark.createDataFrame(rows, "g string, label string, v long")
    got = top_per_group(df, ["g"], "v", "label", 4, spread=8)
    want = collections.defaultdict(list)
    for g, label, v in sorted(rows, key=lambda r: (r[0], -r[2], (r[1] is None, r[1] or ""))):
        if len(want[g]) < 4:
            want[g].append((label, v))
    have = collections.defaultdict(list)
    for r in got.orderBy("g", "rank").collect():
        have[r["g"]].append((r["label"], r["v"]))
    assert dict(have) == dict(want)


@pytest.mark.parametrize("scale", ["sf0.01"])
def test_approximations_within_bounds(spark, scale):
    from starmart.plans import activity, approx

    folder = data_dir(scale)
    exact = {r["day"]: r["active_users"] for r in activity.daily_active_users_job(spark, folder).collect()}
    est = {r["day"]: r["active_users"] for r in approx.approx_daily_active_users_job(spark, folder).collect()}
    assert exact.keys() == est.keys()
    assert all(abs(est[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_approximate_reports_meet_their_bounds(spark):
    from starmart.plans import approx
    from starmart.plans.star import StarInputs

    s = StarInputs(spark, data_dir("sf0.01"))
    plays = s.plays().checkpoint()
    events = s.events_unnumbered().checkpoint()

    exact = {r["song_id"]: r["n"] for r in plays.where(F.col("song_id").isNotNull())
             .groupBy("song_id").agg(F.count_distinct("user_id").alias("n")).collect()}
    est = {r["song_id"]: r["listeners"] for r in approx.approx_distinct_listeners(plays).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[k] - exact[k]) <= 0.1 * exact[k] for k in exact)

    n = plays.count()
    counts = {r["song_id"]: r["c"] for r in plays.where(F.col("song_id").isNotNull())
              .groupBy("song_id").agg(F.count("*").alias("c")).collect()}
    heavy = {r["song_id"]: r["plays_estimate"] for r in approx.approx_heavy_songs(plays).collect()}
    assert {k for k, c in counts.items() if c >= 0.01 * n} <= heavy.keys()
    assert all(counts[k] >= 0.005 * n and abs(v - counts[k]) <= 0.001 * n for k, v in heavy.items())

    lengths = collections.defaultdict(list)
    for r in events.where((F.col("page") == "play") & F.col("length").isNotNull()) \
            .select("level", "length").collect():
        lengths[r["level"]].append(r["length"])

    def exact_q(values, q):
        values = sorted(values)
        need = q * len(values)
        for i, v in enumerate(values, start=1):
            if i >= need:
                return v
        return values[-1]

    for r in approx.approx_length_quantiles(events).collect():
        vals = lengths[r["level"]]
        for q, got in ((0.5, r["p50"]), (0.95, r["p95"])):
            assert exact_q(vals, max(q - 0.01, 0)) <= got <= exact_q(vals, min(q + 0.01, 1))
