"""One identity for all ids of an artist."""

import collections

import pytest

from starmart.operators.graph import connected_components
from starmart.plans import artist_identities


def test_ids_join_through_a_chain_of_names(spark):
    # Made-up artists: d, b and a are one through two names; blank and missing names join nothing.
    songs = spark.createDataFrame([("d", "Zoë"), ("b", " ZOË "), ("b", "Zed"), ("a", "zed"), ("c", " "), ("e", ""), ("f", None), (None, "Zed")],
                                  "artist_id string, artist_name string")
    identities = artist_identities.artist_identities(songs.union(songs)).checkpoint()
    # Play 1 matches songs under two ids of one artist.
    plays = spark.createDataFrame([(1, "a"), (1, "d"), (2, "b"), (3, "c"), (4, None)], "songplay_id bigint, artist_id string")
    assert sorted(map(tuple, artist_identities.count_identity_plays(identities, plays).collect())) == [
        ("a", "a", 3, 2), ("b", "a", 3, 2), ("c", "c", 1, 1), ("d", "a", 3, 2), ("e", "e", 1, 0), ("f", "f", 1, 0)]


def test_components_of_a_long_chain(spark):
    chain = spark.range(300).selectExpr("id AS a", "id + 1 AS b").union(spark.createDataFrame([(900, 901), (5, 5)], "a bigint, b bigint"))
    found = dict(map(tuple, connected_components(chain).collect()))
    assert found == {**dict.fromkeys(range(1, 301), 0), 901: 900}
