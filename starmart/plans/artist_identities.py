"""Gives all catalog ids of one artist a common identity, so that reports count each artist once."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.text import loose
from starmart.operators.graph import connected_components
from starmart.plans.star import StarInputs
from starmart.plans.star_sql import with_star
from starmart.session import checkpoint_dir
from starmart.sources.warehouse import Warehouse

MERGE_ARTIST_IDENTITIES_SQL = with_star(r""", names AS (
  SELECT DISTINCT artist_id AS a, regexp_replace(lower(nfc_normalize(artist_name)), '^\s+|\s+$', '', 'g') AS name
  FROM staged_songs WHERE artist_id IS NOT NULL),
links AS (SELECT DISTINCT n.a, m.a AS b FROM names n JOIN names m ON n.name = m.name AND n.name <> ''),
reached AS (SELECT DISTINCT a, a AS b FROM names UNION SELECT r.a, l.b FROM reached r JOIN links l ON r.b = l.a),
identities AS (SELECT a, min(b) AS identity, count(*) AS ids FROM reached GROUP BY a)
SELECT i.a AS artist_id, i.identity AS identity_id, i.ids, count(DISTINCT p.songplay_id) AS plays
FROM identities i JOIN identities o ON o.identity = i.identity LEFT JOIN songplays p ON p.artist_id = o.a GROUP BY ALL
""").replace("WITH", "WITH RECURSIVE", 1)


def artist_identities(songs: DataFrame) -> DataFrame:
    """``(artist_id, identity_id)`` for every artist id of the staged songs.

    Ids that share a name, apart from letter case, Unicode form and white space around it, are one artist, also through a
    chain of other ids.  The smallest id names the identity.  Each id of a name is linked with the smallest one only, so
    a common name gives as many links as it has ids.
    """
    checkpoint_dir(songs.sparkSession)
    known = songs.where(F.col("artist_id").isNotNull()).select("artist_id", "artist_name").distinct()
    named = known.withColumn("name", loose(F.col("artist_name"))).where("name <> ''").select("artist_id", "name").distinct().checkpoint()
    first = named.groupBy("name").agg(F.min("artist_id").alias("first_id"))
    merged = connected_components(named.join(first, "name").select("artist_id", "first_id"))
    return known.select("artist_id").distinct().join(merged.withColumnRenamed("node", "artist_id"), "artist_id", "left").select(
        "artist_id", F.coalesce("component", "artist_id").alias("identity_id"))


def count_identity_plays(identities: DataFrame, songplays: DataFrame) -> DataFrame:
    """Add to each artist id the number of ids and of distinct plays that its artist has in all."""
    # An event that matches songs under several ids of one artist is one play.
    plays = (songplays.join(identities, "artist_id").select("identity_id", "songplay_id").distinct()
             .groupBy("identity_id").agg(F.count(F.lit(1)).alias("plays")))
    ids = identities.groupBy("identity_id").agg(F.count(F.lit(1)).alias("ids"))
    return identities.join(ids.join(plays, "identity_id", "left"), "identity_id").select(
        "artist_id", "identity_id", "ids", F.coalesce("plays", F.lit(0)).alias("plays"))


def merge_artist_identities_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the table ``artist_identities`` and return it."""
    s = StarInputs(spark, source_dir)
    identities = artist_identities(s.songs()).checkpoint()
    return Warehouse(spark, f"music_identities_{uuid.uuid4().hex[:12]}").replace(
        "artist_identities", count_identity_plays(identities, s.songplays()))
