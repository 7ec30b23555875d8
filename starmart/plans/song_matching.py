"""Gives every played event exactly one catalog song: an exact match if there is one, else a loose one."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.text import loose
from starmart.plans.star import StarInputs

_PICK = ("song_id", "artist_id")


def _with_matches(rows: DataFrame, matches: DataFrame, keys: Sequence[str], value: str, how: str) -> DataFrame:
    """``rows`` with the further columns of ``matches`` for equal keys and an equal value, where NULL equals NULL."""
    own = {c: f"match_{c}" for c in (*keys, value)}
    same = [F.col(c) == F.col(own[c]) for c in keys] + [F.col(value).eqNullSafe(F.col(own[value]))]
    return rows.join(matches.withColumnsRenamed(own), same, how).drop(*own.values())


def nearest_candidate(wanted: DataFrame, candidates: DataFrame, keys: Sequence[str], value: str, pick: Sequence[str] = _PICK) -> DataFrame:
    """For each row ``(keys, value)`` the candidate of equal keys whose ``value`` is closest, with its ``pick`` columns.

    Rows without a candidate are left out.  A NULL on either side is furthest; ties go to the smallest ``pick``, NULL last.
    Rows and candidates of a key are put in one order by value, so each meets only its two neighbours, however many candidates
    there are.  Neither input may hold NULL keys, and ``wanted`` should be distinct.
    """
    order = F.struct(*[part for c in pick for part in (F.col(c).isNull().alias(f"no_{c}"), F.col(c).alias(c))])
    options = candidates.groupBy(*keys, value).agg(F.min(order).alias("option")).checkpoint()
    any_option = options.groupBy(*keys).agg(F.min("option").alias("any_option"))
    placed = options.where(F.col(value).isNotNull()).select(*keys, value, F.struct(F.col(value).alias("at"), "option").alias("candidate"))
    line = placed.unionByName(wanted.where(F.col(value).isNotNull()).select(*keys, value), allowMissingColumns=True)

    def neighbour(direction):
        upto = Window.partitionBy(*keys).orderBy(direction).rangeBetween(Window.unboundedPreceding, Window.currentRow)
        return F.last("candidate", ignorenulls=True).over(upto)

    sides = line.withColumns({"below": neighbour(F.asc(value)), "above": neighbour(F.desc(value))}).where("candidate is null")
    gap = [F.when(F.col(side).isNotNull(), F.struct(F.abs(F.col(value) - F.col(f"{side}.at")).alias("gap"), F.col(f"{side}.option").alias("option")))
           for side in ("below", "above")]
    near = sides.select(*keys, value, F.least(*gap)["option"].alias("near"))
    chosen = _with_matches(wanted.join(any_option, list(keys)), near, keys, value, "left")
    best = F.coalesce("near", "any_option")
    return chosen.select(*keys, value, *[best[c].alias(c) for c in pick])


def resolve_played_songs(events: DataFrame, songs: DataFrame) -> DataFrame:
    """One row ``(event_id, match, song_id, artist_id)`` per event that names an artist and a song.

    ``match`` is 'exact' if a staged song has the same artist name and title, 'loose' if one has after NFC, small letters and
    trimming, else 'none'.  Of several songs the one closest in length is taken.  Only distinct plays are matched, so a hit's
    events meet one row each.
    """
    named = events.where(F.col("artist").isNotNull() & F.col("song").isNotNull()).select("event_id", "artist", "song", "length")
    plays = named.select("artist", "song", "length").distinct().checkpoint()
    catalog = (songs.where(F.col("artist_name").isNotNull() & F.col("title").isNotNull())
               .select(F.col("artist_name").alias("artist"), F.col("title").alias("song"), F.col("duration").alias("length"), *_PICK).distinct())
    exact = nearest_candidate(plays, catalog, ["artist", "song"], "length").withColumn("match", F.lit("exact")).checkpoint()
    forms = {"loose_artist": loose(F.col("artist")), "loose_song": loose(F.col("song"))}
    rest = plays.join(exact.select("artist", "song").distinct(), ["artist", "song"], "left_anti").withColumns(forms).checkpoint()
    key = ["loose_artist", "loose_song"]
    found = nearest_candidate(rest.select(*key, "length").distinct(), catalog.withColumns(forms).select(*key, "length", *_PICK), key, "length")
    loosely = _with_matches(rest, found, key, "length", "inner").select("artist", "song", "length", *_PICK, F.lit("loose").alias("match"))
    resolved = _with_matches(named, exact.unionByName(loosely), ["artist", "song"], "length", "left")
    return resolved.select("event_id", F.coalesce("match", F.lit("none")).alias("match"), *_PICK)


def resolve_played_songs_job(spark: SparkSession, source_dir: str) -> DataFrame:
    s = StarInputs(spark, source_dir)
    return resolve_played_songs(s.events(), s.songs())
