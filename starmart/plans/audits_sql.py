"""Reference SQL (DuckDB dialect) for the audits, over the views of ``star_sql``."""

from __future__ import annotations

from starmart.plans.star_sql import PARSED_LOG_SQL, PARSED_SONGS_SQL, SONGPLAYS_BODY, with_star
from starmart.spec import ARTISTS, SONGPLAYS, SONGS, STAGING_EVENTS, STAGING_SONGS, USERS

_PLAY_PAIRS = """
SELECT artist, song, count(*) AS events FROM staged_events
WHERE page = 'play' AND artist IS NOT NULL AND song IS NOT NULL GROUP BY artist, song
"""

_UNMATCHED = f"""
SELECT * FROM ({_PLAY_PAIRS}) p
WHERE NOT EXISTS (SELECT 1 FROM staged_songs s WHERE s.artist_name = p.artist AND s.title = p.song)
"""

UNMATCHED_PLAY_EVENTS_SQL = with_star(_UNMATCHED)


def _near(label: str, fn: str) -> str:
    a, s = fn.format("u.artist"), fn.format("u.song")
    ca, ct = fn.format("c.artist_name"), fn.format("c.title")
    return f"""
SELECT '{label}' AS normalisation, CAST(coalesce(sum(events), 0) AS BIGINT) AS events,
       count(*) AS pairs
FROM ({_UNMATCHED}) u
WHERE EXISTS (SELECT 1 FROM staged_songs c
              WHERE c.artist_name IS NOT NULL AND c.title IS NOT NULL
                AND {ca} = {a} AND {ct} = {s})
"""


NEAR_MISS_MATCHES_SQL = with_star(
    _near("letter_case", "lower({})")
    + " UNION ALL " + _near("white_space", "regexp_replace({}, '^\\s+|\\s+$', '', 'g')")
    + " UNION ALL " + _near("unicode_form", "nfc_normalize({})")
)

AMBIGUOUS_EVENT_MATCHES_SQL = with_star("""
SELECT e.event_id, count(*) AS matches, count(DISTINCT s.song_id) AS song_ids
FROM staged_events e JOIN staged_songs s ON e.artist = s.artist_name AND e.song = s.title
GROUP BY e.event_id HAVING count(*) >= 2
""")

ARTIST_NAME_CONFLICTS_SQL = with_star("""
SELECT artist_id, count(DISTINCT artist_name) AS names, count(DISTINCT artist_location) AS locations,
       min(artist_name) AS first_name
FROM staged_songs WHERE artist_id IS NOT NULL GROUP BY artist_id
HAVING count(DISTINCT artist_name) > 1 OR count(DISTINCT artist_location) > 1
""")

SHARED_SONG_TITLES_SQL = with_star("""
SELECT title, count(DISTINCT song_id) AS song_ids, count(DISTINCT artist_id) AS artists
FROM staged_songs WHERE title IS NOT NULL AND song_id IS NOT NULL GROUP BY title
HAVING count(DISTINCT song_id) >= 2
""")

PRIMARY_KEY_AUDIT_SQL = with_star("""
SELECT 'staging_events_table' AS table_name, CAST(event_id AS VARCHAR) AS key_value,
       count(*) AS occurrences FROM staged_events GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'staging_songs_table', song_id, count(*) FROM staged_songs GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'songplays', CAST(songplay_id AS VARCHAR), count(*) FROM songplays GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'time', strftime(start_time, '%Y-%m-%d %H:%M:%S'), count(*) FROM time_dim GROUP BY 2 HAVING count(*) > 1
""")

LOG_FILE_SUMMARY_SQL = f"""
SELECT file_path, max(landed_at) AS landed_at, count(*) AS lines,
       count(*) FILTER (WHERE load_status = 'blank') AS blank_lines,
       count(*) FILTER (WHERE load_status = 'staged') AS staged,
       count(*) FILTER (WHERE load_status NOT IN ('staged', 'blank')) AS rejected,
       make_timestamp(min(CASE WHEN load_status = 'staged' THEN ts END) * 1000) AS min_ts,
       make_timestamp(max(CASE WHEN load_status = 'staged' THEN ts END) * 1000) AS max_ts
FROM ({PARSED_LOG_SQL}) p GROUP BY file_path
"""


def _violation_rows(table: str, source: str, checks: list[tuple[str, str, str]]) -> str:
    parts = [
        f"SELECT '{table}' AS table_name, '{col}' AS column_name, '{rule}' AS rule, "
        f"count(*) FILTER (WHERE {cond}) AS violations FROM {source}"
        for col, rule, cond in checks
    ]
    return " UNION ALL ".join(parts)


def _limit_checks(spec, limits=None):
    limits = limits or {}
    out = []
    for c in spec.columns:
        if c.type == "string":
            n = limits.get(c.name, c.max_bytes)
            if n is not None:
                out.append((c.name, "max_bytes", f'strlen("{c.name}") > {n}'))
    return out


_STAR_LIMITS = {"location": 256, "user_agent": 256, "level": 16, "song_id": 256, "artist_id": 256}

# Rows the seven tables would get with limits and required columns not enforced.
CONSTRAINT_VIOLATIONS_SQL = f"""
WITH staged_events AS (SELECT 0 AS event_id, * FROM ({PARSED_LOG_SQL}) p WHERE convertible),
     staged_songs AS (SELECT * FROM ({PARSED_SONGS_SQL}) p WHERE convertible),
     songplays AS ({SONGPLAYS_BODY}),
     users_t AS (SELECT "userId" AS user_id, "firstName" AS first_name, "lastName" AS last_name,
                        gender, level FROM staged_events),
     songs_t AS (SELECT DISTINCT song_id, title, artist_id, year, duration FROM staged_songs),
     artists_t AS (SELECT DISTINCT artist_id, artist_name AS name, artist_location AS location,
                          artist_latitude AS latitude, artist_longitude AS longitude
                   FROM staged_songs),
     time_t AS (SELECT DISTINCT start_time FROM songplays)
SELECT table_name, column_name, rule, CAST(violations AS BIGINT) AS violations FROM (
{_violation_rows("staging_events_table", "staged_events", _limit_checks(STAGING_EVENTS))}
UNION ALL
{_violation_rows("staging_songs_table", "staged_songs",
                 [("song_id", "not_null", "song_id IS NULL")] + _limit_checks(STAGING_SONGS))}
UNION ALL
{_violation_rows("songplays", "songplays", _limit_checks(SONGPLAYS, _STAR_LIMITS))}
UNION ALL
{_violation_rows("users", "users_t", _limit_checks(USERS))}
UNION ALL
{_violation_rows("songs", "songs_t", [("song_id", "not_null", "song_id IS NULL")] + _limit_checks(SONGS))}
UNION ALL
{_violation_rows("artists", "artists_t",
                 [("artist_id", "not_null", "artist_id IS NULL")] + _limit_checks(ARTISTS))}
UNION ALL
{_violation_rows("time", "time_t", [("start_time", "not_null", "start_time IS NULL")])}
) v WHERE violations > 0
"""
