"""Reference SQL (DuckDB dialect) for song matching, shared accounts, erasure and the daily summary."""

from __future__ import annotations

from starmart.plans.star_sql import BUILD_SONGPLAYS_SQL, with_star

BACKFILL_SONGPLAYS_SQL = BUILD_SONGPLAYS_SQL

SIMULTANEOUS_SESSIONS_SQL = with_star(""", runs AS (
  SELECT DISTINCT "userId" AS u, "sessionId" AS s, ts AS a, ts + 1000 * CAST(floor(length) AS BIGINT) AS b
  FROM staged_events WHERE page = 'play' AND "userId" IS NOT NULL AND "sessionId" IS NOT NULL AND ts IS NOT NULL AND length >= 1),
moments AS (SELECT u, a AS t FROM runs UNION SELECT u, b FROM runs),
playing AS (SELECT m.u, m.t, count(DISTINCT r.s) AS n
            FROM moments m LEFT JOIN runs r ON r.u = m.u AND r.a <= m.t AND m.t < r.b GROUP BY m.u, m.t),
spans AS (SELECT *, lead(t) OVER (PARTITION BY u ORDER BY t) - t AS ms, max(n) OVER (PARTITION BY u) AS peak FROM playing)
SELECT u AS user_id, max(peak) AS peak_sessions, min(CASE WHEN n = peak THEN t END) AS peak_ts,
       CAST(sum(CASE WHEN n >= 2 THEN ms ELSE 0 END) AS BIGINT) AS overlap_ms
FROM spans GROUP BY u HAVING max(peak) >= 2
""")

_LOOSE = r"regexp_replace(lower(nfc_normalize({})), '^\s+|\s+$', '', 'g')"

RESOLVE_PLAYED_SONGS_SQL = with_star(f""", catalog AS (
  SELECT DISTINCT artist_name, title, song_id, artist_id, duration,
         {_LOOSE.format("artist_name")} AS la, {_LOOSE.format("title")} AS lt
  FROM staged_songs WHERE artist_name IS NOT NULL AND title IS NOT NULL),
named AS (SELECT event_id, artist, song, length, {_LOOSE.format("artist")} AS la, {_LOOSE.format("song")} AS lt
          FROM staged_events WHERE artist IS NOT NULL AND song IS NOT NULL),
ranked AS (
  SELECT n.event_id, c.song_id, c.artist_id,
         CASE WHEN c.title IS NULL THEN 'none' WHEN n.artist = c.artist_name AND n.song = c.title THEN 'exact' ELSE 'loose' END AS match,
         row_number() OVER (PARTITION BY n.event_id ORDER BY (n.artist = c.artist_name AND n.song = c.title) DESC,
                            abs(n.length - c.duration) ASC NULLS LAST, c.song_id ASC NULLS LAST, c.artist_id ASC NULLS LAST) AS place
  FROM named n LEFT JOIN catalog c ON n.la = c.la AND n.lt = c.lt)
SELECT event_id, match, song_id, artist_id FROM ranked WHERE place = 1
""")

ERASE_USERS_SQL = with_star(""", gone AS (SELECT DISTINCT "userId" AS u FROM staged_events WHERE page = 'cancel_confirmed' AND "userId" IS NOT NULL)
SELECT 'staging_events_table' AS table_name, count(*) AS rows_before, count(*) FILTER (coalesce("userId" NOT IN (FROM gone), TRUE)) AS rows_after
FROM staged_events
UNION ALL SELECT 'users', count(*), count(*) FILTER (coalesce("userId" NOT IN (FROM gone), TRUE)) FROM staged_events
UNION ALL SELECT 'songplays', count(*), count(*) FILTER (coalesce(user_id NOT IN (FROM gone), TRUE)) FROM songplays
UNION ALL SELECT 'time', count(DISTINCT start_time), count(DISTINCT start_time) FILTER (coalesce(user_id NOT IN (FROM gone), TRUE)) FROM songplays
""")

DAILY_SONG_PLAYS_SQL = with_star("""
SELECT CAST(start_time AS DATE) AS day, song_id, count(*) AS plays, count(DISTINCT user_id) AS listeners
FROM songplays WHERE start_time IS NOT NULL GROUP BY ALL
""")
