"""Reference SQL (DuckDB dialect) for the activity reports, over the views of ``star_sql``."""

from __future__ import annotations

from starmart.plans.star_sql import with_star

# Epoch milliseconds as UTC wall-clock time with milliseconds, and its UTC date.
_TS = "make_timestamp(CAST(ts AS BIGINT) * 1000)"
_DAY = f"CAST({_TS} AS DATE)"

DAILY_ACTIVE_USERS_SQL = with_star(f"""
SELECT {_DAY} AS day, count(*) AS events, count(DISTINCT "userId") AS active_users,
       count(DISTINCT CASE WHEN page = 'play' THEN "userId" END) AS listeners
FROM staged_events WHERE ts IS NOT NULL GROUP BY 1
""")

SESSION_SUMMARY_SQL = with_star("""
SELECT "userId" AS user_id, "sessionId" AS session_id, count(*) AS events,
       count(*) FILTER (WHERE page = 'play') AS plays,
       make_timestamp(min(ts) * 1000) AS started, make_timestamp(max(ts) * 1000) AS ended,
       max(ts) - min(ts) AS duration_ms
FROM staged_events WHERE "sessionId" IS NOT NULL GROUP BY 1, 2
""")

SESSIONIZE_BY_GAP_SQL = with_star("""
SELECT user_id, CAST(session_no AS INT) AS session_no, make_timestamp(min(ts) * 1000) AS session_start,
       make_timestamp(max(ts) * 1000) AS session_end, count(*) AS events
FROM (
  SELECT user_id, ts, sum(start) OVER (PARTITION BY user_id ORDER BY ts, event_id
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_no
  FROM (
    SELECT "userId" AS user_id, ts, event_id,
           CASE WHEN lag(ts) OVER (PARTITION BY "userId" ORDER BY ts, event_id) IS NULL
                  OR ts - lag(ts) OVER (PARTITION BY "userId" ORDER BY ts, event_id) > 1800000
                THEN 1 ELSE 0 END AS start
    FROM staged_events WHERE "userId" IS NOT NULL AND ts IS NOT NULL) a) b
GROUP BY user_id, session_no
""")

_LEVEL_ROWS = """
SELECT "userId" AS user_id, event_id, ts, level,
       lag(level) OVER (PARTITION BY "userId" ORDER BY ts, event_id) AS prev_level
FROM staged_events WHERE "userId" IS NOT NULL AND ts IS NOT NULL AND level IS NOT NULL
"""

USER_LEVEL_CHANGES_SQL = with_star(f"""
SELECT user_id, event_id, make_timestamp(ts * 1000) AS changed_at, prev_level AS from_level,
       level AS to_level
FROM ({_LEVEL_ROWS}) r WHERE prev_level IS NOT NULL AND prev_level <> level
""")

USERS_LEVEL_HISTORY_SQL = with_star(f"""
SELECT user_id, CAST(run_no AS INT) AS run_no, min(level) AS level,
       make_timestamp(min(ts) * 1000) AS valid_from,
       make_timestamp(lead(min(ts)) OVER (PARTITION BY user_id ORDER BY run_no) * 1000) AS valid_to,
       count(*) AS events
FROM (
  SELECT *, sum(CASE WHEN prev_level IS NULL OR prev_level <> level THEN 1 ELSE 0 END)
            OVER (PARTITION BY user_id ORDER BY ts, event_id
                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run_no
  FROM ({_LEVEL_ROWS}) r) x
GROUP BY user_id, run_no
""")

CURRENT_USERS_SQL = with_star("""
SELECT user_id, first_name, last_name, gender, level,
       make_timestamp(ts * 1000) AS last_seen, events
FROM (
  SELECT "userId" AS user_id, "firstName" AS first_name, "lastName" AS last_name, gender, level, ts,
         count(*) OVER (PARTITION BY "userId") AS events,
         row_number() OVER (PARTITION BY "userId" ORDER BY ts DESC NULLS LAST, event_id DESC) AS rn
  FROM staged_events WHERE "userId" IS NOT NULL) u
WHERE rn = 1
""")

RETENTION_COHORTS_SQL = with_star(f"""
, active AS (
  SELECT DISTINCT "userId" AS user_id, date_trunc('month', {_DAY}) AS month
  FROM staged_events WHERE "userId" IS NOT NULL AND ts IS NOT NULL),
cohort AS (SELECT user_id, min(month) AS cohort_month FROM active GROUP BY user_id)
SELECT CAST(cohort_month AS DATE) AS cohort_month,
       CAST(date_diff('month', cohort_month, month) AS INT) AS months_since, count(*) AS users
FROM active JOIN cohort USING (user_id) GROUP BY 1, 2
""")

LISTENING_TIME_BY_MONTH_SQL = with_star(f"""
SELECT CAST(year({_DAY}) AS INT) AS year, CAST(month({_DAY}) AS INT) AS month, level,
       sum(length) AS seconds, count(*) AS plays, count(DISTINCT "userId") AS listeners
FROM staged_events WHERE page = 'play' AND ts IS NOT NULL AND length IS NOT NULL
GROUP BY 1, 2, 3
""")

PAGE_COUNTS_BY_MONTH_SQL = with_star(f"""
SELECT CAST(year({_DAY}) AS INT) AS year, CAST(month({_DAY}) AS INT) AS month, page,
       count(*) AS events, count(DISTINCT "userId") AS users,
       count(*) FILTER (WHERE "userId" IS NULL) AS anonymous
FROM staged_events WHERE ts IS NOT NULL GROUP BY 1, 2, 3
""")

LATE_LOG_ROWS_SQL = with_star(f"""
SELECT file_date, days_late, count(*) AS rows FROM (
  SELECT CAST(regexp_extract(file_path, '(\\d{{4}}-\\d{{2}}-\\d{{2}})-[^/]*$', 1) AS DATE) AS file_date,
         CAST(date_diff('day', {_DAY},
              CAST(regexp_extract(file_path, '(\\d{{4}}-\\d{{2}}-\\d{{2}})-[^/]*$', 1) AS DATE)) AS INT)
           AS days_late
  FROM staged_events WHERE ts IS NOT NULL) x
WHERE days_late > 0 GROUP BY 1, 2
""")

DUPLICATE_LOG_LINES_SQL = """
SELECT line, count(*) AS copies,
       arg_min(file_path, (landed_at, file_path, line_no)) AS first_file_path,
       arg_min(line_no, (landed_at, file_path, line_no)) AS first_line_no
FROM listen_log WHERE NOT regexp_matches(line, '^\\s*$')
GROUP BY line HAVING count(*) >= 2
"""

_FACT_MONTH = "CAST(year(start_time) AS INT) AS year, CAST(month(start_time) AS INT) AS month"

MONTHLY_PLAYS_BY_LEVEL_SQL = with_star(f"""
SELECT {_FACT_MONTH}, level, count(*) AS plays, count(DISTINCT user_id) AS listeners,
       count(DISTINCT CASE WHEN user_id IS NOT NULL AND session_id IS NOT NULL
                           THEN (user_id, session_id) END) AS sessions
FROM songplays WHERE start_time IS NOT NULL GROUP BY 1, 2, 3
""")

USER_LISTENING_SUMMARY_SQL = with_star("""
SELECT user_id, count(*) AS plays, count(DISTINCT song_id) AS distinct_songs,
       count(DISTINCT artist_id) AS distinct_artists, count(DISTINCT session_id) AS sessions,
       min(start_time) AS first_play, max(start_time) AS last_play
FROM songplays WHERE user_id IS NOT NULL GROUP BY user_id
""")

TOP_SONGS_PER_MONTH_SQL = with_star(f"""
SELECT year, month, CAST(rank AS INT) AS rank, song_title, play_count FROM (
  SELECT *, row_number() OVER (PARTITION BY year, month
                               ORDER BY play_count DESC, song_title ASC NULLS LAST) AS rank
  FROM (SELECT {_FACT_MONTH}, s.title AS song_title, count(*) AS play_count
        FROM songplays p JOIN songs_dim s ON p.song_id = s.song_id
        WHERE p.start_time IS NOT NULL GROUP BY 1, 2, 3) c) r
WHERE rank <= 3
""")

WEEKLY_SONG_TREND_SQL = with_star("""
, w AS (
  SELECT song_id, CAST(date_trunc('week', start_time) AS DATE) AS week_start, count(*) AS plays
  FROM songplays WHERE start_time IS NOT NULL AND song_id IS NOT NULL GROUP BY 1, 2)
SELECT a.song_id, a.week_start, a.plays, coalesce(b.plays, 0) AS prev_week_plays
FROM w a LEFT JOIN w b ON a.song_id = b.song_id AND b.week_start = a.week_start - INTERVAL 7 DAY
""")

ARTIST_PLAY_SHARE_SQL = with_star("""
SELECT artist_id, count(*) AS plays, count(*) / (SELECT count(*) FROM songplays) AS share
FROM songplays WHERE artist_id IS NOT NULL GROUP BY artist_id
""")

_PLAYS_TIME = """
SELECT p.songplay_id, p.start_time, p.user_id, p.level, p.song_id, p.artist_id, p.session_id,
       t.hour, t.day, t.week, t.month, t.year, t.weekday
FROM songplays p JOIN time_dim t ON p.start_time = t.start_time
"""

PLAYS_JOIN_TIME_SQL = with_star(_PLAYS_TIME)

PLAYS_BY_HOUR_WEEKDAY_SQL = with_star(f"""
SELECT weekday, hour, count(*) AS plays, count(DISTINCT user_id) AS listeners
FROM ({_PLAYS_TIME}) pt GROUP BY 1, 2
""")

SLICE_DICE_PLAYS_SQL = with_star(f"""
SELECT songplay_id, start_time, user_id, song_id, artist_id, month, weekday
FROM ({_PLAYS_TIME}) pt WHERE level = 'paid' AND month IN (3, 4) AND weekday IN (0, 6)
""")

ROLLUP_PLAYS_SQL = with_star(f"""
SELECT year, month, level,
       CAST(CASE grouping(year, month, level) WHEN 0 THEN 0 WHEN 1 THEN 1 WHEN 3 THEN 2 ELSE 3 END
            AS INT) AS grouping_level,
       count(*) AS plays, count(DISTINCT user_id) AS listeners
FROM ({_PLAYS_TIME}) pt GROUP BY ROLLUP (year, month, level)
HAVING (SELECT count(*) FROM songplays) > 0
""")

CUBE_PLAYS_SQL = with_star(f"""
SELECT weekday, level, CAST(grouping(weekday, level) AS INT) AS grouping_set, count(*) AS plays
FROM ({_PLAYS_TIME}) pt GROUP BY CUBE (weekday, level)
HAVING (SELECT count(*) FROM songplays) > 0
""")

PLAYS_JOIN_SONGS_SQL = with_star("""
SELECT p.songplay_id, p.start_time, p.user_id, p.level, p.song_id, p.artist_id, p.session_id,
       s.title, s.year, s.duration
FROM songplays p JOIN songs_dim s ON p.song_id = s.song_id
""")

PLAYS_JOIN_ARTISTS_SQL = with_star("""
SELECT p.songplay_id, p.start_time, p.user_id, p.song_id, p.artist_id, a.name, a.location,
       a.latitude, a.longitude
FROM songplays p JOIN artists_dim a ON p.artist_id = a.artist_id
""")
