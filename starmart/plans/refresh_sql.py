"""Reference SQL (DuckDB dialect) for the refresh and incremental jobs.

A clean refresh, a restarted refresh and the laid-out refresh all end with the seven tables of one
build; the incremental jobs end equal to the full builds; the append-only job run twice multiplies
each table by a fixed factor.
"""

from __future__ import annotations

from starmart.plans.activity_sql import CURRENT_USERS_SQL
from starmart.plans.star_sql import (
    BUILD_SONGPLAYS_SQL, STAGE_EVENT_LOGS_SQL, TABLE_COUNTS_SQL, with_star,
)

RUN_STAR_ETL_SQL = TABLE_COUNTS_SQL

RESTART_STAR_REFRESH_SQL = TABLE_COUNTS_SQL

WRITE_STAR_LAYOUT_SQL = (
    f"SELECT * FROM ({TABLE_COUNTS_SQL}) c "
    "WHERE table_name IN ('songplays', 'users', 'songs', 'artists', 'time')"
)

# Run two appends every staged row again, matches all staged events against all staged songs
# (both copies: 4P rows) and appends a user row per staged event (2E rows).
APPEND_ETL_TWICE_SQL = f"""
SELECT table_name, CAST(row_count * CASE table_name WHEN 'songplays' THEN 5 WHEN 'users' THEN 3
                                                    ELSE 2 END AS BIGINT) AS row_count
FROM ({TABLE_COUNTS_SQL}) c
"""

INCREMENTAL_EVENT_LOAD_SQL = STAGE_EVENT_LOGS_SQL

MERGE_USERS_INCREMENT_SQL = CURRENT_USERS_SQL

UPSERT_SONGPLAYS_INCREMENT_SQL = BUILD_SONGPLAYS_SQL

HOURLY_PLAYS_SQL = with_star("""
SELECT date_trunc('hour', make_timestamp(ts * 1000)) AS window_start, count(*) AS plays,
       count(DISTINCT "userId") AS listeners
FROM staged_events WHERE page = 'play' AND ts IS NOT NULL GROUP BY 1
""")
