"""Column specifications of the staging and star tables.

Each column is (name, type, UTF-8 byte limit or None, required).  The byte limits are the declared
VARCHAR widths; staging loads refuse a row that exceeds one, and the star tables copy staged values.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class ColumnSpec:
    name: str
    type: str
    max_bytes: int | None = None
    required: bool = False


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[ColumnSpec, ...]
    key: tuple[str, ...] = ()
    sort_key: tuple[str, ...] = ()
    distribution_key: str | None = None
    identity: str | None = None
    notes: dict = field(default_factory=dict)

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def ddl(self) -> str:
        return ", ".join(f"`{c.name}` {c.type}" for c in self.columns)

    def column(self, name: str) -> ColumnSpec:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(name)


def _c(name, type_, max_bytes=None, required=False):
    return ColumnSpec(name, type_, max_bytes, required)


# The staged event columns after event_id, in the order the field-path list fills them.
STAGING_EVENTS = TableSpec(
    "staging_events_table",
    (
        _c("event_id", "bigint", required=True),
        _c("artist", "string", 256),
        _c("auth", "string", 256),
        _c("firstName", "string", 128),
        _c("gender", "string", 8),
        _c("itemInSession", "int"),
        _c("lastName", "string", 128),
        _c("length", "double"),
        _c("level", "string", 16),
        _c("location", "string", 256),
        _c("method", "string", 16),
        _c("page", "string", 32),
        _c("registration", "bigint"),
        _c("sessionId", "int"),
        _c("song", "string", 256),
        _c("status", "int"),
        _c("ts", "bigint"),
        _c("userAgent", "string", 256),
        _c("userId", "int"),
    ),
    key=("event_id",),
    identity="event_id",
)

STAGING_SONGS = TableSpec(
    "staging_songs_table",
    (
        _c("song_id", "string", 256, required=True),
        _c("num_songs", "int"),
        _c("artist_id", "string", 256),
        _c("artist_latitude", "double"),
        _c("artist_longitude", "double"),
        _c("artist_location", "string", 1024),
        _c("artist_name", "string", 1024),
        _c("title", "string", 256),
        _c("duration", "double"),
        _c("year", "int"),
    ),
    key=("song_id",),
)

SONGPLAYS = TableSpec(
    "songplays",
    (
        _c("songplay_id", "bigint", required=True),
        _c("start_time", "timestamp_ntz"),
        _c("user_id", "int"),
        _c("level", "string", 16),
        _c("song_id", "string", 256),
        _c("artist_id", "string", 256),
        _c("session_id", "int"),
        _c("location", "string", 256),
        _c("user_agent", "string", 256),
    ),
    key=("songplay_id",),
    sort_key=("songplay_id", "start_time"),
    distribution_key="songplay_id",
)

USERS = TableSpec(
    "users",
    (
        _c("id", "bigint", required=True),
        _c("user_id", "int"),
        _c("first_name", "string", 128),
        _c("last_name", "string", 128),
        _c("gender", "string", 8),
        _c("level", "string", 16),
    ),
    key=("id",),
    sort_key=("user_id", "first_name", "last_name"),
    identity="id",
)

SONGS = TableSpec(
    "songs",
    (
        _c("id", "bigint", required=True),
        _c("song_id", "string", 256, required=True),
        _c("title", "string", 256),
        _c("artist_id", "string", 256),
        _c("year", "int"),
        _c("duration", "double"),
    ),
    key=("id",),
    sort_key=("song_id", "year", "title"),
    identity="id",
)

ARTISTS = TableSpec(
    "artists",
    (
        _c("id", "bigint", required=True),
        _c("artist_id", "string", 256, required=True),
        _c("name", "string", 1024),
        _c("location", "string", 1024),
        _c("latitude", "double"),
        _c("longitude", "double"),
    ),
    key=("id",),
    sort_key=("artist_id", "name"),
    identity="id",
)

TIME = TableSpec(
    "time",
    (
        _c("start_time", "timestamp_ntz", required=True),
        _c("hour", "int"),
        _c("day", "int"),
        _c("week", "int"),
        _c("month", "int"),
        _c("year", "int"),
        _c("weekday", "int"),
    ),
    key=("start_time",),
    sort_key=("start_time", "year", "month", "day", "hour", "weekday"),
)

STAR_TABLES = (STAGING_EVENTS, STAGING_SONGS, SONGPLAYS, USERS, SONGS, ARTISTS, TIME)
TABLE_ORDER = tuple(t.name for t in STAR_TABLES)
