"""Shared pieces of the reference SQL statements beside the jobs.

The statements restate what a job returns in plain SQL (DuckDB dialect) over
the data folder's tables registered as views under their own names.  They are
written for clarity, not speed: they are the yardstick of the tests.
"""

from __future__ import annotations

from ludex.schema import WHITESPACE

# The whitespace set of ``strip_text`` as a SQL string expression.
WS = "(" + " || ".join(f"chr({ord(c)})" for c in WHITESPACE) + ")"

# A release date: four digits, '-', one or two digits, '-', one or two digits.
DATE_SHAPE = "'[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}'"


def parse_date(col: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({col}, {DATE_SHAPE}) AND left({col}, 4) <> '0000' "
        f"THEN CAST(try_strptime({col}, '%Y-%m-%d') AS DATE) END"
    )


def pct(part: str, total: str) -> str:
    """part x 100 / total rounded half up to one decimal, exactly in integers."""
    return f"((({part}) * 2000 + ({total})) // (2 * ({total}))) / 10.0"


# Clean rows of every record snapshot: the clean_batch statement.
CLEAN = f"""
SELECT r.snapshot_id, r.pos, r.id AS game_id,
       trim(r.title, {WS}) AS title,
       lower(trim(r.genre, {WS})) AS genre,
       lower(trim(r.platform, {WS})) AS platform,
       trim(r.publisher, {WS}) AS publisher,
       trim(r.developer, {WS}) AS developer,
       {parse_date('r.release_date')} AS release_date,
       r.short_description AS description,
       s.ingested_at
FROM catalog_records r
JOIN (SELECT snapshot_id, date_trunc('millisecond', min(fetched_at)) AS ingested_at
      FROM catalog_records GROUP BY snapshot_id) s
  ON s.snapshot_id = r.snapshot_id
WHERE r.id IS NOT NULL AND r.title IS NOT NULL
"""

VIOLATION = (
    "(game_id NOT BETWEEN -2147483648 AND 2147483647 "
    "OR length(title) > 255 OR length(genre) > 100 OR length(platform) > 100 "
    "OR length(publisher) > 255 OR length(developer) > 255)"
)

# Clean rows of snapshots without any column-limit violation.
ACCEPTED = f"""
SELECT * FROM ({CLEAN}) c
WHERE c.snapshot_id NOT IN (SELECT snapshot_id FROM ({CLEAN}) v WHERE {VIOLATION})
"""

# Ids of those snapshots, also of ones that have no clean rows.
APPLIED = f"""
SELECT DISTINCT snapshot_id FROM catalog_records
WHERE snapshot_id NOT IN (SELECT snapshot_id FROM ({CLEAN}) v WHERE {VIOLATION})
"""

CATALOG_COLUMNS_SQL = (
    "game_id, title, genre, platform, publisher, developer, release_date, description, ingested_at"
)

# Last row per key of the accepted rows.
DEDUPED = f"""
SELECT {CATALOG_COLUMNS_SQL} FROM ({ACCEPTED}) a
QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY snapshot_id DESC, pos DESC) = 1
"""

# game_catalog after every accepted snapshot.
LOADED = f"""
SELECT * FROM ({DEDUPED}) d
UNION ALL
SELECT {CATALOG_COLUMNS_SQL} FROM game_catalog g
WHERE g.game_id NOT IN (SELECT game_id FROM ({DEDUPED}) k)
"""


def genre_breakdown(table: str, column: str = "genre") -> str:
    return f"""
SELECT {column}, count(*) AS game_count,
       {pct('count(*)', 'sum(count(*)) OVER ()')} AS pct
FROM ({table}) t GROUP BY {column}
ORDER BY game_count DESC, {column} ASC NULLS LAST
"""


def top_k(table: str, column: str, k: int) -> str:
    return f"""
SELECT {column}, count(*) AS game_count FROM ({table}) t GROUP BY {column}
ORDER BY game_count DESC, {column} ASC NULLS LAST LIMIT {k}
"""


def run_summary(table: str) -> str:
    return f"SELECT count(*) AS total_games, max(ingested_at) AS latest_ingest FROM ({table}) t"


# Per accepted snapshot: its winning row per key (greatest pos).
VERSIONS = f"""
SELECT * FROM ({ACCEPTED}) a
QUALIFY row_number() OVER (PARTITION BY snapshot_id, game_id ORDER BY pos DESC) = 1
"""

# The catalog right after each accepted snapshot, as (after_id, nine columns).
STATES = f"""
WITH ver AS ({VERSIONS}), snaps AS (SELECT snapshot_id AS after_id FROM ({APPLIED}))
SELECT after_id, {CATALOG_COLUMNS_SQL} FROM (
  SELECT s.after_id, v.* FROM snaps s JOIN ver v ON v.snapshot_id <= s.after_id
  QUALIFY row_number() OVER (PARTITION BY s.after_id, v.game_id ORDER BY v.snapshot_id DESC) = 1
)
UNION ALL
SELECT s.after_id, g.* FROM snaps s CROSS JOIN (SELECT {CATALOG_COLUMNS_SQL} FROM game_catalog) g
WHERE NOT EXISTS (SELECT 1 FROM ver v WHERE v.game_id = g.game_id AND v.snapshot_id <= s.after_id)
"""
