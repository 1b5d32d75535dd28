"""DuckDB SQL fragments shared by the queries' ``*_SQL`` statements. They assume UTC."""

NOW_SQL = "TIMESTAMPTZ '2024-03-02 01:30:00+00'"
THIS_HOUR_SQL = "TIMESTAMPTZ '2024-03-02 01:00:00+00'"
START_SQL = "TIMESTAMPTZ '2024-02-27 00:00:00+00'"

IS_CORRECTION = "regexp_matches(filename, '-[Cc][Cc]')"
TAG = "regexp_extract(filename, '(?s)-([Cc][Cc].?)', 1)"
STATION = "split_part(filename, '_', 4)"
EXTENSION = r"regexp_extract(filename, '\.[^.]*$')"
NAS_PATH = "regexp_replace(absolute_path, '/$', '')"
IS_INVALID_TARGET = (
    "(target_dir IS NULL OR target_dir IN ('', '.', '..') OR contains(target_dir, '/'))"
)

_TIME_TOKEN = "split_part(filename, '_', 5)"

OBS_TEXT = f"""
    CASE WHEN length({_TIME_TOKEN}) >= 14 THEN printf('%s-%s-%s %s:%s:%s',
        {_TIME_TOKEN}[1:4], {_TIME_TOKEN}[5:6], {_TIME_TOKEN}[7:8],
        {_TIME_TOKEN}[9:10], {_TIME_TOKEN}[11:12], {_TIME_TOKEN}[13:14]) ELSE '' END"""


def strict_timestamp_sql(expr: str, fmt: str = "%Y%m%d%H%M%S") -> str:
    """Build SQL to parse ``expr`` as a timestamp; NULL unless it round-trips and year >= 1."""
    parsed = f"try_strptime({expr}, '{fmt}')"
    return f"""CASE WHEN year({parsed}) >= 1 AND strftime({parsed}, '{fmt}') = {expr}
        THEN to_timestamp(epoch({parsed})) END"""


def zip_name(hour: str) -> str:
    return f"strftime({hour}, '%Y%m%d%H%M%S') || '.zip'"


OBS_TIME = strict_timestamp_sql(f"{_TIME_TOKEN}[1:14]")

REPORTS = f"""(
    SELECT *, {STATION} AS station, {OBS_TIME} AS obs_time
    FROM feed_files WHERE station <> '' AND obs_time IS NOT NULL
)"""

NAME_TIMES = """(
    SELECT *, CASE WHEN year(rolled) BETWEEN 1600 AND 9999 THEN rolled END AS name_instant
    FROM (
        SELECT *, CASE WHEN width NOT IN (0, 11) AND width <= 21 AND digits >= '1600' THEN
            make_timestamp(digits[1:4]::INT, 1, 1, 0, 0, 0)
            + to_months(digits[5:6]::INT - 1) + to_days(digits[7:8]::INT - 1)
            + to_hours(digits[9:10]::INT) + to_minutes(('0' || digits[11:12])::INT)
            + to_milliseconds(('0' || digits[13:])::BIGINT * IF(width = 17, 1, 1000))
        END AS rolled
        FROM (
            SELECT *, regexp_extract(filename, '[0-9]{10,}') AS digits, length(digits) AS width
            FROM feed_files
        )
    )
)"""

VERDICTS = f"""(
    SELECT f.*, epoch_ms({NOW_SQL}) - epoch_ms(mtime) AS age_ms, CASE
        WHEN s.feed IS NULL THEN 'unknown_feed'
        WHEN path <> '/' AND NOT recurse THEN 'subfolder'
        WHEN size < min_size THEN 'too_small'
        WHEN size > max_size THEN 'too_large'
        WHEN age_ms < min_age_ms THEN 'too_young'
        WHEN age_ms > max_age_ms THEN 'too_old'
        WHEN ignore_hidden AND filename LIKE '.%' THEN 'hidden'
        WHEN path <> '/' AND NOT regexp_full_match(path[:-2], path_regex) THEN 'path'
        WHEN content IS NULL THEN 'unreadable'
        WHEN NOT keep_source AND NOT dir_writable THEN 'read_only'
        WHEN NOT regexp_full_match(filename, file_regex) THEN 'name'
        ELSE 'accepted' END AS verdict
    FROM feed_files f LEFT JOIN feeds s ON f.feed = s.feed
)"""

RECORD_STARTS = """(
    SELECT * FROM flow_events WHERE kind IN ('RECEIVE', 'FETCH')
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY event_time, event_id) = 1
)"""

MESSAGE_KEYS = """(
    SELECT DISTINCT *, CASE WHEN json_valid(msg_key) THEN msg_key END AS doc FROM topic_messages
)"""
