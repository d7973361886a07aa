"""What the replication queries return, stated a second time in DuckDB's SQL. Tests compare the two."""

from smeltery.functions.duckdb_sql import count_where, time

_FIELDS = (
    "full_name",
    "email",
    "gender",
    "birth_year",
    "home_region",
    "status",
    "registered_at",
)
_STUDENT = ", ".join(_FIELDS)
_TAKEN = "(SELECT max(extracted_at) FROM student_extract)"


def live(feed: str, key: str) -> str:
    """The rows that are left once a feed is applied."""
    return f"(SELECT * FROM (SELECT DISTINCT ON ({key}) * FROM {feed} ORDER BY change_seq DESC) WHERE op <> 'D')"


_REPLICA = live(f"(FROM student_changes WHERE loaded_at <= {_TAKEN})", "student_id")

CHANGES = """
WITH changes AS (
    SELECT *, (epoch_us(loaded_at) - epoch_us(committed_at)) / 1e6 AS lag
    FROM (
        SELECT 'student_changes' AS feed, change_seq, student_id AS entity_id, op, committed_at, loaded_at
        FROM student_changes
        UNION
        SELECT 'submission_changes', change_seq, submission_id, op, committed_at, loaded_at
        FROM submission_changes))"""

CDC_STUDENTS_CURRENT = f"""
SELECT student_id, change_seq, committed_at, {_STUDENT} FROM {live("student_changes", "student_id")}"""

CDC_RESYNC_FROM_EXTRACT = f"""
WITH since AS (FROM student_changes WHERE coalesce(committed_at > {_TAKEN}, true))
SELECT student_id, 'feed' AS origin, change_seq, {_STUDENT} FROM {live("since", "student_id")}
UNION ALL
SELECT student_id, 'extract', NULL, {_STUDENT} FROM student_extract ANTI JOIN since USING (student_id)"""

SOURCE_TARGET_COUNTS = f"""
SELECT ({time("registered_at")})::DATE AS registered_date,
       {count_where("is_source")} AS source_rows, {count_where("NOT is_source")} AS target_rows,
       target_rows - source_rows AS difference, difference = 0 AS counts_match
FROM (
    SELECT registered_at, true AS is_source FROM student_extract
    UNION ALL
    SELECT registered_at, false FROM {_REPLICA})
GROUP BY registered_date"""

_DIFFERING = ", ".join(
    f"if(s.{name} IS DISTINCT FROM t.{name}, '{name}', NULL)" for name in _FIELDS
)

SOURCE_TARGET_ROW_DIFF = f"""
SELECT *, student_id IN (
    SELECT student_id FROM student_changes WHERE committed_at <= {_TAKEN} AND loaded_at > {_TAKEN}) AS in_flight
FROM (
    SELECT student_id,
           CASE WHEN t.student_id IS NULL THEN 'missing' WHEN s.student_id IS NULL THEN 'extra' ELSE 'different' END
               AS problem,
           if(problem = 'different', [name FOR name IN [{_DIFFERING}] IF name IS NOT NULL], []) AS differing_columns
    FROM student_extract s FULL JOIN {_REPLICA} t USING (student_id))
WHERE problem <> 'different' OR len(differing_columns) > 0"""

REPLICATION_LAG_DAILY = f"""{CHANGES}
SELECT feed, committed_at::DATE AS commit_date, count(*) AS change_count, avg(lag) AS avg_lag_seconds,
       max(lag) AS max_lag_seconds, first(change_seq ORDER BY lag DESC, change_seq) AS slowest_change_seq,
       max(loaded_at) AS caught_up_at
FROM changes GROUP BY ALL"""

REPLICATION_BACKLOG_HOURLY = f"""{CHANGES}
SELECT feed, checked_at, count(*) AS pending_changes, {count_where("op = 'D'")} AS pending_deletes,
       min(committed_at) AS oldest_committed_at
FROM (
    SELECT *, unnest(generate_series(date_trunc('hour', committed_at), loaded_at, INTERVAL 1 HOUR)) AS checked_at
    FROM changes)
WHERE committed_at <= checked_at AND checked_at < loaded_at
GROUP BY feed, checked_at"""

CDC_OUT_OF_ORDER_CHANGES = f"""{CHANGES}
SELECT feed, late.change_seq, entity_id, late.op, late.loaded_at, max(early.change_seq) AS overtaken_by,
       arg_max(early.op, early.change_seq) = 'D' AND late.op <> 'D' AS would_revive
FROM changes late JOIN changes early USING (feed, entity_id)
WHERE early.change_seq > late.change_seq AND early.loaded_at < late.loaded_at
GROUP BY feed, late.change_seq, entity_id, late.op, late.loaded_at"""

CDC_STUDENTS_HISTORY = f"""
SELECT student_id, count(*) FILTER (WHERE op <> 'D') OVER in_turn AS version_no,
       change_seq, committed_at AS valid_from, lead(committed_at) OVER in_turn AS valid_to,
       lead(op) OVER in_turn AS ended_by, ended_by IS NULL AS is_current, {_STUDENT}
FROM (SELECT DISTINCT * FROM student_changes)
WINDOW in_turn AS (PARTITION BY student_id ORDER BY change_seq)
QUALIFY op <> 'D'"""

REPLICATION_OUTAGES = f"""{CHANGES},
loads AS (
    SELECT feed, loaded_at FROM changes
    UNION SELECT feed, unnest(['-infinity', 'infinity'])::TIMESTAMP FROM changes),
gaps AS (
    SELECT feed, loaded_at AS since, lead(loaded_at) OVER (PARTITION BY feed ORDER BY loaded_at) AS till
    FROM loads QUALIFY till >= since + INTERVAL 6 HOUR)
SELECT feed, if(isinf(since), min(committed_at), since) AS stalled_at,
       if(isinf(till), max(committed_at), till) AS resumed_at,
       (epoch_us(resumed_at) - epoch_us(stalled_at)) / 3.6e9 AS silent_hours, count(*) AS held_up_changes
FROM gaps JOIN changes USING (feed)
WHERE date_trunc('hour', committed_at) > since AND committed_at < date_trunc('hour', till)
GROUP BY feed, since, till HAVING silent_hours >= 6"""
