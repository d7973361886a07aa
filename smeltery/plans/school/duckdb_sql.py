"""What the school queries return, stated a second time in DuckDB's SQL. Tests compare the two."""

from smeltery.functions.duckdb_sql import (
    count,
    count_where,
    score,
    time,
    trim_whitespace,
)
from smeltery.plans.replication.duckdb_sql import CDC_STUDENTS_HISTORY, live


def _is_missing_sql(name: str) -> str:
    return f"coalesce(lower({trim_whitespace(name)}) IN ('', 'null'), true)"


def _id_columns_sql(*names: str) -> str:
    return ", ".join(f"coalesce({name}, -99) AS {name}" for name in names)


def _text_columns_sql(*names: str) -> str:
    return ", ".join(
        f"if({_is_missing_sql(name)}, 'n/a', lower({trim_whitespace(name)})) AS {name}"
        for name in names
    )


def _count_column_sql(name: str) -> str:
    return f"coalesce({count(name)}, 0) AS {name}"


def _latest_version_sql(table: str, key: str) -> str:
    return f"(SELECT DISTINCT ON ({key}) * FROM {table} ORDER BY updated_at DESC)"


def _foreign_key_sql(key: str, parent: str) -> str:
    return f"CASE WHEN x.{key} IN (SELECT {key} FROM {parent}) THEN x.{key} ELSE -99 END AS {key}"


_PROGRAMME = "coalesce(p.programme_id, -99) AS programme_id, coalesce(p.programme_name, 'n/a') AS programme_name"
_JOIN_PROGRAMME = "LEFT JOIN stg_programmes p ON p.programme_id = x.programme_id AND p.programme_id <> -99"

MODELS = f"""
WITH students AS {live("student_changes", "student_id")},
submissions AS {live("submission_changes", "submission_id")},
stg_students AS (
    SELECT student_id, {_text_columns_sql("full_name", "email", "gender")}, {_count_column_sql("birth_year")},
           {_text_columns_sql("home_region", "status")}, {time("registered_at")} AS registered_at
    FROM students),
stg_submissions AS (
    SELECT submission_id, {_id_columns_sql("student_id", "assessment_id")}, {_count_column_sql("attempt_no")}, {score("score")} AS score,
           {_count_column_sql("duration_seconds")}, {_text_columns_sql("status")}, {time("submitted_at")} AS submitted_at,
           {_text_columns_sql("feedback")}
    FROM submissions),
stg_activity AS (
    SELECT DISTINCT activity_id, {_id_columns_sql("student_id", "content_id")}, {_text_columns_sql("activity_type")},
           {_count_column_sql("duration_seconds")}, {_text_columns_sql("status")}, occurred_at, loaded_at
    FROM activity_log),
stg_assessments AS (
    SELECT assessment_id, {_id_columns_sql("programme_id", "content_id")}, {_text_columns_sql("title")},
           {score("max_score")} AS max_score, updated_at
    FROM {_latest_version_sql("assessments", "assessment_id")}),
stg_enrolments AS (
    SELECT DISTINCT enrolment_id, {_id_columns_sql("student_id", "class_id")}, {time("enrolled_at")} AS enrolled_at,
           {_text_columns_sql("status")}
    FROM enrolments),
stg_classes AS (
    SELECT class_id, {_id_columns_sql("programme_id")}, {_text_columns_sql("class_name", "delivery_mode")}, {_count_column_sql("capacity")}
    FROM {_latest_version_sql("classes", "class_id")}),
stg_programmes AS (
    SELECT programme_id, {_text_columns_sql("programme_name", "faculty")}, {_count_column_sql("duration_weeks")}
    FROM {_latest_version_sql("programmes", "programme_id")}),
stg_content AS (
    SELECT content_id, {_id_columns_sql("programme_id")}, {_text_columns_sql("title", "content_type")}, {_count_column_sql("expected_minutes")},
           {_text_columns_sql("summary")}
    FROM {_latest_version_sql("course_content", "content_id")}),
int_student_classes AS (
    SELECT student_id, class_id, coalesce(first(programme_id), -99) AS programme_id,
           coalesce(first(class_name), 'n/a') AS class_name, min(enrolled_at) AS enrolled_at,
           arg_max(status, enrolment_id) AS status, count(*) AS enrolment_count
    FROM stg_enrolments LEFT JOIN stg_classes USING (class_id)
    WHERE student_id <> -99 AND class_id <> -99 GROUP BY student_id, class_id),
int_student_performance AS (
    SELECT DISTINCT ON (submission_id)
           submission_id, s.student_id, coalesce(full_name, 'n/a') AS full_name, s.assessment_id,
           coalesce(a.title, 'n/a') AS assessment_title, coalesce(m.class_id, -99) AS class_id,
           coalesce(class_name, 'n/a') AS class_name, coalesce(a.programme_id, -99) AS programme_id,
           coalesce(programme_name, 'n/a') AS programme_name, coalesce(a.content_id, -99) AS content_id,
           coalesce(c.title, 'n/a') AS content_title, attempt_no, score, max_score, duration_seconds, s.status,
           submitted_at
    FROM stg_submissions s
    LEFT JOIN stg_students t ON t.student_id = s.student_id
    LEFT JOIN stg_assessments a ON a.assessment_id = s.assessment_id
    LEFT JOIN stg_programmes p ON p.programme_id = a.programme_id
    LEFT JOIN stg_content c ON c.content_id = a.content_id
    LEFT JOIN int_student_classes m
      ON m.student_id = s.student_id AND m.programme_id = a.programme_id AND m.programme_id <> -99
     AND m.enrolled_at <= s.submitted_at
    ORDER BY m.enrolled_at DESC, m.class_id DESC),
dim_students AS (
    SELECT s.*, count(m.class_id) AS class_count, min(m.enrolled_at) AS first_enrolled_at
    FROM stg_students s LEFT JOIN int_student_classes m USING (student_id) WHERE student_id <> -99 GROUP BY ALL
    UNION ALL SELECT -99, 'n/a', 'n/a', 'n/a', 0, 'n/a', 'n/a', NULL, 0, NULL),
members AS (FROM int_student_classes SEMI JOIN stg_students USING (student_id)),
dim_classes AS (
    SELECT x.* EXCLUDE (programme_id), {_PROGRAMME},
           (SELECT count(*) FROM members WHERE members.class_id = x.class_id) AS student_count
    FROM stg_classes x {_JOIN_PROGRAMME} WHERE class_id <> -99
    UNION ALL SELECT -99, 'n/a', 'n/a', 0, -99, 'n/a', 0),
dim_programmes AS (
    SELECT *,
           (SELECT count(*) FROM stg_classes x WHERE x.programme_id = p.programme_id) AS class_count,
           (SELECT count(*) FROM stg_assessments x WHERE x.programme_id = p.programme_id) AS assessment_count,
           (SELECT count(*) FROM stg_content x WHERE x.programme_id = p.programme_id) AS content_count
    FROM stg_programmes p WHERE programme_id <> -99
    UNION ALL SELECT -99, 'n/a', 'n/a', 0, 0, 0, 0),
dim_content AS (
    SELECT x.* EXCLUDE (programme_id), {_PROGRAMME} FROM stg_content x {_JOIN_PROGRAMME} WHERE content_id <> -99
    UNION ALL SELECT -99, 'n/a', 'n/a', 0, 'n/a', -99, 'n/a'),
fact_student_assessments AS (
    SELECT submission_id, {_foreign_key_sql("student_id", "students")}, class_id, {_foreign_key_sql("programme_id", "programmes")},
           {_foreign_key_sql("content_id", "course_content")}, assessment_id, submitted_at, attempt_no, score,
           CASE WHEN max_score > 0 THEN 100 * score::DOUBLE / max_score END AS score_pct, duration_seconds,
           status = 'completed' AS is_completed
    FROM int_student_performance x),
fact_student_activity AS (
    SELECT activity_id, {_foreign_key_sql("student_id", "students")}, coalesce(c.content_id, -99) AS content_id,
           coalesce(c.programme_id, -99) AS programme_id, occurred_at::DATE AS activity_date, occurred_at,
           activity_type, duration_seconds, status = 'completed' AS is_completed
    FROM stg_activity x LEFT JOIN dim_content c ON c.content_id = x.content_id),
fact_performance_metrics AS (
    SELECT student_id, programme_id, coalesce(a.n, 0) AS attempts, coalesce(a.tried, 0) AS assessments_attempted,
           coalesce(a.done, 0) AS assessments_completed, avg_score_pct, coalesce(a.seconds, 0) AS assessment_seconds,
           coalesce(b.n, 0) AS activities, coalesce(b.done, 0) AS activities_completed,
           coalesce(b.seconds, 0) AS activity_seconds
    FROM (
        SELECT student_id, programme_id, count(*) AS n, count(DISTINCT nullif(assessment_id, -99)) AS tried,
               count(DISTINCT nullif(assessment_id, -99)) FILTER (WHERE is_completed) AS done,
               avg(score_pct) AS avg_score_pct, sum(duration_seconds)::BIGINT AS seconds
        FROM fact_student_assessments GROUP BY ALL) a
    FULL JOIN (
        SELECT student_id, programme_id, count(*) AS n, {count_where("is_completed")} AS done,
               sum(duration_seconds)::BIGINT AS seconds
        FROM fact_student_activity GROUP BY ALL) b USING (student_id, programme_id))"""

STG_STUDENTS = f"{MODELS} FROM stg_students"
STG_SUBMISSIONS = f"{MODELS} FROM stg_submissions"
STG_ACTIVITY = f"{MODELS} FROM stg_activity"
STG_ASSESSMENTS = f"{MODELS} FROM stg_assessments"
INT_STUDENT_CLASSES = f"{MODELS} FROM int_student_classes"
INT_STUDENT_PERFORMANCE = f"{MODELS} FROM int_student_performance"
DIM_STUDENTS = f"{MODELS} FROM dim_students"
DIM_CLASSES = f"{MODELS} FROM dim_classes"
DIM_PROGRAMMES = f"{MODELS} FROM dim_programmes"
DIM_CONTENT = f"{MODELS} FROM dim_content"
FACT_STUDENT_ASSESSMENTS = f"{MODELS} FROM fact_student_assessments"
FACT_STUDENT_ACTIVITY = f"{MODELS} FROM fact_student_activity"
FACT_PERFORMANCE_METRICS = f"{MODELS} FROM fact_performance_metrics"
PERFORMANCE_METRICS_INCREMENTAL = FACT_PERFORMANCE_METRICS

SUBMISSIONS_STUDENT_AS_OF = f"""{MODELS},
versions AS (
    SELECT student_id, version_no, is_current, valid_from, valid_to, {_text_columns_sql("home_region", "status")}
    FROM ({CDC_STUDENTS_HISTORY}) WHERE student_id <> -99)
SELECT DISTINCT ON (submission_id) submission_id, s.student_id, submitted_at, score, version_no, is_current,
       coalesce(home_region, 'n/a') AS home_region, coalesce(v.status, 'n/a') AS student_status
FROM stg_submissions s LEFT JOIN versions v
  ON v.student_id = s.student_id AND valid_from <= submitted_at AND submitted_at < coalesce(valid_to, 'infinity')
ORDER BY version_no DESC"""

_KEYS = {
    "staging": {
        "stg_students": "student_id",
        "stg_submissions": "submission_id",
        "stg_activity": "activity_id",
        "stg_assessments": "assessment_id",
    },
    "intermediate": {
        "int_student_classes": "student_id, class_id",
        "int_student_performance": "submission_id",
    },
    "marts": {
        "dim_students": "student_id",
        "dim_classes": "class_id",
        "dim_programmes": "programme_id",
        "dim_content": "content_id",
        "fact_student_assessments": "submission_id",
        "fact_student_activity": "activity_id",
        "fact_performance_metrics": "student_id, programme_id",
    },
}

WAREHOUSE_FULL_BUILD = MODELS + " UNION ALL ".join(
    f"""
    SELECT '{model}' AS model_name, '{layer}' AS layer, count(*) AS row_count, count(DISTINCT ({key})) AS distinct_keys,
           {count_where("defaulted")} AS defaulted_rows
    FROM (SELECT *, list_contains(list_value(*COLUMNS('_id$')), -99) AS defaulted FROM {model})"""
    for layer, keys in _KEYS.items()
    for model, key in keys.items()
)

STUDENT_PERFORMANCE_REPORT = f"""{MODELS}
SELECT class_id, student_id, full_name, sum(n)::BIGINT AS attempts, count(best) AS assessments_scored,
       avg(best) AS avg_best_score_pct,
       CASE WHEN count(best) > 0 THEN rank() OVER (PARTITION BY class_id ORDER BY round(avg(best), 6) DESC NULLS LAST)
       END AS class_rank
FROM (
    SELECT class_id, student_id, assessment_id, count(*) AS n, max(score_pct) AS best
    FROM fact_student_assessments WHERE student_id <> -99 AND class_id <> -99 GROUP BY ALL)
JOIN stg_students USING (student_id)
GROUP BY class_id, student_id, full_name"""

PROGRAMME_PERFORMANCE_REPORT = f"""{MODELS}
SELECT programme_id, programme_name, home_region, date_trunc('month', submitted_at)::DATE AS submitted_month,
       count(*) AS submissions, count(DISTINCT nullif(student_id, -99)) AS students, avg(score_pct) AS avg_score_pct,
       100 * avg(is_completed::INT) AS completion_pct, avg(duration_seconds) AS avg_duration_seconds
FROM fact_student_assessments JOIN dim_programmes USING (programme_id) JOIN dim_students USING (student_id)
GROUP BY ALL"""

CLASS_COMPLETION_REPORT = f"""{MODELS}
SELECT *, 100 * completed / members AS completion_pct
FROM (
    SELECT class_id, a.assessment_id, count(DISTINCT m.student_id) AS members,
           count(DISTINCT s.student_id) AS attempted,
           count(DISTINCT s.student_id) FILTER (WHERE s.status = 'completed') AS completed
    FROM members m
    JOIN stg_assessments a ON a.programme_id = m.programme_id AND a.programme_id <> -99
    LEFT JOIN stg_submissions s ON s.student_id = m.student_id AND s.assessment_id = a.assessment_id
    GROUP BY ALL)"""

CONTENT_ENGAGEMENT_REPORT = f"""{MODELS}
SELECT content_id, title, content_type, count(activity_id) AS activities,
       count(DISTINCT nullif(student_id, -99)) AS students, coalesce(sum(duration_seconds), 0)::BIGINT AS total_seconds,
       100 * avg(is_completed::INT) AS completion_pct, max(occurred_at) AS last_used_at
FROM dim_content LEFT JOIN fact_student_activity USING (content_id) GROUP BY ALL"""

ASSESSMENT_RETAKE_REPORT = f"""{MODELS}
SELECT assessment_id, count(*) AS students, avg(results[1]) AS avg_first_score_pct,
       {count_where("len(results) > 1")} AS retakers, {count_where("results[-1] > results[1]")} AS improved,
       avg(results[-1] - results[1]) FILTER (WHERE len(results) > 1) AS avg_gain_pct_points
FROM (
    SELECT assessment_id, list(score_pct ORDER BY submitted_at, submission_id) AS results
    FROM fact_student_assessments
    WHERE -99 NOT IN (student_id, assessment_id) AND score_pct IS NOT NULL AND submitted_at IS NOT NULL
    GROUP BY assessment_id, student_id)
GROUP BY assessment_id"""

_ID_COLUMNS = {
    "students": ("student_id",),
    "submissions": ("submission_id", "student_id", "assessment_id"),
    "enrolments": ("enrolment_id", "student_id", "class_id"),
    "activity_log": ("activity_id", "student_id", "content_id"),
    "classes": ("class_id", "programme_id"),
    "programmes": ("programme_id",),
    "course_content": ("content_id", "programme_id"),
    "assessments": ("assessment_id", "programme_id", "content_id"),
}
_PARENTS = {columns[0]: table for table, columns in _ID_COLUMNS.items()}


def _column_tests_sql(table: str, column: str) -> dict[str, str]:
    not_null = {"not_null": count_where(f"{column} IS NULL")}
    if _PARENTS[column] == table:
        return {**not_null, "unique": f"count(*) - count(DISTINCT {column})"}
    found = count_where(f"{column} IN (SELECT {column} FROM {_PARENTS[column]})")
    return {**not_null, "relationships": f"count({column}) - {found}"}


WAREHOUSE_GENERIC_TESTS = MODELS + " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, '{test}' AS test_name,
           violations = 0 AS passed, violations
    FROM (SELECT {violations} AS violations FROM {table})"""
    for table, columns in _ID_COLUMNS.items()
    for column in columns
    for test, violations in _column_tests_sql(table, column).items()
)

ORPHANED_STUDENT_ROWS = f"""{MODELS}
SELECT student_id, if(deleted_at IS NULL, 'never_seen', 'deleted') AS reason, deleted_at,
       {count_where("kind = 'submission'")} AS submission_rows, {count_where("kind = 'enrolment'")} AS enrolment_rows,
       {count_where("kind = 'activity'")} AS activity_rows
FROM (
    SELECT 'submission' AS kind, submission_id, student_id FROM submissions
    UNION SELECT 'enrolment', enrolment_id, student_id FROM enrolments
    UNION SELECT 'activity', activity_id, student_id FROM activity_log)
LEFT JOIN (
    SELECT student_id, arg_max(committed_at, change_seq) AS deleted_at FROM student_changes GROUP BY student_id
) USING (student_id)
WHERE student_id IS NOT NULL AND student_id NOT IN (SELECT student_id FROM students)
GROUP BY student_id, deleted_at"""

_CASTS = (
    ("student_changes", "birth_year", count),
    ("student_changes", "registered_at", time),
    ("submission_changes", "attempt_no", count),
    ("submission_changes", "score", score),
    ("submission_changes", "duration_seconds", count),
    ("submission_changes", "submitted_at", time),
    ("activity_log", "duration_seconds", count),
    ("enrolments", "enrolled_at", time),
    ("classes", "capacity", count),
    ("programmes", "duration_weeks", count),
    ("course_content", "expected_minutes", count),
    ("assessments", "max_score", score),
)

STAGING_CAST_AUDIT = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS total_values,
           {count_where(_is_missing_sql(column))} AS missing_values, count({read(column)}) AS converted_values,
           {count_where(f"NOT {_is_missing_sql(column)} AND {read(column)} IS NULL")} AS failed_values
    FROM {table} {"WHERE op <> 'D'" if table.endswith("_changes") else ""}"""
    for table, column, read in _CASTS
)

JOIN_FANOUT_AUDIT = f"""{MODELS}
SELECT fanout, count(*) AS submissions, fanout * count(*) AS joined_rows
FROM (
    SELECT (
        SELECT count(*) FROM assessments a JOIN classes c USING (programme_id) JOIN enrolments e USING (class_id)
        WHERE a.assessment_id = s.assessment_id AND e.student_id = s.student_id) AS fanout
    FROM submissions s)
GROUP BY fanout"""
