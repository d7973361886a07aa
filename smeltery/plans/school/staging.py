"""Staging models: one row per source record, with types cast, strings normalised and missing values defaulted.

Rows are never dropped because of invalid values.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smeltery.functions.parsing import parse_count, parse_score, parse_time
from smeltery.functions.text import is_missing, trimmed
from smeltery.operators.rows import latest_per_key_by_column
from smeltery.plans.replication.replicas import get_current_rows

# Sentinel values for missing ids and strings.
UNKNOWN_ID = -99
UNKNOWN_TEXT = "n/a"


class ColumnKind(NamedTuple):
    """A parser for a source column, and the default for missing or unparseable values."""

    read: Callable[[Column], Column]
    default: int | str | None = None

    def staged(self, value: Column) -> Column:
        return F.coalesce(self.read(value), F.lit(self.default))


ID = ColumnKind(lambda value: value, UNKNOWN_ID)
TEXT = ColumnKind(
    lambda text: F.when(~is_missing(text, any_case=True), F.lower(trimmed(text))),
    UNKNOWN_TEXT,
)
COUNT = ColumnKind(parse_count, 0)
DECIMAL = ColumnKind(parse_score)
TIME = ColumnKind(parse_time)

# Column kinds by source table. Primary keys and already typed timestamps pass through unchanged.
COLUMN_KINDS = {
    "student_changes": {
        "full_name": TEXT,
        "email": TEXT,
        "gender": TEXT,
        "birth_year": COUNT,
        "home_region": TEXT,
        "status": TEXT,
        "registered_at": TIME,
    },
    "submission_changes": {
        "student_id": ID,
        "assessment_id": ID,
        "attempt_no": COUNT,
        "score": DECIMAL,
        "duration_seconds": COUNT,
        "status": TEXT,
        "submitted_at": TIME,
        "feedback": TEXT,
    },
    "activity_log": {
        "student_id": ID,
        "content_id": ID,
        "activity_type": TEXT,
        "duration_seconds": COUNT,
        "status": TEXT,
    },
    "enrolments": {
        "student_id": ID,
        "class_id": ID,
        "enrolled_at": TIME,
        "status": TEXT,
    },
    "classes": {
        "programme_id": ID,
        "class_name": TEXT,
        "delivery_mode": TEXT,
        "capacity": COUNT,
    },
    "programmes": {"programme_name": TEXT, "faculty": TEXT, "duration_weeks": COUNT},
    "course_content": {
        "programme_id": ID,
        "title": TEXT,
        "content_type": TEXT,
        "expected_minutes": COUNT,
        "summary": TEXT,
    },
    "assessments": {
        "programme_id": ID,
        "content_id": ID,
        "title": TEXT,
        "max_score": DECIMAL,
    },
}


def standardise_columns(df: DataFrame, source: str) -> DataFrame:
    """Parse a source table's columns and apply defaults as configured in ``COLUMN_KINDS``."""
    return df.withColumns(
        {name: kind.staged(F.col(name)) for name, kind in COLUMN_KINDS[source].items()}
    )


def get_unknown_default(col_name: str, data_type: str) -> int | str | None:
    """Return the default value for a staged column when there is no matching source row."""
    return (
        UNKNOWN_ID
        if col_name.endswith("_id")
        else {"string": TEXT.default, "bigint": COUNT.default}.get(data_type)
    )


def is_completed() -> Column:
    """Return a predicate that matches completed staged submissions or events."""
    return F.col("status") == "completed"


def _stage_live_rows(changes: DataFrame, source: str, key: str) -> DataFrame:
    return standardise_columns(get_current_rows(changes, key), source).select(
        key, *COLUMN_KINDS[source]
    )


def _stage_latest_versions(versions: DataFrame, source: str, key: str) -> DataFrame:
    return standardise_columns(
        latest_per_key_by_column(versions, key, "updated_at"), source
    )


def students(student_changes: DataFrame) -> DataFrame:
    """Stage the current row for each non-deleted student."""
    return _stage_live_rows(student_changes, "student_changes", "student_id")


def submissions(submission_changes: DataFrame) -> DataFrame:
    """Stage the current row for each non-deleted submission."""
    return _stage_live_rows(submission_changes, "submission_changes", "submission_id")


def activity(activity_log: DataFrame) -> DataFrame:
    """Deduplicate and stage activity events. Duplicates in the log are always exact copies."""
    return standardise_columns(activity_log.distinct(), "activity_log")


def enrolments(df: DataFrame) -> DataFrame:
    """Deduplicate and stage enrolments. Duplicates in the source are always exact copies."""
    return standardise_columns(df.distinct(), "enrolments")


def assessments(versions: DataFrame) -> DataFrame:
    """Stage the latest version of each assessment."""
    return _stage_latest_versions(versions, "assessments", "assessment_id")


def classes(versions: DataFrame) -> DataFrame:
    """Stage the latest version of each class."""
    return _stage_latest_versions(versions, "classes", "class_id")


def programmes(versions: DataFrame) -> DataFrame:
    """Stage the latest version of each programme."""
    return _stage_latest_versions(versions, "programmes", "programme_id")


def content(versions: DataFrame) -> DataFrame:
    """Stage the latest version of each content item."""
    return _stage_latest_versions(versions, "course_content", "content_id")
