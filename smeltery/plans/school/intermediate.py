"""Intermediate models. Each establishes its grain before joining to avoid join fan-out."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltery.operators.joins import lookup
from smeltery.operators.running import as_of_lookup, version_lookup
from smeltery.plans.replication.replicas import build_version_history
from smeltery.plans.school import staging
from smeltery.plans.school.staging import UNKNOWN_ID, get_unknown_default


def join_lookup(df: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Left join ``lookup_df`` on its first column. Unmatched rows get the staging defaults for IDs and strings."""
    join_key, *_ = lookup_df.columns
    return _fill_defaults(lookup(df, lookup_df, join_key), lookup_df.drop(join_key))


def _fill_defaults(df: DataFrame, lookup_df: DataFrame) -> DataFrame:
    defaults = {
        name: F.lit(get_unknown_default(name, data_type))
        for name, data_type in lookup_df.dtypes
    }
    return df.withColumns(
        {name: F.coalesce(name, default) for name, default in defaults.items()}
    )


def student_classes(enrolments: DataFrame, classes: DataFrame) -> DataFrame:
    """Aggregate enrolments to one row per student and class, with the status of the latest enrolment."""
    memberships = (
        staging.enrolments(enrolments)
        .filter((F.col("student_id") != UNKNOWN_ID) & (F.col("class_id") != UNKNOWN_ID))
        .groupBy("student_id", "class_id")
        .agg(
            F.min("enrolled_at").alias("enrolled_at"),
            F.max_by("status", "enrolment_id").alias("status"),
            F.count("*").alias("enrolment_count"),
        )
    )
    return join_lookup(
        memberships,
        staging.classes(classes).select("class_id", "programme_id", "class_name"),
    ).select(
        "student_id",
        "class_id",
        "programme_id",
        "class_name",
        "enrolled_at",
        "status",
        "enrolment_count",
    )


def student_performance(
    stg_submissions: DataFrame,
    stg_students: DataFrame,
    stg_assessments: DataFrame,
    int_student_classes: DataFrame,
    programmes: DataFrame,
    course_content: DataFrame,
) -> DataFrame:
    """Build one denormalised row per submission.

    A student may be in several classes of a programme. Each submission is assigned to the class with the latest
    enrolment as of the submission time, with ties broken by the highest class ID.
    Student names are joined while rows are still narrow, by sort-merge join: they are far larger in memory than on disk.
    """
    assessments = stg_assessments.withColumnRenamed("title", "assessment_title")
    assessments = join_lookup(
        assessments,
        staging.programmes(programmes).select("programme_id", "programme_name"),
    )
    content_titles = staging.content(course_content).selectExpr(
        "content_id", "title AS content_title"
    )
    with_names_df = join_lookup(
        stg_submissions, stg_students.select("student_id", "full_name").hint("merge")
    )
    enriched_df = join_lookup(with_names_df, join_lookup(assessments, content_titles))
    memberships = int_student_classes.filter(
        F.col("programme_id") != UNKNOWN_ID
    ).select("student_id", "programme_id", "enrolled_at", "class_id", "class_name")
    df = as_of_lookup(
        enriched_df,
        memberships,
        ["student_id", "programme_id"],
        "submitted_at",
        "enrolled_at",
    )
    df = _fill_defaults(df, memberships.select("class_id", "class_name"))
    return df.select(
        "submission_id",
        "student_id",
        "full_name",
        "assessment_id",
        "assessment_title",
        "class_id",
        "class_name",
        "programme_id",
        "programme_name",
        "content_id",
        "content_title",
        "attempt_no",
        "score",
        "max_score",
        "duration_seconds",
        "status",
        "submitted_at",
    )


def submissions_with_student_as_of(
    stg_submissions: DataFrame, student_changes: DataFrame
) -> DataFrame:
    """Return one row per submission, with the student's version, region and status as of the submission time.

    The point-in-time join keeps later updates and deletes from changing past results. No version matches before
    the student's first version, while the student was deleted, or when the student or timestamp is unknown.
    """
    changes = staging.standardise_columns(
        student_changes.filter(F.col("student_id") != UNKNOWN_ID), "student_changes"
    )
    changes = changes.selectExpr(
        "student_id",
        "change_seq",
        "op",
        "committed_at",
        "home_region",
        "status AS student_status",
    )
    versions = build_version_history(changes, "student_id").drop(
        "change_seq", "ended_by"
    )
    submissions = stg_submissions.select(
        "submission_id", "student_id", "submitted_at", "score"
    )
    joined_df = version_lookup(submissions, versions, ["student_id"], "submitted_at")
    return _fill_defaults(joined_df, changes.select("home_region", "student_status"))
