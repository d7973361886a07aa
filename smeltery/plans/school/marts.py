"""Star schema dimensions and facts. Each dimension has an unknown member, so joins to it never drop fact rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltery.operators.joins import matching
from smeltery.operators.rows import count_by_key, sum_by_key
from smeltery.plans.school import staging
from smeltery.plans.school.intermediate import join_lookup
from smeltery.plans.school.staging import UNKNOWN_ID, is_completed, get_unknown_default

METRICS_KEY = ("student_id", "programme_id")


def conform_to_dimension(df: DataFrame, dim_df: DataFrame) -> DataFrame:
    """Left join ``dim_df`` on its first column and replace unmatched foreign keys with ``UNKNOWN_ID``."""
    key, *_ = dim_df.columns
    known_members = dim_df.filter(F.col(key) != UNKNOWN_ID).withColumn(
        "member_id", F.col(key)
    )
    return (
        join_lookup(df, known_members)
        .withColumn(key, F.col("member_id"))
        .drop("member_id")
    )


def _with_unknown_member(dim_df: DataFrame) -> DataFrame:
    key, *_ = dim_df.columns
    defaults = (
        F.lit(get_unknown_default(name, data_type)).cast(data_type)
        for name, data_type in dim_df.dtypes
    )
    unknown_member = dim_df.sparkSession.range(1, numPartitions=1).select(*defaults)
    return dim_df.filter(F.col(key) != UNKNOWN_ID).union(unknown_member)


def _programme_names(programmes: DataFrame) -> DataFrame:
    return staging.programmes(programmes).select("programme_id", "programme_name")


def dim_students(stg_students: DataFrame, int_student_classes: DataFrame) -> DataFrame:
    """Build the dimension of non-deleted students, with demographics, class count and first enrolment time."""
    enrolment_stats = int_student_classes.groupBy("student_id").agg(
        F.count("*").alias("class_count"),
        F.min("enrolled_at").alias("first_enrolled_at"),
    )
    return _with_unknown_member(
        stg_students.join(enrolment_stats, "student_id", "left").fillna(
            {"class_count": 0}
        )
    )


def dim_classes(
    classes: DataFrame,
    programmes: DataFrame,
    int_student_classes: DataFrame,
    stg_students: DataFrame,
) -> DataFrame:
    """Build the class dimension, with each class's programme and count of non-deleted students."""
    memberships = matching(
        int_student_classes, stg_students.select("student_id").hint("merge")
    )
    student_counts = memberships.groupBy("class_id").agg(
        F.count("*").alias("student_count")
    )
    classes_with_counts = (
        staging.classes(classes)
        .join(student_counts, "class_id", "left")
        .fillna({"student_count": 0})
    )
    return _with_unknown_member(
        conform_to_dimension(classes_with_counts, _programme_names(programmes)).select(
            "class_id",
            "class_name",
            "delivery_mode",
            "capacity",
            "programme_id",
            "programme_name",
            "student_count",
        )
    )


def dim_programmes(
    programmes: DataFrame,
    classes: DataFrame,
    stg_assessments: DataFrame,
    course_content: DataFrame,
) -> DataFrame:
    """Build the programme dimension, with counts of classes, assessments and content items."""
    child_dfs = {
        "class_count": staging.classes(classes),
        "assessment_count": stg_assessments,
        "content_count": staging.content(course_content),
    }
    counts = count_by_key(child_dfs, "programme_id")
    stg_programmes = staging.programmes(programmes).drop("updated_at")
    return _with_unknown_member(
        stg_programmes.join(counts, "programme_id", "left").fillna(
            dict.fromkeys(child_dfs, 0)
        )
    )


def dim_content(course_content: DataFrame, programmes: DataFrame) -> DataFrame:
    """Build the content dimension, with each item's descriptive attributes and programme."""
    return _with_unknown_member(
        conform_to_dimension(
            staging.content(course_content), _programme_names(programmes)
        ).select(
            "content_id",
            "title",
            "content_type",
            "expected_minutes",
            "summary",
            "programme_id",
            "programme_name",
        )
    )


def build_assessment_events(
    int_student_performance: DataFrame, programmes: DataFrame, course_content: DataFrame
) -> DataFrame:
    """Build the assessment fact rows without conforming student IDs to the student dimension."""
    df = conform_to_dimension(
        int_student_performance, staging.programmes(programmes).select("programme_id")
    )
    df = conform_to_dimension(df, staging.content(course_content).select("content_id"))
    score_pct = (F.col("score") * 100).cast("double") / F.col("max_score").cast(
        "double"
    )
    return df.select(
        "submission_id",
        "student_id",
        "class_id",
        "programme_id",
        "content_id",
        "assessment_id",
        "submitted_at",
        "attempt_no",
        "score",
        F.when(F.col("max_score") > 0, score_pct).alias("score_pct"),
        "duration_seconds",
        is_completed().alias("is_completed"),
    )


def build_activity_events(stg_activity: DataFrame, content: DataFrame) -> DataFrame:
    """Build the activity fact rows without conforming student IDs to the student dimension."""
    return conform_to_dimension(
        stg_activity, content.select("content_id", "programme_id")
    ).select(
        "activity_id",
        "student_id",
        "content_id",
        "programme_id",
        F.col("occurred_at").cast("date").alias("activity_date"),
        "occurred_at",
        "activity_type",
        "duration_seconds",
        is_completed().alias("is_completed"),
    )


def _conform_student_ids(events: DataFrame, stg_students: DataFrame) -> DataFrame:
    return conform_to_dimension(events, stg_students.select("student_id"))


def fact_student_assessments(
    int_student_performance: DataFrame,
    stg_students: DataFrame,
    programmes: DataFrame,
    course_content: DataFrame,
) -> DataFrame:
    """Build one fact row per submission, with its score, attempt number, duration and completion flag."""
    return _conform_student_ids(
        build_assessment_events(int_student_performance, programmes, course_content),
        stg_students,
    )


def fact_student_activity(
    stg_activity: DataFrame, stg_students: DataFrame, content: DataFrame
) -> DataFrame:
    """Build one fact row per learning event, with foreign keys to the student and content dimensions."""
    return _conform_student_ids(
        build_activity_events(stg_activity, content), stg_students
    )


def compute_subtotals(assessments: DataFrame, activities: DataFrame) -> DataFrame:
    """Sum additive measures per student, programme and assessment. Activities use the unknown assessment ID.

    The two fact tables are unioned rather than joined to avoid fan-out.
    """
    completed_flag = F.col("is_completed").cast("int")
    assessment_measures = assessments.select(
        *METRICS_KEY,
        "assessment_id",
        F.lit(1).alias("attempts"),
        completed_flag.alias("attempts_completed"),
        F.col("score_pct").isNotNull().cast("int").alias("attempts_scored"),
        F.col("score_pct").alias("score_pct_total"),
        F.col("duration_seconds").alias("assessment_seconds"),
    )
    activity_measures = activities.select(
        *METRICS_KEY,
        F.lit(UNKNOWN_ID).alias("assessment_id"),
        F.lit(1).alias("activities"),
        completed_flag.alias("activities_completed"),
        F.col("duration_seconds").alias("activity_seconds"),
    )
    return sum_by_key(
        [assessment_measures, activity_measures], *METRICS_KEY, "assessment_id"
    )


def roll_up_subtotals(subtotals: DataFrame) -> DataFrame:
    """Roll up the output of :func:`compute_subtotals` to one row per student and programme."""
    is_assessment = F.col("assessment_id") != UNKNOWN_ID
    sum_cols = (
        "assessment_seconds",
        "activities",
        "activities_completed",
        "activity_seconds",
    )
    return subtotals.groupBy(*METRICS_KEY).agg(
        F.sum("attempts").alias("attempts"),
        F.count_if(is_assessment).alias("assessments_attempted"),
        F.count_if(is_assessment & (F.col("attempts_completed") > 0)).alias(
            "assessments_completed"
        ),
        F.try_divide(F.sum("score_pct_total"), F.sum("attempts_scored")).alias(
            "avg_score_pct"
        ),
        *(F.sum(name).alias(name) for name in sum_cols),
    )


def fact_performance_metrics(
    assessments: DataFrame, activities: DataFrame
) -> DataFrame:
    """Aggregate the assessment and activity facts to one row per student and programme."""
    return roll_up_subtotals(compute_subtotals(assessments, activities))
