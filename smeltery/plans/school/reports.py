"""Dashboard reports. Facts are aggregated before being joined to dimension attributes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smeltery.functions.measures import percent_of_rows
from smeltery.operators.joins import expand, lookup, matching
from smeltery.operators.rows import sum_by_key
from smeltery.operators.running import with_rank
from smeltery.plans.school.staging import UNKNOWN_ID, is_completed
from smeltery.session import materialize


def _is_known_id(col_name: str) -> Column:
    return F.col(col_name) != UNKNOWN_ID


def rank_student_performance(
    fact_student_assessments: DataFrame, stg_students: DataFrame
) -> DataFrame:
    """Rank students within each class by the average of their best score per assessment. Ties share a rank."""
    student_scores = materialize(
        fact_student_assessments.filter(
            _is_known_id("student_id") & _is_known_id("class_id")
        )
        .groupBy("class_id", "student_id", "assessment_id")
        .agg(F.count("*").alias("attempts"), F.max("score_pct").alias("best"))
        .groupBy("class_id", "student_id")
        .agg(
            F.sum("attempts").alias("attempts"),
            F.count("best").alias("assessments_scored"),
            F.avg("best").alias("avg_best_score_pct"),
        ),
        "class-results",
    )
    with_sort_key = student_scores.withColumn(
        "standing", 0.0 - F.round("avg_best_score_pct", 6)
    )
    ranked = with_rank(
        with_sort_key, ["class_id"], "standing", F.floor("standing"), "class_rank"
    )
    return lookup(
        ranked, stg_students.select("student_id", "full_name"), "student_id"
    ).select(
        "class_id",
        "student_id",
        "full_name",
        "attempts",
        "assessments_scored",
        "avg_best_score_pct",
        "class_rank",
    )


def summarize_programme_performance(
    fact_student_assessments: DataFrame,
    dim_students: DataFrame,
    dim_programmes: DataFrame,
) -> DataFrame:
    """Aggregate scores and completion by programme, student region and month, including unknown dimension members."""
    month = F.trunc(F.col("submitted_at").cast("date"), "month").alias(
        "submitted_month"
    )
    per_student = fact_student_assessments.groupBy(
        "programme_id", "student_id", month
    ).agg(
        F.count("*").alias("submissions"),
        F.count("score_pct").alias("scored"),
        F.sum("score_pct").alias("score_pct_total"),
        F.count_if("is_completed").alias("completed"),
        F.sum("duration_seconds").alias("seconds"),
    )
    metrics = {
        "submissions": F.sum("submissions"),
        "students": F.count_if(_is_known_id("student_id")),
        "avg_score_pct": F.try_divide(F.sum("score_pct_total"), F.sum("scored")),
        "completion_pct": F.sum("completed") * 100.0 / F.sum("submissions"),
        "avg_duration_seconds": F.sum("seconds") / F.sum("submissions"),
    }
    per_region = (
        lookup(
            per_student, dim_students.select("student_id", "home_region"), "student_id"
        )
        .groupBy("programme_id", "home_region", "submitted_month")
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
    )
    return lookup(
        per_region,
        dim_programmes.select("programme_id", "programme_name"),
        "programme_id",
    ).select(
        "programme_id", "programme_name", "home_region", "submitted_month", *metrics
    )


def summarize_class_completion(
    int_student_classes: DataFrame,
    stg_students: DataFrame,
    stg_assessments: DataFrame,
    stg_submissions: DataFrame,
) -> DataFrame:
    """Count the students in each class who attempted and completed each assessment in its programme.

    Submissions are pre-aggregated to one row per student and assessment, which limits the join fan-out
    for each class member to the number of assessments in the programme.
    """
    members = matching(
        int_student_classes.filter(_is_known_id("programme_id")),
        stg_students.select("student_id"),
    ).select("student_id", "class_id", "programme_id")
    assessments = stg_assessments.select("assessment_id", "programme_id")
    class_sizes = members.groupBy("class_id", "programme_id").agg(
        F.count("*").alias("members")
    )
    outcomes = stg_submissions.groupBy("student_id", "assessment_id").agg(
        F.lit(1).alias("attempted"),
        F.max(is_completed().cast("int")).alias("completed"),
    )
    offered = expand(class_sizes, assessments, "programme_id").drop("programme_id")
    attempted = expand(
        members,
        lookup(outcomes, assessments, "assessment_id"),
        "student_id",
        "programme_id",
    )
    return sum_by_key(
        [offered, attempted.drop("student_id", "programme_id")],
        "class_id",
        "assessment_id",
    ).withColumn("completion_pct", F.col("completed") * 100.0 / F.col("members"))


def summarize_content_engagement(
    fact_student_activity: DataFrame, dim_content: DataFrame
) -> DataFrame:
    """Aggregate usage and completion rate per content item, including items with no activity."""
    usage = fact_student_activity.groupBy("content_id").agg(
        F.count("*").alias("activities"),
        F.count_distinct(F.when(_is_known_id("student_id"), F.col("student_id"))).alias(
            "students"
        ),
        F.sum("duration_seconds").alias("total_seconds"),
        percent_of_rows("is_completed").alias("completion_pct"),
        F.max("occurred_at").alias("last_used_at"),
    )
    defaults = {"activities": 0, "students": 0, "total_seconds": 0}
    return lookup(
        dim_content.select("content_id", "title", "content_type"),
        usage,
        "content_id",
        defaults=defaults,
    )


def summarize_retakes(fact_student_assessments: DataFrame) -> DataFrame:
    """Count the students who retook each assessment and compute their score change from first to last attempt.

    Only scored submissions with a known student and a valid timestamp count. Ties are broken by submission id.
    """
    attempt_order = F.struct("submitted_at", "submission_id")
    score_gain = F.when(F.col("results") > 1, F.col("last") - F.col("first"))
    return (
        fact_student_assessments.filter(
            _is_known_id("student_id") & _is_known_id("assessment_id")
        )
        .dropna(subset=["score_pct", "submitted_at"])
        .groupBy("assessment_id", "student_id")
        .agg(
            F.count("*").alias("results"),
            F.min_by("score_pct", attempt_order).alias("first"),
            F.max_by("score_pct", attempt_order).alias("last"),
        )
        .groupBy("assessment_id")
        .agg(
            F.count("*").alias("students"),
            F.avg("first").alias("avg_first_score_pct"),
            F.count(score_gain).alias("retakers"),
            F.count_if(score_gain > 0).alias("improved"),
            F.avg(score_gain).alias("avg_gain_pct_points"),
        )
    )
