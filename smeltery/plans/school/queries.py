"""Entry points for the school models, reports and audits. Each takes a SparkSession and the raw data directory.

Any tables they write go to a new working directory.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from smeltery.plans.school import audits, intermediate, reports
from smeltery.plans.school.incremental import filter_arrived_before
from smeltery.plans.school.models import (
    TableResolver,
    build_model_plans,
    read_raw_tables,
)
from smeltery.plans.school.warehouse import Warehouse
from smeltery.session import new_work_folder


def _load_model_plans(spark: SparkSession, data_dir: str) -> TableResolver:
    return build_model_plans(read_raw_tables(spark, data_dir))


def _build_and_test_model(spark: SparkSession, data_dir: str, model: str) -> DataFrame:
    return Warehouse(spark, new_work_folder(spark, "school")).build_one(
        model, read_raw_tables(spark, data_dir)
    )


def stg_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return non-deleted students with types cast, strings normalised and defaults applied."""
    return _load_model_plans(spark, data_dir)("stg_students")


def stg_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return non-deleted submissions with types cast, strings normalised and defaults applied."""
    return _load_model_plans(spark, data_dir)("stg_submissions")


def stg_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated activity log events with types cast and defaults applied."""
    return _load_model_plans(spark, data_dir)("stg_activity")


def stg_assessments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each assessment with types cast and defaults applied."""
    return _load_model_plans(spark, data_dir)("stg_assessments")


def int_student_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return enrolments deduplicated to one row per student and class."""
    return _load_model_plans(spark, data_dir)("int_student_classes")


def int_student_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one denormalised row per submission. Fails if a submission is dropped or duplicated."""
    return _build_and_test_model(spark, data_dir, "int_student_performance")


def dim_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and test the student dimension."""
    return _build_and_test_model(spark, data_dir, "dim_students")


def dim_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and test the class dimension."""
    return _build_and_test_model(spark, data_dir, "dim_classes")


def dim_programmes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and test the programme dimension."""
    return _build_and_test_model(spark, data_dir, "dim_programmes")


def dim_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and test the content dimension."""
    return _build_and_test_model(spark, data_dir, "dim_content")


def fact_student_assessments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and test the assessment fact table: one row per submission."""
    return _build_and_test_model(spark, data_dir, "fact_student_assessments")


def fact_student_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and test the activity fact table: one row per learning event."""
    return _build_and_test_model(spark, data_dir, "fact_student_activity")


def fact_performance_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and test the performance fact table: one row per student and programme."""
    return _build_and_test_model(spark, data_dir, "fact_performance_metrics")


def warehouse_full_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and test all thirteen models, and return statistics for each written table."""
    warehouse = Warehouse(spark, new_work_folder(spark, "school"))
    warehouse.build(read_raw_tables(spark, data_dir))
    return warehouse.summary()


def performance_metrics_incremental(
    spark: SparkSession, data_dir: str, cutoff: datetime = datetime(2024, 12, 1)
) -> DataFrame:
    """Build the performance fact table as of ``cutoff``, refresh it incrementally with later data, and return it."""
    raw_tables = read_raw_tables(spark, data_dir)
    warehouse = Warehouse(spark, new_work_folder(spark, "school"))
    warehouse.build(warehouse.replicate(filter_arrived_before(raw_tables, cutoff)))
    warehouse.refresh(warehouse.replicate(raw_tables))
    return warehouse.table("fact_performance_metrics").read()


def submissions_student_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every submission with the student's region and status as of the submission time."""
    inputs = "stg_submissions", "student_changes"
    return intermediate.submissions_with_student_as_of(
        *map(_load_model_plans(spark, data_dir), inputs)
    )


def student_performance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each student's average best score and rank within their class."""
    inputs = "fact_student_assessments", "stg_students"
    return reports.rank_student_performance(
        *map(_load_model_plans(spark, data_dir), inputs)
    )


def programme_performance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report scores and completion rates by programme, student region and month."""
    inputs = "fact_student_assessments", "dim_students", "dim_programmes"
    return reports.summarize_programme_performance(
        *map(_load_model_plans(spark, data_dir), inputs)
    )


def class_completion_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many students in each class attempted and completed each of its assessments."""
    inputs = "int_student_classes", "stg_students", "stg_assessments", "stg_submissions"
    return reports.summarize_class_completion(
        *map(_load_model_plans(spark, data_dir), inputs)
    )


def content_engagement_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report usage and completion rate for each content item."""
    inputs = "fact_student_activity", "dim_content"
    return reports.summarize_content_engagement(
        *map(_load_model_plans(spark, data_dir), inputs)
    )


def assessment_retake_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many students retook each assessment, and whether their scores improved."""
    return reports.summarize_retakes(
        _load_model_plans(spark, data_dir)("fact_student_assessments")
    )


def warehouse_generic_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run not-null, unique and relationship tests on the replicated tables."""
    return audits.run_source_tests(read_raw_tables(spark, data_dir))


def orphaned_student_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find students that are referenced by other tables but missing from the replica."""
    return audits.find_orphaned_students(read_raw_tables(spark, data_dir))


def staging_cast_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the valid, missing and unparseable source values in each cast column."""
    return audits.audit_casts(read_raw_tables(spark, data_dir))


def join_fanout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how a naive join from submissions to classes would duplicate or drop fact rows."""
    return audits.audit_join_fanout(read_raw_tables(spark, data_dir))
