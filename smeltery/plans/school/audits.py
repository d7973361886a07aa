"""Data quality audits of the raw replicated tables, before staging defaults mask invalid values."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltery.functions.text import is_missing
from smeltery.operators.checks import KeyedTable, run_key_tests
from smeltery.operators.joins import expand
from smeltery.operators.rows import count_by_key, sum_by_key, union_all
from smeltery.plans.replication.replicas import (
    FEED_KEYS,
    get_latest_changes,
    is_delete,
    get_current_rows,
)
from smeltery.plans.school.models import TableResolver
from smeltery.plans.school.staging import COLUMN_KINDS, COUNT, DECIMAL, TIME


def _live_submissions(resolve_raw: TableResolver) -> DataFrame:
    return get_current_rows(resolve_raw("submission_changes"), "submission_id")


def run_source_tests(resolve_raw: TableResolver) -> DataFrame:
    """Run not-null, unique and relationship tests on the ID columns. A table's first ID column is its primary key."""
    tables = {
        "students": get_current_rows(resolve_raw("student_changes"), "student_id"),
        "submissions": _live_submissions(resolve_raw),
        **{name: resolve_raw(name) for name in COLUMN_KINDS if name not in FEED_KEYS},
    }
    id_cols = {
        name: [column for column in df.columns if column.endswith("_id")]
        for name, df in tables.items()
    }
    return run_key_tests(
        {
            name: KeyedTable(df, id_cols[name][0], id_cols[name][1:])
            for name, df in tables.items()
        }
    )


def find_orphaned_students(resolve_raw: TableResolver) -> DataFrame:
    """Find students referenced by other tables but missing from the replica, classified as deleted or never seen."""
    referencing_dfs = {
        "submission_rows": _live_submissions(resolve_raw),
        "enrolment_rows": resolve_raw("enrolments")
        .select("enrolment_id", "student_id")
        .distinct(),
        "activity_rows": resolve_raw("activity_log")
        .select("activity_id", "student_id")
        .distinct(),
    }
    never_seen = F.col("op").isNull()
    return (
        count_by_key(referencing_dfs, "student_id")
        .dropna(subset="student_id")
        .join(
            get_latest_changes(resolve_raw("student_changes"), "student_id"),
            "student_id",
            "left",
        )
        .filter(never_seen | is_delete())
        .select(
            "student_id",
            F.when(never_seen, "never_seen").otherwise("deleted").alias("reason"),
            F.col("committed_at").alias("deleted_at"),
            *referencing_dfs,
        )
    )


def audit_casts(resolve_raw: TableResolver) -> DataFrame:
    """Count missing, converted and failed values for each column cast in staging, scanning each table once."""

    def audit_table(table_name: str) -> DataFrame:
        df = (
            resolve_raw(table_name).filter(~is_delete())
            if table_name in FEED_KEYS
            else resolve_raw(table_name)
        )
        column_stats = [
            F.struct(
                F.lit(table_name).alias("table_name"),
                F.lit(name).alias("column_name"),
                F.count("*").alias("total_values"),
                F.count_if(is_missing(F.col(name), any_case=True)).alias(
                    "missing_values"
                ),
                F.count(kind.read(F.col(name))).alias("converted_values"),
            )
            for name, kind in COLUMN_KINDS[table_name].items()
            if kind in (COUNT, DECIMAL, TIME)
        ]
        return df.agg(F.array(*column_stats).alias("columns")).select(
            F.inline("columns")
        )

    failed_count = (
        F.col("total_values") - F.col("missing_values") - F.col("converted_values")
    )
    return union_all(map(audit_table, COLUMN_KINDS)).withColumn(
        "failed_values", failed_count
    )


def audit_join_fanout(resolve_raw: TableResolver) -> DataFrame:
    """Compute the distribution of fan-out per submission for a naive join through enrolments to classes.

    The row-level join is never run. Each table is aggregated to counts per join key, and the counts are multiplied.
    """

    def count_per_key(df: DataFrame, count_col: str, *keys: str) -> DataFrame:
        return df.groupBy(*keys).agg(F.count("*").alias(count_col))

    enrolments = count_per_key(
        resolve_raw("enrolments"), "enrolments", "student_id", "class_id"
    )
    classes = count_per_key(
        resolve_raw("classes"), "classes", "class_id", "programme_id"
    )
    path_counts = (
        expand(enrolments, classes, "class_id")
        .groupBy("student_id", "programme_id")
        .agg(F.sum(F.col("enrolments") * F.col("classes")).alias("paths"))
    )
    submissions = count_per_key(
        _live_submissions(resolve_raw), "submissions", "student_id", "assessment_id"
    )
    assessments = count_per_key(
        resolve_raw("assessments"), "assessments", "assessment_id", "programme_id"
    )
    fanout_df = expand(
        expand(submissions, assessments, "assessment_id"),
        path_counts,
        "student_id",
        "programme_id",
    ).select(
        "student_id",
        "assessment_id",
        (F.col("assessments") * F.col("paths")).alias("fanout"),
    )
    return (
        sum_by_key([submissions, fanout_df], "student_id", "assessment_id")
        .groupBy("fanout")
        .agg(F.sum("submissions").alias("submissions"))
        .withColumn("joined_rows", F.col("fanout") * F.col("submissions"))
    )
