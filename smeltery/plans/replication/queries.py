"""Entry points for replication jobs and monitoring queries. Each takes a SparkSession and the raw data directory.

Any persisted output is written to a new work folder.
"""

from pyspark.sql import DataFrame, SparkSession

from smeltery.plans.replication import monitoring, replicas, validation
from smeltery.session import new_work_folder
from smeltery.sources.raw import read_raw
from smeltery.sources.tables import Table


def _read_change_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitoring.union_change_metadata(
        {feed: read_raw(spark, data_dir, feed) for feed in replicas.FEED_KEYS}
    )


def _read_extract_and_feed(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_raw(spark, data_dir, "student_extract"), read_raw(
        spark, data_dir, "student_changes"
    )


def _create_students_table(spark: SparkSession) -> Table:
    return Table(spark, f"{new_work_folder(spark, 'school')}/raw/students")


def cdc_students_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replicate the student table from its full CDC feed into the raw layer, and return it."""
    students = replicas.get_current_rows(
        read_raw(spark, data_dir, "student_changes"), "student_id"
    )
    return _create_students_table(spark).replace(
        students.select(*replicas.STUDENT_REPLICA_COLUMNS)
    )


def cdc_students_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each student with its validity period (SCD Type 2), for point-in-time lookups."""
    return replicas.build_version_history(
        read_raw(spark, data_dir, "student_changes"), "student_id"
    )


def cdc_resync_from_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Atomically rebuild the student replica from a full extract and the changes committed after it."""
    return _create_students_table(spark).replace(
        replicas.resync_students(*_read_extract_and_feed(spark, data_dir))
    )


def source_target_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare student counts between the source and the replica by registration date."""
    return validation.counts_by_registration_day(
        *_read_extract_and_feed(spark, data_dir)
    )


def source_target_row_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the students whose records differ between the source and the replica."""
    return validation.row_differences(*_read_extract_and_feed(spark, data_dir))


def replication_lag_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return replication lag metrics per feed and commit date."""
    return monitoring.daily_lag(_read_change_metadata(spark, data_dir))


def replication_lag_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate median and tail lag of inserts, updates and deletes, per feed."""
    return monitoring.lag_percentiles(_read_change_metadata(spark, data_dir))


def replication_backlog_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the changes that were committed but not yet loaded at each hour boundary, per feed."""
    return monitoring.hourly_backlog(_read_change_metadata(spark, data_dir))


def replication_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of at least six hours in which a feed loaded nothing while its source kept committing."""
    return monitoring.detect_outages(_read_change_metadata(spark, data_dir))


def cdc_out_of_order_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find changes that arrived after a newer change to the same row."""
    return monitoring.out_of_order_changes(_read_change_metadata(spark, data_dir))
