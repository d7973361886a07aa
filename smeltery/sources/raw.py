"""Readers and explicit schemas for the raw input tables. Schema inference is never used."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

# Retail transaction fields, in the order in which shops deliver them.
TRANSACTION_FIELDS = (
    "transaction_id",
    "customer_id",
    "signup_date",
    "purchase_date",
    "amount",
    "item_category",
    "is_returned",
)
# Student attributes, in source table column order.
STUDENT_FIELDS = (
    "full_name",
    "email",
    "gender",
    "birth_year",
    "home_region",
    "status",
    "registered_at",
)


def _string_columns_ddl(*names: str) -> str:
    return ", ".join(f"{name} string" for name in names)


TRANSACTION_SCHEMA = _string_columns_ddl(*TRANSACTION_FIELDS)
_CDC_METADATA_SCHEMA = (
    "change_seq bigint, op string, committed_at timestamp_ntz, loaded_at timestamp_ntz"
)

SCHEMAS = {
    "raw_transactions": TRANSACTION_SCHEMA,
    "transaction_csv_lines": "file_name string, line_no bigint, arrived_at timestamp_ntz, line string",
    "transaction_loads": f"row_id bigint, loaded_at timestamp_ntz, {TRANSACTION_SCHEMA}",
    "student_changes": f"{_CDC_METADATA_SCHEMA}, student_id bigint, {_string_columns_ddl(*STUDENT_FIELDS)}",
    "student_extract": f"student_id bigint, {_string_columns_ddl(*STUDENT_FIELDS)}, extracted_at timestamp_ntz",
    "submission_changes": (
        f"{_CDC_METADATA_SCHEMA}, submission_id bigint, student_id bigint, assessment_id bigint, attempt_no string, "
        "score string, duration_seconds string, status string, submitted_at string, feedback string"
    ),
    "activity_log": (
        "activity_id bigint, student_id bigint, content_id bigint, activity_type string, "
        "duration_seconds string, status string, occurred_at timestamp_ntz, loaded_at timestamp_ntz"
    ),
    "enrolments": "enrolment_id bigint, student_id bigint, class_id bigint, enrolled_at string, status string",
    "classes": (
        "class_id bigint, programme_id bigint, class_name string, delivery_mode string, capacity string, "
        "updated_at timestamp_ntz"
    ),
    "programmes": (
        "programme_id bigint, programme_name string, faculty string, duration_weeks string, updated_at timestamp_ntz"
    ),
    "course_content": (
        "content_id bigint, programme_id bigint, title string, content_type string, expected_minutes string, "
        "summary string, updated_at timestamp_ntz"
    ),
    "assessments": (
        "assessment_id bigint, programme_id bigint, content_id bigint, title string, max_score string, "
        "updated_at timestamp_ntz"
    ),
}

# A file backlog larger than this is processed in multiple micro-batches.
MAX_BATCH_BYTES = 64 * 2**30


def read_raw(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read the raw table at ``<data_dir>/<table>.parquet``, which may be a file or a directory."""
    return spark.read.schema(SCHEMAS[table]).parquet(f"{data_dir}/{table}.parquet")


def create_file_stream_reader(
    spark: SparkSession, batch_bytes: int | None = MAX_BATCH_BYTES
) -> DataStreamReader:
    """Create a stream reader with recursive file lookup. If ``batch_bytes`` is None, micro-batch size is unlimited."""
    reader = spark.readStream.option("recursiveFileLookup", True)
    return reader.option("maxBytesPerTrigger", batch_bytes) if batch_bytes else reader


def stream_raw(
    spark: SparkSession,
    landing: str,
    table: str,
    batch_bytes: int | None = MAX_BATCH_BYTES,
) -> DataFrame:
    """Stream a raw table from Parquet files as they arrive under ``landing``."""
    return (
        create_file_stream_reader(spark, batch_bytes)
        .schema(SCHEMAS[table])
        .parquet(landing)
    )
