"""Bronze layer: ingest deliveries as raw strings, then profile and audit the loaded data."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smeltery.functions.measures import distinct_sketch
from smeltery.functions.parsing import parse_date, parse_flag, parse_float, parse_money
from smeltery.functions.text import spells, trimmed
from smeltery.operators.joins import lookup, matching
from smeltery.operators.repeats import count_distinct_and_matching
from smeltery.operators.running import with_rank
from smeltery.operators.tallies import PrecomputedCounts
from smeltery.plans.retail.lakehouse import Lakehouse
from smeltery.plans.retail.quality import VALID_CATEGORIES
from smeltery.session import materialize
from smeltery.sources import csv_files
from smeltery.sources.raw import TRANSACTION_FIELDS, TRANSACTION_SCHEMA
from smeltery.sources.tables import write_multi_table

HEADER = ",".join(TRANSACTION_FIELDS)
_BYTE_ORDER_MARK = "\ufeff"
_LINES_PER_SLICE = 65_536


def ingest(
    landing_path: str, lake: Lakehouse, progress: Mapping | None = None
) -> DataFrame:
    """Overwrite Bronze with the CSV files at ``landing_path``, quarantine malformed lines, and return the stored rows.

    Both tables are written from a single scan. Bronze is published last, so its recorded progress
    guarantees that the quarantine table was published too.
    """
    records = csv_files.read_records(lake.spark, landing_path, TRANSACTION_SCHEMA)
    destination = F.when(F.col("line").isNull(), "accepted").otherwise("rejected")
    staged_write = write_multi_table(
        records.withColumnRenamed("rejected_line", "line"),
        lake.lines_folder,
        destination,
    )
    lake.rejected_lines.adopt(
        staged_write, like=csv_files.get_rejected_records(records)
    ).publish(None)
    staged_bronze = lake.bronze.adopt(
        staged_write, like=csv_files.get_accepted_records(records)
    )
    staged_bronze.publish(progress)
    return staged_bronze.rows


def profile(bronze: DataFrame | PrecomputedCounts, **further: Column) -> DataFrame:
    """Return a single-row data quality profile of a load. Null placeholders must match ``NULL`` exactly.

    Rows matching each additional condition in ``further`` are counted in the same scan.
    """

    def is_missing(name: str) -> Column:
        return F.col(name).isNull() | (F.col(name) == "NULL")

    quality_checks = {
        "null_signup_dates": is_missing("signup_date"),
        "null_is_returned": is_missing("is_returned"),
        "non_positive_amounts": parse_float(F.col("amount")) <= 0,
    }
    conditions = {"total_rows": F.lit(True), **quality_checks, **further}
    counts = count_distinct_and_matching(
        bronze, "transaction_id", "distinct_transactions", conditions
    )
    return counts.select(
        "total_rows", "distinct_transactions", *quality_checks, *further
    )


def _aggregate_per_field(
    df: DataFrame, aggs_by_field: Mapping[str, list[Column]]
) -> DataFrame:
    """Compute all aggregates in a single scan and return one row per field."""
    field_structs = [
        F.struct(F.lit(field).alias("column_name"), *aggs)
        for field, aggs in aggs_by_field.items()
    ]
    return df.agg(F.array(*field_structs).alias("fields")).select(F.inline("fields"))


def profile_columns(bronze: DataFrame) -> DataFrame:
    """Count the null, blank, placeholder, invalid and valid values in each field."""
    validity_checks = {
        "signup_date": parse_date(F.col("signup_date")).isNotNull(),
        "purchase_date": parse_date(F.col("purchase_date")).isNotNull(),
        "amount": parse_money(F.col("amount")) > 0,
        "item_category": trimmed(F.col("item_category")).isin(*VALID_CATEGORIES),
        "is_returned": parse_flag(F.col("is_returned")).isNotNull(),
    }

    def classify_value(field: str) -> Column:
        column = F.col(field)
        return (
            F.when(
                validity_checks.get(field, ~spells(column, "(?:NULL)?")), "valid_values"
            )
            .when(column.isNull(), "null_values")
            .when(spells(column, ""), "blank_values")
            .when(spells(column, "NULL"), "null_literals")
            .otherwise("invalid_values")
        )

    labels = (
        "null_values",
        "blank_values",
        "null_literals",
        "invalid_values",
        "valid_values",
    )
    return _aggregate_per_field(
        bronze.select(
            *(classify_value(field).alias(field) for field in TRANSACTION_FIELDS)
        ),
        {
            field: [F.count_if(F.col(field) == label).alias(label) for label in labels]
            for field in TRANSACTION_FIELDS
        },
    )


def estimated_distinct_values(bronze: DataFrame) -> DataFrame:
    """Return the non-null count and approximate distinct count of each field. Only HLL sketches are shuffled."""

    def build_aggregates(column: Column) -> list[Column]:
        estimate = F.hll_sketch_estimate(distinct_sketch(column))
        return [
            F.count(column).alias("filled_values"),
            estimate.alias("distinct_estimate"),
        ]

    return _aggregate_per_field(
        bronze, {field: build_aggregates(F.col(field)) for field in TRANSACTION_FIELDS}
    )


def audit_loaded_files(lines: DataFrame) -> DataFrame:
    """Report each file's header validity, line counts by outcome, and whether it duplicates an earlier file."""
    line = F.col("line")
    line_conditions = {
        "loaded_rows": F.col("well_formed"),
        "rejected_lines": ~F.col("well_formed") & (line != ""),
        "empty_lines": line == "",
    }

    def count_excluding_header(condition: Column) -> Column:
        return F.count_if(condition) - F.min_by(condition, "line_no").cast("bigint")

    file_stats = materialize(
        lines.withColumn(
            "well_formed", csv_files.is_well_formed(line, len(TRANSACTION_FIELDS))
        )
        .groupBy("file_name")
        .agg(
            F.min("arrived_at").alias("arrived_at"),
            F.min_by(line.isin(HEADER, _BYTE_ORDER_MARK + HEADER), "line_no").alias(
                "header_ok"
            ),
            *(
                count_excluding_header(condition).alias(name)
                for name, condition in line_conditions.items()
            ),
            F.xxhash64(F.count("*"), F.bit_xor(F.xxhash64(line))).alias(
                "unordered_digest"
            ),
        ),
        "delivered-files",
    )
    duplicate_files = _find_duplicate_files(lines, file_stats).withColumn(
        "redelivered", F.lit(True)
    )
    return lookup(
        file_stats.drop("unordered_digest"),
        duplicate_files,
        "file_name",
        defaults={"redelivered": False},
    )


def _find_duplicate_files(lines: DataFrame, file_stats: DataFrame) -> DataFrame:
    """Return the names of files that contain the same lines, in the same order, as an earlier file.

    Lines are ranked only for files whose order-independent digest matches another file's. These candidates
    are then compared by length and a 128-bit digest of lines and positions. The digest is aggregated with XOR,
    so no task needs a whole file and no pairwise comparison is required.
    """
    line, position = F.col("line"), F.col("position")
    duplicate_digests = (
        file_stats.groupBy("unordered_digest")
        .count()
        .filter(F.col("count") > 1)
        .drop("count")
    )
    candidate_lines = matching(
        lines, matching(file_stats, duplicate_digests).select("file_name")
    )
    fingerprint = {
        "lines": F.count("*"),
        "bytes": F.sum(F.octet_length(line)),
        "digest_high": F.bit_xor(F.xxhash64(position, line)),
        "digest_low": F.bit_xor(F.xxhash64(-position, line)),
    }
    digests = materialize(
        with_rank(
            candidate_lines,
            ["file_name"],
            "line_no",
            F.floor(F.col("line_no") / _LINES_PER_SLICE),
            "position",
        )
        .groupBy("file_name")
        .agg(
            F.min("arrived_at").alias("arrived_at"),
            *(agg.alias(name) for name, agg in fingerprint.items()),
        ),
        "file-digests",
    )
    arrival_order = F.struct("arrived_at", "file_name")
    originals = digests.groupBy(*fingerprint).agg(
        F.min(arrival_order).alias("original")
    )
    return (
        lookup(digests, originals, *fingerprint)
        .filter(arrival_order != F.col("original"))
        .select("file_name")
    )
