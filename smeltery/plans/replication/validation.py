"""Reconcile the student replica with a full extract of its source, both as of the extract time."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smeltery.functions.parsing import parse_time
from smeltery.operators.joins import lookup
from smeltery.operators.rows import count_by_key
from smeltery.plans.replication.replicas import get_extract_time, get_current_rows
from smeltery.sources.raw import STUDENT_FIELDS


def _extract_time_or_null(extract: DataFrame) -> Column:
    """Return the extract time, or null for an empty extract so that no rows are compared."""
    extract_time = get_extract_time(extract)
    return F.lit(None) if extract_time is None else extract_time


def _replica_as_of(changes: DataFrame, as_of: Column) -> DataFrame:
    return get_current_rows(changes.filter(F.col("loaded_at") <= as_of), "student_id")


def counts_by_registration_day(extract: DataFrame, changes: DataFrame) -> DataFrame:
    """Compare source and replica row counts by registration date. Unparseable timestamps are grouped under null."""
    registered_date = (
        parse_time(F.col("registered_at")).cast("date").alias("registered_date")
    )
    datasets = {
        "source_rows": extract,
        "target_rows": _replica_as_of(changes, _extract_time_or_null(extract)),
    }
    return (
        count_by_key(
            {name: df.select(registered_date) for name, df in datasets.items()},
            "registered_date",
        )
        .withColumn("difference", F.col("target_rows") - F.col("source_rows"))
        .withColumn("counts_match", F.col("difference") == 0)
    )


def row_differences(extract: DataFrame, changes: DataFrame) -> DataFrame:
    """Return students that are missing, extra or mismatched in the replica, flagging those with in-flight changes."""
    extract_time = _extract_time_or_null(extract)
    source, target = F.col("source"), F.col("target")
    fields = F.struct(*STUDENT_FIELDS)
    replica = _replica_as_of(changes, extract_time).select(
        "student_id", fields.alias("target")
    )
    joined = extract.select("student_id", fields.alias("source")).join(
        replica, "student_id", "full"
    )
    diff_type = (
        F.when(target.isNull(), "missing")
        .when(source.isNull(), "extra")
        .otherwise("different")
    )
    in_both = diff_type == "different"
    diff_columns = [
        F.when(in_both & ~source[name].eqNullSafe(target[name]), name)
        for name in STUDENT_FIELDS
    ]
    differences = joined.filter(~source.eqNullSafe(target)).select(
        "student_id",
        diff_type.alias("problem"),
        F.array_compact(F.array(*diff_columns)).alias("differing_columns"),
    )
    in_flight_changes = changes.filter(
        (F.col("committed_at") <= extract_time) & (F.col("loaded_at") > extract_time)
    )
    in_flight_keys = (
        in_flight_changes.select("student_id")
        .distinct()
        .withColumn("in_flight", F.lit(True))
    )
    return lookup(
        differences, in_flight_keys, "student_id", defaults={"in_flight": False}
    )
