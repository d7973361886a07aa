"""Incremental processing: detect new rows by watermark, find the model keys they affect, and diff the results."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smeltery.functions.clock import moment
from smeltery.operators.joins import KeyFilter, bloom_semi_join
from smeltery.operators.rows import union_all
from smeltery.plans.school.models import MODELS, Model, TableResolver
from smeltery.session import materialize

# The arrival timestamp column of each raw table. Enrolments have none, so new enrolments require a full build.
ARRIVAL_COLUMNS = {
    **dict.fromkeys(
        ("student_changes", "submission_changes", "activity_log"), "loaded_at"
    ),
    **dict.fromkeys(
        ("classes", "programmes", "course_content", "assessments"), "updated_at"
    ),
}
# The latest arrival timestamp of each non-empty raw table.
Watermarks = Mapping[str, str]


def filter_arrived_before(
    resolve_raw: TableResolver, cutoff: datetime
) -> TableResolver:
    """Return a resolver for raw rows that arrived before ``cutoff``. Tables with no arrival column are unfiltered."""

    def resolve_filtered(name: str) -> DataFrame:
        return (
            resolve_raw(name).filter(F.col(ARRIVAL_COLUMNS[name]) < moment(cutoff))
            if name in ARRIVAL_COLUMNS
            else resolve_raw(name)
        )

    return resolve_filtered


def _is_within_watermark(name: str, watermarks: Watermarks) -> Column:
    return (
        F.col(ARRIVAL_COLUMNS[name]) <= moment(watermarks[name])
        if name in watermarks
        else F.lit(name not in ARRIVAL_COLUMNS)
    )


def get_latest_watermarks(
    resolve_raw: TableResolver, watermarks: Watermarks
) -> dict[str, str]:
    """Return the latest watermark of each raw table, skipping files already covered by ``watermarks``."""
    new_arrivals = union_all(
        resolve_raw(name)
        .filter(~_is_within_watermark(name, watermarks))
        .select(F.lit(name).alias("name"), F.col(column).alias("arrival"))
        for name, column in ARRIVAL_COLUMNS.items()
    )
    return {
        **watermarks,
        **dict(
            new_arrivals.groupBy("name").agg(F.max("arrival").cast("string")).collect()
        ),
    }


def filter_up_to_watermarks(
    resolve_raw: TableResolver, watermarks: Watermarks
) -> TableResolver:
    """Return a resolver that excludes raw rows after the watermarks, so all models in a run see the same snapshot."""
    return cache(
        lambda name: resolve_raw(name).filter(_is_within_watermark(name, watermarks))
    )


def filter_after_watermarks(
    resolve_raw: TableResolver, watermarks: Watermarks
) -> TableResolver:
    """Return a resolver for the rows that :func:`filter_up_to_watermarks` excludes."""
    return cache(
        lambda name: resolve_raw(name).filter(~_is_within_watermark(name, watermarks))
    )


def _filter_relevant_changes(
    model: Model, input_name: str, resolve_changes: TableResolver
) -> DataFrame:
    """Return an input's changed rows, excluding updates that only modify columns the model does not use."""
    if input_name not in model.uses_only:
        return resolve_changes(input_name)
    return _net_signed_rows(resolve_changes(input_name), model.uses_only[input_name])


def find_affected_keys(
    model: Model, resolve_changes: TableResolver, resolve_table: TableResolver
) -> DataFrame:
    """Return the distinct model keys that may be affected by the changed rows of the model's inputs.

    Each lookup table is scanned once, however many join columns it has, by matching on (column index, ID) pairs.
    """
    key_dfs = [
        resolve_changes(name).select(*model.key)
        for name in model.inputs
        if name not in model.reached_through
    ]
    join_columns_by_table = defaultdict(dict)
    for name, (table, column) in model.reached_through.items():
        join_columns_by_table[table][name] = column
    for table, column_by_input in join_columns_by_table.items():
        columns = sorted(set(column_by_input.values()))
        exploded_df = resolve_table(table).select(
            *model.key, F.posexplode(F.array(*columns)).alias("column_no", "id")
        )
        changed_ids = union_all(
            _filter_relevant_changes(model, name, resolve_changes)
            .select(F.lit(columns.index(column)), column)
            .toDF("column_no", "id")
            for name, column in column_by_input.items()
        )
        if len(column_by_input) > 1:
            changed_ids = materialize(changed_ids, "changed-ids")
        key_dfs.append(bloom_semi_join(exploded_df, changed_ids).select(*model.key))
    return union_all(key_dfs).dropna().distinct()


def find_affected_students(events: DataFrame) -> tuple[KeyFilter, int]:
    """Return a student key filter and the event count for the given submissions or activities, in a single scan."""
    students = materialize(events.groupBy("student_id").count(), "affected-students")
    student_count, event_count = students.agg(F.count("*"), F.sum("count")).first()
    return KeyFilter(students.select("student_id"), student_count), event_count or 0


def prune_inputs(
    model: Model,
    resolve_table: TableResolver,
    key_filter: KeyFilter,
    student_filter: KeyFilter | None = None,
) -> TableResolver:
    """Return a resolver that prunes a model's inputs to the given keys, or to the students associated with them.

    The filters allow false positives, so the model's output must still be matched against the exact keys.
    """

    @cache
    def resolve_pruned(name: str) -> DataFrame:
        df = resolve_table(name)
        is_upstream_model = name in MODELS and name in model.inputs
        if name in model.uses_only:
            df = df.select(*model.uses_only[name])
        if name == model.inputs[0] or (
            is_upstream_model and set(model.key) <= set(df.columns)
        ):
            return key_filter.candidates(df)
        if is_upstream_model and student_filter and "student_id" in df.columns:
            return student_filter.candidates(df)
        return df

    return resolve_pruned


def compute_signed_diff(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the symmetric difference, with ``sign`` -1 for removed rows and 1 for added rows."""
    signed_df = old_df.withColumn("sign", F.lit(-1)).unionByName(
        new_df.withColumn("sign", F.lit(1))
    )
    return _net_signed_rows(signed_df, old_df.columns)


def _net_signed_rows(signed_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return (
        signed_df.groupBy(*columns).agg(F.sum("sign").alias("sign")).filter("sign != 0")
    )
