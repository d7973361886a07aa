"""Full builds and incremental refreshes of the warehouse, using the write-audit-publish pattern."""

import uuid
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.operators.checks import require_no_violations
from smeltery.operators.joins import KeyFilter, matching, not_matching
from smeltery.operators.merging import replace_keys
from smeltery.operators.rows import sum_by_key, union_all
from smeltery.plans.replication.replicas import FEED_KEYS, Replica
from smeltery.plans.school import incremental
from smeltery.plans.school.models import (
    BUILD_STEPS,
    DIMENSIONS,
    FACTS,
    MODELS,
    Model,
    TableResolver,
    build_model_plans,
)
from smeltery.plans.school.staging import UNKNOWN_ID
from smeltery.session import run_concurrently, create_local_dataframe, materialize
from smeltery.sources.files import Journal
from smeltery.sources.tables import Table

_TABLE_STATS = ("row_count", "distinct_keys", "defaulted_rows")


def _is_defaulted(rows: DataFrame) -> Column:
    return F.lit(UNKNOWN_ID).isin(
        *(F.col(name) for name in rows.columns if name.endswith("_id"))
    )


def _get_parent_dimensions(model: Model, rows: DataFrame) -> list[Model]:
    return [
        dimension
        for dimension in DIMENSIONS
        if model in FACTS and dimension.key[0] in rows.columns
    ]


def audit(
    model: Model,
    tables: TableResolver,
    rows: DataFrame,
    parents: Sequence[Model] = (),
    input_rows: int | None = None,
) -> dict[str, int]:
    """Validate a model's written rows in one query and return table statistics. Raises ``CheckFailed``.

    The primary key must be unique and non-null. For each of ``parents``, the column named after its key is a foreign
    key whose values must all exist in that parent. ``input_rows`` is the first input's row count, if already known.
    """
    key = F.struct(*model.key) if len(model.key) > 1 else F.col(model.key[0])
    counts = [
        rows.agg(
            F.count("*").alias("row_count"),
            F.count_distinct(key).alias("distinct_keys"),
            F.count_if(_is_defaulted(rows)).alias("defaulted_rows"),
            *(
                F.count_if(F.col(name).isNull()).alias(f"not_null_{name}")
                for name in model.key
            ),
        )
    ]
    if parents:
        counts.append(_count_orphaned_rows(rows, parents, tables))
    if model.keeps_rows_of_first_input and input_rows is None:
        counts.append(tables(model.inputs[0]).agg(F.count("*").alias("input_rows")))
    violations = sum_by_key(counts).first().asDict()
    stats = {name: violations.pop(name) for name in _TABLE_STATS}
    violations["unique_key"] = stats["row_count"] - stats["distinct_keys"]
    if model.keeps_rows_of_first_input:
        expected_count = violations.pop("input_rows", input_rows)
        violations[f"same_rows_as_{model.inputs[0]}"] = abs(
            stats["row_count"] - expected_count
        )
    require_no_violations(model.name, violations)
    return stats


def _count_orphaned_rows(
    rows: DataFrame, parents: Sequence[Model], tables: TableResolver
) -> DataFrame:
    """Count foreign key violations for each parent dimension.

    A single scan aggregates the rows to fewer ids than the parents contain, so broadcasting the parents would not help.
    """
    foreign_keys = rows.select(
        F.posexplode(F.array(*(parent.key[0] for parent in parents))).alias(
            "parent_no", "id"
        )
    )
    parent_keys = union_all(
        tables(parent.name).select(
            F.lit(index).alias("parent_no"), F.col(parent.key[0]).alias("id")
        )
        for index, parent in enumerate(parents)
    )
    orphans = not_matching(
        foreign_keys.groupBy("parent_no", "id").count(), parent_keys.hint("merge")
    )
    return orphans.agg(
        *(
            F.sum(F.when(F.col("parent_no") == index, F.col("count"))).alias(
                f"relationship_to_{parent.name}"
            )
            for index, parent in enumerate(parents)
        )
    )


class Warehouse:
    """Manages the replica and model tables stored under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._runs = Journal(spark, f"{root}/runs")

    def table(self, name: str) -> Table:
        """Return the table that stores the given model."""
        return Table(
            self.spark, f"{self.root}/{MODELS[name].layer}/{name}", MODELS[name].layout
        )

    def replicate(self, raw_tables: TableResolver) -> TableResolver:
        """Sync the replicas and return a raw table resolver that reads each change feed from its replica.

        A replica holds the latest change per key. Building models from it gives the same results as
        building from the feed, without rescanning the feed's history.
        """
        replicas = {
            feed: Replica.at(self.spark, f"{self.root}/raw/{feed}", feed)
            for feed in FEED_KEYS
        }
        run_concurrently(
            self.spark,
            *(
                partial(replica.catch_up, raw_tables(feed))
                for feed, replica in replicas.items()
            ),
        )
        return lambda name: (
            replicas[name].table.read() if name in replicas else raw_tables(name)
        )

    def build_one(self, name: str, raw_tables: TableResolver) -> DataFrame:
        """Build one model directly from the raw tables, validate its grain, publish it and return its rows."""
        tables = build_model_plans(raw_tables)
        return self.table(name).replace(
            tables(name), audit=partial(audit, MODELS[name], tables)
        )

    def build(self, raw_tables: TableResolver, build_id: str | None = None) -> None:
        """Write, audit and publish every model, building each from its stored upstream models.

        A model that fails its audit is not published, and no later step runs. Calling again with the
        same ``build_id`` resumes the build, skipping models already published under that id.
        """
        run = self._last_run()
        if build_id is None or run.get("run_id") != build_id:
            run = self._note(
                {
                    "run_id": build_id or uuid.uuid4().hex,
                    "until": incremental.get_latest_watermarks(raw_tables, {}),
                }
            )
        tables = self._stored_or(
            incremental.filter_up_to_watermarks(raw_tables, run["until"])
        )

        def publish(model: Model) -> None:
            rows, input_rows = model.rows(tables), None
            if model.keeps_rows_of_first_input:
                input_rows = self.table(model.inputs[0]).progress()["row_count"]
            run_audit = partial(
                audit,
                model,
                tables,
                parents=_get_parent_dimensions(model, rows),
                input_rows=input_rows,
            )
            self.table(model.name).replace(rows, {"run_id": run["run_id"]}, run_audit)

        self._complete(run, publish)

    def refresh(self, raw_tables: TableResolver) -> None:
        """Incrementally refresh every model by inserting, updating and deleting the rows affected by new data.

        An interrupted refresh is completed first, using its original watermarks. Source rows must become
        visible in arrival-time order, and rows with the same arrival time must become visible atomically.
        """
        run = self._last_run()
        if not run.get("is_complete"):
            if "since" not in run:
                raise RuntimeError(f"{self.root} has no complete build to refresh")
            self._advance(raw_tables, run)
        if (
            watermarks := incremental.get_latest_watermarks(raw_tables, run["until"])
        ) != run["until"]:
            self._advance(
                raw_tables,
                self._note(
                    {
                        "run_id": uuid.uuid4().hex,
                        "since": run["until"],
                        "until": watermarks,
                    }
                ),
            )

    def register(self) -> None:
        """Register each stored model as a view of the same name in this session."""
        for name in MODELS:
            self.table(name).create_view(name)

    def summary(self) -> DataFrame:
        """Return one row per model with the statistics recorded for its table."""
        rows = []
        for name, model in MODELS.items():
            stats = self.table(name).progress()
            rows.append((name, model.layer, *map(stats.get, _TABLE_STATS)))
        schema = "model_name string, layer string, row_count bigint, distinct_keys bigint, defaulted_rows bigint"
        return create_local_dataframe(self.spark, rows, schema)

    def _last_run(self) -> dict:
        version = self._runs.version()
        return self._runs.read(version) if version else {}

    def _note(self, run: dict) -> dict:
        self._runs.write(self._runs.version() + 1, run)
        return run

    def _stored_or(self, raw_tables: TableResolver) -> TableResolver:
        return lambda name: (
            self.table(name).read() if name in MODELS else raw_tables(name)
        )

    def _last_changes(self, name: str) -> Table:
        """Return the change table of a model's deletes and inserts from the last refresh, for downstream models."""
        return Table(self.spark, f"{self.root}/changes/{name}")

    def _complete(self, run: dict, publish: Callable[[Model], None]) -> None:
        """Publish the run's pending models in build order, then mark the run complete."""
        for step in BUILD_STEPS:
            pending_models = [
                model
                for model in step
                if self.table(model.name).progress().get("run_id") != run["run_id"]
            ]
            run_concurrently(
                self.spark, *(partial(publish, model) for model in pending_models)
            )
        self._note(run | {"is_complete": True})

    def _advance(self, raw_tables: TableResolver, run: dict) -> None:
        snapshot = incremental.filter_up_to_watermarks(raw_tables, run["until"])
        new_data = incremental.filter_after_watermarks(snapshot, run["since"])
        # Duplicate events are always exact copies, so the activity log's history is not needed.
        tables = self._stored_or(
            lambda name: new_data(name) if name == "activity_log" else snapshot(name)
        )

        def read_changes(name: str) -> DataFrame:
            return self._last_changes(name).read() if name in MODELS else new_data(name)

        def refresh_model(model: Model) -> None:
            change_table = self._last_changes(model.name)
            progress = {"run_id": run["run_id"]}
            if change_table.progress() != progress:
                change_table.replace(
                    self._tested_differences(model, read_changes, tables), progress
                )
            _apply_signed_changes(
                self.table(model.name), model, change_table.read(), progress
            )

        self._complete(run, refresh_model)

    def _tested_differences(
        self, model: Model, read_changes: TableResolver, tables: TableResolver
    ) -> DataFrame:
        """Recompute and audit a model's affected rows, and return a signed diff against the stored rows.

        If the model or an input is range-partitioned by the model's key, only the affected partitions are read.
        """
        affected_keys = materialize(
            incremental.find_affected_keys(model, read_changes, tables), "affected-keys"
        )
        key_partitioned_table = self.table(
            model.inputs[0] if model.by_date else model.name
        )
        affected_partitions = key_partitioned_table.partitions_of(affected_keys)
        if not affected_partitions:
            empty_df = self.table(model.name).read(partitions=())
            return incremental.compute_signed_diff(empty_df, empty_df)

        def read_pruned(name: str) -> DataFrame:
            is_key_partitioned = (
                name in MODELS and MODELS[name].layout == key_partitioned_table.layout
            )
            return (
                self.table(name).read(affected_partitions)
                if is_key_partitioned
                else tables(name)
            )

        key_filter = KeyFilter(affected_keys, sum(affected_partitions.values()))
        students = None
        input_rows = None
        if model.keeps_rows_of_first_input:
            students, input_rows = incremental.find_affected_students(
                key_filter.matching(read_pruned(model.inputs[0]))
            )
        inputs = incremental.prune_inputs(model, read_pruned, key_filter, students)
        rows = materialize(matching(model.rows(inputs), key_filter.keys), model.name)
        audit(model, inputs, rows, _get_parent_dimensions(model, rows), input_rows)
        return incremental.compute_signed_diff(
            key_filter.matching(read_pruned(model.name)), rows
        )


def _apply_signed_changes(
    table: Table, model: Model, changes: DataFrame, progress: dict
) -> None:
    """Apply a signed diff as deletes and inserts, and update the table's recorded statistics.

    Deleted rows are copies of the stored rows, so the scan that aggregates the statistics also finds their partitions.
    """
    sign = F.col("sign")
    deltas = (
        changes.groupBy(table.partition_name().alias("partition"))
        .agg(
            F.sum(sign).alias("gained"),
            F.sum(sign * _is_defaulted(changes).cast("int")).alias("defaulted"),
            F.count_if(sign < 0).alias("removed"),
        )
        .collect()
    )
    if not deltas:
        table.replace_partitions((), None, progress)
        return
    old_stats = table.progress()
    net_rows = sum(row.gained for row in deltas)
    net_defaulted = sum(row.defaulted or 0 for row in deltas)
    stats = {
        name: old_stats[name] + delta
        for name, delta in zip(
            _TABLE_STATS, (net_rows, net_rows, net_defaulted), strict=True
        )
    }
    deleted_keys = changes.filter(sign < 0).select(*model.key)
    inserted_rows = changes.filter(sign > 0).drop("sign")
    deletes_by_partition = {row.partition: row.removed for row in deltas if row.removed}
    replace_keys(
        table, deleted_keys, inserted_rows, progress | stats, deletes_by_partition
    )
