"""End-to-end retail pipeline: CSV to Bronze, Silver, model training and Gold, then evaluation and validation.

A stage is complete once its output is published with the run ID, so there is no separate run log that
could get out of sync with the data. Rerunning with the same ID resumes the run. Training, scoring,
evaluation and validation can also run as standalone jobs against the stored layers.
"""

import uuid
from collections.abc import Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from smeltery.operators.checks import require_no_violations
from smeltery.operators.rows import union_all
from smeltery.operators.tallies import PrecomputedCounts, counted
from smeltery.plans.retail import bronze, gold, quality, reconciliation, silver
from smeltery.plans.retail.lakehouse import Lakehouse
from smeltery.plans.segments import evaluation, profiles, training
from smeltery.plans.segments.model import SegmentModel
from smeltery.session import run_concurrently, create_local_dataframe

_RELEASES_SCHEMA = (
    "run_id string, bronze_rows bigint, clean_rows bigint, failed_checks array<string>"
)
# Validation counts keyed by (table path, version). Safe to cache because table versions are immutable.
LayerCounts = Mapping[tuple[str, int], PrecomputedCounts]


class ReleaseMetrics(NamedTuple):
    """Metrics computed on a release's published files. The files are immutable, so reports can reuse the metrics."""

    checks: DataFrame
    totals: DataFrame
    assignment: training.Assignment


def run(
    source: str | DataFrame,
    lake: Lakehouse,
    run_id: str | None = None,
    segments: int = training.SEGMENTS,
    strict: bool = False,
) -> DataFrame:
    """Rebuild all layers from a CSV directory or a raw DataFrame and return the run report.

    Failed checks are reported but only fail the run in ``strict`` mode; see :func:`release`.
    """
    run_id = run_id or uuid.uuid4().hex
    if lake.bronze.progress().get("run_id") == run_id:
        lake.bronze.register()
    elif isinstance(source, str):
        bronze.ingest(source, lake, {"run_id": run_id})
    else:
        lake.bronze.replace(source, {"run_id": run_id})
    metrics = (release if strict else refine)(
        lake.bronze.read(), lake, run_id, segments
    )
    write_quarantine = partial(
        lake.rejected_rows.replace, silver.get_rejected_rows(lake.bronze.read())
    )
    run_concurrently(
        lake.spark,
        partial(evaluate, lake, metrics),
        partial(validate, lake, metrics),
        write_quarantine,
    )
    return run_report(lake).drop("passed")


def refine(
    raw: DataFrame, lake: Lakehouse, run_id: str, segments: int = training.SEGMENTS
) -> None:
    """Build Silver, train and save the model, and build Gold, skipping stages already completed for this run."""
    if lake.silver.progress().get("run_id") == run_id:
        lake.silver.register()
    else:
        silver.build(raw, lake.silver, {"run_id": run_id})
    if lake.model.progress().get("run_id") != run_id:
        train(lake, segments, {"run_id": run_id})
    gold.refresh(lake)


def release(
    raw: DataFrame, lake: Lakehouse, run_id: str, segments: int = training.SEGMENTS
) -> ReleaseMetrics | None:
    """Build Silver, the model and Gold like :func:`refine`, publishing only if all checks pass (write-audit-publish).

    The outcome is appended to the ``releases`` report. A failed check raises ``CheckFailed`` and leaves the previous
    release unchanged. Training is skipped if Silver fails validation. Returns None if the run is already published.
    """
    if lake.gold.progress().get("run_id") == run_id:
        return None
    staged_silver = lake.silver.draft(
        silver.with_processed_at(silver.clean_transactions(raw))
    )
    checks_df, bronze_counts, silver_counts = _materialize_summaries(
        quality.silver_report(staged_silver.rows),
        reconciliation.count_bronze_rows(raw),
        reconciliation.row_count(staged_silver.rows, "silver"),
    )
    expected_gold_counts = silver_counts.toDF("gold_total")
    totals = reconciliation.reconcile_layer_counts(
        bronze_counts, silver_counts, expected_gold_counts
    ).first()
    failed_checks = _get_failed_checks(checks_df, totals)
    if not failed_checks:
        with training.training_set(staged_silver.rows) as training_data:
            model = training.train(training_data, segments)
            (assignment,) = training.assign_points(training_data.points, [model])
        staged_gold = lake.gold.draft(
            gold.table_rows(staged_silver.rows, model), grouped=True
        )
        gold_checks_df, gold_counts = _materialize_summaries(
            quality.gold_report(staged_gold.rows),
            reconciliation.row_count(staged_gold.rows, "gold"),
        )
        reconciliation_df = reconciliation.reconcile_layer_counts(
            bronze_counts, silver_counts, gold_counts
        )
        checks_df = checks_df.unionByName(gold_checks_df)
        totals = reconciliation_df.first()
        failed_checks = _get_failed_checks(checks_df, totals)
    outcome_df = create_local_dataframe(
        lake.spark,
        [(run_id, totals.bronze_total, totals.silver_total, sorted(failed_checks))],
        _RELEASES_SCHEMA,
    )
    lake.report("releases").create_if_missing(outcome_df)
    lake.report("releases").append(outcome_df)
    require_no_violations("The run", failed_checks)
    progress = {"run_id": run_id}
    staged_silver.publish(progress)
    save_model(lake, model, progress)
    staged_gold.publish(progress | gold.lineage(lake))
    return ReleaseMetrics(checks_df, reconciliation_df, assignment)


def _materialize_summaries(*summary_dfs: DataFrame) -> list[DataFrame]:
    """Collect small summaries concurrently into local DataFrames, so reusing them does not rescan the tables."""
    spark = summary_dfs[0].sparkSession
    results = run_concurrently(spark, *(df.collect for df in summary_dfs))
    return [
        create_local_dataframe(spark, rows, df.schema)
        for rows, df in zip(results, summary_dfs, strict=True)
    ]


def save_model(
    lake: Lakehouse, model: SegmentModel, progress: Mapping | None = None
) -> None:
    """Overwrite the lakehouse's saved model and its centroid table in the Gold namespace."""
    lake.model_listing.replace(evaluation.centroids(lake.spark, model).coalesce(1))
    lake.model.save(model, progress)


def train(
    lake: Lakehouse, segments: int = training.SEGMENTS, progress: Mapping | None = None
) -> None:
    """Train on the Silver table and overwrite the saved model. Gold is rescored on its next refresh."""
    with training.training_set(lake.silver.read()) as training_data:
        save_model(lake, training.train(training_data, segments), progress)


def evaluate(lake: Lakehouse, measured: ReleaseMetrics | None = None) -> None:
    """Overwrite the saved model's evaluation reports: metrics on Silver, centroids and the Gold segment profile."""
    model = lake.model.load()
    if measured:
        assignment = measured.assignment
    else:
        (assignment,) = training.assign_points(
            training.to_unit_weight_points(lake.silver.read(), model.space), [model]
        )
    _replace_reports(
        lake,
        model_metrics=evaluation.compute_cluster_metrics(lake.spark, assignment),
        model_centroids=evaluation.get_centroid_features(lake.spark, model),
        segment_profile=profiles.profile_segments(lake.gold.read(), stored=True),
    )


def validate(
    lake: Lakehouse,
    measured: ReleaseMetrics | None = None,
    earlier: LayerCounts | None = None,
) -> LayerCounts:
    """Overwrite the Bronze profile, quality and reconciliation reports without modifying any layer.

    All reports share one scan of each layer. Pass the result of a previous call as ``earlier`` to
    rescan only the layers whose version has changed since then.
    """
    if measured:
        layer_counts, bronze_data = {}, lake.bronze.read()
        checks_df = measured.checks
        totals_df = measured.totals
    else:
        layer_counts = _compute_layer_counts(lake, earlier or {})
        bronze_data, *downstream_counts = layer_counts.values()
        checks_df = quality.report(*downstream_counts)
        totals_df = reconciliation.totals(bronze_data, *downstream_counts)
    _replace_reports(
        lake,
        bronze_profile=bronze.profile(bronze_data),
        layer_reconciliation=totals_df,
        quality_report=checks_df,
    )
    return layer_counts


def _compute_layer_counts(lake: Lakehouse, earlier: LayerCounts) -> LayerCounts:
    """Return counts for the current Bronze, Silver and Gold versions, in that order, reusing any in ``earlier``."""
    count_fns = {
        lake.bronze: partial(
            bronze.profile, **reconciliation.bronze_count_conditions()
        ),
        lake.silver: quality.silver_counts,
        lake.gold: partial(
            counted, conditions={**quality.gold_rules(), "gold_total": F.lit(True)}
        ),
    }
    tables_by_key = {(table.path, table.version()): table for table in count_fns}
    pending_counts = {
        (path, version): count_fns[table](table.read(version=version))
        for (path, version), table in tables_by_key.items()
        if (path, version) not in earlier
    }
    new_counts = (
        dict(
            zip(
                pending_counts,
                _materialize_summaries(*pending_counts.values()),
                strict=True,
            )
        )
        if pending_counts
        else {}
    )
    return {
        key: PrecomputedCounts(new_counts[key]) if key in new_counts else earlier[key]
        for key in tables_by_key
    }


def _replace_reports(lake: Lakehouse, **reports: DataFrame) -> None:
    run_concurrently(
        lake.spark,
        *(partial(lake.report(name).replace, df) for name, df in reports.items())
    )


def run_report(lake: Lakehouse) -> DataFrame:
    """Return the latest validation results in long format: ``report``, ``measure``, ``value`` and ``passed``.

    Boolean measures are cast to 0 or 1. ``passed`` is only set for checks.
    """

    def unpivot_measures(summary_df: DataFrame) -> DataFrame:
        numeric_df = summary_df.select(
            *(F.col(name).cast("bigint") for name in summary_df.columns)
        )
        passed = F.when(
            F.col("measure").isin(*reconciliation.RECONCILIATION_CHECKS),
            F.col("value") == 1,
        )
        return numeric_df.unpivot(
            [], summary_df.columns, "measure", "value"
        ).withColumn("passed", passed)

    checks_df = lake.report("quality_report").read()
    reports = {
        "bronze_profile": unpivot_measures(lake.report("bronze_profile").read()),
        "layer_reconciliation": unpivot_measures(
            lake.report("layer_reconciliation").read()
        ),
        "quality_report": checks_df.selectExpr(
            "check_name AS measure", "violations AS value", "passed"
        ),
    }
    return union_all(
        df.select(F.lit(name).alias("report"), "*") for name, df in reports.items()
    )


def require_valid(lake: Lakehouse) -> None:
    """Raise ``CheckFailed`` unless the latest validation passed all quality and reconciliation checks."""
    totals = lake.report("layer_reconciliation").read().first()
    require_no_violations(
        "The run", _get_failed_checks(lake.report("quality_report").read(), totals)
    )


def _get_failed_checks(checks_df: DataFrame, totals: Row) -> dict[str, int]:
    failed_checks = dict(
        checks_df.filter("NOT passed").select("check_name", "violations").collect()
    )
    return failed_checks | {
        name: 1 for name in reconciliation.RECONCILIATION_CHECKS if not totals[name]
    }
