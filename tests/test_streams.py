"""Tests comparing each streaming job with its batch equivalent.

Replayed rows arrive out of order in three batches, and each replay is interrupted once.
The purchases and truncated CSV lines are synthetic test data.
"""

import random
from collections.abc import Callable, Iterator
from datetime import datetime
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pytest import approx

from smeltery.operators.checks import count_violations
from smeltery.plans.replication.duckdb_sql import CDC_STUDENTS_CURRENT
from smeltery.plans.replication.monitoring import union_change_metadata
from smeltery.plans.replication.replicas import (
    FEED_KEYS,
    STUDENT_REPLICA_COLUMNS,
    Replica,
)
from smeltery.plans.retail import gold, incremental, quality, reports, silver
from smeltery.plans.retail.inputs import clean_rows
from smeltery.plans.retail.lakehouse import Lakehouse
from smeltery.plans.school.duckdb_sql import FACT_STUDENT_ACTIVITY
from smeltery.plans.school.models import build_model_plans, read_raw_tables
from smeltery.plans.segments import training
from smeltery.plans.segments.deployed import DEPLOYED_MODEL
from smeltery.plans.segments.model import ModelStore
from smeltery.sources.layouts import DatePartitioning
from smeltery.sources.raw import read_raw, stream_raw
from smeltery.sources.tables import Table
from smeltery.streaming import batches, retail, school
from smeltery.streaming.batches import await_query
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    assert_same_rows,
    at,
    write_landing_csv,
    make_raw_df,
    stop_before_publishing,
    transaction,
)


def write_shuffled_batches(
    data_dir: str, table_name: str, landing_dir: Path
) -> Iterator[int]:
    rows = pq.read_table(f"{data_dir}/{table_name}.parquet")
    shuffled_indices = random.Random(3).sample(range(len(rows)), len(rows))
    landing_dir.mkdir()
    for batch_index in range(3):
        pq.write_table(
            rows.take(shuffled_indices[batch_index::3]),
            landing_dir / f"{batch_index}.parquet",
        )
        yield batch_index


@pytest.fixture
def replay(spark, awkward, tmp_path):
    """Return a function that runs a streaming job after each input batch.

    On the second batch, the job fails just before publishing the table at `failure_path` and is then restarted.
    """

    def run(job: Callable, failure_path: str, *table_names: str) -> None:
        def run_once() -> None:
            await_query(
                job(
                    *(
                        stream_raw(spark, str(tmp_path / name), name)
                        for name in table_names
                    )
                )
            )

        for batch_index, *_ in zip(
            *(
                write_shuffled_batches(awkward, name, tmp_path / name)
                for name in table_names
            ),
            strict=True,
        ):
            if batch_index == 1:
                with stop_before_publishing(failure_path):
                    run_once()
            run_once()

    return run


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "target"))


def delete_last_checkpoint_commit(path: str) -> None:
    """Simulate a crash after the last batch was published but before Spark committed it to the checkpoint."""
    commits_dir = Path(path.removeprefix("file:"), "checkpoint", "commits")
    last_commit = max(commits_dir.glob("[0-9]*"), key=lambda commit: int(commit.name))
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)
    last_commit.unlink()


def test_file_ingestion_is_idempotent_on_batch_replay(spark, tmp_path):
    lake = Lakehouse.at(spark, str(tmp_path / "lake"), namespace="arriving")
    for file_name in ("a.csv", "b.csv"):
        await_query(
            retail.stream_files_to_bronze(
                write_landing_csv(tmp_path / "landing", file_name, [transaction()]),
                lake,
            )
        )
        delete_last_checkpoint_commit(lake.bronze.path)
    assert_same_rows(
        spark.sql("SELECT file_name FROM arriving_bronze.raw_transactions"),
        [("a.csv",), ("b.csv",)],
    )
    assert not lake.silver.version()


def test_files_reach_every_layer_exactly_once_after_failure(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(batches, "MOST_BATCHES_PER_PARTITION", 1)
    lake = Lakehouse.at(spark, str(tmp_path / "lake"), namespace=None)
    lake.model.save(DEPLOYED_MODEL)
    rows = [
        transaction(amount="1000", item_category="Electronics"),
        transaction(amount="0"),
    ]
    landing_dir = write_landing_csv(tmp_path / "landing", "a.csv", rows, "cut,off")
    await_query(retail.stream_files_to_gold(landing_dir, lake))
    write_landing_csv(tmp_path / "landing", "a again.csv", rows, "cut,off")
    with stop_before_publishing(lake.gold.path):
        await_query(retail.stream_files_to_gold(landing_dir, lake))
    for _ in range(2):
        await_query(retail.stream_files_to_gold(landing_dir, lake))
    gold.require_matching_row_count(lake)
    assert_same_rows(
        lake.bronze.read().groupBy("file_name").count(),
        [("a.csv", 2), ("a again.csv", 2)],
    )
    assert_same_rows(
        lake.rejected_lines.read(), [("a.csv", "cut,off"), ("a again.csv", "cut,off")]
    )
    assert_same_rows(
        lake.gold.read().select("file_name", "customer_segment"),
        [("a.csv", 2), ("a again.csv", 2)],
    )
    assert len(lake.gold.read().inputFiles()) == 1


def test_upsert_keeps_latest_transaction_version_regardless_of_order(
    spark, awkward, tmp_path, replay
):
    table = Table(spark, str(tmp_path / "target"), DatePartitioning("purchase_date"))
    replay(
        lambda loads_df: retail.upsert_transactions(loads_df, table),
        table.path,
        "transaction_loads",
    )
    expected_df = silver.clean_transactions(
        incremental.get_latest_load_rows(read_raw(spark, awkward, "transaction_loads"))
    )
    assert_same_rows(retail.read_current_transactions(table), expected_df)


def test_daily_totals_include_late_arriving_rows(spark, awkward, table, replay):
    replay(
        lambda raw_df: retail.aggregate_daily_segment_totals(
            raw_df, DEPLOYED_MODEL, table
        ),
        table.path,
        "raw_transactions",
    )
    scored_df = DEPLOYED_MODEL.score(clean_rows(spark, awkward))
    assert_same_rows(
        table.read(),
        reports.compute_daily_totals(
            scored_df, "customer_segment", returned=F.col("is_returned")
        ),
    )


def test_quality_monitor_tracks_ids_across_batches_and_is_idempotent(
    spark, awkward, tmp_path, table, replay
):
    replay(
        lambda raw_df: retail.monitor_quality(raw_df, table),
        table.path,
        "raw_transactions",
    )
    delete_last_checkpoint_commit(table.path)
    await_query(
        retail.monitor_quality(
            stream_raw(spark, str(tmp_path / "raw_transactions"), "raw_transactions"),
            table,
        )
    )
    silver_df = clean_rows(spark, awkward)
    expected_df = count_violations(silver_df, quality.silver_checks()).withColumn(
        "rows_checked", F.lit(silver_df.count())
    )
    assert_same_rows(table.read(), expected_df)


@pytest.mark.parametrize("memory", [1.0, 0.5])
def test_centroids_update_to_weighted_mean_of_assigned_rows(spark, tmp_path, memory):
    store = ModelStore(spark, str(tmp_path / "model"))
    landing_dir = tmp_path / "landing"
    history_df = make_raw_df(
        spark,
        "raw_transactions",
        [transaction(amount=amount) for amount in ("10", "20", "1000")],
    )
    with training.training_set(silver.clean_transactions(history_df)) as data:
        store.save(training.train(data, size=2))
    landing_dir.mkdir()
    for batch_index, row in enumerate(
        [transaction(amount="30", item_category="Toys"), transaction(amount="60")]
    ):
        pq.write_table(
            make_arrow_table("raw_transactions", [row]),
            landing_dir / f"{batch_index}.parquet",
        )
        await_query(
            retail.update_model(
                stream_raw(spark, str(landing_dir), "raw_transactions"), store, memory
            )
        )
        delete_last_checkpoint_commit(store.path)
    weights = np.array([memory**2, memory**2, memory, 1])
    low_centroid, high_centroid = store.load().centroids
    assert store.load().space.categories == ("Home", "Toys")
    assert (low_centroid.amount, low_centroid.weight) == approx(
        (np.average([10, 20, 30, 60], weights=weights), weights.sum())
    )
    assert low_centroid.shares == approx(
        (1 - memory / weights.sum(), memory / weights.sum())
    )
    assert (high_centroid.amount, high_centroid.shares) == (1000, (1, 0))


def test_streaming_replica_matches_batch_replica(spark, awkward, tmp_path, replay):
    replica = Replica.at(spark, str(tmp_path / "target"), "student_changes")
    replay(
        lambda changes_df: school.replicate(changes_df, replica),
        replica.table.path,
        "student_changes",
    )
    assert_matches_sql(
        replica.live().select(*STUDENT_REPLICA_COLUMNS), CDC_STUDENTS_CURRENT, awkward
    )


def test_events_are_deduplicated_across_batches(spark, awkward, tmp_path, replay):
    fact_table = Table(
        spark, str(tmp_path / "target"), DatePartitioning("activity_date")
    )
    students_df, content_df = map(
        build_model_plans(read_raw_tables(spark, awkward)),
        ("stg_students", "dim_content"),
    )
    replay(
        lambda activity_df: school.append_activity(
            activity_df, students_df, content_df, fact_table
        ),
        fact_table.path,
        "activity_log",
    )
    assert_matches_sql(fact_table.read(), FACT_STUDENT_ACTIVITY, awkward)


@pytest.mark.parametrize("stopped", ["score_counts", "submissions", "figures"])
def test_superseded_changes_are_retracted_from_aggregates(
    spark, awkward, tmp_path, replay, stopped
):
    scores = school.AssessmentScores(spark, str(tmp_path / "target"))
    replay(scores.follow, str(tmp_path / "target" / stopped), "submission_changes")
    grouped_submissions = build_model_plans(read_raw_tables(spark, awkward))(
        "stg_submissions"
    ).groupBy("assessment_id")
    agg_exprs = (
        "count(*)",
        "count_if(status = 'completed')",
        "count(score)",
        "avg(double(score))",
        "max(score)",
    )
    assert_same_rows(
        scores.figures.read(), grouped_submissions.agg(*map(F.expr, agg_exprs))
    )


def test_hourly_lag_counts_each_change_once(spark, awkward, table, replay):
    replay(
        lambda *feeds: school.monitor_replication_lag(
            dict(zip(FEED_KEYS, feeds)), table
        ),
        table.path,
        *FEED_KEYS,
    )
    hourly_groups = (
        union_change_metadata(
            {feed: read_raw(spark, awkward, feed) for feed in FEED_KEYS}
        )
        .distinct()
        .groupBy(
            "feed", F.expr("to_timestamp_ntz(left(string(loaded_at), 13) || ':00:00')")
        )
    )
    expected_df = hourly_groups.agg(
        F.count("*"), F.expr("avg(double(lag))"), F.expr("max(double(lag))")
    )
    assert_same_rows(table.read().drop("total_lag_seconds"), expected_df)


def test_leading_feed_does_not_expire_changes_from_lagging_feed(spark, tmp_path, table):
    """Each file is a separate micro-batch, each change is delivered twice, and the last batch is replayed."""
    arrival_times = {
        "student_changes": [at(1), at(30)],
        "submission_changes": [datetime(2024, 6, 1), datetime(1970, 1, 1)],
    }
    for run_index in range(2):
        for feed, timestamps in arrival_times.items():
            (tmp_path / feed).mkdir(exist_ok=True)
            row = {
                "change_seq": run_index,
                "op": "I",
                "committed_at": timestamps[run_index],
                "loaded_at": timestamps[run_index],
            }
            for copy_index in range(2):
                pq.write_table(
                    make_arrow_table(feed, [row]),
                    tmp_path / feed / f"{run_index}-{copy_index}.parquet",
                )
        feeds = {
            feed: stream_raw(spark, str(tmp_path / feed), feed, batch_bytes=1)
            for feed in arrival_times
        }
        await_query(school.monitor_replication_lag(feeds, table))
        delete_last_checkpoint_commit(table.path)
    expected = [
        (feed, timestamp, 1)
        for feed, timestamps in arrival_times.items()
        for timestamp in timestamps
    ]
    assert_same_rows(
        table.read().select("feed", "window_start", "change_count"), expected
    )


def test_compaction_limits_folder_count_of_unpartitioned_table(
    spark, table, monkeypatch
):
    monkeypatch.setattr(batches, "MOST_BATCHES_PER_PARTITION", 2)
    table.create_if_missing(spark.range(0))
    for batch_id in range(13):
        batches.append_once(
            table, spark.range(batch_id, batch_id + 1, numPartitions=1), batch_id
        )
    assert_same_rows(table.read(), spark.range(13))
    assert table.storage().first().writes == 3


def test_stale_checkpoint_is_rejected(spark, table):
    table.replace(spark.range(1), {"batch_id": 4})
    with pytest.raises(RuntimeError, match="back at batch 0"):
        batches.get_pending_progress(table, 0)
