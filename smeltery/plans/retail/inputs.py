"""Shared inputs for the query functions: DataFrames derived from a directory of raw tables, and scratch storage."""

from pyspark.sql import DataFrame, SparkSession

from smeltery.plans.retail import gold, silver
from smeltery.plans.retail.lakehouse import Lakehouse
from smeltery.plans.segments.deployed import DEPLOYED_MODEL
from smeltery.plans.segments.model import ModelStore
from smeltery.session import new_work_folder
from smeltery.sources.raw import read_raw


def clean_rows(
    spark: SparkSession, data_dir: str, table_name: str = "raw_transactions"
) -> DataFrame:
    """Derive Silver rows from a raw table without persisting them."""
    return silver.clean_transactions(read_raw(spark, data_dir, table_name))


def create_deployed_model_store(spark: SparkSession) -> ModelStore:
    """Create a model store containing the deployed model."""
    store = ModelStore(spark, new_work_folder(spark, "model"))
    store.save(DEPLOYED_MODEL)
    return store


def derive_gold_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive Gold rows from the raw transactions on the fly, using the deployed model as loaded from a model store."""
    return gold.assign_segments(
        clean_rows(spark, data_dir), create_deployed_model_store(spark).load()
    )


def create_scratch_lakehouse(
    spark: SparkSession, namespace: str | None = None
) -> Lakehouse:
    """Create an empty lakehouse, partitioned by day, in a new work folder."""
    return Lakehouse.at(
        spark,
        new_work_folder(spark, "retail"),
        namespace=namespace and f"scratch_{namespace}",
    )
