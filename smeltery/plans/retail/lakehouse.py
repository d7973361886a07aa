"""Storage paths, partition layouts and catalog metadata for the retail layers."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from smeltery.plans.segments.model import ModelStore
from smeltery.session import create_local_dataframe
from smeltery.sources.catalog import (
    CatalogEntry,
    Namespace,
    get_namespace_labels,
    get_table_labels,
)
from smeltery.sources.files import Folder
from smeltery.sources.layouts import DatePartitioning, Grain
from smeltery.sources.tables import Table, read_table_layout

MODEL_NAME = "customer_segmentation_model"
_LINES_PATH = "bronze/lines"
_NAMESPACE_DESCRIPTIONS = {
    "bronze": "Retail deliveries exactly as they were received",
    "silver": "Retail transactions after typing and cleaning",
    "gold": "Segmented retail transactions, the segment model and its reports",
}
_TABLE_NAMES = {
    "bronze": "raw_transactions",
    "silver": "cleaned_transactions",
    "gold": "analytics_customer_segments",
}
_TABLE_DESCRIPTIONS = {
    "bronze": "One row of text per delivered purchase; nothing is trimmed, converted or dropped",
    "silver": "Purchases with a positive amount and a real purchase date, typed and with gaps filled",
    "gold": "Every clean purchase with the segment that the k-means model gives it",
}
# Table labels for each layer, in addition to the layer label.
_TABLE_LABELS = {
    "bronze": {"source": "csv"},
    "silver": {"source": "bronze"},
    "gold": {"model": "kmeans_v1"},
}
_RAW_COLUMNS = {
    "file_name": "The delivery that the row came in",
    "transaction_id": "The purchase's id; meant to be unique, but may repeat",
    "customer_id": "The buyer's id; guests share one",
    "signup_date": "The day on which the buyer signed up, or the placeholder NULL",
    "purchase_date": "The day of the purchase, in whatever form the till wrote it",
    "amount": "The price; may be zero, negative or not a number",
    "item_category": "The kind of product, as the shop spelt it",
    "is_returned": "Whether the item came back: TRUE, FALSE or the placeholder NULL",
}
_CLEAN_COLUMNS = {
    "signup_date": "The day on which the buyer signed up; the purchase date where that is unknown",
    "purchase_date": "The day of the purchase",
    "amount": "The price; always above zero",
    "is_returned": "Whether the item came back; false where that is unknown",
    "days_to_first_purchase": "Days from signup to this purchase",
    "customer_segment": "The id of the nearest centroid, from 1",
    "_processed_at": "When the row was cleaned",
    "_predicted_at": "When the row was given its segment",
}


@dataclass(frozen=True)
class Lakehouse:
    """Tables and model store for the retail lakehouse."""

    spark: SparkSession
    root: str
    bronze: Table
    silver: Table
    gold: Table
    model: ModelStore

    @classmethod
    def at(
        cls,
        spark: SparkSession,
        root: str,
        grain: Grain = "day",
        namespace: str | None = "retail",
    ) -> "Lakehouse":
        """Return the lakehouse at ``root``, with catalog namespaces named ``<namespace>_<layer>``.

        Pass ``namespace=None`` to omit the catalog entries. ``grain`` applies only to new tables: once Silver
        exists, both Silver and Gold use its stored partition grain.
        """
        root = Folder(spark, root).absolute_path()
        paths = {
            layer: f"{root}/{layer}/{name}" for layer, name in _TABLE_NAMES.items()
        }
        if existing_layout := read_table_layout(spark, paths["silver"]):
            grain = existing_layout.grain

        def build_layer_table(layer: str, *cluster_by: str) -> Table:
            layout = (
                DatePartitioning("purchase_date", grain, cluster_by)
                if cluster_by
                else None
            )
            entry = _catalog_entry(root, namespace, layer) if namespace else None
            data_path = (
                f"{root}/{_LINES_PATH}/side=accepted" if layer == "bronze" else None
            )
            return Table(spark, paths[layer], layout, entry, data_path)

        return cls(
            spark,
            root,
            bronze=build_layer_table("bronze"),
            silver=build_layer_table("silver", "item_category"),
            gold=build_layer_table("gold", "customer_segment", "item_category"),
            model=ModelStore(spark, f"{root}/gold/{MODEL_NAME}"),
        )

    @property
    def lines_folder(self) -> str:
        """Parent directory shared by Bronze and its quarantine table, so both can be written in one pass."""
        return f"{self.root}/{_LINES_PATH}"

    @property
    def model_listing(self) -> Table:
        """Centroid table for the saved model, registered under the model name in the Gold namespace."""
        gold_entry = self.gold.entry
        entry = gold_entry and CatalogEntry(
            gold_entry.namespace,
            MODEL_NAME,
            "The centroids of the segment model",
            gold_entry.labels,
        )
        return Table(
            self.spark, f"{self.root}/gold/{MODEL_NAME}_centroids", entry=entry
        )

    @property
    def rejected_lines(self) -> Table:
        """Quarantine table for malformed CSV lines."""
        return Table(
            self.spark,
            f"{self.root}/bronze/rejected_lines",
            data_path=f"{self.lines_folder}/side=rejected",
        )

    @property
    def rejected_rows(self) -> Table:
        """Quarantine table for Bronze rows dropped during cleaning, with rejection reasons."""
        return Table(self.spark, f"{self.root}/silver/rejected_rows")

    def report(self, name: str) -> Table:
        """Return the table that stores the named report."""
        return Table(self.spark, f"{self.root}/reports/{name}")

    def register(self) -> None:
        """Register existing layer and centroid tables in the session catalog and create a view for each report."""
        for table in (self.bronze, self.silver, self.gold, self.model_listing):
            if table.version():
                table.register()
        for name in Folder(self.spark, f"{self.root}/reports").names():
            self.report(name).create_view(name)

    def describe_layers(self) -> DataFrame:
        """Return each layer's catalog metadata and row count, querying the table by its catalog name."""
        rows = []
        for layer, table in (
            ("bronze", self.bronze),
            ("silver", self.silver),
            ("gold", self.gold),
        ):
            name = table.entry.full_name
            metadata = self.spark.catalog.getTable(name)
            namespace_fields = metadata.database, _format_labels(
                get_namespace_labels(self.spark, metadata.database)
            )
            table_fields = (
                metadata.name,
                metadata.description,
                _format_labels(get_table_labels(self.spark, name)),
            )
            rows.append(
                (
                    layer,
                    *namespace_fields,
                    *table_fields,
                    self.spark.table(name).count(),
                )
            )
        schema = (
            "layer string, namespace_name string, namespace_labels string, table_name string, "
            "table_description string, table_labels string, row_count bigint"
        )
        return create_local_dataframe(self.spark, rows, schema)


def _catalog_entry(root: str, prefix: str, layer: str) -> CatalogEntry:
    labels = {"layer": layer}
    description = _NAMESPACE_DESCRIPTIONS[layer]
    return CatalogEntry(
        Namespace(
            f"{prefix}_{layer}",
            f"{root}/{layer}",
            description,
            labels | {"domain": "retail"},
        ),
        _TABLE_NAMES[layer],
        _TABLE_DESCRIPTIONS[layer],
        labels | _TABLE_LABELS[layer],
        _RAW_COLUMNS if layer == "bronze" else _RAW_COLUMNS | _CLEAN_COLUMNS,
    )


def _format_labels(labels: dict[str, str]) -> str:
    return ",".join(f"{key}={value}" for key, value in sorted(labels.items()))
