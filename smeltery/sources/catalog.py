"""Register namespaces and tables in the Spark catalog, with descriptions and labels, for querying by name."""

import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import SparkSession

from smeltery.sources.layouts import NULL_PARTITION

# Labels are stored as properties with this prefix to distinguish them from the catalog's built-in properties.
_LABEL_PREFIX = "label."


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _properties_clause(keyword: str, labels: Mapping[str, str]) -> str:
    pairs = ", ".join(
        f"{_quote_literal(_LABEL_PREFIX + key)} = {_quote_literal(value)}"
        for key, value in labels.items()
    )
    return f"{keyword} ({pairs})" if pairs else ""


def _extract_labels(properties: Mapping[str, str]) -> dict[str, str]:
    return {
        key.removeprefix(_LABEL_PREFIX): value
        for key, value in properties.items()
        if key.startswith(_LABEL_PREFIX)
    }


@dataclass(frozen=True)
class Namespace:
    """A database in the catalog, with its description and labels."""

    name: str
    location: str
    description: str
    labels: Mapping[str, str] = field(default_factory=dict)

    def create_if_missing(self, spark: SparkSession) -> None:
        spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS `{self.name}` COMMENT {_quote_literal(self.description)} "
            f"LOCATION {_quote_literal(self.location)} {_properties_clause('WITH PROPERTIES', self.labels)}"
        )


@dataclass(frozen=True)
class CatalogEntry:
    """Catalog metadata for a stored table: its name, descriptions and labels."""

    namespace: Namespace
    name: str
    description: str
    labels: Mapping[str, str] = field(default_factory=dict)
    column_descriptions: Mapping[str, str] = field(default_factory=dict)

    @property
    def full_name(self) -> str:
        return f"`{self.namespace.name}`.`{self.name}`"

    def point_at(
        self,
        spark: SparkSession,
        location: str,
        columns: Mapping[str, str],
        partition_columns: Mapping[str, str],
        partition_paths: list[str],
    ) -> None:
        """Create or update a view that exposes ``columns`` from the given partitions under ``location``.

        The view is backed by an external table in a separate namespace, ``<namespace>_files``. For append-only
        changes, the new partitions are added to that table. Otherwise a new table is fully registered first, and
        the view is switched to it atomically. Dropping the old table does not delete its files.
        """
        files_namespace = replace(
            self.namespace,
            name=f"{self.namespace.name}_files",
            description="The files behind the views",
        )
        for namespace in (self.namespace, files_namespace):
            namespace.create_if_missing(spark)
        table_type = (
            spark.catalog.getTable(self.full_name).tableType
            if spark.catalog.tableExists(self.full_name)
            else None
        )
        if table_type == "MANAGED":
            raise ValueError(
                f"{self.full_name} is a managed table; replacing it would delete its files"
            )
        matching_tables = spark.sql(
            f"SHOW TABLES IN `{files_namespace.name}` LIKE '{self.name}__*'"
        ).collect()
        old_tables = [
            f"`{files_namespace.name}`.`{row.tableName}`" for row in matching_tables
        ]
        registered_paths = (
            {
                path
                for (path,) in spark.sql(f"SHOW PARTITIONS {old_tables[0]}").collect()
            }
            if old_tables
            else set()
        )
        if registered_paths and registered_paths.issubset(partition_paths):
            table = old_tables.pop(0)
        else:
            table, registered_paths = (
                f"`{files_namespace.name}`.`{self.name}__{uuid.uuid4().hex}`",
                set(),
            )
            spark.sql(
                f"CREATE TABLE {table} ({self._declarations({**columns, **partition_columns})}) USING parquet "
                f"PARTITIONED BY ({', '.join(partition_columns)}) LOCATION {_quote_literal(location)}"
            )
        _add_partitions(
            spark,
            table,
            location,
            [path for path in partition_paths if path not in registered_paths],
        )
        self._show(
            spark,
            table_type,
            f"SELECT {', '.join(f'`{name}`' for name in columns)} FROM {table}",
        )
        for old_table in old_tables:
            spark.sql(f"DROP TABLE {old_table}")

    def _declarations(self, columns: Mapping[str, str]) -> str:
        return ", ".join(
            f"`{name}` {data_type} COMMENT {_quote_literal(self.column_descriptions.get(name, ''))}"
            for name, data_type in columns.items()
        )

    def _show(
        self, spark: SparkSession, existing_table_type: str | None, query: str
    ) -> None:
        if existing_table_type == "VIEW":
            spark.sql(f"ALTER VIEW {self.full_name} AS {query}")
            return
        if existing_table_type:
            spark.sql(f"DROP TABLE {self.full_name}")
        properties_sql = _properties_clause("TBLPROPERTIES", self.labels)
        spark.sql(
            f"CREATE VIEW {self.full_name} COMMENT {_quote_literal(self.description)} {properties_sql} AS {query}"
        )


def _add_partitions(
    spark: SparkSession, table: str, location: str, partition_paths: list[str]
) -> None:
    if partition_paths:
        spark.sql(
            f"ALTER TABLE {table} ADD {' '.join(_partition_clause(location, path) for path in partition_paths)}"
        )


def _partition_clause(location: str, partition_path: str) -> str:
    pairs = (segment.split("=") for segment in partition_path.split("/"))
    spec = ", ".join(
        f"{name} = {'NULL' if value == NULL_PARTITION else _quote_literal(value)}"
        for name, value in pairs
    )
    return (
        f"PARTITION ({spec}) LOCATION {_quote_literal(f'{location}/{partition_path}')}"
    )


def get_namespace_labels(spark: SparkSession, namespace: str) -> dict[str, str]:
    """Read a namespace's labels from the catalog, which formats properties as ``((key,value), ...)``."""
    metadata = dict(spark.sql(f"DESCRIBE NAMESPACE EXTENDED `{namespace}`").collect())
    pairs = (pair.partition(",") for pair in metadata["Properties"][2:-2].split("), ("))
    return _extract_labels({key: value for key, _, value in pairs})


def get_table_labels(spark: SparkSession, table: str) -> dict[str, str]:
    """Read a table's labels from the catalog."""
    return _extract_labels(dict(spark.sql(f"SHOW TBLPROPERTIES {table}").collect()))
