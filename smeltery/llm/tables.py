"""Schemas and reader for the corpus input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<double>",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def read_corpus(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the file or directory ``<data_dir>/<table_name>.parquet``, selecting and casting to the declared schema."""
    df = spark.read.parquet(f"{data_dir}/{table_name}.parquet")
    schema = StructType.fromDDL(SCHEMAS[table_name])
    return df.select(
        *(df[field.name].cast(field.dataType).alias(field.name) for field in schema)
    )
