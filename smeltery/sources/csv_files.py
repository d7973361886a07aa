"""Strict CSV ingestion that preserves malformed lines.

Spark's CSV file reader repairs malformed quoting, silently drops whitespace-only lines and treats the
first non-blank line as the header. None of that is acceptable in a raw layer, so files are read as
splittable text and only well-formed lines are passed to Spark's CSV parser. This requires no
shuffle, and a large file is read by many tasks.

A delivery is either a single file or a ``file_name=<name>`` directory of part files, each with a header.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from smeltery.operators.rows import filter_without_pushdown
from smeltery.sources.raw import create_file_stream_reader

_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
# A line never contains a line feed, so using one as nullValue and charToEscapeQuoteEscaping disables both options.
_PARSER_OPTIONS = {
    "escape": '"',
    "charToEscapeQuoteEscaping": "\n",
    "nullValue": "\n",
    "lineSep": "\n",
    "mode": "FAILFAST",
}
_DELIVERY_FOLDER_PREFIX = "/file_name="


def read_records(spark: SparkSession, landing: str, schema: str) -> DataFrame:
    """Read one row per non-empty line from the ``landing`` file or directory, skipping each file's first line.

    Each row has a ``file_name`` and either the schema's columns, matched by position, or a ``rejected_line``.
    """
    return _parse_records(
        spark.read.text(landing, lineSep="\n", recursiveFileLookup=True), schema
    )


def stream_records(spark: SparkSession, landing: str, schema: str) -> DataFrame:
    """Streaming version of :func:`read_records`. A file is never split across micro-batches."""
    return _parse_records(
        create_file_stream_reader(spark).text(landing, lineSep="\n"), schema
    )


def get_accepted_records(records_df: DataFrame) -> DataFrame:
    """Return ``file_name`` and the parsed columns for well-formed lines."""
    return filter_without_pushdown(records_df, F.col("rejected_line").isNull()).drop(
        "rejected_line"
    )


def get_rejected_records(records_df: DataFrame) -> DataFrame:
    """Return ``file_name`` and the raw ``line`` for malformed lines."""
    return records_df.select("file_name", F.col("rejected_line").alias("line")).filter(
        F.col("line").isNotNull()
    )


def is_well_formed(line: Column, num_fields: int) -> Column:
    """Check that a line has exactly ``num_fields`` fields, each either properly quoted or free of quotes."""
    return line.rlike(rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{num_fields - 1}}}\z")


def _parse_records(text_df: DataFrame, schema: str) -> DataFrame:
    value = F.col("value")
    line = F.col("line")
    uri = F.col("_metadata.file_path")
    lines_df = text_df.select(
        _extract_delivery_name(uri).alias("file_name"),
        F.when(value.endswith("\r"), F.left(value, F.length(value) - 1))
        .otherwise(value)
        .alias("line"),
        _is_first_line(uri, F.col("_metadata.file_block_start")).alias("is_header"),
    )
    return (
        filter_without_pushdown(lines_df, ~F.col("is_header") & (line != ""))
        .withColumn(
            "well_formed", is_well_formed(line, len(StructType.fromDDL(schema)))
        )
        .select(
            "file_name",
            F.from_csv(
                F.when(F.col("well_formed"), line), schema, _PARSER_OPTIONS
            ).alias("record"),
            F.when(~F.col("well_formed"), line).alias("rejected_line"),
        )
        .select("file_name", "record.*", "rejected_line")
    )


def _is_first_line(uri: Column, split_start: Column) -> Column:
    """Flag the first line of each file. Must be applied directly after the file scan.

    A task reads its splits sequentially, so a new split begins wherever the split hash changes. No built-in
    function can access the previous row without a shuffle, so this uses a UDF and sends only the hash to Python.
    The UDF is marked nondeterministic to prevent Spark from pushing filters below it.
    """

    def differs_from_previous(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        previous_hash = None
        for batch in batches:
            split_hashes = batch.to_numpy()
            yield pa.array(
                np.concatenate(
                    (
                        [split_hashes[0] != previous_hash],
                        split_hashes[1:] != split_hashes[:-1],
                    )
                )
            )
            previous_hash = split_hashes[-1]

    is_new_split = F.arrow_udf(differs_from_previous, "boolean").asNondeterministic()
    return is_new_split(F.xxhash64(uri, split_start)) & (split_start == 0)


def _percent_decode(text: Column) -> Column:
    return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))


def _extract_delivery_name(uri: Column) -> Column:
    partition_value = F.substring_index(
        F.substring_index(uri, _DELIVERY_FOLDER_PREFIX, -1), "/", 1
    )
    basename = _percent_decode(F.substring_index(uri, "/", -1))
    return F.when(
        uri.contains(_DELIVERY_FOLDER_PREFIX),
        _percent_decode(_percent_decode(partition_value)),
    ).otherwise(basename)
