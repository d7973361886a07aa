"""Synthetic text generators and table helpers for the corpus tests."""

import random
import re
import string
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from smeltery.llm.tables import SCHEMAS
from smeltery.session import create_local_dataframe
from tests.support import assert_same_rows

# Synthetic languages: language code -> (syllables, stop words).
LANGUAGES = {
    "en": ("th ing er ou wh ly ed sh ea ight", "the of and to in"),
    "de": ("sch ung keit ü ei ch pf ß ge tz", "der die und zu mit"),
    "es": ("ción ñ ado ll os ez ue ía rr ja", "el los por con y"),
}
_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(seed: int, num_words: int, lang: str = "en") -> str:
    """Generate a text of `num_words` synthetic words, a quarter of which are stop words."""
    rng, (syllables, stop_words) = random.Random(seed), map(str.split, LANGUAGES[lang])
    content_words = (
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(num_words)
    )
    return " ".join(
        rng.choice(stop_words) if i % 4 == 1 else word
        for i, word in enumerate(content_words)
    )


def split_words(text: str | None, lower: bool = True) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_TO_LOWER if lower else {})
    )


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with those an operator uses internally."""
    return df.withColumns({name: F.lit("clash") for name in names})


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple], *conflicting_cols: str
) -> DataFrame:
    return with_conflicting_columns(
        create_local_dataframe(spark, rows, "doc_id bigint, text string"),
        *conflicting_cols,
    ).coalesce(3)


def write_corpus(data_dir: Path, **tables: Sequence[tuple]) -> str:
    """Write all corpus tables as Parquet and return the directory path.

    Omitted tables are written empty, and omitted trailing values are null.
    """
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        rows = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        pq.write_table(pa.Table.from_pylist(rows, schema), data_dir / f"{name}.parquet")
    return str(data_dir)


def read_table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(Path(data_dir, f"{name}.parquet")).to_pylist()


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.sql(
                f"CREATE VIEW {table} AS FROM '{Path(data_dir, table)}.parquet'"
            )
        expected = connection.sql(sql).to_arrow_table()
    assert result_df.columns == expected.column_names
    assert_same_rows(result_df, expected)
