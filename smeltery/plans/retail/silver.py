"""Silver layer: cast, fill and filter raw transactions. The transformations need no shuffle and support streaming."""

from collections.abc import Mapping
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smeltery.functions.parsing import parse_date, parse_flag, parse_money
from smeltery.functions.text import is_missing, trimmed
from smeltery.operators.rows import filter_without_pushdown
from smeltery.sources.raw import TRANSACTION_FIELDS
from smeltery.sources.tables import Table

SILVER_COLUMNS = (*TRANSACTION_FIELDS, "days_to_first_purchase")
PROCESSED_AT = "_processed_at"


def cast_to_silver_schema(raw_df: DataFrame) -> DataFrame:
    """Cast all raw rows to the Silver schema and fill defaults. IDs and extra columns pass through unchanged."""
    parsed_df = raw_df.withColumns(
        {
            "signup_date": parse_date(F.col("signup_date")),
            "purchase_date": parse_date(F.col("purchase_date")),
            "amount": parse_money(F.col("amount")),
            "item_category": trimmed(F.col("item_category")),
            "is_returned": F.coalesce(parse_flag(F.col("is_returned")), F.lit(False)),
        }
    )
    signup_date = F.coalesce("signup_date", "purchase_date")
    return parsed_df.withColumns(
        {
            "signup_date": signup_date,
            "days_to_first_purchase": F.date_diff("purchase_date", signup_date).cast(
                "bigint"
            ),
        }
    )


def is_valid_transaction(
    amount_col: str = "amount", purchase_date_col: str = "purchase_date"
) -> Column:
    """Return a predicate that is true for parsed rows with a positive amount and a non-null purchase date."""
    return (
        F.coalesce(F.col(amount_col) > 0, F.lit(False))
        & F.col(purchase_date_col).isNotNull()
    )


def clean_transactions(raw_df: DataFrame) -> DataFrame:
    """Cast raw transactions and drop invalid rows. Duplicate rows and IDs are kept; the quality checks report them."""
    return filter_without_pushdown(
        cast_to_silver_schema(raw_df), is_valid_transaction()
    )


def with_processed_at(df: DataFrame) -> DataFrame:
    """Add the processing timestamp as a literal, so that all downstream tables get the same value."""
    return df.withColumn(PROCESSED_AT, F.lit(datetime.now(UTC)))


def build(
    raw_df: DataFrame, table: Table, progress: Mapping | None = None
) -> DataFrame:
    """Overwrite the Silver table and return its stored rows."""
    return table.replace(with_processed_at(clean_transactions(raw_df)), progress)


def get_rejected_rows(raw_df: DataFrame) -> DataFrame:
    """Return the original rows that :func:`clean_transactions` drops, with rejection reasons for amount and date.

    The filter is pushed down to the scan, so valid rows are discarded before other fields or reasons are evaluated.
    """

    def get_rejection_reason(raw_col: str, parsed_col: str) -> Column:
        reason = F.when(is_missing(F.col(raw_col)), "missing").otherwise("unreadable")
        return F.when(F.col(parsed_col).isNull(), reason)

    parsed_df = raw_df.withColumns(
        {
            "_amount": parse_money(F.col("amount")),
            "_date": parse_date(F.col("purchase_date")),
        }
    )
    return parsed_df.filter(~is_valid_transaction("_amount", "_date")).select(
        *raw_df.columns,
        get_rejection_reason("amount", "_amount")
        .when(F.col("_amount") <= 0, "not_positive")
        .alias("amount_problem"),
        get_rejection_reason("purchase_date", "_date").alias("date_problem"),
    )
