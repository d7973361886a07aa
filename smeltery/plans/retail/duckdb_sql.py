"""What the retail queries return, stated a second time in DuckDB's SQL. Tests compare the two."""

from smeltery.functions.duckdb_sql import (
    parse_date,
    parse_number,
    count_where,
    trim_whitespace,
)

_FIELDS = (
    "transaction_id",
    "customer_id",
    "signup_date",
    "purchase_date",
    "amount",
    "item_category",
    "is_returned",
)
SILVER_COLUMNS = ", ".join((*_FIELDS, "days_to_first_purchase"))
KNOWN_CATEGORIES = (
    "('Electronics', 'Beauty', 'Sports', 'Home', 'Apparel', 'Automotive')"
)
_AMOUNT = parse_number("amount", "DECIMAL(38,9)")
CSV_FIELD = '("(?:[^"]|"")*"|[^",]*)'
CSV_RECORD = ",".join([CSV_FIELD] * len(_FIELDS))


def _is_missing(text: str) -> str:
    return f"coalesce({trim_whitespace(text)} IN ('', 'NULL'), true)"


def silver_sql(source: str) -> str:
    """The Silver rows of a relation of raw transactions; further columns pass through."""
    return f"""(
    SELECT * REPLACE (coalesce(signup_date, purchase_date) AS signup_date),
           coalesce(purchase_date - signup_date, 0) AS days_to_first_purchase
    FROM (
        SELECT * REPLACE (
            {parse_date("signup_date")} AS signup_date,
            {parse_date("purchase_date")} AS purchase_date,
            {_AMOUNT} AS amount,
            {trim_whitespace("item_category")} AS item_category,
            lower({trim_whitespace("is_returned")}) IS NOT DISTINCT FROM 'true' AS is_returned)
        FROM {source})
    WHERE purchase_date IS NOT NULL AND amount > 0)"""


def scored(source: str) -> str:
    """A relation of Silver rows with the deployed model's segment and squared distance."""
    return f"""(
    SELECT * EXCLUDE (squares), squares[customer_segment] AS squared_distance
    FROM (
        SELECT *, list_position([d - list_min(squares) <= 1e-9 FOR d IN squares], true)::BIGINT AS customer_segment
        FROM (
            SELECT *, [
                ((amount::DOUBLE - c[1]) / 350) ** 2 + 1.3 - 2 * CASE
                    WHEN item_category = c[2] THEN 0.5 WHEN item_category IN {KNOWN_CATEGORIES} THEN 0.1 ELSE 0 END
                FOR c IN [(593.76, 'Home'), (1047.95, 'Electronics'), (220.55, 'Beauty'), (774.34, 'Automotive')]
            ] AS squares
            FROM {source})))"""


LAYERS = f"WITH bronze AS (FROM raw_transactions), silver AS {silver_sql('bronze')}, gold AS {scored('silver')}"


def _merged_silver_sql(loads: str) -> str:
    """The Silver rows once a relation of load rows has corrected the raw transactions."""
    return silver_sql(
        f"""(
    SELECT * FROM raw_transactions ANTI JOIN {loads} USING (transaction_id)
    UNION ALL
    SELECT {", ".join(_FIELDS)} FROM {loads}
    QUALIFY transaction_id IS NULL
         OR row_number() OVER (PARTITION BY transaction_id ORDER BY loaded_at DESC, row_id DESC) = 1)"""
    )


def measures(report: str) -> str:
    """The columns of a one-row report as rows of ``measure`` and ``value``."""
    return f"(UNPIVOT (SELECT COLUMNS(*)::BIGINT FROM ({report})) ON COLUMNS(*) INTO NAME measure VALUE value)"


MERGED_SILVER = f"SELECT * FROM {_merged_silver_sql('transaction_loads')}"

_ROW_CHECKS = {
    **{
        f"no_null_{name}": f"{name} IS NULL"
        for name in _FIELDS
        if name not in ("amount", "item_category")
    },
    "all_amounts_positive": "amount <= 0",
    "days_to_first_purchase_non_negative": "days_to_first_purchase < 0",
    "valid_item_categories": f"item_category NOT IN {KNOWN_CATEGORIES}",
}
_SILVER_CHECKS = {
    **{name: count_where(condition) for name, condition in _ROW_CHECKS.items()},
    "no_duplicate_transaction_ids": "count(*) - count(DISTINCT transaction_id)",
}
_CHECK_COLUMNS = ", ".join(
    f"{violations} AS {name}" for name, violations in _SILVER_CHECKS.items()
)

BRONZE_PROFILE = f"""
SELECT count(*) AS total_rows,
       count(DISTINCT transaction_id) AS distinct_transactions,
       count(*) - count(nullif(signup_date, 'NULL')) AS null_signup_dates,
       count(*) - count(nullif(is_returned, 'NULL')) AS null_is_returned,
       count(*) FILTER (
           WHERE {parse_number("amount", "DOUBLE")} <= 0 OR lower({trim_whitespace("amount")}) IN ('-inf', '-infinity')
       ) AS non_positive_amounts
FROM raw_transactions"""

_USABLE = {
    "signup_date": f"{parse_date('signup_date')} IS NOT NULL",
    "purchase_date": f"{parse_date('purchase_date')} IS NOT NULL",
    "amount": f"coalesce({_AMOUNT} > 0, false)",
    "item_category": f"{trim_whitespace('item_category')} IN {KNOWN_CATEGORIES}",
    "is_returned": f"lower({trim_whitespace('is_returned')}) IN ('true', 'false')",
}

BRONZE_COLUMN_FINDINGS = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name,
           {count_where(f"{name} IS NULL")} AS null_values,
           {count_where(f"{trim_whitespace(name)} = ''")} AS blank_values,
           {count_where(f"{trim_whitespace(name)} = 'NULL'")} AS null_literals,
           {count_where(f"NOT {_is_missing(name)} AND NOT ({_USABLE.get(name, 'true')})")} AS invalid_values,
           {count_where(f"NOT {_is_missing(name)} AND {_USABLE.get(name, 'true')}")} AS valid_values
    FROM raw_transactions""" for name in _FIELDS)

BRONZE_LOAD_AUDIT = f"""
WITH files AS (
    SELECT file_name, min(arrived_at) AS arrived_at, list(line ORDER BY line_no) AS lines
    FROM transaction_csv_lines GROUP BY file_name)
SELECT file_name, arrived_at,
       regexp_replace(lines[1], '^' || chr(65279), '') = '{",".join(_FIELDS)}' AS header_ok,
       len([line FOR line IN lines[2:] IF regexp_full_match(line, '{CSV_RECORD}')]) AS loaded_rows,
       len([line FOR line IN lines[2:] IF line <> '']) - loaded_rows AS rejected_lines,
       len([line FOR line IN lines[2:] IF line = '']) AS empty_lines,
       row_number() OVER (PARTITION BY lines ORDER BY arrived_at, file_name) > 1 AS redelivered
FROM files"""

SILVER_CLEAN_TRANSACTIONS = f"{LAYERS} SELECT * FROM silver"

SILVER_REJECTED_ROWS = f"""
SELECT *,
       CASE WHEN {_is_missing("amount")} THEN 'missing'
            WHEN {_AMOUNT} IS NULL THEN 'unreadable'
            WHEN {_AMOUNT} <= 0 THEN 'not_positive' END AS amount_problem,
       CASE WHEN {_is_missing("purchase_date")} THEN 'missing'
            WHEN {parse_date("purchase_date")} IS NULL THEN 'unreadable' END AS date_problem
FROM raw_transactions
WHERE amount_problem IS NOT NULL OR date_problem IS NOT NULL"""

SILVER_PROFILE = f"""{LAYERS}
SELECT count(*) AS total_rows,
       count(*) - count(signup_date) AS null_signup_dates,
       count(*) - count(is_returned) AS null_is_returned,
       {count_where("amount <= 0")} AS invalid_amounts,
       count(DISTINCT item_category) AS distinct_categories
FROM silver"""

GOLD_SCORE_STORED_MODEL = f"""{LAYERS}
SELECT * EXCLUDE (squared_distance) REPLACE (amount::DOUBLE AS amount), sqrt(squared_distance) AS distance FROM gold"""

GOLD_DATE_RANGE_READ = f"""
SELECT * EXCLUDE (distance) FROM ({GOLD_SCORE_STORED_MODEL})
WHERE purchase_date BETWEEN '2024-11-15' AND '2024-12-05' AND customer_segment = 2 AND item_category = 'Electronics'"""

_CHECKS_OF_LAYERS = f"""
SELECT check_name, violations = 0 AS passed, violations
FROM (
    SELECT * FROM (UNPIVOT (SELECT {_CHECK_COLUMNS} FROM silver) ON COLUMNS(*) INTO NAME check_name VALUE violations)
    UNION ALL
    SELECT 'gold_all_rows_have_segment', count(*) - count(customer_segment) FROM gold)"""
QUALITY_REPORT = LAYERS + _CHECKS_OF_LAYERS

QUALITY_VIOLATION_ROWS = LAYERS + " UNION ALL ".join(
    f" SELECT '{name}' AS check_name, * FROM silver WHERE {condition}"
    for name, condition in _ROW_CHECKS.items()
)

DUPLICATE_TRANSACTION_IDS = f"""{LAYERS}
SELECT transaction_id, count(*) AS occurrences, count(DISTINCT ({SILVER_COLUMNS})) AS versions,
       min(purchase_date) AS first_purchase_date, max(purchase_date) AS last_purchase_date
FROM silver WHERE transaction_id IS NOT NULL GROUP BY transaction_id HAVING count(*) > 1"""

QUALITY_GATE_PUBLISH = f"""
WITH clean AS {silver_sql("transaction_loads")},
checks AS (
    UNPIVOT (SELECT loaded_at, count(*) AS kept, {_CHECK_COLUMNS} FROM clean GROUP BY loaded_at)
    ON COLUMNS(* EXCLUDE (loaded_at, kept)) INTO NAME check_name VALUE violations),
verdicts AS (
    SELECT loaded_at, kept, coalesce(list(check_name ORDER BY check_name) FILTER (WHERE violations > 0), []) AS failed
    FROM checks GROUP BY loaded_at, kept)
SELECT loaded_at, raw_rows, coalesce(kept, 0) AS clean_rows, coalesce(failed, ['silver_has_data']) AS failed_checks,
       len(failed_checks) = 0 AS published, if(published, clean_rows, 0) AS published_rows
FROM (SELECT loaded_at, count(*) AS raw_rows FROM transaction_loads GROUP BY loaded_at)
LEFT JOIN verdicts USING (loaded_at)"""

_RECONCILED_LAYERS = f""",
figures AS (
    SELECT count(*) AS raw_rows,
           {count_where(f"NOT {_USABLE['amount']}")} AS bad_amounts,
           {count_where(_is_missing("purchase_date"))} AS no_dates,
           (SELECT count(*) FROM silver) AS clean_rows,
           (SELECT count(*) FROM gold) AS scored_rows
    FROM bronze)
SELECT raw_rows AS bronze_total, bad_amounts AS bronze_invalid_amounts, no_dates AS bronze_null_purchase_dates,
       bad_amounts + no_dates AS expected_filtered_rows, clean_rows AS silver_total,
       raw_rows - clean_rows AS actual_filtered_rows, scored_rows AS gold_total,
       clean_rows - scored_rows AS silver_to_gold_diff, clean_rows > 0 AS silver_has_data,
       silver_to_gold_diff = 0 AS gold_matches_silver, actual_filtered_rows >= bad_amounts AS filtered_count_valid
FROM figures"""
LAYER_RECONCILIATION = LAYERS + _RECONCILED_LAYERS

LAYER_RECONCILIATION_BY_DAY = f"""{LAYERS},
b AS (
    SELECT day AS purchase_date, count(*) AS bronze_rows, {count_where("day IS NULL OR NOT paid")} AS rejected_rows
    FROM (SELECT {parse_date("purchase_date")} AS day, {_USABLE["amount"]} AS paid FROM raw_transactions) GROUP BY day),
s AS (SELECT purchase_date, count(*) AS n, sum(amount) AS total FROM silver GROUP BY purchase_date),
g AS (SELECT purchase_date, count(*) AS n, sum(amount::DOUBLE) AS total FROM gold GROUP BY purchase_date)
SELECT b.*, coalesce(s.n, 0) AS silver_rows, coalesce(g.n, 0) AS gold_rows,
       coalesce(s.total, 0) AS silver_amount, coalesce(g.total, 0) AS gold_amount,
       bronze_rows = rejected_rows + silver_rows AND gold_rows = silver_rows AS balanced
FROM b LEFT JOIN s USING (purchase_date) LEFT JOIN g USING (purchase_date)"""

PARTITION_RETENTION = f"""{LAYERS},
days AS (SELECT purchase_date, count(*) AS transactions, sum(amount) AS total_amount FROM silver GROUP BY ALL)
SELECT 'keep_all' AS policy, * FROM days
UNION ALL
SELECT '60_days', * FROM days WHERE purchase_date >= DATE '2025-01-01' - 60"""

SILVER_PARTITION_BACKFILL = f"""{LAYERS}
SELECT purchase_date, count(*) AS transactions, {count_where("is_returned")} AS returned,
       sum(amount) AS total_amount, rebuilt
FROM (SELECT *, false AS rebuilt FROM silver UNION ALL SELECT *, true FROM ({MERGED_SILVER}))
WHERE rebuilt = (purchase_date BETWEEN '2024-12-01' AND '2024-12-31')
GROUP BY purchase_date, rebuilt"""

GOLD_INCREMENTAL_REFRESH = f"""{LAYERS},
refreshed AS {scored(f"({MERGED_SILVER})")},
tagged AS (
    SELECT 'before' AS bag, * FROM gold
    UNION ALL SELECT 'after', * FROM refreshed
    UNION ALL SELECT 'added', * FROM (FROM refreshed EXCEPT ALL FROM gold)
    UNION ALL SELECT 'removed', * FROM (FROM gold EXCEPT ALL FROM refreshed))
SELECT purchase_date, customer_segment,
       {count_where("bag = 'before'")} AS rows_before, {count_where("bag = 'after'")} AS rows_after,
       {count_where("bag = 'added'")} AS rows_added, {count_where("bag = 'removed'")} AS rows_removed
FROM tagged GROUP BY purchase_date, customer_segment HAVING rows_added + rows_removed > 0"""

CATEGORY_SPEND_SUMMARY = f"""{LAYERS}
SELECT item_category, count(*) AS transactions, count(DISTINCT customer_id) AS unique_customers,
       sum(amount) AS total_amount, min(amount) AS min_amount, max(amount) AS max_amount, avg(amount) AS avg_amount,
       stddev_samp(amount) AS stddev_amount, 100 * avg(is_returned::INT) AS return_rate_pct
FROM silver GROUP BY item_category"""

SIGNUP_COHORT_FIRST_PURCHASE = f"""{LAYERS}
SELECT date_trunc('month', signup)::DATE AS signup_month, count(*) AS customers,
       avg(bought - signup) AS avg_days_to_first_purchase, sum(n)::BIGINT AS transactions, sum(total) AS total_amount
FROM (
    SELECT min(signup_date) AS signup, min(purchase_date) AS bought, count(*) AS n, sum(amount) AS total
    FROM silver WHERE customer_id IS NOT NULL GROUP BY customer_id)
GROUP BY signup_month"""

_WITH_RAW_TEXTS = "(SELECT *, signup_date AS raw_signup, is_returned AS raw_flag FROM raw_transactions)"
_SIGNUP_KNOWN = f"({parse_date('raw_signup')}) IS NOT NULL"
_FLAG_KNOWN = f"lower({trim_whitespace('raw_flag')}) IN ('true', 'false')"

SILVER_IMPUTATION_AUDIT = f"""
SELECT date_trunc('month', purchase_date)::DATE AS purchase_month, count(*) AS transactions,
       count(*) - {count_where(_SIGNUP_KNOWN)} AS filled_signup_dates,
       avg(days_to_first_purchase) AS avg_days_to_purchase,
       avg(days_to_first_purchase) FILTER (WHERE {_SIGNUP_KNOWN}) AS known_avg_days_to_purchase,
       count(*) - {count_where(_FLAG_KNOWN)} AS filled_return_flags,
       100 * avg(is_returned::INT) AS return_rate_pct,
       100 * avg(is_returned::INT) FILTER (WHERE {_FLAG_KNOWN}) AS known_return_rate_pct
FROM {silver_sql(_WITH_RAW_TEXTS)} GROUP BY purchase_month"""

SILVER_MERGE_AUDIT = f"""{LAYERS},
outcomes AS (
    SELECT transaction_id, if(transaction_id IS NULL, row_id, NULL) AS own_row, loaded_at,
           row_id IN (SELECT row_id FROM {silver_sql("transaction_loads")}) AS kept
    FROM transaction_loads
    QUALIFY row_number() OVER (PARTITION BY transaction_id, own_row, loaded_at ORDER BY row_id DESC) = 1)
SELECT loaded_at, {count_where("kept AND NOT existed")} AS inserted, {count_where("kept AND existed")} AS replaced,
       {count_where("existed AND NOT kept")} AS voided, {count_where("NOT kept AND NOT existed")} AS ignored
FROM (
    SELECT *, coalesce(lag(kept) OVER (PARTITION BY transaction_id, own_row ORDER BY loaded_at),
                       transaction_id IN (SELECT transaction_id FROM silver), false) AS existed
    FROM outcomes)
GROUP BY loaded_at"""

DELIVERY_ROLLBACK = f"""
WITH passing AS (
    FROM transaction_loads WHERE loaded_at IN (SELECT loaded_at FROM ({QUALITY_GATE_PUBLISH}) WHERE published))
SELECT * EXCLUDE (squared_distance) REPLACE (amount::DOUBLE AS amount) FROM {scored(_merged_silver_sql("passing"))}"""


def _validation_sql(state: str, gold_source: str) -> str:
    layers = f"""
    WITH bronze AS (FROM raw_transactions UNION ALL SELECT {", ".join(_FIELDS)} FROM transaction_loads),
    silver AS ({MERGED_SILVER}), gold AS {scored(gold_source)}"""
    return f"""
    SELECT '{state}' AS state, 'layer_reconciliation' AS report, *,
           if(measure IN ('silver_has_data', 'gold_matches_silver', 'filtered_count_valid'), value = 1, NULL) AS passed
    FROM {measures(layers + _RECONCILED_LAYERS)}
    UNION ALL SELECT '{state}', 'quality_report', check_name, violations, passed FROM ({layers + _CHECKS_OF_LAYERS})"""


STORED_LAYERS_VALIDATION = f"""
{_validation_sql("stale", silver_sql("raw_transactions"))} UNION ALL {_validation_sql("refreshed", "silver")}"""
