"""What the reports on the deployed model return, stated a second time in DuckDB's SQL. Tests compare the two."""

from smeltery.functions.duckdb_sql import count_where
from smeltery.plans.retail.duckdb_sql import (
    KNOWN_CATEGORIES,
    LAYERS,
    silver_sql,
    scored,
)

_MONTH = "date_trunc('month', purchase_date)::DATE"


def _rounded_mean_sql(value: str, places: int) -> str:
    """A mean rounded half away from zero, in whole-number arithmetic on billionths."""
    total = f"(sum({value}) * 1000000000)::HUGEINT"
    unit = f"count(*)::HUGEINT * {10 ** (9 - places)}"
    return (
        f"sign({total}) * ((2 * abs({total}) + {unit}) // (2 * {unit})) / {10**places}"
    )


def _mode_sql(by: str, value: str) -> str:
    return f"""(
    SELECT DISTINCT ON ({by}) {by}, {value} AS value, count(*) AS n
    FROM gold GROUP BY {by}, {value} ORDER BY n DESC, value NULLS FIRST)"""


SEGMENT_PROFILE = f"""{LAYERS}
SELECT customer_segment, count(*) AS total_transactions, count(DISTINCT customer_id) AS unique_customers,
       {_rounded_mean_sql("amount", 2)} AS avg_spend,
       min(round(amount, 2))::DOUBLE AS min_spend,
       max(round(amount, 2))::DOUBLE AS max_spend,
       round(stddev_samp(amount)::DECIMAL(38,9), 2)::DOUBLE AS stddev_spend,
       first(top.value) AS dominant_category, first(top.n) AS dominant_category_transactions,
       {_rounded_mean_sql("days_to_first_purchase", 1)} AS avg_days_to_purchase,
       {_rounded_mean_sql("100 * is_returned::INT", 1)} AS return_rate_pct
FROM gold JOIN {_mode_sql("customer_segment", "item_category")} top USING (customer_segment)
GROUP BY customer_segment ORDER BY customer_segment"""

SEGMENT_CATEGORY_MIX = f"""{LAYERS}
SELECT customer_segment, item_category, count(*) AS category_transactions,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY customer_segment) AS share_pct,
       row_number() OVER (
           PARTITION BY customer_segment ORDER BY count(*) DESC, item_category NULLS FIRST) AS category_rank
FROM gold GROUP BY customer_segment, item_category"""

SEGMENT_MONTHLY_TREND = f"""{LAYERS},
months AS (
    SELECT customer_segment, {_MONTH} AS purchase_month, count(*) AS transactions,
           count(DISTINCT customer_id) AS unique_customers, sum(amount)::DOUBLE AS total_amount,
           100 * avg(is_returned::INT) AS return_rate_pct
    FROM gold GROUP BY ALL)
SELECT m.*, 100 * m.total_amount / sum(m.total_amount) OVER (PARTITION BY m.purchase_month) AS amount_share_pct,
       p.total_amount AS previous_month_amount
FROM months m
LEFT JOIN months p
  ON p.customer_segment = m.customer_segment AND p.purchase_month + INTERVAL 1 MONTH = m.purchase_month"""

CUSTOMER_SEGMENT_ROLLUP = f"""{LAYERS}
SELECT customer_id, count(*) AS transactions, {count_where("is_returned")} AS returned,
       sum(amount)::DOUBLE AS total_amount, count(DISTINCT customer_segment) AS segments,
       first(s.value) AS dominant_segment, first(c.value) AS dominant_category
FROM gold
JOIN {_mode_sql("customer_id", "customer_segment")} s USING (customer_id)
JOIN {_mode_sql("customer_id", "item_category")} c USING (customer_id)
GROUP BY customer_id"""

SEGMENT_FARTHEST_TRANSACTIONS = f"""{LAYERS}
SELECT customer_segment,
       row_number() OVER (
           PARTITION BY customer_segment
           ORDER BY round(squared_distance, 9) DESC, amount, item_category NULLS FIRST, transaction_id NULLS FIRST
       ) AS distance_rank,
       transaction_id, amount::DOUBLE AS amount, item_category, sqrt(squared_distance) AS distance
FROM gold QUALIFY distance_rank <= 20"""

SEGMENT_MODEL_DRIFT = f"""{LAYERS},
scatters AS (
    SELECT {_MONTH} AS purchase_month, [593.76, 1047.95, 220.55, 774.34][customer_segment] AS centre,
           avg(sqrt(squared_distance)) AS scatter
    FROM gold GROUP BY ALL),
worst AS (
    SELECT purchase_month, a.centre,
           max((a.scatter + b.scatter) / sqrt(((a.centre - b.centre) / 350) ** 2 + 0.32)) AS ratio
    FROM scatters a JOIN scatters b USING (purchase_month) WHERE a.centre <> b.centre GROUP BY ALL)
SELECT purchase_month, transactions, mean_squared_distance, davies_bouldin_index, unknown_category_rows
FROM (
    SELECT {_MONTH} AS purchase_month, count(*) AS transactions, avg(squared_distance) AS mean_squared_distance,
           count(*) - {count_where(f"item_category IN {KNOWN_CATEGORIES}")} AS unknown_category_rows
    FROM gold GROUP BY ALL)
LEFT JOIN (SELECT purchase_month, avg(ratio) AS davies_bouldin_index FROM worst GROUP BY ALL) USING (purchase_month)"""

CUSTOMER_SEGMENT_TRANSITIONS = f"""{LAYERS},
months AS (
    SELECT DISTINCT ON (customer_id, purchase_month) customer_id, {_MONTH} AS purchase_month, customer_segment
    FROM gold WHERE customer_id IS NOT NULL GROUP BY ALL ORDER BY count(*) DESC, customer_segment)
SELECT m.purchase_month, p.customer_segment AS from_segment, m.customer_segment AS to_segment, count(*) AS customers
FROM months m ASOF LEFT JOIN months p ON p.customer_id = m.customer_id AND p.purchase_month < m.purchase_month
GROUP BY ALL"""

SEGMENT_DELIVERY_DRIFT = f"""{LAYERS},
history AS (SELECT histogram(customer_segment) AS sizes, count(*) AS n FROM gold),
deliveries AS (
    SELECT loaded_at, count(*) AS transactions,
           count(*) - {count_where(f"item_category IN {KNOWN_CATEGORIES}")} AS unknown_category_rows,
           avg(squared_distance) AS mean_squared_distance, histogram(customer_segment) AS sizes
    FROM {scored(silver_sql("transaction_loads"))} GROUP BY loaded_at)
SELECT * EXCLUDE (sizes, p, q), list_sum([(p[s] - q[s]) * ln(p[s] / q[s]) FOR s IN [1, 2, 3, 4]]) AS segment_shift
FROM (
    SELECT *, [(coalesce(sizes[s], 0) + 0.5) / (transactions + 2) FOR s IN [1, 2, 3, 4]] AS p,
           (SELECT [(coalesce(h.sizes[s], 0) + 0.5) / (n + 2) FOR s IN [1, 2, 3, 4]] FROM history h) AS q
    FROM deliveries)"""
