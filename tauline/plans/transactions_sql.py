"""DuckDB queries that reproduce the results of the transaction preprocessing jobs."""

from tauline.plans.inputs_sql import (
    CATEGORIES,
    CLEAN_TRANSACTIONS_CTE,
    NUMERIC_FEATURES,
    render_for_each,
    finite_or_null,
)

_IMPUTATION_TEMPLATE = f"coalesce({finite_or_null('{0}')}, (SELECT median({finite_or_null('{0}')}) FROM sides WHERE split = 'train'), 0) AS {{0}}"

_IMPUTED_CTE = f"""{CLEAN_TRANSACTIONS_CTE},
imputed AS (
    SELECT transaction_id, split, fraud, {", ".join(CATEGORIES)}, {render_for_each(_IMPUTATION_TEMPLATE, NUMERIC_FEATURES)},
           {render_for_each(f"({finite_or_null('{0}')} IS NULL)::INT", NUMERIC_FEATURES, " + ")} AS n_imputed
    FROM sides
)"""

_SCALING_TEMPLATE = """({0} - (SELECT avg({0}) FROM train))
    / (SELECT CASE WHEN min({0}) = max({0}) THEN 1 ELSE stddev_pop({0}) END FROM train) AS {0}_z"""

_CATEGORY_INDEX_TEMPLATE = "list_position((SELECT list(DISTINCT {0} ORDER BY {0}) FROM train), {0}) - 1 AS {0}_index"

TRANSACTION_CLEAN = f"WITH {CLEAN_TRANSACTIONS_CTE} SELECT * FROM clean"

TRANSACTION_SPLIT = (
    f"WITH {CLEAN_TRANSACTIONS_CTE} SELECT transaction_id, fraud, split FROM sides"
)

TRANSACTION_IMPUTE = f"WITH {_IMPUTED_CTE} SELECT * EXCLUDE (fraud) FROM imputed"

TRANSACTION_PREPARE = f"""WITH {_IMPUTED_CTE},
train AS (SELECT * FROM imputed WHERE split = 'train')
SELECT transaction_id, split, fraud, {render_for_each(_SCALING_TEMPLATE, NUMERIC_FEATURES)}, {render_for_each(_CATEGORY_INDEX_TEMPLATE, CATEGORIES)}
FROM imputed WHERE EXISTS (SELECT 1 FROM train)"""

CUSTOMER_HISTORY = """
SELECT transaction_id, customer_id, count(*) OVER earlier AS n_before, avg(amount) OVER earlier AS mean_amount_before,
       count(*) OVER last_day AS n_last_day,
       (epoch_us(ts) - epoch_us(max(ts) OVER earlier)) / 1e6 AS seconds_since_last
FROM (SELECT DISTINCT * FROM card_transactions) WHERE isfinite(amount)
WINDOW earlier AS (
           PARTITION BY customer_id ORDER BY ts RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING
       ),
       last_day AS (
           PARTITION BY customer_id ORDER BY ts
           RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING
       )"""

FRAUD_REPORT_MERGE = f"""
WITH winners AS (
    SELECT * FROM fraud_reports
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY reported_at DESC, report_id DESC) = 1
)
SELECT transaction_id, coalesce(winners.fraud, delivered.fraud) AS fraud,
       CASE WHEN report_id IS NULL THEN {finite_or_null("delivered.loss_amount")} ELSE {finite_or_null("winners.loss_amount")} END
           AS loss_amount,
       report_id, coalesce(winners.fraud, delivered.fraud) IS DISTINCT FROM delivered.fraud AS label_changed
FROM (SELECT DISTINCT * FROM card_transactions) AS delivered LEFT JOIN winners USING (transaction_id)"""
