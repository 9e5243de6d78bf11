"""DuckDB queries that reproduce the final results of the streaming jobs."""

from tauline.plans.inputs_sql import CLEAN_TRANSACTIONS_CTE

STREAM_TRANSACTION_INGEST = f"WITH {CLEAN_TRANSACTIONS_CTE} SELECT * FROM clean"

STREAM_FRAUD_RATE_HOURLY = f"""WITH {CLEAN_TRANSACTIONS_CTE}
SELECT date_trunc('hour', ts) AS hour_start, channel, count(*) AS n_rows, sum(fraud)::BIGINT AS n_fraud,
       avg(fraud) AS fraud_rate, coalesce(sum(loss_amount) FILTER (fraud = 1), 0) AS total_loss
FROM clean GROUP BY hour_start, channel"""

STREAM_CUSTOMER_PROFILE = """
SELECT customer_id, count(*) AS n_transactions, count(*) FILTER (fraud = 1) AS n_fraud, avg(amount) AS mean_amount,
       max(amount) AS max_amount, min(ts) AS first_ts, max(ts) AS last_ts,
       last(amount ORDER BY ts, transaction_id) AS last_amount
FROM (SELECT DISTINCT * FROM card_transactions) WHERE isfinite(amount) GROUP BY customer_id"""

STREAM_REPORT_MATCHING = """
SELECT DISTINCT report_id, transaction_id, customer_id, card_transactions.fraud AS delivered_fraud,
       fraud_reports.fraud AS reported_fraud, (epoch_us(reported_at) - epoch_us(ts)) / 1e6 AS delay_seconds
FROM fraud_reports JOIN card_transactions USING (transaction_id)
WHERE reported_at BETWEEN ts AND ts + INTERVAL 60 DAY"""

STREAM_PANEL_COMPLETENESS = """
SELECT unit_id, n_rows, (24 - len(missing))::INT AS n_received, missing[1]::INT AS first_missing,
       len(missing) = 0 AS complete
FROM (
    SELECT unit_id, n_rows, [t FOR t IN range(1, 25) IF NOT list_contains(received, t)] AS missing
    FROM (
        SELECT unit_id, count(*) AS n_rows, coalesce(list(DISTINCT time) FILTER (isfinite(outcome)), []) AS received
        FROM panel_cells GROUP BY unit_id
    )
)"""

STREAM_PERIOD_EFFECTS = """
SELECT time, count(untreated) AS n_untreated, count(treated) AS n_treated, coalesce(avg(untreated), 0) AS mu,
       CASE WHEN stddev_pop(untreated) > 1e-6 THEN stddev_pop(untreated) ELSE 1 END AS sigma,
       avg(treated) - coalesce(avg(untreated), 0) AS att
FROM (
    SELECT time, CASE WHEN time >= treat_time THEN outcome END AS treated,
           CASE WHEN time >= treat_time THEN NULL ELSE outcome END AS untreated
    FROM panel_cells WHERE isfinite(outcome)
) GROUP BY time"""
