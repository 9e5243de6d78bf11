"""DuckDB SQL equivalents of the exact profiling jobs."""

from itertools import combinations

from tauline.plans.inputs_sql import (
    CATEGORIES,
    CLEAN_TRANSACTIONS_CTE,
    NUMERIC_FEATURES,
    TIMING_AND_FLAGS,
    build_draws_cte,
    render_for_each,
    finite_or_null,
)

_NUMERIC_COLUMNS = (*NUMERIC_FEATURES, "fraud", "loss_amount")


def _build_missing_count_sql(name: str) -> str:
    is_missing = (
        f"coalesce(trim({name}, ' '), '') = ''"
        if name in CATEGORIES
        else f"{finite_or_null(name)} IS NULL"
    )
    return f"""
SELECT '{name}' AS column_name, count(*) AS n_rows, count(*) FILTER ({is_missing}) AS n_missing,
       count(*) FILTER ({is_missing} AND fraud = 1) AS n_missing_fraud, avg(({is_missing})::INT) AS missing_share
FROM delivered"""


TRANSACTION_MISSING_REPORT = f"""WITH delivered AS (SELECT DISTINCT * FROM card_transactions)
{" UNION ALL ".join(map(_build_missing_count_sql, (*CATEGORIES, *_NUMERIC_COLUMNS)))}"""


def _build_summary_sql(scope: str, fraud_labels: str) -> str:
    template = f"""
SELECT '{scope}' AS scope, '{{0}}' AS column_name, count(v) AS n, avg(v) AS mean, stddev_samp(v) AS stddev,
       min(v) AS min_value, quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50,
       quantile_cont(v, 0.75) AS p75, max(v) AS max_value
FROM (SELECT {finite_or_null("{0}")} AS v FROM clean WHERE fraud IN ({fraud_labels}))"""
    return render_for_each(template, (*NUMERIC_FEATURES, "loss_amount"), " UNION ALL ")


TRANSACTION_SUMMARY = f"""WITH {CLEAN_TRANSACTIONS_CTE}
{_build_summary_sql("all", "0, 1")} UNION ALL {_build_summary_sql("fraud", "1")} UNION ALL {_build_summary_sql("legitimate", "0")}"""

_HISTOGRAM_COLUMNS = (
    "amount",
    "age",
    "tenure",
    "prior_txn_count",
    "risk_score",
    "loss_amount",
)

TRANSACTION_HISTOGRAMS = f"""WITH {CLEAN_TRANSACTIONS_CTE},
stacked AS ({render_for_each("SELECT '{0}' AS column_name, {0}::DOUBLE AS v, fraud FROM clean", _HISTOGRAM_COLUMNS, " UNION ALL ")}),
spans AS (SELECT column_name, min(v) AS a, max(v) AS b FROM stacked WHERE isfinite(v) GROUP BY column_name),
binned AS (
    SELECT column_name, fraud, CASE WHEN a = b THEN 0 ELSE least(floor((20 * (v - a)) / (b - a)), 19) END::INT AS bin
    FROM stacked JOIN spans USING (column_name) WHERE isfinite(v)
)
SELECT column_name, bin, a + bin * (b - a) / 20 AS lower_edge, count(fraud) AS n_rows,
       count(*) FILTER (fraud = 1) AS n_fraud
FROM (SELECT *, unnest(range(20))::INT AS bin FROM spans) LEFT JOIN binned USING (column_name, bin)
GROUP BY column_name, bin, a, b"""

_LEVELS_TEMPLATE = (
    "SELECT '{0}', coalesce({0}::VARCHAR, 'unknown'), fraud, loss_amount FROM clean"
)

FRAUD_RATE_BREAKDOWN = f"""WITH {CLEAN_TRANSACTIONS_CTE}
SELECT dimension, level, count(*) AS n_rows, sum(fraud)::BIGINT AS n_fraud, avg(fraud) AS fraud_rate,
       coalesce(sum(loss_amount) FILTER (fraud = 1), 0) AS total_loss
FROM (
    SELECT 'overall' AS dimension, 'all' AS level, fraud, loss_amount FROM clean
    UNION ALL {render_for_each(_LEVELS_TEMPLATE, (*CATEGORIES, *TIMING_AND_FLAGS), " UNION ALL ")}
) GROUP BY dimension, level"""

FRAUD_RATE_INTERVALS = f"""WITH {CLEAN_TRANSACTIONS_CTE}, {build_draws_cte("clean", "customer_id")},
rates AS (SELECT replicate, channel, avg(fraud) AS rate FROM draws JOIN clean USING (customer_id) GROUP BY ALL)
SELECT channel, n_rows, fraud_rate, count(rate) AS n_replicates, quantile_cont(rate, 0.025) AS lo,
       quantile_cont(rate, 0.975) AS hi
FROM (SELECT channel, count(*) AS n_rows, avg(fraud) AS fraud_rate FROM clean GROUP BY channel)
LEFT JOIN rates USING (channel) GROUP BY ALL"""


def _build_correlation_sql(col_a: str, col_b: str) -> str:
    return f"""
SELECT '{col_a}' AS column_a, '{col_b}' AS column_b, count(*) AS n,
       CASE WHEN min({col_a}) < max({col_a}) AND min({col_b}) < max({col_b}) THEN corr({col_a}, {col_b}) END AS r
FROM clean WHERE {col_a} IS NOT NULL AND {col_b} IS NOT NULL"""


FEATURE_CORRELATIONS = f"""WITH {CLEAN_TRANSACTIONS_CTE}
{" UNION ALL ".join(_build_correlation_sql(col_a, col_b) for col_a, col_b in combinations(sorted(_NUMERIC_COLUMNS), 2))}"""
