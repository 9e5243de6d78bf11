"""DuckDB SQL equivalents of the exact risk-score jobs."""

from tauline.plans.inputs_sql import CLEAN_TRANSACTIONS_CTE, render_for_each

_SCORED_CTE = f"{CLEAN_TRANSACTIONS_CTE}, scored AS (SELECT risk_score, fraud FROM clean WHERE risk_score IS NOT NULL)"

_CONFUSION_MATRIX_TEMPLATE = """
SELECT {0} AS threshold,
       count(*) FILTER (risk_score >= {0} AND fraud = 1) AS tp, count(*) FILTER (risk_score >= {0} AND fraud = 0) AS fp,
       count(*) FILTER (risk_score < {0} AND fraud = 0) AS tn, count(*) FILTER (risk_score < {0} AND fraud = 1) AS fn
FROM scored"""

RISK_SCORE_CONFUSION = f"""WITH {_SCORED_CTE}
SELECT *, (tp + tn) / nullif(tp + fp + tn + fn, 0) AS accuracy, tp / nullif(tp + fp, 0) AS precision,
       tp / nullif(tp + fn, 0) AS recall, 2 * tp / nullif(2 * tp + fp + fn, 0) AS f1
FROM ({render_for_each(_CONFUSION_MATRIX_TEMPLATE, range(0, 101, 10), " UNION ALL ")})"""

RISK_SCORE_ROC_CURVE = f"""WITH {_SCORED_CTE},
points AS (
    SELECT DISTINCT risk_score AS threshold, (sum(fraud) OVER at_least)::BIGINT AS tp,
           (sum(1 - fraud) OVER at_least)::BIGINT AS fp
    FROM scored WINDOW at_least AS (ORDER BY risk_score DESC)
)
SELECT *, tp / nullif(max(tp) OVER (), 0) AS tpr, fp / nullif(max(fp) OVER (), 0) AS fpr, tp / (tp + fp) AS precision
FROM points"""

RISK_SCORE_AUC = f"""WITH {_SCORED_CTE},
ranked AS (
    SELECT fraud, rank() OVER (ORDER BY risk_score) + (count(*) OVER (PARTITION BY risk_score) - 1) / 2 AS midrank
    FROM scored
)
SELECT count(*) FILTER (fraud = 1) AS n_fraud, count(*) FILTER (fraud = 0) AS n_legitimate,
       (sum(midrank * fraud) - n_fraud * (n_fraud + 1) / 2) / nullif(n_fraud * n_legitimate, 0) AS auc
FROM ranked"""
