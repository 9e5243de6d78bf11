"""DuckDB SQL equivalents of the stored-network and training-history jobs."""

from tauline.plans.inputs_sql import ENCODED_PANEL_CTE, finite_or_null


def _build_layer_cte(layer: int, activation_template: str) -> str:
    return f"""
layer_{layer} AS (
    SELECT unit_id, 'h_' || node AS input_name, {activation_template.format("sum(weight * value)")} AS value
    FROM (SELECT * FROM layer_{layer - 1} UNION ALL SELECT unit_id, 'bias', 1 FROM units)
    JOIN network_weights USING (input_name)
    WHERE layer = {layer} AND isfinite(weight) GROUP BY unit_id, node
)"""


_PREDICTIONS_CTE = f"""{ENCODED_PANEL_CTE},
layer_0 AS (SELECT unit_id, feature AS input_name, value FROM features),
{", ".join(_build_layer_cte(layer, "greatest({}, 0)") for layer in (1, 2, 3))}, {_build_layer_cte(4, "{}")},
predictions AS (
    SELECT cells.unit_id, time, treated_post, coalesce(value, 0) AS pred_z, coalesce(value, 0) * sigma + mu AS pred0
    FROM cells JOIN moments USING (time)
    LEFT JOIN layer_4 ON layer_4.unit_id = cells.unit_id AND input_name = 'h_' || time
)"""

STORED_NETWORK_PREDICT = f"WITH {_PREDICTIONS_CTE} SELECT * FROM predictions"

STORED_NETWORK_MASKED_LOSS = f"""WITH {_PREDICTIONS_CTE}
SELECT count(*) AS n_cells, coalesce(sum((z - pred_z) ** 2), 0) / (count(*) + 1e-8) AS loss,
       coalesce(sum(z ** 2), 0) / (count(*) + 1e-8) AS baseline_loss
FROM predictions JOIN standardized USING (unit_id, time) WHERE mask = 1"""

SCORED_PANEL_REFRESH = f"""WITH {_PREDICTIONS_CTE}
SELECT unit_id, time, {finite_or_null("outcome")} AS outcome, pred0, treated_post,
       CASE WHEN treated_post THEN outcome - pred0 END AS tau
FROM panel_cells LEFT JOIN predictions USING (unit_id, time)"""

TRAINING_HISTORY = """
WITH epochs AS (
    SELECT fit_id, epoch,
           CASE WHEN bool_and(coalesce(isfinite(loss), false)) THEN avg(loss ORDER BY loss) END AS loss
    FROM (SELECT DISTINCT * FROM batch_losses) GROUP BY fit_id, epoch
),
judged AS (
    SELECT *, min(loss) OVER so_far AS best_loss,
           coalesce(loss < min(loss) OVER (so_far ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), loss IS NOT NULL)
               AS improves
    FROM epochs WINDOW so_far AS (PARTITION BY fit_id ORDER BY epoch)
),
waited AS (
    SELECT *, sum((NOT improves)::INT) OVER (PARTITION BY fit_id ORDER BY epoch ROWS 9 PRECEDING) = 10 AS stopped
    FROM judged
),
kept AS (
    SELECT * FROM waited QUALIFY epoch <= coalesce(min(epoch) FILTER (stopped) OVER (PARTITION BY fit_id), epoch)
)
SELECT fit_id, epoch, loss, best_loss,
       coalesce(epoch = max(epoch) FILTER (improves) OVER (PARTITION BY fit_id), false) AS is_best, stopped
FROM kept"""
