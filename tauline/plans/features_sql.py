"""DuckDB SQL equivalents of the feature engineering jobs."""

from tauline.plans.inputs_sql import (
    COVARIATES,
    ENCODED_PANEL_CTE,
    VALID_PANEL_CTE,
    render_for_each,
    finite_or_null,
)

TREATMENT_MASK = f"""
SELECT unit_id, time, CASE WHEN time >= treat_time THEN 0 ELSE 1 END AS mask,
       coalesce(time >= treat_time, false) AS treated_post,
       CASE WHEN time >= treat_time THEN 0 ELSE {finite_or_null("outcome")} END AS outcome_filled
FROM panel_cells"""

OUTCOME_MATRIX = f"""WITH {VALID_PANEL_CTE}
SELECT unit_id, {render_for_each("max(outcome) FILTER (time = {0}) AS y_{0}", range(1, 25))} FROM cells GROUP BY unit_id"""

PERIOD_MOMENTS = f"WITH {VALID_PANEL_CTE} SELECT * FROM moments"

STANDARDIZE_OUTCOMES = f"WITH {ENCODED_PANEL_CTE} SELECT * FROM standardized"

UNIT_ONE_HOT = f"WITH {ENCODED_PANEL_CTE} SELECT * FROM indicators"

COVARIATE_SCALING = f"WITH {ENCODED_PANEL_CTE} SELECT * FROM scaled"

_NEW_COVARIATE_TEMPLATE = f"""
SELECT unit_id, '{{0}}', ({finite_or_null("{0}")} - (SELECT avg({{0}}) FROM units))
       / (SELECT CASE WHEN min({{0}}) = max({{0}}) THEN 1 ELSE stddev_pop({{0}}) END FROM units)
FROM newcomers"""

ENCODE_NEW_UNITS = f"""WITH {ENCODED_PANEL_CTE},
newcomers AS (SELECT DISTINCT * FROM new_units WHERE EXISTS (SELECT 1 FROM units))
SELECT unit_id, feature, coalesce(feature IN ('region_' || region, 'sector_' || sector), false)::DOUBLE AS value
FROM (SELECT *, unnest((SELECT names FROM indicator_names)) AS feature FROM newcomers)
UNION ALL {render_for_each(_NEW_COVARIATE_TEMPLATE, COVARIATES, " UNION ALL ")}"""

UNIT_FEATURE_VECTORS = f"WITH {ENCODED_PANEL_CTE} SELECT * FROM features"
