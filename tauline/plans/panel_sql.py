"""DuckDB SQL equivalents of the panel jobs."""

from tauline.plans.inputs_sql import (
    COVARIATES,
    ENCODED_PANEL_CTE,
    UNIT_CHECKS_CTE,
    VALID_PANEL_CTE,
    finite_or_null,
)

PANEL_VALIDATE = f"WITH {UNIT_CHECKS_CTE} SELECT * FROM checks"

PANEL_OVERVIEW = f"""WITH {VALID_PANEL_CTE}
SELECT (SELECT count(DISTINCT unit_id) FROM panel_cells) AS n_units_read,
       (SELECT count(*) FROM units) AS n_units,
       (SELECT count(DISTINCT time) FROM cells) AS n_periods,
       (SELECT avg(ever_treated) FROM units) AS ever_treated_share,
       (SELECT count(*) FROM treated) AS n_masked_cells"""

PANEL_SORTED_WRITE = """
SELECT row_number() OVER (ORDER BY unit_id, time) - 1 AS row_index, unit_id, time FROM panel_cells"""

UNIT_ATTRIBUTES = f"WITH {VALID_PANEL_CTE} SELECT * FROM units"

SEGMENT_LEVELS = f"WITH {ENCODED_PANEL_CTE} SELECT * FROM levels"

OUTCOME_TREND = f"""WITH {VALID_PANEL_CTE}
SELECT time, ever_treated, count(*) AS n_cells, avg(outcome) AS mean_outcome FROM cells GROUP BY ALL"""

REVISION_UNIT_LOOKUP = f"""WITH {VALID_PANEL_CTE}
SELECT revision_id, unit_id, time, units.unit_id IS NOT NULL AS matched, treat_time,
       coalesce(time >= treat_time, false) AS treated_post, region, sector, {", ".join(COVARIATES)}
FROM panel_revisions LEFT JOIN units USING (unit_id)"""

PANEL_REVISION_UPSERT = f"""
WITH winners AS (
    SELECT unit_id, time, outcome, revision_id FROM panel_revisions WHERE isfinite(outcome)
    QUALIFY row_number() OVER (PARTITION BY unit_id, time ORDER BY revised_at DESC, revision_id DESC) = 1
)
SELECT * FROM winners
UNION ALL
SELECT unit_id, time, {finite_or_null("outcome")}, NULL FROM panel_cells ANTI JOIN winners USING (unit_id, time)"""
