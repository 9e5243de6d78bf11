"""DuckDB SQL equivalents of the baseline treatment effect jobs."""

from tauline.plans.inputs_sql import VALID_PANEL_CTE, render_for_each

_SEGMENT_COLUMNS = ("region", "sector")

_LABELS_CTE = f"""{VALID_PANEL_CTE},
unit_effects AS (SELECT unit_id, count(*) AS n_cells, avg(tau ORDER BY time) AS tau_i FROM treated GROUP BY unit_id),
labels AS (SELECT *, median(tau_i) OVER () AS cutoff, (tau_i > median(tau_i) OVER ())::INT AS h_i FROM unit_effects)"""

TREATED_CELL_EFFECTS = f"""WITH {VALID_PANEL_CTE}
SELECT unit_id, time, event_time, region, sector, digital_index, pred0, tau FROM treated"""

ATT_OVERALL = f"""WITH {VALID_PANEL_CTE}
SELECT count(DISTINCT unit_id) AS n_units, count(*) AS n_cells, avg(tau) AS att FROM treated"""

ATT_BY_EVENT_TIME = f"""WITH {VALID_PANEL_CTE}
SELECT event_time, count(*) AS n_cells, avg(tau) AS att FROM treated WHERE event_time >= 0 GROUP BY event_time"""

ATT_BY_SEGMENT = f"""WITH {VALID_PANEL_CTE}
SELECT dimension, level, count(*) AS n_cells, avg(tau) AS att
FROM ({render_for_each("SELECT '{0}' AS dimension, {0} AS level, tau FROM treated", _SEGMENT_COLUMNS, " UNION ALL ")})
WHERE level IS NOT NULL GROUP BY ALL"""

ATT_BY_DIGITAL_HALF = f"""WITH {VALID_PANEL_CTE},
middle AS (SELECT median(digital_index) AS cutoff FROM units),
halves AS (SELECT CASE WHEN digital_index > (FROM middle) THEN 'high' ELSE 'low' END AS level, tau FROM treated)
SELECT level, (FROM middle) AS cutoff, count(tau) AS n_cells, avg(tau) AS att
FROM (VALUES ('high'), ('low')) AS both_halves (level) LEFT JOIN halves USING (level) GROUP BY level"""

ATT_BY_COHORT = f"""WITH {VALID_PANEL_CTE}
SELECT treat_time, time, count(*) AS n_cells, avg(tau) AS att,
       sum(avg(tau)) OVER (PARTITION BY treat_time ORDER BY time) AS cumulative_att
FROM treated GROUP BY treat_time, time"""

PRE_TREATMENT_GAPS = f"""WITH {VALID_PANEL_CTE},
controls AS (SELECT time, avg(outcome) AS usual FROM cells WHERE treat_time IS NULL GROUP BY time)
SELECT treat_time - time AS periods_before, count(*) AS n_cells, avg(outcome - usual) AS mean_gap,
       stddev_samp(outcome - usual) AS sd_gap
FROM cells JOIN controls USING (time) WHERE time < treat_time GROUP BY ALL"""

UNIT_EFFECT_LABELS = f"WITH {_LABELS_CTE} SELECT * FROM labels"

EFFECT_LABEL_PROFILE = f"""WITH {_LABELS_CTE},
labelled AS (SELECT * FROM labels JOIN units USING (unit_id))
SELECT dimension, level, count(*) AS n_units, sum(h_i)::BIGINT AS n_high, avg(h_i) AS high_share,
       avg(tau_i) AS mean_tau_i
FROM ({render_for_each("SELECT '{0}' AS dimension, {0} AS level, h_i, tau_i FROM labelled", _SEGMENT_COLUMNS, " UNION ALL ")})
WHERE level IS NOT NULL GROUP BY ALL"""

FIRST_TREATED_TRAJECTORIES = f"""WITH {VALID_PANEL_CTE}
SELECT unit_id, time, outcome, mu AS pred0, treat_time FROM cells JOIN moments USING (time)
WHERE unit_id IN (SELECT unit_id FROM units WHERE ever_treated = 1 ORDER BY unit_id LIMIT 4)"""
