"""DuckDB SQL equivalents of the bootstrap jobs."""

from tauline.plans.inputs_sql import (
    COVARIATES,
    ENCODED_PANEL_CTE,
    build_draws_cte,
    render_for_each,
)

_RESAMPLES_CTE = f"""{ENCODED_PANEL_CTE}, {build_draws_cte("units", "unit_id")},
drawn AS (SELECT * FROM draws JOIN cells USING (unit_id)),
drawn_moments AS (
    SELECT replicate, time, coalesce(avg(y), 0) AS mu,
           CASE WHEN stddev_pop(y) > 1e-6 THEN stddev_pop(y) ELSE 1 END AS sigma
    FROM (SELECT replicate, time, CASE WHEN NOT treated_post THEN outcome END AS y FROM drawn) GROUP BY replicate, time
),
resampled AS (SELECT *, outcome - mu AS tau FROM drawn JOIN drawn_moments USING (replicate, time))"""

_GROUP_COLUMNS_SQL = """unnest(['overall', 'region', 'digital']) AS dimension,
unnest([
    'all', region, CASE WHEN digital_index > (SELECT median(digital_index) FROM units) THEN 'high' ELSE 'low' END
]) AS level"""

_ESTIMATES_CTE = f"""{_RESAMPLES_CTE},
estimates AS (
    SELECT replicate, dimension, level, count(*) AS n_cells, avg(tau) AS att
    FROM (SELECT replicate, tau, {_GROUP_COLUMNS_SQL} FROM resampled WHERE treated_post) WHERE level IS NOT NULL GROUP BY ALL
)"""

_INTERVAL_AGGREGATES_SQL = "count(*) AS n_replicates, quantile_cont(att, 0.025) AS lo, quantile_cont(att, 0.975) AS hi"

_INPUT_COLUMN_TEMPLATE = "max(CASE WHEN treated_post THEN 0 ELSE tau / sigma END) FILTER (time = {0}) AS x_{0}"

BOOTSTRAP_DRAWS = f"WITH {_RESAMPLES_CTE} SELECT * FROM draws"

BOOTSTRAP_RESAMPLED_PANEL = f"""WITH {_RESAMPLES_CTE}
SELECT replicate, boot_unit, time, unit_id, outcome, treated_post FROM drawn"""

BOOTSTRAP_FEATURES = f"""WITH {_RESAMPLES_CTE},
inputs AS (
    SELECT replicate, boot_unit, unit_id, count(*) FILTER (NOT treated_post)::INT AS n_untreated,
           {render_for_each(_INPUT_COLUMN_TEMPLATE, range(1, 25))}
    FROM resampled GROUP BY replicate, boot_unit, unit_id
)
SELECT inputs.*, regions.position AS region_index, sectors.position AS sector_index, {render_for_each("{0}_z", COVARIATES)}
FROM inputs JOIN units USING (unit_id) JOIN scaled USING (unit_id)
LEFT JOIN levels AS regions ON regions.dimension = 'region' AND regions.level = region
LEFT JOIN levels AS sectors ON sectors.dimension = 'sector' AND sectors.level = sector"""

BOOTSTRAP_ESTIMATES = f"WITH {_ESTIMATES_CTE} SELECT * FROM estimates"

BOOTSTRAP_INTERVALS = f"""WITH {_ESTIMATES_CTE},
point AS (SELECT dimension, level, avg(tau) AS att FROM (SELECT tau, {_GROUP_COLUMNS_SQL} FROM treated) GROUP BY ALL),
intervals AS (SELECT dimension, level, {_INTERVAL_AGGREGATES_SQL} FROM estimates GROUP BY ALL),
wanted AS (
    SELECT dimension, level FROM intervals
    UNION VALUES ('overall', 'all'), ('digital', 'high'), ('digital', 'low')
)
SELECT dimension, level, att, coalesce(n_replicates, 0) AS n_replicates, lo, hi
FROM wanted LEFT JOIN point USING (dimension, level) LEFT JOIN intervals USING (dimension, level)"""

BOOTSTRAP_EVENT_TIME_BANDS = f"""WITH {_RESAMPLES_CTE},
estimates AS (SELECT replicate, event_time, avg(tau) AS att FROM resampled WHERE treated_post GROUP BY ALL),
bands AS (SELECT event_time, {_INTERVAL_AGGREGATES_SQL} FROM estimates GROUP BY ALL)
SELECT event_time, att, coalesce(n_replicates, 0) AS n_replicates, lo, hi
FROM (SELECT event_time, avg(tau) AS att FROM treated WHERE event_time >= 0 GROUP BY ALL)
LEFT JOIN bands USING (event_time)"""
