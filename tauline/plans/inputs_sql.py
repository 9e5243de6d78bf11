"""Common table expressions and helpers shared by the jobs' DuckDB queries."""

COVARIATES = ("size", "digital_index", "productivity_index", "credit_score")
STATIC_COLUMNS = ("ever_treated", "treat_time", "region", "sector", *COVARIATES)
CATEGORIES = ("income_band", "merchant_type", "channel", "region")
TIMING_AND_FLAGS = (
    "hour",
    "day_of_week",
    "week",
    "is_foreign",
    "card_present",
    "high_risk_merchant",
    "is_night",
    "is_weekend",
)
NUMERIC_FEATURES = (
    "age",
    "tenure",
    "prior_txn_count",
    "amount",
    *TIMING_AND_FLAGS,
    "risk_score",
)


def render_for_each(template: str, values, separator: str = ", ") -> str:
    """Substitute each value for ``{0}`` in the template and join the results with ``separator``."""
    return separator.join(template.format(value) for value in values)


def finite_or_null(expr: str) -> str:
    """Return SQL that casts ``expr`` to a double and replaces non-finite values with null."""
    return f"CASE WHEN isfinite({expr}::DOUBLE) THEN {expr}::DOUBLE END"


def build_draws_cte(table: str, key: str) -> str:
    """Build the CTEs that define ``draws``: 50 bootstrap resamples of a table's distinct keys."""
    return f"""
numbered AS (
    SELECT {key}, row_number() OVER (ORDER BY {key}) - 1 AS number, count(*) OVER () AS n
    FROM (SELECT DISTINCT {key} FROM {table})
),
picks AS (
    SELECT replicate::INT AS replicate, number AS boot_unit,
           ('0x' || left(md5('42:' || replicate || ':' || number), 15))::BIGINT % n AS number
    FROM (SELECT number, n, unnest(range(50)) AS replicate FROM numbered)
),
draws AS (SELECT replicate, boot_unit, {key} FROM picks JOIN numbered USING (number))"""


_VARIES_TEMPLATE = "count(DISTINCT {0}) + max(({0} IS NULL)::INT) > 1"

UNIT_CHECKS_CTE = f"""
faults AS (
    SELECT unit_id, count(*) AS n_rows, count(DISTINCT time) AS n_periods,
           list(DISTINCT time ORDER BY time) = range(1, 25) AS balanced,
           count(*) > count(DISTINCT time) AS has_repeats,
           bool_or({render_for_each("NOT coalesce(isfinite({0}), false)", ("outcome", *COVARIATES), " OR ")}) AS has_missing,
           {render_for_each(_VARIES_TEMPLATE, STATIC_COLUMNS, " OR ")} AS has_varying
    FROM panel_cells GROUP BY unit_id
),
checks AS (SELECT *, balanced AND NOT (has_repeats OR has_missing OR has_varying) AS valid FROM faults)"""

VALID_PANEL_CTE = f"""{UNIT_CHECKS_CTE},
cells AS (
    SELECT *, coalesce(time >= treat_time, false) AS treated_post
    FROM panel_cells WHERE unit_id IN (SELECT unit_id FROM checks WHERE valid)
),
units AS (SELECT unit_id, {", ".join(STATIC_COLUMNS)} FROM cells WHERE time = 1),
moments AS (
    SELECT time, count(y) AS n_obs, coalesce(avg(y), 0) AS mu,
           CASE WHEN stddev_pop(y) > 1e-6 THEN stddev_pop(y) ELSE 1 END AS sigma
    FROM (SELECT time, CASE WHEN NOT treated_post THEN outcome END AS y FROM cells) GROUP BY time
),
treated AS (SELECT cells.*, mu AS pred0, outcome - mu AS tau FROM cells JOIN moments USING (time) WHERE treated_post)"""

_SCALING_TEMPLATE = (
    "CASE WHEN min({0}) OVER () = max({0}) OVER () THEN 0"
    " ELSE ({0} - avg({0}) OVER ()) / stddev_pop({0}) OVER () END AS {0}_z"
)

ENCODED_PANEL_CTE = f"""{VALID_PANEL_CTE},
levels AS (
    SELECT dimension, level, (row_number() OVER (PARTITION BY dimension ORDER BY level) - 1)::INT AS position,
           count(*) AS n_units
    FROM ({render_for_each("SELECT '{0}' AS dimension, {0} AS level FROM units", ("region", "sector"), " UNION ALL ")})
    WHERE level IS NOT NULL GROUP BY dimension, level
),
indicator_names AS (SELECT list(dimension || '_' || level ORDER BY dimension, level) AS names FROM levels),
indicators AS (
    SELECT unit_id, feature, (row_number() OVER (PARTITION BY unit_id ORDER BY feature) - 1)::INT AS position,
           coalesce(feature IN ('region_' || region, 'sector_' || sector), false)::INT AS value
    FROM (SELECT *, unnest((SELECT names FROM indicator_names)) AS feature FROM units)
),
scaled AS (SELECT unit_id, {render_for_each(_SCALING_TEMPLATE, COVARIATES)} FROM units),
standardized AS (
    SELECT unit_id, time, (NOT treated_post)::INT AS mask, (outcome - mu) / sigma AS z,
           CASE WHEN treated_post THEN 0 ELSE (outcome - mu) / sigma END AS x
    FROM cells JOIN moments USING (time)
),
features AS (
    SELECT unit_id, (row_number() OVER (PARTITION BY unit_id ORDER BY part, place) - 1)::INT AS position, feature, value
    FROM (
        SELECT unit_id, 1 AS part, time AS place, 'x_' || time AS feature, x AS value FROM standardized
        UNION ALL SELECT unit_id, 2, time, 'mask_' || time, mask FROM standardized
        UNION ALL SELECT unit_id, 3, position, feature, value FROM indicators
        UNION ALL
        SELECT unit_id, 4, unnest(range(4)), unnest([{render_for_each("'{0}'", COVARIATES)}]),
               unnest([{render_for_each("{0}_z", COVARIATES)}])
        FROM scaled
    )
)"""

CLEAN_TRANSACTIONS_CTE = f"""
clean AS (
    SELECT * REPLACE (
        {render_for_each("coalesce(nullif(lower(trim({0}, ' ')), ''), 'unknown') AS {0}", CATEGORIES)},
        {finite_or_null("risk_score")} AS risk_score, {finite_or_null("loss_amount")} AS loss_amount
    )
    FROM (SELECT DISTINCT * FROM card_transactions) WHERE isfinite(amount) AND fraud IN (0, 1)
),
sides AS (SELECT *, CASE WHEN md5('42:' || transaction_id) < '3333' THEN 'test' ELSE 'train' END AS split FROM clean)"""
