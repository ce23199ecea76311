"""DuckDB SQL for the reports built on the history table."""

from snapledger.queries.inputs_sql import (
    BUSINESS_KEY,
    HISTORY_CTES,
    to_billions,
    select_churn_rates,
    unpivot_sections,
    percent,
    ratio,
)

_INFLOW = "sum(if(type = 'entrada', amount, NULL))"
_OUTFLOW = "sum(if(type = 'salida', amount, NULL))"
_INSERTED = "count(*) FILTER (operation = 'INSERT') AS inserted"
_CORRECTED = "count(*) FILTER (operation = 'UPDATE') AS corrected"
_DELETED = "count(*) FILTER (operation = 'DELETE') AS deleted"
_NET_COLUMNS = f"{to_billions('sum(net)', 1)} AS net_bn, sum(net) AS net"

CURRENT_OVERVIEW = f"""
WITH {HISTORY_CTES}
SELECT count(*) AS row_count, count(DISTINCT client_id) AS clients, min(date) AS first_date,
       max(date) AS last_date, {percent("count(*) FILTER (type = 'entrada')", "count(type)")} AS pct_inflows,
       {to_billions("sum(net)", 2)} AS net_bn, sum(net) AS net
FROM live"""

FLOW_BY_PRODUCT = f"""
WITH {HISTORY_CTES}
SELECT product, count(*) AS row_count, {to_billions(_INFLOW, 1)} AS inflow_bn,
       {to_billions(_OUTFLOW, 1)} AS outflow_bn, {_NET_COLUMNS}
FROM live GROUP BY product"""

FLOW_BY_FUND = f"WITH {HISTORY_CTES} SELECT fund, count(*) AS row_count, {_NET_COLUMNS} FROM live GROUP BY fund"

VOLUME_BY_ENTITY = f"""
WITH {HISTORY_CTES}
SELECT ifnull(commercial_name, '(no informado)') AS entity, count(*) AS row_count,
       {to_billions("sum(abs(amount))", 1)} AS volume_bn, {to_billions("sum(net)", 1)} AS net_bn,
       sum(abs(amount)) AS volume, sum(net) AS net
FROM live GROUP BY entity"""

NET_POSITIONS = f"""
WITH {HISTORY_CTES}, positions AS (SELECT sign(sum(net)) AS side FROM live GROUP BY client_id)
SELECT count(*) FILTER (side = 1) AS positive_clients, count(*) FILTER (side = -1) AS negative_clients,
       count(*) - positive_clients - negative_clients AS other_clients
FROM positions"""

DAILY_FLOW = f"""
WITH {HISTORY_CTES}
SELECT date, strftime(date, '%A') AS weekday, count(*) AS row_count, {_NET_COLUMNS} FROM live GROUP BY date"""

QUALITY_IMPACT = f"""
WITH {HISTORY_CTES}, marked AS (SELECT *, if(amount < 0, amount, NULL) AS negative FROM live)
SELECT count(negative) AS negative_rows, {to_billions("sum(negative)", 2)} AS negative_bn,
       {to_billions("sum(net)", 2)} AS net_bn, {to_billions("sum(net) - 2 * sum(negative)", 2)} AS net_if_sign_error_bn,
       sum(if(type = 'entrada', abs(amount), -abs(amount))) AS net_if_unsigned,
       count(*) - count(amount) AS missing_amounts,
       {ratio("missing_amounts * (sum(abs(amount)) * 100)::HUGEINT", f"count(amount) * {10**11}", 20, 1)}
           AS missing_volume_bn,
       {percent("count(*) - count(commercial_name)", "count(*)")} AS pct_no_entity
FROM marked"""

AMOUNT_HISTOGRAM = f"""
WITH {HISTORY_CTES}, amounts AS (
    SELECT (amount::DECIMAL(22, 2) * 100)::BIGINT AS cents FROM live WHERE amount IS NOT NULL
)
SELECT 5 * (if(cents < 0, cents - 499999999, cents) // 500000000) AS from_millions, count(*) AS row_count
FROM amounts GROUP BY from_millions"""

REVERSALS = f"""
WITH {HISTORY_CTES}
SELECT n.row_hash, n.valid_from, n.client_id, n.date, n.type, n.amount, count(o.row_hash) AS originals,
       max(o.date) AS original_date, min(n.date - o.date) AS days_between, count(o.row_hash) > 0 AS likely_reversal
FROM live n LEFT JOIN live o
  ON o.client_id = n.client_id AND o.amount = -n.amount AND o.date <= n.date
 AND [o.product, o.fund, o.type] IS NOT DISTINCT FROM [n.product, n.fund, n.type]
WHERE n.amount < 0 GROUP BY ALL"""

CHANGES_BY_DATE = f"""
WITH {HISTORY_CTES} SELECT load_date, date, {_DELETED}, {_CORRECTED}, {_INSERTED} FROM added GROUP BY ALL"""

LATE_ARRIVALS = f"""
WITH {HISTORY_CTES}
SELECT load_date, {_INSERTED}, count(*) FILTER (date < load_date AND operation = 'INSERT') AS backdated,
       {percent("backdated", "inserted")} AS pct_backdated, count(DISTINCT client_id) AS clients_changed,
       (SELECT count(DISTINCT s.client_id) FROM previous_states s WHERE s.load_date = a.load_date) AS clients_before
FROM added a GROUP BY load_date"""

CHANGE_RATES_BY_PRODUCT = f"""
WITH {HISTORY_CTES}
SELECT load_date, product, count(*) AS previous_rows,
       {percent("count(*) FILTER (fate = 'unchanged')", "count(*)")} AS pct_unchanged,
       {percent("count(*) FILTER (fate = 'corrected')", "count(*)")} AS pct_corrected,
       {percent("count(*) FILTER (fate = 'deleted')", "count(*)")} AS pct_deleted
FROM fates GROUP BY load_date, product"""

CHANGE_RATES_BY_AGE = f"""
WITH {HISTORY_CTES}
SELECT load_date - date AS age_days, count(*) FILTER (operation IS NULL) AS exposed_rows,
       {_CORRECTED}, {_DELETED}, {_INSERTED},
       {percent("corrected", "exposed_rows", 20)} AS pct_corrected,
       {percent("deleted", "exposed_rows", 20)} AS pct_deleted
FROM (SELECT load_date, date, operation FROM added UNION ALL SELECT load_date, date, NULL FROM previous_states)
GROUP BY age_days HAVING exposed_rows + corrected + deleted + inserted > 0"""

CHURN_TREND = f"""
WITH {HISTORY_CTES}, counts AS (
    SELECT load_date, (SELECT count(*) FROM previous_states s WHERE s.load_date = a.load_date) AS previous_rows,
           {_INSERTED}, {_CORRECTED}, {_DELETED}
    FROM added a GROUP BY load_date
){select_churn_rates("counts")}"""

REPEATED_KEY_OUTCOMES = f"""
WITH {HISTORY_CTES}, mixes AS (
    SELECT load_date, count(*) FILTER (fate = 'unchanged') AS unchanged,
           count(*) FILTER (fate = 'corrected') AS corrected, count(*) FILTER (fate = 'deleted') AS deleted,
           count(*) - count(fate) AS inserted
    FROM (FROM fates UNION ALL BY NAME FROM added WHERE operation = 'INSERT')
    GROUP BY load_date, {BUSINESS_KEY} HAVING count(fate) >= 2
)
SELECT *, count(*) AS key_count FROM mixes GROUP BY ALL"""


def _twice_median(column: str) -> str:
    sorted_values = f"list({column} ORDER BY {column})"
    return (
        f"({sorted_values}[(count(*) + 1) // 2] + {sorted_values}[count(*) // 2 + 1])"
    )


CORRECTION_SIZES = f"""
WITH {HISTORY_CTES}, sizes AS (
    SELECT *, abs(amount::DECIMAL(30, 2) - old_amount) AS change, abs(old_amount::DECIMAL(30, 2)) AS size
    FROM corrections WHERE amount <> old_amount
)
SELECT count(*) AS corrections, ({_twice_median("change")} * 0.5)::DECIMAL(22, 3) AS median_change,
       {ratio(_twice_median("change") + " * 100", "200000000", 20, 1)} AS median_change_m,
       {ratio(_twice_median("size") + " * 100", "200000000", 20, 1)} AS median_amount_m,
       count(*) FILTER (amount > old_amount) AS rises, count(*) - rises AS falls,
       count(*) FILTER (sign(amount) <> sign(old_amount)) AS sign_changes
FROM sizes"""

CORRECTED_FIELDS = f"""
WITH {HISTORY_CTES}, flags AS (
    SELECT *, amount IS DISTINCT FROM old_amount AS in_amount,
           description IS DISTINCT FROM old_description AS in_description,
           commercial_name IS DISTINCT FROM old_commercial_name AS in_entity
    FROM corrections
)
SELECT count(*) AS corrections, count(*) FILTER (in_amount) AS amount_changed,
       count(*) FILTER (in_description) AS description_changed, count(*) FILTER (in_entity) AS entity_changed,
       count(*) FILTER (in_amount AND in_description) AS amount_and_description,
       count(amount) FILTER (old_amount IS NULL) AS amount_filled,
       count(old_amount) FILTER (amount IS NULL) AS amount_emptied
FROM flags"""

SNAPSHOT_TOTALS = f"""
WITH {HISTORY_CTES}
SELECT load_date, count(row_hash) AS row_count, {to_billions(_INFLOW, 2)} AS inflow_bn,
       {to_billions(_OUTFLOW, 2)} AS outflow_bn, {to_billions("sum(net)", 2)} AS net_bn, sum(net) AS net
FROM loads LEFT JOIN states USING (load_date) GROUP BY load_date"""

RESTATEMENT_BY_DATE = f"""
WITH {HISTORY_CTES}, sides AS (
    SELECT *, true AS is_after FROM states WHERE previous_date IS NOT NULL
    UNION ALL SELECT *, false FROM previous_states
)
SELECT load_date, date, count(*) FILTER (NOT is_after) AS rows_before, count(*) FILTER (is_after) AS rows_after,
       rows_after - rows_before AS rows_change, coalesce(sum(net) FILTER (NOT is_after), 0) AS net_before,
       coalesce(sum(net) FILTER (is_after), 0) AS net_after, net_after - net_before AS net_change
FROM sides GROUP BY load_date, date"""

RESTATEMENT_TOTALS = f"""
SELECT load_date, sum(COLUMNS('rows_.*'))::BIGINT, sum(COLUMNS('net_.*'))
FROM ({RESTATEMENT_BY_DATE}) GROUP BY load_date"""

NET_FLOW_BRIDGE = f"""
WITH {HISTORY_CTES}, bridge AS (
    SELECT load_date,
           (SELECT coalesce(sum(net), 0) FROM previous_states s WHERE s.load_date = l.load_date) AS opening_net,
           (SELECT coalesce(sum(net), 0) FROM history
            WHERE valid_from = load_date AND operation = 'INSERT') AS inserted_net,
           (SELECT coalesce(sum(net), 0) FROM history WHERE valid_from = load_date AND operation = 'UPDATE')
           - (SELECT coalesce(sum(old_net), 0) FROM corrections WHERE valid_from = load_date) AS corrected_net,
           (SELECT coalesce(-sum(net), 0) FROM history
            WHERE valid_from = load_date AND operation = 'DELETE') AS deleted_net,
           (SELECT coalesce(sum(net), 0) FROM states s WHERE s.load_date = l.load_date) AS closing_net
    FROM loads l
)
SELECT *, closing_net - opening_net - inserted_net - corrected_net - deleted_net AS unexplained FROM bridge"""

MONTHLY_VINTAGES = f"""
WITH {HISTORY_CTES}, vintages AS (
    SELECT load_date, date_trunc('month', date)::DATE AS month, product, count(*) AS row_count,
           coalesce(sum(net), 0) AS net
    FROM states WHERE date IS NOT NULL GROUP BY ALL
)
SELECT *, arg_min(net, load_date) OVER (PARTITION BY month, product) AS first_net, net - first_net AS drift,
       load_date > last_day(month) AS month_closed
FROM vintages"""

CLIENT_VOLATILITY = f"""
WITH {HISTORY_CTES}, positions AS (
    SELECT client_id, load_date, coalesce(sum(net), 0) AS position
    FROM (SELECT client_id, unnest((SELECT list(load_date) FROM loads)) AS load_date
          FROM (SELECT DISTINCT client_id FROM history))
    LEFT JOIN states USING (client_id, load_date) GROUP BY ALL
), moved AS (
    SELECT *, nullif(position - lag(position) OVER (PARTITION BY client_id ORDER BY load_date), 0) AS move
    FROM positions
)
SELECT client_id, arg_max(position, load_date) AS last_net, min(position) AS min_net, max(position) AS max_net,
       count(move) AS moves, first(move ORDER BY abs(move) DESC NULLS LAST, load_date) AS largest_move,
       first(load_date ORDER BY abs(move) DESC, load_date) FILTER (move IS NOT NULL) AS largest_move_on,
       count(*) FILTER (sign(position) * sign(position - move) = -1) AS sign_flips
FROM moved GROUP BY client_id"""

INSIGHTS_REPORT = unpivot_sections(
    changes_by_movement_date=(CHANGES_BY_DATE, "load_date", "date"),
    late_arrivals=(LATE_ARRIVALS, "load_date"),
    change_rates_by_product=(CHANGE_RATES_BY_PRODUCT, "load_date", "product"),
    snapshot_totals=(SNAPSHOT_TOTALS, "load_date"),
    correction_sizes=(CORRECTION_SIZES,),
    corrected_fields=(CORRECTED_FIELDS,),
    current_overview=(CURRENT_OVERVIEW,),
    flow_by_product=(FLOW_BY_PRODUCT, "product"),
    flow_by_fund=(FLOW_BY_FUND, "fund"),
    volume_by_entity=(VOLUME_BY_ENTITY, "entity"),
    client_net_positions=(NET_POSITIONS,),
    daily_flow=(DAILY_FLOW, "date"),
    quality_impact=(QUALITY_IMPACT,),
    amount_histogram=(AMOUNT_HISTOGRAM, "from_millions"),
)
