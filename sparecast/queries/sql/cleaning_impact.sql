WITH raw AS (
    SELECT dealer_id, count(DISTINCT part_no) AS series_count, count(*) AS raw_rows, sum(order_qty)::BIGINT AS raw_qty
    FROM history_days
    GROUP BY ALL
),
kept AS (SELECT dealer_id, count(*) AS kept_rows, sum(order_qty)::BIGINT AS kept_qty FROM inlier_days GROUP BY ALL),
filled AS (
    SELECT dealer_id, count(*) FILTER (source = 'mean') AS filled_rows,
        sum(if(source = 'mean', order_qty, 0))::BIGINT AS filled_qty, sum(order_qty)::BIGINT AS panel_qty
    FROM weekly_panel
    GROUP BY ALL
)
SELECT dealer_id, series_count, raw_rows, raw_qty, raw_rows - kept_rows AS outlier_rows,
    raw_qty - kept_qty AS outlier_qty, filled_rows, filled_qty, panel_qty
FROM raw
JOIN kept USING (dealer_id)
JOIN filled USING (dealer_id)
