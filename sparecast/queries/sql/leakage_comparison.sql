WITH panels AS (
    SELECT *, 'standard' AS panel FROM weekly_panel SEMI JOIN leak_free_training_panel USING (dealer_id, part_no)
    UNION ALL
    SELECT *, 'leak_free' FROM leak_free_training_panel
),
levels AS (
    SELECT dealer_id, part_no, panel, greatest(if(count(*) = 13, avg(order_qty), arg_max(order_qty, week_end)), 0) AS f
    FROM panels
    WHERE week_end BETWEEN DATE '2023-11-26' - 12 * 7 AND DATE '2023-11-26'
    GROUP BY ALL
)
SELECT dealer_id, panel, count(*) AS forecast_rows, sum(order_qty)::BIGINT AS order_qty, sum(f) AS predicted_qty,
    avg(abs(order_qty - f)) AS mae
FROM levels
JOIN weekly_matrix_export USING (dealer_id, part_no)
WHERE week_end > DATE '2023-11-26'
GROUP BY ALL
