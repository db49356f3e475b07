WITH panels AS (
    SELECT dealer_id, part_no, week_end, order_qty, 'mean' AS fill FROM weekly_panel
    UNION ALL
    SELECT dealer_id, part_no, week_end, order_qty, 'zero' FROM weekly_panel_zero_fill
),
levels AS (
    SELECT dealer_id, part_no, fill, greatest(if(count(*) = 13, avg(order_qty), arg_max(order_qty, week_end)), 0) AS f
    FROM panels
    WHERE week_end BETWEEN DATE '2024-01-28' - 12 * 7 AND DATE '2024-01-28'
    GROUP BY ALL
)
SELECT dealer_id, fill, count(*) AS forecast_rows, sum(order_qty)::BIGINT AS order_qty, sum(f) AS predicted_qty,
    avg(abs(order_qty - f)) AS mae
FROM levels
JOIN weekly_panel_zero_fill USING (dealer_id, part_no)
WHERE week_end > DATE '2024-01-28'
GROUP BY ALL
