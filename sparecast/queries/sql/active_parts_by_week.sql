WITH sold AS (
    SELECT dealer_id, month, week_end, count(DISTINCT part_no) AS parts FROM month_actuals WHERE order_qty > 0 GROUP BY ALL
),
expected AS (
    SELECT dealer_id, month, week_end, count(DISTINCT part_no) AS parts
    FROM month_forecasts
    WHERE predicted_qty > 0
    GROUP BY ALL
)
SELECT dealer_id, month, week_end, coalesce(sold.parts, 0) AS actual_parts, coalesce(expected.parts, 0) AS forecast_parts
FROM sold
FULL JOIN expected USING (dealer_id, month, week_end)
