WITH weekly AS (SELECT dealer_id, part_no, week_end, sum(order_qty) AS sold FROM dated_demand GROUP BY ALL),
scored AS (
    SELECT dealer_id, run, week_end, origin, coalesce(sold, 0) AS a, predicted_qty AS f
    FROM load_saved_forecasts
    JOIN backtest_runs USING (run)
    LEFT JOIN weekly USING (dealer_id, part_no, week_end)
)
SELECT dealer_id, run, week_end, ((week_end - origin) // 7)::INTEGER AS weeks_ahead, count(*) AS forecast_parts,
    sum(a) AS order_qty, sum(f)::BIGINT AS predicted_qty, avg(abs(a - f)) AS mae,
    100 * sum(abs(a - f)) / nullif(sum(abs(a)), 0) AS wape
FROM scored
GROUP BY ALL
