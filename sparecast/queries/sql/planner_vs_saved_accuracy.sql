WITH parts AS (
    SELECT dealer_id, part_no, month, sum(order_qty) AS a, sum(w.predicted_qty) AS s, sum(trunc(f.predicted_qty)) AS p
    FROM part_week_accuracy w
    JOIN backtest_runs USING (month)
    JOIN load_planner_forecasts f USING (dealer_id, part_no, origin, week_end)
    GROUP BY ALL
)
SELECT dealer_id, month, count(*) AS compared_parts,
    avg(200 * abs(a - s) / nullif(abs(a) + abs(s), 0)) AS saved_smape,
    avg(200 * abs(a - p) / nullif(abs(a) + abs(p), 0)) AS planner_smape,
    count(*) FILTER (abs(a - s) < abs(a - p)) AS saved_wins, count(*) FILTER (abs(a - p) < abs(a - s)) AS planner_wins
FROM parts
GROUP BY ALL
