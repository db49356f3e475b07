-- Cleaned demand of the scored months, per series, week and month.
SELECT dealer_id, part_no, week_end, month, sum(order_qty) AS order_qty
FROM inlier_days
WHERE month IN (SELECT month FROM backtest_runs)
GROUP BY ALL
