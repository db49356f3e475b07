WITH cuts AS (
    SELECT origin, horizon, fold, origin - 7 * horizon * (fold + 1) AS train_end
    FROM (SELECT *, unnest(range(11))::INTEGER AS fold FROM backtest_runs)
)
SELECT dealer_id, part_no, origin, fold, train_end,
    (count(*) FILTER (week_end <= train_end))::INTEGER AS train_weeks,
    (sum(order_qty) FILTER (week_end <= train_end))::BIGINT AS train_qty,
    (sum(order_qty) FILTER (week_end > train_end))::BIGINT AS test_qty
FROM weekly_panel
JOIN cuts ON week_end <= train_end + 7 * horizon
GROUP BY dealer_id, part_no, origin, fold, train_end, horizon
HAVING train_weeks >= horizon
