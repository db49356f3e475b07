SELECT dealer_id, part_no, origin, min(week_end) AS train_start,
    (count(*) FILTER (week_end <= origin))::INTEGER AS train_weeks,
    (sum(order_qty) FILTER (week_end <= origin))::BIGINT AS train_qty,
    (count(*) FILTER (week_end > origin))::INTEGER AS holdout_weeks,
    (sum(order_qty) FILTER (week_end > origin))::BIGINT AS holdout_qty
FROM weekly_panel
JOIN backtest_runs ON week_end > origin - 48 * 7
GROUP BY ALL
HAVING train_weeks > 0
