SELECT *, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
FROM (
    SELECT dealer_id, part_no, count(*) AS day_count,
        quantile_cont(order_qty, 0.25) AS q1, quantile_cont(order_qty, 0.75) AS q3
    FROM history_days
    GROUP BY ALL
)
